"""Point-in-interval joins without a nested-loop plan.

Spark has no native range join: a condition like ``start <= t < end`` alone
plans as a broadcast nested loop join (or a cartesian product when the
interval side is large).  Here each interval is exploded into the fixed-width
buckets it overlaps and joined on ``(key, bucket)`` with the interval test as
a residual filter.  The join is then an ordinary equi-join: adaptive
execution broadcasts the interval side when its measured size is small and
falls back to a sort-merge join, with skew splitting, when it is not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bucket_of(value: Column, width: int) -> Column:
    return F.floor(value / F.lit(float(width))).cast("long")


def explode_buckets(intervals: DataFrame, start: str, end_exclusive: str, width: int,
                    out: str = "_bucket") -> DataFrame:
    """One row per (interval, bucket it overlaps); ``[start, end)`` in the same unit as ``width``."""
    first = bucket_of(F.col(start), width)
    last = bucket_of(F.col(end_exclusive) - F.lit(1), width)
    return intervals.withColumn(out, F.explode(F.sequence(first, F.greatest(first, last))))


def point_in_interval_join(points: DataFrame, intervals: DataFrame, keys: Sequence[str],
                           point: str, start: str, end_exclusive: str, width: int,
                           how: str = "left") -> DataFrame:
    """Join each point row to the interval rows of the same key that contain it.

    ``point``, ``start`` and ``end_exclusive`` are numeric columns in one unit
    (seconds or microseconds).  Interval columns other than the keys must not
    clash with point columns.
    """
    keys = list(keys)
    iv = explode_buckets(intervals, start, end_exclusive, width, "_bucket")
    pts = points.withColumn("_bucket", bucket_of(F.col(point), width))
    cond = [pts[k] == iv[k] for k in keys] + [
        pts["_bucket"] == iv["_bucket"],
        pts[point] >= iv[start],
        pts[point] < iv[end_exclusive],
    ]
    joined = pts.join(iv, on=cond, how=how)
    for k in keys:
        joined = joined.drop(iv[k])
    return joined.drop(iv["_bucket"]).drop(pts["_bucket"])
