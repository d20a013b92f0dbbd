"""Ordered-sequence helpers that stay parallel under hot keys.

Gaps-and-islands work (breaker windows, nonce clusters) needs, per key, the
previous and next event in time order and a running count of "new run" flags.
A plain window partitioned by the key alone puts every event of a hot client
into one task.  These helpers partition by ``(key, time bucket)`` instead and
repair the bucket edges through a per-bucket summary whose size depends on the
time span, not on the number of events:

1. lag/lead inside each (key, bucket);
2. one summary row per (key, bucket) holding its first and last event;
3. a window over the summaries (a few rows per bucket) links each bucket to
   its neighbouring buckets; the result is joined back on (key, bucket).

Run numbering works the same way: local running sums per bucket plus an offset
from the cumulative count of earlier buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order_struct(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def with_neighbors(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str],
                   fields: Sequence[str], prefix_prev: str = "prev_",
                   prefix_next: str = "next_") -> DataFrame:
    """Add ``prev_<f>`` / ``next_<f>``: the fields of the neighbouring row per key.

    Rows are ordered by ``order`` within each key; ``bucket`` must be
    non-decreasing along that order (for instance an hour number of the time).
    """
    keys, order, fields = list(keys), list(order), list(fields)
    w = Window.partitionBy(*keys, bucket).orderBy(*order)
    payload = F.struct(*[F.col(f).alias(f) for f in fields])
    ordk = _order_struct(order)
    local = (df.withColumn("_payload", payload)
             .withColumn("_prev_local", F.lag("_payload").over(w))
             .withColumn("_next_local", F.lead("_payload").over(w)))
    edges = (df.groupBy(*keys, bucket)
             .agg(F.min_by(payload, ordk).alias("_first"), F.max_by(payload, ordk).alias("_last")))
    wb = Window.partitionBy(*keys).orderBy(bucket)
    edges = (edges.withColumn("_prev_bucket_last", F.lag("_last").over(wb))
             .withColumn("_next_bucket_first", F.lead("_first").over(wb))
             .select(*keys, bucket, "_prev_bucket_last", "_next_bucket_first"))
    joined = local.join(edges, on=[*keys, bucket], how="left")
    prev = F.coalesce(F.col("_prev_local"), F.col("_prev_bucket_last"))
    nxt = F.coalesce(F.col("_next_local"), F.col("_next_bucket_first"))
    out = joined.withColumn("_prev", prev).withColumn("_next", nxt)
    for f in fields:
        out = (out.withColumn(prefix_prev + f, F.col("_prev").getField(f))
               .withColumn(prefix_next + f, F.col("_next").getField(f)))
    return out.drop("_payload", "_prev_local", "_next_local", "_prev_bucket_last",
                    "_next_bucket_first", "_prev", "_next")


def with_running_sums(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str],
                      sums: dict[str, str]) -> DataFrame:
    """Add running totals per key: each entry of ``sums`` names a whole-number column and the column of its total.

    The total of a row covers all rows of its key up to and including it.
    """
    keys, order = list(keys), list(order)
    w = (Window.partitionBy(*keys, bucket).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    values = {out: F.col(name).cast("long") for name, out in sums.items()}
    per_bucket = df.groupBy(*keys, bucket).agg(*[F.sum(v).alias(f"_all_{out}") for out, v in values.items()])
    wb = (Window.partitionBy(*keys).orderBy(bucket)
          .rowsBetween(Window.unboundedPreceding, -1))
    before = per_bucket.select(*keys, bucket, *[F.coalesce(F.sum(f"_all_{out}").over(wb), F.lit(0)).alias(f"_before_{out}")
                                                for out in values])
    local = df.withColumns({f"_local_{out}": F.sum(v).over(w) for out, v in values.items()})
    return (local.join(before, on=[*keys, bucket], how="left")
            .withColumns({out: F.col(f"_before_{out}") + F.col(f"_local_{out}") for out in values})
            .drop(*[f"_{kind}_{out}" for kind in ("before", "local") for out in values]))


def with_run_ids(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str],
                 start_flag: str, out: str = "run_id") -> DataFrame:
    """Number runs per key: ``out`` = count of start flags up to and including the row.

    A row whose flag is false belongs to the run of the closest earlier flagged
    row, even if that row lies in an earlier bucket.
    """
    return with_running_sums(df, keys, bucket, order, {start_flag: out})
