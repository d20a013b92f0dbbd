"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts) -> Column:
    """Whole epoch seconds of a timestamp, fraction dropped (floor)."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(float(MICROS_PER_SECOND))).cast("bigint")


def epoch_seconds_ceil(ts) -> Column:
    """Smallest whole epoch second at or after a timestamp."""
    return F.ceil(F.unix_micros(_col(ts)) / F.lit(float(MICROS_PER_SECOND))).cast("bigint")


def utc_day(ts) -> Column:
    """UTC calendar date of a timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(float(MICROS_PER_SECOND * SECONDS_PER_DAY))).cast("int"))


def seconds_to_timestamp(sec) -> Column:
    return F.timestamp_seconds(_col(sec))
