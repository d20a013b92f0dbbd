"""Circuit breaker as interval data.

A trip opens a client's breaker for ``ttl`` seconds; a new trip restarts the
clock, so consecutive trips at most ``ttl`` apart form one open window
``[first trip, last trip + ttl)``.  A manual reset closes the window at the
reset time; trips at the same instant as a reset count after it.  Only kinds
written exactly ``trip`` and ``reset`` count.

While a window is open every request of the client bypassed all processing
(:func:`gate`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maskspark.functions.timecols import MICROS_PER_SECOND, SECONDS_PER_DAY
from maskspark.operators.intervals import point_in_interval_join
from maskspark.operators.sequence import with_neighbors, with_run_ids

DEFAULT_TTL_SECONDS = 60
# Width of the time buckets that spread one client's events over many tasks.
BUCKET_MICROS = 3600 * MICROS_PER_SECOND
_ORDER = ["_us", "_kind_order", "event_id"]


def trip_rows(events: DataFrame, ttl_seconds: int = DEFAULT_TTL_SECONDS,
              with_resets: bool = True) -> DataFrame:
    """Trip rows with the window they belong to.

    Columns: client_id, event_id, ts, reason, _us (micros), window_id,
    window_end_us (end candidate if this trip is the last of its window).
    """
    ttl_us = ttl_seconds * MICROS_PER_SECOND
    kinds = ["trip", "reset"] if with_resets else ["trip"]
    ev = (events.where(F.col("kind").isin(kinds))
          .select("client_id", "event_id", "ts", "reason", "kind")
          .withColumn("_us", F.unix_micros("ts"))
          .withColumn("_is_trip", F.col("kind") == "trip")
          .withColumn("_kind_order", F.when(F.col("_is_trip"), 1).otherwise(0))
          .withColumn("_bucket", F.floor(F.col("_us") / F.lit(float(BUCKET_MICROS))).cast("long")))
    ev = with_neighbors(ev, ["client_id"], "_bucket", _ORDER, ["_us", "_is_trip"])
    trips = ev.where("_is_trip")
    starts = (F.col("prev__us").isNull() | ~F.col("prev__is_trip")
              | ((F.col("_us") - F.col("prev__us")) > F.lit(ttl_us)))
    end_if_last = (F.when(~F.col("next__is_trip") & (F.col("next__us") < F.col("_us") + F.lit(ttl_us)),
                          F.col("next__us"))
                   .otherwise(F.col("_us") + F.lit(ttl_us)))
    trips = trips.withColumn("_starts", starts).withColumn("window_end_us", end_if_last)
    trips = with_run_ids(trips, ["client_id"], "_bucket", _ORDER, "_starts", "window_id")
    return trips.select("client_id", "event_id", "ts", "reason", "_us", "window_id", "window_end_us")


def open_windows(events: DataFrame, ttl_seconds: int = DEFAULT_TTL_SECONDS,
                 with_resets: bool = True) -> DataFrame:
    """One row per open window: client_id, window_start, window_end, trips, reason."""
    trips = trip_rows(events, ttl_seconds, with_resets)
    last_key = F.struct("_us", "event_id")
    return (trips.groupBy("client_id", "window_id")
            .agg(F.min("_us").alias("_start"),
                 F.max_by("window_end_us", last_key).alias("_end"),
                 F.count(F.lit(1)).alias("trips"),
                 F.max_by("reason", last_key).alias("reason"))
            .select("client_id",
                    F.timestamp_micros("_start").alias("window_start"),
                    F.timestamp_micros("_end").alias("window_end"),
                    "trips", "reason"))


def gate(requests: DataFrame, windows: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Add ``bypassed``: the request time lies in an open window of its client."""
    w = windows.select("client_id",
                       F.unix_micros("window_start").alias("_ws"),
                       F.unix_micros("window_end").alias("_we"),
                       F.lit(True).alias("_hit"))
    pts = requests.withColumn("_t_us", F.unix_micros(ts_col))
    joined = point_in_interval_join(pts, w, ["client_id"], "_t_us", "_ws", "_we", BUCKET_MICROS)
    return (joined.withColumn("bypassed", F.coalesce(F.col("_hit"), F.lit(False)))
            .drop("_ws", "_we", "_hit", "_t_us"))


def open_time_per_day(windows: DataFrame) -> DataFrame:
    """Open seconds per client and UTC day, windows split at midnight."""
    day_us = SECONDS_PER_DAY * MICROS_PER_SECOND
    w = windows.select("client_id", F.unix_micros("window_start").alias("_s"),
                       F.unix_micros("window_end").alias("_e"))
    first_day = F.floor(F.col("_s") / F.lit(float(day_us))).cast("long")
    last_day = F.floor((F.col("_e") - 1) / F.lit(float(day_us))).cast("long")
    per_day = (w.withColumn("_d", F.explode(F.sequence(first_day, last_day)))
               .withColumn("_lo", F.greatest(F.col("_s"), F.col("_d") * F.lit(day_us)))
               .withColumn("_hi", F.least(F.col("_e"), (F.col("_d") + 1) * F.lit(day_us)))
               .withColumn("_starts_here", (F.col("_d") == first_day).cast("long")))
    return (per_day.groupBy("client_id", "_d")
            .agg(F.sum(F.col("_hi") - F.col("_lo")).alias("_open_us"),
                 F.sum("_starts_here").alias("windows"))
            .where(F.col("_open_us") > 0)
            .select("client_id",
                    F.date_from_unix_date(F.col("_d").cast("int")).alias("day"),
                    (F.col("_open_us") / F.lit(float(MICROS_PER_SECOND))).alias("open_seconds"),
                    "windows"))


def state_at(events: DataFrame, as_of, ttl_seconds: int = DEFAULT_TTL_SECONDS) -> DataFrame:
    """Breaker record per client at ``as_of`` (a timestamp column or literal).

    state is 'open' when ``as_of`` lies in a window; tripped_at is then the
    latest trip at or before ``as_of`` in that window, with its reason.
    """
    as_of_us = F.unix_micros(F.lit(as_of).cast("timestamp") if not hasattr(as_of, "_jc") else as_of)
    trips = trip_rows(events, ttl_seconds, with_resets=True)
    bounds = (trips.groupBy("client_id", "window_id")
              .agg(F.min("_us").alias("_ws"), F.max_by("window_end_us", F.struct("_us", "event_id")).alias("_we")))
    open_now = bounds.where((F.col("_ws") <= as_of_us) & (as_of_us < F.col("_we")))
    latest = (trips.where(F.col("_us") <= as_of_us)
              .join(open_now.select("client_id", "window_id"), ["client_id", "window_id"])
              .groupBy("client_id")
              .agg(F.max_by(F.struct("ts", "reason"), F.struct("_us", "event_id")).alias("_t")))
    clients = events.select("client_id").distinct()
    return (clients.join(latest, "client_id", "left")
            .select("client_id",
                    F.when(F.col("_t").isNotNull(), F.lit("open")).otherwise(F.lit("closed")).alias("state"),
                    F.col("_t.ts").alias("tripped_at"),
                    F.col("_t.reason").alias("reason")))
