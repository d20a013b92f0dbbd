"""Poll deliveries against the configured poll interval.

A client on the polling channel fetches its pending instructions every
``poll_interval_seconds``.  :func:`poll_schedule_check` compares the poll
deliveries that actually arrived with that schedule, per client and UTC day:

* the client of a poll delivery is the client named by its listed envelopes
  (the smallest list position with a client id); deliveries with no readable
  item fall back to the delivery's client hint, and to a null client (kept
  in the report as unconnected) when there is none;
* the connection in force at receipt (newest ``created_at`` at or before it)
  gives the channel type and the interval;
* the gap of a delivery is the time since the client's previous poll
  delivery, across day boundaries;
* a gap shorter than ``(1 - tolerance) * interval`` is *early*, a gap longer
  than ``missed_factor * interval`` means at least one poll was missed.

Gaps are computed in windows keyed by (client, day), so a client that holds
a large share of the deliveries is spread over one task per day; the gap
across midnight comes from a small per-(client, day) aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from maskspark.functions.timecols import SECONDS_PER_DAY, utc_day
from maskspark.sources.envelopes import decode_envelope, message_units
from maskspark.sources.tables import read_table

POLL_CHANNEL = "poll"
POLLING_CONNECTION = "polling"


def poll_deliveries(envelopes: DataFrame) -> DataFrame:
    """One row per poll delivery: delivery_id, received_at, client_id, items, good_items, client_source."""
    polls = envelopes.where(F.col("channel") == POLL_CHANNEL)
    units = decode_envelope(message_units(polls))
    named = F.when(~F.col("malformed") & (F.col("client_id") != ""), F.struct("pos", "client_id"))
    per = (units.groupBy("delivery_id")
           .agg(F.count(F.lit(1)).alias("items"),
                F.sum(F.when(~F.col("malformed"), 1).otherwise(0)).alias("good_items"),
                F.min(named).alias("_first")))
    base = polls.select("delivery_id", "received_at", "client_hint")
    joined = base.join(per, "delivery_id", "left")
    client = F.coalesce(F.col("_first.client_id"), F.col("client_hint"))
    source = (F.when(F.col("_first").isNotNull(), F.lit("items"))
              .when(F.col("client_hint").isNotNull(), F.lit("hint")))
    return joined.select("delivery_id", "received_at", client.alias("client_id"),
                         F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
                         F.coalesce("good_items", F.lit(0)).cast("bigint").alias("good_items"),
                         source.alias("client_source"))


def connection_schedule(connections: DataFrame) -> DataFrame:
    """Interval in force of every connection row: client_id, created_at, valid_until, channel, interval.

    Identical repeated rows count once; rows of one client with the same
    ``created_at`` keep the one with the greatest token (as verification does).
    """
    rows = (connections.groupBy("client_id", "created_at")
            .agg(F.max_by(F.struct(F.lower(F.trim("channel_type")).alias("channel_type"), "poll_interval_seconds"),
                          F.col("token")).alias("_c")))
    w = Window.partitionBy("client_id").orderBy("created_at")
    return rows.select("client_id", "created_at", F.lead("created_at").over(w).alias("valid_until"),
                       F.col("_c.channel_type").alias("channel_type"),
                       F.col("_c.poll_interval_seconds").alias("poll_interval_seconds"))


def with_schedule(deliveries: DataFrame, connections: DataFrame) -> DataFrame:
    s = connection_schedule(connections).select(
        F.col("client_id").alias("_s_client"), F.col("created_at").alias("_s_from"),
        F.col("valid_until").alias("_s_until"), "channel_type", "poll_interval_seconds")
    cond = ((deliveries["client_id"] == s["_s_client"]) & (s["_s_from"] <= deliveries["received_at"])
            & (s["_s_until"].isNull() | (deliveries["received_at"] < s["_s_until"])))
    return (deliveries.join(s, cond, "left")
            .withColumn("has_connection", F.col("_s_client").isNotNull())
            .drop("_s_client", "_s_from", "_s_until"))


def with_gaps(deliveries: DataFrame) -> DataFrame:
    """Seconds since the client's previous poll delivery (null for its first)."""
    d = deliveries.withColumn("day", utc_day("received_at"))
    w = Window.partitionBy("client_id", "day").orderBy("received_at", "delivery_id")
    d = d.withColumn("_prev", F.lag("received_at").over(w))
    # Last delivery of each (client, day), carried to the next day that has one.
    last = d.groupBy("client_id", "day").agg(F.max("received_at").alias("_day_last"))
    wd = Window.partitionBy("client_id").orderBy("day")
    last = last.select("client_id", "day", F.lag("_day_last").over(wd).alias("_carry"))
    d = d.join(last, ["client_id", "day"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    gap = (F.unix_micros("received_at") - F.unix_micros(prev)) / F.lit(1_000_000.0)
    return d.withColumn("gap_seconds", gap).drop("_prev", "_carry")


def schedule_report(deliveries: DataFrame, tolerance: float = 0.1, missed_factor: float = 2.0) -> DataFrame:
    interval = F.col("poll_interval_seconds")
    has_interval = interval.isNotNull() & (interval > 0)
    early = has_interval & (F.col("gap_seconds") < interval * F.lit(1.0 - tolerance))
    missed = has_interval & (F.col("gap_seconds") > interval * F.lit(missed_factor))
    latest = F.struct("received_at", "delivery_id")
    agg = (deliveries.groupBy("client_id", "day")
           .agg(F.count(F.lit(1)).alias("polls"),
                F.sum("items").alias("items"),
                F.sum("good_items").alias("good_items"),
                F.max_by(F.struct("channel_type", "poll_interval_seconds", "has_connection"), latest).alias("_c"),
                F.min("gap_seconds").alias("min_gap_seconds"),
                F.percentile_approx("gap_seconds", 0.5).alias("median_gap_seconds"),
                F.max("gap_seconds").alias("max_gap_seconds"),
                F.sum(F.when(early, 1).otherwise(0)).cast("bigint").alias("early_polls"),
                F.sum(F.when(missed, 1).otherwise(0)).cast("bigint").alias("missed_gaps"),
                F.sum(F.when(~F.col("has_connection"), 1).otherwise(0)).cast("bigint").alias("unconnected_polls")))
    iv = F.col("_c.poll_interval_seconds")
    status = (F.when(~F.col("_c.has_connection"), F.lit("no_connection"))
              .when(F.coalesce(F.col("_c.channel_type"), F.lit("")) != POLLING_CONNECTION, F.lit("unexpected_channel"))
              .when(iv.isNull() | (iv <= 0), F.lit("no_interval"))
              .when(F.col("early_polls") > 0, F.lit("too_frequent"))
              .when(F.col("missed_gaps") > 0, F.lit("missed_polls"))
              .otherwise(F.lit("on_schedule")))
    expected = F.when(iv > 0, F.floor(F.lit(float(SECONDS_PER_DAY)) / iv).cast("bigint"))
    return agg.select("client_id", "day", F.col("_c.channel_type").alias("channel_type"),
                      iv.alias("poll_interval_seconds"), "polls", expected.alias("expected_polls"),
                      "items", "good_items", "min_gap_seconds", "median_gap_seconds", "max_gap_seconds",
                      "early_polls", "missed_gaps", "unconnected_polls", status.alias("status"))


def poll_schedule_check(spark: SparkSession, base_dir: str, tolerance: float = 0.1,
                        missed_factor: float = 2.0) -> DataFrame:
    """Poll deliveries per client and UTC day compared with the configured poll interval."""
    deliveries = poll_deliveries(read_table(spark, base_dir, "envelopes"))
    scheduled = with_schedule(deliveries, read_table(spark, base_dir, "connections"))
    return schedule_report(with_gaps(scheduled), tolerance, missed_factor)
