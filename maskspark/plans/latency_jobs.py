"""How long loading the rules took per request.

Percentiles cannot be added up, but quantile sketches can be merged.  The
telemetry is therefore reduced to one sketch per client, day and type, which is
stored; reports over longer periods merge the stored sketches and never read the
telemetry again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskspark.functions.timecols import utc_day
from maskspark.plans.replay_jobs import judged_frame, telemetry_type
from maskspark.session import output_root

TARGET_MS = 1.0
# Size of a sketch, at which a rank is off by about 0.2 % of the number of values.
SKETCH_SIZE = 1_600
COUNTS = ["processed", "timed", "over_target"]


def latency_sketches(telemetry: DataFrame) -> DataFrame:
    """Counts and a quantile sketch of the latencies per client, day and instruction type.

    ``telemetry`` has client_id, ts, instruction_type and latency_ms; null and NaN latencies are not timed.
    """
    timed = F.col("latency_ms").isNotNull() & ~F.isnan("latency_ms")
    return (telemetry.groupBy("client_id", utc_day("ts").alias("day"), "instruction_type")
            .agg(F.count("*").alias("processed"), F.count_if(timed).alias("timed"),
                 F.count_if(timed & (F.col("latency_ms") >= TARGET_MS)).alias("over_target"),
                 F.kll_sketch_agg_double(F.when(timed, F.col("latency_ms")), SKETCH_SIZE).alias("latencies")))


def merged_latency(sketches: DataFrame, keys: list[str], percentile: float = 0.95) -> DataFrame:
    """Counts and the given percentile over all stored sketches of each key; null where nothing was timed."""
    merged = sketches.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in COUNTS],
                                         F.kll_merge_agg_double(F.when(F.col("timed") > 0, F.col("latencies")), SKETCH_SIZE).alias("latencies"))
    value = F.when(F.col("timed") > 0, F.kll_sketch_get_quantile_double("latencies", F.lit(percentile)))
    return merged.select(*keys, *COUNTS, value.alias(f"p{round(percentile * 100)}_ms"))


def rule_latency_report(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Time for loading the rules per client, day and instruction type, and how often it missed the target of under 1 ms.

    Covers the requests that give a telemetry row.  The sketches are written to
    ``{output_dir}/latency_sketches`` (a new folder per run when not given).
    """
    processed = judged_frame(spark, base_dir).where("telemetry").select("client_id", "ts", telemetry_type().alias("instruction_type"), "latency_ms")
    path = f"{output_root(spark, 'latency', output_dir)}/latency_sketches"
    latency_sketches(processed).write.mode("overwrite").parquet(path)
    return merged_latency(spark.read.parquet(path), ["client_id", "day", "instruction_type"])
