"""Reading the input tables.

Every job reads its inputs through :func:`read_table`, so that the only thing a
caller supplies is the folder holding ``<name>.parquet`` files.  Parquet scans
keep predicate pushdown and column pruning, so jobs select only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from maskspark.session import apply_job_conf

TABLES = (
    "connections", "envelopes", "instruction_store", "acks", "requests",
    "profiles", "breaker_events", "source_files",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table from ``base_dir``."""
    apply_job_conf(spark)
    return spark.read.parquet(table_path(base_dir, name))
