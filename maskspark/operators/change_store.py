"""The instruction store as a table of changes.

Every merge writes one *change set*: a folder with a row for each (client,
instruction) that it touches, partitioned by a hash bucket of the client.  What
the store held before is neither read nor written again, so that a micro-batch
costs what its own messages cost.

A row adds to what earlier sets hold on its key: the body received last is in
force, and the numbers of versions add up.  A *restated* row makes all earlier
rows of its key void.  Without a body it is a deletion mark.

Readers fold the sets.  So that there are never many, every :data:`FOLD_SETS`
sets of a size are folded into one that covers their numbers; of sets that cover
each other only the widest counts.  A set counts once it is complete, which
leaves the sets before it in force when a run breaks off.  Covered sets are kept
for you to delete.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

KEYS = ["client_id", "instruction_id"]
BUCKETS = 64
# Sets of one size that are folded into the next size.
FOLD_SETS = 16


class ChangeSet(NamedTuple):
    """Numbers of the first and last merge that a set covers, and the micro-batch that wrote it (-1: none)."""

    first: int
    last: int
    batch: int

    @property
    def name(self) -> str:
        return f"set={self.first:010d}_{self.last:010d}_{self.batch}"


def bucket_of(client_id: Column) -> Column:
    """Bucket of a client, for reading only its part of the store."""
    return F.pmod(F.xxhash64(client_id), F.lit(BUCKETS)).cast("int")


def change_sets(spark: SparkSession, path: str) -> list[ChangeSet]:
    """The complete sets that count, oldest first."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/set=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    sets = [ChangeSet(*map(int, status.getPath().getParent().getName()[4:].split("_"))) for status in found or []]
    return sorted(s for s in sets if not any(o.first <= s.first and s.last <= o.last and o != s for o in sets))


def _rows(spark: SparkSession, path: str, sets: list[ChangeSet]) -> DataFrame:
    return spark.read.option("basePath", path).parquet(*[f"{path}/{s.name}" for s in sets]).drop("set")


def fold(rows: DataFrame) -> DataFrame:
    """One row for each key from the rows of several sets, of which each has one at most."""
    by_key = Window.partitionBy(*KEYS)
    valid = rows.withColumn("_from", F.max(F.when(F.col("restated"), F.col("change"))).over(by_key))
    valid = valid.where(F.col("_from").isNull() | (F.col("change") >= F.col("_from")))
    body = F.struct("received_at", "inst", "change")
    # A deletion mark has no body, but hides what came before it.
    newest = F.coalesce(F.max_by(F.when(F.col("inst").isNotNull(), body), F.when(F.col("inst").isNotNull(), F.struct("received_at", "change"))),
                        F.max_by(body, "change"))
    return (valid.groupBy(*KEYS, "bucket").agg(newest.alias("_b"), F.sum("versions").alias("versions"), F.bool_or("restated").alias("restated"))
            .select(*KEYS, "_b.received_at", "_b.inst", "versions", "_b.change", "restated", "bucket"))


def read_store(spark: SparkSession, path: str, buckets: list[int] | None = None) -> DataFrame:
    """The store as it stands: client_id, instruction_id, received_at, inst, versions.

    ``buckets`` limits it to the clients of some buckets (:func:`bucket_of`).
    """
    rows = _rows(spark, path, change_sets(spark, path))
    if buckets is not None:
        rows = rows.where(F.col("bucket").isin(buckets))
    return fold(rows).where(F.col("inst").isNotNull()).select(*KEYS, "received_at", "inst", "versions")


def _write(rows: DataFrame, path: str, target: ChangeSet) -> None:
    rows.write.mode("overwrite").partitionBy("bucket").parquet(f"{path}/{target.name}")


def _fold_full_sizes(spark: SparkSession, path: str) -> None:
    """Fold the newest sets of each size that has :data:`FOLD_SETS` of them."""
    while True:
        sets = change_sets(spark, path)
        newest = sets[-FOLD_SETS:]
        if len(newest) < FOLD_SETS or newest[0].last - newest[0].first != newest[-1].last - newest[-1].first:
            return
        _write(fold(_rows(spark, path, newest)), path, ChangeSet(newest[0].first, newest[-1].last, -1))


def write_changes(changes: DataFrame, path: str, batch: int | None = None, restated: bool = False) -> None:
    """Add one set with a row for each key of ``changes`` (client_id, instruction_id, received_at, inst, versions).

    With ``batch``, a micro-batch that runs again replaces the set of its first run.
    With ``restated`` the rows replace what the store holds on their keys.
    """
    spark = changes.sparkSession
    sets = change_sets(spark, path)
    again = [s for s in sets if batch is not None and s.batch == batch]
    if not again:
        _fold_full_sizes(spark, path)
    number = again[0].last if again else sets[-1].last + 1 if sets else 0
    rows = changes.select(*KEYS, "received_at", "inst", F.col("versions").cast("bigint").alias("versions"), F.lit(number).cast("bigint").alias("change"),
                          F.lit(restated).alias("restated"), bucket_of(F.col("client_id")).alias("bucket"))
    _write(rows, path, ChangeSet(number, number, -1 if batch is None else batch))


def delete_keys(keys: DataFrame, path: str) -> None:
    """Take instructions (client_id, instruction_id) out of the store; one that is received later comes back."""
    spark = keys.sparkSession
    inst = _rows(spark, path, change_sets(spark, path)).schema["inst"].dataType
    marks = keys.select(*KEYS).distinct().select(*KEYS, F.lit(None).cast("timestamp").alias("received_at"), F.lit(None).cast(inst).alias("inst"),
                                                 F.lit(0).alias("versions"))
    write_changes(marks, path, restated=True)
