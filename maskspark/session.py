"""Spark session defaults and the shared checkpoint folder."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC for all date arithmetic, adaptive query
# execution so that small sides are broadcast only after their runtime size is
# measured, and skew-join splitting for the hot clients the data carries.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


# Bytes that one Arrow batch may hold, so that a run of very long texts does not
# fill a Python worker's memory.
BATCH_BYTES = "8m"


def bound_batches(spark: SparkSession) -> None:
    """Limit Arrow batches by bytes as well as by rows."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def build_session(master: str = "local[*]", app_name: str = "maskspark",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library defaults applied."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Session settings the jobs need for correct results and bounded memory.

    Only settings that change results (time zone and map key policy) and the
    size of Arrow batches are forced here; tuning settings are left to whoever
    built the session.  The package is also shipped to the executors so that its vectorised UDFs can
    be unpickled there.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")
    bound_batches(spark)
    ship_package(spark)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Add this package as a Python file of the session's context (once per context).

    This is what ``--py-files`` does on submission: executors put the zip on
    their path, whatever folder the application was started from.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="maskspark-pyfiles-")
    archive = shutil.make_archive(os.path.join(folder, "maskspark"), "zip", os.path.dirname(package_dir),
                                  os.path.basename(package_dir))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def checkpoint_root(spark: SparkSession) -> str:
    """Folder for checkpoints and written intermediate tables.

    On a cluster this is the shared folder named by ``spark.checkpoint.dir``,
    without which an error is raised.  Local runs that name none get a fresh
    local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share: intermediate tables are written there")
    local = tempfile.mkdtemp(prefix="maskspark-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the checkpoint root for one job's output."""
    root = checkpoint_root(spark)
    base = os.path.join(root, name)
    if root.startswith("/") or root.startswith("file:"):
        local_root = root[len("file:"):] if root.startswith("file:") else root
        os.makedirs(local_root, exist_ok=True)
        return tempfile.mkdtemp(prefix=name + "-", dir=local_root)
    import uuid
    return f"{base}-{uuid.uuid4().hex}"


def _delete_on_exit(spark: SparkSession, path: str) -> None:
    """Have the session's file system remove a path this run created when the JVM stops."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(hpath)


def stage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise an intermediate result that several branches of a job reuse.

    The rows are computed once and written as a Parquet table below the
    checkpoint root (the shared folder on a cluster), then read back: the
    lineage is cut, lost executors re-read the staged files instead of
    recomputing from the raw tables, and later branches get column pruning
    and filter pushdown on the staged rows.  The table is removed when the
    application ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    _delete_on_exit(spark, path)
    return spark.read.parquet(path)


def output_root(spark: SparkSession, job: str, output_dir: str | None = None) -> str:
    """Folder a job writes its tables to: ``output_dir`` when given, else a new one for this run.

    The new folder lies below the checkpoint root (the shared folder on a
    cluster) and is kept after the run.
    """
    if output_dir:
        return output_dir.rstrip("/")
    return scratch_path(spark, job)
