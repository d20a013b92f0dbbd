"""Streaming ingress against the batch jobs: several micro-batches, uses out of time order, a restart.

The input is the odd copy of the tables with its deliveries split into files
written newest first, so later micro-batches carry earlier messages.
"""

import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from maskspark.plans import breaker_jobs, ingest_jobs, instruction_jobs
from maskspark.session import stage
from maskspark.streaming import jobs as sj
from maskspark.streaming import nonce_state

PARTS = 4


def _same(a, b):
    a = a.select(*b.columns)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def split_tables(spark, data_root, tmp_path_factory):
    src = os.path.join(data_root, "odd")
    root = tmp_path_factory.mktemp("split")
    for name in ("connections", "acks", "source_files"):
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(str(root / f"{name}.parquet"))
    env = spark.read.parquet(f"{src}/envelopes.parquet")
    ranked = env.withColumn("_part", F.ntile(PARTS).over(Window.orderBy(F.col("received_at").desc())))
    parts = [ranked.where(F.col("_part") == i + 1).drop("_part") for i in range(PARTS)]
    return src, root, parts


def _write_parts(parts, folder, indexes):
    for i in indexes:
        parts[i].coalesce(1).write.mode("append").parquet(folder)


def test_stream_nonce_dedup_equals_batch_out_of_order(spark, split_tables, tmp_path):
    src, root, parts = split_tables
    base = tmp_path / "tables"
    base.mkdir()
    for name in ("connections",):
        spark.read.parquet(str(root / f"{name}.parquet")).write.parquet(str(base / f"{name}.parquet"))
    _write_parts(parts, str(base / "envelopes.parquet"), range(PARTS))
    got = sj.stream_nonce_dedup(spark, str(base), str(tmp_path / "work"), max_delay="30 days",
                                max_files_per_trigger=1)
    _same(got, ingest_jobs.nonce_replay_dedup(spark, src))


def test_stream_ingest_resumes_after_restart(spark, split_tables, tmp_path):
    src, root, parts = split_tables
    base = tmp_path / "tables"
    base.mkdir()
    for name in ("connections", "acks", "source_files"):
        spark.read.parquet(str(root / f"{name}.parquet")).write.parquet(str(base / f"{name}.parquet"))
    work = str(tmp_path / "work")
    _write_parts(parts, str(base / "envelopes.parquet"), range(2))
    first = sj.stream_instruction_ingest(spark, str(base), work, max_delay="30 days", max_files_per_trigger=1)
    assert first.count() > 0
    # Stop, more deliveries arrive, the stream starts again from its checkpoints.
    _write_parts(parts, str(base / "envelopes.parquet"), range(2, PARTS))
    again = sj.stream_instruction_ingest(spark, str(base), work, max_delay="30 days", max_files_per_trigger=1)
    batch = ingest_jobs.instruction_ingest(spark, src, str(tmp_path / "batch"))
    _same(again, batch)
    _same(sj.quarantine_table(spark, work), batch.where("routed_to = 'quarantine'"))
    store = instruction_jobs.read_store(spark, os.path.join(work, "store"))
    assert store.count() == store.select("client_id", "instruction_id").distinct().count()
    _same(store.select("client_id", "instruction_id", "received_at"),
          instruction_jobs.instruction_store_upsert(spark, src, str(tmp_path / "batch-store"))
          .select("client_id", "instruction_id", "received_at"))
    audit = spark.read.parquet(os.path.join(work, "audit"))
    assert audit.count() == audit.select("instruction_id").distinct().count()


def test_stream_breaker_windows_equal_batch_out_of_order_with_restart(spark, data_root, tmp_path):
    from maskspark.plans import breaker_jobs
    src = os.path.join(data_root, "odd")
    events = spark.read.parquet(f"{src}/breaker_events.parquet")
    ranked = events.withColumn("_part", F.ntile(PARTS).over(Window.orderBy(F.col("ts").desc())))
    parts = [ranked.where(F.col("_part") == i + 1).drop("_part") for i in range(PARTS)]
    folder = str(tmp_path / "tables" / "breaker_events.parquet")
    work = str(tmp_path / "work")
    _write_parts(parts, folder, range(2))
    sj.stream_breaker_windows(spark, str(tmp_path / "tables"), work, max_delay="30 days",
                              max_files_per_trigger=1).count()
    _write_parts(parts, folder, range(2, PARTS))
    got = sj.stream_breaker_windows(spark, str(tmp_path / "tables"), work, max_delay="30 days",
                                    max_files_per_trigger=1)
    _same(got, breaker_jobs.breaker_windows_with_reset(spark, src))


def test_stream_breaker_windows_with_short_delay_compacts_state(spark, data_root, tmp_path):
    # In time order a one-hour watermark delay loses nothing, and state is folded away as it goes.
    from maskspark.plans import breaker_jobs
    src = os.path.join(data_root, "odd")
    events = spark.read.parquet(f"{src}/breaker_events.parquet")
    ranked = events.withColumn("_part", F.ntile(PARTS).over(Window.orderBy("ts")))
    parts = [ranked.where(F.col("_part") == i + 1).drop("_part") for i in range(PARTS)]
    folder = str(tmp_path / "tables" / "breaker_events.parquet")
    _write_parts(parts, folder, range(PARTS))
    got = sj.stream_breaker_windows(spark, str(tmp_path / "tables"), str(tmp_path / "work"), max_delay="1 hour",
                                    max_files_per_trigger=1)
    _same(got, breaker_jobs.breaker_windows_with_reset(spark, src))


def test_stream_request_replay_equals_batch_after_restart(spark, data_root, tmp_path):
    from maskspark.plans import replay_jobs
    src = os.path.join(data_root, "odd")
    base = tmp_path / "tables"
    base.mkdir()
    for name in ("instruction_store", "breaker_events"):
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(str(base / f"{name}.parquet"))
    requests = spark.read.parquet(f"{src}/requests.parquet")
    ranked = requests.withColumn("_part", F.ntile(2).over(Window.orderBy(F.col("logged_at").desc())))
    folder = str(base / "requests.parquet")
    work = str(tmp_path / "work")
    ranked.where("_part = 1").drop("_part").coalesce(1).write.parquet(folder)
    sj.stream_request_replay(spark, str(base), work).count()
    ranked.where("_part = 2").drop("_part").coalesce(1).write.mode("append").parquet(folder)
    got = sj.stream_request_replay(spark, str(base), work)
    want = replay_jobs.request_replay(spark, src, str(tmp_path / "batch"))
    # Maps cannot take part in set operations: compare them as sorted entry lists.
    sortable = [F.array_sort(F.map_entries("headers")).alias("headers")]
    rest = ["request_id", "outcome", "response_status", "body", "telemetry"]
    _same(got.select(*rest, *sortable), want.select(*rest, *sortable))


def test_streams_with_default_delay_equal_batch_when_newest_files_come_first(spark, data_root, tmp_path):
    """Files arrive newest first, so most rows come days later than the watermark delay allows."""
    base = tmp_path / "tables"
    tiny = os.path.join(data_root, "sf0.001")
    for table, time in (("envelopes", "received_at"), ("breaker_events", "ts")):
        rows = spark.read.parquet(f"{tiny}/{table}.parquet").withColumn("_part", F.ntile(3).over(Window.orderBy(F.desc(time))))
        for part in (1, 2, 3):
            folder = tmp_path / f"{table}-{part}"
            rows.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(str(folder))
            (base / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
            (data,) = folder.glob("part-*.parquet")
            target = base / f"{table}.parquet" / f"{part}.parquet"
            shutil.copy(data, target)
            os.utime(target, (1_000_000_000 + part * 1000,) * 2)
    for table in ("connections", "acks"):
        shutil.copy(f"{tiny}/{table}.parquet", base / f"{table}.parquet")

    def same(got, want):
        columns = sorted(set(got.columns) & set(want.columns))
        rows = lambda df: sorted(map(str, df.select(*columns).collect()))
        assert rows(got) == rows(want)

    same(sj.stream_breaker_windows(spark, str(base), max_files_per_trigger=1),
         breaker_jobs.breaker_windows_with_reset(spark, str(base)))
    same(sj.stream_nonce_dedup(spark, str(base), max_files_per_trigger=1), ingest_jobs.nonce_replay_dedup(spark, str(base)))
    work = str(tmp_path / "ingest")
    same(sj.stream_instruction_ingest(spark, str(base), work, max_files_per_trigger=1),
         ingest_jobs.instruction_ingest(spark, str(base)))
    ingest_jobs.write_ingest(spark, str(base), *[str(tmp_path / f"batch-{sink}") for sink in ("quarantine", "store", "audit")])
    same(sj.quarantine_table(spark, work), spark.read.parquet(str(tmp_path / "batch-quarantine")))
    same(instruction_jobs.read_store(spark, f"{work}/store"), instruction_jobs.read_store(spark, str(tmp_path / "batch-store")))
    same(spark.read.parquet(f"{work}/audit"), spark.read.parquet(str(tmp_path / "batch-audit")))


def test_nonce_state_holds_many_pairs_in_few_groups(spark, tmp_path):
    """Each nonce is used at 0, 100 and 400 s; the second use comes in a later batch than the third."""
    uses = spark.range(9000).select(
        F.col("id").alias("delivery_id"), F.lit(0).alias("pos"), F.lit("a").alias("client_id"),
        F.concat(F.lit("n"), F.floor(F.col("id") / 3)).alias("nonce"),
        F.timestamp_seconds(F.lit(1_772_409_600) + F.element_at(F.array(*map(F.lit, (0, 100, 400))), (F.col("id") % 3 + 1).cast("int"))).alias("received_at"))
    folder = str(tmp_path / "uses")
    progress = []
    for batch in ("delivery_id % 3 != 1", "delivery_id % 3 = 1"):
        uses.where(batch).coalesce(1).write.mode("append").parquet(folder)
        decisions = nonce_state.stateful_nonce_decisions(spark.readStream.schema(uses.schema).parquet(folder))
        query = (decisions.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "checkpoint"))
                 .trigger(availableNow=True).start(str(tmp_path / "decisions")))
        query.awaitTermination()
        progress += query.recentProgress
    rows = {(r.delivery_id, r.accepted) for r in spark.read.parquet(str(tmp_path / "decisions")).collect()}
    assert rows == {(n, n % 3 != 1) for n in range(9000)}
    assert 0 < max(p["stateOperators"][0]["numRowsTotal"] for p in progress) <= nonce_state.STATE_GROUPS


def test_streamed_replay_stages_no_rules(spark, tmp_path, monkeypatch):
    at = F.timestamp_seconds(F.lit(1_772_409_600))
    one = spark.range(1).select(F.lit("a").alias("client_id"), at.alias("ts"))
    tables = {
        "requests": one.selectExpr("1L AS request_id", "*", "'GET' AS method", "'/x' AS path", "'application/json' AS content_type",
                                   "'{}' AS body", "map('a', 'b') AS headers", "0.5D AS latency_ms"),
        "instruction_store": one.selectExpr("'instruction:a:i' AS store_key", "client_id", "'i' AS instruction_id", "ts AS written_at", "'{}' AS value"),
        "breaker_events": one.selectExpr("1L AS event_id", "*", "'reset' AS kind", "'' AS reason")}
    for name, rows in tables.items():
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    staged = []
    monkeypatch.setattr(sj, "stage", lambda df, *name: staged.append(df.columns) or stage(df, *name))
    assert sj.stream_request_replay(spark, str(tmp_path)).count() == 1
    (replayed,) = [columns for columns in staged if "request_id" in columns]
    assert not {"rules", "rules_json", "routes", "inject", "body", "headers"} & set(replayed)
