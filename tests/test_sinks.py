"""Persisted sinks of the ingress job: run twice, the audit keeps one row per id and the store is replaced."""

import os

from maskspark.plans import ingest_jobs, instruction_jobs


def test_write_ingest_twice_keeps_audit_ids_once(spark, tiny, tmp_path):
    paths = [str(tmp_path / n) for n in ("quarantine", "store", "audit")]
    ingest_jobs.write_ingest(spark, tiny, *paths)
    ingest_jobs.write_ingest(spark, tiny, *paths)
    audit = spark.read.parquet(paths[2])
    assert audit.count() == audit.select("instruction_id").distinct().count()
    assert audit.count() == instruction_jobs.instruction_audit_log(spark, tiny).count()
    assert "received_date" in audit.columns
    store = instruction_jobs.read_store(spark, paths[1])
    assert store.count() == instruction_jobs.instruction_store_upsert(spark, tiny).count()
    quarantine = spark.read.parquet(paths[0])
    units = ingest_jobs.instruction_ingest(spark, tiny)
    assert quarantine.count() == units.where("routed_to = 'quarantine'").count()
    assert os.path.isdir(paths[2])


def test_replay_writes_responses_telemetry_and_failures(spark, tiny, tmp_path):
    from maskspark.plans import replay_jobs
    out = str(tmp_path / "replay")
    responses = replay_jobs.request_replay(spark, tiny, out)
    assert responses.count() == spark.read.parquet(f"{tiny}/requests.parquet").count()
    telemetry = spark.read.parquet(f"{out}/telemetry")
    assert telemetry.count() == responses.where("telemetry").count()
    assert os.path.isdir(f"{out}/mask_failures")


def test_snapshot_written_twice_holds_rows_once(spark, tiny, tmp_path):
    path = str(tmp_path / "snapshot")
    instruction_jobs.connection_snapshot(spark, tiny, path)
    again = instruction_jobs.connection_snapshot(spark, tiny, path)
    assert again.count() == instruction_jobs.current_connection(spark, tiny).count()


def test_store_upsert_and_audit_append_across_runs(spark, tiny, tmp_path):
    out = str(tmp_path / "store-run")
    first = instruction_jobs.instruction_store_upsert(spark, tiny, out).count()
    assert instruction_jobs.instruction_store_upsert(spark, tiny, out).count() == first
    instruction_jobs.instruction_audit_log(spark, tiny, out)
    instruction_jobs.instruction_audit_log(spark, tiny, out)
    audit = spark.read.parquet(f"{out}/audit")
    assert audit.count() == audit.select("instruction_id").distinct().count()
