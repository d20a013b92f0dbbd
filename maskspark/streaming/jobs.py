"""Structured Streaming forms of the ingest, breaker, extraction and replay jobs.

Decisions that depend on other rows are kept in keyed state, so that a
micro-batch only touches the keys it carries:

* replay decisions per client and nonce (:mod:`maskspark.streaming.nonce_state`);
* breaker windows per client (:mod:`maskspark.streaming.breaker_state`).

Both follow event time, not arrival: state keeps the rows the watermark has
not passed, so rows that arrive out of order revise earlier output, and each
batch appends only what changed.  Keys with rows that arrive later still are
computed again from the stored rows by the batch rule.  The final
tables are read from those appends (last decision per unit, windows per
emission).  Every sink writes a micro-batch to its own ``_batch`` partition,
which a batch run again after a restart replaces, and the stream checkpoints
record progress and state, so a stop and restart counts no row twice.

Row-wise jobs (request replay) need no state: each batch is computed against
the fixed rule and breaker tables.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskspark.operators import breaker, change_store, verify
from maskspark.plans import extraction_jobs, ingest_jobs, instruction_jobs, replay_jobs
from maskspark.session import scratch_path, stage
from maskspark.sources.envelopes import decode_envelope, json_object_map, message_units
from maskspark.sources.tables import read_table, table_path
from maskspark.streaming import breaker_state, nonce_state

def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """An input table read as a file stream (new files of the table arrive as new rows).

    ``max_files_per_trigger`` limits how many files one micro-batch takes.
    """
    schema = read_table(spark, base_dir, name).schema
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if os.path.isfile(path):
        # A table stored as one file: stream the folder, restricted to that file.
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def _overwrite_partitions(df: DataFrame, path: str, cols: list[str]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*cols).parquet(path))


# ---------------------------------------------------------------------------
# Breaker
# ---------------------------------------------------------------------------

def stream_breaker_windows(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                           max_delay: str = "1 hour", max_files_per_trigger: int | None = None) -> DataFrame:
    """Open windows (resets honoured) from the breaker event stream with keyed state per client.

    Each micro-batch appends the windows its clients' state emitted; the
    current windows are read from those emissions.  State is keyed by client
    and keeps the events of the last ``max_delay``, so the delay bounds the
    state of a client that trips very often (default one hour).
    """
    work_dir = work_dir or scratch_path(spark, "stream-breaker")
    events = stream_table(spark, base_dir, "breaker_events", max_files_per_trigger)
    path = f"{work_dir}/windows"
    _append_batches(breaker_state.stateful_windows(events, max_delay=max_delay), path, f"{work_dir}/checkpoint")
    return breaker_state.current_windows(_read_or_empty(spark, path, breaker_state.WINDOW_SCHEMA),
                                         read_table(spark, base_dir, "breaker_events"))


# ---------------------------------------------------------------------------
# Ingress
# ---------------------------------------------------------------------------

def _decoded(batch: DataFrame) -> DataFrame:
    return decode_envelope(message_units(batch))


def _nonce_uses(deliveries: DataFrame, connections: DataFrame) -> DataFrame:
    """Units whose nonce counts: those that pass the version, time and client checks."""
    units = _decoded(deliveries).where(~F.col("malformed"))
    units = verify.with_client_check(verify.with_freshness_check(verify.with_protocol_check(units)), connections)
    return _checked_uses(units)


def _checked_uses(units: DataFrame) -> DataFrame:
    return units.where(F.col("version_ok") & F.col("fresh_ok") & F.col("client_ok")).select(
        "delivery_id", "pos", "client_id", "nonce", "received_at")


def _row_checks(units: DataFrame, connections: DataFrame) -> DataFrame:
    """Checks of a unit that need no other unit: version, time, client and signature.

    Malformed units keep null check columns.
    """
    good = verify.with_signature(verify.with_client_check(verify.with_freshness_check(
        verify.with_protocol_check(units.where(~F.col("malformed")))), connections))
    bad = units.where(F.col("malformed"))
    cols = ["delivery_id", "pos", "received_at", "client_id", "message_id", "message_type", "nonce", "payload",
            "malformed"]
    checks = ["version_ok", "fresh_ok", "client_ok", "signature_ok"]
    return good.select(*cols, *checks).unionByName(
        bad.select(*cols, *[F.lit(None).cast("boolean").alias(c) for c in checks]))


def _append_batches(stream: DataFrame, path: str, checkpoint: str,
                    then: Callable[[DataFrame], None] | None = None, partitions: tuple[str, ...] = ()) -> None:
    """Write every micro-batch of ``stream`` to its own ``_batch`` partition of ``path``.

    The batch is computed once (staged) and then written; a batch that runs
    again after a restart replaces exactly its own partition, so no row is
    written twice.  ``partitions`` are further partition columns in front of
    ``_batch``.  ``then`` gets the staged rows of each batch (with ``_batch``)
    for further sinks, which must be idempotent in the same way.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = stage(batch.withColumn("_batch", F.lit(batch_id).cast("long")), "batch")
        _overwrite_partitions(rows, path, [*partitions, "_batch"])
        if then is not None:
            then(rows)

    (stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table a stream appended to, or an empty one when no batch wrote rows yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema + ", _batch long")


UNIT_SCHEMA = ("delivery_id long, pos int, received_at timestamp, client_id string, message_id string, "
               "message_type string, nonce string, payload string, malformed boolean, version_ok boolean, "
               "fresh_ok boolean, client_ok boolean, signature_ok boolean")


ROW_LOCAL_REASONS = ("malformed", "version", "stale", "client")


def _quarantine_changes(verified: DataFrame, stream: str) -> DataFrame:
    return verified.select(*ingest_jobs.INGEST_COLUMNS, (F.col("routed_to") == "quarantine").alias("rejected"),
                           F.lit(stream).alias("_stream"), "_batch")


def ingest_streams(spark: SparkSession, base_dir: str, work_dir: str, max_delay: str = "1 day",
                   max_files_per_trigger: int | None = None, acks: DataFrame | None = None) -> DataFrame:
    """Run the two ingress streams over ``envelopes`` and return the verified units.

    1. *units*: every message unit with its row-local checks, appended per
       micro-batch (``{work_dir}/units``);
    2. *decisions*: the replay decisions of units that pass the first three
       checks, from keyed nonce state (``{work_dir}/decisions``, one row per
       decision change).

    Both resume from their checkpoints.  The verified units are the units
    joined with the last decision of each, with verdict, reason and route as
    :func:`maskspark.plans.ingest_jobs.ingest_frame` gives them.

    With ``acks`` the sinks are written per micro-batch as well: units that
    fail a row-local check go to the quarantine table from the first stream
    (their verdict is final); for units whose replay decision changed, the
    second stream appends their verdict to the quarantine table, merges
    accepted instructions into the store (last receipt wins) and appends new
    instruction ids to the audit log.  When decisions were revised afterwards,
    the sinks are written anew at the end of the run.  :func:`quarantine_table`
    reads the current quarantine.
    """
    connections = stage(read_table(spark, base_dir, "connections"), "connections")
    units_path, decisions_path = f"{work_dir}/units", f"{work_dir}/decisions"
    quarantine_path = f"{work_dir}/quarantine"

    def unit_sinks(rows: DataFrame) -> None:
        verified = verified_from_parts(rows, rows.select("delivery_id", "pos").limit(0)
                                       .withColumn("nonce_ok", F.lit(None).cast("boolean")))
        final = verified.where(F.col("reason").isin(*ROW_LOCAL_REASONS))
        _overwrite_partitions(_quarantine_changes(final, "units"), quarantine_path, ["_stream", "_batch"])

    def decision_sinks(rows: DataFrame) -> None:
        # Changed decisions belong to uses the watermark has not passed: only their receipt dates are read.
        first_us, batch = rows.agg(F.min("received_us"), F.max("_batch")).first()
        if first_us is None:
            return
        units = spark.read.parquet(units_path).where(
            F.col("received_date") >= F.to_date(F.timestamp_micros(F.lit(first_us)))).drop("_batch", "received_date")
        changed = units.join(rows.select("delivery_id", "pos"), ["delivery_id", "pos"], "left_semi")
        verified = stage(verified_from_parts(changed, rows.select("delivery_id", "pos", "_batch",
                                                                  F.col("accepted").alias("nonce_ok"))), "verdicts")
        _overwrite_partitions(_quarantine_changes(verified, "decisions"), quarantine_path, ["_stream", "_batch"])
        accepted = ingest_jobs.accepted_instructions_of(verified)
        instruction_jobs.upsert_store(instruction_jobs.store_merge(accepted), f"{work_dir}/store", batch)
        instruction_jobs.append_audit(instruction_jobs.audit_log(accepted, acks), f"{work_dir}/audit")

    checked = _row_checks(_decoded(stream_table(spark, base_dir, "envelopes", max_files_per_trigger)), connections)
    checked = checked.withColumn("received_date", F.to_date("received_at"))
    _append_batches(checked, units_path, f"{work_dir}/checkpoint-units", unit_sinks if acks is not None else None,
                    partitions=("received_date",))

    pre = _nonce_uses(stream_table(spark, base_dir, "envelopes", max_files_per_trigger), connections)
    _append_batches(nonce_state.stateful_nonce_decisions(pre, max_delay), decisions_path,
                    f"{work_dir}/checkpoint-decisions", decision_sinks if acks is not None else None)

    units = _read_or_empty(spark, units_path, UNIT_SCHEMA + ", received_date date").drop("_batch", "received_date")
    changes = _read_or_empty(spark, decisions_path, nonce_state.DECISION_SCHEMA)
    decisions = nonce_state.latest_decisions(changes, _checked_uses(units))
    verified = verified_from_parts(units, decisions.select("delivery_id", "pos", F.col("accepted").alias("nonce_ok")))
    late = nonce_state.late_pairs(changes, _checked_uses(units))
    if acks is not None and not (_revised(changes).isEmpty() and late.isEmpty()):
        verified = stage(verified, "verified")
        revised = _revised(changes).select("delivery_id", "pos").unionByName(
            verified.join(late, ["client_id", "nonce"], "left_semi").select("delivery_id", "pos"))
        _settle_sinks(verified, revised, acks, work_dir)
    return verified


def _revised(changes: DataFrame) -> DataFrame:
    """Units whose decision changed after it was written to the sinks."""
    return changes.groupBy("delivery_id", "pos").agg(F.count_distinct("accepted").alias("n")).where(F.col("n") > 1)


def _settle_sinks(verified: DataFrame, revised: DataFrame, acks: DataFrame, work_dir: str) -> None:
    """Take back what an earlier batch accepted wrongly.

    The store gets new rows for the instructions of the ``revised`` units alone;
    quarantine and audit are written anew from the final verdicts.
    """
    final = verified.where(~F.coalesce(F.col("reason").isin(*ROW_LOCAL_REASONS), F.lit(False)))
    _overwrite_partitions(_quarantine_changes(final.withColumn("_batch", F.lit(0).cast("long")), "settled"),
                          f"{work_dir}/quarantine", ["_stream", "_batch"])
    accepted = ingest_jobs.accepted_instructions_of(verified)
    keys = stage(verified.join(revised.distinct(), ["delivery_id", "pos"], "left_semi").where(F.col("message_type") == "runtime_instruction")
                 .select("client_id", F.coalesce(F.try_element_at(json_object_map("payload"), F.lit("instruction_id")), F.lit(""))
                         .alias("instruction_id")).distinct(), "revised-keys")
    change_store.delete_keys(keys, f"{work_dir}/store")
    change_store.write_changes(instruction_jobs.store_merge(accepted).join(keys, change_store.KEYS, "left_semi"), f"{work_dir}/store")
    audit = instruction_jobs.audit_log(accepted, acks).withColumn("received_date", F.to_date("received_at"))
    audit.write.mode("overwrite").partitionBy("received_date").parquet(f"{work_dir}/audit")


def quarantine_table(spark: SparkSession, work_dir: str) -> DataFrame:
    """Current quarantine of a streaming ingress: the last verdict per unit, where it is a rejection."""
    changes = spark.read.parquet(f"{work_dir}/quarantine")
    latest = (changes.groupBy("delivery_id", "pos")
              .agg(F.max_by(F.struct(*[c for c in ingest_jobs.INGEST_COLUMNS if c not in ("delivery_id", "pos")],
                                     "rejected"), F.struct("_stream", "_batch")).alias("_q")))
    return latest.where(F.col("_q.rejected")).select("delivery_id", "pos", "_q.*").drop("rejected")


def verified_from_parts(units: DataFrame, decisions: DataFrame) -> DataFrame:
    """Verdict, reason and route of units from their row-local checks and replay decisions."""
    u = units.join(decisions, ["delivery_id", "pos"], "left")
    reason = (F.when(F.col("malformed"), F.lit("malformed"))
              .when(~F.col("version_ok"), F.lit("version"))
              .when(~F.col("fresh_ok"), F.lit("stale"))
              .when(~F.col("client_ok"), F.lit("client"))
              .when(~F.coalesce(F.col("nonce_ok"), F.lit(False)), F.lit("replay"))
              .when(~F.col("signature_ok"), F.lit("signature")))
    accepted = reason.isNull()
    is_instruction = accepted & (F.col("message_type") == "runtime_instruction")
    instruction_id = F.when(is_instruction, F.coalesce(
        F.try_element_at(json_object_map("payload"), F.lit("instruction_id")), F.lit("")))
    return (u.withColumn("reason", reason)
            .withColumn("verdict", F.when(accepted, F.lit("accepted")).otherwise(F.lit("rejected")))
            .withColumn("instruction_id", instruction_id)
            .withColumn("routed_to", F.when(~accepted, F.lit("quarantine")).otherwise(verify.route_of("message_type"))))


def stream_instruction_ingest(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                              max_delay: str = "1 day", max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming ingress: verdict per unit; quarantine, store and audit written per micro-batch.

    The tables lie below ``work_dir``: ``quarantine`` (verdict changes, read
    with :func:`quarantine_table`), ``store`` and ``audit``.
    """
    work_dir = work_dir or scratch_path(spark, "stream-ingest")
    verified = ingest_streams(spark, base_dir, work_dir, max_delay, max_files_per_trigger,
                              acks=read_table(spark, base_dir, "acks"))
    return verified.select(*ingest_jobs.INGEST_COLUMNS)


def stream_nonce_dedup(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                       max_delay: str = "1 day", max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay decisions over the message stream from keyed nonce state (last decision per unit)."""
    work_dir = work_dir or scratch_path(spark, "stream-nonce")
    connections = stage(read_table(spark, base_dir, "connections"), "connections")
    pre = _nonce_uses(stream_table(spark, base_dir, "envelopes", max_files_per_trigger), connections)
    path = f"{work_dir}/decisions"
    _append_batches(nonce_state.stateful_nonce_decisions(pre, max_delay), path, f"{work_dir}/checkpoint")
    return nonce_state.latest_decisions(_read_or_empty(spark, path, nonce_state.DECISION_SCHEMA),
                                        _nonce_uses(read_table(spark, base_dir, "envelopes"), connections))


def stream_store_upsert(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                        max_delay: str = "1 day", max_files_per_trigger: int | None = None) -> DataFrame:
    """Live instruction store from the message stream: latest receipt per (client, id) wins.

    The ingress streams give the accepted instructions; the store table is
    rewritten from them whole, so a message that arrives in a later batch
    than a newer one never overrides it.
    """
    work_dir = work_dir or scratch_path(spark, "stream-store")
    verified = ingest_streams(spark, base_dir, work_dir, max_delay, max_files_per_trigger)
    merged = instruction_jobs.store_merge(ingest_jobs.accepted_instructions_of(verified))
    out = merged.select("client_id", "instruction_id", "received_at",
                        F.col("inst.priority").alias("priority"),
                        F.col("inst.effective_at").alias("effective_at"),
                        F.col("inst.expires_at").alias("expires_at"),
                        F.size("inst.mask_rules").alias("n_mask_rules"), "versions")
    out.write.mode("overwrite").parquet(f"{work_dir}/store")
    return spark.read.parquet(f"{work_dir}/store")


def stream_extraction_dispatch(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                               max_delay: str = "1 day", max_files_per_trigger: int | None = None) -> DataFrame:
    """Accepted extraction requests from the message stream, run by the extraction job and logged."""
    work_dir = work_dir or scratch_path(spark, "stream-extraction")
    verified = ingest_streams(spark, base_dir, work_dir, max_delay, max_files_per_trigger)
    files = read_table(spark, base_dir, "source_files")
    requests, _, found = extraction_jobs.pipeline_of(extraction_jobs.accepted_extraction_of(verified), files)
    log = extraction_jobs.log_of(extraction_jobs.pack_results(requests, found))
    log.write.mode("overwrite").parquet(f"{work_dir}/extraction_log")
    return spark.read.parquet(f"{work_dir}/extraction_log").select(
        "delivery_id", "pos", "extraction_id", "extraction_type", "status", "result_count", "error_message")


# ---------------------------------------------------------------------------
# Request replay
# ---------------------------------------------------------------------------

def stream_request_replay(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Replay the request stream against the fixed store and breaker tables.

    Late rows are judged by their own ``ts``: the rules and breaker windows
    are complete tables, so a row's outcome does not depend on when it
    arrives.  Each batch writes its responses and telemetry to its own batch
    partition, which a restarted batch replaces.
    """
    work_dir = work_dir or scratch_path(spark, "stream-replay")
    epochs = replay_jobs.replay_epochs(read_table(spark, base_dir, "instruction_store"), read_table(spark, base_dir, "requests"))
    windows = stage(breaker.open_windows(read_table(spark, base_dir, "breaker_events"), with_resets=True))
    responses, telemetry = f"{work_dir}/responses", f"{work_dir}/telemetry"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # Stage only what the two outputs read, not the rules that each row met.
        d = stage(replay_jobs.decide(batch, epochs, windows).select(
            "request_id", "ts", "method", "path", "latency_ms", "outcome", "response_status", "out_headers", "out_body",
            "telemetry", "primary_type", F.lit(batch_id).cast("long").alias("_batch")), "replay")
        out = d.select("request_id", "outcome", "response_status", F.col("out_headers").alias("headers"),
                       F.col("out_body").alias("body"), "telemetry", "_batch")
        _overwrite_partitions(out, responses, ["_batch"])
        _overwrite_partitions(replay_jobs.telemetry_of(d).withColumn("_batch", F.lit(batch_id).cast("long")),
                              telemetry, ["_batch"])

    query = (stream_table(spark, base_dir, "requests").writeStream.foreachBatch(on_batch)
             .option("checkpointLocation", f"{work_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(responses).select(*replay_jobs.REPLAY_COLUMNS)
