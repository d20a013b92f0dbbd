"""Ingress jobs: deliveries -> message units -> verified, routed messages.

The whole ingress job (:func:`instruction_ingest`) reads the delivery table,
unpacks poll lists, verifies every unit in the fixed check order and routes
accepted units by message type; everything else goes to quarantine.
:func:`write_ingest` persists its sinks: the quarantine table, the merged
instruction store and the append-only audit log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskspark.operators import verify
from maskspark.operators.instructions import with_message_payload
from maskspark.sources.envelopes import decode_envelope, message_units
from maskspark.session import output_root, stage
from maskspark.sources.envelopes import json_object_map
from maskspark.sources.tables import read_table


def decoded_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded message units of the delivery table, staged once per job."""
    return stage(decode_envelope(message_units(read_table(spark, base_dir, "envelopes"))))


def verified_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-malformed units with every check column, verdict and reason."""
    good = decoded_units(spark, base_dir).where(~F.col("malformed"))
    return verify.verdicts(good, read_table(spark, base_dir, "connections"))


def envelope_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Envelope fields of every unit, malformed ones included."""
    return decoded_units(spark, base_dir).select(
        "delivery_id", "pos", "received_at", "protocol_version", "message_id", "message_type",
        "client_id", "issued_at", "nonce", "hmac_sha256", "payload", "malformed")


def protocol_check(spark: SparkSession, base_dir: str) -> DataFrame:
    units = decoded_units(spark, base_dir).where(~F.col("malformed"))
    return (verify.with_protocol_check(units)
            .select("delivery_id", "pos", "protocol_version", "major", F.col("version_ok").alias("ok")))


def freshness_check(spark: SparkSession, base_dir: str) -> DataFrame:
    units = decoded_units(spark, base_dir).where(~F.col("malformed"))
    return (verify.with_freshness_check(units)
            .select("delivery_id", "pos", "skew_seconds", F.col("fresh_ok").alias("ok")))


def client_check(spark: SparkSession, base_dir: str) -> DataFrame:
    units = decoded_units(spark, base_dir).where(~F.col("malformed"))
    checked = verify.with_client_check(units, read_table(spark, base_dir, "connections"))
    return checked.select("delivery_id", "pos", "client_id", "token_created_at", F.col("client_ok").alias("ok"))


def nonce_replay_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay decision for units that pass the version, time and client checks."""
    units = decoded_units(spark, base_dir).where(~F.col("malformed"))
    units = verify.with_client_check(verify.with_freshness_check(verify.with_protocol_check(units)),
                                     read_table(spark, base_dir, "connections"))
    pre = units.where(F.col("version_ok") & F.col("fresh_ok") & F.col("client_ok")).select(
        "delivery_id", "pos", "client_id", "nonce", "received_at")
    return (verify.nonce_decisions(pre)
            .select("delivery_id", "pos", "client_id", "nonce", F.col("nonce_accepted").alias("accepted")))


def canonical_payload(spark: SparkSession, base_dir: str) -> DataFrame:
    from maskspark.functions import signing
    units = decoded_units(spark, base_dir).where(~F.col("malformed"))
    out = (units.withColumn("payload_json", signing.canonical_payload_json(F.col("payload")))
           .withColumn("payload_b64", signing.base64url(F.col("payload_json")))
           .withColumn("canonical", signing.canonical_string(
               "protocol_version", "message_id", "message_type", "client_id", "issued_at", "nonce",
               "payload_b64")))
    return out.select("delivery_id", "pos", "payload_json", "payload_b64", "canonical")


def hmac_check(spark: SparkSession, base_dir: str) -> DataFrame:
    units = decoded_units(spark, base_dir).where(~F.col("malformed"))
    units = verify.with_client_check(units, read_table(spark, base_dir, "connections"))
    signed = verify.with_signature(units.where(F.col("client_ok")))
    return signed.select("delivery_id", "pos", "expected", F.col("signature_ok").alias("ok"))


def envelope_verdict(spark: SparkSession, base_dir: str) -> DataFrame:
    return verified_units(spark, base_dir).select("delivery_id", "pos", "client_id", "nonce", "verdict", "reason")


def message_dispatch(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Accepted units with their destination; unknown-type units are appended to the reject table.

    The reject table is ``{output_dir}/rejects`` (a new folder per run when
    not given).
    """
    acc = verified_units(spark, base_dir).where(F.col("verdict") == "accepted")
    dispatched = stage(acc.select("delivery_id", "pos", "client_id", "message_id", "message_type",
                                  verify.route_of("message_type").alias("route")), "dispatch")
    dispatch_rejects(dispatched).write.mode("append").parquet(f"{output_root(spark, 'dispatch', output_dir)}/rejects")
    return dispatched.select("delivery_id", "pos", "message_type", "route")


def dispatch_rejects(dispatched: DataFrame) -> DataFrame:
    """Accepted units of unknown message type, for the reject table."""
    return dispatched.where(F.col("route") == "unknown_type")


def ingest_frame(dec: DataFrame, connections: DataFrame) -> DataFrame:
    """Verdict, reason and destination of decoded units (malformed ones included)."""
    checked = verify.verdicts(dec.where(~F.col("malformed")), connections)
    bad = (dec.where(F.col("malformed"))
           .withColumn("verdict", F.lit("rejected")).withColumn("reason", F.lit("malformed")))
    cols = ["delivery_id", "pos", "received_at", "client_id", "message_id", "message_type", "payload",
            "verdict", "reason"]
    units = checked.select(*cols).unionByName(bad.select(*cols))
    accepted = F.col("verdict") == "accepted"
    is_instruction = accepted & (F.col("message_type") == "runtime_instruction")
    instruction_id = F.when(is_instruction, F.coalesce(
        F.try_element_at(json_object_map("payload"), F.lit("instruction_id")), F.lit("")))
    routed = F.when(~accepted, F.lit("quarantine")).otherwise(verify.route_of("message_type"))
    return units.withColumn("instruction_id", instruction_id).withColumn("routed_to", routed)


def ingest_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every unit with its verdict, reason and destination (internal columns kept)."""
    return stage(ingest_frame(decoded_units(spark, base_dir), read_table(spark, base_dir, "connections")))


INGEST_COLUMNS = ["delivery_id", "pos", "client_id", "message_id", "message_type", "verdict", "reason",
                  "instruction_id", "routed_to"]


def instruction_ingest(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Whole ingress job: one row per unit with verdict, reason and destination.

    Writes the quarantine table, upserts the instruction store and appends
    the audit log below ``output_dir`` (a new folder per run when not given).
    """
    units = ingest_units(spark, base_dir)
    out = output_root(spark, "ingest", output_dir)
    write_sinks(units, read_table(spark, base_dir, "acks"), f"{out}/quarantine", f"{out}/store", f"{out}/audit")
    return units.select(*INGEST_COLUMNS)


def accepted_instructions_of(units: DataFrame) -> DataFrame:
    """Accepted runtime-instruction units with their decoded instruction ``inst``."""
    return with_message_payload(units.where(F.col("routed_to") == "instruction"), "payload")


def accepted_instructions(spark: SparkSession, base_dir: str) -> DataFrame:
    return accepted_instructions_of(ingest_units(spark, base_dir))


def poll_feed_unpack(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per poll delivery: list length, items accepted and items failed.

    Each failed item is logged with its reason to ``{output_dir}/failed_items``
    (a new folder per run when not given).
    """
    poll_failed_items(spark, base_dir).write.mode("append").parquet(
        f"{output_root(spark, 'poll-feed', output_dir)}/failed_items")
    deliveries = read_table(spark, base_dir, "envelopes").where(F.col("channel") == "poll")
    units = (ingest_units(spark, base_dir)
             .groupBy("delivery_id")
             .agg(F.count(F.lit(1)).alias("_items"),
                  F.sum((F.col("verdict") == "accepted").cast("int")).alias("_good")))
    return (deliveries.select("delivery_id", "received_at").join(units, "delivery_id", "left")
            .select("delivery_id", "received_at",
                    F.coalesce(F.col("_items"), F.lit(0)).cast("int").alias("items"),
                    F.coalesce(F.col("_good"), F.lit(0)).cast("int").alias("good"),
                    F.coalesce(F.col("_items") - F.col("_good"), F.lit(0)).cast("int").alias("failed")))


def poll_failed_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log of failed poll items with their reason."""
    poll_ids = read_table(spark, base_dir, "envelopes").where(F.col("channel") == "poll").select("delivery_id")
    return (ingest_units(spark, base_dir).where(F.col("verdict") != "accepted")
            .join(poll_ids, "delivery_id", "left_semi")
            .select("delivery_id", "pos", "client_id", "message_id", "reason"))


def write_sinks(units: DataFrame, acks: DataFrame, quarantine_path: str, store_path: str,
                audit_path: str) -> None:
    """Persist the sinks of verified units (columns of :func:`ingest_frame`).

    * quarantine: every rejected or malformed unit with its reason (replaced);
    * store: newest accepted body per (client_id, instruction_id), merged
      into the stored table so that the last write wins;
    * audit: one row per instruction id, appended only for ids the table does
      not hold yet (first write wins), partitioned by receipt date.
    """
    from maskspark.plans import instruction_jobs
    units.where(F.col("routed_to") == "quarantine").select(*INGEST_COLUMNS).write.mode("overwrite").parquet(
        quarantine_path)
    accepted = accepted_instructions_of(units)
    instruction_jobs.upsert_store(instruction_jobs.store_merge(accepted), store_path)
    instruction_jobs.append_audit(instruction_jobs.audit_log(accepted, acks), audit_path)


def write_ingest(spark: SparkSession, base_dir: str, quarantine_path: str, store_path: str,
                 audit_path: str) -> None:
    """Run the whole ingress job and persist its quarantine, store and audit sinks."""
    write_sinks(ingest_units(spark, base_dir), read_table(spark, base_dir, "acks"), quarantine_path, store_path,
                audit_path)


def nonce_reuse(pre: DataFrame) -> DataFrame:
    """Per (client_id, nonce) used more than once: uses, accepted uses and the gaps between uses.

    ``pre``: delivery_id, pos, client_id, nonce, received_at of units that
    pass the version, time and client checks.  Gaps are seconds between
    consecutive uses in receipt order, found in windows keyed by (client,
    nonce, day) with the day edges repaired, so a much reused pair is not
    ordered in one task.
    """
    from maskspark.functions.timecols import SECONDS_PER_DAY, epoch_seconds
    from maskspark.operators.sequence import with_neighbors
    decided = verify.nonce_decisions(pre)
    u = (decided.withColumn("_us", F.unix_micros("received_at"))
         .withColumn("_bucket", F.floor(epoch_seconds("received_at") / F.lit(float(SECONDS_PER_DAY))).cast("long")))
    u = with_neighbors(u, ["client_id", "nonce"], "_bucket", ["_us", "delivery_id", "pos"], ["_us"])
    gap = (F.col("_us") - F.col("prev__us")) / F.lit(1_000_000.0)
    return (u.groupBy("client_id", "nonce")
            .agg(F.count(F.lit(1)).alias("uses"),
                 F.sum(F.col("nonce_accepted").cast("int")).cast("bigint").alias("accepted"),
                 F.min("received_at").alias("first_received_at"),
                 F.max("received_at").alias("last_received_at"),
                 F.min(gap).alias("min_gap_seconds"),
                 F.max(gap).alias("max_gap_seconds"))
            .where(F.col("uses") > 1)
            .withColumn("replays", F.col("uses") - F.col("accepted")))


def nonce_reuse_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nonces used more than once per client, with accepted uses, replays and the gaps between uses.

    Short gaps with rejected uses point at replays; uses far apart that are
    all accepted point at a client that reuses nonces.
    """
    units = decoded_units(spark, base_dir).where(~F.col("malformed"))
    units = verify.with_client_check(verify.with_freshness_check(verify.with_protocol_check(units)),
                                     read_table(spark, base_dir, "connections"))
    pre = units.where(F.col("version_ok") & F.col("fresh_ok") & F.col("client_ok")).select(
        "delivery_id", "pos", "client_id", "nonce", "received_at")
    return nonce_reuse(pre)
