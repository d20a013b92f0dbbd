"""Instruction lifecycle jobs: decode, store merge, audit, acknowledgements, reads.

Message-side jobs start from the accepted ``runtime_instruction`` units of the
ingress job; store-side jobs read the dump of the keyed store
(``instruction_store``), where the newest write per (client, instruction)
wins and unreadable values make an entry stale.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskspark.functions.timecols import epoch_seconds
from maskspark.operators import instructions as ins
from maskspark.operators.change_store import read_store, write_changes
from maskspark.plans.ingest_jobs import accepted_instructions
from maskspark.session import output_root, stage
from maskspark.sources.tables import read_table


def instruction_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed instructions of accepted messages with rule counts and merged headers."""
    acc = accepted_instructions(spark, base_dir)
    return acc.select(
        "delivery_id", "pos", "client_id",
        F.col("inst.instruction_id").alias("instruction_id"),
        F.col("inst.instruction_type").alias("instruction_type"),
        F.col("inst.priority").alias("priority"),
        F.col("inst.effective_at").alias("effective_at"),
        F.col("inst.expires_at").alias("expires_at"),
        F.size("inst.mask_rules").alias("n_mask_rules"),
        F.size("inst.route_blocks").alias("n_route_blocks"),
        F.col("inst.headers").alias("headers"))


def mask_rule_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every mask rule of every accepted instruction, with defaults applied."""
    acc = accepted_instructions(spark, base_dir)
    return (acc.select("delivery_id", "pos", F.col("inst.instruction_id").alias("instruction_id"),
                       F.posexplode("inst.mask_rules").alias("rule_pos", "r"))
            .where(F.col("r").isNotNull())
            .select("delivery_id", "pos", "instruction_id", F.col("rule_pos").cast("int").alias("rule_pos"),
                    *[F.col("r." + f).alias(f) for f in ins.MASK_RULE_FIELDS]))


def store_merge(accepted: DataFrame) -> DataFrame:
    """Newest accepted body per (client_id, instruction_id) and the number of versions."""
    order = F.struct("received_at", "delivery_id", "pos")
    return (accepted.groupBy("client_id", F.col("inst.instruction_id").alias("instruction_id"))
            .agg(F.max_by(F.struct("received_at", "inst"), order).alias("_k"),
                 F.count(F.lit(1)).alias("versions"))
            .select("client_id", "instruction_id", F.col("_k.received_at").alias("received_at"),
                    F.col("_k.inst").alias("inst"), "versions"))


def upsert_store(merged: DataFrame, store_path: str, batch: int | None = None) -> DataFrame:
    """Merge newest bodies per (client_id, instruction_id) into the stored table and return it.

    A key of ``merged`` replaces the stored body unless that was received
    later; ``versions`` adds up and keys not in ``merged`` stay.  Only the rows of
    ``merged`` are written.  With ``batch``, a micro-batch that runs again
    counts nothing twice.
    """
    write_changes(merged, store_path, batch)
    return read_store(merged.sparkSession, store_path)


def append_audit(audit: DataFrame, audit_path: str) -> None:
    """Append audit rows for instruction ids the table does not hold yet, partitioned by receipt date."""
    spark = audit.sparkSession
    rows = audit.withColumn("received_date", F.to_date("received_at"))
    try:
        known = spark.read.parquet(audit_path).select("instruction_id")
        rows = rows.join(known, "instruction_id", "left_anti")
    except AnalysisException:
        pass
    rows.write.mode("append").partitionBy("received_date").parquet(audit_path)


def instruction_store_upsert(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """The store as it stands after all accepted deliveries (last write wins).

    The newest bodies are merged into the stored instruction table
    ``{output_dir}/store`` (a new folder per run when not given), which is
    returned.
    """
    merged = upsert_store(store_merge(accepted_instructions(spark, base_dir)),
                          f"{output_root(spark, 'store', output_dir)}/store")
    return merged.select("client_id", "instruction_id", "received_at",
                         F.col("inst.priority").alias("priority"),
                         F.col("inst.effective_at").alias("effective_at"),
                         F.col("inst.expires_at").alias("expires_at"),
                         F.size("inst.mask_rules").alias("n_mask_rules"),
                         "versions")


def audit_log(accepted: DataFrame, acks: DataFrame) -> DataFrame:
    """One audit row per instruction id: the first accepted arrival wins."""
    first = (accepted.withColumn("instruction_id", F.col("inst.instruction_id"))
             .groupBy("instruction_id")
             .agg(F.min_by(F.struct("client_id", "received_at", "inst"),
                           F.struct("received_at", "delivery_id", "pos")).alias("_k"),
                  F.count(F.lit(1)).alias("_n")))
    ack_pairs = acks.select("client_id", "instruction_id").distinct().withColumn("_acked", F.lit(True))
    return (first.select("instruction_id", F.col("_k.client_id").alias("client_id"),
                         F.col("_k.inst.instruction_type").alias("instruction_type"),
                         F.col("_k.received_at").alias("received_at"),
                         F.timestamp_seconds(F.col("_k.inst.expires_at")).alias("expires_at"),
                         (F.col("_n") > 1).alias("resend"),
                         F.sha2(ins.serialize_instruction(F.col("_k.inst")), 256).alias("payload_hash"))
            .join(ack_pairs, ["client_id", "instruction_id"], "left")
            .withColumn("acknowledged", F.coalesce(F.col("_acked"), F.lit(False)))
            .select("instruction_id", "client_id", "instruction_type", "received_at", "expires_at",
                    "resend", "acknowledged", "payload_hash"))


def instruction_audit_log(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Audit rows of this run's deliveries; new ids are appended to ``{output_dir}/audit``.

    The audit table is partitioned by receipt date and never rewrites an id it
    holds (a new folder per run when ``output_dir`` is not given).
    """
    audit = stage(audit_log(accepted_instructions(spark, base_dir), read_table(spark, base_dir, "acks")), "audit")
    append_audit(audit, f"{output_root(spark, 'audit', output_dir)}/audit")
    return audit


def ack_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored instructions flagged acknowledged when any ack row names them."""
    store = read_table(spark, base_dir, "instruction_store").select("client_id", "instruction_id").distinct()
    acks = (read_table(spark, base_dir, "acks").groupBy("client_id", "instruction_id")
            .agg(F.min("acked_at").alias("first_ack_at")))
    return (store.join(acks, ["client_id", "instruction_id"], "left")
            .select("client_id", "instruction_id", F.col("first_ack_at").isNotNull().alias("acknowledged"),
                    "first_ack_at"))


# Reference SQL (DuckDB dialect) of the acknowledgement flags.
ACK_FLAGS_SQL = """
SELECT s.client_id, s.instruction_id, a.first_ack_at IS NOT NULL AS acknowledged, a.first_ack_at
FROM (SELECT DISTINCT client_id, instruction_id FROM instruction_store) s
LEFT JOIN (SELECT client_id, instruction_id, min(acked_at) AS first_ack_at FROM acks GROUP BY client_id, instruction_id) a
  ON s.client_id = a.client_id AND s.instruction_id = a.instruction_id
"""


def default_store_moment(store: DataFrame) -> int:
    """Latest write time of the store in whole seconds (the moment of the dump)."""
    return store.agg(F.max(epoch_seconds("written_at"))).first()[0]


# Reference SQL (DuckDB dialect) of the instructions in force at the default
# moment (the latest write, whole seconds): latest readable object per pair,
# numbers read by their leading sign and digits, list lengths over objects.
ACTIVE_INSTRUCTIONS_AT_SQL = r"""
WITH a AS (SELECT floor(max(epoch_us(written_at)) / 1e6)::BIGINT AS as_of FROM instruction_store),
l AS (
  SELECT s.client_id, s.instruction_id, s.value FROM instruction_store s, a
  WHERE floor(epoch_us(s.written_at) / 1e6) <= a.as_of
  QUALIFY row_number() OVER (PARTITION BY s.client_id, s.instruction_id
                             ORDER BY s.written_at DESC, s.value DESC NULLS LAST) = 1),
o AS (
  SELECT client_id, instruction_id, try_cast(value AS JSON) AS j FROM l
  WHERE value IS NOT NULL AND json_valid(value) AND json_type(try_cast(value AS JSON)) = 'OBJECT'),
f AS (
  SELECT client_id, instruction_id,
         coalesce(try_cast(nullif(regexp_extract(j->>'$.priority', '^\s*([+-]?[0-9]+)', 1), '') AS INTEGER),
                  CASE WHEN j->>'$.priority' IS NULL THEN 100 ELSE 0 END) AS priority,
         coalesce(try_cast(nullif(regexp_extract(j->>'$.effective_at', '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT), 0) AS effective_at,
         coalesce(try_cast(nullif(regexp_extract(j->>'$.expires_at', '^\s*([+-]?[0-9]+)', 1), '') AS BIGINT), 0) AS expires_at,
         len(list_filter(coalesce(try_cast(j->'$.mask_rules' AS JSON[]), []), lambda x: json_type(x) = 'OBJECT'))::INTEGER AS n_mask_rules,
         len(list_filter(coalesce(try_cast(j->'$.route_blocks' AS JSON[]), []), lambda x: json_type(x) = 'OBJECT'))::INTEGER AS n_route_blocks
  FROM o)
SELECT f.* FROM f, a WHERE f.effective_at <= a.as_of AND a.as_of <= f.expires_at
"""


def active_instructions_at(spark: SparkSession, base_dir: str, as_of: int | None = None) -> DataFrame:
    """Instructions in force per client at ``as_of`` (epoch seconds; default: time of the dump)."""
    store = read_table(spark, base_dir, "instruction_store")
    if as_of is None:
        as_of = default_store_moment(store)
    act = ins.active_at(store, as_of)
    return act.select("client_id", "instruction_id",
                      F.col("inst.priority").alias("priority"),
                      F.col("inst.effective_at").alias("effective_at"),
                      F.col("inst.expires_at").alias("expires_at"),
                      F.size("inst.mask_rules").alias("n_mask_rules"),
                      F.size("inst.route_blocks").alias("n_route_blocks"))


# Reference SQL (DuckDB dialect) of the stale entries: the latest row per pair
# (same instant: greatest value) whose value is null or not a JSON object.
STALE_INSTRUCTION_IDS_SQL = """
SELECT client_id, instruction_id,
       CASE WHEN value IS NULL THEN 'missing' ELSE 'unparsable' END AS reason
FROM (SELECT client_id, instruction_id, value FROM instruction_store
      QUALIFY row_number() OVER (PARTITION BY client_id, instruction_id
                                 ORDER BY written_at DESC, value DESC NULLS LAST) = 1)
WHERE value IS NULL
   OR NOT coalesce(CASE WHEN json_valid(value) THEN json_type(try_cast(value AS JSON)) = 'OBJECT' END, false)
"""


def stale_instruction_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return ins.stale_ids(read_table(spark, base_dir, "instruction_store"))


def eviction_list(acks: DataFrame) -> DataFrame:
    """Pairs whose latest acknowledgement attempt came back 404 (instruction gone remotely)."""
    latest = (acks.groupBy("client_id", "instruction_id")
              .agg(F.max_by("http_status", F.struct("acked_at", "ack_id")).alias("_status")))
    return latest.where(F.col("_status") == 404).select("client_id", "instruction_id")


def evict(store: DataFrame, evicted: DataFrame) -> DataFrame:
    """Latest stored row per pair minus the evicted pairs."""
    latest = ins.latest_store_rows(store)
    return (latest.join(evicted, ["client_id", "instruction_id"], "left_anti")
            .select("client_id", "instruction_id", "written_at"))


# Reference SQL (DuckDB dialect) of the eviction: latest stored row per pair,
# minus the pairs whose latest acknowledgement (by acked_at, then ack_id) is 404.
INSTRUCTION_EVICT_SQL = """
WITH latest AS (
  SELECT client_id, instruction_id, max(written_at) AS written_at FROM instruction_store GROUP BY client_id, instruction_id),
ev AS (
  SELECT client_id, instruction_id FROM (
    SELECT client_id, instruction_id, http_status,
           row_number() OVER (PARTITION BY client_id, instruction_id ORDER BY acked_at DESC, ack_id DESC) AS rn
    FROM acks)
  WHERE rn = 1 AND http_status = 404)
SELECT l.client_id, l.instruction_id, l.written_at FROM latest l
WHERE NOT EXISTS (SELECT 1 FROM ev WHERE ev.client_id = l.client_id AND ev.instruction_id = l.instruction_id)
"""


def instruction_evict(spark: SparkSession, base_dir: str) -> DataFrame:
    store = read_table(spark, base_dir, "instruction_store")
    return evict(store, eviction_list(read_table(spark, base_dir, "acks")))


def _canonical_inst(inst) -> F.Column:
    """Comparable form of a decoded instruction (maps as sorted entry lists)."""
    return F.struct(
        inst["instruction_id"], inst["instruction_type"], inst["priority"], inst["effective_at"],
        inst["expires_at"], inst["mask_rules"], inst["route_blocks"],
        inst["include_routes"], inst["exclude_routes"], inst["http_methods"], inst["checksum"],
        F.array_sort(F.map_entries(inst["headers"])).alias("headers"))


def instruction_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Serialise each readable stored instruction and read it back; ``equal`` checks the law."""
    latest = ins.latest_store_rows(read_table(spark, base_dir, "instruction_store")).where(F.col("inst").isNotNull())
    again = ins.with_stored_value(latest.withColumn("_text", ins.serialize_instruction(F.col("inst"))), "_text", "_again")
    return again.select("client_id", "instruction_id",
                        F.coalesce(_canonical_inst(F.col("inst")) == _canonical_inst(F.col("_again")),
                                   F.lit(False)).alias("equal"))


def current_connections(connections: DataFrame) -> DataFrame:
    """Newest connection row per client (identical repeats count once)."""
    cols = ["channel_type", "poll_url", "poll_interval_seconds", "created_at", "connected_at"]
    newest = (connections.groupBy("client_id")
              .agg(F.max_by(F.struct(*cols), F.struct("created_at", "token", "connected_at")).alias("_r")))
    return newest.select("client_id", *[F.col("_r." + c).alias(c) for c in cols])


# Reference SQL (DuckDB dialect) of the current connection; rows with the same
# newest created_at are told apart by the greatest token.
CURRENT_CONNECTION_SQL = """
SELECT client_id, channel_type, poll_url, poll_interval_seconds, created_at, connected_at
FROM connections
QUALIFY row_number() OVER (PARTITION BY client_id
                           ORDER BY created_at DESC, token DESC, connected_at DESC NULLS LAST) = 1
"""


def current_connection(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_connections(read_table(spark, base_dir, "connections"))


def connection_snapshot(spark: SparkSession, base_dir: str, snapshot_path: str | None = None) -> DataFrame:
    """Current connection per client, replacing the snapshot table whole (never appending).

    Without ``snapshot_path`` the table is written to a new folder of this run.
    """
    current = current_connection(spark, base_dir)
    if snapshot_path is None:
        snapshot_path = f"{output_root(spark, 'connection-snapshot')}/connections"
    current.write.mode("overwrite").parquet(snapshot_path)
    return spark.read.parquet(snapshot_path)

