"""Audit of what masking leaves visible.

Masking walks documents with fixed rules: a matched container is walked,
not masked, list items are keyed by their index, and containers deeper than
the depth limit are kept as they are.  A value that a rule names can
therefore still go out in clear text.  :func:`pii_leak_audit` lists those
values so that rule owners can fix their rules:

* ``below_depth_limit``              a rule matches the value's key but the
                                     value sits deeper than the walk reaches;
* ``list_scalar_under_matched_key``  a rule matches a list's key, the list
                                     is walked and its scalar items (keyed
                                     ``0``, ``1``, ...) match no rule;
* ``fail_open_body``                 a replayed response body that could not
                                     be re-encoded and went out unmasked.

Profiles are audited with each client's rules at the time of the store dump
(as the masking job applies them); request bodies with the rules in force at
each request (as the replay applies them).  The report carries a short
SHA-256 prefix of each visible value, never the value itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskspark.functions.jsonmask import find_leaks_udf
from maskspark.plans.instruction_jobs import default_store_moment
from maskspark.plans.masking_jobs import PROFILE_JSON, PROFILE_KEEP, client_rules_at
from maskspark.plans.replay_jobs import failures_of, maskable, replay_frame
from maskspark.sources.tables import read_table

LEAK_COLUMNS = ["source", "record_id", "client_id", "kind", "path", "key", "instruction_id", "rule_id",
                "value_hash"]
FAIL_OPEN_BODY = "fail_open_body"


def _leak_rows(df: DataFrame, source: str, id_col: str, text: F.Column) -> DataFrame:
    """Explode the walker's findings of ``text`` against each row's ``rules_json``."""
    found = df.select(F.col(id_col).alias("record_id"), "client_id", "rules",
                      F.explode(find_leaks_udf(text, F.col("rules_json"))).alias("leak"))
    rule = F.get(F.col("rules"), F.col("leak.rank"))
    return found.select(F.lit(source).alias("source"), F.col("record_id").cast("bigint").alias("record_id"),
                        "client_id", F.col("leak.kind").alias("kind"), F.col("leak.path").alias("path"),
                        F.col("leak.key").alias("key"), rule["instruction_id"].alias("instruction_id"),
                        rule["rule_id"].alias("rule_id"), F.col("leak.value_hash").alias("value_hash"))


def profile_leaks(profiles: DataFrame, client_rules: DataFrame) -> DataFrame:
    """Leaks of profile rows: typed columns walked as one document, JSON text columns as their own."""
    typed = [c for c in profiles.columns if c not in PROFILE_KEEP and c not in PROFILE_JSON]
    rows = profiles.join(client_rules.select("client_id", "rules", "rules_json"), "client_id")
    parts = [_leak_rows(rows, "profiles", "profile_id", F.to_json(F.struct(*typed)))]
    for name in PROFILE_JSON:
        parts.append(_leak_rows(rows, f"profiles.{name}", "profile_id", F.col(name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def request_leaks(replayed: DataFrame) -> DataFrame:
    """Leaks of replayed JSON bodies and the bodies that failed open."""
    masked = replayed.where((F.col("outcome") == "applied") & maskable(F.col("content_type"))
                            & F.col("rules").isNotNull())
    walked = _leak_rows(masked, "requests.body", "request_id", F.col("body"))
    failed = failures_of(replayed).select(
        F.lit("requests.body").alias("source"), F.col("request_id").cast("bigint").alias("record_id"), "client_id",
        F.lit(FAIL_OPEN_BODY).alias("kind"), F.lit(None).cast("string").alias("path"),
        F.lit(None).cast("string").alias("key"), F.lit(None).cast("string").alias("instruction_id"),
        F.lit(None).cast("string").alias("rule_id"),
        F.substring(F.sha2(F.col("unmasked_body"), 256), 1, 16).alias("value_hash"))
    return walked.unionByName(failed)


def pii_leak_audit(spark: SparkSession, base_dir: str, as_of: int | None = None) -> DataFrame:
    """Values named by rules that masking leaves visible, in profiles and replayed bodies."""
    store = read_table(spark, base_dir, "instruction_store")
    if as_of is None:
        as_of = default_store_moment(store)
    profiles = profile_leaks(read_table(spark, base_dir, "profiles"), client_rules_at(store, as_of))
    return profiles.unionByName(request_leaks(replay_frame(spark, base_dir))).select(*LEAK_COLUMNS)
