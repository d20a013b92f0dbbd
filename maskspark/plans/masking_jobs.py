"""Whole-table masking jobs over ``profiles``.

:func:`mask_profiles_table` masks every profile row with the rules its
client had in force at a moment: the rule list of each client is resolved
once from the store dump, joined to the rows by client (a small side that
adaptive execution broadcasts) and applied by one schema-driven projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskspark.functions.patterns import delimited_to_java
from maskspark.operators import instructions as ins
from maskspark.operators import masking, rules as rl
from maskspark.plans.instruction_jobs import default_store_moment
from maskspark.session import output_root, stage
from maskspark.sources.tables import read_table

PROFILE_KEEP = ("profile_id", "client_id", "updated_at")
PROFILE_JSON = ("extra_json",)

# Fixed rule list of the nested-column demonstration job, in scan order:
# (key or pattern, match type, strategy).
NESTED_DEMO_RULES = [
    ("email", "exact", "email_domain_only"),
    ("phone", "exact", "last4_only"),
    ("address", "exact", "full_redact"),
    ("0", "exact", "full_redact"),
]
# The JSON-text demonstration adds two rules after the nested ones.
JSON_DEMO_EXTRA_RULES = [
    ("secret", "exact", "full_redact"),
    ("/^credit_|card/", "regex", "partial_last4"),
]


def literal_rules(spec: list[tuple[str, str, str]], mask_char: str = "X", separator: str = "-"):
    """Rule array column and its JSON text from (key-or-pattern, match type, strategy) triples."""
    entries = []
    for rank, (key, match_type, strategy) in enumerate(spec):
        pattern = key if match_type == "regex" else None
        entries.append(F.struct(
            F.lit(0).alias("priority"), F.lit("").alias("instruction_id"), F.lit(rank).alias("rule_pos"),
            F.lit(f"rule-{rank}").alias("rule_id"), F.lit("" if pattern else key).alias("key"),
            F.lit(match_type).alias("match_type"), F.lit(strategy).alias("mask_strategy"),
            F.lit(pattern).cast("string").alias("pattern"), F.lit(mask_char).alias("mask_char"),
            F.lit(separator).alias("separator"),
            F.lit(delimited_to_java(pattern) if pattern else None).cast("string").alias("java_regex"),
            F.lit(rank).alias("rank")))
    arr = F.array(*entries)
    return arr, rl.rules_json(arr)


def client_rules_at(store: DataFrame, as_of: int) -> DataFrame:
    """Rules per client that can mask something at ``as_of``, in scanning order: client_id, rules, rules_json."""
    active = stage(ins.active_at(store, as_of))
    resolved = rl.resolve(active, ["client_id"], with_shadowed=False)
    return stage(resolved.withColumn("rules_json", rl.rules_json(F.col("rules"))))


def mask_profiles(profiles: DataFrame, client_rules: DataFrame, profile: str = "code") -> DataFrame:
    """Mask profile rows with their client's rule list (rows of clients without rules are copied)."""
    names = masking.static_keys(profiles.schema)
    rules_tbl, static = masking.with_static_matches(client_rules, names)
    joined = profiles.join(rules_tbl, "client_id", "left")
    joined = joined.select(*profiles.columns, "rules", "rules_json", *static.values())
    return masking.mask_rows(joined, "rules", "rules_json", static, profile,
                             keep=PROFILE_KEEP, json_columns=PROFILE_JSON)


def mask_profiles_table(spark: SparkSession, base_dir: str, as_of: int | None = None,
                        output_path: str | None = None, profile: str = "code") -> DataFrame:
    """Whole masking job: every profile row masked with its client's rules at ``as_of``.

    ``as_of`` defaults to the time of the store dump.  The masked table is
    written to ``output_path`` (replacing an earlier output; a new folder of
    this run when not given) and read back; the source table is never
    modified.
    """
    store = read_table(spark, base_dir, "instruction_store")
    if as_of is None:
        as_of = default_store_moment(store)
    masked = mask_profiles(read_table(spark, base_dir, "profiles"), client_rules_at(store, as_of), profile)
    if output_path is None:
        output_path = f"{output_root(spark, 'masked-profiles')}/profiles"
    masked.write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def mask_published_profile(spark: SparkSession, base_dir: str, as_of: int | None = None) -> DataFrame:
    """The masking job with the published strategy variants, card, e-mail and phone columns."""
    return (mask_profiles_table(spark, base_dir, as_of, profile="published")
            .select("profile_id", "card_number", "email", "phone"))


def _with_literal_rules(df: DataFrame, spec) -> tuple[DataFrame, dict]:
    arr, js = literal_rules(spec)
    names = masking.static_keys(df.schema)
    return masking.with_static_matches(df.withColumn("rules", arr).withColumn("rules_json", js), names)


def mask_nested_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """One fixed rule list applied through struct, list and map columns."""
    cols = ["profile_id", "address", "contacts", "tags", "attrs"]
    df = read_table(spark, base_dir, "profiles").select(*cols)
    joined, static = _with_literal_rules(df, NESTED_DEMO_RULES)
    return masking.mask_rows(joined, "rules", "rules_json", static, keep=("profile_id",))


def mask_json_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The JSON text column masked by key rules through nested objects and lists."""
    df = read_table(spark, base_dir, "profiles").select("profile_id", "extra_json")
    arr, js = literal_rules(NESTED_DEMO_RULES + JSON_DEMO_EXTRA_RULES)
    from maskspark.functions.jsonmask import mask_json_udf
    return df.select("profile_id", mask_json_udf(F.col("extra_json"), js)["text"].alias("extra_json"))
