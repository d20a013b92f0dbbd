"""Rule resolution: which rules apply, in which order, to which keys and routes.

Masking scans one ordered rule list per client: the mask rules of the
instructions in force, concatenated by ascending priority (ties by
instruction id) and kept in list order inside an instruction.  The first
matching rule wins.  Route blocks are scanned in the same order; injected
headers are merged so that the largest (priority, instruction id) wins.

The resolved list of a client is carried as one array column.  Joining that
small per-client (or per-epoch) row to the data and evaluating the first
match with higher-order functions keeps the work inside the JVM and never
materialises (row, rule) pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maskspark.functions.patterns import compiles, java_regex_of_delimited, java_regex_of_glob, problem_of_delimited
from maskspark.operators import instructions as ins

RULE_FIELDS = ins.MASK_RULE_FIELDS


def with_rule_regex(rules: DataFrame) -> DataFrame:
    """Add ``java_regex``: the compiled form of usable regex rules (null otherwise).

    Patterns are translated once per distinct value and joined back, so the
    Python helper runs on a handful of rows however large the rule table is.
    """
    patterns = (rules.where(F.col("match_type") == "regex").select("pattern").distinct()
                .where(F.col("pattern").isNotNull())
                .withColumn("java_regex", java_regex_of_delimited(F.col("pattern")))
                .withColumn("java_regex", F.when(compiles(F.col("java_regex")), F.col("java_regex")))
                .withColumn("pattern_problem", problem_of_delimited(F.col("pattern"))))
    out = rules.join(patterns, (rules["match_type"] == "regex") & (rules["pattern"] == patterns["pattern"]), "left")
    return out.drop(patterns["pattern"])


def rule_matches(rule: Column, key: Column) -> Column:
    """True when a resolved rule (struct with match_type, key, java_regex) matches a key."""
    exact = (rule["match_type"] == "exact") & (rule["key"] == key)
    regex = (rule["match_type"] == "regex") & rule["java_regex"].isNotNull() & F.coalesce(
        F.regexp_like(key, rule["java_regex"]), F.lit(False))
    return F.coalesce(exact, F.lit(False)) | regex


def first_match(rules: Column, key: Column) -> Column:
    """First rule of an ordered rule array that matches ``key`` (null if none)."""
    return F.get(F.filter(rules, lambda r: rule_matches(r, key)), 0)


def stored_rules(store: DataFrame) -> DataFrame:
    """Every mask rule of the latest readable stored value per (client, instruction)."""
    latest = ins.latest_store_rows(store).where(F.col("inst").isNotNull())
    return (latest.select("client_id", "instruction_id", F.col("inst.priority").alias("priority"),
                          F.posexplode("inst.mask_rules").alias("rule_pos", "r"))
            .where(F.col("r").isNotNull())
            .select("client_id", "instruction_id", "priority", F.col("rule_pos").cast("int").alias("rule_pos"),
                    *[F.col("r." + f).alias(f) for f in RULE_FIELDS]))


def matcher(match_type: Column, key: Column, pattern: Column) -> Column:
    """What a rule matches: rules with equal matchers match the same keys; all that match no key are equal."""
    regex = match_type == "regex"
    return F.struct(F.when(regex | (match_type == "exact"), match_type).alias("kind"),
                    F.when(regex, pattern).when(match_type == "exact", key).alias("text"))


def resolve(active: DataFrame, group_keys: list[str], with_shadowed: bool = True) -> DataFrame:
    """Resolved rule array per group from active instruction rows (with ``inst``).

    Output: group keys, ``rules`` = array of rule structs ordered by
    (priority, instruction_id, rule position) with a 0-based ``rank``.
    A rule behind another one with the same matcher never masks anything;
    without these shadowed rules the list is as long as there are different
    matchers, however many instructions are in force.
    """
    exploded = (active.select(*group_keys, "instruction_id", F.col("inst.priority").alias("priority"),
                              F.posexplode("inst.mask_rules").alias("rule_pos", "r"))
                .where(F.col("r").isNotNull())
                .select(*group_keys, "instruction_id", "priority", F.col("rule_pos").cast("int").alias("rule_pos"),
                        *[F.col("r." + f).alias(f) for f in RULE_FIELDS]))
    exploded = with_rule_regex(exploded)
    entry = F.struct("priority", "instruction_id", "rule_pos", *RULE_FIELDS, "java_regex")
    entries = exploded.select(*group_keys, matcher(F.col("match_type"), F.col("key"), F.col("pattern")).alias("_matcher"), entry.alias("_entry"))
    if not with_shadowed:
        entries = entries.groupBy(*group_keys, "_matcher").agg(F.min("_entry").alias("_entry"))
    grouped = entries.groupBy(*group_keys).agg(F.array_sort(F.collect_list("_entry")).alias("_rules"))
    ranked = F.transform("_rules", lambda r, i: r.withField("rank", i))
    return grouped.select(*group_keys, ranked.alias("rules"))


def rules_json(rules: Column) -> Column:
    """JSON text of a resolved rule array, as handed to the JSON walker."""
    return F.to_json(F.transform(rules, lambda r: F.struct(
        r["rule_id"].alias("rule_id"), r["key"].alias("key"), r["match_type"].alias("match_type"),
        r["mask_strategy"].alias("mask_strategy"), r["pattern"].alias("pattern"),
        r["mask_char"].alias("mask_char"), r["separator"].alias("separator"))),
        {"ignoreNullFields": "false"})


def route_list(active: DataFrame, group_keys: list[str]) -> DataFrame:
    """Ordered blocked-route array per group from active instruction rows.

    Entries are ordered by (priority, instruction_id, block position, route
    position) and carry the upper-cased method (missing means GET) and the
    anchored regex of the path glob with leading '/' removed.
    """
    blocks = (active.select(*group_keys, "instruction_id", F.col("inst.priority").alias("priority"),
                            F.posexplode("inst.route_blocks").alias("block_pos", "b"))
              .select(*group_keys, "instruction_id", "priority", "block_pos",
                      F.col("b.response_status").alias("response_status"),
                      F.posexplode("b.blocked_routes").alias("route_pos", "rt")))
    blocks = (blocks.withColumn("method_u", F.upper(F.coalesce(F.col("rt.method"), F.lit("GET"))))
              .withColumn("glob", F.regexp_replace(F.coalesce(F.col("rt.path"), F.lit("")), "^/+", "")))
    globs = blocks.select("glob").distinct().withColumn("path_regex", java_regex_of_glob(F.col("glob")))
    globs = globs.withColumn("path_regex", F.when(compiles(F.col("path_regex")), F.col("path_regex")))
    blocks = blocks.join(globs, "glob", "left")
    entry = F.struct("priority", "instruction_id", "block_pos", "route_pos", "method_u", "path_regex",
                     "response_status", F.coalesce("rt.path", F.lit("")).alias("path"))
    return blocks.groupBy(*group_keys).agg(F.array_sort(F.collect_list(entry)).alias("routes"))


def matching_routes(routes: Column, method: Column, path: Column) -> Column:
    """Blocked routes that match the request method and path, in their order."""
    m = F.upper(method)
    p = F.regexp_replace(path, "^/+", "")
    return F.filter(routes, lambda r: (r["method_u"] == m) & F.coalesce(
        F.regexp_like(p, r["path_regex"]), F.lit(False)))


def first_route(routes: Column, method: Column, path: Column) -> Column:
    """First blocked route matching the request method and path (null if none)."""
    return F.get(matching_routes(routes, method, path), 0)


def header_entries(active: DataFrame, group_keys: list[str]) -> DataFrame:
    """Merged injected headers per group and exact name: largest (priority, id) wins."""
    ent = active.select(*group_keys, "instruction_id", F.col("inst.priority").alias("priority"),
                        F.posexplode("inst.headers").alias("position", "name", "value"))
    return (ent.groupBy(*group_keys, "name")
            .agg(F.max_by(F.struct("value", "instruction_id", "priority", "position"),
                          F.struct("priority", "instruction_id")).alias("_w"))
            .select(*group_keys, "name", F.col("_w.value").alias("value"), F.col("_w.instruction_id").alias("instruction_id"),
                    F.col("_w.priority").alias("priority"), F.col("_w.position").alias("position")))


def header_map(active: DataFrame, group_keys: list[str]) -> DataFrame:
    """Header map per group to set on responses, one name per case-folded name.

    Names that differ only in case keep the one from the larger
    (priority, instruction_id), within one instruction the last one listed.
    """
    merged = header_entries(active, group_keys)
    folded = (merged.groupBy(*group_keys, F.lower("name").alias("_lname"))
              .agg(F.max_by(F.struct("name", "value"), F.struct("priority", "instruction_id", "position")).alias("_h")))
    return (folded.groupBy(*group_keys)
            .agg(F.map_from_entries(F.collect_list(F.struct(F.col("_h.name"), F.col("_h.value")))).alias("inject")))


def apply_headers(headers: Column, inject: Column) -> Column:
    """Request headers with injected ones set over them (names compared ignoring case)."""
    names = F.transform(F.map_keys(F.coalesce(inject, F.create_map().cast("map<string,string>"))),
                        lambda k: F.lower(k))
    kept = F.map_filter(headers, lambda k, v: ~F.array_contains(names, F.lower(k)))
    return F.when(inject.isNull(), headers).otherwise(F.map_concat(kept, inject))
