"""Runtime instructions: decoding, the keyed store, audit and lifecycle.

An instruction carries priority-ordered rules of three kinds:

* mask rules (key or regex match, strategy, mask character, separator),
* route blocks (method + glob path list, response status and body),
* injected response headers.

Two JSON forms exist: the *message* form inside a signed envelope (a
``rules`` list of typed rules, mask rules nested under
``config.key_patterns``) and the flattened *stored* form kept in the keyed
store (``mask_rules``, ``route_blocks``, ``inject_headers``).  Both decode to
the same struct so that every later step is form-independent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maskspark.sources.envelopes import json_items, json_object_map, php_int, whole_object_map

DEFAULT_PRIORITY = 100
_MAP = "map<string,string>"
MASK_RULE_FIELDS = ("rule_id", "key", "match_type", "mask_strategy", "pattern", "mask_char", "separator")
# Defaults of a mask rule's fields when they are missing.
MASK_RULE_DEFAULTS = {"rule_id": "", "key": "", "match_type": "exact", "mask_strategy": "full_redact",
                      "pattern": None, "mask_char": "X", "separator": "-"}
MASK_RULE_TYPE = ("struct<rule_id:string,key:string,match_type:string,mask_strategy:string,"
                  "pattern:string,mask_char:string,separator:string>")
# Methods that a message aims at when it names none.
MESSAGE_HTTP_METHODS = ("GET", "POST", "PUT", "PATCH", "DELETE")
ROUTE_BLOCK_TYPE = ("struct<blocked_routes:array<struct<method:string,path:string>>,"
                    "response_status:int,response_body:string>")


def _obj(text: Column) -> Column:
    return json_object_map(text)


def _obj_list(text: Column) -> Column:
    """JSON list text -> array<map<string,string>>; items that are not objects are null, so positions stay."""
    return F.transform(json_items(text), _obj)


def _get(m: Column, key: str) -> Column:
    return F.try_element_at(m, F.lit(key))


def _mask_rule(m: Column, inherited_rule_id: Column | None = None) -> Column:
    fields = []
    for name in MASK_RULE_FIELDS:
        v = _get(m, name)
        if name == "rule_id" and inherited_rule_id is not None:
            v = F.when(F.map_contains_key(m, F.lit(name)), F.coalesce(v, F.lit(""))).otherwise(inherited_rule_id)
        elif MASK_RULE_DEFAULTS[name] is not None:
            v = F.coalesce(v, F.lit(MASK_RULE_DEFAULTS[name]))
        fields.append(v.alias(name))
    return F.when(m.isNotNull(), F.struct(*fields))


def _route_block(m: Column) -> Column:
    routes = F.transform(F.filter(_obj_list(_get(m, "blocked_routes")), lambda r: r.isNotNull()),
                         lambda r: F.struct(_get(r, "method").alias("method"), _get(r, "path").alias("path")))
    status = F.when(_get(m, "response_status").isNotNull(), php_int(_get(m, "response_status")).try_cast("int"))
    return F.struct(F.coalesce(routes, F.array().cast("array<struct<method:string,path:string>>")).alias("blocked_routes"),
                    status.alias("response_status"),
                    _get(m, "response_body").alias("response_body"))


def _scalars(m: Column) -> list[Column]:
    return [
        F.coalesce(_get(m, "instruction_id"), F.lit("")).alias("instruction_id"),
        F.coalesce(_get(m, "instruction_type"), F.lit("")).alias("instruction_type"),
        F.when(_get(m, "priority").isNull(), F.lit(DEFAULT_PRIORITY))
         .otherwise(php_int(_get(m, "priority"))).try_cast("int").alias("priority"),
        F.when(_get(m, "effective_at").isNull(), F.lit(0).cast("bigint"))
         .otherwise(php_int(_get(m, "effective_at"))).alias("effective_at"),
        F.when(_get(m, "expires_at").isNull(), F.lit(0).cast("bigint"))
         .otherwise(php_int(_get(m, "expires_at"))).alias("expires_at"),
    ]


def _texts(m: Column, key: str, default: tuple[str, ...]) -> Column:
    items = F.from_json(_get(m, key), "array<string>")
    return F.coalesce(items, F.array(*[F.lit(d) for d in default]).cast("array<string>")).alias(key)


def _message_targets(m: Column) -> list[Column]:
    """Routes and methods that a message aims at, and its checksum."""
    targets = _obj(_get(m, "targets"))
    routes = _obj(_get(targets, "routes"))
    return [_texts(routes, "include", ("*",)).alias("include_routes"), _texts(routes, "exclude", ()).alias("exclude_routes"),
            _texts(targets, "http_methods", MESSAGE_HTTP_METHODS), F.coalesce(_get(m, "checksum"), F.lit("")).alias("checksum")]


def _stored_targets(m: Column) -> list[Column]:
    return [_texts(m, "include_routes", ("*",)), _texts(m, "exclude_routes", ()), _texts(m, "http_methods", ()),
            F.coalesce(_get(m, "rules_checksum"), _get(m, "checksum"), F.lit("")).alias("checksum")]


def _message_rules(m: Column) -> Column:
    """Typed rule list of a parsed message payload map."""
    return F.transform(_obj_list(_get(m, "rules")), lambda r: F.struct(
        F.coalesce(_get(r, "rule_type"), F.lit("")).alias("rule_type"),
        F.coalesce(_get(r, "rule_id"), F.lit("")).alias("rule_id"),
        _obj(_get(r, "config")).alias("config")))


def _message_instruction(m: Column, rules: Column) -> Column:
    mask_rules = F.flatten(F.transform(
        F.filter(rules, lambda r: r["rule_type"] == "pii_mask"),
        lambda r: F.coalesce(F.transform(_obj_list(_get(r["config"], "key_patterns")),
                                         lambda kp: _mask_rule(kp, r["rule_id"])),
                             F.array().cast(f"array<{MASK_RULE_TYPE}>"))))
    route_blocks = F.transform(
        F.filter(rules, lambda r: (r["rule_type"] == "route_block")),
        lambda r: _route_block(F.coalesce(r["config"], F.create_map().cast(_MAP))))
    header_maps = F.transform(F.filter(rules, lambda r: r["rule_type"] == "header_inject"),
                              lambda r: F.coalesce(_obj(_get(r["config"], "headers")), F.create_map().cast(_MAP)))
    headers = F.aggregate(header_maps, F.create_map().cast(_MAP), lambda acc, h: F.map_concat(acc, h))
    return F.when(m.isNotNull(), F.struct(
        *_scalars(m),
        F.coalesce(mask_rules, F.array().cast(f"array<{MASK_RULE_TYPE}>")).alias("mask_rules"),
        F.coalesce(route_blocks, F.array().cast(f"array<{ROUTE_BLOCK_TYPE}>")).alias("route_blocks"),
        F.coalesce(headers, F.create_map().cast(_MAP)).alias("headers"),
        *_message_targets(m)))


def decode_message_payload(payload: Column) -> Column:
    """Instruction struct from the payload of a ``runtime_instruction`` message.

    Over ``rules`` in list order: ``pii_mask`` adds each ``config.key_patterns``
    item as a mask rule (its own rule_id, else the enclosing rule's);
    ``route_block`` appends its config; ``header_inject`` merges
    ``config.headers`` with a later name replacing an earlier one exactly.
    As one expression the payload is parsed once per use; on tables prefer
    :func:`with_message_payload`, which parses it once per row.
    """
    m = _obj(payload)
    return _message_instruction(m, _message_rules(m))


def _computed_once(df: DataFrame, out: str, value: Column) -> DataFrame:
    """Add ``out`` = ``value`` as the output of a one-row generator.

    Filters and projections on a generated column stay above the generator,
    so the optimizer cannot copy the (costly) decode into every predicate and
    consumer that uses the column: it is evaluated once per row.
    """
    return df.withColumn(out, F.explode(F.array(value)))


def with_message_payload(df: DataFrame, payload: str, out: str = "inst") -> DataFrame:
    """Add ``out`` = :func:`decode_message_payload` of column ``payload``, parsing it once per row.

    The parsed map and the typed rule list are separate projections, which
    the optimizer keeps apart because each is used several times.
    """
    staged = df.withColumn("_pm_map", _obj(F.col(payload)))
    staged = staged.withColumn("_pm_rules", _message_rules(F.col("_pm_map")))
    return (_computed_once(staged, out, _message_instruction(F.col("_pm_map"), F.col("_pm_rules")))
            .drop("_pm_map", "_pm_rules"))


def _stored_instruction(m: Column, mask_items: Column, block_items: Column) -> Column:
    mask_rules = F.transform(mask_items, lambda r: _mask_rule(r))
    route_blocks = F.transform(block_items, _route_block)
    headers = _obj(_get(m, "inject_headers"))
    return F.when(m.isNotNull(), F.struct(
        *_scalars(m),
        F.coalesce(mask_rules, F.array().cast(f"array<{MASK_RULE_TYPE}>")).alias("mask_rules"),
        F.coalesce(route_blocks, F.array().cast(f"array<{ROUTE_BLOCK_TYPE}>")).alias("route_blocks"),
        F.coalesce(headers, F.create_map().cast(_MAP)).alias("headers"),
        *_stored_targets(m)))


def _stored_map(value: Column) -> Column:
    return whole_object_map(value)


def decode_stored_value(value: Column) -> Column:
    """Instruction struct from a stored JSON value; null when it is not an object.

    As one expression the value is parsed once per use; on tables prefer
    :func:`with_stored_value`.
    """
    m = _stored_map(value)
    return _stored_instruction(m, _obj_list(_get(m, "mask_rules")), _obj_list(_get(m, "route_blocks")))


def with_stored_value(df: DataFrame, value: str, out: str = "inst") -> DataFrame:
    """Add ``out`` = :func:`decode_stored_value` of column ``value``, parsing it once per row."""
    staged = df.withColumn("_sv_map", _stored_map(F.col(value)))
    staged = (staged.withColumn("_sv_mask", _obj_list(_get(F.col("_sv_map"), "mask_rules")))
              .withColumn("_sv_blocks", _obj_list(_get(F.col("_sv_map"), "route_blocks"))))
    return (_computed_once(staged, out, _stored_instruction(F.col("_sv_map"), F.col("_sv_mask"), F.col("_sv_blocks")))
            .drop("_sv_map", "_sv_mask", "_sv_blocks"))


# ---------------------------------------------------------------------------
# The keyed store dump
# ---------------------------------------------------------------------------

def latest_store_rows(store: DataFrame, as_of_seconds: Column | int | None = None) -> DataFrame:
    """Latest row per (client_id, instruction_id), optionally among rows written by ``as_of``.

    Identical repeated rows count once; rows written at the same instant keep
    the greatest value text.  Adds ``inst`` (decoded value or null).
    """
    rows = store.select("client_id", "instruction_id", "written_at", "value")
    if as_of_seconds is not None:
        rows = rows.where(F.col("written_at") <= F.timestamp_seconds(F.lit(as_of_seconds)))
    latest = (rows.groupBy("client_id", "instruction_id")
              .agg(F.max_by(F.struct("written_at", "value"), F.struct("written_at", "value")).alias("_r")))
    return with_stored_value(latest.select("client_id", "instruction_id", F.col("_r.written_at").alias("written_at"),
                                           F.col("_r.value").alias("value")), "value")


def store_versions(store: DataFrame) -> DataFrame:
    """Every stored version per (client_id, instruction_id) with the seconds it is in force.

    A version written at ``w`` answers reads at whole seconds ``t >= ceil(w)``
    until the next version of the pair takes over.  Columns: client_id,
    instruction_id, written_at, value, inst, from_sec, until_sec (exclusive,
    null for the newest version).
    """
    rows = (store.select("client_id", "instruction_id", "written_at", "value")
            .groupBy("client_id", "instruction_id", "written_at").agg(F.max("value").alias("value")))
    from maskspark.functions.timecols import epoch_seconds_ceil
    rows = rows.withColumn("from_sec", epoch_seconds_ceil("written_at"))
    w = Window.partitionBy("client_id", "instruction_id").orderBy("written_at")
    return with_stored_value(rows.withColumn("until_sec", F.lead("from_sec").over(w)), "value")


def version_mark() -> Column:
    """Hash of a stored version: versions of one instruction with the same text are the same."""
    return F.xxhash64("instruction_id", "value")


def active_intervals(store: DataFrame) -> DataFrame:
    """Seconds during which each stored instruction is in force, per version.

    ``[lo, hi]`` (inclusive whole seconds): the version answers reads and
    ``effective_at <= t <= expires_at``.  Unreadable versions yield nothing.
    Columns: client_id, instruction_id, mark, lo, hi, inst.
    """
    v = store_versions(store).where(F.col("inst").isNotNull())
    lo = F.greatest(F.col("from_sec"), F.col("inst.effective_at"))
    hi = F.least(F.coalesce(F.col("until_sec") - 1, F.col("inst.expires_at")), F.col("inst.expires_at"))
    return (v.select("client_id", "instruction_id", version_mark().alias("mark"), lo.alias("lo"), hi.alias("hi"), "inst")
            .where(F.col("lo") <= F.col("hi")))


def active_at(store: DataFrame, as_of_seconds: int) -> DataFrame:
    """Instructions in force per client at one moment (epoch seconds)."""
    latest = latest_store_rows(store, as_of_seconds).where(F.col("inst").isNotNull())
    t = F.lit(as_of_seconds).cast("bigint")
    return latest.where((F.col("inst.effective_at") <= t) & (t <= F.col("inst.expires_at")))


def stale_ids(store: DataFrame) -> DataFrame:
    latest = latest_store_rows(store)
    return (latest.where(F.col("inst").isNull())
            .select("client_id", "instruction_id",
                    F.when(F.col("value").isNull(), F.lit("missing")).otherwise(F.lit("unparsable")).alias("reason")))


def serialize_instruction(inst: Column) -> Column:
    """Stored JSON form of a decoded instruction."""
    return F.to_json(F.struct(
        inst["instruction_id"].alias("instruction_id"),
        inst["instruction_type"].alias("instruction_type"),
        inst["priority"].alias("priority"),
        inst["effective_at"].alias("effective_at"),
        inst["expires_at"].alias("expires_at"),
        inst["include_routes"].alias("include_routes"),
        inst["exclude_routes"].alias("exclude_routes"),
        inst["http_methods"].alias("http_methods"),
        inst["mask_rules"].alias("mask_rules"),
        inst["route_blocks"].alias("route_blocks"),
        inst["headers"].alias("inject_headers"),
        inst["checksum"].alias("rules_checksum"),
    ), {"ignoreNullFields": "false"})
