"""Message units from the delivery table.

A delivery on the ``push`` channel carries one envelope; a ``poll`` delivery
carries an object whose ``instructions`` list holds envelopes.  Each envelope
is a *message unit* keyed by ``(delivery_id, pos)``: ``pos`` is 0 for a push
delivery and the list index inside a poll delivery.  A unit that is not a
JSON object is kept and marked ``malformed`` so that it can be quarantined.

JSON is parsed strictly (no single quotes, no NaN/Infinity literals), values
are read as text and re-encoded nested values keep their key order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maskspark.functions.jsontext import listed_instructions, object_fields

# Field names of a signed envelope, in their documented order.
ENVELOPE_TEXT_FIELDS = ("protocol_version", "message_id", "message_type", "client_id",
                        "nonce", "hmac_sha256")
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
               "allowUnquotedControlChars": "false", "mode": "PERMISSIVE"}
_MAP = "map<string,string>"
# Levels of nesting and digits of a number up to which Spark's JSON reader goes.
READER_LIMIT = 1_000


def json_object_map(text) -> Column:
    """Parse text as a JSON object into map<string,string>; null when it is not one.

    Of a repeated key the last value counts.
    """
    c = F.col(text) if isinstance(text, str) else text
    # Read as the only item of a list, text behind the object is an error instead of being left unread.
    items = F.from_json(F.concat(F.lit("["), c, F.lit("]")), f"array<{_MAP}>", STRICT_JSON)
    return F.map_from_entries(F.map_entries(F.when(F.size(items) == 1, F.get(items, F.lit(0)))))


def whole_object_map(text) -> Column:
    """As :func:`json_object_map` for text from outside, of which nothing may follow the object."""
    c = F.col(text) if isinstance(text, str) else text
    # Only a list end behind an object can end the list around the text early; such texts must be valid as a field, too.
    as_field = F.from_json(F.concat(F.lit('{"k":'), c, F.lit("}")), "k string", STRICT_JSON)["k"].isNotNull()
    return F.when(~F.regexp_like(c, F.lit(r"\}\s*\]")) | as_field, json_object_map(c))


def with_unit_fields(units: DataFrame) -> DataFrame:
    """Add ``fields``: the unit's fields as map<string,string>, null when ``unit`` is not a JSON object.

    Spark's reader refuses objects nested over 1,000 levels deep and numbers of over
    1,000 digits.  Texts long enough for that which it refuses are read in Python.
    """
    read = units.withColumn("_read", whole_object_map("unit"))
    refused = F.when(F.col("_read").isNull() & (F.length("unit") > READER_LIMIT), F.col("unit"))
    return read.withColumn("fields", F.coalesce("_read", object_fields(refused))).drop("_read")


def is_json_object(text) -> Column:
    c = F.col(text) if isinstance(text, str) else text
    return json_object_map(c).isNotNull()


def poll_items(raw) -> Column:
    """The ``instructions`` list of a poll delivery as array<struct<text, is_object>>.

    Null when the raw text is not an object or the field is not a list.  Texts
    that cannot be read as a variant, such as those with a repeated key, do not show
    which items are text that looks like an object; they are read in Python.
    """
    c = F.col(raw) if isinstance(raw, str) else raw
    variant = F.try_parse_json(c)
    listed = F.when(variant.isNotNull(), F.try_element_at(whole_object_map(c), F.lit("instructions")))
    quoted = F.schema_of_variant(F.try_variant_get(variant, "$.instructions", "variant")) == "STRING"
    native = F.when(~F.coalesce(quoted, F.lit(False)), F.zip_with(
        F.from_json(listed, "array<string>", STRICT_JSON), json_items(listed),
        lambda text, item: F.struct(text.alias("text"), is_json_object(item).alias("is_object"))))
    return F.coalesce(native, listed_instructions(F.when(variant.isNull(), c)))


def json_items(text: Column) -> Column:
    """Items of a JSON list as array<string>, each judged on its own; null when the text is not a list.

    An item that is itself text keeps its quotes, so that text which looks like an object is not taken for one.
    """
    plain = F.from_json(text, "array<string>", STRICT_JSON)
    typed = F.try_variant_get(F.try_parse_json(text), "$", "array<variant>")
    return F.when(F.startswith(F.ltrim(text), F.lit("[")), F.when(typed.isNull(), plain).otherwise(F.zip_with(
        plain, typed, lambda p, v: F.when(F.schema_of_variant(v) == "STRING", F.to_json(v)).otherwise(p))))


def message_units(envelopes: DataFrame) -> DataFrame:
    """One row per message unit.

    Columns: delivery_id, pos, received_at, channel, unit (JSON text), fields
    (its parsed fields), malformed.  Poll deliveries whose list is missing or
    unreadable yield no unit.
    """
    base = envelopes.select("delivery_id", "received_at", "channel", "raw")
    push = (base.where(F.col("channel") != "poll")
            .select("delivery_id", F.lit(0).alias("pos"), "received_at", "channel", F.col("raw").alias("unit"), F.lit(True).alias("_object")))
    poll = (base.where(F.col("channel") == "poll")
            .select("delivery_id", "received_at", "channel", F.posexplode(poll_items("raw")).alias("pos", "item"))
            .select("delivery_id", F.col("pos").cast("int").alias("pos"), "received_at", "channel",
                    F.col("item.text").alias("unit"), F.coalesce(F.col("item.is_object"), F.lit(False)).alias("_object")))
    units = with_unit_fields(push.unionByName(poll))
    # A text item of a list can look like an object.
    return units.withColumn("malformed", ~F.col("_object") | F.col("fields").isNull()).drop("_object")


def php_int(text) -> Column:
    """Integer read from text like a loose integer cast.

    Leading white space, an optional sign and the leading digits; no digits
    gives 0 and values beyond 64 bits saturate.
    """
    c = F.col(text) if isinstance(text, str) else text
    digits = F.regexp_extract(c, r"^\s*([+-]?[0-9]+)", 1)
    parsed = digits.try_cast("bigint")
    saturated = F.when(F.startswith(digits, F.lit("-")), F.lit(-9223372036854775808)).otherwise(
        F.lit(9223372036854775807))
    return (F.when(c.isNull() | (digits == ""), F.lit(0).cast("bigint"))
            .when(parsed.isNull(), saturated.cast("bigint"))
            .otherwise(parsed))


def decode_envelope(units: DataFrame) -> DataFrame:
    """Envelope fields with defaults for missing ones.

    Text fields missing or null give ''; ``issued_at`` is a JSON integer or
    numeric text read by :func:`php_int` (missing gives 0); ``payload`` is the
    payload re-encoded as compact JSON in received key order ('[]' if missing).
    Malformed units keep null fields.
    """
    cols = [F.when(~F.col("malformed"), F.coalesce(F.try_element_at(F.col("fields"), F.lit(name)), F.lit(""))).alias(name)
            for name in ENVELOPE_TEXT_FIELDS]
    issued = F.when(~F.col("malformed"), php_int(F.try_element_at(F.col("fields"), F.lit("issued_at"))))
    payload = F.when(~F.col("malformed"),
                     F.coalesce(F.try_element_at(F.col("fields"), F.lit("payload")), F.lit("[]")))
    return units.select("delivery_id", "pos", "received_at", *cols,
                        issued.alias("issued_at"), payload.alias("payload"), "malformed")
