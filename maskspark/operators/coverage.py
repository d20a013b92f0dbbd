"""Where personal data lies in typed and JSON columns, and which of it masking covers.

The walk is the one of :mod:`maskspark.operators.masking`, but to any depth, and
it labels each text value with its path instead of changing it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from maskspark.functions.jsonmask import text_values_udf
from maskspark.operators.masking import MAX_DEPTH, static_keys, with_static_matches
from maskspark.operators.rules import first_match

_VALUES = "array<struct<path:string,text:string,masked:boolean>>"


class TextWalker:
    """Builds the array of labelled text values of a typed column."""

    def __init__(self, rules_col: str, static: dict[str, str]):
        self.rules, self.static = F.col(rules_col), static

    def values(self, value: Column, dt: T.DataType, path: Column, rule: Column, depth: int) -> Column:
        """Text values below one value, which lies at ``path`` under a key whose first matching rule is ``rule``."""
        if isinstance(dt, T.StringType):
            masked = rule.isNotNull() if depth <= MAX_DEPTH + 1 else F.lit(False)
            return F.when(value.isNotNull(), F.array(F.struct(path.alias("path"), value.alias("text"), masked.alias("masked"))))
        if isinstance(dt, T.StructType):
            parts = [self.values(value[f.name], f.dataType, F.concat(path, F.lit("." + f.name)), F.col(self.static[f.name])
                                 if f.name in self.static else first_match(self.rules, F.lit(f.name)), depth + 1) for f in dt.fields]
            return F.flatten(F.filter(F.array(*parts), lambda a: a.isNotNull())) if parts else F.lit(None).cast(_VALUES)
        if isinstance(dt, T.ArrayType):
            found = F.transform(value, lambda x, i: self.values(x, dt.elementType, F.concat(path, F.lit(".*")),
                                                                first_match(self.rules, i.cast("string")), depth + 1))
            return F.flatten(F.filter(found, lambda a: a.isNotNull()))
        if isinstance(dt, T.MapType):
            found = F.transform(F.map_entries(value), lambda e: self.values(
                e["value"], dt.valueType, F.concat(path, F.lit("."), e["key"].cast("string")),
                first_match(self.rules, e["key"].cast("string")), depth + 1))
            return F.flatten(F.filter(found, lambda a: a.isNotNull()))
        return F.lit(None).cast(_VALUES)


def text_values(rows: DataFrame, client_rules: DataFrame, keep: tuple[str, ...], json_columns: tuple[str, ...]) -> DataFrame:
    """One row for each text value of ``rows``: client_id, path, text, masked.

    ``client_rules`` has client_id, rules and rules_json; values of clients
    without rules are not masked.  Columns in ``keep`` are never masked, and
    client_id is not looked at.
    """
    rules, static = with_static_matches(client_rules, static_keys(rows.schema))
    joined = rows.join(rules, "client_id", "left").select(*rows.columns, "rules", "rules_json", *static.values())
    walker = TextWalker("rules", static)
    parts = []
    for f in rows.schema.fields:
        if f.name in json_columns:
            below = F.transform(text_values_udf(F.col(f.name), F.col("rules_json")), lambda v: F.struct(
                F.concat_ws(".", F.lit(f.name), F.nullif(v["path"], F.lit(""))).alias("path"), v["text"].alias("text"), v["masked"].alias("masked")))
            parts.append(below)
        elif f.name != "client_id":
            rule = F.lit(None) if f.name in keep else F.col(static[f.name])
            parts.append(walker.values(F.col(f.name), f.dataType, F.lit(f.name), rule, 1))
    empty = F.array().cast(_VALUES)
    found = reduce(F.concat, [F.coalesce(p, empty) for p in parts], empty)
    return joined.select("client_id", F.explode(found).alias("v")).select("client_id", "v.*")


def personal_kind(text: Column) -> Column:
    """``email``, ``card`` or null for a text, whatever ASCII white space surrounds it."""
    bare = F.regexp_replace(text, r"^[ \t-\r]+|[ \t-\r]+$", "")
    digits = F.translate(bare, " -", "")
    return (F.when(F.regexp_like(bare, F.lit(r"^[^\s@]+@[^\s@]*\.[^\s@]*\z")), F.lit("email"))
            .when(F.regexp_like(digits, F.lit(r"^[0-9]{13,19}\z")), F.lit("card")))


def coverage_by_path(values: DataFrame) -> DataFrame:
    """E-mail addresses and card numbers per client, path and kind, and how many of them stay unmasked."""
    return (values.withColumn("kind", personal_kind(F.col("text"))).where(F.col("kind").isNotNull())
            .groupBy("client_id", "path", "kind")
            .agg(F.count("*").alias("found"), F.count_if(~F.col("masked")).alias("uncovered")))
