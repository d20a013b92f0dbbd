"""Schema-driven masking of typed columns.

A row is masked as a document: top-level columns, struct fields, map entries
and list items (keyed by their 0-based index as text) are keys.  For each
non-null scalar the first rule of the row's ordered rule list that matches
its key masks it; a matched struct, list or map is not masked but walked.
Containers deeper than :data:`MAX_DEPTH` are kept as they are.  Masked values
are text, so non-text scalars are rendered as text everywhere
(:func:`maskspark.functions.masks.php_text`).

Everything is one projection built from the schema at plan time: no join per
key, no explode, no Python.  Names known from the schema (columns, struct
fields) are matched once per rule list in the small rules table; only data
keys (map keys, list indexes) are matched per row.  JSON text columns go to
the JSON walker.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from maskspark.functions import masks
from maskspark.functions.jsonmask import mask_json_published_udf, mask_json_udf
from maskspark.operators.rules import first_match

MAX_DEPTH = 20


def static_keys(schema: T.StructType, depth: int = 0) -> set[str]:
    """Names that can be keys: column and struct field names, at any depth."""
    names: set[str] = set()

    def visit(dt: T.DataType, d: int):
        if d > MAX_DEPTH:
            return
        if isinstance(dt, T.StructType):
            for f in dt.fields:
                names.add(f.name)
                visit(f.dataType, d + 1)
        elif isinstance(dt, T.ArrayType):
            visit(dt.elementType, d + 1)
        elif isinstance(dt, T.MapType):
            visit(dt.valueType, d + 1)

    for f in schema.fields:
        names.add(f.name)
        visit(f.dataType, depth + 1)
    return names


def _fm_col(name: str) -> str:
    return "_fm_" + "".join(ch if ch.isalnum() else "_" for ch in name) + f"_{zlib.crc32(name.encode()) % 100_000}"


def with_static_matches(rules_df: DataFrame, names: set[str], rules_col: str = "rules") -> tuple[DataFrame, dict]:
    """Add the first matching rule for each static name to a small rules table."""
    mapping = {}
    for name in sorted(names):
        col = _fm_col(name)
        mapping[name] = col
        rules_df = rules_df.withColumn(col, first_match(F.col(rules_col), F.lit(name)))
    return rules_df, mapping


def _output_type(dt: T.DataType) -> T.DataType:
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, _output_type(f.dataType), True) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_output_type(dt.elementType), True)
    if isinstance(dt, T.MapType):
        return T.MapType(dt.keyType, _output_type(dt.valueType), True)
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType, T.DateType, T.BinaryType)):
        return dt
    return T.StringType()


class DocumentMasker:
    """Builds the masking projection for one schema and one rule-list column."""

    def __init__(self, rules_col: str, static: dict[str, str], profile: str = "code"):
        self.rules = F.col(rules_col)
        self.static = static
        self.profile = profile

    def _rule_for_static(self, name: str) -> Column:
        return F.col(self.static[name]) if name in self.static else first_match(self.rules, F.lit(name))

    def scalar(self, value: Column, dt: T.DataType, rule: Column) -> Column:
        if isinstance(dt, (T.TimestampType, T.TimestampNTZType, T.DateType, T.BinaryType)):
            return value
        text = masks.php_text(value, dt)
        masked = masks.apply_strategy(text, rule["mask_strategy"], rule["mask_char"], rule["separator"],
                                      self.profile)
        return F.when(rule.isNotNull() & value.isNotNull(), masked).otherwise(text)

    def value(self, value: Column, dt: T.DataType, rule: Column, depth: int) -> Column:
        """Mask one value found under a key whose first matching rule is ``rule``."""
        if isinstance(dt, (T.StructType, T.ArrayType, T.MapType)):
            return self.container(value, dt, depth)
        return self.scalar(value, dt, rule)

    def container(self, value: Column, dt: T.DataType, depth: int) -> Column:
        if depth > MAX_DEPTH:
            return value.cast(_output_type(dt)) if _output_type(dt) != dt else value
        if isinstance(dt, T.StructType):
            fields = [self.value(value[f.name], f.dataType, self._rule_for_static(f.name), depth + 1).alias(f.name)
                      for f in dt.fields]
            return F.when(value.isNotNull(), F.struct(*fields))
        if isinstance(dt, T.ArrayType):
            return F.transform(value, lambda x, i: self.value(
                x, dt.elementType, first_match(self.rules, i.cast("string")), depth + 1))
        if isinstance(dt, T.MapType):
            return F.transform_values(value, lambda k, v: self.value(
                v, dt.valueType, first_match(self.rules, k.cast("string")), depth + 1))
        return value


def mask_rows(df: DataFrame, rules_col: str, rules_json_col: str | None, static: dict[str, str],
              profile: str = "code", keep: tuple[str, ...] = (), json_columns: tuple[str, ...] = ()) -> DataFrame:
    """Mask every data column of ``df`` by the rule list in ``rules_col``.

    ``keep`` columns pass unchanged; ``json_columns`` hold JSON text and are
    masked by the JSON walker with ``rules_json_col``.  Returns the data
    columns only, in their original order.
    """
    masker = DocumentMasker(rules_col, static, profile)
    udf = mask_json_published_udf if profile == "published" else mask_json_udf
    out = []
    data_fields = [f for f in df.schema.fields if f.name not in (rules_col, rules_json_col) and f.name not in static.values()]
    for f in data_fields:
        c = F.col(f.name)
        if f.name in keep:
            out.append(c)
        elif f.name in json_columns and rules_json_col is not None:
            out.append(udf(c, F.col(rules_json_col))["text"].alias(f.name))
        else:
            out.append(masker.value(c, f.dataType, masker._rule_for_static(f.name), 1).alias(f.name))
    return df.select(*out)
