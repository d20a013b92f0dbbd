"""Positions of pattern matches as column expressions, without leaving the JVM.

Matches are leftmost and do not overlap.  Positions count code points from 0 and
ends are exclusive.  Patterns are Java regular expressions; loops over groups in
them are possessive, because greedy ones can exhaust the stack on long texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements that one running sum goes through before the next level takes over.
_BLOCK = 128

SPAN_TYPE = "array<struct<start:int,end:int,value:string>>"


def _sums_before(values: Column) -> Column:
    """For each element, the sum of those before it; the work grows with the square of the length."""
    return F.slice(F.aggregate(values, F.array(F.lit(0)), lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x)),
                   F.lit(1), F.size(values))


def sums_before(values: Column) -> Column:
    """For each integer of an array, the sum of those before it, summed within blocks and then over the blocks."""
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / _BLOCK).cast("int")),
                         lambda b: F.slice(values, b * _BLOCK + 1, F.lit(_BLOCK)))
    totals = _sums_before(F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda acc, x: acc + x)))
    return (F.when(F.size(values) <= _BLOCK, _sums_before(values))
            .otherwise(F.flatten(F.zip_with(blocks, totals, lambda b, t: F.transform(_sums_before(b), lambda x: x + t)))))


def find_spans(text: Column, pattern: str, keep: Callable[[Column], Column] | None = None) -> Column:
    """Matches of ``pattern`` that satisfy ``keep``, as structs of start, end and value.

    A match that fails ``keep`` is dropped and not searched again.  Null text has no matches.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    lengths = F.zip_with(F.slice(between, F.lit(1), F.size(found)), found, lambda b, m: F.length(b) + F.length(m))
    ends = F.zip_with(sums_before(lengths), lengths, lambda before, own: before + own)
    spans = F.zip_with(ends, found, lambda e, m: F.struct((e - F.length(m)).alias("start"), e.alias("end"), m.alias("value")))
    if keep is not None:
        spans = F.filter(spans, lambda s: keep(s["value"]))
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(SPAN_TYPE))


def replace_matches(text: Column, pattern: str, marker: str, keep: Callable[[Column], Column] | None = None) -> Column:
    """The text with every match that satisfies ``keep`` replaced by ``marker``."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    wanted = keep or (lambda m: F.lit(True))
    pieces = F.zip_with(F.split(text, pattern, -1), found,
                        lambda b, m: F.concat(b, F.when(m.isNull(), "").when(wanted(m), marker).otherwise(m)))
    return F.when(text.rlike(pattern), F.array_join(pieces, "")).otherwise(text)


def list_spans(kinds: dict[str, Column]) -> Column:
    """All spans as ``kind:start:end``, by start and then in the order of ``kinds``, joined by commas."""
    def said(kind: str, order: int) -> Callable[[Column], Column]:
        return lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"),
                                  F.concat_ws(":", F.lit(kind), s["start"], s["end"]).alias("said"))

    ordered = [F.transform(spans, said(kind, n)) for n, (kind, spans) in enumerate(kinds.items())]
    return F.array_join(F.transform(F.array_sort(F.concat(*ordered)), lambda s: s["said"]), ",")
