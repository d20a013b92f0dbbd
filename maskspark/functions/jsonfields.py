"""What JSON texts hold, field by field: counts per path, values that masking changes, and addresses.

Each function reduces a whole document to a few short rows inside a vectorised
UDF, so that documents are never shuffled for these reports.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import pandas as pd
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from maskspark.functions.jsonmask import MAX_DEPTH, RuleSet, decode, mask_document, mask_text, php_text
from maskspark.functions.jsontext import Digits, scalars

_LONG = T.LongType()
FIELD_COUNTS = T.ArrayType(T.StructType([T.StructField("field", T.StringType()), T.StructField("sent", _LONG), T.StructField("masked", _LONG)]))
CHANGE_COUNTS = T.StructType([T.StructField("n_values", _LONG), T.StructField("n_changed", _LONG)])


def _container(text: str | None):
    try:
        return decode(text)
    except RecursionError:
        return None


def _rule_of(steps, rules: RuleSet | None) -> tuple | None:
    """The rule that masks the scalar at the end of these steps."""
    return rules.first_match(steps[-1].key) if rules is not None and len(steps) - 1 <= MAX_DEPTH else None


def field_counts(text: str | None, rules: RuleSet | None) -> list[dict]:
    """Non-null scalars of a JSON object or list per path, and how many of them ``rules`` mask.

    Paths join the keys by '.', with '*' for each list index.  A document that
    cannot be written again after masking is sent as it was: nothing of it counts as masked.
    """
    value = _container(text)
    if value is None:
        return []
    if rules is not None and mask_document(text, rules)[2]:
        rules = None
    found: dict[str, list[int]] = {}
    for steps, _ in scalars(value):
        counts = found.setdefault(".".join("*" if s.in_list else s.key for s in steps), [0, 0])
        counts[0] += 1
        counts[1] += _rule_of(steps, rules) is not None
    return [{"field": path.encode("utf-8", "replace").decode(), "sent": sent, "masked": masked} for path, (sent, masked) in found.items()]


def change_counts(text: str | None, rules: RuleSet | None) -> dict:
    """Non-null scalars of a JSON text, and how many of them read differently after masking.

    Text that is no JSON object or list is one value, which masking leaves alone.
    A document that cannot be written again is lost in the masked table: all its values change.
    """
    if text is None:
        return {"n_values": 0, "n_changed": 0}
    lost = rules is not None and mask_document(text, rules)[2]
    value = _container(text)
    if value is None:
        return {"n_values": 1, "n_changed": int(lost)}
    total = changed = 0
    for steps, scalar in scalars(value):
        total += 1
        rule = _rule_of(steps, rules)
        if lost or (rule is not None and mask_text(php_text(scalar), *rule[4:]) != php_text(scalar)):
            changed += 1
    return {"n_values": total, "n_changed": changed}


def addresses(text: str | None) -> list[str]:
    """Different string values with an '@' in a JSON text, at any depth; keys do not count."""
    try:
        value = json.loads(text or "", parse_int=Digits, parse_float=Digits)
    except (ValueError, RecursionError):
        return []
    found = {scalar: None for _, scalar in scalars(value) if type(scalar) is str and "@" in scalar}
    # Halves of surrogate pairs stand in no stored address.
    return [a for a in found if not any("\ud800" <= ch <= "\udfff" for ch in a)]


def _by_rules(count: Callable[[str | None, RuleSet | None], object], texts: pd.Series, rules_json: pd.Series) -> list:
    """``count`` for each text with the rule list beside it; equal lists are compiled once."""
    compiled: dict[str | None, RuleSet | None] = {None: None}
    out = []
    for text, rules in zip(texts, rules_json):
        if rules not in compiled:
            compiled[rules] = RuleSet(json.loads(rules))
        out.append(count(text, compiled[rules]))
    return out


@pandas_udf(FIELD_COUNTS)
def field_counts_udf(texts: pd.Series, rules_json: pd.Series) -> pd.Series:
    """Vectorised :func:`field_counts` with the rule list given per row as JSON text (null: no rules)."""
    return pd.Series(_by_rules(field_counts, texts, rules_json), dtype=object)


@pandas_udf(CHANGE_COUNTS)
def change_counts_udf(texts: pd.Series, rules_json: pd.Series) -> pd.DataFrame:
    """Vectorised :func:`change_counts` with the rule list given per row as JSON text (null: no rules)."""
    return pd.DataFrame(_by_rules(change_counts, texts, rules_json), columns=["n_values", "n_changed"])


@pandas_udf(T.ArrayType(T.StringType()))
def addresses_udf(texts: pd.Series) -> pd.Series:
    """Vectorised :func:`addresses`."""
    return texts.map(addresses)
