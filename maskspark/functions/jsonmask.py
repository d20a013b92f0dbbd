"""Masking of JSON text by key rules.

Bodies in a request log have no common shape (objects, lists, scalars,
invalid text, very deep nesting), so they are walked in Python inside a
vectorised UDF while Spark partitions and schedules the work.  Rules arrive
per row as the JSON text of an ordered rule list; equal rule lists are
compiled once per batch.

Walk semantics:

* only non-empty text that parses as a JSON object or list is masked,
  anything else passes through unchanged;
* containers at depth 0..20 are walked, deeper ones are kept as they are;
* object keys are keys; list items are keyed by their index as text;
* the first rule (in list order) matching a key masks a non-null scalar
  value; a matched container is not masked but walked;
* scalars are rendered as text first: true -> '1', false -> '', whole
  floats without '.0';
* output is compact JSON with '/' and non-ASCII characters unescaped, key
  order kept and empty objects written as ``[]``; a document that cannot be
  re-encoded (non-finite numbers, lone surrogates) is reported as failed.
"""

from __future__ import annotations

import hashlib
import json
import math

import pandas as pd
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from maskspark.functions.jsontext import scalars, write_json
from maskspark.functions.patterns import compile_delimited

MAX_DEPTH = 20
REDACTED = "[REDACTED]"
WHOLE_FROM, WHOLE_TO = 1e15, 1e17
PUBLISHED_CARD_PREFIX = "XXXX-XXXX-XXXX-"

MASK_RESULT_TYPE = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("masked", T.BooleanType()),
    T.StructField("failed", T.BooleanType()),
    T.StructField("hits", T.ArrayType(T.IntegerType())),
])


class _Unencodable(Exception):
    pass


def php_text(value) -> str:
    """Text of a decoded JSON scalar as masking sees it."""
    if value is True:
        return "1"
    if value is False:
        return ""
    if isinstance(value, float):
        return float_text(value)
    return str(value)


def float_text(x: float) -> str:
    if math.isnan(x) or math.isinf(x):
        return "NAN" if math.isnan(x) else ("INF" if x > 0 else "-INF")
    if x == int(x) and abs(x) < 1e15:
        return "-0" if (x == 0 and math.copysign(1.0, x) < 0) else str(int(x))
    return repr(x)


def _digits(s: str) -> str:
    return "".join(ch for ch in s if "0" <= ch <= "9")


def _lpad(s: str, width: int, pad: str) -> str:
    if len(s) >= width or not pad:
        return s
    need = width - len(s)
    return (pad * (need // len(pad) + 1))[:need] + s


def mask_text(s: str, strategy: str, mask_char: str, separator: str, profile: str = "code") -> str:
    """One strategy applied to text (the same results as the column expressions)."""
    if strategy == "partial_last4":
        d = _digits(s)
        if profile == "published":
            return d if len(d) < 4 else PUBLISHED_CARD_PREFIX + d[-4:]
        tail = d[-4:] if len(d) >= 4 else _lpad(d, 4, mask_char)
        return mask_char * 4 + separator + mask_char * 4 + separator + tail
    if strategy == "email_domain_only":
        at = s.find("@")
        if at < 0:
            return REDACTED if profile == "published" else "****"
        return "****" + s[at:]
    if strategy == "last4_only":
        d = _digits(s)
        if profile == "published":
            return "****" + d[-4:]
        return d if len(d) <= 4 else mask_char * (len(d) - 4) + d[-4:]
    if strategy == "hash_stable":
        return hashlib.sha256(s.encode("utf-8", "surrogatepass")).hexdigest()[:16]
    return REDACTED


class RuleSet:
    """An ordered rule list compiled for key lookups."""

    def __init__(self, rules: list[dict]):
        self.rules = []
        for pos, r in enumerate(rules or []):
            mt = r.get("match_type")
            rx = compile_delimited(r.get("pattern")) if mt == "regex" else None
            self.rules.append((pos, mt, r.get("key"), rx, r.get("mask_strategy"),
                               r.get("mask_char") if r.get("mask_char") is not None else "X",
                               r.get("separator") if r.get("separator") is not None else "-"))
        self._cache: dict[str, tuple | None] = {}

    def first_match(self, key: str):
        if key in self._cache:
            return self._cache[key]
        found = None
        for rule in self.rules:
            _, mt, rk, rx, *_ = rule
            if (mt == "exact" and rk == key) or (mt == "regex" and rx is not None and rx.search(key)):
                found = rule
                break
        self._cache[key] = found
        return found


def _reject_constant(name):
    raise ValueError(name)


def decode(text: str | None):
    """Decoded JSON container of text, or None when the text is not maskable."""
    if text is None or text == "":
        return None
    try:
        value = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return None
    if not isinstance(value, (dict, list)):
        return None
    return value


def walk(node, rules: RuleSet, depth: int, profile: str, hits: list[int]):
    if depth > MAX_DEPTH:
        return node
    if isinstance(node, dict):
        items = node.items()
        out = {}
    else:
        items = ((str(i), v) for i, v in enumerate(node))
        out = []
    for key, value in items:
        rule = rules.first_match(key)
        if isinstance(value, (dict, list)):
            new = walk(value, rules, depth + 1, profile, hits)
        elif rule is not None and value is not None:
            pos, _, _, _, strategy, mask_char, separator = rule
            new = mask_text(php_text(value), strategy, mask_char, separator, profile)
            hits.append(pos)
        else:
            new = value
        if isinstance(out, dict):
            out[key] = new
        else:
            out.append(new)
    return out


def encode(value) -> str:
    """Compact JSON, '/' and non-ASCII unescaped, {} as [], whole floats without '.0'."""
    text = write_json(value, _scalar_json, _quoted)
    try:
        text.encode("utf-8")
    except UnicodeEncodeError as exc:
        raise _Unencodable() from exc
    return text


def _quoted(text: str) -> str:
    return json.dumps(text, ensure_ascii=False)


def _scalar_json(value) -> str:
    if isinstance(value, bool) or value is None:
        return json.dumps(value)
    if isinstance(value, int):
        if -(2 ** 63) <= value < 2 ** 63:
            return str(value)
        try:
            value = float(value)
        except OverflowError as exc:
            raise _Unencodable() from exc
    if isinstance(value, float):
        if math.isnan(value) or math.isinf(value):
            raise _Unencodable()
        # Whole numbers are written out further than when they are cast to text.
        whole = WHOLE_FROM <= abs(value) < WHOLE_TO and value == int(value)
        return str(int(value)) if whole else float_text(value)
    return _quoted(value)


def mask_document(text: str | None, rules: RuleSet, profile: str = "code") -> tuple:
    """(text, masked, failed, hits) for one JSON text."""
    hits: list[int] = []
    try:
        value = decode(text)
        if value is None or not rules.rules:
            return text, False, False, []
        out = encode(walk(value, rules, 0, profile, hits))
    except (_Unencodable, RecursionError):
        return None, False, True, []
    return out, True, False, hits


def _mask_series(texts: pd.Series, rules_json: pd.Series, profile: str) -> pd.DataFrame:
    compiled: dict[str, RuleSet] = {}
    rows = []
    for text, rj in zip(texts, rules_json):
        if rj is None:
            rows.append((text, False, False, []))
            continue
        rs = compiled.get(rj)
        if rs is None:
            rs = compiled[rj] = RuleSet(json.loads(rj))
        rows.append(mask_document(text, rs, profile))
    return pd.DataFrame(rows, columns=["text", "masked", "failed", "hits"])


@pandas_udf(MASK_RESULT_TYPE)
def mask_json_udf(texts: pd.Series, rules_json: pd.Series) -> pd.DataFrame:
    """Mask JSON texts by the rule list given per row as JSON text."""
    return _mask_series(texts, rules_json, "code")


@pandas_udf(MASK_RESULT_TYPE)
def mask_json_published_udf(texts: pd.Series, rules_json: pd.Series) -> pd.DataFrame:
    """As :func:`mask_json_udf` with the published strategy variants."""
    return _mask_series(texts, rules_json, "published")


def walk_keys(text: str | None) -> list[str]:
    """Distinct keys met walking a maskable JSON text (object keys and list indexes); none when it is nested too deep."""
    try:
        value = decode(text)
    except RecursionError:
        return []
    if value is None:
        return []
    seen: dict[str, None] = {}

    def visit(node, depth):
        if depth > MAX_DEPTH:
            return
        items = node.items() if isinstance(node, dict) else ((str(i), v) for i, v in enumerate(node))
        for key, child in items:
            seen.setdefault(key, None)
            if isinstance(child, (dict, list)):
                visit(child, depth + 1)

    try:
        visit(value, 0)
    except RecursionError:
        return []
    return list(seen)


@pandas_udf(T.ArrayType(T.StringType()))
def json_keys_udf(texts: pd.Series) -> pd.Series:
    """Vectorised :func:`walk_keys`."""
    return texts.map(walk_keys)


LEAK_TYPE = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("value_hash", T.StringType()),
]))

BELOW_DEPTH_LIMIT = "below_depth_limit"
LIST_SCALAR_UNDER_MATCHED_KEY = "list_scalar_under_matched_key"


def _pointer_part(key: str) -> str:
    return key.replace("~", "~0").replace("/", "~1")


def _value_hash(value) -> str:
    return hashlib.sha256(php_text(value).encode("utf-8", "surrogatepass")).hexdigest()[:16]


def find_leaks(text: str | None, rules: RuleSet) -> list[tuple]:
    """Values a rule names that the walk of :func:`mask_document` leaves visible.

    Two kinds, each with the JSON-pointer path of the value, its key, the
    rank of the naming rule and a hash of the visible text (never the text):

    * ``below_depth_limit``: a non-null scalar whose own key matches a rule
      but which sits in a container deeper than the walk reaches;
    * ``list_scalar_under_matched_key``: a non-null scalar item of a list
      whose key matches a rule while the item's index matches none, so the
      list is walked but the item is kept.
    """
    try:
        value = decode(text)
    except RecursionError:
        return []
    if value is None or not rules.rules:
        return []
    found: list[tuple] = []
    for steps, scalar in scalars(value):
        key, in_list = steps[-1]
        below = len(steps) - 1 > MAX_DEPTH
        rule = rules.first_match(key)
        if rule is not None and not below:
            continue
        kind = BELOW_DEPTH_LIMIT if below else LIST_SCALAR_UNDER_MATCHED_KEY
        if rule is None and in_list and len(steps) > 1:
            rule = rules.first_match(steps[-2].key)
        if rule is not None:
            found.append((kind, "".join("/" + _pointer_part(s.key) for s in steps), key, rule[0], _value_hash(scalar)))
    return found


@pandas_udf(LEAK_TYPE)
def find_leaks_udf(texts: pd.Series, rules_json: pd.Series) -> pd.Series:
    """Vectorised :func:`find_leaks` with the rule list given per row as JSON text."""
    compiled: dict[str, RuleSet] = {}
    out = []
    for text, rj in zip(texts, rules_json):
        if rj is None:
            out.append([])
            continue
        rs = compiled.get(rj)
        if rs is None:
            rs = compiled[rj] = RuleSet(json.loads(rj))
        out.append([dict(zip(("kind", "path", "key", "rank", "value_hash"), leak)) for leak in find_leaks(text, rs)])
    return pd.Series(out)


TEXT_VALUE_TYPE = T.ArrayType(T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("masked", T.BooleanType()),
]))


def text_values(text: str | None, rules: RuleSet | None) -> list[dict]:
    """Every text scalar of a JSON text with its path and whether :func:`mask_document` masks it.

    The path joins the keys by '.', with '*' for each list index.  Text that is
    not masked at all, such as a broken document, is itself the only value and has
    an empty path.  Where the masked document cannot be written, none of its
    values stays visible.
    """
    if text is None:
        return []
    try:
        value = decode(text)
    except RecursionError:
        value = None
    if value is None:
        return [{"path": "", "text": text, "masked": False}]
    withheld = rules is not None and mask_document(text, rules)[2]
    return [{"path": ".".join("*" if s.in_list else s.key for s in steps), "text": scalar,
             "masked": withheld or (rules is not None and len(steps) - 1 <= MAX_DEPTH and rules.first_match(steps[-1].key) is not None)}
            for steps, scalar in scalars(value) if isinstance(scalar, str)]


@pandas_udf(TEXT_VALUE_TYPE)
def text_values_udf(texts: pd.Series, rules_json: pd.Series) -> pd.Series:
    """Vectorised :func:`text_values` with the rule list given per row as JSON text (null: no rules)."""
    compiled: dict[str | None, RuleSet | None] = {None: None}
    out = []
    for text, rj in zip(texts, rules_json):
        if rj not in compiled:
            compiled[rj] = RuleSet(json.loads(rj))
        out.append([{k: v.encode("utf-8", "replace").decode() if isinstance(v, str) else v for k, v in found.items()}
                    for found in text_values(text, compiled[rj])])
    return pd.Series(out)
