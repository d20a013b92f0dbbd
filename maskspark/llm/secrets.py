"""Secret scan: fixed credential patterns and character models of random strings.

Two first-order Markov models give the chance of each character after the one
before it: one of random strings such as keys and tokens, one of ordinary
identifiers.  A long run of key characters is reported when the random model
explains it much better, by the logarithm of the likelihood ratio.  Both models
are counted from labelled samples with Spark.  Everything runs as column
expressions.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maskspark.llm.spans import find_spans, replace_matches

# Credentials in assignments, cloud access keys and long hexadecimal strings.
ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]++)"""
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"[0-9a-f]{24,}+"
MIN_ASSIGNED = 6

# Runs of the characters that keys and tokens are made of, and ordinary identifiers to learn from.
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}+"
IDENTIFIER = r"(?<![A-Za-z0-9+/_=-])[A-Za-z][A-Za-z_]{9,}+(?![A-Za-z0-9+/=-])"
# Natural logarithm of the likelihood ratio from which a run counts as a secret.
MIN_RATIO = 12.0
# Weight, in pairs, of a character's overall share against its share after the one before.
BACK_OFF = 5.0
MARKER = "[SECRET]"


def assigned_value(match: Column) -> Column:
    return F.regexp_extract(match, ASSIGNED, 2)


def _is_assignment(match: Column) -> Column:
    return F.length(assigned_value(match)) >= MIN_ASSIGNED


def labelled_samples(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Strings labelled random or ordinary, taken from all texts.

    Values that the fixed patterns find are random strings; long words are
    ordinary identifiers, as they stand and in capitals.
    """
    texts = docs.select(F.col(text_col).alias("text")).where(F.col("text").isNotNull())
    values = F.concat(F.regexp_extract_all("text", F.lit(ASSIGNED), F.lit(2)), F.regexp_extract_all("text", F.lit(ACCESS), F.lit(0)),
                      F.regexp_extract_all("text", F.lit(HEX), F.lit(0)))
    return texts.select(F.explode(F.concat(
        F.transform(F.filter(values, lambda v: F.length(v) >= 16), lambda v: F.struct(v.alias("value"), F.lit(True).alias("random"))),
        F.flatten(F.transform(F.regexp_extract_all("text", F.lit(IDENTIFIER), F.lit(0)), lambda v: F.array(
            F.struct(v.alias("value"), F.lit(False).alias("random")),
            F.struct(F.upper(v).alias("value"), F.lit(False).alias("random"))))))).alias("s")).select("s.*")


def train(samples: DataFrame) -> list[float]:
    """Logarithm of the likelihood ratio for each pair of ASCII characters, at ``128 * first + second``.

    ``samples`` has the columns ``value`` and ``random``.  Pairs seen seldom are
    smoothed, so every pair stays possible; without samples of both kinds every ratio is 0.
    """
    codes = F.transform(F.split("value", ""), lambda c: F.ascii(c))
    pairs = F.zip_with(F.slice(codes, F.lit(1), F.size(codes) - 1), F.slice(codes, F.lit(2), F.size(codes) - 1),
                       lambda a, b: a * 128 + b)
    # Identifiers recur, so each different string is cut into pairs once.
    strings = samples.where(F.length("value") > 1).groupBy("random", "value").agg(F.count("*").alias("times"))
    counted = (strings.select("random", "times", F.explode(pairs).alias("pair"))
               .where(F.col("pair") < 128 * 128).groupBy("random", "pair").agg(F.sum("times").alias("n")).collect())
    table = {kind: {r.pair: r.n for r in counted if r.random is kind} for kind in (True, False)}
    ratios = [0.0] * (128 * 128)
    if not table[True] or not table[False]:
        return ratios
    chars = [c for c in range(128) if chr(c).isalnum() or chr(c) in "+/_=-"]
    # How often each character comes at all stands in for what is not known about it after a certain other.
    alone = {kind: {b: sum(seen.get(a * 128 + b, 0) for a in chars) + 0.5 for b in chars} for kind, seen in table.items()}
    for a in chars:
        row = {kind: sum(seen.get(a * 128 + b, 0) for b in chars) for kind, seen in table.items()}
        for b in chars:
            chance = {kind: (table[kind].get(a * 128 + b, 0) + BACK_OFF * alone[kind][b] / sum(alone[kind].values()))
                      / (row[kind] + BACK_OFF) for kind in table}
            ratios[a * 128 + b] = round(math.log(chance[True] / chance[False]), 4)
    return ratios


def likelihood_ratio(value: Column, ratios: list[float]) -> Column:
    """Sum of the ratios over all neighbouring characters of an ASCII string."""
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
    codes = F.transform(F.split(value, ""), lambda c: F.ascii(c))
    start = F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("total"))
    # Index 1 holds the pair of two zero characters, whose ratio is 0: the first character has none before it.
    return F.aggregate(codes, start, lambda acc, c: F.struct(
        c.alias("last"), (acc["total"] + F.element_at(table, acc["last"] * 128 + c + 1)).alias("total")),
        lambda acc: acc["total"])


def _is_random(match: Column, ratios: list[float]) -> Column:
    """Whether a run looks random; plain numbers are no keys."""
    return match.rlike("[A-Za-z]") & (likelihood_ratio(match, ratios) >= MIN_RATIO)


def secret_spans(text: Column, ratios: list[float]) -> dict[str, Column]:
    """Spans by kind: ``assign``, ``access`` and ``hex`` by pattern, ``random`` by the character models where no pattern matches."""
    fixed = {"assign": find_spans(text, ASSIGNED, _is_assignment), "access": find_spans(text, ACCESS), "hex": find_spans(text, HEX)}
    known = F.concat(*fixed.values())
    new = F.filter(find_spans(text, CANDIDATE, lambda m: _is_random(m, ratios)), lambda s: ~F.exists(
        known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    return fixed | {"random": new}


def redacted(text: Column, ratios: list[float], marker: str = MARKER) -> Column:
    """The text with every secret replaced by ``marker``; null stays null."""
    text = replace_matches(text, ASSIGNED, marker, _is_assignment)
    text = replace_matches(replace_matches(text, ACCESS, marker), HEX, marker)
    return replace_matches(text, CANDIDATE, marker, lambda m: _is_random(m, ratios))
