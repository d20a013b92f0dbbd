"""Personal data: fixed patterns, and identifiers found by the words that introduce them.

The fixed patterns find e-mail addresses, IP addresses, card and phone numbers.
They are also the seeds of a bootstrap.  A mention is an identifier-like string
together with the word before it, its cue.  Cues and the strings they introduce
form a graph, and Spark scores both sides in turn: a cue by the share of its
strings that are known identifiers, and a string is known once a confident cue
introduces it.  So each learnt cue can teach others, until nothing changes.  The
cues then mark identifiers that no fixed pattern knows.  Everything runs as
column expressions, joins and aggregations.
"""

from __future__ import annotations

import json
import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maskspark.llm.spans import find_spans
from maskspark.session import stage

_LOCAL = "[A-Za-z0-9._%+-]"
# A match starts where a run of its first characters starts or where the last match ended: trying every
# place within a run would take time with the square of its length.
EMAIL = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_SMALL = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# A cue word and the string with a digit behind it.
IDENTIFIER = r"(?:\+[0-9][\x20().0-9-]+[0-9]|[A-Za-z0-9][A-Za-z0-9@._/+-]{5,}+)"
MENTION = rf"\p{{L}}++[\x20:=#]{{1,3}}+(?=\S*?[0-9]){IDENTIFIER}"
_MENTION_PARTS = rf"^(\p{{L}}++)[\x20:=#]++({IDENTIFIER})$"

# Different known identifiers that a cue must introduce, and their share of all strings that it introduces.
MIN_SEEDS = 3
MIN_CONFIDENCE = 0.6
# Share of a cue's uses that must introduce an identifier.
MIN_FOLLOWED = 0.2


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits ends in the right check digit."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, n: F.when(n % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def is_card(match: Column) -> Column:
    digits = digits_of(match)
    return F.length(digits).between(12, 19) & passes_luhn(digits)


def is_ip(match: Column) -> Column:
    return match.rlike(rf"^{_SMALL}(?:\.{_SMALL}){{3}}$")


def is_phone(match: Column) -> Column:
    return F.length(digits_of(match)).between(9, 15)


def base_spans(text: Column) -> dict[str, Column]:
    """Spans that the fixed patterns find, by kind."""
    return {"email": find_spans(text, EMAIL), "ip": find_spans(text, IP, is_ip), "card": find_spans(text, CARD, is_card),
            "phone": find_spans(text, PHONE, is_phone)}


def _is_seed(value: Column) -> Column:
    return (value.rlike(f"^{EMAIL}$") | is_ip(value) | (value.rlike(f"^{CARD}$") & is_card(value))
            | (value.rlike(f"^{PHONE}$") & is_phone(value)))


def cue_of(match: Column) -> Column:
    return F.lower(F.regexp_extract(match, _MENTION_PARTS, 1))


def identifier_of(match: Column) -> Column:
    return F.regexp_replace(F.regexp_extract(match, _MENTION_PARTS, 2), r"[._/+-]+$", "")


def _confident(edges: DataFrame, known: DataFrame) -> DataFrame:
    """Cues most of whose strings are known, with the number of strings they introduce in all their uses."""
    taught = (edges.join(known.withColumn("known", F.lit(1)), "string", "left").groupBy("cue")
              .agg(F.count("known").alias("known"), F.count("*").alias("strings"), F.sum("n").alias("followed")))
    return taught.where((F.col("known") >= MIN_SEEDS) & (F.col("known") >= MIN_CONFIDENCE * (F.col("strings") + 1))).select("cue", "followed")


def learn_cues(docs: DataFrame, text_col: str = "text") -> list[str]:
    """Cue words that introduce identifiers, learnt from all texts.

    Strings of a learnt cue count as known when the others are judged again, and
    cues are never unlearnt, so the rounds end.  Null and empty texts teach
    nothing; tables without enough seeds give no cues.
    """
    texts = docs.select(F.col(text_col).alias("text"))
    mentions = texts.select(F.explode(F.regexp_extract_all("text", F.lit(MENTION), F.lit(0))).alias("mention"))
    edges = stage(mentions.select(cue_of(F.col("mention")).alias("cue"), identifier_of(F.col("mention")).alias("string"))
                  .groupBy("cue", "string").agg(F.count("*").alias("n"))
                  .withColumn("seed", _is_seed(F.col("string"))), "mentions")
    seeds = edges.where("seed").select("string")
    good = stage(_confident(edges, seeds.distinct()), "cues")
    if good.isEmpty():
        return []
    # Common words stand before identifiers by chance: compare with all their uses.
    words = texts.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]++")).alias("cue"))
    uses = stage(words.groupBy("cue").agg(F.count("*").alias("n")).join(edges.select("cue").distinct(), "cue", "left_semi"), "cue-uses")
    learnt = 0
    while True:
        kept = stage(good.join(uses, "cue", "left").where(F.col("followed") >= MIN_FOLLOWED * F.coalesce("n", "followed")).select("cue"), "cues")
        if kept.count() == learnt:
            return sorted(r.cue for r in kept.collect())
        learnt = kept.count()
        good = _confident(edges, seeds.unionByName(edges.join(kept, "cue", "left_semi").select("string")).distinct())


def is_one_of(value: Column, words: list[str]) -> Column:
    """Whether a string is among ``words``.

    The words are one constant, grouped by checksum, so that neither the plan nor the search grows with their number.
    """
    size = len(words) // 4 + 1
    groups: list[list[str]] = [[] for _ in range(size)]
    for word in words:
        groups[zlib.crc32(word.encode()) % size].append(word)
    table = F.from_json(F.lit(json.dumps(groups)), "array<array<string>>")
    return F.exists(F.array(value), lambda v: F.array_contains(
        F.element_at(table, (F.crc32(v.cast("binary")) % size + 1).cast("int")), v))


def context_spans(text: Column, cues: list[str]) -> Column:
    """Identifiers behind a learnt cue, as structs of start, end and value."""
    found = find_spans(text, MENTION, lambda m: is_one_of(cue_of(m), cues))
    return F.transform(found, lambda s: F.struct(
        (s["end"] - F.length(F.regexp_extract(s["value"], _MENTION_PARTS, 2))).alias("start"),
        (s["end"] - F.length(F.regexp_extract(s["value"], _MENTION_PARTS, 2)) + F.length(identifier_of(s["value"]))).alias("end"),
        identifier_of(s["value"]).alias("value")))


def personal_spans(text: Column, cues: list[str]) -> dict[str, Column]:
    """Spans by kind: the fixed patterns' and ``context``, which the learnt cues introduce."""
    spans = base_spans(text)
    return spans | ({"context": context_spans(text, cues)} if cues else {})
