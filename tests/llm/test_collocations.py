"""Collocations against a count of every phrase. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from maskspark.llm import collocations
from maskspark.llm.collocations import PhraseFilter

SCHEMA = "doc_id bigint, text string, lang string, n bigint, phrase string, total int"


def expected(rows, min_count, top, max_words=5):
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for size in range(1, max_words + 1):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inner = {p[i:i + size] for p, a in often.items() for size in range(2, len(p)) for i in range(len(p) - size + 1) if f[p[i:i + size]] <= a}
        scored = []
        for p, a in often.items():
            if p not in inner:
                score, cut = min((1000 * a * sizes[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        out += [(lang, rank, p.decode(), -a, left, right, sizes[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def documents():
    draw = random.Random(3)
    common = ["the", "of", "And", "é", "x-1", " ", "a\x1cb"]
    rows = [(None, "en"), ("", "en"), (" \t ", None), ("...", None), ("one two three four five six. " * 9, None)]
    for _ in range(150):
        words = [draw.choice(common + ["New York City", "rare%d" % draw.randint(0, 99)]) + draw.choice(["", "", "", ",", "\n", "\t"])
                 for _ in range(draw.randint(0, 60))]
        rows.append((" ".join(words), draw.choice(["en", "en", "de", None])))
    return rows + [rows[-1]] * 20


@pytest.mark.parametrize("shard_words", [collocations.SHARD_WORDS, 60])
@pytest.mark.parametrize("min_count, top", [(7, 2_000), (3, 5)])
def test_collocations_equal_full_count(spark, monkeypatch, shard_words, min_count, top):
    monkeypatch.setattr(collocations, "SHARD_WORDS", shard_words)
    rows = documents()
    docs = spark.createDataFrame([(i, t, lang, 1, "x", 2) for i, (t, lang) in enumerate(rows)], SCHEMA).repartition(5)
    got = collocations.collocations(docs, min_count=min_count, top=top).collect()
    assert sorted(map(tuple, got)) == expected(rows, min_count, top)


def test_a_full_filter_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(collocations, "MAX_BITS", 64)
    rows = documents()
    docs = spark.createDataFrame([(i, t, lang, 1, "x", 2) for i, (t, lang) in enumerate(rows)], SCHEMA)
    assert sorted(map(tuple, collocations.collocations(docs, min_count=5, max_words=3).collect())) == expected(rows, 5, 2_000, 3)


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_filter_holds_what_was_put_in(spark):
    hashes = np.random.default_rng(1).integers(-2 ** 63, 2 ** 63, 2_000)
    table = spark.createDataFrame([(int(h),) for h in hashes[:1_000]], "hash bigint")
    built = collocations.build_filter(table)
    assert isinstance(built, PhraseFilter) and built.holds(hashes[:1_000].view(np.uint64)).all()
    assert built.holds(hashes[1_000:].view(np.uint64)).mean() < 0.1


def test_a_task_reports_each_phrase_once():
    batch = pa.RecordBatch.from_pylist([{"lang": lang, "total": 99, "text": b"one two three"} for lang in ("en", "de", "en")])
    everything = SimpleNamespace(value=SimpleNamespace(holds=lambda hashes: np.ones(len(hashes), bool)))
    count = collocations._count(everything, 2, shard_words=5)
    reported = [tuple(row.values()) for found in count(iter([batch] * 4)) for row in found.to_pylist()]
    phrases = [(1, "one"), (1, "two"), (1, "three"), (2, "one two"), (2, "two three")]
    assert sorted(reported) == sorted((lang, size, phrase, n) for lang, n in (("en", 8), ("de", 4)) for size, phrase in phrases)
