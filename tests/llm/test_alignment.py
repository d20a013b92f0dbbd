"""Token alignment against a plain count over all texts. All texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from maskspark.llm import alignment

TEXTS = [None, "", " ", "a", "plain words, twice: plain words", "two  spaces\n\n\tand a tab", "<|endoftext|> </s> <unk> <0x41>", "naïve café 😀 漢字",
         "é combining", "▁ block", "x" * 500, "plain words, twice: plain words", "don't we're 12345 !!!???"]


def token_bytes():
    folder = os.environ["TOKENIZER_DIR"]
    left = Tokenizer.from_file(os.path.join(folder, alignment.BYTE_VOCABULARY))
    left.encode_special_tokens = True
    right = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECE_MODEL))
    stands_for = alignment.byte_characters()

    def encode(text):
        a = left.encode(" " + text, add_special_tokens=False).ids
        b = right.encode(text)
        return ([(i, bytes(stands_for[c] for c in left.id_to_token(i))) for i in a],
                [(i, bytes([int(p[3:5], 16)]) if right.is_byte(i) else p.replace("▁", " ").encode()) for i in b for p in [right.id_to_piece(i)]])
    return encode


def ends(tokens):
    place, found = 0, {}
    for i, spelled in tokens:
        place += len(spelled)
        found[place] = i
    return found


def expected(texts):
    encode, rows, counts = token_bytes(), [], Counter()
    for text in texts:
        a, b = encode(text) if text else ([], [])
        whole = b" " + (text or "").encode()
        if not text or any(b"".join(t for _, t in side) != whole for side in (a, b)):
            rows.append(None)
            continue
        at_a, at_b, start, groups, links = ends(a), ends(b), 0, [], []
        for end in sorted(at_a.keys() & at_b.keys()):
            groups.append("|".join(",".join(str(side[p]) for p in range(start + 1, end + 1) if p in side) for side in (at_a, at_b)))
            links.append((at_b[end], at_a[end]))
            start = end
        counts.update(links)
        rows.append((len(a), len(b), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    most = {}
    for (b, _), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    return [(0, 0, 0, 0, 0, 0, "") if r is None else
            (r[0], r[1], len(r[2]), len(r[2]), sum(counts[x] == most[x[0]] for x in r[2]), sum(counts[x] for x in r[2]), r[3]) for r in rows]


@pytest.mark.parametrize("run_links", [alignment.RUN_LINKS, 40])
def test_alignment_equals_plain_count(spark, monkeypatch, run_links):
    draw = random.Random(1)
    texts = TEXTS + [" ".join(draw.choice(["amber", "birch", "the", "of", "ünder", "42"]) for _ in range(draw.randint(1, 90))) for _ in range(60)]
    monkeypatch.setattr(alignment, "RUN_LINKS", run_links)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id bigint, text string, key string, run int")
    got = {r.doc_id: r for r in alignment.align_tokens(docs, alignment.send_vocabularies(spark)).collect()}
    for i, want in enumerate(expected(texts)):
        assert tuple(got[i][c] for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")) == want, texts[i]


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([("k", "same text"), ("k", "same text"), (None, None)], "doc_id string, text string")
    vocabularies = alignment.send_vocabularies(spark)
    rows = alignment.align_tokens(docs, vocabularies).orderBy("doc_id").collect()
    assert [r.n_links for r in rows] == [0, 2, 2] and rows[1] == rows[2] and rows[1].count_sum == 4
    assert alignment.align_tokens(docs.limit(0), vocabularies).count() == 0


def test_runs_keep_their_records():
    draw = np.random.default_rng(2)
    pieces, ids, places = draw.integers(0, 40, 500), draw.integers(0, 5, 500), draw.integers(0, 9, 500)
    records = (pieces << (alignment.ID_BITS + alignment.PLACE_BITS)) | (ids << alignment.PLACE_BITS) | places
    back = Counter()
    for remainder, run in alignment.pack_runs([records[:200], records[200:]]):
        for pair, place, times in zip(*alignment.unpack_run(run)):
            assert (pair >> alignment.ID_BITS) % alignment.REMAINDERS == remainder
            back[int(pair >> alignment.ID_BITS), int(pair & ((1 << alignment.ID_BITS) - 1)), int(place)] += int(times)
    assert back == Counter(zip(pieces.tolist(), ids.tolist(), places.tolist()))
