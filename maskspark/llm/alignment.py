"""Alignment of two tokenizers over the same texts, with corpus-wide counts of linked tokens.

A byte-level BPE and a sentence-piece vocabulary cut the same bytes.  Where a
token of each ends at the same byte, the two are linked; these ends also cut both
token rows into groups that cover the same bytes.  How often two ids are linked
in all texts shows which token of one vocabulary stands for which of the other.

Pairs are counted outside memory:

1. Each task encodes its texts and collects records of pair and document.  Full
   buffers are sorted, cut by the remainder of the piece id and written as
   compressed runs to a table in the shared folder.
2. Tasks merge the runs of one remainder with a heap and add up each pair.
3. With the pairs in order of their piece id, each piece's best partner is known
   after one look, and every run is read once more to hand the counts of its
   pairs back to their documents.

Of two linked tokens one ends like the other, so that the number of different
pairs is bounded by the lengths of the tokens in both vocabularies, however many
texts there are.  Only these sums are ever held in one place.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from maskspark.llm.bpe import SPLIT_PATTERN
from maskspark.session import bound_batches, stage

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
# Links that a task collects before it writes them out.
RUN_LINKS = 1 << 21
# Remainders of the piece id by which runs are cut.
REMAINDERS = 16
# Compressed bytes of runs that one task merges.
MERGE_BYTES = 128 << 20
# Pairs that a merging task gives back at a time.
MERGE_ROWS = 10_000
# A record packs piece id, byte-level id and the text's place in its run, in this order.
ID_BITS, PLACE_BITS = 20, 24
# Row numbers of different tasks differ above this bit.
TASK_BITS = 33

TEXT_FIELDS = [T.StructField("n_a", T.LongType()), T.StructField("n_b", T.LongType()), T.StructField("n_groups", T.LongType()),
               T.StructField("n_links", T.LongType()), T.StructField("groups_sha256", T.StringType())]
RUN_FIELDS = [T.StructField("remainder", T.IntegerType()), T.StructField("run_bytes", T.LongType()),
              T.StructField("run", T.BinaryType())]


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary file.

    Visible Latin-1 characters stand for themselves; the other bytes are, in
    their order, the characters from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return {chr(b if b in visible else next(others)): b for b in range(256)}


def read_byte_vocabulary(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE file whose ids follow the order of its merges."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"the ids in {path} do not follow the order of its merges")
    character = byte_characters()
    return {bytes(character[c] for c in token): i for token, i in model["vocab"].items()
            if len(token) == 1 or i >= merged[0] and i <= merged[-1]}


def send_vocabularies(spark: SparkSession, tokenizer_dir: str | None = None, byte_vocabulary: str = BYTE_VOCABULARY,
                      piece_model: str = PIECE_MODEL):
    """Broadcast both vocabularies; their folder defaults to the environment variable TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, piece_model), "rb") as file:
        return spark.sparkContext.broadcast((read_byte_vocabulary(os.path.join(folder, byte_vocabulary)), file.read()))


class Aligner:
    """Both tokenizers and what their tokens stand for."""

    def __init__(self, ranks: dict[bytes, int], piece_model: bytes):
        import sentencepiece
        import tiktoken
        self.bytes_of = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_of[i] = token
        self.encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        ids = range(self.pieces.get_piece_size())
        names = self.pieces.id_to_piece(list(ids))
        self.piece_bytes = [bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode()
                            for i, name in zip(ids, names)]
        self.sizes = np.array([len(t) for t in self.bytes_of])
        self.piece_sizes = np.array([len(t) for t in self.piece_bytes])
        # Each id as text with the mark that follows it: inside a group, at its middle and at its end.
        self.n_ids = max(len(self.sizes), len(self.piece_sizes))
        self.marked = [b"%d%s" % (i, mark) for mark in (b",", b"|", b";") for i in range(self.n_ids)]

    def align(self, text: str) -> tuple[int, int, str, np.ndarray, np.ndarray] | None:
        """Numbers of tokens, digest of the groups and the linked ids, or None where the tokens do not spell the text."""
        whole = b" " + text.encode()
        ids, pieces = self.encoding.encode_ordinary(" " + text), self.pieces.encode(text)
        if (b"".join(map(self.piece_bytes.__getitem__, pieces)) != whole
                or b"".join(map(self.bytes_of.__getitem__, ids)) != whole):
            return None
        a, b = np.array(ids), np.array(pieces)
        ends_a, ends_b = np.cumsum(self.sizes[a]), np.cumsum(self.piece_sizes[b])
        ending = np.zeros((2, len(whole) + 1), bool)
        ending[0, ends_a] = ending[1, ends_b] = True
        last_a, last_b = ending[1, ends_a], ending[0, ends_b]
        # In the text of the groups a token stands behind those of the other side in earlier groups (a) or up to its own (b).
        stop_a, stop_b = np.flatnonzero(last_a) + 1, np.flatnonzero(last_b) + 1
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.repeat(np.append(0, stop_b[:-1]), np.diff(stop_a, prepend=0))] = a + last_a * self.n_ids
        order[np.arange(len(b)) + np.repeat(stop_a, np.diff(stop_b, prepend=0))] = b + last_b * (2 * self.n_ids)
        groups = b"".join(map(self.marked.__getitem__, order.tolist()))[:-1]
        return len(a), len(b), hashlib.sha256(groups).hexdigest(), a[last_a], b[last_b]


@lru_cache(maxsize=2)
def _aligner(vocabularies) -> Aligner:
    return Aligner(*vocabularies.value)


def pack_runs(links: list[np.ndarray]) -> Iterator[tuple[int, bytes]]:
    """Sorted, counted and compressed records of one buffer, one run for each remainder of the piece id."""
    if not links:
        return
    records, times = np.unique(np.concatenate(links), return_counts=True)
    remainder = (records >> (ID_BITS + PLACE_BITS)) % REMAINDERS
    for r in range(REMAINDERS):
        mine = remainder == r
        if mine.any():
            steps = np.diff(records[mine], prepend=0).astype("<i8")
            yield r, zstandard.compress(steps.tobytes() + times[mine].astype("<i4").tobytes())


def unpack_run(run: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair, place of the text and number of links of each record, ordered by pair."""
    raw = zstandard.decompress(run)
    n = len(raw) // 12
    records = np.cumsum(np.frombuffer(raw, "<i8", n))
    return records >> PLACE_BITS, records & ((1 << PLACE_BITS) - 1), np.frombuffer(raw, "<i4", n, n * 8)


def _encode(vocabularies):
    """Task that turns (key, text) rows into one row for each text and the runs of their links."""
    types = {"row": pa.int64(), "key": None, "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(),
             "groups_sha256": pa.string(), "remainder": pa.int32(), "run_bytes": pa.int64(), "run": pa.binary()}

    def rows(key_type: pa.DataType, **columns) -> pa.RecordBatch:
        """Rows with the given columns; the others are null."""
        n = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays([pa.array(columns[name], kind or key_type) if name in columns else pa.nulls(n, kind or key_type)
                                           for name, kind in types.items()], list(types))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(vocabularies)
        row = first = TaskContext.get().partitionId() << TASK_BITS
        links, held, key_type = [], 0, pa.null()
        for batch in batches:
            key_type = batch["key"].type
            found = []
            for text in batch["text"].to_pylist():
                aligned = aligner.align(text) if text else None
                if aligned is None:
                    found.append((row, 0, 0, 0, ""))
                else:
                    n_a, n_b, digest, a, b = aligned
                    found.append((row, n_a, n_b, len(a), digest))
                    links.append((b << (ID_BITS + PLACE_BITS)) | (a << PLACE_BITS) | (row - first))
                    held += len(a)
                row += 1
                if held >= RUN_LINKS or row - first == 1 << PLACE_BITS:
                    for remainder, run in pack_runs(links):
                        yield rows(key_type, row=[first], remainder=[remainder], run_bytes=[len(run)], run=[run])
                    first, links, held = row, [], 0
            if found:
                numbers, n_a, n_b, n_groups, digests = zip(*found)
                yield rows(key_type, row=numbers, key=batch["key"], n_a=n_a, n_b=n_b, n_groups=n_groups, n_links=n_groups,
                           groups_sha256=digests)
        for remainder, run in pack_runs(links):
            yield rows(key_type, row=[first], remainder=[remainder], run_bytes=[len(run)], run=[run])
    return encode


def _sums(run: bytes) -> Iterator[tuple[int, int]]:
    """The different pairs of one run in their order, with their links."""
    pairs, _, times = unpack_run(run)
    starts = np.flatnonzero(np.diff(pairs, prepend=-1))
    return zip(pairs[starts].tolist(), np.add.reduceat(times, starts, dtype=np.int64).tolist())


def merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge all runs of a task by pair and add up the links of each."""
    runs = [run for batch in batches for run in batch["run"].to_pylist()]
    merged = groupby(heapq.merge(*map(_sums, runs)), itemgetter(0))
    for part in batched(((pair, sum(map(itemgetter(1), same))) for pair, same in merged), MERGE_ROWS):
        pairs, links = zip(*part)
        yield pa.RecordBatch.from_arrays([pa.array(pairs, pa.int64()), pa.array(links, pa.int64())], ["pair", "links"])


def count_pairs(runs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Linked pairs of ids in order of their piece id, and how many links each has in all runs."""
    # Each remainder is cut further so that no task merges more than a bounded part of the runs.
    total = runs.agg(F.coalesce(F.sum("run_bytes"), F.lit(0))).first()[0]
    slices = 1 + total // (REMAINDERS * MERGE_BYTES)
    parts = runs.select("run", "remainder", F.pmod(F.xxhash64("row"), F.lit(slices)).alias("slice"))
    summed = (parts.repartition(REMAINDERS * slices, "remainder", "slice").select("run")
              .mapInArrow(merge_runs, "pair bigint, links bigint").groupBy("pair").agg(F.sum("links").alias("links")))
    counted = summed.toArrow()
    pairs, links = counted["pair"].to_numpy(), counted["links"].to_numpy()
    order = np.argsort(pairs)
    return pairs[order], links[order]


def _hand_back(counts):
    """Task that gives the documents of each run the corpus-wide counts of their pairs."""
    def hand_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, links, best = counts.value
        for batch in batches:
            for first, run in zip(batch["row"].to_pylist(), batch["run"].to_pylist()):
                pair, place, times = unpack_run(run)
                at = np.searchsorted(pairs, pair)
                order = np.argsort(place, kind="stable")
                at, times, place = at[order], times[order].astype(np.int64), place[order]
                starts = np.flatnonzero(np.diff(place, prepend=-1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(place[starts] + first), pa.array(np.add.reduceat(times * best[at], starts)),
                     pa.array(np.add.reduceat(times * links[at], starts))], ["row", "n_best", "count_sum"])
    return hand_back


def align_tokens(docs: DataFrame, vocabularies, key_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document with its tokens' alignment and the corpus-wide counts of its links.

    Columns: the key, ``n_a`` and ``n_b`` tokens of the byte-level and the piece
    vocabulary, ``n_groups``, ``n_links``, ``n_best`` (links whose pair is the
    most frequent of its piece, ties included), ``count_sum`` (corpus-wide
    counts added up over the links) and ``groups_sha256``.

    Both sides encode the text behind one space.  Null and empty texts, and texts
    that a vocabulary cannot spell byte by byte (the piece model may normalise
    characters), have zeros and an empty digest.  Repeated rows each count and
    are returned; other columns are ignored, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    schema = T.StructType([T.StructField("row", T.LongType()), T.StructField("key", docs.schema[key_col].dataType),
                           *TEXT_FIELDS, *RUN_FIELDS])
    texts = docs.select(F.col(key_col).alias("key"), F.col(text_col).alias("text"))
    encoded = stage(texts.mapInArrow(_encode(vocabularies), schema), "token-links")
    runs = encoded.where(F.col("remainder").isNotNull()).select("row", "remainder", "run_bytes", "run")
    pairs, links = count_pairs(runs)
    pieces = pairs >> ID_BITS
    starts = np.flatnonzero(np.diff(pieces, prepend=-1))
    most = np.maximum.reduceat(links, starts) if len(links) else links
    best = links == np.repeat(most, np.diff(np.append(starts, len(links))))
    # As many entries as there are pairs, whose number the vocabularies bound.
    counts = spark.sparkContext.broadcast((pairs, links, best))
    shares = (runs.select("row", "run").mapInArrow(_hand_back(counts), "row bigint, n_best bigint, count_sum bigint")
              .groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    rows = encoded.where(F.col("remainder").isNull()).drop("remainder", "run_bytes", "run")
    return (rows.join(shares, "row", "left")
            .select(F.col("key").alias(key_col), "n_a", "n_b", "n_groups", "n_links",
                    F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
                    "groups_sha256"))
