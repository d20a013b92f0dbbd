"""Benchmark decontamination: find benchmark passages in training texts with suffix arrays.

Each Arrow batch of documents is one shard.  Its word suffixes are sorted into
a suffix array, and every suffix of the benchmark items is looked up in it by
binary search.  The range found holds all verbatim occurrences, and runs of
neighbouring occurrences join into the longest match with its location.

Suffixes that cannot match are left out of the array before the sort: those
that do not start with enough words of the benchmark's vocabulary.  Documents
never leave their partition, so a passage that many documents share costs no
shuffle.  The benchmark is sent to the executors in blocks of bounded size.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maskspark.llm.text import free_name, words_of
from maskspark.session import bound_batches, stage

WINDOW = 10
# Bytes of distinct item text that one broadcast block holds.
BLOCK_BYTES = 8 << 20

FOUND_TYPE = ("struct<n_words:bigint,spans:array<struct<start:bigint,end:bigint>>,"
              "matches:array<struct<item_id:string,n_words:bigint,item_start:bigint,doc_start:bigint>>>")
_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_MATCH = pa.struct([("item_id", pa.string()), ("n_words", pa.int64()), ("item_start", pa.int64()),
                    ("doc_start", pa.int64())])


class ItemSuffixes:
    """Suffixes of a block of items, packed so that several words compare as one integer."""

    def __init__(self, items: list[tuple[list[str], bytes]], window: int):
        parsed = [(ids, w) for ids, text in items if (w := words_of(text))]
        self.ids = [ids for ids, _ in parsed]
        self.vocabulary = {w: i for i, w in enumerate(sorted({x for _, ws in parsed for x in ws}), 1)}
        self.bits = max(1, len(self.vocabulary).bit_length())
        self.per_key = 62 // self.bits
        self.n_keys = -(-window // self.per_key)
        numbers, group, start, length = [], [], [], []
        for g, (_, ws) in enumerate(parsed):
            n = min(window, len(ws))
            coded = [self.vocabulary[w] for w in ws]
            for i in range(len(ws) - n + 1):
                numbers.append(coded[i:i + n] + [0] * (window - n))
                group.append(g)
                start.append(i)
                length.append(n)
        self.group, self.start, self.length = (np.array(x, np.int64) for x in (group, start, length))
        table = np.array(numbers, np.int64).reshape(len(numbers), window)
        self.keys = self.pack(table)
        full = (1 << self.bits) - 1
        self.masks = self.pack(np.where(table > 0, full, 0))

    def pack(self, table: np.ndarray) -> list[np.ndarray]:
        """Columns of word numbers as ``n_keys`` integer columns that sort in the same order."""
        keys = []
        for k in range(self.n_keys):
            key = np.zeros(len(table), np.int64)
            for c in range(k * self.per_key, (k + 1) * self.per_key):
                key = (key << self.bits) | (table[:, c] if c < table.shape[1] else 0)
            keys.append(key)
        return keys


def suffix_array(words: np.ndarray, items: ItemSuffixes, window: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sorted starts of the word suffixes that can match, with their packed first ``window`` words.

    ``words`` holds word numbers, 0 for words outside the vocabulary and
    between documents, and ends with ``window`` zeros.
    """
    n = len(words) - window
    stops = np.flatnonzero(words == 0)
    starts = np.flatnonzero(words[:n])
    reach = stops[np.searchsorted(stops, starts)] - starts
    starts = starts[reach >= items.length.min()]
    keys = items.pack(words[starts[:, None] + np.arange(window)]) if len(starts) else [starts] * items.n_keys
    order = np.lexsort(keys[::-1])
    return starts[order], [k[order] for k in keys]


def search(keys: list[np.ndarray], items: ItemSuffixes, after: bool) -> np.ndarray:
    """Binary search of all item suffixes at once: first rank not below (or above) each of them."""
    low = np.zeros(len(items.group), np.int64)
    high = np.full(len(items.group), len(keys[0]), np.int64)
    while (open_ := low < high).any():
        middle = np.where(open_, (low + high) // 2, 0)
        less = np.zeros(len(low), bool)
        equal = np.ones(len(low), bool)
        for key, mask, want in zip(keys, items.masks, items.keys):
            have = key[middle] & mask
            less |= equal & (have < want)
            equal &= have == want
        right = open_ & (less | equal if after else less)
        low = np.where(right, middle + 1, low)
        high = np.where(open_ & ~right, middle, high)
    return low


def scan_shard(texts: list[bytes | None], items: ItemSuffixes, window: int) -> list[dict]:
    """Hit word spans and longest item matches of every text of one shard."""
    parts, offsets, at = [], [], 0
    get = items.vocabulary.get
    for raw in texts:
        words = words_of(raw) if raw else []
        offsets.append((at, len(words)))
        parts.append(np.fromiter(map(get, words, repeat(0)), np.int64, len(words)))
        parts.append(np.zeros(1, np.int64))
        at += len(words) + 1
    found = [{"n_words": n, "spans": [], "matches": []} for _, n in offsets]
    if not len(items.group) or not texts:
        return found
    ranks, keys = suffix_array(np.concatenate([*parts, np.zeros(window, np.int64)]), items, window)
    low = search(keys, items, after=False)
    count = search(keys, items, after=True) - low
    which = np.repeat(np.arange(len(count)), count)
    if not len(which):
        return found
    place = ranks[np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + low[which]]
    base = np.array([o for o, _ in offsets], np.int64)

    change = np.bincount(place, minlength=at + 1) - np.bincount(place + items.length[which], minlength=at + 1)
    covered = np.concatenate([[0], np.cumsum(change) > 0, [0]]).astype(np.int8)
    edges = np.diff(covered)
    for a, b in zip(np.flatnonzero(edges == 1).tolist(), np.flatnonzero(edges == -1).tolist()):
        d = int(np.searchsorted(base, a, "right")) - 1
        found[d]["spans"].append({"start": a - offsets[d][0], "end": b - offsets[d][0]})

    # Occurrences of neighbouring suffixes of one item at neighbouring places are one longer match.
    doc = np.searchsorted(base, place, "right") - 1
    group, inside = items.group[which], items.start[which]
    order = np.lexsort((place, place - inside, group, doc))
    doc, group, inside, place, length = doc[order], group[order], inside[order], place[order], items.length[which][order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (group[1:] != group[:-1]) | (inside[1:] != inside[:-1] + 1) | (place[1:] != place[:-1] + 1)
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, len(doc))) - 1 + length[first]
    best = first[np.lexsort((place[first], -size, group[first], doc[first]))]
    longest = dict(zip(first.tolist(), size.tolist()))
    seen = None
    for i in best.tolist():
        if (pair := (doc[i], group[i])) == seen:
            continue
        seen = pair
        for item_id in items.ids[group[i]]:
            found[doc[i]]["matches"].append({"item_id": item_id, "n_words": longest[i], "item_start": int(inside[i]),
                                             "doc_start": int(place[i] - base[doc[i]])})
    return found


def _scanner(items, window: int):
    """Arrow UDF from text to what the items of a broadcast block match in it."""
    @F.arrow_udf(FOUND_TYPE)
    def scan(text: pa.Array) -> pa.Array:
        found = scan_shard(text.cast(pa.binary()).to_pylist(), items.value, window)
        return pa.array(found, pa.struct([("n_words", pa.int64()), ("spans", pa.list_(_SPAN)),
                                          ("matches", pa.list_(_MATCH))]))
    return scan


def item_blocks(items: DataFrame, item_col: str, text_col: str, window: int, block_bytes: int = BLOCK_BYTES):
    """The items as broadcast blocks of bounded size; items of equal text share one entry."""
    spark = items.sparkSession
    distinct = (items.where(F.col(text_col).isNotNull())
                .groupBy(F.col(text_col).cast("binary").alias("text"))
                .agg(F.sort_array(F.collect_set(F.coalesce(F.col(item_col).cast("string"), F.lit("")))).alias("ids")))
    total = distinct.agg(F.sum(F.length("text") + 16 * F.size("ids"))).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    for block in range(blocks):
        rows = distinct.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        yield spark.sparkContext.broadcast(ItemSuffixes([(r.ids, bytes(r.text)) for r in rows], window))


def hit_words(found: Column) -> Column:
    """Number of words that at least one span covers."""
    start = F.struct(F.lit(0).cast("bigint").alias("end"), F.lit(0).cast("bigint").alias("total"))
    return F.aggregate(F.array_sort(found["spans"]), start, lambda acc, s: F.struct(
        F.greatest(acc["end"], s["end"]).alias("end"),
        (acc["total"] + F.greatest(F.lit(0), s["end"] - F.greatest(acc["end"], s["start"]))).alias("total")),
        lambda acc: acc["total"])


def with_matches(docs: DataFrame, items: DataFrame, text_col: str = "text", item_col: str = "item_id",
                 item_text_col: str = "text", window: int = WINDOW, name: str = "found",
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with a struct column ``name``: word count, hit spans (in words) and the longest match per item.

    A hit is any occurrence of ``window`` consecutive words of an item, or of a
    whole item that has fewer.  Null texts have no words; null or wordless
    items match nothing; items of equal text are all reported.  Other columns
    and repeated rows pass through unchanged.
    """
    bound_batches(docs.sparkSession)
    frame = docs
    for n, block in enumerate(item_blocks(items, item_col, item_text_col, window, block_bytes)):
        scanned = _scanner(block, window)(F.col(text_col))
        if n == 0:
            frame = docs.withColumn(name, scanned)
            continue
        # A benchmark of several blocks: write what is known so far, so that one block at a time is in memory.
        more = free_name(frame, "more")
        frame = stage(frame, "matches").withColumn(more, scanned)
        frame = frame.withColumn(name, F.struct(
            F.col(name)["n_words"].alias("n_words"),
            F.concat(F.col(name)["spans"], F.col(more)["spans"]).alias("spans"),
            F.concat(F.col(name)["matches"], F.col(more)["matches"]).alias("matches"))).drop(more)
    return frame


def remove_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text", item_col: str = "item_id",
                        item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """The documents in which no window of any item occurs, with their columns as they were."""
    name = free_name(docs, "found")
    found = with_matches(docs, items, text_col, item_col, item_text_col, window, name)
    return found.where(F.size(F.col(name)["spans"]) == 0).select(*[F.col(f"`{c}`") for c in docs.columns])
