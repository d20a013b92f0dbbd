"""Similarity join of texts by the Jaccard index of their word shingles.

A forest of MinHash tries finds the candidates.  A text is one label of ``DEPTH``
MinHash values in each of ``TREES`` tries, and texts meet below a common prefix.
The search starts with whole labels, which only close texts share, and shortens
the prefixes level by level.  After each level the links found tell, by their
similarities, how many others that level must have missed; the search ends when
the share found reaches the target recall.

Candidates are verified exactly.  Texts that share prefixes, directly or over
others, form a cluster; its shingle sets are compared in blocks of bounded size,
and only counts and one link per text leave a block, never its pairs.  A shorter
prefix only joins clusters, so those that did not grow keep their links.  Equal
texts are one text throughout.
"""

from __future__ import annotations

import zlib
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maskspark.llm.components import components
from maskspark.llm.text import words_of
from maskspark.session import bound_batches, stage

WORDS = 5
SIMILARITY = 0.8
TREES = 32
DEPTH = 8
RECALL = 0.9999
# Shingles of one block of a cluster; a text counts as MIN_WEIGHT at least, which bounds the texts of a block too.
BLOCK_SHINGLES = 1_500_000
MIN_WEIGHT = 1_000

_SLICE = 1 << 16


def shingles_of(words: list[bytes], size: int = WORDS) -> np.ndarray:
    """64-bit hashes of all runs of ``size`` words; a shorter text is one shingle."""
    codes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    if len(codes) < size:
        codes = np.append(codes, np.full(size - len(codes), 1 << 40, np.uint64)) if len(codes) else codes
    if not len(codes):
        return codes
    out = np.zeros(len(codes) - size + 1, np.uint64)
    for k in range(size):
        out = (out ^ codes[k:k + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def meeting_chance(similarity: float | np.ndarray, depth: int, trees: int = TREES) -> float | np.ndarray:
    """Chance that two texts of this similarity share a prefix of ``depth`` values in some tree."""
    return 1 - (1 - similarity ** depth) ** trees


def prefix_depth(similarity: float, recall: float, trees: int = TREES, depth: int = DEPTH) -> int:
    """The longest shared prefix at which two texts of this similarity still meet with the wanted chance."""
    while depth > 1 and meeting_chance(similarity, depth, trees) < recall:
        depth -= 1
    return depth


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Per text, tree and level the last 16 bits of a MinHash value; the texts have shingles."""
    draw = np.random.default_rng(5)
    factors = draw.integers(0, 1 << 31, TREES * DEPTH, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    out = np.zeros((len(sets), TREES * DEPTH), np.uint16)
    first = 0
    while first < len(sets):
        last, held = first, 0
        while last < len(sets) and (last == first or held + len(sets[last]) <= _SLICE):
            held += len(sets[last])
            last += 1
        joined = (np.concatenate(sets[first:last]) >> np.uint64(32)).astype(np.uint32)
        starts = np.cumsum([0, *map(len, sets[first:last - 1])])
        for k in range(TREES * DEPTH):
            out[first:last, k] = np.minimum.reduceat(joined * factors[k] ^ factors[-1 - k], starts) & np.uint32(0xFFFF)
        first = last
    return out


def _sign(texts: pa.Array) -> pa.Array:
    """An id of a text's words, its number of shingles and its labels in all trees, one after the other."""
    words = [words_of(t) if t else [] for t in texts.cast(pa.binary()).to_pylist()]
    sets = [shingles_of(w) for w in words]
    full = [s for s in sets if len(s)]
    labels = iter(signatures(full) if full else [])
    return pa.StructArray.from_arrays([
        pa.array([blake2b(b" ".join(w), digest_size=16).digest() if w else None for w in words], pa.binary()),
        pa.array([len(s) for s in sets], pa.int32()),
        pa.array([next(labels).tobytes() if len(s) else None for s in sets], pa.binary())], ["text_key", "weight", "labels"])


def _distinct_shingles(texts: pa.Array) -> pa.Array:
    return pa.array([np.unique(shingles_of(words_of(t) if t else [])).view(np.int64)
                     for t in texts.cast(pa.binary()).to_pylist()], pa.list_(pa.int64()))


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many elements each set on the left has in common with each on the right.

    Elements of many sets are counted by a matrix product, those of few by their pairs.
    """
    sizes = [len(s) for s in left + right]
    owner = np.repeat(np.arange(len(sizes)), sizes)
    value = np.concatenate(left + right)
    order = np.argsort(value, kind="stable")
    value, owner = value[order], owner[order]
    first = np.flatnonzero(np.append(True, value[1:] != value[:-1]))
    count = np.diff(np.append(first, len(value)))
    in_left = np.add.reduceat((owner < len(left)).astype(np.int64), first)
    in_right = count - in_left
    out = np.zeros((len(left), len(right)), np.float32)
    pairs = in_left * in_right
    few = (pairs > 0) & (pairs <= 64)
    # Within an element the owners rise, so those on the left come first.
    a, b, n = first[few], in_left[few], pairs[few]
    which = np.repeat(np.arange(len(n)), n)
    nth = np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)
    width = in_right[few][which]
    i, j = owner[a[which] + nth // width], owner[a[which] + b[which] + nth % width] - len(left)
    out += np.bincount(i * len(right) + j, minlength=out.size).reshape(out.shape)
    many = np.flatnonzero(pairs > 64)
    for at in range(0, len(many), 1024):
        part = many[at:at + 1024]
        table = np.zeros((len(sizes), len(part)), np.float32)
        for column, k in enumerate(part.tolist()):
            table[owner[first[k]:first[k] + count[k]], column] = 1
        out += table[:len(left)] @ table[len(left):].T
    return out


def linked(left: list[np.ndarray], right: list[np.ndarray], similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Which sets on the left reach the similarity with which on the right, and the similarities."""
    shared = shared_counts(left, right)
    either = np.array([len(s) for s in left])[:, None] + np.array([len(s) for s in right]) - shared
    return shared >= similarity * either - 1e-6, shared / either


def roots(links: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text on both sides the smallest id that the links connect it with."""
    last = np.iinfo(np.int64).max
    square = len(left) == len(right) and bool((left == right).all())
    while True:
        to_right = np.minimum(right, np.where(links, left[:, None], last).min(0))
        to_left = np.minimum(left, np.where(links, to_right, last).min(1))
        if square:
            to_right = to_left = np.minimum(to_left, to_right)
        if (to_left == left).all() and (to_right == right).all():
            return left, right
        left, right = to_left, to_right


def _compare(similarity: float, depths: range):
    """Function for ``applyInArrow``: links within the clusters, or between two blocks of one, of a group of rows.

    ``n_weak`` counts the links in the lower half of the accepted similarities and ``n_expected``, for each of the
    depths, how many there must be if a search at that depth finds so many.
    """
    def compare(table: pa.Table) -> pa.Table:
        cluster, side = table["cluster"].to_numpy(), table["side"].to_numpy()
        ids = table["text_id"].to_numpy()
        lists = table["shingles"].combine_chunks()
        ends = lists.offsets.to_numpy()
        values = lists.values.to_numpy()
        sets = [values[a:b] for a, b in zip(ends[:-1], ends[1:])]
        found: list[tuple[np.ndarray, ...]] = []
        order = np.lexsort((ids, side, cluster))
        for rows in np.split(order, np.flatnonzero(np.diff(cluster[order])) + 1):
            within = not side[rows].any()
            left, right = (rows, rows) if within else (rows[side[rows] == 1], rows[side[rows] == 2])
            if not len(left) or not len(right) or len(rows) < 2:
                continue
            links, alike = linked([sets[i] for i in left], [sets[i] for i in right], similarity)
            if within:
                np.fill_diagonal(links, False)
            weak = np.nonzero(links & (alike < (1 + similarity) / 2))
            expected = [1 / meeting_chance(alike[weak], d) for d in depths]
            # One link from each text to the first of its group keeps the group together.
            for axis, (mine, root) in enumerate(zip((left,) if within else (left, right), roots(links, ids[left], ids[right]))):
                counts = links.sum(1 - axis)
                has = counts > 0
                sums = [np.bincount(weak[axis], w, len(mine))[has] for w in (None, *expected)]
                found.append((ids[mine[has]], counts[has], root[has], sums[0], np.column_stack(sums[1:])))
        parts = [np.concatenate([f[k] for f in found]) if found else np.empty(0, np.int64) for k in range(5)]
        return pa.table({"text_id": pa.array(parts[0], pa.int64()), "n_links": pa.array(parts[1], pa.int64()),
                         "partner": pa.array(parts[2], pa.int64()), "n_weak": pa.array(parts[3], pa.int64()),
                         "n_expected": pa.array(list(parts[4]), pa.list_(pa.float64()))})
    return compare


def _clusters(own: DataFrame, depth: int) -> DataFrame:
    """``node`` and ``component`` of the texts that share a prefix of ``depth`` values with others."""
    size = np.dtype(np.uint16).itemsize
    prefixes = F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda tree: F.xxhash64(
        tree, F.substring("labels", tree * (DEPTH * size) + 1, F.lit(depth * size))))
    nodes = own.select("text_id", F.explode(prefixes).alias("prefix"))
    shared = nodes.groupBy("prefix").agg(F.min("text_id").alias("low"), F.max("text_id").alias("high")).where("low <> high")
    return components(_star_edges(nodes.join(shared, "prefix").select("text_id", "low")), "text_id", "low")


def _star_edges(meetings: DataFrame) -> DataFrame:
    """Edges ``text_id``, ``low`` that connect the same texts as ``meetings`` does, with few for each text.

    A text that meets a different ``low`` in every tree is tied to the smallest of them alone.  So are the
    others, once for all texts that share them.
    """
    own = meetings.groupBy("text_id").agg(F.collect_set("low").alias("lows")).withColumn("low", F.array_min("lows"))
    return own.select(F.explode(F.array_union(F.array("text_id"), "lows")).alias("text_id"), "low").distinct()


def _links(texts: DataFrame, own: DataFrame, clusters: DataFrame, similarity: float, depths: range,
           block_shingles: int) -> DataFrame:
    """The links within the clusters as ``_compare`` gives them."""
    weighed = clusters.join(own.select(F.col("text_id").alias("node"),
                                       F.greatest("weight", F.lit(MIN_WEIGHT)).cast("bigint").alias("weight")), "node")
    blocks = weighed.groupBy("component").agg(F.ceil(F.sum("weight") / block_shingles).alias("n_blocks"))
    placed = stage(weighed.join(blocks, "component").select(
        F.col("node").alias("doc"), F.col("component").alias("cluster"), "n_blocks", "weight",
        F.pmod(F.xxhash64("node"), "n_blocks").alias("block")), "clusters")
    shards = int((placed.agg(F.sum("weight")).first()[0] or 0) // block_shingles) + 1
    # Each block meets every block of its cluster once; clusters of one block share their group with others.
    # Sides: 0 where a block meets itself, else 1 for the lower and 2 for the higher block, either of which may be empty.
    meetings = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("n_blocks") - 1), lambda b: F.struct(
        F.when(F.col("n_blocks") == 1, F.pmod(F.xxhash64("cluster"), F.lit(shards)))
        .otherwise(F.xxhash64("cluster", F.least("block", b), F.greatest("block", b))).alias("meeting"),
        F.when(F.col("block") == b, 0).when(F.col("block") < b, 1).otherwise(2).alias("side")))
    distinct_shingles = F.arrow_udf(_distinct_shingles, "array<bigint>")
    sets = (texts.join(placed, "doc").select("doc", "cluster", "n_blocks", "block", distinct_shingles("text").alias("shingles"))
            .select(F.col("doc").alias("text_id"), "cluster", "shingles", F.explode(meetings).alias("m"))
            .select("text_id", "cluster", "shingles", "m.meeting", "m.side"))
    return sets.groupBy("meeting").applyInArrow(
        _compare(similarity, depths), "text_id bigint, n_links bigint, partner bigint, n_weak bigint, n_expected array<double>")


def _forest_links(texts: DataFrame, own: DataFrame, similarity: float, recall: float, block_shingles: int) -> DataFrame:
    """All links, from prefixes that get shorter until the target recall."""
    least = prefix_depth(similarity, recall)
    depths = range(least, DEPTH + 1)
    links = settled = None
    for depth in reversed(depths):
        clusters = _clusters(own, depth)
        sizes = clusters.groupBy("component").agg(F.count("*").alias("size"))
        if links is None:
            links = stage(_links(texts, own, clusters, similarity, depths, block_shingles), "links")
        else:
            same = stage(sizes.join(settled, ["component", "size"], "left_semi").select("component"), "settled")
            kept = links.join(clusters.join(same, "component").select(F.col("node").alias("text_id")), "text_id", "left_semi")
            grown = clusters.join(same, "component", "left_anti").select("node", "component")
            links = stage(kept.unionByName(_links(texts, own, grown, similarity, depths, block_shingles)), "links")
        settled = sizes
        weak, expected = links.agg(F.sum("n_weak"), F.sum(F.col("n_expected")[depth - least])).first()
        # Without a weak link nothing is measured, and the search goes on to the depth that is enough for any link.
        if weak and weak >= recall * expected:
            break
    return links


def similar_texts(docs: DataFrame, key: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY,
                  recall: float = RECALL, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """One row per document: ``key``, ``class_id``, ``n_links`` and ``n_copies``.

    ``n_links`` counts the different texts that reach the similarity with the
    document's text.  ``class_id`` is the smallest key among all documents that
    links or equal words connect it with.  ``n_copies`` counts the documents with
    the same words, this one included.  Texts without words link with nothing and
    are classes of their own.  ``key`` is an integer that tells documents apart.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(F.col(key).cast("bigint").alias("doc"), F.col(text_col).alias("text"))
    sign = F.arrow_udf(_sign, "struct<text_key:binary,weight:int,labels:binary>")
    signed = stage(texts.select("doc", sign("text").alias("s")).select("doc", "s.*"), "signatures")
    copies = (signed.where(F.col("text_key").isNotNull()).groupBy("text_key")
              .agg(F.min("doc").alias("text_id"), F.count("*").alias("n_copies")))
    copies = stage(copies, "copies")
    own = stage(signed.withColumnRenamed("doc", "text_id").join(copies.select("text_id"), "text_id", "left_semi")
                .select("text_id", "weight", "labels"), "texts")
    links = _forest_links(texts, own, similarity, recall, block_shingles)

    groups = components(links, "text_id", "partner").withColumnRenamed("node", "text_id")
    counted = links.groupBy("text_id").agg(F.sum("n_links").alias("n_links"))
    found = copies.join(counted, "text_id", "left").join(groups, "text_id", "left")
    return signed.select("doc", "text_key").join(found, "text_key", "left").select(
        F.col("doc").alias(key), F.coalesce("component", "text_id", "doc").alias("class_id"),
        F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links"),
        F.coalesce("n_copies", F.lit(1).cast("bigint")).alias("n_copies"))


def keep_one_per_class(docs: DataFrame, key: str = "doc_id", text_col: str = "text",
                       similarity: float = SIMILARITY) -> DataFrame:
    """The documents without near duplicates: of each class only the one with the smallest key stays."""
    gone = similar_texts(docs, key, text_col, similarity).where(F.col("class_id") != F.col(key)).select(key)
    return docs.join(gone, key, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
