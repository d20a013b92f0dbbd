"""Word sequences that stand together more often than their parts would by chance.

The texts are cut at punctuation and line ends into pieces and these into words.
Everything is counted within one language.  Frequent phrases are found by
partitioning:

1. The words of each language are counted.
2. Each task mines its shard of the texts completely for phrases that reach the
   shard's share of the minimum count, and reports by how much they do.  A phrase
   that stays below its share in every shard cannot reach the minimum in all of
   them, so the union of the reports misses nothing.  What shards without a
   report can hold at most is known too, which rules out most of the phrases
   that reach the share of a single shard by chance.
3. All tasks count the phrases that are left exactly.  There are as many tasks as
   cores, and each adds up what it has counted before it reports, so that the
   reports do not grow with the number of files as well as with that of phrases.

Step 2 runs once for pairs of words and once for longer phrases, which must consist
of such pairs.  In a very large corpus a shard's share is a single occurrence;
the reports are then complete counts.

Neither the words nor the union need fit into memory: tasks learn them as a
Bloom filter of bounded size.  A phrase that it lets through by mistake does so in
every shard, so its count is exact too and falls below the minimum at the end.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from maskspark.session import bound_batches, stage

MIN_COUNT = 100
MAX_WORDS = 5
TOP = 2_000
NO_LANGUAGE = "und"
# Words of a shard: what a task mines at a time.
SHARD_WORDS = 1 << 22
# Different phrases whose counts a task adds up before it reports them.
HELD_PHRASES = 1 << 21
# Bits of the filter per phrase, and in all at most.
BITS_PER_PHRASE = 16
MAX_BITS = 1 << 28
# A longer phrase absorbs its parts when it makes up this percentage of their occurrences.
ABSORBED_AT = 100
# Parts in which the best phrases of a language are chosen before they meet.
TOP_PARTS = 64

_BREAK = 0xFF
# A-Z become lower case, and punctuation and line ends a byte that UTF-8 never uses.
_FOLD = bytes(_BREAK if chr(b) in ".,;:!?\n\v\f\r" else ord(chr(b).lower()) if b < 128 else b for b in range(256))
_ODD = np.uint64(0x9E3779B97F4A7C15)

# Reports name phrases by their hash; null stands for the language as a whole.
REPORTED = "lang string, hash bigint, n bigint"
COUNTED = "lang string, n_words int, phrase string, n bigint"


def words_and_breaks(texts: list[bytes]) -> list[bytes]:
    """Words of all texts in order, with a break wherever no phrase may pass."""
    return b"\n".join(texts).translate(_FOLD).replace(b"\xff", b" \xff ").split()


class PhraseFilter:
    """A Bloom filter of phrase hashes with two bits for each."""

    def __init__(self, bits: np.ndarray):
        self.bits, self.mask = bits, np.uint64(len(bits) * 64 - 1)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        for place in (hashes & self.mask, (hashes >> np.uint64(32)) & self.mask):
            found &= (self.bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1
        return found


def build_filter(phrases: DataFrame) -> PhraseFilter:
    """Filter over a column ``hash``; its size follows the number of rows up to ``MAX_BITS``."""
    size = 1 << 12
    wanted = min(MAX_BITS, BITS_PER_PHRASE * phrases.count())
    while size < wanted:
        size *= 2
    places = F.array(F.col("hash").bitwiseAND(size - 1), F.shiftrightunsigned("hash", 32).bitwiseAND(size - 1))
    set_bits = (phrases.select(F.explode(places).alias("place"))
                .groupBy(F.shiftright("place", 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, int(place & 63))")).alias("bits"))).toArrow()
    bits = np.zeros(size // 64, np.uint64)
    bits[set_bits["at"].to_numpy()] = set_bits["bits"].to_numpy().view(np.uint64)
    return PhraseFilter(bits)


class WordNumbers(dict):
    """Numbers for words, dealt out in the order in which they first occur; a break has the first."""

    def __init__(self):
        super().__init__({b"\xff": 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


@dataclass
class Shard:
    """Texts of one language as word numbers, 0 where no phrase may pass."""

    lang: str
    total: int | None
    ids: np.ndarray
    spelled: list[bytes]

    def phrases(self, longest: int, keep: Callable[[int, np.ndarray, np.ndarray], np.ndarray]):
        """Length, first places, hashes and counts of the phrases that ``keep`` accepts, shortest first.

        A phrase is looked at only where both phrases shorter by one word were accepted.
        """
        seed = xxhash.xxh32_intdigest(self.lang)
        hashes = np.array([xxhash.xxh3_64_intdigest(w, seed) for w in self.spelled], np.uint64)
        # Number of the accepted phrase that starts at each place, or -1.
        number = self.ids.astype(np.int64) - 1
        for length in range(1, longest + 1):
            if length > 1:
                places = np.flatnonzero((number[:-1] >= 0) & (number[1:] >= 0))
                codes = number[places] * (number.max(initial=0) + 1) + number[places + 1]
            else:
                places = np.flatnonzero(number >= 0)
                codes = number[places]
            if not len(places):
                return
            order = np.argsort(codes)
            places, codes = places[order], codes[order]
            del order
            starts = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
            del codes
            first, counts = places[starts], np.diff(starts, append=len(places))
            hashed = np.zeros(len(first), np.uint64)
            for i in range(length):
                hashed = (hashed ^ hashes[self.ids[first + i]]) * _ODD
                hashed ^= hashed >> np.uint64(29)
            kept = keep(length, counts, hashed)
            yield length, first[kept], hashed[kept], counts[kept]
            number[:] = -1
            number[places] = np.repeat(np.where(kept, np.cumsum(kept) - 1, -1), counts)


def shards_of(batches: Iterator[pa.RecordBatch], most_words: int) -> Iterator[Shard]:
    """Shards of a bounded number of words from rows of lang, total and text."""
    numbers, ids, totals, held = defaultdict(WordNumbers), defaultdict(list), {}, 0

    def full() -> Iterator[Shard]:
        for lang, parts in ids.items():
            yield Shard(lang, totals[lang], np.concatenate(parts), list(numbers[lang]))

    for batch in batches:
        texts = defaultdict(list)
        for lang, total, text in zip(*(batch[c].to_pylist() for c in ("lang", "total", "text"))):
            texts[lang].append(text)
            totals[lang] = total
        for lang, mine in texts.items():
            words = words_and_breaks(mine)
            ids[lang] += [np.fromiter(map(numbers[lang].__getitem__, words), np.int32, len(words)), np.zeros(1, np.int32)]
            held += len(words)
        if held >= most_words:
            yield from full()
            numbers, ids, held = defaultdict(WordNumbers), defaultdict(list), 0
    yield from full()


def _reported(lang: str, hashed: np.ndarray | None, counts: np.ndarray) -> pa.RecordBatch:
    hashes = pa.nulls(len(counts), pa.int64()) if hashed is None else pa.array(hashed.view(np.int64))
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(counts), pa.string()), hashes, pa.array(counts)], ["lang", "hash", "n"])


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word, and of all words of each language."""
    for shard in shards_of(batches, SHARD_WORDS):
        yield _reported(shard.lang, None, np.array([np.count_nonzero(shard.ids)]))
        for _, _, hashed, counts in shard.phrases(1, lambda length, counts, hashed: counts > 0):
            yield _reported(shard.lang, hashed, counts)


def _mine(known, known_words: int, longest: int, min_count: int):
    """Task that reports phrases longer than ``known_words`` which reach its shards' shares of the minimum.

    A report holds what a phrase has beyond the most that a shard without a
    report can hold; for the language it holds that most.
    """
    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards_of(batches, SHARD_WORDS):
            share = max(1, -(-min_count * np.count_nonzero(shard.ids) // max(shard.total, 1)))

            def keep(length: int, counts: np.ndarray, hashed: np.ndarray, share=share) -> np.ndarray:
                return (counts >= share) & known.value.holds(hashed) if length <= known_words else counts >= share

            yield _reported(shard.lang, None, np.array([share - 1]))
            for length, _, hashed, counts in shard.phrases(longest, keep):
                if length > known_words:
                    yield _reported(shard.lang, hashed, counts - (share - 1))
    return mine


def _summed(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    """Counts with one row for each phrase."""
    keys = ["lang", "n_words", "phrase"]
    summed = pa.Table.from_batches(counts).group_by(keys, use_threads=False).aggregate([("n", "sum")])
    return summed.select([*keys, "n_sum"]).rename_columns([*keys, "n"]).to_batches()


def _count(listed, longest: int, shard_words: int):
    """Task that counts the phrases of its texts that ``listed`` holds."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for shard in shards_of(batches, shard_words):
            for length, first, _, counts in shard.phrases(longest, lambda length, counts, hashed: listed.value.holds(hashed)):
                phrases = [b" ".join([shard.spelled[i] for i in row]) for row in shard.ids[first[:, None] + np.arange(length)].tolist()]
                held.append(pa.RecordBatch.from_arrays(
                    [pa.array([shard.lang] * len(first), pa.string()), pa.array(np.full(len(first), length, np.int32)),
                     pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(counts)], ["lang", "n_words", "phrase", "n"]))
            held = _summed(held) if held else held
            if sum(map(len, held)) >= HELD_PHRASES:
                yield from held
                held = []
        yield from held
    return count


def frequent_phrases(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", min_count: int = MIN_COUNT,
                     max_words: int = MAX_WORDS) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``max_words`` words that occur ``min_count`` times in their language, and the words of each language.

    The first table has lang, n_words, phrase and n, the second lang and total.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.lit(None).cast("bigint").alias("total"),
                        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))

    def summed(task) -> DataFrame:
        return texts.mapInArrow(task, REPORTED).groupBy("lang", "hash").agg(F.sum("n").alias("n"))

    found = stage(summed(count_words).where((F.col("n") >= min_count) | F.col("hash").isNull()), "words")
    # Written on its own so that its size is known: one row a language.
    totals = stage(found.where("hash is null").select("lang", F.col("n").alias("total")), "language-sizes")
    texts = texts.drop("total").join(totals, "lang").select("lang", "total", "text")
    found = found.where("hash is not null").select("hash")
    for known_words, longest in ((1, min(2, max_words)), (2, max_words)):
        if longest > known_words:
            known = spark.sparkContext.broadcast(build_filter(found))
            reports = stage(summed(_mine(known, known_words, longest, min_count)), "reports")
            unreported = stage(reports.where("hash is null").select("lang", F.col("n").alias("most")), "unreported")
            proposed = reports.where("hash is not null").join(unreported, "lang").where(F.col("n") + F.col("most") >= min_count)
            found = found.unionByName(proposed.select("hash"))
    listed = spark.sparkContext.broadcast(build_filter(found))
    # Shards half as large as those that are mined leave room for the counts of a whole task.
    counted = (texts.coalesce(spark.sparkContext.defaultParallelism).mapInArrow(_count(listed, max_words, SHARD_WORDS // 2), COUNTED).groupBy("lang", "n_words", "phrase").agg(F.sum("n").alias("n"))
               .where(F.col("n") >= min_count))
    return stage(counted, "phrases"), totals


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", min_count: int = MIN_COUNT,
                 max_words: int = MAX_WORDS, top: int = TOP, absorbed_at: int = ABSORBED_AT) -> DataFrame:
    """The ``top`` phrases of each language whose words stand together most often against chance.

    A phrase of 2 to ``max_words`` words with ``a`` occurrences is cut into two
    parts with ``l`` and ``r`` occurrences; of all cuts the one with the lowest
    ``score = floor(1000 * a * n / (l * r))`` counts, the earliest if several
    have it, where ``n`` is the number of words in the language.  Phrases that lie inside
    a longer one with at least ``absorbed_at`` percent of their occurrences are left out.
    Ranks go by score, then occurrences, then the phrase itself.

    Null texts are empty, a null language is ``und``, repeated rows count each time,
    other columns are ignored, and an empty table gives no rows.
    """
    found, totals = frequent_phrases(docs, lang_col, text_col, min_count, max_words)
    part = found.select("lang", "phrase", "n")
    phrases = found.where("n_words > 1").withColumn("words", F.split("phrase", " "))
    inner = F.expr("""flatten(transform(sequence(2, n_words - 1), size ->
        transform(sequence(1, n_words - size + 1), start -> array_join(slice(words, start, size), ' '))))""")
    longer = (phrases.where("n_words > 2").select("lang", F.explode(inner).alias("phrase"), "n")
              .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    kept = (phrases.join(longer, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < absorbed_at * F.col("n"))))
    cuts = (kept.select("lang", "phrase", F.col("n").alias("a"), "words", "n_words", F.explode(F.expr("sequence(1, n_words - 1)")).alias("cut"))
            .withColumn("first", F.expr("array_join(slice(words, 1, cut), ' ')"))
            .withColumn("rest", F.expr("array_join(slice(words, cut + 1, n_words), ' ')")))
    both = (cuts.join(part.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
            .join(part.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
            .join(totals.select("lang", F.col("total").alias("n")), "lang"))
    whole = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "n", "l", "r")}
    both = both.withColumn("above", whole["a"] * whole["n"] * F.lit(1000)).withColumn("below", whole["l"] * whole["r"])
    scored = (both.withColumn("score", F.expr("above div below")).groupBy("lang", "phrase", "a", "n")
              .agg(F.min(F.struct("score", "cut", "l", "r")).alias("best")).select("lang", "phrase", "a", "n", "best.*"))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # The best of each part first, so that no task sorts all phrases of a language.
    parts = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(TOP_PARTS))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= top)
    return (best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
