"""Whole-table jobs of the text operators, each a function of ``(spark, base_dir)``.

They read ``<base_dir>/<name>.parquet`` whole and return one row per document
unless stated otherwise.  Digest columns let two runs, or another
implementation, be compared without the texts themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maskspark.llm import (alignment, bpe, collocations, decontamination, language, neighbours, pii, quality, repeats, secrets,
                           similarity, toxicity)
from maskspark.llm.spans import list_spans
from maskspark.llm.text import hex_sha256
from maskspark.sources.tables import read_table
from maskspark.session import bound_batches


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every text with the byte-level BPE ranks in TOKENIZER_DIR, decode it again, and digest both."""
    ranks = bpe.send_ranks(spark)
    encoded = bpe.with_tokens(read_table(spark, base_dir, "documents").select("doc_id", "text"), ranks)
    return encoded.select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
        hex_sha256(F.array_join(F.col("token_ids").cast("array<string>"), " ")).alias("ids_sha256"),
        hex_sha256(bpe.decoded(F.col("token_ids"), ranks)).alias("decoded_sha256"))


def labelled_severity(spark: SparkSession, base_dir: str, docs: DataFrame) -> DataFrame:
    """Texts with a severity grade, from a bounded sample of ``labels``.

    Grades: 0 clean, 1 toxic, 2 toxic and also of low quality.
    """
    labels = toxicity.bounded_sample(read_table(spark, base_dir, "labels"), "doc_id", toxicity.FIT_ROWS)
    grade = F.when(F.col("toxic") == 0, 0).when(F.col("quality") == 0, 2).when(F.col("toxic") == 1, 1)
    # The sample has FIT_ROWS small rows at most.
    return docs.select("doc_id", "text").join(F.broadcast(labels.select("doc_id", grade.alias("grade"))), "doc_id")


def toxicity_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected severity of every document and whether it is rejected as toxic."""
    docs = read_table(spark, base_dir, "documents")
    model = toxicity.train(labelled_severity(spark, base_dir, docs))
    scored = docs.select("doc_id", toxicity.severity(F.col("text"), model, spark).alias("s"))
    return scored.select("doc_id", F.col("s.severity"), F.col("s.p_toxic"), (F.col("s.p_toxic") >= toxicity.REJECT_AT).alias("toxic"))


def in_fold(key: Column) -> Column:
    """Whether a row is held out from training: one third of the keys, by CRC-32 of their text."""
    return F.crc32(key.cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every text by a network trained on two thirds of the documents."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    model = language.train(docs.where(~in_fold(F.col("doc_id"))))
    found = docs.select("doc_id", in_fold(F.col("doc_id")).alias("held_out"),
                        language.identify(F.col("text"), model, spark).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def secret_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every text: counts per fixed pattern, and all spans with those of the character models."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return _listed_spans(docs, secrets.secret_spans(F.col("text"), secrets.train(secrets.labelled_samples(docs))),
                         ["assign", "access", "hex"])


def personal_data_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every text: counts per fixed pattern, and all spans with those found by their cues."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return _listed_spans(docs, pii.personal_spans(F.col("text"), pii.learn_cues(docs)), ["email", "ip", "card", "phone"])


def _listed_spans(docs: DataFrame, spans: dict[str, Column], base: list[str]) -> DataFrame:
    found = docs.select("doc_id", *[s.alias(kind) for kind, s in spans.items()])
    return found.select("doc_id", *[F.size(kind).cast("bigint").alias(f"n_{kind}") for kind in base],
                        hex_sha256(list_spans({kind: F.col(kind) for kind in base})).alias("base_sha256"),
                        list_spans({kind: F.col(kind) for kind in spans}).alias("spans"))


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark passages in every document: words hit, and the items found with their longest matches."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = decontamination.with_matches(docs, read_table(spark, base_dir, "benchmark")).select(
        "doc_id", "found", decontamination.hit_words(F.col("found")).alias("n_hit"),
        F.array_sort(F.array_distinct(F.transform("found.matches", lambda m: m["item_id"]))).alias("items"))
    return found.select("doc_id", F.col("found.n_words").alias("n_words"), "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        hex_sha256(F.array_join("items", ",")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
                        F.col("found.matches").alias("matches"))


def near_duplicate_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Similarity join of all documents on five-word shingles at a Jaccard index of 0.8 or more."""
    return similarity.similar_texts(read_table(spark, base_dir, "documents"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5 nearest other vectors of every fiftieth vector."""
    return neighbours.nearest(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def repeat_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """What stays of every document without the 200-byte strings that occur more than once in all documents."""
    cut = repeats.without_repeats(read_table(spark, base_dir, "documents"))
    size = F.aggregate("removed", F.lit(0).cast("bigint"), lambda acc, s: acc + s["end"] - s["start"])
    return cut.select("doc_id", F.col("n_bytes").cast("bigint").alias("n_bytes"), size.alias("n_removed"),
                      F.size("removed").cast("bigint").alias("n_spans"), hex_sha256(F.col("kept")).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The phrases of each language whose words stand together far more often than their parts would by chance."""
    return collocations.collocations(read_table(spark, base_dir, "documents"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, ranked by pairs of labelled ones; a quarter of the documents is held out."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = read_table(spark, base_dir, "labels").where(~held_out).select("doc_id", "quality")
    # Texts are measured before they meet their labels, so that no text is shuffled.
    bound_batches(spark)
    measured = docs.select("doc_id", quality.measures_udf(F.coalesce("text", F.lit(""))).alias("measures"))
    model = quality.train_measured(measured.join(labels, "doc_id"))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality(F.col("text"), model, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.ACCEPT_AT).cast("int"))


def token_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of both vocabularies in TOKENIZER_DIR line up in every document."""
    return alignment.align_tokens(read_table(spark, base_dir, "documents"), alignment.send_vocabularies(spark))
