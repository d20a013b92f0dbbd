"""Prepare a training corpus: from raw documents to token ids.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, base_dir)`` and
returns a DataFrame that is written as Parquet and read again as the next step's
``docs``.  All but the last return the columns of the documents table.

``run(spark, base_dir)`` applies them to ``<base_dir>/documents.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskspark.llm import bpe, decontamination, jobs, secrets, similarity, toxicity
from maskspark.session import stage
from maskspark.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the severity model, fitted on ``labels``, takes for toxic go."""
    return toxicity.remove_toxic(docs, toxicity.train(jobs.labelled_severity(spark, base_dir, docs)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of each class of near duplicates one document stays."""
    return similarity.keep_one_per_class(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark go."""
    return decontamination.remove_contaminated(docs, read_table(spark, base_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Secrets in the texts are replaced by a marker; every document stays."""
    clean = docs.withColumn("text", secrets.redacted(F.col("text"), secrets.train(secrets.labelled_samples(docs))))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The token ids of every text, with the document's id, language and source."""
    encoded = bpe.with_tokens(docs.select("doc_id", "lang", "source", "text"), bpe.send_ranks(spark))
    return encoded.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The encoded corpus made of all documents below ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
