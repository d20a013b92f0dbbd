"""Toxicity grades by cumulative-link ordinal regression on sparse text features.

The grades are ordered, and one weight vector serves all of them: the chance of
a grade above ``k`` is ``sigmoid(w.x - t[k])`` with rising thresholds ``t``.  The
score of a text is its expected grade.

Features are the distinct words of a text and the distinct word beginnings of
``STEM`` characters, so that inflected forms count as their stem does.  Spark
counts every feature over the labelled texts by grade and keeps all that toxic
texts hold more or less often than chance explains; the weights are then fitted
on a bounded sample of labelled rows, which bounds the number of features too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from maskspark.llm.text import words_of
from maskspark.session import bound_batches, stage

STEM = 4
MIN_TEXTS = 5
# Chi-squared value with one degree of freedom that chance exceeds once in a hundred times.
MIN_DEVIATION = 6.63
# Labelled rows that the weights are fitted on, at most.
FIT_ROWS = 20_000
REJECT_AT = 0.5


def features_of(raw: bytes | None) -> set[bytes]:
    """Distinct words, and ``^`` with the first characters of words longer than that."""
    if not raw:
        return set()
    words = set(words_of(raw))
    return words | {b"^" + stem for w in words if len(w) > STEM
                    for stem in [w.decode("utf-8", "ignore")[:STEM].encode()]}


@F.arrow_udf(ArrayType(BinaryType()))
def _features(text: pa.Array) -> pa.Array:
    return pa.array([list(features_of(t)) for t in text.cast(pa.binary()).to_pylist()], pa.list_(pa.binary()))


class SeverityModel:
    """Weights shared by all thresholds, and one threshold per step between grades."""

    def __init__(self, index: dict[bytes, int], weights: np.ndarray, thresholds: np.ndarray):
        self.index, self.weights, self.thresholds = index, weights, thresholds

    def above(self, raw: bytes | None) -> np.ndarray:
        """Chance of a grade above each step; a text without words is clean."""
        features = features_of(raw)
        if not features:
            return np.zeros(len(self.thresholds))
        get = self.index.get
        value = sum(self.weights[i] for f in features if (i := get(f)) is not None)
        return 1 / (1 + np.exp(np.clip(self.thresholds - value, -40, 40)))


def fit_ordinal(flat: np.ndarray, sizes: np.ndarray, grades: np.ndarray, n_features: int, steps: int,
                rounds: int = 1_000, rate: float = 0.3, penalty: float = 1e-5) -> tuple[np.ndarray, np.ndarray]:
    """Maximum likelihood by Adam steps on whole-sample gradients.

    ``flat`` holds the feature numbers of all texts in a row, ``sizes`` how many each text has.  Each step between grades is
    a binary outcome (grade above it or not) of the same ``w.x``, so its errors
    add up in the shared weights.
    """
    owner = np.repeat(np.arange(len(sizes)), sizes)
    target = (grades[:, None] > np.arange(steps)).astype(float)
    share = np.clip(target.mean(0), 1e-4, 1 - 1e-4)
    params = np.concatenate([np.zeros(n_features), np.log((1 - share) / share)])
    first, second = np.zeros_like(params), np.zeros_like(params)
    for n in range(1, rounds + 1):
        value = np.bincount(owner, params[:n_features][flat], minlength=len(sizes))
        error = 1 / (1 + np.exp(np.clip(params[n_features:] - value[:, None], -40, 40))) - target
        by_row = error.sum(1)
        slope = np.concatenate([np.bincount(flat, by_row[owner], minlength=n_features) / len(sizes)
                                + penalty * params[:n_features], -error.mean(0)])
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        params = params - rate * (first / (1 - 0.9 ** n)) / (np.sqrt(second / (1 - 0.999 ** n)) + 1e-8)
        params[n_features:] = np.maximum.accumulate(params[n_features:])
    return params[:n_features], params[n_features:]


def bounded_sample(labels: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of a table of labels, chosen by a hash of their key; all rows if there are fewer."""
    total = labels.count()
    if total <= rows:
        return labels
    return labels.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 20)) < int((1 << 20) * rows / total))


def train(labelled: DataFrame, text_col: str = "text", grade_col: str = "grade",
          min_deviation: float = MIN_DEVIATION) -> SeverityModel:
    """Fit a model on labelled texts, a bounded sample of them where there are many.

    Grades are integers from 0, which is clean.  Rows without text or grade teach
    nothing; where no text is toxic (or all are), every text gets the same grade.
    """
    spark = labelled.sparkSession
    bound_batches(spark)
    rows = stage(labelled.where(F.col(text_col).isNotNull() & F.col(grade_col).isNotNull())
                 .select(F.col(text_col).alias("text"), F.col(grade_col).cast("int").alias("grade")), "labelled")
    sizes = {r.grade: r.n for r in rows.groupBy("grade").agg(F.count("*").alias("n")).collect()}
    total, toxic = sum(sizes.values()), sum(n for g, n in sizes.items() if g > 0)
    if toxic in (0, total):
        return SeverityModel({}, np.empty(0), np.full(1, -40.0 if toxic else 40.0))
    # Squared deviation of a feature's toxic texts from the number that independence would give, over its variance.
    share = toxic / total
    deviation = F.pow(F.col("n_toxic") - F.col("n") * share, 2) / (F.col("n") * share * (1 - share))
    chosen = (rows.select(F.explode(_features("text")).alias("feature"), (F.col("grade") > 0).cast("int").alias("toxic"))
              .groupBy("feature").agg(F.count("*").alias("n"), F.sum("toxic").alias("n_toxic"))
              .where((F.col("n") >= min(MIN_TEXTS, toxic)) & (deviation >= min_deviation)).orderBy("feature").collect())
    index = {bytes(r.feature): i for i, r in enumerate(chosen)}
    shared = spark.sparkContext.broadcast(index)

    @F.arrow_udf("array<int>")
    def numbers(text: pa.Array) -> pa.Array:
        get = shared.value.get
        return pa.array([[i for f in features_of(t) if (i := get(f)) is not None]
                         for t in text.cast(pa.binary()).to_pylist()], pa.list_(pa.int32()))

    fitted = rows.select("grade", numbers("text").alias("numbers")).toArrow()
    lists = fitted["numbers"].combine_chunks()
    weights, thresholds = fit_ordinal(lists.flatten().to_numpy(), lists.value_lengths().to_numpy(),
                                      fitted["grade"].to_numpy(), len(index), max(sizes))
    return SeverityModel(index, weights, thresholds)


def severity(text: Column, model: SeverityModel, spark: SparkSession) -> Column:
    """Struct column: ``severity``, the expected grade, and ``p_toxic``, the chance of any grade above clean.

    Null and wordless texts have a severity of 0.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<severity:double,p_toxic:double>")
    def score(texts: pa.Array) -> pa.Array:
        above = np.array([shared.value.above(t) for t in texts.cast(pa.binary()).to_pylist()]).reshape(len(texts), -1)
        return pa.StructArray.from_arrays([pa.array(above.sum(1)), pa.array(above[:, 0])], ["severity", "p_toxic"])

    return score(text)


def remove_toxic(docs: DataFrame, model: SeverityModel, text_col: str = "text",
                 reject_at: float = REJECT_AT) -> DataFrame:
    """The documents whose chance of being toxic is below ``reject_at``, with their columns as they were."""
    bound_batches(docs.sparkSession)
    return docs.where(severity(F.col(text_col), model, docs.sparkSession)["p_toxic"] < reject_at)
