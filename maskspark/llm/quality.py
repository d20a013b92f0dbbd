"""Quality of texts, learnt by ranking them in pairs.

A Bradley-Terry model gives every text a strength: the chance that one text is
preferred to another is ``sigmoid(strength(a) - strength(b))``.  The strength is
a weighted sum of features, so that a pair is judged by the difference of its
features alone.  Each pair joins an accepted and a rejected text.  Labelled texts
are dealt into groups; weights are fitted on the pairs of each group and averaged,
so that every labelled text counts, however many there are.

The features describe how a text is written, not what it is about: shares of
kinds of characters, lengths of words and lines, and repetition.  Each measure
is cut into bins of equal numbers of texts with a weight for each bin, since both too
little and too much of something can be a fault.

A text is accepted when its strength lies above a quantile of all labelled texts:
the share of rejected ones.
"""

from __future__ import annotations

from collections.abc import Callable
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from maskspark.session import bound_batches, stage

BINS = 16
# Labelled texts that one task fits weights on, about; all tasks together take every labelled text.
GROUP_ROWS = 20_000
# Ranks of quantiles are off by at most one in so many texts.
QUANTILE_ACCURACY = 10_000
# Score of a text whose strength is exactly the quantile.
ACCEPT_AT = 0.7
SHORT_WORD = 3

MEASURES = ["size", "letters", "capitals", "digits", "marks", "other marks", "foreign", "word length", "short words",
            "different words", "repeated words", "line length", "different lines"]
_KINDS = np.array([[chr(b).isalpha() and b < 128, 65 <= b <= 90, 48 <= b <= 57, 32 < b < 127 and not chr(b).isalnum(),
                    32 < b < 127 and not chr(b).isalnum() and chr(b) not in ".,;:!?'\"-()", b >= 128] for b in range(256)], float)


def measures_of(raw: bytes | None) -> np.ndarray:
    """The measures of a text in UTF-8; zeros for a text without words."""
    words = (raw or b"").split()
    if not words:
        return np.zeros(len(MEASURES))
    codes = np.frombuffer(raw, np.uint8)
    letters, capitals, digits, marks, other, foreign = np.bincount(codes, minlength=256) @ _KINDS / len(codes)
    gaps = np.diff(np.flatnonzero(codes <= 32), prepend=-1, append=len(codes)) - 1
    lengths = gaps[gaps > 0]
    lines = [line for line in raw.split(b"\n") if line]
    return np.array([np.log(len(codes)), letters, capitals / max(letters, 1e-9), digits, marks, other, foreign, lengths.mean(),
                     (lengths <= SHORT_WORD).mean(), np.log1p(len(set(words))) / np.log1p(len(words)),
                     sum(map(eq, words, words[1:])) / len(words), np.log(len(codes) / len(lines)), len(set(lines)) / len(lines)])


@F.arrow_udf(ArrayType(DoubleType()))
def measures_udf(text: pa.Array) -> pa.Array:
    return pa.array([measures_of(t) for t in text.cast(pa.binary()).to_pylist()], pa.list_(pa.float64()))


class QualityModel:
    """Bin edges and bin weights of each measure, and the strength from which a text is accepted."""

    def __init__(self, edges: np.ndarray, weights: np.ndarray, accepted_from: float):
        self.edges, self.weights, self.accepted_from = edges, weights, accepted_from

    def strengths(self, measures: np.ndarray) -> np.ndarray:
        return sum(self.weights[i][np.searchsorted(self.edges[i], measures[:, i], side="right")] for i in range(len(self.edges)))

    def scores(self, measures: np.ndarray) -> np.ndarray:
        """Strengths as numbers from 0 to 1 that reach ``ACCEPT_AT`` where texts are accepted."""
        above = self.strengths(measures) - self.accepted_from + np.log(ACCEPT_AT / (1 - ACCEPT_AT))
        return 1 / (1 + np.exp(-np.clip(above, -30, 30)))


def fit_pairs(bins: np.ndarray, good: np.ndarray, n_bins: int, rounds: int = 600, rate: float = 0.05,
              penalty: float = 1e-4) -> np.ndarray:
    """Bin weights that make the preferred text of each pair the stronger one.

    ``bins`` has the bin of each text in each measure.  In every round each text
    of the larger class meets one of the other, drawn anew, and the logistic loss
    on the difference of their features is lowered by an Adam step.
    """
    n, width = bins.shape
    flat = bins + n_bins * np.arange(width)
    draw = np.random.default_rng(0)
    winners, losers = np.flatnonzero(good), np.flatnonzero(~good)
    pairs = max(len(winners), len(losers))
    weights, first, second = np.zeros((3, n_bins * width))
    for step in range(1, rounds + 1):
        a, b = np.resize(draw.permutation(winners), pairs), draw.permutation(np.resize(losers, pairs))
        wrong = 1 / (1 + np.exp(np.clip(weights[flat[a]].sum(1) - weights[flat[b]].sum(1), -30, 30)))
        push = np.repeat(wrong / pairs, width)
        slope = (penalty * weights - np.bincount(flat[a].ravel(), push, len(weights)) + np.bincount(flat[b].ravel(), push, len(weights)))
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        weights = weights - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return weights.reshape(width, n_bins)


def _fit_group(edges: np.ndarray) -> Callable[[pa.Table], pa.Table]:
    """Function that fits weights on one group of labelled texts; none for a group without pairs."""
    def fit(group: pa.Table) -> pa.Table:
        good = np.array(group["good"].to_pylist(), bool)
        measures = np.array(group["measures"].to_pylist()).reshape(len(good), len(MEASURES))
        # The order of rows must not decide which texts meet.
        order = np.lexsort([*measures.T, good])
        good, measures = good[order], measures[order]
        found = []
        if good.any() and not good.all():
            bins = np.stack([np.searchsorted(e, m, side="right") for e, m in zip(edges, measures.T)], axis=1)
            found = [fit_pairs(bins, good, BINS).ravel().tolist()]
        return pa.table({"n": pa.array([len(good)] * len(found), pa.int64()), "weights": pa.array(found, pa.list_(pa.float64()))})

    return fit


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "quality", id_col: str = "doc_id") -> QualityModel:
    """Fit a model on all texts labelled 1 (accepted) or 0; see :func:`train_measured`."""
    bound_batches(labelled.sparkSession)
    return train_measured(labelled.select(id_col, label_col, measures_udf(F.coalesce(text_col, F.lit(""))).alias("measures")), label_col, id_col)


def train_measured(labelled: DataFrame, label_col: str = "quality", id_col: str = "doc_id") -> QualityModel:
    """Fit a model on all labelled rows of ``measures``.

    Rows without a label teach nothing and null texts are empty.  Without texts of
    both labels there is no pair to learn from, and all texts get the same score.
    """
    rows = stage(labelled.where(F.col(label_col).isNotNull())
                 .select(F.xxhash64(id_col).alias("key"), (F.col(label_col) > 0).alias("good"), "measures"), "measures")
    cuts = [k / BINS for k in range(1, BINS)]
    total = rows.agg(F.count("*").alias("n"), F.count_if("good").alias("good"), F.array(*[
        F.percentile_approx(F.get("measures", i), cuts, QUANTILE_ACCURACY) for i in range(len(MEASURES))]).alias("edges")).first()
    if total.good in (0, total.n):
        return QualityModel(np.zeros((len(MEASURES), 0)), np.zeros((len(MEASURES), 1)), 0.0)
    edges = np.array(total.edges)
    fitted = (rows.groupBy(F.pmod("key", F.lit(-(-total.n // GROUP_ROWS))).alias("part"))
              .applyInArrow(_fit_group(edges), "n long, weights array<double>").collect())
    weights = np.average([f.weights for f in fitted], axis=0, weights=[f.n for f in fitted])
    model = QualityModel(edges, weights.reshape(len(MEASURES), BINS), 0.0)

    @F.arrow_udf("double")
    def strength(measures: pa.Array) -> pa.Array:
        return pa.array(model.strengths(np.array(measures.to_pylist()).reshape(-1, len(MEASURES))))

    strengths = stage(rows.select(strength("measures").alias("strength")), "strengths")
    below = strengths.agg(F.percentile_approx("strength", 1 - total.good / total.n, QUANTILE_ACCURACY)).first()[0]
    above = strengths.where(F.col("strength") > below).agg(F.min("strength")).first()[0]
    return QualityModel(edges, model.weights, below if above is None else below + (above - below) * total.good / total.n)


def quality(text: Column, model: QualityModel, spark: SparkSession) -> Column:
    """Score of a text from 0 to 1; null texts score as empty ones."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        measures = [measures_of(t) for t in texts.cast(pa.binary()).to_pylist()]
        return pa.array(shared.value.scores(np.array(measures).reshape(-1, len(MEASURES))))

    return score(F.coalesce(text, F.lit("")))
