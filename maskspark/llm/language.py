"""Language identification by a bidirectional gated recurrent network over bytes.

Two recurrent layers read the bytes of a text forwards and backwards; together
they give every byte position a probability for each language, and the
document's probabilities are the mean over its positions.  The network is
trained in numpy by backpropagation through time on a bounded sample of
labelled texts.

Texts are read in windows of ``WINDOW`` bytes that run side by side as one
matrix, so the time a step takes is shared by thousands of windows.  Every byte
of every text is read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maskspark.session import bound_batches


WINDOW = 64
HIDDEN = 8
UNKNOWN = "und"
# Labelled texts that the network is trained on, at most, and windows per text.
FIT_TEXTS = 4_000
FIT_WINDOWS = 4
_AT_ONCE = 4_096


def _sigmoid(x: np.ndarray) -> np.ndarray:
    np.multiply(x, 0.5, out=x)
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


class Reader:
    """One gated recurrent layer; the weights of a byte are a row of ``inputs``.

    Gates come in the order update, reset, candidate.
    """

    def __init__(self, inputs: np.ndarray, recurrent: np.ndarray):
        self.inputs, self.recurrent = inputs, recurrent

    def run(self, steps: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each step (steps x windows x hidden) for bytes given as steps x windows."""
        length, count = steps.shape
        size = self.recurrent.shape[0]
        state = np.zeros((count, size), np.float32)
        states = np.empty((length, count, size), np.float32)
        gates_u, candidate_u = self.recurrent[:, :2 * size], self.recurrent[:, 2 * size:]
        for t in range(length):
            given = self.inputs[steps[t]]
            gates = _sigmoid(given[:, :2 * size] + state @ gates_u)
            update, reset = gates[:, :size], gates[:, size:]
            recalled = reset * state
            candidate = np.tanh(given[:, 2 * size:] + recalled @ candidate_u)
            if keep is not None:
                keep.append((state, update, reset, recalled, candidate))
            state = candidate + update * (state - candidate)
            states[t] = state
        return states

    def learn(self, steps: np.ndarray, kept: list, slopes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of both weight tables, walking the steps backwards."""
        size = self.recurrent.shape[0]
        by_input, by_recurrent = np.zeros_like(self.inputs), np.zeros_like(self.recurrent)
        after = np.zeros_like(slopes[0])
        for t in range(len(steps) - 1, -1, -1):
            state, update, reset, recalled, candidate = kept[t]
            slope = slopes[t] + after
            to_candidate = slope * (1 - update) * (1 - candidate ** 2)
            to_recalled = to_candidate @ self.recurrent[:, 2 * size:].T
            to_update = slope * (state - candidate) * update * (1 - update)
            to_reset = to_recalled * state * reset * (1 - reset)
            gates = np.concatenate([to_update, to_reset], 1)
            by_recurrent[:, :2 * size] += state.T @ gates
            by_recurrent[:, 2 * size:] += recalled.T @ to_candidate
            np.add.at(by_input, steps[t], np.concatenate([gates, to_candidate], 1))
            after = slope * update + to_recalled * reset + gates @ self.recurrent[:, :2 * size].T
        return by_input, by_recurrent


class LanguageModel:
    """Forward and backward readers with one output layer over both."""

    def __init__(self, languages: list[str], seed: int = 7, hidden: int = HIDDEN):
        self.languages = languages
        draw = np.random.default_rng(seed)
        make = lambda *shape: draw.normal(0, 0.3, shape).astype(np.float32)
        self.forward = Reader(make(256, 3 * hidden), make(hidden, 3 * hidden))
        self.backward = Reader(make(256, 3 * hidden), make(hidden, 3 * hidden))
        self.output = make(2 * hidden, len(languages))
        self.bias = np.zeros(len(languages), np.float32)

    def labels(self, steps: np.ndarray) -> np.ndarray:
        """Language probabilities of every position (steps x windows x languages)."""
        size = self.output.shape[0] // 2
        value = self.forward.run(steps) @ self.output[:size]
        value += self.backward.run(steps[::-1])[::-1] @ self.output[size:]
        value += self.bias
        value -= value.max(-1, keepdims=True)
        np.exp(value, out=value)
        value /= value.sum(-1, keepdims=True)
        return value

    def fit(self, steps: np.ndarray, classes: np.ndarray, rounds: int, rate: float = 0.02, batch: int = 256,
            seed: int = 11) -> None:
        """Adam steps on the mean log loss over all positions of random batches of windows."""
        draw = np.random.default_rng(seed)
        parts = [self.forward.inputs, self.forward.recurrent, self.backward.inputs, self.backward.recurrent,
                 self.output, self.bias]
        first, second = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
        size = self.output.shape[0] // 2
        for n in range(1, rounds + 1):
            pick = draw.integers(0, steps.shape[1], batch)
            own, want = steps[:, pick], classes[pick]
            kept: tuple[list, list] = ([], [])
            states = np.concatenate([self.forward.run(own, kept[0]), self.backward.run(own[::-1], kept[1])[::-1]], -1)
            value = states @ self.output + self.bias
            value = np.exp(value - value.max(-1, keepdims=True))
            error = value / value.sum(-1, keepdims=True)
            error[:, np.arange(batch), want] -= 1
            error /= len(own) * batch
            back = error @ self.output.T
            slopes = [*self.forward.learn(own, kept[0], back[..., :size]),
                      *self.backward.learn(own[::-1], kept[1], back[::-1, :, size:]),
                      np.einsum("twh,twl->hl", states, error), error.sum((0, 1))]
            for p, s, a, b in zip(parts, slopes, first, second):
                a += 0.1 * (s - a)
                b += 0.01 * (s * s - b)
                p -= rate * (1 - n / (rounds + 1)) * (a / (1 - 0.9 ** n)) / (np.sqrt(b / (1 - 0.99 ** n)) + 1e-7)


def windows_of(texts: list[bytes], window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of the texts as windows x positions, the owner of each window, and its number of bytes.

    The last window of a text is filled up with spaces, which are left out of the mean.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    counts = -(-sizes // window)
    joined = np.frombuffer(b"".join(t.ljust(c * window) for t, c in zip(texts, counts.tolist())), np.uint8)
    owner = np.repeat(np.arange(len(texts)), counts)
    filled = np.full(len(owner), window, np.int64)
    last = np.cumsum(counts)[counts > 0] - 1
    filled[last] = sizes[counts > 0] - (counts[counts > 0] - 1) * window
    return joined.reshape(-1, window), owner, filled


def pooled(texts: list[bytes], model: LanguageModel) -> np.ndarray:
    """Mean language probabilities of each text over all its byte positions."""
    rows, owner, filled = windows_of(texts)
    total = np.zeros((len(texts), len(model.languages)))
    for a in range(0, len(rows), _AT_ONCE):
        part = slice(a, a + _AT_ONCE)
        chance = model.labels(np.ascontiguousarray(rows[part].T))
        chance *= (np.arange(rows.shape[1])[:, None] < filled[part])[..., None]
        sums = chance.sum(0)
        for k in range(sums.shape[1]):
            total[:, k] += np.bincount(owner[part], sums[:, k], minlength=len(texts))
    return total / np.maximum(1, [[len(t)] for t in texts])


def fit_sample(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
               fit_texts: int = FIT_TEXTS) -> dict[str, list[list[str]]]:
    """For each language the windows of at most ``fit_texts`` different texts, spread over each text."""
    usable = labelled.where(F.col(text_col).rlike(r"\p{L}") & F.col(lang_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"), F.xxhash64(text_col).alias("code"))
    # Copies count as one text: a large group of them neither fills the sample nor keeps a language out of it.
    counts = {r.lang: r.n for r in usable.select("lang", "code").distinct().groupBy("lang").agg(F.count("*").alias("n")).collect()}
    starts = F.transform(F.sequence(F.lit(0), F.lit(FIT_WINDOWS - 1)), lambda k: F.substring(
        F.col("text"), (k * F.length("text") / FIT_WINDOWS).cast("int") + 1, F.lit(WINDOW)))
    # A hash of the text picks the sample, so that it is the same in every run.
    grain = 1 << 20
    keep = F.lit(False)
    for lang, n in counts.items():
        keep |= (F.col("lang") == lang) & (F.pmod("code", F.lit(grain)) < int(grain * fit_texts / n) + 1)
    found = usable.where(keep).select("lang", "code", starts.alias("parts")).distinct().toArrow()
    sample: dict[str, list[list[str]]] = {}
    for row in found.sort_by([("lang", "ascending"), ("code", "ascending")]).to_pylist():
        sample.setdefault(row["lang"], []).append(row["parts"])
    return {lang: texts[:fit_texts] for lang, texts in sample.items()}


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", fit_texts: int = FIT_TEXTS,
          rounds: int = 600) -> LanguageModel:
    """Train on labelled texts: windows spread over each text of a sample of at most ``fit_texts`` a language."""
    bound_batches(labelled.sparkSession)
    sample = fit_sample(labelled, text_col, lang_col, fit_texts)
    languages = sorted(sample)
    model = LanguageModel(languages or [UNKNOWN])
    if len(languages) > 1:
        pairs = [(p.encode()[:WINDOW].ljust(WINDOW), number) for number, lang in enumerate(languages)
                 for parts in sample[lang] for p in parts if p.strip()]
        steps = np.frombuffer(b"".join(p for p, _ in pairs), np.uint8).reshape(-1, WINDOW).T
        model.fit(steps, np.array([c for _, c in pairs]), rounds)
    return model


def identify(text: Column, model: LanguageModel, spark: SparkSession) -> Column:
    """Struct column of the most likely ``lang`` and its mean probability ``score``.

    Texts that are null or have no letter get ``und`` with score 0.
    """
    bound_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double>")
    def read(texts: pa.Array) -> pa.Array:
        chance = pooled(texts.cast(pa.binary()).fill_null(b"").to_pylist(), shared.value)
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False)
        best = pa.array(shared.value.languages).take(pa.array(chance.argmax(1)))
        return pa.StructArray.from_arrays([pc.if_else(lettered, best, UNKNOWN), pc.if_else(
            lettered, pa.array(np.clip(chance.max(1), 0, 1)), 0.0)], ["lang", "score"])

    return read(text)
