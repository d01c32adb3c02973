"""A factorisation machine that scores the quality of texts.

A text's features are its hashed words, its structure (capitals, symbols,
repeated words and lines, word length) and its size.  Every pair of features
interacts through low-rank factors; by the sum-of-squares identity a text is
scored in time linear in its distinct words.  The model is fitted on a bounded
number of labelled documents and then sent to all tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from paytrust.llm.quality_rules import measure
from paytrust.llm.texts import LOWER_CODES, Texts, filter_texts, map_texts, owners

WORD_BUCKETS = 1 << 15
BINS = 12
STATISTICS = 8
FEATURES = WORD_BUCKETS + STATISTICS * BINS
#: At most so many labelled documents are used to fit the model.
TRAINING_ROWS = 8000
THRESHOLD = 0.3


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's features as a sparse matrix: first entry of each text (one more than texts), features, values."""
    n = len(texts)
    starts, ends, first = texts.words()
    bucket = texts.hashes(starts, ends, LOWER_CODES) % np.uint64(WORD_BUCKETS)
    found, times = np.unique(owners(first) * FEATURES + bucket.astype(np.int64), return_counts=True)
    value = np.log1p(times)
    norm = np.sqrt(np.bincount(found // FEATURES, value**2, n))
    value = value / norm[found // FEATURES]

    m = measure(texts)
    words, chars, lines = (np.maximum(1, m[k]) for k in ("n_words", "word_chars", "n_lines"))
    shares = [m["n_symbols"] / words, m["n_capitals"] / chars, m["n_repeat_words"] / words, m["n_dup_lines"] / lines]
    bins = [np.ceil(np.minimum(s, 1) * (BINS - 1)) for s in shares]
    bins += [m["word_chars"] / words, np.log2(1 + m["n_words"]), np.log2(1 + m["n_lines"]), np.log2(1 + np.diff(texts.offsets)) - 4]
    for i, b in enumerate(bins):
        at = np.clip(b, 0, BINS - 1).astype(np.int64)
        found = np.append(found, np.arange(n) * FEATURES + WORD_BUCKETS + i * BINS + at)
    value = np.append(value, np.full(n * STATISTICS, 0.5))
    order = np.argsort(found, kind="stable")
    found, value = found[order], value[order]
    return np.searchsorted(found, np.arange(n + 1) * FEATURES), (found % FEATURES).astype(np.int32), value.astype(np.float32)


@dataclass
class Machine:
    """Weights and factors of the features."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def parts(self, first: np.ndarray, feature: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each text, and its summed factors.  Every text has features."""
        if len(first) < 2:
            return np.zeros(0), np.zeros((0, self.factors.shape[1]))
        v = self.factors[feature] * value[:, None]
        sums = np.add.reduceat(v, first[:-1])
        pairs = (sums**2).sum(1) - np.add.reduceat((v**2).sum(1), first[:-1])
        return self.bias + np.add.reduceat(self.weights[feature] * value, first[:-1]) + pairs / 2, sums

    def score(self, texts: Texts) -> np.ndarray:
        """The probability of good quality for each text."""
        odds = self.parts(*features(texts))[0].astype(np.float64)
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit(first: np.ndarray, feature: np.ndarray, value: np.ndarray, good: np.ndarray, rank: int = 8, epochs: int = 6, batch: int = 64, rate: float = 0.1, decay: float = 1e-4) -> Machine:
    """Fit by adaptive gradient steps on the log loss; without labels every text scores one half."""
    rng = np.random.default_rng(5)
    share = (good.sum() + 1) / (len(good) + 2)
    model = Machine(float(np.log(share / (1 - share))), np.zeros(FEATURES, np.float32), rng.normal(0, 0.05, (FEATURES, rank)).astype(np.float32))
    seen_w, seen_v = np.full(FEATURES, 1e-2, np.float32), np.full((FEATURES, rank), 1e-2, np.float32)
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(good)), max(1, len(good) // batch)):
            size = first[rows + 1] - first[rows]
            at = np.append(0, np.cumsum(size))
            take = np.arange(at[-1]) + np.repeat(first[rows] - at[:-1], size)
            f, x = feature[take], value[take]
            odds, sums = model.parts(at, f, x)
            error = np.repeat(1 / (1 + np.exp(-odds)) - good[rows], size).astype(np.float32) / len(rows) ** 0.5
            own, where = np.unique(f, return_inverse=True)
            step_w = np.bincount(where, error * x, len(own)) + decay * model.weights[own]
            step_v = decay * model.factors[own]
            pull = (error * x)[:, None] * (np.repeat(sums, size, 0) - model.factors[f] * x[:, None])
            np.add.at(step_v, where, pull)
            seen_w[own] += step_w**2
            seen_v[own] += step_v**2
            model.weights[own] -= rate * step_w / np.sqrt(seen_w[own])
            model.factors[own] -= rate / 2 * step_v / np.sqrt(seen_v[own])
    return model


def train(documents: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> Machine:
    """Fit the model on labelled documents, `most` of them at most, chosen by hashed id.

    `labels` holds doc_id and quality (1 is good); other columns, and rows
    with a null in either, are ignored.
    """
    chosen = labels.select("doc_id", F.col("quality").cast("double").alias("good")).dropna()
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "good").limit(most)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def make(texts: Texts) -> dict[str, pa.Array]:
        first, feature, value = features(texts)
        first = pa.array(first, pa.int32())
        return {"feature": pa.ListArray.from_arrays(first, feature), "value": pa.ListArray.from_arrays(first, value)}

    found = map_texts(rows, make, "feature array<int>, value array<float>").toArrow().sort_by("doc_id").combine_chunks()
    first = np.append(0, np.cumsum([len(x) for x in found["feature"]])).astype(np.int64)
    flat = [np.concatenate([np.zeros(0, t), *(c.flatten().to_numpy() for c in found[k].chunks)]) for k, t in (("feature", np.int32), ("value", np.float32))]
    return fit(first, *flat, found["good"].to_numpy())


def score(documents: DataFrame, model: Machine) -> DataFrame:
    """The probability of good quality (column `score`) of every whole text.

    One row per input row; a null text counts as empty.  Only the text is
    scored; of the other columns only doc_id is kept.
    """
    return map_texts(documents.select("doc_id", "text"), lambda texts: {"score": model.score(texts)}, "score double")


def accepted(documents: DataFrame, model: Machine, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score at least `threshold`, with all their columns."""
    return filter_texts(documents, lambda texts: model.score(texts) >= threshold)
