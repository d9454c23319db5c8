"""Score texts for toxicity with a sparse logistic regression.

The features are hashed word n-grams and skip-grams, and word stems, which
stand for all inflected forms of a word.  FTRL-proximal training gives every
weight its own learning rate and leaves most of them at exactly zero, so the
model is a small table that every executor can hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.samples import sample_ids, sampled_texts
from marketframe.llm.words import NOT_ALPHANUMERIC, blocks, mixed, span_hashes, word_spans

BUCKETS = 1 << 20
STEM_BYTES = 6
_KINDS = [np.uint64(k) for k in (0x51ED270B, 0xA3C59AC3, 0xC2B2AE35, 0x27D4EB2F)]


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed features of every text: the text's number, the feature and its value.

    Values are the square roots of counts, scaled to unit length for each text.
    """
    data, starts, ends, first, _ = word_spans(texts, NOT_ALPHANUMERIC)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    word = span_hashes(data, starts, ends)
    stem = span_hashes(data, starts, np.minimum(ends, starts + STEM_BYTES))
    hashes, owners = [word + _KINDS[0], stem + _KINDS[1]], [text, text]
    for gap, kind in ((1, _KINDS[2]), (2, _KINDS[3])):  # neighbours, and pairs with one word between
        pair = text[gap:] == text[:-gap]
        hashes.append((word[:-gap] * np.uint64(3) + word[gap:] + kind)[pair])
        owners.append(text[gap:][pair])
    bucket = (mixed(np.concatenate(hashes)) % np.uint64(BUCKETS)).astype(np.int64)
    keys, counts = np.unique(np.concatenate(owners) * BUCKETS + bucket, return_counts=True)
    owner, values = keys // BUCKETS, np.sqrt(counts)
    norms = np.sqrt(np.bincount(owner, values ** 2, len(texts)))
    return owner, keys % BUCKETS, values / norms[owner]


class FtrlProximal:
    """Logistic regression with per-coordinate rates and L1 and L2 regularisation."""

    def __init__(self, size: int, alpha: float = 30.0, beta: float = 1.0, l1: float = 0.3, l2: float = 0.01):
        self.z, self.n = np.zeros(size), np.zeros(size)
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2

    def weights(self, at=slice(None)) -> np.ndarray:
        z, rate = self.z[at], (self.beta + np.sqrt(self.n[at])) / self.alpha
        return np.where(np.abs(z) <= self.l1, 0.0, (np.sign(z) * self.l1 - z) / (rate + self.l2))

    def learn(self, at: np.ndarray, values: np.ndarray, label: int, weight: float) -> None:
        w = self.weights(at)
        gradient = (1 / (1 + np.exp(-np.clip(w @ values, -35, 35))) - label) * weight * values
        n = self.n[at]
        self.z[at] += gradient - (np.sqrt(n + gradient ** 2) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + gradient ** 2


def fit(examples: list[tuple[np.ndarray, np.ndarray, int]], passes: int = 6, seed: int = 5):
    """Weights by feature and a constant, from (features, values, label) examples.

    Both labels weigh the same as a whole, however many examples each has.
    Without examples every text scores close to 0.
    """
    if not examples:
        return np.zeros(BUCKETS, np.float32), -35.0
    model, order = FtrlProximal(BUCKETS + 1), np.random.default_rng(seed)
    n = np.bincount([label for _, _, label in examples], minlength=2)
    weight = len(examples) / (2 * np.maximum(n, 1))
    for _ in range(passes):
        for i in order.permutation(len(examples)):
            at, values, label = examples[i]
            model.learn(np.append(at, BUCKETS), np.append(values, 1.0), label, weight[label])
    w = model.weights().astype(np.float32)
    return w[:BUCKETS], float(w[BUCKETS])


def example_features(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Features and values of each text on its own."""
    for block in blocks(texts, str.lower):
        owner, at, values = features(block)
        cuts = np.searchsorted(owner, np.arange(1, len(block)))
        yield from zip(np.split(at.astype(np.int32), cuts), np.split(values.astype(np.float32), cuts))


def learn_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 2000, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic") -> tuple[np.ndarray, np.ndarray, float]:
    """Fit the model on a bounded sample of labelled rows.

    Up to ``per_label`` documents of label 0 and as many of label 1 are read,
    with their whole texts; repeated ids count once.  Rows with other labels or none take no part.
    Returns the features with weight, their weights and the constant.
    """
    sample = sample_ids(labels.where(F.col(label_col).isin(0, 1)), id_col, label_col, per_label)
    rows = (sampled_texts(docs, sample, id_col, text_col).join(F.broadcast(sample), id_col)
            .select(id_col, text_col, F.col(label_col).cast("int")).orderBy(id_col, text_col).collect())
    labelled = zip(example_features([r[1] for r in rows]), (r[2] for r in rows))
    weights, constant = fit([(at, values, label) for (at, values), label in labelled])
    at = np.flatnonzero(weights)
    return at, weights[at], constant


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float], text_col: str = "text",
                   score_col: str = "score") -> DataFrame:
    """Add each whole text's probability of label 1, from 0 to 1, in ``score_col``, which is replaced.

    Null and empty texts have no features and get the model's constant.
    """
    # at most BUCKETS pairs of numbers, whatever the size of the corpus
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scores(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        at, found, constant = shared.value
        weights = np.zeros(BUCKETS)
        weights[at] = found
        for texts in parts:
            sums = [np.zeros(0)]
            for block in blocks(texts, str.lower):
                owner, feature, values = features(block)
                sums.append(np.bincount(owner, weights[feature] * values, len(block)))
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.concatenate(sums) + constant, -35, 35))))

    return docs.withColumn(score_col, F.pandas_udf(scores, "double")(F.col(text_col)))
