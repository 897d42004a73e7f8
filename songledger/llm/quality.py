"""Quality classifier: hashed word n-grams, logistic regression trained with
follow-the-regularised-leader (FTRL-proximal) updates.

A document's features are its words and word pairs, hashed to a fixed number
of buckets.  Runs of ASCII punctuation count as words of their own, and a
word equal to the one before it is replaced by a repeat mark, so that junk
shows whatever its vocabulary.  Each occurrence weighs 1 / sqrt(n) for n
features.  A score is one sparse dot product and a sigmoid.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from songledger.llm.hashing import CHUNK_BYTES, hash_words, mix, slices
from songledger.llm.labelled import training_sample

_REPEAT = np.uint64(0xA5A5A5A5A5A5A5A5)
_PAIR = np.uint64(0xD6E8FEB86659FD93)


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float
    bits: int


def features(column: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Feature buckets of all texts, text after text, and the position of
    each text's first feature (plus the end)."""
    words, first = hash_words(column, lower=True, symbols=True)
    opens = np.zeros(len(words) + 1, bool)
    opens[first] = True
    opens = opens[:-1]
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & ~opens[1:]
    words = np.where(again, _REPEAT, words)
    before = np.zeros_like(words)
    before[1:] = words[:-1]
    before[opens] = 0
    out = np.empty(2 * len(words), np.int64)
    shift = np.uint64(64 - bits)
    out[0::2] = mix(words) >> shift
    out[1::2] = mix(before * _PAIR + words) >> shift
    return out, 2 * first


def train(texts: pa.Array, labels: np.ndarray, bits: int = 20, epochs: int = 3, rate: float = 0.3,
          smooth: float = 1.0, l1: float = 0.02, l2: float = 1e-3) -> QualityModel:
    """Fit by one FTRL-proximal step per document and epoch, in a fixed
    shuffled order."""
    size = 1 << bits
    z, n = np.zeros(size + 1), np.zeros(size + 1)  # the last coordinate is the bias
    docs = []
    for piece in slices(texts, CHUNK_BYTES // 4):
        buckets, first = features(piece, bits)
        for a, b in zip(first[:-1], first[1:]):
            index, count = np.unique(buckets[a:b], return_counts=True)
            docs.append((np.append(index, size), np.append(count / np.sqrt(max(1, b - a)), 1.0)))

    def weights(i):
        zi = z[i]
        w = -(zi - np.sign(zi) * l1) / ((smooth + np.sqrt(n[i])) / rate + l2)
        return np.where(np.abs(zi) <= l1, 0.0, w)

    rng = np.random.default_rng(7)
    for _ in range(epochs):
        for d in rng.permutation(len(docs)):
            index, value = docs[d]
            w = weights(index)
            p = 1 / (1 + np.exp(-np.clip(w @ value, -35, 35)))
            g = (p - labels[d]) * value
            sigma = (np.sqrt(n[index] + g * g) - np.sqrt(n[index])) / rate
            z[index] += g - sigma * w
            n[index] += g * g
    w = weights(np.arange(size + 1))
    return QualityModel(w[:-1].astype(np.float32), float(w[-1]), bits)


def score(model: QualityModel, column: pa.Array) -> np.ndarray:
    """Probability of label 1 for each text; an empty or null text gets the
    score of the bias alone."""
    out = []
    for piece in slices(column):
        buckets, first = features(piece, model.bits)
        sums = np.concatenate([[0.0], np.cumsum(model.weights[buckets], dtype=np.float64)])
        logit = (sums[first[1:]] - sums[first[:-1]]) / np.sqrt(np.maximum(1, np.diff(first))) + model.bias
        out.append(1 / (1 + np.exp(-np.clip(logit, -35, 35))))
    return np.concatenate(out) if out else np.zeros(0)


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", most_docs: int = 8000, **options) -> QualityModel:
    """Fit on at most ``most_docs`` labelled documents (whole texts)."""
    sample = training_sample(docs, labels, label, most_docs)
    texts = sample["text"].combine_chunks()
    return train(texts, sample["label"].to_numpy(), **options)


def quality_score(model: QualityModel, text: Column, docs: DataFrame) -> Column:
    """The score as a column over a text column of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 4 bytes per bucket, whatever the corpus size

    @F.arrow_udf("double")
    def scored(column: pa.Array) -> pa.Array:
        return pa.array(score(shared.value, column))

    return scored(text)
