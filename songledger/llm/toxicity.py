"""Toxicity classifier: bags of subword embeddings, averaged, into a linear
softmax, both trained jointly in numpy.

A word's subwords are its character n-grams (UTF-8 bytes, with a mark for
the word's edges), hashed to a fixed number of buckets.  A misspelling that
no training text holds still shares most of its n-grams, and so its vectors,
with the word it hides.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from songledger.llm.hashing import CHUNK_BYTES, LOWER, WORD_CLASS, mix, powers, prefix_sums, slices, text_buffer
from songledger.llm.labelled import training_sample

SIZES = (3, 4, 5)


@dataclass
class ToxicityModel:
    vectors: np.ndarray   # bucket x dimension
    output: np.ndarray    # dimension x 2
    bias: np.ndarray      # 2
    bits: int

    def margins(self) -> np.ndarray:
        """What one subword adds to logit 1 minus logit 0: the model is
        linear after the average, so scoring needs only this number."""
        return (self.vectors @ (self.output[:, 1] - self.output[:, 0])).astype(np.float32)


def subwords(column: pa.Array, bits: int):
    """Subword buckets of a text column, piece by piece: (first text, last
    text + 1, buckets, text of each bucket).  A text longer than a chunk
    comes in several pieces."""
    data, offsets = text_buffer(column)
    # One white-space byte between neighbouring texts keeps their words apart.
    spaced = np.full(len(data) + len(column) + 1, 32, np.uint8)
    owner = np.repeat(np.arange(len(column)), np.diff(offsets))
    spaced[np.arange(len(data)) + owner + 1] = LOWER[data]
    bounds = offsets[:-1] + np.arange(len(column))
    spaced[WORD_CLASS[spaced] == 0] = 32
    shift = np.uint64(64 - bits)
    for low in range(0, len(spaced), CHUNK_BYTES):
        part = spaced[low: low + CHUNK_BYTES + max(SIZES) - 1]
        sums, inverse = prefix_sums(part), powers(len(part) + 1)[1]
        space = np.concatenate([[0], np.cumsum(part == 32)])
        found, places = [], []
        for n in SIZES:
            starts = np.arange(min(CHUNK_BYTES, len(part) - n + 1))
            # Spaces may stand at the ends of an n-gram, not inside.
            starts = starts[space[starts + n - 1] == space[starts + 1]]
            found.append(mix((sums[starts + n] - sums[starts]) * inverse[starts] + np.uint64(n)) >> shift)
            places.append(starts + low)
        yield np.concatenate(found).astype(np.int64), np.searchsorted(bounds, np.concatenate(places), "right") - 1


def train(texts: pa.Array, labels: np.ndarray, bits: int = 18, dimension: int = 8, epochs: int = 3,
          rate: float = 0.5, batch: int = 16) -> ToxicityModel:
    """Fit vectors and softmax together by Adagrad steps over small batches
    of documents in a fixed shuffled order."""
    docs = []
    for piece in slices(texts, CHUNK_BYTES // 4):
        parts = list(subwords(piece, bits))
        buckets, owner = (np.concatenate([p[k] for p in parts]) for k in (0, 1))
        keys, counts = np.unique(owner * (1 << bits) + buckets, return_counts=True)
        edges = np.searchsorted(keys, np.arange(len(piece) + 1) << bits)
        keys &= (1 << bits) - 1
        for a, b in zip(edges[:-1], edges[1:]):
            docs.append((keys[a:b].astype(np.int32), (counts[a:b] / max(1, counts[a:b].sum())).astype(np.float32)))
    rng = np.random.default_rng(7)
    vectors = rng.normal(0, 0.1, (1 << bits, dimension)).astype(np.float32)
    output, bias = rng.normal(0, 1, (dimension, 2)).astype(np.float32), np.zeros(2, np.float32)
    seen, seen_out, seen_bias = np.full(1 << bits, 1e-8, np.float32), np.full_like(output, 1e-8), np.full_like(bias, 1e-8)
    for _ in range(epochs):
        order = rng.permutation(len(docs))
        for at in range(0, len(order), batch):
            chosen = [docs[d] for d in order[at: at + batch]]
            y = labels[order[at: at + batch]]
            means = np.stack([w @ vectors[i] for i, w in chosen])
            logits = means @ output + bias
            p = np.exp(logits - logits.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[np.arange(len(y)), y] -= 1
            back = p @ output.T
            step_out, step_bias = means.T @ p, p.sum(0)
            for (i, w), g in zip(chosen, back):
                seen[i] += w * w * (g @ g) / dimension
                vectors[i] -= (rate * w / np.sqrt(seen[i]))[:, None] * g
            seen_out += step_out ** 2
            output -= rate * 0.1 * step_out / np.sqrt(seen_out)
            seen_bias += step_bias ** 2
            bias -= rate * 0.1 * step_bias / np.sqrt(seen_bias)
    return ToxicityModel(vectors, output, bias, bits)


def score(margins: np.ndarray, bias: float, bits: int, column: pa.Array) -> np.ndarray:
    """Probability of label 1 for each text; an empty or null text gets the
    score of the bias alone."""
    out = []
    for piece in slices(column):
        total, count = np.zeros(len(piece)), np.zeros(len(piece))
        for buckets, owner in subwords(piece, bits):
            total += np.bincount(owner, margins[buckets], len(piece))
            count += np.bincount(owner, minlength=len(piece))
        logit = total / np.maximum(1, count) + bias
        out.append(1 / (1 + np.exp(-np.clip(logit, -35, 35))))
    return np.concatenate(out) if out else np.zeros(0)


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", most_docs: int = 6000, **options) -> ToxicityModel:
    """Fit on at most ``most_docs`` labelled documents (whole texts)."""
    sample = training_sample(docs, labels, label, most_docs, ones=0.25)
    return train(sample["text"].combine_chunks(), sample["label"].to_numpy(), **options)


def toxicity_score(model: ToxicityModel, text: Column, docs: DataFrame) -> Column:
    """The score as a column over a text column of ``docs``."""
    # One number per bucket, whatever the corpus size.
    shared = docs.sparkSession.sparkContext.broadcast((model.margins(), float(model.bias[1] - model.bias[0]), model.bits))

    @F.arrow_udf("double")
    def scored(column: pa.Array) -> pa.Array:
        return pa.array(score(*shared.value, column))

    return scored(text)
