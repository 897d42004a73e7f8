"""Likelihoods against plain counts and against sums over all state paths, on
texts that the tests make up."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from songledger.llm import likelihood


def test_scores_match_plain_counts_and_prefer_the_model(spark):
    rng = random.Random(5)
    talk = [[f"{kind}{i}" for i in range(60)] for kind in "ab"]
    docs = [(i, " ".join(rng.choices(talk[i % 2], k=rng.randrange(1, 40)))) for i in range(200)]
    odd = [(None, "A1 no\tid"), (900, None), (900, None), (901, ""), (902, " \n "), (903, "a1 " * 30_000), (904, "B2 Ünseen")]
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs + odd], "doc_id long, text string, score int").repartition(3)
    tokens = lambda text: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]
    training = lambda i: i is not None and i % 5 != 1 and i != 904
    counts = Counter(w for i, t in docs + odd if training(i) for w in tokens(t))
    total = sum(counts.values())
    want = Counter()
    for i, t in docs + odd:
        own = tokens(t)
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        want[i, len(own), sum(w in counts for w in own), total, round(base, 4)] += 1
    rows = likelihood.text_likelihood(frame, (F.col("doc_id") % 5 != 1) & (F.col("doc_id") != 904), states=3, rounds=6).collect()
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in rows) == want
    held_out = [r for r in rows if r.doc_id is not None and r.doc_id < 200 and r.doc_id % 5 == 1]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert all(r.score < 0 for r in rows)


def test_rare_words_are_joined_to_the_same_counts(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"common w{i % 7} own{i}") for i in range(50)], "doc_id long, text string")
    known = lambda: {r.doc_id: (r.n_known, round(r.base_score, 6), round(r.score, 4)) for r in likelihood.text_likelihood(docs, F.col("doc_id") < 40, 2, 1).collect()}
    looked_up = known()
    monkeypatch.setattr(likelihood, "FREQUENT", 10)
    assert known() == looked_up


@pytest.mark.parametrize("training", [True, False])
def test_tables_without_training_text(spark, training):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    rows = likelihood.text_likelihood(docs.where(~F.lit(training)), F.lit(training)).collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in rows] == ([] if training else [(3, 0, 0, 0.0)])


def chain(k):
    rng = np.random.default_rng(k)
    step = rng.random((k, k))
    return likelihood.Chain(np.full(k, 1 / k), step / step.sum(axis=1, keepdims=True), rng.uniform(0.2, 2, (likelihood.CELLS, k)))


def paths(model, cells):
    """Every state path of a string of cells with its likelihood."""
    for path in itertools.product(range(len(model.start)), repeat=len(cells)):
        p = model.start[path[0]] * model.lift[cells[0], path[0]]
        for (a, b), c in zip(zip(path, path[1:]), cells[1:]):
            p *= model.step[a, b] * model.lift[c, b]
        yield path, p


def test_recursions_match_sums_over_all_paths(monkeypatch):
    monkeypatch.setattr(likelihood, "HELD_TOKENS", 9)
    model, k = chain(3), 3
    texts = [[5, 7, 5, 0], [0], [9, 9, 2, 7, 0], [7, 0]]
    column = pa.array([np.array(t, np.uint16).tobytes() for t in texts], pa.binary())
    gain = {}
    for rows, text, cells, steps in likelihood._strings(column):
        _, scale = likelihood._forward(model, model.lift[cells], steps)
        gain |= dict(zip(rows.tolist(), np.bincount(text, np.log(scale), len(rows))))
    want = np.zeros((likelihood.CELLS + k + 1, k))
    for i, cells in enumerate(texts):
        whole = sum(p for _, p in paths(model, cells))
        assert gain[i] == pytest.approx(math.log(whole))
        for path, p in paths(model, cells):
            want[likelihood.CELLS + k, path[0]] += p / whole
            for c, s in zip(cells, path):
                want[c, s] += p / whole
            for a, b in zip(path, path[1:]):
                want[likelihood.CELLS + a, b] += p / whole
    task = likelihood._expected(type("Held", (), {"value": model}))
    got = next(iter(task([pa.RecordBatch.from_arrays([column], ["cells"])])))
    sums = np.zeros_like(want)
    sums[got.column(0).to_numpy()] = np.stack([got.column(i + 1).to_numpy() for i in range(k)], axis=1)
    assert np.allclose(sums, want, atol=1e-5)
