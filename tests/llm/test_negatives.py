"""Hard negatives against a plain search, on vectors that the tests make up."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from songledger.llm import negatives, strassen


@pytest.mark.parametrize("shape", [(1, 1, 1), (3, 200, 5), (64, 64, 64), (129, 70, 131), (200, 257, 90), (0, 64, 70)])
@pytest.mark.parametrize("largest", [100, 1 << 27])
def test_products_are_exact(shape, largest):
    rng = np.random.default_rng(1)
    a, b = rng.integers(-largest, largest, shape[:2]), rng.integers(-largest, largest, shape[1:])
    assert (strassen.multiply(a, b) == a @ b).all()


def test_tiles_cover_all_scores(monkeypatch):
    monkeypatch.setattr(negatives, "TILE", (7, 11))
    x, y = np.arange(60).reshape(20, 3), np.arange(99).reshape(33, 3)
    scores = np.zeros((20, 33), np.int64)
    for rows, columns, part in negatives._tiles(x, y):
        scores[rows, columns] += part
    assert (scores == x @ y.T).all()


def plain(rows):
    """The same search, anchor by anchor."""
    rows = [(i, label, np.floor(256 * np.array(v + [0.0] * (6 - len(v))))) for i, label, v in rows
            if None not in (i, label, v) and all(c is not None and np.isfinite(c) for c in v)]
    for at, (i, label, v) in enumerate(rows):
        if i % 4 == 0:
            ranked = sorted((-int(v @ w), j, other) for to, (j, other, w) in enumerate(rows) if to != at)
            for score, j, other in [r for r in ranked if r[2] == label][:5]:
                near = [r for r in ranked if r[2] != label and 80 * -score <= 100 * -r[0] <= 100 * -score][:5]
                for rank, (s, k, _) in enumerate(near, 1):
                    yield i, j, rank, k, -score, -s


@pytest.mark.parametrize("small", [False, True])
def test_matches_plain_search(spark, monkeypatch, small):
    if small:  # many blocks
        monkeypatch.setattr(negatives, "MOST_ROWS", 20)
    rng = np.random.default_rng(2)
    rows = [(i, int(rng.integers(3)), np.round(rng.normal(size=6), 1).tolist()) for i in range(150)]
    rows += [(i, i % 3, [0.5, 0.25, 0.0, 0.0, 0.0, 0.0]) for i in range(200, 260)]  # ties
    rows += [(300, None, [1.0] * 6), (None, 1, [1.0] * 6), (304, 1, None), (308, 1, [None] * 6), (312, 1, [float("nan")] * 6), (316, 1, [1.0, 2.0]),
             (320, 9, [1.0] * 6), (324, 1, []), (328, 2, [300.0] * 6), rows[0], rows[0]]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, label int, embedding array<double>, score int").repartition(3)
    got = negatives.hard_negatives(frame, F.col("vec_id") % 4 == 0).collect()
    assert Counter(map(tuple, got)) == Counter(plain(rows))
    if not small:
        assert negatives.hard_negatives(frame.limit(0), F.lit(True)).count() == 0
        assert negatives.hard_negatives(frame, F.lit(None).cast("boolean")).count() == 0
