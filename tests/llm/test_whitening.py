"""Whitening and its eigenvectors against numpy's dense ones, on vectors that
the tests make up."""

from collections import Counter

import numpy as np
import pytest

from songledger.llm import whitening
from songledger.llm.eigen import leading_pairs


@pytest.mark.parametrize("matrix", [
    np.zeros((5, 5)), np.eye(1), np.eye(6), np.ones((7, 7)), np.diag([3, 3, 3, 3, 3, 2, 2] + [1.0] * 40),
    np.diag([1, 1 - 1e-9, 1 - 2e-9, 0.5, 0.5] + [0.1] * 50), np.diag(np.arange(300.0) ** 2)])
def test_pairs_match_dense_ones(matrix):
    values, vectors = leading_pairs(lambda block: matrix @ block, len(matrix), 4)
    want = np.linalg.eigvalsh(matrix)[::-1][:4]
    assert np.allclose(values, want, rtol=1e-12, atol=1e-12 * max(1, want[0]))
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12 * max(1, want[0]))
    assert np.allclose(vectors.T @ vectors, np.eye(len(want)), atol=1e-12)


def test_whitening_matches_dense_covariance(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 12)) * np.linspace(1, 3, 12)).tolist()
    odd = [None, [None] * 12, [float("nan")] + [0.0] * 11, [float("inf")] * 12, [1e300] * 12, [], [0.5, -0.5], vectors[0], vectors[0], [300.0] * 12]
    rows = [(i, v, "x") for i, v in enumerate(vectors + odd)] + [(None, vectors[1], "x"), (5, vectors[5], "x")]
    out = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string").repartition(4)).collect()

    usable = lambda v: v is not None and all(c is not None and abs(c) < 1e200 for c in v)
    whole = {i: np.floor(256 * np.array(v + [0.0] * (12 - len(v)))) for i, (_, v, _) in enumerate(rows) if usable(v)}
    distinct = np.unique(list(whole.values()), axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    values, turn = np.linalg.eigh(centred.T @ centred / n)
    values, turn = values[::-1][:4], turn[:, ::-1][:, :4]
    assert Counter(r.vec_id for r in out) == Counter(rows[i][0] for i in whole for _ in range(4))
    deviation = Counter((rows[i][0], int(((n * x - sums) ** 2).sum())) for i, x in whole.items() for _ in range(4))
    assert Counter((r.vec_id, int(r.deviation)) for r in out) == deviation
    sign = {}
    for r in out:
        if r.vec_id is not None:
            own = (whole[r.vec_id] - sums / n) @ turn[:, r.component - 1] / np.sqrt(values[r.component - 1])
            sign.setdefault(r.component, np.sign(own * r.whitened))
            assert r.whitened * sign[r.component] == pytest.approx(own, abs=1e-9)
        assert r.n == n and r.identity_error < 1e-10
        assert r.explained == pytest.approx(values[r.component - 1] / np.square(centred).sum() * n)


def test_tables_without_spread(spark):
    schema = "vec_id string, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([("a", [1.0, 2.0]), ("b", [1.0, 2.0]), ("c", None)], schema)).count() == 0
    line = whitening.whiten(spark.createDataFrame([("a", [1.0, 2.0]), ("b", [2.0, 4.0]), ("c", [3.0, 6.0])], schema)).collect()
    assert sorted((r.vec_id, r.component, round(abs(r.whitened), 6)) for r in line) == [("a", 1, 1.224745), ("b", 1, 0), ("c", 1, 1.224745)]
