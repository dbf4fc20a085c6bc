"""Whitening against a plain eigendecomposition, on made-up vectors."""

from fractions import Fraction

import numpy as np
import pytest

from urbanpulse.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, n string, component string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x", "y") for i, v in enumerate(vectors)], SCHEMA)


def grid(vectors):
    return np.array([[int(np.floor(64 * float(np.float32(c)))) + 1_000_000 for c in v]
                     for v in vectors])


def test_whitening_equals_an_eigendecomposition(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(300, 6)) @ np.diag([9, 5, 3, 1, 0.5, 0.05]) + 40).tolist()
    vectors += vectors[:40] * 3 + [[1.0] * 6] * 50
    odd = [None, [1.0, None, 2.0, 3.0, 4.0, 5.0], [float("nan")] * 6, [float("inf")] * 6, [], [1.0]]
    rows = whiten(table(spark, vectors + odd), components=4).collect()
    x = grid(vectors)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    want = (x - sums / n) @ directions / np.sqrt(values)
    got = {(r.vec_id, r.component): r for r in rows}
    assert set(got) == {(i, c) for i in range(len(vectors)) for c in range(1, 5)}
    for c in range(1, 5):
        found = np.array([got[i, c].whitened for i in range(len(vectors))])
        expected = want[:, c - 1]
        assert min(abs(found - expected).max(), abs(found + expected).max()) < 1e-9
        assert got[0, c].explained == pytest.approx(values[c - 1] / values.sum(), rel=1e-9)
    for i in range(0, len(vectors), 29):
        exact = sum((Fraction(n * int(a)) - int(s)) ** 2 for a, s in zip(x[i], sums))
        assert got[i, 1].deviation == exact and got[i, 1].n == n
    assert {r.identity_error for r in rows} == {rows[0].identity_error}
    assert rows[0].identity_error < 1e-9


def test_dependent_and_constant_columns_give_no_component(spark):
    rng = np.random.default_rng(2)
    base = rng.integers(0, 50, (200, 2))
    vectors = [[float(a), float(b), float(a + b), 7.0] for a, b in base]
    rows = whiten(table(spark, vectors)).collect()
    assert {r.component for r in rows} == {1, 2} and len(rows) == 400
    assert rows[0].identity_error < 1e-6
    assert sum(r.explained for r in rows if r.vec_id == 0) == pytest.approx(1)


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 5])
def test_nothing_to_whiten(spark, vectors):
    assert whiten(table(spark, vectors)).count() == 0


def test_far_vectors(spark):
    rows = whiten(table(spark, [[1e30, 0.0], [-1e30, 0.0], [0.0, 1.0]]), components=1).collect()
    assert len(rows) == 3 and all(abs(r.whitened) < 2 for r in rows)
    assert max(r.deviation for r in rows) > 1 << 63
