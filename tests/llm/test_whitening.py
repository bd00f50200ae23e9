"""Whitening against numpy's dense eigensolver."""

import numpy as np
import pytest
from conftest import data_dir

from stayfunnel.llm.common import read_table
from stayfunnel.llm.whitening import fit_whitening, leading_eigenpairs, minres, whiten, whitened_embeddings_job, whole_vectors


def symmetric(values, seed=1):
    q = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    return q * values @ q.T


@pytest.mark.parametrize("values", [
    np.linspace(1, 3, 64), 0.99 ** np.arange(200), np.array([5.0, 5, 5, 5, 1, 1, 1] + [0.1] * 30),
    np.array([2.0, 1, 0]), np.array([3.0]), np.zeros(9), np.array([1e8] + [1.0] * 20 + [1e-9] * 9),
])
def test_leading_eigenpairs(values):
    matrix = symmetric(np.sort(values)[::-1])
    found, vectors = leading_eigenpairs(lambda b: matrix @ b, len(values), 4)
    k = min(4, len(values))
    assert np.allclose(found, np.sort(values)[::-1][:k], rtol=1e-12, atol=1e-13 * values.max())
    assert np.abs(vectors.T @ vectors - np.eye(k)).max() < 1e-12
    assert np.linalg.norm(matrix @ vectors - vectors * found, axis=0).max() <= 1e-13 * max(1e-300, values.max()) * len(values)


def test_minres_solves_an_indefinite_system():
    matrix = symmetric(np.array([-3.0, -1, 0.5, 2, 4, 7]))
    right = np.random.default_rng(2).standard_normal((6, 3))
    right[:, 2] = 0
    assert np.allclose(matrix @ minres(lambda b: matrix @ b, right, 6), right)


def check(vectors, rows):
    """``rows``: the result of the vectors {id: list of components} that can take part."""
    steps = {i: [int(np.floor(256 * np.float64(c))) for c in v] for i, v in vectors.items()}
    fit = np.array(sorted(set(map(tuple, steps.values()))))
    n, sums = len(fit), fit.sum(0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True).reshape(fit.shape[1], -1))
    k = min(4, int((values > 1e-12 * values.max()).sum()))
    assert len(rows) == k * len(vectors) and {(r[0], r.component) for r in rows} == {(i, c) for i in vectors for c in range(1, k + 1)}
    signs = {}
    for r in rows:
        assert r.n == n and r.deviation == sum((n * int(x) - int(s)) ** 2 for x, s in zip(steps[r[0]], sums))
        value = (np.array(steps[r[0]]) - sums / n) @ axes[:, -r.component] / np.sqrt(values[-r.component])
        assert abs(abs(value) - abs(r.whitened)) < 1e-7
        if abs(value) > 1e-4:
            assert signs.setdefault(r.component, np.sign(value * r.whitened)) == np.sign(value * r.whitened)
        assert np.isclose(r.explained, values[-r.component] / values.sum()) and r.identity_error < 1e-9


def test_real_embeddings(spark):
    folder = data_dir("sf0.01")
    vectors = {r.vec_id: r.embedding for r in read_table(spark, folder, "embeddings").collect()}
    check(vectors, whitened_embeddings_job(spark, folder).collect())


def test_odd_vectors(spark):
    rng = np.random.default_rng(3)
    fine = {i: [float(x) for x in rng.standard_normal(3).astype("float32")] for i in range(9)} | {20: [0.0, -0.0, 0.0]}
    fine[21] = fine[3]
    bad = [(30, None), (31, []), (32, [1.0, None, 2.0]), (33, [float("nan"), 0.0, 1.0]), (34, [float("inf"), 0.0, 1.0]), (35, [1.0, 2.0])]
    table = spark.createDataFrame(list(fine.items()) + bad, "vec_id long, v array<float>").selectExpr("*", "1 AS steps", "vec_id AS n")
    vectors = whole_vectors(table.drop("steps"), "v")
    check(fine, whiten(vectors, fit_whitening(vectors), "vec_id").collect())
    for rows in ([], bad, [(1, [1.0, 2.0])] * 3):
        vectors = whole_vectors(spark.createDataFrame(rows, "vec_id long, v array<float>").where("vec_id < 35"), "v")
        assert whiten(vectors, fit_whitening(vectors), "vec_id").collect() == []
