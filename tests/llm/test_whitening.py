"""Whitening against numpy's own eigenvectors."""

from __future__ import annotations

import numpy as np
import pytest

from barworks.llm import whitening


@pytest.mark.parametrize(("size", "count"), [(5, 3), (64, 32), (300, 12), (40, 60)])
def test_eigenpairs_equal_the_full_decomposition(size, count):
    draw = np.random.default_rng(size)
    x = draw.standard_normal((3 * size, size)) * np.linspace(3, 0.1, size)
    matrix, products = x.T @ x / len(x), []
    values, vectors = whitening.leading_eigenpairs(lambda b: products.append(b.shape[1]) or matrix @ b, size, count)
    want, exact = np.linalg.eigh(matrix)
    assert np.allclose(values, want[::-1][:count], rtol=1e-12, atol=0) and len(products) < 200
    assert np.allclose(np.abs(np.sum(vectors * exact[:, ::-1][:, :count], axis=0)), 1, atol=1e-10)


def test_minres_solves_symmetric_systems():
    draw = np.random.default_rng(1)
    a, b = draw.standard_normal((9, 9)), draw.standard_normal((9, 3))
    a = a + a.T
    assert np.allclose(a @ whitening.minres(lambda x: a @ x, b, 9), b, atol=1e-8)


def test_whitened_rows_are_uncorrelated(spark):
    draw = np.random.default_rng(2)
    x = draw.standard_normal((400, 6)) @ draw.standard_normal((6, 6))
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)] + [(0, x[0].tolist(), 1)]
    odd = [(900, None, 1), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (902, [float("nan")] * 6, 1), (903, [float("-inf")] * 6, 1)]
    found = whitening.whiten_embeddings(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, n int"), 4).toPandas()
    assert len(found) == 4 * 401 and found.identity_error.max() < 1e-10 and set(found.n) == {401}
    q = np.floor(np.vstack([x, x[:1]]) * 64).astype(int) + 1_000_000
    exact = q * 401 - q.sum(axis=0)
    values, vectors = np.linalg.eigh((exact / 401).T @ (exact / 401) / 401)
    first = found[found.component == 2].drop_duplicates("vec_id").set_index("vec_id")
    want = exact[:400] / 401 @ vectors[:, -2] / np.sqrt(values[-2])
    got = first.whitened.sort_index().to_numpy()
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-9) and np.allclose(first.explained, values[-2] / values.sum())
    assert first.deviation.sort_index().tolist() == np.square(exact[:400]).sum(axis=1).tolist()


def test_rows_without_variance_have_no_components(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whitening.whiten_embeddings(rows).count() == whitening.whiten_embeddings(rows.where("false")).count() == 0
    with pytest.raises(ValueError, match="1 to 2 entries"):
        whitening.whiten_embeddings(rows.union(spark.createDataFrame([(3, [1.0])], rows.schema)))
