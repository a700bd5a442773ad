"""Whitening: components against numpy's own, exact deviations and odd vectors."""

import numpy as np
import pytest

from icecap.llm.whitening import orthogonal_columns, pivoted_cholesky, principal_components, whiten

SCHEMA = "vec_id long, embedding array<float>, n long"


def test_components_equal_an_eigen_decomposition():
    draw = np.random.default_rng(5)
    for width, rank in ((1, 1), (2, 2), (7, 7), (24, 24), (9, 4)):
        data = draw.normal(size=(200, rank)) @ draw.normal(size=(rank, width)) * 10.0 ** draw.integers(-2, 3, width)
        covariance = np.cov(data.T, bias=True).reshape(width, width)
        factor = pivoted_cholesky(covariance)
        assert np.allclose(factor @ factor.T, covariance, rtol=1e-12, atol=1e-12 * covariance.max())
        turned = orthogonal_columns(factor)
        products = turned.T @ turned
        assert np.abs(products - np.diag(products.diagonal())).max() <= 1e-12 * products.max()
        values, vectors = principal_components(covariance)
        expected = np.linalg.eigvalsh(covariance)[::-1][:rank]
        assert len(values) == rank and np.allclose(values, expected, rtol=1e-7, atol=1e-14 * expected[0])
        assert np.allclose(covariance @ vectors, vectors * values, atol=1e-11 * values[0])


def test_rows_follow_the_distinct_vectors(spark):
    draw = np.random.default_rng(6)
    vectors = draw.normal(size=(300, 5)).astype(np.float32)
    vectors[100:250] = vectors[3]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [1.0, None, 1.0, 1.0, 1.0], 1), (902, [float("nan")] * 5, 1),
           (903, [float("inf")] * 5, 1), (904, [], 1), (905, [1.0], 1)]
    got = whiten(spark.createDataFrame(rows + odd, SCHEMA), components=3).toPandas().sort_values(["vec_id", "component"])
    steps = np.floor(vectors.astype(float) * 64).astype(int) + 1_000_000
    fitted = np.unique(steps, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    assert len(got) == 900 and set(got.vec_id) == set(range(300)) and set(got.n) == {n}
    assert got.deviation.tolist() == np.repeat(((n * steps - sums) ** 2).sum(axis=1), 3).tolist()
    values, components = np.linalg.eigh(np.cov(fitted.T, bias=True))
    expected = (steps - sums / n) @ components[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    whitened = got.whitened.to_numpy().reshape(-1, 3)
    assert np.allclose(np.abs(whitened), np.abs(expected), atol=1e-8)
    assert got.explained.tolist()[:3] == pytest.approx((values[::-1] / values.sum())[:3])
    assert got.identity_error.nunique() == 1 and got.identity_error.max() < 1e-9


def test_equal_vectors_and_empty_tables_give_no_rows(spark):
    equal = spark.createDataFrame([(i, [1.0, 2.0], 1) for i in range(4)], SCHEMA)
    assert whiten(equal).count() == 0
    assert whiten(equal.limit(0)).count() == 0
