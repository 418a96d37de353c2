"""Whitened embeddings against a plain eigendecomposition, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from footreach.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def plain(vectors: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """Sizes of the whitened values and shares of variance, from the whole covariance."""
    x = np.floor(64 * vectors.astype(np.float32).astype(float))
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    return np.abs(centred @ axes / np.sqrt(values)), values / (centred**2).sum() * len(x)


@pytest.mark.parametrize("size, components", [(6, 4), (70, 9)])
def test_components(spark, size, components):
    """With 70 entries the filter runs over a subspace; with 6 the subspace is everything."""
    vectors = np.random.default_rng(3).standard_normal((300, size)) * np.linspace(3, 1, size)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(-1, None, 0), (-2, [None] + [1.0] * (size - 1), 0), (-3, [float("nan")] * size, 0), (-4, [float("inf")] * size, 0), (-5, [1.0], 0), (-6, [], 0)]
    found = whitening.whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(5), components).toPandas()
    assert set(found.vec_id) == set(range(300)) and (found.n == 300).all()
    white, explained = plain(vectors, components)
    table = found.pivot(index="vec_id", columns="component", values="whitened").sort_index().to_numpy()
    assert np.allclose(np.abs(table), white, atol=1e-9)
    assert np.allclose(found[found.vec_id == 0].sort_values("component").explained, explained)
    assert found.identity_error.max() < 1e-9
    x = np.floor(64 * vectors.astype(np.float32).astype(float)).astype(int).astype(object)
    exact = ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert found[found.component == 1].set_index("vec_id").deviation.sort_index().tolist() == exact.tolist()


def test_small_tables(spark):
    """No rows without vectors or without variance; as many components as there is variance for."""
    none = spark.createDataFrame([], SCHEMA)
    assert whitening.whiten(none).count() == 0
    alike = spark.createDataFrame([(None, [1.0, 2.0], 1)] * 3, SCHEMA)
    assert whitening.whiten(alike).count() == 0
    three = spark.createDataFrame([(1, [1.0, 2.0, 0.0, 1.0], 1), (2, [5.0, 1.0, 0.0, 2.0], 1), (2, [5.0, 9.0, 0.0, 3.0], 1)], SCHEMA)
    assert whitening.whiten(three).groupBy().max("component").first()[0] == 2
