"""Whitening against numpy's own eigendecomposition."""

import numpy as np
import pytest

from campuslake.llm.whitening import Spectrum, fit_whitening, usable_vectors


@pytest.mark.parametrize("dimensions, rows", [(1, 9), (6, 4), (24, 300)])
def test_rank_one_updates_build_the_scatter_matrix(dimensions, rows):
    rng = np.random.default_rng(dimensions)
    vectors = np.round(rng.normal(size=(rows, dimensions)) * 9) + 1000
    vectors[-1] = vectors[0]
    halves = [Spectrum.empty(dimensions), Spectrum.empty(dimensions)]
    for i, vector in enumerate(vectors):
        halves[i % 2].add(vector)
    halves[0].combine(halves[1])
    away = vectors - vectors.mean(axis=0)
    found = halves[0].vectors * halves[0].values @ halves[0].vectors.T
    assert np.allclose(found, away.T @ away, atol=1e-7)
    assert np.allclose(halves[0].vectors.T @ halves[0].vectors, np.eye(dimensions), atol=1e-12)


def test_whitened_vectors_match_numpy(spark):
    rng = np.random.default_rng(8)
    vectors = np.round(rng.normal(size=(400, 12)) * np.linspace(3, 40, 12)) + 1e6
    vectors[:, 3] = 7  # no variance at all
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(1000 + i, vectors[5].tolist(), "copy") for i in range(150)]
    odd = [(2000, None, None), (2001, [], None), (2002, [None] * 12, None), (2003, [float("nan")] * 12, None), (2004, [float("inf")] * 12, None)]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>, n string").repartition(7)
    model = fit_whitening(table, components=20)

    distinct = np.unique(vectors, axis=0)
    away = distinct - distinct.mean(axis=0)
    variances, components = np.linalg.eigh(away.T @ away / len(distinct))
    variances, components = variances[:0:-1], components[:, :0:-1]
    assert model.n == len(distinct) and len(model.variances) == 11 and model.error < 1e-9
    assert np.allclose(model.variances, variances, rtol=1e-10)
    assert model.total_variance == pytest.approx(variances.sum())

    found = {r.vec_id: r.whitened for r in model.apply(usable_vectors(table)).collect()}
    assert set(found) == {r[0] for r in rows}
    wanted = (vectors - distinct.mean(axis=0)) @ components / np.sqrt(variances)
    got = np.array([found[i] for i in range(len(vectors))])
    assert np.allclose(got * np.sign((got * wanted).sum(axis=0)), wanted, atol=1e-7)


def test_nothing_to_fit_gives_no_model(spark):
    schema = "vec_id long, vector array<double>"
    assert fit_whitening(spark.createDataFrame([], schema)) is None
    assert fit_whitening(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)) is None
