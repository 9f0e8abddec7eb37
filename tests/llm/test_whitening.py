import numpy as np
import pytest

from memberlens.llm.whitening import fit_whitening


def plain(rows, k):
    """Components by the eigenvectors of the covariance."""
    centred = rows - rows.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(rows))
    return centred @ vectors[:, ::-1][:, :k] / np.sqrt(values[::-1][:k]), values[::-1][:k] / values.sum()


def vectors(seed, n, spreads, offset=0.0):
    rng = np.random.default_rng(seed)
    mixed = rng.normal(size=(n, len(spreads))) * spreads @ np.linalg.qr(rng.normal(size=(len(spreads),) * 2))[0]
    return mixed + offset


@pytest.mark.parametrize("spreads, offset", [((1, 2, 3, 4, 5), 0), ((1, 2, 3, 4, 5), 1e6), ((1e-5, 1e-2, 1, 10, 1e3), 0)])
def test_same_as_eigenvectors(spark, spreads, offset):
    rows = vectors(1, 400, np.array(spreads, float), offset)
    df = spark.createDataFrame([(i, r.tolist(), 0.5) for i, r in enumerate(rows)], "id long, v array<double>, Whitened double").repartition(7)
    model = fit_whitening(df, "v", components=4)
    found = {r.id: r.whitened for r in model.apply(df, "v").collect()}
    want, explained = plain(rows, 4)
    got = np.array([found[i] for i in range(len(rows))])
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-6)
    assert np.allclose(model.explained, explained, rtol=1e-8) and model.identity_error < 1e-6


def test_directions_without_variance_give_no_component(spark):
    rows = vectors(2, 300, np.array([1.0, 2.0]))
    wide = np.hstack([rows, rows.sum(axis=1, keepdims=True), np.full((300, 1), 7.0)])
    model = fit_whitening(spark.createDataFrame([(r.tolist(),) for r in wide], "v array<double>"), "v")
    assert model.directions.shape == (4, 2) and model.identity_error < 1e-9
    same = spark.createDataFrame([([3, 4],)] * 5, "v array<long>")
    assert fit_whitening(same, "v").directions.shape == (2, 0)
    assert [r.whitened for r in fit_whitening(same, "v").apply(same, "v").collect()] == [[]] * 5


def test_unusable_vectors_take_no_part_and_repeated_ones_count(spark):
    good = [[1, 5], [2, 3], [4, 4], [4, 4]]
    odd = [None, [], [1, None], [1, 2, 3]]
    df = spark.createDataFrame([(v,) for v in good + odd], "v array<long>")
    model = fit_whitening(df, "v")
    assert (model.n, model.sums.tolist()) == (4, [11, 16])
    assert sorted(r.v for r in model.apply(df, "v").collect()) == good
    floats = spark.createDataFrame([([1.0, 2.0],), ([float("nan"), 1.0],), ([float("inf"), 1.0],), ([3.0, 1.0],)], "v array<float>")
    assert fit_whitening(floats, "v").n == 2


def test_empty_table(spark):
    df = spark.createDataFrame([], "v array<double>")
    model = fit_whitening(df, "v")
    assert model.n == 0 and model.apply(df, "v").count() == 0
