import numpy as np
import pytest

from sylvan.llm.whitening import fit_whitening, whitened_coordinates

SCHEMA = "vec_id long, embedding array<float>, whitened string, vector int"


def test_coordinates_match_a_full_decomposition(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.standard_normal((700, 60)) @ np.diag(np.geomspace(3, 0.2, 60)) + rng.standard_normal(60)).astype(np.float32)
    rows = [(i, v.tolist(), "kept", 1) for i, v in enumerate(vectors)] + [(None, vectors[0].tolist(), "kept", 1)]
    odd = [(900, None), (901, [None] * 60), (902, [float("nan")] * 60), (903, [float("inf")] + [0.0] * 59), (904, [1.0] * 7), (905, [])]
    table = spark.createDataFrame(rows + [(*r, None, None) for r in odd], SCHEMA).repartition(3)
    got = whitened_coordinates(table, 10).toPandas()

    x = np.floor(64 * np.vstack([vectors, vectors[:1]]).astype(np.float64)).astype(np.int64)
    n, centred = len(x), x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:10], axes[:, ::-1][:, :10]
    assert len(got) == n * 10 and set(got.n) == {n} and got.identity_error.max() < 1e-10
    wide = got[got.vec_id.notna()].pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    want = (centred[:-1] @ axes) / np.sqrt(values)
    signs = np.sign((wide * want).sum(0))
    assert np.abs(wide * signs - want).max() < 1e-8
    assert got.groupby("component").explained.first().to_numpy() == pytest.approx(values / np.trace(centred.T @ centred / n), rel=1e-10)
    deviation = got[got.vec_id.notna()].groupby("vec_id").deviation.first()
    assert deviation.tolist() == np.square(n * x - x.sum(0)).sum(1)[:-1].tolist()


def test_without_rows_or_variance(spark):
    def whitened(*rows):
        return whitened_coordinates(spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)).collect()
    assert whitened() == whitened((1, None)) == whitened((1, [0.5, 1.0])) == whitened((1, [0.5, 1.0]), (2, [0.5, 1.0])) == []
    line = whitened((1, [1.0, 0.0]), (2, [-1.0, 0.0]))
    assert sorted((r.vec_id, r.component, abs(round(r.whitened, 9)), r.deviation, round(r.explained, 9)) for r in line) == [(1, 1, 1.0, 16384, 1.0), (2, 1, 1.0, 16384, 1.0)]


def test_fit_is_certified_on_a_flat_spectrum(spark):
    vectors = np.random.default_rng(1).standard_normal((3000, 64))
    fit = fit_whitening(spark.createDataFrame([(v.tolist(),) for v in vectors], "vector array<double>"))
    covariance = np.cov(vectors.T, bias=True)
    assert np.abs(covariance @ fit.axes - fit.axes * fit.variances).max() < 1e-11
    assert fit.variances == pytest.approx(np.linalg.eigvalsh(covariance)[::-1][:32], rel=1e-11)
