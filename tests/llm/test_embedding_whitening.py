import numpy as np
import pytest

from changerelay.llm.embedding_whitening import fit_whitening, on_grid, whiten_vectors

SCHEMA = "vec_id long, embedding array<double>, n string, x string, whitened int"


def made(spark, vectors):
    return spark.createDataFrame([(i, v, "kept", None, 7) for i, v in enumerate(vectors)], SCHEMA)


def test_components_equal_those_of_the_plain_covariance(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 3).tolist()
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1e300] * 6, [1.0, 2.0]]
    rows = whiten_vectors(made(spark, vectors + vectors[:40] + odd), components=4).orderBy("given.vec_id", "component").collect()
    assert len(rows) == 340 * 4 and rows[0]["given"]["n"] == "kept" and rows[0]["given"]["whitened"] == 7
    x = np.floor(np.array(vectors + vectors[:40]) * 64).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    wanted = (x - fit.mean(axis=0)) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = np.array([r["whitened"] for r in rows]).reshape(-1, 4)
    assert np.allclose(np.abs(got), np.abs(wanted), atol=1e-9)
    assert np.allclose(np.sign(got[:5] * wanted[:5]), np.sign(got[0] * wanted[0])[None, :])
    assert {r["n"] for r in rows} == {len(fit)}
    assert [int(r["deviation"]) for r in rows[::4]] == ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert rows[0]["explained"] == pytest.approx(values[-1] / values.sum()) and rows[0]["identity_error"] < 1e-9


def test_sums_stay_exact_beyond_64_bits(spark):
    vectors = [[2.0**49, 1.0], [-(2.0**49), 2.0], [2.0**48, 4.0]]
    rows = whiten_vectors(made(spark, vectors), components=1).orderBy("given.vec_id").collect()
    x = [[int(64 * c) + 1_000_000 for c in v] for v in vectors]
    total = [sum(c) for c in zip(*x, strict=True)]
    assert [int(r["deviation"]) for r in rows] == [sum((3 * c - s) ** 2 for c, s in zip(v, total, strict=True)) for v in x]


def test_vectors_without_variance_have_no_whitened_values(spark):
    rows = whiten_vectors(made(spark, [[1.0, 2.0]] * 3)).collect()
    assert [(r["component"], r["n"], int(r["deviation"]), r["whitened"], r["explained"]) for r in rows] == [(1, 1, 0, None, 0.0), (2, 1, 0, None, 0.0)] * 3


def test_no_usable_vectors(spark):
    assert whiten_vectors(made(spark, [None])).count() == 0
    assert fit_whitening(on_grid(made(spark, [[]]))) is None
