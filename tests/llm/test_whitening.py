import numpy as np
import pytest
from pyspark.sql import functions as F

from eavlake.llm import whitening


def check_directions(matrix):
    values, vectors = whitening.principal_directions(matrix)
    want = np.linalg.svd(matrix, compute_uv=False)
    assert np.allclose(values ** 0.5, want[:len(values)], rtol=1e-12, atol=1e-14 * want[0])
    assert (want[len(values):] <= 1e-12 * want[0]).all()
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-10
    assert np.abs(matrix.T @ (matrix @ vectors) - vectors * values).max() < 1e-12 * want[0] ** 2


@pytest.mark.parametrize("size", [1, 2, 3, 16, 64, 130])
def test_random_matrices(size):
    rng = np.random.default_rng(size)
    for _ in range(5):
        check_directions(np.linalg.qr(rng.normal(size=(4 * size, size)), mode="r"))
        check_directions(np.linalg.qr(rng.normal(size=(4 * size, size)) * rng.lognormal(0, 3, size), mode="r"))


def test_equal_values_and_missing_rank():
    rng = np.random.default_rng(1)
    check_directions(np.eye(6) * 3)
    check_directions(np.diag([5.0, 5, 2, 2, 2, 0, 0]))
    turn = np.linalg.qr(rng.normal(size=(9, 9)))[0]
    check_directions(np.diag([4.0, 4, 4, 3, 3, 2, 1, 1, 1]) @ turn)
    low = rng.normal(size=(12, 3)) @ rng.normal(size=(3, 12))
    check_directions(np.linalg.qr(low, mode="r"))
    assert len(whitening.principal_directions(np.zeros((4, 4)))[0]) == 0


def test_whitens_distinct_vectors(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FACTORS", 3)  # several merging steps
    rng = np.random.default_rng(4)
    x = np.floor(rng.normal(size=(700, 12)) @ rng.normal(size=(12, 12)) * 40).astype(int) + 1_000_000
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([x, x[:1].repeat(500, 0), x[5:60]]))]
    frame = spark.createDataFrame(rows, "id long, v array<long>").repartition(11)
    model = whitening.fit_whitening(frame, F.col("v"), 5)
    distinct = np.unique(x, axis=0)
    want, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert model.count == len(distinct) and model.sums.tolist() == distinct.sum(0).tolist()
    assert np.allclose(model.variances, want[::-1][:5], rtol=1e-11) and np.isclose(model.total_variance, want.sum(), rtol=1e-12)
    assert np.allclose(np.abs((model.directions * vectors[:, ::-1][:, :5]).sum(0)), 1, atol=1e-12)
    assert model.identity_error < 1e-10
    found = {r.id: r.w for r in frame.select("id", model.whitened(F.col("v")).alias("w")).collect()}
    assert np.allclose([found[i] for i in range(len(rows))], model.apply(np.array([v for _, v in rows])))


def test_few_equal_and_no_vectors(spark):
    frame = spark.createDataFrame([([3, 4],), ([3, 4],)], "v array<long>")
    model = whitening.fit_whitening(frame, F.col("v"))
    assert model.count == 1 and len(model.variances) == 0
    assert whitening.fit_whitening(frame.where("false"), F.col("v")) is None
    two = whitening.fit_whitening(spark.createDataFrame([([1, 1, 0],), ([3, 1, 0],)], "v array<long>"), F.col("v"))
    assert np.allclose(two.variances, [1]) and np.allclose(np.abs(two.directions[:, 0]), [1, 0, 0])
