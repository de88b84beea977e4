"""Whitening: rank-one updates and the whole operator against a direct eigendecomposition."""

import numpy as np

from wardflow.llm.whitening import rank_one_update, whiten

ROW = "vec_id long, vector array<long>"


def test_updates_rebuild_the_scatter_with_deflation():
    rng = np.random.default_rng(1)
    values, basis, whole = np.zeros(12), np.eye(12), np.zeros((12, 12))
    axis = np.eye(12)[3]
    for vector in [axis, axis, 2 * np.eye(12)[5], np.zeros(12), *rng.normal(size=(40, 12)), *rng.normal(size=(5, 12)) * 1e-9]:
        values, basis = rank_one_update(values, basis, vector)
        whole += np.outer(vector, vector)
        assert np.all(np.diff(values) >= 0)
        assert np.allclose(basis.T @ basis, np.eye(12), atol=1e-12)
        assert np.allclose((basis * values) @ basis.T, whole, atol=1e-12 * max(1, values[-1]))


def test_components_equal_those_of_the_covariance(spark):
    rng = np.random.default_rng(2)
    x = np.floor(rng.normal(size=(700, 10)) @ rng.normal(size=(10, 10)) * 40).astype(int) + 1_000_000
    x[100:300] = x[100]  # copies
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (901, []), (902, [1, None, *[2] * 8]), (903, [1, 2])]
    frame = spark.createDataFrame(rows + odd, ROW).repartition(7)
    found = whiten(frame, components=4).toPandas().sort_values(["vec_id", "component"])
    assert len(found) == 4 * len(x) and set(found["n"]) == {len(x)} and found["identity_error"].max() < 1e-10
    centred = x - x.mean(axis=0)
    variances, directions = np.linalg.eigh(centred.T @ centred / len(x))
    want = centred @ directions[:, :-5:-1] / np.sqrt(variances[:-5:-1])
    got = found["whitened"].to_numpy().reshape(-1, 4)
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-8) and np.allclose(np.abs(got.T @ want) / len(x), np.eye(4), atol=1e-8)
    assert np.allclose(found["explained"][:4], variances[:-5:-1] / variances.sum())
    exact = [sum((len(x) * int(a) - int(s)) ** 2 for a, s in zip(v, x.sum(axis=0))) for v in x]
    assert found["deviation"].to_list() == np.repeat(exact, 4).tolist()


def test_few_vectors_and_none(spark):
    assert whiten(spark.createDataFrame([], ROW)).count() == 0
    assert whiten(spark.createDataFrame([(1, [4, 4]), (1, [4, 4])], ROW)).count() == 0
    line = whiten(spark.createDataFrame([(1, [4, 4]), (1, [6, 6]), (None, [5, 5])], ROW)).collect()
    assert len(line) == 3 and {r.component for r in line} == {1} and all(abs(r.explained - 1) < 1e-12 for r in line)
