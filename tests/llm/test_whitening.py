"""Whitening against a plain eigenvalue decomposition."""

import numpy as np

from dinerlytics.llm import singular, whitening


def whitened(spark, rows, parts=3):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(parts)
    return whitening.whiten(table.selectExpr("*", "'a' AS x", "1 AS n"), "embedding", "vec_id").toPandas()


def plain(vectors, components=4):
    x = np.floor(256 * np.asarray(vectors, np.float32).astype(float)).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1][:, :components]
    return n, ((n * x - sums) ** 2).sum(axis=1), (x - sums / n) @ axes / np.sqrt(values[:components]), values[:components] / values.sum()


def test_equals_eigenvectors(spark):
    vectors = np.random.default_rng(3).normal(size=(300, 6)) @ np.diag([3, 2, 1.5, 1, 0.5, 0.1])
    vectors = np.concatenate([vectors, vectors[:50], vectors[:1].repeat(100, axis=0)])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (1002, [float("nan")] * 6), (1003, [float("inf")] * 6), (1004, [1.0]), (1005, [])]
    got = whitened(spark, rows + odd, 40).sort_values(["vec_id", "component"])
    n, deviation, want, explained = plain(vectors)
    assert len(got) == 4 * len(vectors) and set(got.n) == {n} and got.identity_error.max() < 1e-9
    assert (got.deviation.to_numpy().reshape(-1, 4) == deviation[:, None]).all()
    coordinates = got.whitened.to_numpy().reshape(-1, 4)
    signs = np.sign((coordinates * want).sum(axis=0))
    assert np.abs(coordinates * signs - want).max() < 1e-9
    assert np.abs(got.explained.to_numpy().reshape(-1, 4) - explained).max() < 1e-12


def test_few_axes_few_rows_and_none(spark):
    line = whitened(spark, [(i, [i / 4, 1.0, 2.0]) for i in range(5)] + [(4, [1.0, 1.0, 2.0])])
    assert set(line.component) == {1} and len(line) == 6 and abs(line.explained - 1).max() < 1e-12
    assert whitened(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])]).empty  # no variance
    assert whitened(spark, []).empty and whitened(spark, [(1, None)]).empty and whitened(spark, [(1, [])]).empty


def test_squared_distances_beyond_a_long():
    far = whitening._distances(np.array([[3, 0], [2**20, 1]]), 2**20, np.array([0, 2**20])).to_pylist()
    assert far == [(3 * 2**20) ** 2 + 2**40, None]


def test_singular_values_and_vectors_of_difficult_matrices():
    rng = np.random.default_rng(1)
    turn = lambda values: np.linalg.qr(rng.normal(size=(len(values),) * 2))[0] * values @ np.linalg.qr(rng.normal(size=(len(values),) * 2))[0].T
    matrices = [
        rng.normal(size=(40, 40)), np.eye(6), np.diag([3.0, 3, 1, 1, 0]), np.array([[2.0]]), turn(np.r_[[2.0] * 4, [1.0] * 20]),
        turn(np.logspace(0, -12, 30)), turn(np.r_[1, 1 - 1e-9, 0.5, np.zeros(20)]), np.diag(np.logspace(0, -8, 12))[:, ::-1],
    ]
    for matrix in matrices:
        values, axes = singular.leading_directions(matrix, 4)
        want = np.linalg.svd(matrix, compute_uv=False) ** 2
        assert np.abs(values - want).max() <= 1e-13 * want[0]
        found = axes.shape[1]
        assert found == min(4, (want > 1e-20 * want[0]).sum())
        assert np.abs(axes.T @ axes - np.eye(found)).max() < 1e-13
        assert np.abs(matrix.T @ (matrix @ axes) - axes * values[:found]).max() < 1e-12 * want[0]
    assert singular.leading_directions(np.zeros((3, 3)), 4)[1].shape == (3, 0)
