"""k-means with single moves, principal axes, smooth curves and out-of-bag votes against plain versions."""

import numpy as np
import pandas as pd

from dinerlytics.operators import kmeans, smooth
from dinerlytics.plans import clusters


def sum_of_squares(x, labels):
    return sum(((x[labels == c] - x[labels == c].mean(axis=0)) ** 2).sum() for c in np.unique(labels))


def points_of(spark, x):
    rows = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "loyalty_user_id long, x array<double>")
    return rows.repartition(3, "loyalty_user_id").checkpoint()


def test_nearest_centre_is_that_of_the_differences():
    rng = np.random.default_rng(3)
    x = 1e4 + np.round(rng.normal(size=(500, 6)), 1)
    centres = np.concatenate([x[:4], x[:4] + 1e-6, x[:1]])  # far from 0, close together, one of them twice
    own, distances = kmeans._nearest(x, centres)
    apart = ((x[:, None] - centres) ** 2).sum(axis=2)
    assert (own == apart.argmin(axis=1)).all()
    np.testing.assert_allclose(distances, apart.min(axis=1), rtol=1e-12)


def test_single_moves_improve_on_resting_centres(spark):
    # Each point is nearest to its own centre, yet moving 2 to the right-hand pair pays.
    x = np.array([[0.0], [2.0], [4.4], [4.6], [4.5], [4.5]])
    points = points_of(spark, x)
    ((centres, sizes, within),) = kmeans.rest_centres(points, {2: np.array([[1.0], [4.5]])}).values()
    assert sizes.tolist() == [2, 4] and abs(within - 2.02) < 1e-12
    line = np.array([[0.0]] * 9 + [[1.0]] + [[2.1]])
    ((centres, sizes, within),) = kmeans.rest_centres(points_of(spark, line), {2: np.array([[0.1], [2.1]])}).values()
    assert sizes.tolist() == [10, 1]
    moved, new_sizes, new_within = kmeans.exchange(points_of(spark, line), centres, sizes, within)
    assert new_within < within and new_sizes.tolist() == [9, 2]


def test_no_single_move_helps_afterwards(spark):
    x = np.random.default_rng(8).normal(size=(200, 3))
    points = points_of(spark, x)
    starts = kmeans.start_centres(points, "loyalty_user_id", [1, 4, 5], 42)
    for k, (centres, sizes, within) in kmeans.rest_centres(points, starts).items():
        settled, new_sizes, new_within = kmeans.exchange(points, centres, sizes, within)
        labels = kmeans.nearest_centre(points, "loyalty_user_id", settled).toPandas().sort_values("loyalty_user_id").cluster_number.to_numpy()
        assert len(np.unique(labels)) == k and new_within <= within and abs(sum_of_squares(x, labels) - new_within) < 1e-9
        if k == 4:
            for i in range(len(x)):
                for c in range(1, k + 1):
                    other = labels.copy()
                    other[i] = c
                    assert sum_of_squares(x, other) >= new_within - 1e-9


def test_centres_rest_after_few_readings(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "NEAR_POINTS", 300, raising=False)
    x = np.random.default_rng(4).random((4000, 2))
    plain, rounds, moved = x[:6], 0, True
    while moved:
        own = ((x[:, None] - plain) ** 2).sum(axis=2).argmin(axis=1)
        new = np.array([x[own == c].mean(axis=0) for c in range(6)])
        plain, rounds, moved = new, rounds + 1, np.abs(new - plain).max() > 1e-12
    points, context = points_of(spark, x), spark.sparkContext
    context.setJobGroup("resting centres", "")
    ((centres, sizes, within),) = kmeans.rest_centres(points, {6: x[:6]}).values()
    readings = len(context.statusTracker().getJobIdsForGroup("resting centres"))
    context.setLocalProperty("spark.jobGroup.id", None)
    own = ((x[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
    assert np.abs(centres - [x[own == c].mean(axis=0) for c in range(6)]).max() < 1e-9
    assert sizes.tolist() == np.bincount(own).tolist() and abs(within - sum_of_squares(x, own)) < 1e-9
    assert 0 < readings < rounds / 2, (readings, rounds)


def test_equal_points_give_fewer_clusters(spark):
    points = points_of(spark, np.array([[1.0, 2.0]] * 5 + [[3.0, 4.0]]))
    ((centres, sizes, within),) = kmeans.rest_centres(points, kmeans.start_centres(points, "loyalty_user_id", [4], 1)).values()
    assert sorted(sizes.tolist()) == [1, 5] and within == 0


def test_principal_axes_equal_numpy(spark):
    x = np.random.default_rng(5).normal(size=(80, 4)) @ np.diag([3, 2, 1, 0.5]) + 10
    frame = pd.DataFrame(x, columns=list("abcd")).assign(loyalty_user_id=range(80))
    pts = clusters.VectorAssembler(inputCols=list("abcd"), outputCol="features").transform(spark.createDataFrame(frame))
    got = clusters.principal_axes(pts, list("abcd")).toPandas().sort_values("loyalty_user_id")
    u, s, vt = np.linalg.svd(x - x.mean(axis=0), full_matrices=False)
    want = (u * s)[:, :2]
    want *= np.sign(want[np.abs(want).argmax(axis=0), [0, 1]])
    assert np.abs(got[["axis_1", "axis_2"]].to_numpy() - want).max() < 1e-9
    assert np.abs(got.percent_shown - 100 * (s[:2] ** 2).sum() / (s**2).sum()).max() < 1e-9


def test_local_parabola(spark):
    rng = np.random.default_rng(6)
    x, n = rng.normal(size=30), rng.integers(1, 50, 30)
    frame = pd.DataFrame({"x": x, "n": n, "exact": 3 - 2 * x + x**2, "rough": rng.normal(size=30)})
    got = smooth.local_parabola(spark.createDataFrame(frame), "x", ["exact", "rough"], "n").toPandas()
    for row in got.itertuples():
        distance = np.abs(x - row.x)
        reach = np.sort(distance)[int(0.75 * 30) - 1]
        weight = np.where(distance < reach, n * np.clip(1 - (distance / reach) ** 3, 0, None) ** 3, 0)
        want = np.polyval(np.polyfit(x, frame.rough, 2, w=np.sqrt(weight)), row.x)
        assert abs(row.curves[0] - row.exact) < 1e-9 and abs(row.curves[1] - want) < 1e-8
    few = spark.createDataFrame([(1.0, 1, 2.0), (1.0, 1, 3.0), (2.0, 1, 3.0), (None, 1, 3.0)], "x double, n int, y double")
    assert {row["curves"] for row in smooth.local_parabola(few, "x", ["y"], "n").collect()} == {None}
