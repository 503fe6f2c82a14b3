"""Clustering and the repeat model: laws checked on the rows they return."""

import os

import numpy as np
import pandas as pd

from dinerlytics.operators.stats import corr_pairs
from dinerlytics.plans import clusters


def test_kmeans_laws_on_guest_features(spark, data_root):
    view = clusters.guest_view(spark, os.path.join(data_root, "sf0.001"))
    feats = clusters.retained_features(view)
    pts = clusters.points(view, feats).checkpoint()
    assign = clusters.kmeans_users(pts, 4)
    pdf = pts.select(clusters.GUEST, *feats).toPandas().merge(assign.toPandas(), on=clusters.GUEST)
    assert len(pdf) == view.count()
    k = pdf.cluster_number.nunique()
    assert sorted(pdf.cluster_number.unique()) == list(range(1, k + 1))
    x = pdf[feats].to_numpy()
    centres = pdf.groupby("cluster_number")[feats].mean()
    d = ((x[:, None, :] - centres.to_numpy()[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(pdf)), pdf.cluster_number.to_numpy() - 1]
    assert np.all(own <= d.min(axis=1) + 1e-6)
    sizes = clusters.cluster_sizes(pts, assign, feats).toPandas()
    total = clusters.total_ss(pts, feats)
    assert abs(sizes.within_ss.sum() + sizes.between_ss.sum() - total) < 1e-6 * max(total, 1)
    elbow = clusters.kmeans_elbow(spark, pts, feats, ks=(1, 2, 3)).toPandas()
    assert elbow.loc[elbow.k == 1, "within_ss"].iloc[0] == total
    assert (elbow.within_ss <= elbow.total_ss + 1e-9).all()


def test_small_spread_around_a_large_mean_still_correlates(spark):
    x = np.random.default_rng(2).random(200)
    pdf = pd.DataFrame({"a": 1e6 + x, "b": -x, "c": 7.0})
    r = {(p["a"], p["b"]): p["r"] for p in corr_pairs(spark.createDataFrame(pdf), ["a", "b", "c"]).collect()}
    assert abs(r["a", "b"] + 1) < 1e-6 and r["a", "c"] is None and r["b", "c"] is None
