"""Guest clusters: feature cleaning, scaling, k-means and cluster profiles.

Features are the numeric guest-view columns (ids excluded). Near-constant
features are dropped, the rest centred and scaled, and k-means (Spark ML,
run to convergence) assigns every guest a cluster numbered from 1. Profiles
join the assignment back to the guest view (one row per guest) and aggregate
per cluster.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerlytics.operators.kmeans import exchange, nearest_centre, rest_centres, start_centres
from dinerlytics.operators.profile import numeric_columns
from dinerlytics.operators.stats import (
    correlated_columns,
    corr_pairs,
    in_fixed_order,
    long_form,
    mean_sd,
    near_zero_var,
    scaled_columns,
)
from dinerlytics.plans.guests import user_view
from dinerlytics.session import checkpointed, new_run_dir
from dinerlytics.sources.tables import read_raw, typed_items, write_table

GUEST = "loyalty_user_id"
ELBOW_KS = tuple(range(1, 13))
# Clusters per guest group.
K_ALL, K_FIRST_TIME, K_REPEAT = 6, 8, 6
# Clusters of all guests on features freed of redundant ones.
K_REDUCED = 7
CLUSTER_CUTOFF = 0.7
SEED = 42
# Centres that move less than this (in standard deviations) are at rest.
CENTRE_REST = 1e-10


def split_repeat(view: DataFrame) -> DataFrame:
    """Every guest with group 'repeat' (has_repeated 'yes') or 'first_time'."""
    return view.select(
        GUEST,
        F.when(F.col("has_repeated") == "yes", "repeat").otherwise("first_time").alias("group"),
        "num_of_repeats",
    )


def candidate_features(view: DataFrame) -> list[str]:
    """Numeric guest-view columns, ids excluded."""
    return numeric_columns(view, exclude=(GUEST,))


def retained_features(view: DataFrame) -> list[str]:
    """Candidate features that are not near-constant (computed, then collected: p names)."""
    flags = near_zero_var(view, candidate_features(view), GUEST)
    keep = {r["feature"] for r in flags.filter(~F.col("nzv")).select("feature").collect()}
    return [f for f in candidate_features(view) if f in keep]


def scaled_features(view: DataFrame, features: list[str]) -> DataFrame:
    """Long form (guest, feature, value) of the centred and scaled features."""
    wide = scaled_columns(view.select(GUEST, *features), features)
    return long_form(wide, GUEST, features)


def points(view: DataFrame, features: list[str]) -> DataFrame:
    """Guest id and the scaled feature vector (nulls as 0, the mean)."""
    wide = scaled_columns(view.select(GUEST, *features), features, null_as=0.0)
    return VectorAssembler(inputCols=features, outputCol="features").transform(wide).select(GUEST, "features", *features)


def total_ss(pts: DataFrame, features: list[str]) -> float:
    """Sum of squared distances of the points to their mean."""
    aggs = [F.sum(F.col(f) * F.col(f)) for f in features] + [F.sum(F.col(f)) for f in features] + [F.count(F.lit(1))]
    row = pts.agg(*aggs).first()
    n = row[-1]
    p = len(features)
    return float(sum(row[i] - (row[p + i] ** 2) / n for i in range(p))) if n else 0.0


def fit_kmeans(pts: DataFrame, k: int, seed: int = SEED):
    """k-means run until no centre moves further than rounding lets it.

    A run that reaches its limit of rounds starts again with a higher one;
    after 10,000 rounds without rest it fails rather than return clusters that
    are no local optimum. Points are put into a fixed order first, so equal data
    and seed give equal clusters.
    """
    pts = in_fixed_order(pts, GUEST)
    for rounds in (300, 10_000):
        model = KMeans(k=k, seed=seed, maxIter=rounds, tol=CENTRE_REST, featuresCol="features", predictionCol="prediction").fit(pts)
        if model.summary.numIter < rounds:
            return model
    raise RuntimeError(f"k-means with k={k} still moves after {rounds} rounds")


def kmeans_users(pts: DataFrame, k: int, seed: int = SEED) -> DataFrame:
    """Cluster number (1..k) for every guest; clusters left empty are not numbered."""
    model = fit_kmeans(pts, k, seed)
    pred = model.transform(pts)
    present = sorted(r["prediction"] for r in pred.select("prediction").distinct().collect())
    mapping = F.create_map(*[x for i, p in enumerate(present) for x in (F.lit(p), F.lit(i + 1))])
    return pred.select(GUEST, mapping[F.col("prediction")].cast("int").alias("cluster_number"))


def point_arrays(pts: DataFrame, features: list[str]) -> DataFrame:
    """Guest and scaled features as an array x, stored in a fixed order."""
    return checkpointed(in_fixed_order(pts.select(GUEST, F.array(*features).alias("x")), GUEST))


def kmeans_elbow(spark: SparkSession, pts: DataFrame, features: list[str], ks=ELBOW_KS, seed: int = SEED) -> DataFrame:
    """Total, within and between sums of squares for each k (k = 1 in closed form).

    The centres of all k move together, so each round reads the points once.
    """
    tot = total_ss(pts, features)
    x = point_arrays(pts, features)
    solved = rest_centres(x, start_centres(x, GUEST, [k for k in ks if k > 1], seed))
    rows = []
    for k in ks:
        within = min(tot, solved[k][2]) if k > 1 else tot
        rows.append((k, tot, within, tot - within))
    return spark.createDataFrame(rows, "k int, total_ss double, within_ss double, between_ss double")


def settled_clusters(pts: DataFrame, features: list[str], k: int, seed: int = SEED) -> DataFrame:
    """Cluster number per guest, such that moving no single guest elsewhere lowers the sum of squares."""
    x = point_arrays(pts, features)
    (found,) = rest_centres(x, start_centres(x, GUEST, [k], seed)).values()
    return nearest_centre(x, GUEST, exchange(x, *found)[0])


def principal_axes(pts: DataFrame, features: list[str]) -> DataFrame:
    """Guest, axis_1 and axis_2: place on the two principal components, from the mean; percent_shown: their share of the variance.

    The coordinate farthest from 0 on an axis is positive. With a single feature axis_2 is 0.
    """
    pca = PCA(k=min(2, len(features)), inputCol="features", outputCol="axes").fit(in_fixed_order(pts, GUEST))
    means = pts.agg(*[F.avg(f) for f in features]).first()
    centre = [sum(m * row[i] for m, row in zip(means, pca.pc.toArray())) for i in range(pca.getK())]
    placed = pca.transform(pts).select(GUEST, *[(vector_to_array("axes")[i] - c).alias(f"axis_{i + 1}") for i, c in enumerate(centre)])
    placed = checkpointed(placed if pca.getK() == 2 else placed.withColumn("axis_2", F.lit(0.0)))
    ends = placed.agg(*[f(a) for a in ("axis_1", "axis_2") for f in (F.min, F.max)]).first()
    signs = [-1.0 if -ends[i] > ends[i + 1] else 1.0 for i in (0, 2)]
    return placed.select(
        GUEST, *[(F.col(a) * sign).alias(a) for a, sign in zip(("axis_1", "axis_2"), signs)],
        F.lit(100.0 * float(sum(pca.explainedVariance))).alias("percent_shown"),
    )


def cluster_sizes(pts: DataFrame, assign: DataFrame, features: list[str]) -> DataFrame:
    """Per cluster: size, within sum of squares to the members' mean, between sum of squares."""
    joined = pts.join(assign, GUEST)
    overall = pts.agg(*[F.avg(f).alias(f) for f in features]).first()
    aggs = [F.count(F.lit(1)).alias("size")]
    for i, f in enumerate(features):
        aggs += [F.sum(F.col(f)).alias(f"s{i}"), F.sum(F.col(f) * F.col(f)).alias(f"q{i}")]
    per = joined.groupBy("cluster_number").agg(*aggs)
    within = reduce(
        lambda a, b: a + b,
        [F.col(f"q{i}") - F.col(f"s{i}") * F.col(f"s{i}") / F.col("size") for i in range(len(features))],
    )
    between = F.col("size") * reduce(
        lambda a, b: a + b,
        [F.pow(F.col(f"s{i}") / F.col("size") - F.lit(overall[f]), 2) for i, f in enumerate(features)],
    )
    return per.select("cluster_number", "size", within.alias("within_ss"), between.alias("between_ss"))


def cluster_means(view: DataFrame, assign: DataFrame, features: list[str]) -> DataFrame:
    """Mean of every (unscaled) feature per cluster, long form."""
    wide = view.join(assign, GUEST).groupBy("cluster_number").agg(*[F.avg(f).alias(f) for f in features])
    return wide.unpivot(["cluster_number"], features, "feature", "mean")


# Cluster profiles over clustered guests (guest view + cluster_number) -----------------


def clustered(view: DataFrame, assign: DataFrame) -> DataFrame:
    return view.join(assign, GUEST)


def cluster_revenue(cv: DataFrame) -> DataFrame:
    """Per cluster: sum of members' average spend, and member count."""
    return cv.groupBy("cluster_number").agg(
        F.sum("avg_spend").alias("total_revenue"), F.count(F.lit(1)).alias("guests")
    )


def cluster_extremes(cv: DataFrame) -> DataFrame:
    """Highest- and lowest-revenue clusters: category spend totals, mean covers, first-visit hours."""
    rev = cluster_revenue(cv)
    high = rev.agg(F.max(F.struct("total_revenue", (-F.col("cluster_number")).alias("c"))).alias("x")).select(
        F.lit("high").alias("side"), (-F.col("x.c")).alias("cluster_number")
    )
    low = rev.agg(F.min(F.struct("total_revenue", "cluster_number")).alias("x")).select(
        F.lit("low").alias("side"), F.col("x.cluster_number").alias("cluster_number")
    )
    sides = high.unionByName(low)
    members = cv.join(sides, "cluster_number")
    totals = members.groupBy("side", "cluster_number").agg(
        F.sum("avg_Food_spend").alias("food"),
        F.sum("avg_Wine_spend").alias("wine"),
        F.sum("avg_Liquor_Beer_spend").alias("liquor"),
        F.avg("max_cover_count").alias("covers"),
    )
    hours = members.groupBy("side", F.hour("first_visit_date").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    return hours.join(totals, "side").select("side", "cluster_number", "hour", "n", "food", "wine", "liquor", "covers")


def cluster_by_month(cv: DataFrame) -> DataFrame:
    return cv.groupBy("cluster_number", F.month("first_visit_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n")
    )


def cluster_by_hour(cv: DataFrame) -> DataFrame:
    return cv.groupBy("cluster_number", F.hour("first_visit_date").alias("hour"), "first_weekend_visit").agg(
        F.count(F.lit(1)).alias("n")
    )


def cluster_holidays(cv: DataFrame) -> DataFrame:
    """Guests per cluster whose first visit was on Christmas, New Year or Valentine's (0 shown as null)."""
    t = cv.groupBy("cluster_number").agg(
        *[
            F.count(F.when(F.col(f"first_{h}_visit") == 1, 1)).alias(h)
            for h in ("christmas", "newyears", "valentine")
        ]
    )
    t = t.filter((F.col("christmas") > 0) | (F.col("newyears") > 0) | (F.col("valentine") > 0))
    return t.select(
        "cluster_number", *[F.when(F.col(h) > 0, F.col(h)).alias(h) for h in ("christmas", "newyears", "valentine")]
    )


def cluster_discounts(cv: DataFrame) -> DataFrame:
    t = cv.groupBy("cluster_number", "max_party_size").agg(
        F.sum("max_discount").alias("total_discounts"), F.sum("max_spend").alias("_spend")
    )
    return t.select(
        "cluster_number",
        "max_party_size",
        "total_discounts",
        (F.col("_spend") - F.col("total_discounts")).alias("total_check_withdiscounts"),
        F.abs("total_discounts").alias("abs_discounts"),
    )


def cluster_revenue_per_day(cv: DataFrame) -> DataFrame:
    """Cluster revenue per day of its shift: weekend clusters over 2 days, weekday clusters over 5."""
    rev = cluster_revenue(cv)
    w = cv.groupBy("cluster_number").agg(F.avg("avg_weekend_visits").alias("w"))
    weekend = F.col("w") > 0.5
    return rev.join(w, "cluster_number").select(
        "cluster_number",
        F.when(weekend, "weekend").otherwise("weekday").alias("shift"),
        F.when(weekend, 2).otherwise(5).alias("days"),
        (F.col("total_revenue") / F.when(weekend, 2).otherwise(5)).alias("revenue_per_day"),
    )


# Jobs over a folder of raw exports -------------------------------------------------


def guest_view(spark: SparkSession, data_dir: str) -> DataFrame:
    view = user_view(
        read_raw(spark, data_dir, "reservations"),
        read_raw(spark, data_dir, "pos"),
        typed_items(read_raw(spark, data_dir, "pos_items")),
    )
    return checkpointed(view)


def _prepared(spark, data_dir):
    view = guest_view(spark, data_dir)
    feats = retained_features(view)
    return view, feats


def _assigned(spark, data_dir, k=K_ALL):
    view, feats = _prepared(spark, data_dir)
    pts = checkpointed(points(view, feats))
    assign = checkpointed(kmeans_users(pts, k))
    return view, feats, pts, assign


def run_split_repeat(spark, data_dir):
    return split_repeat(guest_view(spark, data_dir))


def run_near_zero_var(spark, data_dir):
    view = guest_view(spark, data_dir)
    return near_zero_var(view, candidate_features(view), GUEST)


def run_corr_pairs(spark, data_dir):
    view, feats = _prepared(spark, data_dir)
    return corr_pairs(view, feats)


def run_corr_summary(spark, data_dir):
    view, feats = _prepared(spark, data_dir)
    r = corr_pairs(view, feats).filter(F.col("r").isNotNull())
    return r.agg(
        F.count(F.lit(1)).alias("n"),
        F.min("r").alias("min"),
        F.percentile("r", 0.25).alias("q1"),
        F.percentile("r", 0.5).alias("median"),
        F.avg("r").alias("mean"),
        F.percentile("r", 0.75).alias("q3"),
        F.max("r").alias("max"),
    )


def run_correlated_columns(spark, data_dir, cutoffs=(CLUSTER_CUTOFF, 0.9)):
    view, feats = _prepared(spark, data_dir)
    pairs = checkpointed(corr_pairs(view, feats))
    return reduce(DataFrame.unionByName, [correlated_columns(spark, pairs, feats, c) for c in cutoffs])


def run_scaled_features(spark, data_dir):
    view, feats = _prepared(spark, data_dir)
    return scaled_features(view, feats)


def run_kmeans_elbow(spark, data_dir):
    view, feats = _prepared(spark, data_dir)
    pts = checkpointed(points(view, feats))
    return kmeans_elbow(spark, pts, feats)


def run_kmeans_users(spark, data_dir, out_dir: str | None = None):
    """Assign guests to k clusters and write the guest view with cluster_number."""
    view, feats, pts, assign = _assigned(spark, data_dir)
    write_table(clustered(view, assign), out_dir or new_run_dir(spark, "clustered_guests"))
    return assign


def run_cluster_sizes(spark, data_dir):
    view, feats, pts, assign = _assigned(spark, data_dir)
    return cluster_sizes(pts, assign, feats)


def run_cluster_means(spark, data_dir):
    view, feats, pts, assign = _assigned(spark, data_dir)
    return cluster_means(view, assign, feats)


def _profile(fn):
    def run(spark, data_dir):
        view, feats, pts, assign = _assigned(spark, data_dir)
        return fn(clustered(view, assign))

    run.__name__ = f"run_{fn.__name__}"
    run.__doc__ = fn.__doc__
    return run


run_cluster_revenue = _profile(cluster_revenue)
run_cluster_extremes = _profile(cluster_extremes)
run_cluster_by_month = _profile(cluster_by_month)
run_cluster_by_hour = _profile(cluster_by_hour)
run_cluster_holidays = _profile(cluster_holidays)
run_cluster_discounts = _profile(cluster_discounts)
run_cluster_revenue_per_day = _profile(cluster_revenue_per_day)


def run_guest_clusters(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cluster all, repeat and first-time guests on correlation-reduced scaled features.

    For each group: drop near-constant features, drop features correlated
    above 0.7, scale, run k-means (6 all, 6 repeat, 8 first-time), attach the
    cluster number to the guest view and write it with the cluster profiles.
    Returns (group, guest, cluster_number) for every guest of every group.
    """
    out = out_dir or new_run_dir(spark, "guest_clusters")
    view = guest_view(spark, data_dir)
    groups = {
        "all": (view, K_ALL),
        "repeat": (view.filter(F.col("has_repeated") == "yes"), K_REPEAT),
        "first_time": (view.filter(F.col("has_repeated") != "yes"), K_FIRST_TIME),
    }
    results = []
    for name, (members, k) in groups.items():
        feats = retained_features(members)
        pairs = checkpointed(corr_pairs(members, feats))
        dropped = {
            r["feature"] for r in correlated_columns(spark, pairs, feats, CLUSTER_CUTOFF).filter("dropped").collect()
        }
        kept = [f for f in feats if f not in dropped]
        pts = checkpointed(points(members, kept))
        assign = checkpointed(kmeans_users(pts, k))
        cv = clustered(members, assign)
        write_table(cv, f"{out}/{name}/clustered_guests")
        for prof in (cluster_revenue, cluster_extremes, cluster_by_month, cluster_by_hour, cluster_holidays,
                     cluster_discounts, cluster_revenue_per_day):
            write_table(prof(cv).repartition(1), f"{out}/{name}/{prof.__name__}")
        results.append(assign.select(F.lit(name).alias("group"), GUEST, "cluster_number"))
    return reduce(DataFrame.unionByName, results)


def unredundant_features(view: DataFrame, features: list[str]) -> list[str]:
    """``features`` without those that correlate with others above the clusters' cutoff."""
    pairs = checkpointed(corr_pairs(view, features))
    return [row["feature"] for row in correlated_columns(view.sparkSession, pairs, features, CLUSTER_CUTOFF).where("NOT dropped").collect()]


def run_guest_cluster_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each guest's cluster on all features, and place on the two main axes of the features freed of redundant ones."""
    view, feats = _prepared(spark, data_dir)
    kept = unredundant_features(view, feats)
    clusters = settled_clusters(points(view, feats), feats, K_ALL)
    axes = principal_axes(checkpointed(points(view, kept)), kept)
    return clusters.join(axes, GUEST).select(GUEST, "cluster_number", "axis_1", "axis_2", "percent_shown")


def run_reduced_guest_clusters(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each guest's cluster on features freed of redundant ones, beside that on all features.

    Also writes the elbow table of the reduced features, the guests per pair of
    clusters, and the guest view with the reduced cluster.
    """
    out = out_dir or new_run_dir(spark, "reduced_clusters")
    view, feats, _, full = _assigned(spark, data_dir)
    kept = unredundant_features(view, feats)
    pts = checkpointed(points(view, kept))
    reduced = kmeans_users(pts, K_REDUCED).withColumnRenamed("cluster_number", "reduced_cluster")
    both = checkpointed(reduced.join(full.withColumnRenamed("cluster_number", "full_cluster"), GUEST))
    write_table(kmeans_elbow(spark, pts, kept), f"{out}/elbow")
    write_table(both.groupBy("reduced_cluster", "full_cluster").count().repartition(1), f"{out}/guests_per_pair")
    write_table(view.join(both.select(GUEST, "reduced_cluster"), GUEST), f"{out}/clustered_guests")
    return both
