"""Cluster profiles of a few made-up guests, with expected values worked out by hand."""

import datetime as dt

from dinerlytics.plans import clusters

GUESTS = """loyalty_user_id long, cluster_number int, avg_spend double, first_visit_date timestamp_ntz,
first_weekend_visit int, first_christmas_visit int, first_newyears_visit int, first_valentine_visit int,
max_party_size int, max_discount double, max_spend double, max_cover_count int, avg_weekend_visits double,
avg_Food_spend double, avg_Wine_spend double, avg_Liquor_Beer_spend double, has_repeated string, num_of_repeats long"""


def guests(spark):
    may, december = dt.datetime(2016, 5, 7, 19, 30), dt.datetime(2016, 12, 25, 12, 0)
    return spark.createDataFrame(
        [
            (1, 1, 100.0, may, 1, 0, 0, 0, 2, -10.0, 120.0, 2, 1.0, 60.0, 30.0, 10.0, "yes", 3),
            (2, 1, 50.0, december, 1, 1, 0, 0, 2, 0.0, 50.0, 4, 0.5, 40.0, 5.0, 5.0, "no", 1),
            (3, 2, 30.0, may, 0, 0, 0, 0, 4, -5.0, 30.0, 2, 0.0, 30.0, 0.0, 0.0, "no", 1),
        ],
        GUESTS,
    )


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_profiles(spark):
    cv = guests(spark)
    assert rows(clusters.cluster_revenue(cv)) == [(1, 150.0, 2), (2, 30.0, 1)]
    assert rows(clusters.cluster_by_month(cv)) == [(1, 12, 1), (1, 5, 1), (2, 5, 1)]
    assert rows(clusters.cluster_by_hour(cv)) == [(1, 12, 1, 1), (1, 19, 1, 1), (2, 19, 0, 1)]
    assert rows(clusters.cluster_holidays(cv)) == [(1, 1, None, None)]
    assert rows(clusters.cluster_discounts(cv)) == [(1, 2, -10.0, 180.0, 10.0), (2, 4, -5.0, 35.0, 5.0)]
    assert rows(clusters.cluster_revenue_per_day(cv)) == [(1, "weekend", 2, 75.0), (2, "weekday", 5, 6.0)]
    assert rows(clusters.cluster_extremes(cv)) == [
        ("high", 1, 12, 1, 100.0, 35.0, 15.0, 3.0), ("high", 1, 19, 1, 100.0, 35.0, 15.0, 3.0),
        ("low", 2, 19, 1, 30.0, 0.0, 0.0, 2.0)]


def test_split_means_and_scaling(spark):
    view = guests(spark)
    assert rows(clusters.split_repeat(view)) == [(1, "repeat", 3), (2, "first_time", 1), (3, "first_time", 1)]
    means = clusters.cluster_means(view.drop("cluster_number"), view.select("loyalty_user_id", "cluster_number"), ["avg_spend"])
    assert rows(means) == [(1, "avg_spend", 75.0), (2, "avg_spend", 30.0)]
    scaled = {r["loyalty_user_id"]: r["value"] for r in clusters.scaled_features(view, ["avg_spend"]).collect()}
    spread = (((100 - 60) ** 2 + (50 - 60) ** 2 + (30 - 60) ** 2) / 2) ** 0.5
    assert all(abs(scaled[g] - (x - 60) / spread) < 1e-12 for g, x in ((1, 100), (2, 50), (3, 30)))
