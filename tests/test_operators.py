"""Generic operators against brute-force computations on small made-up rows."""

import math
import os
import random
import re

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from dinerlytics.functions.text import clean_name, parse_decimal
from dinerlytics.operators.profile import column_profile, duplicate_rows, labelled_bins, null_counts
from dinerlytics.operators.reports import box_stats, count_ratio, percentile_of, positions, top_n_ties
from dinerlytics.operators.stats import corr_pairs, greedy_correlated, near_zero_var
from dinerlytics.sources.tables import typed_items
from tests.rows import item


def aggregations(df):
    """(grouping columns, functions) of each aggregation in the plan."""
    return re.findall(r"Aggregate\(keys=\[(.*?)\], functions=\[(.*)\]", df.select("*")._jdf.queryExecution().executedPlan().toString())


def test_parse_decimal_and_names(spark):
    vals = ["12.50", "12.5", " 12.50 ", "", "NA", None, "-1", "0.5", "1e5", "abc", ".5"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r["x"] for r in df.select(parse_decimal(F.col("s")).alias("x")).collect()]
    assert got == [12.5, 12.5, 12.5, None, None, None, -1.0, 0.5, None, None, 0.5]
    assert clean_name("Liquor/Beer") == "Liquor_Beer" and clean_name("Non-Alcoholic") == "Non_Alcoholic"


def test_box_stats_matches_numpy(spark):
    rng = random.Random(7)
    rows = [("a" if i % 3 else "b", None if i % 17 == 0 else "x", float(rng.randint(0, 400))) for i in range(500)]
    rows += [("a", "x", 5000.0), ("b", None, -3.0)]  # an outlier above the cap and a value below lo
    df = spark.createDataFrame(rows, "g string, h string, v double")
    cap = percentile_of(df, "v", 0.95)
    got = {(r["g"], r["h"]): r for r in box_stats(df, "v", ["g", "h"], cap=cap).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "h", "v"])
    c = float(np.percentile(pdf.v, 95))
    kept = pdf[(pdf.v >= 0) & (pdf.v <= c)]
    for (g, h), grp in kept.groupby(["g", "h"], dropna=False):
        key = (g, None if (isinstance(h, float) and math.isnan(h)) else h)
        r = got[key]
        q1, med, q3 = np.percentile(grp.v, [25, 50, 75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        assert r["n"] == len(grp)
        assert math.isclose(r["q1"], q1) and math.isclose(r["median"], med) and math.isclose(r["q3"], q3)
        assert r["lower"] == grp.v[grp.v >= lo].min() and r["upper"] == grp.v[grp.v <= hi].max()
        assert math.isclose(r["mean"], grp.v.mean())
    assert len(got) == len(kept.groupby(["g", "h"], dropna=False))


def test_top_n_keeps_ties_and_ratio_sums_to_one(spark):
    rows = [(f"s{i:02d}", 100 - i) for i in range(19)] + [("s19", 70), ("s20", 70), ("s21", 69)]
    df = spark.createDataFrame(rows, "s string, n int")
    top = {r["s"] for r in top_n_ties(df, "n", 20).collect()}
    assert len(top) == 21 and "s20" in top and "s21" not in top
    data = spark.createDataFrame([("Mon", "yes"), ("Mon", "no"), ("Mon", "no"), ("Tue", None)], "d string, r string")
    ratios = count_ratio(data, "d", "r").collect()
    by_day = {}
    for r in ratios:
        by_day[r["d"]] = by_day.get(r["d"], 0) + r["ratio"]
    assert all(math.isclose(v, 1.0) for v in by_day.values())


def test_bins_labels(spark):
    df = spark.createDataFrame([(v,) for v in [None, 0, 1, 2, 3, 6, 7, 10, 11, 40]], "p int")
    got = [r["b"] for r in df.select(labelled_bins(F.col("p"), (1, 3, 5, 7, 11)).alias("b")).collect()]
    assert got == ["other", "other", "1-2", "1-2", "3-4", "5-6", "7-10", "7-10", "11+", "11+"]


def test_column_profile_matches_pandas(spark):
    rows = [(1, "b", 2.5), (2, "B", None), (2, "a", 2.5), (None, "b", 10.0), (3, None, 0.1)]
    df = spark.createDataFrame(rows, "i long, s string, d double")
    got = {r["column_name"]: r for r in column_profile(df, "t").collect()}
    assert got["i"]["data_type"] == "bigint" and got["i"]["rows"] == 5 and got["i"]["non_null"] == 4
    assert got["i"]["distinct_count"] == 3 and got["i"]["min_value"] == "1" and got["i"]["max_value"] == "3"
    assert math.isclose(got["i"]["mean"], 2.0) and got["i"]["top_value"] == "2" and got["i"]["top_count"] == 2
    assert got["s"]["min_value"] == "B" and got["s"]["max_value"] == "b" and got["s"]["top_value"] == "b"
    assert got["s"]["mean"] is None
    assert got["d"]["min_value"] == "0.1" and got["d"]["max_value"] == "10.0" and got["d"]["top_value"] == "2.5"
    nulls = {r["column_name"]: r["nulls"] for r in null_counts(df, "t").collect()}
    assert nulls == {"i": 1, "s": 1, "d": 1, "*": 3}
    dup = duplicate_rows(spark.createDataFrame(rows + rows[:2], df.schema), "t").first()
    assert (dup["rows"], dup["distinct_rows"], dup["repeats"]) == (7, 5, 2)


def test_near_zero_var_rules(spark):
    n = 100
    rows = [(i, 1.0, 0.0 if i < 96 else 1.0, float(i), None if i < 50 else float(i % 2)) for i in range(n)]
    df = spark.createDataFrame(rows, "id long, const double, rare double, uniq double, half double")
    got = {r["feature"]: r for r in near_zero_var(df, ["const", "rare", "uniq", "half"], "id").collect()}
    assert got["const"]["zero_var"] and got["const"]["nzv"] and got["const"]["freq_ratio"] is None
    assert math.isclose(got["rare"]["freq_ratio"], 24.0) and got["rare"]["nzv"]
    assert not got["uniq"]["nzv"] and math.isclose(got["uniq"]["percent_unique"], 100.0)
    assert math.isclose(got["half"]["freq_ratio"], 1.0) and not got["half"]["nzv"]


def test_corr_pairs_match_pairwise_pandas(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=300)
    data = pd.DataFrame({"x": x, "y": 2 * x + rng.normal(size=300) * 0.1, "z": rng.normal(size=300) * 1000 + 5e4})
    data.loc[::7, "y"] = np.nan
    data.loc[::11, "z"] = np.nan
    data["k"] = 3.0
    df = spark.createDataFrame(data.reset_index().rename(columns={"index": "id"}))
    got = {(r["a"], r["b"]): r["r"] for r in corr_pairs(df, ["x", "y", "z", "k"]).collect()}
    want = data[["x", "y", "z"]].corr(min_periods=2)
    for a, b in [("x", "y"), ("x", "z"), ("y", "z")]:
        assert math.isclose(got[(a, b)], want.loc[a, b], abs_tol=1e-9)
    assert got[("k", "x")] is None


def test_greedy_correlated_keeps_no_pair_above_cutoff():
    feats = ["x", "x2", "noise", "y"]
    r = {("x", "x2"): 1.0, ("x", "noise"): 0.1, ("x2", "noise"): 0.1, ("x", "y"): 0.8, ("x2", "y"): 0.8,
         ("noise", "y"): 0.0}
    steps = greedy_correlated(feats, r, 0.7)
    kept = [f for f, s in steps.items() if s is None]
    assert all(abs(r.get((a, b), r.get((b, a), 0))) <= 0.7 for a in kept for b in kept if a < b)
    assert steps["x2"] == 1  # tie on mean |r| goes to the later name


def test_positions_run_on_over_ranges(spark):
    rows = [(None if n % 3 else "g", n * 7 % 500) for n in range(500)]
    df = spark.createDataFrame(rows, "g string, v int").repartition(5)
    found = positions(df, ["g"], [F.desc("v")]).collect()
    for group in (None, "g"):
        values = sorted((v for g, v in rows if g == group), reverse=True)
        assert sorted((r["position"], r["v"]) for r in found if r["g"] == group) == list(enumerate(values, 1))


def test_profile_counts_one_column_at_a_time(spark):
    df = spark.createDataFrame([(1, "a", 0.5), (1, None, 0.5), (2, "b", None), (2, "b", float("nan"))], "i int, t string, d double")
    found = column_profile(df, "made_up")
    got = {r["column_name"]: (r["non_null"], r["distinct_count"], r["min_value"], r["top_value"], r["top_count"]) for r in found.collect()}
    assert got == {"i": (4, 2, "1", "1", 2), "t": (3, 2, "a", "b", 2), "d": (2, 1, "0.5", "0.5", 2)}
    assert not any("," in keys for keys, _ in aggregations(found))


def test_repeated_rows_are_found_without_keeping_whole_rows(spark):
    rows = [("a", None, 0.0), (None, "a", 0.0), ("a", None, -0.0), ("a", "a", None), ("a", "a", None), ("aa", "", None)]
    found = duplicate_rows(spark.createDataFrame(rows, "wide string, text string, d double"), "made_up")
    assert [tuple(r) for r in found.collect()] == [("made_up", 6, 4, 2)]
    assert not any("wide" in keys for keys, _ in aggregations(found))
