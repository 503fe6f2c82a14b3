"""Feature statistics: near-zero-variance flags, pairwise correlations,
greedy removal of correlated features and centring/scaling.

All per-feature statistics are single aggregation passes over the wide table
(or over (feature, value) pairs with partial aggregation); only results whose
size is bounded by the number of features ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Near-zero-variance rule: most/second frequency ratio above 95/5 and at most
# 10 percent distinct values.
FREQ_CUT = 95 / 5
UNIQUE_CUT = 10.0


def in_fixed_order(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """``df`` with partitions and row order that depend on its rows alone.

    Spark ML draws its samples by partition and position, so a fit on these
    rows gives the same model however they were stored. ``key`` is unique;
    ``partitions`` defaults to ``spark.sql.shuffle.partitions``, and another
    number draws other samples.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, key).sortWithinPartitions(key)


def long_form(df: DataFrame, id_col: str, features: Sequence[str]) -> DataFrame:
    """(id, feature, value) rows of the chosen numeric columns, values as double."""
    wide = df.select(id_col, *[F.col(c).cast("double").alias(c) for c in features])
    return wide.unpivot([id_col], list(features), "feature", "value")


def near_zero_var(df: DataFrame, features: Sequence[str], id_col: str) -> DataFrame:
    """Per feature: freq_ratio, percent_unique, zero_var and nzv flags (nulls are not values)."""
    rows = df.select(F.count(F.lit(1))).scalar()
    pairs = (
        long_form(df, id_col, features)
        .filter(F.col("value").isNotNull())
        .groupBy("feature", "value")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    m1 = pairs.groupBy("feature").agg(F.max("cnt").alias("m1"))
    per = pairs.join(m1, "feature").groupBy("feature").agg(
        F.count(F.lit(1)).alias("distinct"),
        F.first("m1").alias("m1"),
        F.count(F.when(F.col("cnt") == F.col("m1"), 1)).alias("n_at_max"),
        F.max(F.when(F.col("cnt") < F.col("m1"), F.col("cnt"))).alias("m2"),
    )
    names = df.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    out = names.join(per, "feature", "left")
    second = F.when(F.col("n_at_max") >= 2, F.col("m1")).otherwise(F.col("m2"))
    ratio = F.when(F.col("distinct") > 1, F.col("m1") / second)
    pu = F.lit(100.0) * F.coalesce(F.col("distinct"), F.lit(0)) / rows
    zero = F.coalesce(F.col("distinct"), F.lit(0)) <= 1
    return out.select(
        "feature",
        ratio.alias("freq_ratio"),
        pu.alias("percent_unique"),
        zero.alias("zero_var"),
        (zero | (F.coalesce(ratio > FREQ_CUT, F.lit(False)) & (pu <= UNIQUE_CUT))).alias("nzv"),
    )


def pair_moments(df: DataFrame, features: Sequence[str]):
    """Sums needed for pairwise-complete correlations, from one Gram matrix.

    For each feature a, m_a = 1 when a is set (else 0) and x_a = a or 0. The
    Gram matrix G of the vector [m, x, x*x] over all rows holds, for every
    pair (a, b): n_ab = G[m_a, m_b], sums of a and a*a over rows where b is set
    (G[x_a, m_b], G[x_a*x_a, m_b]) and the sum of a*b (G[x_a, x_b]). G is
    rebuilt from Spark ML's correlation matrix, means and variances (two
    JVM-side passes); only the (3p x 3p) result reaches the driver.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation, Summarizer

    cols = []
    for i, f in enumerate(features):
        raw = F.col(f).cast("double")
        v = F.when(~F.isnan(raw), raw)  # NaN counts as missing
        cols += [
            F.when(v.isNotNull(), F.lit(1.0)).otherwise(F.lit(0.0)).alias(f"m{i}"),
            F.coalesce(v, F.lit(0.0)).alias(f"x{i}"),
            F.coalesce(v * v, F.lit(0.0)).alias(f"q{i}"),
        ]
    names = [c for i in range(len(features)) for c in (f"m{i}", f"x{i}", f"q{i}")]
    vec = VectorAssembler(inputCols=names, outputCol="v").transform(df.select(*cols)).select("v")
    summary = vec.select(
        Summarizer.metrics("mean", "variance", "count").summary(F.col("v")).alias("s")
    ).first()["s"]
    n = float(summary["count"])
    mean = summary["mean"].toArray()
    var = summary["variance"].toArray()
    corr = Correlation.corr(vec, "v").first()[0].toArray()
    dim = len(names)
    sd = [v ** 0.5 for v in var]

    def gram(i, j):
        if sd[i] == 0 or sd[j] == 0 or corr[i][j] != corr[i][j]:
            return n * mean[i] * mean[j]
        cov = corr[i][j] * sd[i] * sd[j]
        return cov * (n - 1) + n * mean[i] * mean[j]

    index = {name: k for k, name in enumerate(names)}
    assert dim == 3 * len(features)
    return gram, index


def corr_pairs(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Pearson r of every feature pair (a < b by name) over rows where both are set.

    Null when fewer than two such rows or either feature is constant there.
    """
    spark = df.sparkSession
    names = sorted(features)
    if len(names) < 2:
        return spark.createDataFrame([], "a string, b string, r double")
    # Scaling leaves r as it is and keeps a small spread around a large mean from vanishing in the sums.
    numbers = df.select(*[F.nanvl(F.col(f).cast("double"), F.lit(None).cast("double")).alias(f) for f in names])
    df = scaled_columns(numbers, names)
    gram, index = pair_moments(df, names)
    rows = []
    for ia, ib in combinations(range(len(names)), 2):
        ma, xa, qa = index[f"m{ia}"], index[f"x{ia}"], index[f"q{ia}"]
        mb, xb, qb = index[f"m{ib}"], index[f"x{ib}"], index[f"q{ib}"]
        nab = round(gram(ma, mb))
        sa, sb = gram(xa, mb), gram(xb, ma)
        saa, sbb = gram(qa, mb), gram(qb, ma)
        sab = gram(xa, xb)
        va = nab * saa - sa * sa
        vb = nab * sbb - sb * sb
        r = None
        if nab >= 2 and va > 1e-9 * max(1.0, nab * saa) and vb > 1e-9 * max(1.0, nab * sbb):
            r = float(max(-1.0, min(1.0, (nab * sab - sa * sb) / (va * vb) ** 0.5)))
        rows.append((names[ia], names[ib], r))
    return spark.createDataFrame(rows, "a string, b string, r double")


def greedy_correlated(features: Sequence[str], r: dict[tuple[str, str], float | None], cutoff: float):
    """Greedy removal of correlated features.

    While two remaining features have |r| > cutoff, take the pair with the
    largest |r| (ties by names) and drop the one whose mean |r| to the other
    remaining features is larger (tie: the later name). Missing r counts as 0.
    Returns {feature: step or None}.
    """

    def ar(a, b):
        v = r.get((a, b), r.get((b, a)))
        return 0.0 if v is None or v != v else abs(v)

    remaining = sorted(features)
    steps: dict[str, int | None] = {f: None for f in remaining}
    step = 0
    while True:
        best = None
        for a, b in combinations(remaining, 2):
            v = ar(a, b)
            if v > cutoff and (best is None or v > best[0] or (v == best[0] and (a, b) < best[1:])):
                best = (v, a, b)
        if best is None:
            return steps
        _, a, b = best

        def mean_abs(x):
            others = [f for f in remaining if f != x]
            return sum(ar(x, f) for f in others) / len(others) if others else 0.0

        ma, mb = mean_abs(a), mean_abs(b)
        drop = a if ma > mb else b if mb > ma else max(a, b)
        step += 1
        steps[drop] = step
        remaining.remove(drop)


def correlated_columns(spark: SparkSession, pairs: DataFrame, features: Sequence[str], cutoff: float) -> DataFrame:
    """Which features to drop as redundant at ``cutoff`` (driver pass over the p x p result)."""
    r = {(row["a"], row["b"]): row["r"] for row in pairs.collect()}
    steps = greedy_correlated(features, r, cutoff)
    return spark.createDataFrame(
        [(f, float(cutoff), s is not None, s) for f, s in sorted(steps.items())],
        "feature string, cutoff double, dropped boolean, step int",
    )


def mean_sd(df: DataFrame, features: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and sample standard deviation of each feature (one pass, p numbers back)."""
    aggs = []
    for i, f in enumerate(features):
        aggs += [F.avg(F.col(f).cast("double")).alias(f"m{i}"), F.stddev_samp(F.col(f).cast("double")).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    return {f: (row[f"m{i}"], row[f"s{i}"]) for i, f in enumerate(features)}


def scaled_columns(df: DataFrame, features: Sequence[str], stats=None, null_as=None) -> DataFrame:
    """Wide table with every feature centred and scaled, ``(x - mean) / sd``.

    ``null_as`` replaces nulls after scaling (k-means uses 0, the mean); a
    feature with zero or undefined sd scales to null (or ``null_as``).
    """
    stats = stats or mean_sd(df, features)
    cols = []
    for f in features:
        m, s = stats[f]
        v = (F.col(f).cast("double") - F.lit(m)) / F.lit(s) if m is not None and s else F.lit(None).cast("double")
        cols.append((F.coalesce(v, F.lit(float(null_as))) if null_as is not None else v).alias(f))
    return df.select(*[c for c in df.columns if c not in features], *cols)
