"""Report operators: counts with within-group ratios, shares of totals,
top-n keeping ties and box-plot statistics.

Shares of a grand total use a window without partitioning; they are applied
only to already aggregated (small) tables, never to raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinerlytics.session import checkpointed

# Ranges of values that running counts are cut into.
VALUE_RANGES = 256


def pct(num: Column, den: Column, digits: int = 2) -> Column:
    """round(100 * num / den, digits); null when den is 0 or null."""
    return F.round(F.try_divide(F.lit(100.0) * num, den), digits)


def count_ratio(df: DataFrame, x: str | Column, by: str = "has_repeated", name: str | None = None) -> DataFrame:
    """Rows per (x, by) and their ratio within x (ratios of one x sum to 1)."""
    xcol = F.col(x) if isinstance(x, str) else x
    xname = name or (x if isinstance(x, str) else "x")
    counts = df.groupBy(xcol.alias(xname), F.col(by)).agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("ratio", F.col("n") / F.sum("n").over(Window.partitionBy(xname)))


def share_of_total(df: DataFrame, value: str, out: str, by: Sequence[str] = (), total: str | None = None) -> DataFrame:
    """Add ``out`` = round(100 * value / total of value [within ``by``], 2)."""
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    tot = F.sum(value).over(w)
    df = df.withColumn(total, tot) if total else df
    return df.withColumn(out, pct(F.col(value), F.col(total) if total else tot))


def top_n_ties(df: DataFrame, col: str, n: int = 20) -> DataFrame:
    """Rows whose ``col`` ranks within the top ``n`` (descending); ties are kept."""
    return df.withColumn("_rank", F.rank().over(Window.orderBy(F.col(col).desc()))).filter(
        F.col("_rank") <= n
    ).drop("_rank")


def null_safe_join(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on columns where null matches null (groups may be null)."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in on else F.col(c) for c in right.columns])
    cond = [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in on]
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined
    return joined.drop(*[f"_r_{c}" for c in on])


def value_counts(df: DataFrame, value: str | Column, by: Sequence[str] = ()) -> DataFrame:
    """One row per group and non-null value ``_v`` with its number of rows ``_f``, stored for its several uses."""
    v = F.col(value) if isinstance(value, str) else value
    rows = df.select(*by, v.alias("_v")).filter(F.col("_v").isNotNull())
    return checkpointed(rows.groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_f")))


def ranked_values(counts: DataFrame, by: Sequence[str] = (), ranges: int = VALUE_RANGES) -> DataFrame:
    """:func:`value_counts` with ``_before``, the group's rows of smaller value, and ``_n``, all its rows.

    The values are cut into about ``ranges`` ranges that hold equally many of
    them. Counts run within each range of a group, and a table of at most
    ``ranges + 1`` rows a group adds the lower ranges, so no task orders all
    values of a large group. Where exactly the cuts lie doesn't change the result.
    """
    probabilities = [i / ranges for i in range(1, ranges)]
    cuts = counts.select(F.percentile_approx("_v", probabilities, 10 * ranges)).scalar()
    lower_cuts = F.filter("_cuts", lambda cut: cut < F.col("_v"))
    counts = counts.withColumn("_cuts", cuts).withColumn("_range", F.size(lower_cuts)).drop("_cuts")
    within = Window.partitionBy(*by, "_range").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    lower = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = counts.groupBy(*by, "_range").agg(F.sum("_f").alias("_rows"))
    sizes = sizes.select(
        *by, "_range", F.coalesce(F.sum("_rows").over(lower), F.lit(0)).alias("_lower"),
        F.sum("_rows").over(Window.partitionBy(*by)).alias("_n"),
    )
    running = counts.withColumn("_before", F.coalesce(F.sum("_f").over(within), F.lit(0)))
    joined = null_safe_join(running, sizes, [*by, "_range"])
    return joined.withColumn("_before", F.col("_before") + F.col("_lower")).drop("_range", "_lower")


def positions(df: DataFrame, by: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """``df`` with ``position``, each row's number (from 1) within its group in the given order, which leaves no ties.

    The rows are cut into ranges of that order. A range counts its own rows and
    adds those of the ranges before it, so no task orders a large group.
    """
    ranged = checkpointed(df.repartitionByRange(*[F.col(c) for c in by], *order).withColumn("_range", F.spark_partition_id()))
    lower = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy(*by, "_range").agg(F.count("*").alias("_rows"))
    before = sizes.select(*by, "_range", F.coalesce(F.sum("_rows").over(lower), F.lit(0)).alias("_lower"))
    within = F.row_number().over(Window.partitionBy(*by, "_range").orderBy(*order))
    numbered = null_safe_join(ranged.withColumn("_within", within), before, [*by, "_range"])
    return numbered.withColumn("position", F.col("_lower") + F.col("_within")).select(*df.columns, "position")


def percentile_at(p: float) -> Column:
    """Aggregate over :func:`ranked_values`: the exact percentile, linear between neighbouring ranks."""
    rank = F.lit(p) * (F.col("_n") - 1)

    def value_at(position: Column) -> Column:
        return F.max(F.when((F.col("_before") <= position) & (position < F.col("_before") + F.col("_f")), F.col("_v")))

    low, high = value_at(F.floor(rank)), value_at(F.ceil(rank))
    return (low + F.max(rank - F.floor(rank)) * (high - low)).cast("double")


def box_stats(
    population: DataFrame,
    value: str | Column,
    by: Sequence[str],
    cap: Column | None = None,
    lo: float | None = 0.0,
) -> DataFrame:
    """Box-plot numbers per group.

    Rows of ``population`` with lo <= value <= cap are kept (``cap`` is
    typically a scalar subquery of a 95th percentile, ``None`` for no cap).
    Per group: n, q1, median, q3 (linear interpolation), lower = smallest kept
    value >= q1 - 1.5 IQR, upper = largest kept value <= q3 + 1.5 IQR, mean.

    Everything runs over counts per value, and the quartiles over running
    counts (:func:`ranked_values`), so a large group spreads over many tasks.
    """
    v = F.col(value) if isinstance(value, str) else value
    kept = population.select(*by, v.alias("_v")).filter(F.col("_v").isNotNull())
    if lo is not None:
        kept = kept.filter(F.col("_v") >= lo)
    if cap is not None:
        kept = kept.filter(F.col("_v") <= cap)
    freq = value_counts(kept, "_v", by)
    quart = ranked_values(freq, by).groupBy(*by).agg(
        F.sum("_f").alias("n"),
        percentile_at(0.25).alias("q1"),
        percentile_at(0.5).alias("median"),
        percentile_at(0.75).alias("q3"),
        (F.sum(F.col("_v") * F.col("_f")) / F.sum("_f")).alias("mean"),
    )
    fences = quart.select(
        *by,
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"),
    )
    whiskers = (
        null_safe_join(freq, fences, by)
        .groupBy(*by)
        .agg(
            F.min(F.when(F.col("_v") >= F.col("_lo"), F.col("_v"))).alias("lower"),
            F.max(F.when(F.col("_v") <= F.col("_hi"), F.col("_v"))).alias("upper"),
        )
    )
    out = null_safe_join(quart, whiskers, by)
    return out.select(*by, "n", "q1", "median", "q3", "lower", "upper", "mean")


def percentile_of(df: DataFrame, value: str | Column, p: float = 0.95) -> Column:
    """Scalar subquery: exact percentile (linear interpolation) of a column."""
    return ranked_values(value_counts(df, value)).agg(percentile_at(p)).scalar()
