"""Table profiling: per-column listing, null counts, numeric summaries,
frequencies, fixed-width and labelled bins, repeated rows.

The per-column listing counts the values of each column by themselves, so that
a task holds different values of one column at a time and not those of the whole
table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dinerlytics.operators.reports import percentile_at, ranked_values, value_counts

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC_TYPES)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Names of the numeric columns of ``df``, in order, minus ``exclude``."""
    return [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name not in exclude]


def plain_text(col: Column, dtype: T.DataType) -> Column:
    """A value as text; fractional numbers in plain decimal form (no exponent)."""
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        fixed = F.regexp_replace(F.format_string("%.10f", col), "0+$", "")
        text = F.when(fixed.endswith("."), F.concat(fixed, F.lit("0"))).otherwise(fixed)
        return F.when(col.isNotNull() & ~F.isnan(col), text)
    return col.cast("string")


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: type, rows, non-null, distinct, min, max, mean, top value."""
    rows = df.select(F.count(F.lit(1))).scalar()

    def profile(field: T.StructField) -> DataFrame:
        num = F.col("value").cast("double") if is_numeric(field.dataType) else F.lit(None).cast("double")
        counts = df.groupBy(F.col(field.name).alias("value")).agg(F.count(F.lit(1)).alias("cnt"))
        counts = counts.select(plain_text(F.col("value"), field.dataType).alias("text"), num.alias("num"), "cnt")
        found = counts.filter(F.col("text").isNotNull()).agg(
            F.sum("cnt").alias("non_null"),
            F.count(F.lit(1)).alias("distinct_count"),
            F.min(F.struct("num", "text")).alias("_min"),
            F.max(F.struct("num", "text")).alias("_max"),
            (F.sum(F.col("num") * F.col("cnt")) / F.sum("cnt")).alias("mean"),
            F.min(F.struct((-F.col("cnt")).alias("c"), "num", "text")).alias("_top"),
        )
        return found.select(
            F.lit(table_name).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            rows.alias("rows"),
            F.coalesce(F.col("non_null"), F.lit(0)).cast("long").alias("non_null"),
            F.col("distinct_count").cast("long").alias("distinct_count"),
            F.col("_min.text").alias("min_value"),
            F.col("_max.text").alias("max_value"),
            "mean",
            F.col("_top.text").alias("top_value"),
            (-F.col("_top.c")).cast("long").alias("top_count"),
        )

    return reduce(DataFrame.unionByName, [profile(field) for field in df.schema.fields])


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Nulls per column (empty text is not null) and a '*' row with their sum."""
    cols = df.columns
    wide = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols])
    long = wide.unpivot([], cols, "column_name", "nulls")
    total = wide.select(F.lit("*").alias("column_name"), sum((F.col(c) for c in cols), F.lit(0)).alias("nulls"))
    return long.unionByName(total).select(F.lit(table_name).alias("table_name"), "column_name", "nulls")


def numeric_summary(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """n, min, quartiles (linear interpolation), median, mean and max of one column.

    Runs over counts per value, the quartiles over running counts.
    """
    v, f = F.col("_v"), F.col("_f")
    return ranked_values(value_counts(df, column)).agg(
        F.coalesce(F.sum(f), F.lit(0)).alias("n"),
        F.min(v).cast("double").alias("min"),
        F.array(percentile_at(0.25), percentile_at(0.5), percentile_at(0.75)).alias("_q"),
        (F.sum(v * f) / F.sum(f)).alias("mean"),
        F.max(v).cast("double").alias("max"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        "n",
        "min",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        "mean",
        F.col("_q")[2].alias("q3"),
        "max",
    )


def freq(df: DataFrame, *cols: str, name: str = "n") -> DataFrame:
    """Rows per value combination (null is a value of its own), most frequent first."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name)).orderBy(F.col(name).desc(), *cols)


def labelled_bins(col: Column, breaks: Sequence[int]) -> Column:
    """Left-closed bins 'b1-(b2-1)', ..., 'bk+'; values below b1 or null give 'other'."""
    expr = F.when(col.isNull() | (col < breaks[0]), F.lit("other"))
    for lo, hi in zip(breaks, breaks[1:]):
        expr = expr.when(col < hi, F.lit(f"{lo}-{hi - 1}"))
    return expr.otherwise(F.lit(f"{breaks[-1]}+"))


def histogram(df: DataFrame, col: str, width: float) -> DataFrame:
    """Counts per fixed-width bin [k*width, (k+1)*width); null values form one bin."""
    b = F.floor(F.col(col) / F.lit(width))
    return df.groupBy((b * F.lit(width)).alias("bin_start")).agg(F.count(F.lit(1)).alias("n"))


def duplicate_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct rows (null equals null) and repeats of one table.

    Rows are told apart by 128 bits of hashes, which take far less memory than whole rows.
    """
    # Hashes pass over nulls, so which columns are null is hashed too.
    cells = [F.array(*[F.col(c).isNull() for c in df.columns]), *[F.col(c) for c in df.columns]]
    names = [F.xxhash64(F.lit(seed), *cells).alias(f"_h{seed}") for seed in (1, 2)]
    per_row = df.select(*names).groupBy("_h1", "_h2").agg(F.count(F.lit(1)).alias("_n"))
    return per_row.agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")).select(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.col("distinct_rows").cast("long"),
        (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_rows")).cast("long").alias("repeats"),
    )
