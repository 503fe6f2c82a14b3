"""Whitening of embeddings: coordinates along the main axes of their spread, each with variance 1.

Tasks reduce their share of the centred vectors to a triangular factor, block
by block, and the factors are joined in a tree until one is left. Its singular
values and directions are those of all vectors, found without forming the
covariance, which would square the rounding errors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerlytics.llm.singular import leading_directions
from dinerlytics.llm.vectors import matrix
from dinerlytics.session import new_run_dir

STEPS = 256  # per unit of an entry
ROWS_AT_ONCE = 4096
FACTORS_AT_ONCE = 32


def usable_entries(vector: Column) -> Column:
    """Whether a vector is not null and holds only finite entries."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False))


def in_steps(vector: Column) -> Column:
    """Entries as whole numbers of 1/256, rounded down."""
    return F.transform(vector, lambda x: F.floor(STEPS * x.cast("double")).cast("long"))


def _whole(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sums(fit: DataFrame, function, shape: tuple[int, ...], kind: str) -> np.ndarray:
    """Sum over all rows of what ``function`` makes of a block of vectors; tasks send one array each to be added."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((function(_whole(batch["x"])) for batch in batches if batch.num_rows), np.zeros(shape, np.int64 if kind == "long" else float))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "value"])

    found = fit.select("x").mapInArrow(add_up, f"at long, value {kind}").groupBy("at").agg(F.sum("value")).collect()
    return np.array([value for _, value in sorted(found)]).reshape(shape)


def triangular_factor(fit: DataFrame, mean: np.ndarray) -> np.ndarray:
    """R of the QR factorisation of the centred vectors x of ``fit``."""
    size = len(mean)

    def reduce_rows(blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, size))
        for block in blocks:
            for at in range(0, len(block), ROWS_AT_ONCE):
                r = np.linalg.qr(np.concatenate([r, block[at : at + ROWS_AT_ONCE]]), mode="r")
        yield pa.RecordBatch.from_arrays([pa.array([r.ravel()])], ["r"])

    factors = fit.select("x").mapInArrow(lambda batches: reduce_rows(_whole(batch["x"]) - mean for batch in batches if batch.num_rows), "r array<double>")
    tasks = fit.rdd.getNumPartitions()
    while tasks > 1:
        tasks = -(-tasks // FACTORS_AT_ONCE)
        joined = factors.repartition(tasks)
        factors = joined.mapInArrow(lambda batches: reduce_rows(r.reshape(-1, size) for batch in batches for r in batch["r"].to_numpy(zero_copy_only=False)), "r array<double>")
    (row,) = factors.collect()
    r = np.array(row["r"]).reshape(-1, size)
    return np.concatenate([r, np.zeros((size - len(r), size))])


def _distances(x: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Sum of (n * x - sums)^2 over each row, exactly; null where it exceeds a long."""
    apart = n * x - sums
    if float(np.abs(apart).max(initial=0)) ** 2 * len(sums) < 2**63:
        return pa.array((apart**2).sum(axis=1))
    exact = [sum(value**2 for value in row) for row in apart.tolist()]
    return pa.array([value if value < 2**63 else None for value in exact], pa.int64())


def whiten(rows: DataFrame, vector: str, key: str, components: int = 4) -> DataFrame:
    """Coordinates of every vector on the ``components`` main axes, scaled to variance 1.

    Axes follow from the distinct vectors in steps of 1/256 (see :func:`in_steps`),
    so repeated rows don't pull them, and are numbered from 1 by falling variance.
    Returns for each row and axis: the key, component, n (distinct vectors),
    deviation (squared distance from their mean times n^2, null above the range of
    a long), whitened, explained (the axis's share of all variance) and
    identity_error (how far the covariance of the whitened distinct vectors is from
    the identity at most). Vectors that are null, hold null or non-finite entries or
    have another length than most are left out, and so are axes without variance.
    Repeated keys stay separate rows; other columns are ignored.
    """
    spark = rows.sparkSession
    kept = rows.select(F.col(key), F.col(vector).alias("v")).where(usable_entries(F.col("v")))
    length = kept.select(F.mode(F.size("v"), True)).first()[0] or 0
    x = kept.where(F.size("v") == length).select(key, in_steps(F.col("v")).alias("x"))
    path = new_run_dir(spark, "whitening")
    x.select("x").distinct().write.parquet(path)
    fit = spark.read.schema("x array<long>").parquet(path)
    n = fit.count()
    out = f"{key} {dict(rows.dtypes)[key]}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not n or not length:
        return spark.createDataFrame([], out)
    sums = _sums(fit, lambda block: block.sum(axis=0), (length,), "long")
    mean = sums / n
    squares, axes = leading_directions(triangular_factor(fit, mean), components)
    found = axes.shape[1]
    scaled = axes / np.sqrt(squares[:found] / n)
    moments = _sums(fit, lambda block: (w := np.column_stack([np.ones(len(block)), (block - mean) @ scaled])).T @ w, (found + 1, found + 1), "double") / n
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    error = float(np.abs(covariance - np.eye(found)).max(initial=0))
    explained = squares[:found] / squares.sum() if found else np.zeros(0)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not (batch.num_rows and found):
                continue
            block = _whole(batch["x"])
            each = np.repeat(np.arange(len(block)), found)
            constant = lambda value, kind: pa.array(np.full(len(each), value), kind)
            columns = [
                batch[key].take(pa.array(each)), pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(block))), constant(n, pa.int64()),
                _distances(block, n, sums).take(pa.array(each)), pa.array(((block - mean) @ scaled).ravel()),
                pa.array(np.tile(explained, len(block))), constant(error, pa.float64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in out.split(", ")])

    return x.mapInArrow(project, out)


def run_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their four main axes."""
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "embedding", "vec_id")
