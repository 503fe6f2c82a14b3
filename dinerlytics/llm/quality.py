"""Document quality by a regularised quadratic discriminant over text statistics.

Each class is a normal distribution of the statistics, its covariance shrunk
towards the common variances. Scores compare the two densities, whose
Mahalanobis distances come from Cholesky factors computed once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerlytics.llm.components import stored
from dinerlytics.llm.labelled import held_out

THRESHOLD = 0.3
LETTERS = np.array([chr(b).isalpha() or b >= 128 for b in range(256)])
UPPER = np.array([65 <= b < 91 for b in range(256)])
DIGITS = np.array([48 <= b < 58 for b in range(256)])
BLANKS = np.array([b in b" \t\n\v\f\r" for b in range(256)])
STOPS = np.array([b in b".,;:'\"-()?" for b in range(256)])
CLASSES = np.column_stack([LETTERS, UPPER, DIGITS, BLANKS, STOPS, ~(LETTERS | DIGITS | BLANKS | STOPS)]).astype(float)


def text_statistics(text: str | None) -> np.ndarray:
    """Transformed statistics of a whole text; a null text counts as empty.

    Shares are taken as logarithms of odds and smoothed, so that a short text
    is no outlier merely for having few characters.
    """
    data = (text or "").encode()
    letters, upper, digits, blanks, stops, symbols = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ CLASSES
    words = data.split()
    counts = Counter(words)
    odds = lambda part, whole, usual: np.log((part + 20 * usual) / (whole - part + 20 * (1 - usual)))
    distinct = len(counts)
    return np.array([
        odds(upper, max(letters, upper), 0.03),
        odds(digits, len(data), 0.01),
        odds(stops, len(data), 0.02),
        odds(symbols, len(data), 0.002),
        np.log((letters + 50) / (len(words) + 10)),
        np.log((distinct + 10) / (len(words) + 10) ** 0.9),
        odds(max(counts.values(), default=0), len(words), 0.05),
        odds(sum(a == b for a, b in zip(words, words[1:])), len(words), 0.01),
        np.log(len(words) + 10),
    ])


def statistics(text: Column) -> Column:
    """text_statistics of a column, as an array of doubles."""

    @F.arrow_udf("array<double>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = [text_statistics(text.as_py()) for text in batch]
            yield pa.ListArray.from_arrays(np.cumsum([0, *map(len, rows)]).astype(np.int32), np.concatenate([np.zeros(0), *rows]))

    return measure(text)


class Discriminant:
    """Two normal distributions, given by their number of examples, mean and covariance."""

    def __init__(self, classes: list[tuple[float, np.ndarray, np.ndarray]], shrinkage: float = 0.05):
        total = sum(n for n, _, _ in classes)
        common = np.diag(sum(n * np.diag(covariance) for n, _, covariance in classes) / total + 1e-6)
        self.parts = []
        for n, mean, covariance in classes:
            factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * common)
            self.parts.append((mean, np.linalg.inv(factor).T, np.log(n / total) - np.log(np.diag(factor)).sum()))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of the second class for each row."""
        low, high = (constant - 0.5 * (((rows - mean) @ whiten) ** 2).sum(axis=1) for mean, whiten, constant in self.parts)
        return 1 / (1 + np.exp(np.clip(low - high, -700, 700)))


def fit_quality(measured: DataFrame) -> Discriminant | None:
    """The discriminant of all rows of ``measured`` (statistics, quality 0 or 1); None if a class has no rows.

    Tasks send only sums of the statistics and of their products.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["statistics"].flatten().to_numpy().reshape(batch.num_rows, -1)
            rows, quality = np.column_stack([np.ones(len(rows)), rows]), batch["quality"].to_numpy()
            products = [rows[quality == label].T @ rows[quality == label] for label in (0, 1)]
            columns = np.indices((2, *products[0].shape)).reshape(3, -1)
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(np.ravel(products))], names=["label", "i", "j", "total"])

    totals = measured.select("statistics", F.col("quality").cast("long").alias("quality")).where("quality IN (0, 1)").mapInArrow(sums, "label long, i long, j long, total double")
    found = totals.groupBy("label", "i", "j").agg(F.sum("total").alias("total")).toPandas()
    classes = []
    for label in (0, 1):
        own = found[found["label"] == label]
        size = int(own["i"].max()) + 1 if len(own) else 0
        products = np.zeros((size, size))
        products[own["i"], own["j"]] = own["total"]
        if not size or not products[0, 0]:
            return None
        n, mean = products[0, 0], products[0, 1:] / products[0, 0]
        classes.append((n, mean, products[1:, 1:] / n - np.outer(mean, mean)))
    return Discriminant(classes)


def quality_score(measured: Column, model: Discriminant | None) -> Column:
    """Probability (0 to 1) that a document with these statistics is good; without a model 1, so that nothing is rejected unjudged."""
    if model is None:
        return F.lit(1.0)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = batch.flatten().to_numpy().reshape(len(batch), -1)
            yield pa.array(model.score(rows) if len(batch) else np.zeros(0), pa.float64())

    return score(measured)


def text_score(text: Column, model: Discriminant | None) -> Column:
    """:func:`quality_score` of a text's statistics, measured and judged in the same call of Python."""
    if model is None:
        return F.lit(1.0)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = np.array([text_statistics(text.as_py()) for text in batch])
            yield pa.array(model.score(rows) if len(batch) else np.zeros(0), pa.float64())

    return score(text)


def _learnable(measured: DataFrame, labels: DataFrame) -> DataFrame:
    return measured.where(~held_out()).join(labels.select("doc_id", "quality").where("quality IS NOT NULL"), "doc_id").select("statistics", "quality")


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (score of at least THRESHOLD) for every row of ``docs``.

    The model learns from all rows of ``labels`` (doc_id, quality) whose
    document is not held out. A row with a null quality teaches nothing. Null
    and empty texts get a score like others; other columns are ignored.
    """
    measured = stored(docs.select("doc_id", statistics(F.col("text")).alias("statistics")))
    score = quality_score(F.col("statistics"), fit_quality(_learnable(measured, labels)))
    scored = measured.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that score below THRESHOLD (see score_quality)."""
    model = fit_quality(_learnable(docs.select("doc_id", statistics(F.col("text")).alias("statistics")), labels))
    return docs.where(text_score(F.col("text"), model) >= THRESHOLD)


def run_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    read = lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet")
    return score_quality(read("documents"), read("labels"))
