"""Locally weighted regression over aggregated tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows that each task can hold to fit against (40 bytes each).
MOST_ROWS = 1_000_000


def height_at(at: float, x: np.ndarray, y: np.ndarray, weight: np.ndarray, near: int) -> np.ndarray | None:
    """Heights at ``at`` of parabolas through the columns of ``y``, fitted to the ``near`` nearest points."""
    if not near:
        return None
    distance = np.abs(x - at)
    reach = np.partition(distance, near - 1)[near - 1]
    inside = distance < reach
    if len(np.unique(x[inside])) < 3:
        return None
    u = (x[inside] - at) / reach
    root = np.sqrt(weight[inside] * (1 - np.abs(u) ** 3) ** 3)
    powers = np.column_stack([np.ones_like(u), u, u**2])
    return np.linalg.lstsq(powers * root[:, None], y[inside] * root[:, None], rcond=None)[0][0]


def local_parabola(df: DataFrame, x: str, ys: Sequence[str], weight: str, share: float = 0.75) -> DataFrame:
    """``df`` with an array ``curves``: for each of ``ys`` the height at the row's ``x`` of a parabola fitted around it.

    The fit takes in the nearest rows, ``share`` of all; their weights fall with
    distance and reach 0 at the farthest. Heights are null where fewer than three
    different x have weight, and so for rows without x or y, which no fit uses.
    For tables of groups: every row is compared with all others, so more than
    MOST_ROWS rows are refused.
    """
    known = df.where(" AND ".join(f"{c} IS NOT NULL" for c in (x, weight, *ys))).select(x, weight, *ys)
    rows = known.limit(MOST_ROWS + 1).toPandas().to_numpy(float)
    if len(rows) > MOST_ROWS:
        raise ValueError(f"more than {MOST_ROWS} rows to fit a curve to; group them first")
    rows = rows[np.lexsort(rows.T)]
    xs, weights, values = rows[:, 0], rows[:, 1], rows[:, 2:]
    near = int(share * len(rows))

    @F.arrow_udf("array<double>")
    def fit(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = (None if at is None else height_at(at, xs, values, weights, near) for at in batch.to_pylist())
            yield pa.array([None if heights is None else heights.tolist() for heights in found], pa.list_(pa.float64()))

    return df.withColumn("curves", fit(F.col(x)))
