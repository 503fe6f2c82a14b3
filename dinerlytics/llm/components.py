"""Groups of linked items within a task, and tables stored for several uses."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from dinerlytics.session import shared_dir


def stored(df: DataFrame) -> DataFrame:
    """``df``, computed once and kept in the shared folder, so that a lost executor costs no recomputation."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def smallest_linked(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of n items the smallest one reachable over the links a[k] - b[k]."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for end in (a, b):
            np.minimum.at(new, root[end], low)
            np.minimum.at(new, end, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new
