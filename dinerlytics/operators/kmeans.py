"""k-means for several numbers of clusters at once, and single moves after the centres rest.

Every reading of the points serves all numbers of clusters. Tasks send one sum per
cluster and a bounded number of points near the borders between clusters. Between two
readings these alone change clusters until the centres rest, which lowers the sum of
squares further. Centres count as resting only after a reading in which none moves.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Points that starting centres are chosen from.
START_POINTS = 2000
# Points near borders that all tasks together name in a reading, for each number of clusters.
NEAR_POINTS = 5000
# Candidates for single moves that a task names in a round.
MOVES = 50
# A change of the sum of squares below this share of it is rounding.
ROUNDING = 1e-12
# Centres that move less than this, as a share of the largest coordinate above 1, are at rest.
REST = 1e-12

Centres = Mapping[int, np.ndarray]


def _values(batch: pa.RecordBatch) -> np.ndarray:
    return batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each centre, from differences, so that near points keep their digits."""
    return np.stack([((x - centre) ** 2).sum(axis=1) for centre in centres], axis=1)


def _places(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centre, and about how much farther the next one is.

    Matrix products find it; where their rounding could decide between centres, differences do.
    """
    lengths, squares = (centres**2).sum(axis=1), np.einsum("ij,ij->i", x, x)
    doubt = 1e-12 * (squares + lengths.max())
    rough = lengths[:, None] - 2 * (centres @ x.T)
    own, first, second = np.zeros(len(x), dtype=np.int64), rough[0], np.full(len(x), np.inf)
    for c in range(1, len(centres)):
        own = np.where(rough[c] < first, c, own)
        second = np.minimum(second, np.maximum(first, rough[c]))
        first = np.minimum(first, rough[c])
    close = second <= first + doubt
    if close.any():
        own[close] = _distances(x[close], centres).argmin(axis=1)
    return own, np.sqrt(np.maximum(second + squares, 0)) - np.sqrt(np.maximum(first + squares, 0))


def _nearest(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centre and the squared distance to it."""
    own = _places(x, centres)[0]
    apart = x - centres[own]
    return own, np.einsum("ij,ij->i", apart, apart)


def _members(x: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Number and sum of the points of each of k clusters."""
    return np.bincount(own, minlength=k), (own == np.arange(k)[:, None]).astype(float) @ x


def _go_on(x: np.ndarray, centres: np.ndarray, sizes: np.ndarray | int = 0, sums: np.ndarray | float = 0.0) -> np.ndarray:
    """Centres once the points x rest (or after 1,000 rounds), beside others that stay in their clusters, with ``sizes`` and ``sums``."""
    for _ in range(1000):
        number, total = _members(x, _places(x, centres)[0], len(centres))
        if not (number + sizes > 0).all():
            return centres
        new = (total + sums) / (number + sizes)[:, None]
        if np.abs(new - centres).max() <= REST * max(1.0, np.abs(new).max()):
            return new
        centres = new
    return centres


def start_centres(points: DataFrame, key: str, ks: Sequence[int], seed: int) -> Centres:
    """For each k, centres to start from, the same for equal data and seed.

    They are picked far apart among at most START_POINTS points and come to rest
    there. Fewer different points than k give fewer centres.
    """
    order = F.xxhash64(F.col(key), F.lit(seed))
    rows = points.select("x", order.alias("o"), key).orderBy("o", key).limit(START_POINTS).collect()
    x = np.array([row["x"] for row in rows])
    starts = {}
    for k in ks:
        rng = np.random.default_rng(seed)
        chosen = [x[0]]
        nearest = ((x - x[0]) ** 2).sum(axis=1)
        while len(chosen) < k and nearest.sum() > 0:
            chosen.append(x[rng.choice(len(x), p=nearest / nearest.sum())])
            nearest = np.minimum(nearest, ((x - chosen[-1]) ** 2).sum(axis=1))
        starts[k] = _go_on(x, np.array(chosen))
    return starts


def _round(points: DataFrame, centres: Centres, near: int) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each k: size and sum of the points nearest to each centre, and points near borders.

    These are the ``near`` points of each task whose next centre is the least farther than their own.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {k: np.zeros((len(c), c.shape[1] + 1)) for k, c in centres.items()}
        border = {k: (np.zeros((0, c.shape[1])), np.zeros(0)) for k, c in centres.items()}
        for batch in batches:
            x = _values(batch)
            for k, c in centres.items():
                own, margins = _places(x, c)
                number, total = _members(x, own, len(c))
                totals[k] += np.column_stack([number, total])
                first = np.argsort(margins, kind="stable")[:near]
                kept, margins = np.concatenate([border[k][0], x[first]]), np.concatenate([border[k][1], margins[first]])
                first = np.argsort(margins, kind="stable")[:near]
                border[k] = kept[first], margins[first]
        sent = [[table[k].tobytes() for k in centres] for table in (totals, {k: x for k, (x, _) in border.items()})]
        yield pa.RecordBatch.from_arrays([pa.array(list(centres)), *map(pa.array, sent)], ["k", "totals", "border"])

    # Rows arrive in the order of the tasks, so that equal points give equal centres to the last digit.
    found = points.select("x").mapInArrow(add_up, "k long, totals binary, border binary").collect()
    result = {}
    for k, c in centres.items():
        tasks = [row for row in found if row["k"] == k]
        t = np.sum([np.frombuffer(row["totals"]).reshape(len(c), -1) for row in tasks], axis=0)
        border = np.concatenate([np.frombuffer(row["border"]) for row in tasks]).reshape(-1, c.shape[1])
        result[k] = t[:, 0], t[:, 1:], border
    return result


def _within(points: DataFrame, centres: Centres) -> dict[int, float]:
    """For each k, the sum of squared distances of the points to their nearest centres."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = dict.fromkeys(centres, 0.0)
        for batch in batches:
            x = _values(batch)
            for k, c in centres.items():
                total[k] += float(_nearest(x, c)[1].sum())
        yield pa.RecordBatch.from_arrays([pa.array(list(total)), pa.array(list(total.values()))], ["k", "within"])

    found = points.select("x").mapInArrow(add_up, "k long, within double").collect()
    return {k: sum(row["within"] for row in found if row["k"] == k) for k in centres}


def rest_centres(points: DataFrame, centres: Centres, rounds: int = 10_000) -> dict[int, tuple[np.ndarray, np.ndarray, float]]:
    """For each k, (centres, cluster sizes, within-cluster sum of squares) once no centre moves any more.

    ``points`` has an array column x of equal lengths without nulls. A centre that
    loses all its points is dropped. Raises after ``rounds`` readings without rest.
    """
    moving, resting = dict(centres), {}
    near = max(1, NEAR_POINTS // max(1, points.rdd.getNumPartitions()))
    for _ in range(rounds):
        if not moving:
            within = _within(points, {k: c for k, (c, _) in resting.items()}) if resting else {}
            return {k: (*found, within[k]) for k, found in resting.items()}
        for k, (sizes, sums, border) in _round(points, moving, near).items():
            kept = sizes > 0
            new = sums[kept] / sizes[kept, None]
            if not kept.all():
                moving[k] = new
            elif np.abs(new - moving[k]).max(initial=0) <= REST * max(1.0, np.abs(new).max(initial=0)):
                resting[k] = (new, sizes)
                del moving[k]
            else:
                number, total = _members(border, _places(border, moving[k])[0], len(new))
                moving[k] = _go_on(border, new, sizes - number, sums - total)
    raise RuntimeError(f"centres still move after {rounds} readings")


def _better_moves(points: DataFrame, centres: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Points whose move to another cluster lowers the sum of squares most, with both means taken anew."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((0, centres.shape[1] + 1))
        for batch in batches:
            x = _values(batch)
            distances = _distances(x, centres)
            rows, own = np.arange(len(x)), distances.argmin(axis=1)
            saved = distances[rows, own] * np.where(sizes[own] > 1, sizes[own] / np.maximum(sizes[own] - 1, 1), 0)
            added = distances * (sizes / (sizes + 1))
            added[rows, own] = np.inf
            gain = saved - added.min(axis=1)
            found = np.column_stack([gain, x])[gain > 0]
            best = np.concatenate([best, found])
            best = best[np.lexsort(best.T[::-1])][::-1][:MOVES]
        yield pa.RecordBatch.from_arrays([pa.array(list(best), pa.list_(pa.float64()))], ["move"])

    found = [row["move"] for row in points.select("x").mapInArrow(find, "move array<double>").collect()]
    return [np.array(move[1:]) for move in sorted(found, reverse=True)]


def exchange(points: DataFrame, centres: np.ndarray, sizes: np.ndarray, within: float) -> tuple[np.ndarray, np.ndarray, float]:
    """Goes on from resting centres with moves of single points until none lowers the sum of squares.

    After each set of moves the centres come to rest again. Neither raises the
    sum of squares, so this ends. Takes and returns what :func:`rest_centres` does for one k.
    """
    while len(centres) > 1:
        new, left, moved = centres.copy(), sizes.copy(), False
        for x in _better_moves(points, centres, sizes):
            own = int(((x - centres) ** 2).sum(axis=1).argmin())
            distances = ((x - new) ** 2).sum(axis=1)
            added = distances * left / (left + 1)
            added[own] = np.inf
            to = int(added.argmin())
            if left[own] > 1 and distances[own] * left[own] / (left[own] - 1) - added[to] > ROUNDING * within:
                new[own] -= (x - new[own]) / (left[own] - 1)
                new[to] += (x - new[to]) / (left[to] + 1)
                left[own], left[to], moved = left[own] - 1, left[to] + 1, True
        if not moved:
            break
        ((centres, sizes, within),) = rest_centres(points, {len(new): new}).values()
    return centres, sizes, within


def nearest_centre(points: DataFrame, key: str, centres: np.ndarray) -> DataFrame:
    """(key, cluster_number from 1) of every point."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _places(_values(batch), centres)[0] + 1
            yield pa.RecordBatch.from_arrays([batch[key], pa.array(own.astype(np.int32))], [key, "cluster_number"])

    return points.select(key, "x").mapInArrow(assign, f"{key} {dict(points.dtypes)[key]}, cluster_number int")
