"""Near-duplicate embeddings by randomly rotated binary codes.

A code keeps the signs of a rotated unit vector and, as its correction factor,
its inner product with that vector. Divided by the factor, the code's product
with another vector is an unbiased estimate of the two vectors' cosine. For
pairs at or above the threshold the estimate has a hard lower bound, so only
pairs that reach it are computed exactly, and none is missed.

Which vectors meet at all follows from pivots: each vector lives in the cell of
its nearest pivot and visits only those cells that can hold a vector close
enough, so that a label's work grows more slowly than the number of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerlytics.llm.components import smallest_linked, stored
from dinerlytics.llm.vectors import matrix, unit, usable
from dinerlytics.operators.links import connected_components

BLOCK = 2048  # vectors of a cell that are compared with another such block in one group
PIVOTS = 1024  # at most, for all labels together
SLAB = 512
ROUNDING = 1e-5  # of estimates, which are made in single precision


def rotation(size: int, seed: int = 7) -> np.ndarray:
    """A random rotation of ``size`` dimensions, the same for every task."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(packed signs, correction factors, rotated vectors) of unit vectors."""
    rotated = (vectors @ rotation(vectors.shape[1])).astype(np.float32)
    return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(axis=1) / np.sqrt(vectors.shape[1]), rotated


def least_estimate(factor: np.ndarray, cosine: float) -> np.ndarray:
    """What the estimate of a pair with this cosine or a larger one can't fall below.

    The other vector is cosine times this one plus a part at right angles to
    it, whose product with the code is bounded by the code's own such part.
    """
    return cosine - np.sqrt(1 - cosine**2) * np.sqrt(np.maximum(0, 1 - factor**2)) / factor


def linked_pairs(left: np.ndarray, right: np.ndarray, cosine: float):
    """Yields positions (i, j) of unit vectors in ``left`` and ``right`` with at least this cosine, slab by slab."""
    size = left.shape[1]
    codes, factors, _ = encode(left)
    _, _, rotated = encode(right)
    for at in range(0, len(left), SLAB):
        signs = np.unpackbits(codes[at : at + SLAB], axis=1)[:, :size].astype(np.float32) * 2 - 1
        factor = factors[at : at + SLAB, None]
        estimate = signs @ rotated.T / (np.sqrt(size) * factor)
        likely = estimate >= least_estimate(factor, cosine) - ROUNDING
        rows, columns = np.flatnonzero(likely.any(axis=1)), np.flatnonzero(likely.any(axis=0))
        exact = left[at + rows] @ right[columns].T
        i, j = np.nonzero(likely[np.ix_(rows, columns)] & (exact >= cosine))
        yield at + rows[i], columns[j]


def draw_pivots(vectors: DataFrame, most: int) -> dict[int, np.ndarray]:
    """Different unit vectors by their length, from ``most`` rows at most, which a hash picks."""
    drawn = vectors.orderBy(F.xxhash64("vec_id", "embedding")).limit(most).select("embedding").toArrow()["embedding"].combine_chunks()
    pivots = {}
    for size in pc.unique(pc.list_value_length(drawn)).to_pylist():
        rows = unit(matrix(drawn.filter(pc.equal(pc.list_value_length(drawn), size))))
        _, first = np.unique(rows.round(6), axis=0, return_index=True)
        pivots[size] = rows[np.sort(first)]
    return pivots


def reachable_cells(rows: np.ndarray, parts: np.ndarray, pivots: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """(home, visits) of unit vectors, where row n uses the first ``parts[n]`` pivots.

    home is the nearest pivot. visits marks the pivots before it whose cells can
    hold a vector of at least this cosine: such a vector lies at most the
    distance ``sqrt(2 - 2 * cosine)`` away, beyond the plane halfway between both
    pivots. Of two close vectors with different homes, one thus visits the other.
    """
    near = np.where(np.arange(len(pivots)) < parts[:, None], rows @ pivots.T, -np.inf)
    home = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(0, 2 - 2 * pivots @ pivots.T))[home]
    to_plane = near[np.arange(len(rows)), home][:, None] - near
    return home, (to_plane <= (np.sqrt(2 - 2 * cosine) + ROUNDING) * apart) & (np.arange(len(pivots)) < home[:, None])


def place_vectors(vectors: DataFrame, cosine: float, block: int) -> DataFrame:
    """``vectors`` with home, the number of each one's own cell, and visits, those of the cells it visits.

    A label has one cell for every ``block`` vectors, up to the number of pivots.
    """
    pivots = draw_pivots(vectors, PIVOTS)
    sizes = vectors.groupBy("label").agg(F.ceil(F.count("*") / block).alias("parts"))

    @F.arrow_udf("struct<home int, visits array<int>>")
    def place(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for embeddings, parts in batches:
            homes, visits = np.zeros(len(parts), np.int32), [[]] * len(parts)
            lengths, parts = pc.list_value_length(embeddings).to_numpy(), parts.to_numpy()
            for size in pivots.keys() & set(lengths.tolist()):
                same = np.flatnonzero(lengths == size)
                for at in np.split(same, range(SLAB, len(same), SLAB)):
                    homes[at], reached = reachable_cells(unit(matrix(embeddings.take(pa.array(at)))), parts[at], pivots[size], cosine)
                    for n, row in zip(at, reached):
                        visits[n] = np.flatnonzero(row)
            yield pa.StructArray.from_arrays([pa.array(homes), pa.array(visits, pa.list_(pa.int32()))], ["home", "visits"])

    return vectors.join(sizes, "label").withColumn("place", place("embedding", "parts")).select("label", "vec_id", "embedding", "place.*")


def link_vectors(vectors: DataFrame, cosine: float, block: int = BLOCK) -> DataFrame:
    """(vec_id, links, linked_to) for the vectors that have links, in parts: the sum of links is a vector's number of
    links, and the pairs (vec_id, linked_to) keep every group together.

    ``vectors`` has vec_id, label and usable embeddings of one length per
    label. The vectors at home in a cell and its visitors are dealt into blocks.
    Blocks at home meet each other and those of visitors.
    """
    placed = stored(place_vectors(vectors, cosine, block))
    rows = placed.withColumn("cell", F.explode(F.concat(F.array("home"), "visits"))).withColumn("at_home", F.col("cell") == F.col("home"))
    blocks = lambda at_home: F.ceil(F.count_if(at_home) / block).cast("int")
    sizes = rows.groupBy("label", "cell").agg(blocks(F.col("at_home")).alias("homes"), blocks(~F.col("at_home")).alias("guests"))
    dealt = F.xxhash64("vec_id", "embedding")
    own = F.when(F.col("at_home"), F.pmod(dealt, "homes")).otherwise(F.col("homes") + F.pmod(dealt, "guests")).cast("int")
    met = F.col("homes") + F.when(F.col("at_home"), F.col("guests")).otherwise(0)
    meetings = rows.join(sizes.where("homes > 0"), ["label", "cell"]).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), met - 1)))
    cells = meetings.select(
        "label", "cell", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), (F.col("own") <= F.col("other")).alias("first"), "vec_id", "embedding"
    )

    def compare(cell: pa.Table) -> pa.Table:
        ids, rows = cell["vec_id"].to_numpy(), unit(matrix(cell["embedding"]))
        first = np.arange(len(ids))
        second = first
        if cell["i"][0] != cell["j"][0]:
            first, second = np.flatnonzero(cell["first"].to_numpy()), np.flatnonzero(~cell["first"].to_numpy())
        links, joined = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for i, j in linked_pairs(rows[first], rows[second], cosine):
            i, j = first[i], second[j]
            apart = (ids[i] != ids[j]) & ((i < j) if first is second else True)
            i, j = i[apart], j[apart]
            links += np.bincount(i, minlength=len(ids)) + np.bincount(j, minlength=len(ids))
            known = np.arange(len(ids))
            joined = smallest_linked(np.concatenate([i, known]), np.concatenate([j, joined]), len(ids))
        some = np.flatnonzero(links)
        return pa.table({"vec_id": ids[some], "links": links[some], "linked_to": ids[joined[some]]})

    return cells.groupBy("label", "cell", "i", "j").applyInArrow(compare, "vec_id long, links long, linked_to long")


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.98, block: int = BLOCK) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors`` (vec_id, embedding, label).

    Vectors of equal label and length link when their cosine is at least
    ``cosine``. component_id is the smallest vec_id that links reach; kept
    marks it. Vectors without label, id or direction (null, zero, or with
    null or non-finite components) link with nothing. Repeated rows count once.
    Rows that share a vec_id but not the vector are one item, which doesn't link
    with itself; n_links counts the vectors of other items. Other columns are ignored.
    Up to ``block`` vectors meet as many others in one group, whatever the result.
    """
    given = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", "label")
    usable_rows = given.where(usable(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    usable_rows = usable_rows.distinct()
    links = stored(link_vectors(usable_rows.withColumn("label", F.struct("label", F.size("embedding"))), cosine, block))
    counted = links.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    groups = connected_components(links.select("vec_id", "linked_to")).withColumnRenamed("id", "vec_id")
    found = given.select("vec_id").join(counted, "vec_id", "left").join(groups, "vec_id", "left")
    component = F.coalesce("component_id", "vec_id")
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def run_near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of at least 0.98 within their label."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
