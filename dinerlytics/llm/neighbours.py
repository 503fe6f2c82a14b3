"""Approximate nearest neighbours by an inverted multi-index.

Both halves of a vector are quantised by a codebook of their own, so that a few
centroids divide the vectors into many cells. A query visits the cells by the
summed distance of its halves to their two centroids, until they hold the share
of vectors to be scanned, and ranks these by their exact cosine. How large that
share must be is measured on a sample: small for vectors in clusters, large for
evenly spread ones.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dinerlytics.llm.vectors import matrix, unit, usable

BLOCK = 8192  # vectors, and queries, that meet in one group
ROUNDING = 1e-9


def fit_codebook(rows: np.ndarray, size: int, rounds: int = 15, seed: int = 11) -> np.ndarray:
    """Centroids of ``rows`` by k-means, ``size`` at most."""
    rng = np.random.default_rng(seed)
    centres = rows[rng.permutation(len(rows))[:size]]
    for _ in range(rounds):
        nearest = distances(rows, centres).argmin(axis=1)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of each row to each centre."""
    return (rows**2).sum(axis=1)[:, None] - 2 * rows @ centres.T + (centres**2).sum(axis=1)


def visit_cells(first: np.ndarray, second: np.ndarray, counts: np.ndarray, wanted: float) -> Iterator[tuple[int, int]]:
    """Cells (i, j) by first[i] + second[j], the smallest first, until they hold ``wanted`` vectors."""
    by_first, by_second = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap = [(first[by_first[0]] + second[by_second[0]], 0, 0)]
    found = 0
    while heap and found < wanted:
        _, a, b = heapq.heappop(heap)
        i, j = int(by_first[a]), int(by_second[b])
        found += counts[i, j]
        if counts[i, j]:
            yield i, j
        if b + 1 < len(second):
            heapq.heappush(heap, (first[i] + second[by_second[b + 1]], a, b + 1))
        if b == 0 and a + 1 < len(first):
            heapq.heappush(heap, (first[by_first[a + 1]] + second[j], a + 1, 0))


def needed_share(rows: np.ndarray, books: list[np.ndarray], k: int, recall: float, queries: int = 500) -> float:
    """The share of ``rows``, unit vectors in random order, that a query must scan to find this share of its ``k`` nearest.

    Up to ``queries`` of the rows serve as queries and are compared with all others.
    """
    k = min(k, len(rows) - 1)
    if k < 1:
        return 1.0
    half = rows.shape[1] // 2
    near = [distances(part, book) for part, book in zip((rows[:, :half], rows[:, half:]), books)]
    first, second = (d.argmin(axis=1) for d in near)
    shares = []
    for query in range(min(queries, len(rows))):
        cosines = rows @ rows[query]
        cosines[query] = -np.inf
        visited = near[0][query, first] + near[1][query, second]
        wanted = visited[np.argpartition(-cosines, k - 1)[:k]]
        shares.append(np.searchsorted(np.sort(visited), wanted, side="right") / len(rows))
    return float(np.quantile(np.concatenate(shares), recall, method="higher"))


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 5, *, recall: float = 0.95, scanned: float | None = None, centroids: int = 64, sample: int = 20_000
) -> DataFrame:
    """query_id, rank, vec_id and score (cosine) of the ``k`` vectors nearest to each query, ties to the smaller vec_id.

    Both tables have vec_id and embedding of one length; a query's own vec_id
    is no candidate. About the share ``recall`` of the nearest vectors is found, if
    queries are spread like the vectors. Each query scans at least the share
    ``scanned`` of all vectors (by default what ``recall`` needs in the sample), and
    in small tables at least ``k`` besides its own. Codebooks of ``centroids`` per half are
    fitted on ``sample`` vectors at most, chosen by a hash of their ids.
    Vectors without direction (null, zero, or with null or non-finite
    components) or id take no part, and repeated rows count once for each.
    Other columns are ignored. Without usable vectors the result is empty.
    """
    schema = "query_id long, vec_id long, score double"
    clean = lambda df: df.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    vectors, queries = clean(vectors), clean(queries)
    drawn = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("embedding").toArrow()["embedding"]
    if not len(drawn):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    known = unit(matrix(drawn))
    half = known.shape[1] // 2
    books = [fit_codebook(part, centroids) for part in (known[:, :half], known[:, half:])]
    share = needed_share(known, books, k, recall) if scanned is None else scanned
    to_centres = lambda rows: [distances(part, book) for part, book in zip((rows[:, :half], rows[:, half:]), books)]

    @F.arrow_udf("struct<i int, j int>")
    def cell(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            near = [pa.array(d.argmin(axis=1), pa.int32()) for d in to_centres(unit(matrix(batch)))]
            yield pa.StructArray.from_arrays(near, ["i", "j"])

    indexed = vectors.withColumn("cell", cell("embedding")).select("vec_id", "embedding", "cell.*")
    # One count for each cell, whose number the codebooks bound.
    counts = np.zeros([len(book) for book in books], np.int64)
    for i, j, n in indexed.groupBy("i", "j").count().collect():
        counts[i, j] = n
    parts = F.array(*[F.lit(-(-int(n) // BLOCK)) for n in counts.sum(axis=1)])
    groups = -(-queries.count() // BLOCK)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, first, second = [], [], []
            for row, (a, b) in enumerate(zip(*to_centres(unit(matrix(batch["embedding"]))))):
                columns: dict[int, list[int]] = {}
                for i, j in visit_cells(a, b, counts, max(share * counts.sum(), k + 1)):
                    columns.setdefault(i, []).append(j)
                at += [row] * len(columns)
                first += columns
                second += columns.values()
            rows = batch.take(pa.array(at, pa.int64()))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(first, pa.int32()), pa.array(second, pa.list_(pa.int32()))], names=["query_id", "query", "i", "js"])

    element = queries.schema["embedding"].dataType.simpleString()
    visits = queries.mapInArrow(visit, f"query_id long, query {element}, i int, js array<int>")
    # Vectors of a centroid are dealt into parts, queries into groups, and every part meets every group.
    count = F.element_at(parts, F.col("i") + 1)
    left = visits.withColumn("part", F.explode(F.sequence(F.lit(0), count - 1))).withColumn("group", F.pmod(F.xxhash64("query_id"), F.lit(max(1, groups))))
    right = indexed.withColumn("part", F.pmod(F.xxhash64("vec_id"), count).cast("int")).withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(1, groups) - 1).cast("long"))))

    def rerank(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out = []
        if len(queries) and len(vectors):
            ids, rows, columns = vectors["vec_id"].to_numpy(), matrix(vectors["embedding"]), vectors["j"].to_numpy()
            length = np.linalg.norm(rows, axis=1)
            for query_id, query, js in zip(queries["query_id"].to_pylist(), matrix(queries["query"]), queries["js"].to_pylist()):
                some = np.flatnonzero(np.isin(columns, js) & (ids != query_id))
                near = rows[some] @ query / length[some]
                if len(some) > k:
                    some = some[near >= np.partition(near, -k)[-k] - ROUNDING * np.linalg.norm(query)]
                # Summed row by row, so that equal vectors get equal scores.
                score = (rows[some] * query).sum(axis=1) / (length[some] * np.linalg.norm(query))
                best = np.lexsort((ids[some], -score))[:k]
                out += [(query_id, int(ids[some[b]]), float(score[b])) for b in best]
        return pa.table([pa.array(column, kind) for column, kind in zip(zip(*out) if out else ((), (), ()), (pa.int64(), pa.int64(), pa.float64()))], names=["query_id", "vec_id", "score"])

    keys = ["i", "part", "group"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(rerank, schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest embeddings of every embedding whose vec_id is divisible by 50."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
