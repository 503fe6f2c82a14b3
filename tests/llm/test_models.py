"""Embedding operators against brute force, and the models by their accuracy on held-out rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from dinerlytics.llm import embedding_dedup, language, neighbours, quality
from dinerlytics.llm.components import smallest_linked
from dinerlytics.llm.labelled import held_out


@pytest.fixture(scope="module")
def vectors(spark):
    """Clustered vectors with copies, and rows without id, label or direction."""
    rng = np.random.default_rng(1)
    rows = rng.standard_normal((400, 16))
    rows[200:300] = rows[:100] + rng.standard_normal((100, 16)) * 0.12
    rows[300:] = rows[7]
    given = [(n, row.tolist(), n % 3 if n < 395 else None, "x") for n, row in enumerate(rows)]
    odd = [(500, None, 1, ""), (501, [0.0] * 16, 1, ""), (502, [float("nan")] * 16, 1, ""), (503, [None] * 16, 1, ""), (None, rows[7].tolist(), 1, "")]
    return spark.createDataFrame(given + odd, "vec_id long, embedding array<double>, label int, score string").repartition(3), rows


@pytest.mark.parametrize("block", [embedding_dedup.BLOCK, 9])
def test_vector_links_equal_brute_force(vectors, block):
    df, rows = vectors
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    label = np.arange(400) % 3
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    linked[395:] = linked[:, 395:] = False
    np.fill_diagonal(linked, False)
    got = {row["vec_id"]: row for row in embedding_dedup.near_duplicate_vectors(df, block=block).collect()}
    assert [got[n]["n_links"] for n in range(400)] == linked.sum(axis=1).tolist()
    assert [got[n]["component_id"] for n in range(400)] == smallest_linked(*np.nonzero(linked), 400).tolist()
    assert all(got[n]["n_links"] == 0 and got[n]["kept"] for n in (500, 501, 502, 503))
    assert embedding_dedup.near_duplicate_vectors(df.limit(0)).count() == 0


def test_clustered_vectors_visit_few_cells():
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((50, 16))
    rows = embedding_dedup.unit(np.repeat(centres, 40, axis=0) + rng.standard_normal((2000, 16)) * 0.05)
    home, visits = embedding_dedup.reachable_cells(rows, np.full(2000, 100), rows[rng.permutation(2000)[:100]], 0.98)
    a, b = np.nonzero(np.triu(rows @ rows.T >= 0.98, 1))
    assert np.all((home[a] == home[b]) | visits[a, home[b]] | visits[b, home[a]])
    at_home = np.bincount(home, minlength=100)
    assert (at_home * (at_home / 2 + visits.sum(axis=0))).sum() < 0.1 * 2000**2 / 2


def test_repeated_vectors_do_not_link_with_themselves(spark):
    rows = [(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [1.0, 0.01], 1), (2, [1.0, 0.01], 1), (3, [0.0, 1.0], 1), (3, [0.0, 1.0], 1), (4, [5.0, 5.0], 1), (4, [5.0, 5.1], 1)]
    got = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted(map(tuple, got)) == sorted([(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (4, 0, 4, True)] * 2)


def test_number_signs_are_no_letters():
    assert not any(map(language.has_letter, ["", "12 ½ ² Ⅷ _ !", "\n"])) and all(map(language.has_letter, ["1a", "é", "中"]))


def test_nearest_equal_brute_force_when_all_are_scanned(vectors):
    df, rows = vectors
    score = rows @ rows.T / np.linalg.norm(rows, axis=1) / np.linalg.norm(rows, axis=1)[:, None]
    found = neighbours.nearest(df, df.where("vec_id % 50 = 0"), k=4, scanned=1.0, centroids=8).collect()
    for query in range(0, 400, 50):
        others = np.delete(np.arange(400), query)
        want = others[np.lexsort((others, -score[query, others].round(12)))][:4].tolist()
        assert [row["vec_id"] for row in sorted(found, key=lambda row: row["rank"]) if row["query_id"] == query] == want
    assert len(found) == 4 * 8
    assert neighbours.nearest(df.limit(0), df).count() == 0


def test_recall_of_nearest_and_what_it_takes(spark):
    rng = np.random.default_rng(12)
    even = rng.standard_normal((3000, 16))
    clustered = np.repeat(rng.standard_normal((60, 16)), 50, axis=0) + rng.standard_normal((3000, 16)) * 0.1
    shares = []
    for rows in (even, clustered[rng.permutation(3000)]):
        unit = embedding_dedup.unit(rows)
        df = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>")
        found = {(row["query_id"], row["vec_id"]) for row in neighbours.nearest(df, df.where("vec_id % 10 = 0")).collect()}
        cosines = unit @ unit.T
        np.fill_diagonal(cosines, -1)
        want = {(query, int(n)) for query in range(0, 3000, 10) for n in np.argsort(-cosines[query])[:5]}
        assert len(found) == len(want) and len(found & want) >= 0.9 * len(want)
        books = [neighbours.fit_codebook(part, 64) for part in (unit[:, :8], unit[:, 8:])]
        shares.append(neighbours.needed_share(unit, books, 5, 0.95))
    assert shares[1] < shares[0] / 2


def test_nearest_of_a_small_table_are_all_others(spark):
    rows = np.random.default_rng(8).normal(size=(6, 8)).tolist()
    df = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    found = {(row["query_id"], row["vec_id"]) for row in neighbours.nearest(df, df).collect()}
    assert found == {(a, b) for a in range(6) for b in range(6) if a != b}


def test_language_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    network = language.fit_languages(docs.where(~held_out()))
    found = docs.where(held_out()).select("lang", language.language(F.col("text"), network).alias("found"))
    assert found.where("lang IS NOT NULL").agg(F.avg((F.col("lang") == F.col("found.lang_pred")).cast("int"))).first()[0] > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string").select(language.language(F.col("text"), network).alias("found"))
    assert {row["found"]["lang_pred"] for row in odd.collect()} == {"und"}
    assert language.fit_languages(docs.limit(0)).languages == ["und"]


def test_quality_of_held_out_documents(spark, data_root):
    read = lambda name: spark.read.parquet(os.path.join(data_root, "sf0.01", f"{name}.parquet"))
    docs, labels = read("documents"), read("labels")
    right = quality.score_quality(docs, labels).where("held_out").join(labels, "doc_id").where("quality IS NOT NULL")
    assert right.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.95
    assert quality.drop_low_quality(docs, labels.limit(0)).count() == docs.count()
    odd = spark.createDataFrame([(None, None), (1, ""), (1, "x" * 100_000)], "doc_id long, text string")
    assert all(0 <= row["score"] <= 1 for row in quality.score_quality(odd, labels).collect())
