"""How text filters overlap: what each removes in every order they could run in.

The filters that have run form a state, and each order is a path through the
lattice of states. What a filter removes depends only on the edge it takes, so
documents are counted once per edge. The number of orders through an edge is
that of the ways to reach its start times that of the ways to go on from its end.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"


def lattice_edges(filters: int) -> list[tuple[int, int, int]]:
    """(state, bit of the filter that runs next, orders that take this edge); a state has the bits of the filters that ran."""
    full = (1 << filters) - 1
    bits = [1 << i for i in range(filters)]
    reach, leave = [1] + [0] * full, [0] * full + [1]
    for state in range(full + 1):
        for bit in bits:
            if not state & bit:
                reach[state | bit] += reach[state]
    for state in reversed(range(full)):
        leave[state] = sum(leave[state | bit] for bit in bits if not state & bit)
    return [(state, bit, reach[state] * leave[state | bit]) for state in range(full) for bit in bits if not state & bit]


def audit_filters(judged: DataFrame, filters: str, part: str, lost: Mapping[str, Column]) -> DataFrame:
    """What every filter does at every step of every order, for each value of ``part``.

    ``judged`` has a boolean column for each letter of ``filters`` (at most seven,
    as all orders are listed): whether the document fails that filter; null counts
    as passed. Returns part, filter_order, step (from 1), filter, kept, removed,
    redundant (failing the filter, but removed earlier), unique_fails (failing no
    other filter), for each entry of ``lost`` the removed documents for which it
    holds, and shapley: the filter's removals added up over all orders. An empty
    table gives no rows.
    """
    bits = {name: 1 << i for i, name in enumerate(filters)}
    failed = sum((F.when(F.col(name), bit).otherwise(0) for name, bit in bits.items()), F.lit(0))
    # From here on there is one row for each part and set of failed filters.
    groups = judged.groupBy(F.col(part), failed.alias("failed")).agg(
        F.count("*").alias("n"), *[F.count_if(mark).alias(name) for name, mark in lost.items()]
    )
    spark, full = judged.sparkSession, (1 << len(filters)) - 1
    edges = spark.createDataFrame(lattice_edges(len(filters)), "state int, bit int, orders long")
    states = groups.withColumn("state", F.explode(F.sequence(F.lit(0), F.lit(full))))
    taken = states.withColumn("bit", F.explode(F.lit([*bits.values()]))).join(F.broadcast(edges), ["state", "bit"])
    fails, earlier = F.expr("failed & bit <> 0"), F.expr("failed & state <> 0")
    total = lambda where, value="n": F.coalesce(F.sum(F.when(where, F.col(value))), F.lit(0))
    edge_counts = taken.groupBy(part, "state", "bit", "orders").agg(
        total(~fails & ~earlier).alias("kept"), total(fails & ~earlier).alias("removed"), total(fails & earlier).alias("redundant"),
        total(F.expr("failed = bit")).alias("unique_fails"), *[total(fails & ~earlier, name).alias(name) for name in lost],
    )
    shares = edge_counts.groupBy(F.col(part).alias("of"), F.col("bit").alias("by")).agg(F.sum(F.col("removed") * F.col("orders")).alias("shapley"))
    steps = [
        ("".join(order), step + 1, name, sum(bits[ran] for ran in order[:step]), bits[name])
        for order in permutations(filters) for step, name in enumerate(order)
    ]
    steps = spark.createDataFrame(steps, "filter_order string, step int, filter string, state int, bit int")
    counted = edge_counts.join(shares, F.col(part).eqNullSafe(F.col("of")) & (F.col("bit") == F.col("by")))
    return counted.join(F.broadcast(steps), ["state", "bit"]).select(
        part, "filter_order", "step", "filter", "kept", "removed", "redundant", "unique_fails", *lost, "shapley"
    )


def judge_documents(docs: DataFrame) -> DataFrame:
    """doc_id, part (the language, "" if null) and whether each row's whole text fails the filters A to E.

    A: fewer than 200 words. B: fewer than half of the words are distinct. C: more
    than 3 % of the characters are capitals A-Z. D: any of #$%&*|. E: a smaller
    doc_id has the same text. A null text counts as empty. Rows without doc_id
    pass E; rows that share a doc_id and text are first or later copies alike.
    """
    text = F.coalesce("text", F.lit(""))
    copies = docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("digest"))
    first = copies.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    words = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"),
        F.array_remove(F.split(text, BLANKS), "").alias("words"),
    )
    judged = words.select(
        "doc_id", "part", "digest",
        (F.size("words") < 200).alias("A"),
        (100 * F.size(F.array_distinct("words")) < 50 * F.size("words")).alias("B"),
        (100 * F.regexp_count("text", F.lit("[A-Z]")) > 3 * F.char_length("text")).alias("C"),
        F.col("text").rlike(r"[#$%&*|]").alias("D"),
    )
    # Joined by document, not by text: a text with very many copies is no hot key.
    found = judged.join(first, ["doc_id", "digest"], "left")
    return found.withColumn("E", F.col("first").isNull() & F.col("doc_id").isNotNull()).drop("first", "digest")


def audit_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """:func:`audit_filters` of :func:`judge_documents`, with the good and the toxic documents that each step loses.

    A document is good or toxic if any row of ``labels`` (doc_id, quality, toxic) says so.
    """
    marks = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    judged = judge_documents(docs).join(marks, "doc_id", "left")
    return audit_filters(judged, "ABCDE", "part", {"good_lost": F.col("quality") == 1, "toxic_lost": F.col("toxic") == 1})


def run_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five filters in all 120 orders, for each language."""
    read = lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet")
    return audit_documents(read("documents"), read("labels")).drop("filter")
