"""Removal of repeated lines and runs of lines across documents.

Stretches of 1, 2, 4, 8 ... lines are compared by name: the name of a stretch
joins those of its two halves. Stretches that nothing else shares drop out, so
each round works on less, and the last one ends the longest repeated run. Of
equal stretches the first copy stays.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dinerlytics.llm.components import stored
from dinerlytics.llm.intervals import between, document_key, merge_intervals, with_text


def repeated_runs(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """(doc, cuts): for each document the runs of lines to delete, as intervals (start, end) of line numbers from 0.

    A stretch of 1, 2, 4, 8 ... lines is deleted if the same lines stand further
    ahead, in a document of smaller doc_id or earlier in the same one, and have at
    least ``min_chars`` characters together, white space not counted. Short,
    blank and merely indented lines thus go only with a longer run. Documents
    without such lines are left out.
    """
    chars = lambda x: F.char_length(F.regexp_replace(x, r"(?U)\s+", "")).cast("long")
    # A name and its check have 96 bits together, so that different lines hardly ever pass for equal.
    names = lambda *x: (F.xxhash64(*x).alias("name"), F.hash(*x).alias("check"))
    line = F.transform(F.split("text", "\n"), lambda x: F.struct(*names(x), chars(x).alias("chars")))
    lines = docs.select(document_key(), F.posexplode(line).alias("at", "line"))
    suffixes = lines.select("doc", F.col("at").cast("long").alias("at"), "line.*", F.lit(True).alias("short_half"))
    length, found = 1, []
    while True:
        first = suffixes.groupBy("name", "check").agg(F.min(F.struct("doc", "at")).alias("first"), F.count("*").alias("copies"))
        # Joined by position, not by name: a very frequent line is no hot key.
        named = suffixes.join(first.select("first.*", "copies"), ["doc", "at"], "left")
        repeated = stored(named.where("copies IS NULL OR copies > 1").withColumn("later", F.col("copies").isNull()).drop("copies"))
        later = repeated.where("later")
        if later.isEmpty():
            break
        # If both halves are long enough, they are deleted already.
        found.append(later.where((F.col("chars") >= min_chars) & F.col("short_half")).select("doc", F.col("at").alias("start"), (F.col("at") + length).alias("end")))
        ahead = Window.partitionBy("doc").orderBy("at").rangeBetween(length, length)
        pairs = repeated.withColumn("next", F.first(F.struct("name", "check", "chars")).over(ahead)).where("next IS NOT NULL")
        suffixes = pairs.select(
            "doc", "at", *names("name", "check", "next.name", "next.check"), (F.col("chars") + F.col("next.chars")).alias("chars"),
            (F.least("chars", "next.chars") < min_chars).alias("short_half"),
        )
        length *= 2
    none = repeated.where("false").select("doc", F.col("at").alias("start"), F.col("at").alias("end"))
    return merge_intervals(reduce(DataFrame.unionByName, found, none))


def remove_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """``docs`` without later copies of lines (see repeated_runs), and the column removed with their intervals.

    text holds the remaining lines, n_chars (if there) its length. removed is
    empty where nothing was deleted; null and empty texts stay as they are.
    Other columns are kept, but one named removed is replaced.
    """
    runs = repeated_runs(docs, min_chars).withColumnRenamed("cuts", "removed")
    joined = docs.drop("removed").withColumn("doc", document_key()).join(runs, "doc", "left").drop("doc")
    lines = F.split("text", "\n")
    kept = F.flatten(F.transform(between(F.col("removed"), F.size(lines)), lambda part: F.slice(lines, part["start"] + 1, part["length"])))
    text = F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return with_text(joined, text).withColumn("removed", F.coalesce("removed", F.array().cast("array<struct<start:bigint,end:bigint>>")))


def run_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without lines that stand in an earlier one, and which lines were removed."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    cleaned = remove_repeated_lines(docs)
    return cleaned.select("doc_id", "text", F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"]).alias("n_removed"), "removed")
