"""Intervals of documents, found by joins and windows and cut out of their texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def document_key() -> Column:
    """Identifies a row of documents by its id and text, so that neither a null nor a repeated doc_id mixes up texts.

    Rows equal in both are one document, and what is found in it holds for each of them.
    """
    return F.struct("doc_id", F.xxhash64("text").alias("version")).alias("doc")


def merge_intervals(intervals: DataFrame) -> DataFrame:
    """(doc, cuts): for each doc its intervals (start, end), ends exclusive, sorted and with those that touch made one."""
    before = Window.partitionBy("doc").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    up_to = Window.partitionBy("doc").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0)
    apart = F.coalesce(F.col("start") > F.max("end").over(before), F.lit(True))
    numbered = intervals.withColumn("apart", apart.cast("int")).withColumn("number", F.sum("apart").over(up_to))
    merged = numbered.groupBy("doc", "number").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return merged.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("cuts"))


def between(cuts: Column, length: Column) -> Column:
    """What ``cuts`` leave of a sequence of ``length`` items, as an array of (start, length) counted from 0."""
    starts = F.concat(F.array(F.lit(0).cast("long")), F.transform(cuts, lambda cut: cut["end"]))
    ends = F.concat(F.transform(cuts, lambda cut: cut["start"]), F.array(length.cast("long")))
    return F.zip_with(starts, ends, lambda start, end: F.struct(start.cast("int").alias("start"), (end - start).cast("int").alias("length")))


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with another text and, where there is a column n_chars, its new length."""
    changed = docs.withColumn("text", text)
    return changed.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else changed
