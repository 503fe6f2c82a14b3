"""Upkeep of the ticket store that daily loads fill."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerlytics.functions.time import epoch_to_ts
from dinerlytics.session import checkpointed
from dinerlytics.streaming.store import compact, live_files, read_batches

MONTH = "open_month"


def open_month() -> Column:
    """First day of the month in which a ticket was opened, which divides the store."""
    return F.to_date(F.date_trunc("month", epoch_to_ts(F.col("open_date")))).alias(MONTH)


def compact_tickets(spark: SparkSession, store: str) -> DataFrame:
    """Merges the store's small files month by month; returns rows, spend and the number of files before and after per month."""
    files = lambda name: live_files(spark, store, MONTH).select(F.col("value").cast("date").alias(MONTH), F.col("files").alias(name))
    before = checkpointed(files("files_before"))
    compact(spark, store, MONTH)
    months = read_batches(spark, store).groupBy(MONTH).agg(F.count("*").alias("stored_rows"), F.sum("spend").alias("spend"))
    return months.join(before, MONTH).join(files("files_after"), MONTH)
