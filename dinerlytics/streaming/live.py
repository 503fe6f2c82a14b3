"""Live jobs over the ticket export read as a stream.

Tickets arrive in export order and may land up to three weeks after they
closed. Each micro-batch is written to a ticket store (partitioned by a hash
bucket of the booking, or by day for the hourly job) and the keys it touches
are recomputed from the stored rows with the same batch operators as the
nightly jobs, then upserted as a delta. Progress lives in the streaming
checkpoint; a replayed batch overwrites its own folders, so nothing is
counted twice. Every COMPACT_EVERY batches the files so far are merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dinerlytics.functions.time import epoch_to_ts
from dinerlytics.plans.explore import current_tickets
from dinerlytics.plans.visits import BOOKING, visit_fact
from dinerlytics.sources.tables import POS_SCHEMA
from dinerlytics.streaming.store import compact, current, read_batches, write_batch
from dinerlytics.plans.visits import VISIT_FACT_CTES

BUCKETS = 64
COMPACT_EVERY = 100
FACT_KEY = ["loyalty_user_id", "loyalty_reservation_id"]
LIVE_FACT_COLUMNS = ["loyalty_user_id", "loyalty_reservation_id", "discount", "spend", "cover_count", "open_date"]


def ticket_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ticket export as a stream of files (a folder or a file glob)."""
    reader = spark.readStream.schema(POS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _start(stream: DataFrame, fn, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_live_visit_fact(
    spark: SparkSession,
    reservations: DataFrame,
    source: str,
    out_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Keep the visit fact under ``out_dir/fact`` current while tickets stream in."""
    store, fact = f"{out_dir}/tickets", f"{out_dir}/fact"

    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % compact_every == 0:
            compact(spark, store, "bucket")
            compact(spark, fact, key=FACT_KEY)
        batch = batch.withColumn("bucket", F.pmod(F.xxhash64(F.col(BOOKING)), F.lit(BUCKETS))).persist()
        write_batch(batch, store, batch_id, ["bucket"])
        touched = batch.filter(F.col(BOOKING) != 0).select(BOOKING, "bucket").distinct()
        buckets = [r["bucket"] for r in touched.select("bucket").distinct().collect()]
        if buckets:
            tickets = read_batches(spark, store, None).filter(F.col("bucket").isin(buckets))
            tickets = tickets.join(touched.select(BOOKING), BOOKING, "left_semi").select(*POS_SCHEMA.fieldNames())
            bookings = reservations.join(touched.select(BOOKING), BOOKING, "left_semi")
            write_batch(visit_fact(bookings, tickets), fact, batch_id)
        batch.unpersist()

    return _start(ticket_stream(spark, source, max_files_per_trigger), merge, f"{out_dir}/_checkpoint", available_now)


def live_visit_fact(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The current live fact: latest recomputed row per (guest, booking)."""
    return current(spark, f"{out_dir}/fact", FACT_KEY)


def start_live_hourly_revenue(
    spark: SparkSession,
    source: str,
    out_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Tickets and revenue per hour of opening time, late tickets folded into their hour.

    Each batch recomputes the hour windows it touched from the stored rows of
    those days, counting repeated rows once. Tickets may be late by any time.
    """
    store, hourly = f"{out_dir}/tickets", f"{out_dir}/hourly"
    stream = current_tickets(ticket_stream(spark, source, max_files_per_trigger))

    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % compact_every == 0:
            compact(spark, store, "day")
            compact(spark, hourly, key=["window_start"])
        rows = batch.withColumn("open_ts", epoch_to_ts(F.col("open_date")))
        rows = rows.withColumn("day", F.to_date("open_ts")).persist()
        write_batch(rows.drop("open_ts"), store, batch_id, ["day"])
        days = [r["day"] for r in rows.select("day").distinct().collect()]
        if days:
            windows = rows.select(F.window("open_ts", "1 hour").start.alias("window_start")).distinct()
            stored = read_batches(spark, store, None).filter(F.col("day").isin(days))
            stored = stored.select(*POS_SCHEMA.fieldNames()).distinct()
            write_batch(hourly_revenue(stored).join(windows, "window_start", "left_semi"), hourly, batch_id)
        rows.unpersist()

    return _start(stream, merge, f"{out_dir}/_checkpoint", available_now)


def hourly_revenue(pos: DataFrame) -> DataFrame:
    """Per one-hour window of opening time: distinct tickets, spend, discount, walk-in tickets."""
    ts = epoch_to_ts(F.col("open_date"))
    return pos.groupBy(F.window(ts, "1 hour").start.alias("window_start")).agg(
        F.count_distinct("loyalty_visit_id").alias("tickets"),
        F.sum("spend").alias("spend"),
        F.sum("discount").alias("discount"),
        F.count_distinct(F.when(F.col(BOOKING) == 0, F.col("loyalty_visit_id"))).alias("walk_ins"),
    )


def live_hourly_revenue(spark: SparkSession, out_dir: str) -> DataFrame | None:
    return current(spark, f"{out_dir}/hourly", ["window_start"])


# Jobs over a folder of raw exports -------------------------------------------------


def run_live_visit_fact(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the ticket export into a live fact (to the end of the input) and return it."""
    from dinerlytics.session import new_run_dir
    from dinerlytics.sources.tables import read_raw

    out = out_dir or new_run_dir(spark, "live_visit_fact")
    q = start_live_visit_fact(spark, read_raw(spark, data_dir, "reservations"), f"{data_dir}/[p]os.parquet", out)
    q.awaitTermination()
    return live_visit_fact(spark, out).select(*LIVE_FACT_COLUMNS)


def run_live_hourly_revenue(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    from dinerlytics.session import new_run_dir

    out = out_dir or new_run_dir(spark, "live_hourly_revenue")
    q = start_live_hourly_revenue(spark, f"{data_dir}/[p]os.parquet", out)
    q.awaitTermination()
    return live_hourly_revenue(spark, out).select("window_start", "tickets", "spend", "discount", "walk_ins")


LIVE_VISIT_FACT_SQL = "WITH " + VISIT_FACT_CTES + (
    "\nSELECT loyalty_user_id, loyalty_reservation_id, discount, spend, cover_count, open_date FROM fact"
)

LIVE_HOURLY_REVENUE_SQL = """
SELECT date_trunc('hour', make_timestamp(open_date * 1000000)) AS window_start,
  count(DISTINCT loyalty_visit_id) AS tickets, sum(spend) AS spend, sum(discount) AS discount,
  count(DISTINCT loyalty_visit_id) FILTER (WHERE loyalty_reservation_id = 0) AS walk_ins
FROM (SELECT DISTINCT * FROM pos WHERE ordinal IS NULL OR ordinal = 1) GROUP BY ALL"""
