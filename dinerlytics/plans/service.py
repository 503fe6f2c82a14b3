"""Planning the service: who is in the house, what is on the books, what to expect.

All times are UTC wall-clock times, counted in epoch seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerlytics.functions.time import epoch_to_ts
from dinerlytics.sources.tables import read_raw

DAY = 86400
SLOT = 900
# Days before the reserved date at which the books are looked at.
PACE_DAYS = (0, 1, 3, 7, 14, 28)
# Weeks of the same weekday that a forecast averages, and how far ahead it is made.
FORECAST_WEEKS = 8
FORECAST_FROM, FORECAST_TO = "2017-05-06", "2017-06-30"


def floor_occupancy(pos: DataFrame) -> DataFrame:
    """Tickets, tables and covers in the house per quarter hour, to see peaks and free capacity.

    A ticket counts in every quarter hour that it is open in, from opening up to
    closing; one that closes no later than it opens counts in that of its
    opening. Rows of one ticket count once, with their largest cover count.
    """
    last = F.greatest(F.col("visit_date") - 1, F.col("open_date"))
    slots = F.sequence(F.floor(F.col("open_date") / SLOT), F.floor(last / SLOT))
    rows = pos.select(F.explode(slots).alias("slot"), "loyalty_visit_id", "table_name", "cover_count")
    per_ticket = rows.groupBy("slot", "loyalty_visit_id").agg(F.max(F.coalesce("cover_count", F.lit(0))).alias("covers"))
    house = per_ticket.groupBy("slot").agg(F.count(F.lit(1)).alias("tickets"), F.sum("covers").alias("covers"))
    tables = rows.groupBy("slot").agg(F.count_distinct("table_name").alias("tables"))
    return house.join(tables, "slot").select(
        epoch_to_ts(F.col("slot") * SLOT).alias("slot_start"), "tickets", "tables", "covers"
    )


def booking_pace(reservations: DataFrame, pos: DataFrame, days_before=PACE_DAYS) -> DataFrame:
    """Bookings and covers on the books some days before each date, and the covers later served.

    A booking is on the books from the time it was made until it is cancelled,
    as seen at midnight; it was served if it has a ticket.
    """
    booking = "loyalty_reservation_id"
    bookings = reservations.where(f"{booking} <> 0").groupBy(booking).agg(
        F.min("made_on").alias("made"),
        F.floor(F.min("reservation_date") / DAY).cast("int").alias("day"),
        F.coalesce(F.min("party_size"), F.lit(0)).alias("party"),
        F.min(F.when(F.col("state") == "Cancelled", F.col("modified_on_utc"))).alias("cancelled"),
    )
    served = pos.where(f"{booking} <> 0").select(booking, F.lit(True).alias("served")).distinct()
    looks = bookings.join(served, booking, "left").withColumn(
        "days_before", F.explode(F.array(*[F.lit(d) for d in days_before]))
    )
    midnight = (F.col("day") - F.col("days_before")).cast("long") * DAY
    on_books = (F.col("made") <= midnight) & (F.col("cancelled").isNull() | (F.col("cancelled") > midnight))
    covers = F.when(on_books, F.col("party")).otherwise(0)
    return looks.groupBy(F.date_from_unix_date("day").alias("reserved_day"), "days_before").agg(
        F.count_if(on_books).alias("bookings"),
        F.sum(covers).alias("covers"),
        F.sum(F.when(F.col("served"), covers).otherwise(0)).alias("served_covers"),
    )


def covers_per_day(pos: DataFrame) -> DataFrame:
    """Covers per day (days since 1970); all rows of a ticket count once, at its first opening."""
    tickets = pos.groupBy("loyalty_visit_id").agg(
        F.floor(F.min("open_date") / DAY).cast("int").alias("day"), F.coalesce(F.max("cover_count"), F.lit(0)).alias("covers")
    )
    return tickets.groupBy("day").agg(F.sum("covers").alias("covers"))


def covers_forecast(pos: DataFrame, first: str = FORECAST_FROM, last: str = FORECAST_TO, weeks: int = FORECAST_WEEKS) -> DataFrame:
    """Covers expected per date, a week ahead, beside those that came, to plan staff.

    The forecast is the mean of the same weekday over the last ``weeks`` weeks,
    from a week before the date backwards. Days without tickets count as 0, but
    not those before the first ticket; without any history the forecast is 0.
    """
    daily = covers_per_day(pos)
    ends = [F.unix_date(F.to_date(F.lit(date))) for date in (first, last)]
    dates = pos.sparkSession.range(1).select(F.explode(F.sequence(*ends)).alias("day"))
    informed = F.sequence(F.col("day") + 7, F.col("day") + 7 * weeks, F.lit(7))
    history = daily.select(F.explode(informed).alias("day"), "covers").groupBy("day").agg(F.sum("covers").alias("sum"))
    opened = daily.select(F.min("day")).scalar()
    known = F.least(F.lit(weeks), F.floor((F.col("day") - opened) / 7))
    mean = F.when(known > 0, F.col("sum") / known)
    return dates.join(daily, "day", "left").join(history, "day", "left").select(
        F.date_from_unix_date("day").alias("visit_day"),
        F.coalesce("covers", F.lit(0)).cast("long").alias("covers"),
        F.greatest(F.coalesce(mean, F.lit(0.0)), F.lit(0.0)).alias("forecast"),
    )


def run_floor_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return floor_occupancy(read_raw(spark, data_dir, "pos"))


def run_booking_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    return booking_pace(read_raw(spark, data_dir, "reservations"), read_raw(spark, data_dir, "pos"))


def run_covers_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return covers_forecast(read_raw(spark, data_dir, "pos"))


# Reference SQL (DuckDB dialect) over the raw exports --------------------------------

FLOOR_OCCUPANCY_SQL = """
WITH slots AS (
  SELECT unnest(range(open_date // 900, greatest(visit_date - 1, open_date) // 900 + 1)) AS slot, * FROM pos),
tickets AS (SELECT slot, loyalty_visit_id, max(coalesce(cover_count, 0)) AS covers FROM slots GROUP BY ALL)
SELECT make_timestamp(slot * 900000000) AS slot_start, count(*) AS tickets,
  (SELECT count(DISTINCT table_name) FROM slots s WHERE s.slot = tickets.slot) AS tables, sum(covers) AS covers
FROM tickets GROUP BY slot"""

BOOKING_PACE_SQL = """
WITH b AS (
  SELECT loyalty_reservation_id AS id, min(made_on) AS made, min(reservation_date) // 86400 AS day,
    coalesce(min(party_size), 0) AS party, min(modified_on_utc) FILTER (WHERE state = 'Cancelled') AS cancelled
  FROM reservations WHERE loyalty_reservation_id <> 0 GROUP BY ALL),
looks AS (
  SELECT *, made <= (day - n) * 86400 AND coalesce(cancelled > (day - n) * 86400, true) AS booked
  FROM b, (SELECT unnest([0, 1, 3, 7, 14, 28]) AS n))
SELECT DATE '1970-01-01' + CAST(day AS INTEGER) AS reserved_day, n AS days_before, count(*) FILTER (WHERE booked) AS bookings,
  coalesce(sum(party) FILTER (WHERE booked), 0) AS covers,
  coalesce(sum(party) FILTER (WHERE booked AND id IN (SELECT loyalty_reservation_id FROM pos)), 0) AS served_covers
FROM looks GROUP BY day, n"""
