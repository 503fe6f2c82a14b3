"""Visit fact: bookings joined to their tickets, one row per guest and booking.

Plan shape. Each export is aggregated before it is joined: bookings to one row
per (booking, guest), tickets to one row per distinct (booking, ticket, discount,
spend), both partially before their exchange, so that many versions or copies of
a row don't meet in one task. Booking id 0 (walk-ins) and the excluded guests are
filtered first and reach the parquet scan as pushed filters.

Sums of discount and spend run over distinct (booking, guest, discount,
ticket, spend) rows, so re-sent tickets and booking versions are counted once;
minima and maxima do not depend on duplicates and run over every joined row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerlytics.functions.text import recode_occasion
from dinerlytics.functions.time import (
    LEGACY_RULES,
    MAIN_RULES,
    CalendarRules,
    calendar_columns,
    epoch_to_ts,
    holiday_columns,
    mothers_day,
)
from dinerlytics.sources.tables import read_raw

BOOKING = "loyalty_reservation_id"
GUEST = "loyalty_user_id"
TICKET = "loyalty_visit_id"

# Guest ids left out of guest analytics: 0 (no account) and the two house
# accounts that hold many bookings.
HOUSE_ACCOUNTS = (99000011, 99000027)
EXCLUDED_GUESTS = (0, *HOUSE_ACCOUNTS)

FACT_COLUMNS = [
    "loyalty_user_id",
    "loyalty_reservation_id",
    "party_size",
    "pos_server_name",
    "pos_table",
    "state",
    "cover_count",
    "discount",
    "spend",
    "made_on",
    "rsvp_date",
    "open_date",
    "elapsed_days_madeon_open",
    "elapsed_mins_rsvp_open",
    "day_visit",
    "year_visit",
    "month_visit",
    "day_of_month_visit",
    "hour_visit",
    "weekday_visit",
    "weekend_visit",
    "breakfast_visit",
    "lunch_visit",
    "dinner_visit",
    "brunch_visit",
    "happy_hour_visit",
    "christmas_flag",
    "newyears_flag",
    "valentine_flag",
    "mother_day_flag",
]


def guest_bookings(reservations: DataFrame, excluded_guests=EXCLUDED_GUESTS) -> DataFrame:
    """Raw booking versions filtered to real bookings and guests."""
    return reservations.filter((F.col(BOOKING) != 0) & ~F.col(GUEST).isin(*excluded_guests))


def booked_tickets(pos: DataFrame) -> DataFrame:
    """Raw tickets that belong to a booking (booking id 0 marks walk-ins)."""
    return pos.filter(F.col(BOOKING) != 0)


def booking_ticket_rows(reservations: DataFrame, pos: DataFrame, excluded_guests=EXCLUDED_GUESTS) -> DataFrame:
    """Bookings joined to tickets, one row per (booking, guest, discount, ticket, spend).

    Other columns come from one joined row of the key (the first by booking
    version order), with epoch seconds as UTC wall-clock timestamps.
    """
    key = [BOOKING, GUEST, "discount", TICKET, "spend"]
    r = guest_bookings(reservations, excluded_guests).select(
        BOOKING, GUEST, "code", "state", "party_size", "ordinal", "modified_on_utc"
    )
    p = booked_tickets(pos).select(
        BOOKING, TICKET, "discount", "spend", "server_name", "table_name", "cover_count", "open_date"
    )
    joined = r.join(p, BOOKING)
    # Keep the current booking version of each key (ordinal 1 first, then
    # the latest change); every column of that row comes along.
    picked = joined.groupBy(*key).agg(
        F.min(
            F.struct(
                F.coalesce(F.col("ordinal"), F.lit(2**31 - 1)).alias("o"),
                (-F.col("modified_on_utc")).alias("m"),
                "code",
                "state",
                "party_size",
                "server_name",
                "table_name",
                "cover_count",
                "open_date",
            )
        ).alias("row")
    )
    return picked.select(
        *key,
        "row.code",
        "row.state",
        "row.party_size",
        "row.server_name",
        "row.table_name",
        "row.cover_count",
        epoch_to_ts(F.col("row.open_date")).alias("open_date"),
    )


def visit_rows(
    reservations: DataFrame, pos: DataFrame, excluded_guests=EXCLUDED_GUESTS, by: Sequence[str] = ()
) -> DataFrame:
    """One row per (guest, booking) with raw epoch times and the booking's code.

    Internal form of the visit fact: ``made_s``, ``rsvp_s`` and ``open_s`` are
    epoch seconds and ``code_min`` is the smallest non-null occasion code of
    the booking's versions; ``ordinal`` is the most current version that names
    the guest. :func:`visit_fact` adds the calendar columns. With ``by``, columns of
    the tickets, there is one row for each of their values.
    """
    r = (
        guest_bookings(reservations, excluded_guests)
        .select(BOOKING, GUEST, "ordinal", "party_size", "state", "made_on", "reservation_date", "code")
        .groupBy(BOOKING, GUEST)
        .agg(
            F.min("ordinal").alias("ordinal"),
            F.min("party_size").alias("party_size"),
            F.min("state").alias("state"),
            F.min("made_on").alias("made_s"),
            F.min("reservation_date").alias("rsvp_s"),
            F.min("code").alias("code_min"),
        )
    )
    t = (
        booked_tickets(pos)
        .select(BOOKING, TICKET, "discount", "spend", "server_name", "table_name", "cover_count", "open_date", *by)
        .groupBy(BOOKING, TICKET, "discount", "spend", *by)
        .agg(
            F.min("server_name").alias("server_name"),
            F.min("table_name").alias("table_name"),
            F.max("cover_count").alias("cover_count"),
            F.min("open_date").alias("open_s"),
        )
    )
    return (
        r.join(t, BOOKING)
        .groupBy(GUEST, BOOKING, *by)
        .agg(
            F.min("party_size").alias("party_size"),
            F.min("server_name").alias("pos_server_name"),
            F.min("table_name").alias("pos_table"),
            F.min("state").alias("state"),
            F.max("cover_count").alias("cover_count"),
            F.sum("discount").alias("discount"),
            F.sum("spend").alias("spend"),
            F.min("made_s").alias("made_s"),
            F.min("rsvp_s").alias("rsvp_s"),
            F.min("open_s").alias("open_s"),
            F.min("code_min").alias("code_min"),
            F.min("ordinal").alias("ordinal"),
        )
    )


def with_fact_columns(rows: DataFrame, rules: CalendarRules = MAIN_RULES) -> DataFrame:
    """Add timestamps, elapsed times, calendar and holiday columns to visit rows."""
    open_ts = epoch_to_ts(F.col("open_s"))
    out = rows.withColumns(
        {
            "made_on": epoch_to_ts(F.col("made_s")),
            "rsvp_date": epoch_to_ts(F.col("rsvp_s")),
            "open_date": open_ts,
            "elapsed_days_madeon_open": F.round((F.col("open_s") - F.col("made_s")) / F.lit(86400.0), 4),
            "elapsed_mins_rsvp_open": F.round((F.col("open_s") - F.col("rsvp_s")) / F.lit(60.0), 2),
        }
    )
    return out.withColumns(calendar_columns(F.col("open_date"), rules)).withColumns(
        holiday_columns(F.col("open_date"), rules)
    )


def visit_fact(reservations: DataFrame, pos: DataFrame, rules: CalendarRules = MAIN_RULES) -> DataFrame:
    """Per guest and booking visit fact with elapsed times and calendar flags."""
    return with_fact_columns(visit_rows(reservations, pos), rules).select(*FACT_COLUMNS)


def visit_fact_full(reservations: DataFrame, pos: DataFrame, rules: CalendarRules = MAIN_RULES) -> DataFrame:
    """Visit fact plus the internal epoch columns and ``code_min``."""
    return with_fact_columns(visit_rows(reservations, pos), rules)


def code_by_reservation(rows: DataFrame) -> DataFrame:
    """Occasion per (guest, booking): smallest code, recoded to Anniversary/Birthday/Other."""
    return rows.select(GUEST, BOOKING, recode_occasion(F.col("code_min")).alias("code"))


def first_ticket_times(pos: DataFrame) -> DataFrame:
    """One row per ticket id at its smallest open time (UTC wall-clock)."""
    return pos.groupBy(TICKET).agg(F.min("open_date").alias("open_s")).select(
        TICKET, epoch_to_ts(F.col("open_s")).alias("open_date")
    )


DAYPART_COLUMNS = [
    "loyalty_visit_id",
    "open_date",
    "day_visit",
    "year_visit",
    "month_visit",
    "day_of_month_visit",
    "hour_visit",
    "weekday_visit",
    "weekend_visit",
    "breakfast_visit",
    "lunch_visit",
    "dinner_visit",
    "brunch_visit",
    "happy_hour_visit",
]


def dayparts(pos: DataFrame, rules: CalendarRules = MAIN_RULES) -> DataFrame:
    """Calendar and daypart flags of every ticket's open time."""
    t = first_ticket_times(pos)
    out = t.withColumns(calendar_columns(F.col("open_date"), rules))
    return out.select(*[c for c in DAYPART_COLUMNS if c in out.columns])


def dayparts_legacy(pos: DataFrame) -> DataFrame:
    """Daypart and Christmas flags under the earlier fact table's rules."""
    t = first_ticket_times(pos)
    cal = calendar_columns(F.col("open_date"), LEGACY_RULES)
    hol = holiday_columns(F.col("open_date"), LEGACY_RULES)
    return t.select(
        TICKET,
        "open_date",
        *[cal[c].alias(c) for c in ("breakfast_visit", "lunch_visit", "dinner_visit", "brunch_visit")],
        hol["christmas_flag"].alias("christmas_flag"),
    )


def holiday_flags(pos: DataFrame, rules: CalendarRules = MAIN_RULES) -> DataFrame:
    """Holiday flags of every ticket's open date."""
    t = first_ticket_times(pos)
    return t.withColumns(holiday_columns(F.col("open_date"), rules))


def mothers_days(fact: DataFrame) -> DataFrame:
    """Mother's Day and its eve for every year that has visits."""
    years = fact.select(F.col("year_visit").alias("year")).distinct()
    md = mothers_day(F.col("year"))
    return years.select("year", md.alias("mothers_day"), F.date_sub(md, 1).alias("eve"))


# Jobs over a folder of raw exports -------------------------------------------------


def run_booking_ticket_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return booking_ticket_rows(read_raw(spark, data_dir, "reservations"), read_raw(spark, data_dir, "pos"))


def run_visit_fact(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the visit fact and write it; returns the written table."""
    from dinerlytics.session import new_run_dir
    from dinerlytics.sources.tables import write_table

    fact = visit_fact(read_raw(spark, data_dir, "reservations"), read_raw(spark, data_dir, "pos"))
    path = write_table(fact, out_dir or new_run_dir(spark, "visit_fact"))
    return spark.read.parquet(path)


def run_dayparts(spark: SparkSession, data_dir: str) -> DataFrame:
    return dayparts(read_raw(spark, data_dir, "pos"))


def run_dayparts_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    return dayparts_legacy(read_raw(spark, data_dir, "pos"))


def run_holiday_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return holiday_flags(read_raw(spark, data_dir, "pos"))


def run_mothers_days(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = visit_rows(read_raw(spark, data_dir, "reservations"), read_raw(spark, data_dir, "pos"))
    years = rows.select(F.year(epoch_to_ts(F.col("open_s"))).alias("year_visit"))
    return mothers_days(years)


def run_code_by_reservation(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = visit_rows(read_raw(spark, data_dir, "reservations"), read_raw(spark, data_dir, "pos"))
    return code_by_reservation(rows)


# Reference SQL (DuckDB dialect) over the raw exports registered as views
# under their own names. Tests compare the jobs above with these.

TS = "make_timestamp({c} * 1000000)"

VISIT_FACT_CTES = """
j AS (
  SELECT r.loyalty_reservation_id, r.loyalty_user_id, p.discount, p.loyalty_visit_id, p.spend,
         r.party_size, p.server_name, p.table_name, r.state, p.cover_count, r.code,
         r.made_on, r.reservation_date, p.open_date
  FROM reservations r JOIN pos p ON r.loyalty_reservation_id = p.loyalty_reservation_id
  WHERE r.loyalty_reservation_id <> 0 AND r.loyalty_user_id NOT IN (0, 99000011, 99000027)
),
money AS (
  SELECT loyalty_user_id, loyalty_reservation_id, sum(discount) AS discount, sum(spend) AS spend
  FROM (SELECT DISTINCT loyalty_reservation_id, loyalty_user_id, discount, loyalty_visit_id, spend FROM j)
  GROUP BY ALL
),
agg AS (
  SELECT loyalty_user_id, loyalty_reservation_id, min(party_size) AS party_size,
         min(server_name) AS pos_server_name, min(table_name) AS pos_table, min(state) AS state,
         max(cover_count) AS cover_count, min(made_on) AS made_s, min(reservation_date) AS rsvp_s,
         min(open_date) AS open_s, min(code) AS code_min
  FROM j GROUP BY ALL
),
base AS (
  SELECT a.*, m.discount, m.spend, make_timestamp(a.open_s * 1000000) AS open_date
  FROM agg a JOIN money m USING (loyalty_user_id, loyalty_reservation_id)
),
fact AS (
  SELECT loyalty_user_id, loyalty_reservation_id, party_size, pos_server_name, pos_table, state,
         cover_count, discount, spend, make_timestamp(made_s * 1000000) AS made_on,
         make_timestamp(rsvp_s * 1000000) AS rsvp_date, open_date,
         round((open_s - made_s) / 86400.0, 4) AS elapsed_days_madeon_open,
         round((open_s - rsvp_s) / 60.0, 2) AS elapsed_mins_rsvp_open,
         dayname(open_date) AS day_visit, year(open_date) AS year_visit, month(open_date) AS month_visit,
         day(open_date) AS day_of_month_visit, hour(open_date) AS hour_visit,
         CASE WHEN isodow(open_date) <= 4 THEN 1 ELSE 0 END AS weekday_visit,
         CASE WHEN isodow(open_date) >= 5 THEN 1 ELSE 0 END AS weekend_visit,
         CASE WHEN isodow(open_date) <= 5 AND hour(open_date) BETWEEN 8 AND 11 THEN 1 ELSE 0 END AS breakfast_visit,
         CASE WHEN isodow(open_date) <= 5 AND hour(open_date) BETWEEN 11 AND 15 THEN 1 ELSE 0 END AS lunch_visit,
         CASE WHEN hour(open_date) BETWEEN 16 AND 23 THEN 1 ELSE 0 END AS dinner_visit,
         CASE WHEN isodow(open_date) >= 6 AND hour(open_date) BETWEEN 11 AND 15 THEN 1 ELSE 0 END AS brunch_visit,
         CASE WHEN isodow(open_date) <= 4 AND hour(open_date) BETWEEN 17 AND 18 THEN 1 ELSE 0 END AS happy_hour_visit,
         CASE WHEN month(open_date) = 12 AND day(open_date) BETWEEN 24 AND 26 THEN 1 ELSE 0 END AS christmas_flag,
         CASE WHEN (month(open_date) = 12 AND day(open_date) = 31) OR (month(open_date) = 1 AND day(open_date) = 1)
              THEN 1 ELSE 0 END AS newyears_flag,
         CASE WHEN month(open_date) = 2 AND day(open_date) BETWEEN 9 AND 19 THEN 1 ELSE 0 END AS valentine_flag,
         CASE WHEN CAST(open_date AS DATE) IN (
                make_date(year(open_date), 5, 1) + CAST((7 - isodow(make_date(year(open_date), 5, 1))) % 7 + 7 AS INTEGER),
                make_date(year(open_date), 5, 1) + CAST((7 - isodow(make_date(year(open_date), 5, 1))) % 7 + 6 AS INTEGER))
              THEN 1 ELSE 0 END AS mother_day_flag,
         open_s, code_min
  FROM base
)"""

VISIT_FACT_SQL = "WITH " + VISIT_FACT_CTES + "\nSELECT * EXCLUDE (open_s, code_min) FROM fact"

CODE_BY_RESERVATION_SQL = (
    "WITH " + VISIT_FACT_CTES + """
SELECT loyalty_user_id, loyalty_reservation_id,
       CASE WHEN code_min IN ('Anniversary', 'Birthday') THEN code_min ELSE 'Other' END AS code
FROM fact"""
)

BOOKING_TICKET_KEYS_SQL = """
SELECT DISTINCT r.loyalty_reservation_id, r.loyalty_user_id, p.discount, p.loyalty_visit_id, p.spend
FROM reservations r JOIN pos p ON r.loyalty_reservation_id = p.loyalty_reservation_id
WHERE r.loyalty_reservation_id <> 0 AND r.loyalty_user_id NOT IN (0, 99000011, 99000027)"""

_FIRST_OPEN = "(SELECT loyalty_visit_id, make_timestamp(min(open_date) * 1000000) AS open_date FROM pos GROUP BY ALL)"

DAYPARTS_SQL = f"""
SELECT loyalty_visit_id, open_date, dayname(open_date) AS day_visit, year(open_date) AS year_visit,
       month(open_date) AS month_visit, day(open_date) AS day_of_month_visit, hour(open_date) AS hour_visit,
       CASE WHEN isodow(open_date) <= 4 THEN 1 ELSE 0 END AS weekday_visit,
       CASE WHEN isodow(open_date) >= 5 THEN 1 ELSE 0 END AS weekend_visit,
       CASE WHEN isodow(open_date) <= 5 AND hour(open_date) BETWEEN 8 AND 11 THEN 1 ELSE 0 END AS breakfast_visit,
       CASE WHEN isodow(open_date) <= 5 AND hour(open_date) BETWEEN 11 AND 15 THEN 1 ELSE 0 END AS lunch_visit,
       CASE WHEN hour(open_date) BETWEEN 16 AND 23 THEN 1 ELSE 0 END AS dinner_visit,
       CASE WHEN isodow(open_date) >= 6 AND hour(open_date) BETWEEN 11 AND 15 THEN 1 ELSE 0 END AS brunch_visit,
       CASE WHEN isodow(open_date) <= 4 AND hour(open_date) BETWEEN 17 AND 18 THEN 1 ELSE 0 END AS happy_hour_visit
FROM {_FIRST_OPEN}"""

DAYPARTS_LEGACY_SQL = f"""
SELECT loyalty_visit_id, open_date,
       CASE WHEN isodow(open_date) <= 5 AND hour(open_date) BETWEEN 8 AND 11 THEN 1 ELSE 0 END AS breakfast_visit,
       CASE WHEN isodow(open_date) <= 5 AND hour(open_date) BETWEEN 11 AND 16 THEN 1 ELSE 0 END AS lunch_visit,
       CASE WHEN hour(open_date) BETWEEN 17 AND 23 THEN 1 ELSE 0 END AS dinner_visit,
       CASE WHEN isodow(open_date) >= 6 AND hour(open_date) BETWEEN 11 AND 14 THEN 1 ELSE 0 END AS brunch_visit,
       CASE WHEN month(open_date) = 12 AND day(open_date) BETWEEN 20 AND 30 THEN 1 ELSE 0 END AS christmas_flag
FROM {_FIRST_OPEN}"""

HOLIDAY_FLAGS_SQL = f"""
SELECT loyalty_visit_id, open_date,
       CASE WHEN month(open_date) = 12 AND day(open_date) BETWEEN 24 AND 26 THEN 1 ELSE 0 END AS christmas_flag,
       CASE WHEN (month(open_date) = 12 AND day(open_date) = 31) OR (month(open_date) = 1 AND day(open_date) = 1)
            THEN 1 ELSE 0 END AS newyears_flag,
       CASE WHEN month(open_date) = 2 AND day(open_date) BETWEEN 9 AND 19 THEN 1 ELSE 0 END AS valentine_flag,
       CASE WHEN CAST(open_date AS DATE) IN (
              make_date(year(open_date), 5, 1) + CAST((7 - isodow(make_date(year(open_date), 5, 1))) % 7 + 7 AS INTEGER),
              make_date(year(open_date), 5, 1) + CAST((7 - isodow(make_date(year(open_date), 5, 1))) % 7 + 6 AS INTEGER))
            THEN 1 ELSE 0 END AS mother_day_flag
FROM {_FIRST_OPEN}"""

MOTHERS_DAYS_SQL = (
    "WITH " + VISIT_FACT_CTES + """,
y AS (SELECT DISTINCT year_visit AS year FROM fact),
m AS (SELECT year, make_date(year, 5, 1) + CAST((7 - isodow(make_date(year, 5, 1))) % 7 + 7 AS INTEGER) AS mothers_day FROM y)
SELECT year, mothers_day, mothers_day - 1 AS eve FROM m"""
)
