"""Per-guest features, the guest view and the booking view.

Everything here is an aggregation of the visit fact by guest (hash-partitioned
on the guest id, with partial aggregation before the exchange), so the joins
that assemble the guest view meet inputs that are already partitioned alike.
First and last visits are struct minima/maxima instead of windows, which keeps
a guest with very many visits from becoming one oversized sort.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dinerlytics.functions.text import clean_name, recode_occasion
from dinerlytics.operators.reports import pct
from dinerlytics.session import checkpointed
from dinerlytics.functions.time import LEGACY_RULES, epoch_to_ts
from dinerlytics.plans.visits import (
    BOOKING,
    FACT_COLUMNS,
    GUEST,
    code_by_reservation,
    visit_fact_full,
    visit_rows,
    with_fact_columns,
)
from dinerlytics.sources.tables import read_raw, typed_items
from dinerlytics.plans.visits import VISIT_FACT_CTES

# Item categories of the ticket lines, in report order.
ITEM_CATEGORIES = ("Food", "Beverage", "Wine", "Liquor/Beer", "Reserve Wine", "Misc", "Retail", "Events")
# Columns of the ticket lines that the item pivot reads.
PIVOTED = (BOOKING, "item_category_name", "amount", "quantity")
# Coarse loyalty categories used by the earlier fact-table version.
LOYALTY_CATEGORIES = ("Bar", "Food", "Non-Alcoholic", "Other", "Wine")
# Booking states counted per guest.
COUNTED_STATES = ("Cancelled", "No Show")
# Column of :func:`guest_ordered` rows naming the slice a row belongs to.
SLICE = "_slice"

MEASURES = {
    "party_size": "party_size",
    "cover_count": "cover_count",
    "discount": "discount",
    "spend": "spend",
    "elapsed_days_madeon_open": "diffdays_madeon_open",
    "elapsed_mins_rsvp_open": "diffmins_rsvp_open",
}
SHARE_FLAGS = {
    "weekday_visit": "weekday",
    "weekend_visit": "weekend",
    "breakfast_visit": "breakfast",
    "lunch_visit": "lunch",
    "dinner_visit": "dinner",
    "brunch_visit": "brunch",
    "christmas_flag": "christmas",
    "newyears_flag": "newyears",
    "valentine_flag": "valentine",
    "mother_day_flag": "mothers_day",
}


def pivot_names(categories=ITEM_CATEGORIES) -> list[str]:
    """Column names of the item pivot: every ``<C>_spend``, then every ``<C>_qty``."""
    return [f"{clean_name(c)}_spend" for c in categories] + [f"{clean_name(c)}_qty" for c in categories]


def guest_ordered(rows: DataFrame, slices: int | None = None) -> DataFrame:
    """Visit rows range-partitioned on (guest, open time, booking), cut into slices, checkpointed.

    The range bounds are sampled over the whole key, so a guest holding a
    large share of all visits is cut into several consecutive slices instead
    of landing in one task; ``_slice`` (the partition index) orders a guest's
    slices in time. The checkpoint in the shared folder fixes the slices for
    every later use, including recomputation after an executor is lost.
    Per-guest aggregations over these rows still aggregate partially before
    their exchange, so no task ever holds all rows of one guest.

    ``slices`` defaults to ``spark.sql.shuffle.partitions``; adaptive
    execution does not coalesce them, so size it for the visit rows (for example one slice per 128 MB of them).
    """
    n = slices or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(n, GUEST, "open_s", BOOKING).withColumn(SLICE, F.spark_partition_id())
    return checkpointed(ranged)


# Per-guest aggregates --------------------------------------------------------------


def user_aggregates(fact: DataFrame) -> DataFrame:
    """Visit count, min/max/mean of the visit measures, share of visits per daypart and holiday."""
    aggs = [F.count(F.lit(1)).alias("num_of_repeats")]
    for src, name in MEASURES.items():
        aggs += [
            F.min(src).alias(f"min_{name}"),
            F.max(src).alias(f"max_{name}"),
            F.avg(src).alias(f"avg_{name}"),
        ]
    aggs += [F.avg(src).alias(f"avg_{name}_visits") for src, name in SHARE_FLAGS.items()]
    out = fact.groupBy(GUEST).agg(*aggs)
    return out.withColumn("has_repeated", F.when(F.col("num_of_repeats") > 1, "yes").otherwise("no"))


FIRST_FIELDS = {
    "party_size": "first_party_size",
    "pos_server_name": "first_server_name",
    "pos_table": "first_table",
    "discount": "first_discount",
    "spend": "first_spend",
    "open_date": "first_visit_date",
    "elapsed_days_madeon_open": "first_diffdays_madeon_visit",
    "elapsed_mins_rsvp_open": "first_diffmins_rsvp_open",
    "weekday_visit": "first_weekday_visit",
    "weekend_visit": "first_weekend_visit",
    "breakfast_visit": "first_breakfast",
    "lunch_visit": "first_lunch_visit",
    "dinner_visit": "first_dinner_visit",
    "brunch_visit": "first_brunch_visit",
    "christmas_flag": "first_christmas_visit",
    "newyears_flag": "first_newyears_visit",
    "valentine_flag": "first_valentine_visit",
    "mother_day_flag": "first_mother_day_flag",
}

LAST_FIELDS = {
    "party_size": "last_party_size",
    "pos_server_name": "last_server_name",
    "pos_table": "last_table",
    "discount": "last_discount",
    "spend": "last_spend",
    "open_date": "last_visit_date",
    "elapsed_days_madeon_open": "last_diffdays_madeon_visit",
    "dinner_visit": "last_dinner_visit",
    "weekend_visit": "last_weekend_visit",
}


def _pick_visit(fact: DataFrame, fields: dict[str, str], last: bool) -> DataFrame:
    row = F.struct(F.col("open_date").alias("_t"), F.col(BOOKING).alias("_b"), *[F.col(c) for c in fields])
    picked = fact.groupBy(GUEST).agg((F.max(row) if last else F.min(row)).alias("v"))
    return picked.select(GUEST, F.col("v._b").alias(BOOKING), *[F.col(f"v.{c}").alias(n) for c, n in fields.items()])


def first_visit(fact: DataFrame) -> DataFrame:
    """Each guest's earliest visit; equal times go to the smallest booking id."""
    return _pick_visit(fact, FIRST_FIELDS, last=False)


def last_visit(fact: DataFrame) -> DataFrame:
    """Each guest's latest visit; equal times go to the largest booking id."""
    return _pick_visit(fact, LAST_FIELDS, last=True)


def first_visit_all_ties(fact: DataFrame) -> DataFrame:
    """Every fact row at its guest's earliest open time (ties all kept)."""
    # Joining on (guest, time) rather than a window over the guest spreads a
    # guest with very many visits over many tasks.
    firsts = fact.groupBy(GUEST).agg(F.min("open_date").alias("open_date"))
    return (
        fact.join(firsts, [GUEST, "open_date"])
        .select(
            GUEST,
            BOOKING,
            F.col("open_date").alias("first_visit_date"),
            F.col("party_size").alias("first_party_size"),
            F.col("spend").alias("first_spend"),
        )
    )


def visit_order(rows: DataFrame) -> DataFrame:
    """Add which_visit, days_bt_visits and the guest's visit count to visit rows.

    Each guest's rows are ordered by open time, ties by booking id; the gap is
    in fractional days and 0 for the first visit.

    Numbering runs per slice of :func:`guest_ordered` rows, never over all rows
    of a guest at once: a small per (guest, slice) table of row counts and last
    open times gives each slice the number of the guest's earlier visits and
    the open time just before it.
    """
    if SLICE not in rows.columns:
        rows = guest_ordered(rows)
    w = Window.partitionBy(GUEST, SLICE).orderBy("open_s", BOOKING)
    local = rows.withColumns({"_rn": F.row_number().over(w), "_prev": F.lag("open_s").over(w)})
    per_slice = rows.groupBy(GUEST, SLICE).agg(F.count(F.lit(1)).alias("_n"), F.max("open_s").alias("_last"))
    by_guest = Window.partitionBy(GUEST).orderBy(SLICE)
    offsets = per_slice.select(
        GUEST,
        SLICE,
        F.coalesce(F.sum("_n").over(by_guest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.lag("_last").over(by_guest).alias("_last_before"),
        F.sum("_n").over(Window.partitionBy(GUEST)).alias("n_visits"),
    )
    prev = F.coalesce(F.col("_prev"), F.col("_last_before"))
    return (
        local.join(offsets, [GUEST, SLICE])
        .withColumns(
            {
                "which_visit": (F.col("_before") + F.col("_rn")).cast("int"),
                "days_bt_visits": F.coalesce((F.col("open_s") - prev) / F.lit(86400.0), F.lit(0.0)),
            }
        )
        .drop("_rn", "_prev", "_before", "_last_before", SLICE)
    )


def visit_gaps(rows: DataFrame) -> DataFrame:
    """Per booking: the guest's visit number and days since the previous visit."""
    return visit_order(rows).select(
        GUEST, BOOKING, epoch_to_ts(F.col("open_s")).alias("open_date"), "which_visit", "days_bt_visits"
    )


def avg_days_between(rows: DataFrame, include_first: bool = True) -> DataFrame:
    """Per guest mean gap between visits in days, rounded to 3 decimals.

    ``include_first=True`` counts the first visit as a zero gap (denominator =
    visits); ``False`` averages the n-1 real gaps, 0 for one-visit guests. The
    gaps of a guest add up to the time from first to last visit, so the visits
    need no ordering.
    """
    gaps = F.count(F.lit(1)) - F.lit(0 if include_first else 1)
    mean = F.try_divide(F.max("open_s") - F.min("open_s"), gaps * F.lit(86400))
    return rows.groupBy(GUEST).agg(F.coalesce(F.round(mean, 3), F.lit(0.0)).alias("avg_days_bt_visits"))


def same_day_visits(fact: DataFrame, key: str = "month_day") -> DataFrame:
    """Visits on a day the guest already visited: visits minus distinct day keys.

    ``key="month_day"`` uses the integer of month then day without padding, so
    January 11 and November 1 are the same key and years are ignored;
    ``key="date"`` uses the calendar date.
    """
    if key == "month_day":
        k = F.concat(F.col("month_visit").cast("string"), F.col("day_of_month_visit").cast("string")).cast("long")
    elif key == "date":
        k = F.to_date("open_date")
    else:
        raise ValueError(f"unknown key {key!r}")
    per_key = fact.groupBy(GUEST, k.alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.groupBy(GUEST).agg((F.sum("_n") - F.count(F.lit(1))).alias("same_day_visits"))


def repeat_dims(fact: DataFrame, col: str, noun: str) -> DataFrame:
    """Number of different values of ``col`` per guest and most visits with one of them."""
    per_value = fact.groupBy(GUEST, col).agg(F.count(F.lit(1)).alias("_n"))
    return per_value.groupBy(GUEST).agg(
        F.count(F.lit(1)).alias(f"num_of_different_{noun}s"), F.max("_n").alias(f"max_same_{noun}")
    )


def favourites(fact: DataFrame, col: str) -> DataFrame:
    """Each guest's most visited value(s) of ``col``; ties all kept, null is a value."""
    per_value = fact.groupBy(GUEST, col).agg(F.count(F.lit(1)).alias("visits"))
    w = Window.partitionBy(GUEST)
    return (
        per_value.withColumn("_top", F.max("visits").over(w))
        .filter(F.col("visits") == F.col("_top"))
        .select(GUEST, col, "visits")
    )


def server_repeat_rate(rows: DataFrame) -> DataFrame:
    """Per server of guests' first visits: first visits, guests who came back, and their percent.

    A guest's first visit is the earliest open time, ties to the smallest
    booking id (as in :func:`first_visit`); the guest came back when they
    have more than one visit. Compares servers on retention rather than on
    revenue. Two aggregations, each partial before its exchange: by guest,
    then by server.
    """
    per_guest = rows.groupBy(GUEST).agg(
        F.min(F.struct("open_s", BOOKING, "pos_server_name")).alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    counts = per_guest.groupBy(F.col("_first.pos_server_name").alias("pos_server_name")).agg(
        F.count(F.lit(1)).alias("first_visits"), F.count(F.when(F.col("_n") > 1, 1)).alias("returned")
    )
    return counts.withColumn("return_pct", pct(F.col("returned"), F.col("first_visits")))


# Items -----------------------------------------------------------------------------


def _category_sums(items: DataFrame, category_col: str, categories, measures: dict[str, str]) -> DataFrame:
    """Wide per-booking sums of each measure per category, 0 where absent."""
    # A booking with null or other categories alone keeps its row of zeros.
    kept = items.filter((F.col(BOOKING) != 0) & F.coalesce(~F.col(category_col).isin("", category_col), F.lit(True)))
    aggs = []
    for suffix, measure in measures.items():
        for c in categories:
            aggs.append(
                F.coalesce(F.sum(F.when(F.col(category_col) == c, F.col(measure))), F.lit(0.0)).alias(
                    f"{clean_name(c)}_{suffix}"
                )
            )
    return kept.groupBy(BOOKING).agg(*aggs)


def items_pivot(items: DataFrame, categories=ITEM_CATEGORIES) -> DataFrame:
    """Per booking, item spend and quantity for each category, wide; 0 when not ordered."""
    return _category_sums(items, "item_category_name", categories, {"spend": "amount", "qty": "quantity"})


def loyalty_category_spend(items: DataFrame, categories=LOYALTY_CATEGORIES) -> DataFrame:
    """Per booking, item spend by loyalty category, wide; 0 when absent."""
    return _category_sums(items, "loyalty_category_name", categories, {"spend": "amount"})


def items_user_avg(pivot: DataFrame, rows: DataFrame) -> DataFrame:
    """Per guest mean of every pivot column over the guest's bookings that have item lines."""
    value_cols = [c for c in pivot.columns if c != BOOKING]
    return guest_means(rows.select(GUEST, BOOKING).join(pivot, BOOKING), value_cols)


def guest_means(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per guest mean of each of the columns."""
    return rows.groupBy(GUEST).agg(*[F.avg(c).alias(f"avg_{c}") for c in columns])


# Occasions and states --------------------------------------------------------------


def code_visits(codes: DataFrame) -> DataFrame:
    """Per guest number of bookings per recoded occasion."""
    return codes.groupBy(GUEST).agg(
        *[F.count(F.when(F.col("code") == c, 1)).alias(f"{c}_visits") for c in ("Anniversary", "Birthday", "Other")]
    )


def state_visits(reservations: DataFrame, states=COUNTED_STATES) -> DataFrame:
    """Per guest current-record bookings per counted state (raw export, repeats counted)."""
    current = reservations.filter((F.col("ordinal") == 1) & F.col("state").isin(*states))
    return current.groupBy(GUEST).agg(
        *[F.count(F.when(F.col("state") == s, 1)).alias(f"{clean_name(s)}_visits") for s in states]
    )


# Views -----------------------------------------------------------------------------


def user_view(reservations: DataFrame, pos: DataFrame, items: DataFrame) -> DataFrame:
    """One row per guest with at least one booking that has item lines.

    Inner joins of the visit aggregates, first visit, server and table
    dimensions, mean item spend and quantity, and occasion counts; left joins
    of cancelled/no-show counts, the average gap and same-day visits, filled
    with 0 where a guest has none. Favourite servers and tables, which can tie,
    are kept out of the view (see :func:`favourites`) so that it stays one row
    per guest.
    """
    return user_view_from_rows(checkpointed(visit_rows(reservations, pos)), reservations, items)


def user_view_from_rows(rows: DataFrame, reservations: DataFrame, items: DataFrame) -> DataFrame:
    """:func:`user_view` over visit rows that were already built (and maybe stored)."""
    return user_view_from_means(rows, reservations, items_user_avg(items_pivot(items), rows))


def user_view_from_means(rows: DataFrame, reservations: DataFrame, item_means: DataFrame) -> DataFrame:
    """:func:`user_view` over visit rows and the mean item spend and quantity of their guests."""
    fact = with_fact_columns(rows)
    parts = [
        user_aggregates(fact),
        first_visit(fact).drop(BOOKING),
        repeat_dims(fact, "pos_server_name", "server"),
        repeat_dims(fact, "pos_table", "table"),
        item_means,
        code_visits(code_by_reservation(rows)),
    ]
    view = reduce(lambda a, b: a.join(b, GUEST), parts)
    left = [
        state_visits(reservations),
        avg_days_between(rows),
        same_day_visits(fact),
    ]
    view = reduce(lambda a, b: a.join(b, GUEST, "left"), left, view)
    fill = ["Cancelled_visits", "No_Show_visits", "avg_days_bt_visits", "same_day_visits"]
    return view.na.fill(0, subset=fill)


def legacy_user_view(reservations: DataFrame, pos: DataFrame, items: DataFrame) -> DataFrame:
    """Guest view of the earlier fact-table version.

    Differences from :func:`user_view`: older daypart and Christmas rules, a
    last-visit block next to the first-visit block, item spend by loyalty
    category, and the average gap over the n-1 real gaps.
    """
    rows = checkpointed(visit_rows(reservations, pos))
    fact = with_fact_columns(rows, LEGACY_RULES).withColumn("happy_hour_visit", F.lit(0))
    spend = loyalty_category_spend(items)
    parts = [
        user_aggregates(fact),
        first_visit(fact).drop(BOOKING),
        last_visit(fact).drop(BOOKING),
        items_user_avg(spend, rows),
        code_visits(code_by_reservation(rows)),
    ]
    view = reduce(lambda a, b: a.join(b, GUEST), parts)
    left = [state_visits(reservations), avg_days_between(rows, include_first=False), same_day_visits(fact)]
    view = reduce(lambda a, b: a.join(b, GUEST, "left"), left, view)
    return view.na.fill(0, subset=["Cancelled_visits", "No_Show_visits", "avg_days_bt_visits", "same_day_visits"])


RESERVATION_VIEW_COLUMNS = FACT_COLUMNS + ["code"] + pivot_names() + ["which_visit", "days_bt_visits", "has_repeated"]


def reservation_view(reservations: DataFrame, pos: DataFrame, items: DataFrame) -> DataFrame:
    """One row per booking that has tickets and item lines.

    Visit fact columns, recoded occasion, category spend and quantity, visit
    number, days since the previous visit and the guest's repeat flag. Every
    guest of such a booking has item lines and so is in the guest view, where
    has_repeated is 'yes' exactly when the guest has more than one visit; the
    flag is therefore taken from the same per-guest window as the visit number.
    Where a booking's versions name several guests, the row is that of the most
    current version (smallest ordinal, then smallest guest id).
    """
    return reservation_view_from_rows(guest_ordered(visit_rows(reservations, pos)), items)


def reservation_view_from_rows(rows: DataFrame, items: DataFrame) -> DataFrame:
    """:func:`reservation_view` over visit rows that were already built."""
    # Calendar columns follow from a row's times, so they come last and aren't exchanged.
    fact = visit_order(rows)
    fact = fact.withColumns(
        {
            "code": recode_occasion(F.col("code_min")),
            "has_repeated": F.when(F.col("n_visits") > 1, "yes").otherwise("no"),
        }
    )
    current_guest = Window.partitionBy(BOOKING).orderBy(F.col("ordinal").asc_nulls_last(), GUEST)
    fact = fact.withColumn("_n", F.row_number().over(current_guest)).filter("_n = 1")
    return with_fact_columns(fact.join(items_pivot(items), BOOKING)).select(*RESERVATION_VIEW_COLUMNS)


# Jobs over a folder of raw exports -------------------------------------------------


def _inputs(spark: SparkSession, data_dir: str):
    return (
        read_raw(spark, data_dir, "reservations"),
        read_raw(spark, data_dir, "pos"),
        typed_items(read_raw(spark, data_dir, "pos_items")),
    )


def _fact(spark, data_dir):
    r, p, _ = _inputs(spark, data_dir)
    return visit_fact_full(r, p)


def run_user_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_aggregates(_fact(spark, data_dir))


def run_first_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_visit(_fact(spark, data_dir))


def run_first_visit_all_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_visit_all_ties(_fact(spark, data_dir))


def run_last_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    return last_visit(_fact(spark, data_dir))


def run_visit_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    r, p, _ = _inputs(spark, data_dir)
    return visit_gaps(visit_rows(r, p))


def run_avg_days_between(spark: SparkSession, data_dir: str) -> DataFrame:
    r, p, _ = _inputs(spark, data_dir)
    return avg_days_between(visit_rows(r, p))


def run_avg_gap_excl_first(spark: SparkSession, data_dir: str) -> DataFrame:
    r, p, _ = _inputs(spark, data_dir)
    return avg_days_between(visit_rows(r, p), include_first=False)


def run_same_day_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return same_day_visits(_fact(spark, data_dir))


def run_same_day_visits_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return same_day_visits(_fact(spark, data_dir), key="date")


def run_server_dims(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeat_dims(_fact(spark, data_dir), "pos_server_name", "server")


def run_table_dims(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeat_dims(_fact(spark, data_dir), "pos_table", "table")


def run_favourite_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    return favourites(_fact(spark, data_dir), "pos_server_name")


def run_favourite_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return favourites(_fact(spark, data_dir), "pos_table")


def run_server_repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    r, p, _ = _inputs(spark, data_dir)
    return server_repeat_rate(visit_rows(r, p))


def run_items_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return items_pivot(typed_items(read_raw(spark, data_dir, "pos_items")))


def run_items_user_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    r, p, i = _inputs(spark, data_dir)
    return items_user_avg(items_pivot(i), visit_rows(r, p))


def run_loyalty_category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return loyalty_category_spend(typed_items(read_raw(spark, data_dir, "pos_items")))


def run_code_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    r, p, _ = _inputs(spark, data_dir)
    return code_visits(code_by_reservation(visit_rows(r, p)))


def run_state_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_visits(read_raw(spark, data_dir, "reservations"))


def run_user_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_view(*_inputs(spark, data_dir))


def run_legacy_user_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return legacy_user_view(*_inputs(spark, data_dir))


def run_reservation_view(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the booking view and write it; returns the written table."""
    from dinerlytics.session import new_run_dir
    from dinerlytics.sources.tables import write_table

    path = write_table(reservation_view(*_inputs(spark, data_dir)), out_dir or new_run_dir(spark, "reservation_view"))
    return spark.read.parquet(path)


# Reference SQL (DuckDB dialect) over the raw exports --------------------------------

_WITH_FACT = "WITH " + VISIT_FACT_CTES

USER_AGGREGATES_SQL = _WITH_FACT + """
SELECT loyalty_user_id, count(*) AS num_of_repeats,
  min(party_size) AS min_party_size, max(party_size) AS max_party_size, avg(party_size) AS avg_party_size,
  min(cover_count) AS min_cover_count, max(cover_count) AS max_cover_count, avg(cover_count) AS avg_cover_count,
  min(discount) AS min_discount, max(discount) AS max_discount, avg(discount) AS avg_discount,
  min(spend) AS min_spend, max(spend) AS max_spend, avg(spend) AS avg_spend,
  min(elapsed_days_madeon_open) AS min_diffdays_madeon_open, max(elapsed_days_madeon_open) AS max_diffdays_madeon_open,
  avg(elapsed_days_madeon_open) AS avg_diffdays_madeon_open,
  min(elapsed_mins_rsvp_open) AS min_diffmins_rsvp_open, max(elapsed_mins_rsvp_open) AS max_diffmins_rsvp_open,
  avg(elapsed_mins_rsvp_open) AS avg_diffmins_rsvp_open,
  avg(weekday_visit) AS avg_weekday_visits, avg(weekend_visit) AS avg_weekend_visits,
  avg(breakfast_visit) AS avg_breakfast_visits, avg(lunch_visit) AS avg_lunch_visits,
  avg(dinner_visit) AS avg_dinner_visits, avg(brunch_visit) AS avg_brunch_visits,
  avg(christmas_flag) AS avg_christmas_visits, avg(newyears_flag) AS avg_newyears_visits,
  avg(valentine_flag) AS avg_valentine_visits, avg(mother_day_flag) AS avg_mothers_day_visits,
  CASE WHEN count(*) > 1 THEN 'yes' ELSE 'no' END AS has_repeated
FROM fact GROUP BY loyalty_user_id"""

FIRST_VISIT_SQL = _WITH_FACT + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY loyalty_user_id ORDER BY open_date, loyalty_reservation_id) AS rn FROM fact)
SELECT loyalty_user_id, loyalty_reservation_id, party_size AS first_party_size, pos_server_name AS first_server_name,
  pos_table AS first_table, discount AS first_discount, spend AS first_spend, open_date AS first_visit_date,
  elapsed_days_madeon_open AS first_diffdays_madeon_visit, elapsed_mins_rsvp_open AS first_diffmins_rsvp_open,
  weekday_visit AS first_weekday_visit, weekend_visit AS first_weekend_visit, breakfast_visit AS first_breakfast,
  lunch_visit AS first_lunch_visit, dinner_visit AS first_dinner_visit, brunch_visit AS first_brunch_visit,
  christmas_flag AS first_christmas_visit, newyears_flag AS first_newyears_visit,
  valentine_flag AS first_valentine_visit, mother_day_flag AS first_mother_day_flag
FROM ranked WHERE rn = 1"""

SERVER_REPEAT_RATE_SQL = _WITH_FACT + """,
ranked AS (
  SELECT pos_server_name, count(*) OVER (PARTITION BY loyalty_user_id) AS n,
         row_number() OVER (PARTITION BY loyalty_user_id ORDER BY open_s, loyalty_reservation_id) AS rn
  FROM fact)
SELECT pos_server_name, count(*) AS first_visits, count(*) FILTER (WHERE n > 1) AS returned,
  round(100.0 * count(*) FILTER (WHERE n > 1) / count(*), 2) AS return_pct
FROM ranked WHERE rn = 1 GROUP BY ALL"""

FIRST_VISIT_ALL_TIES_SQL = _WITH_FACT + """
SELECT loyalty_user_id, loyalty_reservation_id, open_date AS first_visit_date, party_size AS first_party_size,
  spend AS first_spend
FROM fact QUALIFY open_date = min(open_date) OVER (PARTITION BY loyalty_user_id)"""

LAST_VISIT_SQL = _WITH_FACT + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY loyalty_user_id
                                        ORDER BY open_date DESC, loyalty_reservation_id DESC) AS rn FROM fact)
SELECT loyalty_user_id, loyalty_reservation_id, party_size AS last_party_size, pos_server_name AS last_server_name,
  pos_table AS last_table, discount AS last_discount, spend AS last_spend, open_date AS last_visit_date,
  elapsed_days_madeon_open AS last_diffdays_madeon_visit, dinner_visit AS last_dinner_visit,
  weekend_visit AS last_weekend_visit
FROM ranked WHERE rn = 1"""

_GAPS_CTE = """,
gaps AS (
  SELECT loyalty_user_id, loyalty_reservation_id, open_date,
    CAST(row_number() OVER w AS INTEGER) AS which_visit,
    coalesce((open_s - lag(open_s) OVER w) / 86400.0, 0.0) AS days_bt_visits
  FROM fact WINDOW w AS (PARTITION BY loyalty_user_id ORDER BY open_s, loyalty_reservation_id)
)"""

VISIT_GAPS_SQL = _WITH_FACT + _GAPS_CTE + "\nSELECT * FROM gaps"

AVG_DAYS_BETWEEN_SQL = _WITH_FACT + _GAPS_CTE + """
SELECT loyalty_user_id, round(sum(round(days_bt_visits * 86400)) / (86400 * count(*)), 3) AS avg_days_bt_visits
FROM gaps GROUP BY ALL"""

AVG_GAP_EXCL_FIRST_SQL = _WITH_FACT + _GAPS_CTE + """
SELECT loyalty_user_id, CASE WHEN count(*) > 1
  THEN round(sum(round(days_bt_visits * 86400)) / (86400 * (count(*) - 1)), 3) ELSE 0.0 END AS avg_days_bt_visits
FROM gaps GROUP BY ALL"""

SAME_DAY_VISITS_SQL = _WITH_FACT + """
SELECT loyalty_user_id,
  count(*) - count(DISTINCT CAST(CAST(month_visit AS VARCHAR) || CAST(day_of_month_visit AS VARCHAR) AS BIGINT))
  AS same_day_visits
FROM fact GROUP BY ALL"""

SAME_DAY_VISITS_BY_DATE_SQL = _WITH_FACT + """
SELECT loyalty_user_id, count(*) - count(DISTINCT CAST(open_date AS DATE)) AS same_day_visits
FROM fact GROUP BY ALL"""

SERVER_DIMS_SQL = _WITH_FACT + """
SELECT loyalty_user_id, count(*) AS num_of_different_servers, max(n) AS max_same_server
FROM (SELECT loyalty_user_id, pos_server_name, count(*) AS n FROM fact GROUP BY ALL) GROUP BY ALL"""

TABLE_DIMS_SQL = _WITH_FACT + """
SELECT loyalty_user_id, count(*) AS num_of_different_tables, max(n) AS max_same_table
FROM (SELECT loyalty_user_id, pos_table, count(*) AS n FROM fact GROUP BY ALL) GROUP BY ALL"""

FAVOURITE_SERVERS_SQL = _WITH_FACT + """
SELECT loyalty_user_id, pos_server_name, visits FROM (
  SELECT loyalty_user_id, pos_server_name, count(*) AS visits FROM fact GROUP BY ALL)
QUALIFY visits = max(visits) OVER (PARTITION BY loyalty_user_id)"""

FAVOURITE_TABLES_SQL = _WITH_FACT + """
SELECT loyalty_user_id, pos_table, visits FROM (
  SELECT loyalty_user_id, pos_table, count(*) AS visits FROM fact GROUP BY ALL)
QUALIFY visits = max(visits) OVER (PARTITION BY loyalty_user_id)"""

ITEM_LINES_CTE = """
items AS (
  SELECT TRY_CAST(trim(loyalty_visit_item_id) AS BIGINT) AS loyalty_visit_item_id,
    TRY_CAST(trim(loyalty_visit_id) AS BIGINT) AS loyalty_visit_id,
    TRY_CAST(trim(loyalty_reservation_id) AS BIGINT) AS loyalty_reservation_id,
    TRY_CAST(trim(venue_id) AS BIGINT) AS venue_id, TRY_CAST(trim(parent_venue_id) AS BIGINT) AS parent_venue_id,
    item_name, item_category_name, item_subcategory_name, loyalty_category_name,
    CASE WHEN regexp_full_match(trim(amount), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(trim(amount) AS DOUBLE) END AS amount,
    CASE WHEN regexp_full_match(trim(amount_per_unit), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(trim(amount_per_unit) AS DOUBLE) END AS amount_per_unit,
    CASE WHEN regexp_full_match(trim(discount), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(trim(discount) AS DOUBLE) END AS discount,
    CASE WHEN regexp_full_match(trim(quantity), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(trim(quantity) AS DOUBLE) END AS quantity
  FROM pos_items WHERE loyalty_visit_item_id IS DISTINCT FROM 'loyalty_visit_item_id'
)"""


def _pivot_sql(category_col: str, categories, measures: dict[str, str]) -> str:
    cols = []
    for suffix, measure in measures.items():
        for c in categories:
            cols.append(
                f"coalesce(sum({measure}) FILTER (WHERE {category_col} = '{c}'), 0.0) AS {clean_name(c)}_{suffix}"
            )
    return (
        f"SELECT loyalty_reservation_id, {', '.join(cols)} FROM items WHERE loyalty_reservation_id <> 0 "
        f"AND coalesce({category_col} NOT IN ('', '{category_col}'), true) GROUP BY loyalty_reservation_id"
    )


ITEMS_PIVOT_BODY = _pivot_sql("item_category_name", ITEM_CATEGORIES, {"spend": "amount", "qty": "quantity"})
ITEMS_PIVOT_SQL = "WITH " + ITEM_LINES_CTE + "\n" + ITEMS_PIVOT_BODY
LOYALTY_CATEGORY_SPEND_SQL = (
    "WITH " + ITEM_LINES_CTE + "\n" + _pivot_sql("loyalty_category_name", LOYALTY_CATEGORIES, {"spend": "amount"})
)

ITEMS_USER_AVG_SQL = (
    _WITH_FACT
    + ","
    + ITEM_LINES_CTE
    + ",\npiv AS ("
    + ITEMS_PIVOT_BODY
    + ")\nSELECT f.loyalty_user_id, "
    + ", ".join(f"avg(p.{c}) AS avg_{c}" for c in pivot_names())
    + "\nFROM fact f JOIN piv p USING (loyalty_reservation_id) GROUP BY f.loyalty_user_id"
)

CODE_VISITS_SQL = _WITH_FACT + """,
codes AS (SELECT loyalty_user_id, CASE WHEN code_min IN ('Anniversary', 'Birthday') THEN code_min ELSE 'Other' END AS code FROM fact)
SELECT loyalty_user_id, count(*) FILTER (WHERE code = 'Anniversary') AS Anniversary_visits,
  count(*) FILTER (WHERE code = 'Birthday') AS Birthday_visits, count(*) FILTER (WHERE code = 'Other') AS Other_visits
FROM codes GROUP BY ALL"""

STATE_VISITS_SQL = """
SELECT loyalty_user_id, count(*) FILTER (WHERE state = 'Cancelled') AS Cancelled_visits,
  count(*) FILTER (WHERE state = 'No Show') AS No_Show_visits
FROM reservations WHERE ordinal = 1 AND state IN ('Cancelled', 'No Show') GROUP BY ALL"""

RESERVATION_VIEW_CTES = (
    VISIT_FACT_CTES
    + _GAPS_CTE
    + ","
    + ITEM_LINES_CTE
    + ",\npiv AS ("
    + ITEMS_PIVOT_BODY
    + """),
uv AS (SELECT loyalty_user_id, CASE WHEN count(*) > 1 THEN 'yes' ELSE 'no' END AS has_repeated FROM fact
       WHERE loyalty_user_id IN (SELECT f.loyalty_user_id FROM fact f JOIN piv USING (loyalty_reservation_id))
       GROUP BY ALL),
rv AS (
SELECT f.* EXCLUDE (open_s, code_min),
  CASE WHEN f.code_min IN ('Anniversary', 'Birthday') THEN f.code_min ELSE 'Other' END AS code,
  p.* EXCLUDE (loyalty_reservation_id), g.which_visit, g.days_bt_visits, uv.has_repeated
FROM fact f JOIN piv p USING (loyalty_reservation_id)
JOIN gaps g ON g.loyalty_reservation_id = f.loyalty_reservation_id AND g.loyalty_user_id = f.loyalty_user_id
LEFT JOIN uv ON uv.loyalty_user_id = f.loyalty_user_id
JOIN (SELECT loyalty_reservation_id, loyalty_user_id, min(ordinal) AS ordinal FROM reservations GROUP BY ALL) o
  ON o.loyalty_reservation_id = f.loyalty_reservation_id AND o.loyalty_user_id = f.loyalty_user_id
QUALIFY row_number() OVER (PARTITION BY f.loyalty_reservation_id ORDER BY o.ordinal NULLS LAST, f.loyalty_user_id) = 1)"""
)

RESERVATION_VIEW_SQL = "WITH " + RESERVATION_VIEW_CTES + "\nSELECT * FROM rv"
