"""Exploration of the raw exports: profiles, null counts, frequencies and
totals used to understand and check the data before building the views.

Booking-side counts use current records (ordinal 1); ticket-side counts keep
ordinal-1 rows and rows without an ordinal.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerlytics.operators.profile import column_profile, duplicate_rows, labelled_bins, null_counts, numeric_summary
from dinerlytics.operators.reports import pct, positions
from dinerlytics.sources.tables import read_raw, typed_items, typed_pos
from dinerlytics.plans.guests import ITEM_LINES_CTE

RAW_TABLES = ("reservations", "pos", "pos_items")
# Columns of the distribution report: texts by value, numbers by bins of a width.
REPORT_TEXTS = {
    "reservations": ("code", "state", "server_name", "table_name"),
    "pos": ("server_name", "table_name"),
    "pos_items": ("item_name", "item_category_name", "item_subcategory_name", "loyalty_category_name"),
}
REPORT_NUMBERS = {
    "reservations": {"party_size": 1},
    "pos": {"cover_count": 1, "spend": 10, "discount": 10},
    "pos_items": {"quantity": 1, "amount": 10, "amount_per_unit": 10},
}
# Left-closed party-size bin starts; the last bin is open.
PARTY_BREAKS = (1, 3, 5, 7, 11)
# Bookings above this count mark an account as a house or error account.
HEAVY_ACCOUNT_THRESHOLD = 1000
# Left-closed lead-time bin starts in whole days between booking and the
# reserved date (same day, 1-2, 3-6 days, 1-2 weeks, 2-4 weeks, 1-2 months, more).
LEAD_DAY_BREAKS = (0, 1, 3, 7, 14, 30, 60)


def current_bookings(reservations: DataFrame) -> DataFrame:
    """Current booking records (ordinal 1)."""
    return reservations.filter(F.col("ordinal") == 1)


def current_tickets(pos: DataFrame) -> DataFrame:
    """Ticket rows with ordinal 1 or no ordinal (earlier versions dropped)."""
    return pos.filter(F.col("ordinal").isNull() | (F.col("ordinal") == 1))


def code_counts(reservations: DataFrame) -> DataFrame:
    return current_bookings(reservations).groupBy("code").agg(F.count(F.lit(1)).alias("n"))


def state_counts(reservations: DataFrame) -> DataFrame:
    return current_bookings(reservations).groupBy("state").agg(F.count(F.lit(1)).alias("n"))


def heavy_accounts(reservations: DataFrame, threshold: int = HEAVY_ACCOUNT_THRESHOLD) -> DataFrame:
    """Bookings per account with a flag for implausibly many."""
    t = current_bookings(reservations).groupBy("loyalty_user_id").agg(F.count(F.lit(1)).alias("visits"))
    return t.withColumn("suspect", F.col("visits") > threshold)


def party_size_histogram(reservations: DataFrame) -> DataFrame:
    return current_bookings(reservations).groupBy("party_size").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "party_size")


def distributions(df: DataFrame, table_name: str, texts, widths: dict[str, float]) -> DataFrame:
    """Rows per value of text columns and per bin of number columns.

    A bin starts at the largest multiple of its column's width not above the
    number. Missing and empty texts are values of their own. The table is read
    once for all columns.
    """
    def cell(column: str, value=F.lit(None), bin_start=F.lit(None)):
        return F.struct(
            F.lit(column).alias("column_name"), value.cast("string").alias("value"), bin_start.cast("double").alias("bin_start")
        )

    cells = [cell(c, value=F.col(c)) for c in texts]
    cells += [cell(c, bin_start=F.floor(F.col(c) / width) * width) for c, width in widths.items()]
    counts = df.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*")
    counts = counts.groupBy("column_name", "value", "bin_start").agg(F.count(F.lit(1)).alias("n"))
    percent = F.lit(100.0) * F.col("n") / df.select(F.count(F.lit(1))).scalar()
    return counts.select(F.lit(table_name).alias("table_name"), "column_name", "value", "bin_start", "n", percent.alias("percent"))


def distribution_report(tables: dict[str, DataFrame]) -> DataFrame:
    """:func:`distributions` of the exports' columns in one sorted listing, each column's most frequent values first."""
    parts = [distributions(df, name, REPORT_TEXTS[name], REPORT_NUMBERS[name]) for name, df in tables.items()]
    order = [F.desc("n"), F.asc_nulls_last("value"), F.asc_nulls_last("bin_start")]
    ranked = positions(reduce(DataFrame.unionByName, parts), ["table_name", "column_name"], order)
    listed = ranked.select("table_name", "column_name", "position", "value", "bin_start", "n", "percent")
    return listed.orderBy("table_name", "column_name", "position")


def party_bins(reservations: DataFrame, breaks=PARTY_BREAKS) -> DataFrame:
    b = labelled_bins(F.col("party_size"), breaks)
    return current_bookings(reservations).groupBy(b.alias("label")).agg(F.count(F.lit(1)).alias("n"))


def server_totals(pos: DataFrame) -> DataFrame:
    return current_tickets(pos).groupBy("server_name").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_distinct("server_id").alias("server_ids"),
        F.sum("spend").alias("total_sold"),
    ).orderBy(F.desc_nulls_last("total_sold"), "server_name")


def booked_server_totals(reservations: DataFrame) -> DataFrame:
    return current_bookings(reservations).groupBy("server_name").agg(
        F.count(F.lit(1)).alias("cnt"), F.avg("party_size").alias("mean_party")
    ).orderBy(F.desc("cnt"), "server_name")


def category_totals(items: DataFrame) -> DataFrame:
    return items.groupBy("item_category_name", "item_subcategory_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("qty"),
        F.sum("amount").alias("amount"),
        F.count(F.when(F.col("amount").isNull(), 1)).alias("unparsed"),
    )


def quantity_totals(items: DataFrame) -> DataFrame:
    return items.groupBy("quantity").agg(F.count(F.lit(1)).alias("cnt"), F.sum("amount").alias("amount"))


def spend_by_covers(pos: DataFrame, divisor: float = 4.0) -> DataFrame:
    """Spend per cover count; per_person uses a fixed divisor, per_cover the cover count."""
    t = current_tickets(pos).groupBy("cover_count").agg(
        F.sum("spend").alias("total_sold"), F.avg("spend").alias("mean_spend")
    )
    return t.withColumns(
        {
            "per_person": F.col("mean_spend") / F.lit(divisor),
            "per_cover": F.when(F.col("cover_count") != 0, F.col("mean_spend") / F.col("cover_count")),
        }
    )


def distinct_tables(reservations: DataFrame) -> DataFrame:
    return current_bookings(reservations).agg(
        F.count_distinct("table_name").alias("cnt"), F.avg("party_size").alias("mean_party")
    )


def server_id_name_counts(pos: DataFrame) -> DataFrame:
    return current_tickets(pos).groupBy("server_id", "server_name").agg(F.count(F.lit(1)).alias("n"))


def venue_counts(items: DataFrame) -> DataFrame:
    return items.groupBy("venue_id", "parent_venue_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("loyalty_visit_id").alias("tickets")
    )


def no_show_by_lead_time(reservations: DataFrame, breaks=LEAD_DAY_BREAKS) -> DataFrame:
    """Current bookings per lead-time bin with their no-show and cancellation counts and percents.

    Lead time is the whole number of days from making the booking to the
    reserved date; a negative or missing lead time falls in bin 'other'. One
    aggregation with partial counts before the exchange; the output has one
    row per bin.
    """
    lead = F.floor((F.col("reservation_date") - F.col("made_on")) / F.lit(86400))
    counts = current_bookings(reservations).groupBy(labelled_bins(lead, breaks).alias("lead_days")).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count(F.when(F.col("state") == "No Show", 1)).alias("no_shows"),
        F.count(F.when(F.col("state") == "Cancelled", 1)).alias("cancelled"),
    )
    return counts.withColumns(
        {
            "no_show_pct": pct(F.col("no_shows"), F.col("bookings")),
            "cancelled_pct": pct(F.col("cancelled"), F.col("bookings")),
        }
    )


def ordinal_filter(pos: DataFrame) -> DataFrame:
    """Current ticket rows with all their columns, times as timestamps."""
    return typed_pos(current_tickets(pos))


# Jobs over a folder of raw exports -------------------------------------------------


def _raw(spark, d, name):
    return read_raw(spark, d, name)


def run_column_profile(spark: SparkSession, data_dir: str, tables=RAW_TABLES) -> DataFrame:
    return reduce(DataFrame.unionByName, [column_profile(_raw(spark, data_dir, t), t) for t in tables])


def run_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reduce(DataFrame.unionByName, [null_counts(_raw(spark, data_dir, t), t) for t in RAW_TABLES])


def run_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reduce(DataFrame.unionByName, [duplicate_rows(_raw(spark, data_dir, t), t) for t in RAW_TABLES])


def run_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    r = current_bookings(_raw(spark, data_dir, "reservations"))
    p = current_tickets(_raw(spark, data_dir, "pos"))
    parts = [numeric_summary(r, "reservations", "party_size")] + [
        numeric_summary(p, "pos", c) for c in ("cover_count", "discount", "spend")
    ]
    return reduce(DataFrame.unionByName, parts)


def run_code_counts(spark, data_dir):
    return code_counts(_raw(spark, data_dir, "reservations"))


def run_state_counts(spark, data_dir):
    return state_counts(_raw(spark, data_dir, "reservations"))


def run_heavy_accounts(spark, data_dir):
    return heavy_accounts(_raw(spark, data_dir, "reservations"))


def run_party_size_histogram(spark, data_dir):
    return party_size_histogram(_raw(spark, data_dir, "reservations"))


def run_party_bins(spark, data_dir):
    return party_bins(_raw(spark, data_dir, "reservations"))


def run_server_totals(spark, data_dir):
    return server_totals(_raw(spark, data_dir, "pos"))


def run_booked_server_totals(spark, data_dir):
    return booked_server_totals(_raw(spark, data_dir, "reservations"))


def run_category_totals(spark, data_dir):
    return category_totals(typed_items(_raw(spark, data_dir, "pos_items")))


def run_quantity_totals(spark, data_dir):
    return quantity_totals(typed_items(_raw(spark, data_dir, "pos_items")))


def run_spend_by_covers(spark, data_dir):
    return spend_by_covers(_raw(spark, data_dir, "pos"))


def run_distinct_tables(spark, data_dir):
    return distinct_tables(_raw(spark, data_dir, "reservations"))


def run_server_id_name_counts(spark, data_dir):
    return server_id_name_counts(_raw(spark, data_dir, "pos"))


def run_venue_counts(spark, data_dir):
    return venue_counts(typed_items(_raw(spark, data_dir, "pos_items")))


def run_no_show_by_lead_time(spark, data_dir):
    return no_show_by_lead_time(_raw(spark, data_dir, "reservations"))


def run_ordinal_filter(spark, data_dir):
    return ordinal_filter(_raw(spark, data_dir, "pos"))


def run_distribution_report(spark, data_dir):
    tables = {name: read_raw(spark, data_dir, name) for name in RAW_TABLES}
    return distribution_report(tables | {"pos_items": typed_items(tables["pos_items"])})


# Reference SQL (DuckDB dialect) over the raw exports --------------------------------

_CUR_R = "(SELECT * FROM reservations WHERE ordinal = 1)"
_CUR_P = "(SELECT * FROM pos WHERE ordinal IS NULL OR ordinal = 1)"
_ITEMS = "WITH " + ITEM_LINES_CTE

CODE_COUNTS_SQL = f"SELECT code, count(*) AS n FROM {_CUR_R} GROUP BY code"
STATE_COUNTS_SQL = f"SELECT state, count(*) AS n FROM {_CUR_R} GROUP BY state"
HEAVY_ACCOUNTS_SQL = f"""
SELECT loyalty_user_id, count(*) AS visits, count(*) > 1000 AS suspect FROM {_CUR_R} GROUP BY loyalty_user_id"""
PARTY_SIZE_HISTOGRAM_SQL = f"SELECT party_size, count(*) AS n FROM {_CUR_R} GROUP BY party_size"
PARTY_BINS_SQL = f"""
SELECT CASE WHEN party_size IS NULL OR party_size < 1 THEN 'other' WHEN party_size < 3 THEN '1-2'
            WHEN party_size < 5 THEN '3-4' WHEN party_size < 7 THEN '5-6' WHEN party_size < 11 THEN '7-10'
            ELSE '11+' END AS label, count(*) AS n
FROM {_CUR_R} GROUP BY ALL"""
SERVER_TOTALS_SQL = f"""
SELECT server_name, count(*) AS tickets, count(DISTINCT server_id) AS server_ids, sum(spend) AS total_sold
FROM {_CUR_P} GROUP BY server_name"""
BOOKED_SERVER_TOTALS_SQL = f"""
SELECT server_name, count(*) AS cnt, avg(party_size) AS mean_party FROM {_CUR_R} GROUP BY server_name"""
CATEGORY_TOTALS_SQL = _ITEMS + """
SELECT item_category_name, item_subcategory_name, count(*) AS lines, sum(quantity) AS qty, sum(amount) AS amount,
  count(*) FILTER (WHERE amount IS NULL) AS unparsed FROM items GROUP BY ALL"""
QUANTITY_TOTALS_SQL = _ITEMS + "\nSELECT quantity, count(*) AS cnt, sum(amount) AS amount FROM items GROUP BY ALL"
SPEND_BY_COVERS_SQL = f"""
SELECT cover_count, sum(spend) AS total_sold, avg(spend) AS mean_spend, avg(spend) / 4 AS per_person,
  CASE WHEN cover_count <> 0 THEN avg(spend) / cover_count END AS per_cover
FROM {_CUR_P} GROUP BY cover_count"""
DISTINCT_TABLES_SQL = f"SELECT count(DISTINCT table_name) AS cnt, avg(party_size) AS mean_party FROM {_CUR_R}"
SERVER_ID_NAME_COUNTS_SQL = f"SELECT server_id, server_name, count(*) AS n FROM {_CUR_P} GROUP BY ALL"
VENUE_COUNTS_SQL = _ITEMS + """
SELECT venue_id, parent_venue_id, count(*) AS n, count(DISTINCT loyalty_visit_id) AS tickets FROM items GROUP BY ALL"""
ORDINAL_FILTER_SQL = f"""
SELECT * REPLACE (make_timestamp(open_date * 1000000) AS open_date, make_timestamp(visit_date * 1000000) AS visit_date,
  make_timestamp(created_on_utc * 1000000) AS created_on_utc, make_timestamp(modified_on_utc * 1000000) AS modified_on_utc)
FROM {_CUR_P}"""
NO_SHOW_BY_LEAD_TIME_SQL = f"""
SELECT CASE WHEN d IS NULL OR d < 0 THEN 'other' WHEN d < 1 THEN '0-0' WHEN d < 3 THEN '1-2' WHEN d < 7 THEN '3-6'
            WHEN d < 14 THEN '7-13' WHEN d < 30 THEN '14-29' WHEN d < 60 THEN '30-59' ELSE '60+' END AS lead_days,
  count(*) AS bookings, count(*) FILTER (WHERE state = 'No Show') AS no_shows,
  count(*) FILTER (WHERE state = 'Cancelled') AS cancelled,
  round(100.0 * count(*) FILTER (WHERE state = 'No Show') / count(*), 2) AS no_show_pct,
  round(100.0 * count(*) FILTER (WHERE state = 'Cancelled') / count(*), 2) AS cancelled_pct
FROM (SELECT *, floor((reservation_date - made_on) / 86400) AS d FROM {_CUR_R}) GROUP BY 1"""

NUMERIC_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count({c}) AS n, CAST(min({c}) AS DOUBLE) AS min,
  quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median, avg({c}) AS mean,
  quantile_cont({c}, 0.75) AS q3, CAST(max({c}) AS DOUBLE) AS max FROM {src}"""
    for t, c, src in [
        ("reservations", "party_size", _CUR_R),
        ("pos", "cover_count", _CUR_P),
        ("pos", "discount", _CUR_P),
        ("pos", "spend", _CUR_P),
    ]
)

DUPLICATE_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
  (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeats"""
    for t in RAW_TABLES
)


def _null_counts_sql() -> str:
    from dinerlytics.sources.tables import SCHEMAS

    parts = []
    for t in RAW_TABLES:
        cols = SCHEMAS[t].fieldNames()
        for c in cols:
            parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM {t}")
        total = " + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in cols)
        parts.append(f"SELECT '{t}', '*', {total} FROM {t}")
    return "\nUNION ALL ".join(parts)


NULL_COUNTS_SQL = _null_counts_sql()

_COUNTED_CELLS = [
    f"SELECT '{table}' AS table_name, '{c}' AS column_name, {value} AS value, {start} AS bin_start, count(*) AS n, "
    f"100.0 * count(*) / (SELECT count(*) FROM {source}) AS percent FROM {source} GROUP BY ALL"
    for table, source in (("reservations", "reservations"), ("pos", "pos"), ("pos_items", "items"))
    for c, value, start in [(c, c, "CAST(NULL AS DOUBLE)") for c in REPORT_TEXTS[table]]
    + [(c, "CAST(NULL AS VARCHAR)", f"CAST(floor({c} / {w}) * {w} AS DOUBLE)") for c, w in REPORT_NUMBERS[table].items()]
]
DISTRIBUTION_REPORT_SQL = "WITH " + ITEM_LINES_CTE + ", cells AS (" + " UNION ALL ".join(_COUNTED_CELLS) + """)
SELECT table_name, column_name, row_number() OVER (PARTITION BY table_name, column_name
    ORDER BY n DESC, value NULLS LAST, bin_start NULLS LAST) AS position, value, bin_start, n, percent
FROM cells ORDER BY table_name, column_name, position"""
