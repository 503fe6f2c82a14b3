"""Segmentation report: repeat versus first-time guests on the booking view.

Every report table is an aggregation of the labelled booking view; the
numbers behind each chart are built, not the charts. Group tables are tiny,
so shares of totals are windows over the aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dinerlytics.functions.time import day_order
from dinerlytics.operators.reports import (
    box_stats,
    count_ratio,
    null_safe_join,
    pct,
    percentile_of,
    share_of_total,
    top_n_ties,
)
from dinerlytics.operators.smooth import local_parabola
from dinerlytics.plans.guests import ITEM_CATEGORIES, reservation_view
from dinerlytics.functions.text import clean_name
from dinerlytics.session import checkpointed
from dinerlytics.sources.tables import read_raw, typed_items
from dinerlytics.plans.guests import RESERVATION_VIEW_CTES

REPEAT = "has_repeated"
OUTSIDE_TOP = "Outside Top 20"
# Categories left out of the category spend boxes (too few orders).
RARE_CATEGORIES = ("Events", "Reserve Wine")


def segment_labels(view: DataFrame) -> DataFrame:
    """Booking view plus report labels: week part, time of day, discount flag,
    discount share, holiday name and positive discount amount."""
    return view.withColumns(
        {
            "time_of_week": F.when(F.col("weekday_visit") == 1, "Weekday").otherwise("Weekend"),
            "time_of_day": F.when(F.col("brunch_visit") == 1, "Brunch")
            .when(F.col("dinner_visit") == 1, "Dinner")
            .otherwise("Lunch"),
            "discount_flag": F.when(F.col("discount") != 0, "Yes").otherwise("No"),
            "discount_per": F.when(F.col("spend") == 0, F.lit(0.0)).otherwise(-F.col("discount") / F.col("spend")),
            "holiday": F.when(F.col("christmas_flag") == 1, "Christmas")
            .when(F.col("newyears_flag") == 1, "NewYears")
            .when(F.col("valentine_flag") == 1, "ValentineDay")
            .when(F.col("mother_day_flag") == 1, "MothersDay")
            .otherwise("NotHoliday"),
            "discount_amt": -F.col("discount"),
        }
    )


LABEL_COLUMNS = [
    "loyalty_reservation_id",
    REPEAT,
    "time_of_week",
    "time_of_day",
    "discount_flag",
    "discount_per",
    "holiday",
    "discount_amt",
]


def party_bin(col: str = "party_size") -> tuple:
    """Party size as text up to 10, '>10' above; and its sort order (11 for '>10')."""
    p = F.col(col)
    label = F.when(p > 10, F.lit(">10")).otherwise(p.cast("string"))
    order = F.when(p > 10, F.lit(11)).otherwise(p)
    return label, order


def repeat_totals(lv: DataFrame) -> DataFrame:
    """Visits and revenue per repeat group with percent of all visits and revenue."""
    t = lv.groupBy(REPEAT).agg(F.count(F.lit(1)).alias("n"), F.sum("spend").alias("ttl_spend"))
    t = share_of_total(t, "n", "per_trx")
    return share_of_total(t, "ttl_spend", "per_spend")


def total_labels(totals: DataFrame) -> DataFrame:
    """Chart label text: counts with thousands separators, percents with two decimals."""
    return totals.select(
        REPEAT,
        F.format_number(F.col("n"), 0).alias("n_label"),
        F.format_string("%.2f%%", F.col("per_trx")).alias("trx_label"),
        F.format_number(F.round(F.col("ttl_spend"), 0), 0).alias("spend_label"),
    )


def repeat_by(lv: DataFrame, x: str) -> DataFrame:
    """Bookings per (x, repeat group) and the ratio within x."""
    return count_ratio(lv, x, REPEAT).select(x, REPEAT, "n", "ratio")


def repeat_by_weekday(lv: DataFrame) -> DataFrame:
    out = count_ratio(lv, "day_visit", REPEAT)
    return out.select("day_visit", day_order(F.col("day_visit")).alias("day_order"), REPEAT, "n", "ratio")


def zero_spend_discounts(lv: DataFrame) -> DataFrame:
    """Zero-spend visits as percent of discounted visits, and their discount as
    percent of all discount, per repeat group (one aggregation pass)."""
    zero = F.col("spend") == 0
    disc = F.col("discount_flag") == "Yes"
    t = lv.groupBy(REPEAT).agg(
        F.count(F.when(zero, 1)).alias("zero_spend_cnt"),
        F.sum(F.when(zero, F.col("discount_amt"))).alias("zero_discount_amt"),
        F.count(F.when(disc, 1)).alias("cnt_discounts"),
        F.sum(F.when(disc, F.col("discount_amt"))).alias("ttl_discount_amt"),
    )
    t = t.filter((F.col("zero_spend_cnt") > 0) & (F.col("cnt_discounts") > 0))
    return t.withColumns(
        {
            "per_trx": pct(F.col("zero_spend_cnt"), F.col("cnt_discounts")),
            "per_amt": pct(F.col("zero_discount_amt"), F.col("ttl_discount_amt")),
        }
    )


def discount_by_visit_no(lv: DataFrame) -> DataFrame:
    """Count, total and mean discount per (visit number, repeat group)."""
    t = lv.groupBy("which_visit", REPEAT).agg(
        F.count(F.lit(1)).alias("n"), F.sum("discount_amt").alias("ttl_discount")
    )
    return t.withColumn("avg_discount", F.col("ttl_discount") / F.col("n"))


def return_counts(lv: DataFrame) -> DataFrame:
    """Bookings per visit number from the second on, past the tenth pooled."""
    w = F.col("which_visit")
    t = (
        lv.filter(w > 1)
        .groupBy(
            F.when(w > 10, F.lit(">10")).otherwise(w.cast("string")).alias("bin"),
            F.when(w > 10, F.lit(11)).otherwise(w).alias("bin_order"),
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return share_of_total(t, "n", "per_trx", total="total").select("bin", "bin_order", "n", "total", "per_trx")


def spend_by_visit_no(lv: DataFrame, p: float = 0.95, max_visit: int = 10) -> DataFrame:
    """Mean and sample sd of spend per visit number for repeat guests,
    trimmed at the p-th spend percentile of all bookings."""
    cap = percentile_of(lv, "spend", p)
    kept = lv.filter(
        (F.col("spend") > 0) & (F.col("spend") <= cap) & (F.col(REPEAT) == "yes") & (F.col("which_visit") <= max_visit)
    )
    return kept.groupBy("which_visit").agg(
        F.avg("spend").alias("avg_spend"), F.stddev_samp("spend").alias("sd_spend"), F.count(F.lit(1)).alias("n")
    )


def party_share(lv: DataFrame) -> DataFrame:
    """Percent of each repeat group's visits by party size, above ten pooled."""
    label, order = party_bin()
    t = lv.groupBy(REPEAT, label.alias("bin"), order.alias("bin_order")).agg(F.count(F.lit(1)).alias("n"))
    t = share_of_total(t, "n", "per_ttl", by=[REPEAT], total="total")
    return t.select(REPEAT, "bin", "bin_order", "n", "total", "per_ttl")


def party_revenue_share(lv: DataFrame) -> DataFrame:
    """Percent of each repeat group's revenue by party size, above ten pooled."""
    label, _ = party_bin()
    t = lv.groupBy(REPEAT, label.alias("bin")).agg(F.sum("spend").alias("revenue"))
    t = share_of_total(t, "revenue", "per_revenue", by=[REPEAT], total="ttl_revenue")
    return t.select(REPEAT, "bin", "revenue", "ttl_revenue", "per_revenue")


def category_order_rate(lv: DataFrame, categories=ITEM_CATEGORIES) -> DataFrame:
    """Percent of each repeat group's visits that ordered each item category.

    Aggregated wide in one pass, then unpivoted: the booking rows are never
    multiplied by the number of categories.
    """
    names = [f"{clean_name(c)}_spend" for c in categories]
    wide = lv.groupBy(REPEAT).agg(
        F.count(F.lit(1)).alias("ttl_trx"), *[F.count(F.when(F.col(c) != 0, 1)).alias(c) for c in names]
    )
    long = wide.unpivot([REPEAT, "ttl_trx"], names, "variable", "cat_trx")
    return long.select(
        "variable", REPEAT, "ttl_trx", "cat_trx", pct(F.col("cat_trx"), F.col("ttl_trx")).alias("per_cat")
    )


def server_measures(lv: DataFrame, max_party: int = 10) -> DataFrame:
    """Revenue, discount, party, check and share measures of every server; shares are of all servers."""
    rows = lv.filter(F.col("party_size") <= max_party)
    t = rows.groupBy("pos_server_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("spend").alias("revenue"),
        F.sum("discount_amt").alias("ttl_discount"),
        F.count(F.when(F.col("discount_flag") == "Yes", 1)).alias("num_discount"),
        F.round(F.avg("party_size"), 2).alias("ave_party"),
        F.round(F.stddev_samp("party_size"), 2).alias("sd_party"),
        F.count(F.when(F.col("time_of_week") == "Weekend", 1)).alias("_weekend"),
        F.count(F.when(F.col("time_of_day") == "Dinner", 1)).alias("_dinner"),
    )
    t = t.withColumns(
        {
            "ave_check": F.col("revenue") / F.col("n"),
            "ave_discount": F.round(F.try_divide(F.col("ttl_discount"), F.col("num_discount")), 2),
        }
    )
    t = share_of_total(t, "n", "per_trx")
    t = share_of_total(t, "revenue", "per_revenue")
    return t.withColumns(
        {
            "per_discount": pct(F.col("num_discount"), F.col("n")),
            "diff": F.col("per_revenue") - F.col("per_trx"),
            "per_weekends": pct(F.col("_weekend"), F.col("n")),
            "per_dinner": pct(F.col("_dinner"), F.col("n")),
        }
    )


def server_scorecard(lv: DataFrame, n: int = 20, max_party: int = 10) -> DataFrame:
    """The measures of the top-n servers by share of visits (ties kept)."""
    return top_n_ties(server_measures(lv, max_party), "per_trx", n).select(
        "pos_server_name",
        "n",
        "revenue",
        "ttl_discount",
        "num_discount",
        "ave_party",
        "sd_party",
        "ave_check",
        "ave_discount",
        "per_trx",
        "per_revenue",
        "per_discount",
        "diff",
        "per_weekends",
        "per_dinner",
    )


def server_repeat_split(lv: DataFrame, scorecard: DataFrame, max_party: int = 10) -> DataFrame:
    """Visits and revenue of the scorecard's servers per repeat group."""
    rows = null_safe_join(
        lv.filter(F.col("party_size") <= max_party), scorecard.select("pos_server_name"), ["pos_server_name"],
        "left_semi",
    )
    return rows.groupBy("pos_server_name", REPEAT).agg(
        F.count(F.lit(1)).alias("n"), F.sum("spend").alias("revenue")
    )


def server_share_long(scorecard: DataFrame) -> DataFrame:
    """Scorecard percent of visits and of revenue, one row per server and measure."""
    return scorecard.unpivot(["pos_server_name"], ["per_trx", "per_revenue"], "variable", "value")


def server_trend(scorecard: DataFrame, xs=("ave_party", "per_dinner", "per_weekends"), y: str = "diff") -> DataFrame:
    """Least-squares line of ``y`` on each explanatory measure over the scorecard; null where the measure is constant."""
    long = scorecard.unpivot(["pos_server_name", y], list(xs), "x", "xv").filter(
        F.col("xv").isNotNull() & F.col(y).isNotNull()
    )
    xv, yv = F.col("xv"), F.col(y)
    moments = long.groupBy("x").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(xv).alias("mean_x"),
        F.avg(yv).alias("mean_y"),
        F.covar_pop(yv, xv).alias("covariance"),
        # A constant measure has no spread at all, not the rounding error of its variance.
        F.when(F.min(xv) < F.max(xv), F.var_pop(xv)).alias("spread_x"),
        F.when(F.min(yv) < F.max(yv), F.var_pop(yv)).alias("spread_y"),
    )
    slope, corr = F.col("covariance") / F.col("spread_x"), F.col("covariance") / F.sqrt(F.col("spread_x") * F.col("spread_y"))
    return moments.select(
        "x", "n", slope.alias("slope"), (F.col("mean_y") - slope * F.col("mean_x")).alias("intercept"), F.pow(corr, 2).alias("r2"), corr.alias("corr")
    )


def server_trend_curve(lv: DataFrame, measures=("ave_party", "per_dinner", "per_weekends"), share: float = 0.75) -> DataFrame:
    """Smooth curve of each measure over the servers' percent of revenue minus percent of visits.

    See :func:`dinerlytics.operators.smooth.local_parabola`; a server counts by its visits.
    """
    everything = Window.partitionBy()
    difference = F.try_divide(100.0 * F.col("revenue"), F.sum("revenue").over(everything)) - 100.0 * F.col("n") / F.sum("n").over(everything)
    servers = server_measures(lv).select("pos_server_name", difference.alias("x"), "n", *[F.col(m).cast("double") for m in measures])
    heights = local_parabola(servers, "x", list(measures), "n", share)
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("y"), F.get("curves", i).alias("curve")) for i, m in enumerate(measures)])
    return heights.select("pos_server_name", "x", F.explode(pairs).alias("p")).select("pos_server_name", "p.measure", "x", "p.y", "p.curve")


def top_tables(lv: DataFrame, n: int = 20) -> DataFrame:
    """The n tables with most visits (ties kept), with visit and revenue percents."""
    t = lv.groupBy("pos_table").agg(F.count(F.lit(1)).alias("tbl_trx"), F.sum("spend").alias("tbl_revenue"))
    t = share_of_total(t, "tbl_trx", "per_trx")
    t = share_of_total(t, "tbl_revenue", "per_revenue")
    return top_n_ties(t, "per_trx", n)


def table_share(lv: DataFrame, tops: DataFrame, max_party: int = 10) -> DataFrame:
    """Per repeat group, percent of visits at each top table, others pooled."""
    rows = lv.filter((F.col("spend") > 0) & (F.col("party_size") <= max_party))
    marked = null_safe_join(rows, tops.select("pos_table", F.lit(True).alias("_top")), ["pos_table"], "left")
    binned = marked.withColumn(
        "bin", F.when(F.col("_top"), F.col("pos_table")).otherwise(F.lit(OUTSIDE_TOP))
    )
    t = binned.groupBy(REPEAT, "bin").agg(F.count(F.lit(1)).alias("trx_table"))
    return share_of_total(t, "trx_table", "per_trx", by=[REPEAT], total="ttl_trx").select(
        REPEAT, "bin", "trx_table", "ttl_trx", "per_trx"
    )


# Box statistics ------------------------------------------------------------------


def _spend_box(lv: DataFrame, population: DataFrame, by: list[str]) -> DataFrame:
    return box_stats(population.filter(F.col("spend") > 0), "spend", by, cap=percentile_of(lv, "spend"))


def box_spend_by(lv: DataFrame, x: str) -> DataFrame:
    """Spend boxes per (x, repeat group); spend > 0, capped at p95 of all spend."""
    return _spend_box(lv, lv, [x, REPEAT])


def box_spend_by_party(lv: DataFrame) -> DataFrame:
    label, _ = party_bin()
    return _spend_box(lv, lv.withColumn("bin", label), ["bin", REPEAT])


def box_spend_by_server(lv: DataFrame, scorecard: DataFrame, max_party: int = 10) -> DataFrame:
    pop = null_safe_join(
        lv.filter(F.col("party_size") <= max_party), scorecard.select("pos_server_name"), ["pos_server_name"],
        "left_semi",
    )
    return _spend_box(lv, pop, ["pos_server_name", REPEAT])


def box_discount(lv: DataFrame) -> DataFrame:
    pop = lv.filter(F.col("discount_flag") == "Yes")
    return box_stats(pop, "discount_amt", [REPEAT], cap=percentile_of(pop, "discount_amt"))


def box_discount_pct(lv: DataFrame) -> DataFrame:
    pop = lv.filter((F.col("discount_per") > 0) & (F.col("discount_per") <= 1))
    return box_stats(pop, "discount_per", [REPEAT], cap=None, lo=None)


def box_days_between(lv: DataFrame) -> DataFrame:
    pop = lv.filter((F.col(REPEAT) == "yes") & (F.col("which_visit") > 1)).withColumn("group", F.lit("all"))
    return box_stats(pop, "days_bt_visits", ["group"], cap=percentile_of(pop, "days_bt_visits"))


def box_category_spend(lv: DataFrame, categories=ITEM_CATEGORIES) -> DataFrame:
    names = [f"{clean_name(c)}_spend" for c in categories]
    long = lv.unpivot([REPEAT], names, "variable", "value")
    skip = [f"{clean_name(c)}_spend" for c in RARE_CATEGORIES]
    pop = long.filter((F.col("value") > 0) & ~F.col("variable").isin(*skip))
    return box_stats(pop, "value", ["variable", REPEAT], cap=percentile_of(long, "value"))


# Jobs over a folder of raw exports -------------------------------------------------


def labelled_view(spark: SparkSession, data_dir: str) -> DataFrame:
    view = reservation_view(
        read_raw(spark, data_dir, "reservations"),
        read_raw(spark, data_dir, "pos"),
        typed_items(read_raw(spark, data_dir, "pos_items")),
    )
    return segment_labels(view)


def run_segment_labels(spark, data_dir):
    return labelled_view(spark, data_dir).select(*LABEL_COLUMNS)


def run_repeat_totals(spark, data_dir):
    return repeat_totals(labelled_view(spark, data_dir))


def run_total_labels(spark, data_dir):
    return total_labels(repeat_totals(labelled_view(spark, data_dir)))


def run_repeat_by_weekday(spark, data_dir):
    return repeat_by_weekday(labelled_view(spark, data_dir))


def run_repeat_by_week_part(spark, data_dir):
    return repeat_by(labelled_view(spark, data_dir), "time_of_week")


def run_repeat_by_daypart(spark, data_dir):
    return repeat_by(labelled_view(spark, data_dir), "time_of_day")


def run_repeat_by_happy_hour(spark, data_dir):
    return repeat_by(labelled_view(spark, data_dir), "happy_hour_visit")


def run_repeat_by_holiday(spark, data_dir):
    return repeat_by(labelled_view(spark, data_dir), "holiday")


def run_repeat_by_code(spark, data_dir):
    return repeat_by(labelled_view(spark, data_dir), "code")


def run_repeat_by_discount(spark, data_dir):
    return repeat_by(labelled_view(spark, data_dir), "discount_flag")


def run_zero_spend_discounts(spark, data_dir):
    return zero_spend_discounts(labelled_view(spark, data_dir))


def run_discount_by_visit_no(spark, data_dir):
    return discount_by_visit_no(labelled_view(spark, data_dir))


def run_return_counts(spark, data_dir):
    return return_counts(labelled_view(spark, data_dir))


def run_spend_by_visit_no(spark, data_dir):
    return spend_by_visit_no(checkpointed(labelled_view(spark, data_dir)))


def run_party_share(spark, data_dir):
    return party_share(labelled_view(spark, data_dir))


def run_party_revenue_share(spark, data_dir):
    return party_revenue_share(labelled_view(spark, data_dir))


def run_category_order_rate(spark, data_dir):
    return category_order_rate(labelled_view(spark, data_dir))


def run_server_scorecard(spark, data_dir):
    return server_scorecard(labelled_view(spark, data_dir))


def run_server_repeat_split(spark, data_dir):
    lv = labelled_view(spark, data_dir)
    return server_repeat_split(lv, server_scorecard(lv))


def run_server_share_long(spark, data_dir):
    return server_share_long(server_scorecard(labelled_view(spark, data_dir)))


def run_server_trend(spark, data_dir):
    return server_trend(server_scorecard(labelled_view(spark, data_dir)))


def run_server_trend_curve(spark, data_dir):
    return server_trend_curve(labelled_view(spark, data_dir))


def run_top_tables(spark, data_dir):
    return top_tables(labelled_view(spark, data_dir))


def run_table_share(spark, data_dir):
    lv = labelled_view(spark, data_dir)
    return table_share(lv, top_tables(lv))


def run_box_spend_by_day(spark, data_dir):
    return box_spend_by(checkpointed(labelled_view(spark, data_dir)), "day_visit")


def run_box_spend_by_daypart(spark, data_dir):
    return box_spend_by(checkpointed(labelled_view(spark, data_dir)), "time_of_day")


def run_box_spend_by_happy_hour(spark, data_dir):
    return box_spend_by(checkpointed(labelled_view(spark, data_dir)), "happy_hour_visit")


def run_box_spend_by_code(spark, data_dir):
    return box_spend_by(checkpointed(labelled_view(spark, data_dir)), "code")


def run_box_spend_by_party(spark, data_dir):
    return box_spend_by_party(checkpointed(labelled_view(spark, data_dir)))


def run_box_spend_by_server(spark, data_dir):
    lv = checkpointed(labelled_view(spark, data_dir))
    return box_spend_by_server(lv, server_scorecard(lv))


def run_box_discount(spark, data_dir):
    return box_discount(checkpointed(labelled_view(spark, data_dir)))


def run_box_discount_pct(spark, data_dir):
    return box_discount_pct(checkpointed(labelled_view(spark, data_dir)))


def run_box_days_between(spark, data_dir):
    return box_days_between(checkpointed(labelled_view(spark, data_dir)))


def run_box_category_spend(spark, data_dir):
    return box_category_spend(checkpointed(labelled_view(spark, data_dir)))


# Reference SQL (DuckDB dialect) over the raw exports --------------------------------

LABELLED_VIEW_CTES = RESERVATION_VIEW_CTES + """,
lv AS (SELECT *,
  CASE WHEN weekday_visit = 1 THEN 'Weekday' ELSE 'Weekend' END AS time_of_week,
  CASE WHEN brunch_visit = 1 THEN 'Brunch' WHEN dinner_visit = 1 THEN 'Dinner' ELSE 'Lunch' END AS time_of_day,
  CASE WHEN discount <> 0 THEN 'Yes' ELSE 'No' END AS discount_flag,
  CASE WHEN spend = 0 THEN 0.0 ELSE -discount / spend END AS discount_per,
  CASE WHEN christmas_flag = 1 THEN 'Christmas' WHEN newyears_flag = 1 THEN 'NewYears'
       WHEN valentine_flag = 1 THEN 'ValentineDay' WHEN mother_day_flag = 1 THEN 'MothersDay'
       ELSE 'NotHoliday' END AS holiday,
  -discount AS discount_amt
FROM rv)"""

_W = "WITH " + LABELLED_VIEW_CTES

SEGMENT_LABELS_SQL = _W + """
SELECT loyalty_reservation_id, has_repeated, time_of_week, time_of_day, discount_flag, discount_per, holiday,
  discount_amt FROM lv"""

REPEAT_TOTALS_SQL = _W + """
SELECT has_repeated, count(*) AS n, sum(spend) AS ttl_spend,
  round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS per_trx,
  round(100.0 * sum(spend) / sum(sum(spend)) OVER (), 2) AS per_spend
FROM lv GROUP BY has_repeated"""


def _repeat_by_sql(x: str) -> str:
    return _W + f"""
SELECT {x}, has_repeated, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY {x}) AS ratio
FROM lv GROUP BY {x}, has_repeated"""


REPEAT_BY_WEEKDAY_SQL = _W + """
SELECT day_visit, CAST(isodow(min(open_date)) AS INTEGER) AS day_order, has_repeated, count(*) AS n,
  count(*) / sum(count(*)) OVER (PARTITION BY day_visit) AS ratio
FROM lv GROUP BY day_visit, has_repeated"""
REPEAT_BY_WEEK_PART_SQL = _repeat_by_sql("time_of_week")
REPEAT_BY_DAYPART_SQL = _repeat_by_sql("time_of_day")
REPEAT_BY_HAPPY_HOUR_SQL = _repeat_by_sql("happy_hour_visit")
REPEAT_BY_HOLIDAY_SQL = _repeat_by_sql("holiday")
REPEAT_BY_CODE_SQL = _repeat_by_sql("code")
REPEAT_BY_DISCOUNT_SQL = _repeat_by_sql("discount_flag")

ZERO_SPEND_DISCOUNTS_SQL = _W + """,
z AS (SELECT has_repeated, count(*) AS zero_spend_cnt, sum(discount_amt) AS zero_discount_amt FROM lv
      WHERE spend = 0 GROUP BY ALL),
d AS (SELECT has_repeated, count(*) AS cnt_discounts, sum(discount_amt) AS ttl_discount_amt FROM lv
      WHERE discount_flag = 'Yes' GROUP BY ALL)
SELECT has_repeated, zero_spend_cnt, zero_discount_amt, cnt_discounts, ttl_discount_amt,
  round(100.0 * zero_spend_cnt / nullif(cnt_discounts, 0), 2) AS per_trx,
  round(100.0 * zero_discount_amt / nullif(ttl_discount_amt, 0), 2) AS per_amt
FROM z JOIN d USING (has_repeated)"""

DISCOUNT_BY_VISIT_NO_SQL = _W + """
SELECT which_visit, has_repeated, count(*) AS n, sum(discount_amt) AS ttl_discount,
  sum(discount_amt) / count(*) AS avg_discount FROM lv GROUP BY ALL"""

RETURN_COUNTS_SQL = _W + """
SELECT bin, bin_order, n, sum(n) OVER () AS total, round(100.0 * n / sum(n) OVER (), 2) AS per_trx FROM (
  SELECT CASE WHEN which_visit > 10 THEN '>10' ELSE CAST(which_visit AS VARCHAR) END AS bin,
         CASE WHEN which_visit > 10 THEN 11 ELSE which_visit END AS bin_order, count(*) AS n
  FROM lv WHERE which_visit > 1 GROUP BY ALL)"""

SPEND_BY_VISIT_NO_SQL = _W + """
SELECT which_visit, avg(spend) AS avg_spend, stddev_samp(spend) AS sd_spend, count(*) AS n FROM lv
WHERE spend > 0 AND spend <= (SELECT quantile_cont(spend, 0.95) FROM lv) AND has_repeated = 'yes'
  AND which_visit <= 10
GROUP BY which_visit"""

_BIN = "CASE WHEN party_size > 10 THEN '>10' ELSE CAST(party_size AS VARCHAR) END"

PARTY_SHARE_SQL = _W + f"""
SELECT has_repeated, bin, bin_order, n, sum(n) OVER (PARTITION BY has_repeated) AS total,
  round(100.0 * n / sum(n) OVER (PARTITION BY has_repeated), 2) AS per_ttl FROM (
  SELECT has_repeated, {_BIN} AS bin, CASE WHEN party_size > 10 THEN 11 ELSE party_size END AS bin_order,
         count(*) AS n FROM lv GROUP BY ALL)"""

PARTY_REVENUE_SHARE_SQL = _W + f"""
SELECT has_repeated, bin, revenue, sum(revenue) OVER (PARTITION BY has_repeated) AS ttl_revenue,
  round(100.0 * revenue / nullif(sum(revenue) OVER (PARTITION BY has_repeated), 0), 2) AS per_revenue FROM (
  SELECT has_repeated, {_BIN} AS bin, sum(spend) AS revenue FROM lv GROUP BY ALL)"""

CATEGORY_ORDER_RATE_SQL = _W + """,
l AS (UNPIVOT (SELECT has_repeated, Food_spend, Beverage_spend, Wine_spend, Liquor_Beer_spend, Reserve_Wine_spend,
                      Misc_spend, Retail_spend, Events_spend FROM lv)
      ON Food_spend, Beverage_spend, Wine_spend, Liquor_Beer_spend, Reserve_Wine_spend, Misc_spend, Retail_spend,
         Events_spend INTO NAME variable VALUE value)
SELECT variable, has_repeated, count(*) AS ttl_trx, count(*) FILTER (WHERE value <> 0) AS cat_trx,
  round(100.0 * count(*) FILTER (WHERE value <> 0) / count(*), 2) AS per_cat
FROM l GROUP BY ALL"""

SCORECARD_CTE = """,
sc_all AS (
  SELECT pos_server_name, count(*) AS n, sum(spend) AS revenue, sum(discount_amt) AS ttl_discount,
    count(*) FILTER (WHERE discount_flag = 'Yes') AS num_discount,
    round(avg(party_size), 2) AS ave_party, round(stddev_samp(party_size), 2) AS sd_party,
    sum(spend) / count(*) AS ave_check,
    round(sum(discount_amt) / nullif(count(*) FILTER (WHERE discount_flag = 'Yes'), 0), 2) AS ave_discount,
    round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS per_trx,
    round(100.0 * sum(spend) / sum(sum(spend)) OVER (), 2) AS per_revenue,
    round(100.0 * count(*) FILTER (WHERE discount_flag = 'Yes') / count(*), 2) AS per_discount,
    round(100.0 * count(*) FILTER (WHERE time_of_week = 'Weekend') / count(*), 2) AS per_weekends,
    round(100.0 * count(*) FILTER (WHERE time_of_day = 'Dinner') / count(*), 2) AS per_dinner
  FROM lv WHERE party_size <= 10 GROUP BY pos_server_name),
sc AS (
  SELECT pos_server_name, n, revenue, ttl_discount, num_discount, ave_party, sd_party, ave_check, ave_discount,
    per_trx, per_revenue, per_discount, per_revenue - per_trx AS diff, per_weekends, per_dinner
  FROM sc_all QUALIFY rank() OVER (ORDER BY per_trx DESC) <= 20)"""

SERVER_SCORECARD_SQL = _W + SCORECARD_CTE + "\nSELECT * FROM sc"

SERVER_REPEAT_SPLIT_SQL = _W + SCORECARD_CTE + """
SELECT pos_server_name, has_repeated, count(*) AS n, sum(spend) AS revenue FROM lv
WHERE party_size <= 10 AND EXISTS (SELECT 1 FROM sc WHERE sc.pos_server_name IS NOT DISTINCT FROM lv.pos_server_name)
GROUP BY ALL"""

SERVER_SHARE_LONG_SQL = _W + SCORECARD_CTE + """
SELECT pos_server_name, 'per_trx' AS variable, per_trx AS value FROM sc
UNION ALL SELECT pos_server_name, 'per_revenue', per_revenue FROM sc"""

SERVER_TREND_SQL = _W + SCORECARD_CTE + """,
l AS (SELECT 'ave_party' AS x, ave_party AS xv, diff FROM sc UNION ALL
      SELECT 'per_dinner', per_dinner, diff FROM sc UNION ALL SELECT 'per_weekends', per_weekends, diff FROM sc)
SELECT x, count(*) AS n, regr_slope(diff, xv) AS slope, regr_intercept(diff, xv) AS intercept,
  power(corr(diff, xv), 2) AS r2, corr(diff, xv) AS corr
FROM l WHERE xv IS NOT NULL AND diff IS NOT NULL GROUP BY x"""

TOP_TABLES_CTE = """,
tt_all AS (
  SELECT pos_table, count(*) AS tbl_trx, sum(spend) AS tbl_revenue,
    round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS per_trx,
    round(100.0 * sum(spend) / sum(sum(spend)) OVER (), 2) AS per_revenue
  FROM lv GROUP BY pos_table),
tt AS (SELECT * FROM tt_all QUALIFY rank() OVER (ORDER BY per_trx DESC) <= 20)"""

TOP_TABLES_SQL = _W + TOP_TABLES_CTE + "\nSELECT * FROM tt"

TABLE_SHARE_SQL = _W + TOP_TABLES_CTE + """
SELECT has_repeated, bin, trx_table, sum(trx_table) OVER (PARTITION BY has_repeated) AS ttl_trx,
  round(100.0 * trx_table / sum(trx_table) OVER (PARTITION BY has_repeated), 2) AS per_trx FROM (
  SELECT has_repeated,
    CASE WHEN EXISTS (SELECT 1 FROM tt WHERE tt.pos_table IS NOT DISTINCT FROM lv.pos_table) THEN pos_table
         ELSE 'Outside Top 20' END AS bin, count(*) AS trx_table
  FROM lv WHERE spend > 0 AND party_size <= 10 GROUP BY ALL)"""


def _box_sql(pop: str, value: str, by: str, cap: str | None, lo: str | None = "0") -> str:
    conds = [f"{value} IS NOT NULL"]
    if lo is not None:
        conds.append(f"{value} >= {lo}")
    if cap is not None:
        conds.append(f"{value} <= ({cap})")
    return f""",
pop AS ({pop}),
kept AS (SELECT {by}, {value} AS v FROM pop WHERE {' AND '.join(conds)}),
q AS (SELECT {by}, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
        quantile_cont(v, 0.75) AS q3, avg(v) AS mean FROM kept GROUP BY ALL)
SELECT q.{by.replace(', ', ', q.')}, n, q1, median, q3,
  (SELECT min(v) FROM kept k WHERE {' AND '.join(f'k.{b} IS NOT DISTINCT FROM q.{b}' for b in by.split(', '))}
     AND v >= q1 - 1.5 * (q3 - q1)) AS lower,
  (SELECT max(v) FROM kept k WHERE {' AND '.join(f'k.{b} IS NOT DISTINCT FROM q.{b}' for b in by.split(', '))}
     AND v <= q3 + 1.5 * (q3 - q1)) AS upper,
  mean
FROM q"""


_SPEND_CAP = "SELECT quantile_cont(spend, 0.95) FROM lv"

BOX_SPEND_BY_DAY_SQL = _W + _box_sql("SELECT * FROM lv WHERE spend > 0", "spend", "day_visit, has_repeated", _SPEND_CAP)
BOX_SPEND_BY_DAYPART_SQL = _W + _box_sql(
    "SELECT * FROM lv WHERE spend > 0", "spend", "time_of_day, has_repeated", _SPEND_CAP
)
BOX_SPEND_BY_HAPPY_HOUR_SQL = _W + _box_sql(
    "SELECT * FROM lv WHERE spend > 0", "spend", "happy_hour_visit, has_repeated", _SPEND_CAP
)
BOX_SPEND_BY_CODE_SQL = _W + _box_sql("SELECT * FROM lv WHERE spend > 0", "spend", "code, has_repeated", _SPEND_CAP)
BOX_SPEND_BY_PARTY_SQL = _W + _box_sql(
    f"SELECT *, {_BIN} AS bin FROM lv WHERE spend > 0", "spend", "bin, has_repeated", _SPEND_CAP
)
BOX_SPEND_BY_SERVER_SQL = (
    _W
    + SCORECARD_CTE
    + _box_sql(
        "SELECT * FROM lv WHERE spend > 0 AND party_size <= 10 AND EXISTS "
        "(SELECT 1 FROM sc WHERE sc.pos_server_name IS NOT DISTINCT FROM lv.pos_server_name)",
        "spend",
        "pos_server_name, has_repeated",
        _SPEND_CAP,
    )
)
BOX_DISCOUNT_SQL = _W + _box_sql(
    "SELECT * FROM lv WHERE discount_flag = 'Yes'", "discount_amt", "has_repeated",
    "SELECT quantile_cont(discount_amt, 0.95) FROM lv WHERE discount_flag = 'Yes'",
)
BOX_DISCOUNT_PCT_SQL = _W + _box_sql(
    "SELECT * FROM lv WHERE discount_per > 0 AND discount_per <= 1", "discount_per", "has_repeated", None, None
)
BOX_DAYS_BETWEEN_SQL = _W + _box_sql(
    "SELECT *, 'all' AS \"group\" FROM lv WHERE has_repeated = 'yes' AND which_visit > 1",
    "days_bt_visits",
    '"group"',
    "SELECT quantile_cont(days_bt_visits, 0.95) FROM lv WHERE has_repeated = 'yes' AND which_visit > 1",
)
BOX_CATEGORY_SPEND_SQL = (
    _W
    + """,
l AS (UNPIVOT (SELECT has_repeated, Food_spend, Beverage_spend, Wine_spend, Liquor_Beer_spend, Reserve_Wine_spend,
                      Misc_spend, Retail_spend, Events_spend FROM lv)
      ON Food_spend, Beverage_spend, Wine_spend, Liquor_Beer_spend, Reserve_Wine_spend, Misc_spend, Retail_spend,
         Events_spend INTO NAME variable VALUE value)"""
    + _box_sql(
        "SELECT * FROM l WHERE value > 0 AND variable NOT IN ('Events_spend', 'Reserve_Wine_spend')",
        "value",
        "variable, has_repeated",
        "SELECT quantile_cont(value, 0.95) FROM l",
    )
)

TOTAL_LABELS_SQL = _W + """,
t AS (SELECT has_repeated, count(*) AS n, sum(spend) AS ttl_spend,
        round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS per_trx FROM lv GROUP BY has_repeated)
SELECT has_repeated, format('{:,}', n) AS n_label, printf('%.2f%%', per_trx) AS trx_label,
  format('{:,}', CAST(round(ttl_spend, 0) AS BIGINT)) AS spend_label
FROM t"""
