"""Estimates for planning: who won't turn up, what guests will spend, and what servers' revenue was to be expected.

The models learn only from what was stored before a cut in time, with the
outcomes that were known by then.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dinerlytics.functions.time import epoch_to_ts
from dinerlytics.operators.stats import in_fixed_order
from dinerlytics.operators.versions import latest_version
from dinerlytics.plans.first_visits import DAY, epoch
from dinerlytics.plans.quality import RESERVATION_LATEST_COLUMNS, booking_order
from dinerlytics.plans.repeat_model import SEED, TREES, feature_stages
from dinerlytics.plans.segments import labelled_view
from dinerlytics.plans.visits import BOOKING, EXCLUDED_GUESTS, GUEST, visit_rows
from dinerlytics.session import checkpointed, new_run_dir
from dinerlytics.sources.tables import read_raw, write_table

# Bookings for dates from this day on are judged; earlier ones teach.
NO_SHOW_FROM = dt.datetime(2017, 1, 1)
# The coming year begins here; the model learns from the year before.
VALUE_CUT = dt.datetime(2016, 7, 1)
YEAR = 365
NO_SHOW_NUMBERS = ("party_size", "lead_days", "hour", "weekday", "month", "earlier_bookings", "earlier_no_shows", "earlier_share", "has_account", "has_server", "has_table")
VALUE_NUMBERS = ("known_visits", "known_spend", "mean_spend", "days_since_last", "days_since_first", "year_visits", "year_spend", "quarter_visits", "visits_a_year", "spend_a_year")


def open_bookings(reservations: DataFrame) -> DataFrame:
    """Current record of every booking that isn't cancelled, with no_show and the account's bookings and no-shows of earlier dates.

    Accounts that stand for no guest or for the house have no history.
    """
    columns = RESERVATION_LATEST_COLUMNS + [c for c in reservations.columns if c not in RESERVATION_LATEST_COLUMNS]
    current = latest_version(reservations.where(F.col(BOOKING) != 0).select(*columns), [BOOKING], booking_order())
    current = current.where(~F.col("state").eqNullSafe("Cancelled"))
    no_show = F.col("state").eqNullSafe("No Show").cast("int")
    current = checkpointed(current.withColumns({"no_show": no_show, "day": F.floor(F.col("reservation_date") / DAY)}))
    days = current.where(~F.col(GUEST).isin(*EXCLUDED_GUESTS)).groupBy(GUEST, "day").agg(F.count("*").alias("n"), F.sum("no_show").alias("missed"))
    before = Window.partitionBy(GUEST).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    history = days.select(GUEST, "day", F.sum("n").over(before).alias("earlier_bookings"), F.sum("missed").over(before).alias("earlier_no_shows"))
    return current.join(history, [GUEST, "day"], "left").na.fill(0, ["earlier_bookings", "earlier_no_shows"])


def no_show_features(bookings: DataFrame) -> DataFrame:
    """What is known of a booking on the morning of its date, as numbers."""
    at = epoch_to_ts(F.col("reservation_date"))
    return bookings.select(
        BOOKING, "reservation_date", "no_show", F.col("no_show").cast("double").alias("label"), "code", "earlier_bookings", "earlier_no_shows",
        F.coalesce("party_size", F.lit(0)).alias("party_size"), ((F.col("reservation_date") - F.col("made_on")) / DAY).alias("lead_days"),
        F.hour(at).alias("hour"), F.weekday(at).alias("weekday"), F.month(at).alias("month"),
        ((F.col("earlier_no_shows") + 0.1) / (F.col("earlier_bookings") + 2)).alias("earlier_share"),
        (~F.col(GUEST).isin(*EXCLUDED_GUESTS)).cast("int").alias("has_account"),
        F.col("server_name").isNotNull().cast("int").alias("has_server"), F.col("table_name").isNotNull().cast("int").alias("has_table"),
    )


def no_show_model(bookings: DataFrame, before: dt.datetime, seed: int = SEED) -> PipelineModel | None:
    """A forest of the bookings for dates before a day; None if there are none."""
    train = checkpointed(in_fixed_order(bookings.where(F.col("reservation_date") < epoch(before)), BOOKING))
    if train.isEmpty():
        return None
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=5, minInstancesPerNode=50, seed=seed, labelCol="label", featuresCol="features")
    return Pipeline(stages=[*feature_stages(list(NO_SHOW_NUMBERS), ["code"]), forest]).fit(train)


def no_show_risk(spark: SparkSession, reservations: DataFrame, out_dir: str, judged_from: dt.datetime = NO_SHOW_FROM) -> DataFrame:
    """Chance of a no-show for every booking from a day on; also writes the model and the expected no-shows per date."""
    bookings = checkpointed(no_show_features(open_bookings(reservations)))
    model = no_show_model(bookings, judged_from)
    judged = bookings.where(F.col("reservation_date") >= epoch(judged_from))
    chance = F.lit(None).cast("double")
    if model is not None:
        model.write().overwrite().save(f"{out_dir}/model")
        judged, chance = model.transform(judged), F.coalesce(F.get(vector_to_array(F.col("probability")), 1), F.lit(0.0))
    scored = judged.select(
        BOOKING, epoch_to_ts(F.col("reservation_date")).alias("reservation_date"), "earlier_bookings", "earlier_no_shows", "no_show", chance.alias("probability")
    )
    scored = spark.read.parquet(write_table(scored, f"{out_dir}/bookings"))
    per_date = scored.groupBy(F.to_date("reservation_date").alias("date")).agg(F.count("*").alias("bookings"), F.sum("probability").alias("expected_no_shows"))
    write_table(per_date, f"{out_dir}/dates")
    return scored


def guest_history(rows: DataFrame, cut: dt.datetime) -> DataFrame:
    """Per guest, visits and spend up to a cut, in all and lately, from visit rows stored before it."""
    age = (F.lit(epoch(cut)) - F.col("open_s")) / DAY
    lately = lambda days, value: F.sum(F.when(age <= days, value).otherwise(0.0))
    totals = rows.groupBy(GUEST).agg(
        F.count("*").alias("known_visits"), F.sum("spend").alias("known_spend"), F.min(age).alias("days_since_last"), F.max(age).alias("days_since_first"),
        lately(YEAR, F.lit(1.0)).alias("year_visits"), lately(YEAR, F.col("spend")).alias("year_spend"), lately(YEAR / 4, F.lit(1.0)).alias("quarter_visits"),
    )
    # A guest who is new gets the yearly rate of half a year at least.
    years = F.greatest(F.col("days_since_first"), F.lit(YEAR / 2)) / YEAR
    return totals.withColumns({
        "mean_spend": F.col("known_spend") / F.col("known_visits"), "visits_a_year": F.col("known_visits") / years, "spend_a_year": F.col("known_spend") / years,
    })


def known_rows(reservations: DataFrame, pos: DataFrame, cut: dt.datetime) -> DataFrame:
    """Visit rows from the records that were stored before a cut."""
    known = F.col("modified_on_utc") < epoch(cut)
    return checkpointed(visit_rows(reservations.where(known), pos.where(known)))


def spend_between(rows: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    return rows.where(F.col("open_s").between(epoch(start), epoch(end) - 1)).groupBy(GUEST).agg(F.sum("spend").alias("next_spend"))


def with_next_spend(history: DataFrame, spend: DataFrame) -> DataFrame:
    return history.join(spend, GUEST, "left").na.fill(0.0, ["next_spend"])


def guest_value_forecast(reservations: DataFrame, pos: DataFrame, model_dir: str, cut: dt.datetime = VALUE_CUT, seed: int = SEED) -> DataFrame:
    """What each guest known at the cut will spend in the year after it, beside what they did spend.

    The model learns from the year before the cut, as it was known then: history
    up to a year earlier, and the spend since. Without such history the forecast is 0.
    """
    now = known_rows(reservations, pos, cut)
    year_ago, year_on = cut.replace(year=cut.year - 1), cut.replace(year=cut.year + 1)
    train = with_next_spend(guest_history(known_rows(reservations, pos, year_ago), year_ago), spend_between(now, year_ago, cut))
    train = checkpointed(in_fixed_order(train, GUEST))
    guests = with_next_spend(guest_history(now, cut), spend_between(visit_rows(reservations, pos), cut, year_on))
    forecast = F.lit(0.0)
    if not train.isEmpty():
        forest = RandomForestRegressor(numTrees=TREES, maxDepth=6, minInstancesPerNode=20, seed=seed, labelCol="next_spend", featuresCol="features")
        model = Pipeline(stages=[VectorAssembler(inputCols=list(VALUE_NUMBERS), outputCol="features"), forest]).fit(train)
        model.write().overwrite().save(model_dir)
        guests, forecast = model.transform(guests), F.greatest(F.col("prediction"), F.lit(0.0))
    return guests.select(GUEST, "known_visits", "known_spend", "next_spend", forecast.alias("forecast"))


def server_expected_revenue(lv: DataFrame, max_party: int = 10) -> DataFrame:
    """Revenue and discount per server beside what visits alike bring on average, whoever serves them.

    Visits are alike in week part, time of day and party size. A ratio is null where nothing was expected.
    """
    alike = ["time_of_week", "time_of_day", "party_size"]
    groups = lv.where(F.col("party_size") <= max_party).groupBy("pos_server_name", *alike).agg(
        F.count("*").alias("n"), F.sum("spend").alias("spend"), F.sum("discount_amt").alias("discount_amt")
    )
    of_alike = Window.partitionBy(*alike)
    expected = lambda value: F.col("n") * F.sum(value).over(of_alike) / F.sum("n").over(of_alike)
    groups = groups.withColumns({"spend_due": expected("spend"), "discount_due": expected("discount_amt")})
    servers = groups.groupBy("pos_server_name").agg(
        F.sum("n").alias("visits"), F.sum("spend").alias("revenue"), F.sum("spend_due").alias("expected_revenue"),
        F.sum("discount_amt").alias("discount"), F.sum("discount_due").alias("expected_discount"),
    )
    return servers.select(
        "pos_server_name", "visits", "revenue", "expected_revenue", F.try_divide("revenue", "expected_revenue").alias("revenue_ratio"),
        "discount", "expected_discount", F.try_divide("discount", "expected_discount").alias("discount_ratio"),
    )


# Jobs over a folder of raw exports -------------------------------------------------


def run_no_show_risk(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return no_show_risk(spark, read_raw(spark, data_dir, "reservations"), out_dir or new_run_dir(spark, "no_show_risk"))


def run_guest_value_forecast(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    exports = (read_raw(spark, data_dir, name) for name in ("reservations", "pos"))
    return guest_value_forecast(*exports, model_dir or new_run_dir(spark, "guest_value"))


def run_server_expected_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return server_expected_revenue(labelled_view(spark, data_dir))


SERVER_EXPECTED_REVENUE_SQL = """
WITH alike AS (
  SELECT *, avg(spend) OVER w AS spend_due, avg(discount_amt) OVER w AS discount_due
  FROM labelled_view WHERE party_size <= 10 WINDOW w AS (PARTITION BY time_of_week, time_of_day, party_size)
), servers AS (
  SELECT pos_server_name, count(*) AS visits, sum(spend) AS revenue, sum(spend_due) AS expected_revenue,
    sum(discount_amt) AS discount, sum(discount_due) AS expected_discount
  FROM alike GROUP BY 1
)
SELECT pos_server_name, visits, revenue, expected_revenue, revenue / nullif(expected_revenue, 0) AS revenue_ratio,
  discount, expected_discount, discount / nullif(expected_discount, 0) AS discount_ratio
FROM servers"""
