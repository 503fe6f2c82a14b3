"""Who comes back: monthly cohorts, and guests recorded under several accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerlytics.operators.links import connected_components
from dinerlytics.plans.visits import BOOKING, EXCLUDED_GUESTS, GUEST, VISIT_FACT_CTES, visit_rows
from dinerlytics.functions.time import epoch_to_ts
from dinerlytics.session import checkpointed
from dinerlytics.sources.tables import read_raw


def retention_cohorts(rows: DataFrame) -> DataFrame:
    """Of the guests who first came in a month, the share that visited in it and in each later month.

    Months without a visit of the cohort have a row too, up to the last month
    with any visit.
    """
    opened = epoch_to_ts(F.col("open_s"))
    month = F.year(opened) * 12 + F.month(opened) - 1
    guests = rows.groupBy(GUEST).agg(F.collect_set(month).alias("months"))
    active = guests.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    active = checkpointed(active.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active_guests")))
    last = active.select(F.max("month")).scalar()
    cohorts = active.where("month = cohort").select(
        "cohort", F.col("active_guests").alias("cohort_guests"), F.explode(F.sequence("cohort", last)).alias("month")
    )
    n = F.coalesce("active_guests", F.lit(0))
    return cohorts.join(active, ["cohort", "month"], "left").select(
        F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("months_since"),
        "cohort_guests",
        n.alias("active_guests"),
        (F.lit(100.0) * n / F.col("cohort_guests")).alias("percent"),
    )


def linked_accounts(reservations: DataFrame, pos: DataFrame, excluded_guests=EXCLUDED_GUESTS) -> DataFrame:
    """Accounts that share bookings, over chains of any length, and their visits together.

    Such accounts may be one party recorded under several ids: an account with
    one visit in a group with more may be a repeat guest counted as first-time.
    House accounts, walk-ins and account 0 link nothing.
    """
    named = reservations.select(BOOKING, GUEST).unionByName(pos.select(BOOKING, GUEST))
    named = named.where((F.col(BOOKING) != 0) & ~F.col(GUEST).isin(*excluded_guests)).distinct()
    first = named.groupBy(BOOKING).agg(F.min(GUEST).alias("first"))
    links = named.join(first, BOOKING).where(F.col(GUEST) != F.col("first")).select(GUEST, "first")
    groups = checkpointed(connected_components(links).toDF(GUEST, "group_id"))
    visits = visit_rows(reservations, pos).select(GUEST, BOOKING).join(groups, GUEST)
    visits = checkpointed(visits)
    per_account = visits.groupBy(GUEST).agg(F.count(F.lit(1)).alias("visits"))
    per_group = visits.select("group_id", BOOKING).distinct().groupBy("group_id").agg(F.count(F.lit(1)).alias("group_visits"))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    joined = groups.join(sizes, "group_id").join(per_account, GUEST, "left").join(per_group, "group_id", "left")
    return joined.select(GUEST, "group_id", "group_size", "visits", "group_visits").na.fill(0, ["visits", "group_visits"])


def run_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention_cohorts(visit_rows(read_raw(spark, data_dir, "reservations"), read_raw(spark, data_dir, "pos")))


def run_linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return linked_accounts(read_raw(spark, data_dir, "reservations"), read_raw(spark, data_dir, "pos"))


# Reference SQL (DuckDB dialect) over the raw exports --------------------------------

RETENTION_COHORTS_SQL = "WITH " + VISIT_FACT_CTES + """,
m AS (SELECT DISTINCT loyalty_user_id AS g, date_trunc('month', open_date) AS month FROM fact),
c AS (SELECT g, min(month) AS cohort FROM m GROUP BY ALL),
s AS (SELECT cohort, count(*) AS n FROM c GROUP BY ALL),
grid AS (SELECT cohort, n, unnest(generate_series(CAST(cohort AS TIMESTAMP), (SELECT CAST(max(month) AS TIMESTAMP) FROM m), INTERVAL 1 MONTH)) AS month
         FROM s)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
  n AS cohort_guests, count(g) AS active_guests, 100.0 * count(g) / n AS percent
FROM grid LEFT JOIN (SELECT * FROM m JOIN c USING (g)) USING (cohort, month) GROUP BY cohort, month, n"""

LINKED_ACCOUNTS_SQL = "WITH RECURSIVE " + VISIT_FACT_CTES + """,
named AS (SELECT loyalty_reservation_id AS b, loyalty_user_id AS g FROM reservations
          UNION SELECT loyalty_reservation_id, loyalty_user_id FROM pos),
u AS (SELECT * FROM named WHERE b <> 0 AND g NOT IN (0, 99000011, 99000027)),
reach AS (SELECT g, g AS other FROM u
          UNION SELECT reach.g, y.g FROM reach JOIN u x ON x.g = reach.other JOIN u y ON y.b = x.b),
grp AS (SELECT g, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY g HAVING count(*) > 1),
v AS (SELECT group_id, count(DISTINCT loyalty_reservation_id) AS n FROM grp JOIN fact ON loyalty_user_id = g GROUP BY ALL)
SELECT g AS loyalty_user_id, group_id, group_size,
  (SELECT count(*) FROM fact WHERE loyalty_user_id = g) AS visits, coalesce(v.n, 0) AS group_visits
FROM grp LEFT JOIN v USING (group_id)"""
