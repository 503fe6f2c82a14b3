"""Menu items ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerlytics.plans.guests import ITEM_LINES_CTE
from dinerlytics.sources.tables import read_raw, typed_items


def items_bought_together(items: DataFrame) -> DataFrame:
    """Pairs of items on the same ticket and how much more often than chance (lift), for menus and recommendations.

    An item is its name without the guest's modifiers, which start at the first
    ' ('. Tickets with the same items are counted first and their pairs formed
    once, so common orders cost no more than rare ones.
    """
    lines = items.select("loyalty_visit_id", F.substring_index("item_name", " (", 1).alias("item")).where("item <> ''")
    orders = lines.groupBy("loyalty_visit_id").agg(F.array_sort(F.collect_set("item")).alias("items"))
    orders = orders.groupBy("items").agg(F.count(F.lit(1)).alias("n"))
    single = orders.select(F.explode("items").alias("item"), "n").groupBy("item").agg(F.sum("n").alias("n"))
    firsts = orders.select("items", "n", F.posexplode("items").alias("pos", "item_a"))
    later = F.slice("items", F.col("pos") + 2, F.size("items"))
    pairs = firsts.select("item_a", F.explode(later).alias("item_b"), "n").groupBy("item_a", "item_b").agg(F.sum("n").alias("tickets"))
    joined = pairs.join(single.toDF("item_a", "tickets_a"), "item_a").join(single.toDF("item_b", "tickets_b"), "item_b")
    total = orders.select(F.sum("n")).scalar()
    lift = F.col("tickets") * total / (F.col("tickets_a").cast("double") * F.col("tickets_b"))
    return joined.select("item_a", "item_b", "tickets", "tickets_a", "tickets_b", lift.alias("lift"))


def run_items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return items_bought_together(typed_items(read_raw(spark, data_dir, "pos_items")))


# Reference SQL (DuckDB dialect) over the raw exports --------------------------------

ITEMS_BOUGHT_TOGETHER_SQL = "WITH " + ITEM_LINES_CTE + """,
i AS (SELECT DISTINCT loyalty_visit_id AS t, split_part(item_name, ' (', 1) AS item FROM items
      WHERE split_part(item_name, ' (', 1) <> ''),
c AS (SELECT item, count(*) AS n FROM i GROUP BY ALL),
p AS (SELECT a.item AS item_a, b.item AS item_b, count(*) AS tickets FROM i a JOIN i b ON a.t = b.t AND a.item < b.item
      GROUP BY ALL)
SELECT item_a, item_b, tickets, ca.n AS tickets_a, cb.n AS tickets_b,
  tickets * (SELECT count(DISTINCT t) FROM i) / (ca.n * cb.n) AS lift
FROM p JOIN c ca ON ca.item = item_a JOIN c cb ON cb.item = item_b"""
