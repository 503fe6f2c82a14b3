"""Groups of linked items by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerlytics.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component_id) of every linked item; component_id is the smallest id reachable.

    ``links`` has two long columns; the order of a link's ends, repeated links
    and links of an item to itself don't matter, links with a null end are left
    out. Links are rewired towards smaller ids, first from all neighbours of an
    item to their smallest one, then from an item to the smallest of those below
    it, until each group is a star around its smallest id. Minima are aggregated
    before the shuffle, so an item with very many links is no hot spot.
    """
    def rewire(pairs: DataFrame) -> DataFrame:
        lowest = pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        return pairs.join(lowest, "a")

    ends = links.toDF("a", "b").where("a <> b")
    down = checkpointed(ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = rewire(both).where("b > a OR b = low").select(F.greatest("a", "b").alias("a"), F.col("low").alias("b"))
        large = large.where("a <> b").distinct()
        small = rewire(large).select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("link"))
        new = checkpointed(small.select("link.*").where("a <> b").distinct())
        # A star: nobody links to two items, and nobody that is linked to links on.
        inner = new.select(F.col("b").alias("a")).distinct().join(new, "a", "left_semi")
        repeated = new.groupBy("a").count().where("count > 1")
        if inner.isEmpty() and repeated.isEmpty():
            break
        down = new
    centres = new.select(F.col("b").alias("a"), "b").distinct()
    return new.unionByName(centres).toDF("id", "component_id")
