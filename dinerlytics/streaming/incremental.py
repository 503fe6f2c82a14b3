"""Incremental guest view: merge each day's new tickets instead of rebuilding.

Tickets arrive in daily batches (calendar date of their export time). A merge
stores the batch's tickets, recomputes the guest view's rows of the guests whose
bookings they belong to, from everything stored so far, and writes them as a delta
keyed by guest. A backlog of merges reads the exports once: the visits that each
merge needs are laid out by merge beforehand (item sums are looked up by booking id).
A commit record per merge names the days it covered and how many
tickets each had. A day is pending while it has more tickets than were
merged, so days that are delivered late or in parts are merged too. Replaying
a committed merge rewrites the same folders with the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerlytics.functions.time import epoch_to_ts
from dinerlytics.operators.versions import latest_version
from dinerlytics.plans.guests import guest_means, items_pivot, pivot_names, user_view_from_means
from dinerlytics.plans.visits import BOOKING, GUEST, booked_tickets, guest_bookings, visit_rows
from dinerlytics.session import checkpointed, new_run_dir
from dinerlytics.sources.tables import POS_SCHEMA, read_raw, typed_items, write_table
from dinerlytics.streaming.store import batch_path, current, read_batches, write_batch

VIEW_COLUMNS = ["loyalty_user_id", "num_of_repeats", "avg_spend", "has_repeated", "avg_days_bt_visits"]
# Merges whose visits are laid out together; more of them need more disk at a time.
MERGES_AT_ONCE = 16


def arrival_day(pos: DataFrame):
    return F.to_date(epoch_to_ts(F.col("created_on_utc")))


def committed(spark: SparkSession, state_dir: str) -> tuple[int, dict[dt.date, int]]:
    """(last committed merge id or -1, ticket rows merged for each day)."""
    rows = read_batches(spark, f"{state_dir}/commits")
    if rows is None:
        return -1, {}
    got = sorted(rows.collect(), key=lambda r: r["merge_id"])
    return got[-1]["merge_id"], {r["day"]: r["tickets"] for r in got}


def arrived_on(pos: DataFrame, days: list[dt.date]) -> DataFrame:
    """Tickets that arrived on ``days``."""
    # The range of seconds lets the scan skip files and row groups of other days.
    first, last = ((day - dt.date(1970, 1, 1)).days * 86400 for day in (min(days), max(days)))
    return pos.filter(F.col("created_on_utc").between(first, last + 86399) & arrival_day(pos).isin(days))


def visits_by_merge(
    spark: SparkSession, reservations: DataFrame, pos: DataFrame, items: DataFrame, merges: dict[int, list[dt.date]], state_dir: str
) -> DataFrame:
    """For each merge, the visits so far of all guests with new tickets in it, with their item sums.

    ``merges`` are consecutive merges with the days they cover. The visits are stored in
    one folder per merge.
    """
    merge_of = spark.createDataFrame([(day, merge) for merge, days in merges.items() for day in days], "day date, merge_id long")
    new = arrived_on(pos, [day for days in merges.values() for day in days]).withColumn("day", arrival_day(pos))
    new = new.join(F.broadcast(merge_of), "day").select(*POS_SCHEMA.fieldNames(), "merge_id")
    touched = booked_tickets(new).select(BOOKING).distinct()
    guests = guest_bookings(reservations).join(touched, BOOKING, "left_semi").select(GUEST).distinct()
    their = reservations.join(guests, GUEST, "left_semi")
    earlier = read_batches(spark, f"{state_dir}/tickets")
    tickets = new
    if earlier is not None:
        earlier = earlier.filter(F.col("batch") < min(merges)).withColumn("merge_id", F.lit(-1).cast("long"))
        tickets = new.unionByName(earlier.select(*new.columns))
    # A visit has a version for each merge that brought it tickets, made from all tickets up to then.
    booked = booked_tickets(tickets)
    versions = booked.select(BOOKING, F.col("merge_id").alias("since")).distinct()
    seen = booked.join(versions, BOOKING).filter("merge_id <= since")
    visits = checkpointed(visit_rows(their, seen, by=["since"]).join(items_pivot(items), BOOKING, "left"))
    changed = visits.filter("since >= 0").select(GUEST, F.col("since").alias("merge_id")).distinct()
    so_far = visits.join(changed, GUEST).filter("since <= merge_id")
    latest = latest_version(so_far, ["merge_id", GUEST, BOOKING], [F.col("since")]).drop("since")
    path = write_table(latest, new_run_dir(spark, "visits_by_merge"), partition_by=["merge_id"])
    return spark.read.schema(latest.schema).parquet(path)  # there are no files if nobody had booked


def merge_days(
    spark: SparkSession,
    reservations: DataFrame,
    pos: DataFrame,
    items: DataFrame,
    days: list[dt.date],
    state_dir: str,
    merge_id: int,
    visits: DataFrame | None = None,
) -> None:
    """Merge the tickets that arrived on ``days`` into the stored guest view.

    Tickets of a day that was merged before are stored again; the view counts
    repeated tickets once. ``visits`` are those of :func:`visits_by_merge`, if they
    were laid out for this merge already.
    """
    if visits is None:
        visits = visits_by_merge(spark, reservations, pos, items, {merge_id: days}, state_dir)
    write_batch(arrived_on(pos, days), f"{state_dir}/tickets", merge_id)
    rows = visits.filter(F.col("merge_id") == merge_id).drop("merge_id")
    sums = pivot_names()
    view = user_view_from_means(rows, reservations, guest_means(rows.filter(F.col(sums[0]).isNotNull()), sums))
    write_batch(view, f"{state_dir}/view", merge_id)
    merged = spark.read.parquet(batch_path(f"{state_dir}/tickets", merge_id))
    marks = merged.groupBy(arrival_day(merged).alias("day")).agg(F.count("*").alias("tickets"))
    write_batch(marks.select(F.lit(merge_id).alias("merge_id"), "day", "tickets"), f"{state_dir}/commits", merge_id)


def refresh(
    spark: SparkSession,
    reservations: DataFrame,
    pos: DataFrame,
    items: DataFrame,
    state_dir: str,
    days_per_merge: int = 1,
    until: dt.date | None = None,
) -> int:
    """Merge every pending day in order, ``days_per_merge`` days per merge.

    Returns the number of merges run. A day is merged again when more of its
    tickets have arrived; a stop between merges loses nothing.
    """
    last, done = committed(spark, state_dir)
    arrived = {r["d"]: r["count"] for r in pos.groupBy(arrival_day(pos).alias("d")).count().collect()}
    pending = sorted(d for d, n in arrived.items() if n != done.get(d) and (until is None or d <= until))
    groups = [pending[i : i + days_per_merge] for i in range(0, len(pending), days_per_merge)]
    merges = dict(enumerate(groups, last + 1))
    for start in range(last + 1, last + 1 + len(merges), MERGES_AT_ONCE):
        some = {merge: days for merge, days in merges.items() if start <= merge < start + MERGES_AT_ONCE}
        visits = visits_by_merge(spark, reservations, pos, items, some, state_dir)
        for merge, days in some.items():
            merge_days(spark, reservations, pos, items, days, state_dir, merge, visits)
    return len(merges)


def stored_view(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """The merged guest view: latest row per guest over all merges."""
    return current(spark, f"{state_dir}/view", [GUEST])


def run_incremental_user_view(
    spark: SparkSession, data_dir: str, state_dir: str | None = None, days_per_merge: int = 90
) -> DataFrame:
    """Catch up on every pending day of the exports and return the merged view.

    A fresh state folder starts from the first day; each merge here covers up
    to ``days_per_merge`` days of backlog (a daily job uses 1).
    """
    state = state_dir or new_run_dir(spark, "incremental_user_view")
    r = read_raw(spark, data_dir, "reservations")
    p = read_raw(spark, data_dir, "pos")
    i = typed_items(read_raw(spark, data_dir, "pos_items"))
    refresh(spark, r, p, i, state, days_per_merge)
    return stored_view(spark, state).select(*VIEW_COLUMNS)
