"""Rerun and late-data behaviour of the jobs that keep tables, and corner cases of the views, on made-up rows."""

import datetime as dt
import os

from dinerlytics.plans import explore, guests, refresh, segments
from dinerlytics.sources.tables import typed_items
from dinerlytics.streaming import incremental
from tests.rows import booking, frames, item, ticket


def write_exports(folder, tables):
    for name, df in zip(("reservations", "pos", "pos_items"), tables):
        df.write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


def test_late_and_partly_delivered_days_are_merged(spark, scratch):
    bookings = [booking(n, 10 + n, f"2016-03-0{n} 19:00") for n in (1, 2, 3)] + [booking(4, 11, "2016-03-03 20:00")]
    tickets = [ticket(100 + n, n, f"2016-03-0{n} 19:00", spend=10.0 * n) for n in (1, 2, 3)] + [ticket(104, 4, "2016-03-03 20:00")]
    r, p, i = frames(spark, bookings, tickets, [item(n, 100 + n, n, "Food", "5.00") for n in (1, 2, 3, 4)])
    i = typed_items(i)
    # Day 3 comes first and in part, day 1 and the rest of day 3 later.
    assert incremental.refresh(spark, r, p.filter("loyalty_visit_id = 103"), i, scratch) == 1
    assert incremental.refresh(spark, r, p, i, scratch) == 3
    assert incremental.refresh(spark, r, p, i, scratch) == 0
    got = {x["loyalty_user_id"]: x["num_of_repeats"] for x in incremental.stored_view(spark, scratch).collect()}
    assert got == {11: 2, 12: 1, 13: 1}


def test_refresh_resumes_only_on_the_same_exports(spark, scratch):
    data, out = os.path.join(scratch, "data"), os.path.join(scratch, "out")
    one = [booking(1, 11, "2016-03-01 19:00")], [ticket(101, 1, "2016-03-01 19:00")], [item(1, 101, 1, "Food", "5.00")]
    write_exports(data, frames(spark, *one))
    count = lambda views: {x["table_name"]: x["rows"] for x in views.collect()}["visit_fact"]
    first = refresh.guest_views_refresh(spark, data, out)
    assert count(first) == 1
    assert refresh.guest_views_refresh(spark, data, out).first()["path"] == first.first()["path"]
    two = one[0] + [booking(2, 12, "2016-03-02 19:00")], one[1] + [ticket(102, 2, "2016-03-02 19:00")], one[2]
    write_exports(data, frames(spark, *two))
    assert count(refresh.guest_views_refresh(spark, data, out)) == 2


def test_items_pivot_keeps_bookings_without_a_listed_category(spark):
    lines = [item(1, 101, 1, None, "5.00"), item(2, 102, 2, "Flowers", "7.00"), item(3, 103, 3, "", "7.00"), item(4, 104, 4, "Food", "9.00")]
    got = guests.items_pivot(typed_items(frames(spark, items=lines)[2]))
    assert {x["loyalty_reservation_id"]: x["Food_spend"] for x in got.collect()} == {1: 0.0, 2: 0.0, 4: 9.0}


def test_reservation_view_has_a_booking_once_with_its_current_guest(spark):
    versions = [booking(1, 20, "2016-03-01 19:00", ordinal=1), booking(1, 11, "2016-03-01 19:00", ordinal=2)]
    r, p, i = frames(spark, versions, [ticket(101, 1, "2016-03-01 19:00")], [item(1, 101, 1, "Food", "5.00")])
    assert [x["loyalty_user_id"] for x in guests.reservation_view(r, p, typed_items(i)).collect()] == [20]


def test_server_trend_of_a_constant_measure_is_null(spark):
    card = spark.createDataFrame([("Ann", 1.0, 2.0, 0.1, 5.0), ("Bob", 3.0, 2.0, 0.1, 7.0)], "pos_server_name string, diff double, ave_party double, per_dinner double, per_weekends double")
    got = {x["x"]: x for x in segments.server_trend(card).collect()}
    assert (got["ave_party"]["n"], got["ave_party"]["slope"], got["per_dinner"]["corr"]) == (2, None, None)
    assert abs(got["per_weekends"]["slope"] - 1) < 1e-9 and abs(got["per_weekends"]["corr"] - 1) < 1e-9


def test_listings_are_sorted(spark):
    tickets = [ticket(n, 1, "2016-03-01 19:00", server=name, spend=spend) for n, (name, spend) in enumerate([("Ann", 5.0), ("Bob", 50.0), ("Cy", 9.0)])]
    bookings = [booking(n, n, "2016-03-01 19:00", server=name, party=party) for n, (name, party) in enumerate([("Ann", 2), ("Bob", 4), ("Bob", 4)], 1)]
    r, p, _ = frames(spark, bookings, tickets)
    assert [x["server_name"] for x in explore.server_totals(p).collect()] == ["Bob", "Cy", "Ann"]
    assert [x["server_name"] for x in explore.booked_server_totals(r).collect()] == ["Bob", "Ann"]
    assert [x["party_size"] for x in explore.party_size_histogram(r).collect()] == [4, 2]


def test_a_backlog_lays_out_each_merges_visits_as_of_that_merge(spark, scratch):
    days = [dt.date(2016, 3, n) for n in (1, 2, 3)]
    bookings = [booking(1, 11, "2016-03-01 19:00"), booking(2, 12, "2016-03-02 19:00"), booking(3, 11, "2016-03-03 19:00")]
    tickets = [ticket(100 + n, n, f"2016-03-0{n} 19:00", spend=10.0 * n) for n in (1, 2, 3)]
    tickets += [ticket(111, 1, "2016-03-01 19:00", spend=5.0, created="2016-03-03 09:00"), ticket(112, 0, "2016-03-04 19:00")]
    r, p, i = frames(spark, bookings, tickets, [item(1, 101, 1, "Food", "5.00")])
    laid_out = incremental.visits_by_merge(spark, r, p, typed_items(i), {n: [day] for n, day in enumerate(days)}, scratch)
    got = {tuple(x) for x in laid_out.select("merge_id", "loyalty_reservation_id", "spend", "Food_spend").collect()}
    assert got == {(0, 1, 10.0, 5.0), (1, 2, 20.0, None), (2, 1, 15.0, 5.0), (2, 3, 30.0, None)}
    walk_ins = incremental.visits_by_merge(spark, r, p, typed_items(i), {3: [dt.date(2016, 3, 4)]}, scratch)
    assert walk_ins.isEmpty()
