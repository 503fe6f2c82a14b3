"""Visit fact, calendar flags and per-guest features on hand-made rows."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from dinerlytics.functions.time import LEGACY_RULES, calendar_columns, epoch_to_ts, holiday_columns, mothers_day
from dinerlytics.plans import guests, visits
from dinerlytics.sources.tables import typed_items
from tests.rows import booking, epoch, frames, item, ticket


def flags_at(spark, when, rules=None):
    df = spark.createDataFrame([(epoch(when),)], "e long").select(epoch_to_ts(F.col("e")).alias("t"))
    cols = calendar_columns(F.col("t"), rules) if rules else calendar_columns(F.col("t"))
    hol = holiday_columns(F.col("t"), rules) if rules else holiday_columns(F.col("t"))
    return df.select(*[c.alias(n) for n, c in {**cols, **hol}.items()]).first().asDict()


def test_epoch_is_wall_clock_whatever_the_session_zone(spark):
    row = spark.createDataFrame([(0,), (epoch("2015-07-03 19:05"),)], "e long").select(
        epoch_to_ts(F.col("e")).alias("t")
    ).collect()
    assert row[0]["t"] == dt.datetime(1970, 1, 1, 0, 0)
    assert row[1]["t"] == dt.datetime(2015, 7, 3, 19, 5)


def test_dayparts_overlap_and_friday_rule(spark):
    mon11 = flags_at(spark, "2015-06-01 11:00")  # a Monday
    assert (mon11["breakfast_visit"], mon11["lunch_visit"], mon11["dinner_visit"]) == (1, 1, 0)
    assert (mon11["weekday_visit"], mon11["weekend_visit"]) == (1, 0)
    mon7 = flags_at(spark, "2015-06-01 07:00")
    assert sum(mon7[k] for k in ("breakfast_visit", "lunch_visit", "dinner_visit", "brunch_visit")) == 0
    fri11 = flags_at(spark, "2015-06-05 11:00")
    assert (fri11["weekend_visit"], fri11["lunch_visit"], fri11["breakfast_visit"]) == (1, 1, 1)
    fri17 = flags_at(spark, "2015-06-05 17:00")
    assert fri17["happy_hour_visit"] == 0 and fri17["dinner_visit"] == 1
    thu18 = flags_at(spark, "2015-06-04 18:00")
    assert thu18["happy_hour_visit"] == 1
    sat15 = flags_at(spark, "2015-06-06 15:00")
    assert (sat15["brunch_visit"], sat15["lunch_visit"]) == (1, 0)
    sat16 = flags_at(spark, "2015-06-06 16:00")
    assert (sat16["brunch_visit"], sat16["dinner_visit"]) == (0, 1)
    assert flags_at(spark, "2015-06-01 16:00", LEGACY_RULES)["lunch_visit"] == 1
    assert flags_at(spark, "2015-06-01 16:00", LEGACY_RULES)["dinner_visit"] == 0
    assert flags_at(spark, "2015-06-06 15:00", LEGACY_RULES)["brunch_visit"] == 0


def test_holidays_and_mothers_day(spark):
    assert flags_at(spark, "2015-12-24 19:00")["christmas_flag"] == 1
    assert flags_at(spark, "2015-12-20 19:00")["christmas_flag"] == 0
    assert flags_at(spark, "2015-12-20 19:00", LEGACY_RULES)["christmas_flag"] == 1
    assert flags_at(spark, "2015-12-31 19:00")["newyears_flag"] == 1
    assert flags_at(spark, "2016-01-01 19:00")["newyears_flag"] == 1
    assert flags_at(spark, "2016-01-02 19:00")["newyears_flag"] == 0
    assert flags_at(spark, "2016-02-09 19:00")["valentine_flag"] == 1
    assert flags_at(spark, "2016-02-20 19:00")["valentine_flag"] == 0
    # Second Sunday of May: 2015-05-10, 2016-05-08; the Saturday before counts too.
    for day in ("2015-05-10", "2015-05-09", "2016-05-08", "2016-05-07"):
        assert flags_at(spark, day + " 12:00")["mother_day_flag"] == 1
    for day in ("2015-05-11", "2015-05-03", "2016-05-01"):
        assert flags_at(spark, day + " 12:00")["mother_day_flag"] == 0
    years = spark.createDataFrame([(y,) for y in range(1990, 2041)], "y int")
    got = {r["y"]: r["d"] for r in years.select("y", mothers_day(F.col("y")).alias("d")).collect()}
    for y, d in got.items():
        sundays = [dt.date(y, 5, k) for k in range(1, 15) if dt.date(y, 5, k).weekday() == 6]
        assert d == sundays[1]


def test_fact_counts_split_checks_once_and_drops_house_accounts(spark):
    r, p, _ = frames(
        spark,
        bookings=[
            booking(1, 10, "2015-06-01 19:00", party=4),
            booking(1, 10, "2015-06-01 19:00", ordinal=2, state="Booked", party=2),
            booking(1, 10, "2015-06-01 19:00", party=4),  # re-exported copy
            booking(2, 99000011, "2015-06-02 19:00"),
            booking(3, 0, "2015-06-02 19:00"),
            booking(0, 11, "2015-06-02 19:00"),
        ],
        tickets=[
            ticket(100, 1, "2015-06-01 19:10", spend=50.0, discount=-5.0),
            ticket(100, 1, "2015-06-01 19:10", spend=50.0, discount=-5.0),  # re-sent
            ticket(101, 1, "2015-06-01 19:20", spend=30.0, server="Bob B", covers=3),
            ticket(102, 2, "2015-06-02 19:10"),
            ticket(103, 3, "2015-06-02 19:10"),
            ticket(104, 0, "2015-06-02 19:10"),
        ],
    )
    fact = visits.visit_fact(r, p).collect()
    assert len(fact) == 1
    f = fact[0]
    assert (f["loyalty_user_id"], f["loyalty_reservation_id"]) == (10, 1)
    assert f["spend"] == 80.0 and f["discount"] == -5.0
    assert f["party_size"] == 2 and f["state"] == "Booked" and f["cover_count"] == 3
    assert f["pos_server_name"] == "Ann A" and f["open_date"] == dt.datetime(2015, 6, 1, 19, 10)
    assert f["elapsed_mins_rsvp_open"] == 10.0
    keys = visits.booking_ticket_rows(r, p).collect()
    assert sorted((k["loyalty_visit_id"], k["spend"]) for k in keys) == [(100, 50.0), (101, 30.0)]


def guest_rows(spark):
    # One guest, visits on Jan 11 and Nov 1 (same month-day key) and two on one day.
    r, p, i = frames(
        spark,
        bookings=[
            booking(1, 10, "2015-01-11 19:00", code="Birthday", server="S1", table="T1"),
            booking(2, 10, "2015-11-01 19:00", code=" Anniversary"),
            booking(3, 10, "2016-01-11 12:00", code="Anniversary"),
            booking(4, 10, "2016-01-11 12:00"),
            booking(5, 20, "2016-03-01 19:00", state="Cancelled"),
        ],
        tickets=[
            ticket(100, 1, "2015-01-11 19:00", server="A", table="T1", spend=40.0),
            ticket(101, 2, "2015-11-01 19:00", server="A", table="T2", spend=60.0),
            ticket(102, 3, "2016-01-11 12:00", server="B", table="T2", spend=0.0, discount=-5.0),
            ticket(103, 4, "2016-01-11 12:00", server="B", table=None, spend=20.0),
            ticket(104, 5, "2016-03-01 19:00", server=None, spend=10.0),
        ],
        items=[
            item(1, 100, 1, "Food", "12.50"),
            item(2, 100, 1, "Liquor/Beer", " 7.5 ", quantity="2"),
            item(3, 101, 2, "", "3.00"),
            item(4, 101, 2, "item_category_name", "NA"),
            item(5, 104, 5, "Wine", "NA"),
        ],
    )
    return r, p, typed_items(i)


def test_gaps_ties_and_same_day_keys(spark):
    r, p, items = guest_rows(spark)
    rows = visits.visit_rows(r, p)
    gaps = {g["loyalty_reservation_id"]: g for g in guests.visit_gaps(rows).collect()}
    assert [gaps[b]["which_visit"] for b in (1, 2, 3, 4)] == [1, 2, 3, 4]
    assert gaps[1]["days_bt_visits"] == 0.0 and gaps[4]["days_bt_visits"] == 0.0
    assert abs(gaps[2]["days_bt_visits"] - 294.0) < 1e-9
    avg = {a["loyalty_user_id"]: a["avg_days_bt_visits"] for a in guests.avg_days_between(rows).collect()}
    excl = {
        a["loyalty_user_id"]: a["avg_days_bt_visits"]
        for a in guests.avg_days_between(rows, include_first=False).collect()
    }
    assert avg[20] == 0.0 and excl[20] == 0.0
    assert abs(excl[10] - round(avg[10] * 4 / 3, 3)) < 2e-3
    fact = visits.with_fact_columns(rows)
    md = {s["loyalty_user_id"]: s["same_day_visits"] for s in guests.same_day_visits(fact).collect()}
    by_date = {s["loyalty_user_id"]: s["same_day_visits"] for s in guests.same_day_visits(fact, "date").collect()}
    assert md[10] == 3 and by_date[10] == 1 and md[20] == 0
    first = {f["loyalty_user_id"]: f for f in guests.first_visit(fact).collect()}
    assert first[10]["loyalty_reservation_id"] == 1
    last = {f["loyalty_user_id"]: f for f in guests.last_visit(fact).collect()}
    assert last[10]["loyalty_reservation_id"] == 4 and last[20]["loyalty_reservation_id"] == 5
    ties = guests.first_visit_all_ties(fact.filter(F.col("loyalty_reservation_id") >= 3)).collect()
    assert sorted(t["loyalty_reservation_id"] for t in ties) == [3, 4, 5]


def test_favourites_keep_ties_and_dims(spark):
    r, p, items = guest_rows(spark)
    fact = visits.with_fact_columns(visits.visit_rows(r, p))
    fav = sorted((f["pos_server_name"], f["visits"]) for f in guests.favourites(fact, "pos_server_name").collect()
                 if f["loyalty_user_id"] == 10)
    assert fav == [("A", 2), ("B", 2)]
    tables = {f["loyalty_user_id"]: f for f in guests.repeat_dims(fact, "pos_table", "table").collect()}
    assert tables[10]["num_of_different_tables"] == 3 and tables[10]["max_same_table"] == 2
    servers = {f["loyalty_user_id"]: f for f in guests.repeat_dims(fact, "pos_server_name", "server").collect()}
    assert servers[20]["num_of_different_servers"] == 1


def test_items_codes_states_and_views(spark):
    r, p, items = guest_rows(spark)
    piv = {x["loyalty_reservation_id"]: x for x in guests.items_pivot(items).collect()}
    assert set(piv) == {1, 5}
    assert piv[1]["Food_spend"] == 12.5 and piv[1]["Liquor_Beer_spend"] == 7.5 and piv[1]["Liquor_Beer_qty"] == 2.0
    assert piv[5]["Wine_spend"] == 0.0 and piv[5]["Wine_qty"] == 1.0
    rows = visits.visit_rows(r, p)
    codes = {c["loyalty_reservation_id"]: c["code"] for c in visits.code_by_reservation(rows).collect()}
    assert codes == {1: "Birthday", 2: "Other", 3: "Anniversary", 4: "Other", 5: "Other"}
    states = {s["loyalty_user_id"]: s for s in guests.state_visits(r).collect()}
    assert states[20]["Cancelled_visits"] == 1 and 10 not in states
    view = {v["loyalty_user_id"]: v for v in guests.user_view(r, p, items).collect()}
    assert set(view) == {10, 20}
    assert view[10]["has_repeated"] == "yes" and view[20]["has_repeated"] == "no"
    assert view[10]["Other_visits"] + view[10]["Birthday_visits"] + view[10]["Anniversary_visits"] == 4
    assert view[10]["Cancelled_visits"] == 0 and view[20]["Cancelled_visits"] == 1
    rv = guests.reservation_view(r, p, items).collect()
    assert sorted(x["loyalty_reservation_id"] for x in rv) == [1, 5]
    assert {x["loyalty_reservation_id"]: x["has_repeated"] for x in rv} == {1: "yes", 5: "no"}


def test_visit_numbers_of_a_guest_split_over_slices(spark):
    # Made-up visit rows: guest 7 holds most rows, with repeated open times,
    # so its rows span several range slices; guests 8 and 9 have a few each.
    rows = [(7, b, 1_400_000_000 + (b // 3) * 3600) for b in range(1, 601)]
    rows += [(8, 1000 + b, 1_400_000_000 + b * 86400) for b in range(5)] + [(9, 2000, 1_400_000_000)]
    df = spark.createDataFrame(rows, "loyalty_user_id long, loyalty_reservation_id long, open_s long")
    w = Window.partitionBy("loyalty_user_id").orderBy("open_s", "loyalty_reservation_id")
    want = df.select(
        "loyalty_reservation_id",
        F.row_number().over(w).alias("n"),
        F.coalesce((F.col("open_s") - F.lag("open_s").over(w)) / 86400.0, F.lit(0.0)).alias("gap"),
        F.count(F.lit(1)).over(Window.partitionBy("loyalty_user_id")).alias("c"),
    ).collect()
    for slices in (None, 32):
        ordered = guests.guest_ordered(df, slices)
        assert ordered.filter("loyalty_user_id = 7").select("_slice").distinct().count() > 1
        got = {
            r["loyalty_reservation_id"]: (r["which_visit"], r["days_bt_visits"], r["n_visits"])
            for r in guests.visit_order(ordered).collect()
        }
        assert len(got) == len(want) == 606
        for r in want:
            n, gap, c = got[r["loyalty_reservation_id"]]
            assert (n, c) == (r["n"], r["c"]) and abs(gap - r["gap"]) < 1e-12


def test_server_repeat_rate_ties_and_missing_server(spark):
    # Made-up visit rows. Guest 1: two bookings at the same first time, the
    # smaller booking id (server A) counts, then a later visit. Guest 2: one
    # visit with server A. Guest 3: first visit without a server, returns.
    rows = spark.createDataFrame(
        [
            (1, 11, 100, "B"),
            (1, 10, 100, "A"),
            (1, 12, 500, "B"),
            (2, 20, 300, "A"),
            (3, 30, 50, None),
            (3, 31, 60, "A"),
        ],
        "loyalty_user_id long, loyalty_reservation_id long, open_s long, pos_server_name string",
    )
    got = {r["pos_server_name"]: (r["first_visits"], r["returned"], r["return_pct"])
           for r in guests.server_repeat_rate(rows).collect()}
    assert got == {"A": (2, 1, 50.0), None: (1, 1, 100.0)}
