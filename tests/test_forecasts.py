"""Forecasts: what may enter them, and plain versions of their counts."""

import datetime as dt
import os

import duckdb
import numpy as np

from dinerlytics.plans import forecasts, segments
from tests.rows import booking, frames, ticket


def no_shows(spark, scratch, name, turned=None):
    """Made-up bookings: accounts with an even id often don't turn up."""
    rng, rows = np.random.default_rng(3), []
    for n in range(1, 601):
        when = dt.datetime(2016, 6, 1, 19) + dt.timedelta(days=int(rng.integers(0, 300)))
        guest = int(rng.integers(1, 60))
        state = "No Show" if rng.random() < (0.6 if guest % 2 == 0 else 0.02) else "Completed"
        rows.append([n, guest if n % 50 else 0, when, "Cancelled" if n % 40 == 0 else state])
    if turned:
        rows[turned - 1][3] = "Completed"
    r, _, _ = frames(spark, [booking(n, guest, when.strftime("%Y-%m-%d %H:%M"), state=state) for n, guest, when, state in rows])
    got = {row["loyalty_reservation_id"]: row for row in forecasts.no_show_risk(spark, r.union(r), os.path.join(scratch, name)).collect()}
    return rows, got


def test_no_show_history_and_what_it_may_see(spark, scratch):
    rows, got = no_shows(spark, scratch, "a")
    kept = [row for row in rows if row[3] != "Cancelled"]
    assert got.keys() == {n for n, _, when, _ in kept if when >= forecasts.NO_SHOW_FROM}
    for n, guest, when, state in kept:
        if n in got:
            earlier = [s for _, g, w, s in kept if g == guest and w.date() < when.date()] if guest else []
            assert (got[n]["earlier_bookings"], got[n]["earlier_no_shows"]) == (len(earlier), earlier.count("No Show"))
            assert got[n]["no_show"] == (state == "No Show")
    # A no-show of 2017 turned into a visit changes nothing on that date or earlier.
    turned = next(n for n, row in got.items() if row["no_show"])
    _, again = no_shows(spark, scratch, "b", turned)
    day = got[turned]["reservation_date"].date()
    assert all(again[n]["probability"] == row["probability"] for n, row in got.items() if row["reservation_date"].date() <= day)
    dates = spark.read.parquet(os.path.join(scratch, "a", "dates"))
    assert abs(dates.toPandas().expected_no_shows.sum() - sum(row["probability"] for row in got.values())) < 1e-9


def test_guest_value_sees_known_rows_alone(spark, scratch):
    def forecast(name, late_spend):
        bookings, tickets, number = [], [], 0
        for guest in range(1, 121):
            for year in (2014, 2015, 2016):
                for month in range(8, 9 + guest % 4):
                    number += 1
                    when = f"{year}-{month:02d}-03 19:00"
                    bookings.append(booking(number, guest, when))
                    tickets.append(ticket(number, number, when, spend=late_spend if year == 2016 else 10.0 * (guest % 4 + 1)))
        r, p, _ = frames(spark, bookings, tickets)
        return {row["loyalty_user_id"]: row for row in forecasts.guest_value_forecast(r, p, os.path.join(scratch, name)).collect()}

    got, other = forecast("a", 50.0), forecast("b", 5000.0)
    assert len(got) == 120 and all(got[guest]["forecast"] == other[guest]["forecast"] for guest in got)
    assert got[3]["known_visits"] == 8 and got[3]["known_spend"] == 320.0 and got[3]["next_spend"] == 200.0
    assert got[3]["forecast"] > got[4]["forecast"] >= 0


def test_server_expectations_equal_sql(spark, data_root):
    lv = segments.labelled_view(spark, os.path.join(data_root, "sf0.001")).checkpoint()
    got = forecasts.server_expected_revenue(lv).toPandas().sort_values("pos_server_name").reset_index(drop=True)
    db = duckdb.connect()
    db.register("labelled_view", lv.toPandas())
    want = db.sql(forecasts.SERVER_EXPECTED_REVENUE_SQL).df().sort_values("pos_server_name").reset_index(drop=True)
    assert list(got.columns) == list(want.columns) and (got.pos_server_name.fillna("") == want.pos_server_name.fillna("")).all()
    assert np.allclose(got.iloc[:, 1:].astype(float), want.iloc[:, 1:].astype(float), equal_nan=True)
    assert abs(got.revenue.sum() - got.expected_revenue.sum()) < 1e-6 and abs(got.discount.sum() - got.expected_discount.sum()) < 1e-6
