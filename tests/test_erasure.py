"""Erasure of guests from stored exports and views, also after a stop."""

import os

import pytest

from dinerlytics.plans.guests import reservation_view, user_view
from dinerlytics.sources.tables import typed_items
from dinerlytics.streaming import erasure, store
from tests.rows import booking, frames, item, ticket

# Made-up guests 11, 12 and 13; booking 3 names first guest 12 and then guest 13.
BOOKINGS = [
    booking(1, 11, "2016-03-01 18:00"), booking(2, 12, "2016-03-02 18:00"), booking(2, 12, "2016-03-02 18:00"),
    booking(3, 12, "2016-03-03 18:00", ordinal=2), booking(3, 13, "2016-03-03 18:00"), booking(4, 0, "2016-03-04 18:00"),
]
TICKETS = [ticket(100 + n, n, f"2016-03-0{n} 18:00", uid=uid) for n, uid in ((1, 11), (2, 12), (3, 13), (4, 0))]
ITEMS = [item(n, 100 + n, n, "FOOD", "20") for n in range(1, 5)]


def rows(df):
    return sorted(repr(sorted(row.asDict().items())) for row in df.drop("batch").collect())


@pytest.fixture()
def stored(spark, scratch):
    exports = frames(spark, BOOKINGS, TICKETS, ITEMS)
    for name, df in zip(("reservations", "pos", "pos_items"), exports):
        store.write_batch(df, f"{scratch}/{name}", 0)
    erasure.store_views(*exports, scratch)
    return scratch


def check_erased(spark, folder):
    without = [tuple(0 if n == 2 and value == 12 else value for n, value in enumerate(row)) for row in BOOKINGS]
    tickets = [tuple(0 if n == 3 and value == 12 else value for n, value in enumerate(row)) for row in TICKETS]
    r, p, i = frames(spark, without, tickets, ITEMS)
    read = lambda name: store.read_batches(spark, f"{folder}/{name}")
    assert rows(read("reservations")) == rows(r) and rows(read("pos")) == rows(p)
    assert rows(read("user_view")) == rows(user_view(r, p, typed_items(i)))
    assert rows(read("reservation_view")) == rows(reservation_view(r, p, typed_items(i)))
    assert all(len([name for name in os.listdir(f"{folder}/{table}") if "=" in name]) == 1 for table in os.listdir(folder))


def test_erased_guests_leave_every_table(spark, stored):
    requests = spark.createDataFrame([(12,), (12,), (0,), (None,), (999,)], "loyalty_user_id long")
    assert erasure.erase_guests(spark, stored, requests) == []
    check_erased(spark, stored)
    folders = os.listdir(f"{stored}/reservations")
    assert erasure.erase_guests(spark, stored, requests) == [] and os.listdir(f"{stored}/reservations") == folders
    # Later loads are read beside the changed rows.
    store.write_batch(frames(spark, [booking(5, 14, "2016-03-05 18:00")])[0], f"{stored}/reservations", 1)
    assert store.read_batches(spark, f"{stored}/reservations").count() == len(BOOKINGS) + 1


@pytest.mark.parametrize("steps", [1, 2, 3])
def test_a_stopped_erasure_is_finished_by_the_next(spark, stored, monkeypatch, steps):
    requests = spark.createDataFrame([(12,)], "loyalty_user_id long")
    done = []

    def stop_after(df, table):
        if len(done) == steps:
            raise InterruptedError
        done.append(table)
        store.replace_rows(df, table)

    with monkeypatch.context() as patched:
        patched.setattr(erasure, "replace_rows", stop_after)
        with pytest.raises(InterruptedError):
            erasure.erase_guests(spark, stored, requests)
    assert store.read_batches(spark, f"{stored}/reservations").count() == len(BOOKINGS)
    assert erasure.erase_guests(spark, stored, requests) == []
    check_erased(spark, stored)
