"""Compaction of batch tables: nothing is lost or doubled, wherever it stops."""

import os
import shutil

from dinerlytics.streaming import maintenance, store
from tests.rows import frames, ticket


def loaded(spark, table):
    """Three loads of made-up tickets, one of them sent twice, with late ones for an earlier month."""
    months = ["2016-01-05 12:00", "2016-02-05 12:00", "2016-01-31 23:00"]
    tickets = [ticket(n, 0, months[n % 3], spend=float(n)) for n in range(12)]
    for batch in range(3):
        _, pos, _ = frames(spark, tickets=tickets[batch * 4 : batch * 4 + 4] + tickets[:1])
        store.write_batch(pos.select("*", maintenance.open_month()), table, batch, [maintenance.MONTH])


def rows(spark, table):
    return sorted(repr(tuple(row)) for row in store.read_batches(spark, table).drop("batch", maintenance.MONTH).collect())


def test_compaction_keeps_every_row_in_few_files(spark, scratch):
    table = f"{scratch}/tickets"
    loaded(spark, table)
    before = rows(spark, table)
    assert len(before) == 15
    report = {str(r["open_month"]): r for r in maintenance.compact_tickets(spark, table).collect()}
    assert rows(spark, table) == before
    assert report["2016-01-01"]["files_before"] >= 3 and {r["files_after"] for r in report.values()} == {1}
    assert sum(r["stored_rows"] for r in report.values()) == 15
    assert [name for name in os.listdir(table) if name.startswith("batch=")] == []
    again = maintenance.compact_tickets(spark, table).collect()
    assert rows(spark, table) == before and {r["files_before"] for r in again} == {1}
    # A later load is read beside the merged files, and merged in its turn.
    _, pos, _ = frames(spark, tickets=[ticket(99, 0, "2016-01-01 10:00")])
    store.write_batch(pos.select("*", maintenance.open_month()), table, 3, [maintenance.MONTH])
    assert len(rows(spark, table)) == 16
    store.compact(spark, table, maintenance.MONTH)
    assert len(rows(spark, table)) == 16 and len([n for n in os.listdir(table) if "=" in n]) == 1


def test_stops_during_compaction(spark, scratch):
    table = f"{scratch}/tickets"
    loaded(spark, table)
    before = rows(spark, table)
    shutil.copytree(table, f"{scratch}/copy")
    store.compact(spark, table, maintenance.MONTH)
    # Stopped before the mark of completeness: readers stay with the old files.
    base = os.path.join(scratch, "copy", "base=000000000002")
    shutil.copytree(os.path.join(table, "base=000000000002"), base)
    os.remove(os.path.join(base, "_SUCCESS"))
    assert rows(spark, f"{scratch}/copy") == before
    # Stopped after it, with the old files still there: readers use the new ones alone.
    open(os.path.join(base, "_SUCCESS"), "w").close()
    assert rows(spark, f"{scratch}/copy") == before
    # Folders that another process wrote are named, not removed.
    left = store.compact(spark, f"{scratch}/copy", maintenance.MONTH)
    assert len(left) == 3 and all(os.path.isdir(path) for path in left) and rows(spark, f"{scratch}/copy") == before


def test_keyed_tables_keep_the_latest_row(spark, scratch):
    for batch, values in enumerate(([(1, "a"), (2, "b")], [(2, "c")], [(3, "d")])):
        store.write_batch(spark.createDataFrame(values, "id int, v string"), f"{scratch}/keyed", batch)
    store.compact(spark, f"{scratch}/keyed", key=["id"])
    assert sorted(map(tuple, store.read_batches(spark, f"{scratch}/keyed").drop("batch").select("id", "v").collect())) == [(1, "a"), (2, "c"), (3, "d")]
    store.write_batch(spark.createDataFrame([(1, "e")], "id int, v string"), f"{scratch}/keyed", 3)
    assert {r["id"]: r["v"] for r in store.current(spark, f"{scratch}/keyed", ["id"]).collect()} == {1: "e", 2: "c", 3: "d"}
