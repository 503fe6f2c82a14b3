"""CSV: text survives unchanged, and item files may come in any order."""

import pytest
from pyspark.sql import functions as F

from dinerlytics.plans import guests, refresh
from dinerlytics.sources.tables import ITEMS_SCHEMA, read_csv, read_csv_table, write_table
from tests.rows import booking, frames, item, ticket

# Made-up texts that CSV formats tend to change.
TEXTS = [
    None, "", "a,b", 'say "hi"', '"', '""', "back\\slash", '\\"', "\\N", "two\nlines", "two\r\nlines", "\r", "\n", " spaces ", "\t", "NULL", "NA", "é€😀",
    "# no comment", "x" * 100_000, 'a"\n,b', "end\\",
]


def test_text_round_trip(spark, scratch):
    rows = [(i, text, None if i % 3 else i / 7) for i, text in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, "i int, text string, number double")
    got = read_csv(spark, write_table(df, f"{scratch}/texts", "csv"), df.schema)
    assert sorted(map(tuple, got.collect()), key=lambda row: row[0]) == rows


def test_other_columns_are_refused(spark, scratch):
    path = write_table(spark.createDataFrame([(1, "a")], "id int, other string"), f"{scratch}/t", "csv")
    with pytest.raises(Exception, match="(?i)header"):
        read_csv(spark, path, spark.createDataFrame([], "id int, text string").schema).collect()


def test_views_do_not_depend_on_item_files(spark, scratch):
    r, p, i = frames(
        spark,
        [booking(n, 7 + n % 2, f"2016-0{n}-03 19:00", code='Birthday, "big"' if n == 2 else None, table="T\n1") for n in range(1, 7)],
        [ticket(100 + n, n, f"2016-0{n}-03 19:05", server=" Ann\r\nB ") for n in range(1, 7)],
        [item(n, 100 + n, n, "Wine" if n % 2 else "Food", f" {n}.50 ") for n in range(1, 7)],
    )
    paths = [write_table(df, f"{scratch}/{name}", "csv") for name, df in (("r", r), ("p", p))]
    extracts = [write_table(i.where(F.col("loyalty_visit_id").cast("int") % 3 == n), f"{scratch}/items{n}", "csv") for n in range(3)]
    assert read_csv_table(spark, extracts, "pos_items").schema == ITEMS_SCHEMA
    rows = lambda df: sorted(map(tuple, df.collect()))
    want = rows(guests.reservation_view(r, p, refresh.typed_items(i)))
    assert len(want) == 6 and want[0][3] == " Ann\r\nB "
    for number, order in enumerate((extracts, extracts[::-1])):
        assert rows(refresh.views_from_csv(spark, *paths, order, f"{scratch}/out{number}")) == want
    text = spark.read.text(f"{scratch}/out0/user_view").first()[0]
    assert text.startswith("loyalty_user_id,num_of_repeats")
    # The stored copy of the ticket lines holds only what the views are made from.
    assert spark.read.parquet(f"{scratch}/out0/pos_items").columns == list(guests.PIVOTED)
