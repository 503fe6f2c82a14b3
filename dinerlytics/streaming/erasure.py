"""Erasure of guests who ask for it from the stored exports and the views built on them.

Bookings and tickets stay for revenue reports, under account 0, which stands for
no guest. The store is a folder with a batch table for each export and each view.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerlytics.plans.guests import guest_ordered, reservation_view_from_rows, user_view_from_rows
from dinerlytics.plans.visits import BOOKING, GUEST, TICKET, visit_rows
from dinerlytics.session import checkpointed
from dinerlytics.sources.tables import typed_items
from dinerlytics.streaming.store import read_batches, remove_replaced, replace_rows

NAMING = {"reservations": BOOKING, "pos": TICKET}  # exports that name accounts, and what their rows record
VIEWS = ("user_view", "reservation_view")


def store_views(reservations: DataFrame, pos: DataFrame, items: DataFrame, store: str) -> None:
    """Builds the guest view and the booking view from raw exports and puts them in place of the stored ones."""
    lines = typed_items(items)
    rows = guest_ordered(visit_rows(reservations, pos))
    replace_rows(user_view_from_rows(rows, reservations, lines), f"{store}/user_view")
    replace_rows(reservation_view_from_rows(rows, lines), f"{store}/reservation_view")


def erase_guests(spark: SparkSession, store: str, requests: DataFrame) -> list[str]:
    """Puts account 0 in place of the requested ones in all stored rows; returns older folders that are left.

    ``requests`` has loyalty_user_id; nulls, 0 and repeated or unknown accounts
    change nothing. The views are replaced first and the exports after them, each
    in one step. As long as an export names a requested account, a further run does
    all of it again, so one that was stopped is finished by the next. Replaced
    folders still name the erased guests. Those that this process wrote are
    removed. The others are returned, for whoever runs the storage to delete.
    """
    asked = checkpointed(requests.select(GUEST).where(F.col(GUEST) != 0).distinct().withColumn("_asked", F.lit(True)))
    exports = {name: read_batches(spark, f"{store}/{name}") for name in NAMING}

    def erased(rows: DataFrame) -> DataFrame:
        account = F.when(F.col("_asked"), F.lit(0).cast("long")).otherwise(F.col(GUEST))
        return rows.join(asked, GUEST, "left").withColumn(GUEST, account).select(*rows.columns)

    if any(not rows.join(asked, GUEST, "left_semi").isEmpty() for rows in exports.values()):
        cleaned = {name: erased(rows) for name, rows in exports.items()}
        store_views(*(rows.drop("batch") for rows in cleaned.values()), read_batches(spark, f"{store}/pos_items").drop("batch"), store)
        for name, rows in cleaned.items():
            replace_rows(rows, f"{store}/{name}")
    return [path for name in (*NAMING, *VIEWS) for path in remove_replaced(spark, f"{store}/{name}")]


def stored_accounts(spark: SparkSession, store: str) -> DataFrame:
    """The account that each stored row of bookings and tickets names."""
    parts = [
        read_batches(spark, f"{store}/{name}").select(
            F.lit(name).alias("table_name"), F.col(record).alias("record_id"), "ordinal", GUEST, "modified_on_utc"
        )
        for name, record in NAMING.items()
    ]
    return reduce(DataFrame.unionByName, parts)
