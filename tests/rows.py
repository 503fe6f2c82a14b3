"""Builders of small raw export rows for unit tests (all values made up)."""

import calendar
import datetime as dt

from dinerlytics.sources.tables import ITEMS_SCHEMA, POS_SCHEMA, RESERVATIONS_SCHEMA


def epoch(text: str) -> int:
    """'YYYY-MM-DD HH:MM' read as UTC wall-clock time -> epoch seconds."""
    return calendar.timegm(dt.datetime.strptime(text, "%Y-%m-%d %H:%M").timetuple())


def booking(rid, uid, when, *, ordinal=1, code=None, state="Completed", party=2, server=None, table=None,
            made=None, modified=None):
    t = epoch(when)
    m = epoch(made) if made else t - 86400
    return (rid, ordinal, uid, 5100, code, state, party, server, table, m, t, m, modified or m)


def ticket(vid, rid, when, *, spend=100.0, discount=0.0, server="Ann A", table="T01", covers=2, ordinal=1,
           uid=0, server_id=4100, created=None):
    t = epoch(when)
    c = epoch(created) if created else t + 3600
    return (vid, ordinal, rid, uid, server_id, server, table, covers, discount, spend, t, t + 3000, c, c)


def item(line, vid, rid, category, amount, quantity="1", loyalty="Food", sub="Mains", venue="5121"):
    return (str(line), str(vid), str(rid), venue, "5100", "Dish", category, sub, loyalty, amount, amount, "0",
            quantity)


def frames(spark, bookings=(), tickets=(), items=()):
    return (
        spark.createDataFrame(list(bookings), RESERVATIONS_SCHEMA),
        spark.createDataFrame(list(tickets), POS_SCHEMA),
        spark.createDataFrame(list(items), ITEMS_SCHEMA),
    )
