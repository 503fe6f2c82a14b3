"""Time, calendar, daypart and holiday expressions.

All times are ``timestamp_ntz`` values holding the venue's wall-clock time, so
no expression here depends on the session time zone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")

# Weekday numbers as returned by ``weekday()``: Monday = 0 ... Sunday = 6.
MONDAY, THURSDAY, FRIDAY, SATURDAY, SUNDAY = 0, 3, 4, 5, 6

# English weekday names in calendar order (Monday first).
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def epoch_to_ts(col: Column) -> Column:
    """Epoch seconds to the UTC wall-clock ``timestamp_ntz`` (0 -> 1970-01-01 00:00:00)."""
    return F.timestamp_add("SECOND", col, _epoch())


def ts_to_epoch(col: Column) -> Column:
    """Inverse of :func:`epoch_to_ts`."""
    return F.timestamp_diff("SECOND", _epoch(), col)


def mothers_day(year: Column) -> Column:
    """Second Sunday of May of ``year``."""
    first_sunday = F.next_day(F.date_sub(F.make_date(year, F.lit(5), F.lit(1)), 1), "Sun")
    return F.date_add(first_sunday, 7)


@dataclass(frozen=True)
class CalendarRules:
    """Inclusive hour ranges of the dayparts and the Christmas day range.

    breakfast and lunch count Monday-Friday, brunch Saturday-Sunday, dinner
    any day, happy hour Monday-Thursday; ``happy_hour=None`` has no such flag.
    """

    breakfast: tuple[int, int] = (8, 11)
    lunch: tuple[int, int] = (11, 15)
    dinner: tuple[int, int] = (16, 23)
    brunch: tuple[int, int] = (11, 15)
    happy_hour: tuple[int, int] | None = (17, 18)
    christmas: tuple[int, int] = (24, 26)


# Rules of the current fact table.
MAIN_RULES = CalendarRules()
# Rules of the earlier fact-table version: longer lunch, later dinner, shorter
# brunch, no happy hour, and a wider Christmas window (December 20-30).
LEGACY_RULES = CalendarRules(lunch=(11, 16), dinner=(17, 23), brunch=(11, 14), happy_hour=None, christmas=(20, 30))


def _flag(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def calendar_columns(ts: Column, rules: CalendarRules = MAIN_RULES) -> dict[str, Column]:
    """Calendar and daypart columns of a wall-clock time, keyed by output name.

    Flags are 0/1 integers and may overlap (hour 11 on a weekday is breakfast
    and lunch); hours 0-7 carry no daypart flag.
    """
    hour = F.hour(ts)
    wd = F.weekday(ts)
    mon_fri = wd <= FRIDAY
    cols = {
        "day_visit": F.date_format(ts, "EEEE"),
        "year_visit": F.year(ts),
        "month_visit": F.month(ts),
        "day_of_month_visit": F.dayofmonth(ts),
        "hour_visit": hour,
        "weekday_visit": _flag(wd <= THURSDAY),
        "weekend_visit": _flag(wd >= FRIDAY),
        "breakfast_visit": _flag(mon_fri & hour.between(*rules.breakfast)),
        "lunch_visit": _flag(mon_fri & hour.between(*rules.lunch)),
        "dinner_visit": _flag(hour.between(*rules.dinner)),
        "brunch_visit": _flag((wd >= SATURDAY) & hour.between(*rules.brunch)),
    }
    if rules.happy_hour is not None:
        cols["happy_hour_visit"] = _flag((wd <= THURSDAY) & hour.between(*rules.happy_hour))
    return cols


def holiday_columns(ts: Column, rules: CalendarRules = MAIN_RULES) -> dict[str, Column]:
    """Holiday flags of the calendar date of a wall-clock time.

    Christmas: December days in ``rules.christmas``; New Year: December 31 or
    January 1; Valentine's: February 9-19; Mother's Day: the second Sunday of
    May or the Saturday before it.
    """
    d = F.to_date(ts)
    month, day = F.month(d), F.dayofmonth(d)
    md = mothers_day(F.year(d))
    return {
        "christmas_flag": _flag((month == 12) & day.between(*rules.christmas)),
        "newyears_flag": _flag(((month == 12) & (day == 31)) | ((month == 1) & (day == 1))),
        "valentine_flag": _flag((month == 2) & day.between(9, 19)),
        "mother_day_flag": _flag((d == md) | (d == F.date_sub(md, 1))),
    }


def day_order(day_name: Column) -> Column:
    """Monday = 1 ... Sunday = 7 for an English weekday name."""
    return F.array_position(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), day_name).cast("int")
