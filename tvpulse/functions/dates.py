"""Dates named by file and folder names."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_from_file_name(name: Column) -> Column:
    """The day named by ``YYYYMMDD.json``; NULL for any other name or an invalid date."""
    digits = F.substring(name, 1, 8)
    return F.when(name.rlike(r"^[0-9]{8}\.json\z"), F.try_to_date(digits, "yyyyMMdd"))


def day_from_entry_name(name: Column) -> Column:
    """The day named by an entry: ``YYYYMMDD``, or ``YYYYMM`` meaning the 1st; else NULL."""
    return (
        F.when(name.rlike(r"^[0-9]{8}\z"), F.try_to_date(name, "yyyyMMdd"))
        .when(name.rlike(r"^[0-9]{6}\z"), F.try_to_date(F.concat(name, F.lit("01")), "yyyyMMdd"))
    )


def ymd(day: dt.date) -> str:
    """A day as ``YYYYMMDD``."""
    return day.strftime("%Y%m%d")


def entry_name_bounds(start: dt.date, end_exclusive: dt.date) -> tuple[str, str]:
    """String bounds every entry name of a day in [start, end) satisfies.

    They are necessary, not sufficient, conditions; used as extra filters they
    reach the Parquet reader and prune row groups, while the exact date test
    still decides membership.
    """
    last = end_exclusive - dt.timedelta(days=1)
    return start.strftime("%Y%m"), ymd(last)


def file_name_bounds(start: dt.date, end_inclusive: dt.date) -> tuple[str, str]:
    """String bounds every ``YYYYMMDD.json`` name of a day in [start, end] satisfies."""
    return ymd(start), ymd(end_inclusive) + ".json"


def months_between(start: dt.date, end_exclusive: dt.date) -> list[str]:
    """``YYYYMM`` of every month that has a day in [start, end)."""
    months = []
    y, m = start.year, start.month
    last = end_exclusive - dt.timedelta(days=1)
    while (y, m) <= (last.year, last.month):
        months.append(f"{y:04d}{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return months
