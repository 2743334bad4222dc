"""Date arithmetic on ``timestamp_ntz`` values (wall time, no zone)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400.0


def ts_lit(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def days_between(start: Column, end: Column) -> Column:
    """Signed, possibly fractional days from ``start`` to ``end``.

    Measured in whole seconds over 86,400, so 12 hours is 0.5 days.
    ``datediff`` would count calendar-day boundaries instead.
    """
    return F.timestamp_diff("SECOND", start, end) / F.lit(SECONDS_PER_DAY)


def month_start(ts: Column) -> Column:
    return F.trunc(ts.cast("date"), "month")


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """Every month's last day from the month of ``first`` to that of ``last``."""
    out = []
    year, month = first.year, first.month
    while (year, month) <= (last.year, last.month):
        nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
        out.append(nxt - dt.timedelta(days=1))
        year, month = nxt.year, nxt.month
    return out
