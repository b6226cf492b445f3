"""Date helpers."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_day(ts) -> Column:
    """Calendar date of a zone-less timestamp."""
    return F.to_date(_col(ts))


def completed_years(start, as_of: _dt.date | str) -> Column:
    """Whole years from ``start`` to ``as_of``: the year difference, minus one
    while the (month, day) anniversary in the as_of year is still ahead. A
    29 February start completes its year on 1 March in common years; starts
    after ``as_of`` give negative values by the same rule."""
    as_of = _dt.date.fromisoformat(str(as_of))
    s = _col(start)
    not_reached = (F.month(s) > as_of.month) | (
        (F.month(s) == as_of.month) & (F.dayofmonth(s) > as_of.day))
    return (F.lit(as_of.year) - F.year(s) - F.when(not_reached, 1).otherwise(0)).cast("int")


def days_before(ts, days: int) -> Column:
    """``ts - INTERVAL 'n days'`` as an exact day-time interval."""
    return _col(ts) - F.make_dt_interval(F.lit(days))
