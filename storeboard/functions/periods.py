"""Reporting periods.  Every period is a closed day range ``[start, end]``.

Bounds are computed in Python from the reporting date, so they reach the
Parquet scan as literal filters (predicate pushdown and, on tables partitioned
by month, partition pruning).  The column forms below give the same bounds for
a date column, e.g. for every day of the data at once.
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Period:
    start: dt.date
    end: dt.date

    def contains(self, day: Column | str = "day") -> Column:
        c = F.col(day) if isinstance(day, str) else day
        return c.between(F.lit(self.start), F.lit(self.end))

    def months(self) -> list[dt.date]:
        """First days of the months the period touches (for partition pruning)."""
        out, m = [], self.start.replace(day=1)
        while m <= self.end:
            out.append(m)
            m = _add_months(m, 1)
        return out


def _add_months(d: dt.date, n: int) -> dt.date:
    y, m = divmod(d.month - 1 + n, 12)
    y += d.year
    m += 1
    return d.replace(year=y, month=m, day=min(d.day, calendar.monthrange(y, m)[1]))


def trailing(as_of: dt.date, days: int) -> Period:
    """``[T - days, T]``: ``days + 1`` calendar days."""
    return Period(as_of - dt.timedelta(days=days), as_of)


def ytd(as_of: dt.date, include_prior_day: bool = True) -> Period:
    """Year to date.  By default it starts on 31 December of the previous year
    (``T - dayofyear(T)``), as the dashboard always has; ``include_prior_day=False``
    starts on 1 January."""
    start = as_of - dt.timedelta(days=as_of.timetuple().tm_yday)
    if not include_prior_day:
        start += dt.timedelta(days=1)
    return Period(start, as_of)


def year_to_date(as_of: dt.date) -> Period:
    """1 January of T's year to T."""
    return Period(as_of.replace(month=1, day=1), as_of)


def whole_year(year: int) -> Period:
    return Period(dt.date(year, 1, 1), dt.date(year, 12, 31))


def first_quarter(year: int) -> Period:
    return Period(dt.date(year, 1, 1), dt.date(year, 3, 31))


def mtd(as_of: dt.date) -> Period:
    """First day of T's month to T."""
    return Period(as_of.replace(day=1), as_of)


def since_prev_month(as_of: dt.date) -> Period:
    """First day of the month before T's month to T."""
    return Period(_add_months(as_of.replace(day=1), -1), as_of)


def full_month(as_of: dt.date) -> Period:
    """The whole calendar month of T, future days included."""
    last = calendar.monthrange(as_of.year, as_of.month)[1]
    return Period(as_of.replace(day=1), as_of.replace(day=last))


def bounds_columns(t: Column) -> dict[str, Column]:
    """All period bounds for a date column ``t``, real calendar."""
    return {
        "trailing14_start": F.date_sub(t, 14),
        "trailing30_start": F.date_sub(t, 30),
        "ytd_start": F.date_sub(t, F.dayofyear(t)),
        "mtd_start": F.trunc(t, "month"),
        "prev_month_start": F.add_months(F.trunc(t, "month"), -1),
        "month_end": F.last_day(t),
    }
