"""Date expressions that stay in DateType and ignore the session time zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> Column:
    """A date literal from a ``datetime.date`` or an ISO ``yyyy-mm-dd`` string."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)


def month_start(c) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def week_start(c) -> Column:
    """The Monday on or before the date."""
    d = F.col(c) if isinstance(c, str) else c
    return F.date_sub(d, F.weekday(d))


def period_start(c, grain: str) -> Column:
    """Start of the day, Monday week or month that holds the date."""
    d = F.col(c) if isinstance(c, str) else c
    if grain == "day":
        return d
    if grain == "week":
        return week_start(d)
    if grain == "month":
        return month_start(d)
    raise ValueError(f"grain must be 'day', 'week' or 'month', not {grain!r}")


def days_between(later, earlier) -> Column:
    """later - earlier in whole days, as an int (negative when later is earlier)."""
    return F.datediff(later, earlier).cast("int")


def months_between_starts(later_month, earlier_month) -> Column:
    """12 x year difference + month difference between two month starts."""
    return ((F.year(later_month) - F.year(earlier_month)) * 12
            + (F.month(later_month) - F.month(earlier_month))).cast("int")
