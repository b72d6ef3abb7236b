"""Reporting months, period keys and time arithmetic that does not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def as_date(value) -> dt.date:
    """Accept a date, a datetime or an ISO string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def day_start_micros(d: Column) -> Column:
    """Microseconds since the epoch of 00:00 UTC on date ``d``."""
    return F.unix_date(d).cast("long") * F.lit(MICROS_PER_DAY)


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def reporting_period(as_of: Column, offset: Column) -> Column:
    """First day of the month ``offset`` months before the month of ``as_of``."""
    return F.add_months(F.trunc(as_of, "month"), -offset)


def reporting_period_as_written(as_of: Column, offset: Column) -> Column:
    """The period as the legacy procedure builds it for pass ``x = offset + 1``.

    The year is taken from ``as_of - x`` months and the month from ``as_of - (x - 1)``
    months, so January (and, in the second pass, February) periods land a year early.
    """
    x = offset + F.lit(1)
    return F.make_date(F.year(F.add_months(as_of, -x)), F.month(F.add_months(as_of, -(x - 1))), F.lit(1))


def period_key(d: Column) -> Column:
    """A period as its eight-digit ``YYYYMM01`` text key."""
    return F.date_format(d, "yyyyMMdd")


def late_row(period: Column, loaded_at: Column) -> Column:
    """True when a row arrived on or after the first day of the second month after its period.

    Such rows fall outside the two-month window a scheduled refresh recomputes.
    """
    return F.unix_micros(loaded_at) >= day_start_micros(F.add_months(period, 2))


def delay_days(period: Column, loaded_at: Column) -> Column:
    """Days, as a real number, from 00:00 UTC of the period's first day to the load time."""
    return (F.unix_micros(loaded_at) - day_start_micros(period)).cast("double") / F.lit(float(MICROS_PER_DAY))


def month_range(first: dt.date, last: dt.date) -> list[dt.date]:
    """Month starts from ``first`` to ``last`` inclusive."""
    out, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        out.append(dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out
