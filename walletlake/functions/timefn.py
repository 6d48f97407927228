"""Time helpers for ``timestamp_ntz`` columns (wall-clock UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from walletlake.config import LOCAL_OFFSET_HOURS


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trunc_ts(c, unit: str) -> Column:
    """Truncate a wall-clock timestamp to ``unit`` and keep it wall-clock.

    ``date_trunc`` returns a session-zone timestamp; casting back gives the
    same wall-clock value as a ``timestamp_ntz``.
    """
    return F.date_trunc(unit, col_(c)).cast("timestamp_ntz")


def time_of_parts(year="year", month="month", day="day", hour=None) -> Column:
    """The time that whole numbers name, NULL if they form none."""
    return F.try_make_timestamp_ntz(col_(year), col_(month), col_(day), F.lit(0) if hour is None else col_(hour), F.lit(0), F.lit(0))


def hour_of(c) -> Column:
    return trunc_ts(c, "hour")


def day_of(c) -> Column:
    return F.to_date(col_(c))


def month_of(c) -> Column:
    """First day of the month, as a date."""
    return F.trunc(F.to_date(col_(c)), "month")


def week_of(c) -> Column:
    """Monday of the ISO week, as a date."""
    return F.date_trunc("week", F.to_date(col_(c))).cast("date")


def shift_hours(c, hours: int) -> Column:
    return col_(c) + F.make_dt_interval(F.lit(0), F.lit(hours))


def local_time(c) -> Column:
    """Business-local wall clock (UTC minus three hours)."""
    return shift_hours(c, LOCAL_OFFSET_HOURS)


def ts_literal(value) -> Column:
    """A ``timestamp_ntz`` literal from a string, date or datetime."""
    return F.lit(str(value)).cast("timestamp_ntz")


def date_literal(value) -> Column:
    return F.lit(str(value)).cast("date")


def from_epoch_millis(c) -> Column:
    """Epoch milliseconds to a UTC timestamp, truncated to whole seconds.

    Source systems export login and balance times as integer milliseconds;
    integer division drops the milliseconds, as the finance tables expect.
    """
    seconds = F.floor(col_(c).cast("long") / F.lit(1000))
    return F.timestamp_seconds(seconds).cast("timestamp_ntz")
