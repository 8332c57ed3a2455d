"""Calendar helpers on epoch seconds that never depend on the session time zone.

Event times are epoch seconds.  Dates, hours and weeks are derived with
integer arithmetic on the UTC day number, so a Spark session configured for any
time zone gives the same answer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_day(seconds: str | Column) -> Column:
    """UTC day number (days since 1970-01-01) of an epoch-second value."""
    return F.floor(_c(seconds).cast("long") / SECONDS_PER_DAY).cast("int")


def event_date(seconds: str | Column = "timestamp") -> Column:
    """UTC calendar date of an epoch-second value; null stays null."""
    return F.date_from_unix_date(epoch_day(seconds))


def utc_date_of_timestamp(ts: str | Column) -> Column:
    """UTC calendar date of a Spark timestamp, whatever the session time zone."""
    return F.date_from_unix_date(epoch_day(F.unix_seconds(_c(ts))))


def hour_of_day(seconds: str | Column = "timestamp") -> Column:
    """UTC hour 0..23 of an epoch-second value."""
    return (F.pmod(_c(seconds).cast("long"), F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR).cast("int")


def week_start(seconds: str | Column = "timestamp") -> Column:
    """Monday (UTC) that starts the calendar week of an epoch-second value.

    Day 0 (1970-01-01) was a Thursday, so ``(day + 3) mod 7`` is the number of
    days since the preceding Monday.
    """
    day = epoch_day(seconds)
    return F.date_from_unix_date(day - F.pmod(day + 3, F.lit(7)))
