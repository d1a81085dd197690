"""UTC date and time expressions.

These use epoch arithmetic, so results are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    month,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
    year,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
HOURS_PER_WEEK = 168
SATURDAY = 5


def epoch_hour(ts: Column | str) -> Column:
    """Return the number of whole hours since 1970-01-01 00:00 UTC."""
    return floor(unix_seconds(ts) / SECONDS_PER_HOUR)


def from_epoch_hour(hours: Column) -> Column:
    """Return the start timestamp of an epoch hour."""
    return timestamp_seconds(hours * SECONDS_PER_HOUR)


def next_full_hour(ts: Column | str) -> Column:
    """Return the first hour boundary strictly after ``ts``, e.g. 15:00 for 14:00:00."""
    return from_epoch_hour(epoch_hour(ts) + 1)


def add_hours(ts: Column | str, hours: int) -> Column:
    """Shift ``ts`` by the given number of elapsed hours."""
    return timestamp_micros(
        unix_micros(ts) + hours * SECONDS_PER_HOUR * MICROS_PER_SECOND
    )


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour of day, from 0 to 23."""
    return pmod(epoch_hour(ts), lit(24)).cast("int")


def day_of_week(ts: Column | str) -> Column:
    """Return the UTC day of week, from 0 (Monday) to 6 (Sunday)."""
    return weekday(utc_date(ts))


def is_weekend(date: Column | str) -> Column:
    """Return whether a date is a Saturday or Sunday."""
    return weekday(date) >= SATURDAY


def hour_start(date: str = "date", hour: str = "hour") -> Column:
    """Build the start-of-hour timestamp from UTC date and hour columns."""
    return from_epoch_hour(unix_date(date).cast("long") * 24 + col(hour))


def month_label(date: Column | str) -> Column:
    """Format a date's month as YYYYMM."""
    return lpad((year(date) * 100 + month(date)).cast("string"), 6, "0")


def utc_month(ts: Column | str) -> Column:
    """Format a timestamp's UTC month as YYYYMM."""
    return month_label(utc_date(ts))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds, negative if ``end`` is before ``start``."""
    return unix_micros(end) - unix_micros(start)


def in_range(ts: str, start: datetime | None, end: datetime | None) -> Column:
    """Build the predicate ``start <= ts < end``. A bound of None leaves that side unbounded."""
    condition = lit(True)
    if start is not None:
        condition &= col(ts) >= lit(start)
    if end is not None:
        condition &= col(ts) < lit(end)
    return condition


def calendar_features(ts: str) -> list[Column]:
    """Return the hour, day-of-week and weekend feature columns used by the forecaster."""
    return [
        utc_hour(ts).alias("hour"),
        day_of_week(ts).alias("day_of_week"),
        is_weekend(utc_date(ts)).cast("int").alias("is_weekend"),
    ]
