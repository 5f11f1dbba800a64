"""Timestamp arithmetic on epoch microseconds, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

# 1970-01-01 was a Thursday (Monday = 0).
_EPOCH_WEEKDAY = 3


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format `duration` as an interval string for windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def period_number(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the number of whole periods of `duration` from the Unix epoch to `timestamp`."""
    return floor_div(F.unix_micros(timestamp), to_micros(duration))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate `timestamp` to the hour in UTC."""
    return F.timestamp_micros(period_number(timestamp, HOUR) * to_micros(HOUR))


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the start date (Monday) of the UTC week containing `timestamp`."""
    week = floor_div(
        F.unix_micros(timestamp) + to_micros(_EPOCH_WEEKDAY * DAY), to_micros(WEEK)
    )
    return F.date_from_unix_date((week * 7 - _EPOCH_WEEKDAY).cast("int"))
