"""UTC calendar arithmetic that does not depend on the session's time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

from probewatch.functions.integers import floor_div

TICK = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
NOMINAL_CADENCE = timedelta(minutes=10)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // TICK


def period_index(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the index, counted from the epoch, of the `interval` containing `timestamp`."""
    return floor_div(unix_micros(timestamp), to_micros(interval))


def period_start(timestamp: Column | str, interval: timedelta) -> Column:
    """Truncate `timestamp` to the start of its epoch-aligned period of length `interval`."""
    return timestamp_micros(period_index(timestamp, interval) * to_micros(interval))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate `timestamp` to the start of its UTC hour."""
    return period_start(timestamp, HOUR)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of `timestamp`."""
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def micros_of_day(timestamp: Column | str) -> Column:
    """Return the number of microseconds since UTC midnight."""
    return pmod(unix_micros(timestamp), lit(to_micros(DAY)))


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(period_index(timestamp, HOUR), lit(24)).cast("int")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional number of days from `start` to `end`."""
    return micros_between(start, end) / to_micros(DAY)


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add an exact duration to `timestamp`, unaffected by daylight saving transitions."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))
