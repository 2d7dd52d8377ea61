"""Arithmetic on timezone-naive (TIMESTAMP_NTZ) timestamps.

Feed timestamps have no time zone. Casts, `date_trunc` and `date_format` would convert them via the session
time zone and shift any that fall in a DST gap, so these functions work on epoch microseconds instead.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    lit,
    pmod,
    timestamp_micros,
    to_timestamp_ltz,
    to_timestamp_ntz,
    unix_micros,
)

SECOND_US = 10**6
MINUTE_S = 60
QUARTER_HOUR_S = 900
HOUR_S = 3600
DAY_S = 86400
WEEK_S = 604800
# Upper bound for any interval or time slice: exceeds the calendar range, but can't overflow when added to a timestamp.
LONGEST_SPAN_S = 10_000 * 366 * DAY_S

# Time slices of every length are aligned to this origin.
SLICE_ORIGIN = datetime(2014, 1, 1)
_ORIGIN_US = (SLICE_ORIGIN - datetime(1970, 1, 1)) // timedelta(microseconds=1)

# Passing a format makes Spark change the type without a time zone conversion. It is ignored for timestamp inputs.
_UNUSED_FORMAT = "yyyy"


def as_instant(timestamp: Column | str) -> Column:
    """Interpret a TIMESTAMP_NTZ as UTC, for watermarks and other functions that require a TIMESTAMP_LTZ."""
    return to_timestamp_ltz(timestamp, lit(_UNUSED_FORMAT))


def as_wall_time(instant: Column | str) -> Column:
    """Convert an instant to a TIMESTAMP_NTZ in UTC; the inverse of `as_instant`."""
    return to_timestamp_ntz(instant, lit(_UNUSED_FORMAT))


def microseconds(timestamp: Column | str) -> Column:
    """Convert a timestamp to a bigint of microseconds since the Unix epoch."""
    return unix_micros(as_instant(timestamp))


def from_microseconds(epoch_us: Column | str) -> Column:
    """Convert epoch microseconds to a TIMESTAMP_NTZ; the inverse of `microseconds`."""
    return as_wall_time(timestamp_micros(epoch_us))


def moment(value: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal; `lit` would interpret the value in the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def log_date() -> Column:
    """Return the date of a log row's `start_time`."""
    return expr("CAST(start_time AS DATE) AS log_date")


def _seconds_to_us(seconds: Column | int) -> Column:
    return lit(seconds).cast("bigint") * SECOND_US


def plus_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add an integer number of seconds, which may be negative, to a timestamp."""
    return from_microseconds(microseconds(timestamp) + _seconds_to_us(seconds))


def slice_start(timestamp: Column | str, seconds: Column | int) -> Column:
    """Floor a timestamp to the start of its time slice of length `seconds`."""
    epoch_us = microseconds(timestamp)
    return from_microseconds(
        epoch_us - pmod(epoch_us - _ORIGIN_US, _seconds_to_us(seconds))
    )
