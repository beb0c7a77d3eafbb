"""Date and timestamp helpers that are independent of the session time zone.

Most Spark timestamp functions convert TIMESTAMP_NTZ values through the session time zone, which shifts
readings that fall in a daylight-saving gap. Interval arithmetic does not, so these helpers rely on it instead.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    lit,
    regexp_replace,
    replace,
    to_date,
    trunc,
    when,
)

# Durations in microseconds.
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_YEAR_ONE = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def to_micros(timestamp: str) -> Column:
    """Convert a TIMESTAMP_NTZ to microseconds since the Unix epoch."""
    return expr(f"({timestamp} - {_EPOCH}) div INTERVAL 1 MICROSECOND")


def time_bucket(timestamp: Column, bucket_size: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains a TIMESTAMP_NTZ."""
    return call_function("div", timestamp - expr(_YEAR_ONE), lit(bucket_size))


def epoch_hours_to_timestamp(hours: Column) -> Column:
    """Convert whole hours since the Unix epoch to a TIMESTAMP_NTZ."""
    return expr(_EPOCH) + hours.cast("interval hour")


def month_start(date: Column | str) -> Column:
    """Truncate a date or TIMESTAMP_NTZ to the first day of its month."""
    return trunc(to_date(date), "month")


def format_compact_date(date: Column) -> Column:
    """Format a date as a ``yyyyMMdd`` string."""
    return replace(date.cast("string"), lit("-"))


def parse_compact_timestamp(text: Column) -> Column:
    """Parse a ``yyyyMMddHHmm`` string as a TIMESTAMP_NTZ, returning null if it is invalid."""
    pattern = r"^(?!0000)(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)\z"
    iso_text = regexp_replace(text, pattern, "$1-$2-$3 $4:$5:00")
    return when(text.rlike(pattern), iso_text.try_cast("timestamp_ntz"))
