"""Timestamp parsing and arithmetic in UTC.

Everything is computed from microseconds since the epoch, so no result depends on the time zone of
the session or the machine.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    current_timezone,
    date_from_unix_date,
    instr,
    lit,
    octet_length,
    pmod,
    timestamp_micros,
    unix_micros,
    weekday,
    when,
)

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_DATE_LENGTH = len("YYYY-MM-DD")
_DATE_AND_CLOCK_LENGTH = len("YYYY-MM-DDThh:mm:ss")
_ZONE_SUFFIX = r"(Z|[+-]\d\d:\d\d)$"
_UTC_ALIASES = ("UTC", "Etc/UTC", "GMT", "Z", "+00:00")


def parse_time(text: Column) -> Column:
    """Parse an ISO-8601 string into a timestamp, returning null if it is invalid.

    The time zone defaults to UTC, and date-only values resolve to midnight. A plain Spark cast would also
    accept partial values such as a year or a time of day, and would use the session time zone. Appending
    the zone suffix costs more than the cast itself, so that step is constant-folded away in a UTC session.
    """
    length = octet_length(text)
    is_date_only = length == _DATE_LENGTH
    is_complete = (instr(text, "-") == len("YYYY-")) & (
        is_date_only | (length >= _DATE_AND_CLOCK_LENGTH)
    )
    text_with_zone = (
        when(current_timezone().isin(*_UTC_ALIASES) | text.rlike(_ZONE_SUFFIX), text)
        .when(is_date_only, concat(text, lit("T00:00:00Z")))
        .otherwise(concat(text, lit("Z")))
    )
    return when(is_complete, text_with_zone).try_cast("timestamp")


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer floor division, so that timestamps before 1970 are also bucketed correctly."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def time_bucket_index(timestamp: Column | str, width_micros: int) -> Column:
    """Return the index of the time bucket containing the timestamp, counted from the epoch."""
    return floor_div(unix_micros(timestamp), width_micros)


def time_bucket_start(timestamp: Column | str, width_micros: int) -> Column:
    """Return the start of the epoch-aligned time bucket containing the timestamp."""
    return timestamp_micros(time_bucket_index(timestamp, width_micros) * width_micros)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of day, from 0 to 23."""
    return call_function("div", pmod(unix_micros(timestamp), lit(DAY)), lit(HOUR)).cast(
        "int"
    )


def utc_weekday(timestamp: Column | str) -> Column:
    """Return the ISO weekday in UTC, from 1 (Monday) to 7 (Sunday)."""
    return weekday(utc_date(timestamp)) + 1


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def add_micros(timestamp: Column | str, micros: int) -> Column:
    return timestamp_micros(unix_micros(timestamp) + micros)
