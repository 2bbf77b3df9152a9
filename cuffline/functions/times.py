"""Timestamp helpers that always parse and format in UTC."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    replace,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?"
_TIMEZONE_PATTERN = r"(Z|[+-]\d\d:\d\d)"


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, from the Unix epoch."""
    return floor(unix_seconds(timestamp) / period_seconds)


def period_start(period_index: Column, period_seconds: int) -> Column:
    """Return the start timestamp of a period identified by `period_number`."""
    return timestamp_seconds(period_index * period_seconds)


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def midnight(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(), dt.UTC)


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def format_iso(timestamp: Column | str) -> Column:
    """Format as ISO 8601 with a +00:00 offset, including six-digit microseconds if nonzero."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_text = timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast("string")
    micros = pmod(unix_micros(timestamp), lit(MICROS_PER_SECOND))
    fraction = when(micros > 0, concat(lit("."), lpad(micros.cast("string"), 6, "0")))
    return concat_ws("", replace(utc_text, lit(" "), lit("T")), fraction, lit("+00:00"))


def parse_iso(text: Column) -> Column:
    """Parse a strict ISO 8601 date or datetime into a timestamp, returning null if invalid.

    The time defaults to midnight and the time zone defaults to UTC.
    """
    suffix = (
        when(text.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}{_TIMEZONE_PATTERN}\z"), "")
        .when(text.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}\z"), "Z")
        .when(text.rlike(rf"\A{_DATE_PATTERN}\z"), "T00:00:00Z")
    )
    return concat(text, suffix).try_cast("timestamp")
