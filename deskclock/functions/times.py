"""Timestamp and duration helpers.

Timestamps are ``timestamp_ntz`` values in UTC, and durations are whole seconds.
Totals and means sum the seconds and divide once, so results do not depend on row order.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskclock.functions import ColumnOrName, as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

_STANDARD_TIMESTAMP_PATTERN = r"^\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d\.\d\d\d\z"
_DATE_PATTERN = r"\d{4}(?:-\d\d-|/\d\d/)\d\d"
_TIME_PATTERN = r"[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_PARSEABLE_TIMESTAMP_PATTERN = (
    rf"^ *({_DATE_PATTERN}(?:{_TIME_PATTERN}|(?= *\z))){_OFFSET_PATTERN}? *\z"
)

_SECONDS_FROM_YEAR_ZERO_TO_EPOCH = 719_528 * DAY


def parse_time(text: ColumnOrName) -> Column:
    """Parse a date with an optional time of day; return null for anything else.

    Any UTC offset is ignored, because the help desk writes UTC regardless of the suffix.
    A plain Spark cast would accept a bare year and reject a slash-separated date.
    """
    text = as_column(text)
    normalized = F.replace(
        F.regexp_extract(text, _PARSEABLE_TIMESTAMP_PATTERN, 1), F.lit("/"), F.lit("-")
    )
    return (
        F.when(text.rlike(_STANDARD_TIMESTAMP_PATTERN), text)
        .otherwise(normalized)
        .try_cast("timestamp_ntz")
    )


def time_literal(timestamp: datetime) -> Column:
    """Convert a naive UTC ``datetime`` to a literal; ``lit`` would use the system time zone."""
    return F.expr(f"timestamp_ntz'{timestamp.isoformat()}'")


def _seconds_from_year_zero(timestamp: ColumnOrName) -> Column:
    """Return whole seconds since year zero, which keeps the value positive so the cast floors it."""
    return (as_column(timestamp) - F.expr("timestamp_ntz'0000-01-01'")).cast("bigint")


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return the seconds since the Unix epoch, rounded down."""
    return _seconds_from_year_zero(timestamp) - _SECONDS_FROM_YEAR_ZERO_TO_EPOCH


def from_epoch(amount: ColumnOrName, unit: str = "SECOND") -> Column:
    """Return the timestamp ``amount`` units after the Unix epoch."""
    return F.timestamp_add(unit, amount, F.expr("timestamp_ntz'1970-01-01'"))


def start_of_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    timestamp = as_column(timestamp)
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )


def start_of_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return F.trunc(as_column(timestamp).cast("date"), "month")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the second boundaries crossed from ``start`` to ``end``: 0.9 s to 1.1 s counts as one."""
    return _seconds_from_year_zero(end) - _seconds_from_year_zero(start)


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return :func:`seconds_between` in minutes, or null if either timestamp is null."""
    return seconds_between(start, end) / MINUTE


def minutes_to_seconds(minutes: ColumnOrName) -> Column:
    """Convert minutes back to exact whole seconds, as a double so that sums cannot overflow."""
    return F.rint(as_column(minutes) * MINUTE)
