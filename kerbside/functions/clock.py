"""Date and time expressions. All use UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside.functions.columns import ColumnLike, as_column

MICROS_PER_MINUTE = 60_000_000

_DATETIME_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?"
)
_UTC_OFFSET_PATTERN = r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)"
_CLOCK_TIME_PATTERN = r"\A(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]\z"


def parse_timestamp(text: ColumnLike) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null for invalid input."""
    text = as_column(text)
    with_seconds = F.when(F.substring(text, 17, 1) == ":", text).otherwise(
        F.overlay(text, F.lit(":00"), 17, 0)
    )
    return (
        F.when(
            text.rlike(rf"{_DATETIME_PATTERN}\z"), F.concat(with_seconds, F.lit("Z"))
        )
        .when(text.rlike(rf"{_DATETIME_PATTERN}{_UTC_OFFSET_PATTERN}\z"), with_seconds)
        .try_cast("timestamp")
    )


def is_clock_time(text: ColumnLike) -> Column:
    """Check for a 24-hour ``H:M`` time with one or two digits per field: ``9:5`` is valid, ``24:00`` is not."""
    return as_column(text).rlike(_CLOCK_TIME_PATTERN)


def clock_minutes(text: ColumnLike) -> Column:
    """Convert an ``H:M`` time to minutes since midnight. Return null for invalid input."""
    hour, minute = (
        F.substring_index(as_column(text), ":", index).try_cast("int")
        for index in (1, -1)
    )
    return F.when(is_clock_time(text), hour * 60 + minute)


def timestamp_from_minutes(day: ColumnLike, minutes: ColumnLike = 0) -> Column:
    """Return the timestamp ``minutes`` after midnight UTC on the given date."""
    return F.timestamp_seconds(
        F.unix_date(as_column(day)).cast("bigint") * 86_400 + as_column(minutes) * 60
    )


def hour_of_day(timestamp: ColumnLike) -> Column:
    """Extract the UTC hour (0-23) from a timestamp."""
    return F.pmod(F.floor(F.unix_seconds(as_column(timestamp)) / 3600), F.lit(24)).cast(
        "int"
    )


def micros_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the integer microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.unix_micros(as_column(end)) - F.unix_micros(as_column(start))


def minutes_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the unrounded minutes from ``start`` to ``end``."""
    return micros_between(start, end) / MICROS_PER_MINUTE
