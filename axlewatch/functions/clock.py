"""Time arithmetic in integer microseconds and UTC, independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_TIMESTAMP_FORMAT_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}
_FULL_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
)
_ISO_TIMESTAMP_PATTERN = (
    r"^(\d{4})-?(\d\d)-?(\d\d)"
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for windows, watermarks and triggers."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the full 64-bit range."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def period_number(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned period of length ``duration`` containing ``timestamp``."""
    return floor_div(F.unix_micros(timestamp), to_micros(duration))


def period_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the start of the epoch-aligned period of length ``duration`` containing ``timestamp``."""
    return F.timestamp_micros(period_number(timestamp, duration) * to_micros(duration))


def utc_date(timestamp: Column | str) -> Column:
    """Return the calendar date of ``timestamp`` in UTC."""
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def date_literal(day: date) -> Column:
    """Return ``day`` as a date column. ``lit(day)`` uses Java's legacy calendar, which fails for very old dates."""
    return F.lit(day.isoformat()).cast("date")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def elapsed(start: Column | str, end: Column | str, unit: timedelta = SECOND) -> Column:
    """Return the time from ``start`` to ``end`` measured in ``unit``, including the fractional part."""
    return micros_between(start, end) / to_micros(unit)


def is_within_interval(
    start: Column | str, end: Column | str, duration: timedelta
) -> Column:
    """Return whether ``end`` is at most ``duration`` after ``start``."""
    return micros_between(start, end) <= to_micros(duration)


def format_timestamp(timestamp: Column) -> Column:
    """Format ``timestamp`` in UTC with microsecond precision, e.g. ``2025-03-04T10:00:00.120000+00:00``."""
    return F.when(
        timestamp.isNotNull(), F.to_csv(F.struct(timestamp), _TIMESTAMP_FORMAT_OPTIONS)
    )


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 string, assuming UTC if it has no offset. Return null for any other input.

    A plain cast is not sufficient: it parses ``12:30:00`` as a time today and ``2024`` as January 1, and
    it defaults to the session time zone.
    """
    normalized = F.regexp_replace(
        text, _ISO_TIMESTAMP_PATTERN, "$1-$2-$3T$4:$5:$6.$7$8"
    )
    zero_filled = F.regexp_replace(normalized, r"(?<=[T:.])(?!\d)", "00")
    with_offset = F.regexp_replace(zero_filled, r"(\.\d+)\z", "$1Z")
    full_timestamp = F.when(text.rlike(_FULL_TIMESTAMP_PATTERN), text).when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), with_offset
    )
    return full_timestamp.try_cast("timestamp")
