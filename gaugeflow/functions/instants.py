"""Timestamp parsing, bucketing and formatting in UTC, regardless of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    overlay,
    pmod,
    replace,
    substring_index,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_DATE_TO_MINUTE_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d"
_SECONDS_PATTERN = r":\d\d(\.\d+)?"
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"


def to_micros(interval: timedelta) -> int:
    """Convert ``interval`` to microseconds."""
    return interval // MICROSECOND


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 datetime, assuming UTC if it has no offset. Return null if invalid.

    A plain cast would also accept a time-only string and fill in the current date, making replays
    non-deterministic.
    """
    with_seconds = overlay(text, lit(":00"), len("yyyy-MM-ddTHH:mm") + 1, 0)
    normalized = (
        when(
            text.rlike(
                rf"{_DATE_TO_MINUTE_PATTERN}{_SECONDS_PATTERN}{_UTC_OFFSET_PATTERN}\z"
            ),
            text,
        )
        .when(
            text.rlike(rf"{_DATE_TO_MINUTE_PATTERN}{_SECONDS_PATTERN}\z"),
            concat(text, lit("Z")),
        )
        .when(
            text.rlike(rf"{_DATE_TO_MINUTE_PATTERN}{_UTC_OFFSET_PATTERN}\z"),
            with_seconds,
        )
        .when(text.rlike(rf"{_DATE_TO_MINUTE_PATTERN}\z"), concat(text, lit(":00Z")))
    )
    return normalized.try_cast("timestamp")


def floor_time(timestamp: Column | str, interval: timedelta) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned ``interval``."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, to_micros(interval)))


def shift_time(timestamp: Column | str, interval: timedelta) -> Column:
    """Shift ``timestamp`` by exactly ``interval``, regardless of daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(interval))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / (DAY // SECOND)).cast("int")
    )


def slot_of_day(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the zero-based index of the timestamp's ``interval``-sized bucket in the UTC day."""
    return floor(
        pmod(unix_micros(timestamp), to_micros(DAY)) / to_micros(interval)
    ).cast("int")


def format_to_second(timestamp: Column | str) -> Column:
    """Format ``timestamp`` as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    elapsed = unix_seconds(timestamp) * lit(SECOND)
    return (lit("1970-01-01").cast("timestamp_ntz") + elapsed).cast("string")


def format_to_minute(timestamp: Column | str) -> Column:
    """Format ``timestamp`` as ``yyyy-MM-dd HH:mm``."""
    return substring_index(format_to_second(timestamp), ":", 2)


def format_iso_timestamp(timestamp: Column | str, zone: str = "Z") -> Column:
    """Format ``timestamp`` as ISO-8601 with six fractional digits and the UTC suffix ``zone``."""
    fraction = pmod(unix_micros(timestamp), to_micros(SECOND)).cast("string")
    date_time = replace(format_to_second(timestamp), lit(" "), lit("T"))
    return concat(date_time, lit("."), lpad(fraction, 6, "0"), lit(zone))
