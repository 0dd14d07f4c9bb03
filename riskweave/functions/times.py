"""Timestamp and date helpers that are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)

# JSON options that let timestamps round-trip; the default format loses microsecond precision.
MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX",
    "timeZone": "UTC",
}

# Accepted date and timestamp formats. Spark's casts alone are much more lenient.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"T\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)"


def micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def parse_strict_date(text: Column) -> Column:
    """Parse a YYYY-MM-DD date, returning null if it is invalid."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def strict_instant(text: Column) -> Column:
    """Parse a YYYY-MM-DDThh:mm:ss[.ffffff] timestamp with Z or an offset, or null if invalid."""
    return F.when(
        text.rlike(rf"\A{_TIMESTAMP_PATTERN}\z"), text.try_cast("timestamp_ltz")
    )


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return a timestamp's epoch-aligned bucket index, with `width` truncated to whole seconds."""
    return F.floor(F.unix_seconds(timestamp) / int(width.total_seconds()))


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def utc_midnight(day: Column) -> Column:
    """Return the timestamp at the start of a UTC date."""
    return F.timestamp_micros(F.unix_date(day).cast("long") * micros(DAY))


def millis_between(start: Column, end: Column) -> Column:
    """Return the milliseconds from `start` to `end`, rounded toward negative infinity."""
    return F.unix_millis(F.timestamp_micros(F.unix_micros(end) - F.unix_micros(start)))


def shift_timestamp(timestamp: Column, delta: timedelta) -> Column:
    """Shift a timestamp by an exact duration; adding an interval would be affected by DST."""
    return F.timestamp_micros(F.unix_micros(timestamp) + micros(delta))
