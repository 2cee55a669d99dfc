"""UTC date and time arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(timestamp: datetime) -> int:
    """Convert a datetime to microseconds since the epoch. Naive datetimes are treated as UTC."""
    return (
        timestamp.replace(tzinfo=timestamp.tzinfo or timezone.utc) - EPOCH
    ) // MICROSECOND


def from_micros(micros: int) -> datetime:
    return EPOCH + micros * MICROSECOND


def at(timestamp: datetime) -> Column:
    """Return a timestamp literal."""
    return F.timestamp_micros(F.lit(to_micros(timestamp)))


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration to ``timestamp``, unaffected by daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(timestamp) + duration // MICROSECOND)


def time_bucket_index(timestamp: Column | str, bucket_size: timedelta) -> Column:
    """Return the index of the time bucket containing ``timestamp``, counted from the epoch."""
    return F.floor(F.unix_seconds(timestamp) / bucket_size.total_seconds())


def time_bucket_start(timestamp: Column | str, bucket_size: timedelta) -> Column:
    """Round ``timestamp`` down to the start of its bucket, such as its UTC hour."""
    return F.timestamp_seconds(
        time_bucket_index(timestamp, bucket_size) * int(bucket_size.total_seconds())
    )


def epoch_day(timestamp: Column | str) -> Column:
    """Return the number of whole UTC days since the epoch."""
    return time_bucket_index(timestamp, DAY).cast("int")


def ceil_epoch_day(timestamp: Column | str) -> Column:
    """Return the epoch day of the first UTC midnight at or after ``timestamp``."""
    return epoch_day(add_duration(timestamp, -MICROSECOND)) + 1


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(epoch_day(timestamp))


def utc_midnight(date: Column | str) -> Column:
    return F.timestamp_seconds(
        F.unix_date(date).cast("bigint") * int(DAY.total_seconds())
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds, including the fractional part."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds after truncating both timestamps to whole seconds."""
    return F.unix_seconds(end) - F.unix_seconds(start)
