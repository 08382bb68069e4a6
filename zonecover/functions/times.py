"""Arithmetic on UTC timestamps stored as ``TIMESTAMP_NTZ``.

``date_trunc``, ``unix_micros`` and ``timestampdiff`` first convert these timestamps to the session
time zone, which shifts them around DST transitions. This module uses intervals instead.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earlier than any real timestamp, so truncating an offset always rounds down.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def interval(duration: timedelta) -> Column:
    """Convert a duration to an interval literal that can be added to a timestamp."""
    return F.expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def midnight(day: date) -> Column:
    """Return the start of a UTC day."""
    return F.expr(f"TIMESTAMP_NTZ '{day.isoformat()} 00:00:00'")


def time_bucket_index(ts: Column, width: timedelta) -> Column:
    """Return the index of the time bucket containing ``ts``, with ``width`` in whole seconds."""
    seconds = (ts - F.expr(_ORIGIN)).cast("long")
    return F.floor(seconds / int(width.total_seconds()))


def time_bucket_start(bucket_index: Column, width: timedelta) -> Column:
    """Return the start timestamp of a time bucket."""
    return F.expr(_ORIGIN) + interval(width) * bucket_index


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return exact_seconds_between(start, end).cast("double")


def exact_seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds as a decimal, so sums are independent of row order."""
    return (end - start).cast("decimal(20,6)")


def hours_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in fractional hours."""
    return seconds_between(start, end) / 3600


def to_utc_ntz(ts: Column) -> Column:
    """Convert a time-zone-aware timestamp to a ``TIMESTAMP_NTZ`` in UTC."""
    since_epoch = interval(timedelta(microseconds=1)) * F.unix_micros(ts)
    return midnight(date(1970, 1, 1)) + since_epoch
