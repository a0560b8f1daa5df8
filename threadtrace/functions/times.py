"""Arithmetic on timestamps without a time zone.

``date_trunc``, ``timestamp_diff`` and ``unix_micros`` all convert through the session time zone,
shifting timestamps that fall in a daylight saving gap. These expressions avoid that conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORK_START_HOUR = 8
WORK_END_HOUR = 18


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in fractional seconds, or null if either is null."""
    return (end - start).cast("decimal(18,6)").cast("double")


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the bucket index of ``timestamp``. A size of 0 uses one-microsecond buckets."""
    elapsed = timestamp - F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    interval = (
        f"INTERVAL {bucket_seconds} SECONDS"
        if bucket_seconds
        else "INTERVAL 1 MICROSECOND"
    )
    return F.call_function("div", elapsed, F.expr(interval))


def at_hour(date: Column, hour: Column) -> Column:
    return date.cast("timestamp_ntz") + F.make_dt_interval(hours=hour)


def hour_start(timestamp: Column) -> Column:
    return at_hour(timestamp.cast("date"), F.hour(timestamp))


def month_start(timestamp: Column) -> Column:
    return F.trunc(timestamp.cast("date"), "month")


def is_weekend(timestamp: Column) -> Column:
    return F.weekday(timestamp.cast("date")) >= 5


def is_off_hours(timestamp: Column) -> Column:
    """Check whether ``timestamp`` falls on a weekend or outside working hours."""
    return is_weekend(timestamp) | ~F.hour(timestamp).between(
        WORK_START_HOUR, WORK_END_HOUR - 1
    )
