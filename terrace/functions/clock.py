"""Arithmetic on ``timestamp_ntz`` columns that is independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import current_timestamp, floor, lit, trunc, unix_micros

EPOCH = datetime(1970, 1, 1)

_FIRST_MONDAY = datetime(1970, 1, 5)


def time_literal(value: date | str) -> Column:
    """Create a ``timestamp_ntz`` literal from a date (at midnight), a naive datetime or an ISO string."""
    return lit(str(value)).cast("timestamp_ntz")


def utc_now() -> Column:
    """Return the query start time in UTC as a ``timestamp_ntz``."""
    return time_literal(EPOCH) + lit(timedelta(microseconds=1)) * unix_micros(
        current_timestamp()
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in whole seconds, rounded down."""
    return floor((end - start).cast("decimal(18,6)")).cast("bigint")


def time_bucket_index(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the time bucket containing ``timestamp``, counted from the Unix epoch."""
    return floor(
        seconds_between(time_literal(EPOCH), timestamp) / width.total_seconds()
    )


def slot_start(timestamp: Column, width: timedelta) -> Column:
    """Round ``timestamp`` down to the start of its ``width``-sized bucket. Weekly buckets start on Monday."""
    origin = time_literal(_FIRST_MONDAY)
    return origin + lit(width) * floor(
        seconds_between(origin, timestamp) / width.total_seconds()
    )


def week_start(timestamp: Column) -> Column:
    """Return the Monday of the week containing ``timestamp``."""
    return trunc(timestamp.cast("date"), "week")
