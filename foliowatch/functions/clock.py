"""Epoch-based UTC time arithmetic, so that results don't depend on the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def period_index(timestamp: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of the given length since the Unix epoch."""
    return floor(unix_seconds(timestamp) / seconds)


def floor_time(timestamp: Column | str, seconds: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned period of the given length."""
    return timestamp_seconds(period_index(timestamp, seconds) * seconds)


def shift_time(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add a whole number of seconds to a timestamp."""
    return timestamp_micros(
        unix_micros(timestamp) + lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of day, from 0 to 23."""
    return pmod(period_index(timestamp, HOUR), lit(24)).cast("int")


def window_bounds() -> list[Column]:
    """Flatten the ``window`` struct of a windowed aggregation into ``window_start`` and ``window_end``."""
    return [
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
    ]


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.replace(tzinfo=UTC)
        if timestamp.tzinfo is None
        else timestamp.astimezone(UTC)
    )


def hour_start(timestamp: datetime) -> datetime:
    """Truncate a datetime to the start of its UTC hour."""
    return as_utc(timestamp).replace(minute=0, second=0, microsecond=0)


def in_time_range(column: str, start: datetime | None, end: datetime | None) -> Column:
    """Build a ``start <= column < end`` filter that supports predicate pushdown. None means unbounded."""
    predicate = lit(True)
    if start is not None:
        predicate &= col(column) >= lit(as_utc(start))
    if end is not None:
        predicate &= col(column) < lit(as_utc(end))
    return predicate


def time_span(df: DataFrame, column: str) -> tuple[datetime, datetime]:
    """Compute a column's min and max timestamps. Both default to the epoch if there are no non-null values."""
    bounds = df.agg(unix_micros(F.min(column)), unix_micros(F.max(column))).first()
    min_time, max_time = (
        EPOCH + timedelta(microseconds=micros or 0) for micros in bounds
    )
    return min_time, max_time
