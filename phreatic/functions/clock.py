"""Time arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROSECOND = timedelta(microseconds=1)
_UNIX_EPOCH = datetime(1970, 1, 1)


def timestamp_literal(value: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.lit(value and value.isoformat()).cast("timestamp_ntz")


def min_timestamp() -> Column:
    """Return a sentinel timestamp that precedes every message."""
    return timestamp_literal(datetime.min)


def format_duration(duration: timedelta) -> str:
    """Format a duration for use in streaming triggers and interval literals."""
    return f"{duration // _MICROSECOND} microseconds"


def interval(duration: timedelta | Column) -> Column:
    """Convert a duration to an interval column."""
    return (
        duration
        if isinstance(duration, Column)
        else F.expr(f"INTERVAL {format_duration(duration)}")
    )


def time_bucket(ts: Column, width: timedelta | Column) -> Column:
    """Return the index of the fixed-width time bucket that contains ``ts``."""
    return F.call_function("div", ts - min_timestamp(), interval(width))


def day_number_sql(ts_col: str) -> str:
    """Return SQL for a column's epoch day. Parquet page skipping works on this integer but not on ``timestamp_ntz``."""
    return f"unix_date(date({ts_col}))"


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``."""
    return F.call_function("div", end - start, interval(_MICROSECOND))


def millis_between(start: Column, end: Column) -> Column:
    """Return the milliseconds from ``start`` to ``end``, rounded toward negative infinity."""
    micros = micros_between(start, end)
    return F.call_function("div", micros - F.pmod(micros, 1000), F.lit(1000))


def to_utc_ntz(instant: Column) -> Column:
    """Convert a time-zone-aware timestamp to a UTC ``timestamp_ntz``."""
    return timestamp_literal(_UNIX_EPOCH) + F.unix_micros(instant) * interval(
        _MICROSECOND
    )
