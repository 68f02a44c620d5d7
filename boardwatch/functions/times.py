"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)


def instant(moment: datetime | None) -> Column:
    """Convert a naive datetime to a TIMESTAMP_NTZ literal.

    Passing it directly to `F.lit` would interpret it in the system time zone.
    """
    return F.lit(moment and moment.isoformat()).cast("timestamp_ntz")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a Spark TIMESTAMP to a TIMESTAMP_NTZ in UTC."""
    return instant(EPOCH) + F.unix_micros(timestamp) * F.lit(timedelta(microseconds=1))


def to_day(timestamp_col: str) -> Column:
    return F.col(timestamp_col).cast("date")


def to_week_start(timestamp_col: str) -> Column:
    """Return the Monday on or before `timestamp_col`."""
    return F.trunc(to_day(timestamp_col), "week")


def to_slot_start(timestamp_col: str, duration: timedelta) -> Column:
    """Floor a timestamp to the start of its slot. Slots are whole minutes, aligned to midnight."""
    minute_of_day = F.hour(timestamp_col) * 60 + F.minute(timestamp_col)
    start_minute = minute_of_day - minute_of_day % (duration // timedelta(minutes=1))
    return to_day(timestamp_col).cast("timestamp_ntz") + F.make_dt_interval(
        mins=start_minute
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return `end` minus `start` in fractional seconds."""
    return (end - start).cast("decimal(20,6)").cast("double")
