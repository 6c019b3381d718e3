"""Time helpers: fractional minutes, month keys and hour buckets."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_utc(ts: str | datetime) -> datetime:
    """A timezone-aware UTC datetime from ISO text or a datetime."""
    if isinstance(ts, str):
        ts = datetime.fromisoformat(ts)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc)


def ts_lit(ts: str | datetime) -> Column:
    """A TIMESTAMP literal for a point in time."""
    return F.lit(as_utc(ts)).cast("timestamp")


def minutes_between(start: Column, end: Column) -> Column:
    """``end - start`` in fractional minutes (microsecond precision)."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(60_000_000.0)


def month_key(ts: Column) -> Column:
    """``yyyy_MM`` of a timestamp: the report table's partition value."""
    return F.date_format(ts, "yyyy_MM")


def hour_of(ts: Column) -> Column:
    """Timestamp truncated to its UTC hour."""
    return F.date_trunc("hour", ts)


def minute_of(ts: Column) -> Column:
    """Timestamp truncated to its UTC minute."""
    return F.date_trunc("minute", ts)
