"""Date helpers; all dates are taken in UTC whatever the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc


def utc_instant(value: str | dt.date | dt.datetime) -> dt.datetime:
    """A timezone-aware UTC datetime from an ISO date/time string or a date."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


def ts_lit(value: str | dt.date | dt.datetime) -> Column:
    """A timestamp literal for an instant given in UTC."""
    return F.lit(utc_instant(value)).cast("timestamp")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def days_between(start: Column, end: Column) -> Column:
    """Whole days from date ``start`` to date ``end`` (negative if before)."""
    return F.datediff(end, start).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("SECOND", start, end).cast("bigint")
