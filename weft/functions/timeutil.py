"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a TIMESTAMP_NTZ value, read as wall time."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _c(ts))


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of a TIMESTAMP instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_second(ts: str | Column) -> Column:
    """A TIMESTAMP instant truncated to its whole UTC second."""
    return F.timestamp_seconds(F.floor(F.unix_micros(_c(ts)) / F.lit(1_000_000)))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in seconds (with microseconds) for TIMESTAMP instants."""
    return (F.unix_micros(_c(end)) - F.unix_micros(_c(start))) / F.lit(1_000_000.0)
