"""UTC calendar arithmetic on epoch microseconds, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    unix_micros,
)

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal, treating naive datetimes as UTC."""
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return lit(dt.isoformat()).cast("timestamp")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def count_full_periods(micros: Column, period_micros: int) -> Column:
    """Count the complete periods in a duration using exact integer floor division."""
    return call_function(
        "div", micros - pmod(micros, lit(period_micros)), lit(period_micros)
    )


def utc_date(ts: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        count_full_periods(unix_micros(ts), MICROS_PER_DAY).cast("int")
    )


def epoch_hour(ts: Column | str) -> Column:
    """Convert a timestamp to hours since the Unix epoch, rounded down."""
    return count_full_periods(unix_micros(ts), MICROS_PER_HOUR)


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(epoch_hour(ts), lit(24)).cast("int")
