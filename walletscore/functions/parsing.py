"""Strict parsers for amounts and timestamps. Each returns null for invalid input.

Spark's casts are too lenient for raw feed data: they parse ``12d`` as a number and ``86400`` as a
year. Values are therefore cast only after they match an accepted format.

The parsers reference their input many times. Pass a column that already contains the stripped text,
not the expression that strips it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    substring,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
)

from walletscore.functions.times import MICROS_PER_MINUTE

MAX_EPOCH_SECONDS = 9_999_999_999

# Accepted amount and timestamp formats, as Java regular expressions.
_DECIMAL_PATTERN = r"(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_AMOUNT_PATTERN = rf"[+-]?(?:{_DECIMAL_PATTERN}|(?i:inf|infinity))"
_EPOCH_SECONDS_PATTERN = r"\d{1,10}"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_DATE_TIME_PATTERN = rf"{_DATE_PATTERN}[T ]\d\d:\d\d:\d\d(?:\.\d++)?"
_OFFSET_PATTERN = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def parse_amount(text: Column) -> Column:
    """Parse an optionally signed ASCII decimal or infinity."""
    return when(_full_match(text, _AMOUNT_PATTERN), text.try_cast("double"))


def parse_time(text: Column) -> Column:
    """Parse epoch seconds, or an ISO date with optional time and time zone (UTC by default)."""
    return (
        when(_full_match(text, _DATE_TIME_PATTERN + "Z"), text.try_cast("timestamp"))
        .when(
            _full_match(text, _EPOCH_SECONDS_PATTERN),
            timestamp_seconds(text.try_cast("long")),
        )
        .when(
            _full_match(text, _DATE_TIME_PATTERN + _OFFSET_PATTERN),
            _parse_with_offset(text),
        )
        .when(_full_match(text, _DATE_TIME_PATTERN), _parse_with_suffix(text, "Z"))
        .when(_full_match(text, _DATE_PATTERN), _parse_with_suffix(text, "T00:00:00Z"))
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp; return null for negative or millisecond-scale values."""
    return timestamp_seconds(when(seconds.between(0, MAX_EPOCH_SECONDS), seconds))


def _parse_with_suffix(text: Column, suffix: str) -> Column:
    return concat(text, lit(suffix)).try_cast("timestamp")


def _parse_with_offset(text: Column) -> Column:
    # Apply the offset manually because Spark's cast rejects offsets beyond 18 hours.
    local_ts = _parse_with_suffix(left(text, length(text) - len("+00:00")), "Z")
    offset_minutes = substring(text, -5, 2).try_cast("long") * 60 + substring(
        text, -2, 2
    ).try_cast("long")
    sign = when(substring(text, -6, 1) == "-", -1).otherwise(1)
    return timestamp_micros(
        unix_micros(local_ts) - sign * offset_minutes * MICROS_PER_MINUTE
    )
