"""Numeric column expressions that handle zeros, infinities and missing values."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    cos,
    greatest,
    least,
    lit,
    log,
    nanvl,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

_MANTISSA_BITS = 52


def clip(value: Column, low: float = 0.0, high: float = 1.0) -> Column:
    """Clip a value to the range ``[low, high]``."""
    return least(greatest(value, lit(low)), lit(high))


def zero_if_undefined(value: Column | str) -> Column:
    """Replace null and NaN with 0, leaving infinities unchanged."""
    return nanvl(coalesce(value, lit(0.0)), lit(0.0))


def is_infinite(value: Column | str) -> Column:
    """Return whether a value is positive or negative infinity."""
    return F.abs(value) == math.inf


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more columns."""
    return reduce(operator.add, columns)


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true in each row. Requires at least one condition."""
    return sum_columns(condition.cast("long") for condition in conditions)


def hashed_uniform(*keys: Column | str) -> Column:
    """Return a uniform sample in the open interval (0, 1), determined only by the keys."""
    return (
        shiftrightunsigned(xxhash64(*keys), 64 - _MANTISSA_BITS) + 0.5
    ) / 2.0**_MANTISSA_BITS


def hashed_normal(key: Column | str, seed: int) -> Column:
    """Return a standard normal sample per key (Box-Muller). Unlike ``randn``, it is independent of partitioning."""
    radius = sqrt(-2 * log(hashed_uniform(lit(seed), lit("radius"), key)))
    return radius * cos(2 * math.pi * hashed_uniform(lit(seed), lit("angle"), key))
