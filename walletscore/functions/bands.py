"""The 0-1000 score scale and its named bands."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import bround, coalesce, floor, least, lit, rint, when

MAX_SCORE = 1000

# Each dict maps a band's inclusive lower bound to its label, from best to worst.
RISK_CATEGORIES = {
    800: "Low Risk",
    600: "Medium Risk",
    400: "High Risk",
    0: "Very High Risk",
}
INTERPRETATIONS = {
    800: "Excellent credit profile with strong repayment history and responsible DeFi usage",
    600: "Good credit profile with generally responsible behavior",
    400: "Fair credit profile with some risk indicators",
    0: "Poor credit profile with significant risk factors",
}
LENDING_TIERS = {700: "Premium", 500: "Standard", 300: "Caution", 0: "High Risk"}
REVIEW_CADENCES = {700: "quarterly", 500: "monthly", 300: "weekly", 0: "daily"}

# Risk level of each 100-point range, in ascending score order.
RANGE_WIDTH = 100
RANGE_RISK_LEVELS = (
    "Critical",
    "Very High",
    "Very High",
    "High",
    "High",
    "Medium",
    "Medium-Low",
    "Low",
    "Very Low",
    "Excellent",
)


def to_raw_score(fraction: Column) -> Column:
    """Scale a fraction to a score, rounding to 6 decimals so floating-point error cannot change its band."""
    return bround(fraction * MAX_SCORE, 6)


def round_score(raw_score: Column | str) -> Column:
    """Round a raw score to an integer using half-even rounding."""
    return rint(raw_score).cast("long")


def assign_band(score: Column, bands: Mapping[int, str]) -> Column:
    """Return the label of the band containing the score, or null for a null score."""
    return coalesce(
        *(
            when(score >= min_score, bands[min_score])
            for min_score in sorted(bands, reverse=True)
        )
    )


def range_index(score: Column) -> Column:
    """Return the zero-based index of a score's 100-point range. The last range includes the maximum score."""
    return least(floor(score / RANGE_WIDTH), lit(len(RANGE_RISK_LEVELS) - 1))


def range_name(index: int) -> str:
    """Return the display name of a 100-point range, such as ``300-400``."""
    return f"{index * RANGE_WIDTH}-{(index + 1) * RANGE_WIDTH}"
