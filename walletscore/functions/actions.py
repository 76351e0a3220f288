"""Map protocol call names to lending action categories."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from walletscore.functions.numeric import count_true

CategoryKeywords = Mapping[str, Sequence[str]]

# Keywords for each category, in priority order: "repayborrow" is categorized as a borrow.
CATEGORY_KEYWORDS: CategoryKeywords = {
    "deposit": ("deposit", "supply", "lend"),
    "borrow": ("borrow",),
    "repay": ("repay",),
    "withdraw": ("withdraw", "redeem"),
    "liquidation": ("liquidate", "liquidation"),
    "flashloan": ("flash",),
}
OTHER = "other"
CATEGORIES = (*CATEGORY_KEYWORDS, OTHER)

# Priority order for accounting, where "repayborrow" must reduce debt rather than increase it.
ACCOUNTING_KEYWORDS: CategoryKeywords = {
    "liquidation": ("liquidat",),
    **{
        category: CATEGORY_KEYWORDS[category]
        for category in ("flashloan", "repay", "withdraw", "borrow", "deposit")
    },
}


def _contains_any(action: Column, keywords: Sequence[str]) -> Column:
    return reduce(operator.or_, (action.contains(keyword) for keyword in keywords))


def action_category(
    action: Column, category_keywords: CategoryKeywords = CATEGORY_KEYWORDS
) -> Column:
    """Return the first category with a keyword in the normalized action, or ``other`` if none matches."""
    matches = (
        when(_contains_any(action, keywords), category)
        for category, keywords in category_keywords.items()
    )
    return coalesce(*matches, lit(OTHER))


def count_matching_categories(
    action: Column, category_keywords: CategoryKeywords = CATEGORY_KEYWORDS
) -> Column:
    """Count the categories that match the normalized action."""
    return count_true(
        _contains_any(action, keywords) for keywords in category_keywords.values()
    )


def in_category(*categories: str) -> Column:
    """Return whether a cleaned transaction belongs to any of the given categories."""
    return col("action_category").isin(*categories)
