"""Confidence intervals for rule-based scores, reflecting how much history each wallet has."""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
    zeroifnull,
)

from walletscore.functions.bands import LENDING_TIERS, assign_band
from walletscore.functions.numeric import clip
from walletscore.operators.features import position_health
from walletscore.operators.scoring import with_rule_score

_MAX_PROBABILITY = 0.999


def score_intervals(features: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Return each wallet's score with a confidence interval for its long-run score.

    A wallet's history is a sample for estimating two rates: the share of credit actions that are repayments,
    and the share of transactions that are liquidations. Each gets a Wilson interval, sized so that both hold
    jointly at the given confidence. The score is monotonically increasing in the first and decreasing in the
    second, so scoring the worst-case and best-case endpoints bounds it. Age, diversity and timing are fixed
    at their observed values.
    A wallet without credit actions may have any repay ratio, so its interval is the widest.
    ``tier_is_certain`` indicates whether both bounds fall in the same lending tier.
    """
    if not 0 < confidence < 1:
        raise ValueError(
            f"confidence must lie strictly between 0 and 1, not {confidence}"
        )
    z = NormalDist().inv_cdf((1 + math.sqrt(confidence)) / 2)
    scored = with_rule_score(features).withColumnsRenamed(
        {"credit_score": "score", "risk_category": "category"}
    )
    for bound_col, signed_z in (("lower_score", -z), ("upper_score", z)):
        scored = with_rule_score(_with_rate_bounds(scored, signed_z)).withColumnRenamed(
            "credit_score", bound_col
        )
    lower = col("lower_score")
    upper = col("upper_score")
    return scored.select(
        "wallet",
        col("score").alias("credit_score"),
        col("category").alias("risk_category"),
        lower,
        upper,
        lit(confidence).alias("confidence"),
        (assign_band(lower, LENDING_TIERS) == assign_band(upper, LENDING_TIERS)).alias(
            "tier_is_certain"
        ),
        "total_transactions",
    )


def _with_rate_bounds(features: DataFrame, z: float) -> DataFrame:
    """Replace both rates with their interval bounds: best case if ``z`` is positive, otherwise worst case."""
    credit_actions = col("repay_count") + col("borrow_count")
    repay_share = clip(
        _wilson_bound(col("repay_count"), credit_actions, z), high=_MAX_PROBABILITY
    )
    # The observed ratio adds 1 to the borrow count, which can put it just outside a narrow interval.
    observed = col("repay_count") / (col("borrow_count") + 1)
    outer_bound = greatest if z > 0 else least
    rate_bounds = {
        "repay_to_borrow_ratio": outer_bound(repay_share / (1 - repay_share), observed),
        "liquidation_rate": _wilson_bound(
            col("liquidation_count"), col("total_transactions"), -z
        ),
    }
    return features.withColumns(rate_bounds).withColumn(
        "position_health_score", position_health()
    )


def _wilson_bound(successes: Column, trials: Column, z: float) -> Column:
    variance = zeroifnull(successes * try_divide(trials - successes, trials))
    return (successes + z * z / 2 + z * sqrt(variance + z * z / 4)) / (trials + z * z)
