"""The rule-based creditworthiness label and the training target derived from it."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bround, col, lit

from walletscore.functions.numeric import sum_columns, clip, hashed_normal

TERMS = ("health_term", "repay_term", "age_term", "diversity_term")
PENALTIES = ("liquidation_penalty", "bot_penalty")
LABEL_PLACES = 9

# Transaction regularity above this threshold is treated as bot activity.
BOT_REGULARITY = 0.9

# Caps above which a factor's contribution stops increasing.
FULL_REPAY_RATIO = 2.0
FULL_AGE_YEARS = 2.0
FULL_DIVERSITY = 5


@dataclass(frozen=True)
class LabelWeights:
    """Weights of the label's positive terms and penalties."""

    health: float = 0.3
    repayment: float = 0.2
    age: float = 0.1
    diversity: float = 0.1
    liquidation: float = 0.4
    bot_score: float = 0.2
    bot_timing: float = 0.1


DEFAULT_WEIGHTS = LabelWeights()


def with_label(
    features: DataFrame, weights: LabelWeights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Add each factor's contribution and their net total, ``label``, clipped between 0 (worst) and 1 (best).

    A factor whose feature column is missing contributes 0.
    """
    raw_label = sum_columns(map(col, TERMS)) - sum_columns(map(col, PENALTIES))
    return features.withColumns(
        _label_contributions(features.columns, weights)
    ).withColumn("label", bround(clip(raw_label), LABEL_PLACES))


def with_noisy_label(
    labelled: DataFrame, noise_std: float = 0.05, seed: int = 42
) -> DataFrame:
    """Add ``noisy_label``: the label plus Gaussian noise that depends only on the wallet and the seed."""
    return labelled.withColumn(
        "noisy_label", clip(col("label") + noise_std * hashed_normal("wallet", seed))
    )


def _label_contributions(
    available_columns: Collection[str], weights: LabelWeights
) -> dict[str, Column]:
    def feature(name: str) -> Column:
        return col(name) if name in available_columns else lit(0.0)

    has_bot_timing = (feature("transaction_regularity") > BOT_REGULARITY).cast("double")
    return {
        "health_term": weights.health * feature("position_health_score"),
        "repay_term": weights.repayment
        * clip(feature("repay_to_borrow_ratio"), high=FULL_REPAY_RATIO),
        "age_term": weights.age
        * clip(feature("account_age_days") / 365, high=FULL_AGE_YEARS),
        "diversity_term": weights.diversity
        * clip(feature("action_diversity") / FULL_DIVERSITY),
        "liquidation_penalty": weights.liquidation * feature("liquidation_rate"),
        "bot_penalty": weights.bot_score * feature("bot_like_score")
        + weights.bot_timing * has_bot_timing,
    }
