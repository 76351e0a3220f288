"""Actionable reason codes that explain what lowers a wallet's rule-based score."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    greatest,
    lit,
    row_number,
    when,
)

from walletscore.operators.features import position_health
from walletscore.operators.labels import FULL_AGE_YEARS, FULL_DIVERSITY
from walletscore.operators.scoring import with_rule_score


def rank_score_reasons(features: DataFrame) -> DataFrame:
    """Return one row per wallet and reason code, ranked by the points gained from fixing that factor alone.

    Each wallet is rescored with one factor set to its target value. This captures both score terms
    that a liquidation lowers, and never reports a gain that would exceed the maximum score.

    The repayment target is one repayment per borrow. A wallet that never borrowed is not delinquent:
    it gets ``no_credit_history`` and is compared against one repaid loan.
    """
    reason = col("reason")
    borrows = greatest("borrow_count", lit(1))
    repayment_reason = when(col("borrow_count") > 0, "few_repayments").otherwise(
        "no_credit_history"
    )
    targets = {
        "liquidation_rate": (lit("liquidations"), 0.0),
        "repay_to_borrow_ratio": (
            repayment_reason,
            greatest("repay_to_borrow_ratio", borrows / (borrows + 1)),
        ),
        "account_age_days": (lit("short_history"), FULL_AGE_YEARS * 365),
        "action_diversity": (lit("narrow_activity"), FULL_DIVERSITY),
        "transaction_regularity": (lit("bot_like_timing"), 0.0),
    }
    adjusted_factors = {
        factor: when(reason == name, target).otherwise(col(factor))
        for factor, (name, target) in targets.items()
    }
    counterfactuals = (
        with_rule_score(features)
        .withColumnRenamed("credit_score", "current_score")
        .withColumn("reason", explode(array(*(name for name, _ in targets.values()))))
        .withColumns(adjusted_factors)
        .withColumn("position_health_score", position_health())
    )
    gain = col("credit_score") - col("current_score")
    rank_window = Window.partitionBy("wallet").orderBy(desc("points_lost"), "reason")
    return (
        with_rule_score(counterfactuals)
        .select(
            "wallet",
            col("current_score").alias("credit_score"),
            "reason",
            gain.alias("points_lost"),
        )
        .withColumn("position", row_number().over(rank_window).cast("long"))
        .where(col("points_lost") > 0)
    )
