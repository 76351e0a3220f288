"""Tests for score scaling, blending, confidence intervals and published score files."""

import csv
import json
import random
import sys
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from tests.builders import transactions
from tests.comparison import collect_by_key, collect_sorted_rows
from walletscore.operators import scoring
from walletscore.operators.features import position_health, wallet_features
from walletscore.operators.intervals import score_intervals
from walletscore.operators.reasons import rank_score_reasons
from walletscore.operators.scoring import (
    DecisionRange,
    blend_scores,
    with_rule_score,
    with_score,
)
from walletscore.queries.scores import score_confidence_intervals
from walletscore.sources.tables import create_small_dataframe


def create_scores_df(spark, raw_scores):
    rows = [
        (wallet, raw_score / 1000, 3, 10, 0, 1 / 3)
        for wallet, raw_score in raw_scores.items()
    ]
    factor_schema = "total_transactions long, account_age_days long, liquidation_count long, repay_to_borrow_ratio double"
    scored_df = with_score(
        create_small_dataframe(
            spark, rows, f"wallet string, fraction double, {factor_schema}"
        ),
        col("fraction"),
    )
    return scored_df.select("wallet", *scoring.SCORE_COLUMNS, *scoring.KEY_FACTORS)


@pytest.mark.parametrize(
    ("predictions", "anomaly", "expected"),
    [
        (
            {"random_forest": 0.5, "gbt_a": 1.2, "gbt_b": -0.1},
            0.5,
            (540, "High Risk", 500, 1000, 0, 500),
        ),
        (
            {"random_forest": 0.5, "gbt_b": 0.7},
            None,
            (680, "Medium Risk", 500, 700, 1000),
        ),
        ({"gbt_a": 0.0, "newcomer": 0.73}, 0.0, (264, "Very High Risk", 0, 730, 0)),
        ({}, None, (600, "Medium Risk", 1000)),
    ],
)
def test_blend_scores(spark, predictions, anomaly, expected):
    df = spark.range(1).select(
        lit("a").alias("wallet"),
        *(lit(p).alias(name) for name, p in predictions.items()),
    )
    assert collect_sorted_rows(
        blend_scores(df, list(predictions), None if anomaly is None else lit(anomaly))
    ) == [("a", *expected)]


def test_anomaly_score_is_min_max_scaled_and_clipped(spark):
    scaled_cols = [
        DecisionRange(-0.2, 0.2).anomaly(lit(decision))
        for decision in (-0.3, -0.2, 0.0, 0.2, 0.3)
    ]
    zero_range_col = DecisionRange(0.1, 0.1).anomaly(lit(0.1))
    assert tuple(spark.range(1).select(*scaled_cols, zero_range_col).first()) == (
        0,
        0,
        0.5,
        1,
        1,
        1,
    )


def test_score_rounds_half_to_even_and_risk_category_uses_raw_score(spark):
    explanations = collect_by_key(
        scoring.explain_scores(
            create_scores_df(spark, {"a": 400.5, "b": 401.5, "c": 799.6})
        )
    )
    assert [row["credit_score"] for row in explanations.values()] == [400, 402, 800]
    assert explanations["c"]["risk_category"] == "Medium Risk"
    assert explanations["c"]["interpretation"].startswith("Excellent")


def test_intervals_contain_credit_score(spark, odd_dir):
    rows = score_confidence_intervals(spark, odd_dir).collect()
    assert all(
        0 <= row["lower_score"] <= row["credit_score"] <= row["upper_score"] <= 1000
        for row in rows
    )


def test_intervals_cover_true_score_and_narrow_with_sample_size(spark):
    rng = random.Random(3)
    action_probs = {"deposit": 0.35, "borrow": 0.4, "repay": 0.2, "liquidate": 0.05}
    sample_sizes = (1, 2, 5, 20, 200)
    rows = [
        (f"{sample_size}-{wallet}", action, 1, str(rng.randrange(10**8)))
        for sample_size in sample_sizes
        for wallet in range(150)
        for action in rng.choices(
            list(action_probs), list(action_probs.values()), k=sample_size
        )
    ]
    features_df = wallet_features(transactions(spark, rows))
    true_ratios = {"repay_to_borrow_ratio": lit(0.5), "liquidation_rate": lit(0.05)}
    true_features_df = features_df.withColumns(true_ratios).withColumn(
        "position_health_score", position_health()
    )
    true_scores = collect_by_key(with_rule_score(true_features_df))
    intervals = collect_by_key(score_intervals(features_df, confidence=0.9))

    widths = []
    for sample_size in sample_sizes:
        group = [
            row
            for row in intervals.values()
            if row["total_transactions"] == sample_size
        ]
        covered = [
            row["lower_score"]
            <= true_scores[row["wallet"]]["credit_score"]
            <= row["upper_score"]
            for row in group
        ]
        assert sum(covered) >= 0.9 * len(covered)
        widths.append(sum(row["upper_score"] - row["lower_score"] for row in group))
    assert widths == sorted(widths, reverse=True) and widths[-1] < widths[-2] / 2
    assert not any(
        row["tier_is_certain"]
        for row in intervals.values()
        if row["total_transactions"] == 1
    )


def test_few_repayments_reason_applies_only_to_wallets_with_unrepaid_borrows(spark):
    actions_by_wallet = {
        "saver": ["deposit"],
        "prompt": ["borrow", "repay"] * 2,
        "behind": ["borrow", "borrow", "repay"],
    }
    rows = [
        (wallet, action, 1, "5")
        for wallet, actions in actions_by_wallet.items()
        for action in actions
    ]
    reasons_df = rank_score_reasons(wallet_features(transactions(spark, rows)))
    credit_reasons_df = reasons_df.where(
        "reason IN ('few_repayments', 'no_credit_history')"
    )
    assert collect_sorted_rows(
        credit_reasons_df.select("wallet", "reason", "points_lost")
    ) == [
        ("behind", "few_repayments", 106),
        ("saver", "no_credit_history", 160),
    ]
