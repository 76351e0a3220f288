"""Wallet-level queries: features, labels and risk signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from walletscore.operators import features, labels, mev, signals, sketches, timeline
from walletscore.operators.scoring import with_rule_score
from walletscore.plans.base_tables import write_features
from walletscore.queries import inputs
from walletscore.sources.workspace import new_temp_path


def wallet_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and write all 44 behavioural features for every wallet."""
    features_df, _ = write_features(
        inputs.transactions(spark, data_dir), new_temp_path(spark, "features")
    )
    return features_df


def basic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wallet's activity span, amount statistics, age and transaction frequency."""
    return features.basic_features(inputs.transactions(spark, data_dir))


def action_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wallet's count and volume per category, and its repayment and liquidation ratios."""
    return features.action_features(inputs.transactions(spark, data_dir))


def risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wallet's liquidation history, transaction gap variability and night and weekend activity ratios."""
    return features.risk_features(inputs.transactions(spark, data_dir))


def behavioral_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wallet's bot signals: repeated amounts, regular intervals and bursts."""
    return features.behavioral_features(inputs.transactions(spark, data_dir))


def transaction_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each wallet's transactions chronologically and compute the hours since the previous one."""
    return timeline.transaction_gaps(inputs.transactions(spark, data_dir))


def heuristic_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wallet's rule-based creditworthiness label and the contribution of every factor."""
    labelled_df = labels.with_label(inputs.load_features(spark, data_dir))
    return labelled_df.select("wallet", *labels.TERMS, *labels.PENALTIES, "label")


def noisy_labels(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Build the training target by adding deterministic noise to each wallet's label."""
    labelled_df = labels.with_label(inputs.load_features(spark, data_dir))
    return labels.with_noisy_label(labelled_df, seed=seed).select(
        "wallet", "label", "noisy_label"
    )


def wallet_warning_signs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the wallets with liquidations, poor repayment or bot-like timing."""
    return signals.detect_warning_signs(
        with_rule_score(inputs.load_features(spark, data_dir))
    )


def bot_wallet_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the wallets with suspiciously regular timing, with their typical interval and amount."""
    return signals.build_bot_report(
        inputs.transactions(spark, data_dir), inputs.load_features(spark, data_dir)
    )


def token_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each wallet's activity is in a single token."""
    return signals.token_concentration(inputs.transactions(spark, data_dir))


def mev_wallet_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the wallets in either feed that use flash loans, instant round trips or sandwich attacks."""
    transactions_df = inputs.transactions(spark, data_dir)
    events_df = inputs.chain_events(spark, data_dir)
    return mev.detect_mev_wallets(
        mev.build_ordered_calls(transactions_df, events_df, inputs.RUN_TIME)
    )


def approx_active_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct wallet count per month and category, with subtotals for each dimension."""
    return sketches.estimate_active_wallets(inputs.transactions(spark, data_dir))


def approx_distinct_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each wallet's number of distinct amounts in fixed memory, regardless of its transaction count."""
    return sketches.estimate_distinct_amounts(inputs.transactions(spark, data_dir))


def approx_busiest_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter wallets, likely bots or gateways, using a threshold of 0.25% of all transactions."""
    return sketches.find_heavy_hitters(inputs.transactions(spark, data_dir))
