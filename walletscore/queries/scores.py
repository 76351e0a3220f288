"""Queries that compute and report on rule-based wallet scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from walletscore.operators import intervals, reasons, reports, scoring
from walletscore.plans.publication import ScorePublication
from walletscore.queries import inputs
from walletscore.sources.tables import read_table
from walletscore.sources.workspace import resolve_output_dir


def rule_scores(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Compute each wallet's rule-based score (0-1000), overwrite the CSV export at ``output_path`` and read it back."""
    return _publish_rule_scores(spark, data_dir, output_path).score_file()


def score_analysis_report(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Overwrite the JSON report at ``output_path`` with score statistics, ranges and categories, and return them."""
    return reports.distribution_figures(
        _publish_rule_scores(spark, data_dir, output_path).analysis()
    )


def explain_requested_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published score, its four key factors and a verdict for each lender request."""
    requests = read_table(spark, data_dir, "score_requests").select(
        "request_id", "wallet_address"
    )
    return _publish_rule_scores(spark, data_dir).explain_requests(requests)


def literal_rule_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each score with the compatibility-mode score, which ignores repayments and liquidations."""
    return scoring.compare_with_literal_mode(inputs.load_features(spark, data_dir))


def score_confidence_intervals(
    spark: SparkSession, data_dir: str, confidence: float = 0.95
) -> DataFrame:
    """Compute a confidence interval for each score; shorter histories give wider intervals."""
    return intervals.score_intervals(inputs.load_features(spark, data_dir), confidence)


def score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the factors that lower each wallet's score, with the points lost to each."""
    return reasons.rank_score_reasons(inputs.load_features(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of wallets in each 100-point score bin, with the bin's risk level."""
    return reports.score_histogram(inputs.scores(spark, data_dir))


def risk_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of wallets in each risk category."""
    return reports.risk_category_shares(inputs.scores(spark, data_dir))


def top_and_bottom_wallets(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` and bottom ``k`` wallets by credit score."""
    return reports.top_and_bottom(inputs.scores(spark, data_dir), k)


def lending_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each wallet a lending tier and a review cadence."""
    return scoring.assign_lending_tiers(inputs.scores(spark, data_dir))


def tier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the typical wallet in each lending tier."""
    return reports.tier_profile(inputs.scores(spark, data_dir))


def cohort_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure score lift for wallet cohorts defined by repayment, account age, action diversity and liquidation."""
    return reports.cohort_lift(
        scoring.with_rule_score(inputs.load_features(spark, data_dir))
    )


def tier_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deposit, borrow, repayment and liquidation volumes by lending tier and token."""
    return reports.tier_exposure(
        inputs.transactions(spark, data_dir), inputs.scores(spark, data_dir)
    )


def _publish_rule_scores(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> ScorePublication:
    publication = ScorePublication(
        spark, resolve_output_dir(spark, output_path, "scores")
    )
    publication.publish(inputs.scores(spark, data_dir))
    return publication
