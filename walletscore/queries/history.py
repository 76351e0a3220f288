"""Queries about how scores change over time and whether they predict liquidations."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from walletscore.functions.times import timestamp_literal
from walletscore.ml.forecast import forecast_scores
from walletscore.operators import history, reports, signals
from walletscore.operators.scoring import rule_scores_with_subset
from walletscore.queries import inputs
from walletscore.queries.inputs import EARLIER_RUN, OUTCOME_PERIOD
from walletscore.sources.tables import read_table
from walletscore.sources.workspace import new_temp_path, write_table


def monthly_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each wallet's month-end score for every month in which it was active."""
    return write_table(
        history.monthly_scores(inputs.transactions(spark, data_dir)),
        new_temp_path(spark, "score-history"),
    )


def score_deterioration_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the months in which a wallet was downgraded to a worse lending tier."""
    return history.deterioration_alerts(
        history.monthly_scores(inputs.transactions(spark, data_dir))
    )


def tier_migration(
    spark: SparkSession, data_dir: str, earlier_run: datetime = EARLIER_RUN
) -> DataFrame:
    """Report wallet migration between lending tiers since an earlier run."""
    scores = rule_scores_with_subset(
        inputs.transactions(spark, data_dir),
        col("received_at") < timestamp_literal(earlier_run),
    )
    return reports.tier_migration(scores, col("part_score"))


def point_in_time_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wallet's score as of each historical request, for auditing lending decisions."""
    requests = read_table(spark, data_dir, "score_requests")
    return history.scores_at_request_time(
        inputs.transactions(spark, data_dir), requests
    )


def score_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = EARLIER_RUN,
    horizon_months: int = 6,
) -> DataFrame:
    """Forecast each wallet's score ``horizon_months`` after ``cutoff`` and compare it with the actual score."""
    return forecast_scores(inputs.transactions(spark, data_dir), cutoff, horizon_months)


def liquidation_score_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the score impact of each wallet's first liquidation and whether the score recovered."""
    return history.liquidation_impact(inputs.transactions(spark, data_dir))


def liquidation_backtest(
    spark: SparkSession,
    data_dir: str,
    period: tuple[datetime, datetime] = OUTCOME_PERIOD,
) -> DataFrame:
    """Backtest the score by measuring each tier's liquidation rate over the subsequent outcome period."""
    return history.run_liquidation_backtest(
        inputs.transactions(spark, data_dir), *period
    )


def liquidation_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect market stress days, when the liquidated wallet count spikes above the preceding months' baseline."""
    return signals.detect_liquidation_waves(inputs.transactions(spark, data_dir))
