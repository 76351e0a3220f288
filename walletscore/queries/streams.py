"""Queries that read an input table as a stream, process all available data and return the output table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from walletscore.ml.bundle import ModelBundle
from walletscore.ml.regressors import COMPACT_GRIDS, Grids
from walletscore.operators.scoring import assign_lending_tiers
from walletscore.queries import inputs
from walletscore.queries.inputs import EARLIER_RUN, RUN_TIME
from walletscore.sources.tables import stream_table
from walletscore.sources.workspace import new_temp_path
from walletscore.streaming.ingest import (
    CleanTransactionStream,
    DailyActivityStream,
    FeedHealthStream,
    UploadStream,
)
from walletscore.streaming.requests import ScoreRequestStream
from walletscore.streaming.wallets import (
    LiquidationAlertStream,
    ModelScoreStream,
    RuleScoreStream,
    RunningFeatureStream,
)


def stream_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest uploads as they arrive and return the per-file ingestion log."""
    job = UploadStream(spark, new_temp_path(spark, "upload-stream"), RUN_TIME)
    return job.catch_up(stream_table(spark, data_dir, "json_exports"))


def stream_clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and persist the streaming feed, deduplicating redelivered transactions."""
    return CleanTransactionStream(
        spark, new_temp_path(spark, "clean-stream"), RUN_TIME
    ).catch_up(_read_feed_stream(spark, data_dir))


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing keys, defaulted values and late rows in the streaming feed by arrival date."""
    return FeedHealthStream(spark, new_temp_path(spark, "feed-health")).catch_up(
        _read_feed_stream(spark, data_dir)
    )


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily totals per category, setting aside rows that arrive more than a week late."""
    return DailyActivityStream(
        spark, new_temp_path(spark, "daily-activity"), RUN_TIME
    ).catch_up(_read_feed_stream(spark, data_dir))


def stream_wallet_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each wallet's activity, repayment and burst features as transactions arrive."""
    job = RunningFeatureStream(spark, new_temp_path(spark, "feature-stream"), RUN_TIME)
    return job.catch_up(_read_feed_stream(spark, data_dir))


def stream_rule_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each wallet's rule-based score as transactions arrive, including out-of-order ones."""
    return RuleScoreStream(
        spark, new_temp_path(spark, "rule-score-stream"), RUN_TIME
    ).catch_up(_read_feed_stream(spark, data_dir))


def stream_model_scores(
    spark: SparkSession,
    data_dir: str,
    earlier_run: datetime = EARLIER_RUN,
    grids: Grids = COMPACT_GRIDS,
) -> DataFrame:
    """Train and save models on an earlier run's data, then use them to score wallets in the streaming feed."""
    model_path = new_temp_path(spark, "models")
    ModelBundle.train(
        inputs.materialize_features(spark, data_dir, earlier_run), grids
    ).save(spark, model_path)
    job = ModelScoreStream(
        spark, new_temp_path(spark, "model-score-stream"), model_path, RUN_TIME
    )
    return job.catch_up(_read_feed_stream(spark, data_dir)).drop(
        "account_age_days", "liquidation_count", "repay_to_borrow_ratio"
    )


def stream_liquidation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert as soon as a wallet has more than one liquidation in the streaming feed."""
    return LiquidationAlertStream(
        spark, new_temp_path(spark, "alerts"), RUN_TIME
    ).catch_up(_read_feed_stream(spark, data_dir))


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each wallet's lending tier to a lookup table, then serve streaming lender requests from it."""
    tiers_path = new_temp_path(spark, "tiers")
    assign_lending_tiers(inputs.scores(spark, data_dir)).write.parquet(tiers_path)
    job = ScoreRequestStream(spark, new_temp_path(spark, "answers"), tiers_path)
    return job.catch_up(stream_table(spark, data_dir, "score_requests"))


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "lending_txns")
