"""Cleaned inputs and default reference dates shared by the queries."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from walletscore.functions.times import timestamp_literal
from walletscore.operators import cleaning
from walletscore.operators.features import bulk_wallet_features, wallet_features
from walletscore.operators.scoring import rule_scores
from walletscore.sources.tables import read_table
from walletscore.sources.workspace import materialize

# Fallback for unparseable timestamps, fixed so that query results are deterministic.
RUN_TIME = datetime(2025, 1, 1, tzinfo=timezone.utc)

# Cutoff for queries that compare against an earlier run: that run covers the rows received before this time.
EARLIER_RUN = datetime(2024, 7, 1, tzinfo=timezone.utc)

# Queries that evaluate predictions score the history before this period and observe outcomes within it.
OUTCOME_PERIOD = (
    datetime(2024, 1, 1, tzinfo=timezone.utc),
    datetime(2025, 1, 1, tzinfo=timezone.utc),
)


def transactions(
    spark: SparkSession,
    data_dir: str,
    received_before: datetime | None = None,
    received_from: datetime | None = None,
) -> DataFrame:
    """Read and clean the main feed, optionally filtering by arrival time."""
    feed = read_table(spark, data_dir, "lending_txns")
    if received_from:
        feed = feed.where(col("received_at") >= timestamp_literal(received_from))
    if received_before:
        feed = feed.where(col("received_at") < timestamp_literal(received_before))
    return cleaning.clean_transactions(feed, RUN_TIME)


def chain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and normalise the cross-chain feed."""
    return cleaning.normalize_chain_events(
        read_table(spark, data_dir, "chain_events"), RUN_TIME
    )


def load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wallet features from the main feed for single-pass use."""
    return wallet_features(transactions(spark, data_dir))


def materialize_features(
    spark: SparkSession, data_dir: str, received_before: datetime | None = None
) -> DataFrame:
    """Compute wallet features from the main feed and materialise them for reuse."""
    return materialize(
        bulk_wallet_features(transactions(spark, data_dir, received_before)), "features"
    )


def scores(
    spark: SparkSession, data_dir: str, received_before: datetime | None = None
) -> DataFrame:
    """Compute rule-based wallet scores from the main feed."""
    return rule_scores(transactions(spark, data_dir, received_before))
