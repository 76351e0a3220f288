"""Queries that update a persisted table from incremental loads of the main feed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from walletscore.plans.daily_table import DailyTable, detect_restatements
from walletscore.plans.feature_store import FeatureStore
from walletscore.plans.score_table import ScoreTable
from walletscore.queries import inputs
from walletscore.queries.inputs import EARLIER_RUN
from walletscore.sources.workspace import new_temp_path

# Arrival-time cutoffs between consecutive deliveries.
DELIVERY_BOUNDARIES = tuple(
    datetime(2024, month, 1, tzinfo=timezone.utc) for month in (10, 11, 12)
)


def incremental_feature_upsert(
    spark: SparkSession,
    data_dir: str,
    boundaries: Sequence[datetime] = DELIVERY_BOUNDARIES,
) -> DataFrame:
    """Merge the feed into the feature store one delivery at a time and return the final table."""
    store = FeatureStore(spark, new_temp_path(spark, "feature-store"))
    for delivery_id, (start, end) in enumerate(
        pairwise((None, *boundaries, None)), start=1
    ):
        store.merge(
            delivery_id,
            inputs.transactions(
                spark, data_dir, received_from=start, received_before=end
            ),
        )
    return store.table()


def score_table_upsert(
    spark: SparkSession, data_dir: str, earlier_run: datetime = EARLIER_RUN
) -> DataFrame:
    """Upsert the current scores into an earlier run's table and return the merge outcome for each wallet."""
    score_table = ScoreTable(spark, new_temp_path(spark, "score-table"))
    score_table.merge(inputs.scores(spark, data_dir, earlier_run))
    return score_table.merge(inputs.scores(spark, data_dir))


def late_row_backfill(
    spark: SparkSession, data_dir: str, earlier_run: datetime = EARLIER_RUN
) -> DataFrame:
    """Backfill an earlier run's daily table and report which published dates were restated."""
    daily_table = DailyTable(spark, new_temp_path(spark, "daily-table"))
    daily_table.load(
        1, inputs.transactions(spark, data_dir, received_before=earlier_run)
    )
    previous_snapshot = daily_table.table()
    daily_table.load(2, inputs.transactions(spark, data_dir, received_from=earlier_run))
    return detect_restatements(previous_snapshot, daily_table.table())
