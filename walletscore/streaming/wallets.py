"""Streaming jobs that maintain per-wallet features, scores and alerts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, row_number

from walletscore.functions.actions import in_category
from walletscore.ml.bundle import ModelBundle
from walletscore.operators import activity
from walletscore.operators.cleaning import clean_transactions
from walletscore.operators.features import BASIC_FEATURES, with_running_features
from walletscore.operators.scoring import KEY_FACTORS, SCORE_COLUMNS, with_rule_score
from walletscore.plans.feature_store import FeatureStore
from walletscore.scale.filters import filter_without_pushdown
from walletscore.sources.store import Batch, Table
from walletscore.sources.workspace import materialize
from walletscore.streaming.job import StreamingJob, aggregate_with_new_flag

LIVE_FEATURES = (
    *BASIC_FEATURES,
    "borrow_count",
    "repay_count",
    "liquidation_count",
    "repay_to_borrow_ratio",
    "liquidation_rate",
    "position_health_score",
    "late_night_activity_ratio",
    "weekend_activity_ratio",
    "burst_activity_score",
)

RUNNING_FEATURES = Table("running_features", keys=("wallet",), bucketed_by=("wallet",))
LIQUIDATIONS = Table("liquidations", bucketed_by=("wallet",))
ALERTS = Table("alerts", keys=("wallet",), bucketed_by=("wallet",))


class RunningFeatureStream(StreamingJob):
    """Upserts the ``LIVE_FEATURES`` of the wallets in each micro-batch of the main feed.

    These features are order-independent, so they use Spark's built-in streaming aggregation, with one
    fixed-size state row per wallet and per active day. No history is stored or reread. There is no
    watermark because late rows must always be counted.
    """

    output_mode = "update"

    def prepare(self, source_df: DataFrame) -> DataFrame:
        # Emit each row twice: once for its daily total and once, with a null day, for its wallet total.
        day = explode(array(col("date"), lit(None)))
        exploded_df = clean_transactions(source_df, self.run_time).withColumn(
            "day", day
        )
        return aggregate_with_new_flag(
            exploded_df, ["wallet", "day"], *activity.order_independent_aggregates()
        )

    def write(self, batch: Batch, batch_id: int, batch_df: DataFrame) -> None:
        updates_df = materialize(batch_df, "changed-totals")
        wallet_totals_df = updates_df.where(col("day").isNull())
        daily_updates_df = updates_df.where(col("day").isNotNull()).select(
            "wallet",
            col("transactions").alias("busiest_day"),
            col("is_new").cast("long").alias("active_days"),
        )
        existing_df = self.store.read(
            RUNNING_FEATURES,
            like=daily_updates_df,
            matching=wallet_totals_df.select("wallet"),
        )
        day_stats_df = (
            daily_updates_df.unionByName(existing_df)
            .groupBy("wallet")
            .agg(
                F.max("busiest_day").alias("busiest_day"),
                F.sum("active_days").alias("active_days"),
            )
        )
        features_df = with_running_features(
            wallet_totals_df.join(day_stats_df, "wallet")
        )
        batch.write(
            RUNNING_FEATURES, features_df.select(*day_stats_df.columns, *LIVE_FEATURES)
        )

    def table(self) -> DataFrame:
        return self.store.read(RUNNING_FEATURES).select("wallet", *LIVE_FEATURES)


class FeatureStream(StreamingJob):
    """Upserts all 44 features of the wallets in each micro-batch of the main feed.

    Computing gaps between transactions requires each wallet's sorted timestamps. These are stored in a
    ``FeatureStore`` because per-wallet streaming state cannot be split across tasks for a hot key.
    """

    counts_distinct_amounts = True

    def __init__(
        self, spark: SparkSession, root: str, run_time: datetime | None = None
    ) -> None:
        super().__init__(spark, root, run_time)
        self._wallets = FeatureStore(
            spark, self.store.root, self.publish, self.counts_distinct_amounts
        )

    def publish(self, features_df: DataFrame) -> DataFrame:
        """Return the rows to upsert for the wallets whose features changed."""
        return features_df

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return clean_transactions(source_df, self.run_time)

    def write(self, batch: Batch, batch_id: int, batch_df: DataFrame) -> None:
        self._wallets.write(batch, batch_id, batch_df)

    def table(self) -> DataFrame:
        return self._wallets.table()


class RuleScoreStream(FeatureStream):
    """Upserts rule-based scores, their key factors and the transaction regularity used for the bot penalty."""

    counts_distinct_amounts = False

    def publish(self, features_df: DataFrame) -> DataFrame:
        return with_rule_score(features_df).select(
            "wallet", *SCORE_COLUMNS, *KEY_FACTORS, "transaction_regularity"
        )


class ModelScoreStream(FeatureStream):
    """Upserts scores from the models saved at ``model_path``, using the anomaly range from training."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        model_path: str,
        run_time: datetime | None = None,
    ) -> None:
        super().__init__(spark, root, run_time)
        self._models = ModelBundle.load(spark, model_path)

    def publish(self, features_df: DataFrame) -> DataFrame:
        return self._models.score(features_df, fixed_range=True)


class LiquidationAlertStream(StreamingJob):
    """Maintains one alert for each wallet with at least two liquidations after deduplication."""

    output_mode = "update"

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return _deduplicate_liquidations(
            filter_without_pushdown(
                clean_transactions(source_df, self.run_time), in_category("liquidation")
            )
        )

    def write(self, batch: Batch, batch_id: int, batch_df: DataFrame) -> None:
        updates_df = batch.write(LIQUIDATIONS, batch_df)
        updated_wallets_df = updates_df.select("wallet").distinct()
        existing_df = self.store.read_near(
            LIQUIDATIONS, like=updates_df, keys=updated_wallets_df
        )
        alerts_df = _build_alerts(
            _deduplicate_liquidations(updates_df.unionByName(existing_df))
        )
        batch.write(ALERTS, alerts_df.join(updated_wallets_df, "wallet"))

    def table(self) -> DataFrame:
        return self.store.read(ALERTS)


def _deduplicate_liquidations(liquidations_df: DataFrame) -> DataFrame:
    return liquidations_df.groupBy("wallet", "tx_id").agg(F.min("ts").alias("ts"))


def _build_alerts(liquidations_df: DataFrame) -> DataFrame:
    # Spark applies the row_number limit before the shuffle, so each task sends at most two rows per wallet.
    row_num = row_number().over(Window.partitionBy("wallet").orderBy("ts"))
    second_liquidation_df = liquidations_df.withColumn("place", row_num).where(
        col("place") == 2
    )
    summary_df = liquidations_df.groupBy("wallet").agg(
        count("*").alias("liquidations"),
        F.min("ts").alias("first_liquidation"),
        F.max("ts").alias("last_liquidation"),
    )
    return summary_df.join(second_liquidation_df, "wallet").select(
        "wallet",
        "liquidations",
        "first_liquidation",
        col("ts").alias("second_liquidation"),
        "last_liquidation",
    )
