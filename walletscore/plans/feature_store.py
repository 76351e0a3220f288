"""Exact per-wallet features, maintained incrementally without recomputing full histories."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, inline, lit, when

from walletscore.operators import activity
from walletscore.operators.activity import CATEGORY_TOTALS, WALLET_KEY, sums
from walletscore.operators.features import FEATURES, with_summary_features
from walletscore.scale.concurrency import run_in_parallel
from walletscore.scale.skew import SkewedKeys
from walletscore.sources.store import SLICE, Batch, Table, TableStore
from walletscore.sources.workspace import COMPACT_CODEC, materialize

TIMESTAMP_COUNTS = Table("instants", day="epoch_hour div 24")
HOUR_SPANS = Table("hour_spans", keys=("wallet", "epoch_hour"), bucketed_by=("wallet",))
AMOUNTS = Table("distinct_amounts", bucketed_by=("wallet", "amount"))
LOADED_AMOUNTS = Table("loaded_amounts", bucketed_by=("wallet",))
TOTALS = Table("totals", keys=("wallet",), bucketed_by=("wallet",))
WALLETS = Table("wallets", keys=("wallet",), bucketed_by=("wallet",))


class FeatureStore:
    """Merges deliveries of cleaned transactions into a persisted table with one row per wallet.

    Sums and counts are added to the stored values. Gaps between transactions depend on order, so a
    delivery recomputes the spans of only the affected hours from their stored timestamps; a late row
    therefore splits the gap it falls into. Updating a skewed wallet reads its affected hours plus one
    row per active hour. A large initial delivery needs no merge, so its non-skewed wallets are bulk-loaded.

    Args:
        spark: The Spark session.
        root: Root directory of the stored tables.
        publish: Transforms the features of changed wallets into the rows to store, such as scores.
            By default the features themselves are stored, with ``last_delivery``.
        count_amounts: Whether to track each wallet's distinct amounts. Disabling this makes merges
            cheaper, but ``amount_variance`` is then unavailable.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        publish: Callable[[DataFrame], DataFrame] | None = None,
        count_amounts: bool = True,
    ) -> None:
        self.store = TableStore(spark, root)
        self._publish = publish
        self._count_amounts = count_amounts
        self._features = [
            name for name in FEATURES if count_amounts or name != "amount_variance"
        ]
        self._additive = ["transactions", "amount_sum", *CATEGORY_TOTALS]
        if count_amounts:
            self._additive.append("distinct_amounts")

    def table(self) -> DataFrame:
        """Return the current row for each wallet."""
        return self.store.read(WALLETS)

    def merge(self, delivery_id: int, transactions: DataFrame) -> None:
        """Apply a delivery atomically. Skip it if ``delivery_id`` was already applied."""
        if not self.store.has(delivery_id):
            with self.store.batch(delivery_id) as batch:
                self.write(batch, delivery_id, transactions)

    def write(self, batch: Batch, delivery_id: int, transactions: DataFrame) -> None:
        """Write a delivery's changes to an open batch of this store."""
        df = materialize(
            transactions.select("wallet", "ts", "amount", "action_category"),
            "delivery",
            COMPACT_CODEC,
        )
        is_initial_load = not self.store.parts(WALLETS)
        if not is_initial_load and df.isEmpty():
            return
        batch = batch.sized_for(df)
        summarize = self._load if is_initial_load and batch.is_bulk else self._update
        features = with_summary_features(summarize(batch, delivery_id, df)).select(
            "wallet", *self._features, "last_delivery"
        )
        batch.write(WALLETS, self._publish(features) if self._publish else features)

    def _load(self, batch: Batch, delivery_id: int, df: DataFrame) -> DataFrame:
        skewed_keys = SkewedKeys.find(df, WALLET_KEY)
        if not skewed_keys.hashes:
            return self._load_quiet(batch, delivery_id, df)
        skewed_summary = self._update(
            batch,
            delivery_id,
            materialize(df.where(skewed_keys.is_busy()), "busy-wallets", COMPACT_CODEC),
        )
        return self._load_quiet(
            batch, delivery_id, df.where(~skewed_keys.is_busy())
        ).unionByName(skewed_summary)

    def _load_quiet(self, batch: Batch, delivery_id: int, df: DataFrame) -> DataFrame:
        """Bulk-load all wallet-bucketed tables in one shuffle. Each row is stored as a partial count for its timestamp."""
        summary = activity.summarize_with_history(
            batch.arrange(TOTALS, df), [SLICE, *WALLET_KEY]
        )
        unused_columns = () if self._count_amounts else ("amounts", "distinct_amounts")
        pruned_summary = summary.drop(SLICE, *unused_columns).withColumn(
            "last_delivery", lit(delivery_id)
        )
        wallets = materialize(pruned_summary, "summaries", COMPACT_CODEC)

        partial_counts = df.select(
            "wallet", "ts", lit(1).cast("long").alias("transactions")
        )
        batch.load(TIMESTAMP_COUNTS, activity.with_epoch_hour(partial_counts))
        batch.load(
            HOUR_SPANS, wallets.select("wallet", inline("hour_spans")), arranged=True
        )
        if self._count_amounts:
            batch.load(
                LOADED_AMOUNTS,
                wallets.select("wallet", explode("amounts").alias("amount")),
                arranged=True,
            )
        total_columns = [
            *self._additive,
            "amount_deviations",
            "amount_min",
            "amount_max",
            "last_delivery",
        ]
        batch.load(TOTALS, wallets.select("wallet", *total_columns), arranged=True)
        return wallets.drop("hour_spans", "amounts")

    def _update(self, batch: Batch, delivery_id: int, df: DataFrame) -> DataFrame:
        totals, timing = run_in_parallel(
            self.store.spark,
            lambda: self._update_totals(batch, delivery_id, df),
            lambda: self._update_timing(batch, df),
        )
        return totals.drop("transactions").join(timing, "wallet")

    def _update_totals(
        self, batch: Batch, delivery_id: int, df: DataFrame
    ) -> DataFrame:
        batch_totals = df.groupBy("wallet").agg(
            activity.row_count(),
            *activity.amount_totals(),
            *activity.category_totals(),
            lit(delivery_id).alias("last_delivery"),
        )
        if self._count_amounts:
            amounts = df.select("wallet", activity.normalized_amount().alias("amount"))
            new_amounts = batch.add_unseen(AMOUNTS, amounts, LOADED_AMOUNTS)
            batch_totals = batch_totals.join(
                new_amounts.groupBy("wallet").agg(count("*").alias("distinct_amounts")),
                "wallet",
                "left",
            )
        stored_totals = self.store.read(
            TOTALS, like=batch_totals, matching=df.select("wallet")
        )

        # Parallel variance formula: add both sums of squared deviations, plus a correction for the difference in means.
        n = col("transactions").cast("double")
        mean = col("amount_sum") / col("transactions")
        correction_term = (
            F.pow(F.max(mean) - F.min(mean), 2) * F.max(n) * F.min(n) / F.sum(n)
        )
        all_equal = F.min("amount_min") == F.max("amount_max")
        merged = (
            batch_totals.unionByName(stored_totals)
            .groupBy("wallet")
            .agg(
                *sums(*self._additive),
                when(all_equal, 0.0)
                .otherwise(F.sum("amount_deviations") + correction_term)
                .alias("amount_deviations"),
                F.min("amount_min").alias("amount_min"),
                F.max("amount_max").alias("amount_max"),
                F.max("last_delivery").alias("last_delivery"),
            )
        )
        return batch.write(TOTALS, merged)

    def _update_timing(self, batch: Batch, df: DataFrame) -> DataFrame:
        affected_hours = batch.write_and_gather(
            TIMESTAMP_COUNTS, activity.aggregate_by_timestamp(df), by=HOUR_SPANS.keys
        )
        return activity.summarize_timing(
            batch.write_and_gather(
                HOUR_SPANS, activity.aggregate_hour_spans(affected_hours), by=["wallet"]
            )
        )
