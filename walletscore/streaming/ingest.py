"""Streaming jobs for ingestion and data quality monitoring."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from walletscore.functions.numeric import zero_if_undefined
from walletscore.functions.times import utc_date
from walletscore.operators.audits import arrived_late, with_parsed_values
from walletscore.operators.cleaning import TRANSACTION_COLUMNS, clean_transactions
from walletscore.plans.daily_table import add_to_totals
from walletscore.plans.ingestion import UploadStore
from walletscore.sources.store import Batch, Table
from walletscore.sources.workspace import materialize
from walletscore.streaming.job import StreamingJob, aggregate_with_new_flag

TRANSACTIONS = Table("transactions")
FEED_HEALTH = Table("feed_health", keys=("arrival_date",))
DAILY_ACTIVITY = Table("daily_activity", keys=("date", "action_category"))
LATE_ROWS = Table("late_rows")


class UploadStream(StreamingJob):
    """Ingests uploaded JSON documents as they arrive; ``uploads`` gives access to all three tables."""

    def __init__(
        self, spark: SparkSession, root: str, run_time: datetime | None = None
    ) -> None:
        super().__init__(spark, root, run_time)
        self.uploads = UploadStore(spark, self.store.root, self.run_time)

    def write(self, batch: Batch, batch_id: int, batch_df: DataFrame) -> None:
        self.uploads.write(batch, batch_df)

    def table(self) -> DataFrame:
        return self.uploads.ledger()


class CleanTransactionStream(StreamingJob):
    """Deduplicates, cleans and appends main feed transactions, no matter how late a duplicate arrives.

    Deduplication requires one state entry per transaction, so run this on the RocksDB state store.
    It uses an aggregation instead of ``dropDuplicates`` because partial aggregation removes
    duplicates before the shuffle, preventing skew from a heavily duplicated row.
    """

    output_mode = "update"

    def prepare(self, source_df: DataFrame) -> DataFrame:
        deduplicated_df = aggregate_with_new_flag(
            source_df, source_df.drop("received_at").columns
        )
        clean_df = clean_transactions(deduplicated_df.where("is_new"), self.run_time)
        return clean_df.select("tx_id", *TRANSACTION_COLUMNS, "token")

    def write(self, batch: Batch, batch_id: int, batch_df: DataFrame) -> None:
        batch.write(TRANSACTIONS, batch_df)

    def table(self) -> DataFrame:
        return self.store.read(TRANSACTIONS)


class FeedHealthStream(StreamingJob):
    """Counts the main feed's null-wallet rows, defaulted values and late rows per UTC arrival date."""

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, root: str, late_after_hours: float = 24
    ) -> None:
        super().__init__(spark, root)
        self._late_after_hours = late_after_hours

    def prepare(self, source_df: DataFrame) -> DataFrame:
        has_wallet = col("user_wallet").isNotNull()
        by_arrival_date = with_parsed_values(source_df).groupBy(
            utc_date("received_at").alias("arrival_date")
        )
        return by_arrival_date.agg(
            count("*").alias("received_rows"),
            count_if(~has_wallet).alias("dropped_rows"),
            count_if(has_wallet & col("parsed_amount").isNull()).alias(
                "defaulted_amounts"
            ),
            count_if(has_wallet & col("parsed_time").isNull()).alias("defaulted_times"),
            count_if(
                has_wallet & arrived_late("parsed_time", self._late_after_hours)
            ).alias("late_rows"),
        )

    def write(self, batch: Batch, batch_id: int, batch_df: DataFrame) -> None:
        batch.write(FEED_HEALTH, batch_df)

    def table(self) -> DataFrame:
        return self.store.read(FEED_HEALTH)


class DailyActivityStream(StreamingJob):
    """Maintains totals per transaction date and category, and routes late rows to a separate table.

    Lateness is based on each row's event time and arrival time. A watermark would make it depend
    on other rows and on micro-batch boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        run_time: datetime | None = None,
        late_after_hours: float = 168,
    ) -> None:
        super().__init__(spark, root, run_time)
        self._late_after_hours = late_after_hours

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return clean_transactions(source_df, self.run_time)

    def write(self, batch: Batch, batch_id: int, batch_df: DataFrame) -> None:
        transactions_df = materialize(batch_df, "micro-batch")
        is_late = arrived_late("ts", self._late_after_hours)
        batch.write(LATE_ROWS, transactions_df.where(is_late))
        agg_exprs = {
            "transactions": count_if(~is_late),
            "volume": F.sum(when(~is_late, col("amount"))),
            "late_rows": count_if(is_late),
        }
        add_to_totals(
            batch,
            DAILY_ACTIVITY,
            transactions_df.withColumn("wallet", when(~is_late, col("wallet"))),
            agg_exprs,
        )

    def table(self) -> DataFrame:
        # NaN is preserved in storage so that a sum of +inf and -inf stays undefined in later batches.
        volume = zero_if_undefined("volume").alias("volume")
        totals_df = self.store.read(DAILY_ACTIVITY)
        return totals_df.select(
            *DAILY_ACTIVITY.keys, "transactions", "wallets", volume, "late_rows"
        )

    def late_rows(self) -> DataFrame:
        """Return the cleaned rows that arrived late."""
        return self.store.read(LATE_ROWS)
