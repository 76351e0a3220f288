"""Streaming job that responds to lenders' score requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from walletscore.operators.scoring import lookup_requests
from walletscore.sources.store import Batch, Table
from walletscore.streaming.job import StreamingJob

ANSWERS = Table("answers")


class ScoreRequestStream(StreamingJob):
    """Appends one response per request, looked up in the Parquet table of lending tiers at ``tiers_path``.

    The table is reloaded for every micro-batch, so responses reflect its latest refresh.
    """

    def __init__(self, spark: SparkSession, root: str, tiers_path: str) -> None:
        super().__init__(spark, root)
        self._tiers_path = tiers_path

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return source_df.select("request_id", "lender", "wallet_address")

    def write(self, batch: Batch, batch_id: int, batch_df: DataFrame) -> None:
        batch.write(
            ANSWERS,
            lookup_requests(batch_df, self.store.spark.read.parquet(self._tiers_path)),
        )

    def table(self) -> DataFrame:
        return self.store.read(ANSWERS)
