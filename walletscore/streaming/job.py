"""Base class and helpers for streaming jobs, with checkpointing and exactly-once micro-batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from walletscore.sources import filesystem
from walletscore.sources.store import Batch, TableStore


def aggregate_with_new_flag(
    stream_df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate a stream by ``keys``, flagging groups first seen in the current micro-batch as ``is_new``."""
    # In a stream, current_timestamp() is the micro-batch timestamp and stays the same on replay.
    grouped = stream_df.withColumn("batch_time", current_timestamp()).groupBy(*keys)
    return grouped.agg(
        *agg_exprs, (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )


class StreamingJob(ABC):
    """A streaming job that maintains tables under ``root`` and resumes from the checkpoint stored there.

    On restart, Spark replays the interrupted micro-batch. Its writes were either committed atomically
    under the batch ID, in which case they are skipped, or never became visible.
    ``run_time`` is the fallback for unparseable transaction timestamps and defaults to the job's first start time.
    """

    # Jobs that aggregate in ``prepare`` use "update", and receive only the groups that changed.
    output_mode = "append"

    def __init__(
        self, spark: SparkSession, root: str, run_time: datetime | None = None
    ) -> None:
        self.run_time = run_time or _get_or_create_start_time(
            spark, f"{root}/first_start.txt"
        )
        self.store = TableStore(spark, f"{root}/tables")
        self._checkpoint = f"{root}/checkpoint"

    def prepare(self, source_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that produce the input to ``write``."""
        return source_df

    @abstractmethod
    def write(self, batch: Batch, batch_id: int, batch_df: DataFrame) -> None:
        """Write the changes from one micro-batch."""

    @abstractmethod
    def table(self) -> DataFrame:
        """Return the current snapshot of the job's main table."""

    def start(self, source_df: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the stream. ``trigger`` takes the arguments of ``DataStreamWriter.trigger``."""
        writer = (
            self.prepare(source_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._commit)
        )
        writer = writer.option("checkpointLocation", self._checkpoint)
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, source_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the main table."""
        self.start(source_df, availableNow=True).awaitTermination()
        return self.table()

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.store.has(batch_id):
            # An already committed batch must still be evaluated so that Spark updates its state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with self.store.batch(batch_id) as batch:
            self.write(batch, batch_id, batch_df)


def _get_or_create_start_time(spark: SparkSession, path: str) -> datetime:
    """Return the job's first start time, persisted next to its checkpoint to keep results stable across restarts."""
    if not filesystem.exists(spark, path):
        filesystem.write_text(spark, path, datetime.now(timezone.utc).isoformat())
    return datetime.fromisoformat(filesystem.read_text(spark, path))
