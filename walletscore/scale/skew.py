"""Salted joins for skewed data, where a few keys, such as a gateway's wallet, hold a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

ROWS_PER_TASK_SETTING = "spark.walletscore.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 50_000

# Keys outside the 1,000 most frequent each hold under 0.1% of the rows and are joined without salting.
MAX_SALTED_KEYS = 1_000
MAX_SALTS = 4_096

# Maximum row count for broadcasting a narrow table.
BROADCAST_ROWS = 500_000


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows of one group that a task may process before the group is split."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


@dataclass(frozen=True)
class SkewedKeys:
    """Hashes of the ``keys`` values that have too many rows for one task, and the number of salts to use."""

    SALT: ClassVar[str] = "_salt"

    keys: tuple[str, ...]
    hashes: tuple[int, ...] = ()
    salts: int = 1

    @classmethod
    def find(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        row_count: int | None = None,
        limit: int | None = None,
    ) -> SkewedKeys:
        """Detect skewed keys in one aggregation, which is skipped if ``row_count`` is within the limit.

        For very wide rows, pass a ``limit`` lower than the session's rows per task.
        """
        limit = limit or get_rows_per_task(df.sparkSession)
        if row_count is not None and row_count <= limit:
            return cls(tuple(keys))
        counts_df = df.groupBy(xxhash64(*keys).alias("key_hash")).count()
        skewed_keys = (
            counts_df.where(col("count") > limit)
            .orderBy(desc("count"))
            .limit(MAX_SALTED_KEYS)
            .collect()
        )
        num_salts = (
            min(math.ceil(skewed_keys[0]["count"] / limit), MAX_SALTS)
            if skewed_keys
            else 1
        )
        return cls(
            tuple(keys), tuple(row["key_hash"] for row in skewed_keys), num_salts
        )

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        spread_by: Column | str,
        how: str = "left",
    ) -> DataFrame:
        """Join ``df`` (``left`` or ``inner``) with a lookup table that has at most one row per key."""
        if not self.hashes:
            return df.join(lookup_df, list(self.keys), how)
        return (
            self.spread(df, spread_by)
            .join(self.copied(lookup_df), [*self.keys, self.SALT], how)
            .drop(self.SALT)
        )

    def spread(self, df: DataFrame, spread_by: Column | str) -> DataFrame:
        """Add a ``SALT`` column that splits skewed keys by a hash of ``spread_by``, which should vary within a key.

        The salt is deterministic, so a retried task sends each row to the same partition.
        """
        return df.withColumn(
            self.SALT, zeroifnull(pmod(F.hash(spread_by), self._salts_of_key()))
        )

    def copied(self, df: DataFrame) -> DataFrame:
        """Replicate each row for every ``SALT`` value that ``spread`` can assign to its key."""
        return df.withColumn(
            self.SALT, explode(sequence(lit(0), self._salts_of_key() - 1))
        )

    def is_busy(self) -> Column:
        """Return a boolean column that is true for rows with a skewed key."""
        return xxhash64(*self.keys).isin(*self.hashes)

    def _salts_of_key(self) -> Column:
        return when(self.is_busy(), self.salts).otherwise(1)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join ``df`` with a lookup table that is unique on ``keys``, salting the keys that are skewed in ``df``."""
    return SkewedKeys.find(df, keys).join(df, lookup_df, spread_by, how)
