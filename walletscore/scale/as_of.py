"""As-of (point-in-time) joins against a change history, such as prices or loan terms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, last, struct, unix_micros

from walletscore.functions.times import MICROS_PER_DAY, count_full_periods
from walletscore.scale.skew import SkewedKeys


def as_of_join(
    df: DataFrame,
    changes_df: DataFrame,
    join_keys: Sequence[str],
    time_col: Column | str,
    spread_by: Column | str,
) -> DataFrame:
    """Add the ``state`` of the latest change for each row's key whose ``since`` is at or before ``time_col``.

    The state is null if no change matches or the timestamp is null; ties resolve to the greatest state.
    Uses a union and window instead of a range join. The window is partitioned by key and day, with the
    last earlier change carried forward, and skewed partitions are salted by ``spread_by``.
    Materialise ``df`` first if it is expensive to compute.
    """
    partition_cols = [*join_keys, "_day"]
    left_df = _with_time_columns(df, time_col)
    right_df = _with_time_columns(
        changes_df.dropna(subset=[*join_keys, "since"]), "since"
    )
    right_df = right_df.select(
        *partition_cols, struct("_time", "state").alias("_change")
    )
    latest_change = last("_change", ignorenulls=True)

    prior_days_window = (
        Window.partitionBy(*join_keys)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_forward_df = (
        right_df.unionByName(left_df.select(*partition_cols), allowMissingColumns=True)
        .groupBy(*partition_cols)
        .agg(F.max("_change").alias("_change"))
        .withColumn("_change", latest_change.over(prior_days_window))
        .where(col("_change").isNotNull())
    )
    skewed_keys = SkewedKeys.find(left_df, partition_cols)
    history_df = skewed_keys.copied(
        right_df.unionByName(carried_forward_df).withColumn(
            "_time", col("_change._time")
        )
    )
    window = Window.partitionBy(*partition_cols, SkewedKeys.SALT).orderBy(
        "_time", asc_nulls_last("_change")
    )
    return (
        history_df.unionByName(
            skewed_keys.spread(left_df, spread_by), allowMissingColumns=True
        )
        .withColumn(
            "state",
            latest_change.over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )["state"],
        )
        .where(col("_change").isNull())
        .select(*df.columns, "state")
    )


def _with_time_columns(df: DataFrame, time_col: Column | str) -> DataFrame:
    micros = unix_micros(time_col)
    return df.withColumns(
        {"_time": micros, "_day": count_full_periods(micros, MICROS_PER_DAY)}
    )
