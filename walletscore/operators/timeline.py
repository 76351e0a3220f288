"""Point-in-time aggregates of wallet activity.

Running totals are computed in two stages, within each hour and then across a wallet's hours. This limits
skew by distributing a high-volume wallet's history over as many tasks as it has active hours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    trunc,
    when,
    zeroifnull,
)

from walletscore.functions.times import MICROS_PER_HOUR, micros_between, utc_date
from walletscore.operators import activity
from walletscore.operators.activity import CATEGORY_TOTALS, squared_gap
from walletscore.scale.filters import filter_without_pushdown
from walletscore.scale.skew import SkewedKeys, get_rows_per_task

_SPAN_TOTALS = ("transactions", "gap_squares")


def transaction_gaps(transactions: DataFrame) -> DataFrame:
    """Return each transaction's chronological ``position`` in its wallet and ``gap_hours`` since the previous one."""
    gaps = timestamp_gaps(activity.aggregate_by_timestamp(transactions))
    # Explode back to one row per transaction in chunks, since any number of rows can share a timestamp.
    chunk_size = get_rows_per_task(transactions.sparkSession)
    last_index = col("rows") - 1
    chunks = gaps.withColumn(
        "first_tie", explode(sequence(lit(0), last_index, lit(chunk_size)))
    )
    tie_index = explode(
        sequence("first_tie", least(col("first_tie") + chunk_size - 1, last_index))
    )
    return (
        chunks.repartition("wallet", "ts", "first_tie")
        .withColumn("tie", tie_index)
        .select(
            "wallet",
            (col("earlier_rows") + col("tie") + 1).alias("position"),
            "ts",
            when(col("tie") > 0, 0.0)
            .otherwise(col("gap") / MICROS_PER_HOUR)
            .alias("gap_hours"),
        )
    )


def timestamp_gaps(by_timestamp: DataFrame) -> DataFrame:
    """Return ``rows``, ``earlier_rows`` and the preceding ``gap`` in microseconds per wallet and timestamp."""
    return _cumulative_history(by_timestamp, totals=(), wanted=lit(True)).select(
        "wallet",
        "ts",
        "rows",
        col("transactions").alias("earlier_rows"),
        micros_between("last_transaction", "ts").alias("gap"),
    )


def activity_before(transactions: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Compute an as-of aggregate of prior activity for each distinct ``wallet`` and ``ts`` in ``cutoffs``.

    The result contains the span and category totals of the wallet's strictly earlier transactions.
    Cutoffs are unioned in as zero-transaction probe rows, so the cost scales with the sum of the input
    sizes rather than their product. The per-total columns are added only after the shuffle.
    """
    probes = (
        cutoffs.select("wallet", "ts").distinct().withColumn("transactions", lit(0))
    )
    events = activity.with_epoch_hour(
        _steps(transactions).unionByName(probes, allowMissingColumns=True)
    )
    contributions = events.repartition("wallet", "epoch_hour").withColumns(
        activity.category_contributions()
    )
    return _cumulative_history(
        contributions, CATEGORY_TOTALS, wanted=col("transactions") == 0
    ).drop("rows")


def activity_by_month(transactions: DataFrame) -> DataFrame:
    """Return each wallet's cumulative span and category totals as of the end of each active ``month``."""
    by_timestamp = activity.aggregate_by_timestamp(
        transactions, totals=activity.category_totals()
    )
    totals = {name: col(name) for name in CATEGORY_TOTALS}
    hourly_spans = activity.add_hour_boundary_gaps(
        activity.aggregate_hour_spans(by_timestamp, totals=totals)
    )
    aggs = _span_merge_aggregates(CATEGORY_TOTALS)
    month = trunc(utc_date("first_transaction"), "month").alias("month")
    monthly_spans = hourly_spans.groupBy("wallet", month).agg(*_alias_columns(aggs))
    window = (
        Window.partitionBy("wallet")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return monthly_spans.select("wallet", "month", *_alias_columns(aggs, window))


def _steps(transactions: DataFrame) -> DataFrame:
    """Return rows in the format of ``aggregate_by_timestamp_and_category``.

    Aggregating rows that share a timestamp requires a shuffle, so it is done only for skewed hours.
    """
    events = transactions.select(
        "wallet", "ts", "action_category", "amount", lit(1).alias("transactions")
    )
    bucketed = activity.with_epoch_hour(events)
    hot_keys = SkewedKeys.find(bucketed, ["epoch_hour"])
    if not hot_keys.hashes:
        return events
    skewed = filter_without_pushdown(bucketed, hot_keys.is_busy())
    unskewed = filter_without_pushdown(bucketed, ~hot_keys.is_busy())
    return unskewed.drop("epoch_hour").unionByName(
        activity.aggregate_by_timestamp_and_category(skewed)
    )


def _cumulative_history(
    events: DataFrame, totals: Sequence[str], wanted: Column
) -> DataFrame:
    """For each event matching ``wanted``, return its ``rows`` count and the span of the wallet's prior events."""
    hour_keys = ["wallet", "epoch_hour"]
    event_window = _preceding_window(
        Window.partitionBy(*hour_keys).orderBy("ts", "transactions")
    )
    hour_window = _preceding_window(Window.partitionBy("wallet").orderBy("epoch_hour"))
    aggs = _span_merge_aggregates(totals)

    transaction_ts = when(col("transactions") > 0, col("ts"))
    span_cols = {
        "first_transaction": transaction_ts,
        "last_transaction": transaction_ts,
        "gap_squares": lit(0),
    }
    spans = activity.add_boundary_gaps(
        events.withColumns(span_cols), aggs["last_transaction"].over(event_window)
    )
    hourly_spans = spans.groupBy(*hour_keys).agg(
        *_alias_columns(aggs), bool_or(wanted).alias("wanted")
    )
    hourly_spans = activity.add_boundary_gaps(
        hourly_spans, aggs["last_transaction"].over(hour_window)
    )

    event_cols = ["ts", col("transactions").alias("rows"), wanted.alias("wanted")]
    same_hour = spans.select(
        *hour_keys, *event_cols, *_alias_columns(aggs, event_window)
    ).where("wanted")
    prior_hours = hourly_spans.select(
        *hour_keys, "wanted", *_alias_columns(aggs, hour_window)
    ).where("wanted")
    merged = {
        name: zeroifnull(f"past.{name}") + zeroifnull(f"recent.{name}")
        for name in (*_SPAN_TOTALS, *totals)
    }
    merged["gap_squares"] += squared_gap(
        "past.last_transaction", "recent.first_transaction"
    )
    merged["first_transaction"] = least(
        "past.first_transaction", "recent.first_transaction"
    )
    merged["last_transaction"] = greatest(
        "past.last_transaction", "recent.last_transaction"
    )
    return (
        same_hour.alias("recent")
        .join(prior_hours.alias("past"), hour_keys)
        .select("wallet", "ts", "rows", *_alias_columns(merged))
    )


def _span_merge_aggregates(totals: Sequence[str]) -> dict[str, Column]:
    """Return aggregate expressions for merging spans whose ``gap_squares`` already include the preceding gap."""
    return {
        **{name: F.sum(name) for name in (*_SPAN_TOTALS, *totals)},
        "first_transaction": F.min("first_transaction"),
        "last_transaction": F.max("last_transaction"),
    }


def _preceding_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _alias_columns(
    columns: dict[str, Column], window: WindowSpec | None = None
) -> list[Column]:
    return [
        (value if window is None else value.over(window)).alias(name)
        for name, value in columns.items()
    ]
