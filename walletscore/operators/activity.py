"""Activity summaries: the counts, sums and time spans from which every feature is derived.

Data can be heavily skewed by wallet, so a wallet's rows are sorted only when their count is known to be small.
Amounts use only aggregates that support partial aggregation before the shuffle. Gaps between transactions need
time ordering, so they are aggregated in three stages: by timestamp, into hourly *spans*, and by wallet.
Each group is therefore bounded by the distinct timestamps in one hour, or by one row per hour.

A span has ``transactions``, ``first_transaction``, ``last_transaction`` and ``gap_squares``, the
sum of its squared gaps in microseconds. That sum is an exact integer, so it is independent of
partitioning, and wallets with evenly spaced transactions get a gap variance of exactly 0.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    size,
    struct,
    var_pop,
    weekday,
    when,
)

from walletscore.functions.actions import CATEGORIES, in_category
from walletscore.functions.times import epoch_hour, micros_between, utc_date, utc_hour
from walletscore.scale.skew import SkewedKeys, get_rows_per_task

WALLET_KEY = ("wallet",)
CATEGORY_TOTALS = tuple(
    f"{category}_{metric}" for category in CATEGORIES for metric in ("count", "sum")
)

LAST_NIGHT_HOUR = 6
SATURDAY = 5

# Ten thousand years are under 1e18 microseconds, so any sum of squared gaps fits into 38 digits.
EXACT_MICROS = "decimal(18,0)"


def build_activity_summary(
    transactions: DataFrame, keys: Sequence[str] = WALLET_KEY
) -> DataFrame:
    """Build the full activity summary, with one row per value of ``keys`` (which must not be null).

    Amounts and timing are aggregated separately, each from its own column-pruned scan. Both end up partitioned
    by ``keys``, so the join adds no shuffle, and Spark prunes the metrics that a caller does not use.
    """
    amount_stats = transactions.groupBy(*keys).agg(
        *amount_totals(), *category_totals(), distinct_amount_count()
    )
    return amount_stats.join(
        summarize_timing(
            aggregate_hour_spans(aggregate_by_timestamp(transactions, keys), keys), keys
        ),
        list(keys),
    )


def build_bulk_activity_summary(transactions: DataFrame) -> DataFrame:
    """Build the per-wallet activity summary with far less shuffling, at the cost of eagerly counting rows.

    Wallets that fit in one task are summarised after a single shuffle of the required columns. Skewed wallets
    use the staged aggregation in ``build_activity_summary``, as do tables too small to benefit.
    """
    if transactions.count() <= get_rows_per_task(transactions.sparkSession):
        return build_activity_summary(transactions)
    skewed_keys = SkewedKeys.find(transactions, WALLET_KEY)
    if not skewed_keys.hashes:
        return _summarize_sorted(transactions)
    non_skewed_summary = _summarize_sorted(transactions.where(~skewed_keys.is_busy()))
    return non_skewed_summary.unionByName(
        build_activity_summary(transactions.where(skewed_keys.is_busy()))
    )


def summarize_with_history(transactions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build the activity summary with arrays of each key's ``hour_spans`` and distinct ``amounts``.

    Each key's rows must fit in one task. Input already partitioned by one of the ``keys`` is not shuffled again.
    """
    hour_window = Window.partitionBy(*keys, "epoch_hour")
    is_first_in_hour = ~col("epoch_hour").eqNullSafe(epoch_hour("previous"))
    span = struct(
        "epoch_hour",
        F.sum("transactions").over(hour_window).alias("transactions"),
        F.sum(when(is_first_in_hour, 0).otherwise(col("gap_squares")))
        .over(hour_window)
        .alias("gap_squares"),
        "first_transaction",
        F.max("ts").over(hour_window).alias("last_transaction"),
    )
    row_spans = with_epoch_hour(_add_row_gaps(transactions, keys)).withColumn(
        "span", when(is_first_in_hour, span)
    )
    history_aggs = [
        collect_list("span").alias("hour_spans"),
        collect_set(normalized_amount()).alias("amounts"),
    ]
    summary = _merge_spans(
        row_spans, keys, [*amount_totals(), *category_totals(), *history_aggs]
    )
    return summary.withColumn("distinct_amounts", size("amounts").cast("long"))


def build_credit_summary(
    transactions: DataFrame, keys: Sequence[str] = WALLET_KEY
) -> DataFrame:
    """Compute the span and category totals needed for the rule-based score in a single scan.

    Per-timestamp aggregates stay in long format, one row per category, and are pivoted to columns per hour.
    """
    by_category = with_epoch_hour(
        aggregate_by_timestamp_and_category(transactions, keys)
    )
    return summarize_timing(
        aggregate_hour_spans(by_category, keys, category_contributions()),
        keys,
        CATEGORY_TOTALS,
    )


def aggregate_by_timestamp_and_category(
    transactions: DataFrame, keys: Sequence[str] = WALLET_KEY
) -> DataFrame:
    """Count ``transactions`` and sum ``amount`` per key, ``ts`` and ``action_category``."""
    return transactions.groupBy(*keys, "ts", "action_category").agg(
        row_count(), *sums("amount")
    )


def category_contributions() -> dict[str, Column]:
    """Map each category total to the contribution of one ``aggregate_by_timestamp_and_category`` row."""
    return {
        f"{category}_{metric}": when(in_category(category), col(source_col)).otherwise(
            0
        )
        for category in CATEGORIES
        for metric, source_col in (("count", "transactions"), ("sum", "amount"))
    }


def row_count() -> Column:
    """Return a row count aggregate aliased as ``transactions``."""
    return count("*").alias("transactions")


def amount_totals() -> list[Column]:
    """Return aggregates for the sum, sum of squared deviations, minimum and maximum of ``amount``."""
    return [
        F.sum("amount").alias("amount_sum"),
        (var_pop("amount") * count("*")).alias("amount_deviations"),
        F.min("amount").alias("amount_min"),
        F.max("amount").alias("amount_max"),
    ]


def category_totals() -> list[Column]:
    """Return count and volume aggregates for every category, including those absent from the data."""
    aggs = []
    for category in CATEGORIES:
        matches_category = in_category(category)
        aggs.append(count_if(matches_category).alias(f"{category}_count"))
        aggs.append(
            F.sum(when(matches_category, col("amount")).otherwise(0.0)).alias(
                f"{category}_sum"
            )
        )
    return aggs


def order_independent_aggregates() -> list[Column]:
    """Return the summary aggregates that have fixed-size state and do not depend on row order."""
    return [
        row_count(),
        F.min("ts").alias("first_transaction"),
        F.max("ts").alias("last_transaction"),
        count_if(col("hour") <= LAST_NIGHT_HOUR).alias("night_transactions"),
        count_if(col("day_of_week") >= SATURDAY).alias("weekend_transactions"),
        *amount_totals(),
        *category_totals(),
    ]


def normalized_amount() -> Column:
    """Return ``amount`` with -0.0 normalised to 0.0, so that both group as one value."""
    return col("amount") + 0.0


def distinct_amount_count() -> Column:
    """Return an aggregate for the exact number of distinct amounts."""
    return count_distinct(normalized_amount()).alias("distinct_amounts")


def aggregate_by_timestamp(
    transactions: DataFrame,
    keys: Sequence[str] = WALLET_KEY,
    totals: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per key and ``ts``, with its ``epoch_hour``, ``transactions`` count and any extra ``totals``."""
    return with_epoch_hour(transactions.groupBy(*keys, "ts").agg(row_count(), *totals))


def with_epoch_hour(rows: DataFrame) -> DataFrame:
    """Add the ``epoch_hour`` of ``ts``, used to partition a wallet's history across tasks."""
    # Make the column non-nullable, or a join on it would push a second timestamp parse down to the scan.
    return rows.withColumn("epoch_hour", coalesce(epoch_hour("ts"), lit(0)))


def aggregate_hour_spans(
    by_timestamp: DataFrame,
    keys: Sequence[str] = WALLET_KEY,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one span per key and ``epoch_hour``, summing the named ``totals``. Input timestamps may repeat."""
    previous_ts = lag("ts").over(Window.partitionBy(*keys, "epoch_hour").orderBy("ts"))
    return (
        by_timestamp.withColumn("previous", previous_ts)
        .groupBy(*keys, "epoch_hour")
        .agg(
            *sums("transactions"),
            *(F.sum(value).alias(name) for name, value in (totals or {}).items()),
            F.sum(squared_gap("previous", "ts")).alias("gap_squares"),
            F.min("ts").alias("first_transaction"),
            F.max("ts").alias("last_transaction"),
        )
    )


def add_boundary_gaps(spans: DataFrame, previous_ts: Column) -> DataFrame:
    """Add the squared gap since ``previous_ts`` to each span, so that ``gap_squares`` can be summed across spans."""
    gap_squares = col("gap_squares") + squared_gap("previous", "first_transaction")
    return spans.withColumn("previous", previous_ts).withColumn(
        "gap_squares", gap_squares
    )


def add_hour_boundary_gaps(
    hour_spans: DataFrame, keys: Sequence[str] = WALLET_KEY
) -> DataFrame:
    """Apply ``add_boundary_gaps`` to each key's consecutive hour spans."""
    return add_boundary_gaps(
        hour_spans,
        lag("last_transaction").over(Window.partitionBy(*keys).orderBy("epoch_hour")),
    )


def summarize_timing(
    hour_spans: DataFrame, keys: Sequence[str] = WALLET_KEY, totals: Sequence[str] = ()
) -> DataFrame:
    """Merge each key's hour spans into one span, with night, weekend and daily counts and summed ``totals``."""
    return _merge_spans(add_hour_boundary_gaps(hour_spans, keys), keys, sums(*totals))


def _merge_spans(
    spans_with_gaps: DataFrame, keys: Sequence[str], totals: Sequence[Column]
) -> DataFrame:
    transaction_count = col("transactions")
    date = col("date")
    return (
        spans_with_gaps.withColumn("date", utc_date("first_transaction"))
        .withColumn(
            "day_size", F.sum(transaction_count).over(Window.partitionBy(*keys, date))
        )
        .groupBy(*keys)
        .agg(
            *sums("transactions", "gap_squares"),
            *totals,
            F.min("first_transaction").alias("first_transaction"),
            F.max("last_transaction").alias("last_transaction"),
            _count_transactions_where(
                utc_hour("first_transaction") <= LAST_NIGHT_HOUR
            ).alias("night_transactions"),
            _count_transactions_where(weekday(date) >= SATURDAY).alias(
                "weekend_transactions"
            ),
            F.max("day_size").alias("busiest_day"),
            count_if(~date.eqNullSafe(utc_date("previous"))).alias("active_days"),
        )
    )


def squared_gap(start: Column | str, end: Column | str) -> Column:
    """Return the exact square of the microseconds between two timestamps, or 0 if either is null."""
    gap = coalesce(micros_between(start, end), lit(0)).cast(EXACT_MICROS)
    return gap * gap


def sums(*col_names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in col_names]


def _summarize_sorted(transactions: DataFrame) -> DataFrame:
    """Build the activity summary by sorting each wallet's rows in a single task."""
    repartitioned = transactions.select(
        *WALLET_KEY, "ts", "amount", "action_category"
    ).repartition(*WALLET_KEY)
    return _merge_spans(
        _add_row_gaps(repartitioned, WALLET_KEY),
        WALLET_KEY,
        [*amount_totals(), *category_totals(), distinct_amount_count()],
    )


def _add_row_gaps(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply ``add_boundary_gaps``, treating each row as a single-transaction span."""
    ts = col("ts")
    span_cols = {
        "transactions": lit(1),
        "gap_squares": lit(0),
        "first_transaction": ts,
        "last_transaction": ts,
    }
    return add_boundary_gaps(
        rows.withColumns(span_cols), lag(ts).over(Window.partitionBy(*keys).orderBy(ts))
    )


def _count_transactions_where(condition: Column) -> Column:
    return F.sum(when(condition, col("transactions")).otherwise(0))
