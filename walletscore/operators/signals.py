"""Risk watchlists: warning signs, suspected bots, token concentration and liquidation spikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    floor,
    greatest,
    lit,
    log1p,
    min_by,
    sqrt,
    stack,
    struct,
    unix_date,
    when,
)

from walletscore.functions.actions import in_category
from walletscore.functions.numeric import count_true
from walletscore.functions.text import normalize_token
from walletscore.functions.times import MICROS_PER_HOUR
from walletscore.operators import activity, timeline
from walletscore.operators.labels import BOT_REGULARITY
from walletscore.operators.scoring import SCORE_COLUMNS
from walletscore.scale.filters import apply_bloom_filter
from walletscore.scale.quantiles import grouped_median
from walletscore.scale.skew import SkewedKeys
from walletscore.sources.workspace import materialize

LOW_REPAYMENT_RATIO = 0.8

# A bot's gaps cluster around their mean, so use log-scale buckets 0.01% wide to separate them.
_GAP_CELLS_PER_LOG = 10_000


def detect_warning_signs(scored_features: DataFrame) -> DataFrame:
    """Return wallets with liquidations, poor repayment or bot-like timing, with a flag per warning sign."""
    has_borrowed = col("borrow_count") > 0
    flags = {
        "liquidated": col("liquidation_count") >= 1,
        "liquidated_repeatedly": col("liquidation_count") >= 2,
        "low_repayment": has_borrowed
        & (col("repay_to_borrow_ratio") < LOW_REPAYMENT_RATIO),
        "never_repaid": has_borrowed & (col("repay_count") == 0),
        "bot_like": col("transaction_regularity") > BOT_REGULARITY,
    }
    flag_count = count_true(map(col, flags)).cast("int").alias("signs")
    flagged = scored_features.withColumns(flags).select(
        "wallet", *SCORE_COLUMNS, *flags, flag_count
    )
    return flagged.where(col("signs") > 0)


def build_bot_report(transactions: DataFrame, features: DataFrame) -> DataFrame:
    """Report the median gap and most frequent amount for wallets with suspiciously regular timing."""
    suspects = features.select(
        "wallet", "total_transactions", "transaction_regularity"
    ).where(col("transaction_regularity") > BOT_REGULARITY)
    bots = materialize(suspects, "bots")
    wallets = bots.select("wallet")
    candidates = apply_bloom_filter(transactions, wallets)
    # Pre-aggregate duplicates so that a bot repeating the same row cannot skew the salted join.
    calls = candidates.groupBy(
        "wallet", "ts", activity.normalized_amount().alias("amount")
    ).count()
    bot_calls = SkewedKeys.find(candidates, ["wallet"]).join(
        calls, wallets, struct("ts", "amount"), "inner"
    )
    call_counts = materialize(bot_calls, "bot-calls")

    n = col("total_transactions")
    return (
        bots.join(_median_gaps(call_counts), "wallet")
        .join(_most_frequent_amounts(call_counts), "wallet")
        .select(
            *bots.columns,
            (col("distinct_amounts") / n).alias("amount_variance"),
            (col("median") / MICROS_PER_HOUR).alias("median_gap_hours"),
            "top_amount",
            (col("top_rows") / n).alias("top_amount_share"),
        )
    )


def token_concentration(transactions: DataFrame) -> DataFrame:
    """Compute each wallet's most frequent token and the Herfindahl index of its tokens, both by row count."""
    token_counts = transactions.groupBy(
        "wallet", normalize_token("token").alias("token")
    ).count()
    has_token = col("token").isNotNull()
    row_count = when(has_token, col("count").cast("double"))
    return token_counts.groupBy("wallet").agg(
        count("token").alias("tokens"),
        min_by("token", when(has_token, struct(-row_count, "token"))).alias(
            "top_token"
        ),
        (F.max(row_count) / F.sum(row_count)).alias("top_share"),
        (F.sum(row_count * row_count) / (F.sum(row_count) * F.sum(row_count))).alias(
            "concentration"
        ),
    )


def detect_liquidation_waves(
    transactions: DataFrame, baseline_days: int = 90, min_sigmas: float = 5.0
) -> DataFrame:
    """Return days with a spike in liquidated wallets, which suggests a market event rather than wallet behavior.

    Each day's count is compared with the daily mean over the preceding ``baseline_days``, in units of
    the Poisson standard deviation (floored at 1). Wallets are counted once per day, so neither
    redelivered events nor a single high-volume wallet can trigger a spike.
    """
    liquidated_count = count_distinct(when(in_category("liquidation"), col("wallet")))
    daily_counts = transactions.groupBy("date").agg(
        liquidated_count.alias("liquidated_wallets")
    )
    # There is one row per calendar day, so this unpartitioned window stays small regardless of feed size.
    baseline_window = Window.orderBy(unix_date("date")).rangeBetween(-baseline_days, -1)
    baseline = col("usual_wallets")
    return (
        daily_counts.withColumn(
            "usual_wallets", avg("liquidated_wallets").over(baseline_window)
        )
        .withColumn(
            "sigmas",
            (col("liquidated_wallets") - baseline) / sqrt(greatest(baseline, lit(1.0))),
        )
        .where(col("sigmas") >= min_sigmas)
    )


def _median_gaps(call_counts: DataFrame) -> DataFrame:
    by_timestamp = call_counts.groupBy("wallet", "ts").agg(
        F.sum("count").alias("transactions")
    )
    # A timestamp with n rows contributes its preceding gap plus n - 1 zero-length gaps.
    weighted_gaps = stack(
        lit(2), "gap", lit(1).cast("long"), lit(0).cast("long"), col("rows") - 1
    )
    gap_counts = (
        timeline.timestamp_gaps(activity.with_epoch_hour(by_timestamp))
        .select("wallet", weighted_gaps.alias("value", "rows"))
        .where(col("value").isNotNull() & (col("rows") > 0))
        .groupBy("wallet", "value")
        .agg(F.sum("rows").alias("rows"))
    )
    return grouped_median(
        gap_counts.withColumn("cell", floor(log1p("value") * _GAP_CELLS_PER_LOG)),
        "wallet",
    )


def _most_frequent_amounts(call_counts: DataFrame) -> DataFrame:
    amount_counts = call_counts.groupBy("wallet", "amount").agg(
        F.sum("count").alias("rows")
    )
    return amount_counts.groupBy("wallet").agg(
        count("*").alias("distinct_amounts"),
        min_by("amount", struct(-col("rows"), "amount")).alias("top_amount"),
        F.max("rows").alias("top_rows"),
    )
