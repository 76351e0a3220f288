"""Point-in-time scores: at month end, at request time, and before and after a liquidation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from walletscore.functions.actions import in_category
from walletscore.functions.bands import LENDING_TIERS, assign_band
from walletscore.functions.times import timestamp_literal
from walletscore.operators import timeline
from walletscore.operators.features import with_credit_features
from walletscore.operators.scoring import (
    KEY_FACTORS,
    SCORE_COLUMNS,
    rule_scores,
    with_rule_score,
)
from walletscore.scale.filters import filter_without_pushdown, apply_bloom_filter
from walletscore.scale.skew import salted_join
from walletscore.sources.workspace import materialize

# Sentinel in epoch microseconds, later than any parseable timestamp.
_MAX_TIME_SENTINEL = 10**18


def monthly_scores(transactions: DataFrame) -> DataFrame:
    """Compute each wallet's rule-based score at the end of every UTC month in which it was active."""
    scored = with_rule_score(
        with_credit_features(timeline.activity_by_month(transactions))
    )
    return scored.select("wallet", "month", *SCORE_COLUMNS, *KEY_FACTORS)


def deterioration_alerts(monthly: DataFrame) -> DataFrame:
    """Return the months in which a wallet's lending tier was worse than in its previous active month."""
    wallet_window = Window.partitionBy("wallet").orderBy("month")
    snapshot = struct("month", "credit_score", "liquidation_count")
    lagged = monthly.withColumn("previous", lag(snapshot).over(wallet_window))
    score = col("credit_score")
    previous_score = col("previous.credit_score")
    score_changes = lagged.select(
        "wallet",
        "month",
        col("previous.month").alias("previous_month"),
        previous_score.alias("previous_score"),
        score,
        (previous_score - score).alias("score_drop"),
        assign_band(previous_score, LENDING_TIERS).alias("previous_tier"),
        assign_band(score, LENDING_TIERS).alias("tier"),
        (col("liquidation_count") - col("previous.liquidation_count")).alias(
            "new_liquidations"
        ),
    )
    return score_changes.where(
        (col("score_drop") > 0) & (col("tier") != col("previous_tier"))
    )


def scores_at_request_time(transactions: DataFrame, requests: DataFrame) -> DataFrame:
    """Score each request from transactions strictly before ``requested_at``, matching on the exact address."""
    lookups = requests.select(
        "request_id",
        col("wallet_address").alias("wallet"),
        col("requested_at").alias("ts"),
    )
    scores = scores_before(transactions, lookups.where(col("wallet").isNotNull()))
    return salted_join(
        lookups, scores, ["wallet", "ts"], spread_by="request_id"
    ).select(
        "request_id",
        col("ts").alias("requested_at"),
        zeroifnull("total_transactions").alias("total_transactions"),
        *SCORE_COLUMNS,
        "last_transaction",
    )


def liquidation_impact(transactions: DataFrame) -> DataFrame:
    """Return each liquidated wallet's scores just before and after its first liquidation, and its current score."""
    liquidations = filter_without_pushdown(transactions, in_category("liquidation"))
    first_liquidations = materialize(
        liquidations.groupBy("wallet").agg(F.min("ts").alias("ts")),
        "first-liquidations",
    )
    post_liquidation_ts = timestamp_micros(unix_micros("ts") + 1)
    cutoff_times = array(
        col("ts"), post_liquidation_ts, timestamp_micros(lit(_MAX_TIME_SENTINEL))
    )
    cutoffs = first_liquidations.select("wallet", explode(cutoff_times).alias("ts"))

    score = col("credit_score")
    is_liquidated = col("liquidation_count") > 0
    ts_if_liquidated = when(is_liquidated, col("ts"))
    scores = (
        scores_before(transactions, cutoffs)
        .groupBy("wallet")
        .agg(
            min_by("last_transaction", ts_if_liquidated).alias("first_liquidation"),
            F.max(when(~is_liquidated, score)).alias("score_before"),
            min_by(score, ts_if_liquidated).alias("score_after"),
            max_by(score, "ts").alias("score_now"),
        )
    )
    prior = col("score_before")
    return scores.withColumns(
        {
            "score_change": col("score_after") - prior,
            "recovered": col("score_now") >= prior,
        }
    )


def filter_before(transactions: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the transactions strictly before ``cutoff``."""
    return filter_without_pushdown(transactions, col("ts") < timestamp_literal(cutoff))


def with_liquidation_outcome(
    wallets: DataFrame, transactions: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Add ``liquidated_later``: whether the wallet was liquidated in the interval ``[start, end)``."""
    in_period = (col("ts") >= timestamp_literal(start)) & (
        col("ts") < timestamp_literal(end)
    )
    liquidations = filter_without_pushdown(
        transactions, in_category("liquidation") & in_period
    )
    liquidated_wallets = liquidations.select(
        "wallet", lit(True).alias("liquidated_later")
    ).distinct()
    return wallets.join(liquidated_wallets, "wallet", "left").fillna(
        {"liquidated_later": False}
    )


def run_liquidation_backtest(
    transactions: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Score wallets as of ``start``, then count those liquidated in ``[start, end)`` per tier.

    ``auc`` is the probability that a liquidated wallet scored lower than a non-liquidated one, with ties
    counting as half. It is computed from a histogram of the 1001 possible scores, avoiding a pairwise join.
    """
    outcomes = with_liquidation_outcome(
        rule_scores(filter_before(transactions, start)), transactions, start, end
    )
    bad, good = col("bad"), col("good")
    by_score = outcomes.groupBy("credit_score").agg(
        count_if("liquidated_later").alias("bad"),
        count_if(~col("liquidated_later")).alias("good"),
    )
    cumulative_bad = F.sum(bad).over(Window.orderBy("credit_score")) - bad / 2
    by_tier = (
        by_score.withColumn("ordered_pairs", good * cumulative_bad)
        .groupBy(assign_band(col("credit_score"), LENDING_TIERS).alias("tier"))
        .agg(*(F.sum(name).alias(name) for name in ("bad", "good", "ordered_pairs")))
    )
    global_window = Window.partitionBy()
    total_pairs = F.sum(bad).over(global_window).cast("double") * F.sum(good).over(
        global_window
    )
    return by_tier.select(
        "tier",
        (bad + good).alias("wallets"),
        bad.alias("liquidated_wallets"),
        (bad / (bad + good)).alias("liquidated_share"),
        try_divide(F.sum("ordered_pairs").over(global_window), total_pairs).alias(
            "auc"
        ),
    )


def scores_before(transactions: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Compute the point-in-time score for each ``wallet`` and ``ts`` in ``cutoffs`` with an earlier transaction."""
    prefiltered = apply_bloom_filter(transactions, cutoffs.select("wallet"))
    summaries = timeline.activity_before(prefiltered, cutoffs).where(
        col("transactions") > 0
    )
    scored = with_rule_score(with_credit_features(summaries))
    return scored.select(
        "wallet", "ts", *SCORE_COLUMNS, *KEY_FACTORS, "last_transaction"
    )
