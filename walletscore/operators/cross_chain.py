"""Credit scores that include activity on other protocols and networks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    median,
    zeroifnull,
)

from walletscore.operators.cleaning import TRANSACTION_COLUMNS
from walletscore.operators.scoring import (
    SCORE_COLUMNS,
    rule_scores,
    rule_scores_with_subset,
)


def union_feeds(transactions: DataFrame, chain_events: DataFrame) -> DataFrame:
    """Union both feeds into one table of clean transactions, without deduplicating."""
    return transactions.select(*TRANSACTION_COLUMNS).unionByName(
        chain_events.select(*TRANSACTION_COLUMNS)
    )


def compute_cross_chain_scores(
    transactions: DataFrame, chain_events: DataFrame
) -> DataFrame:
    """Score each wallet on both feeds combined and on the main feed alone."""
    main_feed, chain_feed = (
        feed.select(*TRANSACTION_COLUMNS) for feed in (transactions, chain_events)
    )
    combined = main_feed.withColumn("is_main", lit(True)).unionByName(
        chain_feed.withColumn("is_main", lit(False))
    )
    network_counts = chain_events.groupBy("wallet").agg(
        count_distinct("network").alias("networks")
    )
    main_transaction_count = zeroifnull("part_transactions")
    return (
        rule_scores_with_subset(combined, col("is_main"))
        .join(network_counts, "wallet", "left")
        .select(
            "wallet",
            *SCORE_COLUMNS,
            col("part_score").alias("main_score"),
            main_transaction_count.alias("main_transactions"),
            (col("total_transactions") - main_transaction_count).alias(
                "chain_transactions"
            ),
            zeroifnull("networks").alias("networks"),
        )
    )


def profile_networks(chain_events: DataFrame) -> DataFrame:
    """Summarise credit quality by network and protocol, scoring wallets only on their transactions in each group."""
    group_keys = ("network", "protocol")
    scores = rule_scores(
        chain_events.fillna("unknown", list(group_keys)), keys=(*group_keys, "wallet")
    )
    return scores.groupBy(*group_keys).agg(
        F.sum("total_transactions").alias("transactions"),
        count("*").alias("wallets"),
        count_if(col("liquidation_count") > 0).alias("liquidated_wallets"),
        avg("credit_score").alias("mean_score"),
        # The median's aggregation buffer holds one counter per distinct score, 1001 at most.
        median("credit_score").alias("median_score"),
    )
