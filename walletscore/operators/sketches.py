"""Approximate aggregations using mergeable sketches, for when exact distinct counts would shuffle too much data."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    pmod,
    spark_partition_id,
    substring_index,
    trunc,
    when,
    xxhash64,
)

from walletscore.operators.activity import normalized_amount

ALL = "all"

# HyperLogLog precision (log2 of the bucket count), giving standard errors of about 0.8% and 1.6%.
WALLET_SKETCH_BITS = 14
AMOUNT_SKETCH_BITS = 12

# Global sketches are first merged in this many groups, so no single task merges a sketch from every input split.
_MERGE_GROUPS = 256


def estimate_active_wallets(transactions: DataFrame) -> DataFrame:
    """Count transactions exactly and estimate distinct wallets per UTC month and category, with ``all`` totals.

    Each row updates a single sketch; totals are computed by merging the few resulting sketches.
    """
    # Hash wallets first because the sketch ignores empty strings.
    sketches = transactions.groupBy(
        trunc("date", "month").alias("first_day"), "action_category"
    ).agg(
        count("*").alias("transactions"),
        hll_sketch_agg(xxhash64("wallet"), WALLET_SKETCH_BITS).alias("sketch"),
    )
    return (
        sketches.withColumn(
            "month", substring_index(col("first_day").cast("string"), "-", 2)
        )
        .cube("month", "action_category")
        .agg(
            F.sum("transactions").alias("transactions"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_wallets"),
        )
        .fillna(ALL, ["month", "action_category"])
    )


def estimate_distinct_amounts(transactions: DataFrame) -> DataFrame:
    """Estimate each wallet's distinct amount count and its ratio to the wallet's transaction count."""
    sketch = hll_sketch_agg(xxhash64(normalized_amount()), AMOUNT_SKETCH_BITS)
    estimates = transactions.groupBy("wallet").agg(
        count("*").alias("total_transactions"),
        least(hll_sketch_estimate(sketch), count("*")).alias("approx_amounts"),
    )
    n = col("total_transactions")
    return estimates.withColumn(
        "approx_amount_variance", when(n > 1, col("approx_amounts") / n).otherwise(0.0)
    )


def find_heavy_hitters(transactions: DataFrame, min_share: float = 0.0025) -> DataFrame:
    """Find wallets estimated to account for at least ``min_share`` of all rows, without grouping by wallet.

    A frequent-items sketch bounds each count's error to one fifth of that share.
    """
    k = math.ceil(2 / min_share)
    # The sketch's error is at most 3.5 / (items tracked) of all rows.
    max_items_tracked = lit(math.ceil(3.5 / (min_share / 5)))
    partial_sketches = transactions.groupBy(
        pmod(spark_partition_id(), lit(_MERGE_GROUPS))
    ).agg(
        call_function(
            "approx_top_k_accumulate", col("wallet"), max_items_tracked
        ).alias("sketch"),
        count("*").alias("rows"),
    )
    # Group by a constant to handle empty input, because Spark cannot combine zero sketches.
    merged = partial_sketches.groupBy(lit(ALL)).agg(
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
        F.sum("rows").alias("all_transactions"),
    )
    top_k = call_function("approx_top_k_estimate", col("sketch"), lit(k))
    return merged.select(
        inline(top_k).alias("wallet", "approx_transactions"), "all_transactions"
    ).where(col("approx_transactions") >= min_share * col("all_transactions"))
