"""Detect wallets that appear to extract value (MEV) from transaction ordering or flash loans.

The feeds contain no profit data, so a pattern match does not prove that the activity was profitable.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lag,
    lead,
    least,
    lit,
    nullif,
    shiftright,
    unix_micros,
)

from walletscore.functions.actions import (
    ACCOUNTING_KEYWORDS,
    action_category,
    in_category,
)
from walletscore.functions.text import normalize_token
from walletscore.functions.times import timestamp_literal
from walletscore.sources.workspace import materialize

PATTERNS = ("flash_loans", "flash_funded_trades", "round_trips", "sandwiches")

_BLOCK_BITS = 12


def build_ordered_calls(
    transactions: DataFrame, chain_events: DataFrame, run_time: datetime
) -> DataFrame:
    """Union both feeds into deduplicated calls, each with a ``venue`` and a per-venue ``sequence`` number.

    A ``bundle`` groups calls that execute together: one chain transaction, or one main feed timestamp.
    Timestamps that were defaulted to ``run_time`` carry no ordering information and are set to null.
    """
    ts = nullif(col("ts"), timestamp_literal(run_time))

    def extract_calls(
        feed: DataFrame, venue: Column, sequence_col: str, bundle: Column
    ) -> DataFrame:
        categorized = feed.withColumn(
            "action_category", action_category(col("action"), ACCOUNTING_KEYWORDS)
        )
        return categorized.where(col("wallet") != "").select(
            venue.alias("venue"),
            col(sequence_col).alias("sequence"),
            bundle.alias("bundle"),
            ts.alias("ts"),
            "wallet",
            normalize_token("token").alias("token"),
            "action_category",
            col("action").contains("flash").alias("is_flash"),
            (col("action").contains("swap") | in_category("liquidation")).alias(
                "is_trade"
            ),
        )

    bundle_key = coalesce(unix_micros(ts).cast("string"), concat(lit("tx "), "tx_id"))
    main_calls = extract_calls(transactions, lit("main feed"), "tx_id", bundle_key)
    chain_calls = extract_calls(
        chain_events, concat(lit("network "), "network"), "event_id", col("tx_hash")
    )
    return main_calls.unionByName(chain_calls).distinct()


def detect_mev_wallets(
    calls: DataFrame, min_bundles: int = 3, min_share: float = 0.25
) -> DataFrame:
    """Return wallets that match any MEV pattern, with bundle counts per pattern.

    * ``flash_loans``: the bundle takes a flash loan.
    * ``flash_funded_trades``: the bundle takes a flash loan and also swaps or liquidates.
    * ``round_trips``: the bundle opens and closes a position in one token.
    * ``sandwiches``: among swaps and liquidations with the same timestamp and token, the wallet trades
      immediately before and after another wallet.

    ``is_suspect`` is true if the wallet's matching bundles number at least ``min_bundles`` and make up
    at least ``min_share`` of its total. This avoids flagging gateways that match only occasionally.
    """
    calls = materialize(calls, "calls")
    counts = (
        _detect_bundle_patterns(calls)
        .join(_detect_sandwiches(calls), "wallet", "left")
        .fillna({"sandwiches": 0})
    )
    flagged_count = least(col("marked_bundles") + col("sandwiches"), "bundles")
    mev_share = flagged_count / col("bundles")
    return counts.where(flagged_count > 0).select(
        "wallet",
        "bundles",
        *PATTERNS,
        mev_share.alias("mev_share"),
        ((flagged_count >= min_bundles) & (mev_share >= min_share)).alias("is_suspect"),
    )


def _detect_bundle_patterns(calls: DataFrame) -> DataFrame:
    def has_call(category: str) -> Column:
        return bool_or(in_category(category))

    has_reversal = (has_call("borrow") & has_call("repay")) | (
        has_call("deposit") & has_call("withdraw")
    )
    bundle_keys = ("wallet", "venue", "bundle")
    flags = [bool_or(flag).alias(flag) for flag in ("is_flash", "is_trade")]
    is_flash = col("is_flash")
    is_round_trip = col("is_round_trip")
    return (
        calls.groupBy(*bundle_keys, "token")
        .agg(*flags, (has_reversal & col("token").isNotNull()).alias("is_round_trip"))
        .groupBy(*bundle_keys)
        .agg(*flags, bool_or(is_round_trip).alias("is_round_trip"))
        .groupBy("wallet")
        .agg(
            count("*").alias("bundles"),
            count_if(is_flash | is_round_trip).alias("marked_bundles"),
            count_if(is_flash).alias("flash_loans"),
            count_if(is_flash & col("is_trade")).alias("flash_funded_trades"),
            count_if(is_round_trip).alias("round_trips"),
        )
    )


def _detect_sandwiches(calls: DataFrame) -> DataFrame:
    """Count sandwiches (three consecutive trades) per wallet, splitting each timestamp into blocks to limit skew."""
    market_keys = ("venue", "ts", "token")
    trades = calls.where("is_trade").dropna(subset=list(market_keys))
    block_window = Window.partitionBy(*market_keys, "block").orderBy(
        "sequence", "wallet"
    )
    bucketed_trades = trades.withColumn("block", shiftright("sequence", _BLOCK_BITS))
    # Triples that cross a block boundary only involve the first or last two trades of each block.
    is_inner = (
        lag("block", 2).over(block_window).isNotNull()
        & lead("block", 2).over(block_window).isNotNull()
    )
    boundary_trades = bucketed_trades.withColumn("is_inner", is_inner).where(
        ~col("is_inner")
    )
    market_window = Window.partitionBy(*market_keys).orderBy("sequence", "wallet")
    crosses_boundary = lead("block", 2).over(market_window) != col("block")

    def is_sandwich_start(window: WindowSpec) -> Column:
        return (lead("wallet", 2).over(window) == col("wallet")) & (
            lead("wallet").over(window) != col("wallet")
        )

    within_blocks = bucketed_trades.select(
        "wallet", is_sandwich_start(block_window).alias("opens")
    )
    across_blocks = boundary_trades.select(
        "wallet", is_sandwich_start(market_window) & crosses_boundary
    )
    return (
        within_blocks.union(across_blocks)
        .where("opens")
        .groupBy("wallet")
        .agg(count("*").alias("sandwiches"))
    )
