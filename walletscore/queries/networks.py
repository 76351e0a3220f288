"""Queries over cross-chain activity and the graph of wallets that transact on each other's behalf."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from walletscore.functions.actions import in_category
from walletscore.operators import cross_chain, graph
from walletscore.operators.scoring import rule_scores
from walletscore.queries import inputs
from walletscore.scale.filters import filter_without_pushdown


def cross_chain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each wallet on its combined history from the main feed and the other networks."""
    return cross_chain.compute_cross_chain_scores(
        inputs.transactions(spark, data_dir), inputs.chain_events(spark, data_dir)
    )


def network_score_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the credit quality of wallets across networks and protocols."""
    return cross_chain.profile_networks(inputs.chain_events(spark, data_dir))


def linked_wallet_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of wallets that transact on each other's behalf."""
    return graph.find_connected_components(_load_wallet_edges(spark, data_dir))


def liquidation_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each linked wallet's shortest-path distance to the nearest wallet liquidated in either feed."""
    liquidated = (
        filter_without_pushdown(
            _load_combined_feeds(spark, data_dir), in_category("liquidation")
        )
        .select("wallet")
        .distinct()
    )
    return graph.compute_shortest_distances(
        _load_wallet_edges(spark, data_dir), liquidated
    ).withColumnRenamed("nearest", "nearest_liquidated")


def network_adjusted_scores(
    spark: SparkSession, data_dir: str, weight: float = 0.2
) -> DataFrame:
    """Smooth each wallet's cross-chain score over the graph, weighting its neighbours' scores by ``weight``."""
    return graph.smooth_scores(
        rule_scores(_load_combined_feeds(spark, data_dir)),
        _load_wallet_edges(spark, data_dir),
        weight,
    )


def _load_wallet_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.build_wallet_edges(inputs.chain_events(spark, data_dir))


def _load_combined_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return cross_chain.union_feeds(
        inputs.transactions(spark, data_dir), inputs.chain_events(spark, data_dir)
    )
