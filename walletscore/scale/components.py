"""Distributed connected components for graphs that do not fit on one machine."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, when

from walletscore.scale.skew import SkewedKeys
from walletscore.sources.workspace import drop_materialized, materialize


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Rewire ``high`` -> ``low`` edges until each points to the minimum node of its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and each pair of steps halves long paths.
    """
    edges = edges.select("high", "low")
    edge_count, unchanged_steps = None, 0
    steps = cycle((_large_star, _small_star))
    while unchanged_steps < 2:
        rewired_edges = (
            next(steps)(edges, edge_count)
            .groupBy("high", "low")
            .agg(bool_or("moved").alias("moved"))
        )
        previous_edges = edges
        edges = materialize(rewired_edges, "stars")
        drop_materialized(previous_edges)
        edge_count, moved_count = edges.agg(count("*"), count_if("moved")).first()
        unchanged_steps = 0 if moved_count else unchanged_steps + 1
    return edges.drop("moved")


def _with_lowest_neighbour(
    edges: DataFrame, node_col: str, other_node_col: str, size: int | None
) -> DataFrame:
    """Add ``lowest``: the minimum neighbour of the node in ``node_col``, or null if it has no smaller neighbour."""
    lowest_df = edges.groupBy(col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )
    return SkewedKeys.find(edges, [node_col], size).join(
        edges.select("high", "low"), lowest_df, spread_by=other_node_col
    )


def _large_star(edges: DataFrame, size: int | None) -> DataFrame:
    return _with_lowest_neighbour(edges, "low", "high", size).select(
        "high",
        coalesce("lowest", "low").alias("low"),
        col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame, size: int | None) -> DataFrame:
    is_moved = col("low") != col("lowest")
    return _with_lowest_neighbour(edges, "high", "low", size).select(
        when(is_moved, col("low")).otherwise(col("high")).alias("high"),
        col("lowest").alias("low"),
        is_moved.alias("moved"),
    )
