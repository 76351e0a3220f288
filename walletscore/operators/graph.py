"""Graph algorithms over wallets that act on each other's behalf.

All algorithms are iterative joins over an edge table. Each iteration is materialised to shared storage,
so losing an executor only recomputes part of one iteration. Joins salt high-degree nodes (hubs) to handle skew.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    isnull,
    least,
    lit,
    stack,
    struct,
    zeroifnull,
)

from walletscore.functions.bands import MAX_SCORE
from walletscore.scale.components import contract_to_stars
from walletscore.scale.filters import apply_bloom_filter
from walletscore.scale.skew import SkewedKeys, salted_join
from walletscore.sources.workspace import (
    drop_materialized,
    materialize,
    new_temp_path,
    scratch_directory,
    write_table,
)

_SMOOTHING_STEPS_PER_TABLE = 5


def build_wallet_edges(chain_events: DataFrame) -> DataFrame:
    """Return the distinct edges between non-empty wallets, in both directions, as ``wallet`` and ``neighbour``."""
    actor = col("wallet")
    principal = col("on_behalf_of")
    delegated_events = chain_events.where(
        (actor != "") & (principal != "") & (actor != principal)
    )
    return materialize(
        delegated_events.select(
            _bidirectional_edges("wallet", "on_behalf_of")
        ).distinct(),
        "links",
    )


def find_connected_components(links: DataFrame) -> DataFrame:
    """Return each wallet's connected component (identified by its lowest wallet), component size and degree."""
    star_edges = contract_to_stars(
        links.where(col("wallet") > col("neighbour")).toDF("high", "low")
    )
    component_sizes = star_edges.groupBy("low").agg(
        (count("*") + 1).alias("group_size")
    )
    members = salted_join(
        star_edges, component_sizes, ["low"], spread_by="high", how="inner"
    )
    roots = component_sizes.withColumn("high", col("low"))
    return (
        members.unionByName(roots)
        .select(
            col("high").alias("wallet"), col("low").alias("group_wallet"), "group_size"
        )
        .join(_degrees(links), "wallet")
    )


def compute_shortest_distances(links: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each linked wallet's ``nearest`` target and distance in ``hops``, breaking ties by lowest wallet.

    ``targets`` must be distinct. Both columns are null if no target is reachable. Leaves are pruned and
    chains are compressed into single edges, so the iteration count depends on the remaining branch nodes
    along a path and only logarithmically on its length.
    """
    wallets = materialize(_flag_target_nodes(links, targets), "linked-wallets")
    leaves = wallets.where((col("neighbours") == 1) & ~col("is_target")).select(
        "wallet"
    )
    joined = salted_join(
        links,
        leaves.withColumn("is_leaf", lit(True)),
        ["wallet"],
        spread_by="neighbour",
    )
    flagged_edges = materialize(joined.fillna({"is_leaf": False}), "sorted-links")
    # Edges are stored in both directions, so an edge joins two non-leaf nodes if both rows start at a non-leaf.
    endpoints = least("wallet", "neighbour").alias("one"), greatest(
        "wallet", "neighbour"
    ).alias("other")
    core_pairs = (
        flagged_edges.where(~col("is_leaf"))
        .groupBy(*endpoints)
        .count()
        .where(col("count") == 2)
    )
    core_edges = materialize(
        core_pairs.select(_bidirectional_edges("one", "other")), "inner-links"
    )

    chain_nodes = (
        _flag_target_nodes(core_edges, targets)
        .where((col("neighbours") == 2) & ~col("is_target"))
        .select("wallet")
    )
    zero_distance = struct(
        lit(0).cast("long").alias("hops"), col("wallet").alias("nearest")
    ).alias("best")
    distances = _propagate_distances(
        wallets.where("is_target").select("wallet", zero_distance),
        _compress_chains(core_edges, chain_nodes),
    )

    leaf_edges = flagged_edges.where("is_leaf").select(
        "wallet", col("neighbour").alias("end"), lit(1).alias("hops")
    )
    reached = distances.unionByName(
        _offers(leaf_edges, SkewedKeys.find(leaf_edges, ["end"]), distances)
    )
    return wallets.join(reached, "wallet", "left").select(
        "wallet", "best.hops", "best.nearest"
    )


def smooth_scores(
    scores: DataFrame, links: DataFrame, weight: float = 0.2, tolerance: float = 1e-10
) -> DataFrame:
    """Smooth scores over scored neighbours, iterating to within ``tolerance`` of the solution of

        adjusted_score = (1 - weight) * own_score + weight * mean(neighbours' adjusted_score).

    Each iteration shrinks the error by the factor ``weight``, so the iteration count is known in advance.
    Only wallets with a scored neighbour are included in the iterations.
    """
    if not 0 <= weight < 1:
        raise ValueError(f"weight must be at least 0 and under 1, not {weight}")
    own_scores = materialize(
        scores.select("wallet", col("credit_score").alias("own_score")), "own-scores"
    )
    source_scored = salted_join(
        links, own_scores, ["wallet"], spread_by="neighbour", how="inner"
    )
    neighbour_scores = own_scores.toDF("neighbour", "neighbour_score")
    scored_edges = materialize(
        salted_join(source_scored, neighbour_scores, ["neighbour"], "wallet", "inner"),
        "scored-links",
    )
    hubs = SkewedKeys.find(scored_edges, ["neighbour"])

    def smooth_once(edges: DataFrame) -> DataFrame:
        smoothed_score = (1 - weight) * F.max("own_score") + weight * avg(
            "neighbour_score"
        )
        return edges.groupBy("wallet").agg(
            count("*").alias("neighbours"), smoothed_score.alias("adjusted_score")
        )

    num_steps = math.ceil(math.log(tolerance / MAX_SCORE, weight)) if weight else 1
    adjusted = checkpoint = smooth_once(scored_edges)
    for step in range(2, num_steps + 1):
        current_scores = adjusted.select("wallet", "adjusted_score").toDF(
            "neighbour", "neighbour_score"
        )
        adjusted = smooth_once(
            hubs.join(
                scored_edges.drop("neighbour_score"), current_scores, "wallet", "inner"
            )
        )
        if step % _SMOOTHING_STEPS_PER_TABLE == 0:
            adjusted = materialize(adjusted, "adjusted-scores")
            drop_materialized(checkpoint)
            checkpoint = adjusted
    return own_scores.join(adjusted, "wallet", "left").withColumns(
        {
            "neighbours": zeroifnull("neighbours"),
            "adjusted_score": coalesce("adjusted_score", "own_score"),
        }
    )


def _degrees(links: DataFrame) -> DataFrame:
    return links.groupBy("wallet").agg(count("*").alias("neighbours"))


def _bidirectional_edges(src_col: str, dst_col: str) -> Column:
    return stack(lit(2), src_col, dst_col, dst_col, src_col).alias(
        "wallet", "neighbour"
    )


def _flag_target_nodes(links: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each linked wallet with its degree (``neighbours``) and an ``is_target`` flag."""
    target_flags = targets.withColumn("is_target", lit(True))
    return (
        _degrees(links)
        .join(target_flags, "wallet", "left")
        .fillna({"is_target": False})
    )


def _propagate_distances(sources: DataFrame, routes: DataFrame) -> DataFrame:
    """Find each reachable wallet's nearest source and distance (``best``). Each iteration writes only improved rows."""
    spark = sources.sparkSession
    output_path = new_temp_path(sources.sparkSession, "distances")
    hubs = SkewedKeys.find(routes, ["end"])
    with scratch_directory(spark, "frontiers"):
        frontier_paths = [new_temp_path(spark, "frontier")]
        frontier = visited = write_table(sources, frontier_paths[-1])
        while not frontier.isEmpty():
            candidates = _offers(
                apply_bloom_filter(routes, frontier.select(col("wallet").alias("end"))),
                hubs,
                frontier,
            )
            candidates = materialize(
                candidates.groupBy("wallet").agg(F.min("best").alias("offer")), "offers"
            )
            current_best = (
                apply_bloom_filter(visited, candidates.select("wallet"))
                .groupBy("wallet")
                .agg(F.min("best").alias("best"))
            )
            improved = candidates.join(current_best, "wallet", "left").where(
                isnull("best") | (col("offer") < col("best"))
            )
            frontier_paths.append(new_temp_path(spark, "frontier"))
            frontier = write_table(
                improved.select("wallet", col("offer").alias("best")),
                frontier_paths[-1],
            )
            visited = spark.read.schema(frontier.schema).parquet(*frontier_paths)
        return write_table(
            visited.groupBy("wallet").agg(F.min("best").alias("best")), output_path
        )


def _offers(routes: DataFrame, hubs: SkewedKeys, reached: DataFrame) -> DataFrame:
    """Return a candidate source and distance for the start wallet of each route ending at a ``reached`` wallet."""
    candidate = (
        col("best").withField("hops", col("best.hops") + col("hops")).alias("best")
    )
    return hubs.join(
        routes, reached.withColumnRenamed("wallet", "end"), "wallet", "inner"
    ).select("wallet", candidate)


def _compress_chains(links: DataFrame, chain_nodes: DataFrame) -> DataFrame:
    """Extend each edge from a ``wallet`` through degree-2 chain nodes to the chain's ``end``, counting ``hops``.

    Unfinished routes double in length with each iteration. If an iteration finishes none, the
    remaining routes are cycles and are dropped.
    """
    chain_flags = chain_nodes.select(
        col("wallet").alias("end"), lit(True).alias("unfinished")
    )
    first_hops = links.select(
        "wallet",
        col("neighbour").alias("first_stop"),
        col("wallet").alias("before_end"),
        col("neighbour").alias("end"),
        lit(1).cast("long").alias("hops"),
    )
    initial_routes = salted_join(
        first_hops, chain_flags, ["end"], spread_by="wallet"
    ).fillna({"unfinished": False})
    routes = materialize(initial_routes, "routes")
    previous_count = None
    while (unfinished_count := routes.where("unfinished").count()) not in (
        0,
        previous_count,
    ):
        previous_routes = routes
        routes = materialize(_double_paths(routes), "routes")
        drop_materialized(previous_routes)
        previous_count = unfinished_count
    return routes.where(~col("unfinished")).select("wallet", "end", "hops")


def _double_paths(routes: DataFrame) -> DataFrame:
    """Extend each unfinished route with the next one, without backtracking. Each join key has at most two rows."""
    join_condition = (col("head.end") == col("tail.wallet")) & (
        col("head.before_end") != col("tail.first_stop")
    )
    pairs = (
        routes.where("unfinished")
        .alias("head")
        .join(routes.alias("tail"), join_condition)
    )
    hops = (col("head.hops") + col("tail.hops")).alias("hops")
    extended = pairs.select(
        "head.wallet",
        "head.first_stop",
        "tail.before_end",
        "tail.end",
        hops,
        "tail.unfinished",
    )
    return routes.where(~col("unfinished")).unionByName(extended)
