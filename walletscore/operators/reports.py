"""Summaries of a score table. Each first aggregates to a few rows and only then compares them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    asc,
    avg,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    map_from_arrays,
    map_from_entries,
    percentile,
    row_number,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from walletscore.functions import bands
from walletscore.functions.actions import in_category
from walletscore.functions.bands import assign_band
from walletscore.functions.numeric import zero_if_undefined
from walletscore.functions.text import normalize_token
from walletscore.operators.scoring import SCORE_COLUMNS, assign_lending_tiers
from walletscore.scale.skew import salted_join
from walletscore.sources.workspace import materialize

SUMMARY_FIGURES = ("total_wallets", "mean_score", "median_score", "std_score")

# The column under which each category's volume is reported.
EXPOSURE_COLUMNS = {
    "deposit": "deposited",
    "borrow": "borrowed",
    "repay": "repaid",
    "liquidation": "liquidated",
}


def score_distribution(scores: DataFrame) -> DataFrame:
    """One row: overall statistics, and wallet counts as the maps ``score_ranges`` and ``risk_categories``.

    Everything, including the exact median, comes from the counts of the 1001 possible scores.
    """
    score = col("credit_score")
    wallets = col("wallets")
    counts = scores.groupBy(*SCORE_COLUMNS).agg(_wallets())
    total = F.sum(wallets)
    # Whole-number sums keep the variance exact, however many wallets there are.
    first, second = (
        F.sum((wallets * power).cast("decimal(20,0)"))
        for power in (score, score * score)
    )
    variance = try_divide(
        (total * second - first * first).cast("double"),
        total.cast("double") * (total - 1),
    )
    index = bands.range_index(score)
    ranges = [
        struct(
            lit(bands.range_name(number)),
            zeroifnull(F.sum(when(index == number, wallets))),
        )
        for number in range(len(bands.RANGE_RISK_LEVELS))
    ]
    category = struct("risk_category", total.over(Window.partitionBy("risk_category")))
    return counts.withColumn("category", category).agg(
        zeroifnull(total).alias("total_wallets"),
        (first.cast("double") / total).alias("mean_score"),
        percentile(score, 0.5, wallets).alias("median_score"),
        sqrt(variance).alias("std_score"),
        map_from_entries(array(*ranges)).alias("score_ranges"),
        map_from_entries(array_sort(collect_set("category"))).alias("risk_categories"),
    )


def distribution_figures(distribution: DataFrame) -> DataFrame:
    """A score distribution as one row per number, with ``section``, ``name`` and ``value``."""
    summary = map_from_arrays(lit(list(SUMMARY_FIGURES)), array(*SUMMARY_FIGURES))
    sections = {
        "summary": summary,
        "score_ranges": col("score_ranges"),
        "risk_categories": col("risk_categories"),
    }
    return (
        distribution.select(
            *(
                value.cast("map<string, double>").alias(name)
                for name, value in sections.items()
            )
        )
        .unpivot([], None, "section", "figures")
        .select("section", explode("figures").alias("name", "value"))
    )


def score_histogram(scores: DataFrame) -> DataFrame:
    """The number and percentage of wallets in each of the ten 100-point ranges, empty ones included."""
    index = bands.range_index(col("credit_score"))
    ranges = [
        struct(
            lit(bands.range_name(number)).alias("score_range"),
            lit(level).alias("risk_level"),
            count_if(col("range_index") == number).alias("wallets"),
        )
        for number, level in enumerate(bands.RANGE_RISK_LEVELS)
    ]
    return (
        scores.select(index.alias("range_index"))
        .agg(array(*ranges).alias("ranges"), count("*").alias("total"))
        .select(inline("ranges"), "total")
        .withColumn("percentage", try_divide(100 * col("wallets"), "total"))
        .drop("total")
    )


def risk_category_shares(scores: DataFrame) -> DataFrame:
    """The wallets, their percentage and the score range of each risk category that occurs."""
    categories = scores.groupBy("risk_category").agg(
        _wallets(),
        F.min("credit_score").alias("min_score"),
        F.max("credit_score").alias("max_score"),
    )
    percentage = 100 * col("wallets") / F.sum("wallets").over(Window.partitionBy())
    return categories.select(
        "risk_category",
        "wallets",
        percentage.alias("percentage"),
        "min_score",
        "max_score",
    )


def top_and_bottom(scores: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest and the ``k`` lowest scores; ties go to the lower wallet."""

    def leaders(side: str, by_score: Column) -> DataFrame:
        position = row_number().over(Window.orderBy(by_score, "wallet")).cast("long")
        best = scores.orderBy(by_score, "wallet").limit(k)
        return best.select(
            lit(side).alias("side"),
            position.alias("position"),
            "wallet",
            *SCORE_COLUMNS,
        )

    return leaders("top", desc("credit_score")).unionByName(
        leaders("bottom", asc("credit_score"))
    )


def tier_profile(scores: DataFrame) -> DataFrame:
    """The mean score and key factors of the wallets in each lending tier."""
    return scores.groupBy(
        assign_band(col("credit_score"), bands.LENDING_TIERS).alias("tier")
    ).agg(
        _wallets(),
        avg("credit_score").alias("mean_score"),
        avg("account_age_days").alias("mean_age_days"),
        avg("total_transactions").alias("mean_transactions"),
        avg("repay_to_borrow_ratio").alias("mean_repay_ratio"),
        avg("liquidation_count").alias("mean_liquidations"),
    )


def cohort_lift(scored_features: DataFrame) -> DataFrame:
    """The mean score inside and outside four overlapping cohorts, and the ratio of the two."""
    cohorts = {
        "repays_more": col("repay_to_borrow_ratio") > 1,
        "mature": col("account_age_days") > 90,
        "diverse": col("unique_actions") >= 3,
        "liquidated": col("liquidation_count") > 0,
    }
    comparisons = [
        struct(
            lit(name).alias("cohort"),
            count_if(inside).alias("wallets_in"),
            count_if(~inside).alias("wallets_out"),
            avg(when(inside, col("credit_score"))).alias("mean_in"),
            avg(when(~inside, col("credit_score"))).alias("mean_out"),
        )
        for name, inside in cohorts.items()
    ]
    compared = scored_features.agg(array(*comparisons).alias("cohorts")).select(
        inline("cohorts")
    )
    return compared.withColumn("lift", try_divide("mean_in", "mean_out"))


def tier_migration(scores: DataFrame, earlier_score: Column) -> DataFrame:
    """How many wallets went from the tier of their earlier score (``New`` if null) to each current one."""
    moves = scores.select(
        coalesce(assign_band(earlier_score, bands.LENDING_TIERS), lit("New")).alias(
            "from_tier"
        ),
        assign_band(col("credit_score"), bands.LENDING_TIERS).alias("to_tier"),
    )
    share = col("wallets") / F.sum("wallets").over(Window.partitionBy("from_tier"))
    return (
        moves.groupBy("from_tier", "to_tier").agg(_wallets()).withColumn("share", share)
    )


def tier_exposure(transactions: DataFrame, scores: DataFrame) -> DataFrame:
    """The wallets, borrowers and volumes of each lending tier and token.

    Rows collapse to one per wallet and token before they meet the tiers, which also turns the
    distinct counts into plain ones.
    """
    token = coalesce(normalize_token("token"), lit("unknown")).alias("token")
    positions = transactions.groupBy("wallet", token).agg(
        bool_or(in_category("borrow")).alias("borrows"),
        *(
            F.sum(when(in_category(kind), col("amount"))).alias(name)
            for kind, name in EXPOSURE_COLUMNS.items()
        ),
    )
    tiers = assign_lending_tiers(scores).select("wallet", "tier")
    return (
        salted_join(
            materialize(positions, "positions"),
            tiers,
            ["wallet"],
            spread_by="token",
            how="inner",
        )
        .groupBy("tier", "token")
        .agg(
            _wallets(),
            count_if("borrows").alias("borrowers"),
            *(
                zero_if_undefined(F.sum(name)).alias(name)
                for name in EXPOSURE_COLUMNS.values()
            ),
        )
    )


def _wallets() -> Column:
    return count("*").alias("wallets")
