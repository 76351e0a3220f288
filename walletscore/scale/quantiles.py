"""Exact quantiles without sorting a whole column or holding it in one task.

Spark's ``percentile`` keeps every distinct value of a group in memory. This module counts values
into ordered histogram bins (the ``cell`` column) and refines only the bins that contain a target rank.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    floor,
    log1p,
    signum,
    when,
)

from walletscore.scale.skew import get_rows_per_task
from walletscore.sources.tables import create_small_dataframe

# The first pass uses this many bins per factor of e, which suits heavy tails; later passes use equal-width bins.
_LOG_CELLS = 64
_EVEN_CELLS = 4_096


class _Bracket(NamedTuple):
    """An interval [``low``, ``high``] containing the value at ``rank``.

    ``rows`` counts the values in the interval, and ``below`` counts those less than ``low``.
    """

    name: str
    rank: int
    low: float
    high: float
    below: int
    rows: int


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    row_count: int,
) -> dict[str, list[float]]:
    """Compute linearly interpolated quantiles of finite, non-null columns in a DataFrame of ``row_count`` rows.

    Each pass covers all columns and shuffles only bin counts. Two passes are typical, and each
    additional pass narrows the search by a factor of a few thousand. Materialise ``df`` first.
    """
    if not row_count or not columns:
        return {}
    positions = [p * (row_count - 1) for p in probabilities]
    ranks = {
        round_func(position)
        for position in positions
        for round_func in (math.floor, math.ceil)
    }
    values_df = df.select(*(col(name).cast("double") for name in columns)).unpivot(
        [], None, "name", "value"
    )

    rank_values: dict[tuple[str, int], float] = {}
    pending = [
        _Bracket(name, rank, -math.inf, math.inf, 0, row_count)
        for name in columns
        for rank in ranks
    ]
    while pending:
        refined = _refine_brackets(values_df, pending)
        rank_values.update(
            {(b.name, b.rank): b.low for b in refined if b.low == b.high}
        )
        pending = [b for b in refined if b.low < b.high]

    def interpolate(name: str, position: float) -> float:
        lower = rank_values[name, math.floor(position)]
        upper = rank_values[name, math.ceil(position)]
        return lower + (upper - lower) * (position % 1)

    return {
        name: [interpolate(name, position) for position in positions]
        for name in columns
    }


def grouped_median(counts_df: DataFrame, key: str) -> DataFrame:
    """Compute the exact ``median`` per key from one row per key and ``value``, with its frequency in ``rows``.

    The caller must also assign each value a bin in ``cell`` that is non-decreasing in ``value``. A task
    then sorts only the bins of a key or the values of a bin, never all the values of a key.
    """
    bins_df = counts_df.groupBy(key, "cell").agg(F.sum("rows").alias("rows"))
    window = Window.partitionBy(key)
    last_rank = F.sum("rows").over(window) - 1
    ranked_bins_df = bins_df.withColumns(
        {
            "below": _rows_below(window.orderBy("cell")),
            "lower": floor(last_rank / 2),
            "upper": ceil(last_rank / 2),
        }
    )
    median_bins_df = ranked_bins_df.where(
        _contains_rank("lower") | _contains_rank("upper")
    ).drop("rows")
    ranked_df = counts_df.join(median_bins_df, [key, "cell"]).withColumn(
        "below",
        col("below") + _rows_below(Window.partitionBy(key, "cell").orderBy("value")),
    )
    lower, upper = (
        F.max(when(_contains_rank(rank_col), col("value")))
        for rank_col in ("lower", "upper")
    )
    return ranked_df.groupBy(key).agg(((lower + upper) / 2).alias("median"))


def _refine_brackets(
    values_df: DataFrame, brackets: Sequence[_Bracket]
) -> list[_Bracket]:
    """Narrow each bracket to the bin that contains its target rank."""
    ranks_by_interval: dict[tuple, list[int]] = {}
    for b in brackets:
        ranks_by_interval.setdefault(
            (b.name, b.low, b.high, b.below, b.rows), []
        ).append(b.rank)
    # Safe to broadcast: only a few rows per column, regardless of input size.
    searches_df = create_small_dataframe(
        values_df.sparkSession,
        [
            (search_id, *interval, ranks)
            for search_id, (interval, ranks) in enumerate(ranks_by_interval.items())
        ],
        "search int, name string, start double, stop double, skipped long, size long, ranks array<long>",
    )

    value = col("value")
    start = col("start")
    stop = col("stop")
    exceeds_task_limit = col("size") > get_rows_per_task(values_df.sparkSession)
    bin_expr = (
        when(
            start == -math.inf, floor(signum(value) * log1p(F.abs(value)) * _LOG_CELLS)
        )
        .when(exceeds_task_limit, floor((value - start) / (stop - start) * _EVEN_CELLS))
        .otherwise(value)
    )
    bins_df = (
        values_df.join(broadcast(searches_df), "name")
        .where(value.between(start, stop))
        .groupBy("search", bin_expr.alias("cell"))
        .agg(
            count("*").alias("rows"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
    )
    rows_below = col("skipped") + _rows_below(
        Window.partitionBy("search").orderBy("cell")
    )
    ranked_bins_df = bins_df.join(broadcast(searches_df), "search").withColumn(
        "below", rows_below
    )
    target_bins_df = ranked_bins_df.withColumn("rank", explode("ranks")).where(
        _contains_rank("rank")
    )
    return [
        _Bracket(*row) for row in target_bins_df.select(*_Bracket._fields).collect()
    ]


def _rows_below(window: WindowSpec) -> Column:
    return F.sum("rows").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - col("rows")


def _contains_rank(rank_col: str) -> Column:
    return (col("below") <= col(rank_col)) & (
        col(rank_col) < col("below") + col("rows")
    )
