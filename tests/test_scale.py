"""Test salted joins, Bloom filters and exact quantiles against reference implementations."""

import random
import statistics

import numpy as np
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from tests.builders import get_final_plan
from tests.comparison import assert_same_rows, collect_sorted_rows
from walletscore.functions.actions import in_category
from walletscore.queries import inputs
from walletscore.scale import filters
from walletscore.scale.quantiles import exact_quantiles, grouped_median
from walletscore.scale.skew import SkewedKeys, salted_join
from walletscore.sources.tables import create_small_dataframe


@pytest.fixture
def skewed(spark):
    keys = ["busy"] * 600 + [None] * 300 + [f"quiet{i}" for i in range(100)]
    lookup_df = create_small_dataframe(
        spark, [("busy", 1), ("quiet1", 2), ("absent", 3)], "key string, value int"
    )
    return (
        create_small_dataframe(spark, enumerate(keys), "id long, key string"),
        lookup_df,
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_unsalted_join(skewed, as_if_large, how):
    skewed_df, lookup_df = skewed
    assert len(SkewedKeys.find(skewed_df, ["key"]).hashes) == 2
    assert_same_rows(
        salted_join(skewed_df, lookup_df, ["key"], "id", how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_salted_join_distributes_skewed_keys_across_partitions(
    spark, skewed, as_if_large
):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        partition_sizes = (
            salted_join(*skewed, ["key"], "id")
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(row["count"] for row in partition_sizes) < 300


def test_undersized_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(filters, "BLOOM_WORDS", 2**8)
    candidate_ids = {
        row["id"]
        for row in filters.apply_bloom_filter(
            spark.range(50_000), spark.range(2_000)
        ).collect()
    }
    assert set(range(2_000)) <= candidate_ids
    assert len(candidate_ids) < 2_000 + 0.05 * 48_000


def test_category_filter_without_pushdown_does_not_recompute_cleaning(spark, odd_dir):
    transactions_df = inputs.transactions(spark, odd_dir)
    is_liquidation = in_category("liquidation")
    filtered_df = filters.filter_without_pushdown(
        transactions_df, is_liquidation
    ).select("tx_id")
    assert_same_rows(filtered_df, transactions_df.where(is_liquidation).select("tx_id"))
    assert not any(
        "Filter" in line and "Contains" in line
        for line in get_final_plan(filtered_df).splitlines()
    )


@pytest.mark.parametrize("size", [1, 2, 3001])
def test_exact_quantiles_match_numpy(spark, as_if_large, size):
    rng = np.random.default_rng(size)
    columns = {
        "heavy_tail": rng.standard_cauchy(size) ** 5,
        "mostly_zero": np.where(
            rng.random(size) < 0.8, rng.choice([0.0, -0.0], size), 7.0
        ),
        "crowded": 1e9 + rng.random(size) * 1e-3,
        "neighbouring_doubles": 1 + rng.integers(0, 50, size) * np.finfo(float).eps,
        "tiny": rng.random(size) ** 12 * 1e-30,
    }
    rows = np.column_stack(list(columns.values())).tolist()
    df = create_small_dataframe(
        spark, rows, ", ".join(f"{name} double" for name in columns)
    )
    probabilities = [0, 0.1, 0.25, 0.5, 0.9995, 1]
    actual = exact_quantiles(df, list(columns), probabilities, size)
    for name, values in columns.items():
        assert actual[name] == pytest.approx(
            np.quantile(values, probabilities), rel=1e-12, abs=0
        )


def test_grouped_median_matches_plain_python(spark):
    rng = random.Random(4)
    value_counts = [
        (key, value, rng.randint(1, 4))
        for key in range(30)
        for value in rng.sample(range(99), key + 1)
    ]
    df = create_small_dataframe(
        spark, value_counts, "key int, value long, rows long"
    ).withColumn("cell", expr("value div 10"))
    values_by_key = {
        key: [
            value for k, value, count in value_counts if k == key for _ in range(count)
        ]
        for key in range(30)
    }
    assert dict(collect_sorted_rows(grouped_median(df, "key"))) == {
        key: statistics.median(v) for key, v in values_by_key.items()
    }
