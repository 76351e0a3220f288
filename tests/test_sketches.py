"""Sketch estimates match exact results within their stated error bounds."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import coalesce, expr

from tests.comparison import collect_by_key, collect_sorted_rows
from walletscore.operators import sketches
from walletscore.queries import inputs, models, wallets


@pytest.fixture(params=["data_dir", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_approx_active_wallets_within_error_bound(spark, tables):
    transactions_df = inputs.transactions(spark, tables)
    wallets_by_group = defaultdict(list)
    for wallet, day, category in collect_sorted_rows(
        transactions_df.select("wallet", "date", "action_category")
    ):
        for month in (day.isoformat()[:7], "all"):
            wallets_by_group[month, category].append(wallet)
            wallets_by_group[month, "all"].append(wallet)
    estimates = collect_sorted_rows(wallets.approx_active_wallets(spark, tables))
    assert len(estimates) == len(wallets_by_group)
    for month, category, row_count, estimate in estimates:
        distinct_count = len(set(wallets_by_group[month, category]))
        assert row_count == len(wallets_by_group[month, category])
        assert abs(estimate - distinct_count) <= 0.05 * distinct_count


def test_approx_distinct_amounts_within_error_bound(spark, tables):
    amounts_by_wallet = defaultdict(list)
    for wallet, amount in collect_sorted_rows(
        inputs.transactions(spark, tables).select("wallet", "amount")
    ):
        amounts_by_wallet[wallet].append(amount)
    estimates = collect_sorted_rows(wallets.approx_distinct_amounts(spark, tables))
    assert len(estimates) == len(amounts_by_wallet)
    for wallet, row_count, estimate, distinct_ratio in estimates:
        distinct_count = len(set(amounts_by_wallet[wallet]))
        assert 1 <= estimate <= row_count == len(amounts_by_wallet[wallet])
        assert abs(estimate - distinct_count) <= 0.05 * distinct_count
        assert distinct_ratio == (estimate / row_count if row_count > 1 else 0)


def assert_heavy_hitters(heavy_hitters, exact_counts):
    total = sum(exact_counts.values())
    assert {
        wallet for wallet, count in exact_counts.items() if count >= 0.003 * total
    } <= heavy_hitters.keys()
    for wallet, row in heavy_hitters.items():
        assert (
            exact_counts[wallet] >= 0.002 * total and row["all_transactions"] == total
        )
        assert abs(row["approx_transactions"] - exact_counts[wallet]) <= 0.001 * total


def test_heavy_hitters_within_error_bound(spark, tables):
    exact_counts = Counter(
        wallet
        for (wallet,) in collect_sorted_rows(
            inputs.transactions(spark, tables).select("wallet")
        )
    )
    assert_heavy_hitters(
        collect_by_key(wallets.approx_busiest_wallets(spark, tables)), exact_counts
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    wallet_col = expr(
        "CASE WHEN id % 3 = 0 THEN '' WHEN id % 330 = 1 THEN 'busy' WHEN id % 510 = 2 THEN 'less' END"
    )
    df = spark.range(300_000, numPartitions=5).select(
        coalesce(wallet_col, expr("string(id)")).alias("wallet")
    )
    assert_heavy_hitters(
        collect_by_key(sketches.find_heavy_hitters(df)),
        Counter(df.toArrow()["wallet"].to_pylist()),
    )


def test_approx_quartiles_within_rank_error_bound(spark, tables):
    features = inputs.load_features(spark, tables).toArrow()
    for name, n, *quartiles, scale in collect_sorted_rows(
        models.approx_scaler_stats(spark, tables)
    ):
        values = sorted(value or 0 for value in features[name].to_pylist())
        assert n == len(values) and scale > 0
        for p, estimate in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            min_rank = max(math.floor((p - 0.001) * n), 1)
            max_rank = min(math.ceil((p + 0.001) * n) + 1, n)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]
