"""Incremental tables stay correct with late-arriving rows, replayed batches and interrupted writes."""

import pytest
from pyspark.sql.functions import col, count, count_distinct

from tests.builders import transactions
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    collect_sorted_rows,
)
from walletscore.operators.features import wallet_features
from walletscore.plans import daily_table, feature_store
from walletscore.plans.daily_table import DailyTable
from walletscore.plans.feature_store import FeatureStore
from walletscore.plans.score_table import ScoreTable
from walletscore.queries import inputs
from walletscore.queries.sql import build_sql
from walletscore.sources.tables import create_small_dataframe


def test_feature_merge_handles_out_of_order_replayed_and_interrupted_batches(
    spark, odd_dir, tmp_path
):
    transactions_df = inputs.transactions(spark, odd_dir)
    batches = {
        batch_id: transactions_df.where(col("tx_id") % 3 == batch_id)
        for batch_id in range(4)
    }

    def fail_before_final_write(features):
        raise SystemExit

    store = FeatureStore(spark, str(tmp_path))
    store.merge(2, batches[2])
    with pytest.raises(SystemExit):
        FeatureStore(spark, str(tmp_path), fail_before_final_write).merge(0, batches[0])
    for batch_id in (0, 2, 3, 1, 0):
        store.merge(batch_id, batches[batch_id])
    assert_matches_sql(
        store.table().drop("last_delivery"), build_sql("wallet_features"), odd_dir
    )


def test_partitioned_feature_and_daily_tables_match_full_recompute(spark, tmp_path):
    rows = [
        (f"w{n % 3}", ("borrow", "repay")[n % 2], n % 4, str(n * 20_000 % 300_007))
        for n in range(40)
    ]
    transactions_df = transactions(spark, rows)
    features = FeatureStore(spark, f"{tmp_path}/features")
    daily = DailyTable(spark, f"{tmp_path}/days")
    features.store.max_bytes = daily.store.max_bytes = 0
    for batch_id, predicate in enumerate(("tx_id < 36", "tx_id = 36", "tx_id > 36")):
        features.merge(batch_id, transactions_df.where(predicate))
        daily.load(batch_id, transactions_df.where(predicate))
    assert_same_rows(
        features.table().drop("last_delivery"), wallet_features(transactions_df)
    )
    assert_same_rows(
        daily.table(),
        transactions_df.groupBy("date").agg(count("*"), count_distinct("wallet")),
    )


def test_large_initial_batch_writes_only_partitioned_files(spark, tmp_path):
    transactions_df = transactions(
        spark, [(f"w{n % 3}", "borrow", n, str(n * 20_000)) for n in range(9)]
    )
    features = FeatureStore(spark, str(tmp_path))
    features.store.max_bytes = 0
    features.merge(1, transactions_df)
    assert {
        file.parent.name.partition("=")[0] for file in tmp_path.rglob("*.parquet")
    } == {"partition"}
    assert_same_rows(
        features.table().drop("last_delivery"), wallet_features(transactions_df)
    )


def test_large_initial_batch_shuffles_once_by_wallet_and_once_by_day(
    spark, tmp_path, monkeypatch, capsys
):
    transactions_df = transactions(
        spark, [(f"w{n % 3}", "borrow", n, str(n * 1_000)) for n in range(9)]
    )
    original_write = type(transactions_df).write
    monkeypatch.setattr(
        type(transactions_df),
        "write",
        property(lambda df: df.explain() or original_write.fget(df)),
    )
    features = FeatureStore(spark, str(tmp_path))
    features.store.max_bytes = 0
    features.merge(1, transactions_df)
    # The third shuffle partitions the final features (one row per wallet) for writing.
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 3


@pytest.mark.parametrize("count_amounts", [True, False])
def test_merges_late_rows_and_repeated_amounts_after_large_initial_batch(
    spark, tmp_path, as_if_large, count_amounts
):
    wallets = ("busy", "a", "busy", "b", "busy")
    rows = [
        (wallets[n % 5], "borrow", ("0", "-0", "2", "7")[n % 4], str(n * n % 23 * 700))
        for n in range(70)
    ]
    transactions_df = transactions(
        spark, [*rows, ("a", "repay", 9, "350"), ("new", "repay", 2, "700")]
    )
    features = FeatureStore(spark, str(tmp_path), count_amounts=count_amounts)
    features.store.max_bytes = 0
    for batch_id, (start, end) in enumerate(((0, 60), (60, 72))):
        features.merge(
            batch_id, transactions_df.where(f"tx_id >= {start} AND tx_id < {end}")
        )
        stored_df = features.table().drop("last_delivery")
        assert_same_rows(
            stored_df,
            wallet_features(transactions_df.where(f"tx_id < {end}")).select(
                *stored_df.columns
            ),
        )
    if count_amounts:
        assert collect_sorted_rows(
            features.store.read(feature_store.LOADED_AMOUNTS)
        ) == [(w, n) for w in "ab" for n in (0, 2, 7)]


def test_late_row_updates_time_gaps_and_rewrites_only_affected_wallet(spark, tmp_path):
    store = FeatureStore(spark, str(tmp_path))
    store.merge(1, transactions(spark, []))
    on_time_rows = [
        (wallet, "deposit", 1, f"2024-01-0{day}")
        for wallet in "ab"
        for day in (1, 2, 4)
    ]
    store.merge(2, transactions(spark, on_time_rows))
    store.merge(3, transactions(spark, [("a", "deposit", 1, "2024-01-03")]))
    current_df = store.table().select(
        "wallet", "last_delivery", col("transaction_regularity") == 1
    )
    assert collect_sorted_rows(current_df) == [("a", 3, True), ("b", 2, False)]
    assert list(
        collect_by_key(spark.read.parquet(store.store.parts(feature_store.WALLETS)[-1]))
    ) == ["a"]


def test_score_upsert_is_idempotent_and_logs_changes_once(spark, tmp_path):
    schema = "wallet string, credit_score long, risk_category string"
    initial_rows = [
        ("same", 1, "x"),
        ("score", 1, "x"),
        ("category", 1, "x"),
        ("absent", 1, "x"),
    ]
    updates_df = create_small_dataframe(
        spark,
        [("same", 1, "x"), ("score", 2, "x"), ("category", 1, "y"), ("new", 3, "z")],
        schema,
    )
    score_table = ScoreTable(spark, str(tmp_path))
    score_table.merge(create_small_dataframe(spark, initial_rows, schema))
    assert dict(
        collect_sorted_rows(score_table.merge(updates_df).select("wallet", "outcome"))
    ) == {
        "same": "unchanged",
        "score": "updated",
        "category": "updated",
        "absent": "unchanged",
        "new": "inserted",
    }
    table_rows = collect_sorted_rows(score_table.table())
    log_rows = collect_sorted_rows(score_table.change_log())
    assert (
        table_rows
        == collect_sorted_rows([*collect_sorted_rows(updates_df), ("absent", 1, "x")])
        and len(log_rows) == 4 + 3
    )
    score_table.merge(updates_df)
    assert (
        collect_sorted_rows(score_table.table()),
        collect_sorted_rows(score_table.change_log()),
    ) == (table_rows, log_rows)


def test_backfill_is_idempotent_and_rewrites_only_affected_dates(spark, tmp_path):
    daily = DailyTable(spark, str(tmp_path))
    daily.load(
        1,
        transactions(
            spark, [("a", "repay", 1, "2024-01-01"), ("a", "repay", 1, "2024-01-02")]
        ),
    )
    backfill_df = transactions(
        spark,
        [(wallet, "repay", 1, f"2024-01-0{day}") for wallet, day in ("a2", "b2", "a3")],
    )
    daily.load(2, backfill_df)
    daily.load(2, backfill_df)
    assert [
        (day.day, *counts) for day, *counts in collect_sorted_rows(daily.table())
    ] == [(1, 1, 1), (2, 3, 2), (3, 1, 1)]
    assert [
        spark.read.parquet(part).count() for part in daily.store.parts(daily_table.DAYS)
    ] == [2, 2]
