"""Test wallet features for large tables, where only skewed wallets use multi-stage aggregation."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from walletscore.operators.features import bulk_wallet_features, wallet_features
from walletscore.queries import inputs
from walletscore.scale.skew import ROWS_PER_TASK_SETTING


@pytest.fixture
def transactions(spark, odd_dir, as_if_large):
    return inputs.transactions(spark, odd_dir)


def max_transactions_per_wallet(transactions):
    return transactions.groupBy("wallet").count().agg(F.max("count")).first()[0]


def count_shuffles(df, capsys):
    df.explain()
    return capsys.readouterr().out.count("Exchange hashpartitioning")


def test_uses_single_shuffle_without_skewed_wallets(spark, transactions, capsys):
    spark.conf.set(
        ROWS_PER_TASK_SETTING, str(max_transactions_per_wallet(transactions))
    )
    features_df = bulk_wallet_features(transactions)
    assert count_shuffles(features_df, capsys) == 1
    assert features_df.dtypes == wallet_features(transactions).dtypes
    assert_same_rows(features_df, wallet_features(transactions))


def test_splits_skewed_wallet_across_tasks(spark, transactions, capsys):
    spark.conf.set(
        ROWS_PER_TASK_SETTING, str(max_transactions_per_wallet(transactions) - 1)
    )
    features_df = bulk_wallet_features(transactions)
    assert count_shuffles(features_df, capsys) == 1 + count_shuffles(
        wallet_features(transactions), capsys
    )
    assert_same_rows(features_df, wallet_features(transactions))
