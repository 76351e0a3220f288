"""Tests for the partitioning of training rows and held-out predictions."""

import pytest
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tests.comparison import collect_sorted_rows
from walletscore.ml import training
from walletscore.ml.training import TASKS_PER_FOLD, TrainingSet, choose_num_partitions
from walletscore.queries import models


def create_account_ages_df(spark, num_wallets):
    return spark.range(num_wallets).select(
        col("id").cast("string").alias("wallet"), expr("id AS account_age_days")
    )


def test_partition_count_is_capped_at_task_count_for_small_inputs(spark, monkeypatch):
    monkeypatch.setattr(training, "_MIN_WALLETS_PER_PARTITION", 2)
    assert (
        TrainingSet.from_rule_labels(
            create_account_ages_df(spark, 100)
        ).rows.rdd.getNumPartitions()
        == 12
    )
    assert (
        TrainingSet.from_rule_labels(
            create_account_ages_df(spark, 100), tasks=TASKS_PER_FOLD
        ).rows.rdd.getNumPartitions()
        == 4
    )


def test_partition_count_grows_once_partitions_are_full():
    sizes = (0, 1_500, 150_000, 2_000_000, 50_000_000)
    assert [
        choose_num_partitions(num_wallets, TASKS_PER_FOLD) for num_wallets in sizes
    ] == [1, 1, 4, 4, 100]


def test_similar_wallets_are_colocated_regardless_of_input_partitioning(
    spark, monkeypatch
):
    def collect_partition_layout(df):
        features_df = df.withColumn("kind", expr("account_age_days % 4")).drop(
            "account_age_days"
        )
        training_df = TrainingSet.build(
            features_df, features_df, "kind", "kind", tasks=4
        ).rows
        return collect_sorted_rows(
            training_df.select(
                "wallet", "kind", spark_partition_id(), monotonically_increasing_id()
            )
        )

    monkeypatch.setattr(training, "_MIN_WALLETS_PER_PARTITION", 10)
    rows = collect_partition_layout(create_account_ages_df(spark, 200))
    assert len({row[0] for row in rows}) == len(rows) == 200
    assert {row[1:3] for row in rows} == {(0, 0), (1, 1), (2, 2), (3, 3)}
    assert rows == collect_partition_layout(
        create_account_ages_df(spark, 200).repartition(7)
    )


def test_identical_wallets_do_not_skew_partitions(spark, monkeypatch):
    monkeypatch.setattr(training, "_MIN_WALLETS_PER_PARTITION", 10)
    features_df = create_account_ages_df(spark, 400).withColumn(
        "account_age_days", lit(7)
    )
    for target in (0.5, None):
        training_df = TrainingSet.build(
            features_df, features_df.withColumn("y", lit(target)), "y", tasks=4
        ).rows
        sizes = [
            size
            for _, size in training_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert sum(sizes) == 400 and max(sizes) < 130


def test_partition_count_grows_in_multiples_of_task_count():
    assert [
        choose_num_partitions(num_wallets)
        for num_wallets in (6_000_000, 6_000_001, 9_000_000, 13_000_000)
    ] == [12, 24, 24, 36]
