"""Tests for feature scaling, regressors, tuning and models trained on observed outcomes."""

import csv
import math
import statistics
from dataclasses import replace
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.sql.functions import avg, col, expr, lit

from tests.comparison import collect_sorted_rows
from walletscore.ml import outcomes, training
from walletscore.ml.scaling import FeatureScaler, profile_features
from walletscore.ml.training import TrainingSet, assign_fold
from walletscore.queries import inputs, models
from walletscore.sources.tables import create_small_dataframe


def compute_r2(df, label_col, prediction_col):
    return RegressionEvaluator(
        labelCol=label_col, predictionCol=prediction_col, metricName="r2"
    ).evaluate(df)


def create_features_df(spark, **columns):
    rows = [
        (f"w{i}", *values)
        for i, values in enumerate(zip(*columns.values(), strict=True))
    ]
    return create_small_dataframe(
        spark,
        rows,
        ", ".join(["wallet string", *(f"{name} double" for name in columns)]),
    )


@pytest.fixture(scope="module")
def data(spark, data_dir):
    return TrainingSet.from_rule_labels(inputs.materialize_features(spark, data_dir))


def get_latest_checkpoint(spark, prefix):
    return max(
        Path(spark.conf.get("spark.checkpoint.dir")).glob(f"{prefix}-*"),
        key=lambda path: path.stat().st_mtime,
    )


def test_selects_only_finite_features_that_are_more_than_half_populated(spark):
    features_df = create_features_df(
        spark,
        infinite=[1, 2, 3, -math.inf],
        half=[1, 2, None, math.nan],
        kept=[1, 2, 3, None],
    )
    assert collect_sorted_rows(
        profile_features(features_df).where("selected").select("feature")
    ) == [("kept",)]


def test_scaler_preserves_sparse_features_and_round_trips_through_save_and_load(
    spark, tmp_path
):
    features_df = create_features_df(
        spark, spread=[1, 2, 3, 4, 5, 10], rare=[None, 0, 0, 0, 0, 7]
    )
    scaler = FeatureScaler.fit(features_df)
    assert collect_sorted_rows(
        scaler.scaled_rows(features_df).where("wallet = 'w5'")
    ) == [("w5", "rare", 7), ("w5", "spread", 2.6)]
    scaler.save(spark, f"{tmp_path}/scaler")
    loaded = FeatureScaler.load(spark, f"{tmp_path}/scaler")
    assert loaded == scaler and list(loaded.quartiles) == ["spread", "rare"]


def test_folds_are_balanced_and_independent_of_partitioning(spark, monkeypatch):
    features_df = create_features_df(spark, account_age_days=range(11))
    single_partition_df = TrainingSet.from_rule_labels(features_df).rows
    monkeypatch.setattr(training, "_MIN_WALLETS_PER_PARTITION", 3)
    multi_partition_df = TrainingSet.from_rule_labels(features_df.repartition(4)).rows
    assert (
        single_partition_df.rdd.getNumPartitions(),
        multi_partition_df.rdd.getNumPartitions(),
    ) == (1, 4)
    folds = dict(
        collect_sorted_rows(single_partition_df.select("wallet", assign_fold(5)))
    )
    assert folds == dict(
        collect_sorted_rows(multi_partition_df.select("wallet", assign_fold(5)))
    )
    assert sorted(list(folds.values()).count(fold) for fold in range(1, 6)) == [
        2,
        2,
        2,
        2,
        3,
    ]


def test_regressors_fit_noise_free_label_with_default_hyperparameters(spark, data_dir):
    assert (
        compute_r2(
            models.random_forest_predictions(spark, data_dir), "label", "prediction"
        )
        >= 0.9
    )
    gbt_predictions_df = models.boosted_tree_predictions(spark, data_dir)
    assert (
        compute_r2(gbt_predictions_df, "label", "gbt_a") >= 0.9
        and compute_r2(gbt_predictions_df, "label", "gbt_b") >= 0.9
    )


def test_uses_latest_valid_rating(spark):
    may, june = (datetime(2024, month, 1, tzinfo=timezone.utc) for month in (5, 6))
    rows = [
        (9, "a", 0.1, may),
        (1, " A", 0.2, june),
        (2, "a", 0.3, june),
        (3, "a", math.nan, june),
        (4, None, 1, june),
    ]
    ratings_df = create_small_dataframe(
        spark,
        rows,
        "rating_id long, wallet_address string, rating double, rated_at timestamp",
    )
    assert collect_sorted_rows(outcomes.get_latest_ratings(ratings_df)) == [("a", 0.3)]
    unrated_predictions_df = outcomes.predict_ratings(
        create_features_df(spark, size=range(20)), ratings_df
    )
    assert collect_sorted_rows(
        unrated_predictions_df.select("rating", "prediction").distinct()
    ) == [(None, None)]


def test_ratings_are_predicted_for_held_out_wallets(spark, data_dir, data):
    predictions_df = models.train_on_ratings(spark, data_dir)
    assert predictions_df.where(col("prediction").between(0, 1)).count() == data.wallets
    assert compute_r2(predictions_df.dropna(), "rating", "prediction") >= 0.3


def test_liquidations_are_predicted_for_held_out_wallets(spark, data_dir):
    predictions_df = models.liquidation_risk_model(spark, data_dir).withColumn(
        "label", expr("double(liquidated_later)")
    )
    assert (
        BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
            predictions_df
        )
        >= 0.7
    )
    assert (
        abs(predictions_df.agg(avg(col("probability") - col("label"))).first()[0])
        < 0.03
    )


def test_liquidation_probability_is_zero_without_positive_labels(spark):
    features_df = create_features_df(spark, total_transactions=range(12))
    predictions_df = outcomes.predict_liquidations(
        features_df, features_df.withColumn("liquidated_later", lit(False))
    )
    assert collect_sorted_rows(predictions_df.select("probability").distinct()) == [
        (0,)
    ]
