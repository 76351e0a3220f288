"""Queries that prepare model inputs and fit, tune, validate and inspect the models."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from walletscore.ml import isolation, outcomes, regressors, scaling, validation
from walletscore.ml.bundle import ModelBundle
from walletscore.ml.regressors import (
    COMPACT_GRIDS,
    FULL_GRIDS,
    STANDARD_SETTINGS,
    Grids,
    Settings,
)
from walletscore.ml.scaling import FeatureScaler
from walletscore.ml.training import TASKS_PER_FIT, TASKS_PER_FOLD, TrainingSet
from walletscore.operators import history
from walletscore.operators.features import wallet_features
from walletscore.queries import inputs
from walletscore.queries.inputs import EARLIER_RUN, OUTCOME_PERIOD
from walletscore.scale.concurrency import run_in_parallel
from walletscore.sources import exports
from walletscore.sources.tables import read_table
from walletscore.sources.workspace import materialize, resolve_output_dir


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature and flag whether it is suitable for training."""
    return scaling.profile_features(inputs.load_features(spark, data_dir))


def robust_scaler_stats(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Fit and save the scaler, and return the exact median and interquartile range of each selected feature."""
    scaler = FeatureScaler.fit(inputs.materialize_features(spark, data_dir))
    scaler.save(spark, resolve_output_dir(spark, output_path, "scaler"))
    return scaler.to_table(spark).drop("position", "wallets")


def approx_scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the scaler using approximate quartiles, in a single pass over the features."""
    return (
        FeatureScaler.fit(inputs.materialize_features(spark, data_dir), exact=False)
        .to_table(spark)
        .drop("position")
    )


def robust_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre and scale the selected features, returning one row per wallet and feature."""
    features = inputs.materialize_features(spark, data_dir)
    return FeatureScaler.fit(features).scaled_rows(features)


def feature_drift(
    spark: SparkSession, data_dir: str, earlier_run: datetime = EARLIER_RUN
) -> DataFrame:
    """Measure drift in feature medians and interquartile ranges since an earlier run, to decide whether to retrain."""
    baseline_scaler, current_scaler = run_in_parallel(
        spark,
        lambda: FeatureScaler.fit(
            inputs.materialize_features(spark, data_dir, earlier_run)
        ),
        lambda: FeatureScaler.fit(inputs.materialize_features(spark, data_dir)),
    )
    return scaling.compute_feature_drift(spark, baseline_scaler, current_scaler)


def random_forest_predictions(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD_SETTINGS
) -> DataFrame:
    """Fit the random forest on all wallets and return its predictions with the noise-free label."""
    return regressors.fitted_predictions(
        _build_training_set(spark, data_dir), {"prediction": settings["random_forest"]}
    )


def boosted_tree_predictions(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD_SETTINGS
) -> DataFrame:
    """Fit both gradient-boosted regressors on all wallets and return their predictions with the noise-free label."""
    gbt_settings = {name: settings[name] for name in ("gbt_a", "gbt_b")}
    return regressors.fitted_predictions(
        _build_training_set(spark, data_dir), gbt_settings
    )


def grid_search_results(
    spark: SparkSession,
    data_dir: str,
    grids: Grids = FULL_GRIDS,
    output_path: str | None = None,
) -> DataFrame:
    """Run a grid search with three-fold cross-validation, then refit and save the best models."""
    training_set = _build_training_set(spark, data_dir, TASKS_PER_FOLD)
    best_models, search_results = validation.grid_search(training_set, grids)
    ModelBundle(training_set.scaler, best_models, detector=None).save(
        spark, resolve_output_dir(spark, output_path, "models")
    )
    return search_results


def cross_validation_scores(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD_SETTINGS
) -> DataFrame:
    """Estimate each regressor's accuracy and stability with five-fold cross-validation."""
    return validation.cross_validation_scores(
        _build_training_set(spark, data_dir, TASKS_PER_FOLD), settings
    )


def ensemble_validation(
    spark: SparkSession, data_dir: str, settings: Settings = STANDARD_SETTINGS
) -> DataFrame:
    """Check whether the weighted ensemble outperforms its base regressors on held-out wallets."""
    return validation.ensemble_validation(
        _build_training_set(spark, data_dir, TASKS_PER_FOLD), settings
    )


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = STANDARD_SETTINGS,
    output_path: str | None = None,
) -> DataFrame:
    """Rank the features by importance and export one CSV per regressor."""
    # Three models are fitted concurrently, so each needs fewer tasks than a standalone fit.
    training_set = _build_training_set(spark, data_dir, TASKS_PER_FIT // 2)
    models = regressors.fit_regressors(training_set, settings)
    importance = regressors.feature_importance(
        spark, models, list(training_set.scaler.quartiles)
    )
    exports.write_importance(
        importance, resolve_output_dir(spark, output_path, "importance")
    )
    return importance


def isolation_forest_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the most anomalous 10% of wallets and return the anomaly value used in scoring for every wallet."""
    return isolation.anomalies(inputs.materialize_features(spark, data_dir))


def train_model_bundle(
    spark: SparkSession,
    data_dir: str,
    grids: Grids = COMPACT_GRIDS,
    output_path: str | None = None,
) -> DataFrame:
    """Tune and validate the regressors, fit the anomaly detector, save the bundle and return the results.

    Uses the compact grids by default; pass ``FULL_GRIDS`` to search all 25 hyperparameter combinations.
    """
    bundle = ModelBundle.train(inputs.materialize_features(spark, data_dir), grids)
    bundle.save(spark, resolve_output_dir(spark, output_path, "models"))
    return bundle.results_table(spark)


def train_on_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on manual ratings instead of the rule-based label, and predict a rating for every wallet."""
    ratings = read_table(spark, data_dir, "wallet_ratings")
    return outcomes.predict_ratings(
        inputs.materialize_features(spark, data_dir), ratings
    )


def liquidation_risk_model(
    spark: SparkSession,
    data_dir: str,
    period: tuple[datetime, datetime] = OUTCOME_PERIOD,
) -> DataFrame:
    """Train on features from before ``period`` to predict which wallets are liquidated during it."""
    start, end = period
    transactions = inputs.transactions(spark, data_dir)
    features = materialize(
        wallet_features(history.filter_before(transactions, start)), "features"
    )
    return outcomes.predict_liquidations(
        features, history.with_liquidation_outcome(features, transactions, start, end)
    )


def _build_training_set(
    spark: SparkSession, data_dir: str, num_tasks: int = TASKS_PER_FIT
) -> TrainingSet:
    return TrainingSet.from_rule_labels(
        inputs.materialize_features(spark, data_dir), tasks=num_tasks
    )
