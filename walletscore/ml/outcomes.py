"""Models trained on observed outcomes (ratings or liquidations) instead of the rule-based label.

All predictions are out-of-fold, so no wallet is scored by a model trained on its own outcome.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, max_by, struct

from walletscore.functions.numeric import clip
from walletscore.functions.text import normalize
from walletscore.ml.training import FEATURES_COL, SEED, LABEL_COL, TrainingSet
from walletscore.ml.validation import out_of_fold

MIN_RATED_WALLETS = 10
PRIOR_PROBABILITY = 0.5

# Outcomes are noisy, so use shallow trees with several wallets per leaf to limit overfitting.
_FOREST_PARAMS = {
    "featuresCol": FEATURES_COL,
    "labelCol": LABEL_COL,
    "numTrees": 100,
    "maxDepth": 6,
    "minInstancesPerNode": 5,
    "featureSubsetStrategy": "onethird",
}


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return each wallet's latest ``rating`` in [0, 1], breaking same-day ties by the highest ``rating_id``."""
    valid_ratings = ratings.where(
        col("rating").between(0, 1) & col("wallet_address").isNotNull()
    )
    latest_rating = max_by("rating", struct("rated_at", "rating_id")).alias("rating")
    return valid_ratings.groupBy(normalize("wallet_address").alias("wallet")).agg(
        latest_rating
    )


def predict_ratings(
    features: DataFrame, ratings: DataFrame, seed: int = SEED
) -> DataFrame:
    """Return each wallet's ``rating``, if any, and ``prediction``, which is null with fewer than ten rated wallets."""
    dataset = TrainingSet.build(
        features,
        features.join(get_latest_ratings(ratings), "wallet", "left"),
        "rating",
        seed=seed,
    )
    rating = col(LABEL_COL).alias("rating")
    if dataset.rows.agg(count(LABEL_COL)).first()[0] < MIN_RATED_WALLETS:
        return dataset.rows.select(
            "wallet", rating, lit(None).cast("double").alias("prediction")
        )
    predictions = out_of_fold(
        dataset, [RandomForestRegressor(**_FOREST_PARAMS, seed=seed)]
    )
    return predictions.select(
        "wallet", rating, clip(col("prediction")).alias("prediction")
    )


def predict_liquidations(
    features: DataFrame, labelled_df: DataFrame, seed: int = SEED
) -> DataFrame:
    """Predict each wallet's liquidation ``probability``. ``labelled_df`` is ``features`` plus ``liquidated_later``."""
    passthrough_cols = ("total_transactions", "liquidated_later")
    dataset = TrainingSet.build(
        features, labelled_df, "liquidated_later", *passthrough_cols, seed=seed
    )
    if dataset.wallets < 2:
        return dataset.rows.select(
            "wallet", *passthrough_cols, lit(PRIOR_PROBABILITY).alias("probability")
        )
    predictions = out_of_fold(
        dataset, [RandomForestClassifier(**_FOREST_PARAMS, seed=seed)]
    )
    # Use 1 - P(class 0), because a model trained without any liquidations has no class 1.
    probability = 1 - vector_to_array(col("probability"))[0]
    return predictions.select(
        "wallet", *passthrough_cols, clip(probability).alias("probability")
    )
