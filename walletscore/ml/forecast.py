"""Forecast each wallet's rule-based score from historical score changes across all wallets."""

from __future__ import annotations

from datetime import datetime

import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, col, concat_ws, explode, lead, lit, unix_micros

from walletscore.functions.bands import MAX_SCORE
from walletscore.functions.numeric import clip
from walletscore.functions.times import (
    MICROS_PER_DAY,
    timestamp_literal,
    micros_between,
)
from walletscore.ml.training import FEATURES_COL, SEED, LABEL_COL, TrainingSet
from walletscore.operators import timeline
from walletscore.operators.features import with_credit_features
from walletscore.operators.history import filter_before
from walletscore.operators.scoring import KEY_FACTORS, with_rule_score
from walletscore.sources.workspace import materialize

MIN_EXAMPLES = 100
_PREDICTORS = (
    "credit_score",
    *KEY_FACTORS,
    "borrow_count",
    "repay_count",
    "liquidation_rate",
    "action_diversity",
    "transaction_regularity",
    "idle_days",
    "days_since_first",
)


def forecast_scores(
    transactions: DataFrame,
    cutoff: datetime,
    horizon_months: int = 6,
    past_periods: int = 2,
    seed: int = SEED,
) -> DataFrame:
    """Return each wallet's score at ``cutoff``, with its ``forecast`` and actual score at the end of the horizon.

    Trains a random forest on score changes over ``past_periods`` horizon-length periods ending at the cutoff.
    Later data is excluded from training. With fewer than ``MIN_EXAMPLES`` examples, predicts no change.
    """
    steps = range(-past_periods, 2)
    snapshot_times = array(
        *(
            timestamp_literal(cutoff + pd.DateOffset(months=step * horizon_months))
            for step in steps
        )
    )
    input_df = materialize(
        transactions.select("wallet", "ts", "amount", "action_category"), "transactions"
    )
    snapshot_keys = (
        filter_before(input_df, cutoff)
        .select("wallet")
        .distinct()
        .withColumn("ts", explode(snapshot_times))
    )
    histories = timeline.activity_before(input_df, snapshot_keys).where(
        col("transactions") > 0
    )
    features = with_rule_score(with_credit_features(histories)).withColumns(
        {
            "idle_days": micros_between("last_transaction", "ts") / MICROS_PER_DAY,
            "days_since_first": micros_between("first_transaction", "ts")
            / MICROS_PER_DAY,
            "later_score": lead("credit_score").over(
                Window.partitionBy("wallet").orderBy("ts")
            ),
        }
    )
    snapshots = materialize(
        features.select("wallet", "ts", "later_score", *_PREDICTORS), "score-snapshots"
    )

    # Each wallet contributes one example per period, so prefix the key with the timestamp to keep it unique.
    train_df = filter_before(snapshots, cutoff).withColumn(
        "wallet", concat_ws(" ", unix_micros("ts"), "wallet")
    )
    current_df = snapshots.where(col("ts") == timestamp_literal(cutoff))
    if train_df.count() < MIN_EXAMPLES:
        predictions = current_df.withColumn("prediction", lit(0.0))
    else:
        score_changes = train_df.withColumn(
            "change", col("later_score") - col("credit_score")
        )
        dataset = TrainingSet.build(
            train_df.select("wallet", *_PREDICTORS), score_changes, "change", seed=seed
        )
        # Score changes are mostly noise, so use shallow trees and large leaves to limit overfitting.
        forest = RandomForestRegressor(
            featuresCol=FEATURES_COL,
            labelCol=LABEL_COL,
            numTrees=100,
            maxDepth=6,
            minInstancesPerNode=20,
            seed=seed,
        )
        predictions = forest.fit(dataset.rows).transform(
            current_df.withColumn(
                FEATURES_COL, array_to_vector(dataset.scaler.scaled())
            )
        )
    forecast = clip(col("credit_score") + col("prediction"), high=MAX_SCORE).alias(
        "forecast"
    )
    return predictions.select(
        "wallet", col("credit_score").alias("current_score"), "later_score", forecast
    )
