"""Convert labels or model predictions to 0-1000 credit scores, and serve lenders' lookup requests."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, inline, lit, struct, when

from walletscore.functions import bands
from walletscore.functions.bands import assign_band, to_raw_score, round_score
from walletscore.functions.numeric import sum_columns, clip
from walletscore.operators.activity import WALLET_KEY, build_credit_summary
from walletscore.operators.features import with_credit_features, without_credit_signals
from walletscore.operators.labels import with_label
from walletscore.scale.skew import salted_join
from walletscore.sources.workspace import materialize

SCORE_COLUMNS = ("credit_score", "risk_category")
KEY_FACTORS = (
    "total_transactions",
    "account_age_days",
    "liquidation_count",
    "repay_to_borrow_ratio",
)

# Weights of the regressors within the ensemble, and of the ensemble and anomaly value in the final score.
MODEL_WEIGHTS = {"random_forest": 0.3, "gbt_a": 0.4, "gbt_b": 0.3}
OTHER_MODEL_WEIGHT = 0.33
NEUTRAL_PREDICTION = 0.5
ENSEMBLE_SHARE = 0.8
ANOMALY_SHARE = 0.2


class DecisionRange(NamedTuple):
    """The anomaly detector's minimum and maximum decision values over a set of wallets."""

    least: float | None
    greatest: float | None

    def anomaly(self, decision: Column) -> Column:
        """Min-max scale ``decision`` to 0-1, where 0 is most anomalous. Return 1 if the bounds are equal."""
        if self.least == self.greatest:
            return lit(1.0)
        return clip((decision - self.least) / (self.greatest - self.least))


def materialize_decisions(predictions: DataFrame) -> tuple[DataFrame, DecisionRange]:
    """Materialize the predictions and return them with the range of their ``decision`` column."""
    materialized = materialize(predictions, "predictions")
    return materialized, DecisionRange(
        *materialized.agg(F.min("decision"), F.max("decision")).first()
    )


def with_score(df: DataFrame, fraction: Column) -> DataFrame:
    """Add ``credit_score`` and ``risk_category`` columns derived from a 0-1 creditworthiness value.

    The category is based on the unrounded score: 799.6 gives 800 and ``Medium Risk``.
    """
    raw = col("raw_score")
    return (
        df.withColumn("raw_score", to_raw_score(fraction))
        .withColumns(
            {
                "credit_score": round_score(raw),
                "risk_category": assign_band(raw, bands.RISK_CATEGORIES),
            }
        )
        .drop("raw_score")
    )


def with_rule_score(features: DataFrame) -> DataFrame:
    """Add a score computed from the rule-based label alone, without a model."""
    return with_score(with_label(features), col("label"))


def rule_scores(transactions: DataFrame, keys: Sequence[str] = WALLET_KEY) -> DataFrame:
    """Compute each wallet's rule-based score and its four key factors."""
    features = with_credit_features(build_credit_summary(transactions, keys))
    return with_rule_score(features).select(*keys, *SCORE_COLUMNS, *KEY_FACTORS)


def rule_scores_with_subset(transactions: DataFrame, in_subset: Column) -> DataFrame:
    """Return ``rule_scores`` plus ``part_score`` and ``part_transactions`` for rows matching ``in_subset``.

    The subset columns are null if no rows match. Both scopes are scored in a single scan of the transactions.
    """
    is_subset_scope = col("is_part")
    scopes = when(in_subset, lit([False, True])).otherwise(lit([False]))
    return (
        rule_scores(
            transactions.withColumn("is_part", explode(scopes)),
            keys=("wallet", "is_part"),
        )
        .groupBy("wallet")
        .agg(
            *(
                F.max(when(~is_subset_scope, col(name))).alias(name)
                for name in (*SCORE_COLUMNS, *KEY_FACTORS)
            ),
            F.max(when(is_subset_scope, col("credit_score"))).alias("part_score"),
            F.max(when(is_subset_scope, col("total_transactions"))).alias(
                "part_transactions"
            ),
        )
    )


def compare_with_literal_mode(features: DataFrame) -> DataFrame:
    """Compare each wallet's rule-based score with its score in compatibility mode."""
    normal_scores = with_rule_score(features).withColumnRenamed(
        "credit_score", "normal_score"
    )
    return with_rule_score(without_credit_signals(normal_scores)).select(
        "wallet",
        col("action_diversity").alias("literal_diversity"),
        col("credit_score").alias("literal_score"),
        col("risk_category").alias("literal_category"),
        col("normal_score").alias("credit_score"),
        (col("normal_score") - col("credit_score")).alias("score_change"),
    )


def ensemble_prediction(
    predictions: Mapping[str, Column], weights: Mapping[str, float] = MODEL_WEIGHTS
) -> Column:
    """Return the weighted mean of the predictions, each clipped to 0-1, or a neutral value if there are none."""
    if not predictions:
        return lit(NEUTRAL_PREDICTION)
    model_weights = {
        model: weights.get(model, OTHER_MODEL_WEIGHT) for model in predictions
    }
    return sum_columns(
        weight * clip(predictions[model]) for model, weight in model_weights.items()
    ) / sum(model_weights.values())


def creditworthiness(
    predictions: Mapping[str, Column], anomaly: Column | None
) -> Column:
    """Blend the ensemble prediction with the anomaly value. Without a detector, all wallets are treated as normal."""
    return ENSEMBLE_SHARE * ensemble_prediction(
        predictions
    ) + ANOMALY_SHARE * _anomaly_or_default(anomaly)


def blend_scores(
    df: DataFrame,
    models: Sequence[str],
    anomaly: Column | None,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Score wallets from one prediction column per model, reporting each component on the same scale."""
    predictions = {model: col(model) for model in models}
    components = {**predictions, "anomaly": _anomaly_or_default(anomaly)}
    return with_score(df, creditworthiness(predictions, anomaly)).select(
        "wallet",
        *SCORE_COLUMNS,
        *(
            round_score(to_raw_score(clip(value))).alias(f"{name}_score")
            for name, value in components.items()
        ),
        *extra_cols,
    )


def blend_scenarios(
    df: DataFrame, scenarios: Mapping[str, tuple[Sequence[str], Column | None]]
) -> DataFrame:
    """Score each wallet once per named scenario, which specifies the available models and anomaly value."""
    scenario_structs = [
        struct(
            lit(name).alias("scenario"),
            creditworthiness({model: col(model) for model in models}, anomaly).alias(
                "fraction"
            ),
        )
        for name, (models, anomaly) in scenarios.items()
    ]
    exploded = df.select("wallet", inline(array(*scenario_structs)))
    return with_score(exploded, col("fraction")).drop("fraction")


def assign_lending_tiers(scores: DataFrame) -> DataFrame:
    """Assign each wallet a lending ``tier`` and a review cadence."""
    score = col("credit_score")
    return scores.select(
        "wallet",
        score,
        assign_band(score, bands.LENDING_TIERS).alias("tier"),
        assign_band(score, bands.REVIEW_CADENCES).alias("review_cadence"),
    )


def explain_scores(scores: DataFrame) -> DataFrame:
    """Return each wallet's score and key factors with a one-sentence interpretation of the rounded score."""
    interpretation = assign_band(col("credit_score"), bands.INTERPRETATIONS).alias(
        "interpretation"
    )
    return scores.select("wallet", *SCORE_COLUMNS, *KEY_FACTORS, interpretation)


def lookup_requests(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Left join requests to ``results`` on an exact ``wallet_address`` match, and add a ``found`` flag."""
    lookup = results.withColumnRenamed("wallet", "wallet_address").withColumn(
        "found", lit(True)
    )
    return salted_join(
        requests, lookup, ["wallet_address"], spread_by="request_id"
    ).select(
        *requests.columns,
        col("found").isNotNull().alias("found"),
        *(name for name in results.columns if name != "wallet"),
    )


def _anomaly_or_default(anomaly: Column | None) -> Column:
    return lit(1.0) if anomaly is None else anomaly
