"""The 44 behavioural wallet features: four feature groups and five derived columns.

Every feature is a formula over an activity summary (see ``activity``). Batch, incremental and
point-in-time jobs build that summary in different ways and share the formulas.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bround,
    call_function,
    col,
    lit,
    log1p,
    sqrt,
    try_divide,
    when,
)

from walletscore.functions.actions import CATEGORIES
from walletscore.functions.numeric import count_true, is_infinite, zero_if_undefined
from walletscore.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    micros_between,
    count_full_periods,
)
from walletscore.operators import activity
from walletscore.operators.activity import CATEGORY_TOTALS, EXACT_MICROS, WALLET_KEY

BASIC_FEATURES = (
    "total_transactions",
    "first_transaction",
    "last_transaction",
    "total_volume",
    "avg_transaction_size",
    "transaction_size_std",
    "min_transaction_size",
    "max_transaction_size",
    "unique_actions",
    "account_age_days",
    "avg_transactions_per_day",
)
CREDIT_RATIOS = ("repay_to_borrow_ratio", "repay_volume_ratio", "liquidation_rate")
ACTION_FEATURES = (*CATEGORY_TOTALS, *CREDIT_RATIOS, "action_diversity")
RISK_FEATURES = (
    "has_liquidations",
    "liquidation_frequency",
    "time_between_transactions_std",
    "regular_activity_score",
    "late_night_activity_ratio",
    "weekend_activity_ratio",
)
BEHAVIORAL_FEATURES = (
    "bot_like_score",
    "amount_variance",
    "transaction_regularity",
    "burst_activity_score",
)
LOGGED_FEATURES = ("total_volume", "avg_transaction_size", "max_transaction_size")
DERIVED_FEATURES = (
    "volume_per_transaction",
    "position_health_score",
    *(f"{n}_log" for n in LOGGED_FEATURES),
)
FEATURES = (
    *BASIC_FEATURES,
    *ACTION_FEATURES,
    *RISK_FEATURES,
    *BEHAVIORAL_FEATURES,
    *DERIVED_FEATURES,
)

AMOUNT_PLACES = 6
MIN_TRANSACTIONS_FOR_SPREAD = 3


def wallet_features(
    transactions: DataFrame, keys: Sequence[str] = WALLET_KEY
) -> DataFrame:
    """Compute all features, grouped by ``keys`` (the wallet by default).

    No value is NaN, and only the three log features can be null (for inputs of -1 or less).
    """
    return with_summary_features(
        activity.build_activity_summary(transactions, keys)
    ).select(*keys, *FEATURES)


def bulk_wallet_features(transactions: DataFrame) -> DataFrame:
    """Compute ``wallet_features`` for a table that is cheap to scan, counting it eagerly to avoid most shuffles."""
    return with_summary_features(
        activity.build_bulk_activity_summary(transactions)
    ).select(*WALLET_KEY, *FEATURES)


def basic_features(transactions: DataFrame) -> DataFrame:
    """Compute activity span, amount statistics, account age and transaction rate in one aggregation."""
    summary = transactions.groupBy("wallet").agg(
        *activity.order_independent_aggregates()
    )
    formulas = _age_formulas() | _amount_formulas() | _category_formulas()
    return summary.withColumns(formulas).select("wallet", *BASIC_FEATURES)


def action_features(transactions: DataFrame) -> DataFrame:
    """Compute per-category counts and volumes, plus repayment and liquidation ratios, in one aggregation."""
    summary = transactions.groupBy("wallet").agg(
        activity.row_count(), *activity.category_totals()
    )
    return _with_action_features(summary).select("wallet", *ACTION_FEATURES)


def risk_features(transactions: DataFrame) -> DataFrame:
    """Compute liquidation history, time gap variability, and night and weekend activity ratios."""
    return wallet_features(transactions).select("wallet", *RISK_FEATURES)


def behavioral_features(transactions: DataFrame) -> DataFrame:
    """Compute bot signals: repeated amounts, regular intervals and activity bursts."""
    return wallet_features(transactions).select("wallet", *BEHAVIORAL_FEATURES)


def join_feature_groups(
    basic: DataFrame, action: DataFrame, risk: DataFrame, behavioral: DataFrame
) -> DataFrame:
    """Full outer join the feature groups on wallet, fill missing values with 0 and add the derived features."""
    joined = (
        basic.join(action, "wallet", "full")
        .join(risk, "wallet", "full")
        .join(behavioral, "wallet", "full")
    )
    derived = {"position_health_score": position_health(), **_derived_formulas()}
    return joined.fillna(0).withColumns(derived).select("wallet", *FEATURES)


def with_summary_features(summary: DataFrame) -> DataFrame:
    """Add features to an activity summary, omitting ``amount_variance`` if it has no ``distinct_amounts`` column."""
    features = _with_gap_features(with_running_features(summary))
    if "distinct_amounts" not in summary.columns:
        return features
    n = col("transactions")
    return features.withColumn(
        "amount_variance", when(n > 1, col("distinct_amounts") / n).otherwise(0.0)
    )


def with_running_features(summary: DataFrame) -> DataFrame:
    """Add the features computable from running totals, without time gaps or distinct amounts."""
    formulas = _age_formulas() | _amount_formulas() | _activity_pattern_formulas()
    return (
        _with_action_features(summary)
        .withColumns(formulas)
        .withColumns(_derived_formulas())
    )


def with_credit_features(summary: DataFrame) -> DataFrame:
    """Add the rule-based score's input features to a summary of activity span and category totals."""
    return _with_gap_features(_with_action_features(summary)).withColumns(
        _age_formulas()
    )


def without_credit_signals(features: DataFrame) -> DataFrame:
    """Zero out the repayment and liquidation signals for the compatibility ("literal") mode.

    The three ratios and ``liquidation_count`` become 0, and diversity counts only the category totals,
    not the ratios. This reproduces scores from systems that lack those signals.
    """
    return features.withColumns(
        {
            **{ratio: lit(0.0) for ratio in CREDIT_RATIOS},
            "liquidation_count": lit(0).cast("long"),
            "action_diversity": _count_positive(CATEGORY_TOTALS),
        }
    ).withColumn("position_health_score", position_health())


def position_health() -> Column:
    """Combine the repay ratio and liquidation rate into a weighted health score, which may exceed 1."""
    return 0.4 * col("repay_to_borrow_ratio") + 0.6 * (1 - col("liquidation_rate"))


def _count_positive(column_names: Sequence[str]) -> Column:
    return count_true(col(name) > 0 for name in column_names)


def _age_formulas() -> dict[str, Column]:
    n = col("transactions")
    age_days = count_full_periods(
        micros_between("first_transaction", "last_transaction"), MICROS_PER_DAY
    )
    return {
        "total_transactions": n,
        "account_age_days": age_days,
        "avg_transactions_per_day": n / (age_days + 1),
    }


def _amount_formulas() -> dict[str, Column]:
    n = col("transactions")
    is_finite = ~is_infinite("amount_min") & ~is_infinite("amount_max")
    statistics = {
        "total_volume": col("amount_sum"),
        "avg_transaction_size": col("amount_sum") / n,
        "transaction_size_std": when(
            is_finite, sqrt(try_divide("amount_deviations", n - 1))
        ),
        "min_transaction_size": col("amount_min"),
        "max_transaction_size": col("amount_max"),
    }
    return {
        name: bround(zero_if_undefined(value), AMOUNT_PLACES)
        for name, value in statistics.items()
    }


def _category_formulas() -> dict[str, Column]:
    return {
        **{
            f"{category}_sum": zero_if_undefined(f"{category}_sum")
            for category in CATEGORIES
        },
        "unique_actions": _count_positive(
            [f"{category}_count" for category in CATEGORIES]
        ),
        "has_liquidations": _count_positive(["liquidation_count"]),
        "liquidation_frequency": col("liquidation_count"),
    }


def _with_action_features(summary: DataFrame) -> DataFrame:
    ratios = {
        "repay_to_borrow_ratio": col("repay_count") / (col("borrow_count") + 1),
        "repay_volume_ratio": zero_if_undefined(
            try_divide("repay_sum", col("borrow_sum") + 1)
        ),
        "liquidation_rate": try_divide("liquidation_count", "transactions"),
    }
    derived = {
        "action_diversity": _count_positive((*CATEGORY_TOTALS, *CREDIT_RATIOS)),
        "position_health_score": position_health(),
    }
    return (
        summary.withColumns(_category_formulas())
        .withColumns(ratios)
        .withColumns(derived)
    )


def _with_gap_features(summary: DataFrame) -> DataFrame:
    gap_count = when(
        col("transactions") >= MIN_TRANSACTIONS_FOR_SPREAD, col("transactions") - 1
    )
    span = micros_between("first_transaction", "last_transaction")
    # Centre the sum of squares on the integer part of the mean gap using exact arithmetic. Only the
    # sub-microsecond correction uses floating point, so nearly equal gaps lose no precision.
    int_mean = call_function("div", span, gap_count)
    remainder = span % gap_count
    centred_squares = col("gap_squares") - int_mean.cast(EXACT_MICROS) * (
        span + remainder
    ).cast(EXACT_MICROS)
    squared_deviations = centred_squares.cast("double") - remainder * (
        remainder / gap_count
    )
    gap_stats = {
        "gap_mean": span / gap_count,
        "gap_std": sqrt(squared_deviations / (gap_count - 1)),
    }

    mean, std = col("gap_mean"), col("gap_std")
    regularity = 1 / (1 + try_divide(std, mean))
    return summary.withColumns(gap_stats).withColumns(
        {
            "time_between_transactions_std": zero_if_undefined(std / MICROS_PER_HOUR),
            "regular_activity_score": zero_if_undefined(regularity),
            "transaction_regularity": when(mean == 0, 0.5).otherwise(
                zero_if_undefined(regularity)
            ),
            # Placeholder for an external bot detector's score; the label already penalises it.
            "bot_like_score": lit(0.0),
        }
    )


def _activity_pattern_formulas() -> dict[str, Column]:
    n = col("transactions")
    return {
        "late_night_activity_ratio": col("night_transactions") / n,
        "weekend_activity_ratio": col("weekend_transactions") / n,
        "burst_activity_score": when(
            n > 1, col("busiest_day") / (n / col("active_days"))
        ).otherwise(0.0),
    }


def _derived_formulas() -> dict[str, Column]:
    return {
        "volume_per_transaction": zero_if_undefined(
            try_divide("total_volume", "total_transactions")
        ),
        **{f"{name}_log": log1p(name) for name in LOGGED_FEATURES},
    }
