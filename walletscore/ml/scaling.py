"""Feature selection and robust scaling by median and interquartile range (IQR).

MLlib's ``RobustScaler`` is unsuitable here because it zeroes out features with an IQR of 0, which
includes all sparse features, such as liquidations.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    nanvl,
    percentile_approx,
    posexplode,
    struct,
    transform,
    when,
)
from pyspark.sql.types import FractionalType, NumericType, StructField

from walletscore.functions.numeric import clip, is_infinite, zero_if_undefined
from walletscore.scale.quantiles import exact_quantiles
from walletscore.sources.tables import create_small_dataframe

QUARTILES = (0.25, 0.5, 0.75)
MIN_SPREAD = 1e-12
ZERO_TOLERANCE = 1e-9

# The relative rank error of percentile_approx is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 5_000

_SCALER_SCHEMA = "position int, feature string, wallets bigint, q25 double, median double, q75 double, scale double"


def profile_features(features: DataFrame) -> DataFrame:
    """Profile all features in a single pass, returning one row per feature.

    A feature is ``selected`` if it is numeric, has no infinite values and is present for more than half the wallets.
    """

    def build_profile(field: StructField) -> Column:
        value = col(field.name)
        is_fractional = isinstance(field.dataType, FractionalType)
        return struct(
            lit(field.name).alias("feature"),
            lit(isinstance(field.dataType, NumericType)).alias("is_numeric"),
            count("*").alias("total_wallets"),
            count(nanvl(value, lit(None)) if is_fractional else value).alias(
                "present_wallets"
            ),
            (
                count_if(is_infinite(value)) if is_fractional else lit(0).cast("long")
            ).alias("infinite_wallets"),
        )

    profiles = array(
        *(build_profile(field) for field in features.schema if field.name != "wallet")
    )
    mostly_present = 2 * col("present_wallets") > col("total_wallets")
    return (
        features.agg(profiles.alias("profiles"))
        .select(inline("profiles"))
        .withColumn(
            "selected",
            col("is_numeric") & (col("infinite_wallets") == 0) & mostly_present,
        )
    )


class Quartiles(NamedTuple):
    """The quartiles of one feature."""

    q25: float
    median: float
    q75: float

    @property
    def scale(self) -> float:
        """The IQR, or 1 if it is near zero, so that sparse features are centred but not scaled."""
        iqr = self.q75 - self.q25
        return iqr if iqr >= MIN_SPREAD else 1.0


@dataclass(frozen=True)
class FeatureScaler:
    """A fitted scaler holding the selected features' quartiles, in model input order, and the training wallet count."""

    quartiles: Mapping[str, Quartiles]
    wallets: int

    @classmethod
    def fit(cls, features: DataFrame, exact: bool = True) -> FeatureScaler:
        """Select features and compute their quartiles, treating nulls as 0. Materialise ``features`` first.

        Exact quartiles take two or three passes; approximate quartiles take one, using a sketch per feature.
        """
        profiles = profile_features(features).collect()
        feature_names = [row["feature"] for row in profiles if row["selected"]]
        num_wallets = profiles[0]["total_wallets"]
        imputed = features.select(*feature_names).fillna(0)
        quartiles = (
            exact_quantiles(imputed, feature_names, QUARTILES, num_wallets)
            if exact
            else _approx_quartiles(imputed, feature_names)
        )
        return cls(
            {name: Quartiles(*quartiles[name]) for name in feature_names}, num_wallets
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureScaler:
        """Load a scaler written by ``save``."""
        rows = sorted(spark.read.schema(_SCALER_SCHEMA).parquet(path).collect())
        quartiles = {
            row["feature"]: Quartiles(row["q25"], row["median"], row["q75"])
            for row in rows
        }
        return cls(quartiles, rows[0]["wallets"] if rows else 0)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the feature names and statistics as Parquet. ``path`` must not already exist."""
        self.to_table(spark).coalesce(1).write.parquet(path)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature, with its statistics and its ``position`` in the model input."""
        rows = [
            (position, name, self.wallets, *q, q.scale)
            for position, (name, q) in enumerate(self.quartiles.items())
        ]
        return create_small_dataframe(spark, rows, _SCALER_SCHEMA)

    def scaled(self) -> Column:
        """Return the scaled features as an array column. Only infinities are clipped, to the finite double range."""
        values = array(*self.quartiles).cast("array<double>")
        medians = lit([q.median for q in self.quartiles.values()]).cast("array<double>")
        scales = lit([q.scale for q in self.quartiles.values()]).cast("array<double>")
        scaled_values = transform(
            values, lambda value, i: (zero_if_undefined(value) - medians[i]) / scales[i]
        )
        return transform(
            scaled_values,
            lambda value: clip(
                _zero_if_negligible(value), -sys.float_info.max, sys.float_info.max
            ),
        )

    def scaled_rows(self, features: DataFrame) -> DataFrame:
        """Return each ``scaled_value`` in long format, with one row per wallet and selected feature."""
        feature_names = lit(list(self.quartiles)).cast("array<string>")
        exploded = features.select(
            "wallet", posexplode(self.scaled()).alias("position", "scaled_value")
        )
        return exploded.select(
            "wallet", feature_names[col("position")].alias("feature"), "scaled_value"
        )


def compute_feature_drift(
    spark: SparkSession, old_scaler: FeatureScaler, new_scaler: FeatureScaler
) -> DataFrame:
    """Compute each feature's median shift and scale ratio between two scalers, relative to the old scale."""

    def get_prefixed_stats(scaler: FeatureScaler, prefix: str) -> DataFrame:
        statistics = scaler.to_table(spark).select("feature", "median", "scale")
        return statistics.toDF("feature", f"{prefix}_median", f"{prefix}_scale")

    median_shift = (col("new_median") - col("old_median")) / col("old_scale")
    joined = get_prefixed_stats(old_scaler, "old").join(
        get_prefixed_stats(new_scaler, "new"), "feature", "full"
    )
    return joined.withColumns(
        {
            "median_shift": _zero_if_negligible(median_shift),
            "scale_ratio": col("new_scale") / col("old_scale"),
        }
    )


def _zero_if_negligible(value: Column) -> Column:
    return when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)


def _approx_quartiles(
    features: DataFrame, feature_names: Sequence[str]
) -> dict[str, list[float]]:
    if not feature_names:
        return {}
    unpivoted = features.select(
        *(col(name).cast("double") for name in feature_names)
    ).unpivot([], None, "feature", "value")
    return dict(
        unpivoted.groupBy("feature")
        .agg(percentile_approx("value", QUARTILES, SKETCH_ACCURACY))
        .collect()
    )
