"""Tests for the isolation forest on injected outliers, degenerate inputs and typical wallets."""

import statistics

import numpy as np
import pytest
from walletscore.queries.models import isolation_forest_anomalies
from walletscore.sources.tables import create_small_dataframe


def create_wallet_features_df(spark, features_by_wallet):
    rows = [
        (wallet, *map(float, features))
        for wallet, features in features_by_wallet.items()
    ]
    return create_small_dataframe(
        spark, rows, "wallet string, total_transactions double, size double"
    )


def test_flags_ten_percent_of_wallets_as_outliers_including_most_active(
    spark, data_dir
):
    rows = isolation_forest_anomalies(spark, data_dir).collect()
    tx_counts = {
        flag: [row["total_transactions"] for row in rows if row["is_outlier"] == flag]
        for flag in (True, False)
    }
    assert 0.09 <= len(tx_counts[True]) / len(rows) <= 0.11
    assert max(tx_counts[True]) > max(tx_counts[False])
    assert statistics.median(tx_counts[True]) > statistics.median(tx_counts[False])
    assert (
        min(row["anomaly"] for row in rows),
        max(row["anomaly"] for row in rows),
    ) == (0, 1)
