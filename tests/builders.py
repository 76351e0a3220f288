"""Helpers for building small test DataFrames and inspecting query plans."""

from __future__ import annotations

import contextlib
import io
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from walletscore.operators.cleaning import clean_transactions
from walletscore.queries.inputs import RUN_TIME
from walletscore.sources.tables import create_small_dataframe


def transactions(
    spark: SparkSession, rows: Iterable[Sequence], **options: object
) -> DataFrame:
    """Build cleaned transactions from ``(user, action, amount, timestamp[, token])`` rows with sequential ``tx_id``."""
    raw_rows = [
        (
            tx_id,
            user,
            action,
            None if amount is None else str(amount),
            timestamp,
            token[0] if token else "ZUV",
        )
        for tx_id, (user, action, amount, timestamp, *token) in enumerate(rows)
    ]
    schema = "tx_id long, user string, action string, amount string, timestamp string, token string"
    return clean_transactions(
        create_small_dataframe(spark, raw_rows, schema), RUN_TIME, **options
    )


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().split("== Initial Plan ==")[0]
