"""Helpers for comparing DataFrames as multisets of rows, with floating-point tolerance."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from walletscore.sources.tables import SCHEMAS

# Amount statistics are rounded to six decimal places, and engines may break rounding ties differently.
ABSOLUTE_TOLERANCE = 1.5e-6
RELATIVE_TOLERANCE = 1e-9


def collect_sorted_rows(table: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples in canonical order, with timestamps as naive UTC datetimes."""
    if isinstance(table, DataFrame):
        table = zip(
            *(column.to_pylist() for column in table.toArrow().columns), strict=True
        )
    normalized = (
        tuple(v.replace(tzinfo=None) if isinstance(v, datetime) else v for v in row)
        for row in table
    )
    return sorted(normalized, key=_sort_key)


def collect_by_key(df: DataFrame, key: str = "wallet") -> dict:
    """Return the rows as dictionaries keyed by a unique column."""
    rows = [dict(zip(df.columns, row, strict=True)) for row in collect_sorted_rows(df)]
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both tables contain the same rows, ignoring order."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        diffs = [
            (i, a, b)
            for i, (a, b) in enumerate(zip(row, expected_row, strict=True))
            if not _is_close(a, b)
        ]
        assert not diffs, f"(column, got, expected) {diffs} in {row}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame's columns and rows match DuckDB's result for ``sql`` on the same inputs."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        expected = connection.sql(sql)
        assert actual.columns == list(expected.columns)
        assert_same_rows(actual, expected.fetchall())


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float | int):
        return math.isclose(
            a, b, rel_tol=RELATIVE_TOLERANCE, abs_tol=ABSOLUTE_TOLERANCE
        )
    return a == b


def _sort_key(row: tuple) -> tuple:
    # Sort by floats last so that floating-point error cannot misalign the rows being compared.
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]
