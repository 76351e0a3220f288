"""Test that collateral health returns the same rows with and without broadcasting its lookup tables."""

from pathlib import Path

from tests.comparison import assert_same_rows
from tests.test_loans import create_ledger_entries, create_dated_df
from walletscore.operators import collateral, ledger

ROWS = [
    *(("a", "deposit", 2, "2024-01-01", token) for token in ("GOLD", "USD", "SPAM")),
    *(("a", "borrow", 10, f"2024-01-0{day}", "USD") for day in (2, 3, 4)),
    ("a", "withdraw", 1e70, "2024-01-04", "GOLD"),
    ("b", "borrow", 1e30, "2024-01-02", "SPAM"),
]
EXPECTED_VALUES = [
    ("a", 202.0, 0.0, 0),
    ("a", 202.0, 10.0, 0),
    ("a", 102.0, 20.0, 0),
    ("a", 2.0, 30.0, 0),
    ("b", 0.0, 0.0, 1),
]


def values(spark):
    quotes_df = create_dated_df(
        spark, "token_prices", [("usd", 1.0, 1), ("gold", 100.0, 1), ("gold", 50.0, 4)]
    )
    health_df = collateral.compute_collateral_health(
        create_ledger_entries(spark, ROWS), quotes_df
    )
    return health_df.select(
        "wallet", "collateral_value", "debt_value", "unpriced_debts"
    )


def test_carried_forward_balances_are_valued_without_checkpointing(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("holdings-*"))
    assert_same_rows(values(spark), EXPECTED_VALUES)
    assert set(checkpoint_dir.glob("holdings-*")) == existing_checkpoints


def test_joins_prices_and_limits_above_broadcast_threshold(
    spark, as_if_large, monkeypatch
):
    for module in (collateral, ledger):
        monkeypatch.setattr(module, "BROADCAST_ROWS", 0)
    assert_same_rows(values(spark), EXPECTED_VALUES)
