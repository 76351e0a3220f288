"""Queries over the credit ledger: prices, collateral, loans and losses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from walletscore.operators import collateral, ledger, loans
from walletscore.operators.loans import DEFAULT_TERM_DAYS
from walletscore.operators.scoring import assign_lending_tiers
from walletscore.queries import inputs
from walletscore.queries.inputs import RUN_TIME
from walletscore.sources.tables import read_table
from walletscore.sources.workspace import COMPACT_CODEC, materialize


def credit_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one classified entry per credit transaction at its as-of price, or the reason it cannot be booked."""
    return ledger.with_entry_values(
        _load_ledger_entries(spark, data_dir), _read_quotes(spark, data_dir)
    )


def implied_token_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each token's price from its typical transaction amounts, in units of the most used token."""
    return ledger.estimate_implied_prices(
        ledger.build_ledger_entries(read_table(spark, data_dir, "lending_txns"))
    )


def collateral_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily collateral coverage of each wallet's debt at closing prices."""
    return collateral.compute_collateral_health(
        _load_ledger_entries(spark, data_dir), _read_quotes(spark, data_dir)
    )


def price_stress_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each historical week's price moves to current positions and sum the uncovered debt per tier."""
    tiers = assign_lending_tiers(inputs.scores(spark, data_dir))
    return collateral.run_stress_test(
        _load_ledger_entries(spark, data_dir),
        _read_quotes(spark, data_dir),
        tiers,
        RUN_TIME,
    )


def loan_outcomes(
    spark: SparkSession, data_dir: str, term_days: int = DEFAULT_TERM_DAYS
) -> DataFrame:
    """Match repayments and liquidations to loans in FIFO order, and report when and how each loan closed."""
    return _compute_loan_outcomes(
        _load_ledger_entries(spark, data_dir, ledger.DEBT), data_dir, term_days
    )


def on_time_repayment(
    spark: SparkSession, data_dir: str, term_days: int = DEFAULT_TERM_DAYS
) -> DataFrame:
    """Compute each borrower's on-time repayment rate, using ``term_days`` for loans with no agreed term."""
    entries = _load_ledger_entries(spark, data_dir, ledger.DEBT)
    return loans.on_time_repayment(
        _compute_loan_outcomes(entries, data_dir, term_days), entries
    )


def loan_losses_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the performance of matured loans by quarter and by the borrower's lending tier at origination."""
    transactions = inputs.transactions(spark, data_dir)
    return loans.losses_by_tier(
        loan_outcomes(spark, data_dir),
        transactions,
        _read_quotes(spark, data_dir),
        RUN_TIME,
    )


def _load_ledger_entries(
    spark: SparkSession, data_dir: str, side: str | None = None
) -> DataFrame:
    return materialize(
        ledger.build_ledger_entries(read_table(spark, data_dir, "lending_txns"), side),
        "ledger-entries",
        COMPACT_CODEC,
    )


def _read_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "token_prices")


def _compute_loan_outcomes(
    entries: DataFrame, data_dir: str, term_days: int
) -> DataFrame:
    return loans.loan_outcomes(
        entries,
        read_table(entries.sparkSession, data_dir, "loan_terms"),
        RUN_TIME,
        term_days,
    )
