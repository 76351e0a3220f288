"""Reconstruct loans and their outcomes from credit ledger entries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    least,
    lit,
    stack,
    struct,
    timestamp_micros,
    trunc,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from walletscore.functions.bands import LENDING_TIERS, assign_band
from walletscore.functions.text import normalize
from walletscore.functions.times import (
    MICROS_PER_DAY,
    timestamp_literal,
    micros_between,
    utc_date,
)
from walletscore.operators.history import scores_before
from walletscore.operators.ledger import (
    BOOKED,
    DEBT,
    SIDES,
    UNITS_TYPE,
    running_balances,
    with_price,
)
from walletscore.scale.as_of import as_of_join
from walletscore.scale.skew import salted_join
from walletscore.sources.workspace import COMPACT_CODEC, materialize

LOAN_OUTCOMES = (
    "repaid_on_time",
    "repaid_late",
    "liquidated",
    "overdue",
    "not_yet_due",
)
DEFAULT_TERM_DAYS = 30
# Agreement terms above this limit are seconds mistakenly entered as days.
MAX_TERM_DAYS = 3650

_ACCOUNT_KEYS = ("wallet", "token")


def loan_outcomes(
    entries: DataFrame,
    terms: DataFrame,
    as_of: datetime,
    term_days: int = DEFAULT_TERM_DAYS,
    shortfall: float = 0.01,
) -> DataFrame:
    """Return one row per booked borrow with its ``principal``, repaid and liquidated amounts, and ``outcome``.

    Payments are allocated to a token's open loans in FIFO order. A loan is settled once its outstanding
    fraction is at most ``shortfall``, and is classified as ``liquidated`` if any part was liquidated before
    that. The due date uses the wallet's latest valid agreement in ``terms``, falling back to ``term_days``.
    """
    agreements = terms.where(col("term_days").between(1, MAX_TERM_DAYS)).select(
        normalize("wallet_address").alias("wallet"),
        col("valid_from").alias("since"),
        struct("term_id", "term_days").alias("state"),
    )
    loans = materialize(
        _allocate_payments_fifo(entries, shortfall), "loans", COMPACT_CODEC
    )
    term_micros = (
        coalesce("state.term_days", lit(term_days)).cast("long") * MICROS_PER_DAY
    )
    due_at = timestamp_micros(unix_micros("borrowed_at") + term_micros)
    outcome = (
        when(col("forced"), "liquidated")
        .when(col("settled_at") <= due_at, "repaid_on_time")
        .when(col("settled_at") > due_at, "repaid_late")
        .when(due_at < timestamp_literal(as_of), "overdue")
        .otherwise("not_yet_due")
    )
    return as_of_join(
        loans, agreements, ["wallet"], "borrowed_at", spread_by="tx_id"
    ).select(
        "tx_id",
        *_ACCOUNT_KEYS,
        "borrowed_at",
        due_at.alias("due_at"),
        "principal",
        "repaid",
        "liquidated",
        "outstanding",
        "settled_at",
        outcome.alias("outcome"),
    )


def on_time_repayment(loans: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each wallet's loan counts by outcome and its on-time repayment rate over settled or due loans.

    ``unbooked_transactions`` counts the borrows, repayments and liquidations that the ledger could not
    book, which are therefore excluded from the other metrics.
    """
    unbooked = entries.where(
        col("kind").isin(*SIDES[DEBT]) & (col("status") != BOOKED)
    ).select("wallet")
    outcome = col("outcome")
    days_to_repay = when(
        outcome.startswith("repaid"),
        micros_between("borrowed_at", "settled_at") / MICROS_PER_DAY,
    )
    on_time_share = try_divide(
        count_if(outcome == "repaid_on_time"), count_if(outcome != "not_yet_due")
    )
    return (
        loans.unionByName(unbooked, allowMissingColumns=True)
        .groupBy("wallet")
        .agg(
            count(outcome).alias("loans"),
            *(count_if(outcome == name).alias(name) for name in LOAN_OUTCOMES),
            on_time_share.alias("on_time_share"),
            avg(days_to_repay).alias("mean_days_to_repay"),
            count_if(outcome.isNull()).alias("unbooked_transactions"),
        )
    )


def losses_by_tier(
    loans: DataFrame, transactions: DataFrame, quotes: DataFrame, as_of: datetime
) -> DataFrame:
    """Aggregate the performance of loans due before ``as_of`` by quarter and the borrower's pre-loan tier.

    Borrowers with no prior transactions get the tier ``New``. Amounts are valued at the price at
    origination and exclude ``unpriced_loans``.
    """
    value_cols = {
        "lent_value": "principal",
        "liquidated_value": "liquidated",
        "overdue_value": "outstanding",
    }
    columns = (
        "tx_id",
        *_ACCOUNT_KEYS,
        col("borrowed_at").alias("ts"),
        "outcome",
        *value_cols.values(),
    )
    due_loans = materialize(
        loans.where(col("due_at") < timestamp_literal(as_of)).select(*columns),
        "due-loans",
        COMPACT_CODEC,
    )
    scores = scores_before(transactions, due_loans).select(
        "wallet", "ts", "credit_score"
    )
    priced_loans = materialize(
        with_price(due_loans, quotes, "ts", spread_by="tx_id"),
        "priced-loans",
        COMPACT_CODEC,
    )
    tier = coalesce(assign_band(col("credit_score"), LENDING_TIERS), lit("New"))
    return (
        salted_join(priced_loans, scores, ["wallet", "ts"], spread_by="tx_id")
        .groupBy(tier.alias("tier"), trunc(utc_date("ts"), "quarter").alias("quarter"))
        .agg(
            count("*").alias("loans"),
            count_distinct("wallet").alias("borrowers"),
            avg((col("outcome") == "repaid_on_time").cast("double")).alias(
                "on_time_share"
            ),
            count_if(col("price").isNull()).alias("unpriced_loans"),
            *(
                zeroifnull(F.sum(col(amount) * col("price"))).alias(name)
                for name, amount in value_cols.items()
            ),
        )
        .withColumn("loss_rate", try_divide("overdue_value", "lent_value"))
    )


def _allocate_payments_fifo(entries: DataFrame, shortfall: float) -> DataFrame:
    """Allocate each account's payments to its loans in FIFO order by intersecting cumulative amount intervals."""
    change = col("change")
    is_loan = col("kind") == "borrow"
    low = col("added") - when(is_loan, 0).otherwise(col("balance"))
    high = when(is_loan, low + change).otherwise(least(low - change, "added"))
    debts = running_balances(entries.where(col("kind").isin(*SIDES[DEBT])))
    details = struct("ts", "kind", "tx_id", "amount").alias("label")
    spans = debts.select(
        *_ACCOUNT_KEYS,
        "hour",
        is_loan.alias("is_loan"),
        low.alias("low"),
        high.alias("high"),
        details,
    )
    spans = materialize(
        spans.where(col("low") < col("high")), "debt-spans", COMPACT_CODEC
    )

    loan_units = (col("loan.high") - col("loan.low")).cast("double")
    settlement_threshold = col("loan.high") - (loan_units * shortfall).cast(UNITS_TYPE)
    is_liquidation = col("payment.label.kind") == "liquidation"
    paid_units = col("high") - col("low")
    principal = col("loan.label.amount")

    def to_token_amount(units: Column) -> Column:
        return principal * (zeroifnull(units).cast("double") / loan_units)

    return (
        spans.where("is_loan")
        .select(*_ACCOUNT_KEYS, _span_struct().alias("loan"))
        .unionByName(_find_overlaps_by_hour(spans), allowMissingColumns=True)
        .groupBy(*_ACCOUNT_KEYS, "loan")
        .agg(
            to_token_amount(F.sum(when(~is_liquidation, paid_units))).alias("repaid"),
            to_token_amount(F.sum(when(is_liquidation, paid_units))).alias(
                "liquidated"
            ),
            to_token_amount(
                col("loan.high") - greatest(F.max("high"), "loan.low")
            ).alias("outstanding"),
            F.min(
                when(col("high") >= settlement_threshold, col("payment.label.ts"))
            ).alias("settled_at"),
            bool_or(is_liquidation & (col("low") < settlement_threshold)).alias(
                "forced"
            ),
        )
        .select(
            "*",
            "loan.label.tx_id",
            col("loan.label.ts").alias("borrowed_at"),
            principal.alias("principal"),
        )
        .drop("loan")
    )


def _find_overlaps_by_hour(spans: DataFrame) -> DataFrame:
    """Find all span overlaps, matching hourly buckets first so each sort covers at most two hours of entries."""
    hourly_spans = spans.groupBy(
        *_ACCOUNT_KEYS, "is_loan", col("hour").alias("label")
    ).agg(F.min("low").alias("low"), F.max("high").alias("high"))
    stacked_hours = stack(
        lit(2), lit(True), "loan.label", lit(False), "payment.label"
    ).alias("is_loan", "hour")
    hourly_overlaps = _find_overlaps(hourly_spans, _ACCOUNT_KEYS).select(
        *_ACCOUNT_KEYS, struct("low", "high").alias("stretch"), stacked_hours
    )
    is_overlapping = (col("low") < col("stretch.high")) & (
        col("high") > col("stretch.low")
    )
    candidate_spans = spans.join(
        hourly_overlaps, [*_ACCOUNT_KEYS, "is_loan", "hour"]
    ).where(is_overlapping)
    return _find_overlaps(candidate_spans, [*_ACCOUNT_KEYS, "stretch"]).drop("stretch")


def _find_overlaps(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``low`` and ``high`` bounds of each ``loan`` and ``payment`` overlap, using a single sort."""
    is_loan = col("is_loan")
    low = greatest("loan.low", "payment.low")
    window = Window.partitionBy(*keys).orderBy(desc("high"))
    covering_spans = {
        "loan": F.min(when(is_loan, _span_struct())),
        "payment": F.min(when(~is_loan, _span_struct())),
    }
    # When a loan and a payment share an upper bound, keep only the loan row to avoid double counting.
    should_keep = is_loan | (col("loan.high") != col("high"))
    return (
        spans.withColumns(
            {name: nearest.over(window) for name, nearest in covering_spans.items()}
        )
        .where(should_keep & col("payment").isNotNull() & (low < col("high")))
        .select(*keys, "loan", "payment", low.alias("low"), "high")
    )


def _span_struct() -> Column:
    return struct("high", "low", "label")
