"""Test credit ledger accounts against hand-computed cases and a sequential reference replay."""

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, monotonically_increasing_id

from tests.builders import transactions
from tests.comparison import assert_same_rows, collect_by_key, collect_sorted_rows
from walletscore.functions.bands import LENDING_TIERS, assign_band
from walletscore.operators import collateral, history, ledger, loans
from walletscore.queries import credit, inputs, scores
from walletscore.queries.inputs import RUN_TIME
from walletscore.sources.tables import SCHEMAS, read_table, create_small_dataframe
from walletscore.sources.workspace import materialize

NOW = RUN_TIME.replace(tzinfo=None)


def create_ledger_entries(spark, rows):
    """Build ledger entries from (wallet, action, amount, time, token) tuples."""
    feed_rows = [
        (n, wallet, action, str(amount), *rest, RUN_TIME)
        for n, (wallet, action, amount, *rest) in enumerate(rows)
    ]
    return materialize(
        ledger.build_ledger_entries(
            create_small_dataframe(spark, feed_rows, SCHEMAS["lending_txns"])
        ),
        "entries",
    )


def create_dated_df(spark, table_name, rows):
    """Build loan terms or token prices with sequential IDs from rows whose last value is a day in January 2024."""
    indexed_rows = [
        (n, *row[:-1], datetime(2024, 1, row[-1], tzinfo=timezone.utc))
        for n, row in enumerate(rows)
    ]
    return create_small_dataframe(spark, indexed_rows, SCHEMAS[table_name])


def replay_loans(entries_df, terms_df):
    """Yield expected loan outcomes by replaying entries and applying payments to each account's loans in FIFO order."""
    valid_terms = sorted(
        (start, n, wallet, days)
        for n, wallet, days, start in collect_sorted_rows(terms_df)
        if 0 < (days or 0) <= 3650
    )
    loans_by_account = defaultdict(list)
    booked_rows = [
        row for row in collect_sorted_rows(entries_df) if row[-1] == "booked"
    ]
    for tx_id, wallet, kind, token, amount, ts, _ in sorted(
        booked_rows, key=lambda r: (r[5], r[2] != "borrow", r)
    ):
        if kind == "borrow":
            loan = {
                "id": tx_id,
                "at": ts,
                "principal": amount,
                "repay": 0.0,
                "liquidation": 0.0,
                "open": amount,
            }
            loans_by_account[wallet, token].append(
                loan | {"settled": None, "forced": False}
            )
        for loan in (
            loans_by_account[wallet, token] if kind in ("repay", "liquidation") else ()
        ):
            if paid := min(amount, loan["open"]):
                amount, loan["open"], loan[kind] = (
                    amount - paid,
                    loan["open"] - paid,
                    loan[kind] + paid,
                )
                if not loan["settled"]:
                    loan["forced"] |= kind == "liquidation"
                    loan["settled"] = (
                        ts if loan["open"] <= 0.01 * loan["principal"] else None
                    )
    for (wallet, token), account_loans in loans_by_account.items():
        wallet_terms = [
            (start, days)
            for start, _, address, days in valid_terms
            if (address or "").strip().lower() == wallet
        ]
        for tx_id, borrowed_at, *amounts, settled_at, is_liquidated in (
            loan.values() for loan in account_loans
        ):
            due_at = borrowed_at + timedelta(
                days=[
                    30,
                    *(days for start, days in wallet_terms if start <= borrowed_at),
                ][-1]
            )
            if settled_at:
                outcome = "repaid_on_time" if settled_at <= due_at else "repaid_late"
            else:
                outcome = "overdue" if due_at < NOW else "not_yet_due"
            yield tx_id, wallet, token, borrowed_at, due_at, *amounts, settled_at, (
                "liquidated" if is_liquidated else outcome
            )


def test_collateral_health_tracks_balances_and_prices(spark):
    rows = [
        ("a", "repay", 50, "2024-01-01", "USD"),
        ("a", "deposit", 3, "2024-01-02", " Gold"),
        ("a", "borrow", 100, "2024-01-03", "USD"),
        ("a", "borrow", 150, "2024-01-04", "USD"),
        ("a", "borrow", "inf", "2024-01-04", "USD"),
        ("a", "borrow", 70, "pending", "USD"),
        ("a", "deposit", 999, "2024-01-04", "SPAM"),
        ("a", "withdraw", 1, "2024-01-05", "GOLD"),
        ("a", "approve", 1, "2024-01-06", "GOLD"),
        ("a", "liquidateBorrow", 150, "2024-01-07", "USD"),
        ("a", "repayBorrow", 101, "2024-01-08", "USD"),
        ("a", "borrow", 5, "2024-01-09", "RARE"),
        ("a", "repay", 5, "2024-01-10", "RARE"),
    ]
    prices_df = create_dated_df(
        spark, "token_prices", [("usd", 1.0, 1), ("gold", 100.0, 1), ("gold", 25.0, 8)]
    )
    health_df = collateral.compute_collateral_health(
        create_ledger_entries(spark, rows), prices_df
    )
    assert sorted(
        (day.day, *rest) for _, day, *rest in collect_sorted_rows(health_df)
    ) == [
        (1, 0, 0, None, None, "no_debt", 0, 2),
        (2, 300, 0, None, None, "no_debt", 0, 2),
        (3, 300, 100, 3.0, 3.0, "healthy", 0, 2),
        (4, 300, 250, 1.2, 1.2, "at_risk", 0, 2),
        (5, 200, 250, 0.8, 0.8, "undercollateralized", 0, 2),
        (7, 50, 100, 0.5, 0.5, "undercollateralized", 0, 2),
        (8, 50, 0, None, 0.5, "no_debt", 0, 2),
        (9, 50, 0, None, 0.5, "unpriced_debt", 1, 2),
        (10, 50, 0, None, 0.5, "no_debt", 0, 2),
    ]


def test_estimates_implied_price_for_each_non_null_token(spark):
    amounts_by_token = {
        "USD": (10, 100, 1000) * 700 + ("inf", -5),
        "GOLD": (0.5, 2),
        "RARE": (4,),
        None: (3,),
    }
    rows = [
        ("a", "deposit", amount, "1", token)
        for token, amounts in amounts_by_token.items()
        for amount in amounts
    ]
    expected = [("gold", 100.0, 2), ("rare", 25.0, 1), ("usd", 1.0, 2100)]
    assert_same_rows(
        ledger.estimate_implied_prices(create_ledger_entries(spark, rows)), expected
    )


def test_debt_only_ledger_matches_filtered_full_ledger(spark, odd_dir):
    feed_df = read_table(spark, odd_dir, "lending_txns")
    debt_df = ledger.build_ledger_entries(feed_df).where(
        col("kind").isin(*ledger.SIDES[ledger.DEBT])
    )
    assert not debt_df.isEmpty()
    assert_same_rows(ledger.build_ledger_entries(feed_df, ledger.DEBT), debt_df)


def test_counts_prior_transactions_in_dense_and_sparse_hours(spark, as_if_large):
    times = (
        ["2024-01-01 10:00:00"] * 30
        + ["2024-01-01 10:30:00"]
        + ["2024-01-02 08:00:00"] * 2
        + ["2024-01-03"]
    )
    transactions_df = transactions(spark, [("a", "borrow", 1, time) for time in times])
    prior_scores_df = history.scores_before(transactions_df, transactions_df)
    assert collect_sorted_rows(prior_scores_df.select("total_transactions")) == [
        (30,),
        (31,),
        (33,),
    ]


def test_loan_outcomes_match_hand_computed_cases(spark):
    rows = [
        ("exact", "repay", 500, "2024-01-01", "ZUV"),
        ("exact", "borrow", 0.1, "2024-02-01", "ZUV"),
        ("exact", "borrow", 0.2, "2024-02-02", "ZUV"),
        ("exact", "repay", 0.3, "2024-03-03", "ZUV"),
        ("exact", "borrow", 100, "2024-06-01", "ZUV"),
        ("exact", "repay", 100, "2024-06-02", "OTHER"),
        ("exact", "borrow", 100, "2024-12-20", "ZUV"),
        ("seized", "borrow", 100, "2024-02-01", "RARE"),
        ("seized", "liquidateBorrow", 98, "2024-02-02", "RARE"),
        ("seized", "repayBorrow", 2, "2024-02-03", "RARE"),
        ("tokenless", "borrow", 1, "2024-02-01", None),
        ("tokenless", "repay", 1, "2024-02-01", " "),
        ("undated", "borrow", 1, "2024-02-01", "ZUV"),
        ("undated", "repay", 1, "pending", "ZUV"),
        ("undated", "borrow", 1, "0", "ZUV"),
        ("whale", "borrow", 1e21, "2024-02-01", "ZUV"),
        ("whale", "repay", 1e300, "2024-02-02", "ZUV"),
        ("whale", "borrow", 0.5, "2024-02-03", "ZUV"),
        ("whale", "repay", 0.25, "2024-02-04", "ZUV"),
        ("agreed", "borrow", 1, "2024-01-01", "ZUV"),
        ("agreed", "borrow", 1, "2024-01-05", "ZUV"),
        ("agreed", "repay", 2, "2024-01-20", "ZUV"),
    ]
    entries_df = create_ledger_entries(spark, rows)
    terms_df = create_dated_df(
        spark,
        "loan_terms",
        [("agreed", 90, 2), (" Agreed", 7, 2), ("agreed", 604_800, 3)],
    )
    summary = collect_by_key(
        loans.on_time_repayment(
            loans.loan_outcomes(entries_df, terms_df, RUN_TIME, shortfall=0), entries_df
        )
    )
    count_columns = (*loans.LOAN_OUTCOMES, "unbooked_transactions")
    assert {
        wallet: [row[name] for name in count_columns] for wallet, row in summary.items()
    } == {
        "exact": [1, 1, 0, 1, 1, 0],
        "seized": [0, 0, 1, 0, 0, 0],
        "tokenless": [1, 0, 0, 0, 0, 0],
        "undated": [0, 0, 0, 1, 0, 2],
        "whale": [1, 0, 0, 1, 0, 0],
        "agreed": [1, 1, 0, 0, 0, 0],
    }
    assert (
        summary["exact"]["on_time_share"],
        summary["exact"]["mean_days_to_repay"],
    ) == pytest.approx((1 / 3, 30.5))


def test_loan_outcomes_match_reference_replay(spark, odd_dir, as_if_large):
    entries_df = ledger.build_ledger_entries(read_table(spark, odd_dir, "lending_txns"))
    expected = list(replay_loans(entries_df, read_table(spark, odd_dir, "loan_terms")))
    assert {loan[-1] for loan in expected} == set(loans.LOAN_OUTCOMES)
    assert_same_rows(credit.loan_outcomes(spark, odd_dir), expected)


def test_high_volume_account_matches_reference_replay(spark):
    rng = random.Random(4)
    actions = ["borrow"] * 5 + ["repay"] * 4 + ["liquidate"]
    times = [str(60 * rng.randint(1, 600)) for _ in range(900)]
    rows = [("a", rng.choice(actions), rng.randint(1, 9), time, "z") for time in times]
    entries_df = create_ledger_entries(spark, rows)
    terms_df = create_dated_df(spark, "loan_terms", [])
    assert_same_rows(
        loans.loan_outcomes(entries_df, terms_df, RUN_TIME),
        replay_loans(entries_df, terms_df),
    )


def test_losses_aggregate_due_loans_by_tier_at_origination(spark, odd_dir):
    due_loans_df = credit.loan_outcomes(spark, odd_dir).where(col("due_at") < RUN_TIME)
    due_loans_df = materialize(
        due_loans_df.withColumn("request_id", monotonically_increasing_id()), "due"
    )
    requests_df = due_loans_df.withColumnsRenamed(
        {"wallet": "wallet_address", "borrowed_at": "requested_at"}
    )
    prior_scores_df = history.scores_at_request_time(
        inputs.transactions(spark, odd_dir), requests_df
    )
    tiers = dict(
        collect_sorted_rows(
            prior_scores_df.select(
                "request_id", assign_band(col("credit_score"), LENDING_TIERS)
            )
        )
    )
    prices = {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            credit.credit_ledger(spark, odd_dir).select("token", "ts", "price")
        )
    }
    cohorts = defaultdict(list)
    for request_id, loan in collect_by_key(due_loans_df, "request_id").items():
        borrowed_at = loan["borrowed_at"]
        quarter = borrowed_at.date().replace(
            month=borrowed_at.month - (borrowed_at.month - 1) % 3, day=1
        )
        cohorts[tiers[request_id] or "New", quarter].append(
            loan | {"price": prices[loan["token"], borrowed_at]}
        )

    def compute_loss_metrics(cohort):
        amount_columns = ("principal", "liquidated", "outstanding")
        principal, liquidated, overdue = (
            sum(loan[column] * (loan["price"] or 0.0) for loan in cohort)
            for column in amount_columns
        )
        on_time_share = sum(
            loan["outcome"] == "repaid_on_time" for loan in cohort
        ) / len(cohort)
        counts = len(cohort), len({loan["wallet"] for loan in cohort})
        unpriced_count = sum(loan["price"] is None for loan in cohort)
        return (
            *counts,
            on_time_share,
            unpriced_count,
            principal,
            liquidated,
            overdue,
            overdue / principal if principal else None,
        )

    assert_same_rows(
        credit.loan_losses_by_tier(spark, odd_dir),
        [(*key, *compute_loss_metrics(cohort)) for key, cohort in cohorts.items()],
    )


def test_stress_test_is_independent_of_block_size_and_empty_without_prices(
    spark, odd_dir
):
    entries_df = materialize(
        ledger.build_ledger_entries(read_table(spark, odd_dir, "lending_txns")),
        "entries",
    )
    prices_df = read_table(spark, odd_dir, "token_prices")
    tiers_df = scores.lending_tiers(spark, odd_dir)
    blockwise_df = collateral.run_stress_test(
        entries_df, prices_df, tiers_df, RUN_TIME, prices_per_block=60
    )
    assert_same_rows(blockwise_df, credit.price_stress_test(spark, odd_dir))
    assert collateral.run_stress_test(
        entries_df, prices_df.limit(0), tiers_df, RUN_TIME
    ).isEmpty()
