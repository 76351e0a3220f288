"""Test parsing of malformed values and source field resolution. The malformed values are synthetic."""

import math
from datetime import date, datetime

import pytest

from tests.builders import get_final_plan, transactions
from tests.comparison import assert_matches_sql, collect_by_key, collect_sorted_rows
from walletscore.functions.text import WHITE_SPACE
from walletscore.operators.cleaning import clean_transactions
from walletscore.operators.custom_rules import apply_action_rules
from walletscore.queries import inputs
from walletscore.queries.inputs import RUN_TIME
from walletscore.queries.sql import build_sql
from walletscore.sources.fields import resolve_roles
from walletscore.sources.tables import read_table, create_small_dataframe

DEFAULT_TIME = datetime(2025, 1, 1)


def collect_cleaned_column(spark, rows, column):
    return [
        row[column]
        for _, row in sorted(collect_by_key(transactions(spark, rows), "tx_id").items())
    ]


def test_lowercases_and_trims_wallets_and_drops_only_nulls(spark):
    wallets = {
        "\t0xAB \n": "0xab",
        "": "",
        f"{WHITE_SPACE}É x{WHITE_SPACE}": "é x",
        "à": "à",
        "\u200ba": "\u200ba",
    }
    rows = [(wallet, "deposit", 1, "0") for wallet in (*wallets, None)]
    assert collect_cleaned_column(spark, rows, "wallet") == list(wallets.values())


def test_parses_amounts_and_defaults_invalid_to_zero(spark):
    valid = {
        "1e3": 1000,
        "-5": -5,
        "5.": 5,
        "+.5": 0.5,
        "\u30007 ": 7,
        "inf": math.inf,
        "-INFINITY": -math.inf,
    }
    invalid = dict.fromkeys(
        [None, "", "abc", "1,000", "NaN", "1d", "0x1p3", ".", "1e", "1 2", "٣", "1_0"],
        0,
    )
    amounts = valid | invalid
    assert collect_cleaned_column(
        spark, [("a", "deposit", text, "0") for text in amounts], "amount"
    ) == list(amounts.values())


def test_parses_timestamps_and_uses_default_for_invalid(spark):
    valid = {
        "2023-01-15T10:30:00+02:00": datetime(2023, 1, 15, 8, 30),
        "2023-01-15 10:30:00.5-20:15": datetime(2023, 1, 16, 6, 45, 0, 500_000),
        "2023-09-24 03:00:00": datetime(2023, 9, 24, 3),
        "2023-01-15T10:30:00.123456789012Z": datetime(2023, 1, 15, 10, 30, 0, 123_456),
        " 2024-02-29\r\n": datetime(2024, 2, 29),
        "86400": datetime(1970, 1, 2),
        "2023": datetime(1970, 1, 1, 0, 33, 43),
    }
    invalid = [
        None,
        "soon",
        "2023-02-30",
        "2023-1-5",
        "2023-01-15T10:30Z",
        "2023-01-15T23:59:60Z",
        "-1",
        "1" * 11,
    ]
    timestamps = valid | dict.fromkeys(invalid, DEFAULT_TIME)
    assert collect_cleaned_column(
        spark, [("a", "deposit", 1, text) for text in timestamps], "ts"
    ) == list(timestamps.values())


def test_calendar_fields_use_utc_including_pre_epoch(spark):
    rows = [
        ("a", "deposit", 1, "2023-01-16T01:30:00+02:00"),
        ("b", "deposit", 1, "1969-12-31T23:59:59.999999Z"),
    ]
    calendar_df = transactions(spark, rows).select(
        "wallet", "date", "hour", "day_of_week"
    )
    assert collect_sorted_rows(calendar_df) == [
        ("a", date(2023, 1, 15), 23, 6),
        ("b", date(1969, 12, 31), 23, 2),
    ]


def test_assigns_first_matching_action_category(spark):
    actions = {
        " Supply ": "deposit",
        "lendingPoolBorrow": "deposit",
        "repayBorrow": "borrow",
        "liquidateBorrow": "borrow",
        "Repayment": "repay",
        "RedeemUnderlying": "withdraw",
        "LiquidationCall": "liquidation",
        "flashSwap": "flashloan",
        "swap": "other",
        None: "other",
    }
    assert collect_cleaned_column(
        spark, [("a", action, 1, "0") for action in actions], "action_category"
    ) == list(actions.values())


@pytest.mark.parametrize(
    ("names", "expected"),
    [
        (
            "userWallet txType amountUSD blockTimestamp",
            ["userWallet", "txType", "amountUSD", "blockTimestamp"],
        ),
        ("actionData ACTION", [None, "ACTION", None, None]),
        (
            "walletKind toUser function netAmount feeAmount",
            ["toUser", "function", "netAmount", None],
        ),
        ("userAction accountType", ["userAction", "accountType", None, None]),
    ],
)
def test_resolves_roles_to_fields_in_priority_order(names, expected):
    assert list(resolve_roles(names.split()).values()) == expected


def test_field_override_takes_precedence_and_must_exist():
    assert (
        resolve_roles(["user_fee", "wallet"], {"amount": "user_fee"})["user"]
        == "wallet"
    )
    with pytest.raises(ValueError, match="sender"):
        resolve_roles(["user"], {"user": "sender"})


def test_missing_fields_use_defaults_and_log_warning(spark, caplog):
    cleaned_df = clean_transactions(
        create_small_dataframe(spark, [("x", "yesterday")], "memo string, date string"),
        RUN_TIME,
    )
    result_df = cleaned_df.select(
        "wallet", "action", "amount", "ts", "memo", "source_date"
    )
    assert collect_sorted_rows(result_df) == [
        ("unknown", "unknown", 1.0, DEFAULT_TIME, "x", "yesterday")
    ]
    assert "No user field" in caplog.text


@pytest.mark.parametrize(
    "time", ["86400", "timestamp'1970-01-02 00:00:00Z'", "timestamp_ntz'1970-01-02'"]
)
def test_handles_typed_and_nested_fields(spark, time):
    raw_df = spark.sql(
        f"SELECT named_struct('account', 7) AS owner, 2.5 AS amount, {time} AS timestamp"
    )
    assert collect_sorted_rows(
        clean_transactions(raw_df).select("wallet", "amount", "ts")
    ) == [("7", 2.5, datetime(1970, 1, 2))]


def test_cleaning_uses_no_shuffles_or_python_udfs(spark, odd_dir):
    plan = get_final_plan(inputs.transactions(spark, odd_dir).drop("ts", "date"))
    assert "Exchange" not in plan and "Python" not in plan


def test_rules_above_inline_limit_match_sql_reference(spark, odd_dir, as_if_large):
    rules_df = read_table(spark, odd_dir, "action_rules")
    categorized_df = apply_action_rules(
        inputs.chain_events(spark, odd_dir), rules_df, max_inline_rules=1
    )
    assert_matches_sql(categorized_df, build_sql("custom_action_categories"), odd_dir)


def test_category_defaults_to_other_without_rules(spark, odd_dir):
    empty_rules_df = read_table(spark, odd_dir, "action_rules").limit(0)
    categorized_df = apply_action_rules(
        inputs.chain_events(spark, odd_dir), empty_rules_df
    )
    assert collect_sorted_rows(
        categorized_df.select("rule_id", "category").distinct()
    ) == [(None, "other")]
