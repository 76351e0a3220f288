"""Property-based tests of parsing and time features against pure Python. Each example is a whole table."""

import re
import statistics
from collections import Counter
from datetime import datetime, timedelta, timezone
from itertools import pairwise

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from tests.builders import transactions
from tests.comparison import collect_by_key, collect_sorted_rows
from walletscore.functions.parsing import parse_amount, parse_time
from walletscore.functions.text import WHITE_SPACE, normalize, strip
from walletscore.operators.features import wallet_features
from walletscore.sources.tables import create_small_dataframe

EPOCH = datetime(1970, 1, 1)

property_test_settings = settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)


def text_table_strategy(*parts):
    """Return a strategy for lists of strings, each joining one choice per part with optional whitespace padding."""
    padding = st.sampled_from(["", "", "", *WHITE_SPACE[::4]])
    return st.lists(
        st.tuples(padding, *map(st.sampled_from, parts), padding).map("".join),
        min_size=150,
        max_size=150,
    )


def apply(spark, column_fn, values):
    df = create_small_dataframe(spark, zip(set(values)), "text string")
    return dict(collect_sorted_rows(df.select("text", column_fn(strip("text")))))


def reference_parse_amount(text):
    try:
        return (
            float(text)
            if text.strip().isascii() and not re.search("_|nan", text.lower())
            else None
        )
    except ValueError:
        return None


def reference_parse_time(text):
    try:
        ts = datetime.fromisoformat(text.strip())
    except ValueError:
        return None
    return ts.astimezone(timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


@property_test_settings
@given(
    text_table_strategy(
        ["", "~", "0X", "É", "İ"],
        ["", " ", "ß", "ΟΔΟΣ", "🎁"],
        ["", "à", "ą", "~", "\x7f"],
    )
)
def test_normalize_matches_reference(spark, values):
    assert apply(spark, normalize, values) == {
        text: text.strip().lower() for text in values
    }


@property_test_settings
@given(
    text_table_strategy(
        ["", "+", "-"],
        ["1", "", "007", "9" * 30, "Inf", "NaN", "1_0"],
        ["", ".", ".25"],
        ["", "e3", "E-400", "f"],
    )
)
def test_parse_amount_matches_reference(spark, values):
    assert apply(spark, parse_amount, values) == {
        text: reference_parse_amount(text) for text in values
    }


@property_test_settings
@given(
    text_table_strategy(
        [
            "2024-02-29",
            "2023-02-29",
            "1900-02-29",
            "1582-10-10",
            "2023-13-01",
            "0000-01-01",
        ],
        ["T00:00:00", " 23:59:59", "T12:60:00"],
        ["", ".5", ".9999999"],
        ["", "Z", "+05:45", "-00:30", "-23:59", "+24:00"],
    )
)
def test_parse_time_matches_reference(spark, values):
    assert apply(spark, parse_time, values) == {
        text: reference_parse_time(text) for text in values
    }


# Gaps between transactions that fall on, just before and just after hour and day boundaries.
GAP_MICROS = st.sampled_from(
    [0, 1, 3_599_999_999, 3_600_000_000, 86_399_999_999, 86_400_000_000, 10**13 + 7]
)


@property_test_settings
@given(
    st.lists(st.lists(GAP_MICROS, min_size=3, max_size=12), min_size=25, max_size=25)
)
def test_time_features_match_reference(spark, gaps_by_wallet):
    timestamps_by_wallet = {
        str(wallet): [
            EPOCH + timedelta(days=-2, microseconds=sum(wallet_gaps[:i]))
            for i in range(len(wallet_gaps))
        ]
        for wallet, wallet_gaps in enumerate(gaps_by_wallet)
    }
    rows = [
        (wallet, "deposit", 1, ts.isoformat())
        for wallet in timestamps_by_wallet
        for ts in reversed(timestamps_by_wallet[wallet])
    ]
    for wallet, actual in collect_by_key(
        wallet_features(transactions(spark, rows))
    ).items():
        timestamps = timestamps_by_wallet[wallet]
        gaps = [
            (later - earlier) // timedelta(microseconds=1)
            for earlier, later in pairwise(timestamps)
        ]
        daily_counts = Counter(ts.date() for ts in timestamps).values()
        expected = {
            "account_age_days": (timestamps[-1] - timestamps[0]).days,
            "time_between_transactions_std": statistics.stdev(gaps) / 3.6e9,
            "burst_activity_score": max(daily_counts) / statistics.fmean(daily_counts),
            "late_night_activity_ratio": statistics.fmean(
                ts.hour <= 6 for ts in timestamps
            ),
            "weekend_activity_ratio": statistics.fmean(
                ts.weekday() >= 5 for ts in timestamps
            ),
        }
        assert {name: actual[name] for name in expected} == pytest.approx(
            expected, rel=1e-12, abs=0
        )
