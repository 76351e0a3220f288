"""MEV detection finds injected patterns and ignores similar benign activity. All wallets are synthetic."""

from pyspark.sql.functions import col, expr, lit

from tests.builders import transactions
from tests.comparison import collect_by_key
from walletscore.operators import mev
from walletscore.queries.inputs import RUN_TIME
from walletscore.queries.wallets import mev_wallet_detection


def detect(spark, main_rows, chain_rows=()):
    main_df = transactions(spark, main_rows)
    events_df = transactions(spark, chain_rows).withColumns(
        {
            "event_id": col("tx_id"),
            "network": lit("north"),
            "tx_hash": expr("string(tx_id div 2)"),
        }
    )
    duplicated_df = main_df.unionByName(main_df)
    detections = collect_by_key(
        mev.detect_mev_wallets(
            mev.build_ordered_calls(duplicated_df, events_df, RUN_TIME)
        )
    )
    return {
        wallet: (*(row[pattern] for pattern in mev.PATTERNS), row["is_suspect"])
        for wallet, row in detections.items()
    }


def test_detects_mev_patterns_without_false_positives(spark):
    main_rows = [
        *[
            ("raider", action, 9, str(second))
            for second in (1, 2, 3)
            for action in ("flashLoan", "liquidate")
        ],
        *[
            (wallet, "swap", 9, "10")
            for wallet in ("sandwicher", "victim", "sandwicher")
        ],
        *[
            (wallet, "swap", 9, str(20 + offset))
            for offset, wallet in enumerate(("slow", "victim", "slow"))
        ],
        *[
            (wallet, "swap", 9, "pending")
            for wallet in ("undated", "victim", "undated")
        ],
        *[("undated", action, 9, None) for action in ("borrow", "repay")],
        *[
            ("hedger", action, 9, "30", token)
            for action, token in (("borrow", "ZUV"), ("repay", "QEL"))
        ],
        *[
            ("gateway", "flashLoan" if second % 10 == 0 else "deposit", 9, str(second))
            for second in range(100, 140)
        ],
    ]
    chain_rows = [
        ("flipper", action, 9, "50")
        for action in ("deposit", "withdraw", "borrow", "approve", "repay")
    ]
    assert detect(spark, main_rows, chain_rows) == {
        "raider": (3, 3, 0, 0, True),
        "sandwicher": (0, 0, 0, 1, False),
        "gateway": (4, 0, 0, 0, False),
        "flipper": (0, 0, 1, 0, False),
    }


def test_classifies_calls_by_effect_and_detects_sandwiches_only_in_same_token_trades(
    spark,
):
    main_rows = [
        *[("looper", action, 9, "1") for action in ("borrow", "repayBorrow")],
        *[("raider", action, 9, "2") for action in ("flashLoan", "liquidateBorrow")],
        ("patient", "swap", 9, "3"),
        ("bystander", "swap", 9, "3", "QEL"),
        ("victim", "swap", 9, "3"),
        ("bystander", "approve", 9, "3"),
        ("patient", "swap", 9, "3"),
        *[(wallet, "approve", 9, "4") for wallet in ("approver", "victim", "approver")],
    ]
    assert detect(spark, main_rows) == {
        "looper": (0, 0, 1, 0, False),
        "raider": (1, 1, 0, 0, False),
        "patient": (0, 0, 0, 1, False),
    }


def test_counts_each_sandwich_once_when_many_trades_share_a_timestamp(spark):
    rows = [
        (f"victim{i}" if i % 2 else "attacker", "swap", 1, "7") for i in range(10_001)
    ]
    assert detect(spark, rows)["attacker"][3] == 5_000


def test_mev_share_is_in_unit_interval_on_edge_case_data(spark, odd_dir):
    detections = collect_by_key(mev_wallet_detection(spark, odd_dir))
    assert detections and all(0 < row["mev_share"] <= 1 for row in detections.values())
