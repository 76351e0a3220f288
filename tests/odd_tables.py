"""Small input tables covering edge cases and malformed data. All wallets and values are synthetic."""

from __future__ import annotations

import json
import math
import random
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT = pa.string()
_LONG = pa.int64()
_TIME = pa.timestamp("us", "UTC")
_PAYLOAD_TYPE = pa.struct(
    {"amount": pa.float64(), "token": _TEXT, "on_behalf_of": _TEXT}
)
ARROW_SCHEMAS = {
    "lending_txns": {
        "tx_id": _LONG,
        **dict.fromkeys(
            ("user_wallet", "tx_action", "amount", "tx_timestamp", "token"), _TEXT
        ),
        "received_at": _TIME,
    },
    "json_exports": {
        "file_id": _LONG,
        "file_name": _TEXT,
        "received_at": _TIME,
        "json_text": _TEXT,
    },
    "loan_terms": {
        "term_id": _LONG,
        "wallet_address": _TEXT,
        "term_days": pa.int32(),
        "valid_from": _TIME,
    },
    "token_prices": {
        "quote_id": _LONG,
        "token": _TEXT,
        "price": pa.float64(),
        "quoted_at": _TIME,
    },
    "chain_events": {
        "event_id": _LONG,
        **dict.fromkeys(
            ("network", "protocol", "tx_hash", "account_address", "method_name"), _TEXT
        ),
        "block_timestamp": _LONG,
        "payload": _PAYLOAD_TYPE,
        "tags": pa.list_(_TEXT),
    },
    "score_requests": {
        "request_id": _LONG,
        "wallet_address": _TEXT,
        "lender": _TEXT,
        "requested_at": _TIME,
    },
    "wallet_ratings": {
        "rating_id": _LONG,
        "wallet_address": _TEXT,
        "rating": pa.float64(),
        "rated_at": _TIME,
    },
    "action_rules": {
        "rule_id": _LONG,
        "rule_order": pa.int32(),
        **dict.fromkeys(("protocol", "match_text", "category"), _TEXT),
    },
}

GATEWAY_WALLET = "0xgateway"
WALLETS = [f"0x{i:04x}" for i in range(40)]
EDGE_CASE_WALLETS = [
    None,
    "",
    " \t",
    "\u00a00X0001\u3000",
    "ÉLAN.vault",
    'a,"b"\r\nc\\',
    "#null",
    "～",
    "\U0001f381",
]
ACTIONS = [
    "deposit",
    " Borrow",
    "repay",
    "REPAY",
    "redeem",
    "LiquidationCall",
    "flashLoan",
    "repayBorrow",
    "swap",
]
EDGE_CASE_ACTIONS = [None, "", "兑换", "x" * 3000 + "supply", "flashLiquidation"]
EDGE_CASE_AMOUNTS = [
    None,
    "",
    "NaN",
    "n/a",
    "1,250.00",
    "12d",
    "0x1F",
    "-0",
    "0",
    "-1",
    "5.",
    ".5",
    "+1E3",
    " 7\n",
    "٣",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    " ",
    "pending",
    "0",
    "1700000000",
    "1700000000000",
    "2023-02-30T10:00:00Z",
    "2023-06-01T24:00:00Z",
    "2023-12-31T23:30:00-05:30",
    "2024-04-07 02:50:00",
    "2024-02-29",
    "2023-05-09T18:02:41.1234567Z",
    "1500-01-01T00:00:00Z",
]
TOKENS = ["ZUV", "ZUV", "zuv ", "QEL", "Ærv", "", None]

# Deliberately malformed or unusual documents, each paired with its expected status.
UPLOAD_DOCUMENTS = [
    (None, "blank"),
    (" \r\n\t", "blank"),
    ("\u00a0", "malformed"),
    ('[{"user": "a"}] and more', "malformed"),
    ('{"user": "a"}\n{"user": "b"}', "malformed"),
    ('[{"user": "a"}, {"user": "b', "malformed"),
    ("[{'user': 'a'}]", "malformed"),
    ('[{"amount": NaN}]', "malformed"),
    ('[{"amount": 01}]', "malformed"),
    ("42", "unsupported"),
    ('[{"user": "a"}, null]', "unsupported"),
    ("[]", "array"),
    (
        '[{}, {"user": "A", "user": "B", "amount": 1.50e1, "timestamp": 86400, "token": true}]',
        "array",
    ),
    (
        '[{"user": "\\u00c9\\ud83c\\udf81 ", "action": {"user": "inner"}}, {"user": ["x"], "User": "y"}]',
        "array",
    ),
    ('[{"sender": "a", "note": "}],\\n\\\\"}]', "array"),
    (
        '{"page": {"n": 1}, "transactions": [{"userWallet": "a", "txType": "Supply", "amountUSD": 2}]}',
        "wrapped",
    ),
    ('{"transactions": []}', "wrapped"),
    ('{"transactions": [1], "user": "a"}', "object"),
    (
        '{"owner": {"wallet": "A", "flags": {"ok": false, "n": null}}, "extra": {}, "a.b": 1, "a": {"b": 2}}',
        "object",
    ),
    ("{}", "object"),
]

START_TIME = datetime(2023, 1, 1, tzinfo=timezone.utc)


def write_table(path: Path, name: str, rows: Sequence[Sequence]) -> None:
    """Write rows as one Parquet file with the schema of the named input table."""
    schema = pa.schema(ARROW_SCHEMAS[name])
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_edge_case_tables(output_dir: Path) -> None:
    """Write each input table as a Parquet file in the output directory."""
    rng = random.Random(7)
    tables = {
        "lending_txns": generate_feed_rows(),
        "json_exports": generate_upload_rows(),
        "chain_events": _generate_chain_events(rng),
        "score_requests": generate_request_rows(),
        "wallet_ratings": [
            (
                rating_id,
                _random_wallet(rng),
                rng.choice([0.2, 0.5, 0.9, None, math.nan, -1, 80]),
                _random_timestamp(rng),
            )
            for rating_id in range(120)
        ],
        "action_rules": [
            (1, 10, "alpha", " repayBORROW", "repay"),
            (2, 10, None, "borrow", "borrow"),
            (3, 5, None, " ", "other"),
            (4, 5, None, None, "other"),
            (5, 5, None, "deposit", None),
            (6, 1, None, "re.*", "withdraw"),
            (7, 20, "beta", "兑", "Swap"),
            (8, 20, None, "e", "has an e"),
        ],
        "loan_terms": [
            (
                term_id,
                _random_wallet(rng),
                rng.choice([7, 14, 90, 365, None, 0, -1, 604_800]),
                _random_midnight(rng),
            )
            for term_id in range(150)
        ],
        "token_prices": [
            (
                quote_id,
                token,
                _maybe_edge_case(
                    rng, [None, math.nan, 0, -1, math.inf], rng.uniform(1, 3)
                ),
                quoted_at,
            )
            for quote_id in range(200)
            for token, quoted_at in [
                (
                    rng.choice(["ZUV", " zuv", "QEL", "Unknown", "", None]),
                    _random_midnight(rng),
                )
            ]
        ],
    }
    for name, rows in tables.items():
        write_table(output_dir / f"{name}.parquet", name, rows)


def generate_feed_rows() -> list[tuple]:
    """Generate a skewed transaction feed: one wallet has about a third of the rows, many within one hour."""
    rng = random.Random(1)
    transactions = []
    for _ in range(600):
        ts = _random_timestamp(rng)
        amount = _maybe_edge_case(rng, EDGE_CASE_AMOUNTS, f"{rng.randint(1, 400) / 4}")
        transactions.append(
            (
                _random_wallet(rng),
                _random_action(rng),
                amount,
                _maybe_edge_case(rng, EDGE_CASE_TIMESTAMPS, _format_iso(ts)),
                ts,
            )
        )
    for _ in range(150):
        ts = START_TIME + timedelta(
            days=400, milliseconds=rng.choice([0, rng.randrange(3_600_000)])
        )
        transactions.append(
            (GATEWAY_WALLET, _random_action(rng), "10", _format_iso(ts), ts)
        )
    for i in range(30):
        ts = START_TIME + timedelta(days=530, hours=19 * i)
        transactions.append(
            ("0xmetronome", "deposit", "0.25" if i % 2 else "-0", _format_iso(ts), ts)
        )
        transactions.append(
            (
                "0xjitter",
                "repay",
                "3",
                _format_iso(ts + timedelta(seconds=rng.randrange(600))),
                ts,
            )
        )
    extreme_amounts = {
        "0xendless": ["inf", "2", "3"],
        "0xundefined": ["Infinity", "-INF", "5"],
        "0xowing": ["-0.5", "-0.5"],
    }
    for wallet, amounts in extreme_amounts.items():
        for month, amount in enumerate(amounts):
            ts = START_TIME + timedelta(days=620 + 30 * month)
            transactions.append((wallet, "borrow", amount, _format_iso(ts), ts))
    transactions += [
        ("0xinstant", "liquidate", "1", _format_iso(START_TIME), START_TIME)
    ] * 3 + [("0xonce", "repay", "1e21", "0", START_TIME)]
    liquidation_ts = START_TIME + timedelta(days=450)
    transactions += [
        (wallet, "liquidate", "8", _format_iso(liquidation_ts), liquidation_ts)
        for wallet in WALLETS[10:20]
    ]

    rows = []
    for index, (*fields, ts) in enumerate(transactions):
        delay = timedelta(hours=rng.choice([0, 0, 0, 1, 24, 25, 168, 169, 4000]))
        rows.append(
            (
                index // 2 * 2 if index < 20 else index,
                *fields,
                rng.choice(TOKENS),
                ts + delay,
            )
        )
    duplicates = rng.sample(rows[:600], 40)
    return rows + [
        (*row[:-1], row[-1] + timedelta(days=rng.choice([0, 200])))
        for row in duplicates
    ]


def generate_upload_rows() -> list[tuple]:
    """Generate uploads sharing one file name: each edge-case document and two copies of a larger valid one."""
    field_names = ("user", "action", "amount", "timestamp", "token")
    valid_json = json.dumps(
        [
            dict(zip(field_names, row[1:6], strict=True))
            for row in generate_feed_rows()[:200]
        ],
        indent=2,
    )
    texts = [text for text, _ in UPLOAD_DOCUMENTS] + [valid_json, valid_json]
    return [
        (file_id, "upload.json", START_TIME, text) for file_id, text in enumerate(texts)
    ]


def generate_request_rows() -> list[tuple]:
    """Generate score requests, including many retries that share an exact timestamp with some transactions."""
    rng = random.Random(2)
    requests = [
        (
            _maybe_edge_case(rng, ["0xunknown"], _random_wallet(rng)),
            _random_timestamp(rng),
        )
        for _ in range(150)
    ]
    requests += [
        (GATEWAY_WALLET, START_TIME + timedelta(days=400, minutes=minutes))
        for minutes in [0] * 40 + [20, 40]
    ]
    requests += [(None, START_TIME)] * 30 + [
        ("0xmetronome", START_TIME + timedelta(days=540))
    ]
    return [
        (request_id, wallet, rng.choice(["desk", None]), ts)
        for request_id, (wallet, ts) in enumerate(requests)
    ]


def _generate_chain_events(rng: random.Random) -> list[tuple]:
    edges = [
        (
            _random_wallet(rng),
            _maybe_edge_case(rng, WALLETS[:12] + EDGE_CASE_WALLETS, None),
        )
        for _ in range(200)
    ]
    edges += [(f"0xspoke{i}", GATEWAY_WALLET.upper()) for i in range(30)]
    edges += [(f"0xring{i}", f"0xring{(i + 1) % 9}") for i in range(9)]
    rows = []
    for i, (wallet, on_behalf_of) in enumerate(edges):
        amount = _maybe_edge_case(rng, [None, math.nan, -2.0, math.inf], 12.5)
        payload = {
            "amount": amount,
            "token": rng.choice(TOKENS),
            "on_behalf_of": on_behalf_of,
        }
        network_and_protocol = rng.choice(["north", "south"]), rng.choice(
            ["alpha", "beta", "unknown", None]
        )
        block_timestamp = _maybe_edge_case(
            rng,
            [None, -1, 0, 1_700_000_000_000],
            int(_random_timestamp(rng).timestamp()),
        )
        nullable_payload = None if i % 37 == 0 else payload
        rows.append(
            (
                i,
                *network_and_protocol,
                f"0x{i // 3}",
                wallet,
                _random_action(rng),
                block_timestamp,
                nullable_payload,
                ["direct", None],
            )
        )
    return rows + rows[:5] + [rows[7]] * 25


def _maybe_edge_case(
    rng: random.Random, edge_cases: Sequence, default: object
) -> object:
    return rng.choice(edge_cases) if rng.random() < 0.2 else default


def _random_wallet(rng: random.Random) -> str | None:
    return (
        GATEWAY_WALLET
        if rng.random() < 0.25
        else _maybe_edge_case(rng, EDGE_CASE_WALLETS, rng.choice(WALLETS))
    )


def _random_action(rng: random.Random) -> str | None:
    return _maybe_edge_case(rng, EDGE_CASE_ACTIONS, rng.choice(ACTIONS))


def _random_timestamp(rng: random.Random) -> datetime:
    return START_TIME + timedelta(seconds=rng.randrange(730 * 86_400))


def _random_midnight(rng: random.Random) -> datetime:
    return START_TIME + timedelta(days=rng.randrange(40, 760, 9))


def _format_iso(ts: datetime) -> str:
    return ts.isoformat().replace("+00:00", "Z")
