"""Test the effective-dated URL blocklist against a replay of its entries. All URLs and the username are synthetic."""

import random
from datetime import UTC, datetime, timedelta

from tests.comparison import assert_same_rows
from tests.llm.corpus import with_conflicting_columns
from walletscore.llm.url_filter import (
    drop_blocked,
    classify_captures,
    build_validity_intervals,
)
from walletscore.sources.tables import create_small_dataframe

ENTRY_SCHEMA = "entry_id long, pattern string, action string, category string, effective_at timestamp, expires_at timestamp"
CAPTURE_SCHEMA = "capture_id long, url string, fetched_at timestamp"


def hours_to_timestamp(hours):
    return (
        None
        if hours is None
        else datetime(1969, 12, 29, tzinfo=UTC) + timedelta(hours=hours)
    )


def create_entries_df(spark, entries):
    rows = [
        (
            entry_id,
            pattern,
            action,
            "spam",
            hours_to_timestamp(start),
            hours_to_timestamp(end),
        )
        for entry_id, pattern, action, start, end in entries
    ]
    return create_small_dataframe(spark, rows, ENTRY_SCHEMA)


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        (1, "A.test", "block", 0, None),
        (2, "https://a.test/", "remove", 10, None),
        (3, "a.test", "allow", 100, None),
        (4, "a.test.", " Block", 100, 500),
        (4, "a.test.", " Block", 100, 500),
        (5, "a.test", "allow", 200, None),
        (6, "b.test", "block", 5, 5),
        (7, "b.test", "block", None, None),
        (8, None, "block", 1, None),
        (9, "/path", "block", 1, None),
    ]
    intervals = [(1, "block", 0, 10), (4, "block", 100, 200), (5, "allow", 200, None)]
    expected = [
        (
            "a.test",
            entry_id,
            action,
            "spam",
            hours_to_timestamp(start),
            hours_to_timestamp(end),
        )
        for entry_id, action, start, end in intervals
    ]
    assert_same_rows(
        build_validity_intervals(create_entries_df(spark, entries)), expected
    )


def test_classifies_captures_and_drops_blocked_urls(spark):
    entries = [
        (1, "bad.test", "block", 10, 50),
        (2, "bad.test/ok", "allow", 0, None),
        (3, "[::1]", "block", 0, None),
    ]
    cases = [
        ("http://bad.test", 9, "unlisted"),
        ("http://bad.test", 10, "block"),
        ("http://bad.test", 10, "block"),
        ("http://bad.test", 50, "unlisted"),
        ("http://bad.test", None, "unlisted"),
        (" HTTPS://someone@WWW.Bad.Test.:8080//x?y=/ok#z", 20, "block"),
        ("bad.test:80/okay", 20, "block"),
        ("//m.bad.test/ok/more/", 20, "allow"),
        ("http://notbad.test/bad.test?bad.test", 20, "unlisted"),
        ("http://bad.test@good.test/", 20, "unlisted"),
        ("http://" + "x." * 5_000 + "bad.test" + "/y" * 5_000, 20, "block"),
        ("http://[::1]:80/", None, "block"),
        *((url, 20, "invalid") for url in (None, "", "http:///path", "no url at all")),
    ]
    captures_df = create_small_dataframe(
        spark,
        [(0, url, hours_to_timestamp(hour)) for url, hour, _ in cases],
        CAPTURE_SCHEMA,
    )
    input_df = with_conflicting_columns(
        captures_df, "verdict", "pattern", "instant", "entry", "given"
    )
    classified_df = classify_captures(
        input_df, with_conflicting_columns(create_entries_df(spark, entries), "day")
    )
    assert_same_rows(
        classified_df.select("url", "fetched_at", "verdict"),
        [(url, hours_to_timestamp(hour), verdict) for url, hour, verdict in cases],
    )
    filtered_df = drop_blocked(input_df, create_entries_df(spark, entries))
    assert filtered_df.columns == input_df.columns and filtered_df.count() == sum(
        verdict != "block" for *_, verdict in cases
    )


def test_classification_with_skewed_host_matches_replay(spark, as_if_large):
    rng = random.Random(0)
    hosts = ["hot.test"] * 6 + ["a.hot.test", "b.test", "test"]
    paths = ["", "/x", "/x/y", "/z"]
    actions = ["block", "block", "allow", "remove", None]
    entries = [
        (
            n,
            rng.choice(hosts) + rng.choice(paths),
            rng.choice(actions),
            start,
            rng.choice([None, start + 9]),
        )
        for n in range(150)
        for start in [rng.choice([rng.randrange(100), rng.randrange(200, 240)])]
    ]
    captures = [
        (n, rng.choice(hosts), rng.choice(paths), rng.choice([rng.randrange(300), 77]))
        for n in range(900)
    ]

    def replay_entries(host, path, hour):
        sorted_entries = sorted(entries, key=lambda entry: entry[3])
        latest_by_pattern = {
            pattern: (entry_id, action, end)
            for entry_id, pattern, action, start, end in sorted_entries
            if start <= hour
        }
        for domain in (host.split(".", depth)[-1] for depth in range(3)):
            for prefix in (path[:length] for length in (4, 2, 0)):
                entry_id, action, end = latest_by_pattern.get(
                    domain + prefix, (None, None, None)
                )
                if action in ("block", "allow") and (end is None or hour < end):
                    return action, entry_id
        return "unlisted", None

    input_df = create_small_dataframe(
        spark,
        [
            (n, f"http://{host}{path}", hours_to_timestamp(hour))
            for n, host, path, hour in captures
        ],
        CAPTURE_SCHEMA,
    )
    classified_df = classify_captures(input_df, create_entries_df(spark, entries))
    assert_same_rows(
        classified_df.select("capture_id", "verdict", "entry_id"),
        [(n, *replay_entries(*fields)) for n, *fields in captures],
    )
    assert "Python" not in classified_df._jdf.queryExecution().executedPlan().toString()


def test_handles_empty_tables(spark):
    captures_df = create_small_dataframe(
        spark, [(1, "a.test", hours_to_timestamp(1))], CAPTURE_SCHEMA
    )
    entries = [(1, "a.test", "block", 0, None)]
    assert (
        classify_captures(captures_df, create_entries_df(spark, [])).first()["verdict"]
        == "unlisted"
    )
    assert (
        classify_captures(
            captures_df.limit(0), create_entries_df(spark, entries)
        ).collect()
        == []
    )
