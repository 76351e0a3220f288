"""Round-trip tests for grammar compression and the on-disk token store."""

import zlib

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    documents,
    generate_text,
    load_documents,
    make_sample_texts,
    with_conflicting_columns,
    create_documents_df,
)
from walletscore.llm.grammar import Grammar
from walletscore.llm.queries import stored_token_ids
from walletscore.llm.token_store import TokenStore

RNG = np.random.default_rng(0)
TOKEN_STREAMS = {
    "empty": [],
    "single": [7],
    "run": [3] * 1001,
    "periodic": [1, 2, 3] * 500,
    "ascending": [*range(3_000)] * 6,
    "two letters": RNG.integers(2, size=20_000),
    "skewed": RNG.zipf(1.3, 200_000) % 49_000,
    "wide alphabet": np.tile(RNG.permutation(70_000) + 100_000, 6),
}


@pytest.mark.parametrize("name", TOKEN_STREAMS)
def test_decoded_ranges_match_original_tokens(name):
    ids = np.array(TOKEN_STREAMS[name], np.uint32)
    grammar = Grammar.from_bytes(Grammar.compress(ids).to_bytes())
    assert np.array_equal(grammar.decode(), ids)
    for start, stop in np.sort(RNG.integers(len(ids) + 3, size=(25, 2))):
        assert np.array_equal(grammar.decode(start, stop), ids[start:stop])


def test_nested_rules_compress_text(library_ids):
    ids = np.array(library_ids(generate_text(1, 50_000)), np.uint32)
    grammar = Grammar.compress(ids)
    assert len(grammar.sequence) < 0.6 * len(ids) and grammar.rule_lengths.max() > 2
    assert len(Grammar.compress(np.zeros(1024, np.uint32)).sequence) == 32


def test_rejects_truncated_shard():
    with pytest.raises(ValueError, match="shard"):
        Grammar.from_bytes(
            Grammar.compress(np.arange(9, dtype=np.uint32)).to_bytes()[:-2]
        )


def test_store_round_trips_documents_and_spans(
    spark, tmp_path, tokenizer_path, library_ids
):
    rows = [
        (None, "no id"),
        (-9, "twice"),
        (-9, "twice"),
        *enumerate(make_sample_texts()),
        (2**62, "last"),
    ]
    store = TokenStore(spark, str(tmp_path))
    stream = b""
    expected = []
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        store.write(
            with_conflicting_columns(create_documents_df(spark, rows), "part", "start"),
            tokenizer_path,
            2,
            shard_tokens=2_000,
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for doc_id, text in rows:
        ids = np.array([*library_ids(text), 2], "<u4")
        expected.append((doc_id, len(stream) // 4, len(ids), ids.tobytes()))
        stream += ids.tobytes()
    assert 1 < store.shards().select("part").distinct().count() < store.shards().count()
    assert_same_rows(store.documents(), expected)
    for start, stop in [
        (0, 1),
        (5, 5),
        (1_234, 23_456),
        (len(stream) // 4 - 3, 10**9),
        (10**9, 10**10),
    ]:
        assert (
            b"".join(row["ids"] for row in sorted(store.span(start, stop).collect()))
            == stream[4 * start : 4 * stop]
        )
    with pytest.raises(AnalysisException):
        store.write(documents(spark, ["again"]), tokenizer_path, 2)


def test_fetches_documents_by_id(spark, as_if_large, tmp_path, tokenizer_path):
    store = TokenStore(spark, str(tmp_path))
    rows = [
        (None, "no id"),
        (-9, "one text"),
        (-9, "and another"),
        *enumerate(make_sample_texts()),
    ]
    store.write(create_documents_df(spark, rows), tokenizer_path, 2, shard_tokens=2_000)
    existing_ids = [-9, 0, 0, 4, 11, 30, rows[-1][0]]
    requested_df = with_conflicting_columns(
        create_documents_df(
            spark, [(doc_id, None) for doc_id in (*existing_ids, None, 999)]
        ),
        "start",
        "wanted",
    )
    assert_same_rows(
        store.fetch(requested_df),
        [row for row in store.documents().collect() if row["doc_id"] in existing_ids],
    )
    assert store.fetch(requested_df.limit(0)).collect() == []


def test_empty_store_returns_no_rows(spark, tmp_path, tokenizer_path):
    store = TokenStore(spark, str(tmp_path))
    store.write(documents(spark, []), tokenizer_path, 2)
    assert (
        store.documents().collect()
        == store.fetch(documents(spark, ["any"])).collect()
        == []
    )


def test_stored_token_ids_returns_every_document(spark, data_dir, library_ids):
    start, expected = 0, []
    for row in load_documents(data_dir):
        ids = np.array([*library_ids(row["text"]), 2], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(stored_token_ids(spark, data_dir), expected)
