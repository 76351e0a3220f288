"""Test syncmer anchor selection and fingerprint-based text comparison."""

from collections import Counter

import numpy as np
import pytest

from tests.comparison import collect_by_key
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from walletscore.llm.syncmers import ANCHOR_DTYPE, Syncmers, substring_hashes
from walletscore.sources.tables import create_small_dataframe


def create_text_pairs_df(spark, pairs):
    return create_small_dataframe(
        spark,
        [(doc_id, *pair) for doc_id, pair in enumerate(pairs)],
        "doc_id long, a string, b string",
    )


@pytest.mark.parametrize("syncmers", [Syncmers(), Syncmers(k=9, s=4)])
def test_anchors_are_closed_syncmers_and_boundary_kmers(spark, syncmers):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 7 * seed) for seed in range(30)),
        generate_text(5, 50_000),
    ]
    hash_by_kmer = {}
    rows = collect_by_key(
        documents(spark, texts).withColumn("print", syncmers.fingerprint("text")),
        "doc_id",
    )
    for doc_id, text in enumerate(texts):
        padded = (text or "").ljust(syncmers.k, "\0")
        smer_hashes = substring_hashes(
            np.array([*map(ord, padded)], np.uint32), syncmers.s
        ).tolist()
        last_start = len(padded) - syncmers.k
        windows = [
            smer_hashes[start : start + syncmers.k - syncmers.s + 1]
            for start in range(last_start + 1)
            if text
        ]
        expected = [
            start
            for start, window in enumerate(windows)
            if min(window) in (window[0], window[-1]) or start in (0, last_start)
        ]
        anchors = np.frombuffer(rows[doc_id]["print"], ANCHOR_DTYPE)
        assert (
            anchors["gap"].cumsum().tolist() == expected
            and (anchors["gap"] <= syncmers.k - syncmers.s).all()
        )
        for start, anchor_hash in zip(expected, anchors["hash"]):
            assert (
                hash_by_kmer.setdefault(padded[start : start + syncmers.k], anchor_hash)
                == anchor_hash
            )
    assert len(set(hash_by_kmer.values())) >= len(hash_by_kmer) - 5


def test_interior_anchors_are_context_independent(spark):
    passage = generate_text(1, 100)
    prefix = generate_text(2, 30)
    syncmers = Syncmers()
    input_df = documents(
        spark, [passage, prefix + passage + generate_text(3, 30), None, "short"]
    ).coalesce(1)
    rows = collect_by_key(
        input_df.withColumn("anchors", syncmers.anchors(syncmers.fingerprint("text"))),
        "doc_id",
    )
    passage_anchors, embedded_anchors, null_anchors, short_anchors = (
        [tuple(anchor.values()) for anchor in rows[i]["anchors"]] for i in range(4)
    )
    assert len(passage_anchors) > 20 and {
        (start + len(prefix), anchor_hash)
        for start, anchor_hash in passage_anchors[1:-1]
    } <= set(embedded_anchors)
    assert null_anchors == [] and [start for start, _ in short_anchors] == [0]


def test_similarity_is_multiset_jaccard_of_anchor_hashes(spark):
    text = generate_text(1, 800)
    other_text = generate_text(2, 800)
    syncmers = Syncmers()
    pairs = [
        (text, text),
        (None, ""),
        (text, None),
        (text, other_text),
        ("short", "short"),
        (text, text + text),
    ]
    pairs += [
        (text, text[: len(text) * 3 // 4] + other_text[: len(text) // 4]),
        ("ab" * 100, "ab" * 50),
    ]
    fingerprints_df = create_text_pairs_df(spark, pairs).withColumns(
        {name + "_print": syncmers.fingerprint(name) for name in "ab"}
    )
    similarity_columns = {
        "near": syncmers.likeness("a_print", "b_print"),
        "at_once": syncmers.compare("a", "b"),
    }
    rows = collect_by_key(fingerprints_df.withColumns(similarity_columns), "doc_id")
    for row in rows.values():
        a, b = (
            Counter(np.frombuffer(row[name], ANCHOR_DTYPE)["hash"].tolist())
            for name in ("a_print", "b_print")
        )
        assert row["near"] == ((a & b).total() / (a | b).total() if a or b else 1)
        assert [tuple(result.values()) for result in row["at_once"]] == [
            (row["a_print"], 1),
            (row["b_print"], row["near"]),
        ]
    assert [rows[i]["near"] for i in range(7)] == pytest.approx(
        [1, 1, 0, 0, 1, 0.5, 0.6], abs=0.04
    )


def test_shared_spans_locate_moved_passage_in_both_texts(spark):
    passage = generate_text(1, 100)
    syncmers = Syncmers()
    a = generate_text(2, 300) + passage + generate_text(3, 50)
    b = generate_text(4, 20) + passage + generate_text(5, 400)
    spans = syncmers.shared_spans(syncmers.fingerprint("a"), syncmers.fingerprint("b"))
    rows = collect_by_key(
        create_text_pairs_df(
            spark, [(a, b), (a, None), (a, generate_text(9, 300))]
        ).withColumn("spans", spans),
        "doc_id",
    )
    [(start_a, start_b, length)] = [span.values() for span in rows[0]["spans"]]
    assert a[start_a : start_a + length] == b[start_b : start_b + length]
    assert length >= len(passage) - 2 * (syncmers.k - syncmers.s)
    assert rows[1]["spans"] == rows[2]["spans"] == []


def test_handles_empty_input_and_rejects_invalid_sizes(spark):
    assert documents(spark, []).select(Syncmers().fingerprint("text")).collect() == []
    with pytest.raises(ValueError, match="below k"):
        Syncmers(k=5, s=5)
