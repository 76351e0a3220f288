"""Test SentencePiece encoding, decoding and prefix counts against the library and brute-force references."""

import random
from dataclasses import replace
from functools import cache

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.comparison import assert_same_rows, collect_by_key
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    count_shuffles,
    load_documents,
    make_sample_texts,
    with_conflicting_columns,
)
from walletscore.llm import lattice as lattice_module
from walletscore.llm.lattice import Lattice
from walletscore.llm.piece_model import PieceModel
from walletscore.llm.pieces import decode_pieces, encode_pieces
from walletscore.llm.queries import document_token_counts, piece_encodings
from walletscore.llm.token_counts import (
    tokens_in_prefix,
    truncate_to_budget,
    with_prefix_counts,
)
from walletscore.sources.tables import create_small_dataframe


@pytest.fixture(scope="module")
def lattice(piece_model):
    return Lattice(piece_model)


def concat_random_pieces(model, count):
    """Concatenate random vocabulary pieces so that many BPE merges compete across piece boundaries."""
    rng = random.Random(0)
    pieces = [*model.pieces, *" \n🙂" * 500]
    return ["".join(rng.choices(pieces, k=rng.randrange(6))) for _ in range(count)]


def test_lattice_search_matches_bpe_encoding(lattice, piece_model, piece_library):
    texts = [
        *concat_random_pieces(piece_model, 20_000),
        *(char * n + "x" for n in range(70) for char in " -=a"),
    ]
    assert [
        ids.tolist() for ids in lattice.encode(pa.array(texts))
    ] == piece_library.encode(texts)


def test_encodes_words_longer_than_step_size(monkeypatch, lattice, piece_library):
    monkeypatch.setattr(lattice_module, "_CHARACTERS_PER_STEP", 100)
    texts = ["international" * 70, "=" * 301]
    assert [
        ids.tolist() for ids in lattice.encode(pa.array(texts))
    ] == piece_library.encode(texts)


def test_encodes_very_long_words(lattice, piece_library):
    texts = [
        "a" * 200_001,
        "".join(random.Random(2).choices("ACGT", k=20_000)),
        " " * 5_000 + "x",
    ]
    assert [
        ids.tolist() for ids in lattice.encode(pa.array(texts))
    ] == piece_library.encode(texts)
    assert [counts[-1] for counts in lattice.prefix_counts(pa.array(texts))] == [
        *map(len, piece_library.encode(texts))
    ]


def test_unigram_model_selects_highest_scoring_segmentation(piece_model):
    rng = random.Random(1)
    model = replace(
        piece_model,
        is_bpe=False,
        scores=[-rng.uniform(1, 12) for _ in piece_model.scores],
    )

    @cache
    def segment(text):
        prefixes = [
            (model.pieces[text[:n]], text[n:])
            for n in range(1, len(text) + 1)
            if text[:n] in model.pieces
        ]
        splits = (
            (model.scores[head] + segment(rest)[0], (head, *segment(rest)[1]))
            for head, rest in prefixes
        )
        return max(splits, default=(0, ()))

    texts = [generate_text(seed, 6).replace("\n", "  ") for seed in range(60)]
    assert [tuple(ids) for ids in Lattice(model).encode(pa.array(texts))] == [
        segment(" " + text)[1] for text in texts
    ]


def test_prefix_counts_match_sentencepiece(lattice, piece_model, piece_library):
    texts = [
        *(text or "" for text in EDGE_CASE_TEXTS),
        generate_text(1, 150),
        *concat_random_pieces(piece_model, 500),
    ]
    for text, counts in zip(texts, lattice.prefix_counts(pa.array(texts)), strict=True):
        assert counts.tolist() == [
            len(piece_library.encode(text[: n + 1])) for n in range(len(text))
        ]


def test_edge_case_texts_round_trip(spark, piece_model, piece_library):
    texts = make_sample_texts()
    encoded = encode_pieces(
        with_conflicting_columns(documents(spark, texts), "ids", "back"), piece_model
    )
    rows = collect_by_key(decode_pieces(encoded, piece_model, text="back"), "doc_id")
    for doc_id, text in enumerate(texts):
        assert rows[doc_id]["ids"] == piece_library.encode(text or "")
        assert rows[doc_id]["back"] == (text or "").replace("▁", " ")
    assert decode_pieces(encoded.limit(0), piece_model).collect() == []


def test_decoding_handles_special_and_invalid_ids(spark, piece_model, piece_library):
    valid_ids = [[], [1, 272, 2], [0, 272], [35, 272], [258, 272], [259, 272], [1, 2]]
    encoded = create_small_dataframe(
        spark,
        enumerate([*valid_ids, None, [None], [-1], [272, 32_000]]),
        "doc_id long, ids array<int>",
    )
    expected = [*map(piece_library.decode, valid_ids), "", None, None, None]
    assert_same_rows(
        decode_pieces(encoded, piece_model).drop("ids"), enumerate(expected)
    )


def test_truncates_to_token_budget_using_precomputed_counts(
    spark, piece_model, piece_library
):
    texts = [*EDGE_CASE_TEXTS[:14], generate_text(2, 60)]
    docs = with_prefix_counts(
        with_conflicting_columns(documents(spark, texts), "prefix_tokens"), piece_model
    )

    def count_tokens(text, size):
        return len(piece_library.encode((text or "")[:size]))

    def truncate(text, budget):
        return (text or "")[
            : max(
                size
                for size in range(len(text or "") + 1)
                if count_tokens(text, size) <= budget
            )
        ]

    result = docs.select(
        "doc_id",
        *map(truncate_to_budget, (0, 9, col("doc_id"))),
        *map(tokens_in_prefix, (0, 11)),
    )
    expected = [
        (
            n,
            truncate(text, 0),
            truncate(text, 9),
            truncate(text, n),
            0,
            count_tokens(text, 11),
        )
        for n, text in enumerate(texts)
    ]
    assert_same_rows(result, expected)
    assert with_prefix_counts(documents(spark, []), piece_model).collect() == []


def test_queries_match_sentencepiece_without_shuffling(spark, data_dir, piece_library):
    rows = [
        (row["doc_id"], row["text"], piece_library.encode(row["text"]))
        for row in load_documents(data_dir)
    ]
    encodings = piece_encodings(spark, data_dir)
    counts = document_token_counts(spark, data_dir)
    assert_same_rows(
        encodings, [(doc_id, ids, len(ids), True) for doc_id, _, ids in rows]
    )
    expected = [
        (doc_id, len(text.encode()), len(ids), len(ids) > 4096)
        for doc_id, text, ids in rows
    ]
    assert_same_rows(counts.drop("chars_within_limit"), expected)
    assert count_shuffles(encodings) == count_shuffles(counts) == 0


def test_rejects_model_without_byte_fallback(tmp_path):
    (tmp_path / "empty.model").write_bytes(b"")
    with pytest.raises(ValueError, match="byte fallback"):
        PieceModel.load(str(tmp_path / "empty.model"))
