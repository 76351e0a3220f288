"""Test token ids against the tokenizers library, and sequence packing against a naive best-fit reference."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_documents,
    make_sample_texts,
    with_conflicting_columns,
    create_documents_df,
)
from walletscore.llm.packing import (
    assemble_sequences,
    best_fit,
    chunk_documents,
    pack_best_fit,
)
from walletscore.llm.queries import packed_pieces
from walletscore.llm.text import code_points, split_words
from walletscore.llm.tokenization import TextEncoder, resolve_tokenizer_path
from walletscore.llm.word_cache import WordCache
from walletscore.sources.tables import create_small_dataframe


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def expected_pieces(rows, library_ids, capacity):
    for doc_id, text in rows:
        ids = [*library_ids(text), 0]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            piece_ids = ids[start : start + capacity]
            yield doc_id, piece, start, len(piece_ids), as_bytes(piece_ids)


def collect_sequences(packed, capacity):
    sequences = defaultdict(list)
    for row in sorted(packed.collect(), key=lambda row: row["offset"]):
        assert row["offset"] == sum(
            prev_row["length"] for prev_row in sequences[row["sequence_id"]]
        )
        assert row["offset"] + row["length"] <= capacity
        sequences[row["sequence_id"]].append(row)
    return sequences


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizers_library(name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    rng = random.Random(0)
    fragments = [*"aAsS'. ,!\n\x0b\x1c ́Σİ1é", "'ll", "<|endoftext|>"]
    fuzz_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3_000)
    ]
    code_point_texts = [
        f"{character}x{character}." for character in map(chr, range(600))
    ]
    encoder = TextEncoder(tokenizer.to_str())
    for texts in (
        [text or "" for text in make_sample_texts()],
        fuzz_texts,
        code_point_texts,
    ):
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected


def test_word_cache_encodes_correctly_when_full():
    cache = WordCache(code_points, capacity=50)
    for seed in range(5):
        text = generate_text(seed, 400)
        assert "".join(
            map(chr, cache.encode(*split_words(pa.array([text]))).values)
        ) == "".join(text.split())


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_best_fit_selects_tightest_bin(capacity):
    rng, free_space = random.Random(capacity), []
    lengths = [rng.randint(1, capacity) for _ in range(800)]
    for length, bin_index, offset in zip(lengths, *best_fit(lengths, capacity)):
        tightest_fit = min(
            (space for space in free_space if space >= length), default=None
        )
        if tightest_fit is None:
            free_space.append(capacity)
        assert free_space[bin_index] == capacity - offset == (tightest_fit or capacity)
        free_space[bin_index] -= length


def test_sequences_contain_every_token_exactly_once(spark, tokenizer_path, library_ids):
    rows = [
        *enumerate(make_sample_texts()),
        (4, "one"),
        (None, generate_text(1, 300)),
        (90, "a " * 127),
        (91, "a " * 128),
    ]
    pieces = chunk_documents(
        with_conflicting_columns(create_documents_df(spark, rows), "piece", "ids"),
        tokenizer_path,
        0,
        capacity=128,
    )
    packed = pack_best_fit(
        with_conflicting_columns(pieces, "offset", "group"),
        capacity=128,
        pieces_per_group=300,
    )
    assert_same_rows(
        packed.select(*pieces.columns), expected_pieces(rows, library_ids, 128)
    )
    sequences = collect_sequences(packed, 128)
    expected = {
        sequence_id: b"".join(row["ids"] for row in parts)
        for sequence_id, parts in sequences.items()
    }
    assert {
        row["sequence_id"]: row["ids"] for row in assemble_sequences(packed).collect()
    } == expected


def test_packing_query_is_near_optimal(spark, data_dir, library_ids):
    rows = [(row["doc_id"], row["text"]) for row in load_documents(data_dir)]
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in expected_pieces(rows, library_ids, 2048)
    ]
    packed = packed_pieces(spark, data_dir)
    assert_same_rows(packed.drop("sequence_id", "offset"), expected)
    assert (
        len(collect_sequences(packed, 2048))
        <= 1.01 * sum(piece[3] for piece in expected) / 2048
    )


def test_tie_breaking_does_not_depend_on_partitioning(spark):
    pieces = create_small_dataframe(
        spark,
        [(n, 0, 1 + n % 5) for n in range(200)],
        "doc_id long, piece int, length long",
    )
    assert_same_rows(
        pack_best_fit(pieces.repartition(7), 9, 50),
        pack_best_fit(pieces.coalesce(1), 9, 50),
    )


def test_heavily_duplicated_piece_is_spread_across_groups(spark, as_if_large):
    pieces = create_small_dataframe(
        spark, [(None, 0, 1)] * 200, "doc_id long, piece int, length long"
    )
    assert (
        max(map(len, collect_sequences(pack_best_fit(pieces, 2048, 50), 2048).values()))
        < 100
    )


def test_handles_empty_input_and_rejects_oversized_pieces(spark, tokenizer_path):
    assert (
        pack_best_fit(
            chunk_documents(documents(spark, []), tokenizer_path, 0)
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="length"):
        pack_best_fit(
            chunk_documents(documents(spark, EDGE_CASE_TEXTS), tokenizer_path, 0),
            capacity=5,
        )
