"""Test corpus-wide counts against a local Counter, with and without intermediate aggregation."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    create_documents_df,
    split_words,
)
from walletscore.llm import blocks
from walletscore.llm.blocks import DocumentBlocks
from walletscore.llm.cross_entropy import cross_entropy_difference
from walletscore.llm.text import hash_words_per_text

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(f"everywhere {generate_text(seed, 10 * seed)}" for seed in range(60)),
]


@pytest.mark.parametrize("fan_out", [3, 8, blocks.FAN_OUT])
def test_corpus_word_counts_match_local_counter(spark, monkeypatch, fan_out):
    def count_block_words(block):
        return np.unique(
            hash_words_per_text(block["text"].combine_chunks()).values,
            return_counts=True,
        )

    def lookup_totals(block, totals):
        words = hash_words_per_text(block["text"].combine_chunks())
        indices = np.unique(words.values, return_inverse=True)[1]
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "totals": words.with_values(totals[indices]).to_lists(),
            }
        )

    monkeypatch.setattr(blocks, "FAN_OUT", fan_out)
    doc_blocks = DocumentBlocks(documents(spark, TEXTS), block_bytes=6_000)
    result = doc_blocks.apply(
        lookup_totals,
        "doc_id long, totals array<long>",
        doc_blocks.count(count_block_words, key_bytes=4),
    )
    counts = Counter(word for text in TEXTS for word in split_words(text))
    assert dict(result.collect()) == {
        i: [counts[word] for word in split_words(text)] for i, text in enumerate(TEXTS)
    }


def test_scores_do_not_depend_on_fan_out(spark, monkeypatch):
    docs = documents(spark, TEXTS)
    target = docs.where("doc_id % 2 = 0")
    expected = [
        tuple(row)
        for row in cross_entropy_difference(docs, target, block_bytes=10_000).collect()
    ]
    monkeypatch.setattr(blocks, "FAN_OUT", 5)
    assert_same_rows(
        cross_entropy_difference(docs, target, block_bytes=10_000), expected
    )


@pytest.mark.parametrize("shared_id", [7, None])
def test_duplicate_ids_do_not_skew_block_sizes(spark, shared_id):
    rows = [
        *((doc_id, generate_text(doc_id, 20)) for doc_id in range(600)),
        *[(shared_id, generate_text(7, 20))] * 300,
    ]
    doc_blocks = DocumentBlocks(create_documents_df(spark, rows), block_bytes=8_000)
    sizes = [
        row["size"]
        for row in doc_blocks.apply(
            lambda block: pa.table({"size": [len(block)]}), "size long"
        ).collect()
    ]
    assert sum(sizes) == len(rows) and max(sizes) < 3 * len(rows) / len(sizes)
