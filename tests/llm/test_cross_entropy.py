"""Test the distributed n-gram language models against a pure-Python reference implementation."""

import math
import statistics
from collections import Counter

import pytest

from tests.comparison import assert_same_rows, collect_by_key
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_documents,
    with_conflicting_columns,
    create_documents_df,
    split_words,
)
from walletscore.llm.cross_entropy import NgramSettings, cross_entropy_difference
from walletscore.llm.queries import (
    document_quality,
    language_model_scores,
    read_documents,
)
from walletscore.sources.tables import create_small_dataframe

START, END, UNKNOWN = object(), object(), object()


def ids(spark, values):
    return create_small_dataframe(spark, [(value,) for value in values], "doc_id long")


def expected_scores(rows, target_ids, settings):
    words = [[word.lower() for word in split_words(text)] for _, text in rows]
    vocab = Counter(
        word
        for (doc_id, _), doc_words in zip(rows, words)
        if doc_id in target_ids
        for word in doc_words
    )
    tokens = [
        [word if vocab[word] >= settings.min_count else UNKNOWN for word in doc_words]
        + [END]
        for doc_words in words
    ]

    def extract_ngrams(doc_tokens):
        padded = [START] * settings.order + doc_tokens
        positions = range(settings.order, len(padded))
        return [
            [(tuple(padded[i - n : i]), padded[i]) for n in range(settings.order)]
            for i in positions
        ]

    counts = [
        Counter(
            key
            for ngrams in extract_ngrams(doc_tokens)
            for ngram in ngrams
            for key in (ngram, ngram[0])
        )
        for doc_tokens in tokens
    ]
    background_counts = sum(counts, Counter())
    target_counts = sum(
        (
            doc_counts
            for (doc_id, _), doc_counts in zip(rows, counts)
            if doc_id in target_ids
        ),
        Counter(),
    )

    def compute_loss(doc_tokens, model, scale):
        bits = 0
        for ngrams in extract_ngrams(doc_tokens):
            p = background_counts[ngrams[0]] / background_counts[()]
            for ngram in ngrams:
                p = (scale * model[ngram] + settings.prior * p) / (
                    scale * model[ngram[0]] + settings.prior
                )
            bits -= math.log2(p)
        return bits / len(doc_tokens)

    for (doc_id, _), doc_tokens, doc_words in zip(rows, tokens, words):
        duplicates = [
            i for i, other_words in enumerate(words) if other_words == doc_words
        ]
        target_loss = compute_loss(
            doc_tokens,
            target_counts
            - sum(
                (counts[i] for i in duplicates if rows[i][0] in target_ids), Counter()
            ),
            1,
        )
        background_loss = compute_loss(
            doc_tokens,
            background_counts - sum((counts[i] for i in duplicates), Counter()),
            target_counts[()] / background_counts[()],
        )
        yield doc_id, doc_id in target_ids, len(doc_tokens), doc_tokens.count(
            UNKNOWN
        ), target_loss, background_loss, target_loss - background_loss


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_reference_across_many_blocks(spark, order):
    simple_case_texts = [text for text in EDGE_CASE_TEXTS if "İ" not in (text or "")]
    rows = list(
        enumerate(
            [
                *simple_case_texts,
                *(generate_text(seed, 20 + 30 * seed) for seed in range(20)),
                generate_text(77, 20_000),
            ]
        )
    )
    rows += [rows[20], (51, rows[22][1]), (None, generate_text(5, 50)), (None, None)]
    target_ids = set(range(0, 36, 2))
    settings = NgramSettings(order=order, prior=5.0)
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "block", "is_mark", "n_tokens"
    )
    scores = cross_entropy_difference(
        docs, ids(spark, [*target_ids, 2, None, 999]), settings, block_bytes=9_000
    )
    assert_same_rows(scores, expected_scores(rows, target_ids, settings))


def test_scores_match_reference_with_skewed_ids(spark, as_if_large):
    rows = [
        (doc_id, generate_text(seed % 25, 40))
        for doc_id in (3, 4, None)
        for seed in range(30)
    ]
    rows += [(doc_id, generate_text(doc_id, 40)) for doc_id in range(20, 40)]
    target_ids = {3, 21, 30}
    settings = NgramSettings(prior=5.0)
    scores = cross_entropy_difference(
        create_documents_df(spark, rows),
        ids(spark, [*target_ids, None]),
        settings,
        block_bytes=4_000,
    )
    assert_same_rows(scores, expected_scores(rows, target_ids, settings))


def test_handles_empty_inputs(spark):
    scores = cross_entropy_difference(
        documents(spark, [None, "a b a", "b"]), ids(spark, [])
    )
    assert [row["loss_difference"] for row in scores.collect()] == [0, 0, 0]
    assert (
        cross_entropy_difference(documents(spark, []), ids(spark, [1])).collect() == []
    )


def test_held_out_target_language_documents_score_lowest(spark, data_dir):
    rows = [
        row
        for row in load_documents(data_dir)
        if len(set(split_words(row["text"]))) > 50
    ]
    target_ids = {
        row["doc_id"] for row in rows if row["lang"] == "fr" and row["doc_id"] % 2
    }
    scores = collect_by_key(
        cross_entropy_difference(
            read_documents(spark, data_dir), ids(spark, target_ids)
        ),
        "doc_id",
    )
    held_out = [row for row in rows if row["doc_id"] not in target_ids]
    is_correct = [
        (scores[row["doc_id"]]["loss_difference"] < 0) == (row["lang"] == "fr")
        for row in held_out
    ]
    assert statistics.fmean(is_correct) > 0.97


def test_symbol_heavy_text_scores_worse_than_clean_text(spark, data_dir):
    rows = (
        language_model_scores(spark, data_dir)
        .join(document_quality(spark, data_dir), "doc_id")
        .collect()
    )
    clean_scores = [
        row["loss_difference"] for row in rows if row["kept"] and not row["in_target"]
    ]
    noisy_scores = [
        row["loss_difference"] for row in rows if row["reason"] == "symbols"
    ]
    assert statistics.fmean(a < b for a in clean_scores for b in noisy_scores) > 0.9
