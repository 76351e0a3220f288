"""Test repetition metrics against a pure-Python reference and filter decisions against labels."""

import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows, collect_by_key
from tests.llm.corpus import (
    documents,
    generate_text,
    count_shuffles,
    make_sample_texts,
    with_conflicting_columns,
    create_documents_df,
    split_words,
)
from walletscore.llm.quality import drop_low_quality, measure_quality
from walletscore.llm.queries import document_quality


def find_repeated_positions(words, n):
    ngrams = [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(n)
    }


def expected_metrics(text):
    words, text = split_words(text), text or ""
    line_counts = Counter(line for line in text.split("\n") if split_words(line))
    word_chars = sum(map(len, words))
    n_repeat_words = len(find_repeated_positions(words, 8))
    return {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": line_counts.total() - len(line_counts),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
        "line_coverage": sum(
            len(line) * (count - 1) for line, count in line_counts.items()
        )
        / max(len(text), 1),
        **{
            f"coverage_{n}": sum(
                len(words[i]) for i in find_repeated_positions(words, n)
            )
            / max(word_chars, 1)
            for n in (3, 5, 10)
        },
    }


def test_metrics_match_python_reference(spark):
    texts = [
        *make_sample_texts(),
        generate_text(1, 90) + "\n" + generate_text(1, 30),
        generate_text(2, 9) + " x " + generate_text(2, 9),
    ]
    rows = collect_by_key(measure_quality(documents(spark, texts)), "doc_id")
    for doc_id, text in enumerate(texts):
        expected = expected_metrics(text)
        assert {name: rows[doc_id][name] for name in expected} == pytest.approx(
            expected
        )


def test_reports_rejection_reasons(spark):
    phrase = "alpha beta gamma delta epsilon"
    texts = {
        None: generate_text(1, 300),
        "too_short": generate_text(2, 19),
        "repeated_words": generate_text(3, 50) + " " + generate_text(3, 50),
        "repeated_lines": "".join(
            f"{generate_text(seed, 3)}\nclickherenowtosubscribe\n" for seed in range(20)
        ),
        "repeated_3_grams": " ".join(f"{phrase} {i}" for i in range(30)),
        "symbols": " | ".join(split_words(generate_text(4, 80))),
    }
    rows = collect_by_key(measure_quality(documents(spark, texts.values())), "doc_id")
    assert [(rows[i]["reason"], rows[i]["kept"]) for i in range(len(texts))] == [
        (reason, reason is None) for reason in texts
    ]


def test_filter_decisions_match_labels_without_shuffle(spark, data_dir):
    quality_df = document_quality(spark, data_dir)
    rows = collect_by_key(quality_df, "doc_id")
    labels = pq.read_table(Path(data_dir, "labels.parquet")).to_pylist()
    labelled_rows = [(rows[label["doc_id"]], label["quality"]) for label in labels]
    matches = [
        row["kept"] == bool(quality)
        for row, quality in labelled_rows
        if not row["base_failed"]
    ]
    assert sum(matches) >= 0.99 * len(matches) and count_shuffles(quality_df) == 0
    assert not any(row["kept"] and row["base_failed"] for row in rows.values())


def test_filter_preserves_columns_and_duplicate_rows(spark):
    valid_text = generate_text(1, 100)
    rows = [(1, valid_text), (1, valid_text), (None, valid_text), (2, None)]
    input_df = with_conflicting_columns(
        create_documents_df(spark, rows), "kept", "n_words", "document"
    )
    assert_same_rows(drop_low_quality(input_df), input_df.dropna(subset="text"))
    assert dict(measure_quality(input_df).dtypes)["kept"] == "boolean"
    assert drop_low_quality(input_df.limit(0)).collect() == []


def test_replaces_invalid_utf8_bytes(spark):
    malformed_df = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF2062' AS STRING) AS text")
    assert measure_quality(malformed_df).select("n_words", "word_chars").first() == (
        2,
        3,
    )
