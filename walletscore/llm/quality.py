"""Document quality filters based on the fraction of text in repeated word n-grams and duplicate lines."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from walletscore.llm.ragged import Ragged, counts_to_offsets
from walletscore.llm.text import hash_words, rolling_hashes, mix64, split_words
from walletscore.llm.workers import (
    apply_batched_udf,
    sanitize_text,
    make_struct_array,
    with_struct_fields,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document.

    ``max_coverage`` maps n-gram length to the maximum fraction of word characters in repeated
    n-grams. The first occurrence counts too, so a text that repeats a fifth of itself has a
    coverage of 0.4. Short n-grams recur in any long text, so their thresholds are higher.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_coverage: Mapping[int, float] = field(
        default_factory=lambda: {3: 0.7, 4: 0.55, 5: 0.4, 8: 0.35, 10: 0.33}
    )
    max_line_coverage: float = 0.2
    max_symbols_per_word: float = 0.25


def measure_quality(
    documents: DataFrame, rules: QualityRules | None = None
) -> DataFrame:
    """Add repetition metrics and a pass/fail result to each document, without a shuffle.

    Words are delimited by ASCII whitespace. The following columns are added, replacing any existing
    columns with the same names:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``SYMBOLS``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in 8-word windows that occur more than once;
    - ``line_coverage``: the fraction of the text's characters in duplicate lines;
    - ``coverage_<n>``: the fraction of word characters in n-grams that occur more than once;
    - ``base_failed``: whether there are too few words or too many repeated words;
    - ``reason``: the first failed rule, and ``kept``: whether all rules passed.

    A null or blank text scores 0 on every metric and fails as ``too_short``. Rows are evaluated
    independently, so duplicates are preserved.
    """
    rules = rules or QualityRules()
    lengths = sorted({*rules.max_coverage, REPEAT_WINDOW})
    schema = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, line_coverage double"
        + "".join(f", coverage_{n} double" for n in lengths)
    )
    with_metrics = with_struct_fields(
        documents,
        apply_batched_udf(
            partial(_compute_metrics, lengths=lengths), schema, sanitize_text("text")
        ),
    )
    failures = _rejection_conditions(rules)
    reason = coalesce(*(when(condition, name) for name, condition in failures.items()))
    return with_metrics.withColumns(
        {
            "base_failed": failures["too_short"] | failures["repeated_words"],
            "kept": reason.isNull(),
            "reason": reason,
        }
    )


def drop_low_quality(
    documents: DataFrame, rules: QualityRules | None = None
) -> DataFrame:
    """Return the documents that pass ``measure_quality``, with their columns unchanged."""
    with_metrics = measure_quality(
        documents.select("text", struct("*").alias("document")), rules
    )
    return with_metrics.where("kept").select("document.*")


def _rejection_conditions(rules: QualityRules) -> dict[str, Column]:
    n_words = col("n_words")
    return {
        "too_short": n_words < rules.min_words,
        "repeated_words": 100 * col("n_repeat_words")
        > rules.max_repeat_percent * n_words,
        "repeated_lines": col("line_coverage") > rules.max_line_coverage,
        **{
            f"repeated_{n}_grams": col(f"coverage_{n}") > threshold
            for n, threshold in rules.max_coverage.items()
        },
        "symbols": col("n_symbols") > rules.max_symbols_per_word * n_words,
    }


def _compute_metrics(texts: pa.Array, lengths: Sequence[int]) -> pa.StructArray:
    strings, offsets = split_words(texts)
    words = Ragged(hash_words(strings), offsets)
    word_lengths = pc.utf8_length(strings).to_numpy()
    word_chars = words.sums(word_lengths)
    covered = _flag_words_in_repeated_ngrams(words, lengths)
    dup_lines, dup_line_chars = _count_duplicate_lines(texts)
    text_bytes = Ragged.of_bytes(texts)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    return make_struct_array(
        n_words=words.lengths,
        word_chars=word_chars,
        n_symbols=text_bytes.where(is_symbol[text_bytes.values]).lengths,
        n_dup_lines=dup_lines,
        n_repeat_words=words.sums(covered[REPEAT_WINDOW]),
        line_coverage=dup_line_chars / np.maximum(pc.utf8_length(texts).to_numpy(), 1),
        **{
            f"coverage_{n}": words.sums(word_lengths * covered[n])
            / np.maximum(word_chars, 1)
            for n in lengths
        },
    )


def _flag_words_in_repeated_ngrams(
    words: Ragged, lengths: Sequence[int]
) -> dict[int, np.ndarray]:
    """Return, for each n-gram length, a mask of the words in n-grams that repeat within the same text."""
    text_salts = words.spread(mix64(np.arange(len(words), dtype=np.uint64)))
    positions = words.positions()
    # An n-gram can only repeat if its suffix does, so each successive length sorts fewer hashes.
    ends = np.arange(len(positions))
    covered = {}
    for n, hashes in enumerate(rolling_hashes(words, max(lengths)), start=1):
        if n in lengths:
            ends = ends[positions[ends] >= n - 1]
            _, inverse, counts = np.unique(
                hashes[ends] ^ text_salts[ends], return_inverse=True, return_counts=True
            )
            ends = ends[counts[inverse] > 1]
            covered[n] = np.zeros(len(positions), bool)
            for offset in range(n):
                covered[n][ends - offset] = True
    return covered


def _count_duplicate_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the count and total character length of non-blank lines that duplicate an earlier line."""
    line_lists = pc.split_pattern(texts, "\n")
    strings = line_lists.flatten()
    lines = Ragged(
        pc.dictionary_encode(strings).indices.to_numpy(),
        counts_to_offsets(line_lists.value_lengths().to_numpy()),
    )
    is_duplicate = pc.binary_length(pc.ascii_trim_whitespace(strings)).to_numpy() > 0
    is_duplicate[np.unique(lines.rows() << 32 | lines.values, return_index=True)[1]] = (
        False
    )
    return lines.sums(is_duplicate), lines.sums(
        pc.utf8_length(strings).to_numpy() * is_duplicate
    )
