"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    load_documents,
    with_conflicting_columns,
    create_documents_df,
    split_words,
)
from walletscore.llm import jaccard
from walletscore.llm.incidence import count_overlaps
from walletscore.llm.jaccard import JaccardJoin, JaccardSettings, drop_near_duplicates
from walletscore.llm.queries import similar_document_groups
from walletscore.llm.ragged import Ragged, counts_to_offsets


def shingle_set(text, size):
    words = split_words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    return frozenset(
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, 1))
        if words
    )


def brute_force_similar_pairs(shingle_sets, min_percent):
    for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2):
        if set_a and 100 * min(len(set_a), len(set_b)) >= min_percent * max(
            len(set_a), len(set_b)
        ):
            overlap = len(set_a & set_b)
            if 100 * overlap >= min_percent * (
                union := len(set_a) + len(set_b) - overlap
            ):
                yield a, b, overlap, overlap / union


def components(shingle_sets, min_percent):
    labels = list(range(len(shingle_sets)))
    for a, b, *_ in brute_force_similar_pairs(shingle_sets, min_percent):
        low, high = sorted((labels[a], labels[b]))
        labels = (
            [low if label == high else label for label in labels]
            if low != high
            else labels
        )
    return [
        (doc_id, len(shingles), label)
        for doc_id, (shingles, label) in enumerate(zip(shingle_sets, labels))
    ]


def make_edge_case_corpus():
    """Build clusters straddling the similarity threshold, a transitive chain, and texts dominated by boilerplate."""
    boilerplate = generate_text(500, 80)
    chain = [generate_text(600, 200)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], step, 2))
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "two\nWORDS",
        "École",
        "école",
        *chain,
        generate_text(700, 30_000),
    ]
    texts += [
        replace_random_words(texts[-1], 1, 100),
        *(f"{generate_text(seed, seed % 25)} {boilerplate}" for seed in range(60)),
    ]
    for cluster, size in enumerate((70, 20, 5, 2, 2)):
        original = generate_text(100 + cluster, 40 + 60 * (cluster + 1))
        texts += [
            original,
            original.upper(),
            *(
                replace_random_words(original, seed, 1 + seed % 5)
                for seed in range(size)
            ),
        ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "settings",
    [
        JaccardSettings(3, 90, block_rows=8, text_block_bytes=30_000),
        JaccardSettings(5, 80, block_entries=1_500),
        JaccardSettings(1, 50, block_rows=16),
    ],
)
def test_pairs_and_components_match_brute_force(spark, as_if_large, settings):
    texts = make_edge_case_corpus()
    shingle_sets = [shingle_set(text, settings.words_per_shingle) for text in texts]
    canonical_ids = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    join = JaccardJoin(documents(spark, texts), settings)
    assert_same_rows(join.components(), components(shingle_sets, settings.min_percent))
    assert_same_rows(
        join.membership(),
        [
            (doc_id, len(shingles), canonical_ids[doc_id])
            for doc_id, shingles in enumerate(shingle_sets)
        ],
    )
    pairs = list(brute_force_similar_pairs(shingle_sets, settings.min_percent))
    assert_same_rows(
        join.pairs(), [pair for pair in pairs if {*pair[:2]} <= {*canonical_ids}]
    )
    degrees = Counter(doc_id for pair in pairs for doc_id in pair[:2])
    assert_same_rows(
        join.link_counts(),
        [
            (doc_id, len(shingles), degrees[doc_id])
            for doc_id, shingles in enumerate(shingle_sets)
        ],
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(12)]
    other_words = [f"v{i}" for i in range(11)]
    texts = [
        " ".join(part) for part in (words, words[:-1], other_words, other_words[:-1])
    ]
    result = JaccardJoin(documents(spark, texts), JaccardSettings(3, 90)).components()
    assert_same_rows(result, [(0, 10, 0), (1, 9, 0), (2, 9, 2), (3, 8, 3)])


def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    original, tile_counts = generate_text(1, 300), []
    # Each near duplicate matches the original but rarely matches another near duplicate.
    texts = [
        *(replace_random_words(original, seed, 5) for seed in range(400)),
        original,
    ]
    original_connect = JaccardJoin._connect

    def connect_spy(join, tiles, known=None):
        tile_counts.append(tiles.count())
        return original_connect(join, tiles, known)

    monkeypatch.setattr(jaccard.JaccardJoin, "_connect", connect_spy)
    result = JaccardJoin(
        documents(spark, texts), JaccardSettings(block_rows=10)
    ).components()
    assert {row["component_id"] for row in result.collect()} == {0}
    assert sum(tile_counts) < 3 * len(texts) / 10


def test_clusters_near_duplicates_that_share_an_id(spark):
    original = generate_text(1, 300)
    unrelated = generate_text(2, 300)
    rows = [
        *((5, replace_random_words(original, seed, 1)) for seed in range(40)),
        (5, original),
        (8, original),
        (9, unrelated),
    ]
    result = JaccardJoin(
        create_documents_df(spark, rows), JaccardSettings(block_rows=10)
    ).components()
    assert_same_rows(
        result.select("doc_id", "component_id"), [*[(5, 5)] * 41, (8, 5), (9, 9)]
    )


def test_similar_document_groups_matches_brute_force(spark, data_dir):
    shingle_sets = [shingle_set(row["text"], 3) for row in load_documents(data_dir)]
    assert_same_rows(
        similar_document_groups(spark, data_dir), components(shingle_sets, 90)
    )


def test_deduplication_keeps_one_row_per_group(spark):
    a = generate_text(1, 200)
    b = generate_text(2, 200)
    retained_rows = [(-5, a), (7, b), (None, a), (None, a), (8, None), (9, "")]
    docs = with_conflicting_columns(
        create_documents_df(
            spark,
            [*retained_rows, (3, replace_random_words(a, 1, 1)), (7, b), (2**62, b)],
        ),
        "component_id",
        "block",
    )
    assert_same_rows(
        drop_near_duplicates(docs),
        [(*row, "extra", "extra", "extra") for row in retained_rows],
    )
    assert drop_near_duplicates(docs.limit(0)).collect() == []


@pytest.mark.parametrize("columns", [60, 200_000])
def test_overlap_counts_are_exact_for_dense_and_sparse_columns(columns):
    rng = np.random.default_rng(0)
    rows = [rng.choice(columns, rng.integers(50), replace=False) for _ in range(300)]
    block = Ragged(np.concatenate(rows), counts_to_offsets([len(row) for row in rows]))
    expected = [[len({*a} & {*b}) for b in rows[100:]] for a in rows]
    assert count_overlaps(block, block.slice(slice(100, 300))).tolist() == expected
