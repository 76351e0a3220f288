"""Build and multiply blocks of the sparse document-shingle incidence matrix."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from walletscore.llm.ragged import Ragged, ranges, counts_to_offsets, count_by_key
from walletscore.llm.text import rolling_hashes, hash_words_per_text

_COLUMNS_PER_STRIPE = 1024
# A dense multiply-add is about this many times cheaper than enumerating one row pair.
_DENSE_SPEEDUP = 300


def shingle_incidence(
    texts: pa.Array, words_per_shingle: int
) -> tuple[np.ndarray, Ragged]:
    """Return the sorted 64-bit hashes of all distinct shingles, and each text's indices into those hashes."""
    words = hash_words_per_text(pc.ascii_lower(texts))
    *_, ngram_hashes = rolling_hashes(words, words_per_shingle)
    is_complete = words.positions() + 1 >= words.spread(
        np.minimum(words.lengths, words_per_shingle)
    )
    text_shingles = words.with_values(ngram_hashes).where(is_complete)
    shingles, columns = np.unique(text_shingles.values, return_inverse=True)
    return shingles, sorted_unique_per_row(text_shingles.with_values(columns))


def sorted_unique_per_row(matrix: Ragged) -> Ragged:
    """Sort and deduplicate the column indices within each row."""
    cells, _ = count_by_key(matrix.rows() << 32 | matrix.values)
    return Ragged(
        cells & 0xFFFFFFFF, np.searchsorted(cells, np.arange(len(matrix) + 1) << 32)
    )


def count_overlaps(left: Ragged, right: Ragged) -> np.ndarray:
    """Compute ``left @ right.T`` for blocks whose rows list the keys of their non-zero columns.

    Counts are accumulated over stripes of columns with similar density. Sparse stripes enumerate
    their row pairs, while dense stripes use dense matrix multiplication.
    """
    keys, columns = np.unique(
        np.concatenate([left.values, right.values]), return_inverse=True
    )
    left_columns, right_columns = np.split(columns, [len(left.values)])
    pair_counts = np.bincount(left_columns, minlength=len(keys)) * np.bincount(
        right_columns, minlength=len(keys)
    )
    shared_columns = np.argsort(pair_counts, kind="stable")[
        np.count_nonzero(pair_counts == 0) :
    ]
    left_rows = _transpose(left, left_columns, len(keys))
    right_rows = _transpose(right, right_columns, len(keys))

    counts = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(shared_columns), _COLUMNS_PER_STRIPE):
        stripe = shared_columns[start : start + _COLUMNS_PER_STRIPE]
        a = left_rows.take(stripe)
        b = right_rows.take(stripe)
        if pair_counts[stripe].mean() * _DENSE_SPEEDUP > counts.size:
            counts += (_to_dense(a, len(left)).T @ _to_dense(b, len(right))).astype(
                np.int64
            )
        else:
            n_matches = a.spread(b.lengths)
            cells = (
                np.repeat(a.values * len(right), n_matches)
                + b.values[ranges(a.spread(b.starts), n_matches)]
            )
            counts += np.bincount(cells, minlength=counts.size).reshape(counts.shape)
    return counts


def label_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the lowest node in its connected component, given undirected edges ``(src, dst)``."""
    roots = np.arange(n_nodes)
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _transpose(block: Ragged, columns: np.ndarray, n_columns: int) -> Ragged:
    return Ragged(
        block.rows()[np.argsort(columns)],
        counts_to_offsets(np.bincount(columns, minlength=n_columns)),
    )


def _to_dense(block: Ragged, n_columns: int) -> np.ndarray:
    matrix = np.zeros((len(block), n_columns), np.float32)
    matrix[block.rows(), block.values] = 1
    return matrix
