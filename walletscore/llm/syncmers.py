"""Document fingerprints from closed syncmers (Edgar, "Syncmers are more sensitive than minimizers", 2021).

A k-mer (a window of k characters) is an anchor if its first or last s-mer has the minimum hash.
Selection depends only on the k-mer, so a passage has the same anchors regardless of its position,
and consecutive anchors are at most k - s characters apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from walletscore.llm.ragged import Ragged, counts_to_offsets
from walletscore.llm.text import code_points, mix64
from walletscore.llm.workers import (
    MEGABYTE,
    apply_batched_udf,
    sanitize_text,
    make_struct_array,
)

# A fingerprint stores one record per anchor, in text order: its hash and distance from the previous anchor.
ANCHOR_DTYPE = np.dtype([("hash", "<u4"), ("gap", "u1")])
_SPAN_TYPE = pa.struct(
    [("start_a", pa.int64()), ("start_b", pa.int64()), ("length", pa.int64())]
)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Syncmers:
    """Column functions for syncmer fingerprints with k-mer length ``k`` and s-mer length ``s``.

    About 2 in ``k - s + 1`` k-mers are anchors. Rows are processed independently, without a shuffle.
    """

    k: int = 24
    s: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k <= np.iinfo(ANCHOR_DTYPE["gap"]).max:
            raise ValueError(
                f"s must be positive and below k, and k at most 255: {self}"
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the text's anchors as bytes. The first and last k-mers are always included for full coverage.

        Null or empty text has no anchors; any other text of at most ``k`` characters has one.
        """
        return apply_batched_udf(
            self._fingerprints, "binary", sanitize_text(text), batch_bytes=MEGABYTE // 4
        )

    def anchors(self, fingerprint: Column | str) -> Column:
        """Unpack a fingerprint into (``start``, ``hash``) structs for indexing or joins. Null is treated as empty."""
        return apply_batched_udf(
            _unpack_anchors,
            "array<struct<start: long, hash: long>>",
            _null_to_empty(fingerprint),
        )

    def likeness(self, a: Column | str, b: Column | str) -> Column:
        """Return the Jaccard similarity of two fingerprints, or 1 if both are empty. Null is treated as empty."""
        return apply_batched_udf(
            _batch_similarity, "double", _null_to_empty(a), _null_to_empty(b)
        )

    def compare(self, *texts: Column | str) -> Column:
        """Return an array with each text's ``fingerprint`` and its similarity (``likeness``) to the first text.

        Uses a single Python UDF call, whereas the separate functions need one each.
        """

        def compare_batch(*columns: pa.Array) -> pa.Array:
            fps = [self._fingerprints(column) for column in columns]
            results = pa.concat_arrays(
                [
                    make_struct_array(
                        fingerprint=fp, likeness=_batch_similarity(fps[0], fp)
                    )
                    for fp in fps
                ]
            )
            row_major_order = (
                np.arange(len(results)).reshape(len(columns), -1).T.ravel()
            )
            return pa.ListArray.from_arrays(
                range(0, len(results) + 1, len(columns)), results.take(row_major_order)
            )

        return_type = "array<struct<fingerprint: binary, likeness: double>>"
        return apply_batched_udf(compare_batch, return_type, *map(sanitize_text, texts))

    def shared_spans(self, a: Column | str, b: Column | str) -> Column:
        """Return the spans shared by two fingerprinted texts, as an array of (``start_a``, ``start_b``, ``length``).

        Positions are zero-based character offsets. Spans start and end at anchors, so they may miss up to
        ``k - s`` characters at either end of a passage. Texts shorter than ``k`` are padded to that length.
        """

        def align_batch(first: pa.Array, second: pa.Array) -> pa.Array:
            return pa.array(
                [self._spans(*pair) for pair in _iter_fingerprint_pairs(first, second)],
                pa.list_(_SPAN_TYPE),
            )

        return_type = "array<struct<start_a: long, start_b: long, length: long>>"
        return apply_batched_udf(
            align_batch, return_type, _null_to_empty(a), _null_to_empty(b)
        )

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        characters = code_points(
            pc.if_else(pc.equal(texts, ""), "", pc.utf8_rpad(texts, self.k, "\0"))
        )
        smer_hashes = substring_hashes(np.pad(characters.values, (0, self.k)), self.s)
        size = len(characters.values)
        last = self.k - self.s
        is_anchor = (
            np.minimum(smer_hashes[:size], smer_hashes[last : last + size])
            == _sliding_minimum(smer_hashes, last + 1)[:size]
        )
        non_empty = characters.lengths > 0
        last_kmer_starts = characters.offsets[1:][non_empty] - self.k
        is_anchor[last_kmer_starts[:, None] + np.arange(1, self.k)] = False
        is_anchor[characters.starts[non_empty]] = is_anchor[last_kmer_starts] = True

        positions = np.flatnonzero(is_anchor)
        hashes = np.zeros(len(positions), np.uint64)
        for shift in (*range(0, last, self.s), last):
            hashes = mix64(hashes + smer_hashes[positions + shift])
        anchors = Ragged(
            np.empty(len(positions), ANCHOR_DTYPE),
            np.searchsorted(positions, characters.offsets),
        )
        anchors.values["hash"], anchors.values["gap"] = hashes, np.diff(
            positions, prepend=0
        )
        anchors.values["gap"][anchors.starts[non_empty]] = 0
        return anchors.to_binary()

    def _spans(self, a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int]]:
        """Merge matching anchors into spans when they overlap and have the same offset between the two texts."""
        _, idx_a, idx_b = np.intersect1d(
            _occurrence_keys(a),
            _occurrence_keys(b),
            assume_unique=True,
            return_indices=True,
        )
        order = np.argsort(idx_a)
        pos_a = np.cumsum(a["gap"], dtype=np.int64)[idx_a[order]]
        pos_b = np.cumsum(b["gap"], dtype=np.int64)[idx_b[order]]
        is_boundary = np.ones(len(order) + 1, bool)
        is_boundary[1:-1] = (np.diff(pos_a) != np.diff(pos_b)) | (
            np.diff(pos_a) > self.k
        )
        is_start = is_boundary[:-1]
        is_end = is_boundary[1:]
        lengths = pos_a[is_end] + self.k - pos_a[is_start]
        return list(
            zip(
                pos_a[is_start].tolist(),
                pos_b[is_start].tolist(),
                lengths.tolist(),
                strict=True,
            )
        )


def substring_hashes(characters: np.ndarray, size: int) -> np.ndarray:
    """Return a 32-bit hash of every substring of length ``size``."""
    hashes = np.zeros(len(characters) - size + 1, np.uint32)
    for shift in range(size):
        hashes += characters[shift : shift + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 15
    return hashes * _HASH_MULTIPLIER


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _unpack_anchors(fingerprints: pa.Array) -> pa.Array:
    anchors = Ragged.of_bytes(fingerprints, ANCHOR_DTYPE)
    cumulative_gaps = counts_to_offsets(anchors.values["gap"])
    starts = cumulative_gaps[1:] - anchors.spread(cumulative_gaps[anchors.starts])
    anchor_structs = make_struct_array(
        start=starts, hash=anchors.values["hash"].astype(np.int64)
    )
    return pa.ListArray.from_arrays(
        pa.array(anchors.offsets, pa.int32()), anchor_structs
    )


def _occurrence_keys(anchors: np.ndarray) -> np.ndarray:
    """Key each anchor by its hash and occurrence index, so duplicate hashes are matched in order."""
    order = np.argsort(anchors["hash"], kind="stable")
    hashes = anchors["hash"][order].astype(np.int64)
    keys = np.empty(len(order), np.int64)
    keys[order] = hashes << 31 | np.arange(len(order)) - hashes.searchsorted(hashes)
    return keys


def _iter_fingerprint_pairs(
    first: pa.Array, second: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return zip(
        Ragged.of_bytes(first, ANCHOR_DTYPE),
        Ragged.of_bytes(second, ANCHOR_DTYPE),
        strict=True,
    )


def _batch_similarity(first: pa.Array, second: pa.Array) -> pa.Array:
    return pa.array(
        [_jaccard_similarity(*pair) for pair in _iter_fingerprint_pairs(first, second)],
        pa.float64(),
    )


def _jaccard_similarity(a: np.ndarray, b: np.ndarray) -> float:
    hashes_a = np.sort(a["hash"])
    hashes_b = np.sort(b["hash"])
    # Multiset intersection: the n-th occurrence of a hash matches if the other text has at least n occurrences.
    match_indices = (
        hashes_b.searchsorted(hashes_a)
        + np.arange(len(hashes_a))
        - hashes_a.searchsorted(hashes_a)
    )
    intersection_size = np.count_nonzero(
        match_indices < hashes_b.searchsorted(hashes_a, side="right")
    )
    union_size = len(hashes_a) + len(hashes_b) - intersection_size
    return intersection_size / union_size if union_size else 1.0


def _null_to_empty(fingerprint: Column | str) -> Column:
    return coalesce(fingerprint, lit(b""))
