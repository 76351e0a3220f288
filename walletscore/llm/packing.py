"""Pack documents into training sequences, splitting only those that exceed the sequence length.

Uses best-fit decreasing bin packing with a segment tree, following Ding et al., "Fewer Truncations
Improve Language Modeling" (2024).
"""

from __future__ import annotations

import math
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    struct,
    transform,
    when,
    xxhash64,
)

from walletscore.llm.ragged import Ragged, ranges, counts_to_offsets
from walletscore.llm.tokenization import broadcast_encoder
from walletscore.llm.workers import MEGABYTE, apply_batched_udf, sanitize_text
from walletscore.scale.skew import SkewedKeys
from walletscore.sources.workspace import materialize

SEQUENCE_TOKENS = 2048
PIECES_PER_GROUP = 100_000
_BYTES_PER_ID = 4
_BATCH_BYTES = 8 * MEGABYTE


def chunk_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian uint32). A null or empty text yields one chunk containing
    only ``end_id``. Duplicate rows yield duplicate chunks, and other columns are ignored.
    """
    get_encoder = broadcast_encoder(documents.sparkSession, tokenizer_path)

    def encode_and_chunk(texts: pa.Array) -> pa.Array:
        ids = get_encoder().encode(texts).appending(end_id)
        counts = -(-ids.lengths // capacity)
        starts = np.repeat(ids.starts, counts) + capacity * ranges(
            np.zeros_like(counts), counts
        )
        chunked_ids = Ragged(ids.values, np.append(starts, len(ids.values)))
        return pa.ListArray.from_arrays(
            pa.array(counts_to_offsets(counts), pa.int32()), chunked_ids.to_binary()
        )

    chunks = apply_batched_udf(
        encode_and_chunk,
        "array<binary>",
        sanitize_text("text"),
        batch_bytes=_BATCH_BYTES,
    )
    return (
        documents.select("doc_id", chunks.alias("pieces"))
        .select("doc_id", posexplode("pieces").alias("piece", "ids"))
        .select(
            "doc_id",
            "piece",
            (col("piece").cast("long") * capacity).alias("start"),
            (octet_length("ids") / _BYTES_PER_ID).cast("long").alias("length"),
            "ids",
        )
    )


def pack_best_fit(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Assign each chunk (``doc_id``, ``piece``, ``length``) a ``sequence_id`` and ``offset``, leaving no gaps.

    Chunks are hash-partitioned into groups of about ``pieces_per_group``, which share the corpus's length
    distribution and are packed independently. The overhead is about one sequence per group. Length ties are
    broken by ``doc_id`` and ``piece``, so distinct chunks get the same placement under any input partitioning.

    Duplicate rows and rows with a null id are packed normally. Existing ``sequence_id`` and ``offset`` columns are
    replaced; others are preserved. Raises ``ValueError`` if a length is null or outside 1 to ``capacity``.
    """
    row_id = f"row_{uuid4().hex}"
    indexed = chunks.drop("sequence_id", "offset").withColumn(
        row_id, monotonically_increasing_id()
    )
    materialized = materialize(indexed, "pieces")
    n_rows, n_valid = materialized.agg(
        count("*"), count_if(col("length").between(1, capacity))
    ).first()
    if n_valid < n_rows:
        raise ValueError(
            f"{n_rows - n_valid} pieces do not have a length from 1 to {capacity}"
        )
    n_groups = max(math.ceil(n_rows / pieces_per_group), 1)

    def pack_group(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [
                ("length", "descending"),
                *((name, "ascending") for name in ("doc_id", "piece", row_id)),
            ]
        )
        bins, offsets = best_fit(group["length"].to_pylist(), capacity)
        return pa.table(
            {
                row_id: group[row_id],
                "sequence_id": bins * n_groups + key[0].as_py(),
                "offset": offsets,
            }
        )

    key_hash = xxhash64("doc_id", "piece")
    is_skewed_key = key_hash.isin(
        *SkewedKeys.find(materialized, ["doc_id", "piece"], n_rows).hashes
    )
    group_id = pmod(
        when(is_skewed_key, xxhash64(row_id)).otherwise(key_hash), lit(n_groups)
    )
    assignments = (
        materialized.select(
            row_id, "doc_id", "piece", "length", group_id.alias("group")
        )
        .groupBy("group")
        .applyInArrow(pack_group, f"{row_id} long, sequence_id long, offset long")
    )
    return materialized.join(assignments, row_id).drop(row_id)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed chunks into one row per sequence, with binary ``ids`` and ``segments`` for attention masks."""
    sorted_chunks = array_sort(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            "n_tokens",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            transform("parts", lambda chunk: chunk.dropFields("ids")).alias("segments"),
        )
    )


def best_fit(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, in order, to the fullest bin it fits in. Return each item's bin id and offset."""
    open_bins, n_bins = _OpenBins(capacity), 0
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    for i, length in enumerate(lengths):
        bin_id, remaining = open_bins.take_tightest(length) or (n_bins, capacity)
        n_bins += bin_id == n_bins
        bins[i], offsets[i] = bin_id, capacity - remaining
        if remaining > length:
            open_bins.add(bin_id, remaining - length)
    return bins, offsets


class _OpenBins:
    """Open bins indexed by remaining capacity, using a segment tree whose nodes hold their subtree's maximum."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity)]

    def add(self, bin_id: int, remaining: int) -> None:
        self._bins[remaining].append(bin_id)
        self._set_leaf(remaining, remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the fullest bin that fits ``length`` and return its id and remaining capacity, or None if none fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        remaining = node - self._leaves
        bin_id = self._bins[remaining].pop()
        if not self._bins[remaining]:
            self._set_leaf(remaining, 0)
        return bin_id, remaining

    def _set_leaf(self, remaining: int, value: int) -> None:
        node = self._leaves + remaining
        while node and self._largest[node] != value:
            self._largest[node] = value
            node, value = node // 2, max(value, self._largest[node ^ 1])
