"""Compute exact corpus-wide n-gram counts and join them back to their documents.

Joining one row per n-gram with a counts table would shuffle many times the corpus size and send
all occurrences of a common n-gram to one task. Instead, documents are hash-partitioned into blocks:

1. each block counts its n-grams locally and sends each distinct one to its hash range in a request;
2. each range sums the counts and responds to every block, preserving the key order of its request;
3. each block is cogrouped with its responses.

Blocks and ranges grow in number with the corpus, not in size. When the number of blocks exceeds a
range's fan-in limit, intermediate aggregators (relays) each merge the requests of ``FAN_OUT`` blocks.
All assignments are based on hashes of stored data, so a retried task produces the same requests.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from walletscore.llm.ragged import Ragged, counts_to_offsets, count_by_key
from walletscore.llm.text import mix64
from walletscore.llm.workers import MEGABYTE, ROW_BYTES, sanitize_text
from walletscore.scale.skew import SkewedKeys, salted_join
from walletscore.sources.workspace import materialize

BLOCK_BYTES = 6 * MEGABYTE
# Maximum number of messages a block, relay or range sends or receives. One relay layer scales to 400 TB.
FAN_OUT = 8192
# Maximum number of rows a single id may contribute to a block.
MAX_ROWS_PER_ID = 16

# Nearly all counts are encoded in one byte. This sentinel refers to the next entry in ``large_counts``.
_LARGE_COUNT_THRESHOLD = 255
_COUNTS_SCHEMA = "counts binary, large_counts array<long>"
_REQUEST_SCHEMA = f"block long, key_range long, keys binary, {_COUNTS_SCHEMA}"
_RESPONSE_SCHEMA = f"block long, key_range long, {_COUNTS_SCHEMA}"


class DocumentBlocks:
    """Rows with ``doc_id`` and ``text`` columns, hash-partitioned by id into blocks of about ``block_bytes``.

    If many rows share an id or have a null id, all rows are materialized with a row number and partitioned by it.
    ``markers`` are additional rows, one per id, that are replicated to every block containing that id.
    """

    def __init__(
        self,
        documents: DataFrame,
        block_bytes: int = BLOCK_BYTES,
        markers: DataFrame | None = None,
    ) -> None:
        partition_key = "doc_id"
        if SkewedKeys.find(documents, [partition_key], limit=MAX_ROWS_PER_ID).hashes:
            partition_key = "row_number"
            documents = materialize(
                documents.withColumn(partition_key, monotonically_increasing_id()),
                "numbered-documents",
            )
            if markers is not None:
                markers = salted_join(
                    documents.select("doc_id", partition_key),
                    markers,
                    ["doc_id"],
                    spread_by=partition_key,
                    how="inner",
                )
        df = (
            documents
            if markers is None
            else documents.unionByName(markers, allowMissingColumns=True)
        )
        total_bytes = (
            df.agg(F.sum(zeroifnull(octet_length("text")) + ROW_BYTES)).first()[0] or 0
        )
        self._blocks = max(
            math.ceil(total_bytes / block_bytes),
            df.sparkSession.sparkContext.defaultParallelism,
        )
        block_id = pmod(xxhash64(partition_key), lit(self._blocks))
        self._rows = df.withColumns({"text": sanitize_text("text"), "block": block_id})

    def count(
        self, count_func: Callable[..., tuple], *earlier: DataFrame, key_bytes: int
    ) -> DataFrame:
        """Aggregate per-block counts into corpus-wide totals for ``apply`` or a later ``count``.

        ``count_func(block, *earlier)`` returns the block's distinct 64-bit hashes in ascending order and
        an array with one count, or one row of counts, per hash. Within a range of about a million hashes,
        keys are compared by their low ``key_bytes`` bytes only.
        """
        layer = _AggregationLayer(self._blocks, key_bytes, FAN_OUT)

        def build_requests(block: pa.Table, *totals: np.ndarray) -> pa.Table:
            return layer.ask(block["block"][0].as_py(), *count_func(block, *totals))

        return layer.answer(self.apply(build_requests, _REQUEST_SCHEMA, *earlier))

    def apply(
        self, func: Callable[..., pa.Table], schema: str, *totals: DataFrame
    ) -> DataFrame:
        """Run ``func(block, *totals)`` on each block.

        Each of ``totals`` is passed as a flat array, in the same order as the block's local counts.
        """
        blocks = self._rows.groupBy("block")
        source_ids = range(len(totals))
        if not totals:
            return blocks.applyInArrow(lambda block: func(block), schema)

        def apply_with_totals(block: pa.Table, responses: pa.Table) -> pa.Table:
            responses = responses.sort_by("key_range")
            return func(
                block,
                *(
                    _unpack_counts(responses.filter(pc.equal(responses["source"], i)))
                    for i in source_ids
                ),
            )

        tagged_dfs = (
            responses_df.withColumn("source", lit(i))
            for i, responses_df in enumerate(totals)
        )
        return blocks.cogroup(
            reduce(DataFrame.union, tagged_dfs).groupBy("block")
        ).applyInArrow(apply_with_totals, schema)


@dataclass(frozen=True)
class _AggregationLayer:
    """One level of the aggregation tree, handling count requests from ``senders`` blocks or relays."""

    senders: int
    key_bytes: int
    fan_out: int

    @property
    def ranges(self) -> int:
        return min(self.senders, self.fan_out)

    @property
    def relays(self) -> _AggregationLayer | None:
        return (
            replace(self, senders=math.ceil(self.senders / self.fan_out))
            if self.senders > self.fan_out
            else None
        )

    @property
    def width(self) -> int:
        """Number of bytes sent per key. A relay needs two extra bytes because it subdivides its range."""
        return min(self.relays.width + 2, 8) if self.relays else self.key_bytes

    def ask(
        self, sender_id: int, keys: np.ndarray, counts: np.ndarray, outer_range: int = 0
    ) -> pa.Table:
        """Build one request per hash range present in ``keys``, which must be in ascending order."""
        key_ranges, sizes = count_by_key(
            ((keys >> 32) * np.uint64(self.ranges) >> 32).astype(np.int64)
        )
        offsets = counts_to_offsets(sizes)
        low_bytes = keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : self.width]
        return pa.table(
            {
                "block": np.full(len(key_ranges), sender_id, np.int64),
                "key_range": outer_range * self.ranges + key_ranges,
                "keys": Ragged(low_bytes.ravel(), offsets * self.width).to_binary(),
                **_pack_counts(counts, offsets),
            }
        )

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Return the corpus-wide totals for each request."""
        relays, width = self.relays, self.width
        if not relays:
            return requests_df.groupBy("key_range").applyInArrow(
                lambda requests: _MergedRequests(requests, width).answers(),
                _RESPONSE_SCHEMA,
            )

        def forward_requests(requests: pa.Table) -> pa.Table:
            merged = _MergedRequests(requests, width)
            return relays.ask(
                requests["relay"][0].as_py(),
                merged.keys,
                merged.sums(),
                requests["key_range"][0].as_py(),
            )

        def build_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
            return _MergedRequests(requests, width).answers(
                _unpack_counts(responses.sort_by("key_range"))
            )

        by_relay = requests_df.withColumn(
            "relay", expr(f"block div {self.fan_out}")
        ).groupBy("key_range", "relay")
        responses_df = relays.answer(
            by_relay.applyInArrow(forward_requests, _REQUEST_SCHEMA)
        )
        keyed_responses_df = responses_df.withColumn(
            "outer_range", expr(f"key_range div {relays.ranges}")
        )
        return by_relay.cogroup(
            keyed_responses_df.groupBy("outer_range", "block")
        ).applyInArrow(build_responses, _RESPONSE_SCHEMA)


class _MergedRequests:
    """Requests received by one range or relay, with their distinct ``keys`` rehashed to 64 bits."""

    def __init__(self, requests: pa.Table, width: int) -> None:
        packed_keys = Ragged.of_bytes(requests["keys"].combine_chunks())
        keys = (
            np.pad(packed_keys.values.reshape(-1, width), ((0, 0), (0, 8 - width)))
            .view("<u8")
            .ravel()
        )
        self.keys, self._which = np.unique(mix64(keys), return_inverse=True)
        self._questions = requests
        self._offsets = packed_keys.offsets // width

    def sums(self) -> np.ndarray:
        counts = _unpack_counts(self._questions).reshape(len(self._which), -1)
        return np.column_stack(
            [np.bincount(self._which, column).astype(np.int64) for column in counts.T]
        )

    def answers(self, totals: np.ndarray | None = None) -> pa.Table:
        """Build a response to each request from the per-key ``totals``, defaulting to the local sums."""
        totals_by_key = (
            self.sums() if totals is None else totals.reshape(len(self.keys), -1)
        )
        routing_columns = {
            name: self._questions[name] for name in ("block", "key_range")
        }
        return pa.table(
            {
                **routing_columns,
                **_pack_counts(totals_by_key[self._which], self._offsets),
            }
        )


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    flat = Ragged(counts.ravel(), offsets * math.prod(counts.shape[1:]))
    return {
        "counts": flat.with_values(
            np.minimum(flat.values, _LARGE_COUNT_THRESHOLD).astype(np.uint8)
        ).to_binary(),
        "large_counts": flat.where(flat.values >= _LARGE_COUNT_THRESHOLD).to_lists(),
    }


def _unpack_counts(packed: pa.Table) -> np.ndarray:
    counts = Ragged.of_bytes(packed["counts"].combine_chunks()).values.astype(np.int64)
    counts[counts == _LARGE_COUNT_THRESHOLD] = pc.list_flatten(
        packed["large_counts"]
    ).to_numpy()
    return counts
