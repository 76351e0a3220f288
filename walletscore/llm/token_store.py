"""Store a corpus as a single stream of token ids, in grammar-compressed shards that support random access.

``shards/`` has one Parquet row per shard, with its compressed bytes (see ``grammar``), document ids and
document lengths. Each task writes one partition (``part``), a contiguous range of documents. ``parts/``
holds each partition's stream offsets; it is written last, so its presence marks the store as complete.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)

from walletscore.llm.grammar import DEFAULT_PASSES, Grammar
from walletscore.llm.ragged import Ragged, balanced_slices, counts_to_offsets
from walletscore.llm.tokenization import TextEncoder, broadcast_encoder
from walletscore.llm.workers import MEGABYTE, bounded_slices, sanitize_text

SHARD_TOKENS = 2**20
# Each batch scans the word cache once, so large batches amortise that cost and leave more time for compression.
_BATCH_BYTES = 20 * MEGABYTE

_SHARD_SCHEMA = "part int, start_in_part long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, grammar binary"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
# Shards are large values, so Parquet should flush pages and row groups after only a few rows.
_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(16 * MEGABYTE),
}


@dataclass(frozen=True)
class TokenStore:
    """A token store backed by a directory on any Spark-accessible file system."""

    spark: SparkSession
    path: str

    def write(
        self,
        documents: DataFrame,
        tokenizer_path: str,
        end_id: int,
        shard_tokens: int = SHARD_TOKENS,
        passes: int = DEFAULT_PASSES,
    ) -> None:
        """Write each text's token ids, followed by ``end_id``, in ascending ``doc_id`` order. Never overwrites.

        Null text is treated as empty. Null ids sort first, and rows with duplicate ids are all stored,
        ordered by text hash. Documents are never split across shards. Other columns are ignored.
        """
        input_df = documents.select(
            col("doc_id").cast("long"), sanitize_text("text").alias("text")
        )
        sorted_df = input_df.orderBy("doc_id", xxhash64("text")).withColumn(
            "part", spark_partition_id()
        )
        compress = partial(
            _compress_shards,
            broadcast_encoder(self.spark, tokenizer_path),
            end_id,
            shard_tokens,
            passes,
        )
        sorted_df.mapInArrow(compress, _SHARD_SCHEMA).write.options(
            **_PARQUET_OPTIONS
        ).parquet(f"{self.path}/shards")

        # One row per write task, so the unpartitioned window and the broadcast of its result stay small.
        part_sizes = (
            self._stored_shards().groupBy("part").agg(F.sum("n_tokens").alias("size"))
        )
        stop = F.sum("size").over(Window.orderBy("part"))
        parts = part_sizes.select(
            "part", (stop - col("size")).alias("part_start"), stop.alias("part_stop")
        )
        parts.write.parquet(f"{self.path}/parts")

    def shards(self) -> DataFrame:
        """Return the stored shards with their ``start`` offsets in the stream."""
        joined_df = self._stored_shards().join(broadcast(self._parts()), "part")
        start = col("part_start") + col("start_in_part")
        return joined_df.select(
            "part", start.alias("start"), "n_tokens", "doc_ids", "doc_tokens", "grammar"
        )

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` offset, ``n_tokens`` and ``ids`` (little-endian 32-bit)."""
        shards = self.shards().select("start", "doc_ids", "doc_tokens", "grammar")
        return shards.mapInArrow(_decode_documents, _DOCUMENT_SCHEMA)

    def fetch(self, requested_ids: DataFrame) -> DataFrame:
        """Return the ``documents`` rows whose ``doc_id`` is in ``requested_ids``, decoding only their symbols.

        ``requested_ids`` can be any size. Null, unknown and duplicate ids are ignored, as are other columns.
        """
        shards = self.shards().select("start", "doc_ids", "doc_tokens", "grammar")
        ids_by_shard = (
            shards.select("start", explode(array_distinct("doc_ids")).alias("doc_id"))
            .join(requested_ids.select("doc_id").distinct(), "doc_id", "left_semi")
            .groupBy("start")
            .agg(collect_list("doc_id").alias("wanted"))
        )
        return shards.join(ids_by_shard, "start").mapInArrow(
            _decode_selected_documents, _DOCUMENT_SCHEMA
        )

    def span(self, start: int, stop: int) -> DataFrame:
        """Return the tokens in ``[start, stop)`` as one row of ``start`` and ``ids`` per overlapping shard.

        Reads only the files of overlapping partitions and decodes only the symbols in the range.
        """
        parts = self._parts().where(
            (col("part_start") < stop) & (col("part_stop") > start)
        )
        shards = self.shards().where(
            col("part").between(*parts.agg(F.min("part"), F.max("part")).first())
        )
        overlaps = greatest("start", lit(start)) < least(
            col("start") + col("n_tokens"), lit(stop)
        )
        decode = partial(_decode_span, start, stop)
        return (
            shards.where(overlaps)
            .select("start", "grammar")
            .mapInArrow(decode, "start long, ids binary")
        )

    def _stored_shards(self) -> DataFrame:
        return self.spark.read.schema(_SHARD_SCHEMA).parquet(f"{self.path}/shards")

    def _parts(self) -> DataFrame:
        return self.spark.read.schema(
            "part int, part_start long, part_stop long"
        ).parquet(f"{self.path}/parts")


def _compress_shards(
    encoder: Callable[[], TextEncoder],
    end_id: int,
    shard_tokens: int,
    passes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    tokens_written = 0
    for batch in batches:
        for row_slice in bounded_slices(batch["text"], batch_bytes=_BATCH_BYTES):
            documents = batch[row_slice]
            ids = encoder().encode(documents["text"]).appending(end_id)
            for shard_slice in balanced_slices(ids.lengths, shard_tokens):
                shard = ids.slice(shard_slice)
                yield pa.record_batch(
                    {
                        "part": documents["part"][:1],
                        "start_in_part": [tokens_written],
                        "n_tokens": [len(shard.values)],
                        "doc_ids": pa.ListArray.from_arrays(
                            [0, len(shard)], documents["doc_id"][shard_slice]
                        ),
                        "doc_tokens": [shard.lengths],
                        "grammar": [Grammar.compress(shard.values, passes).to_bytes()],
                    }
                )
                tokens_written += len(shard.values)


def _decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, doc_tokens, grammar in zip(*batch.columns, strict=True):
            ids = Ragged(
                Grammar.from_bytes(grammar.as_py()).decode(),
                counts_to_offsets(doc_tokens.values.to_numpy()),
            )
            columns = [
                doc_ids.values,
                start.as_py() + ids.starts,
                ids.lengths,
                ids.to_binary(),
            ]
            yield pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids"])


def _decode_selected_documents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, doc_tokens, shard, requested_ids in zip(
            *batch.columns, strict=True
        ):
            grammar, offsets = Grammar.from_bytes(shard.as_py()), counts_to_offsets(
                doc_tokens.values.to_numpy()
            )
            indices = pc.indices_nonzero(
                pc.is_in(doc_ids.values, requested_ids.values)
            ).to_pylist()
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values.take(indices),
                    "start": start.as_py() + offsets[indices],
                    "n_tokens": doc_tokens.values.take(indices),
                    "ids": [
                        grammar.decode(offsets[i], offsets[i + 1]).tobytes()
                        for i in indices
                    ],
                }
            )


def _decode_span(
    start: int, stop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard_start, grammar in zip(
            batch["start"].to_pylist(), batch["grammar"], strict=True
        ):
            overlap_start = max(start, shard_start)
            ids = Grammar.from_bytes(grammar.as_py()).decode(
                overlap_start - shard_start, stop - shard_start
            )
            yield pa.record_batch({"start": [overlap_start], "ids": [ids.tobytes()]})
