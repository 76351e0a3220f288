"""A transactional store of Parquet tables that an incremental job updates one batch at a time.

A batch writes only its own rows to a new directory, then commits a small manifest of the live
directories. Commits are atomic across tables, and applied batches are tracked by batch ID. Recent
(delta) directories are regularly compacted into the table's partitions, so lookups can prune the
partitions they do not need. A store supports only one writer at a time.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import reduce
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bool_or,
    col,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from walletscore.scale.filters import apply_bloom_filter
from walletscore.sources import filesystem
from walletscore.sources.versions import NothingPublishedError
from walletscore.sources.workspace import COMPACT_CODEC, scratch_directory, write_table

BUCKETS_SETTING = "spark.walletscore.storeBuckets"
DEFAULT_BUCKETS = 256

SLICE = "_slice"
_VERSION, _PARTITION = "_version", "partition"

# Bytes of compressed Parquet that a task sorts in memory. Each task gets several slices to reduce hash skew.
_BYTES_PER_TASK = 2**23
_SLICES_PER_TASK = 4


@dataclass(frozen=True)
class Table:
    """A table definition. Writes are upserts if ``keys`` is set, and appends otherwise.

    The table is partitioned by ``day``, an SQL expression for the day number, or bucketed by a hash of
    ``bucketed_by``. Either must be derivable from the lookup columns.
    """

    name: str
    keys: tuple[str, ...] = ()
    bucketed_by: tuple[str, ...] = ()
    day: str = "0"

    def partition(self, num_buckets: int) -> Column:
        """Return an expression for a row's partition number."""
        partition_expr = (
            pmod(xxhash64(*self.bucketed_by), lit(num_buckets))
            if self.bucketed_by
            else expr(self.day)
        )
        return partition_expr.alias(_PARTITION)


@dataclass
class TableManifest:
    """A table's live directories: deltas in ``recent``, and compacted ones with row counts by partition in ``filed``."""

    recent: list[str] = field(default_factory=list)
    filed: dict[str, list[tuple[str, int]]] = field(default_factory=dict)


class TableStore:
    """A set of tables under one root.

    A table is compacted once it has ``max_recent`` delta directories, or when one exceeds ``max_bytes``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        max_recent: int = 8,
        max_bytes: int = 2**26,
    ) -> None:
        self.spark = spark
        self.root = root
        self.max_recent = max_recent
        self.max_bytes = max_bytes
        self._version = 0

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has already been committed."""
        return any(
            first <= batch_id <= last for first, last in self._manifest()["applied"]
        )

    @contextmanager
    def batch(self, batch_id: int | None = None) -> Iterator[Batch]:
        """Open a batch whose writes are committed atomically when the block succeeds.

        Tables materialised within the block are removed when it exits.
        """
        manifest = self._manifest()
        version = self._version + 1
        batch = Batch(self, f"{version:09d}_{uuid4().hex}", manifest)
        try:
            with scratch_directory(self.spark, "batch"):
                yield batch
        except Exception:
            filesystem.remove_owned_folder(self.spark, f"{self.root}/{batch.folder}")
            raise
        if batch_id is not None:
            ranges = manifest["applied"]
            ranges.append(
                [
                    (
                        ranges.pop()[0]
                        if ranges and ranges[-1][1] == batch_id - 1
                        else batch_id
                    ),
                    batch_id,
                ]
            )
        staging_path = f"{self.root}/{batch.folder}/manifest.json"
        filesystem.write_text(self.spark, staging_path, json.dumps(manifest))
        filesystem.move_file(self.spark, staging_path, self._manifest_path(version))

    def read(
        self,
        table: Table,
        like: DataFrame | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Read a snapshot of the table; later batches do not change the returned DataFrame.

        Args:
            table: The table to read.
            like: Supplies the read schema. If set, a table that was never written is returned
                empty instead of raising an error.
            matching: Lookup keys. Only rows that match this DataFrame on its columns are returned.
        """
        # If every partition is pruned, any one directory is enough to infer the schema.
        paths = self.parts(table, matching) or (
            [] if like is not None else self.parts(table)[:1]
        )
        if paths:
            return _scan(self.spark, table, paths, like, matching)
        if like is None:
            raise NothingPublishedError(
                f"No table {table.name!r} has been published at {self.root}"
            )
        return like.limit(0)

    def read_near(self, table: Table, like: DataFrame, keys: DataFrame) -> DataFrame:
        """Read an append-only table's rows that match ``keys``, plus Bloom filter false positives, without a shuffle."""
        paths = self.parts(table, keys)
        return (
            apply_bloom_filter(_scan(self.spark, table, paths, like), keys)
            if paths
            else like.limit(0)
        )

    def parts(self, table: Table, touched_by: DataFrame | None = None) -> list[str]:
        """Return a table's data directories, optionally pruned to those that may hold rows matching ``touched_by``."""
        manifest = self._manifest()
        table_manifest = TableManifest(**manifest["tables"].get(table.name, {}))
        partitions = table_manifest.filed
        if touched_by is not None and len(partitions) > 1:
            partitions = _partition_sizes(
                touched_by, table.partition(manifest["buckets"])
            )
        compacted_dirs = [
            path
            for partition in partitions
            for path, _ in table_manifest.filed.get(partition, ())
        ]
        return [
            f"{self.root}/{path}" for path in compacted_dirs + table_manifest.recent
        ]

    def _manifest(self) -> dict:
        """Load the latest manifest. Versions are contiguous, so exponential search avoids a directory listing."""
        version, step = self._version, 1
        while step:
            found = filesystem.exists(self.spark, self._manifest_path(version + step))
            version, step = (
                (version + step, 2 * step) if found else (version, step // 2)
            )
        self._version = version
        if version:
            return json.loads(
                filesystem.read_text(self.spark, self._manifest_path(version))
            )
        return {
            "buckets": int(self.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))),
            "applied": [],
            "tables": {},
        }

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/manifests/{version:09d}.json"


@dataclass(frozen=True)
class Batch:
    """An open batch. Its writes are not visible to ``store.read`` until it commits."""

    store: TableStore
    folder: str
    manifest: dict
    source_bytes: int = 0

    @property
    def is_bulk(self) -> bool:
        """Whether the batch's source data exceeds the size limit for a delta directory."""
        return self.source_bytes > self.store.max_bytes

    def sized_for(self, source_df: DataFrame) -> Batch:
        """Return a copy of this batch sized from its materialised source. A large source makes it a bulk load."""
        source_bytes = sum(
            filesystem.total_bytes(self.store.spark, unquote(file))
            for file in source_df.inputFiles()
        )
        return replace(self, source_bytes=source_bytes)

    def arrange(self, table: Table, df: DataFrame) -> DataFrame:
        """Repartition by a new ``SLICE`` column. Each slice belongs to one bucket; larger batches use more slices."""
        num_buckets = self.manifest["buckets"]
        num_tasks = max(
            math.ceil(self.source_bytes / _BYTES_PER_TASK),
            self.store.spark.sparkContext.defaultParallelism,
        )
        num_slices = num_buckets * math.ceil(num_tasks * _SLICES_PER_TASK / num_buckets)
        return df.withColumn(SLICE, table.partition(num_slices)).repartition(
            num_tasks, SLICE
        )

    def load(self, table: Table, df: DataFrame, arranged: bool = False) -> None:
        """Insert rows with new keys directly into their partitions.

        Call at most once per table and batch; it may be used alongside ``write``. Set ``arranged``
        if ``df`` still has the partitioning from ``arrange``, to write it without a shuffle.
        """
        table_manifest = TableManifest(**self.manifest["tables"].get(table.name, {}))
        self._file(
            table, table_manifest, df, f"{self.folder}/{table.name}.new", arranged
        )
        self.manifest["tables"][table.name] = vars(table_manifest)

    def write(self, table: Table, df: DataFrame) -> DataFrame:
        """Append or upsert rows, once per table and batch, and return them as read back from storage.

        A bulk load into a new table is written directly to its partitions.
        """
        table_manifest = TableManifest(**self.manifest["tables"].get(table.name, {}))
        if self.is_bulk and not (table_manifest.recent or table_manifest.filed):
            written_df = self._file(
                table, table_manifest, df, f"{self.folder}/{table.name}.loaded"
            )
            if table_manifest.filed:
                self.manifest["tables"][table.name] = vars(table_manifest)
                return written_df
        written_df = write_table(df, self._path(table), COMPACT_CODEC)
        table_manifest.recent.append(f"{self.folder}/{table.name}")
        is_large = (
            filesystem.total_bytes(self.store.spark, self._path(table))
            > self.store.max_bytes
        )
        if is_large or len(table_manifest.recent) >= self.store.max_recent:
            self._file_recent(table, table_manifest, written_df)
        self.manifest["tables"][table.name] = vars(table_manifest)
        return written_df

    def write_and_gather(
        self, table: Table, df: DataFrame, by: Sequence[str]
    ) -> DataFrame:
        """Call ``write``, then return all the table's rows in the affected groups, which must be bounded in size."""
        written_df = self.write(table, df)
        existing_paths = self.store.parts(table, touched_by=written_df)
        if not existing_paths:
            return written_df
        return _scan(
            self.store.spark,
            table,
            [*existing_paths, self._path(table)],
            written_df,
            written_df.select(*by),
        )

    def add_unseen(
        self, table: Table, df: DataFrame, *other_tables: Table
    ) -> DataFrame:
        """Append and return the distinct rows that are not already in ``table`` or ``other_tables``."""
        existing_dfs = (
            self.store.read_near(source, like=df, keys=df)
            for source in (table, *other_tables)
        )
        return self.write(
            table, _difference(df, reduce(DataFrame.unionByName, existing_dfs))
        )

    def _file_recent(
        self, table: Table, table_manifest: TableManifest, like: DataFrame
    ) -> None:
        """Compact the deltas into one new directory per affected partition, merging in its smaller directories.

        Compaction is size-tiered: each directory in a partition has over twice the rows of the next. This
        keeps the directory count low, and a row is rewritten only a logarithmic number of times.
        """

        def scan(dirs: Sequence[str]) -> DataFrame:
            return _scan(
                self.store.spark,
                table,
                [f"{self.store.root}/{path}" for path in dirs],
                like,
            )

        partition_expr = table.partition(self.manifest["buckets"])
        source_dirs = list(table_manifest.recent)
        for partition, row_count in _partition_sizes(
            scan(source_dirs), partition_expr
        ).items():
            compacted_dirs = table_manifest.filed.setdefault(partition, [])
            while compacted_dirs and compacted_dirs[-1][1] <= 2 * row_count:
                dir_to_merge, dir_row_count = compacted_dirs.pop()
                source_dirs.append(dir_to_merge)
                row_count += dir_row_count
        self._file(
            table,
            table_manifest,
            scan(source_dirs),
            f"{self.folder}/{table.name}.filed",
        )
        # Keep one directory for an empty table so that its schema can still be inferred.
        table_manifest.recent = (
            [] if table_manifest.filed else table_manifest.recent[-1:]
        )

    def _file(
        self,
        table: Table,
        table_manifest: TableManifest,
        df: DataFrame,
        target: str,
        arranged: bool = False,
    ) -> DataFrame:
        """Write one directory per partition, sorted so that repeated keys compress well, and read the rows back."""
        path = f"{self.store.root}/{target}"
        output_df = df.select("*", table.partition(self.manifest["buckets"]))
        sort_cols = table.keys or table.bucketed_by or df.columns[:1]
        partitioned_df = (
            output_df if arranged else output_df.hint("rebalance", _PARTITION)
        )
        sorted_df = partitioned_df.sortWithinPartitions(_PARTITION, *sort_cols)
        sorted_df.write.parquet(path, partitionBy=_PARTITION, compression=COMPACT_CODEC)
        written_df = self.store.spark.read.schema(output_df.schema).parquet(path)
        for partition, row_count in _partition_sizes(
            written_df, col(_PARTITION)
        ).items():
            table_manifest.filed.setdefault(partition, []).append(
                (f"{target}/{_PARTITION}={partition}", row_count)
            )
        return written_df.drop(_PARTITION)

    def _path(self, table: Table) -> str:
        return f"{self.store.root}/{self.folder}/{table.name}"


def _partition_sizes(df: DataFrame, partition_expr: Column) -> dict[str, int]:
    return {
        str(partition): count
        for partition, count in df.select(partition_expr)
        .groupBy(_PARTITION)
        .count()
        .collect()
    }


def _scan(
    spark: SparkSession,
    table: Table,
    paths: Sequence[str],
    like: DataFrame | None,
    matching: DataFrame | None = None,
) -> DataFrame:
    reader = spark.read if like is None else spark.read.schema(like.schema)
    # Batch directories sort chronologically, so the latest row for a key has the greatest file path.
    df = reader.parquet(*paths).withColumn(_VERSION, col("_metadata.file_path"))
    if matching is not None:
        # Use an inner join, because Spark would push a semi join below the Bloom filter.
        df = (
            apply_bloom_filter(df, matching)
            .join(matching.distinct(), matching.columns)
            .select(*df.columns)
        )
    if table.keys and len(paths) > 1:
        version_rank = row_number().over(
            Window.partitionBy(*table.keys).orderBy(desc(_VERSION))
        )
        df = df.withColumn(_VERSION, version_rank).where(col(_VERSION) == 1)
    return df.drop(_VERSION)


def _difference(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` not in ``other_df``, using one aggregation that deduplicates map-side."""
    tagged_df = df.withColumn("_other", lit(False)).unionByName(
        other_df.withColumn("_other", lit(True))
    )
    return (
        tagged_df.groupBy(*df.columns)
        .agg(bool_or("_other").alias("_other"))
        .where("NOT _other")
        .drop("_other")
    )
