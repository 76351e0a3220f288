"""An exact Jaccard self-join on word shingles, implemented as a blocked sparse matrix product.

With one row per document and one column per shingle, the matrix times its transpose gives the
overlap of every pair. Nearly all pairs are provably below the threshold and are pruned:

- Single-entry columns contribute to no overlap, and rows left with too few entries cannot match.
- Identical rows are deduplicated and multiplied once, under their lowest id.
- Prefix filtering: with columns sorted by ascending frequency, similar rows share some of their first few
  columns (Bayardo et al., "Scaling Up All Pairs Similarity Search", 2007). Rows are grouped by a prefix
  column, and two groups are compared only if their prefixes overlap and their sizes are compatible.
  Boilerplate shared by a million documents sorts last in each, so it generates no candidate pairs.

The remaining work is split into tiles, each a pair of bounded row blocks that is multiplied in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from walletscore.llm.blocks import BLOCK_BYTES, DocumentBlocks
from walletscore.llm.incidence import (
    label_connected_components,
    count_overlaps,
    shingle_incidence,
    sorted_unique_per_row,
)
from walletscore.llm.ragged import Ragged
from walletscore.llm.text import mix64
from walletscore.scale.components import contract_to_stars
from walletscore.scale.skew import SkewedKeys, salted_join
from walletscore.sources.workspace import (
    drop_materialized,
    materialize,
    new_temp_path,
    scratch_directory,
    write_table,
)

_ROW_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, columns array<long>, "
    "prefix_length long, prefix_overlap long, anchor long, centrality long"
)
# Prefixes are extended until similar rows must share this many columns, which rarely happens by chance.
_PREFIX_OVERLAP = 8


@dataclass(frozen=True)
class JaccardSettings:
    """Join settings. Documents match when the Jaccard similarity of their shingle sets is at least ``min_percent``.

    The three block sizes bound the work per task and never affect the result.
    """

    words_per_shingle: int = 5
    min_percent: int = 80
    block_rows: int = 256
    block_entries: int = 500_000
    text_block_bytes: int = BLOCK_BYTES

    def __post_init__(self) -> None:
        if self.words_per_shingle < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                f"A shingle needs a word, and min_percent must be from 1 to 100: {self}"
            )


class JaccardJoin:
    """Finds similar documents in a corpus. The constructor reads the texts and materializes their reduced matrix.

    A document's shingle set is its distinct n-grams of ``words_per_shingle`` words, split on ASCII whitespace
    with A-Z lower-cased, and compared by 64-bit hash. A shorter text forms a single shingle. Rows with no
    words or a null id never match. Repeated rows count as duplicates of each other, and different texts
    with the same id share their matches. Columns other than ``doc_id`` and ``text`` are ignored.
    """

    def __init__(
        self, documents: DataFrame, settings: JaccardSettings | None = None
    ) -> None:
        self._settings = settings = settings or JaccardSettings()
        blocks = DocumentBlocks(
            documents.select(col("doc_id").cast("long"), "text"),
            settings.text_block_bytes,
        )
        # Frequencies only order the columns and identify singletons, so short-key collisions cannot lose a match.
        frequencies = blocks.count(
            partial(_count_shingle_frequencies, settings), key_bytes=4
        )
        self._rows = materialize(
            blocks.apply(
                partial(_build_reduced_rows, settings), _ROW_SCHEMA, frequencies
            ),
            "shingles",
        )
        first_aggs = [
            first(name).alias(name)
            for name in self._rows.columns
            if name not in ("doc_id", "digest")
        ]
        by_digest = self._rows.dropna(subset="digest").groupBy("digest")
        sets = by_digest.agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("copies"), *first_aggs
        )
        self._sets = materialize(sets, "shingle-sets")

    def membership(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``set_id`` for each input row.

        ``set_id`` is the lowest id with the same non-empty shingle set.
        """
        return self._per_document(
            self._sets.select("digest", col("doc_id").alias("set_id")), col("doc_id")
        )

    def pairs(self) -> DataFrame:
        """Return all matching pairs of distinct ``membership`` sets: ``low``, ``high``, ``overlap`` and ``jaccard``."""
        tiles = _Tiling(self._ungrouped(), self._settings).all_tiles()
        emit_edges = partial(_emit_all_edges, self._settings.min_percent)
        return tiles.mapInArrow(
            emit_edges, "low long, high long, overlap long, jaccard double"
        )

    def link_counts(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``n_links`` for each input row.

        ``n_links`` counts the other rows it matches, including exact duplicates. No pairs are emitted,
        but like ``pairs`` this multiplies every tile of a large cluster.
        """
        tiles = _Tiling(self._ungrouped(), self._settings).all_tiles()
        counts = tiles.mapInArrow(
            partial(_emit_edge_counts, self._settings.min_percent),
            "doc_id long, links long",
        )
        totals = self._sets.join(
            counts.groupBy("doc_id").agg(F.sum("links").alias("links")),
            "doc_id",
            "left",
        )
        n_links = (zeroifnull("links") + col("copies") - 1).alias("n_links")
        return self._per_document(totals.select("digest", n_links), lit(0))

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the lowest connected id) for each input row.

        Large near-duplicate clusters are not compared pairwise. The first pass multiplies each of a cluster's
        blocks with just one other, and the second pass skips tiles whose rows are already connected.
        """
        tiling = _Tiling(self._ungrouped(), self._settings)
        stars = self._connect(tiling.first_tiles())
        if tiling.has_split_groups():
            pending = _with_component_id(tiling.unfinished_rows(), stars)
            component_sizes = pending.groupBy("component_id").count()
            large = component_sizes.where(
                col("count") * col("count") > self._settings.block_rows
            )
            group = when(col("count").isNull(), col("anchor")).otherwise(
                col("component_id")
            )
            regrouped = (
                salted_join(pending, large, ["component_id"], "doc_id")
                .withColumn("group", group)
                .drop("count")
            )
            pending = materialize(regrouped, "unfinished-sets")
            stars = self._connect(_Tiling(pending, self._settings).all_tiles(), stars)
            drop_materialized(pending)
        return self._per_document(
            _with_component_id(self._sets, stars).select("digest", "component_id"),
            col("doc_id"),
        )

    def _ungrouped(self) -> DataFrame:
        return self._sets.withColumns(
            {"group": col("anchor"), "component_id": col("doc_id")}
        )

    def _connect(
        self, tiles: DataFrame, known_edges: DataFrame | None = None
    ) -> DataFrame:
        new_edges = tiles.mapInArrow(
            partial(_emit_spanning_edges, self._settings.min_percent),
            "high long, low long",
        )
        edges = materialize(
            new_edges if known_edges is None else new_edges.unionByName(known_edges),
            "links",
        )
        stars = contract_to_stars(edges)
        drop_materialized(edges)
        return stars

    def _per_document(self, by_digest: DataFrame, default: Column) -> DataFrame:
        """Join the value column of ``by_digest`` to every input row, using ``default`` where the digest is null."""
        rows = self._rows.select("doc_id", "n_shingles", "digest")
        singletons = rows.where(col("digest").isNull()).withColumn(
            by_digest.columns[-1], default
        )
        joined = salted_join(
            rows.dropna(subset="digest"), by_digest, ["digest"], "doc_id", "inner"
        )
        return singletons.unionByName(joined).drop("digest")


def drop_near_duplicates(
    documents: DataFrame, settings: JaccardSettings | None = None
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster, with its columns unchanged.

    If several rows share that id, only one is kept. Rows with a null id never match and are all kept.
    """
    path = new_temp_path(documents.sparkSession, "kept-ids")
    with scratch_directory(documents.sparkSession, "near-duplicates"):
        components = JaccardJoin(documents, settings).components()
        canonical_ids = write_table(
            components.select(col("component_id").alias("doc_id")).distinct(), path
        )
    deduped = (
        documents.dropna(subset="doc_id")
        .dropDuplicates(["doc_id"])
        .join(canonical_ids, "doc_id", "left_semi")
    )
    return documents.where(col("doc_id").isNull()).unionByName(deduped)


def _with_component_id(sets: DataFrame, stars: DataFrame) -> DataFrame:
    joined = sets.join(stars.withColumnRenamed("high", "doc_id"), "doc_id", "left")
    return joined.withColumn("component_id", coalesce("low", "doc_id")).drop("low")


class _Tiling:
    """Splits each ``group`` of sets into blocks and pairs the blocks that may contain a new match."""

    def __init__(self, sets: DataFrame, settings: JaccardSettings) -> None:
        size = col("n_shingles")
        min_percent = settings.min_percent
        # Size of the largest set that could match a row, assuming it contains all of the row's shared columns.
        max_match_size = (
            F.size("columns").cast("long") * (100 + min_percent) / min_percent - size
        )
        blocks_needed = greatest(
            count("*") / settings.block_rows, F.sum(size) / settings.block_entries
        )
        groups = sets.groupBy("group").agg(
            ceil(blocks_needed).alias("blocks"),
            max_by("digest", struct("centrality", "doc_id")).alias("centre"),
            (F.min("component_id") == F.max("component_id")).alias("connected"),
        )
        self._sets = sets
        self._groups = materialize(groups, "set-groups")
        self._split = materialize(self._groups.where(col("blocks") > 1), "split-groups")
        self._crowded = SkewedKeys.find(sets, ["group"], limit=settings.block_rows)
        prefix = explode(F.slice("columns", 1, col("prefix_length").cast("int")))
        postings = (
            sets.select(
                "group",
                size,
                "prefix_overlap",
                max_match_size.alias("reach"),
                "columns",
                "prefix_length",
            )
            .withColumn("column", prefix)
            .groupBy("column", "group")
            .agg(
                F.min(size).alias("size"),
                F.max("reach").alias("reach"),
                F.min("prefix_overlap").alias("needed"),
            )
        )
        self._partners = materialize(
            self._find_partners(postings, settings.block_rows), "group-pairs"
        )

    def has_split_groups(self) -> bool:
        return not self._split.isEmpty()

    def all_tiles(self) -> DataFrame:
        """Return all tiles as ``left`` and ``right`` blocks. ``right`` is null when a block is paired with itself."""
        first_block_b = when(
            col("group_a") == col("group_b"), col("block_a")
        ).otherwise(0)
        return self._tiles(col("blocks_a") - 1, first_block_b)

    def first_tiles(self) -> DataFrame:
        """Pair only the first block of each group with every block of that group and its smaller candidate groups."""
        return self._tiles(lit(0), lit(0))

    def unfinished_rows(self) -> DataFrame:
        """Return the sets in the group pairs that ``first_tiles`` does not fully cover."""
        pending_pairs = self._partners.where(greatest("blocks_a", "blocks_b") > 1)
        groups = pending_pairs.select(
            explode(array("group_a", "group_b")).alias("group")
        ).distinct()
        return self._crowded.join(self._sets, groups, "doc_id", "inner")

    def _find_partners(self, postings: DataFrame, groups_per_task: int) -> DataFrame:
        """Return the candidate group pairs. Prefix columns shared by many groups are salted to avoid join skew."""
        skew = SkewedKeys.find(postings, ["column"], limit=groups_per_task)
        postings = postings.join(self._groups.select("group", "blocks"), "group")
        a = _add_column_suffix(skew.spread(postings, "group"), "_a")
        b = _add_column_suffix(skew.copied(postings), "_b")
        keys_match = [
            col(f"{name}_a") == col(f"{name}_b") for name in ("column", SkewedKeys.SALT)
        ]
        size_filter = (col("size_a") <= col("reach_b")) & (
            col("size_b") <= col("reach_a")
        )
        larger_first = array("blocks_a", "group_a") > array("blocks_b", "group_b")
        cross_pairs = (
            a.join(b, [*keys_match, larger_first, size_filter])
            .groupBy("group_a", "blocks_a", "group_b", "blocks_b")
            .agg((count("*") >= F.min(least("needed_a", "needed_b"))).alias("enough"))
        )
        self_pairs = self._groups.where(~col("connected")).select(
            "group", "blocks", "group", "blocks"
        )
        return cross_pairs.where("enough").drop("enough").union(self_pairs)

    def _tiles(self, last_block_a: Column, first_block_b: Column) -> DataFrame:
        # Put the most central row in the first block, since near duplicates may connect only through their original.
        block = when(col("digest") == col("centre"), 0).otherwise(
            pmod(xxhash64("digest"), "blocks")
        )
        blocks = (
            self._crowded.join(self._sets, self._split, spread_by="doc_id")
            .groupBy("group", zeroifnull(block).alias("block"))
            .agg(
                collect_list(struct("doc_id", "copies", "n_shingles", "columns")).alias(
                    "rows"
                )
            )
        )
        blocks_differ = (col("group_a") != col("group_b")) | (
            col("block_a") != col("block_b")
        )
        return (
            self._partners.withColumn(
                "block_a", explode(sequence(lit(0).cast("long"), last_block_a))
            )
            .join(_add_column_suffix(blocks, "_a"), ["group_a", "block_a"])
            .withColumn(
                "block_b", explode(sequence(first_block_b, col("blocks_b") - 1))
            )
            .join(_add_column_suffix(blocks, "_b"), ["group_b", "block_b"])
            .select(
                col("rows_a").alias("left"),
                when(blocks_differ, col("rows_b")).alias("right"),
            )
        )


def _add_column_suffix(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(*(name + suffix for name in df.columns))


def _count_shingle_frequencies(
    settings: JaccardSettings, block: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    shingles, matrix = shingle_incidence(
        block["text"].combine_chunks(), settings.words_per_shingle
    )
    return shingles, np.bincount(matrix.values, minlength=len(shingles))


def _build_reduced_rows(
    settings: JaccardSettings, block: pa.Table, frequencies: np.ndarray
) -> pa.Table:
    """Build one ``_ROW_SCHEMA`` row per document. Only ``doc_id`` and ``n_shingles`` are set if it cannot match."""
    shingles, matrix = shingle_incidence(
        block["text"].combine_chunks(), settings.words_per_shingle
    )
    min_overlap = np.maximum(-(-matrix.lengths * settings.min_percent // 100), 1)
    shared = matrix.where(frequencies[matrix.values] > 1)
    can_match = (shared.lengths >= min_overlap) & block["doc_id"].is_valid().to_numpy()
    shared = shared.take(np.flatnonzero(can_match))

    frequency_order = np.argsort(frequencies, kind="stable")
    ranks = np.empty_like(frequency_order)
    ranks[frequency_order] = np.arange(len(ranks))
    sorted_indices = frequency_order[
        sorted_unique_per_row(shared.with_values(ranks[shared.values])).values
    ]
    columns = shared.with_values(shingles[sorted_indices])
    counts = frequencies[sorted_indices]
    digests = np.column_stack(
        [matrix.sums(keys[matrix.values]) for keys in (shingles, mix64(shingles))]
    )[can_match]

    documents = pa.table({"doc_id": block["doc_id"], "n_shingles": matrix.lengths})
    details = {
        "digest": Ragged(digests.ravel(), 2 * np.arange(len(digests) + 1)).to_binary(),
        "columns": columns.with_values(columns.values.view(np.int64)).to_lists(),
        **_compute_prefixes(columns, counts, min_overlap[can_match]),
        "centrality": np.where(
            columns.lengths == matrix.lengths[can_match], counts[columns.starts], 1
        ),
    }
    candidates = pa.table(
        {
            **{
                name: documents[name].filter(can_match)
                for name in documents.column_names
            },
            **details,
        }
    )
    return pa.concat_tables(
        [candidates, documents.filter(~can_match)], promote_options="default"
    )


def _compute_prefixes(
    columns: Ragged, counts: np.ndarray, min_overlap: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute each row's prefix length, required prefix overlap and anchor (the column used as its group key).

    A match must contain one of the first ``min_length`` columns, plus one more for each column added to
    the prefix. Only columns about as rare as the last of those are added or used as the anchor, so near
    duplicates get the same anchor regardless of any rare shingles introduced by their edits.
    """
    min_length = columns.lengths - min_overlap + 1
    boundary_counts = columns.spread(counts[columns.starts + min_length - 1])
    length = np.minimum(
        columns.sums(counts <= 2 * boundary_counts), min_length + _PREFIX_OVERLAP - 1
    )
    anchor = columns.values[columns.starts + columns.sums(2 * counts < boundary_counts)]
    return {
        "prefix_length": length,
        "prefix_overlap": length - min_length + 1,
        "anchor": anchor.view(np.int64),
    }


class _TileEdges(NamedTuple):
    """The edges (matching pairs) of one tile. Endpoints ``a`` and ``b`` are indices into the sorted ``ids``."""

    ids: np.ndarray
    copies: np.ndarray
    a: np.ndarray
    b: np.ndarray
    overlap: np.ndarray
    union: np.ndarray


def _multiply_tiles(
    min_percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[_TileEdges]:
    def unpack_block(
        block: pa.ListScalar,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, Ragged]:
        *numeric_fields, columns = block.values.flatten()
        return *(field.to_numpy() for field in numeric_fields), Ragged.of_lists(columns)

    for left, right in (
        tile
        for batch in batches
        for tile in zip(batch["left"], batch["right"], strict=True)
    ):
        ids_a, copies_a, sizes_a, rows_a = unpack_block(left)
        ids_b, copies_b, sizes_b, rows_b = unpack_block(
            right if right.is_valid else left
        )
        overlaps = count_overlaps(rows_a, rows_b)
        unions = sizes_a[:, None] + sizes_b - overlaps
        is_match = 100 * overlaps >= min_percent * unions
        a, b = np.nonzero(is_match if right.is_valid else np.triu(is_match, 1))
        ids, first_indices, inverse = np.unique(
            np.concatenate([ids_a, ids_b]), return_index=True, return_inverse=True
        )
        copies = np.concatenate([copies_a, copies_b])[first_indices]
        yield _TileEdges(
            ids,
            copies,
            inverse[a],
            inverse[len(ids_a) + b],
            overlaps[a, b],
            unions[a, b],
        )


def _emit_all_edges(
    min_percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for ids, _, a, b, overlap, union in _multiply_tiles(min_percent, batches):
        low = ids[np.minimum(a, b)]
        high = ids[np.maximum(a, b)]
        yield pa.record_batch(
            {"low": low, "high": high, "overlap": overlap, "jaccard": overlap / union}
        )


def _emit_edge_counts(
    min_percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for ids, copies, a, b, *_ in _multiply_tiles(min_percent, batches):
        edge_counts = np.bincount(a, copies[b], len(ids)) + np.bincount(
            b, copies[a], len(ids)
        )
        yield pa.record_batch({"doc_id": ids, "links": edge_counts.astype(np.int64)})


def _emit_spanning_edges(
    min_percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield at most one edge per row of each tile, preserving the tile's connected components."""
    for ids, _, a, b, *_ in _multiply_tiles(min_percent, batches):
        root_ids = ids[label_connected_components(len(ids), a, b)]
        yield pa.record_batch(
            {"high": ids[root_ids != ids], "low": root_ids[root_ids != ids]}
        )
