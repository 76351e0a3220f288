"""Training set construction and cross-validation folds."""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnull,
    lit,
    pmod,
    row_number,
    shiftright,
    xxhash64,
)

from walletscore.ml.scaling import FeatureScaler
from walletscore.operators.labels import with_label, with_noisy_label
from walletscore.scale.concurrency import ResourceBudget
from walletscore.sources.workspace import enable_checkpoints

SEED = 42
FEATURES_COL = "inputs"
LABEL_COL = "target"

# Target task count per fit, exceeded only once partitions reach their maximum size. Folds are fitted
# concurrently, so each needs fewer tasks to saturate the cluster.
TASKS_PER_FIT = 12
TASKS_PER_FOLD = 4

# Memory budget per cluster core for the rows cached by concurrent fits.
FIT_MEMORY_CONF_KEY = "spark.walletscore.fitMegabytesPerCore"
DEFAULT_FIT_MEGABYTES = 512

# Approximate per-wallet overhead in MLlib's cache. Each feature and each tree of a forest adds four bytes.
_CACHED_WALLET_BYTES = 150

# With cacheNodeIds enabled, each of these passes adds another four bytes per wallet and tree.
_CACHED_PASSES = 3

_MIN_WALLETS_PER_PARTITION = 5_000
_MAX_WALLETS_PER_PARTITION = 500_000
_RANGE_BITS = 14
_CLUSTERING_DEPTH = 10


@dataclass(frozen=True)
class TrainingSet:
    """Checkpointed training ``rows`` (wallet, scaled ``inputs`` and ``target``) and their fitted scaler."""

    rows: DataFrame
    scaler: FeatureScaler
    seed: int = SEED
    _memory: ResourceBudget = field(
        default_factory=ResourceBudget, repr=False, compare=False
    )

    @classmethod
    def build(
        cls,
        features: DataFrame,
        labelled: DataFrame,
        target_col: str,
        *passthrough_cols: str,
        seed: int = SEED,
        tasks: int = TASKS_PER_FIT,
    ) -> TrainingSet:
        """Fit the scaler on materialised ``features`` and apply it to ``labelled``, the same rows with a target.

        Wallets are indexed in hash order, null targets last, so that folds are balanced for any fold count.
        Fold and partition assignment are independent of the cluster and the input partitioning.
        """
        scaler = FeatureScaler.fit(features)
        num_partitions = choose_num_partitions(scaler.wallets, tasks)
        feature_vector = array_to_vector(scaler.scaled()).alias(FEATURES_COL)
        rows = labelled.select(
            "wallet",
            feature_vector,
            col(target_col).cast("double").alias(LABEL_COL),
            *passthrough_cols,
        )
        indexed = (
            _with_row_index(rows, seed)
            .repartition(num_partitions, "wallet")
            .sortWithinPartitions("deal")
        )
        enable_checkpoints(features.sparkSession)
        return cls(
            _repartition_by_similarity(indexed.checkpoint(), num_partitions, seed),
            scaler,
            seed,
        )

    @classmethod
    def from_rule_labels(
        cls, features: DataFrame, seed: int = SEED, tasks: int = TASKS_PER_FIT
    ) -> TrainingSet:
        """Build a training set that targets the noisy rule-based label and retains the noise-free ``label``."""
        labelled = with_noisy_label(with_label(features), seed=seed)
        return cls.build(
            features, labelled, "noisy_label", "label", seed=seed, tasks=tasks
        )

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the training rows."""
        return self.rows.sparkSession

    @property
    def wallets(self) -> int:
        """The number of rows."""
        return self.scaler.wallets

    def fit(self, estimator: Estimator, subset: DataFrame | None = None) -> Model:
        """Fit ``estimator`` on all rows or on ``subset``, blocking until the memory budget allows caching them.

        Rows that spill to disk would be re-read for every level of every tree.
        """
        num_trees = (
            estimator.getOrDefault("numTrees") if estimator.hasParam("numTrees") else 1
        )
        caches_node_ids = estimator.hasParam("cacheNodeIds") and estimator.getOrDefault(
            "cacheNodeIds"
        )
        num_node_ids = _CACHED_PASSES * num_trees if caches_node_ids else 0
        cache_bytes = self.wallets * (
            _CACHED_WALLET_BYTES
            + 4 * (len(self.scaler.quartiles) + num_trees + num_node_ids)
        )
        bytes_per_core = (
            int(self.spark.conf.get(FIT_MEMORY_CONF_KEY, str(DEFAULT_FIT_MEGABYTES)))
            * 2**20
        )
        with self._memory.taking(
            cache_bytes, bytes_per_core * self.spark.sparkContext.defaultParallelism
        ):
            return estimator.fit(self.rows if subset is None else subset)

    def split(self, fold: int, num_folds: int) -> tuple[DataFrame, DataFrame]:
        """Return the training and validation rows for ``fold``."""
        is_validation = assign_fold(num_folds) == fold
        return self.rows.where(
            ~is_validation & col(LABEL_COL).isNotNull()
        ), self.rows.where(is_validation)


def choose_num_partitions(num_wallets: int, tasks: int = TASKS_PER_FIT) -> int:
    """Return the partition count for a training set of ``num_wallets`` rows.

    Regardless of its size, each partition shuffles a histogram for every node of every tree: hundreds of
    megabytes for a standard forest. The count therefore exceeds ``tasks`` only when partitions are full, and
    then grows in multiples of ``tasks``, since every tree level waits for its last task wave, even a partial one.
    """
    base_partitions = min(num_wallets // _MIN_WALLETS_PER_PARTITION + 1, tasks)
    return base_partitions * max(
        1, math.ceil(num_wallets / (base_partitions * _MAX_WALLETS_PER_PARTITION))
    )


def assign_fold(num_folds: int) -> Column:
    """Return the 1-based fold number of each training row."""
    return (col("deal") % num_folds + 1).cast("int")


def _with_row_index(rows: DataFrame, seed: int) -> DataFrame:
    """Add a 0-based row index as ``deal``.

    To avoid a global sort, a fixed number of hash buckets are sorted independently and offset by cumulative row counts.
    """
    wallet_hash = xxhash64(lit(seed), "wallet")
    null_label_offset = isnull(LABEL_COL).cast("long") * 2**_RANGE_BITS
    bucketed = rows.withColumn(
        "range", shiftright(wallet_hash, 64 - _RANGE_BITS) + null_label_offset
    )
    row_offset = (F.sum("count").over(Window.orderBy("range")) - col("count")).alias(
        "earlier"
    )
    bucket_offsets = bucketed.groupBy("range").count().select("range", row_offset)
    index_in_bucket = (
        row_number().over(Window.partitionBy("range").orderBy(wallet_hash, "wallet"))
        - 1
    )
    return bucketed.join(broadcast(bucket_offsets), "range").select(
        *rows.columns, (col("earlier") + index_in_bucket).alias("deal")
    )


def _repartition_by_similarity(
    rows: DataFrame, num_partitions: int, seed: int
) -> DataFrame:
    """Repartition checkpointed rows evenly, co-locating similar wallets.

    Each partition then reaches only a few nodes of any tree. Histograms for the other nodes stay empty and
    compress well in the shuffle, while the active ones stay in the CPU cache. Rows are ordered by their leaf
    in a decision tree fitted only for this purpose; a large leaf may span several partitions.
    """
    labelled = rows.where(col(LABEL_COL).isNotNull())
    if num_partitions == 1 or labelled.isEmpty():
        return rows
    clustering_tree = DecisionTreeRegressor(
        featuresCol=FEATURES_COL,
        labelCol=LABEL_COL,
        predictionCol="",
        leafCol="leaf",
        maxDepth=_CLUSTERING_DEPTH,
        seed=seed,
    )
    clustered = clustering_tree.fit(labelled).transform(rows)
    leaf_offsets = (
        clustered.groupBy("leaf")
        .count()
        .withColumns(
            {
                "earlier": F.sum("count").over(Window.orderBy("leaf")) - col("count"),
                "total": F.sum("count").over(Window.partitionBy()),
            }
        )
    )
    position = col("earlier") + pmod(xxhash64("deal"), "count")
    partition_id = (position * num_partitions / col("total")).cast("int")
    assigned = clustered.join(broadcast(leaf_offsets), "leaf").select(
        *clustered.columns, partition_id.alias("partition")
    )
    repartitioned = assigned.repartitionById(
        num_partitions, "partition"
    ).sortWithinPartitions("leaf", "deal")
    return repartitioned.select(*rows.columns).checkpoint()
