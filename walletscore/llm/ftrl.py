"""Sparse multinomial logistic regression, trained with follow-the-regularised-leader (FTRL).

The update is FTRL-Proximal from McMahan et al., "Ad Click Prediction: a View from the Trenches"
(2013). Shards of the examples are trained in parallel, and their state deltas are averaged after each epoch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from walletscore.llm.ragged import Ragged

_TEMPERATURES = np.geomspace(0.02, 50, 200)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser.

    The learning rate starts at ``alpha / beta`` and decays per weight. ``l1`` and ``l2`` are the elastic-net penalties.
    """

    alpha: float = 2.0
    beta: float = 0.2
    l1: float = 0.005
    l2: float = 0.05
    epochs: int = 3
    shards: int = 8
    batch_size: int = 8

    def fit(self, examples: DataFrame, n_features: int, n_classes: int) -> np.ndarray:
        """Train the model and return weights of shape ``(n_features, n_classes)``.

        ``examples`` must have the columns ``label``, ``features``, ``values`` and ``turn``, a random
        key used for sharding and ordering.
        """
        sc = examples.sparkSession.sparkContext
        sharded = examples.withColumn("shard", pmod(F.hash("turn"), lit(self.shards)))
        sharded = sharded.repartition(self.shards, "shard").persist()
        # The weights are derived from two accumulators: z (adjusted gradients) and n (squared gradients).
        state = np.zeros((2, n_features, n_classes), np.float32)
        for _ in range(self.epochs):
            state_bc = sc.broadcast(state)
            deltas = sharded.groupBy("shard").applyInArrow(
                self._learner(state_bc), "weight long, z double, n double"
            )
            totals = deltas.groupBy("weight").agg(F.sum("z"), F.sum("n")).toArrow()
            weight_indices, *delta_sums = (
                column.to_numpy() for column in totals.columns
            )
            state.reshape(2, -1)[:, weight_indices] += (
                np.array(delta_sums) / self.shards
            )
            state_bc.unpersist()
        sharded.unpersist()
        return self.weights(*state)

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the regularised weights from the accumulators. A weight is exactly zero if ``abs(z) <= l1``."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def update(
        self,
        state: np.ndarray,
        features: Ragged,
        values: np.ndarray,
        labels: np.ndarray,
    ) -> None:
        """Apply one mini-batch update to ``state`` in place, for only the features present in the batch."""
        active_features, inverse = np.unique(features.values, return_inverse=True)
        z, n = state[:, active_features]
        weights = self.weights(z, n)
        errors = softmax(compute_logits(features.with_values(inverse), values, weights))
        errors[np.arange(len(labels)), labels] -= 1
        gradient = np.column_stack(
            [
                np.bincount(inverse, values * features.spread(error))
                for error in errors.T
            ]
        )
        new_n = n + gradient**2
        state[:, active_features] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights,
            new_n,
        )

    def _learner(self, state_bc: Broadcast) -> Callable[[pa.Table], pa.Table]:
        def train_shard(shard: pa.Table) -> pa.Table:
            state = state_bc.value.copy()
            for batch in (
                shard.sort_by("turn").combine_chunks().to_batches(self.batch_size)
            ):
                values = batch["values"].flatten().to_numpy()
                labels = batch["label"].to_numpy()
                self.update(state, Ragged.of_lists(batch["features"]), values, labels)
            delta_z, delta_n = (
                (state - state_bc.value).reshape(2, -1).astype(np.float64)
            )
            changed = np.flatnonzero((delta_z != 0) | (delta_n != 0))
            return pa.table(
                {"weight": changed, "z": delta_z[changed], "n": delta_n[changed]}
            )

        return train_shard


def compute_logits(
    features: Ragged, values: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Multiply sparse feature rows by the weight matrix."""
    return np.column_stack(
        [features.sums(column[features.values] * values) for column in weights.T]
    )


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True), dtype=np.float64)
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss on held-out logits (Guo et al., 2017), or 1 if there are none.

    Labels are smoothed with one pseudo-count per class, so that a perfectly classified
    holdout set does not drive the temperature to zero.
    """
    n_examples, n_classes = logits.shape
    if not n_examples:
        return 1.0
    targets = (np.eye(n_classes)[labels] * n_examples + 1) / (n_examples + n_classes)
    losses = [
        -(targets * np.log(softmax(logits / t) + np.finfo(float).tiny)).sum()
        for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])
