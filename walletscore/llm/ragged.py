"""Variable-length rows stored in a flat NumPy array, for vectorized processing of document batches."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


@dataclass(frozen=True)
class Ragged:
    """A ragged array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``; offsets span 0 to ``len(values)``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lists(cls, lists: pa.ListArray, missing: int = 0) -> Ragged:
        """Build from a numeric Arrow list array. Null rows become empty, and null elements become ``missing``."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls(
            lists.flatten().fill_null(missing).to_numpy(), counts_to_offsets(lengths)
        )

    @classmethod
    def of_bytes(cls, strings: pa.Array, dtype: DTypeLike = np.uint8) -> Ragged:
        """View the bytes of an Arrow string or binary array as ``dtype``. The array must not contain nulls."""
        _, offsets, data = strings.buffers()
        bounds = np.frombuffer(
            offsets, np.int32, len(strings) + 1, 4 * strings.offset
        ).astype(np.int64)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    def spread(self, per_row: np.ndarray) -> np.ndarray:
        """Repeat each entry of ``per_row`` once for every value in its row."""
        return np.repeat(per_row, self.lengths)

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return self.spread(np.arange(len(self)))

    def positions(self) -> np.ndarray:
        """Return the index of each value within its row."""
        return np.arange(len(self.values)) - self.spread(self.starts)

    def sums(self, per_value: np.ndarray) -> np.ndarray:
        """Sum ``per_value``, which is aligned with ``values``, within each row."""
        non_empty = self.lengths > 0
        non_empty_sums = np.add.reduceat(per_value, self.starts[non_empty])
        totals = np.zeros((len(self), *per_value.shape[1:]), non_empty_sums.dtype)
        totals[non_empty] = non_empty_sums
        return totals

    def with_values(self, values: np.ndarray) -> Ragged:
        return Ragged(values, self.offsets)

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, rows: np.ndarray) -> Ragged:
        lengths = self.lengths[rows]
        return Ragged(
            self.values[ranges(self.offsets[rows], lengths)], counts_to_offsets(lengths)
        )

    def slice(self, rows: slice) -> Ragged:
        offsets = self.offsets[rows.start : rows.stop + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def appending(self, value: int) -> Ragged:
        """Return a copy with ``value`` appended to each row."""
        return Ragged(
            np.insert(self.values, self.offsets[1:], value),
            self.offsets + np.arange(len(self) + 1),
        )

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.BinaryArray:
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values).view(np.uint8))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums of ``counts``, followed by the total."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, dtype=np.int64, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    offsets = counts_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def balanced_slices(weights: np.ndarray, limit: int) -> list[slice]:
    """Partition rows into slices of similar weight. A slice exceeds ``limit`` by at most its last row's weight."""
    cumulative = counts_to_offsets(weights)
    targets = np.linspace(
        0, cumulative[-1], -(-cumulative[-1] // limit), endpoint=False
    )
    boundaries = sorted(
        {0, *np.searchsorted(cumulative, targets).tolist(), len(weights)}
    )
    return [slice(start, end) for start, end in pairwise(boundaries)]


def count_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and their counts."""
    return np.unique(keys, return_counts=True)
