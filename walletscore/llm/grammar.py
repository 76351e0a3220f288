"""Re-Pair compression of one shard of token ids (Larsson and Moffat, "Off-line Dictionary-Based Compression", 2000).

Frequent symbol pairs are iteratively replaced with new symbols. Each pass replaces thousands
of pairs at once. When two pairs overlap, the more frequent one takes priority.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from walletscore.llm.ragged import Ragged, counts_to_offsets, count_by_key

DEFAULT_PASSES = 5

# Shard layout: this header (magic, bytes per symbol, and the terminal, rule and symbol counts),
# followed by the four ``Grammar`` arrays in field order. All numbers are little-endian.
_HEADER_FORMAT = "<4sIIII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_MAGIC = b"RPG1"

_RULES_PER_PASS = 8192
# Storing a rule costs as much as four symbols, so replacing rarer pairs saves no space.
_MIN_PAIR_COUNT = 5
_MAX_SHORT_ALPHABET = 3 * 2**14
_SLOT_BITS = 18
_SWEEPS = 3
_UNMATCHED = np.uint16(2**16 - 1)


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar and its compressed token ``sequence``.

    A symbol ``s < len(terminals)`` represents the token id ``terminals[s]``. Higher symbols map to rows of
    ``rules``, each a pair of earlier symbols. ``rule_lengths`` holds the number of ids each rule expands to.
    """

    terminals: np.ndarray
    rule_lengths: np.ndarray
    rules: np.ndarray
    sequence: np.ndarray

    @classmethod
    def compress(cls, token_ids: np.ndarray, passes: int = DEFAULT_PASSES) -> Grammar:
        """Build a grammar from token ids. Each symbol expands to at most ``2 ** passes`` ids."""
        terminals, sequence = _dictionary_encode(token_ids)
        sequence = sequence.astype(
            "<u2" if len(terminals) <= _MAX_SHORT_ALPHABET else "<u4"
        )
        rules = np.zeros((0, 2), sequence.dtype)
        lengths = np.ones(len(terminals), "<u4")
        for passes_left in range(passes, 0, -1):
            symbol_budget = (np.iinfo(sequence.dtype).max - len(lengths)) // passes_left
            sequence, new_rules = _replace_pairs(
                sequence, len(lengths), min(symbol_budget, _RULES_PER_PASS)
            )
            if not len(new_rules):
                break
            rules = np.concatenate([rules, new_rules])
            lengths = np.concatenate(
                [lengths, lengths[new_rules].sum(axis=1, dtype=lengths.dtype)]
            )
        return cls(terminals.astype("<u4"), lengths[len(terminals) :], rules, sequence)

    @classmethod
    def from_bytes(cls, data: bytes) -> Grammar:
        magic, itemsize, n_terminals, n_rules, n_symbols = struct.unpack_from(
            _HEADER_FORMAT, data
        )
        symbols_offset = _HEADER_BYTES + 4 * (n_terminals + n_rules)
        if magic != _MAGIC or len(data) != symbols_offset + itemsize * (
            2 * n_rules + n_symbols
        ):
            raise ValueError("Not a whole token shard")
        ids_and_lengths = np.frombuffer(
            data, "<u4", n_terminals + n_rules, _HEADER_BYTES
        )
        pairs, sequence = np.split(
            np.frombuffer(data, f"<u{itemsize}", offset=symbols_offset), [2 * n_rules]
        )
        return cls(
            ids_and_lengths[:n_terminals],
            ids_and_lengths[n_terminals:],
            pairs.reshape(-1, 2),
            sequence,
        )

    def to_bytes(self) -> bytes:
        sizes = (
            self.sequence.itemsize,
            len(self.terminals),
            len(self.rules),
            len(self.sequence),
        )
        arrays = (self.terminals, self.rule_lengths, self.rules, self.sequence)
        return struct.pack(_HEADER_FORMAT, _MAGIC, *sizes) + b"".join(
            array.tobytes() for array in arrays
        )

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, expanding only the symbols that overlap that range."""
        offsets = self._offsets
        stop = offsets[-1] if stop is None else stop
        first = np.searchsorted(offsets, start, side="right") - 1
        last = np.searchsorted(offsets, stop)
        symbols, indices = _dictionary_encode(self.sequence[first:last])
        return (
            self._expand(symbols)
            .take(indices)
            .values[start - offsets[first] : stop - offsets[first]]
        )

    @cached_property
    def _lengths(self) -> np.ndarray:
        return np.concatenate(
            [np.ones(len(self.terminals), np.int64), self.rule_lengths]
        )

    @cached_property
    def _offsets(self) -> np.ndarray:
        return counts_to_offsets(self._lengths[self.sequence])

    def _expand(self, symbols: np.ndarray) -> Ragged:
        offsets = counts_to_offsets(self._lengths[symbols])
        token_ids = np.empty(offsets[-1], "<u4")
        positions = offsets[:-1]
        while len(symbols):
            is_rule = symbols >= len(self.terminals)
            token_ids[positions[~is_rule]] = self.terminals[symbols[~is_rule]]
            left, right = self.rules[symbols[is_rule] - len(self.terminals)].T
            symbols = np.concatenate([left, right])
            positions = np.concatenate(
                [positions[is_rule], positions[is_rule] + self._lengths[left]]
            )
        return Ragged(token_ids, offsets)


def _dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each input's index into them.

    Expects small non-negative integers, such as vocabulary ids.
    """
    is_present = np.bincount(values) > 0
    return np.flatnonzero(is_present), (np.cumsum(is_present) - 1)[values]


def _replace_pairs(
    sequence: np.ndarray, first_symbol: int, max_rules: int
) -> tuple[np.ndarray, np.ndarray]:
    """Replace up to ``max_rules`` of the most frequent pairs with symbols numbered from ``first_symbol``.

    Returns the new sequence and the replaced pairs as rules.
    """
    bits = 8 * sequence.itemsize
    pair_dtype = np.dtype(f"u{2 * sequence.itemsize}")
    pairs = sequence[:-1].astype(pair_dtype) << bits | sequence[1:]
    unique_pairs, counts = count_by_key(pairs)
    frequent = np.flatnonzero(counts >= _MIN_PAIR_COUNT)
    top_pairs = unique_pairs[
        frequent[np.argsort(-counts[frequent], kind="stable")[:max_rules]]
    ]
    if not len(top_pairs):
        return sequence, np.zeros((0, 2), sequence.dtype)

    def hash_to_slots(keys: np.ndarray) -> np.ndarray:
        return keys * pair_dtype.type(0x9E3779B97F4A7C15 >> (64 - 2 * bits)) >> (
            2 * bits - _SLOT_BITS
        )

    # On a hash collision, the less frequent pair is deferred to the next pass.
    rank_table = np.full(1 << _SLOT_BITS, len(top_pairs) - 1, np.uint16)
    np.minimum.at(
        rank_table, hash_to_slots(top_pairs), np.arange(len(top_pairs), dtype=np.uint16)
    )
    ranks = rank_table.take(hash_to_slots(pairs).astype(np.intp))
    positions = _select_non_overlapping(ranks, top_pairs.take(ranks) == pairs)
    used_ranks, symbols = _dictionary_encode(ranks[positions])

    replaced = sequence.copy()
    keep_mask = np.ones(len(sequence), bool)
    replaced[positions], keep_mask[positions + 1] = first_symbol + symbols, False
    rules = np.column_stack(
        [top_pairs[used_ranks] >> bits, top_pairs[used_ranks]]
    ).astype(sequence.dtype)
    return replaced.compress(keep_mask), rules


def _select_non_overlapping(ranks: np.ndarray, matches: np.ndarray) -> np.ndarray:
    """Return the positions of non-overlapping matched pairs, preferring low ranks and, on ties, even positions."""
    padded = np.full(len(ranks) + 2, _UNMATCHED)
    priorities = padded[1:-1]
    priorities[:] = ranks * 2 | ~matches * _UNMATCHED
    priorities[1::2] |= 1
    selected = np.zeros(len(ranks), bool)
    for _ in range(_SWEEPS):
        is_local_min = (priorities < padded[:-2]) & (priorities < padded[2:])
        selected |= is_local_min
        exclusion_mask = is_local_min * _UNMATCHED
        for view in (padded[:-2], priorities, padded[2:]):
            view |= exclusion_mask
    return np.flatnonzero(selected)
