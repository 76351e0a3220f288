"""Vectorized Viterbi search over the subword lattices of a batch of words.

For a unigram model, the best path maximizes the sum of scores. BPE scores only rank merges, so
their sum is meaningless. Instead, the BPE encoding is the unique path on which BPE would preserve
every pair of adjacent tokens, so the search scores each transition as valid or invalid.

In both cases, the backpointer at each character is the last token in the encoding of that prefix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from walletscore.llm.piece_model import SPACE_MARKER, PieceModel
from walletscore.llm.ragged import Ragged, counts_to_offsets, count_by_key
from walletscore.llm.text import code_points, mix64
from walletscore.llm.word_cache import WordCache
from walletscore.llm.workers import MEGABYTE, cache_per_worker

LATTICE_BATCH_BYTES = 6 * MEGABYTE

_HASH_BASE = 0x9E3779B97F4A7C15
_TABLE_BITS = 20
_CHARACTERS_PER_STEP = 2**17
# Longer words are too rare to batch, and NumPy call overhead dominates on small arrays.
_MAX_BATCHED_WORD_LENGTH = 500
_PAIR_CACHE_SIZE = 100_000
_NO_MERGE_RANK = np.inf


class PieceHashIndex:
    """Looks up piece ids by a polynomial hash of their characters; ``absent`` is the sentinel id for a miss."""

    def __init__(self, pieces: dict[str, int], absent: int) -> None:
        self.absent = absent
        self.longest = max(map(len, pieces))
        self.powers = np.array(
            [pow(_HASH_BASE, n, 2**64) for n in range(self.longest + 1)], np.uint64
        )
        ids = np.array(list(pieces.values()), np.int32)
        characters = code_points(pa.array(list(pieces)))
        exponents = characters.spread(characters.lengths) - 1 - characters.positions()
        self._hashes = np.zeros(absent + 1, np.uint64)
        self.sizes = np.ones(absent + 1, np.int32)
        self._hashes[ids] = characters.sums(
            self.of_characters(characters.values) * self.powers[exponents]
        )
        self.sizes[ids] = characters.lengths
        self._sorted_ids = ids[np.argsort(self._hashes[ids])]
        self._sorted_keys = self._hashes[self._sorted_ids]
        self._occupied = np.zeros(1 << _TABLE_BITS, bool)
        self._occupied[self._sorted_keys >> (64 - _TABLE_BITS)] = True

    @staticmethod
    def of_characters(characters: np.ndarray) -> np.ndarray:
        return mix64(characters.astype(np.uint64) + 1)

    def probe(self, hashes: np.ndarray) -> np.ndarray:
        ids = np.full(hashes.shape, self.absent, np.int32)
        is_candidate = self._occupied[(hashes >> (64 - _TABLE_BITS)).view(np.int64)]
        candidates = hashes[is_candidate]
        indices = np.searchsorted(self._sorted_keys[:-1], candidates)
        ids[is_candidate] = np.where(
            self._sorted_keys[indices] == candidates,
            self._sorted_ids[indices],
            self.absent,
        )
        return ids

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the piece id of each concatenated ``left`` and ``right`` pair."""
        return self.probe(
            self._hashes[left] * self.powers[self.sizes[right]] + self._hashes[right]
        )


class MergeOrder:
    """Checks whether BPE encodes the concatenation of two pieces as those same two pieces."""

    def __init__(self, model: PieceModel) -> None:
        histories = {
            text: steps
            for text in model.pieces
            if (steps := _merge_history(text, model))
        }
        self.keys = PieceHashIndex(
            {text: model.pieces[text] for text in histories}, len(model.scores)
        )
        self._ranks = np.append(np.negative(model.scores), _NO_MERGE_RANK)
        self._first_step = np.zeros(len(model.scores), np.int64)
        self._first_step[[model.pieces[text] for text in histories]] = (
            counts_to_offsets([len(steps) for steps in histories.values()])[:-1]
        )
        all_steps = (step for steps in histories.values() for step in steps)
        self._first, self._last, self._next_rank = map(
            np.array, zip(*all_steps, strict=True)
        )
        self._answers = np.full(1 << _TABLE_BITS, -1)

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE preserves each pair. Recent results are cached as the pair key plus a result bit."""
        pair_keys = left.astype(np.int64) * len(self._ranks) + right
        slots = (
            pair_keys.view(np.uint64) * np.uint64(_HASH_BASE) >> (64 - _TABLE_BITS)
        ).view(np.int64)
        entries = self._answers[slots]
        miss = np.flatnonzero(entries >> 1 != pair_keys)
        if len(miss):
            entries[miss] = self._answers[slots[miss]] = pair_keys[
                miss
            ] << 1 | self._replay(left[miss], right[miss])
        return (entries & 1).astype(bool)

    def last_pieces(self, pieces_by_end: Iterable[list[int]]) -> list[int]:
        """Return one word's backpointers: at each position, the only piece compatible with the preceding prefix."""
        absent = self.keys.absent

        @lru_cache(_PAIR_CACHE_SIZE)
        def can_follow(prev: int, piece: int) -> bool:
            return piece != absent and (
                prev == absent
                or self.stay_apart(np.array([prev]), np.array([piece]))[0]
            )

        last_ids = [absent]
        for pieces in pieces_by_end:
            last_ids.append(
                next(
                    compress(pieces, map(can_follow, last_ids[-len(pieces) :], pieces)),
                    absent,
                )
            )
        return last_ids[1:]

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay each pair's merges by rank (leftmost on ties), rejecting the pair if a cross-boundary merge wins."""
        is_valid = np.ones(len(left), bool)
        pending = np.arange(len(left))
        a = self._first_step[left]
        b = self._first_step[right]
        while len(pending):
            boundary_rank = self._ranks[self.keys.joined(self._last[a], self._first[b])]
            left_rank = self._next_rank[a]
            right_rank = self._next_rank[b]
            crosses = (boundary_rank < left_rank) & (boundary_rank <= right_rank)
            is_valid[pending[crosses]] = False
            active = ~crosses & (np.minimum(left_rank, right_rank) < _NO_MERGE_RANK)
            left_first = left_rank <= right_rank
            pending = pending[active]
            a = (a + left_first)[active]
            b = (b + ~left_first)[active]
        return is_valid


def _merge_history(text: str, model: PieceModel) -> list[tuple[int, int, float]]:
    """Return a piece's BPE steps as (first symbol, last symbol, next merge rank); empty if it never fully merges."""
    if not all(character in model.pieces for character in text):
        raise ValueError(f"The piece {text!r} has a character that is no piece")
    symbols, steps = list(text), []
    while len(symbols) > 1:
        merged_ids = (model.pieces.get(a + b) for a, b in pairwise(symbols))
        merges = [
            (-model.scores[piece], pos)
            for pos, piece in enumerate(merged_ids)
            if piece is not None
        ]
        if not merges:
            return []
        rank, pos = min(merges)
        steps.append((model.pieces[symbols[0]], model.pieces[symbols[-1]], rank))
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    return [*steps, (model.pieces[text], model.pieces[text], _NO_MERGE_RANK)]


class Lattice:
    """Encodes texts with a SentencePiece model. A word here is a span whose boundaries no piece can cross."""

    def __init__(self, model: PieceModel) -> None:
        self._merges = MergeOrder(model) if model.is_bpe else None
        self._keys = (
            self._merges.keys
            if self._merges
            else PieceHashIndex(model.pieces, len(model.scores))
        )
        self._scores = np.append(
            np.zeros(len(model.scores)) if model.is_bpe else model.scores, -np.inf
        )
        self._unknown_score = self._scores[:-1].min() - 10
        self._byte_ids = np.array(model.byte_ids, np.int32)
        # Word boundary lookup table, indexed by adjacent bytes. A boundary never falls inside a UTF-8 character.
        is_boundary = np.ones((256, 256), bool)
        is_boundary[:, 0x80:0xC0] = False
        for first, second in {
            pair for text in model.pieces for pair in pairwise(text.encode())
        }:
            is_boundary[first, second] = False
        self._borders = is_boundary.ravel()
        self._ids, self._steps = WordCache(self._word_ids), WordCache(self._word_steps)

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        return self._ids.encode(*self._split(texts))

    def prefix_counts(self, texts: pa.Array) -> Ragged:
        """Return, for each character of each text, the token count of the prefix up to and including it."""
        deltas = self._steps.encode(*self._split(texts))
        counts = np.cumsum(deltas.values, dtype=np.int32)
        counts -= deltas.spread(
            counts_to_offsets(deltas.sums(deltas.values))[:-1].astype(np.int32)
        )
        # Drop the entry for the prepended space, which is not part of the original text.
        non_empty = deltas.lengths > 0
        return Ragged(
            np.delete(counts, deltas.starts[non_empty]),
            deltas.offsets - counts_to_offsets(non_empty),
        )

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        prefixed = pc.binary_join_element_wise(
            "", pc.replace_substring(texts, SPACE_MARKER, " "), " "
        )
        data = Ragged.of_bytes(pc.if_else(pc.equal(texts, ""), "", prefixed))
        is_boundary = np.ones(len(data.values) + 1, bool)
        is_boundary[1:-1] = self._borders[
            data.values[:-1].astype(np.uint16) << 8 | data.values[1:]
        ]
        is_boundary[data.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return Ragged(data.values, boundaries).to_binary().view(
            pa.string()
        ), np.searchsorted(boundaries, data.offsets)

    def _word_ids(self, words: pa.Array) -> Ragged:
        characters = code_points(words)
        tokens, prev = self._search(characters)
        # Backtrack from the end of each word using pointer doubling.
        ends = characters.offsets[1:] - 1
        while len(earlier_ends := prev[ends][prev[ends] >= 0]):
            ends = np.concatenate([ends, earlier_ends])
            prev = np.where(prev >= 0, prev[prev], -1)
        is_end = np.bincount(ends, minlength=len(tokens)) > 0

        # Use byte fallback for out-of-vocabulary characters.
        data = Ragged.of_bytes(words)
        is_first_byte = data.values & 0xC0 != 0x80
        byte_to_char = np.cumsum(is_first_byte) - 1
        is_unknown = (tokens == self._keys.absent)[byte_to_char]
        ids = np.where(is_unknown, self._byte_ids[data.values], tokens[byte_to_char])
        return data.with_values(ids).where(
            is_end[byte_to_char] & (is_first_byte | is_unknown)
        )

    def _word_steps(self, words: pa.Array) -> Ragged:
        """Return the token count delta at each character of each word. Deltas can be negative."""
        characters = code_points(words)
        n_bytes = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], characters.values, side="right"
        )
        tokens, prev = self._search(characters)
        # Compute each prefix's count by summing along its backpointers with pointer doubling.
        counts = np.where(tokens == self._keys.absent, n_bytes, 1)
        pending = np.arange(len(tokens))
        while len(pending := pending[prev[pending] >= 0]):
            counts[pending] += counts[prev[pending]]
            prev[pending] = prev[prev[pending]]
        deltas = np.diff(counts, prepend=0)
        deltas[characters.starts] = counts[characters.starts]
        return characters.with_values(deltas.astype(np.int16))

    def _search(self, words: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the last token of each prefix and the end index of the previous token (-1 if there is none)."""
        tokens = np.empty(len(words.values), np.int32)
        by_length = np.argsort(words.lengths, kind="stable")
        lengths, counts = count_by_key(words.lengths)
        for length, bucket in zip(
            lengths.tolist(), Ragged(by_length, counts_to_offsets(counts)), strict=True
        ):
            batch_size = (
                1
                if length > _MAX_BATCHED_WORD_LENGTH
                else max(_CHARACTERS_PER_STEP // length, 1)
            )
            for start in range(0, len(bucket), batch_size):
                indices = (
                    words.starts[bucket[start : start + batch_size]]
                    + np.arange(length)[:, None]
                )
                tokens[indices] = self._backpointers(words.values[indices])
        sizes = self._keys.sizes[tokens]
        return tokens, np.where(
            words.positions() >= sizes, np.arange(len(tokens)) - sizes, -1
        )

    def _backpointers(self, characters: np.ndarray) -> np.ndarray:
        """Run the Viterbi forward pass on a batch of equal-length words, with one word per column."""
        length, batch_size = characters.shape
        if self._merges and length > _MAX_BATCHED_WORD_LENGTH:
            by_end = (
                pieces[:, 0].tolist() for pieces in self._pieces_by_end(characters)
            )
            return np.array(self._merges.last_pieces(by_end))[:, None]
        absent = self._keys.absent
        columns = np.arange(batch_size)
        best_scores = np.zeros((length + 1, batch_size))
        last_ids = np.full((length + 1, batch_size), absent, np.int32)
        for end, pieces in enumerate(self._pieces_by_end(characters), start=1):
            starts = slice(end - len(pieces), end)
            scores = self._scores[pieces]
            np.maximum(scores[-1], self._unknown_score, out=scores[-1])
            if self._merges:
                pairs = np.nonzero(np.maximum(last_ids[starts], pieces) < absent)
                scores[pairs] = np.where(
                    self._merges.stay_apart(last_ids[starts][pairs], pieces[pairs]),
                    0,
                    -np.inf,
                )
            scores += best_scores[starts]
            best_idx = scores.argmax(axis=0)
            best_scores[end], last_ids[end] = (
                scores[best_idx, columns],
                pieces[best_idx, columns],
            )
        return last_ids[1:]

    def _pieces_by_end(self, characters: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the candidate pieces ending at each position, from the longest substring down to one character."""
        length, batch_size = characters.shape
        max_size = min(self._keys.longest, length)
        for start in range(0, length, _CHARACTERS_PER_STEP):
            overlap = min(start, max_size - 1)
            char_hashes = hashes = self._keys.of_characters(
                characters[start - overlap : start + _CHARACTERS_PER_STEP]
            )
            pieces = np.empty((len(char_hashes), max_size, batch_size), np.int32)
            for size in range(1, max_size + 1):
                pieces[size - 1 :, -size] = self._keys.probe(hashes)
                hashes = hashes[:-1] * self._keys.powers[1] + char_hashes[size:]
            for pos in range(overlap, len(pieces)):
                yield pieces[pos, -pos - 1 :]


def broadcast_lattice(spark: SparkSession, model: PieceModel) -> Callable[[], Lattice]:
    """Return a lattice accessor for use in tasks. The lattice is built once per worker."""
    return cache_per_worker(spark, partial(Lattice, model))
