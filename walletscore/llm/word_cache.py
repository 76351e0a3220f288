"""Cache word encodings to avoid re-encoding repeated words."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from walletscore.llm.ragged import Ragged

MAX_CACHED_WORDS = 700_000
_USAGE_DECAY = 0.9
_WORDS_PER_STEP = 50_000


class WordCache:
    """An LFU cache of per-word ``encode`` results, with decaying usage counts."""

    def __init__(
        self, encode: Callable[[pa.Array], Ragged], capacity: int = MAX_CACHED_WORDS
    ) -> None:
        self._encode, self._capacity = encode, capacity
        self._words = pa.array([], pa.string())
        self._lists = encode(self._words).to_lists()
        self._uses = np.zeros(0)

    def encode(self, words: pa.Array, offsets: np.ndarray) -> Ragged:
        """Return each text's concatenated word encodings. ``offsets`` marks where each text starts in ``words``."""
        n_cached = len(self._words)
        dict_encoded = pc.dictionary_encode(pa.concat_arrays([self._words, words]))
        word_indices = dict_encoded.indices[n_cached:]
        self._words = dict_encoded.dictionary
        uncached = (
            self._words.slice(i, _WORDS_PER_STEP)
            for i in range(n_cached, len(self._words), _WORDS_PER_STEP)
        )
        self._lists = pa.concat_arrays(
            [self._lists, *(self._encode(chunk).to_lists() for chunk in uncached)]
        )
        word_encodings = Ragged.of_lists(self._lists.take(word_indices))
        self._forget_rare_words(word_indices.to_numpy())
        pa.default_memory_pool().release_unused()
        return Ragged(word_encodings.values, word_encodings.offsets[offsets])

    def _forget_rare_words(self, word_indices: np.ndarray) -> None:
        counts = np.bincount(word_indices, minlength=len(self._words)).astype(
            np.float32
        )
        counts[: len(self._uses)] += _USAGE_DECAY * self._uses
        if len(counts) > self._capacity:
            keep = np.zeros(len(counts), bool)
            keep[np.argsort(counts, kind="stable")[-self._capacity :]] = True
            self._words, self._lists, counts = (
                self._words.filter(keep),
                self._lists.filter(keep),
                counts[keep],
            )
        self._uses = counts
