"""Vectorised word splitting, code point extraction and n-gram hashing for batches of text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from walletscore.llm.ragged import Ragged, counts_to_offsets


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words with each text's offset into them."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy()
    # Leading or trailing whitespace produces an empty string.
    is_word = pc.binary_length(words).to_numpy() > 0
    return words.filter(is_word), offsets - np.searchsorted(
        np.flatnonzero(~is_word), offsets
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word, computed once per distinct word."""
    encoded = pc.dictionary_encode(words.cast(pa.binary()))
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )[encoded.indices.to_numpy()]


def hash_words_per_text(texts: pa.Array) -> Ragged:
    """Return the word hashes of each text."""
    words, offsets = split_words(texts)
    return Ragged(hash_words(words), offsets)


def code_points(texts: pa.Array) -> Ragged:
    """Return the Unicode code points of each text."""
    joined = str(Ragged.of_bytes(texts).values, "utf-8")
    return Ragged(
        np.frombuffer(joined.encode("utf-32-le"), "<u4"),
        counts_to_offsets(pc.utf8_length(texts).to_numpy()),
    )


def mix64(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective 64-bit mixer with full avalanche."""
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> 31)


def rolling_hashes(word_hashes: Ragged, max_n: int) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams ending at each word, for n from 1 to ``max_n``.

    Each iteration extends the previous hashes by one word. N-grams never cross text boundaries:
    they are truncated at the start of a text and hash differently from full-length n-grams.
    """
    text_starts = word_hashes.starts[word_hashes.lengths > 0]
    ngram_hashes = np.zeros_like(word_hashes.values)
    for n in range(1, max_n + 1):
        prefix_hashes = np.roll(ngram_hashes, 1)
        prefix_hashes[text_starts] = 0
        ngram_hashes = mix64(prefix_hashes + word_hashes.values + np.uint64(n << 32))
        yield ngram_hashes
