"""Convert texts to sparse TF-IDF vectors of hashed character n-grams."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from walletscore.llm.ragged import Ragged, count_by_key
from walletscore.llm.text import code_points
from walletscore.llm.workers import MEGABYTE

MAX_NGRAM_LENGTH = 3
_BUCKET_BITS = 18
NUM_BUCKETS = 1 << _BUCKET_BITS
# Keep batches small enough to pack a row index and a bucket into a 32-bit key, which sorts fastest.
NGRAM_BATCH_BYTES = MEGABYTE // 4

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = ord(" ")


def tf_idf(texts: pa.Array, idf: np.ndarray) -> tuple[Ragged, np.ndarray]:
    """Return each text's hash buckets and L2-normalized TF-IDF weights, using sublinear term frequency."""
    buckets, counts = gram_counts(texts)
    weights = (np.log(counts, dtype=np.float32) + 1) * idf[buckets.values]
    return buckets, weights / buckets.spread(np.sqrt(buckets.sums(weights * weights)))


def gram_counts(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return each text's character n-gram hash buckets and their counts. Texts without letters have no n-grams."""
    characters = _extract_letters(texts)
    row_keys = np.arange(len(characters) + 1, dtype=np.uint32) << _BUCKET_BITS
    rows = characters.spread(row_keys[:-1])
    hashes = np.zeros(len(rows) + 1, np.uint32)
    keys = []
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (
            (hashes ^ hashes >> 15)[:-1] + characters.values[offset:]
        ) * _HASH_MULTIPLIER
        keys.append(
            (rows[offset:] | hashes >> (32 - _BUCKET_BITS))[
                rows[offset:] == rows[: len(hashes)]
            ]
        )
    unique_keys, counts = count_by_key(np.concatenate(keys))
    return (
        Ragged(
            (unique_keys & (NUM_BUCKETS - 1)).astype(np.int64),
            np.searchsorted(unique_keys, row_keys),
        ),
        counts,
    )


def _extract_letters(texts: pa.Array) -> Ragged:
    """Lowercase and space-pad each text, keeping letters and combining marks and collapsing other runs to one space."""
    characters = code_points(pc.binary_join_element_wise("", texts, "", " "))
    alphabet = np.flatnonzero(np.bincount(characters.values)).tolist()
    lowercase_map = np.full(alphabet[-1] + 1, _SPACE, np.uint32)
    is_letter = np.zeros(alphabet[-1] + 1, bool)
    for code_point in alphabet:
        if (category := unicodedata.category(chr(code_point))[0]) in "LM":
            lowercase_map[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )
    values = lowercase_map[characters.values]
    in_word = values != _SPACE
    keep_mask = in_word | np.roll(in_word, 1)
    keep_mask[characters.starts] = True
    has_letter = np.logical_or.reduceat(is_letter[characters.values], characters.starts)
    return characters.with_values(values).where(
        keep_mask & characters.spread(has_letter)
    )
