"""Score documents by the cross-entropy difference between a target and a background language model.

Implements the method of Moore and Lewis, "Intelligent Selection of Language Model
Training Data" (2010). Both models are estimated from all their documents and remain distributed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from walletscore.llm.blocks import BLOCK_BYTES, DocumentBlocks
from walletscore.llm.text import rolling_hashes, mix64, hash_words_per_text

SCORE_SCHEMA = (
    "doc_id long, in_target boolean, n_tokens long, n_unknown long, "
    "target_loss double, background_loss double, loss_difference double"
)

# Reserved hashes for the total token count, the unknown token and the end-of-text token.
_ALL_TOKENS, _UNKNOWN, _END = 0, 1, 2
# With a million n-grams per hash range, about one range in 500 has a collision that merges two counts.
_KEY_BYTES = 6


@dataclass(frozen=True)
class NgramSettings:
    """Settings shared by the target and background models.

    The vocabulary is the lowercased words that occur at least ``min_count`` times in the target; all others
    map to one unknown token. Each order is smoothed towards the next lower order with ``prior`` pseudo-counts.
    """

    order: int = 2
    min_count: int = 2
    prior: float = 500.0

    def __post_init__(self) -> None:
        if self.order < 1 or self.prior <= 0:
            raise ValueError(f"order and prior must be positive: {self}")


def cross_entropy_difference(
    documents: DataFrame,
    target_ids: DataFrame,
    settings: NgramSettings | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score every document; a lower ``loss_difference`` means greater similarity to the target.

    The target model is estimated from the documents whose ``doc_id`` is in ``target_ids``. The background
    model uses all documents, with counts scaled down to the target's size so that neither benefits from
    having more data. Each document and its exact duplicates are excluded from both models when it is scored
    (leave-one-out) to prevent leakage. Losses are in bits per token, including the end-of-text token.

    Returns one row of ``SCORE_SCHEMA`` per input row; other columns are ignored. Null text is treated as empty,
    and repeated rows count as duplicates. Rows with a null id are scored but never belong to the target. Null,
    duplicate and unmatched target ids are ignored. If the target is empty, every difference is 0.
    """
    settings = settings or NgramSettings()
    doc_id = col("doc_id").cast("long").alias("doc_id")
    # Co-locate target ids with their documents as marker rows to avoid a join that shuffles the texts.
    markers = (
        target_ids.select(doc_id).dropna().distinct().withColumn("is_mark", lit(True))
    )
    blocks = DocumentBlocks(
        documents.select(doc_id, "text", lit(False).alias("is_mark")),
        block_bytes,
        markers,
    )
    word_totals_df = blocks.count(
        lambda block: _NgramBlock(block, settings).word_counts(), key_bytes=_KEY_BYTES
    )
    ngram_totals_df = blocks.count(
        lambda block, word_totals: _NgramBlock(block, settings).gram_counts(
            word_totals
        ),
        word_totals_df,
        key_bytes=_KEY_BYTES,
    )
    return blocks.apply(
        lambda block, *totals: _NgramBlock(block, settings).scores(*totals),
        SCORE_SCHEMA,
        word_totals_df,
        ngram_totals_df,
    )


class _NgramBlock:
    """The tokenized documents of one block. Count arrays have two columns: target, then background."""

    def __init__(self, block: pa.Table, settings: NgramSettings) -> None:
        documents = block.filter(pc.invert(block["is_mark"]))
        self.settings = settings
        self.doc_ids = documents["doc_id"]
        self.in_target = pc.is_in(
            self.doc_ids, block["doc_id"].filter(block["is_mark"])
        ).to_numpy()
        self.tokens = hash_words_per_text(
            pc.utf8_lower(documents["text"].combine_chunks())
        ).appending(_END)
        self.is_target_token = self.tokens.spread(self.in_target)
        self.words, self.word_of = np.unique(self.tokens.values, return_inverse=True)

    def word_counts(self) -> tuple[np.ndarray, np.ndarray]:
        return self.words, self._count(
            self.word_of, self.is_target_token, len(self.words)
        )

    def gram_counts(self, word_totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        is_unknown = self._unknown(word_totals)
        keys, ngram_indices, text_indices = self._grams(is_unknown)
        counts = self._count(
            ngram_indices.ravel(),
            np.tile(self.is_target_token, len(ngram_indices)),
            len(keys),
        )
        counts += self._count(text_indices, self.in_target, len(keys))
        counts[_ALL_TOKENS] = self.is_target_token.sum(), len(is_unknown)
        counts[_UNKNOWN] = self.is_target_token[is_unknown].sum(), is_unknown.sum()
        return keys, counts

    def scores(self, word_totals: np.ndarray, ngram_totals: np.ndarray) -> pa.Table:
        is_unknown = self._unknown(word_totals)
        keys, ngram_indices, text_indices = self._grams(is_unknown)
        totals = np.concatenate([ngram_totals, word_totals]).reshape(-1, 2)
        indices_by_order = [
            np.where(is_unknown, _UNKNOWN, len(keys) + self.word_of),
            *ngram_indices,
        ]
        in_doc_counts = [self._own_counts(indices) for indices in indices_by_order]
        target_size, corpus_size = totals[_ALL_TOKENS]
        corpus_size = max(corpus_size, 1)
        base_probs = totals[indices_by_order[0], 1] / corpus_size

        def compute_loss(model_counts: np.ndarray, scale: float) -> np.ndarray:
            num_copies = self.tokens.spread(model_counts[text_indices])
            total_tokens = scale * (
                model_counts[_ALL_TOKENS]
                - self.tokens.spread(self.tokens.lengths) * num_copies
            )
            counts = [
                scale * (model_counts[indices] - in_doc_count * num_copies)
                for indices, in_doc_count in zip(
                    indices_by_order, in_doc_counts, strict=True
                )
            ]
            return (
                self.tokens.sums(
                    -np.log2(self._probabilities(base_probs, total_tokens, counts))
                )
                / self.tokens.lengths
            )

        target_loss = compute_loss(totals[:, 0], 1.0)
        background_loss = compute_loss(totals[:, 1], target_size / corpus_size)
        return pa.table(
            {
                "doc_id": self.doc_ids,
                "in_target": self.in_target,
                "n_tokens": self.tokens.lengths,
                "n_unknown": self.tokens.sums(is_unknown),
                "target_loss": target_loss,
                "background_loss": background_loss,
                "loss_difference": target_loss - background_loss,
            }
        )

    def _probabilities(
        self, base_probs: np.ndarray, total_tokens: np.ndarray, counts: list[np.ndarray]
    ) -> np.ndarray:
        """Compute each token's smoothed probability from the counts of the n-grams of every order ending at it."""
        probabilities = base_probs
        context_counts = total_tokens
        prior = self.settings.prior
        for count in counts:
            probabilities = (count + prior * probabilities) / (context_counts + prior)
            # The next order's context is the n-gram ending at the previous token. The first token of a text
            # uses the end-of-text count, since there are as many starts as ends.
            context_counts = np.roll(count, 1)
            context_counts[self.tokens.starts] = counts[0][self.tokens.offsets[1:] - 1]
        return probabilities

    def _unknown(self, word_totals: np.ndarray) -> np.ndarray:
        return ((word_totals[::2] < self.settings.min_count) & (self.words != _END))[
            self.word_of
        ]

    def _grams(
        self, is_unknown: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the keys for the second counting pass: two reserved keys, higher-order n-grams and full-text hashes.

        Also returns the key index of the n-gram ending at each token, for each order from 2, and of each text.
        """
        tokens = self.tokens.with_values(
            np.where(is_unknown, _UNKNOWN, self.tokens.values)
        )
        _, *ngram_hashes = rolling_hashes(tokens, self.settings.order)
        text_hashes = self.tokens.sums(
            mix64(self.tokens.values + self.tokens.positions().astype(np.uint64))
        )
        reserved = np.array([_ALL_TOKENS, _UNKNOWN], np.uint64)
        keys, inverse = np.unique(
            np.concatenate([reserved, text_hashes, *ngram_hashes]), return_inverse=True
        )
        text_indices, ngram_indices = np.split(
            inverse[len(reserved) :], [len(text_hashes)]
        )
        return (
            keys,
            ngram_indices.reshape(len(ngram_hashes), len(is_unknown)),
            text_indices,
        )

    def _own_counts(self, ngram_indices: np.ndarray) -> np.ndarray:
        _, inverse, counts = np.unique(
            self.tokens.rows() << 32 | ngram_indices,
            return_inverse=True,
            return_counts=True,
        )
        return counts[inverse]

    @staticmethod
    def _count(
        key_indices: np.ndarray, in_target: np.ndarray, num_keys: int
    ) -> np.ndarray:
        return np.column_stack(
            [
                np.bincount(key_indices[in_target], minlength=num_keys),
                np.bincount(key_indices, minlength=num_keys),
            ]
        )
