"""Token counts for every prefix of a text, used to apply token budgets without re-encoding.

Truncating to n tokens is not equivalent to encoding truncated text: the last word may tokenize
differently, and a longer prefix can have fewer tokens. These counts match encoding each prefix
independently and are computed in a single dynamic programming pass (see ``lattice``).
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    get,
    least,
    left,
    lit,
    size,
    transform,
    when,
    zeroifnull,
)

from walletscore.llm.lattice import LATTICE_BATCH_BYTES, broadcast_lattice
from walletscore.llm.piece_model import PieceModel
from walletscore.llm.workers import apply_batched_udf, sanitize_text

PREFIX_TOKENS = "prefix_tokens"


def with_prefix_counts(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``prefix_tokens``, an array whose n-th element is the token count of the text's first n characters.

    BOS and EOS tokens are not counted. Null or empty text yields an empty array. Rows are processed
    independently, without a shuffle. An existing column of the same name is replaced.
    """
    get_lattice = broadcast_lattice(documents.sparkSession, model)

    def count_prefix_tokens(texts: pa.Array) -> pa.Array:
        return get_lattice().prefix_counts(texts).to_lists()

    counts = apply_batched_udf(
        count_prefix_tokens,
        "array<int>",
        sanitize_text("text"),
        batch_bytes=LATTICE_BATCH_BYTES,
    )
    return documents.withColumn(PREFIX_TOKENS, counts)


def total_tokens() -> Column:
    """Return the token count of the full text."""
    return tokens_in_prefix(size(PREFIX_TOKENS))


def tokens_in_prefix(characters: Column | int) -> Column:
    """Return the token count of the first ``characters`` characters, or of the full text if it is shorter."""
    prefix_length = least(zeroifnull(lit(characters)), size(PREFIX_TOKENS)).cast("int")
    return zeroifnull(get(PREFIX_TOKENS, prefix_length - 1)).cast("long")


def characters_within(budget: Column | int) -> Column:
    """Return the length of the longest prefix with at most ``budget`` tokens."""
    valid_lengths = transform(
        PREFIX_TOKENS, lambda n_tokens, i: when(n_tokens <= budget, i + 1)
    )
    max_length = when(total_tokens() <= budget, size(PREFIX_TOKENS)).otherwise(
        array_max(valid_lengths)
    )
    return zeroifnull(max_length).cast("long")


def truncate_to_budget(budget: Column | int) -> Column:
    """Return the longest prefix of ``text`` with at most ``budget`` tokens."""
    return left(sanitize_text("text"), characters_within(budget))
