"""Filters that reduce data volume before a shuffle."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    shiftrightunsigned,
    xxhash64,
)

# Maximum number of 64-bit words in the Bloom filter, which stays selective up to about 20 million keys.
BLOOM_WORDS = 2**21
_BITS_PER_KEY = 3


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive derived columns, such as cleaned fields, without predicate pushdown.

    A plain ``where`` is pushed below the projection and re-evaluates the expression for every column
    reference, a dozen times for an action category. The generator used here acts as a pushdown barrier.
    """
    return (
        df.withColumn("_keep", explode(array(condition))).where("_keep").drop("_keep")
    )


def apply_bloom_filter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match ``keys`` on its columns, plus some false positives, without shuffling ``df``.

    The keys are broadcast as a Bloom filter of bounded size. Too many keys only raise the false
    positive rate, so follow up with an exact filter or join where that matters.
    """
    digest = col("_digest")
    word_index = digest.bitwiseAND(BLOOM_WORDS - 1)
    # A shift uses only the low six bits of its count, so each bit position comes from a different part of the hash.
    shifts = (
        shiftrightunsigned(digest, 40 + 6 * bit).cast("int")
        for bit in range(_BITS_PER_KEY)
    )
    bits = (call_function("shiftleft", lit(1).cast("long"), shift) for shift in shifts)
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)

    def with_bloom_columns(input_df: DataFrame) -> DataFrame:
        return input_df.withColumn("_digest", xxhash64(*keys.columns)).withColumns(
            {"_word": word_index, "_mask": mask}
        )

    bloom_df = (
        with_bloom_columns(keys).groupBy("_word").agg(bit_or("_mask").alias("_bits"))
    )
    probed_df = with_bloom_columns(df).join(broadcast(bloom_df), "_word")
    return probed_df.where(
        col("_bits").bitwiseAND(col("_mask")) == col("_mask")
    ).select(*df.columns)
