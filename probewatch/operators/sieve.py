"""Bloom filter prefiltering for joins where the other side is too large to broadcast.

The other side's join keys are broadcast as a Bloom filter of bounded size. False positives increase
as the filter fills, but there are no false negatives. An exact join must follow.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from probewatch.functions.integers import bit_mask

# Maximum filter size in 64-bit words, and the load at which the false positive rate is about 1/3.
BLOOM_FILTER_WORDS = 1_000_000
USEFUL_KEYS_PER_WORD = 24

Key = Sequence[Column | str]


def may_match(
    rows: DataFrame, other_df: DataFrame, key: Key, words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Return the `rows` whose `key` is in `other_df` (null-safe), plus any false positives."""
    return _apply_bloom_filter(rows, other_df, key, words, "left_semi")


def cannot_match(
    rows: DataFrame, other_df: DataFrame, key: Key, words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Return the rows rejected by the Bloom filter, the complement of `may_match`."""
    return _apply_bloom_filter(rows, other_df, key, words, "left_anti")


def _apply_bloom_filter(
    rows: DataFrame, other_df: DataFrame, key: Key, words: int, how: str
) -> DataFrame:
    # Equal values of different types hash differently, so leave those columns to the exact join.
    left_schema, right_schema = (df.select(*key).schema for df in (rows, other_df))
    hash_keys = (
        column
        for column, a, b in zip(key, left_schema, right_schema)
        if a.dataType == b.dataType
    )
    key_hash = xxhash64(lit(0), *hash_keys)
    bit1, bit2, bit3 = (
        bit_mask(shiftright(key_hash, shift).bitwiseAND(63)) for shift in (40, 46, 52)
    )
    word_index = pmod(key_hash, lit(words))
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_df = other_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    join_condition = (word_index == col("_word")) & (
        mask.bitwiseAND(bitwise_not("_bits")) == 0
    )
    return rows.join(broadcast(bloom_df), join_condition, how)
