"""A blocked Bloom filter (Putze, Sanders and Singler 2007), backed by a DataFrame.

A key hashes to one block, which is one row of eight 64-bit words, and sets one bit in each word.
Building is a grouped `bit_or` and probing is an equi-join, so the filter never has to fit on one
machine. It uses 2.25 bytes per key and has a false positive rate of about 0.1%.
"""

import operator
from dataclasses import dataclass
from functools import cache, reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tillcast.functions.columns import column_function

KEYS_PER_BLOCK = 32

# Broadcast filters of up to this many blocks (about 100 MB).
MOST_BROADCAST_BLOCKS = 1_000_000

_WORDS = tuple(f"word_{index}" for index in range(8))


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of keys that allows false positives but no false negatives."""

    blocks: DataFrame
    block_count: int

    @classmethod
    def build(cls, df: DataFrame, key: str, capacity: int) -> Self:
        """Build a filter from a key column with at most `capacity` distinct values."""
        block_count = capacity // KEYS_PER_BLOCK + 1
        words = [
            bit_or(_bit(key, word_no)).alias(word)
            for word_no, word in enumerate(_WORDS)
        ]
        return cls(
            df.groupBy(_block(key, block_count).alias("block")).agg(*words), block_count
        )

    @property
    def fits_broadcast(self) -> bool:
        """Whether the filter is small enough to broadcast, so that probing needs no shuffle."""
        return self.block_count <= MOST_BROADCAST_BLOCKS

    def probe(self, df: DataFrame, key: str, output_col: str) -> DataFrame:
        """Add a boolean `output_col` that is false only for keys definitely not in the set."""
        blocks_df = broadcast(self.blocks) if self.fits_broadcast else self.blocks
        return (
            df.join(blocks_df, _block(key, self.block_count) == col("block"), "left")
            .withColumn(output_col, _has_all_bits(key))
            .drop(*self.blocks.columns)
        )


def _block(key: str, block_count: int) -> Column:
    return pmod(xxhash64(key), lit(block_count))


@column_function
def _bit(key: Column, word_no: int) -> Column:
    """Return the key's bit mask for a word, using six hash bits independent of the block hash."""
    bit_index = (
        shiftright(xxhash64(key, lit(1)), 6 * word_no).bitwiseAND(63).cast("int")
    )
    return call_function("shiftleft", lit(1).cast("bigint"), bit_index)


@cache
def _has_all_bits(key: str) -> Column:
    bit_checks = [
        col(word).bitwiseAND(_bit(key, word_no)) != 0
        for word_no, word in enumerate(_WORDS)
    ]
    return coalesce(reduce(operator.and_, bit_checks), lit(False))
