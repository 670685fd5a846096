"""Bloom filters that prefilter a large table, without a shuffle, against a table too large to broadcast."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

SIEVE_WORDS = 2**19

_BIT_OFFSETS = (32, 40, 48)


class KeyBloomFilter:
    """A Bloom filter on the ``on`` columns of ``keys_df``, capped at ``SIEVE_WORDS`` words so it can be broadcast.

    There are no false negatives. The false positive rate grows with the number of keys, so the
    filter must be followed by an exact join.
    """

    def __init__(self, keys_df: DataFrame, on: Sequence[str]):
        key_hash = xxhash64(
            *(col(name).try_cast(dtype) for name, dtype in keys_df.select(*on).dtypes)
        )
        word_index = pmod(key_hash, lit(SIEVE_WORDS))
        mask = reduce(
            lambda left, right: left.bitwiseOR(right),
            (_bit_mask(key_hash, offset) for offset in _BIT_OFFSETS),
        )
        self._words = broadcast(
            keys_df.groupBy(word_index.alias("sieve_word")).agg(
                bit_or(mask).alias("sieve_bits")
            )
        )
        self._matches = (word_index == col("sieve_word")) & (
            col("sieve_bits").bitwiseAND(mask) == mask
        )

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return the rows that may match a key."""
        return rows.join(self._words, self._matches, "left_semi")

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the ``candidates`` and the rows that definitely match no key."""
        return self.candidates(rows), rows.join(self._words, self._matches, "left_anti")


def bloom_left_join(rows: DataFrame, other_df: DataFrame, on: list[str]) -> DataFrame:
    """Left join optimized for a low match rate: a Bloom filter lets most unmatched rows skip the shuffle."""
    candidates, unmatched = KeyBloomFilter(other_df, on).split(rows)
    return candidates.join(other_df, on, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def _bit_mask(key_hash: Column, offset: int) -> Column:
    bit_index = shiftright(key_hash, offset).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), bit_index)
