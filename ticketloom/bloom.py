"""A Bloom filter built from native Spark functions to avoid shuffling rows with no join match.

Each key sets a few bits in one 64-bit word. The words form a narrow table that can be broadcast
even when the keys are too large, so rows can be tested without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, expr, lit, pmod, xxhash64

from ticketloom.runtime import TaskLimits, lookup

# The false positive rate is about 0.5% at the lowest load and 50% at the highest.
_KEYS_PER_WORD = (4, 32)
_BITS_PER_KEY = 4
_MIN_WORDS = 64
# Broadcast size of one word, including its index.
_WORD_BYTES = 32


@dataclass(frozen=True)
class BloomFilter:
    """A broadcastable Bloom filter of ``size`` words. Only non-zero words are stored."""

    words: DataFrame
    size: int

    @classmethod
    def of(cls, keys_df: DataFrame, key_count: int) -> BloomFilter | None:
        """Build a filter for the keys, or return None if a useful one is too large to broadcast."""
        target_size, min_size = (
            max(key_count // load, _MIN_WORDS) for load in _KEYS_PER_WORD
        )
        size = min(
            target_size,
            TaskLimits.of(keys_df.sparkSession).broadcast_bytes // _WORD_BYTES,
        )
        if size < min_size:
            return None
        word_index, mask = _place(keys_df.columns, size)
        words_df = keys_df.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
        return cls(lookup(words_df), size)

    def divide(
        self, df: DataFrame, key_columns: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split rows into those whose key may be in the filter and those definitely absent."""
        word_index, mask = _place(key_columns, self.size)
        joined_df = df.withColumn("_word", word_index).join(self.words, "_word", "left")
        might_contain = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        candidates_df, unmatched_df = (
            joined_df.where(condition).drop("_word", "_bits")
            for condition in (might_contain, ~might_contain)
        )
        return candidates_df, unmatched_df


def _place(key_columns: Sequence[str], size: int) -> tuple[Column, Column]:
    """Return the word index and bit mask for a key."""
    hash_sql = f"xxhash64('bits', {', '.join(key_columns)})"
    bits = (
        f"shiftleft(1L, int(shiftright({hash_sql}, {6 * n}) & 63))"
        for n in range(_BITS_PER_KEY)
    )
    return pmod(xxhash64(*key_columns), lit(size)), expr(" | ".join(bits))
