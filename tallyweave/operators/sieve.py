"""Prefilter the few rows that a join or window affects, so the rest can skip the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum bitmap size in 64-bit words, regardless of the number of keys.
MAX_WORDS = 2**20


class KeySieve:
    """A single-hash Bloom filter over a set of keys. It allows false positives, so an exact check must follow.

    False positives increase as the bitmap fills, but there are no false negatives. The input is rescanned
    on each use of the filter, so it must be deterministic and should be materialized or cheap to compute.
    """

    def __init__(self, hashes: DataFrame, key: Sequence[str]):
        word_index, bit_mask = _bit_position(F.col("_hash"))
        self._words = hashes.groupBy(word_index.alias("_word")).agg(
            F.coalesce(F.bit_or(bit_mask), F.lit(0)).alias("_bits")
        )
        word_index, bit_mask = _bit_position(_hash(key))
        self._is_marked = (word_index == F.col("_word")) & (
            F.col("_bits").bitwiseAND(bit_mask) != 0
        )

    @classmethod
    def of(cls, df: DataFrame, key: Sequence[str]) -> "KeySieve":
        """Build a filter from all keys in ``df``."""
        return cls(df.select(_hash(key).alias("_hash")), key)

    @classmethod
    def of_repeated(cls, df: DataFrame, key: Sequence[str]) -> "KeySieve":
        """Build a filter from the duplicate keys in ``df``, shuffling only the key hashes."""
        return cls(
            df.groupBy(_hash(key).alias("_hash")).count().filter(F.col("count") > 1),
            key,
        )

    def caught(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter. Rows sharing a key are all included or all excluded."""
        return df.join(F.broadcast(self._words), self._is_marked, "left_semi")

    def passed(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return df.join(F.broadcast(self._words), self._is_marked, "left_anti")


def _hash(key: Sequence[str]) -> Column:
    """Hash the key columns as strings, so equal numbers get the same hash regardless of type width."""
    return F.hash(*(F.col(name).cast("string") for name in key))


def _bit_position(key_hash: Column) -> tuple[Column, Column]:
    """Return the bitmap word index and bit mask for a hash."""
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63)
    )
    return F.shiftright(key_hash, 6).bitwiseAND(MAX_WORDS - 1), bit_mask
