"""Scan-time row filtering for key sets that are too large to broadcast.

The keys are hashed into a blocked Bloom filter, stored as a table of 64-bit words. Each key sets a few bits in one
word, so the membership test is a single broadcast join that runs in the scan's generated code.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypulse.workspace import materialize

# Maximum row count of the broadcast table; each row holds two longs.
MAX_FILTER_WORDS = 4_000_000
# At this load the false positive rate is about 20%. Above it, no filter is built.
MAX_KEYS_PER_WORD = 16

# Target load while the filter is below its size limit; keeps the false positive rate under 1%.
_KEYS_PER_WORD = 4
# Offsets of the six-bit fields in a key's hash that select which bits to set.
_BIT_NUMBER_SHIFTS = (40, 46, 52, 58)


class BloomFilterSplit(NamedTuple):
    """Rows that may match a lookup key (``likely``) and rows that definitely do not (``others``)."""

    likely: DataFrame
    others: DataFrame


def split_by_bloom_filter(df: DataFrame, lookup_keys: DataFrame) -> BloomFilterSplit:
    """Split ``df`` without a shuffle by ``lookup_keys``, a stored table with a subset of its columns.

    Null is treated as a key value. If the keys exceed the filter's capacity, all rows are returned as ``likely``.
    """
    key_count = lookup_keys.count()
    if key_count > MAX_KEYS_PER_WORD * MAX_FILTER_WORDS:
        return BloomFilterSplit(df, df.limit(0))
    key_hash = F.xxhash64(
        *(F.col(field.name).try_cast(field.dataType) for field in lookup_keys.schema)
    )
    word_index = F.pmod(
        key_hash, min(key_count // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    )
    mask = _bloom_mask(key_hash)
    words = F.broadcast(
        materialize(
            lookup_keys.groupBy(word_index.alias("_word")).agg(
                F.bit_or(mask).alias("_bits")
            )
        )
    )
    might_contain = (word_index == words["_word"]) & (
        mask.bitwiseAND(words["_bits"]) == mask
    )
    return BloomFilterSplit(
        df.join(words, might_contain, "left_semi"),
        df.join(words, might_contain, "left_anti"),
    )


def _bloom_mask(key_hash: Column) -> Column:
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in _BIT_NUMBER_SHIFTS
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
