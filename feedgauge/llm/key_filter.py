"""A Bloom filter made of SQL functions, which keeps rows without a partner out of a shuffle.

A key sets three bits of one 64-bit word (Putze, Sanders and Singler, 2007). The filter is the table
of the words in use, so it has at most ``WORDS`` rows of 16 bytes and is always safe to broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.sources.scratch import materialize, unique_name

WORDS = 1 << 20
# With this many keys, about half of all others pass too.
CAPACITY = 32 * WORDS

# Where in a key's hash the numbers of its bits begin. The low end chooses the word.
_BLOOM_HASH_SHIFTS = (40, 48, 56)


def split_by_bloom_filter(
    rows: DataFrame, key: Column, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` may be among ``keys``, and the rows whose key certainly is not.

    ``keys`` has one column, of the same type as ``key``. Every row is in exactly one of the two
    results, and neither is shuffled. Null is a key like any other.
    """
    word = unique_name("word")
    bits = unique_name("bits")
    its_word, its_bits = _bloom_word_and_mask(keys[0])
    words = materialize(
        keys.groupBy(its_word.alias(word)).agg(F.bit_or(its_bits).alias(bits))
    )
    own_word, own_bits = _bloom_word_and_mask(key)
    passes = (F.col(word) == own_word) & (F.col(bits).bitwiseAND(own_bits) == own_bits)
    likely, absent = (
        rows.join(F.broadcast(words), passes, how) for how in ("semi", "anti")
    )
    return likely, absent


def _bloom_word_and_mask(key: Column) -> tuple[Column, Column]:
    """A key's word, and the bits that it sets there."""
    hashed = F.xxhash64(key)
    numbers = (
        F.shiftright(hashed, at).bitwiseAND(63).cast("int") for at in _BLOOM_HASH_SHIFTS
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), number)
        for number in numbers
    )
    return F.pmod(hashed, WORDS), reduce(lambda some, more: some.bitwiseOR(more), bits)
