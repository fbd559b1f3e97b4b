"""Deterministic hash bucketing of ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark starts XXH64 from seed 42 and seeds each argument with the hash of the previous one.
# This value hashes to 0, so the next argument is hashed with the standard seed.
_ZERO_HASH_PREIMAGE = -365884300664092260


def hash_bucket(key: Column, num_buckets: int) -> Column:
    """Return the unsigned XXH64 (seed 0) of an integer's little-endian bytes, modulo ``num_buckets``.

    A ``bigint`` is hashed as eight bytes and an ``int`` as four, so the result matches any
    other system that applies the standard hash to a column of the same width.
    """
    signed_hash = F.xxhash64(F.lit(_ZERO_HASH_PREIMAGE), key)
    unsigned_offset = F.when(signed_hash < 0, 2**64 % num_buckets).otherwise(0)
    return (
        (F.pmod(signed_hash, F.lit(num_buckets)) + unsigned_offset) % num_buckets
    ).cast("int")
