"""Deterministic pseudo-random values hashed from row contents, stable across retries and file layouts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MANTISSA_BITS = 53


def hash_uniform(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and column values to a uniformly distributed number in [0, 1)."""
    # xxhash64 skips nulls; without the null flags, (null, "a") and ("a", null) would collide.
    hash_inputs = [expr for column in columns for expr in (F.isnull(column), column)]
    hash_value = F.xxhash64(F.lit(seed).cast("bigint"), *hash_inputs)
    return F.shiftrightunsigned(hash_value, 64 - MANTISSA_BITS) / float(
        2**MANTISSA_BITS
    )


def hash_bucket(n_buckets: Column | int, *columns: Column | str) -> Column:
    """Hash the column values to a uniformly distributed bucket id from 0 to ``n_buckets - 1``."""
    return F.pmod(F.xxhash64(*columns), F.lit(n_buckets)).cast("int")
