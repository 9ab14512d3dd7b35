"""Deterministic, hash-based random numbers.

``rand(seed)`` changes with partitioning and with task retries. A hash of the row's key columns does not,
so rerunning an experiment always assigns the same people to the same arms.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def seeded_hash(namespace: str, seed: int, *key_cols: Column | str) -> Column:
    """Return a seeded 64-bit hash of the key columns. Different namespaces give independent values."""
    return F.xxhash64(F.lit(f"{namespace}:{seed}"), *key_cols)


def seeded_uniform(namespace: str, seed: int, *key_cols: Column | str) -> Column:
    """Return a uniform pseudo-random value in [0, 1)."""
    bits = F.shiftrightunsigned(
        seeded_hash(namespace, seed, *key_cols), 64 - _MANTISSA_BITS
    )
    return bits / float(2**_MANTISSA_BITS)
