"""Deterministic pseudo-random values derived from a seed and a row's key.

Unlike ``rand``, they are stable across row ordering, partitioning and task retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42

_FRACTION_BITS = 52


def random_sort_key(seed: int, *key_cols: Column | str) -> Column:
    """Return a seeded hash for sorting rows in pseudo-random order."""
    return F.xxhash64(F.lit(seed), *key_cols)


def uniform(seed: int, *key_cols: Column | str) -> Column:
    """Sample uniformly from the open interval (0, 1)."""
    bits = F.shiftrightunsigned(random_sort_key(seed, *key_cols), 64 - _FRACTION_BITS)
    return (bits + 0.5) * 2.0**-_FRACTION_BITS


def random_bucket(num_buckets: Column | int, *key_cols: Column | str) -> Column:
    """Hash rows into `num_buckets` buckets, numbered from 0."""
    return F.pmod(F.xxhash64(*key_cols), F.lit(num_buckets)).cast("int")
