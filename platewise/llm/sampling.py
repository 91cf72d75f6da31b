"""Deterministic pseudo-random values that are stable across task retries and reruns."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64


def uniform(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and column values to a uniform value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(lit(seed), *columns), 12) + 0.5) / float(
        1 << 52
    )
