"""Deterministic pseudo-random values derived by hashing row content."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOUBLE_BITS = 53


def deterministic_uniform(columns: Sequence[str], salt: str, seed: int) -> Column:
    """Hash ``columns`` to a uniform value in [0, 1).

    Unlike ``rand``, the result does not depend on partitioning, row order or task retries. Different salts give
    independent values even with the same seed.
    """
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(salt), F.lit(seed), *columns), 64 - _DOUBLE_BITS
    )
    return hash_bits / float(2**_DOUBLE_BITS)
