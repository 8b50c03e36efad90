"""Joins that handle skewed keys."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEY_HASH = "key_hash"


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: Literal["left", "semi", "anti"] = "left",
) -> DataFrame:
    """Join ``df`` to an aggregate that has one row per join key. Null keys never match.

    Adaptive query execution broadcasts the aggregate if it is small enough, and otherwise splits skewed partitions of
    ``df`` across tasks. Splitting requires both sides to come directly from a shuffle, which is not the case for an
    aggregate already partitioned by the join keys. Adding a hash of the keys to the join forces a separate shuffle of
    the aggregate, so skew join optimization can still apply.
    """
    if df.select(*keys).dtypes != lookup.select(*keys).dtypes:
        raise TypeError(
            f"the keys {list(keys)} must have the same types on both sides, or their hashes differ"
        )
    key_hash = F.xxhash64(*keys)
    joined = df.withColumn(_KEY_HASH, key_hash).join(
        lookup.withColumn(_KEY_HASH, key_hash), [_KEY_HASH, *keys], how
    )
    lookup_cols = (
        [name for name in lookup.columns if name not in keys] if how == "left" else []
    )
    return joined.select(*df.columns, *lookup_cols)
