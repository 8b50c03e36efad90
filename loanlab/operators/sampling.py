"""Deterministic train/test splitting and class balancing.

Random values are derived by hashing row content, so results do not depend on partitioning, row order or task retries.
Balancing returns *weighted* rows; :func:`replicate_by_weight` expands them into individual copies.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlab.columns import DEFAULTED, NON_DEFAULTED, LABEL, LOAN_KEY, WEIGHT
from loanlab.functions.draws import deterministic_uniform
from loanlab.parallel import shuffle_partitions
from loanlab.sources.scratch import materialize

TRAIN = "train"
TEST = "test"
TRAIN_FRACTION = 0.7
FOLDS = 5
SPLIT_SEED = 0

NON_DEFAULTS_PER_DEFAULT = 1.2
BALANCE_SEED = 42

_COPY_NUMBER = "copy_number"
_DRAW = "balance_draw"
_COPIES_PER_CHUNK = 10_000


def assign_split(
    keys: Sequence[str] = LOAN_KEY,
    train_fraction: float = TRAIN_FRACTION,
    seed: int = SPLIT_SEED,
) -> Column:
    """Assign ``train`` or ``test`` by key, so that no loan appears in both sets."""
    return F.when(
        deterministic_uniform(keys, "split", seed) < train_fraction, TRAIN
    ).otherwise(TEST)


def assign_fold(
    keys: Sequence[str] = LOAN_KEY, num_folds: int = FOLDS, seed: int = SPLIT_SEED
) -> Column:
    """Assign a zero-based validation fold. Rows with the same key get the same fold."""
    return F.floor(deterministic_uniform(keys, "fold", seed) * num_folds).cast("int")


def split(
    rows: DataFrame, keys: Sequence[str] = LOAN_KEY
) -> tuple[DataFrame, DataFrame]:
    """Split rows by key into training and test sets."""
    split_expr = assign_split(keys)
    return rows.filter(split_expr == TRAIN), rows.filter(split_expr == TEST)


def row_weight(rows: DataFrame) -> Column:
    """Return each row's frequency weight, or 1 if there is no weight column."""
    return F.col(WEIGHT) if WEIGHT in rows.columns else F.lit(1).cast("bigint")


@dataclass(frozen=True)
class ClassCounts:
    """Counts of default (Y) and non-default (N) rows. Y is always treated as the minority class."""

    defaulted: int
    healthy: int

    @classmethod
    def of(cls, rows: DataFrame, label: str = LABEL) -> "ClassCounts":
        weight_sums = [
            F.sum(F.when(F.col(label) == value, row_weight(rows)))
            for value in (DEFAULTED, NON_DEFAULTED)
        ]
        return cls(*(count or 0 for count in rows.agg(*weight_sums).first()))

    @property
    def total(self) -> int:
        return self.defaulted + self.healthy

    @property
    def has_both(self) -> bool:
        return self.defaulted > 0 and self.healthy > 0

    def require_both(self) -> None:
        if not self.has_both:
            raise ValueError(
                f"training needs both classes, but has {self.defaulted} Y and {self.healthy} N rows"
            )

    def downsample_rate(
        self, healthy_per_default: float = NON_DEFAULTS_PER_DEFAULT
    ) -> float:
        """Return the fraction of N rows to keep, or 1.0 if a class is missing."""
        return (
            min(1.0, healthy_per_default * self.defaulted / self.healthy)
            if self.has_both
            else 1.0
        )

    def upsample_rate(self) -> float:
        """Return the expected number of copies of each Y row, or 1.0 if a class is missing."""
        return self.healthy / self.defaulted if self.has_both else 1.0


def downsample(
    rows: DataFrame,
    label: str = LABEL,
    healthy_per_default: float = NON_DEFAULTS_PER_DEFAULT,
    seed: int = BALANCE_SEED,
) -> DataFrame:
    """Keep all Y rows and sample about ``healthy_per_default`` times as many N rows. The result is weighted."""
    rate = ClassCounts.of(rows, label).downsample_rate(healthy_per_default)
    return _resample_class(rows, label, NON_DEFAULTED, rate, seed)


def upsample(
    rows: DataFrame, label: str = LABEL, seed: int = BALANCE_SEED
) -> DataFrame:
    """Keep all N rows and sample about as many Y rows with replacement. The result is weighted."""
    return _resample_class(
        rows, label, DEFAULTED, ClassCounts.of(rows, label).upsample_rate(), seed
    )


def _resample_class(
    rows: DataFrame, label: str, target_class: str, rate: float, seed: int
) -> DataFrame:
    """Sample each row of ``target_class`` ``rate`` times on average. The other class passes through without a shuffle.

    Duplicate rows hash to the same random value, so they are sampled as a group: ``n`` duplicates get a weight of
    ``n * rate``, stochastically rounded. Large groups are thus sampled proportionally, not kept or dropped as a whole.
    """
    class_df = rows.filter(F.col(label) == target_class).withColumn(
        _DRAW, deterministic_uniform(rows.columns, "balance", seed)
    )
    sample_weight = F.floor(F.count("*") * rate + F.col(_DRAW)).alias(WEIGHT)
    if rate < 1:
        # Most rows are decided during the scan. Counting by random value finds those sampled only due to duplicates.
        is_sampled_individually = rate + F.col(_DRAW) >= 1
        remaining_df = class_df.filter(~is_sampled_individually)
        sampled_groups_df = materialize(
            remaining_df.groupBy(_DRAW)
            .agg(sample_weight)
            .filter(F.col(WEIGHT) > 0)
            .select(_DRAW)
        )
        class_df = class_df.filter(
            is_sampled_individually | F.col(_DRAW).isin(sampled_groups_df)
        )
    other_class_df = rows.filter(F.col(label) != target_class).withColumn(
        WEIGHT, row_weight(rows)
    )
    return other_class_df.unionByName(
        class_df.groupBy(*class_df.columns).agg(sample_weight).drop(_DRAW)
    )


def replicate_with_copy_number(weighted_df: DataFrame) -> DataFrame:
    """Replicate each row by its weight and add a ``copy_number``. High-weight rows are chunked to avoid skew."""
    weight = F.col(WEIGHT)
    low_weight_df = weighted_df.filter(weight <= _COPIES_PER_CHUNK)
    chunks_df = (
        weighted_df.filter(weight > _COPIES_PER_CHUNK)
        .withColumn(
            WEIGHT, F.explode(F.sequence(weight, F.lit(1), F.lit(-_COPIES_PER_CHUNK)))
        )
        .repartition(shuffle_partitions(weighted_df.sparkSession))
    )
    copy_numbers = F.sequence(
        F.greatest(weight - _COPIES_PER_CHUNK + 1, F.lit(1)), weight
    )
    return (
        low_weight_df.unionByName(chunks_df)
        .withColumn(_COPY_NUMBER, F.explode(copy_numbers))
        .drop(WEIGHT)
    )


def replicate_by_weight(weighted_df: DataFrame) -> DataFrame:
    """Replicate each row the number of times given by its weight."""
    return replicate_with_copy_number(weighted_df).drop(_COPY_NUMBER)
