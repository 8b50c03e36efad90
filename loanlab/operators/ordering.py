"""Exact running totals, ranks and medians over groups too large for one task.

An ordered window shuffles each group to a single task. To avoid this, values are split into range buckets of similar
size. Each window partition holds one bucket of one group, and only the bucket subtotals are sorted across the group.
Bucket boundaries come from approximate quantiles, but they only affect load balancing: the results are always exact.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlab.frames import alias_columns
from loanlab.functions.numbers import integer_divide
from loanlab.operators.joins import lookup_join
from loanlab.parallel import shuffle_partitions
from loanlab.sources.scratch import materialize

RANGE_BUCKET = "value_range"

# Buckets are hash-partitioned, so using several per task reduces skew.
_RANGES_PER_TASK = 4
# Keeps the quantile sketch, and the boundaries sent to every task, well under a megabyte.
_MAX_RANGES = 8192


@dataclass(frozen=True)
class ValueRanges:
    """Contiguous range buckets that cover all numbers, indexed from 0."""

    cuts: tuple[float, ...]

    @classmethod
    def of(cls, df: DataFrame, value_col: str) -> "ValueRanges":
        """Compute approximate quantile buckets over a column's finite values, in one pass and without a shuffle."""
        num_buckets = min(
            _RANGES_PER_TASK * shuffle_partitions(df.sparkSession), _MAX_RANGES
        )
        boundaries = df.approxQuantile(
            value_col,
            [i / num_buckets for i in range(1, num_buckets)],
            relativeError=0.25 / num_buckets,
        )
        return cls(tuple(sorted(set(boundaries))) or (0.0,))

    def assign(
        self, df: DataFrame, value_col: str, output_col: str = RANGE_BUCKET
    ) -> DataFrame:
        """Add the bucket index of each value, or -1 for null."""
        bucketizer = Bucketizer(
            splits=[float("-inf"), *self.cuts, float("inf")],
            inputCol="number",
            outputCol=output_col,
        )
        # Adding 0.0 normalises -0.0 to 0.0; otherwise the two would fall on opposite sides of a boundary at zero.
        bucketed_df = bucketizer.transform(
            df.withColumn("number", F.col(value_col) + 0.0)
        )
        return bucketed_df.select(
            *df.columns,
            F.coalesce(F.col(output_col).cast("int"), F.lit(-1)).alias(output_col),
        )


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Add per-group ``running_<col>`` (inclusive, ordered by ``order_col``) and ``total_<col>`` for ``sum_cols``.

    ``df`` must have one row per group and ``order_col`` value, and the bucket column from :meth:`ValueRanges.assign`.
    """
    sort_order = F.desc if descending else F.asc
    group_window = Window.partitionBy(*group_cols).orderBy(sort_order(RANGE_BUCKET))
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    subtotals_df = df.groupBy(*group_cols, RANGE_BUCKET).agg(
        *alias_columns({name: F.sum(name) for name in sum_cols})
    )
    offsets_df = subtotals_df.select(
        *group_cols,
        RANGE_BUCKET,
        F.lit(True).alias("is_opener"),
        *alias_columns({name: F.sum(name).over(preceding_window) for name in sum_cols}),
        *alias_columns(
            {f"total_{name}": F.sum(name).over(full_window) for name in sum_cols}
        ),
    )

    # To avoid a join, each bucket starts with an offset row (``is_opener``) holding the sum of the preceding buckets.
    running_window = (
        Window.partitionBy(RANGE_BUCKET, *group_cols)
        .orderBy(F.desc("is_opener"), sort_order(order_col))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_offsets_df = df.withColumn("is_opener", F.lit(False)).unionByName(
        offsets_df, allowMissingColumns=True
    )
    totals_df = with_offsets_df.select(
        *df.columns,
        "is_opener",
        *alias_columns(
            {f"running_{name}": F.sum(name).over(running_window) for name in sum_cols}
        ),
        *alias_columns(
            {
                f"total_{name}": F.first(f"total_{name}").over(running_window)
                for name in sum_cols
            }
        ),
    )
    return totals_df.filter(~F.col("is_opener")).drop("is_opener")


def rank_descending(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add a rank equal to 1 plus the number of rows with a higher value. Ties share a rank; nulls get a null rank.

    ``df`` is scanned several times, so materialize it first if it is expensive to compute. Spark logs a warning about
    an unpartitioned window, but that window holds only one subtotal row per bucket.
    """
    counts_df = df.filter(F.col(value_col).isNotNull()).groupBy(value_col).count()
    totals_df = running_totals(
        ValueRanges.of(df, value_col).assign(counts_df, value_col),
        [],
        value_col,
        ["count"],
        descending=True,
    )
    ranks_df = totals_df.select(
        value_col, (F.col("running_count") - F.col("count") + 1).alias(output_col)
    )
    return lookup_join(df, ranks_df, [value_col])


def lower_medians(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute the exact lower ``median`` of each group that has a non-null value. Null keys form their own group.

    Per-bucket counts identify the bucket containing each group's median, and only that bucket is shuffled and sorted.
    """
    bucketed_df = ValueRanges.of(df, value_col).assign(
        df.select(group_col, value_col), value_col
    )

    group_window = Window.partitionBy(group_col)
    preceding_count = F.sum("count").over(group_window.orderBy(RANGE_BUCKET)) - F.col(
        "count"
    )
    median_position = integer_divide(F.sum("count").over(group_window) + 1, F.lit(2))
    bucket_counts_df = (
        bucketed_df.groupBy(group_col, RANGE_BUCKET)
        .agg(F.count(value_col).alias("count"))
        .withColumn("position", median_position - preceding_count)
    )
    # Materializing gives Spark size statistics, so it can broadcast the median buckets when there are few groups.
    median_buckets_df = materialize(
        bucket_counts_df.filter(F.col("position").between(1, F.col("count")))
    )

    candidates_df = bucketed_df.join(
        median_buckets_df,
        bucketed_df[group_col].eqNullSafe(median_buckets_df[group_col])
        & (bucketed_df[RANGE_BUCKET] == median_buckets_df[RANGE_BUCKET]),
    )
    value_counts_df = candidates_df.groupBy(
        bucketed_df[group_col], "position", value_col
    ).count()
    flagged_df = value_counts_df.withColumn(
        "reached",
        F.sum("count").over(group_window.orderBy(value_col)) >= F.col("position"),
    )
    return (
        flagged_df.filter("reached")
        .groupBy(group_col)
        .agg(F.min(value_col).alias("median"))
    )
