"""Calibrate scores to default probabilities using exact isotonic regression, for any number of models at once.

Uses the pool adjacent violators algorithm (PAVA). A *block* is a run of adjacent scores that share one probability.
Adjacent blocks with a non-increasing default rate can be pooled in any order, so each range bucket of scores is pooled
independently. The few remaining blocks are then pooled with those of adjacent buckets until one bucket is left.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlab.functions.numbers import is_finite, integer_divide
from loanlab.operators.joins import lookup_join
from loanlab.operators.metrics import score_counts
from loanlab.operators.ordering import RANGE_BUCKET, ValueRanges

PROBABILITY = "calibrated_probability"

_RANGES_PER_MERGE = 64


def _positive_rate() -> Column:
    return F.col("positives") / (F.col("positives") + F.col("negatives"))


def fit_calibration(scored_df: DataFrame, group_col: str) -> DataFrame:
    """Fit an isotonic regression (a non-decreasing step function) of ``label`` on ``score`` for each group.

    Returns one row per step, covering the interval ``[from_score, until_score)``. The outermost bounds are infinite.
    """
    ranges = ValueRanges.of(scored_df, "score")
    blocks = _pool_adjacent_violators(
        ranges.assign(score_counts(scored_df, [group_col]), "score"), group_col
    )
    num_buckets = len(ranges.cuts) + 1
    while num_buckets > 1:
        parent_bucket = integer_divide(F.col(RANGE_BUCKET), F.lit(_RANGES_PER_MERGE))
        blocks = _pool_adjacent_violators(
            blocks.withColumn(RANGE_BUCKET, parent_bucket), group_col
        )
        num_buckets = math.ceil(num_buckets / _RANGES_PER_MERGE)

    score_window = Window.partitionBy(group_col).orderBy("score")
    return blocks.select(
        group_col,
        F.when(F.row_number().over(score_window) > 1, F.col("score"))
        .otherwise(-math.inf)
        .alias("from_score"),
        F.lead("score", default=math.inf).over(score_window).alias("until_score"),
        _positive_rate().alias(PROBABILITY),
    )


def _pool_adjacent_violators(blocks: DataFrame, group_col: str) -> DataFrame:
    """Pool blocks, keyed by their minimum ``score``, until the default rate strictly increases within each bucket.

    Spark first pools each run of non-increasing rates, leaving about one block per default. These are pooled in Arrow
    batches, so a task holds only the current batch and the pooled blocks carried over, never a whole bucket.
    """

    def pool_table(table: pa.Table) -> pa.Table:
        is_bucket_start, positives, negatives = (
            table[name].to_numpy() for name in ("opens_range", "positives", "negatives")
        )
        block_starts = np.arange(len(table))
        while not (
            is_run_start := is_bucket_start[block_starts]
            | (np.diff(positives / (positives + negatives), prepend=0) > 0)
        ).all():
            run_starts = np.flatnonzero(is_run_start)
            block_starts, positives, negatives = block_starts[
                run_starts
            ], *np.add.reduceat([positives, negatives], run_starts, axis=1)
        block_keys = table.take(block_starts).drop_columns(["positives", "negatives"])
        return pa.table(
            [*block_keys.columns, positives, negatives], schema=table.schema
        )

    def pool_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_batches = []
        for batch in batches:
            pooled = pool_table(pa.Table.from_batches([*pending_batches, batch]))
            last_bucket_start = np.flatnonzero(pooled["opens_range"].to_numpy())[-1]
            yield from pooled[:last_bucket_start].to_batches()
            pending_batches = pooled[last_bucket_start:].to_batches()
        yield from pending_batches

    score_window = Window.partitionBy(group_col, RANGE_BUCKET).orderBy("score")
    flagged_blocks = blocks.withColumn(
        "rises", _positive_rate() > F.lag(_positive_rate()).over(score_window)
    )
    runs = (
        flagged_blocks.withColumn("run", F.count_if("rises").over(score_window))
        .groupBy(group_col, RANGE_BUCKET, "run")
        .agg(
            F.min("score").alias("score"),
            *(F.sum(name).alias(name) for name in ("positives", "negatives")),
        )
    )
    bucket_start_flag = (F.row_number().over(score_window) == 1).alias("opens_range")
    flagged_runs = runs.select(
        group_col, RANGE_BUCKET, "score", bucket_start_flag, "positives", "negatives"
    )
    sorted_runs = flagged_runs.sortWithinPartitions(group_col, RANGE_BUCKET, "score")
    return sorted_runs.mapInArrow(pool_batches, flagged_runs.schema).drop("opens_range")


def build_calibration_table(
    scored_df: DataFrame, steps: DataFrame, group_col: str
) -> DataFrame:
    """Return the ``scored_rows`` count and calibrated probability for each distinct score in each group.

    To avoid a range join, each step is replicated to every bucket it overlaps, sorted with the scores, and its
    probability is forward-filled.
    """
    ranges = ValueRanges.of(scored_df, "score")
    distinct_scores = ranges.assign(
        scored_df.groupBy(group_col, "score").agg(F.count("*").alias("scored_rows")),
        "score",
    )
    bucketed_steps = ranges.assign(
        ranges.assign(steps, "from_score", "first_range"), "until_score", "last_range"
    )
    exploded_steps = bucketed_steps.select(
        group_col,
        F.col("from_score").alias("score"),
        F.explode(F.sequence("first_range", "last_range")).alias(RANGE_BUCKET),
        PROBABILITY,
    )
    fill_window = (
        Window.partitionBy(RANGE_BUCKET, group_col)
        .orderBy("score", F.asc_nulls_first("scored_rows"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    combined = distinct_scores.unionByName(exploded_steps, allowMissingColumns=True)
    filled = combined.withColumn(
        PROBABILITY, F.last(PROBABILITY, ignorenulls=True).over(fill_window)
    )
    return filled.filter(F.col("scored_rows").isNotNull()).drop(RANGE_BUCKET)


def calibrate(scored_df: DataFrame, steps: DataFrame, group_col: str) -> DataFrame:
    """Add the calibrated probability to scored rows; null if the score is not finite or the group has no fit."""
    lookup_df = build_calibration_table(
        scored_df.filter(is_finite("score")), steps, group_col
    )
    return lookup_join(scored_df, lookup_df.drop("scored_rows"), [group_col, "score"])
