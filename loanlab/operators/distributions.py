"""Percentile estimates and population drift metrics for numeric features."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlab.frames import melt, alias_columns, create_small_dataframe
from loanlab.functions.numbers import finite_or_null, integer_divide
from loanlab.operators.ordering import ValueRanges, running_totals
from loanlab.sources.scratch import materialize

FEATURE = "feature_name"


def _accuracy_for(relative_error: float) -> int:
    """Return twice the sketch accuracy needed for ``relative_error``, as a margin for merging per-task sketches."""
    return math.ceil(2 / relative_error)


def estimate_median(
    df: DataFrame, column: str, errors_per_mille: Sequence[int]
) -> DataFrame:
    """Compute ``value_count`` and an approximate ``median`` per rank error bound (``error_per_mille``) in one pass."""
    estimates = [
        F.struct(
            F.lit(error).alias("error_per_mille"),
            F.count(column).alias("value_count"),
            F.percentile_approx(column, 0.5, _accuracy_for(error / 1000)).alias(
                "median"
            ),
        )
        for error in errors_per_mille
    ]
    return df.agg(F.array(*estimates).alias("estimates")).select(F.inline("estimates"))


def estimate_percentiles(
    df: DataFrame,
    group_col: str,
    features: Sequence[str],
    percentiles: Sequence[int],
    relative_error: float,
) -> DataFrame:
    """Estimate percentiles of each feature's finite values per group in one pass, within ``relative_error`` in rank."""
    probabilities = [percentile / 100 for percentile in percentiles]
    sketches = {
        name: F.struct(
            F.count(name).alias("value_count"),
            F.percentile_approx(
                name, probabilities, _accuracy_for(relative_error)
            ).alias("estimates"),
        )
        for name in features
    }
    finite_df = df.withColumns({name: finite_or_null(name) for name in features})
    per_feature = (
        finite_df.groupBy(group_col)
        .agg(*alias_columns(sketches))
        .unpivot(group_col, list(features), FEATURE, "sketch")
    )
    exploded = per_feature.select(
        group_col, FEATURE, "sketch.value_count", F.posexplode("sketch.estimates")
    )
    percentile = F.lit(list(percentiles))[F.col("pos")].alias("percentile")
    return exploded.select(
        group_col, FEATURE, percentile, "value_count", F.col("col").alias("estimate")
    )


def population_stability_index(
    baseline: DataFrame, sample: DataFrame, features: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compute each feature's population stability index (PSI), using the baseline's exact quantiles as bin edges.

    Bin counts in both datasets are smoothed by adding 0.5, so an empty bin does not make the PSI infinite. The PSI is
    null if either dataset has no finite values. Returns ``baseline_values``, ``sample_values`` and ``stability_index``.
    """

    def melt_finite_values(df: DataFrame, is_baseline: bool) -> DataFrame:
        values = melt(
            df, [], {name: finite_or_null(name) for name in features}, FEATURE, "value"
        )
        return values.filter(F.col("value").isNotNull()).withColumn(
            "is_baseline", F.lit(is_baseline)
        )

    values = melt_finite_values(baseline, True).unionByName(
        melt_finite_values(sample, False)
    )
    counts = materialize(
        values.groupBy(FEATURE, "value").agg(
            F.count_if("is_baseline").alias("baseline"),
            F.count_if(~F.col("is_baseline")).alias("sample"),
        )
    )
    totals = running_totals(
        ValueRanges.of(counts, "value").assign(counts, "value"),
        [FEATURE],
        "value",
        ["baseline"],
    )
    # A value exceeds bin edge k iff at least k/num_bins of the baseline is below it, so no edge lookup is needed.
    count_below = F.col("running_baseline") - F.col("baseline")
    binned = totals.withColumn(
        "bin",
        F.least(
            integer_divide(num_bins * count_below, F.col("total_baseline")),
            F.lit(num_bins - 1),
        ),
    )

    def bin_proportion(count_col: str, bin_index: int) -> Column:
        bin_count = F.sum(
            F.when(F.col("bin") == bin_index, F.col(count_col)).otherwise(0)
        )
        return (bin_count + 0.5) / (F.sum(count_col) + num_bins / 2)

    proportions = [
        (bin_proportion("sample", i), bin_proportion("baseline", i))
        for i in range(num_bins)
    ]
    psi = sum(
        (actual - expected) * F.log(actual / expected)
        for actual, expected in proportions
    )
    psi_df = binned.groupBy(FEATURE).agg(
        F.sum("baseline").alias("baseline_values"),
        F.sum("sample").alias("sample_values"),
        F.when((F.sum("baseline") > 0) & (F.sum("sample") > 0), psi).alias(
            "stability_index"
        ),
    )
    features_df = create_small_dataframe(
        baseline.sparkSession, [(name,) for name in features], f"{FEATURE} string"
    )
    return features_df.join(psi_df, FEATURE, "left").fillna(
        0, ["baseline_values", "sample_values"]
    )
