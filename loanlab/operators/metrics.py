"""Exact binary classification metrics for loan default scores.

All metrics take optionally weighted rows with a 0/1 ``label`` and a finite ``score``, and evaluate every group in the
same pass. Scores are never binned, and no group has to fit in one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlab.frames import alias_columns
from loanlab.functions.numbers import is_finite, integer_divide
from loanlab.operators.ordering import ValueRanges, running_totals
from loanlab.operators.sampling import row_weight

# Above this probability a loan is predicted to default.
PROBABILITY_THRESHOLD = 0.5


def filter_valid_scores(df: DataFrame) -> DataFrame:
    """Keep rows with a 0/1 label and a finite score."""
    return df.filter(F.col("label").isin(0.0, 1.0) & is_finite("score"))


def _class_weights(scored: DataFrame) -> dict[str, Column]:
    label = F.col("label").cast("bigint")
    weight = row_weight(scored)
    return {"positives": label * weight, "negatives": (1 - label) * weight}


def score_counts(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count ``positives`` and ``negatives`` per distinct score. Tied scores are combined before any shuffle."""
    sums = {name: F.sum(weight) for name, weight in _class_weights(scored).items()}
    return scored.groupBy(*group_cols, "score").agg(*alias_columns(sums))


def _cumulative_score_counts(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return score counts with ``tp`` and ``fp``, the cumulative positives and negatives at or above each score."""
    counts = ValueRanges.of(scored, "score").assign(
        score_counts(scored, group_cols), "score"
    )
    totals = running_totals(
        counts, group_cols, "score", ["positives", "negatives"], descending=True
    )
    return totals.withColumnsRenamed(
        {"running_positives": "tp", "running_negatives": "fp"}
    )


def _precision(tp: Column, fp: Column) -> Column:
    return F.try_divide(tp, tp + fp)


def _confusion_counts(threshold: Column | float) -> list[Column]:
    predicted_positive = F.col("score") > threshold

    def sum_if(condition: Column, count_col: str) -> Column:
        return F.sum(F.when(condition, F.col(count_col)).otherwise(0))

    return alias_columns(
        {
            "tp": sum_if(predicted_positive, "positives"),
            "fp": sum_if(predicted_positive, "negatives"),
            "fn": sum_if(~predicted_positive, "positives"),
            "tn": sum_if(~predicted_positive, "negatives"),
        }
    )


def _confusion_ratios() -> dict[str, Column]:
    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    return {
        "accuracy": F.try_divide(tp + tn, tp + fp + fn + tn),
        "precision": _precision(tp, fp),
        "recall": F.try_divide(tp, tp + fn),
        "f1": F.try_divide(2 * tp, 2 * tp + fp + fn),
    }


def confusion_matrix_metrics(
    scored: DataFrame,
    group_cols: Sequence[str],
    threshold: float = PROBABILITY_THRESHOLD,
) -> DataFrame:
    """Compute ``tp``, ``fp``, ``fn``, ``tn``, ``accuracy``, ``precision``, ``recall`` and ``f1`` per group."""
    weighted = scored.withColumns(_class_weights(scored))
    return (
        weighted.groupBy(*group_cols)
        .agg(*_confusion_counts(threshold))
        .withColumns(_confusion_ratios())
    )


def evaluate(
    scored: DataFrame,
    group_cols: Sequence[str],
    threshold: Column | float = PROBABILITY_THRESHOLD,
) -> DataFrame:
    """Compute row and class counts, ``roc_area``, ``pr_area`` and the :func:`confusion_matrix_metrics` columns.

    ROC AUC is the fraction of correctly ranked (positive, negative) pairs, with ties counting as one half. PR AUC uses
    the trapezoidal rule, starting at recall 0 with the precision of the first point.
    """
    positives, negatives, tp, fp = map(F.col, ("positives", "negatives", "tp", "fp"))
    precision = _precision(tp, fp)
    previous_precision = F.coalesce(
        _precision(tp - positives, fp - negatives), precision
    )
    totals = (
        _cumulative_score_counts(scored, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum(positives).alias("positives"),
            F.sum(negatives).alias("negatives"),
            F.sum(negatives * (tp - positives / 2)).alias("ordered_pairs"),
            F.sum(positives * (precision + previous_precision) / 2).alias(
                "precision_mass"
            ),
            *_confusion_counts(threshold),
        )
    )
    metric_exprs = {
        "scored_rows": positives + negatives,
        "roc_area": F.try_divide("ordered_pairs", positives.cast("double") * negatives),
        "pr_area": F.try_divide("precision_mass", positives),
    }
    return totals.withColumns(metric_exprs | _confusion_ratios()).drop(
        "ordered_pairs", "precision_mass"
    )


def threshold_curve(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ROC and precision-recall curve points, using each distinct score as an inclusive ``threshold``."""
    return _cumulative_score_counts(scored, group_cols).select(
        *group_cols,
        F.col("score").alias("threshold"),
        "tp",
        "fp",
        F.try_divide("tp", "total_positives").alias("recall"),
        F.try_divide("fp", "total_negatives").alias("false_positive_rate"),
        _precision(F.col("tp"), F.col("fp")).alias("precision"),
    )


def min_cost_thresholds(
    scored: DataFrame, group_cols: Sequence[str], cost_ratios: Sequence[int]
) -> DataFrame:
    """Find the inclusive ``threshold`` that minimizes ``cost``, where a false negative costs ``cost_ratio`` false positives.

    Ties resolve to the highest threshold. The threshold is null when predicting no defaults has the lowest cost.
    """
    candidates = _cumulative_score_counts(scored, group_cols).withColumn(
        "cost_ratio", F.explode(F.lit(list(cost_ratios)))
    )
    saving = (F.col("cost_ratio") * F.col("tp") - F.col("fp")).alias("saving")
    best = candidates.groupBy(*group_cols, "cost_ratio", "total_positives").agg(
        F.max(F.when(saving > 0, F.struct(saving, "score", "tp", "fp"))).alias("best")
    )
    tp, fp = (
        F.coalesce(F.col("best")[name], F.lit(0)).alias(name) for name in ("tp", "fp")
    )
    cost = F.col("cost_ratio") * (F.col("total_positives") - tp) + fp
    return best.select(
        *group_cols,
        "cost_ratio",
        F.col("best.score").alias("threshold"),
        tp,
        fp,
        cost.alias("cost"),
    )


def decile_lift(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute default rate, lift and cumulative capture rate per decile, riskiest first. Tied scores share a decile."""
    rows_at_score = F.col("positives") + F.col("negatives")
    rows_above_score = F.col("tp") + F.col("fp") - rows_at_score
    decile = 1 + integer_divide(
        10 * rows_above_score, F.col("total_positives") + F.col("total_negatives")
    )
    deciles = (
        _cumulative_score_counts(scored, group_cols)
        .groupBy(*group_cols, decile.cast("int").alias("decile"))
        .agg(
            F.sum(rows_at_score).alias("scored_rows"),
            F.sum("positives").alias("defaults"),
            (F.sum(F.col("score") * rows_at_score) / F.sum(rows_at_score)).alias(
                "mean_score"
            ),
        )
    )
    group_window = Window.partitionBy(*group_cols)
    total_defaults = F.sum("defaults").over(group_window)
    default_rate = F.try_divide("defaults", "scored_rows")
    return deciles.withColumns(
        {
            "default_rate": default_rate,
            "lift": F.try_divide(
                default_rate, total_defaults / F.sum("scored_rows").over(group_window)
            ),
            "captured_share": F.try_divide(
                F.sum("defaults").over(group_window.orderBy("decile")), total_defaults
            ),
        }
    )
