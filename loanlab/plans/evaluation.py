"""Jobs that evaluate and calibrate models using logged predictions that have a 0/1 label and a finite score."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlab.columns import MODEL_NAME, VINTAGE
from loanlab.operators import calibration, metrics
from loanlab.sources.storage import Outputs
from loanlab.sources.tables import read_table


def _read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.filter_valid_scores(read_table(spark, data_dir, "model_scores"))


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact area under the ROC curve."""
    metrics_df = metrics.evaluate(_read_valid_scores(spark, data_dir), [MODEL_NAME])
    return metrics_df.select(MODEL_NAME, "positives", "negatives", "roc_area")


def area_under_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact area under the precision-recall curve."""
    metrics_df = metrics.evaluate(_read_valid_scores(spark, data_dir), [MODEL_NAME])
    return metrics_df.select(MODEL_NAME, "scored_rows", "positives", "pr_area")


def confusion_metrics(
    spark: SparkSession, data_dir: str, threshold: float = metrics.PROBABILITY_THRESHOLD
) -> DataFrame:
    """Compute each model's confusion matrix, accuracy, precision, recall and F1."""
    return metrics.confusion_matrix_metrics(
        _read_valid_scores(spark, data_dir), [MODEL_NAME], threshold
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models on all evaluation metrics, computed in one pass over the threshold curve."""
    metrics_df = metrics.evaluate(_read_valid_scores(spark, data_dir), [MODEL_NAME])
    return metrics_df.select(
        MODEL_NAME,
        "scored_rows",
        "roc_area",
        "pr_area",
        "accuracy",
        "precision",
        "recall",
        "f1",
    )


def compare_models_by_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models on ROC AUC, precision-recall AUC and accuracy, overall and per origination year."""
    scope_map = F.create_map(F.lit("year"), F.col(VINTAGE), F.lit("all"), F.lit(None))
    scope = F.explode(scope_map).alias("scope", VINTAGE)
    scored_df = _read_valid_scores(spark, data_dir).select(
        MODEL_NAME, scope, "label", "score"
    )
    group_cols = [MODEL_NAME, "scope", VINTAGE]
    return metrics.evaluate(scored_df, group_cols).select(
        *group_cols, "scored_rows", "roc_area", "pr_area", "accuracy"
    )


def score_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point on each model's ROC and precision-recall curves, for choosing a decision threshold."""
    return metrics.threshold_curve(_read_valid_scores(spark, data_dir), [MODEL_NAME])


def cheapest_score_cutoffs(
    spark: SparkSession, data_dir: str, cost_ratios: Sequence[int] = (1, 5, 10, 20)
) -> DataFrame:
    """Find each model's minimum-cost threshold for each cost ratio of a missed default to a wrongly declined loan."""
    return metrics.min_cost_thresholds(
        _read_valid_scores(spark, data_dir), [MODEL_NAME], cost_ratios
    )


def score_decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's lift by score decile, showing how defaults concentrate in the riskiest deciles."""
    return metrics.decile_lift(_read_valid_scores(spark, data_dir), [MODEL_NAME])


def calibrate_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Calibrate each model's scores, which class balancing inflates, to observed default probabilities.

    The mappings are stored as ``calibration_steps``, which :func:`loanlab.operators.calibration.calibrate` applies to
    new scores.
    """
    scored_df = _read_valid_scores(spark, data_dir)
    steps_df = Outputs(spark, output_dir).store(
        "calibration_steps", calibration.fit_calibration(scored_df, MODEL_NAME)
    )
    return calibration.build_calibration_table(scored_df, steps_df, MODEL_NAME)
