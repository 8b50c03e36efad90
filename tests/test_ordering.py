"""Test distributed order statistics, metrics and calibration against brute-force references."""

import random
import statistics
from collections import defaultdict
from fractions import Fraction

import pytest

from loanlab.frames import create_small_dataframe
from loanlab.operators import calibration, metrics
from loanlab.operators.ordering import (
    ValueRanges,
    lower_medians,
    rank_descending,
    running_totals,
)
from loanlab.plans.evaluation import calibrate_scores
from loanlab.sources.storage import StoredTable
from tests.support import assert_same_rows, roc_area, to_sorted_tuples

SCORES_SCHEMA = "model string, label double, score double"


@pytest.fixture(scope="module")
def scores():
    """Return rows for models with uniform, tied, tightly clustered and constant scores. One model name is null."""
    rng = random.Random(3)
    samplers = {
        "spread": lambda: rng.uniform(-1, 1),
        "tied": lambda: rng.choice([-0.0, 0.0, 0.25, 0.5]),
        "crowded": lambda: 0.3 + rng.randrange(60) * 1e-15,
        None: lambda: 0.7,
    }
    values = [
        (model, sampler()) for model, sampler in samplers.items() for _ in range(90)
    ]
    return [
        (model, float(rng.random() < 0.4 + score / 3), score) for model, score in values
    ]


def group_by_model(scores):
    groups = defaultdict(list)
    for model, label, score in scores:
        groups[model].append((label, score))
    return groups


@pytest.mark.parametrize("cuts", [(0.0,), (-5.0, 2.0, 3.0, 3.5, 99.0)])
def test_running_totals_are_independent_of_bucket_boundaries(spark, cuts):
    amounts = [("a", 1, 10), ("a", 3, 20), ("a", 4, 5), (None, 2, 7), (None, 3, 1)]
    df = create_small_dataframe(spark, amounts, "g string, v int, n int")
    totals = running_totals(
        ValueRanges(cuts).assign(df, "v"), ["g"], "v", ["n"], descending=True
    )
    assert to_sorted_tuples(totals.select("g", "v", "running_n", "total_n")) == [
        (None, 2, 8, 8),
        (None, 3, 1, 8),
        ("a", 1, 35, 35),
        ("a", 3, 25, 35),
        ("a", 4, 5, 35),
    ]


def test_rank_descending_counts_rows_with_higher_scores(spark, scores):
    rows = [*scores, ("unscored", 0.0, None)]
    expected = [
        (*row, 1 + sum(other > row[2] for *_, other in scores)) for row in scores
    ] + [(*rows[-1], None)]
    ranked = rank_descending(
        create_small_dataframe(spark, rows, SCORES_SCHEMA), "score", "rank"
    )
    assert_same_rows(
        ranked, create_small_dataframe(spark, expected, f"{SCORES_SCHEMA}, rank bigint")
    )


def test_lower_medians_match_median_low(spark, scores):
    df = create_small_dataframe(
        spark, [*scores, ("spread", 0.0, None), ("unscored", 0.0, None)], SCORES_SCHEMA
    )
    expected = {
        model: statistics.median_low(s for _, s in group)
        for model, group in group_by_model(scores).items()
    }
    assert dict(lower_medians(df, "model", "score").collect()) == expected
    assert lower_medians(df.limit(0), "model", "score").count() == 0


def test_roc_auc_matches_pairwise_reference(spark, scores):
    metrics_df = metrics.evaluate(
        create_small_dataframe(spark, scores, SCORES_SCHEMA), ["model"]
    ).select("model", "roc_area")
    expected = {
        model: roc_area(*zip(*group)) for model, group in group_by_model(scores).items()
    }
    assert dict(metrics_df.collect()) == pytest.approx(expected)


def test_metrics_handle_weights_and_missing_classes(spark):
    labels = [1, 1, 0, 1, 0, 1, 0, 0, 0]
    values = [0.9, 0.8, 0.8, 0.6, 0.4, 0.3, 0.2, 0.1, 0.05]
    rows = [
        ("mixed", label, score, 2 if score == 0.1 else 1)
        for label, score in zip(labels, values)
    ]
    rows += [("healthy", 0, 0.5, 1), ("defaulted", 1, 0.5, 1)]
    metrics_df = metrics.evaluate(
        create_small_dataframe(spark, rows, f"{SCORES_SCHEMA}, weight bigint"),
        ["model"],
    )
    assert to_sorted_tuples(
        metrics_df.select(
            "model", "scored_rows", "roc_area", "pr_area", "accuracy", "f1"
        )
    ) == [
        ("defaulted", 1, None, 1.0, 0.0, 0.0),
        ("healthy", 1, None, None, 1.0, None),
        ("mixed", 10, pytest.approx(41 / 48), pytest.approx(0.79375), 0.8, 0.75),
    ]


def reference_isotonic_regression(group):
    """Yield (score, row count, probability) for each distinct score using the max-min formula.

    The probability is the maximum over interval starts of the minimum over interval ends of the mean label.
    """
    thresholds = sorted({score for _, score in group})
    cum_rows = [0] + [
        sum(score <= threshold for _, score in group) for threshold in thresholds
    ]
    cum_defaults = [0] + [
        sum(int(label) for label, score in group if score <= threshold)
        for threshold in thresholds
    ]
    for index, threshold in enumerate(thresholds):
        ends = range(index + 1, len(thresholds) + 1)
        means = (
            (
                Fraction(cum_defaults[b] - cum_defaults[a], cum_rows[b] - cum_rows[a])
                for b in ends
            )
            for a in range(index + 1)
        )
        yield threshold, cum_rows[index + 1] - cum_rows[index], float(
            max(map(min, means))
        )


@pytest.mark.parametrize("ranges_per_merge", [3, 64])
def test_calibration_matches_isotonic_regression(
    spark, scores, monkeypatch, ranges_per_merge
):
    monkeypatch.setattr(calibration, "_RANGES_PER_MERGE", ranges_per_merge)
    df = create_small_dataframe(spark, scores, SCORES_SCHEMA)
    actual = calibration.build_calibration_table(
        df, calibration.fit_calibration(df, "model"), "model"
    )
    expected = [
        (model, *point)
        for model, group in group_by_model(scores).items()
        for point in reference_isotonic_regression(group)
    ]
    assert_same_rows(
        actual,
        create_small_dataframe(
            spark, expected, "model string, score double, rows bigint, p double"
        ),
    )


def test_saved_calibration_applies_to_new_scores(spark, tiny_data, tmp_path):
    fitted = (
        calibrate_scores(spark, tiny_data, str(tmp_path)).orderBy("score").collect()
    )
    model = fitted[0].model_name
    points = [
        (row.score, row.calibrated_probability)
        for row in fitted
        if row.model_name == model
    ]
    middle_score, middle_probability = points[len(points) // 2]
    expected = [
        (model, -9.0, points[0][1]),
        (model, middle_score + 1e-13, middle_probability),
        (model, 9.0, points[-1][1]),
        (model, float("nan"), None),
        ("never fitted", 0.5, None),
    ]
    expected_df = create_small_dataframe(
        spark, expected, "model_name string, score double, expected double"
    )
    steps = StoredTable(spark, str(tmp_path / "calibration_steps")).read()
    assert_same_rows(
        calibration.calibrate(expected_df.drop("expected"), steps, "model_name"),
        expected_df,
    )
