"""Adjusted odds ratios: the effect of each numeric feature on the odds of default, holding the others constant."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from loanlab.frames import alias_columns, create_small_dataframe
from loanlab.operators.encoding import FEATURES, encode_label

# Newton's method converges quadratically near a finite maximum. If the features separate the classes, there is no
# such maximum and the step size never shrinks, so reaching the iteration limit indicates separation.
_MAX_ITERATIONS = 50
_STEP_TOLERANCE = 1e-7

# Features are collinear if their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-11


@dataclass(frozen=True)
class _Moments:
    """Summary statistics keyed by feature name, computed in a single pass."""

    mean: Row
    median: Row
    deviation: Row
    covariance: Row
    has_both_classes: bool

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[str]) -> "_Moments":
        def aggregate_features(agg_fn: Callable[[Column], Column]) -> Column:
            return F.struct(
                *alias_columns(
                    {name: agg_fn(F.col(name).cast("double")) for name in features}
                )
            )

        stats_df = df.agg(
            aggregate_features(F.avg),
            aggregate_features(lambda col: F.percentile_approx(col, 0.5, accuracy=20)),
            aggregate_features(F.stddev_pop),
            F.struct(
                *alias_columns(
                    {
                        f"{a} {b}": F.covar_pop(a, b)
                        for a, b in combinations(features, 2)
                    }
                )
            ),
            F.min(encode_label()) < F.max(encode_label()),
        )
        return cls(*stats_df.first())

    def are_collinear(self, features: Sequence[str]) -> bool:
        corr = np.identity(len(features))
        for (i, a), (j, b) in combinations(enumerate(features), 2):
            corr[i, j] = corr[j, i] = self.covariance[f"{a} {b}"] / (
                self.deviation[a] * self.deviation[b]
            )
        return np.linalg.eigvalsh(corr).min() < _COLLINEARITY_TOLERANCE


def odds_ratios(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's ``mean``, population ``std_dev`` and ``odds_ratio`` per standard deviation.

    The ratios come from an unregularised logistic regression on complete rows. The ratio is null for a constant
    feature, and for all features if the likelihood has no unique finite maximum.
    """
    moments = _Moments.of(df, features)
    varying_features = [name for name in features if moments.deviation[name]]
    ratios = {}
    if (
        varying_features
        and moments.has_both_classes
        and not moments.are_collinear(varying_features)
    ):
        # Centring only affects the intercept. Unlike the mean, the median keeps the fit stable with extreme outliers.
        scaled_cols = {
            name: (F.col(name) - moments.median[name]) / moments.deviation[name]
            for name in varying_features
        }
        ratios = _fit_odds_ratios(
            df.select(encode_label(), *alias_columns(scaled_cols)), varying_features
        )
    rows = [
        (name, moments.mean[name], moments.deviation[name], ratios.get(name))
        for name in features
    ]
    return create_small_dataframe(
        df.sparkSession,
        rows,
        "feature_name string, mean double, std_dev double, odds_ratio double",
    )


def _fit_odds_ratios(df: DataFrame, features: list[str]) -> dict[str, float]:
    train_df = (
        VectorAssembler(inputCols=features, outputCol=FEATURES)
        .transform(df)
        .select(FEATURES, "label")
        .cache()
    )
    try:
        regression = GeneralizedLinearRegression(
            family="binomial", maxIter=_MAX_ITERATIONS, tol=_STEP_TOLERANCE
        )
        model = regression.fit(train_df)
    finally:
        train_df.unpersist()
    if model.summary.numIterations >= _MAX_ITERATIONS:
        return {}
    with np.errstate(over="ignore"):
        return dict(zip(features, np.exp(model.coefficients.toArray()).tolist()))
