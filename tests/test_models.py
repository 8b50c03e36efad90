from itertools import product

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from loanlab.columns import LABEL
from loanlab.frames import create_small_dataframe
from loanlab.operators.encoding import Encoder, FeatureSpec, encode
from loanlab.operators.odds import odds_ratios
from loanlab.plans import features
from loanlab.plans.training_table import complete_loans
from tests.support import add_rows, roc_area, settings, to_sorted_tuples

# Maximum amount by which a model's holdout ROC AUC may fall below the baseline of ranking by low credit score.
TOLERANCE = 0.02


def credit_score_auc(loans_df):
    return roc_area(
        *zip(*loans_df.select(F.col(LABEL) == "Y", -F.col("credit_score")).collect())
    )


def test_encoder_handles_edge_case_categories_and_loads_as_pipeline_model(
    spark, tmp_path
):
    train_rows = [
        (1, "\U0001f3e0"),
        (2, "￮"),
        (3, ""),
        (4, "__unknown"),
        (5, "__unknown"),
    ]
    df = create_small_dataframe(
        spark, [*train_rows, (6, "new"), (7, None), (None, "")], "n int, c string"
    )
    Encoder.fit(
        df.filter("n < 6"), FeatureSpec(("n",), ("c",), unseen_slot=True)
    ).pipeline.save(str(tmp_path / "e"))
    vectors = [
        row.features
        for row in encode(PipelineModel.load(str(tmp_path / "e")), df).collect()
    ]
    assert [vector and vector[1:].index(1) for vector in vectors] == [
        3,
        2,
        1,
        0,
        0,
        4,
        4,
        None,
    ]


def test_high_cardinality_feature_gets_one_slot_per_category(spark):
    df = spark.range(150_000).select(F.lit(7).alias("n"), F.col("id").alias("c"))
    encoder = Encoder.fit(df, FeatureSpec(("n",), ("c",), unseen_slot=False))
    vector = encode(encoder.pipeline, df.filter("c = 99999")).first().features
    assert len(vector) == 150_001 and encoder.slots()[vector.index(1)] == ("c", "99999")


def test_empty_vocabulary_does_not_affect_other_features(spark):
    df = create_small_dataframe(
        spark, [(7, None, "x"), (8, None, "y")], "n int, void string, c string"
    )
    encoder = Encoder.fit(df, FeatureSpec(("n",), ("void", "c"), unseen_slot=False))
    assert [row.features for row in encode(encoder.pipeline, df).collect()] == [
        [7, 1, 0],
        [8, 0, 1],
    ]


@pytest.mark.parametrize(
    "second, labels, has_ratio",
    [
        pytest.param([0.1] * 6, "NYNNYY", [True, False], id="constant feature"),
        pytest.param([1, 3, 2, 4, 3, 1e5], "NYNNYY", [True, True], id="wild outlier"),
        pytest.param([3, 5, 7, 9, 11, 13], "NYNNYY", [False, False], id="collinear"),
        pytest.param([1, 0, 0, 1, 0, 1], "NNNYYY", [False, False], id="separated"),
        pytest.param(
            [0, 0, 0, 0, 0, 1], "NYNYYN", [False, False], id="partly separated"
        ),
        pytest.param([1, 0, 0, 1, 0, 1], "NNNNNN", [False, False], id="one class"),
        pytest.param([], "", [False, False], id="no rows"),
    ],
)
def test_odds_ratios_require_unique_finite_mle(spark, second, labels, has_ratio):
    df = create_small_dataframe(
        spark,
        list(zip(range(1, 7), second, labels)),
        f"a int, b double, {LABEL} string",
    )
    assert [
        row.odds_ratio is not None for row in odds_ratios(df, ["a", "b"]).collect()
    ] == has_ratio


def test_encoding_empty_table_returns_no_rows(spark, tmp_path):
    assert (
        features.encode_features(spark, add_rows(tmp_path, training_loans=[])).collect()
        == []
    )
