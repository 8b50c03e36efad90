import time

from pyspark.sql import functions as F

from loanlab.columns import LABEL
from loanlab.operators.encoding import Encoder, FeatureSpec
from loanlab.operators.models import TrainingSet


def test_training_set_evaluates_input_once(spark):
    udf_calls = spark.sparkContext.accumulator(0)

    def assign_label(row_id):
        udf_calls.add(1)
        return "N" if row_id % 4 else "Y"

    df = spark.range(100).withColumn("parity", F.col("id") % 2)
    encoder = Encoder.fit(df, FeatureSpec(("id",), ("parity",), unseen_slot=False))
    training_set = TrainingSet.of(
        df.withColumn(LABEL, F.udf(assign_label)("id")), encoder
    )
    assert (
        training_set.counts.defaulted,
        training_set.counts.healthy,
        training_set.vectors.count(),
    ) == (25, 75, 100)
    assert udf_calls.value == 100
