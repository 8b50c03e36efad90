import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loanlab.columns import LABEL
from loanlab.frames import create_small_dataframe
from loanlab.operators import sampling
from loanlab.plans import features
from loanlab.plans.training_table import complete_loans
from tests.support import to_sorted_tuples


def count_by_class(rows):
    rows = to_sorted_tuples(rows)
    return Counter(row for row in rows if row[-1] == "Y"), Counter(
        row for row in rows if row[-1] == "N"
    )


@pytest.mark.parametrize("balance", [sampling.downsample, sampling.upsample])
@pytest.mark.parametrize("label", ["Y", "N"])
def test_resampling_leaves_single_class_input_unchanged(spark, balance, label):
    df = create_small_dataframe(
        spark, [(1, label), (1, label), (2, label)], f"id int, {LABEL} string"
    )
    assert to_sorted_tuples(
        sampling.replicate_by_weight(balance(df))
    ) == to_sorted_tuples(df)


def test_large_duplicate_group_is_downsampled_and_spread_across_partitions(spark):
    df = spark.range(400_000).select(
        F.when(F.col("id") < 100_001, "Y").otherwise("N").alias(LABEL)
    )
    majority_df = sampling.replicate_by_weight(sampling.downsample(df)).filter(
        F.col(LABEL) == "N"
    )
    partition_sizes = [
        count
        for _, count in majority_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) in (120_001, 120_002)
    assert max(partition_sizes) < sum(partition_sizes) / 3
