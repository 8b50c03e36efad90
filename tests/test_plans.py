"""Test physical plan properties that only matter at scale and would not be caught by checking results."""

import re

import pytest
from pyspark.sql import functions as F

from loanlab.operators import history, sampling
from loanlab.operators.calibration import fit_calibration
from loanlab.operators.joins import lookup_join
from loanlab.operators.metrics import filter_valid_scores
from loanlab.operators.ordering import RANGE_BUCKET, ValueRanges
from loanlab.plans import (
    default_rates,
    evaluation,
    ingest,
    labeling,
    portfolio,
    quality,
)
from loanlab.plans.training_table import complete_loans
from loanlab.sources.tables import read_table
from tests.support import final_plan, settings, count_shuffled_rows, to_sorted_tuples

# Disable auto-broadcast and lower the AQE thresholds so small test data is planned like large data.
MINI_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.mark.parametrize(
    "how, expected_rows", [("left", 60_000), ("semi", 20_666), ("anti", 39_334)]
)
def test_lookup_join_splits_skewed_partition_when_too_large_to_broadcast(
    spark, how, expected_rows
):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    skewed_df = spark.range(60_000, numPartitions=8).select(
        key.alias("key"), F.sha1(F.col("id").cast("string"))
    )
    lookup_df = spark.range(5_000).groupBy((F.col("id") % 1_000).alias("key")).count()
    with settings(spark, MINI_CLUSTER_CONF):
        joined = lookup_join(skewed_df, lookup_df, ["key"], how)
        assert "skew=true" in final_plan(joined)
        assert len(joined.collect()) == expected_rows


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        lookup_join(
            spark.range(1), spark.range(1).select(F.col("id").cast("int")), ["id"]
        )


@pytest.mark.parametrize(
    "job",
    [
        labeling.labeled_loans,
        default_rates.default_rate_by_agency_year,
        quality.training_row_attrition,
    ],
)
def test_labeling_scans_three_columns_of_each_performance_table_once(
    spark, tiny_data, job
):
    scans = re.findall(
        r"FileScan parquet \[([^]]*cur_delinquency[^]]*)]",
        final_plan(job(spark, tiny_data)),
    )
    assert [len(columns.split(",")) for columns in scans] == [3, 3]


@pytest.mark.parametrize(
    "job", [portfolio.reporting_gaps, portfolio.delinquency_spells]
)
def test_loan_timeline_jobs_shuffle_once(spark, tiny_data, job):
    assert final_plan(job(spark, tiny_data)).count("Exchange") == 1


def two_years_of_loans(spark, num_loans, num_extra_rows):
    """Generate 24 months of history per loan, plus extra rows with distinct balances to skew the first loan."""
    row_id = F.col("id")
    return spark.range(24 * num_loans + num_extra_rows, numPartitions=4).select(
        F.lit("freddie").alias("agency_name"),
        F.when(row_id < 24 * num_loans, F.floor(row_id / 24))
        .otherwise(0)
        .cast("string")
        .alias("loan_seq_no"),
        (201001 + F.floor(row_id % 24 / 12) * 100 + row_id % 12)
        .cast("string")
        .alias("report_period"),
        row_id.cast("string").alias("cur_actual_upb"),
        F.lit("0").alias("cur_delinquency"),
        F.lit(None).cast("string").alias("zero_balance_code"),
    )


@pytest.mark.parametrize("further_rows", [0, 20_000])
def test_warning_signals_shuffle_scales_with_loan_years_despite_skew(
    spark, further_rows
):
    signals = history.compute_warning_signals(
        two_years_of_loans(spark, 500, further_rows)
    )
    assert count_shuffled_rows(signals) < 5 * 500
    assert signals.count() == 24 * 500


@pytest.mark.parametrize("further_rows", [0, 20_000])
def test_monthly_portfolio_shuffle_scales_with_loan_years_despite_skew(
    spark, further_rows
):
    monthly_df = history.portfolio_by_month(
        two_years_of_loans(spark, 500, further_rows)
    )
    assert count_shuffled_rows(monthly_df) < 3 * 500
    assert [month.loans for month in monthly_df.collect()] == [500] * 24


def test_top_loans_per_servicer_are_limited_before_shuffle(spark, tiny_data):
    assert re.search(
        "WindowGroupLimit .* Partial",
        final_plan(portfolio.servicer_largest_defaults(spark, tiny_data)),
    )


def test_threshold_curve_scans_once_and_avoids_single_partition(spark, tiny_data):
    plan = final_plan(evaluation.score_threshold_curve(spark, tiny_data))
    assert plan.count("FileScan") == 1
    assert "SinglePartition" not in plan


def test_range_buckets_stay_balanced_for_clustered_values(spark):
    df = spark.range(50_000).select(
        F.when(F.col("id") < 5, 1e9).otherwise(0.5 + F.col("id") * 1e-14).alias("x")
    )
    bucket_sizes = ValueRanges.of(df, "x").assign(df, "x").groupBy(RANGE_BUCKET).count()
    assert bucket_sizes.agg(F.max("count")).first()[0] < 50_000 / 16


def test_scorecard_does_not_rescan_raw_performance_data(spark, tiny_data):
    assert not any(
        "fannie_performance" in file
        for file in portfolio.servicer_scorecard(spark, tiny_data).inputFiles()
    )


def test_file_audit_does_not_shuffle_raw_lines(spark, tiny_data):
    plan = final_plan(ingest.audit_delivered_files(spark, tiny_data))
    assert "Exchange" in plan and not re.search(r"(Aggregate|Exchange).*\bline#", plan)


def test_loss_severity_shuffles_only_liquidated_loans(spark, small_data):
    losses = portfolio.harmonized_loss_severity(spark, small_data)
    assert count_shuffled_rows(losses) <= 3 * losses.count()


def test_downsampling_shuffles_only_sampled_rows(spark, small_data):
    sampled_df = sampling.downsample(complete_loans(spark, small_data))
    assert count_shuffled_rows(sampled_df) <= sampled_df.count()


def test_downsampling_scans_once_per_class(spark, small_data):
    plan = final_plan(sampling.downsample(complete_loans(spark, small_data)))
    assert len(re.findall(r"FileScan parquet \[[^]]*serious_delinquency", plan)) == 2


def test_calibration_processes_range_buckets_in_arrow_batches(spark, small_data):
    scored = filter_valid_scores(read_table(spark, small_data, "model_scores"))
    steps = fit_calibration(scored, "model_name")
    assert not re.search("FlatMapGroups|BatchEvalPython", final_plan(steps))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert to_sorted_tuples(
            fit_calibration(scored, "model_name")
        ) == to_sorted_tuples(steps)
