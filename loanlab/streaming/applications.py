"""Streaming jobs for application forms. Requests are deduplicated, no matter how late a duplicate arrives."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlab.functions.fields import is_blank
from loanlab.functions.numbers import to_int
from loanlab.operators import merging
from loanlab.operators.applicants import PROBABILITY, REQUEST_ID, score_forms
from loanlab.operators.domains import in_domain
from loanlab.plans.scoring import load_scoring_model
from loanlab.sources.layouts import FORM_FIELDS
from loanlab.sources.storage import Outputs, StoredTable
from loanlab.sources.tables import read_table, stream_table
from loanlab.streaming.runner import deduplicate_stream, run_stream


def decisions_table(outputs: Outputs) -> StoredTable:
    """Return the output table of :func:`stream_score_applicants`."""
    return outputs.table(
        "streamed_decisions",
        merging.all_rows,
        part=merging.day_partition_key("submitted_at"),
    )


def form_traffic_table(outputs: Outputs) -> StoredTable:
    """Return the output table of :func:`stream_form_traffic`, including the score sum and count for each mean."""

    def merge_hourly_totals(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        return _with_mean_score(merging.added_up(snapshot, changes, ["hour_start"]))

    return outputs.table(
        "form_traffic",
        merge_hourly_totals,
        part=merging.day_partition_key("hour_start"),
    )


def _with_mean_score(hourly_totals: DataFrame) -> DataFrame:
    return hourly_totals.withColumn(
        "mean_credit_score", F.try_divide("score_sum", "scores")
    )


def stream_score_applicants(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Score incoming forms with the saved applicant model, appending exactly one decision per request."""
    forms = deduplicate_stream(
        stream_table(spark, data_dir, "applicant_forms"), [REQUEST_ID]
    )
    model = load_scoring_model(spark, data_dir, output_dir, model_dir)
    state_codes = read_table(spark, data_dir, "state_codes")

    def score_batch(batch_df: DataFrame) -> list[DataFrame]:
        decisions = score_forms(batch_df, state_codes, model)
        return [
            decisions.select(
                REQUEST_ID, "submitted_at", "is_valid", PROBABILITY, "decision"
            )
        ]

    return run_stream(
        forms, [decisions_table(Outputs(spark, output_dir))], score_batch, interval
    )


def stream_form_traffic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Aggregate forms by UTC hour: requests, incomplete forms, requested principal and mean valid credit score."""
    score = to_int("credit_score")
    requests = stream_table(spark, data_dir, "applicant_forms").select(
        REQUEST_ID,
        F.window("submitted_at", "1 hour")["start"].alias("hour_start"),
        reduce(or_, map(is_blank, FORM_FIELDS)).alias("incomplete"),
        to_int("upb").alias("upb"),
        F.when(in_domain("credit_score", score), score).alias("score"),
    )

    def aggregate_by_hour(batch_df: DataFrame) -> list[DataFrame]:
        hourly_totals = batch_df.groupBy("hour_start").agg(
            F.count("*").alias("requests"),
            F.count_if("incomplete").alias("incomplete_forms"),
            F.coalesce(F.sum("upb"), F.lit(0)).alias("requested_upb"),
            F.sum("score").alias("score_sum"),
            F.count("score").alias("scores"),
        )
        return [_with_mean_score(hourly_totals)]

    table = form_traffic_table(Outputs(spark, output_dir))
    return run_stream(
        deduplicate_stream(requests, [REQUEST_ID]), [table], aggregate_by_hour, interval
    ).drop("score_sum", "scores")
