"""Per-servicer metrics from Fannie's monthly performance data, without shuffling all of a servicer's rows to one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlab.columns import LOAN_ID
from loanlab.functions.numbers import to_double
from loanlab.operators.labels import CURRENT_RULE, filter_default_rows
from loanlab.operators.ordering import lower_medians
from loanlab.sources.layouts import FANNIE
from loanlab.sources.scratch import materialize

SERVICER = "servicer_name"

# A HyperLogLog sketch with 2^14 registers estimates a distinct count with a standard error of 0.8%.
_SKETCH_BITS = 14
# Limits the rank error of approximate percentiles to 0.1% of the rows.
_PERCENTILE_ACCURACY = 1000


def _balance() -> Column:
    return to_double("cur_actual_upb").alias("balance")


def scorecard(performance_df: DataFrame) -> DataFrame:
    """Compute each servicer's row and loan counts, defaults during its servicing, and exact median balance.

    The raw data is scanned and parsed once, then materialized as a narrow table reused for the totals and the median.
    """
    parsed_df = materialize(
        performance_df.select(
            SERVICER, LOAN_ID, CURRENT_RULE.matches().alias("defaulted"), _balance()
        )
    )
    loans_df = parsed_df.groupBy(SERVICER, LOAN_ID).agg(
        F.count("*").alias("rows"), F.max("defaulted").alias("defaulted")
    )
    totals_df = loans_df.groupBy(SERVICER).agg(
        F.sum("rows").alias("report_rows"),
        F.count(LOAN_ID).alias("loans"),
        F.count_if(F.col("defaulted") & F.col(LOAN_ID).isNotNull()).alias("defaults"),
    )
    medians_df = lower_medians(parsed_df, SERVICER, "balance")
    return (
        totals_df.withColumn("default_rate", F.try_divide("defaults", "loans"))
        .join(
            medians_df.toDF("name", "median_balance"),
            F.col(SERVICER).eqNullSafe(F.col("name")),
            "left",
        )
        .drop("name")
    )


def largest_defaults(performance_df: DataFrame, top_n: int) -> DataFrame:
    """Return each servicer's ``top_n`` defaulted loans by balance.

    Spark pushes the row number limit below the window's shuffle, so each task emits only its local top loans.
    """
    defaults_df = (
        filter_default_rows(performance_df)
        .select(SERVICER, LOAN_ID, _balance())
        .dropna()
    )
    loans_df = defaults_df.groupBy(SERVICER, LOAN_ID).agg(
        F.max("balance").alias("default_balance")
    )
    position = F.row_number().over(
        Window.partitionBy(SERVICER).orderBy(F.desc("default_balance"), LOAN_ID)
    )
    ranked_df = loans_df.select(
        SERVICER, position.alias("position"), LOAN_ID, "default_balance"
    )
    return ranked_df.filter(F.col("position") <= top_n)


def estimate_portfolios(performance_df: DataFrame) -> DataFrame:
    """Estimate distinct loan counts and balance percentiles per servicer and year. Only sketches are shuffled."""
    year = FANNIE.period_format.year("report_period").alias("report_year")
    percentiles = F.percentile_approx(_balance(), [0.5, 0.95], _PERCENTILE_ACCURACY)
    return (
        performance_df.filter(FANNIE.period_format.matches("report_period"))
        .groupBy(SERVICER, year)
        .agg(
            F.count("*").alias("report_rows"),
            F.hll_sketch_estimate(F.hll_sketch_agg(LOAN_ID, _SKETCH_BITS)).alias(
                "approx_loans"
            ),
            percentiles[0].alias("median_balance"),
            percentiles[1].alias("p95_balance"),
        )
    )
