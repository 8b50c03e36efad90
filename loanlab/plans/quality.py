"""Data quality and distribution reports for the raw tables, the training table and applicant data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlab.columns import AGENCY, LABEL, LOAN_KEY, MODEL_COLUMNS, NUMERIC_FEATURES
from loanlab.frames import union_all
from loanlab.operators import audits, distributions
from loanlab.operators.applicants import to_model_columns, unique_requests
from loanlab.operators.book import LoanBook
from loanlab.operators.cleaning import prepare_model_records
from loanlab.operators.harmonize import recode_fannie, recode_freddie
from loanlab.operators.labels import get_defaulted_loan_keys, label_records
from loanlab.operators.rates import default_rates
from loanlab.sources.layouts import AGENCIES, AGENCY_LAYOUTS, FANNIE, FREDDIE
from loanlab.sources.tables import read_table, read_training_loans


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column of the four raw agency tables."""
    return union_all(
        audits.count_nulls(read_table(spark, data_dir, layout.name)).select(
            F.lit(layout.name).alias("table_name"), "*"
        )
        for layout in AGENCY_LAYOUTS
    )


def number_conversion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values that numeric conversion truncates or sets to null (sentinels and unparseable text)."""
    book = LoanBook.read(spark, data_dir)
    return union_all(
        audits.count_conversion_outcomes(book.table(agency.loans), agency)
        for agency in AGENCIES
    )


def recoding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every value recoded during harmonization, by agency and column, with the number of affected records."""
    book = LoanBook.read(spark, data_dir)
    fannie_counts_df = audits.count_recodings(book.table(FANNIE.loans), recode_fannie)
    return fannie_counts_df.unionByName(
        audits.count_recodings(book.table(FREDDIE.loans), recode_freddie)
    )


def loan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loan IDs that violate labeling assumptions: duplicated, missing a record or history, or at both agencies."""
    return audits.find_key_violations(LoanBook.read(spark, data_dir))


def training_row_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which null column excludes loans from the training table, and whether those loans default more often."""
    book = LoanBook.read(spark, data_dir)
    outcomes_df = prepare_model_records(book).select(
        *LOAN_KEY, audits.first_null_column(MODEL_COLUMNS).alias("outcome")
    )
    labeled_df = label_records(outcomes_df, get_defaulted_loan_keys(book.performance))
    return default_rates(labeled_df, AGENCY, "outcome").withColumnRenamed(
        "loans", "records"
    )


def training_domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the training table against the values allowed in applicant input."""
    return audits.count_domain_violations(
        read_training_loans(spark, data_dir), read_table(spark, data_dir, "state_codes")
    )


def applicant_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure numeric feature drift between training loans and applicants with the population stability index."""
    applicants_df = unique_requests(
        to_model_columns(read_table(spark, data_dir, "applicant_forms"))
    )
    psi_df = distributions.population_stability_index(
        read_training_loans(spark, data_dir), applicants_df, NUMERIC_FEATURES
    )
    return psi_df.withColumnsRenamed(
        {"baseline_values": "training_values", "sample_values": "applicant_values"}
    )


def approx_median_credit_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median credit score at three error bounds to show the accuracy trade-off of a quantile sketch."""
    loans_df = LoanBook.read(spark, data_dir).harmonized_records()
    estimates_df = distributions.estimate_median(
        loans_df, "credit_score", errors_per_mille=(250, 10, 1)
    )
    return estimates_df.withColumnsRenamed(
        {"value_count": "scores", "median": "median_score"}
    )


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, error: float = 0.001
) -> DataFrame:
    """Estimate the percentiles of every numeric feature, separately for defaulted and non-defaulted loans."""
    loans_df = read_training_loans(spark, data_dir)
    return distributions.estimate_percentiles(
        loans_df, LABEL, NUMERIC_FEATURES, (1, 5, 25, 50, 75, 95, 99), error
    )
