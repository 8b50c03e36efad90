"""Jobs that report loan default rates across different dimensions."""

from pyspark.sql import DataFrame, SparkSession

from loanlab.columns import AGENCY, LABEL, NUMERIC_FEATURES, VINTAGE
from loanlab.operators import rates
from loanlab.operators.book import LoanBook
from loanlab.operators.cleaning import training_table
from loanlab.operators.encoding import LOAN_FEATURES, melt_categories
from loanlab.operators.labels import get_defaulted_loan_keys
from loanlab.sources.tables import read_table, read_training_loans


def default_rate_by_agency_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate of complete loan records from the raw tables, by agency and origination year."""
    return rates.default_rates(
        training_table(LoanBook.read(spark, data_dir)), AGENCY, VINTAGE
    )


def default_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate for every value of every categorical feature. Null is treated as its own category."""
    categories_df = melt_categories(
        read_training_loans(spark, data_dir), LOAN_FEATURES, keep=(LABEL,)
    )
    return rates.default_rates(categories_df, "feature_name", "category")


def default_rate_by_numeric_bin(
    spark: SparkSession, data_dir: str, bins: int = 10
) -> DataFrame:
    """Compute the default rate in equal-width bins of every numeric feature, for plotting."""
    return rates.default_rates_by_equal_width_bins(
        read_training_loans(spark, data_dir), NUMERIC_FEATURES, bins
    )


def default_rate_score_ltv_grid(
    spark: SparkSession, data_dir: str, score_step: int = 20, ltv_step: int = 10
) -> DataFrame:
    """Cross-tabulate default rates by credit score band and loan-to-value band, with marginal totals."""
    return rates.score_ltv_grid(
        read_training_loans(spark, data_dir), score_step, ltv_step
    )


def default_rate_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up default rates from state to region to the whole portfolio, by count and by principal."""
    return rates.default_rates_by_region(
        read_training_loans(spark, data_dir), read_table(spark, data_dir, "state_codes")
    )


def seller_default_ranking(
    spark: SparkSession, data_dir: str, min_loans: int = 30
) -> DataFrame:
    """Rank the lenders that sold loans to either agency by default rate."""
    book = LoanBook.read(spark, data_dir)
    return rates.default_rates_by_seller(
        book.records, get_defaulted_loan_keys(book.performance), min_loans
    )


def vintage_default_curves(
    spark: SparkSession, data_dir: str, years: int = 10
) -> DataFrame:
    """Compute the cumulative default rate at each year of loan age, per agency and origination year."""
    book = LoanBook.read(spark, data_dir)
    return rates.vintage_curves(
        book.records, book.performance, ages=range(12, 12 * years + 1, 12)
    )


def default_incidence_by_age(
    spark: SparkSession, data_dir: str, max_age: int = 360
) -> DataFrame:
    """Estimate the cumulative default probability by loan age, accounting for right-censored loans."""
    return rates.default_incidence(LoanBook.read(spark, data_dir).performance, max_age)
