"""Label defaults from monthly performance data. Loans are keyed by agency and ID; an ID at both agencies is two loans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlab.columns import (
    DEFAULTED,
    DESCRIPTIVE_COLUMNS,
    LABEL,
    LOAN_KEY,
    TRAINING_COLUMNS,
)
from loanlab.operators import labels
from loanlab.operators.book import LoanBook


def default_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return performance rows that indicate a default: three months delinquent, repossessed, or closed at a loss."""
    events_df = LoanBook.read(spark, data_dir).performance.filter(
        labels.CURRENT_RULE.matches()
    )
    return events_df.select(
        *LOAN_KEY, "report_period", labels.STATUS, labels.ZERO_BALANCE_CODE
    )


def defaulted_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key and label of each loan that ever defaulted."""
    return labels.get_defaulted_loan_keys(
        LoanBook.read(spark, data_dir).performance
    ).withColumn(LABEL, F.lit(DEFAULTED))


def labeled_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both agencies' loan records into one typed table and label the loans that ever defaulted.

    No values are imputed and no rows are dropped. A default with no matching loan record gets its own row.
    """
    book = LoanBook.read(spark, data_dir)
    labeled_df = labels.label_with_orphans(
        book.harmonized_records(), labels.get_defaulted_loan_keys(book.performance)
    )
    return labeled_df.select(*TRAINING_COLUMNS, *DESCRIPTIVE_COLUMNS)


def default_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count defaulted loans under the current, older and delinquency-only rules."""
    return labels.compare_default_rules(
        LoanBook.read(spark, data_dir).performance, labels.RULES
    )


def default_within_horizon(
    spark: SparkSession, data_dir: str, months: int = 24
) -> DataFrame:
    """Label loans by whether they defaulted in their first ``months`` months, so that vintages are comparable."""
    return labels.label_within_horizon(
        LoanBook.read(spark, data_dir).performance, months
    )
