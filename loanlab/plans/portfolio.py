"""Portfolio reports on balances, delinquency, servicers and losses over time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loanlab.operators import history, losses, servicers
from loanlab.operators.book import LoanBook
from loanlab.sources.tables import read_table


def monthly_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate loan count, balance, loans in default, new defaults and payoffs by agency and month."""
    return history.portfolio_by_month(LoanBook.read(spark, data_dir).performance)


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing months within each loan's history, where a default could go undetected."""
    return history.find_reporting_gaps(LoanBook.read(spark, data_dir).performance)


def delinquency_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each continuous delinquency spell and flag whether it became serious and whether it cured."""
    return history.find_delinquency_spells(LoanBook.read(spark, data_dir).performance)


def delinquency_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-to-month roll rates between delinquency states, by year."""
    return history.roll_rates(
        history.transitions(LoanBook.read(spark, data_dir).performance)
    )


def projected_default_probability(
    spark: SparkSession,
    data_dir: str,
    horizon_months: Sequence[int] = (12, 36, 120, 360),
) -> DataFrame:
    """Project default probability per horizon for current and delinquent loans from observed monthly transitions."""
    return history.project_defaults(
        history.transitions(LoanBook.read(spark, data_dir).performance), horizon_months
    )


def early_warning_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recent payment history by month for open loans with no prior default, flagging default within a year."""
    return history.compute_warning_signals(LoanBook.read(spark, data_dir).performance)


def modification_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count modified loans that redefault within a year, by agency and modification year."""
    return history.count_modification_outcomes(
        LoanBook.read(spark, data_dir).performance
    )


def servicer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare Fannie's servicers by portfolio size, median balance and default rate while servicing the loans."""
    return servicers.scorecard(read_table(spark, data_dir, "fannie_performance"))


def servicer_largest_defaults(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the largest defaulted loans for each Fannie servicer."""
    return servicers.largest_defaults(
        read_table(spark, data_dir, "fannie_performance"), count
    )


def approx_servicer_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each Fannie servicer's distinct loan count and balance percentiles per year, for a quick overview."""
    return servicers.estimate_portfolios(
        read_table(spark, data_dir, "fannie_performance")
    )


def freddie_loss_by_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate Freddie's reported losses by origination year, as a total and as a share of original principal."""
    origination_df = read_table(spark, data_dir, "freddie_origination")
    return losses.reported_loss_by_vintage(
        origination_df, read_table(spark, data_dir, "freddie_performance")
    )


def harmonized_loss_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net loss and loss severity per liquidated loan, comparable across both agencies."""
    return losses.loss_severity(LoanBook.read(spark, data_dir))
