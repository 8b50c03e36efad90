"""Harmonize the agencies' loan records and impute missing values."""

from pyspark.sql import DataFrame, SparkSession

from loanlab.columns import INTEREST_RATE, LOAN_ID, LOAN_KEY, NUMERIC_FEATURES
from loanlab.operators import harmonize
from loanlab.operators.book import LoanBook
from loanlab.operators.cleaning import fill_missing, int_medians
from loanlab.sources.tables import read_table


def union_common_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both agencies' raw loan records on their common columns, tagging each row with its agency."""
    return LoanBook.read(spark, data_dir).records


def harmonize_fannie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert Fannie's loan records to the shared codes and data types, keeping all columns."""
    return harmonize.convert_numbers(
        harmonize.recode_fannie(read_table(spark, data_dir, "fannie_acquisition"))
    )


def harmonize_freddie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert Freddie's loan records to the shared codes and data types, replacing sentinels in every column."""
    return harmonize.convert_numbers(
        harmonize.recode_freddie(read_table(spark, data_dir, "freddie_origination"))
    )


def harmonize_freddie_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harmonize Freddie's loan records using per-column sentinels, preserving valid ratios of 9 or 99."""
    origination_df = read_table(spark, data_dir, "freddie_origination")
    return harmonize.convert_numbers(
        harmonize.recode_freddie(origination_df, harmonize.SENTINELS_BY_COLUMN)
    )


def feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median of each integer feature across both agencies, as candidate imputation values."""
    integer_features = [name for name in NUMERIC_FEATURES if name != INTEREST_RATE]
    return int_medians(
        LoanBook.read(spark, data_dir).harmonized_records(), integer_features
    )


def impute_credit_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null credit scores with the cross-agency median and flag them; fill null mortgage insurance with zero."""
    imputed_df = fill_missing(LoanBook.read(spark, data_dir).harmonized_records())
    return imputed_df.select(*LOAN_KEY, "credit_score", "score_imputed", "mip")


def loan_id_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the origination year and quarter from each Freddie loan ID."""
    return harmonize.add_id_vintage(
        read_table(spark, data_dir, "freddie_origination").select(LOAN_ID)
    )


def underscore_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace spaces with underscores in Fannie's loan records, for consumers that split on spaces."""
    return harmonize.replace_spaces(read_table(spark, data_dir, "fannie_acquisition"))
