"""Impute, filter and label harmonised loan records to build the training table."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlab.columns import DEFAULTED, NON_DEFAULTED, LABEL, MODEL_COLUMNS
from loanlab.functions.numbers import is_finite
from loanlab.operators.book import LoanBook
from loanlab.operators.harmonize import SENTINELS_EVERYWHERE, Replacements
from loanlab.operators.labels import (
    CURRENT_RULE,
    DefaultRule,
    get_defaulted_loan_keys,
    label_records,
)
from loanlab.operators.ordering import RANGE_BUCKET, running_totals


def int_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact lower ``median`` per integer ``column_name`` in one pass, omitting all-null columns."""
    values = df.unpivot([], list(columns), "column_name", "value").dropna()
    # Bucket by the upper 16 bits, giving at most 65,536 buckets of at most 65,536 distinct values each.
    counts = (
        values.groupBy("column_name", "value")
        .count()
        .withColumn(RANGE_BUCKET, F.shiftright("value", 16))
    )
    totals = running_totals(counts, ["column_name"], "value", ["count"])
    upper_half = totals.filter(2 * F.col("running_count") >= F.col("total_count"))
    return upper_half.groupBy("column_name").agg(F.min("value").alias("median"))


def fill_insurance(records: DataFrame) -> DataFrame:
    """Fill null mortgage insurance percentages with 0, since a missing value means the loan is uninsured."""
    return records.fillna({"mip": "0"})


def fill_credit_scores(records: DataFrame) -> DataFrame:
    """Impute missing credit scores with the overall median and flag the imputed rows in ``score_imputed``."""
    median = dict(int_medians(records, ["credit_score"]).collect()).get("credit_score")
    return records.withColumns(
        {
            "credit_score": F.coalesce("credit_score", F.lit(median)),
            "score_imputed": F.col("credit_score").isNull() & F.lit(median is not None),
        }
    )


def fill_missing(records: DataFrame) -> DataFrame:
    """Impute mortgage insurance and credit score so that loans are not dropped for missing either."""
    return fill_credit_scores(fill_insurance(records))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows containing a null, NaN or infinite value.

    Avoids ``dropna``, which checks all columns in one expression and takes exponential time to plan on derived columns.
    """
    conditions = (
        is_finite(name) if dtype == "double" else F.isnotnull(name)
        for name, dtype in df.dtypes
    )
    return df.filter(reduce(and_, conditions))


def filter_trainable_rows(df: DataFrame) -> DataFrame:
    """Keep rows with no missing values and a label of exactly Y or N."""
    return drop_incomplete(df).filter(F.col(LABEL).isin(DEFAULTED, NON_DEFAULTED))


def prepare_model_records(
    book: LoanBook,
    sentinels: Replacements = SENTINELS_EVERYWHERE,
    columns: Sequence[str] = MODEL_COLUMNS,
) -> DataFrame:
    """Harmonise and impute all loan records. ``columns`` defaults to the training columns, excluding the label."""
    return fill_missing(book.harmonized_records(sentinels)).select(*columns)


def training_table(
    book: LoanBook,
    rule: DefaultRule = CURRENT_RULE,
    sentinels: Replacements = SENTINELS_EVERYWHERE,
    columns: Sequence[str] = MODEL_COLUMNS,
) -> DataFrame:
    """Return one labelled row for each loan record with no missing values in ``columns`` after imputation.

    The monthly performance history is by far the largest input. It is scanned once, pruned to three columns, and only
    rows indicating a default are shuffled. The median is computed from the loan records alone.
    """
    return label_records(
        drop_incomplete(prepare_model_records(book, sentinels, columns)),
        get_defaulted_loan_keys(book.performance, rule),
    )


def first_rows(df: DataFrame, n: int) -> DataFrame:
    """Return the first ``n`` rows sorted by all columns, numbered by ``position``. Each task emits only its top n."""
    top_n = df.orderBy(*df.columns).limit(n)
    sorted_rows = top_n.agg(
        F.sort_array(F.collect_list(F.struct(*df.columns))).alias("rows")
    )
    return sorted_rows.select(F.posexplode("rows")).select(
        (F.col("pos") + 1).alias("position"), "col.*"
    )
