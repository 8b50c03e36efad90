"""Build, export and read the training table.

The builders write it as ``training_loans`` under ``output_dir``, which a trainer can then use as its ``data_dir``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlab.columns import DESCRIPTIVE_COLUMNS, EXPORT_LABEL, LOAN_ID, MODEL_COLUMNS
from loanlab.frames import union_all
from loanlab.operators import cleaning, labels, sampling
from loanlab.operators.book import LoanBook
from loanlab.operators.harmonize import SENTINELS_BY_COLUMN, SENTINELS_EVERYWHERE
from loanlab.sources.database import DatabaseTable, create_embedded_table
from loanlab.sources.delimited import (
    filter_malformed_or_matching,
    parse_layout,
    write_training_export,
)
from loanlab.sources.layouts import AGENCY_LAYOUTS, TRAINING_EXPORT, Layout
from loanlab.sources.lines import delivered_files
from loanlab.sources.scratch import materialize, scratch_scope
from loanlab.sources.storage import Outputs
from loanlab.sources.tables import TRAINING_LOANS, read_training_loans


def complete_loans(
    spark: SparkSession, data_dir: str, database: DatabaseTable | None = None
) -> DataFrame:
    """Return the training rows that have no missing values and a label of Y or N."""
    return cleaning.filter_trainable_rows(
        read_training_loans(spark, data_dir, database)
    )


def _write_and_read_back(
    df: DataFrame, outputs: Outputs, database: DatabaseTable | None
) -> DataFrame:
    if database is None:
        return outputs.store(TRAINING_LOANS, df)
    database.overwrite(df)
    return database.read(df.sparkSession)


def build_training_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: DatabaseTable | None = None,
    sentinels_by_column: bool = False,
    descriptive_columns: bool = False,
) -> DataFrame:
    """Build a cleaned, labeled training table from both agencies' raw tables and write it to a directory or database.

    ``sentinels_by_column`` keeps Freddie loans with a valid ratio of 9 or 99. ``descriptive_columns`` adds the six
    common columns that no model uses, such as the seller; loans with a null in any of them are then dropped too.
    """
    sentinels = SENTINELS_BY_COLUMN if sentinels_by_column else SENTINELS_EVERYWHERE
    columns = (
        (*MODEL_COLUMNS, *DESCRIPTIVE_COLUMNS) if descriptive_columns else MODEL_COLUMNS
    )
    training_df = cleaning.training_table(
        LoanBook.read(spark, data_dir), sentinels=sentinels, columns=columns
    )
    return _write_and_read_back(training_df, Outputs(spark, output_dir), database)


def build_training_table_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: DatabaseTable | None = None,
    fannie_acquisition: str | None = None,
    fannie_performance: str | None = None,
    freddie_origination: str | None = None,
    freddie_performance: str | None = None,
    header: bool = False,
) -> DataFrame:
    """Build and write the training table directly from the delivered files, quarantining malformed lines.

    Each layout accepts a glob that overrides its default files in ``data_dir``, and ``header`` skips the first line of
    every file. The files are scanned only once, keeping the loan records, the malformed lines and the few performance
    lines that indicate a default.
    """
    globs = (
        fannie_acquisition,
        fannie_performance,
        freddie_origination,
        freddie_performance,
    )

    def read_required_lines(layout: Layout, files: str | None) -> DataFrame:
        lines_df = delivered_files(
            spark, data_dir, layout.glob, files, header=header
        ).lines()
        lines_df = lines_df.withColumn("layout", F.lit(layout.name))
        is_monthly = labels.STATUS in layout.fields
        return (
            filter_malformed_or_matching(
                lines_df, layout, labels.CURRENT_RULE.matches()
            )
            if is_monthly
            else lines_df
        )

    outputs = Outputs(spark, output_dir)
    with scratch_scope():
        raw_df = materialize(union_all(map(read_required_lines, AGENCY_LAYOUTS, globs)))
        parsed = {
            layout: parse_layout(raw_df.filter(F.col("layout") == layout.name), layout)
            for layout in AGENCY_LAYOUTS
        }
        outputs.table("delivery_quarantine").overwrite(
            union_all(result.rejected for result in parsed.values())
        )
        return _write_and_read_back(
            cleaning.training_table(LoanBook(lambda layout: parsed[layout].rows)),
            outputs,
            database,
        )


def export_upsampled_training_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label all loans with the older rule, upsample defaults to balance the classes, and export as headerless CSV.

    Files are written to ``<output_dir>/training``, which must not already exist. Numbers remain strings and no rows are
    dropped. A default at either agency labels that loan ID at both. The returned DataFrame also includes the loan ID.
    """
    path = Outputs(spark, output_dir).new_path("training")
    book = LoanBook.read(spark, data_dir)
    defaults_df = labels.get_defaulted_loan_keys(
        book.performance, labels.OLDER_RULE, keys=[LOAN_ID]
    )
    labeled_df = cleaning.fill_insurance(
        labels.label_with_orphans(book.recoded_records(), defaults_df, EXPORT_LABEL)
    )
    materialized_df = materialize(labeled_df.select(LOAN_ID, *TRAINING_EXPORT.fields))
    balanced_df = sampling.replicate_by_weight(
        sampling.upsample(materialized_df, EXPORT_LABEL)
    )
    write_training_export(balanced_df, path)
    return balanced_df


def training_table_through_database(
    spark: SparkSession, data_dir: str, database: DatabaseTable | None = None
) -> DataFrame:
    """Overwrite a database table with the training table and read it back in full.

    If ``database`` is omitted, uses an embedded database, which requires Spark to run in local mode.
    """
    database = database or create_embedded_table(spark, TRAINING_LOANS)
    database.overwrite(read_training_loans(spark, data_dir))
    return read_training_loans(spark, data_dir, database)


def preview_training_rows(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the first ``count`` training rows in deterministic key order."""
    return cleaning.first_rows(read_training_loans(spark, data_dir), count)
