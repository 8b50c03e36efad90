"""Ingest and validate delivered text files.

``data_dir`` contains the files under their standard names, or their archive table. ``files`` is a glob to read instead,
and ``header`` skips the first line of each file. Lines with the wrong field count are written to a quarantine table
under ``output_dir``, along with their source file and a rejection reason.
"""

from pyspark.sql import DataFrame, SparkSession

from loanlab.operators.audits import agency_line_error, build_file_report
from loanlab.sources import layouts
from loanlab.sources.delimited import parse_headed_csv, parse_layout, rejected_lines
from loanlab.sources.lines import all_delivered_files, delivered_files
from loanlab.sources.scratch import scratch_scope
from loanlab.sources.storage import Outputs


def read_layout(
    spark: SparkSession,
    data_dir: str,
    layout: layouts.Layout,
    output_dir: str | None = None,
    files: str | None = None,
    header: bool = False,
) -> DataFrame:
    """Read files with a positional layout into raw string columns."""
    parsed = parse_layout(
        delivered_files(spark, data_dir, layout.glob, files, header=header).lines(),
        layout,
    )
    Outputs(spark, output_dir).table(f"{layout.name}_quarantine").overwrite(
        parsed.rejected
    )
    return parsed.rows


def read_fannie_acquisition(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files: str | None = None,
    header: bool = False,
) -> DataFrame:
    """Read Fannie's pipe-delimited acquisition files into 25 named columns."""
    return read_layout(
        spark, data_dir, layouts.FANNIE_ACQUISITION, output_dir, files, header
    )


def read_fannie_performance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files: str | None = None,
    header: bool = False,
) -> DataFrame:
    """Read Fannie's pipe-delimited monthly performance files into 31 named columns."""
    return read_layout(
        spark, data_dir, layouts.FANNIE_PERFORMANCE, output_dir, files, header
    )


def read_freddie_origination(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files: str | None = None,
    header: bool = False,
) -> DataFrame:
    """Read Freddie's pipe-delimited origination files into 26 named columns."""
    return read_layout(
        spark, data_dir, layouts.FREDDIE_ORIGINATION, output_dir, files, header
    )


def read_freddie_performance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files: str | None = None,
    header: bool = False,
) -> DataFrame:
    """Read Freddie's pipe-delimited monthly performance files into 26 named columns.

    They have the same directory and field count as the origination files, so only the file name distinguishes them.
    """
    return read_layout(
        spark, data_dir, layouts.FREDDIE_PERFORMANCE, output_dir, files, header
    )


def read_training_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Read the headerless training export into 17 named columns. Duplicate lines come from upsampling."""
    return read_layout(spark, data_dir, layouts.TRAINING_EXPORT, output_dir, files)


def read_applicant_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Read applicant CSV files using each file's header, so columns and their order may vary between files."""
    lines_df = delivered_files(
        spark, data_dir, layouts.APPLICANT_GLOB, files
    ).numbered_lines()
    parsed = parse_headed_csv(lines_df, ("applicant_id", *layouts.APPLICANT_COLUMNS))
    Outputs(spark, output_dir).table("applicants_quarantine").overwrite(parsed.rejected)
    return parsed.rows


def audit_delivered_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each delivered file's layout and its malformed and duplicate line counts before loading.

    Without an archive, scans the data directory recursively for non-empty files, skipping tables and hidden files.
    """
    files = all_delivered_files(spark, data_dir)
    quarantine = Outputs(spark, output_dir).table("delivery_quarantine")
    with scratch_scope():
        line_error = agency_line_error()
        quarantine.overwrite(
            rejected_lines(
                files.numbered_lines(only=line_error.isNotNull()), line_error
            )
        )
    return build_file_report(files.lines())
