"""Parse delimited lines into named columns and write the training export."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlab.functions.fields import csv_fields, csv_width, field_at, all_not_null
from loanlab.sources.layouts import TRAINING_EXPORT, Layout
from loanlab.sources.scratch import materialize

# Columns that identify a row's source, in the sort order used to give later lines precedence.
LINEAGE_COLUMNS = ("delivered_at", "file_path", "line_no")


class ParseResult(NamedTuple):
    """Valid parsed rows, and rejected non-empty lines with a ``reason`` column."""

    rows: DataFrame
    rejected: DataFrame


def _field_count_error(actual: Column, expected: Column | int) -> Column:
    is_non_empty = F.col("line") != ""
    return F.when(
        is_non_empty & (actual != expected),
        F.when(actual < expected, "short").otherwise("long"),
    )


def field_count_error(layout: Layout) -> Column:
    """Return ``short`` or ``long`` for a non-empty line with the wrong field count for the layout, otherwise null."""
    return _field_count_error(layout.width(F.col("line")), len(layout.fields))


def rejected_lines(df: DataFrame, reason: Column) -> DataFrame:
    """Return the lines with a non-null rejection reason, in the quarantine table schema."""
    return df.select(*LINEAGE_COLUMNS, "line", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def _with_fields(df: DataFrame, layout: Layout) -> DataFrame:
    # Spark would inline a plain projection into every downstream filter. Using explode splits each line only once.
    split_df = df.withColumn("fields", F.explode(F.array(layout.split(F.col("line")))))
    field_exprs = [
        f"nullif(get(fields, {index}), '') AS {name}"
        for index, name in enumerate(layout.fields)
    ]
    return split_df.selectExpr(*df.columns, *field_exprs)


def filter_malformed_or_matching(
    df: DataFrame, layout: Layout, condition: Column
) -> DataFrame:
    """Return the lines that have the wrong field count or whose fields match ``condition``."""
    return (
        _with_fields(df, layout)
        .filter(field_count_error(layout).isNotNull() | condition)
        .select(*df.columns)
    )


def parse_layout(
    df: DataFrame, layout: Layout, keep: Sequence[str] = ()
) -> ParseResult:
    """Parse each line into named columns by position. Empty fields become null; all other values are unchanged.

    ``keep`` lists columns of ``df`` to pass through to the parsed rows.
    """
    well_formed_df = df.filter(layout.width(F.col("line")) == len(layout.fields))
    parsed_df = _with_fields(well_formed_df, layout).select(*layout.fields, *keep)
    return ParseResult(parsed_df, rejected_lines(df, field_count_error(layout)))


def parse_keyed(df: DataFrame, layout: Layout, keys: Sequence[str]) -> ParseResult:
    """Parse updates like :func:`parse_layout`, but keep lineage columns and also reject lines with a null in ``keys``.

    The result is materialized to a scratch table, so lines are parsed only once.
    """
    fields_df = _with_fields(df.filter(F.col("line") != ""), layout)
    error = F.coalesce(field_count_error(layout), F.when(~all_not_null(keys), "no_key"))
    invalid_line = F.when(error.isNotNull(), F.col("line"))
    parsed_df = materialize(
        fields_df.select(
            *layout.fields,
            *LINEAGE_COLUMNS,
            invalid_line.alias("line"),
            error.alias("fault"),
        )
    )
    valid_df = parsed_df.filter(F.col("fault").isNull()).select(
        *layout.fields, *LINEAGE_COLUMNS
    )
    return ParseResult(valid_df, rejected_lines(parsed_df, F.col("fault")))


def parse_headed_csv(df: DataFrame, columns: Sequence[str]) -> ParseResult:
    """Parse numbered CSV lines using the header of their source file.

    Each column maps to the first header field with that name, or is null if there is no match. Files without a first
    line produce no rows.
    """
    headers_df = df.filter(F.col("line_no") == 1).select(
        "file_path", csv_fields(F.col("line")).alias("names")
    )
    indexes = F.array(
        *((F.array_position("names", name) - 1).cast("int") for name in columns)
    )
    # Materialize the headers so Spark knows their size and can broadcast them if small, avoiding a shuffle of the lines.
    headers_df = materialize(
        headers_df.select(
            "file_path", F.size("names").alias("width"), indexes.alias("indexes")
        )
    )

    body_df = df.filter((F.col("line_no") > 1) & (F.col("line") != "")).join(
        headers_df, "file_path"
    )
    field_count = csv_width(F.col("line"))
    split_df = body_df.filter(field_count == F.col("width")).select(
        "indexes", csv_fields(F.col("line")).alias("fields")
    )
    field_exprs = [
        field_at(F.col("fields"), F.col("indexes")[i]).alias(name)
        for i, name in enumerate(columns)
    ]
    return ParseResult(
        split_df.select(*field_exprs),
        rejected_lines(body_df, _field_count_error(field_count, F.col("width"))),
    )


def write_training_export(df: DataFrame, path: str) -> None:
    """Write headerless CSV files in the training export layout. Fails if ``path`` exists."""
    df.select(*TRAINING_EXPORT.fields).write.csv(
        path,
        mode="errorifexists",
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
