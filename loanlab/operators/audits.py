"""Data quality reports. Each report scans its inputs once."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlab.columns import (
    AGENCY,
    INTEREST_RATE,
    LOAN_ID,
    LOAN_KEY,
    LOAN_NUMERIC_COLUMNS,
)
from loanlab.frames import first_match, melt, alias_columns, union_all
from loanlab.functions.numbers import has_fraction
from loanlab.operators.book import LoanBook
from loanlab.operators.domains import (
    RESTRICTED_COLUMNS,
    ROUNDING,
    add_region,
    in_domain,
)
from loanlab.operators.harmonize import (
    UNKNOWN_CODES,
    UNKNOWN_NUMBERS,
    parse_numeric_column,
    add_agency_column,
)
from loanlab.operators.labels import filter_with_loan_id
from loanlab.sources.delimited import field_count_error
from loanlab.sources.layouts import AGENCIES, AGENCY_LAYOUTS, FREDDIE, Agency
from loanlab.sources.lines import path_matches


def count_nulls(df: DataFrame) -> DataFrame:
    """Return ``total_rows``, ``null_rows`` and ``null_share`` for each column."""
    total = F.count("*")
    counts = df.agg(
        total.alias("total_rows"),
        *alias_columns({name: total - F.count(name) for name in df.columns}),
    )
    return counts.unpivot("total_rows", df.columns, "column_name", "null_rows").select(
        "column_name",
        "total_rows",
        "null_rows",
        F.try_divide("null_rows", "total_rows").alias("null_share"),
    )


def count_conversion_outcomes(records: DataFrame, agency: Agency) -> DataFrame:
    """Count conversion outcomes per numeric column of raw loan records, using each value's first matching outcome."""
    has_sentinels = F.lit(agency == FREDDIE)

    def outcome_conditions(name: str) -> dict[str, Column]:
        return {
            "null_rows": F.col(name).isNull(),
            "nine_rows": has_sentinels & F.col(name).isin(*UNKNOWN_CODES),
            "sentinel_rows": has_sentinels & F.col(name).isin(*UNKNOWN_NUMBERS),
            "failed_rows": parse_numeric_column(name).isNull(),
            "truncated_rows": F.lit(name != INTEREST_RATE) & has_fraction(name),
            "clean_rows": F.lit(True),
        }

    cases_by_column = {name: outcome_conditions(name) for name in LOAN_NUMERIC_COLUMNS}
    outcomes = records.select(
        *alias_columns(
            {name: first_match(cases) for name, cases in cases_by_column.items()}
        )
    )
    count_exprs = {
        name: F.struct(
            *alias_columns(
                {outcome: F.count_if(F.col(name) == outcome) for outcome in cases}
            )
        )
        for name, cases in cases_by_column.items()
    }
    per_column = outcomes.agg(*alias_columns(count_exprs)).unpivot(
        [], list(count_exprs), "column_name", "counts"
    )
    return add_agency_column(per_column.select("column_name", "counts.*"), agency)


def count_recodings(
    records: DataFrame, recode: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Count the ``records`` changed by ``recode``, grouped by agency, column, ``raw_value`` and ``new_value``."""
    recoded = recode(records.withColumn("raw", F.struct(*records.columns)))
    value_pairs = {
        name: F.struct(
            F.col(f"raw.{name}").alias("raw_value"), F.col(name).alias("new_value")
        )
        for name in records.columns
    }
    melted = melt(recoded, [AGENCY], value_pairs, "column_name", "pair").select(
        AGENCY, "column_name", "pair.*"
    )
    changed = melted.filter(~F.equal_null("raw_value", "new_value"))
    return changed.groupBy(*changed.columns).agg(F.count("*").alias("records"))


def find_key_violations(book: LoanBook) -> DataFrame:
    """Return loans with missing or duplicate records, no performance history, or an ID used by both agencies."""

    def select_key_counts(df: DataFrame, *counts: Column | int) -> DataFrame:
        return df.select(*LOAN_KEY, *map(F.lit, counts)).toDF(*LOAN_KEY, *count_cols)

    count_cols = ("loan_records", "distinct_records", "performance_rows")
    count_dfs = [select_key_counts(book.performance, 0, 0, 1)]
    for agency in AGENCIES:
        records = add_agency_column(book.table(agency.loans), agency)
        count_dfs.append(
            select_key_counts(
                records.groupBy(*records.columns).count(), F.col("count"), 1, 0
            )
        )
    loans = (
        filter_with_loan_id(union_all(count_dfs))
        .groupBy(*LOAN_KEY)
        .agg(*alias_columns({name: F.sum(name) for name in count_cols}))
    )
    flagged = loans.withColumn(
        "at_other_agency", F.count("*").over(Window.partitionBy(LOAN_ID)) > 1
    )
    return flagged.filter(
        (F.col("loan_records") != 1)
        | (F.col("performance_rows") == 0)
        | F.col("at_other_agency")
    )


def first_null_column(columns: Sequence[str]) -> Column:
    """Return the name of the first null column in ``columns``, or ``kept`` if none is null."""
    return F.coalesce(
        first_match({name: F.col(name).isNull() for name in columns}), F.lit("kept")
    )


def count_domain_violations(loans: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Count null and invalid values in each restricted column, per agency."""

    def check_column(name: str) -> Column:
        value = F.col(name)
        is_valid = (
            value % ROUNDING[name] == 0 if name in ROUNDING else in_domain(name, value)
        )
        invalid_value = F.when(~is_valid, value.cast("string"))
        return F.struct(value.isNull().alias("is_null"), invalid_value.alias("invalid"))

    checks = {name: check_column(name) for name in RESTRICTED_COLUMNS}
    melted = melt(
        add_region(loans, state_codes), [AGENCY], checks, "column_name", "finding"
    )
    counts = melted.groupBy(
        AGENCY, "column_name", "finding.is_null", "finding.invalid"
    ).count()
    return counts.groupBy(AGENCY, "column_name").agg(
        F.sum("count").alias("total_rows"),
        _sum_counts_where(F.col("is_null")).alias("null_rows"),
        _sum_counts_where(F.col("invalid").isNotNull()).alias("invalid_rows"),
        F.count("invalid").alias("invalid_values"),
    )


def _sum_counts_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("count")).otherwise(0))


def agency_line_error() -> Column:
    """Return ``short`` or ``long`` if a line has the wrong field count for its path's agency layout, else null."""
    return F.coalesce(
        *(
            F.when(path_matches(layout.glob), field_count_error(layout))
            for layout in AGENCY_LAYOUTS
        )
    )


def build_file_report(lines: DataFrame) -> DataFrame:
    """Report each file's layout and its counts of empty, valid, short, long and duplicate lines.

    Grouping by file and SHA-256 hash avoids shuffling the line text, distributes large files across all tasks, and
    lets heavily duplicated lines be aggregated before the shuffle.
    """
    line_attrs = {
        "digest": F.unhex(F.sha2("line", 256)),
        "has_text": F.col("line") != "",
        "fault": agency_line_error(),
    }
    line_counts = lines.groupBy("file_path", *alias_columns(line_attrs)).count()
    has_text = F.col("has_text")
    error = F.col("fault")
    layout = first_match(
        {layout.name: path_matches(layout.glob) for layout in AGENCY_LAYOUTS}
    )
    checks = {
        "good_lines": has_text & error.isNull(),
        "short_lines": error == "short",
        "long_lines": error == "long",
    }
    return line_counts.groupBy("file_path").agg(
        layout.alias("layout"),
        F.sum("count").alias("total_lines"),
        _sum_counts_where(~has_text).alias("empty_lines"),
        *alias_columns(
            {
                name: F.when(layout.isNotNull(), _sum_counts_where(check))
                for name, check in checks.items()
            }
        ),
        (_sum_counts_where(has_text) - F.count_if(has_text)).alias("repeated_lines"),
    )
