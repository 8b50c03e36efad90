"""Streaming jobs for monthly performance data. Results do not depend on arrival order or micro-batch boundaries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlab.columns import AGENCY, DEFAULTED, NON_DEFAULTED, LABEL, LOAN_ID, LOAN_KEY
from loanlab.frames import alias_columns, union_all, union_common_columns
from loanlab.functions.months import first_day_of_month, latest_value
from loanlab.functions.numbers import to_bigint
from loanlab.operators import merging
from loanlab.operators.book import LoanBook
from loanlab.operators.domains import STATE
from loanlab.operators.harmonize import add_agency_column
from loanlab.operators.history import MONTH, filter_dated_rows, report_month
from loanlab.operators.labels import (
    ZERO_BALANCE_CODE,
    CURRENT_RULE,
    STATUS,
    filter_default_rows,
    filter_with_loan_id,
)
from loanlab.sources.delimited import LINEAGE_COLUMNS, parse_layout
from loanlab.sources.layouts import AGENCIES
from loanlab.sources.lines import (
    ARCHIVE_TABLE,
    with_line_numbers,
    path_matches,
    stream_lines,
)
from loanlab.sources.scratch import materialize
from loanlab.sources.storage import Outputs, StoredTable
from loanlab.sources.tables import version_fingerprint, stream_table
from loanlab.streaming.runner import deduplicate_stream, run_stream

_STATE_MONTH_KEYS = (AGENCY, STATE, "report_month")


def ingested_table(outputs: Outputs, quarantine: bool = False) -> StoredTable:
    """Return the output table of :func:`stream_ingest_performance_files`, or its quarantine table."""
    name = "ingested_performance_quarantine" if quarantine else "ingested_performance"
    return outputs.table(
        name, merging.all_rows, part=merging.day_partition_key("delivered_at")
    )


def loan_states_table(outputs: Outputs) -> StoredTable:
    """Return the output table of :func:`stream_loan_default_state`. Each loan keeps its highest ``rows_seen`` row."""

    def upsert_loan_states(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        return merging.latest_per_key(
            snapshot.unionByName(changes), [LOAN_ID, AGENCY], ["rows_seen"]
        )

    return outputs.table(
        "loan_states", upsert_loan_states, part=merging.loan_partition_key()
    )


def defaults_by_state_table(outputs: Outputs) -> StoredTable:
    """Return the output table of :func:`stream_defaults_by_state`."""
    return outputs.table(
        "defaults_by_state",
        partial(merging.added_up, keys=_STATE_MONTH_KEYS),
        part=F.year("report_month"),
    )


def _performance_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return LoanBook(
        lambda layout: stream_table(spark, data_dir, layout.name)
    ).performance


def stream_ingest_performance_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest both agencies' monthly files into one table as they arrive, loading each line exactly once.

    Lines with the wrong number of fields are appended to a quarantine table.
    """

    def parse_batch(batch_df: DataFrame) -> list[DataFrame]:
        lines = with_line_numbers(batch_df)
        layouts = [agency.performance for agency in AGENCIES]
        parsed = [
            parse_layout(
                lines.filter(path_matches(layout.glob, whole=False)),
                layout,
                keep=LINEAGE_COLUMNS,
            )
            for layout in layouts
        ]
        valid_rows = union_common_columns(
            add_agency_column(result.rows, agency)
            for result, agency in zip(parsed, AGENCIES)
        ).select(
            "file_path",
            "line_no",
            "delivered_at",
            *LOAN_KEY,
            "report_period",
            "cur_actual_upb",
            STATUS,
            ZERO_BALANCE_CODE
        )
        return [valid_rows, union_all(result.rejected for result in parsed)]

    outputs = Outputs(spark, output_dir)
    stream = stream_lines(
        spark, data_dir, [agency.performance.glob for agency in AGENCIES]
    )
    tables = [ingested_table(outputs), ingested_table(outputs, quarantine=True)]
    return run_stream(
        stream,
        tables,
        parse_batch,
        interval,
        version_fingerprint(spark, data_dir, ARCHIVE_TABLE),
    )


def stream_loan_default_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track each loan's latest delinquency and whether it ever defaulted. Streaming state is one small row per loan."""
    performance = filter_with_loan_id(_performance_stream(spark, data_dir)).withColumns(
        {
            MONTH: report_month(),
            "in_default": CURRENT_RULE.matches(),
            "behind": to_bigint(STATUS),
        }
    )
    aggregates = {
        "rows_seen": F.count("*"),
        LABEL: F.when(F.max("in_default"), DEFAULTED).otherwise(NON_DEFAULTED),
        "first_default_month": first_day_of_month(
            F.min(F.when(F.col("in_default"), F.col(MONTH)))
        ),
        "last_month": first_day_of_month(F.max(MONTH)),
        "last_delinquency": latest_value(F.col("behind"), F.col(MONTH)),
    }
    loan_states = (
        performance.groupBy(LOAN_ID, AGENCY)
        .agg(*alias_columns(aggregates))
        .select(*LOAN_KEY, *aggregates)
    )
    input_fingerprint = version_fingerprint(
        spark, data_dir, *(agency.performance.name for agency in AGENCIES)
    )
    return run_stream(
        loan_states,
        [loan_states_table(Outputs(spark, output_dir))],
        lambda batch_df: [batch_df],
        interval,
        input_fingerprint,
    )


def stream_defaults_by_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count loans in default by agency, property state and month, joining to the loan records for the property state.

    Each loan-month is counted when its first default row arrives, using the property state known at that time.
    """
    records = filter_with_loan_id(LoanBook.read(spark, data_dir).records)
    defaults = filter_dated_rows(
        filter_default_rows(_performance_stream(spark, data_dir))
    ).select(*LOAN_KEY, MONTH)
    table = defaults_by_state_table(Outputs(spark, output_dir))
    join_keys = list(LOAN_KEY)

    def count_defaults(batch_df: DataFrame) -> list[DataFrame]:
        # Materialize so Spark knows the batch size. A small batch is broadcast, filtering the lookup during its scan.
        new_defaults = materialize(batch_df).withColumn(
            "report_month", first_day_of_month(F.col(MONTH))
        )
        enriched = new_defaults.join(
            property_states.join(new_defaults, join_keys, "semi"), join_keys, "left"
        )
        return [
            enriched.groupBy(*_STATE_MONTH_KEYS).agg(
                F.count("*").alias("loans_in_default")
            )
        ]

    property_states = materialize(
        records.groupBy(LOAN_ID, AGENCY).agg(F.min(STATE).alias(STATE))
    )
    return run_stream(
        deduplicate_stream(defaults, defaults.columns),
        [table],
        count_defaults,
        interval,
    )
