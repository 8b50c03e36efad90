"""Readers and explicit schemas for the input tables in a data folder."""

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from loanlab.sources.database import DatabaseTable
from loanlab.sources.filesystem import SharedPath
from loanlab.sources.layouts import AGENCY_LAYOUTS, APPLICANT_COLUMNS, FORM_FIELDS
from loanlab.sources.storage import StoredTable, VersionedFolder

TRAINING_LOANS = "training_loans"


def _string_schema(names: Sequence[str]) -> str:
    return ", ".join(f"{name} string" for name in names)


SCHEMAS = {
    **{layout.name: _string_schema(layout.fields) for layout in AGENCY_LAYOUTS},
    "file_lines": "file_path string, line_no bigint, delivered_at timestamp, line string",
    TRAINING_LOANS: """
        agency_name string, loan_seq_no string, originate_year int, original_dti int, credit_score int,
        original_upb int, mip int, number_of_units int, original_ltv int, original_interest_rate double,
        loan_purpose string, number_of_borrowers int, channel string, occupancy_status string,
        first_time_homebuyer_flag string, property_state string, property_type string, serious_delinquency string
    """,
    "model_scores": """
        model_name string, agency_name string, loan_seq_no string, originate_year int, label double, score double
    """,
    "applicant_forms": f"request_id bigint, submitted_at timestamp, {_string_schema(FORM_FIELDS)}",
    "applicant_records": f"applicant_id bigint, {_string_schema(APPLICANT_COLUMNS)}",
    "lookup_requests": "lookup_id bigint, requested_at timestamp, applicant_id bigint",
    "state_codes": "property_state string, region_name string",
}

# A backlog is processed in micro-batches of about this size, with a checkpoint after each.
MICRO_BATCH_BYTES = 256 * 1024**3


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether :func:`read_table` would find the table."""
    return (
        SharedPath(spark, f"{data_dir}/{name}.parquet").exists()
        or StoredTable(spark, f"{data_dir}/{name}").exists()
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the stored table ``name`` in ``data_dir``, falling back to the Parquet file or folder ``name.parquet``."""
    table = StoredTable(spark, f"{data_dir}/{name}")
    if table.exists():
        return _cast_to_schema(table.read(), name)
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def _cast_to_schema(df: DataFrame, name: str) -> DataFrame:
    return df.select(
        [
            F.col(field.name).try_cast(field.dataType)
            for field in StructType.fromDDL(SCHEMAS[name])
        ]
    )


def fingerprint(*tables: DataFrame) -> str:
    """Return a hash that changes when an input file is added, removed or rewritten. Reads only file metadata."""
    files = sorted({file for table in tables for file in table.inputFiles()})
    escaped_paths = [
        re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", unquote(file)) for file in files
    ]
    listing = tables[0].sparkSession.read.format("binaryFile").load(escaped_paths)
    return str(
        listing.agg(
            F.hex(F.bit_xor(F.xxhash64("path", "modificationTime", "length")))
        ).first()[0]
    )


def read_training_loans(
    spark: SparkSession, data_dir: str, database: DatabaseTable | None = None
) -> DataFrame:
    """Read the training table from ``database`` if given, otherwise from ``data_dir``."""
    return (
        database.read(spark)
        if database
        else read_table(spark, data_dir, TRAINING_LOANS)
    )


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader for files of any age. By default Spark ignores files a week older than the newest one."""
    return spark.readStream.options(
        maxBytesPerTrigger=MICRO_BATCH_BYTES, maxFileAge="36500d"
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the same table as :func:`read_table`, as a stream.

    Files added later to a ``name.parquet`` folder are picked up. A stored table yields only the rows already committed.
    """
    if not has_table(spark, data_dir, name):
        raise FileNotFoundError(f"{data_dir} has no table {name}")
    # The file source accepts a single file or multiple folders only as a glob, hence the braces.
    table = StoredTable(spark, f"{data_dir}/{name}")
    if table.exists():
        folders = ",".join(
            folder.removeprefix(f"{table.path}/") for folder in table.folders()
        )
        return _cast_to_schema(
            file_stream(spark)
            .schema(table.read().schema)
            .parquet(f"{table.path}/{{{folders}}}"),
            name,
        )
    return (
        file_stream(spark)
        .schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )


def version_fingerprint(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Return a fingerprint that changes when a job replaces a table, but not when a Parquet folder gains files."""
    return " ".join(
        VersionedFolder(spark, f"{data_dir}/{name}").current() or "files"
        for name in names
    )
