"""Test helpers for building small tables and comparing results."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanlab.sources.tables import SCHEMAS


def utc(*parts):
    return datetime(*parts, tzinfo=UTC)


def make_arrow_table(name, rows):
    """Build an Arrow table from dicts using the named input schema; omitted columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    assert all(set(row) <= set(schema.names) for row in rows)
    return pa.Table.from_pylist(rows, schema)


def table(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows))


def add_rows(data_dir, **tables):
    """Append one Parquet file to each named table in ``data_dir``."""
    for name, rows in tables.items():
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write to a temporary file and rename it so a running stream never reads a partial file.
        pq.write_table(make_arrow_table(name, rows), table_dir / "_draft")
        (table_dir / "_draft").rename(table_dir / f"{uuid4().hex}.parquet")
    return str(data_dir)


def read_source_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def make_line(layout, **fields):
    return "|".join(fields.get(name, "") for name in layout.fields)


def make_file_rows(path, lines, delivered_at=utc(2019, 4, 25)):
    """Build the ``file_lines`` archive rows for one delivered file."""
    return [
        {
            "file_path": path,
            "line_no": line_no,
            "delivered_at": delivered_at,
            "line": line,
        }
        for line_no, line in enumerate(lines, start=1)
    ]


def run_sql(data_dir, sql):
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def to_dicts(rows):
    """Convert a DataFrame or Arrow table to a list of dicts; lists are returned unchanged."""
    if isinstance(rows, list):
        return rows
    return (rows if isinstance(rows, pa.Table) else rows.toArrow()).to_pylist()


def to_sorted_tuples(rows):
    """Return rows as tuples in a deterministic order, using float values only as tiebreakers."""

    def sort_key(row):
        floats = [f"{value + 0.0:.9g}" for value in row if isinstance(value, float)]
        return [str(value) for value in row if not isinstance(value, float)], floats

    return sorted((tuple(row.values()) for row in to_dicts(rows)), key=sort_key)


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_values = (
                pytest.approx(x, rel=1e-9, nan_ok=True) if isinstance(x, float) else x
                for x in expected_row
            )
            assert actual_row == tuple(approx_values)


def final_plan(df):
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df):
    """Execute a DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node):
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        records_written = metric.get().value() if metric.isDefined() else 0
        return records_written + sum(
            sum_shuffle_records(children.apply(index))
            for index in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


@contextmanager
def settings(spark, values):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def submit_test_runs(request, run):
    """Submit ``run`` with the parameters of each selected test that uses the calling module-scoped fixture.

    Return futures keyed by test name. Runs are concurrent because one small Spark job leaves most cores idle.
    """
    pool = ThreadPoolExecutor(4)
    request.addfinalizer(lambda: pool.shutdown(cancel_futures=True))
    module_tests = (
        test for test in request.session.items if test.module is request.module
    )
    dependent_tests = (
        test for test in module_tests if request.fixturename in test.fixturenames
    )
    return {
        test.name: pool.submit(run, **test.callspec.params) for test in dependent_tests
    }


def roc_area(labels, scores):
    """Compute ROC AUC by brute force as the fraction of correctly ranked (positive, negative) pairs."""
    positives = [score for label, score in zip(labels, scores) if label]
    negatives = [score for label, score in zip(labels, scores) if not label]
    concordant_pairs = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return concordant_pairs / (len(positives) * len(negatives))
