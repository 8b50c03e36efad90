"""Tests for reading raw text files, which must produce the same results as reading the archive table."""

import gzip
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from loanlab.plans import ingest, training_table
from loanlab.sources import lines as line_sources
from loanlab.sources.layouts import FANNIE_ACQUISITION
from loanlab.sources.lines import TextFiles
from loanlab.sources.storage import StoredTable
from loanlab.statements import build_statement
from tests.support import (
    add_rows,
    assert_same_rows,
    make_file_rows,
    make_line,
    run_sql,
    settings,
    read_source_rows,
    to_sorted_tuples,
)


@pytest.fixture(scope="module")
def landing_folder(spark, tiny_data, tmp_path_factory):
    """Create a landing directory with text files restored from the archive and the monthly performance tables."""
    landing_dir = tmp_path_factory.mktemp("landing")
    rows_by_file = defaultdict(list)
    for row in sorted(
        read_source_rows(tiny_data, "file_lines"), key=lambda row: row["line_no"]
    ):
        rows_by_file[row["file_path"]].append(row)
    for name, rows in rows_by_file.items():
        path = landing_dir / name
        path.parent.mkdir(exist_ok=True)
        path.write_text("".join(f"{row['line']}\n" for row in rows), encoding="utf-8")
        os.utime(path, (rows[0]["delivered_at"].timestamp(),) * 2)
    performance_tables = {
        name: read_source_rows(tiny_data, name)
        for name in ("fannie_performance", "freddie_performance")
    }
    return add_rows(landing_dir, **performance_tables)


@pytest.mark.parametrize(
    "job",
    [
        ingest.read_freddie_origination,
        ingest.read_training_csv,
        ingest.read_applicant_csv,
        ingest.audit_delivered_files,
        training_table.build_training_table_from_files,
    ],
)
def test_text_files_and_archive_produce_same_rows(
    spark, tiny_data, landing_folder, job
):
    assert_same_rows(
        job(spark, landing_folder), run_sql(tiny_data, build_statement(job.__name__))
    )


def test_lines_with_wrong_field_count_are_quarantined_with_file_path(spark, tmp_path):
    valid_line = make_line(
        FANNIE_ACQUISITION, loan_seq_no="007", seller_name=' "A, B" '
    )
    with gzip.open(tmp_path / "loans.txt.gz", "wt") as file:
        file.write("\r\n".join([valid_line, "", " ", f"{valid_line}|", valid_line]))

    df = ingest.read_fannie_acquisition(
        spark, "unused", str(tmp_path / "out"), files=str(tmp_path / "*.gz")
    )

    assert (
        to_sorted_tuples(df.select("loan_seq_no", "channel", "seller_name"))
        == [("007", None, ' "A, B" ')] * 2
    )
    quarantine_df = StoredTable(
        spark, str(tmp_path / "out/fannie_acquisition_quarantine")
    ).read()
    assert to_sorted_tuples(quarantine_df.select("reason", "line")) == [
        ("long", f"{valid_line}|"),
        ("short", " "),
    ]
    assert all(
        row.file_path.endswith("loans.txt.gz") for row in quarantine_df.collect()
    )


@pytest.mark.parametrize("block_bytes", ["700", "1m"])
def test_skips_one_header_line_per_file_without_materializing(
    spark, tmp_path, monkeypatch, block_bytes
):
    monkeypatch.setattr(
        line_sources, "materialize", lambda _: pytest.fail("the lines were copied")
    )
    for name in "abc":
        (tmp_path / f"{name}.txt").write_text(
            "".join(
                f"{make_line(FANNIE_ACQUISITION, channel=c)}\n" for c in "HH" + "R" * 99
            )
        )
    sql_conf = {
        "files.maxPartitionBytes": block_bytes,
        "files.minPartitionNum": "1",
        "files.openCostInBytes": "0",
    }
    sql_conf |= {"execution.arrow.maxRecordsPerBatch": "7"}
    with settings(
        spark, {f"spark.sql.{key}": value for key, value in sql_conf.items()}
    ):
        df = ingest.read_fannie_acquisition(
            spark, "unused", files=str(tmp_path / "*.txt"), header=True
        )
        assert to_sorted_tuples(df.groupBy("channel").count()) == [("H", 3), ("R", 297)]


def test_line_numbers_follow_file_order_across_partitions(spark, tmp_path):
    for name in ("a.txt", "b.txt"):
        (tmp_path / name).write_text(
            "".join(f"{line_no}\n" for line_no in range(1, 2001))
        )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        lines = TextFiles(spark, str(tmp_path / "*.txt")).numbered_lines().collect()
        filtered_lines = (
            TextFiles(spark, str(tmp_path / "*.txt"))
            .numbered_lines(only=F.col("line").endswith("77"))
            .collect()
        )
    assert (len(lines), len(filtered_lines)) == (4000, 40)
    assert all(row.line_no == int(row.line) for row in lines + filtered_lines)


def test_layout_pattern_requires_full_path_match(spark, tmp_path):
    unmatched_paths = [
        "fannie/Acquisition1.txt.bak",
        "fannie/acquisition1.txt",
        "fannie/Acquisition/1.txt",
    ]
    paths = [
        "fannie/Acquisition.txt",
        "fannie/Acquisition1-txt",
        "old/fannie/Acquisition.txt",
        *unmatched_paths,
    ]
    archive = [
        row
        for path in paths
        for row in make_file_rows(
            path, [make_line(FANNIE_ACQUISITION, loan_seq_no=path)]
        )
    ]
    df = ingest.read_fannie_acquisition(spark, add_rows(tmp_path, file_lines=archive))
    assert to_sorted_tuples(df.select("loan_seq_no")) == [("fannie/Acquisition.txt",)]


def test_applicant_files_are_parsed_with_per_file_headers(spark, tmp_path):
    # The applicant data is synthetic.
    archive = [
        *make_file_rows(
            "applicants/a.csv",
            [
                '"last_name",extra,applicant_id,last_name',
                '"Doe, ""J""",x,1,ignored',
                "1,2",
            ],
        ),
        *make_file_rows("applicants/b.csv", ["applicant_id,mip", '2,""', ""]),
        *make_file_rows("applicants/headless.csv", ["applicant_id", "3"])[1:],
    ]
    df = ingest.read_applicant_csv(
        spark, add_rows(tmp_path, file_lines=archive), str(tmp_path / "out")
    )
    assert to_sorted_tuples(df.select("applicant_id", "last_name", "mip")) == [
        ("1", 'Doe, "J"', None),
        ("2", None, None),
    ]
    quarantine_df = StoredTable(
        spark, str(tmp_path / "out/applicants_quarantine")
    ).read()
    assert to_sorted_tuples(quarantine_df.select("file_path", "line_no", "reason")) == [
        ("applicants/a.csv", 3, "short")
    ]


def test_audit_lists_every_delivered_file_by_relative_path(spark, tmp_path):
    names = [
        "elsewhere/a b+c%.txt",
        "fannie/Performance1.txt",
        "fannie/old/Performance2.txt",
        "notes.txt",
        "x=1/y.csv",
    ]
    landing_dir = tmp_path / "landing zone"
    for name in names:
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_text("one\none\n")
    data_dir = add_rows(landing_dir, state_codes=[])
    for _ in range(2):
        report_df = ingest.audit_delivered_files(spark, data_dir, f"{data_dir}/out")
    expected = [
        (name, "fannie_performance" if name == names[1] else None, 1) for name in names
    ]
    assert (
        to_sorted_tuples(report_df.select("file_path", "layout", "repeated_lines"))
        == expected
    )


def test_audit_quarantine_count_matches_malformed_line_count(
    spark, tiny_data, tmp_path
):
    report_rows = (
        ingest.audit_delivered_files(spark, tiny_data, str(tmp_path)).dropna().collect()
    )
    quarantine_df = StoredTable(spark, str(tmp_path / "delivery_quarantine")).read()
    assert (
        quarantine_df.dropna().count()
        == sum(row.short_lines + row.long_lines for row in report_rows)
        > 0
    )
