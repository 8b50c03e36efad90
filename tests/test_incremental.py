"""Stored tables and streams across reruns, late input and stops."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from loanlab.plans import training_table
from loanlab.sources import tables
from loanlab.sources.layouts import (
    FANNIE_ACQUISITION,
    FANNIE_PERFORMANCE,
    FREDDIE_ORIGINATION,
)
from loanlab.sources.storage import Outputs, StoredTable, VersionedFolder
from loanlab.statements import build_statement
from loanlab.streaming import applications, performance, runner
from tests.support import (
    add_rows,
    assert_same_rows,
    make_file_rows,
    make_line,
    run_sql,
    settings,
    read_source_rows,
    to_sorted_tuples,
    utc,
)

APRIL = utc(2019, 4, 25, 6)
JULY = utc(2019, 7, 25, 6)
INITIAL_LOANS = [
    {"loan_seq_no": loan, "msa": "start"}
    for loan in ("old", "old", "untouched", "untouched", None)
]
UNCHANGED_ROWS = [
    (None, "start", "kept"),
    ("untouched", "start", "kept"),
    ("untouched", "start", "kept"),
]


def make_loan_file(name, delivered_at, *loans_and_areas):
    lines = [
        make_line(FREDDIE_ORIGINATION, loan_seq_no=loan, msa=area)
        for loan, area in loans_and_areas
    ]
    return make_file_rows(f"freddie/historical_data1_Q{name}.txt", lines, delivered_at)


def collect_merge_results(rows):
    return sorted(
        to_sorted_tuples(rows.select("loan_seq_no", "msa", "merge_action")),
        key=lambda row: row[2] == "kept",
    )


def inject_failure(monkeypatch, owner, method, should_stop, after=False):
    """Make a method raise, before or after doing its work, when ``should_stop`` holds for its arguments."""
    original = getattr(owner, method)

    def stopping(*arguments):
        if not should_stop(*arguments):
            return original(*arguments)
        if after:
            original(*arguments)
        raise InterruptedError("stopped")

    monkeypatch.setattr(owner, method, stopping)


STREAMS = [
    (performance.stream_ingest_performance_files, ["file_lines"]),
    (
        performance.stream_loan_default_state,
        ["fannie_performance", "freddie_performance"],
    ),
    (
        performance.stream_defaults_by_state,
        ["fannie_performance", "freddie_performance"],
    ),
    (applications.stream_form_traffic, ["applicant_forms"]),
]


@pytest.mark.parametrize("job, streamed", STREAMS)
def test_streams_do_not_depend_on_order_batches_or_restarts(
    spark, tiny_data, tmp_path, monkeypatch, job, streamed
):
    monkeypatch.setattr(tables, "MICRO_BATCH_BYTES", 1)
    monkeypatch.setattr(runner, "_BATCHES_PER_COMPACTION", 2)
    static = {
        name: read_source_rows(tiny_data, name)
        for name in ("fannie_acquisition", "freddie_origination")
    }
    data_dir = add_rows(tmp_path, **static)
    output_dir = str(tmp_path / "out")
    shuffled = {name: read_source_rows(tiny_data, name) for name in streamed}
    for rows in shuffled.values():
        random.Random(5).shuffle(rows)

    def arrive(third):
        add_rows(data_dir, **{name: rows[third::3] for name, rows in shuffled.items()})

    arrive(0)
    job(spark, data_dir, output_dir)
    arrive(1)
    arrive(2)
    assert_same_rows(
        job(spark, data_dir, output_dir),
        run_sql(tiny_data, build_statement(job.__name__)),
    )


@pytest.mark.parametrize("job, streamed", STREAMS)
def test_streams_read_stored_tables_and_refuse_missing_ones(
    spark, tiny_data, tmp_path, job, streamed
):
    static = {
        name: read_source_rows(tiny_data, name)
        for name in ("fannie_acquisition", "freddie_origination")
    }
    data_dir = add_rows(tmp_path, **static)
    with pytest.raises(FileNotFoundError):
        job(spark, data_dir)
    for name in streamed:
        for rows in (
            tables.read_table(spark, tiny_data, name).limit(9),
            tables.read_table(spark, tiny_data, name),
        ):
            StoredTable(spark, f"{data_dir}/{name}").overwrite(rows)
    assert_same_rows(
        job(spark, data_dir), run_sql(tiny_data, build_statement(job.__name__))
    )


def test_a_counting_stream_does_not_resume_on_a_replaced_table(spark, tmp_path):
    data_dir = add_rows(
        tmp_path,
        file_lines=make_file_rows(
            "fannie/Performance.txt", [make_line(FANNIE_PERFORMANCE)]
        ),
    )
    performance.stream_ingest_performance_files(spark, data_dir, str(tmp_path / "out"))
    StoredTable(spark, f"{data_dir}/file_lines").overwrite(
        tables.read_table(spark, data_dir, "file_lines")
    )
    with pytest.raises(ValueError, match="replaced"):
        performance.stream_ingest_performance_files(
            spark, data_dir, str(tmp_path / "out")
        )


def test_a_batch_that_is_stored_but_not_acknowledged_counts_once(
    spark, tiny_data, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        inject_failure(patch, VersionedFolder, "commit", lambda *_: True, after=True)
        applications.stream_form_traffic(spark, tiny_data, str(tmp_path))
    hours = applications.stream_form_traffic(spark, tiny_data, str(tmp_path))
    assert_same_rows(hours, run_sql(tiny_data, build_statement("stream_form_traffic")))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_a_stream_with_an_interval_takes_in_new_files_and_keeps_one_state_row_per_key(
    spark, tmp_path
):
    def wait_for_requests(count):
        deadline = time.monotonic() + 120
        while not (hours.exists() and hours.read().first().requests == count):
            assert time.monotonic() < deadline and not run.done()
            time.sleep(0.2)

    data_dir = add_rows(
        tmp_path, applicant_forms=[{"request_id": 1, "submitted_at": JULY}]
    )
    hours = applications.form_traffic_table(Outputs(spark, str(tmp_path / "out")))
    with ThreadPoolExecutor() as pool:
        run = pool.submit(
            applications.stream_form_traffic,
            spark,
            data_dir,
            str(tmp_path / "out"),
            "200 milliseconds",
        )
        try:
            wait_for_requests(1)
            add_rows(
                data_dir,
                applicant_forms=[
                    {"request_id": number, "submitted_at": JULY}
                    for number in (1, 2) * 50
                ],
            )
            wait_for_requests(2)
            spark.streams.active[0].processAllAvailable()
            assert [
                state.numRowsTotal
                for state in spark.streams.active[0].lastProgress.stateOperators
            ] == [2]
        finally:
            for query in spark.streams.active:
                query.stop()
    assert to_sorted_tuples(run.result()) == [(JULY, 2, 2, 0, None)]


def test_text_files_are_ingested_once_however_old_they_are(spark, tmp_path):
    (tmp_path / "fannie").mkdir()
    for loan, delivered_at in (("recent", JULY), ("years late", utc(2001, 1, 1))):
        path = tmp_path / f"fannie/Performance{delivered_at.year}.txt"
        path.write_text(
            f"\n{make_line(FANNIE_PERFORMANCE, loan_seq_no=loan)}\ncut|line\n"
        )
        os.utime(path, (delivered_at.timestamp(),) * 2)
        rows = performance.stream_ingest_performance_files(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    expected = [("recent", 2, JULY), ("years late", 2, utc(2001, 1, 1))]
    assert (
        to_sorted_tuples(rows.select("loan_seq_no", "line_no", "delivered_at"))
        == expected
    )
    quarantine = performance.ingested_table(
        Outputs(spark, str(tmp_path / "out")), quarantine=True
    )
    assert (
        to_sorted_tuples(quarantine.read().select("line_no", "reason"))
        == [(3, "short")] * 2
    )
