import json

import pytest

from loanlab import cli
from loanlab.catalog import discover_jobs
from loanlab.sources.database import create_embedded_table
from loanlab.sources.storage import StoredTable
from loanlab.statements import build_statement
from tests.support import assert_same_rows, run_sql, to_sorted_tuples


def test_every_job_has_help(capsys):
    for args in [[], *([name] for name in discover_jobs())]:
        with pytest.raises(SystemExit, match="0"):
            cli.main([*args, "--help"])
    assert capsys.readouterr().out.count("folder of the input tables") == len(
        discover_jobs()
    )


def test_options_are_passed_to_job(spark, tiny_data, capsys):
    cli.main(["default_within_horizon", "--data-dir", tiny_data, "--months", "36"])
    assert "default_36m" in capsys.readouterr().out


def test_downstream_job_reads_training_table_over_jdbc(spark, tiny_data, tmp_path):
    jdbc_table = create_embedded_table(spark, "loans")
    (tmp_path / "jdbc.json").write_text(json.dumps(jdbc_table.properties))
    db_args = [
        "--database-url",
        jdbc_table.url,
        "--database-properties",
        str(tmp_path / "jdbc.json"),
    ]
    db_args += ["--database-connections", "2"]

    cli.main(
        [
            "build_training_table",
            "--data-dir",
            tiny_data,
            "--output-dir",
            str(tmp_path),
            *db_args,
        ]
    )
    cli.main(
        [
            "complete_loans",
            "--data-dir",
            str(tmp_path),
            "--save-as",
            str(tmp_path / "result"),
            *db_args,
        ]
    )

    result_df = StoredTable(spark, str(tmp_path / "result")).read()
    assert_same_rows(
        result_df, run_sql(tiny_data, build_statement("build_training_table"))
    )
