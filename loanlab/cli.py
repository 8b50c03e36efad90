"""CLI: ``python -m loanlab JOB --data-dir FOLDER [options]``. Options map to the job's keyword arguments."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from loanlab.catalog import discover_jobs
from loanlab.sources.database import DatabaseTable
from loanlab.sources.filesystem import SharedPath
from loanlab.sources.layouts import AGENCY_LAYOUTS
from loanlab.sources.scratch import scratch_scope
from loanlab.sources.storage import StoredTable

_HELP = {
    "output_dir": "folder for the tables, models and progress that the job stores",
    "model_dir": "folder of the saved model to use; one is trained and saved there if it is absent",
    "header": "skip the first line of every delivered file",
    "for_applicants": "train without the agency, so that the model can score applicants",
    "applicant_ids": "ids to look up instead of those in the table of requests",
    "files": "glob of text files to read instead of the usual ones in the data folder",
    "compact": "rewrite the table with its changes folded in, so that readers need not merge them (the default)",
    "interval": "keep running, and look for new input this often, such as '1 minute'",
    **{
        layout.name: f"glob to read instead of {layout.glob} in the data folder"
        for layout in AGENCY_LAYOUTS
    },
}


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    flag = f"--{name.replace('_', '-')}"
    if name == "database":
        parser.add_argument(
            "--database-url",
            help="JDBC address of the database that holds the training table",
        )
        parser.add_argument(
            "--database-table", default="training_loans", help="default: %(default)s"
        )
        parser.add_argument(
            "--database-properties",
            type=Path,
            help="JSON file of credentials and other JDBC options",
        )
        connections = DatabaseTable.connections
        parser.add_argument(
            "--database-connections",
            type=int,
            default=connections,
            help="default: %(default)s",
        )
    elif isinstance(default, bool):
        parser.add_argument(
            flag,
            action=argparse.BooleanOptionalAction,
            default=default,
            help=_HELP.get(name),
        )
    elif isinstance(default, tuple):
        parser.add_argument(
            flag,
            type=int,
            nargs="+",
            default=default,
            help=_HELP.get(name, "default: %(default)s"),
        )
    elif default is None:
        # Scratch directories are deleted when the application exits, so the CLI requires an output directory.
        parser.add_argument(flag, required=name == "output_dir", help=_HELP.get(name))
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help="default: %(default)s"
        )


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.set_defaults(job=job)
    parser.add_argument(
        "--data-dir",
        required=True,
        help="folder of the input tables or delivered files",
    )
    for name, param in inspect.signature(job).parameters.items():
        if param.default is not param.empty:
            _add_option(parser, name, param.default)
    parser.add_argument(
        "--save-as",
        metavar="FOLDER",
        help="store the result as a table instead of showing its start",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="loanlab", description="Mortgage default analytics and modelling on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job).replace("``", "")
        formatter = argparse.RawDescriptionHelpFormatter
        _add_job_arguments(
            subparsers.add_parser(
                name,
                help=doc.splitlines()[0],
                description=doc,
                formatter_class=formatter,
            ),
            job,
        )
    return parser


def _pop_database_options(options: dict) -> DatabaseTable | None:
    url, table, props_file, connections = (
        options.pop(f"database_{suffix}")
        for suffix in ("url", "table", "properties", "connections")
    )
    return (
        DatabaseTable(
            url,
            table,
            json.loads(props_file.read_text()) if props_file else {},
            connections,
        )
        if url
        else None
    )


def _report_tables(
    spark: SparkSession, output_dir: str | None, save_as: str | None
) -> None:
    """Print the current and superseded version directories of each stored table."""
    paths = (
        [f"{output_dir}/{name}" for name in SharedPath(spark, output_dir).children()]
        if output_dir
        else []
    )
    for table in (
        StoredTable(spark, path) for path in sorted({*paths, save_as} - {None})
    ):
        if table.exists():
            print(f"{table.path}\n  current: {' '.join(table.current_versions())}")
            if superseded := table.superseded():
                print(f"  superseded, safe to remove: {' '.join(superseded)}")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a single job. The session is configured by ``spark-submit`` and Spark's configuration files."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    save_as = options.pop("save_as")
    if "database_url" in options:
        options["database"] = _pop_database_options(options)

    spark = SparkSession.builder.appName(f"loanlab {job.__name__}").getOrCreate()
    with scratch_scope():
        result_df = job(spark, **options)
        if save_as:
            StoredTable(spark, save_as).overwrite(result_df)
        else:
            result_df.show()
    _report_tables(spark, options.get("output_dir"), save_as)
