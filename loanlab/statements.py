"""Reference SQL queries for the jobs, in DuckDB's dialect.

The queries live in the ``sql`` folder next to each job and read the input tables by name. They are not written to
scale, but to serve as a readable specification and an independent check: the tests compare each job with its query.

A file declares dependencies with a line like ``-- uses: monthly_rows, read_fannie_acquisition AS fannie_acquisition``.
"""

import re
from pathlib import Path

_ROOT = Path(__file__).parent


def job_names() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return sorted(path.stem for path in _ROOT.glob("*/sql/*.sql"))


def build_statement(name: str) -> str:
    """Build a self-contained query, with its dependencies as common table expressions."""
    ctes: dict[str, str] = {}
    _add_cte(name, name, ctes)
    return (
        "WITH "
        + ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )


def _add_cte(name: str, alias: str, ctes: dict[str, str]) -> None:
    (path,) = _ROOT.glob(f"*/sql/**/{name}.sql")
    sql = path.read_text()
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            dependency_name, _, dependency_alias = dependency.partition(" AS ")
            _add_cte(dependency_name, dependency_alias or dependency_name, ctes)
    ctes.setdefault(alias, sql)
