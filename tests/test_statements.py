"""Test that every job with a reference SQL statement returns the same result as that statement."""

import pytest

from loanlab.catalog import discover_jobs
from loanlab.statements import job_names, build_statement
from tests.support import assert_same_rows, submit_test_runs, run_sql


@pytest.fixture(scope="module")
def results(request, spark, small_data, corrupted_data):
    data_dirs = {"small_data": small_data, "corrupted_data": corrupted_data}
    return submit_test_runs(
        request,
        lambda name, any_data: discover_jobs()[name](
            spark, data_dirs[any_data]
        ).toArrow(),
    )


@pytest.mark.parametrize("name", job_names())
def test_job_matches_reference_sql(request, results, any_data, name):
    expected = run_sql(any_data, build_statement(name))
    actual = results[request.node.name].result()

    assert expected.num_rows > 0
    assert actual.schema.names == expected.schema.names
    assert_same_rows(actual, expected)
