"""Tests that compare each job expressible in SQL with its DuckDB reference query."""

import pytest

from tablelore import statements
from tests.odd_tables import write_edge_case_tables
from tests.support import (
    assert_same_rows,
    data_dir,
    run_jobs_concurrently,
    run_reference_sql,
)


@pytest.fixture(scope="module", params=["given", "odd"])
def folder(request, tmp_path_factory):
    if request.param == "given":
        return data_dir("sf0.01")
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="module")
def results(spark, folder, request):
    return run_jobs_concurrently(spark, folder, request)


@pytest.mark.parametrize("name", statements.names())
def test_job_matches_reference_sql(results, folder, name):
    expected = run_reference_sql(folder, name)
    assert expected
    assert_same_rows(results[name].result(), expected)
