"""Tests that jobs handle empty input tables."""

from pathlib import Path

import pytest

from tablelore.cli import discover_jobs
from tests.support import (
    add_parquet_file,
    data_dir,
    read_input_table,
    run_jobs_concurrently,
)

# Reports on a fixed set of columns or collections still return rows for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "category_association": 42,
    "column_profile": 26,
    "column_reports": 26,
    "column_stats": 26,
    "correlation_pairs": 21,
    "file_table_discovery": 50,
    "file_table_schemas": 78,
    "fk_inclusion": 7,
    "nested_column_profile": 11,
    "numeric_distribution_approx": 49,
    "profile_all_columns": 38,
    "profile_approx": 37,
    "store_inventory": 2,
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    empty_tables_dir = tmp_path_factory.mktemp("empty")
    for path in Path(data_dir("sf0.001")).glob("*.parquet"):
        add_parquet_file(
            empty_tables_dir,
            path.stem,
            read_input_table(path.stem, "sf0.001").slice(0, 0),
        )
    return str(empty_tables_dir)


@pytest.fixture(scope="module")
def results(spark, folder, request):
    return run_jobs_concurrently(spark, folder, request)


@pytest.mark.parametrize(
    "name", sorted(discover_jobs().keys() - {"import_databases", "export_documents"})
)
def test_job_handles_empty_input(results, name):
    assert len(results[name].result()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
