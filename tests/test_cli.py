"""End-to-end CLI tests, from session catalog tables to a searchable store."""

import pytest

from tablelore.cli import main
from tablelore.sources.tables import Tables
from tests.support import index_by_key


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr("tablelore.cli.build_session", lambda name: spark)
    return lambda *args: main([str(arg) for arg in args])


def test_catalog_tables_are_imported_described_and_loaded(spark, run, tmp_path):
    spark.sql("CREATE DATABASE depot")
    spark.sql(
        """CREATE TABLE depot.jobs (job_id bigint COMMENT 'The job', tags array<string>,
               crew_cost decimal(5, 2) DEFAULT 0, state string)
           USING parquet PARTITIONED BY (state) COMMENT 'All jobs'"""
    )
    spark.sql(
        "INSERT INTO depot.jobs VALUES (1, array('a'), 9.5, 'ZH'), (2, NULL, 9.5, 'ZH')"
    )
    assert run("import_databases", tmp_path, "--databases", "depot") == 0
    for job in ("describe_by_rules", "upsert_store"):
        assert run(job, tmp_path, "--out-dir", tmp_path) == 0
    tables = Tables(spark, str(tmp_path))
    stored_columns = index_by_key(tables["stored_columns"], "column_name")
    assert stored_columns["job_id"]["description"] == "The job"
    assert stored_columns["job_id"]["is_primary_key"]
    assert stored_columns["tags"]["sample_values"] == ['["a"]']
    assert stored_columns["crew_cost"]["sample_values"] == ["9.50"]
    assert (
        index_by_key(tables["schema_columns"], "column_name")["crew_cost"][
            "column_default"
        ]
        == "0"
    )

    run("import_databases", tmp_path, "--databases", "depot")
    spark.sql("ALTER TABLE depot.jobs ADD COLUMN note string")
    run("import_databases", tmp_path, "--databases", "depot")
    run("schema_changes", tmp_path, "--save", tmp_path / "changes")
    (change,) = spark.read.parquet(str(tmp_path / "changes")).collect()
    assert change[1:] == (2, "note", "added", None, "string")

    column_args = ["--table", "depot.jobs", "--columns", "state"]
    run("column_profile", tmp_path, "--out-dir", tmp_path, *column_args)
    assert tables["column_reports"].first().statistics.distinct_count == 1


def test_unknown_database_or_table_prints_error_and_exits_nonzero(
    run, tmp_path, capsys
):
    assert run("import_databases", tmp_path, "--databases", "nowhere") == 1
    assert "no tables in database 'nowhere'" in capsys.readouterr().err
    assert run("column_profile", tmp_path, "--table", "nothing") == 1
    assert "no table 'nothing'" in capsys.readouterr().err


@pytest.mark.parametrize("arguments", [["--help"], ["sample_hash", "--help"]])
def test_help_includes_job_descriptions(arguments, capsys):
    with pytest.raises(SystemExit):
        main(arguments)
    assert "A repeatable 5% of" in capsys.readouterr().out
