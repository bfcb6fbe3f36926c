"""Tests that streams match batch results despite out-of-order input and pre/post-commit crashes."""

import time
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from tablelore.sources.output import OutputFolder
from tablelore.sources.tables import Tables
from tablelore.streaming import jobs
from tests import plain_rules
from tests.support import (
    add_parquet_file,
    assert_same_rows,
    data_dir,
    read_input_table,
    index_by_key,
    records,
    run_reference_sql,
    crash_after_commit,
    crash_before_commit,
)


def run_job_incrementally(spark, job, table_name, base_dir, monkeypatch):
    table = read_input_table(table_name)
    out_dir = str(base_dir / "out")
    shuffled_indices = np.random.default_rng(0).permutation(len(table))
    first, second, third = (
        table.take(indices) for indices in np.array_split(shuffled_indices, 3)
    )
    input_dir = add_parquet_file(base_dir, table_name, first)
    with crash_after_commit(monkeypatch):
        job(spark, input_dir, out_dir)
    add_parquet_file(base_dir, table_name, second)
    with crash_before_commit(monkeypatch):
        job(spark, input_dir, out_dir)
    add_parquet_file(base_dir, table_name, third)
    return records(job(spark, input_dir, out_dir)), Tables(spark, out_dir)


@pytest.mark.parametrize(
    "job, table",
    [
        (jobs.stream_run_progress, "agent_replies"),
        (jobs.stream_catalog_drafts, "catalog_entries"),
        (jobs.stream_column_profile, "warehouse_rows"),
    ],
)
def test_results_are_independent_of_arrival_order_and_restarts(
    spark, tmp_path, monkeypatch, job, table
):
    monkeypatch.setattr("tablelore.sources.output.COMPACT_AT", 2)
    add_parquet_file(tmp_path, "schema_columns", read_input_table("schema_columns"))
    actual, _ = run_job_incrementally(spark, job, table, tmp_path, monkeypatch)
    assert_same_rows(actual, run_reference_sql(data_dir("sf0.01"), job.__name__))


def test_running_stream_ingests_new_files(spark, tmp_path):
    replies = read_input_table("agent_replies")
    output = OutputFolder(spark, str(tmp_path / "out"))
    input_dir = add_parquet_file(tmp_path, "agent_replies", replies.slice(0, 300))
    add_parquet_file(tmp_path / "later", "agent_replies", replies.slice(300))
    (staged_file,) = tmp_path.glob("later/*/*")

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while output.position("run_status") < batch_id:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            jobs.stream_run_progress, spark, input_dir, output.root, every="1 second"
        )
        try:
            wait_for_batch(0)
            staged_file.rename(tmp_path / "agent_replies.parquet" / "later.parquet")
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_same_rows(
        records(future.result()),
        run_reference_sql(data_dir("sf0.01"), "stream_run_progress"),
    )


def test_late_rows_are_quarantined_exactly_once(spark, tmp_path, monkeypatch):
    actual, outputs = run_job_incrementally(
        spark, jobs.stream_daily_quality, "moves", tmp_path, monkeypatch
    )
    assert_same_rows(
        actual, run_reference_sql(data_dir("sf0.01"), "stream_daily_quality")
    )
    late_count = sum(
        row["late_rows"] for row in actual if row["column_name"] == "move_id"
    )
    assert outputs["late_rows"].count() == late_count > 0


@pytest.mark.parametrize("compact_at", [1, 16])
def test_keeps_latest_description_regardless_of_arrival_order(
    spark, tmp_path, monkeypatch, compact_at
):
    monkeypatch.setattr("tablelore.sources.output.COMPACT_AT", compact_at)
    job = jobs.stream_ingest_descriptions
    actual, outputs = run_job_incrementally(
        spark, job, "description_files", tmp_path, monkeypatch
    )
    files = sorted(
        read_input_table("description_files").to_pylist(),
        key=lambda f: (f["modified_at"], f["file_id"]),
    )
    entries = [
        file | entry for file in files for entry in plain_rules.columns(file["body"])
    ]
    latest_by_key = {
        (entry["parent_table"], entry["column_name"]): entry for entry in entries
    }
    expected = [
        {name: entry[name] for name in actual[0]}
        for key, entry in latest_by_key.items()
        if all(key)
    ]
    assert_same_rows(actual, expected)
    assert len(
        index_by_key(outputs["stored_columns"], "parent_table", "column_name")
    ) == len(expected)
    table_names = {
        row["full_table_name"]
        for file in files
        for row in plain_rules.datasets(file["body"])
    }
    assert index_by_key(
        outputs["stored_datasets"], "full_table_name"
    ).keys() == table_names - {""}
    unparseable_count = sum(
        plain_rules.parse_sections(file["body"]) is None for file in files
    )
    assert (
        outputs["refusals"].filter("section IS NULL").count() == unparseable_count > 0
    )
