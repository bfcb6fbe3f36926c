"""Helpers to build small tables and to compare results."""

import json
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablelore import statements
from tablelore.cli import discover_jobs
from tablelore.plans.moving_company import FACT_TABLE, FACT_TABLE_SCHEMA
from tablelore.sources import folders
from tablelore.sources.tables import SCHEMAS


def data_dir(scale_factor: str) -> str:
    """Return the directory of the input tables for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def timestamp_at(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after midnight on 2024-01-01."""
    return datetime(2024, 1, 1) + timedelta(minutes=minutes)


def make_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table for a table name or DDL schema. Fields missing from a row are null."""
    ddl = {**SCHEMAS, FACT_TABLE: FACT_TABLE_SCHEMA}.get(schema, schema)
    arrow_schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Build a DataFrame from the same schema and rows that ``make_arrow_table`` accepts."""
    table = make_arrow_table(schema, rows)
    return spark.createDataFrame(
        table, {**SCHEMAS, FACT_TABLE: FACT_TABLE_SCHEMA}.get(schema, schema)
    )


def add_parquet_file(
    folder: Path, name: str, rows: Iterable[Mapping | tuple] | pa.Table
) -> str:
    """Append a Parquet part file to a table under ``folder`` and return the folder path."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else make_arrow_table(name, rows)
    pq.write_table(table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")
    return str(folder)


def read_input_table(name: str, scale_factor: str = "sf0.01") -> pa.Table:
    """Read an input table at the given scale factor."""
    return pq.read_table(f"{data_dir(scale_factor)}/{name}.parquet")


def write_warehouse_tables(
    folder: Path, tables: Mapping[str, tuple[list[str], list]]
) -> str:
    """Write tables given as ``{qualified name: (column names, rows)}``, assigning IDs from 1."""
    columns, rows = [], []
    for table_id, (name, (column_names, table_rows)) in enumerate(tables.items(), 1):
        database, table = name.split(".", 1)
        for position, column in enumerate(column_names, 1):
            columns.append(
                (table_id, database, table, column, "varchar", "YES", position)
            )
        for cells in table_rows:
            rows.append((len(rows) + 1, table_id, timestamp_at(0), cells))
    add_parquet_file(folder, "schema_columns", columns)
    return add_parquet_file(folder, "warehouse_rows", rows)


def records(rows: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts."""
    return rows.toArrow().to_pylist()


def get_operator_row_counts(executed_df: DataFrame, operator_text: str) -> list[int]:
    """Return output row counts of the plan operators whose description contains ``operator_text``.

    The DataFrame must already have been collected.
    """

    def walk(plan) -> Iterator:
        yield plan
        if plan.nodeName() == "AdaptiveSparkPlan":
            yield from walk(plan.executedPlan())
        elif plan.nodeName().endswith("QueryStage"):
            yield from walk(plan.plan())
        for child_index in range(plan.children().size()):
            yield from walk(plan.children().apply(child_index))

    nodes = walk(executed_df._jdf.queryExecution().executedPlan())
    matching_nodes = [node for node in nodes if operator_text in node.simpleString(99)]
    metrics = [node.metrics().get("numOutputRows") for node in matching_nodes]
    return [metric.get().value() for metric in metrics if metric.isDefined()]


def run_jobs_concurrently(
    spark: SparkSession, folder: str, request: pytest.FixtureRequest
) -> dict[str, Future]:
    """Run the jobs given by the ``name`` parameter of the module's selected tests.

    The jobs run concurrently to save time.
    """
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    job_names = sorted({item.callspec.params["name"] for item in selected_tests})

    def run_job(name: str) -> list[dict]:
        return records(discover_jobs()[name](spark, folder))

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_job, name) for name in job_names}


def index_by_key(rows: DataFrame, *keys: str) -> dict:
    """Collect rows into a dict indexed by the key columns, asserting that the key is unique."""
    collected = records(rows)
    by_key = {
        tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in collected
    }
    assert len(by_key) == len(collected), f"{keys} is not a key"
    return by_key


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def run_reference_sql(folder: str, job_name: str) -> list[dict]:
    """Run a job's reference SQL in DuckDB against the tables in the folder."""
    return (
        connect_duckdb(folder)
        .sql(statements.build_statement(job_name))
        .to_arrow_table()
        .to_pylist()
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def _crash_at_commit(
    monkeypatch: pytest.MonkeyPatch, commit: Callable
) -> Iterator[None]:
    def commit_and_raise(*args):
        commit(*args)
        raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(folders, "create_text", commit_and_raise)
        yield


def crash_before_commit(monkeypatch: pytest.MonkeyPatch) -> AbstractContextManager:
    """Inject and expect a failure after the job writes its rows but before it commits them."""
    return _crash_at_commit(monkeypatch, lambda *args: None)


def crash_after_commit(monkeypatch: pytest.MonkeyPatch) -> AbstractContextManager:
    """Inject and expect a failure immediately after the job's first commit."""
    return _crash_at_commit(monkeypatch, folders.create_text)


def unit_vectors(rows: Iterable[Mapping], id_column: str) -> dict[int, np.ndarray]:
    """Return the valid (64-dimensional, finite, nonzero) embeddings by ID, L2-normalized."""
    vectors = {
        row[id_column]: np.array(row["embedding"] or [], dtype=float) for row in rows
    }
    return {
        key: vector / np.linalg.norm(vector)
        for key, vector in vectors.items()
        if len(vector) == 64 and np.isfinite(vector).all() and vector.any()
    }


def is_strict_json(candidate: object) -> bool:
    """Return whether the value is strict JSON text, using the standard library parser."""

    def reject(_):
        raise ValueError

    def require_unique_keys(pairs):
        return dict(pairs) if len(dict(pairs)) == len(pairs) else reject(pairs)

    try:
        json.loads(
            candidate, parse_constant=reject, object_pairs_hook=require_unique_keys
        )
    except (TypeError, ValueError):
        return False
    return True


def _sort_key(row: Mapping) -> str:
    return repr(
        [value for _, value in sorted(row.items()) if not isinstance(value, float)]
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order, comparing floats to nine significant digits."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} != {list(expected_row)}"
        mismatches = {
            c: (actual_row[c], expected_row[c])
            for c in actual_row
            if not _values_equal(actual_row[c], expected_row[c])
        }
        assert not mismatches, f"(got, wanted) {mismatches} in {actual_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)}"
