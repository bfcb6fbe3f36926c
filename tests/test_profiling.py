"""Tests for column reports, persisted profiles, sampling and sketches."""

import math
from collections import Counter
from datetime import datetime
from operator import itemgetter

import numpy as np
import pyarrow.compute as pc
import pytest

from tablelore import cluster
from tablelore.errors import PartialLoadError
from tablelore.operators import (
    incremental,
    sampling,
    sketches,
    typed_profile,
    typed_values,
)
from tablelore.plans import catalog, profiling, warehouse
from tablelore.plans.moving_company import (
    FILE_TABLES,
    HIGH_CARDINALITY_COLUMNS,
    MEASURES,
)
from tablelore.sources.output import OutputFolder
from tablelore.sources.tables import Tables
from tests.odd_tables import write_edge_case_tables
from tests.support import (
    add_parquet_file,
    write_warehouse_tables,
    assert_same_rows,
    data_dir,
    connect_duckdb,
    read_input_table,
    index_by_key,
    records,
    get_operator_row_counts,
    settings,
    run_reference_sql,
    crash_after_commit,
    crash_before_commit,
)


@pytest.fixture(scope="module", params=["given", "odd"])
def folder(request, spark, tmp_path_factory):
    if request.param == "given":
        return data_dir("sf0.1")
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


def assert_estimates(estimate, exact):
    assert abs(estimate - exact) <= max(0.05 * exact, 2)
    assert (estimate == 0) == (exact == 0)


def test_column_profile_writes_reports_with_failure_reasons(spark, tmp_path):
    input_dir = data_dir("sf0.001")
    out_dir = str(tmp_path)
    profile_df = profiling.column_profile(
        spark, input_dir, out_dir, columns=["crew_size", "absent"]
    )
    assert list(index_by_key(profile_df, "column_name")) == ["crew_size"]
    assert profiling.column_profile(
        spark, input_dir, out_dir, table="no.such table"
    ).isEmpty()
    reports = index_by_key(
        Tables(spark, out_dir)["column_reports"], "table_name", "column_name"
    )
    assert {
        key: (report["status"], report["error"]) for key, report in reports.items()
    } == {
        ("moves", "crew_size"): ("success", None),
        ("moves", "absent"): ("failed", "the table has no such column"),
        ("no.such table", "*"): ("failed", "there is no such table"),
    }
    report = reports["moves", "crew_size"]
    top_values = [
        {"column_name": "crew_size"} | v
        for v in report["value_distribution"]["top_values"]
    ]
    expected = [
        r
        for r in run_reference_sql(input_dir, "value_distribution")
        if r["column_name"] == "crew_size"
    ]
    assert_same_rows(top_values, expected)
    assert report["business_insights"]["context"] == "crew_operations"


def test_profile_columns_handles_unusual_types_and_column_names(spark):
    df = spark.range(4).selectExpr(
        "map('k', id % 2) AS `a.b`",
        "CAST(string(id % 3) AS binary) AS `with``tick`",
        "float(id - 2) * 0F AS value",
        "CAST(id AS decimal(30, 4)) AS place",
        "NULL AS column_name",
        "timestamp_micros(id) AS frequency",
        "parse_json(string(id % 2)) AS document",
    )
    profiles = index_by_key(typed_profile.profile_columns(df), "column_name")
    assert [profiles[name]["distinct_count"] for name in df.columns] == [
        2,
        3,
        1,
        4,
        0,
        4,
        2,
    ]
    assert str(profiles["value"]["top_values"][0]["double_value"]) == "0.0"
    assert profiles["place"]["top_values"][1]["text_value"] == "1.0000"


def test_nested_statistics_cover_deeply_nested_fields(spark):
    df = spark.range(3).selectExpr(
        "id", "array(struct(map('k', array(id, NULL)) AS m)) AS deep"
    )
    stats = index_by_key(typed_profile.nested_statistics(df), "field_path")
    assert list(stats["deep[].m[].value[]"].values())[1:] == [6, 3, 3, 1]
    assert "id" not in stats


def test_file_schemas_match_duckdb(spark):
    input_dir, expected = data_dir("sf0.001"), []
    spark_types = {"varchar": "string", "integer": "int", "list": "array"}
    for table in FILE_TABLES:
        schema_rows = connect_duckdb(input_dir).sql(f"DESCRIBE {table}").fetchall()
        for position, (name, dtype, *_) in enumerate(schema_rows, 1):
            dtype = "list" if dtype.endswith("[]") else dtype.partition("(")[0].lower()
            expected.append((table, position, name, spark_types.get(dtype, dtype)))
    actual = catalog.file_table_schemas(spark, input_dir).collect()
    assert sorted(row[:4] for row in actual) == sorted(expected)


def test_merge_loads_handles_reordering_replays_and_crashes(
    spark, tmp_path, monkeypatch
):
    moves = read_input_table("moves", "sf0.001")
    state = OutputFolder(spark, str(tmp_path / "state"))
    loads = {}
    for year in (2023, 2024, 2025):
        batch = moves.filter(
            pc.min_element_wise(pc.year(pc.field("loaded_at")), pc.scalar(2025)) == year
        )
        loads[year] = Tables(
            spark, add_parquet_file(tmp_path / str(year), "moves", batch)
        )["moves"]
    profiling.merge_loads(state, loads[2025])
    with crash_before_commit(monkeypatch):
        profiling.merge_loads(state, loads[2023])
    for batch in (
        loads[2023],
        loads[2023].union(loads[2024]).union(loads[2025]),
        loads[2024],
    ):
        result_df = profiling.merge_loads(state, batch)
    expected = run_reference_sql(data_dir("sf0.001"), "incremental_profile")
    assert_same_rows(records(result_df.select(list(expected[0]))), expected)


def test_incremental_profile_requires_full_reload_of_partial_month(spark, tmp_path):
    moves = read_input_table("moves", "sf0.001").sort_by("loaded_at")
    out_dir = str(tmp_path / "out")
    mid = len(moves) // 2
    assert (
        moves["loaded_at"][mid - 1].as_py().month
        == moves["loaded_at"][mid].as_py().month
    )
    input_dir = add_parquet_file(tmp_path, "moves", moves[:mid])
    profiling.incremental_profile(spark, input_dir, out_dir)
    with pytest.raises(PartialLoadError):
        second_half_dir = add_parquet_file(tmp_path / "rest", "moves", moves[mid:])
        profiling.incremental_profile(spark, second_half_dir, out_dir)
    add_parquet_file(tmp_path, "moves", moves[mid:])
    actual = records(profiling.incremental_profile(spark, input_dir, out_dir))
    assert_same_rows(
        actual, run_reference_sql(data_dir("sf0.001"), "incremental_profile")
    )


def test_file_table_discovery_is_independent_of_file_layout(spark, tmp_path):
    moves = read_input_table("moves", "sf0.001")
    single_dir = add_parquet_file(tmp_path / "whole", "moves", moves)
    add_parquet_file(tmp_path / "split", "moves", moves[400:])
    split_dir = add_parquet_file(tmp_path / "split", "moves", moves[:400])
    reports = [
        warehouse.file_table_discovery(spark, d, tables=["moves"])
        for d in (single_dir, split_dir)
    ]
    assert_same_rows(*map(records, reports))
    assert reports[0].first().sample_size > 20


def test_reprofiling_a_table_overwrites_only_its_rows(spark, tmp_path):
    def run_profile(run_name, table_data, **options):
        input_dir = write_warehouse_tables(tmp_path / run_name, table_data)
        profile_df = warehouse.warehouse_profile(
            spark, input_dir, str(tmp_path / "out"), **options
        )
        return sorted(
            (row["column_name"], row["total_rows"]) for row in records(profile_df)
        )

    old = {"db.a": (["x", "dropped"], [["1", "2"]]), "db.b": (["y"], [["1"]])}
    new = {
        "db.a": (["x"], [["1"]] * 2),
        "db.b": (["y"], [["1"]] * 3),
        "db.c": (["z"], [["1"]] * 4),
    }
    assert run_profile("first", old) == [("dropped", 1), ("x", 1), ("y", 1)]
    assert run_profile("second", new, tables=["db.a"]) == [("x", 2), ("y", 1)]
    assert run_profile("third", new, resume=True) == [("x", 2), ("y", 1), ("z", 4)]


def test_warehouse_profile_resumes_from_last_commit(spark, tmp_path, monkeypatch):
    input_dir = data_dir("sf0.01")
    out_dir = str(tmp_path)
    expected = run_reference_sql(input_dir, "warehouse_profile")
    with crash_after_commit(monkeypatch):
        warehouse.warehouse_profile(spark, input_dir, out_dir, parts=3)
    assert 0 < Tables(spark, out_dir)["profiles"].count() < len(expected) / 2
    resumed_df = warehouse.warehouse_profile(
        spark, input_dir, out_dir, parts=2, resume=True
    )
    assert_same_rows(records(resumed_df), expected)


def test_top_values_across_multiple_tables(spark):
    input_dir = data_dir("sf0.001")
    tables = ["orders", "events"]
    actual = records(profiling.top_values_all_columns(spark, input_dir, tables))
    expected = [
        (table, column, rank, frequency)
        for table in tables
        for column, values in read_input_table(table, "sf0.001").to_pydict().items()
        for rank, (_, frequency) in enumerate(Counter(values).most_common(20), 1)
    ]
    get_fields = itemgetter("table_name", "column_name", "value_rank", "frequency")
    assert sorted(map(get_fields, actual)) == sorted(expected)


def test_table_discovery_writes_report_per_table(spark, tmp_path):
    rows = [[str(n), "ZH", "surplus"] for n in range(400)]
    base_dir = write_warehouse_tables(
        tmp_path, {"haul_core.branch": (["id", "state"], rows), "db.x.y": (["a"], [])}
    )
    add_parquet_file(tmp_path, "glossary", [("state", "ZH", "Lowlands", ["low", None])])
    for name in ("branch", "db.x.y"):
        warehouse.table_discovery(
            spark, base_dir, base_dir, tables=[name], sample_size=7
        )
    reports = index_by_key(Tables(spark, base_dir)["table_reports"], "full_table_name")
    report = reports["haul_core.branch"]
    assert (report["status"], report["sample_size_actual"]) == ("success", 7)
    assert [column["column_name"] for column in report["table_columns"]] == [
        "id",
        "state",
    ]
    sample = sorted(
        run_reference_sql(base_dir, "sample_hash"), key=lambda row: row["sample_rank"]
    )
    assert report["sample_preview"] == [row["cells"][:2] for row in sample[:5]]
    (enriched,) = report["column_analysis"][1]["enriched_values"]
    assert list(enriched.values()) == [1, "ZH", 400, "Lowlands", ["ZH", "low"]]
    assert (reports["db.x.y"]["status"], reports["db.x.y"]["sample_preview"]) == (
        "schema_only",
        [],
    )


def test_file_table_discovery_writes_enriched_table_reports(spark, tmp_path):
    warehouse.file_table_discovery(spark, data_dir("sf0.01"), str(tmp_path))
    reports = index_by_key(
        Tables(spark, str(tmp_path))["table_reports"], "full_table_name"
    )
    meanings = {}
    for name in ("moves", "shippers", "branches"):
        table, report = read_input_table(name), reports[f"haul_core.{name}"]
        assert [
            column["column_name"] for column in report["column_analysis"]
        ] == table.column_names
        for column, values in zip(report["column_analysis"], table.columns):
            enriched = column["enriched_values"]
            meanings[name, column["column_name"]] = {
                v["business_meaning"] for v in enriched
            }
            if str(values.type) == "string":
                counts = Counter(sorted(values.drop_null().to_pylist()))
                expected = [pair for pair in counts.most_common(50) if pair[0]]
                assert [(v["value"], v["frequency"]) for v in enriched] == expected
    assert meanings["branches", "is_active"] == {"Active Branch", "Inactive Branch"}
    assert reports["haul_core.moves"]["sample_size_actual"] == 100


def test_bernoulli_sample_has_expected_size_and_is_deterministic(spark):
    df = spark.range(60_000).selectExpr(
        "id AS row_id", "if(id < 4000, -1, id % 200) AS table_id"
    )
    sample = set(sampling.bernoulli_sample(df).collect())
    sizes = Counter(row.table_id for row in sample)
    assert sizes.pop(-1) == 100
    assert abs(sizes.total() - 0.05 * 56_000) <= 1.1 * math.sqrt(56_000) + 1
    assert set(sampling.bernoulli_sample(df.repartition(3)).collect()) == sample
    assert len(
        set(sampling.bernoulli_sample(df, seed=1).collect()) & sample
    ) < 0.1 * len(sample)


def test_hash_sample_without_grouping_columns(spark):
    orders_df = Tables(spark, data_dir("sf0.01"))["orders"]
    assert sampling.hash_sample(orders_df, key="o_orderkey", per=[]).count() == 100


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    conn = connect_duckdb(folder)
    profiles = index_by_key(
        profiling.profile_approx(spark, folder), "table_name", "column_name"
    )
    for (table, column), row in profiles.items():
        query = (
            f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {table}"
        )
        ((total_rows, non_null_count, distinct_count),) = conn.sql(query).fetchall()
        assert (row["total_rows"], row["non_null_count"]) == (
            total_rows,
            non_null_count,
        )
        assert row["distinct_estimate"] <= non_null_count
        assert_estimates(row["distinct_estimate"], distinct_count)


def test_distinct_rollup_merges_sketches_across_runs(spark, folder, tmp_path):
    moves = connect_duckdb(folder).sql("FROM moves").to_arrow_table()
    is_early = pc.field("loaded_at") < datetime(2024, 7, 1)
    for name, batch in (
        ("early", moves.filter(is_early)),
        ("late", moves.filter(~is_early)),
    ):
        result_df = profiling.distinct_rollup_approx(
            spark, add_parquet_file(tmp_path / name, "moves", batch), str(tmp_path)
        )
    rollups = index_by_key(result_df, "column_name", "period")
    for column in HIGH_CARDINALITY_COLUMNS:
        query = f"""
            SELECT period, count({column}), count(DISTINCT {column})
            FROM (SELECT *, strftime(loaded_at, '%Y-%m') AS month,
                         unnest([month, month[:4], 'all']) AS period FROM moves)
            GROUP BY period"""
        for period, non_null_count, distinct_count in (
            connect_duckdb(folder).sql(query).fetchall()
        ):
            row = rollups.pop((column, period))
            assert row["non_null_count"] == non_null_count
            assert_estimates(row["distinct_estimate"], distinct_count)
    assert not rollups


def test_approx_frequent_values_are_within_tolerance(spark, folder):
    moves = connect_duckdb(folder).sql("FROM moves").to_arrow_table()
    columns = [
        field.name
        for field in moves.schema
        if str(field.type) in ("string", "int32", "int64")
    ]
    exact_counts = Counter(
        (c, str(v)) for c in columns for v in moves[c].drop_null().to_pylist()
    )
    actual = index_by_key(
        profiling.frequent_values_approx(spark, folder), "column_name", "text_value"
    )
    assert {
        key for key, count in exact_counts.items() if count > 0.01 * len(moves)
    } <= actual.keys()
    for key, row in actual.items():
        assert exact_counts[key] >= 0.005 * len(moves) and row["total_rows"] == len(
            moves
        )
        assert abs(row["frequency_estimate"] - exact_counts[key]) <= 0.002 * len(moves)


def test_finds_heavy_hitters_in_long_tailed_distribution(spark):
    df = spark.range(400_000, numPartitions=8).selectExpr(
        "CASE WHEN id % 99 = 0 THEN -1 WHEN id % 210 = 1 THEN -2 ELSE id END AS value"
    )
    (row,) = records(sketches.find_heavy_hitters(df))
    assert (
        row["text_value"] == "-1"
        and abs(row["frequency_estimate"] - 400_000 / 99) <= 800
    )


def test_approx_percentiles_are_within_rank_tolerance(spark, folder):
    moves = connect_duckdb(folder).sql("FROM moves").to_arrow_table()
    actual = index_by_key(
        profiling.numeric_distribution_approx(spark, folder),
        "column_name",
        "percentile",
    )
    for measure in MEASURES:
        values = np.sort(
            [
                float(v)
                for v in moves[measure].drop_null().to_pylist()
                if math.isfinite(v)
            ]
        )
        for percentile in sketches.PERCENTILES:
            row = actual[measure, percentile]
            assert (row["value_count"], row["min_value"], row["max_value"]) == (
                len(values),
                values[0],
                values[-1],
            )
            ranks = np.flatnonzero(values == row["estimate"]) + 1
            assert (
                np.abs(ranks - len(values) * percentile / 100).min()
                <= 0.005 * len(values) + 1
            )


def count_ranked_rows(executed_df):
    return max(get_operator_row_counts(executed_df, "Filter (isnull(_bar"))


def test_profile_prunes_unique_values_before_ranking(spark):
    profile_df = typed_profile.profile_columns(spark.range(200_000))
    (profile,) = profile_df.collect()
    assert [value.text_value for value in profile.top_values] == list(
        map(str, range(20))
    )
    assert profile.distinct_count == 200_000 and count_ranked_rows(profile_df) < 20_000


def test_column_report_prunes_before_ranking_with_nulls_and_nan(spark):
    edge_case_sql = (
        "array(NULL, double('NaN'), double('NaN'), double('-0.0'), 0D)[int(id % 10)]"
    )
    df = spark.range(200_000).selectExpr(
        f"if(id % 10 < 5, {edge_case_sql}, double(id)) AS amount"
    )
    report_df = typed_profile.column_reports(spark, df, "amounts")
    (report,) = report_df.collect()
    rare_values = [str(float(n)) for n in range(40) if n % 10 >= 5]
    top_values = report.value_distribution.top_values
    assert [str(value.double_value) for value in top_values] == [
        "0.0",
        "nan",
        *rare_values[:18],
    ]
    assert count_ranked_rows(report_df) < 20_000


def test_value_distribution_pruning_preserves_results(spark):
    distribution_df = profiling.value_distribution(spark, data_dir("sf0.1"))
    rows = [row.asDict() for row in distribution_df.collect()]
    assert_same_rows(rows, run_reference_sql(data_dir("sf0.1"), "value_distribution"))
    assert count_ranked_rows(distribution_df) < 100_000


def limit_values_per_task(monkeypatch, max_values, module=typed_values):
    """Patch `module` so that any task with more than `max_values` distinct values fails."""
    original_fn = module.distinct_values_by_type
    # The lower 33 bits of monotonically_increasing_id() are the row index within a partition.
    limit_check = (
        f"isnull(assert_true(monotonically_increasing_id() % {1 << 33} < {max_values}))"
    )

    def with_limit_check(*args, **kwargs):
        return [df.filter(limit_check) for df in original_fn(*args, **kwargs)]

    monkeypatch.setattr(module, "distinct_values_by_type", with_limit_check)


def test_high_cardinality_counts_scale_beyond_session_shuffle_partitions(
    spark, monkeypatch
):
    limit_values_per_task(monkeypatch, 4_000_000)
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        (distribution,) = typed_profile.distributions(spark.range(4_100_000)).collect()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "1"
    assert distribution.distinct_count == 4_100_000
    assert [value.text_value for value in distribution.top_values] == list(
        map(str, range(20))
    )


def test_small_partitions_preserve_ranks_of_edge_case_values(
    spark, tmp_path, monkeypatch
):
    input_dir = write_edge_case_tables(tmp_path)
    monkeypatch.setattr(
        cluster, "_KEYS_PER_TASK", Tables(spark, input_dir)["moves"].count()
    )
    actual = records(profiling.value_distribution(spark, input_dir))
    assert_same_rows(actual, run_reference_sql(input_dir, "value_distribution"))


@pytest.fixture
def many_values(spark, tmp_path, monkeypatch):
    """Yield an input directory with 20,000 distinct IDs, limiting tasks to about 1,000 values."""
    spark.range(20_000).selectExpr(
        "id",
        "0 AS branch_id",
        "array(id) AS ids",
        "timestamp_ntz'2024-01-01' AS loaded_at",
    ).write.parquet(f"{tmp_path}/moves.parquet")
    monkeypatch.setattr(cluster, "_KEYS_PER_TASK", 1000)
    for module in (typed_values, incremental):
        limit_values_per_task(monkeypatch, 1200, module)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield str(tmp_path)


def test_column_reports_limit_distinct_values_per_task(spark, many_values):
    (report,) = profiling.column_reports(spark, many_values, columns=["id"]).collect()
    assert report.statistics.distinct_count == 20_000
    top_values = report.value_distribution.top_values
    assert [value.text_value for value in top_values] == list(map(str, range(20)))


@pytest.mark.parametrize(
    ("job", "options", "distinct_counts"),
    [
        (profiling.column_stats, {}, [1, 1, 20_000, 20_000]),
        (profiling.profile_all_columns, {"tables": ["moves"]}, [1, 1, 20_000, 20_000]),
        (profiling.profile_by_branch, {}, [1, 20_000, 20_000]),
        (profiling.nested_column_profile, {"table": "moves"}, [20_000, 20_000]),
        (profiling.incremental_profile, {}, [1, 1, 20_000, 20_000]),
    ],
)
def test_statistics_limit_distinct_values_per_task(
    spark, many_values, job, options, distinct_counts
):
    actual = records(job(spark, many_values, **options))
    assert sorted(row["distinct_count"] for row in actual) == distinct_counts
