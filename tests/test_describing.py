"""Tests for store-assisted description generation, screening and searchable ingestion."""

import json
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tablelore.description_format import COLLECTIONS
from tablelore.plans import catalog, describing, generation, ingestion, learning
from tablelore.sources.tables import Tables
from tests import plain_rules
from tests.support import (
    add_parquet_file,
    write_warehouse_tables,
    assert_same_rows,
    timestamp_at,
    data_dir,
    read_input_table,
    index_by_key,
    records,
    run_reference_sql,
)
from tests.test_ingestion import EDGE_CASE_BODIES

SCALE_FACTOR = "sf0.01"


def qualified_table_name(column):
    return "{table_schema}.{table_name}".format(**column)


def stem(name):
    return re.sub("[^A-Za-z0-9]", "", name or "").lower()


def test_screening_matches_reference_implementation(spark, tmp_path):
    for name in ("description_files", "schema_columns", "warehouse_rows"):
        add_parquet_file(tmp_path, name, read_input_table(name))
    # Synthetic data: an unqualified parent table name and sample values of mixed types.
    add_parquet_file(
        tmp_path, "schema_columns", [(-1, "haul_core", "odd", "c", "varchar", "YES", 1)]
    )
    add_parquet_file(tmp_path, "warehouse_rows", [(-1, -1, timestamp_at(0), ["1"])])
    entry = "{columnName: c, parentAthenaTableName: odd, sampleValues: ['1', 1, null, '1', [], x]}"
    bodies = [*EDGE_CASE_BODIES, f"DatasetMetadata: {{}}\nColumn: [{entry}]"]
    edge_case_files = [
        (-n, "odd.yaml", timestamp_at(0), body) for n, body in enumerate(bodies, 1)
    ]
    folder = add_parquet_file(tmp_path, "description_files", edge_case_files)
    tables = Tables(spark, folder)
    values_by_position = defaultdict(set)
    values_by_column = defaultdict(set)
    for row in records(tables["warehouse_rows"]):
        for position, cell in enumerate(row["cells"] or [], 1):
            values_by_position[row["table_id"], position].add(cell)
    for column in records(tables["schema_columns"]):
        column_values = values_by_position[
            column["table_id"], column["ordinal_position"]
        ]
        values_by_column[
            qualified_table_name(column), column["column_name"]
        ] |= column_values

    def build_expected_row(file):
        checks = plain_rules.expected_technical_checks(file["body"])
        unknown_count = 0
        sample_count = 0
        found_count = 0
        entries = (
            plain_rules.parse_sections(file["body"])[1]
            if checks["yaml_syntax"] == "VALID"
            else []
        )
        for entry in (entry for entry in entries if isinstance(entry, dict)):
            parent = str(entry.get("parentAthenaTableName"))
            name = entry.get("columnName")
            parent = parent if "." in parent else f"haul_core.{parent}"
            actual_values = (
                values_by_column.get((parent, name)) if isinstance(name, str) else None
            )
            samples = entry.get("sampleValues")
            samples = (
                [v for v in samples if v is not None]
                if isinstance(samples, list)
                else []
            )
            unknown_count = unknown_count + (actual_values is None)
            sample_count = sample_count + len(samples)
            found_count += sum(
                isinstance(value, str) and value in (actual_values or ())
                for value in samples
            )
        is_approved = (
            checks["validation_status"] == "APPROVED"
            and not unknown_count
            and found_count == sample_count
        )
        return {
            "file_id": file["file_id"],
            "technical_status": checks["validation_status"],
            "unknown_columns": unknown_count,
            "sample_count": sample_count,
            "found_count": found_count,
            "actual_data_values": found_count == sample_count if sample_count else None,
            "validation_status": "APPROVED" if is_approved else "REJECTED",
        }

    result_df = ingestion.screen_description_files(spark, folder, folder)
    expected = list(map(build_expected_row, records(tables["description_files"])))
    assert_same_rows(records(result_df.drop("approval_summary")), expected)
    status_counts = Counter(row["validation_status"] for row in expected)
    assert tables["approved_files"].count() == status_counts["APPROVED"] > 0
    assert tables["rejected_files"].count() == status_counts["REJECTED"]
    report = index_by_key(tables["screening_reports"], "file_id")[-len(bodies)]
    assert report["sample_value_quality"]["missing_values"][0]["values"] == ["x"]
    assert re.search("required_fields.*actual_data_values", report["approval_summary"])
    reviews = index_by_key(
        ingestion.judge_business_quality(spark, folder, check_samples=True), "file_id"
    )
    invalid_sample_file_ids = [
        row["file_id"] for row in expected if row["actual_data_values"] is False
    ]
    assert {
        reviews[file_id]["validation_status"] for file_id in invalid_sample_file_ids
    } == {"REJECTED"}


def test_quality_review_agrees_with_held_out_labels(spark, tmp_path):
    runs = index_by_key(
        generation.generate_metadata(spark, data_dir(SCALE_FACTOR)), "run_id"
    )
    descriptions = run_reference_sql(
        data_dir(SCALE_FACTOR), "extract_description_block"
    )
    labels = {run_id: run["validation_status"] for run_id, run in runs.items()}
    labeled_rows = [
        row for row in descriptions if labels[row["run_id"]] in ("APPROVED", "REJECTED")
    ]
    files = [
        (row["run_id"], "run.yaml", timestamp_at(0), row["yaml_text"])
        for row in labeled_rows
    ]
    reviews_df = ingestion.judge_business_quality(
        spark, add_parquet_file(tmp_path, "description_files", files)
    )
    matches = [
        row["validation_status"] == labels[row["file_id"]]
        for row in records(reviews_df)
    ]
    assert len(matches) >= 50 and np.mean(matches) >= 0.7


def test_ingested_objects_share_store_embedding_space_and_are_searchable(
    spark, tmp_path
):
    out_dir = str(tmp_path / "store")
    key_columns = ("collection", "origin", "source_id", "entry_no")
    first_load = index_by_key(
        ingestion.ingest_searchable(spark, data_dir(SCALE_FACTOR), out_dir),
        *key_columns,
    )
    existing_embeddings = records(
        learning.embed_descriptions(spark, data_dir(SCALE_FACTOR))
    )
    for row in existing_embeddings:
        vector = first_load[row["collection"], "store", row["object_id"], 0][
            "text_vector"
        ]
        assert vector == pytest.approx(row["text_vector"], abs=1e-5)
    bodies = read_input_table("description_files")["body"].to_pylist()
    created_count = sum(
        plain_rules.expected_load_report(body)["total_objects_created"]
        for body in bodies
    )
    assert len(first_load) == len(existing_embeddings) + created_count

    def ingest_file(job, file_id, name):
        entry = f"{{businessName: {name}, description: The {name} for each job}}"
        row = (
            file_id,
            "new.yaml",
            timestamp_at(0),
            f"DatasetMetadata: {{}}\nColumn: [{entry}]",
        )
        return job(
            spark,
            add_parquet_file(tmp_path / name, "description_files", [row]),
            out_dir,
        )

    second_load = ingest_file(ingestion.ingest_searchable, -1, "Zeppelin Mooring")
    second_load = index_by_key(second_load, "collection", "object_id")
    for row in first_load.values():
        assert (
            second_load[row["collection"], row["object_id"]]["text_vector"]
            == row["text_vector"]
        )
    ingest_file(ingestion.ingest_descriptions, -2, "Harpsichord Crating")
    for name in ("Zeppelin Mooring", "Harpsichord Crating"):
        search_kwargs = {"text": name.lower(), "search_type": "column_similarity"}
        matches_df = learning.search_by_text(spark, out_dir, out_dir, **search_kwargs)
        assert index_by_key(matches_df, "match_rank")[1]["business_name"] == name


def test_table_patterns_report_business_areas_and_similar_columns_in_other_tables(
    spark, tmp_path
):
    folder = data_dir("sf0.1")
    patterns = index_by_key(
        describing.discover_table_patterns(spark, folder, str(tmp_path)), "table_id"
    )
    areas = defaultdict(lambda: defaultdict(list))
    for row in sorted(
        run_reference_sql(folder, "semantic_type"),
        key=lambda row: row["ordinal_position"],
    ):
        areas[row["table_id"]][row["semantic_type"]].append(row["column_name"])
    stored_columns = {
        row["object_id"]: row
        for row in read_input_table("stored_columns", "sf0.1").to_pylist()
    }
    sample_counts = Counter(
        row["table_id"] for row in run_reference_sql(folder, "sample_hash")
    )
    stems = defaultdict(set)
    assert patterns.keys() == areas.keys()
    for table_id, table in patterns.items():
        expected = sorted(
            area for area in areas[table_id].items() if area[0] != "general"
        )
        assert [tuple(area.values()) for area in table["business_areas"]] == expected
        assert table["sample_rows_analyzed"] == sample_counts[table_id]
        for (_, column_names), sentence in zip(
            expected, table["analytics_supported"], strict=True
        ):
            assert column_names[0] in sentence
        sort_keys = [
            (m["ordinal_position"], -m["similarity_score"])
            for m in table["similar_patterns"]
        ]
        assert sort_keys == sorted(sort_keys) and all(
            neg_score <= -0.6 for _, neg_score in sort_keys
        )
        for match in table["similar_patterns"]:
            matched_column = stored_columns[match["object_id"]]
            assert matched_column["parent_table"] != table["full_table_name"]
            stems[table_id, match["ordinal_position"]].add(
                stem(matched_column["column_name"])
            )
    known_columns = [
        r
        for r in run_reference_sql(folder, "reuse_column_descriptions")
        if r["precedent_count"]
    ]
    hits = [
        stem(r["column_name"]) in stems[r["table_id"], r["ordinal_position"]]
        for r in known_columns
    ]
    assert len(hits) >= 5000 and np.mean(hits) >= 0.6
    assert Tables(spark, str(tmp_path))["pattern_reports"].count() == len(patterns)


def test_descriptions_use_nearest_column_and_infer_foreign_keys_from_data(
    spark, tmp_path
):
    warehouse = {
        "db.depots": (["depot_id"], [[f"d{n}"] for n in range(9)]),
        "db.trips": (
            ["depot_id", "due_balance"],
            [[f"d{n % 6}", "1"] for n in range(9)],
        ),
    }
    folder = write_warehouse_tables(tmp_path, warehouse)
    cold_start_patterns = records(
        describing.discover_table_patterns(spark, folder, tables=["db.trips"])
    )
    assert [table["similar_patterns"] for table in cold_start_patterns] == [[]]
    add_parquet_file(tmp_path, "catalog_entries", [])
    add_parquet_file(tmp_path, "stored_columns", read_input_table("stored_columns"))
    (table,) = records(
        describing.write_business_descriptions(spark, folder, tables=["db.trips"])
    )
    fk_column, balance_column = table["columns"]
    assert json.loads(fk_column["foreign_key_info"]) == {
        "table": "db.depots",
        "column": "depot_id",
    }
    assert balance_column["semantic_type"] == "financial_amount"
    assert "still owed" in balance_column["description"]


def test_refresh_replaces_only_queued_tables(spark, tmp_path):
    folder = data_dir(SCALE_FACTOR)
    out_dir = str(tmp_path / "store")
    reports = index_by_key(describing.refresh_store(spark, folder, out_dir), "table_id")
    expected_reasons = {
        row["table_id"]: row["reason"]
        for row in run_reference_sql(folder, "refresh_queue")
    }
    assert {
        table_id: row["reason"] for table_id, row in reports.items()
    } == expected_reasons
    published = [row for row in reports.values() if row["outcome"] == "published"]
    assert len(published) >= len(reports) / 2

    descriptions_dir = str(tmp_path / "worded")
    describing.write_business_descriptions(spark, folder, descriptions_dir)
    files = index_by_key(
        Tables(spark, descriptions_dir)["description_files"], "table_id"
    )
    reviews = index_by_key(
        ingestion.judge_business_quality(spark, descriptions_dir), "file_id"
    )
    published_tables = {row["full_table_name"] for row in published}
    old_counts = Counter()
    new_counts = Counter()
    for collection in COLLECTIONS:
        old_rows, table_key = (
            read_input_table(collection.table).to_pylist(),
            collection.keys[0],
        )
        new_rows = records(Tables(spark, out_dir)[collection.table])
        old_counts.update(row[table_key] for row in old_rows)
        new_counts.update(row[table_key] for row in new_rows)
        unaffected_ids = [
            {r["object_id"] for r in rows if r[table_key] not in published_tables}
            for rows in (old_rows, new_rows)
        ]
        assert unaffected_ids[0] == unaffected_ids[1]
    for row in published:
        file = files[row["table_id"]]
        assert row["body"] == file["body"]
        assert (
            row["overall_quality_score"]
            == reviews[file["file_id"]]["overall_quality_score"]
        )
        assert row["objects_removed"] == old_counts[row["full_table_name"]]
        assert row["objects_created"] == new_counts[row["full_table_name"]]

    add_parquet_file(
        tmp_path / "store", "catalog_entries", read_input_table("catalog_entries")
    )
    unpublished_ids = {
        key for key, row in reports.items() if row["outcome"] != "published"
    }
    assert (
        index_by_key(catalog.refresh_queue(spark, out_dir), "table_id").keys()
        == unpublished_ids
    )
    store = Tables(spark, out_dir)
    vectors_df = store["stored_columns_vectors"]
    assert store["stored_columns"].join(vectors_df, "object_id", "left_anti").isEmpty()


@pytest.fixture
def kept_by_row(spark, monkeypatch):
    """Record the names of checkpointed columns, which are stored on disk in row format."""
    dataframe_cls = type(spark.range(0))
    checkpointed_columns = set()
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        checkpointed_columns.update(df.columns)
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    return checkpointed_columns


def write_single_table(path):
    add_parquet_file(
        path, "catalog_entries", [(1, 1, "sales", "orders", timestamp_at(0))]
    )
    return write_warehouse_tables(
        path, {"sales.orders": (["order_id", "cost"], [["1", "5"], ["2", "5"]])}
    )


def test_refresh_does_not_checkpoint_documents(spark, tmp_path, kept_by_row):
    (report,) = records(describing.refresh_store(spark, write_single_table(tmp_path)))
    assert "sales.orders" in report["body"]
    assert not kept_by_row & {"body", "entries"}


def test_business_descriptions_do_not_checkpoint_large_columns(
    spark, tmp_path, kept_by_row
):
    (table,) = records(
        describing.write_business_descriptions(spark, write_single_table(tmp_path))
    )
    assert [column["column_name"] for column in table["columns"]] == [
        "order_id",
        "cost",
    ]
    assert not kept_by_row & {"description", "columns", "embedding", "child_values"}
