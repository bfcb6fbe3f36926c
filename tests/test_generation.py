"""Tests for drafts, generation runs, publishing and rule-based descriptions."""

import json
import re
from collections import Counter, defaultdict

import pyarrow.compute as pc
import pytest
import yaml

from tablelore.errors import NotFound
from tablelore.plans import catalog, describing, exchange, generation, ingestion
from tablelore.sources.tables import Tables
from tests import plain_rules
from tests.odd_tables import write_edge_case_tables
from tests.support import (
    add_parquet_file,
    assert_same_rows,
    timestamp_at,
    data_dir,
    read_input_table,
    index_by_key,
    records,
    run_reference_sql,
    crash_before_commit,
)

RUN_KEY = ("run_id", "table_id")


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


def index_by_run(rows):
    return {(row["run_id"], row["table_id"]): row for row in rows}


def latest_validations():
    replies = [
        row
        for row in read_input_table("agent_replies").to_pylist()
        if row["step"] == "validation"
    ]
    return index_by_run(
        sorted(replies, key=lambda row: (row["replied_at"], row["reply_id"]))
    )


def test_drafts_round_trip(spark, odd_folder, tmp_path):
    for _ in range(2):
        drafts = index_by_key(
            catalog.draft_descriptions(spark, odd_folder, str(tmp_path)), "table_id"
        )
    saved_drafts = index_by_key(Tables(spark, str(tmp_path))["drafts"], "table_id")
    assert saved_drafts.keys() == drafts.keys()
    for table_id, draft in drafts.items():
        full_name = draft["full_table_name"]
        document = yaml.safe_load(saved_drafts[table_id]["body"])
        assert list(document["DatasetMetadata"].values()) == [
            draft["table_name"],
            full_name,
            draft["description"],
        ]
        assert [list(entry.values()) for entry in document["Column"]] == [
            [
                c["column_name"],
                c["data_type"],
                full_name,
                c["description"],
                c["is_partition"],
            ]
            for c in draft["draft_columns"]
        ]
        file_pattern = re.escape(full_name.replace(".", "_", 1)) + r"_\d{8}_\d{6}\.yaml"
        assert re.fullmatch(
            f"table-{table_id}/{file_pattern}", saved_drafts[table_id]["file_path"]
        )


def test_drafts_only_latest_table_in_selected_database(spark, folder, tmp_path):
    expected = run_reference_sql(folder, "draft_latest_tables")[0]
    result_df = catalog.draft_latest_tables(
        spark, folder, str(tmp_path), expected["database_name"]
    )
    assert records(result_df) == [expected]
    assert list(index_by_key(Tables(spark, str(tmp_path))["drafts"], "table_id")) == [
        expected["table_id"]
    ]


def test_unknown_database_or_table_raises_not_found(spark, folder):
    with pytest.raises(NotFound, match="no tables in database 'nowhere'"):
        catalog.draft_latest_tables(spark, folder, database="nowhere")
    with pytest.raises(NotFound, match="no table haul_core.nothing"):
        generation.generate_metadata(spark, folder, tables=["branch_jobs", "nothing"])


def test_runs_can_be_filtered_by_table(spark, folder):
    all_runs = run_reference_sql(folder, "generate_metadata")
    table_ids_with_runs = {row["table_id"] for row in all_runs}
    latest_table = next(
        r
        for r in run_reference_sql(folder, "draft_latest_tables")
        if r["table_id"] in table_ids_with_runs
    )
    expected = [row for row in all_runs if row["table_id"] == latest_table["table_id"]]
    for filters in (
        {"tables": [latest_table["full_table_name"]]},
        {"latest_in": latest_table["database_name"]},
    ):
        assert_same_rows(
            records(generation.generate_metadata(spark, folder, **filters)), expected
        )


def test_runs_write_output_files(spark, folder, tmp_path):
    out_dir = str(tmp_path / "out")
    export_dir = tmp_path / "files"
    generation.generate_metadata(spark, folder, out_dir)
    exchange.export_documents(spark, out_dir, "documents", str(export_dir))
    summaries_df = Tables(spark, out_dir)["runs"].drop("inputs")
    assert_same_rows(
        records(summaries_df), records(generation.run_summary(spark, folder))
    )
    descriptions = index_by_run(run_reference_sql(folder, "extract_description_block"))
    for (run_id, table_id), run in index_by_key(summaries_df, *RUN_KEY).items():
        saved_files = {
            path.name: path.read_bytes().decode()
            for path in export_dir.glob(f"run-{run_id}/*/*")
        }
        has_draft = run["failure_reason"] != "the table is not in the catalog"
        assert len(saved_files) == run["files_saved"] + has_draft
        assert (run["status"] == "failed") == bool(run["failure_reason"])
        if run["yaml_file"]:
            assert (
                saved_files[run["yaml_file"]]
                == descriptions[run_id, table_id]["yaml_text"]
            )
        if run["status"] == "success":
            record = json.loads(saved_files[run["validation_file"]])
            name_template = (
                "{database_name}_{table_name}_{generation_timestamp}_validation.json"
            )
            assert run["validation_file"] == name_template.format(**record)
            assert record["yaml_file"] == run["yaml_file"]
            assert record["enhancement_status"] == "completed"
            if run["ready"]:
                assert record["validation_result"]["validation_status"] == "APPROVED"


def test_restart_completes_runs_without_duplicates(
    spark, folder, tmp_path, monkeypatch
):
    replies = read_input_table("agent_replies")
    out_dir = str(tmp_path / "out")
    in_first_batch = pc.bit_wise_and(pc.field("reply_id"), pc.scalar(3)) > 0
    add_parquet_file(tmp_path, "catalog_entries", read_input_table("catalog_entries"))
    source_dir = add_parquet_file(
        tmp_path, "agent_replies", replies.filter(in_first_batch)
    )
    generation.generate_metadata(spark, source_dir, out_dir)
    add_parquet_file(tmp_path, "agent_replies", replies.filter(~in_first_batch))
    with crash_before_commit(monkeypatch):
        generation.generate_metadata(spark, source_dir, out_dir)
    generation.generate_metadata(spark, source_dir, out_dir)
    paths_before_rerun = set(tmp_path.rglob("*"))
    result_df = generation.generate_metadata(spark, source_dir, out_dir)
    assert set(tmp_path.rglob("*")) == paths_before_rerun
    assert_same_rows(records(result_df), run_reference_sql(folder, "generate_metadata"))
    generation.generate_metadata(spark, folder, str(tmp_path / "at_once"))
    for table in ("runs", "documents"):
        single_batch_df = Tables(spark, str(tmp_path / "at_once"))[table]
        assert_same_rows(
            records(Tables(spark, out_dir)[table]), records(single_batch_df)
        )


def test_publishes_only_latest_approved_run(spark, folder, tmp_path):
    descriptions = index_by_run(run_reference_sql(folder, "extract_description_block"))
    validations = latest_validations()
    expected = {}
    candidates_by_table = defaultdict(list)
    for key, run in index_by_run(
        run_reference_sql(folder, "generate_metadata")
    ).items():
        yaml_text = descriptions.get(key, {}).get("yaml_text")
        report = plain_rules.expected_load_report(yaml_text)
        skip_reasons = {
            "failed": run["status"] == "failed",
            "not_approved": not run["ready"],
            "no_description": not yaml_text,
            "invalid": report["ingestion_status"] == "failed",
        }
        expected[key] = (
            next(
                (reason for reason in skip_reasons if skip_reasons[reason]),
                "superseded",
            ),
            0,
        )
        if not any(skip_reasons.values()):
            sort_key = validations[key]["replied_at"], validations[key]["reply_id"]
            candidates_by_table[run["table_id"]].append(
                (sort_key, key, report["total_objects_created"])
            )
    for _, key, created_count in map(max, candidates_by_table.values()):
        expected[key] = ("published", created_count)
    store = Tables(spark, str(tmp_path))
    for _ in range(2):
        actual = index_by_key(
            generation.publish_approved_runs(spark, folder, str(tmp_path)), *RUN_KEY
        )
        assert {
            key: (r["outcome"], r["objects_created"]) for key, r in actual.items()
        } == expected
        loaded_count = (
            store["stored_datasets"].count() + store["stored_columns"].count()
        )
        assert loaded_count == sum(
            created_count for _, created_count in expected.values()
        )
        assert store["rework"].count() == len(expected) - len(candidates_by_table)


def test_publishing_newer_run_replaces_previous_version(spark, tmp_path):
    def make_approved_run(run_id, table_id, column):
        # The model replies are synthetic test data.
        entry = f"{{columnName: {column}, parentAthenaTableName: db.t{table_id}}}"
        document = f"DatasetMetadata: {{description: {column}}}\nColumn: [{entry}]"
        replies = {
            "description": document,
            "validation": '{"validation_status": "APPROVED"}',
        }
        return [
            (10 * run_id + n, run_id, table_id, step, None, timestamp_at(run_id), text)
            for n, (step, text) in enumerate(replies.items())
        ]

    source_dir = add_parquet_file(
        tmp_path,
        "catalog_entries",
        [(n, 1, "db", f"t{n}", timestamp_at(0)) for n in (1, 2)],
    )
    add_parquet_file(tmp_path, "stored_columns", [(1, timestamp_at(0), "earlier")])
    add_parquet_file(
        tmp_path,
        "agent_replies",
        make_approved_run(1, 1, "old") + make_approved_run(2, 2, "other"),
    )
    generation.publish_approved_runs(spark, source_dir, source_dir)
    add_parquet_file(tmp_path, "agent_replies", make_approved_run(3, 1, "new"))
    store = Tables(spark, source_dir)
    for _ in range(2):
        actual = index_by_key(
            generation.publish_approved_runs(spark, source_dir, source_dir), "run_id"
        )
        assert [actual[n]["outcome"] for n in (1, 2, 3)] == [
            "superseded",
            "published",
            "published",
        ]
        assert index_by_key(store["stored_columns"], "column_name").keys() == {
            "earlier",
            "other",
            "new",
        }
        assert index_by_key(store["stored_datasets"], "description").keys() == {
            "other",
            "new",
        }


def test_type_change_detection_uses_first_occurrence_of_duplicate_column(
    spark, tmp_path
):
    def make_catalog_entry(version, column_type, partition_type):
        columns, partition_keys = (
            [{"col_name": "a", "col_type": dtype}]
            for dtype in (column_type, partition_type)
        )
        return (
            1,
            version,
            "db",
            "t",
            timestamp_at(version),
            None,
            None,
            columns,
            partition_keys,
        )

    versions = [
        make_catalog_entry(1, "int", "string"),
        make_catalog_entry(2, "string", "int"),
        make_catalog_entry(3, "string", "x"),
    ]
    changes = catalog.schema_changes(
        spark, add_parquet_file(tmp_path, "catalog_entries", versions)
    ).collect()
    assert list(map(tuple, changes)) == [(1, 2, "a", "retyped", "int", "string")]


def test_descriptions_are_audited_against_the_schema(spark, folder):
    columns_by_table = defaultdict(set)
    validations = latest_validations()
    expected = []
    statuses = {
        r["reply_id"]: r["validation_status"]
        for r in run_reference_sql(folder, "extract_validation_payload")
    }
    for column in read_input_table("schema_columns").to_pylist():
        columns_by_table[column["table_id"]].add(column["column_name"])
    for key, run in index_by_run(
        run_reference_sql(folder, "extract_description_block")
    ).items():
        if not run["yaml_text"]:
            continue
        checks = plain_rules.expected_technical_checks(run["yaml_text"])
        is_valid = checks["yaml_syntax"] == "VALID"
        entries = plain_rules.parse_sections(run["yaml_text"])[1] if is_valid else []
        names = [
            entry.get("columnName") for entry in entries if isinstance(entry, dict)
        ]
        described_columns = {name for name in names if isinstance(name, str)}
        schema_columns = columns_by_table[run["table_id"]]
        status = statuses[validations[key]["reply_id"]] if key in validations else None
        is_false_approval = status == "APPROVED" and (
            checks["validation_status"] == "REJECTED"
            or described_columns != schema_columns
        )
        findings = (
            sorted(schema_columns - described_columns),
            sorted(described_columns - schema_columns),
            is_false_approval,
        )
        expected.append((*key, checks["validation_status"], status, *findings))
    actual = generation.audit_run_descriptions(spark, folder).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_rule_based_descriptions_ingest_fully_and_are_replaced_on_rerun(
    spark, odd_folder, tmp_path
):
    out_dir = str(tmp_path)
    descriptions_df = describing.describe_by_rules(spark, odd_folder, out_dir)
    describing.describe_by_rules(spark, odd_folder, out_dir, tables=["odd.codes"])
    expected_df = descriptions_df.drop("table_id", "ordinal_position")
    assert_same_rows(
        records(ingestion.ingest_columns(spark, out_dir).select(expected_df.columns)),
        records(expected_df),
    )
    status_counts = Counter(
        row["validation_status"]
        for row in records(ingestion.validate_descriptions(spark, out_dir))
    )
    assert status_counts == {
        "APPROVED": descriptions_df.select("table_id").distinct().count()
    }
    assert ingestion.ingest_refusals(spark, out_dir).isEmpty()


def test_business_descriptions_reuse_stored_names_and_pass_quality_review(
    spark, folder, tmp_path
):
    tables = index_by_key(
        describing.write_business_descriptions(spark, folder, str(tmp_path)), "table_id"
    )
    for row in run_reference_sql(folder, "reuse_column_descriptions"):
        column = tables[row["table_id"]]["columns"][row["ordinal_position"] - 1]
        assert column["column_name"] == row["column_name"]
        assert row["suggested_name"] in (None, column["business_name"])
    reviews = records(ingestion.judge_business_quality(spark, str(tmp_path)))
    assert [row["technical_status"] for row in reviews] == ["APPROVED"] * len(tables)
    assert sum(row["validation_status"] == "APPROVED" for row in reviews) >= 0.9 * len(
        tables
    )


def test_draft_file_name_prevents_path_traversal(spark, tmp_path):
    source_dir = add_parquet_file(
        tmp_path, "catalog_entries", [(1, 1, "../up", "a/b", timestamp_at(0))]
    )
    catalog.draft_descriptions(spark, source_dir, source_dir)
    draft = Tables(spark, source_dir)["drafts"].first()
    assert draft.file_path == "table-1/.._up_a_b_20240101_000000.yaml"
