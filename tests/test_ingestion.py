"""Test description file ingestion, upserts and validation against a pure-Python reference."""

from collections import defaultdict
from operator import itemgetter

import pytest
import yaml

from tablelore.description_format import COLLECTIONS, COLUMNS, DATASETS
from tablelore.errors import LoadMismatchError
from tablelore.operators import descriptions, store_objects
from tablelore.plans import ingestion, store_health
from tablelore.sources.tables import Tables
from tablelore.store import DescriptionStore
from tests import plain_rules
from tests.support import (
    add_parquet_file,
    make_arrow_table,
    assert_same_rows,
    timestamp_at,
    data_dir,
    make_dataframe,
    read_input_table,
    index_by_key,
    records,
    crash_before_commit,
)

# Synthetic YAML bodies, most of them intentionally invalid.
EDGE_CASE_BODIES = [
    None,
    "",
    "# only a comment",
    "DatasetMetadata:\nColumn:",
    "DatasetMetadata: {}\nColumn: []",
    "DatasetMetadata: []\nColumn: {columnName: a}",
    "DatasetMetadata: {tableName: 2024-01-01}\nColumn: [null, x, [], {}]",
    "Column: 1\nDatasetMetadata: {llmHints: '', dataOwner: '', 1: x}\nColumn: [{other: 1}]",
    "DatasetMetadata: {}\nColumn: [{columnName: no}, {isPrimaryKey: 1}, {isPrimaryKey: on}]",
    "DatasetMetadata: {}\nColumn: [{sampleValues: [1]}, {sampleValues: [null]}, {sampleValues: a}]",
    "DatasetMetadata: {}\nColumn: [{foreignKeyInfo: '[1,]'}, {foreignKeyInfo: '7'}]",
    "DatasetMetadata: &d {description: é, self: *d}\r\nColumn:\r\n"
    "- &c {<<: *d, columnName: a, parentAthenaTableName: t}\r\n- {<<: *c, description: later}",
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("files")
    for name in ("description_files", "stored_datasets", "stored_columns"):
        add_parquet_file(path, name, read_input_table(name))
    tied_row = {
        "object_id": 10**9,
        "created_at": timestamp_at(0),
        "parent_table": "t",
        "column_name": "a",
    }
    add_parquet_file(path, "stored_columns", [tied_row])
    edge_case_rows = [
        (-n, "odd.yaml", timestamp_at(0), body)
        for n, body in enumerate(EDGE_CASE_BODIES * 2, 1)
    ]
    return add_parquet_file(path, "description_files", edge_case_rows)


@pytest.fixture(scope="module")
def files(spark, folder):
    return records(Tables(spark, folder)["description_files"])


def snapshot_store(spark, out_dir):
    store = DescriptionStore.open(spark, str(out_dir))
    return [
        index_by_key(store.objects(collection), "object_id")
        for collection in COLLECTIONS
    ]


@pytest.mark.parametrize(
    "job, rule",
    [
        (
            ingestion.ingest_descriptions,
            lambda body: [plain_rules.expected_load_report(body)],
        ),
        (
            ingestion.validate_descriptions,
            lambda body: [plain_rules.expected_technical_checks(body)],
        ),
        (ingestion.ingest_datasets, plain_rules.datasets),
        (ingestion.ingest_columns, plain_rules.columns),
    ],
)
def test_jobs_match_python_reference(spark, folder, files, job, rule):
    expected = [
        {"file_id": file["file_id"]} | row
        for file in files
        for row in rule(file["body"])
    ]
    assert_same_rows(records(job(spark, folder)), expected)


def test_every_failure_is_recorded_with_a_reason(spark, folder, tmp_path):
    report = records(ingestion.ingest_descriptions(spark, folder, str(tmp_path)))
    rejections = records(Tables(spark, str(tmp_path))["refusals"].drop("modified_at"))
    assert_same_rows(rejections, records(ingestion.ingest_refusals(spark, folder)))
    for row in report:
        statuses = [
            row["ingestion_status"],
            row["dataset_status"],
            row["column_status"],
        ]
        file_rejections = [
            rejection
            for rejection in rejections
            if rejection["file_id"] == row["file_id"]
        ]
        assert len(file_rejections) == statuses.count("failed") + row["columns_failed"]
    assert "wrong type: tableName (date)" in {
        rejection["reason"] for rejection in rejections
    }


def test_dry_run_reports_without_writing(spark, folder, files, tmp_path):
    report_df = ingestion.ingest_descriptions(
        spark, folder, str(tmp_path), dry_run=True
    )
    expected = [
        {"file_id": f["file_id"]} | plain_rules.expected_load_report(f["body"])
        for f in files
    ]
    assert_same_rows(records(report_df), expected)
    assert not list(tmp_path.iterdir())
    totals = records(ingestion.ingest_report(spark, folder))
    assert sum(row["files"] for row in totals) == len(files)
    status_key = itemgetter("ingestion_status", "dataset_status", "column_status")
    for row in totals:
        group = [file for file in expected if status_key(file) == status_key(row)]
        assert row["total_objects_created"] == sum(
            file["total_objects_created"] for file in group
        )


def test_resumed_load_ingests_each_file_exactly_once(spark, tmp_path, monkeypatch):
    table = read_input_table("description_files")
    out_dir = str(tmp_path / "store")
    source = add_parquet_file(tmp_path, "description_files", table.slice(0, 40))
    ingestion.ingest_descriptions(spark, source, out_dir)
    add_parquet_file(tmp_path, "description_files", table.slice(40))
    with crash_before_commit(monkeypatch):
        ingestion.ingest_descriptions(spark, source, out_dir)
    report = index_by_key(
        ingestion.ingest_descriptions(spark, source, out_dir), "file_id"
    )
    assert len(report) == len(table)
    object_counts = [
        row["object_count"]
        for row in records(store_health.store_inventory(spark, out_dir))
    ]
    assert sum(object_counts) == sum(
        row["total_objects_created"] for row in report.values()
    )


def test_load_with_missing_objects_is_not_committed(spark, tmp_path, monkeypatch):
    original_new_objects = store_objects.new_objects
    monkeypatch.setattr(
        store_objects,
        "new_objects",
        lambda *args: original_new_objects(*args).filter("entry_no < 2"),
    )
    with pytest.raises(LoadMismatchError):
        ingestion.ingest_descriptions(spark, data_dir("sf0.001"), str(tmp_path))
    assert snapshot_store(spark, tmp_path) == [{}, {}]


def test_directory_ingestion_matches_table_ingestion(spark, files, tmp_path):
    bodies = {f"sub/fi lé%+{file['file_id']}.yaml": file["body"] for file in files}
    for root in ("one place", "another"):
        (tmp_path / root / "sub").mkdir(parents=True)
        for path, body in bodies.items():
            (tmp_path / root / path).write_bytes((body or "").encode())
    out_dir = str(tmp_path / "store")
    for root in ("one place", "another"):
        report_df = ingestion.ingest_descriptions(
            spark, "unused", out_dir, str(tmp_path / root)
        )
        parsed = ingestion.read_descriptions(spark, "unused", str(tmp_path / root))
        parsed = index_by_key(parsed, "file_path")
        expected = [
            {"file_id": parsed[path]["file_id"], "file_path": path}
            | plain_rules.expected_load_report(body)
            for path, body in bodies.items()
        ]
        assert_same_rows(records(report_df), expected)
    for path, body in bodies.items():
        entries = plain_rules.columns(body)
        columns = [
            {field.column: row[field.column] for field in COLUMNS.fields}
            for row in entries
        ]
        assert parsed[path]["columns"] == columns
        assert (parsed[path]["fault"] is None) == (
            plain_rules.parse_sections(body) is not None
        )
        for row in plain_rules.datasets(body):
            assert all(
                parsed[path][field.column] == row[field.column]
                for field in DATASETS.fields
            )


def test_load_preserves_existing_objects(spark, tmp_path):
    for collection in COLLECTIONS:
        add_parquet_file(tmp_path, collection.table, read_input_table(collection.table))
    files = read_input_table("description_files")
    before = snapshot_store(spark, tmp_path)
    created_count = 0
    for batch in (files[:3], files[3:6]):
        source = add_parquet_file(tmp_path, "description_files", batch)
        created_count += sum(
            len(plain_rules.columns(body)) for body in batch["body"].to_pylist()
        )
        assert ingestion.ingest_columns(spark, source, source).count() == created_count
        assert (
            Tables(spark, source)["stored_columns"].count()
            == len(before[1]) + created_count
        )
        for old, new in zip(before, snapshot_store(spark, tmp_path)):
            assert old and all(new[key] == row for key, row in old.items())


def test_append_after_upsert_does_not_restore_stale_versions(spark, tmp_path):
    def make_file_df(version):
        entry = f"{{columnName: a, parentAthenaTableName: t, description: v{version}}}"
        row = (
            version,
            "f.yaml",
            timestamp_at(version),
            f"DatasetMetadata: {{}}\nColumn: [{entry}]",
        )
        return make_dataframe(spark, "description_files", [row])

    def read_versions():
        return sorted(
            index_by_key(Tables(spark, str(tmp_path))["stored_columns"], "description")
        )

    store = DescriptionStore.open(spark, str(tmp_path))
    steps = zip([store.upsert] * 3 + [store.load, store.upsert], [2, 3, 1, 4, 0])
    for (write, version), expected in zip(
        steps, [["v2"], ["v3"], ["v3"], ["v3", "v4"], ["v4"]]
    ):
        write(make_file_df(version))
        assert read_versions() == expected


def test_upsert_keeps_latest_version_per_key(spark, folder, files):
    candidates = defaultdict(list)
    for collection, rule in (
        (DATASETS, plain_rules.datasets),
        (COLUMNS, plain_rules.columns),
    ):
        stored = records(Tables(spark, folder)[collection.table])
        ranked = [
            ((row["created_at"], 0, row["object_id"], 0), row) for row in stored
        ] + [
            ((file["modified_at"], 1, file["file_id"], row.get("entry_no")), row)
            for file in files
            for row in rule(file["body"])
        ]
        for sort_key, row in ranked:
            if all(key_values := [row[key] for key in collection.keys]):
                candidates[collection.name, *(key_values + [""])[:2]].append(
                    (sort_key, row["description"])
                )
    expected = []
    for key, versions in candidates.items():
        (_, is_file, source_id, _), description = max(versions)
        action = (
            "inserted" if all(sort_key[1] for sort_key, _ in versions) else "updated"
        )
        expected.append(
            (*key, action if is_file else "kept", source_id, description, len(versions))
        )
    assert sorted(
        map(tuple, ingestion.upsert_store(spark, folder).collect())
    ) == sorted(expected)


def test_upsert_is_atomic_and_idempotent(spark, folder, tmp_path, monkeypatch):
    out_dir = str(tmp_path / "store")
    merged_count = ingestion.upsert_store(spark, folder, out_dir).count()
    before = snapshot_store(spark, out_dir)
    unnamed_count = Tables(spark, out_dir)["unnamed"].count()
    assert sum(map(len, before)) == merged_count and unnamed_count > 0
    updates_dir = add_parquet_file(
        tmp_path,
        "description_files",
        [(1, "new.yaml", timestamp_at(1), EDGE_CASE_BODIES[-1])],
    )
    with crash_before_commit(monkeypatch):
        ingestion.upsert_store(spark, updates_dir, out_dir)
    assert snapshot_store(spark, out_dir) == before
    ingestion.upsert_store(spark, folder, out_dir)
    assert snapshot_store(spark, out_dir) == before
    assert Tables(spark, out_dir)["unnamed"].count() == unnamed_count


def test_business_review_approves_only_valid_informative_descriptions(spark, tmp_path):
    def make_document(description, questions, hints="{}"):
        dataset = {field.key: "x" for field in DATASETS.fields}
        dataset |= {
            "description": description,
            "answerableQuestions": questions,
            "llmHints": hints,
        }
        entry = {field.key: "x" for field in COLUMNS.fields if field.required}
        entry |= {
            "description": description,
            "businessName": "Crew Cost",
            "sampleValues": ["1"],
        }
        entries = [
            entry | {"semanticType": semantic_type}
            for semantic_type in ("financial_amount", "general")
        ]
        return yaml.safe_dump({"DatasetMetadata": dataset, "Column": entries})

    informative_text = "Crew cost per job, so finance, dispatch and directors can price a move by route."
    bodies = [
        make_document(informative_text, '["a?", "b?", "c?"]'),
        make_document("The field.", "[]"),
        make_document(informative_text, '["a?", "b?", "c?"]', hints="{"),
        None,
    ]
    folder = add_parquet_file(
        tmp_path,
        "description_files",
        [(n, "f", timestamp_at(0), b) for n, b in enumerate(bodies)],
    )
    actual = index_by_key(ingestion.judge_business_quality(spark, folder), "file_id")
    assert [actual[n]["validation_status"] for n in range(4)] == ["APPROVED"] + [
        "REJECTED"
    ] * 3
    assert [actual[n]["overall_quality_score"] for n in range(4)] == [
        9.7,
        2.8,
        9.7,
        0.0,
    ]
    assert "Explain every column in a full sentence" in actual[1]["recommendations"]
    assert actual[3]["recommendations"] == [
        "Fix the faults that the technical checks report"
    ]


def make_large_files(count):
    """Return synthetic 100 kB files, each an empty description padded with a long comment."""
    body = "DatasetMetadata: {}\nColumn: []\n#" + "x" * 100_000
    return [(n, f"{n}.yaml", timestamp_at(0), f"{body}{n}") for n in range(count)]


def test_large_batch_is_parsed_in_chunks(spark, monkeypatch):
    files_df = make_dataframe(spark, "description_files", [])
    monkeypatch.setattr(type(files_df), "mapInArrow", lambda df, func, schema: func)
    batches = make_arrow_table(
        "description_files", [*make_large_files(50), (50, "null.yaml")]
    ).to_batches()
    parsed_batches = list(descriptions.parse(files_df)(batches))
    assert [
        n for batch in parsed_batches for n in batch["file_id"].to_pylist()
    ] == list(range(51))
    assert max(map(len, parsed_batches)) <= 11


@pytest.fixture
def heavy_folder(tmp_path, monkeypatch):
    """Return a folder with 20 MB of files, parsed by one task that fails on batches over 10 MB."""
    original_parse = descriptions.parse

    def enforce_batch_size_limit(batches):
        for batch in batches:
            if batch.nbytes > 10_000_000:
                raise MemoryError(f"A batch of {batch.nbytes} bytes")
            yield batch

    def parse_with_size_limit(files_df):
        return original_parse(
            files_df.coalesce(1).mapInArrow(enforce_batch_size_limit, files_df.schema)
        )

    monkeypatch.setattr(descriptions, "parse", parse_with_size_limit)
    return add_parquet_file(tmp_path, "description_files", make_large_files(200))


def test_validation_limits_batch_size_for_large_files(spark, heavy_folder):
    assert ingestion.validate_descriptions(spark, heavy_folder).count() == 200


def test_upsert_limits_batch_size_for_large_files(spark, heavy_folder):
    ingestion.upsert_store(spark, heavy_folder, heavy_folder)
    assert Tables(spark, heavy_folder)["loads"].count() == 200


def test_load_limits_batch_size_for_large_files(spark, heavy_folder):
    assert ingestion.ingest_datasets(spark, heavy_folder).count() == 200


def test_searchable_load_limits_batch_size_for_large_files(spark, heavy_folder):
    assert ingestion.ingest_searchable(spark, heavy_folder).count() == 200


def test_dry_run_limits_batch_size_for_large_files(spark, heavy_folder):
    assert [
        row["files"] for row in records(ingestion.ingest_report(spark, heavy_folder))
    ] == [200]


def test_previews_limit_batch_size_for_large_files(spark, heavy_folder):
    assert ingestion.read_descriptions(spark, heavy_folder).count() == 200
    assert ingestion.ingest_refusals(spark, heavy_folder).count() == 0
