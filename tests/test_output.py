"""Test output folder commits, checkpoint directory selection and document export."""

from types import SimpleNamespace

import pytest

from tablelore.cluster import get_checkpoint_dir
from tablelore.errors import NotFound
from tablelore.sources import output
from tablelore.sources.documents import export_files, read_yaml_folder
from tablelore.sources.output import TableChange, OutputFolder
from tablelore.sources.tables import Tables
from tests.support import timestamp_at, make_dataframe


@pytest.fixture
def folder(spark, tmp_path):
    return OutputFolder(spark, str(tmp_path))


def pairs(spark, *rows):
    return make_dataframe(spark, "key int, value string", rows)


def read_sorted_rows(folder, table):
    return sorted(map(tuple, folder.read(table).collect()))


def test_commit_supports_append_upsert_and_overwrite(spark, folder):
    for df in (pairs(spark, (1, "a"), (1, "b"), (2, "c")), pairs(spark, (1, "d"))):
        changes = {
            "log": TableChange(df),
            "keyed": TableChange(df, ["key"]),
            "last": TableChange(df, (), True),
        }
        folder.commit(changes)
    assert read_sorted_rows(folder, "log") == [(1, "a"), (1, "b"), (1, "d"), (2, "c")]
    assert read_sorted_rows(folder, "keyed") == [(1, "d"), (2, "c")]
    assert read_sorted_rows(folder, "last") == [(1, "d")]


def test_failed_commit_leaves_tables_unchanged(spark, folder):
    folder.commit({"good": TableChange(pairs(spark, (1, "a")))})
    failing_df = spark.range(1).selectExpr("string(raise_error('stop'))")
    with pytest.raises(Exception, match="stop"):
        folder.commit(
            {
                "good": TableChange(pairs(spark, (2, "b")), replaces_all=True),
                "bad": TableChange(failing_df),
            }
        )
    assert read_sorted_rows(folder, "good") == [(1, "a")]
    assert "bad" not in folder
    folder.commit({"good": TableChange(pairs(spark, (3, "c")))})
    assert read_sorted_rows(folder, "good") == [(1, "a"), (3, "c")]


def test_commit_detects_concurrent_writer(spark, folder):
    def commit_conflicting_change(_):
        folder.commit({"table": TableChange(pairs(spark, (2, "b")))})

    with pytest.raises(FileExistsError):
        folder.commit(
            {"table": TableChange(pairs(spark, (1, "a")))},
            check=commit_conflicting_change,
        )
    assert read_sorted_rows(folder, "table") == [(2, "b")]


def test_compaction_preserves_rows(spark, folder, monkeypatch):
    monkeypatch.setattr(output, "COMPACT_AT", 2)
    for row in [(1, "a"), (2, "b"), (1, "c")]:
        folder.upsert("table", pairs(spark, row), ["key"])
    assert read_sorted_rows(folder, "table") == [(1, "c"), (2, "b")]
    assert not folder.needs_compaction("table")


def test_json_tables_preserve_data_types(spark, folder):
    df = make_dataframe(
        spark,
        "key int, time timestamp_ntz, items array<string>",
        [(1, timestamp_at(1e-6), [None])],
    )
    folder.upsert("table", df, ["key"], "json")
    assert Tables(spark, folder.root)["table"].collect() == df.collect()


def test_reading_missing_table_raises_unless_schema_is_given(folder):
    assert folder.read("table", "key int").dtypes == [("key", "int")]
    with pytest.raises(NotFound):
        folder.read("table")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("conf", [{"spark.checkpoint.dir": "hdfs:///shared"}, {}])
def test_checkpoint_dir_falls_back_to_temp_dir_only_when_unset(conf, monkeypatch):
    monkeypatch.setattr("tempfile.mkdtemp", lambda prefix: "temporary")
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    actual = get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf=conf))
    assert actual == conf.get("spark.checkpoint.dir", "temporary")


def test_exported_files_round_trip(spark, tmp_path):
    export_dir = tmp_path / "with space"
    documents_df = make_dataframe(
        spark,
        "file_path string, body string",
        [("a/é.yaml", "x: é\r\n"), ("b.json", "{}")],
    )
    assert [export_files(documents_df, str(export_dir)) for _ in range(2)] == [2, 2]
    assert sorted(path.name for path in export_dir.rglob("*")) == [
        "a",
        "b.json",
        "é.yaml",
    ]
    (export_dir / "latin.yml").write_bytes(b"\xe9")
    files = read_yaml_folder(spark, str(export_dir)).collect()
    assert {row.body for row in files} == {"x: é\r\n", None}


def test_export_rejects_path_traversal(spark, tmp_path):
    documents_df = make_dataframe(
        spark, "file_path string, body string", [("../outside.yaml", "")]
    )
    with pytest.raises(Exception, match="outside the export folder"):
        export_files(documents_df, str(tmp_path / "export"))
