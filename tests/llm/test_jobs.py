"""Test the jobs and pipeline on the input corpus against Python references and held-out labels."""

import hashlib
import zlib
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from tablelore import cli
from tablelore.llm import jobs
from tablelore.llm.statements import get_sql_statement
from tests.llm import plain
from tests.support import (
    add_parquet_file,
    data_dir,
    connect_duckdb,
    read_input_table,
    index_by_key,
    records,
)


@pytest.fixture(scope="module")
def texts():
    return {
        row["doc_id"]: row["text"] for row in read_input_table("documents").to_pylist()
    }


@pytest.fixture(scope="module")
def results(spark):
    """Run the pipeline and all jobs concurrently to save time, returning a future for each."""
    all_jobs = [corpus_pipeline.run, *cli.discover_jobs([jobs]).values()]
    with ThreadPoolExecutor(4) as pool:
        return {job: pool.submit(job, spark, data_dir("sf0.01")) for job in all_jobs}


@pytest.fixture
def run(results, texts):
    def get_rows_by_id(job):
        rows_by_id = index_by_key(results[job].result(), "doc_id")
        assert rows_by_id.keys() == texts.keys()
        return rows_by_id

    return get_rows_by_id


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_shards(run, texts):
    slots_by_shard = defaultdict(list)
    for doc_id, row in run(jobs.shard_documents).items():
        text_bytes = texts[doc_id].encode()
        assert (row["size"], row["text_crc32"]) == (
            len(text_bytes) + 16,
            zlib.crc32(text_bytes),
        )
        assert row["grown_shard"] in (row["shard"], 40)
        slots_by_shard[row["shard"]].append(row["slot"])
    assert slots_by_shard.keys() == set(range(40))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize(
    "job, rule",
    [
        (jobs.personal_data_spans, plain.personal_spans),
        (jobs.secret_spans, plain.secret_spans),
    ],
)
def test_span_reports(run, texts, job, rule):
    for doc_id, row in run(job).items():
        spans = rule(texts[doc_id])
        serialized = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        counts = {
            name[2:]: count
            for name, count in row.items()
            if name.startswith("n_") and count
        }
        assert counts == Counter(span[0] for span in spans)
        assert set(serialized) <= set(row["spans"].split(",")) and bool(
            row["spans"]
        ) == bool(spans)


def test_quality_verdicts(run, texts):
    actual = run(jobs.quality_verdicts)
    for doc_id, row in actual.items():
        assert plain.quality_counts(texts[doc_id]).items() <= row.items()
    labels = read_input_table("labels").to_pylist()
    labels = [row for row in labels if actual[row["doc_id"]]["n_words"] >= 20]
    assert (
        np.mean([actual[row["doc_id"]]["kept"] == row["quality"] for row in labels])
        >= 0.98
    )


@pytest.mark.parametrize(
    "job, label, least_area, least_accuracy",
    [
        (jobs.toxicity_scores, "toxic", 0.97, 0.97),
        (jobs.quality_scores, "quality", 0.995, 0.99),
    ],
)
def test_held_out_accuracy(spark, job, label, least_area, least_accuracy):
    actual = index_by_key(job(spark, data_dir("sf0.1")), "doc_id")
    assert all(row["held_out"] == is_held_out(doc_id) for doc_id, row in actual.items())
    labels = read_input_table("labels", "sf0.1").to_pylist()
    labels = [row for row in labels if is_held_out(row["doc_id"])]
    class_scores = [
        [actual[r["doc_id"]]["score"] for r in labels if r[label] == y] for y in (1, 0)
    ]
    assert (np.subtract.outer(*class_scores) > 0).mean() >= least_area
    is_correct = [actual[row["doc_id"]]["predicted"] == row[label] for row in labels]
    assert np.mean(is_correct) >= least_accuracy


@pytest.mark.parametrize("job", [jobs.toxicity_scores, jobs.quality_scores])
def test_held_out_labels_do_not_affect_scores(spark, run, tmp_path, job):
    labels = read_input_table("labels")
    flipped = [
        row
        | {
            name: 1 - row[name]
            for name in ("toxic", "quality")
            if is_held_out(row["doc_id"])
        }
        for row in labels.to_pylist()
    ]
    add_parquet_file(
        tmp_path, "documents", read_input_table("documents").select(["doc_id", "text"])
    )
    input_dir = add_parquet_file(
        tmp_path, "labels", pa.Table.from_pylist(flipped, labels.schema)
    )
    baseline = {doc_id: row["score"] for doc_id, row in run(job).items()}
    assert dict(
        job(spark, input_dir).select("doc_id", "score").collect()
    ) == pytest.approx(baseline)


def test_source_mix(run, texts):
    actual, sizes = run(jobs.source_mix), Counter()
    for doc_id, row in actual.items():
        assert row["size"] == len(plain.words(texts[doc_id]))
        sizes[row["source"]] += row["size"]
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted(sizes))}
    targets = {row["source"]: row["target"] for row in actual.values()}
    assert targets == pytest.approx(plain.compute_mix_targets(sizes, weights))


def test_duplicate_groups(run, texts):
    actual = run(jobs.duplicate_groups)
    groups = {
        doc_id: (row["n_shingles"], row["component_id"])
        for doc_id, row in actual.items()
    }
    assert groups == plain.duplicate_groups(list(texts.items()))
    sql_rows = (
        connect_duckdb(data_dir("sf0.01"))
        .sql(get_sql_statement("duplicate_groups"))
        .fetchall()
    )
    assert groups == {row[0]: row[1:] for row in sql_rows}


def test_deduplicated_lines(run, texts):
    actual = {
        doc_id: row["removed_lines"]
        for doc_id, row in run(jobs.deduplicated_lines).items()
    }
    assert actual == plain.removed_lines(list(texts.items()))


def test_pipeline_applies_stages_in_order(results, run, texts):
    items = read_input_table("benchmark")["text"].to_pylist()
    contaminated_ids = {
        doc_id
        for doc_id, row in run(jobs.benchmark_leaks).items()
        if row["contaminated"]
    }
    assert contaminated_ids == {
        key for key, text in texts.items() if any(item in text for item in items)
    }
    quality_docs = [
        (key, texts[key])
        for key, row in run(jobs.quality_verdicts).items()
        if row["kept"]
    ]
    clean_ids = {
        first_id for _, first_id in plain.duplicate_groups(quality_docs).values()
    } - contaminated_ids
    input_rows = {
        row["doc_id"]: row for row in read_input_table("documents").to_pylist()
    }
    sizes = defaultdict(list)
    sampled_words = Counter()
    slots_by_shard = defaultdict(list)
    for doc_id in clean_ids:
        sizes[input_rows[doc_id]["source"]].append(len(plain.words(texts[doc_id])))
    for row in records(results[corpus_pipeline.run].result()):
        slots_by_shard[row.pop("shard")].append(row.pop("slot"))
        assert row["doc_id"] in clean_ids and row == input_rows[row["doc_id"]]
        sampled_words[row["source"]] += len(plain.words(row["text"]))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted(sizes))}
    targets = plain.compute_mix_targets(
        {source: sum(doc_sizes) for source, doc_sizes in sizes.items()}, weights
    )
    assert all(
        abs(sampled_words[source] - targets[source]) < max(sizes[source])
        for source in sizes
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
