"""Test every operator and pipeline stage on edge-case rows and empty input."""

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablelore.llm import (
    decontamination,
    line_dedup,
    mixing,
    near_duplicates,
    personal_data,
    quality_rules,
    secret_scan,
    sharding,
)
from tablelore.llm.linear_model import with_scores
from tablelore.llm.personal_examples import generate_training_examples
from tablelore.llm.quality_classifier import train_quality_model
from tablelore.llm.toxicity import train_toxicity_model
from tests.llm.corpus import generate_words
from tests.support import add_parquet_file, make_arrow_table, make_dataframe, records

RNG = random.Random(0)
CLEAN, OTHER, ITEM, HUGE = (
    " ".join(generate_words(RNG, n_words)) for n_words in (60, 50, 20, 150_000)
)
ROWS = [
    (1, CLEAN, "a"),
    (1, CLEAN, "a"),
    (1, OTHER, None),
    (None, CLEAN, "a"),
    (None, None, None),
    (2, None, "b"),
    (3, "", "b"),
    (4, " \n\t\r\n", ""),
    (5, f"{HUGE} {ITEM}", "b"),
    (6, "7" * 200_000 + " " + "a" * 200_000 + "@" + "b." * 50_000, "b"),
    (-(2**63), "\0 😀 İ ß ", "é"),
]
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """row document digest node size lot draw rate extra place votes words lines spans score
    shard slot kept n_words component_id leaks copies removed_lines proposed label _range a.b
    """.split()
BENCHMARK = [(1, ITEM), (1, ITEM), (None, "zzz yyy"), (2, None), (3, ""), (4, "?!")]


def table(spark, rows):
    docs = make_dataframe(spark, "doc_id bigint, text string, source string", rows)
    return docs.select(
        "*", *[F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def train_and_score(docs, train_fn):
    label_rows = [(1, 1), (1, 0), (2, 1), (3, None), (5, 0), (None, 1), (4, 7), (99, 0)]
    labels_df = make_dataframe(docs.sparkSession, "doc_id bigint, mark int", label_rows)
    return with_scores(docs, train_fn(docs, labels_df, "mark"))


def with_secrets(docs):
    model = secret_scan.train_randomness_model(
        secret_scan.generate_training_tokens(docs)
    )
    return secret_scan.find_secrets(docs, model)


def with_personal_data(docs):
    model = personal_data.train_span_model(
        generate_training_examples(docs, examples=200), trees=2
    )
    return personal_data.find_personal_data(docs, model)


def with_leaks(docs):
    benchmark_df = make_dataframe(
        docs.sparkSession, "item_id bigint, text string", BENCHMARK
    )
    return decontamination.flag_contamination(docs, benchmark_df)


# Each operator, paired with its expected output for null text.
OPERATORS = {
    "sharding": (
        lambda docs: sharding.assign_shards(docs, sharding.build_shard_tree(1)),
        {"shard": 0},
    ),
    "personal data": (with_personal_data, {"spans": []}),
    "quality rules": (
        lambda docs: quality_rules.classify_quality(
            quality_rules.with_quality_signals(docs)
        ),
        {"n_words": 0, "kept": False},
    ),
    "toxicity": (lambda docs: train_and_score(docs, train_toxicity_model), {}),
    "mixing": (lambda docs: mixing.plan_mix(docs, [2, 1]), {"size": 0, "copies": 0}),
    "secrets": (with_secrets, {"spans": []}),
    "quality": (lambda docs: train_and_score(docs, train_quality_model), {}),
    "near duplicates": (near_duplicates.near_duplicate_groups, {"component_id": 2}),
    "lines": (line_dedup.drop_similar_lines, {"removed_lines": [], "text": None}),
    "decontamination": (with_leaks, {"leaks": []}),
}
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run all operators and stages concurrently on the edge-case, empty and null inputs."""
    benchmark = make_arrow_table("item_id bigint, text string", BENCHMARK)
    input_dir = add_parquet_file(
        tmp_path_factory.mktemp("corpus"), "benchmark", benchmark
    )

    def run_and_collect(fn, *args):
        return records(fn(*args))

    with ThreadPoolExecutor(4) as pool:
        futures = {}
        untyped_nulls = dict.fromkeys(["doc_id", "text", "source"], F.lit(None))
        tables = {"odd": table(spark, ROWS), "empty": table(spark, [])}
        tables["nulls"] = table(spark, ROWS[:2]).withColumns(untyped_nulls)
        for scenario, docs in tables.items():
            for name, (operator, _) in OPERATORS.items():
                futures[name, scenario] = pool.submit(run_and_collect, operator, docs)
            for stage in STAGES.values():
                futures[stage, scenario] = pool.submit(
                    run_and_collect, stage, spark, docs, input_dir
                )
    return futures


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_input_rows_and_columns(results, name):
    actual = results[name, "odd"].result()
    expected_for_null = OPERATORS[name][1]
    assert Counter((row["doc_id"], row["source"]) for row in actual) == Counter(
        r[::2] for r in ROWS
    )
    (null_text_row,) = [row for row in actual if row["doc_id"] == 2]
    assert {
        column: null_text_row[column] for column in expected_for_null
    } == expected_for_null
    overwritten = {
        column
        for row in actual
        for column in CONFLICTING_COLUMN_NAMES
        if row[column] != "mine"
    }
    assert overwritten and overwritten <= {*expected_for_null, "score", "slot"}
    assert all(0 <= row["score"] <= 1 for row in actual if "score" in overwritten)
    assert results[name, "empty"].result() == []
    assert len(results[name, "nulls"].result()) == 2


@pytest.mark.parametrize(
    "name, ids",
    [
        ("quality_rules", [1, 1, 1, None, 5]),
        ("near_duplicates", [1, 1, None, 2, 3, 4, 5, 6, -(2**63)]),
        ("decontamination", [row[0] for row in ROWS if row[0] != 5]),
        ("mixing", None),
        ("sharding", [row[0] for row in ROWS]),
    ],
)
def test_stage_leaves_retained_rows_unchanged(results, name, ids):
    actual = results[STAGES[name], "odd"].result()
    id_counts = Counter(row["doc_id"] for row in actual)
    assert (
        id_counts == Counter(ids)
        if ids
        else (id_counts[1], id_counts[2], id_counts[3]) == (9, 0, 0)
    )
    passthrough_columns = [
        column
        for column in CONFLICTING_COLUMN_NAMES
        if name != "sharding" or column not in ("shard", "slot")
    ]
    for row in actual:
        assert set(row) == {"doc_id", "text", "source", *CONFLICTING_COLUMN_NAMES}
        assert (row["doc_id"], row["text"], row["source"]) in ROWS
        assert {row[column] for column in passthrough_columns} == {"mine"}
    assert results[STAGES[name], "empty"].result() == []
    drops_nulls = name in ("quality_rules", "mixing")
    assert len(results[STAGES[name], "nulls"].result()) == (0 if drops_nulls else 2)


def test_duplicate_and_null_ids_behave_as_documented(results):
    def get_values_for_text(name, column, text):
        rows = results[name, "odd"].result()
        return [row[column] for row in rows if row["text"] == text]

    assert get_values_for_text("near duplicates", "component_id", CLEAN) == [1, 1, 1]
    assert get_values_for_text("lines", "doc_id", CLEAN) == [None]
    assert len(set(get_values_for_text("quality", "score", CLEAN))) == 1
    slots = [row["slot"] for row in results["sharding", "odd"].result()]
    assert sorted(slots) == list(range(len(ROWS)))
