"""Tests that compare each similarity search strategy with a brute-force baseline."""

import random
from collections import Counter, defaultdict
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelore.cluster import get_checkpoint_dir
from tablelore.functions import guidance
from tablelore.functions.similarity import vector_cosines
from tablelore.operators import nearest
from tablelore.operators.token_search import (
    find_token_neighbours,
    prepare_token_vectors,
)
from tablelore.operators.vector_search import (
    find_approximate_neighbours,
    find_exact_neighbours,
    prepare_vectors,
)
from tablelore.plans import search, store_health
from tablelore.sources.tables import Tables
from tests.support import (
    add_parquet_file,
    make_arrow_table,
    data_dir,
    make_dataframe,
    read_input_table,
    index_by_key,
    records,
    run_reference_sql,
    unit_vectors,
)

PARAMETRIZE_JOIN_STRATEGY = pytest.mark.parametrize(
    "broadcast_bytes", [0, 1 << 30], ids=["cells", "broadcast"]
)


def brute_force_top_k(
    queries, members, k, threshold, pair_filter=lambda query, member: True
):
    ids = list(members)
    matrix = np.array(list(members.values()))
    top_k = {}
    for query_id, vector in queries.items():
        scores = (matrix @ vector).round(9)
        ranked = sorted(
            (-scores[i], ids[i]) for i in np.flatnonzero(scores > threshold)
        )
        if matches := [
            (member, -score)
            for score, member in ranked
            if pair_filter(query_id, member)
        ]:
            top_k[query_id] = matches[:k]
    return top_k


def group_by_query(matches_df):
    matches_by_query = defaultdict(list)
    for row in sorted(records(matches_df), key=lambda row: row["match_rank"]):
        matches_by_query[row["query_id"]].append((row["member_id"], row["similarity"]))
    return matches_by_query


def make_clustered_rows(seed, count):
    """Generate vectors around 12 centroids, a third of them identical, then append invalid ones."""
    centroids = np.random.default_rng(0).normal(size=(12, 64))
    rng = np.random.default_rng(seed)
    vectors = centroids[rng.integers(12, size=count)]
    vectors += rng.normal(size=(count, 64)) * rng.random((count, 1))
    vectors[::3] = centroids[0]
    invalid_vectors = [
        None,
        [0.0] * 64,
        [1.0],
        [float("nan")] * 64,
        [None] + [1.0] * 63,
    ]
    embeddings = vectors.astype(np.float32).tolist() + invalid_vectors
    return [
        {"id": -n, "embedding": v, "parent": str(n // 400)}
        for n, v in enumerate(embeddings)
    ]


def make_vectors_df(spark, rows, role, family=None):
    df = make_dataframe(spark, "id bigint, embedding array<float>, parent string", rows)
    return prepare_vectors(df, "id", role, family=family)


@PARAMETRIZE_JOIN_STRATEGY
def test_exact_vector_search(spark, broadcast_bytes):
    queries = make_clustered_rows(1, 200)
    members = make_clustered_rows(2, 1500)
    input_dfs = make_vectors_df(spark, queries, "query"), make_vectors_df(
        spark, members, "member"
    )
    matches_df = find_exact_neighbours(
        *input_dfs, 8, 0.6, broadcast_bytes, group_rows=200
    )
    expected = brute_force_top_k(
        unit_vectors(queries, "id"), unit_vectors(members, "id"), 8, 0.6
    )
    assert group_by_query(matches_df) == expected


def test_tiling_skewed_cells_preserves_results(spark):
    queries = make_clustered_rows(1, 100)
    members = make_clustered_rows(2, 300)
    input_dfs = [
        make_vectors_df(spark, rows, role).withColumn("cell", F.explode(F.lit([0, 1])))
        for rows, role in ((queries, "query"), (members, "member"))
    ]
    matches_df = nearest.search_cells(
        *input_dfs, nearest.SearchParams(vector_cosines, 5, -1.0), tile_rows=70
    )
    expected = brute_force_top_k(
        unit_vectors(queries, "id"), unit_vectors(members, "id"), 5, -1.0
    )
    assert group_by_query(matches_df) == expected


@PARAMETRIZE_JOIN_STRATEGY
@pytest.mark.parametrize("threshold", [0.25, 0.6])
def test_token_search(spark, broadcast_bytes, threshold):
    rng = random.Random(4)
    words = [f"w{n}" for n in range(200)]
    zipf_weights = [1 / rank for rank in range(1, 201)]
    texts = [
        " ".join(rng.choices(words, zipf_weights, k=rng.randrange(12)))
        for _ in range(600)
    ]
    texts += [texts[1]] * 300 + [None, "?!"]
    counts = {n: Counter(text.split()) for n, text in enumerate(texts[:-2]) if text}
    vectors = {
        n: np.array([count[word] for word in words]) for n, count in counts.items()
    }
    vectors = {n: vector / np.linalg.norm(vector) for n, vector in vectors.items()}
    df = make_dataframe(spark, "id bigint, text string", list(enumerate(texts)))
    input_dfs = [
        prepare_token_vectors(df, "id", role, F.col("text"))
        for role in ("query", "member")
    ]
    matches_df = find_token_neighbours(*input_dfs, 8, threshold, broadcast_bytes)
    assert group_by_query(matches_df) == brute_force_top_k(
        vectors, vectors, 8, threshold
    )


def compute_recall(pairs, queries, members, pair_filter=lambda query, member: True):
    ground_truth = brute_force_top_k(queries, members, 8, 0.6, pair_filter)
    hits = 0
    assert len({pair[:2] for pair in pairs}) == len(pairs)
    assert max(Counter(pair[0] for pair in pairs).values()) <= 8
    for query, member, similarity, *_ in pairs:
        assert pair_filter(query, member) and similarity > 0.6
        assert similarity == pytest.approx(queries[query] @ members[member], abs=1e-12)
        hits += similarity >= ground_truth[query][-1][1] - 1e-6
    return hits / sum(map(len, ground_truth.values()))


def test_approximate_search_reaches_90_percent_recall(spark):
    queries = unit_vectors(
        read_input_table("search_requests", "sf0.1").to_pylist(), "request_id"
    )
    members = unit_vectors(
        read_input_table("stored_columns", "sf0.1").to_pylist(), "object_id"
    )
    matches = search.column_similarity_approx(spark, data_dir("sf0.1")).collect()
    assert compute_recall(matches, queries, members) >= 0.9


def test_approximate_neighbours_exclude_same_table(spark):
    rows = read_input_table("stored_columns").to_pylist()
    tables = {row["object_id"]: row["parent_table"] for row in rows}
    vectors = unit_vectors(
        [row for row in rows if row["parent_table"] is not None], "object_id"
    )
    matches = search.column_neighbours_approx(spark, data_dir("sf0.01")).collect()
    assert (
        compute_recall(matches, vectors, vectors, lambda a, b: tables[a] != tables[b])
        >= 0.9
    )


def make_unclustered_rows():
    """Generate unclustered vectors, each with one neighbour just above the similarity threshold."""
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(800, 64))
    vectors = np.vstack([vectors, vectors + rng.normal(size=(800, 64))]).astype(
        np.float32
    )
    return [
        {"id": n, "embedding": v, "parent": str(n)}
        for n, v in enumerate(vectors.tolist())
    ]


@pytest.mark.parametrize(
    "rows",
    [make_clustered_rows(2, 1500), make_unclustered_rows()],
    ids=["copies", "scattered"],
)
def test_approximate_search_maintains_recall_across_distributions(spark, rows):
    input_dfs = [
        make_vectors_df(spark, rows, role, "parent") for role in ("query", "member")
    ]
    vectors = unit_vectors(rows, "id")
    tables = {row["id"]: row["parent"] for row in rows}
    matches = find_approximate_neighbours(*input_dfs, 8, 0.6).collect()
    assert (
        compute_recall(matches, vectors, vectors, lambda a, b: tables[a] != tables[b])
        >= 0.9
    )


def test_pattern_search_writes_answers_with_guidance_and_insights(spark, tmp_path):
    input_dir = data_dir("sf0.01")
    summary = index_by_key(
        search.pattern_search(spark, input_dir, str(tmp_path)), "request_id"
    )
    answers = index_by_key(Tables(spark, str(tmp_path))["answers"], "request_id")
    assert answers.keys() == summary.keys()
    for row in run_reference_sql(input_dir, "consistency_guidance"):
        answer = answers[row["request_id"]]
        assert answer["guidance"] == row["guidance"]
        matched_ids = [match["object_id"] for match in answer["column_matches"]]
        assert matched_ids == summary[row["request_id"]]["column_ids"]
        assert (answer["pattern_insights"] is None) == (
            answer["search_type"] != "pattern_discovery"
        )


def test_comprehensive_search_returns_column_and_dataset_matches(spark):
    input_dir = data_dir("sf0.01")
    matches = index_by_key(
        search.comprehensive_search(spark, input_dir),
        "pattern_type",
        "request_id",
        "match_rank",
    )
    jobs = {
        "column_similarity": "column_similarity",
        "dataset_context": "dataset_similarity",
    }
    for pattern_type, job in jobs.items():
        for row in run_reference_sql(input_dir, job):
            match = matches.pop((pattern_type, row["request_id"], row["match_rank"]))
            assert {name: match[name] for name in row} == row
    assert not matches


def test_missing_store_reports_cold_start(spark, tmp_path):
    base_dir = add_parquet_file(
        tmp_path, "search_requests", read_input_table("search_requests")
    )
    actual = records(search.pattern_search(spark, base_dir, base_dir))
    assert {(row["status"], row["strength"]) for row in actual} == {
        ("cold_start", "none")
    }
    assert Tables(spark, base_dir)["answers"].first().guidance == [
        guidance.NO_PATTERNS_GUIDANCE
    ]
    inventory = records(store_health.store_inventory(spark, base_dir))
    assert [(row["object_count"], row["cold_start"]) for row in inventory] == [
        (0, True)
    ] * 2


def test_query_vectors_are_deduplicated_across_families(spark, monkeypatch):
    # Family '0' holds the first 133 duplicates, far more than a shared candidate list over-fetches.
    members = make_clustered_rows(2, 1500)
    queries = [members[n % 20] | {"id": n, "parent": str(n // 20)} for n in range(2000)]
    original_search_cells = nearest.search_cells
    query_counts = []

    def search_cells_spy(df, *args, **kwargs):
        query_counts.append(df.count())
        return original_search_cells(df, *args, **kwargs)

    monkeypatch.setattr(nearest, "search_cells", search_cells_spy)
    queries_df = make_vectors_df(spark, queries, "query", "parent")
    matches_df = find_exact_neighbours(
        queries_df, make_vectors_df(spark, members, "member", "parent"), 8, 0.6, 0
    )
    vectors = unit_vectors(queries, "id"), unit_vectors(members, "id")
    assert group_by_query(matches_df) == brute_force_top_k(
        *vectors, 8, 0.6, lambda a, b: a // 20 != -b // 400
    )
    assert 0 < sum(query_counts) < 100


def test_tile_returns_only_top_k_across_all_parts():
    queries = make_clustered_rows(1, 30)[:30]
    members = make_clustered_rows(2, 400)[:400]
    query_table = make_arrow_table(
        "query_id long, features array<float>, bar double, parts array<long>",
        [(row["id"], row["embedding"], -1.0, list(range(20))) for row in queries],
    )
    member_table = make_arrow_table(
        "member_id long, features array<float>, part long",
        [(row["id"], row["embedding"], row["id"] % 20) for row in members],
    )
    actual = (
        nearest.SearchParams(vector_cosines, 5, -1.0)
        .best_pairs_by_part(query_table, member_table)
        .to_pylist()
    )
    top_k = brute_force_top_k(
        unit_vectors(queries, "id"), unit_vectors(members, "id"), 5, -1.0
    )
    expected = [(query, *match) for query in top_k for match in top_k[query]]
    assert sorted(tuple(row.values()) for row in actual) == sorted(expected)


def test_batched_search_is_exact_and_cleans_up_scratch_tables(spark):
    rows = make_unclustered_rows()
    input_dfs = [
        make_vectors_df(spark, rows, role, "id") for role in ("query", "member")
    ]
    matches_df = find_exact_neighbours(
        *input_dfs, 8, 0.25, 0, group_rows=300, wave_rows=2 * len(rows)
    )
    vectors = unit_vectors(rows, "id")
    assert group_by_query(matches_df) == brute_force_top_k(
        vectors, vectors, 8, 0.25, lambda a, b: a != b
    )
    remaining = [
        path.name for path in Path(urlparse(get_checkpoint_dir(spark)).path).iterdir()
    ]
    assert remaining and not any(name.startswith("scratch") for name in remaining)
