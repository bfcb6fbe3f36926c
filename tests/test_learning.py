"""Test classifier accuracy on held-out data and geometric properties of clusters and embeddings."""

import hashlib
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tablelore.operators.learning import (
    build_cell_examples,
    build_description_examples,
    predict,
)
from tablelore.operators.text_space import TextSpace
from tablelore.plans import learning
from tablelore.plans.inputs import read_warehouse
from tablelore.sources.tables import Tables
from tablelore.vocabulary import SEMANTIC_TYPES
from tests.support import (
    add_parquet_file,
    write_warehouse_tables,
    timestamp_at,
    data_dir,
    make_dataframe,
    read_input_table,
    index_by_key,
    records,
    run_reference_sql,
    unit_vectors,
)


def expected_split(is_labelled, table):
    is_held_out = hashlib.md5(str(table or "").encode()).hexdigest()[0] in "012"
    return "unlabelled" if not is_labelled else "test" if is_held_out else "train"


def read_evaluation(spark, out_dir):
    return Tables(spark, str(out_dir))["evaluation"].first()


def test_predicts_semantic_types_from_descriptions(spark, tmp_path):
    actual = index_by_key(
        learning.learn_semantic_type(spark, data_dir("sf0.01"), str(tmp_path)),
        "object_id",
    )
    stored = read_input_table("stored_columns")
    is_correct = []
    rows = stored.to_pylist()
    for row in rows:
        prediction = actual[row["object_id"]]
        assert prediction["data_split"] == expected_split(
            row["semantic_type"] in SEMANTIC_TYPES, row["parent_table"]
        )
        assert (
            prediction["predicted_type"] in SEMANTIC_TYPES
            and 0 <= prediction["confidence"] <= 1
        )
        if prediction["data_split"] == "test":
            is_correct.append(prediction["predicted_type"] == row["semantic_type"])
            row["semantic_type"] = SEMANTIC_TYPES[0]
    assert len(is_correct) >= 100 and np.mean(is_correct) >= 0.75
    assert read_evaluation(spark, tmp_path).accuracy == pytest.approx(
        np.mean(is_correct)
    )
    assert 8 < read_evaluation(spark, tmp_path).passes < 1000

    predicted_types = {key: row["predicted_type"] for key, row in actual.items()}
    relabelled_dir = add_parquet_file(
        tmp_path / "swapped",
        "stored_columns",
        pa.Table.from_pylist(rows, stored.schema),
    )
    retrained_df = learning.learn_semantic_type(spark, relabelled_dir).select(
        "object_id", "predicted_type"
    )
    assert dict(retrained_df.collect()) == predicted_types
    saved_model = learning.load_model(spark, str(tmp_path))
    reloaded_df = predict(
        saved_model,
        build_description_examples(Tables(spark, relabelled_dir)["stored_columns"]),
    )
    assert (
        dict(reloaded_df.select("object_id", "predicted").collect()) == predicted_types
    )


@pytest.mark.parametrize(
    "label, guess",
    [("general", (None, None)), ("workflow_status", ("workflow_status", 1.0))],
)
def test_training_with_zero_or_one_class(spark, tmp_path, label, guess):
    rows = [
        {"object_id": 1, "created_at": timestamp_at(0), "semantic_type": label},
        (2, timestamp_at(0)),
    ]
    source = add_parquet_file(tmp_path, "stored_columns", rows)
    actual = learning.learn_semantic_type(spark, source).collect()
    assert [(row.predicted_type, row.confidence) for row in actual] == [guess] * 2


def test_predicts_semantic_types_from_cell_values(spark):
    stored = read_input_table("stored_columns", "sf0.1").sort_by(
        [("created_at", "ascending"), ("object_id", "ascending")]
    )
    labels = {
        (row["parent_table"], row["column_name"]): row["semantic_type"]
        for row in stored.to_pylist()
    }
    catalog = read_input_table("schema_columns", "sf0.1").to_pylist()
    table_names = {
        row["table_id"]: "{table_schema}.{table_name}".format(**row) for row in catalog
    }
    is_correct = []
    for row in records(
        learning.learn_semantic_type_from_values(spark, data_dir("sf0.1"))
    ):
        label = labels.get((table_names[row["table_id"]], row["column_name"]))
        assert row["data_split"] == expected_split(
            label in SEMANTIC_TYPES, table_names[row["table_id"]]
        )
        is_correct += (
            [row["predicted_type"] == label] if row["data_split"] == "test" else []
        )
    assert len(is_correct) >= 500 and np.mean(is_correct) >= 0.65


def test_rare_feature_is_weighted_by_relative_frequency(spark, tmp_path):
    folder = write_warehouse_tables(
        tmp_path, {"db.t": (["c"], [["-"]] * 400 + [["?"]])}
    )
    examples_df = build_cell_examples(
        *read_warehouse(spark, folder), make_dataframe(spark, "stored_columns", [])
    )
    assert sorted(examples_df.first().features.values) == [0.05, 1.0]


def test_approval_classifier_meets_auc_threshold(spark, tmp_path):
    probabilities = defaultdict(list)
    for row in records(
        learning.predict_approval(spark, data_dir("sf0.1"), str(tmp_path))
    ):
        assert row["data_split"] == expected_split(
            row["approved"] is not None, row["table_id"]
        )
        probabilities[row["data_split"], row["approved"]].append(
            row["approval_probability"]
        )
    margins = np.subtract.outer(
        probabilities["test", True], probabilities["test", False]
    )
    auc = (np.sign(margins).mean() + 1) / 2
    assert auc >= 0.75
    assert read_evaluation(spark, tmp_path).area_under_roc == pytest.approx(auc)


def test_clusters_are_compact_and_converged(spark, tmp_path):
    vectors = unit_vectors(
        read_input_table("stored_columns", "sf0.1").to_pylist(), "object_id"
    )
    actual = index_by_key(
        learning.cluster_columns(spark, data_dir("sf0.1"), str(tmp_path)), "object_id"
    )
    assert actual.keys() == vectors.keys()
    points = np.array([vectors[key] for key in actual])
    cluster_ids, distances = (
        np.array([row[c] for row in actual.values()])
        for c in ("cluster_no", "distance")
    )
    min_distances = np.full(len(points), np.inf)
    for cluster_id, cluster in index_by_key(
        Tables(spark, str(tmp_path))["clusters"], "cluster_no"
    ).items():
        is_member = cluster_ids == cluster_id
        centroid_distances = np.linalg.norm(points - cluster["centre"], axis=1)
        assert 0 <= cluster_id < 50 and cluster["size"] == is_member.sum()
        assert np.allclose(cluster["centre"], points[is_member].mean(axis=0))
        assert np.allclose(distances[is_member], centroid_distances[is_member])
        min_distances = np.minimum(min_distances, centroid_distances)
    assert np.mean(distances <= min_distances + 1e-6) >= 0.95
    assert np.sum(distances**2) <= 0.5 * np.sum((points - points.mean(axis=0)) ** 2)


def test_fewer_vectors_than_clusters(spark, tmp_path):
    vectors = [[1.0] * 64, [2.0] * 64, [-1.0] * 64, [0.0] * 64, None]
    rows = [
        {"object_id": n, "created_at": timestamp_at(0), "embedding": v}
        for n, v in enumerate(vectors)
    ]
    actual = index_by_key(
        learning.cluster_columns(
            spark, add_parquet_file(tmp_path, "stored_columns", rows)
        ),
        "object_id",
    )
    assert actual[0]["cluster_no"] == actual[1]["cluster_no"] != actual[2]["cluster_no"]
    assert [row["distance"] for row in actual.values()] == [0, 0, 0]


def test_text_embeddings_preserve_similarity_and_support_search(spark, tmp_path):
    out_dir = str(tmp_path / "out")
    actual = index_by_key(
        learning.embed_descriptions(spark, data_dir("sf0.01"), out_dir),
        "collection",
        "object_id",
    )
    stored = read_input_table("stored_columns").to_pylist()
    vectors_by_name = defaultdict(list)
    assert len(actual) == len(stored) + len(read_input_table("stored_datasets"))
    for row in stored:
        if vector := actual["Column", row["object_id"]]["text_vector"]:
            assert len(vector) == 64 and np.linalg.norm(vector) == pytest.approx(
                1, abs=1e-4
            )
            vectors_by_name[row["business_name"]].append(vector)

    def mean_cosine_similarity(groups):
        pair_count = sum(len(group) * (len(group) - 1) for group in groups)
        return (
            sum(np.sum(np.sum(group, axis=0) ** 2) - len(group) for group in groups)
            / pair_count
        )

    same_name_similarity = mean_cosine_similarity(
        [group for name, group in vectors_by_name.items() if name]
    )
    assert (
        same_name_similarity
        - mean_cosine_similarity([sum(vectors_by_name.values(), [])])
        >= 0.2
    )

    queries = ["phone number to call", "unheard-ofword", None]
    requests = [
        (n, timestamp_at(0), "column_similarity", query)
        for n, query in enumerate(queries)
    ]
    add_parquet_file(tmp_path, "search_requests", requests)
    source = add_parquet_file(
        tmp_path, "stored_columns", read_input_table("stored_columns")
    )
    matches = records(learning.search_by_text(spark, source, out_dir))
    assert [match["request_id"] for match in matches] == [0] * 8
    assert all("phone" in str(match).lower() for match in matches)


def test_text_embeddings_on_small_corpus(spark, tmp_path):
    texts = ["Crew SIZE", "crew size", "x", "é—", None]
    rows = [
        {"object_id": n, "created_at": timestamp_at(0), "description": text}
        for n, text in enumerate(texts)
    ]
    actual = index_by_key(
        learning.embed_descriptions(
            spark, add_parquet_file(tmp_path, "stored_columns", rows)
        ),
        "object_id",
    )
    vectors = [actual[n]["text_vector"] for n in range(5)]
    assert vectors[0] == vectors[1] != vectors[2] and vectors[3:] == [None, None]
    assert np.linalg.norm(vectors[:3], axis=1) == pytest.approx(1, abs=1e-4)


def test_text_search_is_consistent_with_stored_embeddings(spark):
    expected_names = defaultdict(set)
    for match in run_reference_sql(data_dir("sf0.01"), "column_similarity"):
        expected_names[match["request_id"]].add(match["business_name"])
    matches = records(learning.search_by_text(spark, data_dir("sf0.01")))
    matches = [
        m
        for m in matches
        if m["column_name"] is not None and m["request_id"] in expected_names
    ]
    assert len({match["request_id"] for match in matches}) >= 0.7 * len(expected_names)
    assert (
        np.mean(
            [
                match["business_name"] in expected_names[match["request_id"]]
                for match in matches
            ]
        )
        >= 0.7
    )


def test_fitting_and_embedding_long_texts_stays_within_memory_limit(spark, monkeypatch):
    texts_df = spark.range(500, numPartitions=1).selectExpr(
        "id", "sequence(int(id % 100), int(id % 100) + 999) AS words"
    )
    original_map_in_arrow = type(texts_df).mapInArrow

    def map_with_memory_limit(df, func, schema):
        def enforce_memory_limit(batches):
            tracemalloc.start()
            yield from func(batches)
            _, peak_bytes = tracemalloc.get_traced_memory()
            tracemalloc.stop()
            if peak_bytes > 100_000_000:
                raise MemoryError(f"A task took {peak_bytes} bytes")

        return original_map_in_arrow(df, enforce_memory_limit, schema)

    monkeypatch.setattr(type(texts_df), "mapInArrow", map_with_memory_limit)
    actual = index_by_key(TextSpace.fit(texts_df).embed(texts_df), "id")
    vectors = np.array([actual[n]["text_vector"] for n in range(500)])
    assert np.allclose(np.linalg.norm(vectors, axis=1), 1)
    assert (vectors[100:] == vectors[:-100]).all()
