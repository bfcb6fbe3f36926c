"""Jobs that answer search requests using the description store and warehouse values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelore.cluster import checkpoint_to_shared_dir
from tablelore.operators import store_search, term_lookup
from tablelore.operators.store_search import COLUMN_MATCHES, COLUMN_THRESHOLD
from tablelore.operators.token_search import (
    find_token_neighbours,
    prepare_token_vectors,
)
from tablelore.operators.vector_search import (
    find_approximate_neighbours,
    find_exact_neighbours,
    prepare_vectors,
)
from tablelore.plans.inputs import read_enriched_values
from tablelore.sources.output import OutputFolder
from tablelore.sources.tables import Tables


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint_to_shared_dir(
        store_search.deduplicate_requests(Tables(spark, data_dir)["search_requests"])
    )


def _read_stored_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).or_empty("stored_columns")


def _read_stored_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).or_empty("stored_datasets")


def _answer_requests(
    spark: SparkSession, data_dir: str, only_type: str | None = None
) -> DataFrame:
    requests = _read_requests(spark, data_dir)
    if only_type is not None:
        requests = requests.filter(F.col("search_type") == only_type)
    return store_search.build_answers(
        requests,
        _read_stored_columns(spark, data_dir),
        _read_stored_datasets(spark, data_dir),
    )


def pattern_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Search the collections selected by each request's search type. Writes ``answers`` as JSON.

    Each written answer contains the matches, consistency guidance and, when both collections are
    searched, pattern insights. A missing or empty store is treated as a cold start.
    """
    answers = checkpoint_to_shared_dir(_answer_requests(spark, data_dir))
    OutputFolder.open(spark, out_dir).upsert("answers", answers, ["request_id"], "json")
    return answers.select(
        "request_id",
        "search_type",
        "status",
        F.col("column_matches.object_id").alias("column_ids"),
        F.col("dataset_matches.object_id").alias("dataset_ids"),
        "pattern_count",
        "strength",
    )


def column_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stored columns most similar to each request using exact search."""
    return store_search.column_matches(
        _read_requests(spark, data_dir), _read_stored_columns(spark, data_dir)
    )


def dataset_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stored datasets most similar to each request, with their answerable questions."""
    return store_search.find_dataset_matches(
        _read_requests(spark, data_dir), _read_stored_datasets(spark, data_dir)
    )


def comprehensive_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of column and dataset matches for each request, with all fields."""
    requests = _read_requests(spark, data_dir)
    return store_search.union_matches(
        store_search.column_matches(requests, _read_stored_columns(spark, data_dir)),
        store_search.find_dataset_matches(
            requests, _read_stored_datasets(spark, data_dir)
        ),
    )


def pattern_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize business names, semantic types and naming style in each full search's matches."""
    answers = _answer_requests(spark, data_dir, store_search.FULL_SEARCH)
    pattern_count = F.col("pattern_count").alias("total_patterns_found")
    return answers.select("request_id", pattern_count, "pattern_insights.*")


def consistency_guidance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return guidance per request on keeping a new description consistent with stored ones."""
    return _answer_requests(spark, data_dir).select("request_id", "guidance")


def token_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each request's nearest stored columns by token similarity, without embeddings."""
    requests = _read_requests(spark, data_dir)
    stored_columns = _read_stored_columns(spark, data_dir)
    queries = prepare_token_vectors(
        requests, "request_id", "query", F.col("search_context")
    )
    corpus = prepare_token_vectors(
        stored_columns, "object_id", "member", store_search.column_text()
    )
    neighbours = find_token_neighbours(
        queries, corpus, COLUMN_MATCHES, COLUMN_THRESHOLD
    )
    return store_search.neighbours_to_matches(neighbours)


def column_similarity_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each request's approximate nearest stored columns. Scales to very large stores."""
    queries = prepare_vectors(_read_requests(spark, data_dir), "request_id", "query")
    corpus = prepare_vectors(
        Tables(spark, data_dir)["stored_columns"], "object_id", "member"
    )
    return find_approximate_neighbours(
        queries, corpus, COLUMN_MATCHES, COLUMN_THRESHOLD
    ).selectExpr(
        "query_id AS request_id", "member_id AS object_id", "similarity", "match_rank"
    )


def column_neighbours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stored column's approximate nearest neighbours in other tables."""
    stored_columns = Tables(spark, data_dir)["stored_columns"]
    queries = prepare_vectors(
        stored_columns, "object_id", "query", family="parent_table"
    )
    corpus = prepare_vectors(
        stored_columns, "object_id", "member", family="parent_table"
    )
    return find_approximate_neighbours(
        queries, corpus, COLUMN_MATCHES, COLUMN_THRESHOLD
    ).selectExpr("query_id AS object_id", "member_id AS neighbour_id", "similarity")


def vector_topk(
    spark: SparkSession,
    data_dir: str,
    table: str = "embeddings",
    id_column: str = "vec_id",
    limit: int = COLUMN_MATCHES,
    threshold: float = 0.25,
) -> DataFrame:
    """Find each row's exact top-k neighbours by ``embedding``, excluding self-matches."""
    embeddings = Tables(spark, data_dir)[table]
    join_inputs = [
        prepare_vectors(embeddings, id_column, role, family=id_column)
        for role in ("query", "member")
    ]
    neighbours = find_exact_neighbours(*join_inputs, limit, threshold)
    return neighbours.withColumnsRenamed(
        {"query_id": id_column, "member_id": "neighbour_id"}
    )


def value_term_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each request's terms to candidate filter columns and values in the warehouse."""
    term_index = checkpoint_to_shared_dir(
        term_lookup.build_term_index(read_enriched_values(spark, data_dir))
    )
    return term_lookup.find_mentioned_terms(_read_requests(spark, data_dir), term_index)
