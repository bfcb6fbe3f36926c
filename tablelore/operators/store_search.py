"""Answering search requests from the description store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelore.functions import guidance, json_text
from tablelore.functions.lists import array_or_empty
from tablelore.functions.text import or_empty
from tablelore.operators.joins import broadcast_or_salted_join, union_all
from tablelore.operators.vector_search import find_exact_neighbours, prepare_vectors

COLUMN_SEARCH = "column_similarity"
DATASET_SEARCH = "dataset_context"
FULL_SEARCH = "pattern_discovery"

# How many matches a search returns, and the similarity that they must exceed.
COLUMN_MATCHES, COLUMN_THRESHOLD = 8, 0.6
DATASET_MATCHES, DATASET_THRESHOLD = 5, 0.5


def column_text() -> Column:
    """The searchable text of a stored column."""
    return F.concat_ws(" ", "description", "business_name", "semantic_type")


def dataset_text() -> Column:
    """The searchable text of a stored dataset."""
    return F.concat_ws(" ", "description", "answerable_questions")


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Every request once. One whose type names no single collection searches both."""
    asked = F.col("search_type")
    search_type = F.when(asked.isin(COLUMN_SEARCH, DATASET_SEARCH), asked).otherwise(
        FULL_SEARCH
    )
    return requests.dropDuplicates(["request_id"]).withColumn(
        "search_type", search_type
    )


def neighbours_to_matches(neighbours: DataFrame) -> DataFrame:
    """Nearest neighbours as the matches of requests, with a score of 3 places."""
    return neighbours.select(
        F.col("query_id").alias("request_id"),
        "match_rank",
        F.col("member_id").alias("object_id"),
        F.round("similarity", 3).alias("similarity_score"),
    )


def _find_matches(
    requests: DataFrame,
    objects: DataFrame,
    limit: int,
    threshold: float,
    details: list[Column],
) -> DataFrame:
    queries = prepare_vectors(requests, "request_id", "query")
    members = prepare_vectors(objects, "object_id", "member")
    matches = neighbours_to_matches(
        find_exact_neighbours(queries, members, limit, threshold)
    )
    return broadcast_or_salted_join(
        objects, matches, ["object_id"], "object_id"
    ).select(*matches.columns, *details)


def _texts(*names: str) -> list[Column]:
    return [or_empty(name).alias(name) for name in names]


def column_matches(
    requests: DataFrame,
    columns: DataFrame,
    limit: int = COLUMN_MATCHES,
    threshold: float = COLUMN_THRESHOLD,
) -> DataFrame:
    """The stored columns nearest to each of the distinct requests that searches columns."""
    details = [
        *_texts(
            "column_name", "business_name", "description", "semantic_type", "data_type"
        ),
        or_empty("sql_usage_pattern").alias("sql_pattern"),
        array_or_empty("sample_values").alias("sample_values"),
    ]
    asking = requests.filter(F.col("search_type") != DATASET_SEARCH)
    return _find_matches(asking, columns, limit, threshold, details)


def find_dataset_matches(
    requests: DataFrame,
    datasets: DataFrame,
    limit: int = DATASET_MATCHES,
    threshold: float = DATASET_THRESHOLD,
) -> DataFrame:
    """The stored datasets nearest to each of the distinct requests that searches datasets."""
    questions = json_text.as_string_array(
        json_text.parse_strict_json(F.col("answerable_questions"))
    )
    details = [
        *_texts("table_name", "description", "data_owner", "source_system"),
        array_or_empty(questions).alias("answerable_questions"),
    ]
    asking = requests.filter(F.col("search_type") != COLUMN_SEARCH)
    return _find_matches(asking, datasets, limit, threshold, details)


def union_matches(of_columns: DataFrame, of_datasets: DataFrame) -> DataFrame:
    """The matches from both collections in one list, told apart by ``pattern_type``."""
    kinds = {COLUMN_SEARCH: of_columns, DATASET_SEARCH: of_datasets}
    return union_all(
        found.withColumn("pattern_type", F.lit(kind)) for kind, found in kinds.items()
    )


def _collect_matches(matches: DataFrame, name: str) -> DataFrame:
    best_first = F.sort_array(
        F.collect_list(F.struct(*matches.drop("request_id").columns))
    )
    return matches.groupBy("request_id").agg(best_first.alias(name))


def build_answers(
    requests: DataFrame, columns: DataFrame, datasets: DataFrame
) -> DataFrame:
    """One nested answer per distinct request: its matches, their strength, advice and insights."""
    is_cold = columns.isEmpty() and datasets.isEmpty()
    found = {
        "column_matches": column_matches(requests, columns),
        "dataset_matches": find_dataset_matches(requests, datasets),
    }
    answered = requests.select("request_id", "search_type", "search_context")
    for name, matches in found.items():
        answered = answered.join(_collect_matches(matches, name), "request_id", "left")
        answered = answered.withColumn(name, array_or_empty(name))
    of_columns, of_datasets = map(F.col, found)
    count = F.size(of_columns) + F.size(of_datasets)
    searches_both = F.col("search_type") == FULL_SEARCH
    return answered.withColumns(
        {
            "status": F.lit("cold_start" if is_cold else "patterns_found"),
            "pattern_count": count,
            "strength": guidance.evidence_strength(count),
            "guidance": guidance.consistency_guidance(of_columns, of_datasets),
            "pattern_insights": F.when(
                searches_both, guidance.pattern_insights(of_columns)
            ),
        }
    )
