"""Table pattern reports: business areas and similar columns in the description store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelore.functions import grading
from tablelore.functions.lists import (
    collection_literal,
    array_or_empty,
    collect_sorted_list,
)
from tablelore.functions.text import or_empty
from tablelore.operators.authoring import DESCRIPTION_TEMPLATES, get_template_part
from tablelore.operators.cells import COLUMN_KEY
from tablelore.operators.joins import lookup_join
from tablelore.operators.store_search import (
    COLUMN_MATCHES,
    COLUMN_THRESHOLD,
    neighbours_to_matches,
)
from tablelore.operators.vector_search import find_exact_neighbours, prepare_vectors
from tablelore.vocabulary import GENERAL_TYPE


def search_text() -> tuple[Column, Column]:
    """Return the query text and its title for a column from ``describe_columns_by_rules``."""
    specific_type = F.when(
        F.col("semantic_type") != GENERAL_TYPE, F.col("semantic_type")
    )
    text = F.concat_ws(" ", "business_name", "column_comment", specific_type)
    return text, F.col("business_name")


def find_similar_columns(
    query_df: DataFrame, stored_df: DataFrame, limit: int = COLUMN_MATCHES
) -> DataFrame:
    """Find each catalog column's nearest stored columns in other tables, with their descriptions.

    Both inputs must have a ``parent_table`` and an ``embedding`` from the same vector space.
    """
    query_df = query_df.withColumn("request_id", F.xxhash64(*COLUMN_KEY))
    stored_df = stored_df.withColumn("parent_table", or_empty("parent_table"))
    queries = prepare_vectors(query_df, "request_id", "query", family="parent_table")
    candidates = prepare_vectors(
        stored_df, "object_id", "member", family="parent_table"
    )
    matches = neighbours_to_matches(
        find_exact_neighbours(queries, candidates, limit, COLUMN_THRESHOLD)
    )
    matches = query_df.select("request_id", *COLUMN_KEY).join(matches, "request_id")
    details = stored_df.select(
        "object_id",
        "parent_table",
        "column_name",
        "business_name",
        "semantic_type",
        "description",
    )
    return lookup_join(matches.drop("request_id"), details, ["object_id"], "inner")


def _business_areas() -> Column:
    def build_area(name: Column) -> Column:
        columns = F.filter(
            "column_details", lambda column: column["semantic_type"] == name
        )
        return F.struct(
            name.alias("semantic_type"), columns["column_name"].alias("column_names")
        )

    semantic_types = F.array_intersect(
        collection_literal(sorted(DESCRIPTION_TEMPLATES)),
        "column_details.semantic_type",
    )
    return F.transform(semantic_types, build_area)


def _insight(area: Column) -> Column:
    label = F.initcap(F.replace(area["semantic_type"], F.lit("_"), F.lit(" ")))
    return F.format_string(
        "%s columns: %s.", label, F.array_join(area["column_names"], ", ")
    )


def _supported_analysis(area: Column) -> Column:
    purpose = get_template_part(area["semantic_type"], "purpose")
    return F.format_string("With %s, %s.", area["column_names"][0], purpose)


def _with_similar_patterns(details: Column) -> Column:
    column_matches = F.try_element_at("similar", details["ordinal_position"])
    return details.withField("similar_patterns", array_or_empty(column_matches))


def pattern_reports(
    described: DataFrame, matches: DataFrame, sample: DataFrame
) -> DataFrame:
    """Build one nested report per table.

    Combines ``describe_columns_by_rules`` and ``find_similar_columns`` output with a row sample.
    """
    match = F.struct(*matches.drop(*COLUMN_KEY, "match_rank").columns)
    # Match descriptions make up most of a report, so partition by table to shuffle them only once.
    matches_by_table = (
        matches.filter("ordinal_position IS NOT NULL")
        .repartition("table_id")
        .groupBy(*COLUMN_KEY)
        .agg(
            F.struct(
                "ordinal_position", collect_sorted_list(match, ["match_rank"])
            ).alias("entry")
        )
        .groupBy("table_id")
        .agg(F.map_from_entries(F.collect_list("entry")).alias("similar"))
    )
    business_pattern = grading.business_pattern(
        F.col("distinct_count"), F.col("cardinality_ratio")
    )
    statistics = F.struct(
        "total_rows", "distinct_count", "null_percentage", "cardinality_ratio"
    )
    details = F.struct(
        "ordinal_position",
        "column_name",
        "data_type",
        "semantic_type",
        "sample_values",
        statistics.alias("statistics"),
        business_pattern.alias("business_pattern"),
    )
    tables = (
        described.groupBy("table_id")
        .agg(
            F.min_by("parent_table", "ordinal_position").alias("full_table_name"),
            collect_sorted_list(details, ["ordinal_position"]).alias("column_details"),
        )
        .join(matches_by_table, "table_id", "left")
        .withColumn(
            "column_details", F.transform("column_details", _with_similar_patterns)
        )
    )
    analysis = F.struct(
        "full_table_name",
        F.size("column_details").alias("total_columns"),
        F.coalesce("count", F.lit(0)).cast("int").alias("sample_rows_analyzed"),
        "business_areas",
    )
    return (
        tables.join(sample.groupBy("table_id").count(), "table_id", "left")
        .withColumn("business_areas", _business_areas())
        .select(
            "table_id",
            analysis.alias("table_analysis"),
            "column_details",
            F.transform("business_areas", _insight).alias("insights"),
            F.transform("business_areas", _supported_analysis).alias(
                "analytics_supported"
            ),
        )
    )
