"""Table discovery: enrich frequent values with meanings and search terms, and build reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelore.functions import values
from tablelore.functions.lists import array_or_empty, collect_sorted_list, compact_array
from tablelore.functions.names import full_name
from tablelore.operators.catalog import schema_agg_exprs
from tablelore.operators.cell_profile import analyze_sample
from tablelore.operators.cells import COLUMN_KEY, get_top_values, value_counts

FREQUENT_VALUES = 50
TERM_VALUES = 10
PREVIEW_ROWS = 5


def get_frequent_values(
    columns: DataFrame, rows: DataFrame, limit: int = FREQUENT_VALUES
) -> DataFrame:
    """Return the most frequent non-null values of each catalog column."""
    column_names = columns.select(
        *COLUMN_KEY, "table_schema", "table_name", "column_name"
    )
    return get_top_values(value_counts(rows), limit).join(column_names, COLUMN_KEY)


def enriched_values(
    columns: DataFrame,
    rows: DataFrame,
    glossary: DataFrame,
    limit: int = FREQUENT_VALUES,
) -> DataFrame:
    """Return the non-empty frequent values with their ``business_meaning`` and search ``terms``."""
    column_name = F.col("column_name")
    value = F.col("cell_value")
    table_name = full_name("table_schema", "table_name")
    return (
        get_frequent_values(columns, rows, limit)
        .filter(value != "")
        .withColumn("kind", values.infer_location_kind(column_name))
        .withColumn("code", values.glossary_code(F.col("kind"), value))
        .join(
            glossary.withColumn("synonyms", compact_array("synonyms")),
            ["kind", "code"],
            "left",
        )
        .select(
            *COLUMN_KEY,
            column_name,
            "value_rank",
            value,
            "frequency",
            values.business_meaning(
                table_name, column_name, value, F.col("meaning")
            ).alias("business_meaning"),
            values.searchable_terms(column_name, value, F.col("synonyms")).alias(
                "terms"
            ),
        )
    )


def with_enrichment(columns: DataFrame, enriched_values: DataFrame) -> DataFrame:
    """Add each column's ranked ``enriched_values`` and the search terms of its top values."""
    entry = F.struct(
        "value_rank",
        F.col("cell_value").alias("value"),
        "frequency",
        "business_meaning",
        F.col("terms").alias("searchable_terms"),
    )
    values_by_column = enriched_values.groupBy(*COLUMN_KEY).agg(
        F.sort_array(F.collect_list(entry)).alias("enriched_values")
    )
    top_values = F.filter(
        "enriched_values", lambda value: value["value_rank"] <= TERM_VALUES
    )
    terms = F.concat(
        F.flatten(top_values["searchable_terms"]), top_values["business_meaning"]
    )
    return columns.join(values_by_column, COLUMN_KEY, "left").withColumns(
        {
            "enriched_values": array_or_empty("enriched_values"),
            "query_ready_terms": values.query_ready_terms(F.col("column_name"), terms),
        }
    )


def discover_columns(
    columns: DataFrame, rows: DataFrame, sample: DataFrame, glossary: DataFrame
) -> DataFrame:
    """Profile each catalog column from the sample and enrich it using all rows.

    A table with an empty sample gets the status 'schema_only' and no analysis results.
    """
    profiles = analyze_sample(columns, sample)
    sampled_columns = columns.join(
        sample.select("table_id").distinct(), "table_id", "left_semi"
    )
    enriched = with_enrichment(
        profiles, enriched_values(sampled_columns, rows, glossary)
    )
    is_sampled = F.col("total_samples") > 0
    return enriched.withColumns(
        {
            "status": F.when(is_sampled, "success").otherwise("schema_only"),
            "data_type": F.coalesce("data_type", F.lit("unknown")),
            "sample_size": F.col("total_samples").cast("int"),
            "distinct_values": F.when(is_sampled, F.col("distinct_values")),
            "value_type": F.when(F.col("non_null_samples") > 0, F.col("value_type")),
            "enriched_count": F.size("enriched_values"),
            "query_ready_terms": array_or_empty(
                F.when(is_sampled, F.col("query_ready_terms"))
            ),
        }
    )


def table_reports(
    discovered_columns: DataFrame, sample: DataFrame, sample_size: int
) -> DataFrame:
    """Build one nested report per table with its schema, column analysis and preview rows."""
    analysis = F.struct(
        "column_name",
        "data_type",
        "sample_values",
        "total_samples",
        "non_null_samples",
        "null_percentage",
        "distinct_values",
        "cardinality_ratio",
        F.struct(
            "value_type", "has_numeric", "has_dates", "has_codes", "typical_length"
        ).alias("pattern_analysis"),
        "enriched_values",
        "query_ready_terms",
    )
    reports = discovered_columns.groupBy("table_id").agg(
        *schema_agg_exprs(),
        F.max("status").alias("status"),
        F.lit(sample_size).alias("sample_size_requested"),
        F.max("sample_size").alias("sample_size_actual"),
        collect_sorted_list(analysis, ["ordinal_position"]).alias("column_analysis"),
    )
    previews = (
        sample.filter(F.col("sample_rank") <= PREVIEW_ROWS)
        .groupBy("table_id")
        .agg(collect_sorted_list("cells", ["sample_rank"]).alias("sample_preview"))
    )
    positions = F.col("table_columns.ordinal_position")
    in_schema_order = F.transform(
        array_or_empty("sample_preview"),
        lambda row: F.transform(positions, lambda position: F.get(row, position - 1)),
    )
    return reports.join(previews, "table_id", "left").withColumn(
        "sample_preview", in_schema_order
    )
