"""Profile the columns of all warehouse tables at once from their text cells."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelore.cluster import checkpoint_to_shared_dir
from tablelore.functions import grading, values
from tablelore.functions.arithmetic import basis_points, percentage, ratio, total
from tablelore.functions.lists import array_or_empty
from tablelore.functions.names import business_context
from tablelore.functions.text import first_matching_label
from tablelore.operators.cells import (
    COLUMN_KEY,
    cells,
    get_top_values,
    row_counts,
    value_counts,
    value_counts_for_columns,
    with_column_stats,
)
from tablelore.operators.typed_profile import TOP_VALUES, with_insights, with_statistics
from tablelore.vocabulary import GENERAL_TYPE, SEMANTIC_KEYWORDS

# Low-cardinality columns list all their values as examples; other columns get a truncated list.
ALL_EXAMPLES_THRESHOLD = 20
TRUNCATED_EXAMPLE_COUNT = 10


def count_agg_exprs() -> list[Column]:
    """Return expressions that aggregate value counts into non-null and distinct counts."""
    return [
        F.sum("frequency").alias("non_null_count"),
        F.count("*").alias("distinct_count"),
    ]


def pattern_agg_exprs() -> list[Column]:
    """Return expressions that aggregate value counts into the stats ``with_value_type`` needs.

    Each pattern is evaluated once per distinct value, not once per cell.
    """
    value = F.col("cell_value")
    frequency = F.col("frequency")
    return [
        total(frequency, where=value != "").alias("filled_cells"),
        F.count_if(value != "").alias("filled_values"),
        total(frequency, where=value.rlike(values.NUMBER)).alias("number_cells"),
        total(frequency, where=value.rlike(values.ISO_DATE)).alias("iso_date_cells"),
        total(frequency, where=value.rlike(values.SLASH_DATE)).alias(
            "slash_date_cells"
        ),
        total(frequency * F.length(value)).alias("characters"),
    ]


def example_values_expr(ordered_values: Column | str) -> Column:
    """Return a column's example values. Requires the stats from ``pattern_agg_exprs``."""
    is_low_cardinality = F.col("filled_values") <= ALL_EXAMPLES_THRESHOLD
    limit = F.when(is_low_cardinality, ALL_EXAMPLES_THRESHOLD).otherwise(
        TRUNCATED_EXAMPLE_COUNT
    )
    return F.slice(array_or_empty(ordered_values), 1, limit)


def with_value_type(stats_df: DataFrame) -> DataFrame:
    """Classify columns by their value patterns, using the stats from ``pattern_agg_exprs``."""
    non_empty_count = F.col("filled_cells")
    distinct_count = F.col("filled_values")
    char_count = F.col("characters")
    is_short = char_count.between(non_empty_count * 2, non_empty_count * 10)
    value_type = (
        F.when(non_empty_count == 0, "mixed")
        .when(F.col("has_numeric"), "numeric")
        .when(F.col("has_dates"), "temporal")
        .when(F.col("has_codes"), "categorical_code")
        .when(distinct_count <= 10, "categorical")
        .otherwise("text")
    )
    return stats_df.withColumns(
        {
            "has_numeric": F.col("number_cells") * 100 > non_empty_count * 80,
            "has_dates": F.greatest("iso_date_cells", "slash_date_cells") * 100
            > non_empty_count * 70,
            "has_codes": is_short & (distinct_count * 100 < non_empty_count * 30),
            "typical_length": F.coalesce(
                ratio(char_count, non_empty_count, places=1), F.lit(0.0)
            ),
        }
    ).withColumn("value_type", value_type)


def with_semantic_type(stats_df: DataFrame) -> DataFrame:
    """Add a semantic type based on the column name, falling back to count and pattern stats."""
    by_name = first_matching_label(F.col("column_name"), SEMANTIC_KEYWORDS)
    by_values = (
        F.when(F.col("cardinality_ratio") > grading.IDENTIFIER_RATIO, None)
        .when(F.col("value_type") == "numeric", "operational_metric")
        .when(F.col("value_type").startswith("categorical"), "service_classification")
    )
    decided_by = F.when(F.isnotnull("by_name"), "name").when(
        F.isnotnull("by_values"), "values"
    )
    return (
        with_value_type(with_statistics(stats_df))
        .withColumns({"by_name": by_name, "by_values": by_values})
        .withColumn(
            "semantic_type", F.coalesce("by_name", "by_values", F.lit(GENERAL_TYPE))
        )
        .withColumn("decided_by", decided_by.otherwise("default"))
        .drop("by_name", "by_values")
    )


def detect_value_patterns(columns_df: DataFrame, rows_df: DataFrame) -> DataFrame:
    """Return every catalog column with its ``value_type``, inferred from all its cells."""
    stats_df = value_counts(rows_df).groupBy(*COLUMN_KEY).agg(*pattern_agg_exprs())
    return with_value_type(with_column_stats(columns_df, rows_df, stats_df))


def infer_semantic_types(columns_df: DataFrame, rows_df: DataFrame) -> DataFrame:
    """Return every catalog column with its statistics, ``value_type`` and ``semantic_type``."""
    stats_df = (
        value_counts(rows_df)
        .groupBy(*COLUMN_KEY)
        .agg(*count_agg_exprs(), *pattern_agg_exprs())
    )
    return with_semantic_type(with_column_stats(columns_df, rows_df, stats_df))


def compute_null_ratios(columns_df: DataFrame, rows_df: DataFrame) -> DataFrame:
    """Compute each catalog column's null percentage and quality grade without shuffling values."""
    stats_df = (
        cells(rows_df).groupBy(*COLUMN_KEY).agg(F.count("*").alias("non_null_count"))
    )
    total_rows = F.col("total_rows")
    non_null_count = F.col("non_null_count")
    return (
        with_column_stats(columns_df, rows_df, stats_df)
        .withColumn(
            "null_percentage", percentage(total_rows - non_null_count, total_rows)
        )
        .withColumn(
            "data_quality",
            grading.data_quality(non_null_count, F.col("null_percentage")),
        )
    )


def build_column_profiles(
    columns_df: DataFrame, rows_df: DataFrame, top_n: int = TOP_VALUES
) -> DataFrame:
    """Return every catalog column with its statistics, top-value coverage and insights.

    Coverage needs only the highest frequencies, not their values, so this counts the values per
    frequency instead of ranking them. A column of n rows has at most sqrt(2n) distinct frequencies.
    """
    frequency = F.col("frequency")
    num_values = F.col("count")
    frequency_window = Window.partitionBy(*COLUMN_KEY).orderBy(frequency.desc())
    remaining_slots = top_n - (F.sum(num_values).over(frequency_window) - num_values)
    num_top_values = F.least(num_values, remaining_slots).cast("int")
    top_frequencies = F.when(
        F.col("in_top") > 0, F.array_repeat(frequency, F.col("in_top"))
    )
    stats_df = (
        value_counts(rows_df)
        .groupBy(*COLUMN_KEY, "frequency")
        .count()
        .withColumn("in_top", num_top_values)
        .groupBy(*COLUMN_KEY)
        .agg(
            F.sum(frequency * num_values).alias("non_null_count"),
            F.sum(num_values).alias("distinct_count"),
            F.flatten(F.collect_list(top_frequencies)).alias("top_frequencies"),
        )
    )
    coverage = F.aggregate(
        array_or_empty("top_frequencies"),
        F.lit(0).cast("bigint"),
        lambda acc, count: acc + basis_points(count, F.col("total_rows")),
    )
    profile_df = with_statistics(with_column_stats(columns_df, rows_df, stats_df))
    return with_insights(profile_df.withColumn("top_values_coverage", coverage / 100))


def analyze_sample(columns_df: DataFrame, sample_df: DataFrame) -> DataFrame:
    """Profile every catalog column from a bounded sample, treating empty strings as null."""
    value = F.col("cell_value")
    sample_values = F.sort_array(F.collect_list(F.when(value != "", value))).alias(
        "sample_values"
    )
    stats_df = (
        value_counts(sample_df)
        .groupBy(*COLUMN_KEY)
        .agg(*pattern_agg_exprs(), sample_values)
    )
    sample_size = F.col("total_rows")
    non_empty_count = F.col("filled_cells")
    distinct_count = F.col("filled_values")
    return with_value_type(
        with_column_stats(columns_df, sample_df, stats_df)
    ).withColumns(
        {
            "total_samples": sample_size,
            "non_null_samples": non_empty_count,
            "distinct_values": distinct_count,
            "null_percentage": percentage(sample_size - non_empty_count, sample_size),
            "cardinality_ratio": ratio(distinct_count, non_empty_count),
            "sample_values": example_values_expr("sample_values"),
        }
    )


def infer_data_types(columns_df: DataFrame, rows_df: DataFrame) -> DataFrame:
    """Infer each catalog column's type from its cells and flag conflicts with the declared type."""
    value = F.col("cell_value")
    cell_type = F.col("kind")
    cell_type_expr = (
        F.when(value.rlike(values.DIGITS), "int")
        .when(value.rlike(values.NUMBER), "float")
        .otherwise("string")
    )
    type_precedence = ["string", "float", "int"]
    stats_df = (
        cells(rows_df)
        .filter(value != "")
        .withColumn("kind", cell_type_expr)
        .groupBy(*COLUMN_KEY)
        .agg(
            *[
                F.count_if(cell_type == name).alias(f"{name}_cells")
                for name in type_precedence
            ]
        )
    )
    observed_types = [
        F.when(F.col(f"{name}_cells") > 0, name) for name in type_precedence
    ]
    is_declared_numeric = F.lower("data_type").rlike(
        r"\A((int|integer|bigint|double)\z|decimal)"
    )
    return with_column_stats(columns_df, rows_df, stats_df).withColumns(
        {
            "null_cells": F.expr("total_rows - int_cells - float_cells - string_cells"),
            "inferred_type": F.coalesce(*observed_types, F.lit("null")),
            "conflicts": (F.col("string_cells") > 0)
            & is_declared_numeric.eqNullSafe(True),
        }
    )


def detect_workflow_states(columns_df: DataFrame, rows_df: DataFrame) -> DataFrame:
    """Return the state distribution of workflow columns, identified by name and low cardinality."""
    tracking_df = columns_df.filter(
        business_context(F.col("column_name")) == "workflow_tracking"
    )
    counts_df = checkpoint_to_shared_dir(value_counts_for_columns(rows_df, tracking_df))
    distinct_count = F.col("distinct_count")
    non_null_count = F.col("non_null_count")
    workflows_df = (
        counts_df.groupBy(*COLUMN_KEY)
        .agg(*count_agg_exprs())
        .filter(
            grading.is_low_cardinality(
                distinct_count, ratio(distinct_count, non_null_count)
            )
        )
        .join(tracking_df, COLUMN_KEY)
        .join(row_counts(rows_df), "table_id")
    )
    # Workflow columns never exceed this limit, so it only drops values from other columns.
    states_df = get_top_values(counts_df, grading.MAX_CATEGORY_VALUES).join(
        workflows_df, COLUMN_KEY
    )
    return states_df.withColumn(
        "percentage", percentage(F.col("frequency"), F.col("total_rows"))
    )
