"""Exact profiling of typed tables: counts, top values, data quality grades and reports."""

import logging
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from tablelore.cluster import checkpoint_to_shared_dir, materialize_if_large
from tablelore.functions import grading
from tablelore.functions.arithmetic import basis_points, percentage, ratio, total
from tablelore.functions.lists import array_or_empty, collect_sorted_list
from tablelore.functions.names import business_context
from tablelore.functions.text import quoted
from tablelore.operators.joins import lookup_join, union_all
from tablelore.operators.ranking import prefilter_top_candidates, top_per_key
from tablelore.operators.typed_values import (
    cell_count,
    listed,
    display_value_exprs,
    get_value_columns,
    value_counts,
)

logger = logging.getLogger(__name__)

TOP_VALUES = 20


def with_statistics(counts: DataFrame) -> DataFrame:
    """Add ratios and a data quality grade derived from the row, non-null and distinct counts."""
    total_rows = F.col("total_rows")
    non_null = F.col("non_null_count")
    distinct = F.col("distinct_count")
    return counts.withColumns(
        {
            "null_count": total_rows - non_null,
            "null_percentage": percentage(total_rows - non_null, total_rows),
            "non_null_ratio": ratio(non_null, total_rows),
            "cardinality_ratio": ratio(distinct, non_null),
        }
    ).withColumn(
        "data_quality", grading.data_quality(non_null, F.col("null_percentage"))
    )


def with_insights(profile: DataFrame) -> DataFrame:
    """Add the business pattern, utility and recommendations. Requires ``top_values_coverage``."""
    pattern_expr = grading.business_pattern(
        F.col("distinct_count"), F.col("cardinality_ratio")
    )
    pattern = F.col("business_pattern")
    recommendations = grading.recommendations(
        F.col("data_quality"), pattern, F.col("top_values_coverage")
    )
    return profile.withColumn("business_pattern", pattern_expr).withColumns(
        {
            "analytical_utility": grading.analytical_utility(pattern),
            "recommendations": recommendations,
        }
    )


def _aggregate_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    frequency = F.col("frequency")
    is_non_null = F.col("is_value")
    return counts.groupBy(*keys).agg(
        total(frequency).alias("total_rows"),
        total(frequency, where=is_non_null).alias("non_null_count"),
        F.count_if(is_non_null).alias("distinct_count"),
        F.max(F.when(is_non_null, frequency).otherwise(0)).alias("top_frequency"),
    )


def _padded_value_counts(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count values, adding a placeholder row per column so an empty table keeps its columns."""
    placeholders = listed(table.sparkSession, column_name=columns)
    return union_all([value_counts(table, columns), placeholders])


def _frequencies(table: DataFrame) -> DataFrame:
    counts = _padded_value_counts(table, table.columns)
    return counts.select("column_name", "is_value", "frequency")


def column_statistics(
    table: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute row, null and distinct counts and their ratios, one row per column."""
    counts = _padded_value_counts(table, columns or table.columns)
    totals = materialize_if_large(
        _aggregate_counts(counts, ["column_name"]), cell_count(table, columns)
    )
    return with_statistics(totals)


def database_statistics(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute ``column_statistics`` for multiple tables with different schemas in one job."""
    counts = union_all(
        _frequencies(table).withColumn("table_name", F.lit(name))
        for name, table in tables.items()
    )
    max_cells = max(map(cell_count, tables.values()))
    return with_statistics(
        materialize_if_large(
            _aggregate_counts(counts, ["table_name", "column_name"]), max_cells
        )
    )


def grouped_statistics(table: DataFrame, group_col: str) -> DataFrame:
    """Compute the other columns' statistics by ``group_col``, with the overall null percentage."""
    columns = [name for name in table.columns if name != group_col]
    counts = value_counts(table, columns, by=[group_col])
    totals = _aggregate_counts(counts, [quoted(group_col), "column_name"])
    group_stats = checkpoint_to_shared_dir(
        with_statistics(materialize_if_large(totals, cell_count(table, columns)))
    )
    overall_stats = group_stats.groupBy("column_name").agg(
        percentage(F.sum("null_count"), F.sum("total_rows")).alias(
            "overall_null_percentage"
        )
    )
    return lookup_join(group_stats, overall_stats, ["column_name"])


def distributions(
    table: DataFrame, columns: Sequence[str] | None = None, top_n: int = TOP_VALUES
) -> DataFrame:
    """Compute each column's counts, its ``top_values`` with percentages, and their coverage.

    The counts and the top values reuse the same shuffle.
    """
    counts = _padded_value_counts(table, columns or table.columns)
    counts = materialize_if_large(counts, cell_count(table, columns))
    sort_key = F.struct(
        ~F.col("is_value").eqNullSafe(True),
        -F.col("frequency"),
        *get_value_columns(counts),
    )
    display_exprs = display_value_exprs(counts)
    candidates = prefilter_top_candidates(counts, "column_name", sort_key, top_n)
    top_rows = top_per_key(
        candidates, ["column_name"], [sort_key], top_n, "value_rank"
    ).filter("is_value")
    top_values = (
        top_rows.withColumns(display_exprs)
        .groupBy("column_name")
        .agg(
            collect_sorted_list(
                F.struct("value_rank", *display_exprs, "frequency"), ["value_rank"]
            ).alias("top")
        )
    )
    profile = _aggregate_counts(counts, ["column_name"]).join(
        top_values, "column_name", "full"
    )

    def to_basis_points(value: Column) -> Column:
        return basis_points(value["frequency"], F.col("total_rows"))

    values = array_or_empty("top")
    coverage = F.aggregate(
        values, F.lit(0).cast("bigint"), lambda acc, value: acc + to_basis_points(value)
    )
    return profile.withColumns(
        {
            "top_values": F.transform(
                values, lambda v: v.withField("percentage", to_basis_points(v) / 100)
            ),
            "value_count": F.size(values),
            "top_values_coverage": coverage / 100,
        }
    ).drop("top")


def profile_columns(
    table: DataFrame, columns: Sequence[str] | None = None, top_n: int = TOP_VALUES
) -> DataFrame:
    """Build the full profile of each column: value distribution, statistics and insights."""
    return with_insights(with_statistics(distributions(table, columns, top_n)))


def _format_reports(profile: DataFrame) -> DataFrame:
    return profile.select(
        "column_name",
        F.lit("success").alias("status"),
        F.lit(None).cast("string").alias("error"),
        F.struct(
            "total_rows",
            "non_null_count",
            "distinct_count",
            "null_count",
            "null_percentage",
            "cardinality_ratio",
            "non_null_ratio",
        ).alias("statistics"),
        F.struct("top_values", "value_count", "top_values_coverage").alias(
            "value_distribution"
        ),
        F.struct(
            "data_quality",
            "business_pattern",
            "analytical_utility",
            "recommendations",
            business_context(F.col("column_name")).alias("context"),
        ).alias("business_insights"),
    )


def column_reports(
    spark: SparkSession,
    table: DataFrame | None,
    table_name: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Build one nested report per requested column.

    A missing column is reported as failed without affecting the others. If ``table`` is None, all
    requested columns are reported as failed, or '*' if none were requested.
    """
    table_columns = [] if table is None else table.columns
    requested = list(dict.fromkeys(columns or table_columns or ["*"]))
    existing = [name for name in requested if name in table_columns]
    profile = (
        profile_columns(table, existing)
        if existing
        else profile_columns(spark.range(0)).limit(0)
    )
    reports = [_format_reports(profile)]
    if missing := [name for name in requested if name not in table_columns]:
        reason = (
            "there is no such table"
            if table is None
            else "the table has no such column"
        )
        logger.warning(
            "Cannot profile %s of %s: %s", ", ".join(missing), table_name, reason
        )
        failure = {"status": F.lit("failed"), "error": F.lit(reason)}
        reports.append(listed(spark, column_name=missing).withColumns(failure))
    return union_all(reports).select(F.lit(table_name).alias("table_name"), "*")


def _walk_struct_fields(
    path: str, value: Column, data_type: DataType
) -> Iterator[tuple]:
    yield path, value, data_type
    for field in data_type if isinstance(data_type, StructType) else ():
        yield from _walk_struct_fields(
            f"{path}.{field.name}", value[field.name], field.dataType
        )


def _flatten_levels(df: DataFrame) -> Iterator[DataFrame]:
    """Yield ``df`` with a column per struct field, then recurse into exploded arrays and maps."""
    flat_fields = [
        flat_field
        for field in df.schema
        for flat_field in _walk_struct_fields(
            field.name, F.col(quoted(field.name)), field.dataType
        )
    ]
    yield df.select([value.alias(path) for path, value, _ in flat_fields])
    for path, value, data_type in flat_fields:
        if isinstance(data_type, (ArrayType, MapType)):
            items = F.map_entries(value) if isinstance(data_type, MapType) else value
            yield from _flatten_levels(df.select(F.explode(items).alias(f"{path}[]")))


def nested_statistics(table: DataFrame) -> DataFrame:
    """Compute counts for each struct, array and map column and for every nested field path."""
    nested_types = (StructType, ArrayType, MapType)
    nested_columns = [
        quoted(field.name)
        for field in table.schema
        if isinstance(field.dataType, nested_types)
    ]
    if not nested_columns:
        raise ValueError("The table has no struct, list or map column")
    levels = list(_flatten_levels(table.select(nested_columns)))
    totals = _aggregate_counts(union_all(map(_frequencies, levels)), ["column_name"])
    return materialize_if_large(
        totals, max(map(cell_count, levels))
    ).withColumnsRenamed({"column_name": "field_path", "total_rows": "total_count"})
