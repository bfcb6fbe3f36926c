"""Operators on warehouse rows: all tables in one DataFrame, with an array of text cells per row.

Most column statistics derive from value counts. These are partially aggregated before the shuffle
and keyed by value, so neither a very large table nor a constant column causes partition skew.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelore.cluster import checkpoint_to_shared_dir
from tablelore.functions.names import full_name
from tablelore.operators.joins import broadcast_or_salted_join
from tablelore.operators.ranking import top_per_key

COLUMN_KEY = ["table_id", "ordinal_position"]
VALUE_KEY = [*COLUMN_KEY, "cell_value"]
_HASH_BUCKETS = 1 << 16


def cells(rows_df: DataFrame) -> DataFrame:
    """Explode to one row per non-null cell: ``table_id``, ``ordinal_position``, ``cell_value``."""
    return (
        rows_df.select("table_id", F.posexplode("cells").alias("place", "cell_value"))
        .filter("cell_value IS NOT NULL")
        .selectExpr("table_id", "place + 1 AS ordinal_position", "cell_value")
    )


def value_counts(rows_df: DataFrame) -> DataFrame:
    """Compute the ``frequency`` of each distinct non-null value in every column."""
    return cells(rows_df).groupBy(*VALUE_KEY).agg(F.count("*").alias("frequency"))


def value_counts_for_columns(rows_df: DataFrame, columns_df: DataFrame) -> DataFrame:
    """Compute ``value_counts`` for the given columns, pruning other cells before aggregation."""
    positions_df = columns_df.groupBy("table_id").agg(
        F.collect_set("ordinal_position").alias("positions")
    )
    return (
        broadcast_or_salted_join(
            rows_df, positions_df, ["table_id"], spread_by="row_id"
        )
        .withColumn("ordinal_position", F.explode("positions"))
        .withColumn("cell_value", F.get("cells", F.col("ordinal_position") - 1))
        .filter("cell_value IS NOT NULL")
        .groupBy(*VALUE_KEY)
        .agg(F.count("*").alias("frequency"))
    )


def filter_existing_values(rows_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Return the rows of ``lookup_df`` whose ``cell_value`` exists in the referenced column.

    Cells are prefiltered by the hash buckets of the lookup values, so few non-matching cells are
    shuffled. The number of buckets per column is bounded regardless of its cardinality.
    """

    def hash_to_bucket(value: Column) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(_HASH_BUCKETS)).cast("int")

    lookup_df = checkpoint_to_shared_dir(lookup_df)
    value = F.col("cell_value")
    buckets_df = (
        lookup_df.groupBy(*COLUMN_KEY)
        .agg(F.collect_set(hash_to_bucket(value)).alias("marks"))
        .groupBy("table_id")
        .agg(F.collect_list(F.struct("ordinal_position", "marks")).alias("wanted"))
    )
    candidates_df = (
        broadcast_or_salted_join(rows_df, buckets_df, ["table_id"], spread_by="row_id")
        .select("table_id", "cells", F.inline("wanted"))
        .withColumn("cell_value", F.get("cells", F.col("ordinal_position") - 1))
        .filter(F.array_contains("marks", hash_to_bucket(value)))
    )
    return lookup_df.join(candidates_df.select(VALUE_KEY).distinct(), VALUE_KEY)


def filter_rows_by_tables(rows_df: DataFrame, tables_df: DataFrame) -> DataFrame:
    """Return the rows whose ``table_id`` appears in ``tables_df``."""
    return broadcast_or_salted_join(
        rows_df,
        tables_df.select("table_id").distinct(),
        ["table_id"],
        spread_by="row_id",
    )


def build_table_range_filters(columns_df: DataFrame, num_ranges: int) -> list[Column]:
    """Build predicates that split tables into ``table_id`` ranges, so scans can skip files."""
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    boundaries = (
        columns_df.agg(F.percentile_approx("table_id", quantiles)).first()[0]
        if quantiles
        else None
    )
    upper_bound_filters = [
        F.col("table_id") < boundary for boundary in sorted(set(boundaries or []))
    ]
    return [
        ~lower & upper
        for lower, upper in pairwise([F.lit(False), *upper_bound_filters, F.lit(True)])
    ]


def row_counts(rows_df: DataFrame) -> DataFrame:
    """Compute ``total_rows`` for each non-empty table."""
    return rows_df.groupBy("table_id").agg(F.count("*").alias("total_rows"))


def get_top_values(counts_df: DataFrame, limit: int) -> DataFrame:
    """Return each column's most frequent values and ``value_rank``, breaking ties by code point."""
    order_by = [F.desc("frequency"), F.asc("cell_value")]
    return top_per_key(counts_df, COLUMN_KEY, order_by, limit, "value_rank")


def with_column_stats(
    columns_df: DataFrame, rows_df: DataFrame, stats_df: DataFrame
) -> DataFrame:
    """Join each catalog column to its stats and its table's ``total_rows``; counts default to 0.

    The joins also drop stats for cells beyond a table's schema and for tables not in the catalog.
    """
    count_columns = [
        name
        for name, dtype in stats_df.dtypes
        if dtype == "bigint" and name != "table_id"
    ]
    return (
        columns_df.join(row_counts(rows_df), "table_id", "left")
        .join(stats_df, COLUMN_KEY, "left")
        .fillna(0, ["total_rows", *count_columns])
    )


def to_store_naming(
    columns_df: DataFrame, keep_columns: Sequence[str] = COLUMN_KEY
) -> DataFrame:
    """Map catalog columns to the store's identifiers, ``parent_table`` and ``column_name``."""
    parent_table = full_name("table_schema", "table_name").alias("parent_table")
    return columns_df.select(*keep_columns, parent_table, "column_name")
