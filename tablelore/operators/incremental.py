"""Exact column profiles, updated incrementally with each load.

The state holds the first-seen month of each value, plus a few counts per month and column.
A merge only writes data in proportion to the loads being merged.
"""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tablelore.errors import PartialLoadError
from tablelore.functions.lists import collection_literal
from tablelore.functions.text import quoted
from tablelore.operators.joins import union_all
from tablelore.operators.typed_profile import with_statistics
from tablelore.operators.typed_values import distinct_values_by_type, month_start

LOAD_SIZES_SCHEMA = """load_month date, added_rows bigint, first_time timestamp_ntz,
    last_time timestamp_ntz, column_name string, added_values bigint"""
FIRST_SEEN_SCHEMA = (
    "column_name string, value string, first_month date, known_month date"
)
_VALUE_KEY = ["column_name", "value"]


def within_months(time_column: str, months: Iterable[date]) -> Column:
    """Build a filter for the given months, using range predicates to allow file skipping."""
    starts = set(months)
    ends = {(start + timedelta(days=31)).replace(day=1) for start in starts}
    timestamp = F.col(quoted(time_column))
    predicate = F.lit(False)
    for start, end in zip(sorted(starts - ends), sorted(ends - starts)):
        predicate |= (timestamp >= str(start)) & (timestamp < str(end))
    return predicate


def _compute_monthly_load_stats(
    rows: DataFrame, time_column: str, *extra_aggs: Column
) -> DataFrame:
    timestamp = F.col(quoted(time_column)).cast("timestamp_ntz")
    return rows.groupBy(month_start(time_column).alias("load_month")).agg(
        F.count("*").alias("added_rows"),
        F.min(timestamp).alias("first_time"),
        F.max(timestamp).alias("last_time"),
        *extra_aggs,
    )


def find_months_to_merge(
    rows: DataFrame, time_column: str, load_stats: DataFrame
) -> list[date]:
    """Return the months in ``rows`` that are new or have gained rows.

    Previously merged months are rescanned (time column only) only if the file row counts do not
    reconcile. Raises ``PartialLoadError`` if a merged month has changed and its current rows cannot
    be a superset of those already merged.
    """

    def collect_monthly_stats(condition: Column) -> list[Row]:
        return (
            _compute_monthly_load_stats(rows.filter(condition), time_column)
            .dropna()
            .collect()
        )

    stored_stats = load_stats.select(
        "load_month", "added_rows", "first_time", "last_time"
    ).distinct()
    merged = {load.load_month: load for load in stored_stats.collect()}
    is_merged = within_months(time_column, merged)
    changed = collect_monthly_stats(~is_merged)
    remaining_count = rows.count() - sum(load.added_rows for load in changed)
    if remaining_count not in (0, sum(load.added_rows for load in merged.values())):
        changed += [
            load
            for load in collect_monthly_stats(is_merged)
            if load != merged[load.load_month]
        ]
    for month, count, first, last in changed:
        _, old_count, old_first, old_last = merged.get(month, (month, 0, first, last))
        if count <= old_count or first > old_first or last < old_last:
            raise PartialLoadError(
                f"{month:%Y-%m} was merged with other rows; give all of its rows."
            )
    return sorted(load.load_month for load in changed)


def load_sizes(rows: DataFrame, time_column: str) -> DataFrame:
    """Return the row count, time range and per-column non-null counts for each ``load_month``."""
    non_null_counts = F.expr(
        f"array({', '.join(f'count({quoted(name)})' for name in rows.columns)})"
    )
    counts_by_column = F.map_from_arrays(
        collection_literal(rows.columns), non_null_counts
    ).alias("values")
    load_stats = _compute_monthly_load_stats(rows, time_column, counts_by_column)
    return load_stats.selectExpr(
        "*", "explode(values) AS (column_name, added_values)"
    ).drop("values")


def _serialize_values(values: DataFrame) -> DataFrame:
    """Cast values to strings, keeping distinct values distinct in any session time zone."""
    is_instant = isinstance(values.schema["value"].dataType, TimestampType)
    value = F.unix_micros("value") if is_instant else F.col("value")
    return values.withColumn("value", value.cast("string"))


def find_first_seen_values(
    rows: DataFrame, time_column: str, first_seen: DataFrame
) -> DataFrame:
    """Return the values in ``rows`` that are new or appear earlier than their ``known_month``."""
    rows_with_month = rows.withColumn("_month", month_start(time_column))
    incoming = distinct_values_by_type(
        rows_with_month, rows.columns, "min(_month) AS first_month", ["_month"]
    )
    existing = first_seen.groupBy(*_VALUE_KEY).agg(
        F.min("first_month").alias("known_month")
    )
    return (
        union_all(map(_serialize_values, incoming))
        .filter("value IS NOT NULL")
        .join(existing, _VALUE_KEY, "left")
        .filter("known_month IS NULL OR first_month < known_month")
    )


def profile_by_month(load_stats: DataFrame, first_seen: DataFrame) -> DataFrame:
    """Compute the cumulative profile as of each month, using only the stored state.

    When a backfill moves a value's first-seen month earlier, the value is added to the earlier
    month's count and subtracted from the previously recorded month's count.
    """
    delta_expr = "stack(2, first_month, 1, known_month, -1) AS (load_month, new)"
    deltas = first_seen.selectExpr("column_name", delta_expr).filter(
        "load_month IS NOT NULL"
    )
    cumulative_window = Window.partitionBy("column_name").orderBy("load_month")
    counts = (
        union_all([load_stats.withColumn("new", F.lit(0)), deltas])
        .groupBy("load_month", "column_name")
        .agg(
            F.sum(F.sum("added_rows")).over(cumulative_window).alias("total_rows"),
            F.sum(F.sum("added_values"))
            .over(cumulative_window)
            .alias("non_null_count"),
            F.sum(F.sum("new")).over(cumulative_window).alias("distinct_count"),
            F.sum("new").alias("new_values"),
        )
    )
    return with_statistics(counts)
