"""Profiling with fixed-size sketches: a single scan, with shuffle size independent of row count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from tablelore.functions.arithmetic import finite_or_null, total
from tablelore.functions.lists import collection_literal
from tablelore.functions.text import quoted
from tablelore.operators.typed_values import month_start, value_hash_sql

# HyperLogLog with 2^14 registers: about 8 kB per sketch and a standard error of 0.8%.
REGISTER_BITS = 14
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def _aggregate_per_column(
    df: DataFrame, by: Sequence[str], aggs: dict[str, Column]
) -> DataFrame:
    """Evaluate ``aggs`` in a single pass, then unpivot to one row per group and column."""
    wide = df.groupBy(*by).agg(F.array(*aggs.values()).alias("figures"))
    column_name = collection_literal(list(aggs))[F.col("pos")].alias("column_name")
    return wide.select(*by, F.posexplode("figures")).select(*by, column_name, "col.*")


def build_distinct_sketches(
    df: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact row and non-null counts and a mergeable HLL ``sketch`` per group and column."""
    aggs = {
        name: F.expr(
            f"""struct(
                count(*) AS total_rows,
                count({quoted(name)}) AS non_null_count,
                hll_sketch_agg({value_hash_sql(df.schema[name])}, {REGISTER_BITS}) AS sketch)"""
        )
        for name in columns or df.columns
    }
    return _aggregate_per_column(df, by, aggs)


def _distinct_estimate(sketch: Column, non_null_count: Column) -> Column:
    return F.least(F.hll_sketch_estimate(sketch), non_null_count)


def approximate_statistics(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return exact row and non-null counts and an approximate distinct count for each column."""
    estimate = _distinct_estimate(F.col("sketch"), F.col("non_null_count"))
    return (
        build_distinct_sketches(df, columns)
        .withColumn("distinct_estimate", estimate)
        .withColumn(
            "cardinality_estimate", F.try_divide("distinct_estimate", "non_null_count")
        )
        .drop("sketch")
    )


def build_monthly_sketches(
    df: DataFrame, columns: Sequence[str], time_column: str
) -> DataFrame:
    """Run ``build_distinct_sketches`` for each ``month`` ('yyyy-MM') of a time column."""
    month = F.date_format(month_start(time_column), "yyyy-MM")
    sketches = build_distinct_sketches(
        df.withColumn("_month", month), columns, by=["_month"]
    )
    return sketches.withColumnRenamed("_month", "month")


def roll_up_sketches(monthly_sketches: DataFrame) -> DataFrame:
    """Roll up monthly sketches into non-null and distinct counts per month, year and 'all'."""
    periods = F.array("month", F.regexp_replace("month", "-[0-9]+$", ""), F.lit("all"))
    non_null_count = total(F.col("non_null_count"))
    return (
        monthly_sketches.withColumn("period", F.explode(F.array_distinct(periods)))
        .groupBy("column_name", "period")
        .agg(
            non_null_count.alias("non_null_count"),
            _distinct_estimate(F.hll_union_agg("sketch"), non_null_count).alias(
                "distinct_estimate"
            ),
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str] | None = None, support: float = 0.01
) -> DataFrame:
    """Find values in more than ``support`` of the rows, by default in string and integer columns.

    All such values are returned, and none below half the support. The frequent-items sketch has an
    error under an eighth of the support, so the cutoff is set midway between the two bounds.
    """
    if columns is None:
        default_types = (StringType, IntegralType)
        columns = [
            field.name
            for field in df.schema
            if isinstance(field.dataType, default_types)
        ]
    top_k = round(2 / support)
    max_items_tracked = round(30 / support)
    aggs = {name: F.expr(f"""struct(
                count(*) AS total_rows,
                CAST(approx_top_k({quoted(name)}, {top_k}, {max_items_tracked})
                     FILTER (WHERE {quoted(name)} IS NOT NULL)
                     AS array<struct<text_value: string, frequency_estimate: bigint>>
                ) AS leaders)""") for name in columns}
    return (
        _aggregate_per_column(df, [], aggs)
        .select("column_name", F.inline("leaders"), "total_rows")
        .filter(F.col("frequency_estimate") > F.col("total_rows") * (0.75 * support))
    )


def estimate_percentiles(
    df: DataFrame,
    measures: Sequence[str],
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 2000,
) -> DataFrame:
    """Return count, range and percentiles of each measure's finite values, one row per percentile.

    Each estimate is an observed value with a relative rank error of at most ``1 / accuracy``.
    """
    fractions = [percentile / 100 for percentile in percentiles]

    def summarize(value: Column) -> Column:
        return F.struct(
            F.count(value).alias("value_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.percentile_approx(value, fractions, accuracy).alias("estimates"),
        )

    values = df.select(
        [finite_or_null(F.col(quoted(name))).alias(name) for name in measures]
    )
    return (
        _aggregate_per_column(
            values, [], {name: summarize(F.col(quoted(name))) for name in measures}
        )
        .select(
            "*", F.posexplode(F.lit(list(percentiles))).alias("place", "percentile")
        )
        .select(
            "column_name",
            "percentile",
            "value_count",
            "min_value",
            "max_value",
            F.get("estimates", "place").alias("estimate"),
        )
    )
