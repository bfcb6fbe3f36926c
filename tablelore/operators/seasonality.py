"""Seasonality analysis for fact tables. Rows are first aggregated to daily grain."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelore.cluster import checkpoint_to_shared_dir
from tablelore.functions.arithmetic import total
from tablelore.functions.text import quoted

# Weekly, monthly, quarterly and yearly (52-week) periods, in days.
PERIODS = (7, 30, 91, 364)


def compute_seasonal_indexes(
    facts: DataFrame, date_column: str, measure: str
) -> DataFrame:
    """Compute daily volume and the measure's mean by month and weekday, relative to overall."""
    day, amount = F.col("day"), F.col(quoted(measure))
    daily_totals = (
        facts.groupBy(F.col(quoted(date_column)).cast("date").alias("day"))
        .agg(
            F.count("*").alias("rows"),
            F.sum(amount).alias("sum"),
            F.count(amount).alias("values"),
        )
        .filter(day.isNotNull())
    )
    buckets = F.create_map(
        F.lit("month"), F.month(day), F.lit("weekday"), F.weekday(day) + 1
    )
    bucket_totals = (
        daily_totals.select("*", F.explode(buckets).alias("grain", "bucket"))
        .groupBy("grain", "bucket")
        .agg(
            F.count("*").alias("days"),
            *[F.sum(n).alias(n) for n in ("rows", "sum", "values")],
        )
    )
    window = Window.partitionBy("grain")

    def ratio(numerator: str, denominator: str) -> Column:
        return F.try_divide(F.col(numerator).cast("double"), denominator)

    def seasonal_index(numerator: str, denominator: str) -> Column:
        overall = F.try_divide(
            F.sum(numerator).over(window).cast("double"),
            F.sum(denominator).over(window),
        )
        return F.try_divide(ratio(numerator, denominator), overall)

    def is_top_ranked(order_by: Column) -> Column:
        return F.row_number().over(window.orderBy(order_by, "bucket")) == 1

    return bucket_totals.select(
        "grain",
        "bucket",
        F.col("rows").alias("row_count"),
        seasonal_index("rows", "days").alias("volume_index"),
        ratio("sum", "values").alias("mean"),
        seasonal_index("sum", "values").alias("mean_index"),
        is_top_ranked(ratio("rows", "days").desc()).alias("is_peak"),
        is_top_ranked(ratio("rows", "days").asc()).alias("is_trough"),
    )


def compute_autocorrelations(
    facts: DataFrame,
    series_column: str,
    date_column: str,
    lags: Sequence[int] = PERIODS,
) -> DataFrame:
    """Compute the autocorrelation of daily row counts per series and lag, over a shared date range.

    Days without rows count as 0 but are never materialized: products of deviations from the mean
    are expanded into sums over non-empty days. These sums are integers and stay exact.
    """
    day = F.unix_date(F.col(quoted(date_column)).cast("date"))
    dated = facts.select(
        F.col(quoted(series_column)).alias("series"), day.alias("day")
    ).dropna()
    daily = dated.groupBy("series", "day").agg(
        F.count("*").cast("decimal(14, 0)").alias("rows")
    )
    daily = checkpoint_to_shared_dir(daily)
    date_range = daily.agg(
        F.struct(F.min("day").alias("first"), F.max("day").alias("last"))
    ).scalar()
    day, count = F.col("day"), F.col("rows")
    first_day = F.col("calendar.first")
    last_day = F.col("calendar.last")
    window = Window.partitionBy("series").orderBy("day")
    lead_counts = {
        f"later_{lag}": F.max(count).over(window.rangeBetween(lag, lag)) for lag in lags
    }
    lag_aggs = [
        F.struct(
            F.lit(lag).alias("lag_days"),
            total(count * F.col(f"later_{lag}")).alias("products"),
            (
                total(count, day <= last_day - lag)
                + total(count, day >= first_day + lag)
            ).alias("paired"),
        )
        for lag in lags
    ]
    sums = (
        daily.withColumns({"calendar": date_range, **lead_counts})
        .groupBy("series")
        .agg(
            F.max(last_day - first_day + 1).alias("day_count"),
            F.sum(count).alias("all_rows"),
            F.sum(count * count).alias("squares"),
            F.array(*lag_aggs).alias("per_lag"),
        )
        .select("*", F.inline("per_lag"))
    )
    n = F.col("day_count")
    lag = F.col("lag_days")
    total_rows = F.col("all_rows")
    # The covariance and variance sums are both scaled by n * n to avoid fractions.
    squared_total = total_rows * total_rows
    covariance = (
        F.col("products") * n - F.col("paired") * total_rows
    ) * n + squared_total * (n - lag)
    variance = (F.col("squares") * n - squared_total) * n
    coefficient = F.try_divide(covariance.cast("double"), variance.cast("double"))
    return sums.select(
        F.col("series").alias(series_column),
        lag,
        n,
        F.when(n > lag, coefficient).alias("autocorrelation"),
    )
