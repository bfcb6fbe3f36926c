"""Jobs that detect business patterns in the fact table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablelore.cluster import repartition_to_cores
from tablelore.operators import geography, relationships, seasonality
from tablelore.plans.moving_company import (
    CATEGORICAL_COLUMNS,
    FACT_TABLE,
    MEASURES,
    LOCATION_COLUMNS,
)
from tablelore.sources.tables import Tables

_REVENUE_COLUMN_ALIASES = {
    "row_count": "move_count",
    "row_share": "move_share",
    "mean": "mean_revenue",
    "stddev": "revenue_stddev",
    "mean_index": "revenue_index",
    "mean_ratio": "revenue_ratio",
}


def correlation_pairs(
    spark: SparkSession,
    data_dir: str,
    table: str = FACT_TABLE,
    columns: Sequence[str] = MEASURES,
) -> DataFrame:
    """Compute pairwise linear and rank correlations between numeric measures."""
    return relationships.compute_correlations(
        repartition_to_cores(Tables(spark, data_dir)[table]), columns
    )


def category_association(
    spark: SparkSession,
    data_dir: str,
    table: str = FACT_TABLE,
    columns: Sequence[str] = CATEGORICAL_COLUMNS,
) -> DataFrame:
    """Compute pairwise associations and functional dependencies between categorical columns."""
    return relationships.compute_associations(
        repartition_to_cores(Tables(spark, data_dir)[table]), columns
    )


def distribution_drift(
    spark: SparkSession,
    data_dir: str,
    table: str = FACT_TABLE,
    columns: Sequence[str] = CATEGORICAL_COLUMNS,
    time_column: str = "updated_at",
) -> DataFrame:
    """Measure month-over-month drift in each column's value distribution."""
    return relationships.compute_monthly_drift(
        Tables(spark, data_dir)[table], columns, time_column
    )


def seasonality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume and revenue indexes by month and by weekday, with peaks and troughs."""
    indexes = seasonality.compute_seasonal_indexes(
        Tables(spark, data_dir)[FACT_TABLE], "svc_dt", "revenue_amt"
    )
    return indexes.withColumnsRenamed(_REVENUE_COLUMN_ALIASES)


def seasonal_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily volume autocorrelation per branch at week, month, quarter and year lags."""
    return seasonality.compute_autocorrelations(
        Tables(spark, data_dir)[FACT_TABLE], "branch_id", "svc_dt"
    )


def geo_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare volume and revenue by region and state against the company-wide baseline."""
    source = Tables(spark, data_dir)
    return geography.compute_geographic_variation(
        source[FACT_TABLE],
        source["branches"],
        "branch_id",
        "region_name",
        "state_cd",
        "revenue_amt",
    ).withColumnsRenamed(_REVENUE_COLUMN_ALIASES)


def value_dictionary_join(
    spark: SparkSession,
    data_dir: str,
    table: str = FACT_TABLE,
    columns: Sequence[str] = LOCATION_COLUMNS,
) -> DataFrame:
    """Join the fact table's locations to their glossary labels, keeping unmatched locations."""
    source = Tables(spark, data_dir)
    return geography.label_locations(
        source[table], columns, source.or_empty("glossary")
    )
