"""Geographic analysis of fact tables: variation of a measure by location, and glossary labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelore.cluster import checkpoint_to_shared_dir
from tablelore.functions import values
from tablelore.functions.text import quoted


def compute_geographic_variation(
    facts: DataFrame,
    sites: DataFrame,
    site_key: str,
    region: str,
    state: str,
    measure: str,
) -> DataFrame:
    """Compute the row count and the measure's mean and standard deviation by region and state.

    Counts and means are also reported relative to the overall values. Facts with an unmatched site
    or a null location are grouped under 'unknown'.
    """
    measure_col = F.col(quoted(measure))
    locations = sites.select(site_key, region, state)
    facts_with_location = facts.select(site_key, measure_col).join(
        locations, site_key, "left"
    )
    rollup_stats = checkpoint_to_shared_dir(
        facts_with_location.fillna("unknown", [region, state])
        .rollup(region, state)
        .agg(
            F.grouping_id().alias("level"),
            F.count("*").alias("row_count"),
            F.try_divide(F.sum(measure_col).cast("double"), F.count(measure_col)).alias(
                "mean"
            ),
            F.stddev_samp(measure_col).alias("stddev"),
        )
    )
    is_grand_total = F.isnull(region)
    grand_total = (
        rollup_stats.filter(is_grand_total)
        .select(F.struct("row_count", "mean"))
        .scalar()
    )
    return (
        rollup_stats.filter(~is_grand_total)
        .withColumn("whole", grand_total)
        .select(
            F.when(F.col("level") == 0, "state").otherwise("region").alias("geo_level"),
            region,
            F.coalesce(state, F.lit("")).alias(state),
            "row_count",
            (F.col("row_count") / F.col("whole.row_count")).alias("row_share"),
            "mean",
            "stddev",
            F.try_divide("mean", "whole.mean").alias("mean_ratio"),
        )
    )


def label_locations(
    facts: DataFrame, columns: Sequence[str], glossary: DataFrame
) -> DataFrame:
    """Return the frequency and label of each non-null value in the given state and city columns."""
    kind, value = F.col("kind"), F.col("place_value")
    return (
        facts.unpivot(
            [], [quoted(name) for name in columns], "column_name", "place_value"
        )
        .filter(value.isNotNull())
        .groupBy("column_name", value)
        .agg(F.count("*").alias("frequency"))
        .withColumn("kind", values.infer_location_kind(F.col("column_name")))
        .withColumn("code", values.glossary_code(kind, value))
        .join(glossary, ["kind", "code"], "left")
        .select(
            "column_name",
            value,
            "frequency",
            F.isnotnull("meaning").alias("in_glossary"),
            values.location_label(kind, value, F.col("meaning")).alias("meaning"),
        )
    )
