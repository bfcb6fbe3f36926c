"""Derive a quality grade, business pattern and recommendations from column statistics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablelore.functions.lists import array_of_non_null
from tablelore.functions.text import map_lookup

POOR_NULL_PERCENTAGE = 50
FAIR_NULL_PERCENTAGE = 20
IDENTIFIER_RATIO = 0.95
CATEGORY_RATIO = 0.1
MAX_CATEGORY_VALUES = 20
MAX_STATUS_VALUES = 10
GOOD_COVERAGE = 80

# Recommendations for the data owner by quality grade, business pattern and top-value coverage.
QUALITY_RECOMMENDATIONS = {
    "poor": "High null percentage - investigate data completeness",
    "fair": "Moderate null percentage - consider data validation",
}
PATTERN_RECOMMENDATIONS = {
    "identifier": "High cardinality suggests unique identifier - useful for joins",
    "categorical": "Low cardinality suggests categorical data - good for grouping and filtering",
    "status_or_type": "Limited distinct values suggest status or type field",
}
COVERAGE_RECOMMENDATION = "Top values represent most data - good for analysis"


def data_quality(non_null_count: Column, null_percentage: Column) -> Column:
    """Grade a column 'good', 'fair' or 'poor' by null rate, or 'analysis_failed' if all null."""
    return (
        F.when(non_null_count == 0, "analysis_failed")
        .when(null_percentage > POOR_NULL_PERCENTAGE, "poor")
        .when(null_percentage > FAIR_NULL_PERCENTAGE, "fair")
        .otherwise("good")
    )


def is_low_cardinality(distinct_count: Column, cardinality_ratio: Column) -> Column:
    """Check whether cardinality is low enough for a status or categorical column."""
    return _is_categorical(distinct_count, cardinality_ratio) | (
        distinct_count <= MAX_STATUS_VALUES
    )


def _is_categorical(distinct_count: Column, cardinality_ratio: Column) -> Column:
    return (cardinality_ratio < CATEGORY_RATIO) & (
        distinct_count <= MAX_CATEGORY_VALUES
    )


def business_pattern(distinct_count: Column, cardinality_ratio: Column) -> Column:
    """Infer a column's business pattern from its cardinality."""
    return (
        F.when(cardinality_ratio > IDENTIFIER_RATIO, "identifier")
        .when(_is_categorical(distinct_count, cardinality_ratio), "categorical")
        .when(distinct_count.between(1, MAX_STATUS_VALUES), "status_or_type")
        .otherwise("unknown")
    )


def analytical_utility(pattern: Column) -> Column:
    """Return 'high' for a recognized business pattern, otherwise 'medium'."""
    return F.when(pattern == "unknown", "medium").otherwise("high")


def recommendations(quality: Column, pattern: Column, coverage: Column) -> Column:
    """Return the array of recommendations for a column, which may be empty."""
    return array_of_non_null(
        map_lookup(quality, QUALITY_RECOMMENDATIONS),
        map_lookup(pattern, PATTERN_RECOMMENDATIONS),
        F.when(coverage > GOOD_COVERAGE, COVERAGE_RECOMMENDATION),
    )
