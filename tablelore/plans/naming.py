"""Jobs that analyze column names and suggest business names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelore.functions.names import readable_name
from tablelore.operators import naming
from tablelore.plans.inputs import COLUMN_ID_FIELDS
from tablelore.sources.tables import Tables


def readable_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each technical column name to a human-readable name using rules."""
    readable_name_col = readable_name(F.col("column_name")).alias("readable_name")
    return Tables(spark, data_dir)["schema_columns"].select(
        *COLUMN_ID_FIELDS, readable_name_col
    )


def business_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each column's business name from the model's reply, with a rule-based fallback."""
    source = Tables(spark, data_dir)
    resolved_names = naming.resolve_business_names(
        source["schema_columns"], source["agent_replies"]
    )
    return resolved_names.drop("reasoning", "context")


def column_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each table's columns into business areas by the keywords in their names."""
    return naming.group_columns_by_context(Tables(spark, data_dir)["schema_columns"])


def reuse_column_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a business name for each column based on same-named columns in other tables."""
    source = Tables(spark, data_dir)
    suggestions = naming.suggest_from_precedents(
        source["schema_columns"], source.or_empty("stored_columns")
    )
    return suggestions.withColumnRenamed("suggestion", "suggested_name")


def naming_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find column names with conflicting business names or semantic types in the store."""
    return naming.find_naming_conflicts(
        Tables(spark, data_dir)["stored_columns"]
    ).select(
        "name_stem",
        "column_count",
        "name_count",
        "type_count",
        "usual_name",
        "usual_type",
        "deviating_columns",
    )


def synonym_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group synonymous technical column names, linked by shared business names."""
    return naming.find_synonym_groups(Tables(spark, data_dir)["stored_columns"])


def mine_abbreviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an abbreviation dictionary from stored descriptions."""
    return naming.extract_abbreviations(Tables(spark, data_dir)["stored_columns"])
