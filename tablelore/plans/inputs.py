"""Input readers shared by multiple jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablelore.operators import catalog, discovery
from tablelore.operators.cells import COLUMN_KEY, filter_rows_by_tables
from tablelore.sources.tables import Tables
from tablelore.vocabulary import DEFAULT_DATABASE

# Fields that identify a warehouse column in job results.
COLUMN_ID_FIELDS = [*COLUMN_KEY, "column_name"]


def read_warehouse(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] | None = None,
    default_database: str = DEFAULT_DATABASE,
) -> tuple[DataFrame, DataFrame]:
    """Read the column metadata and rows for ``tables`` (default: all)."""
    source = Tables(spark, data_dir)
    columns = source["schema_columns"]
    rows = source["warehouse_rows"]
    if tables is None:
        return columns, rows
    columns = catalog.filter_by_table_names(
        columns, tables, "table_schema", default_database
    )
    return columns, filter_rows_by_tables(rows, columns)


def read_enriched_values(
    spark: SparkSession, data_dir: str, limit: int = discovery.FREQUENT_VALUES
) -> DataFrame:
    """Return each warehouse column's frequent values, enriched with meanings and search terms."""
    glossary = Tables(spark, data_dir).or_empty("glossary")
    return discovery.enriched_values(*read_warehouse(spark, data_dir), glossary, limit)


def read_store(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the dataset and column collections, treating a missing collection as empty."""
    source = Tables(spark, data_dir)
    return source.or_empty("stored_datasets"), source.or_empty("stored_columns")
