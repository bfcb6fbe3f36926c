"""Jobs that check the completeness and accuracy of the description store."""

from pyspark.sql import DataFrame, SparkSession

from tablelore.operators import audits, reconcile, store_objects
from tablelore.plans.inputs import read_store, read_warehouse
from tablelore.sources.tables import Tables


def store_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each collection's size, the cold-start status and a preview of object IDs."""
    return store_objects.summarize_collections(*read_store(spark, data_dir)).select(
        "collection",
        "object_count",
        "has_data",
        "table_count",
        "cold_start",
        "preview_ids",
    )


def verify_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the store contains the dataset and columns for each catalog table name."""
    entries = Tables(spark, data_dir)["catalog_entries"]
    return reconcile.verify_tables_in_store(
        entries, *read_store(spark, data_dir)
    ).select(
        "table_name", "dataset_found", "columns_found", "columns_total", "columns_exact"
    )


def validate_json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each JSON string field in the store is valid and has the expected structure."""
    return audits.audit_json_fields(*read_store(spark, data_dir))


def validate_sample_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the sample values in stored descriptions occur in the columns they describe."""
    stored_columns = Tables(spark, data_dir)["stored_columns"]
    return audits.audit_sample_values(stored_columns, *read_warehouse(spark, data_dir))


def diff_store_and_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find undocumented columns, orphaned descriptions and outdated data types."""
    source = Tables(spark, data_dir)
    return reconcile.diff_catalog_and_store(
        source["schema_columns"], source.or_empty("stored_columns")
    )


def description_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report description coverage and data quality per database."""
    warehouse = read_warehouse(spark, data_dir)
    store = read_store(spark, data_dir)
    return reconcile.coverage_by_database(*warehouse, *store)
