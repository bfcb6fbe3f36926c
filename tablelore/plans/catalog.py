"""Catalog and information schema jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablelore.cluster import checkpoint_to_shared_dir
from tablelore.operators import catalog, reconcile
from tablelore.plans.moving_company import FILE_TABLES
from tablelore.sources.output import OutputFolder
from tablelore.sources.tables import Tables


def _read_current_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.get_current_tables(Tables(spark, data_dir)["catalog_entries"])


def _write_drafts(tables: DataFrame, out_dir: str | None) -> DataFrame:
    drafts = checkpoint_to_shared_dir(catalog.build_drafts(tables))
    folder = OutputFolder.open(tables.sparkSession, out_dir)
    folder.upsert(
        "drafts", drafts.withColumns(catalog.render_draft_document()), ["table_id"]
    )
    return drafts


def catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables available in each database."""
    return catalog.group_tables_by_database(_read_current_tables(spark, data_dir))


def catalog_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete, ordered schema of every warehouse table."""
    return catalog.build_table_schemas(Tables(spark, data_dir)["schema_columns"])


def catalog_columns_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, type and nullability of every warehouse table's columns, in order."""
    return catalog.build_table_schemas(
        Tables(spark, data_dir)["schema_columns"], basic=True
    )


def file_table_schemas(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = FILE_TABLES
) -> DataFrame:
    """Build catalog rows for tables that exist only as files."""
    source = Tables(spark, data_dir)
    return catalog.catalog_columns_from_dataframes(
        spark, {name: source[name] for name in tables}
    )


def draft_descriptions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tables: Sequence[str] | None = None,
) -> DataFrame:
    """Draft a description for each named catalog table (all by default). Upserts ``drafts``."""
    selected_tables = catalog.filter_by_table_names(
        _read_current_tables(spark, data_dir), tables, "database_name"
    )
    return _write_drafts(selected_tables, out_dir).select(
        "table_id",
        "table_name",
        "full_table_name",
        "description",
        "has_table_comment",
        "columns_count",
        "draft_columns",
    )


def draft_latest_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Draft a description for the most recently changed table in each database.

    Limited to ``database`` if given. Upserts ``drafts``.
    """
    latest_tables = catalog.get_latest_tables(
        _read_current_tables(spark, data_dir), database
    )
    return _write_drafts(latest_tables, out_dir).select(
        "database_name",
        "table_id",
        "full_table_name",
        "changed_at",
        "columns_count",
        "has_table_comment",
    )


def schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect added columns, dropped columns and type changes between successive catalog versions."""
    return catalog.schema_changes(Tables(spark, data_dir)["catalog_entries"])


def refresh_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables that have no description or have changed since they were last described."""
    datasets = Tables(spark, data_dir).or_empty("stored_datasets")
    return reconcile.refresh_queue(
        _read_current_tables(spark, data_dir), datasets
    ).select(
        "table_id",
        "database_name",
        "table_name",
        "changed_at",
        "described_at",
        "reason",
        "queue_position",
    )
