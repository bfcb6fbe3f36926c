"""Jobs that import warehouse databases and export documents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelore.operators import catalog
from tablelore.sources import metastore
from tablelore.sources.documents import export_files
from tablelore.sources.output import TableChange, OutputFolder
from tablelore.sources.tables import SCHEMAS, Tables


def import_databases(
    spark: SparkSession, data_dir: str, databases: Sequence[str]
) -> DataFrame:
    """Copy databases from the session catalog into ``data_dir`` for downstream jobs.

    Writes ``catalog_entries``, ``schema_columns`` and ``warehouse_rows``. Later imports overwrite
    the last two and append a catalog version for each table whose definition has changed.
    """
    folder = OutputFolder(spark, data_dir)
    table_listing = metastore.list_tables(spark, databases)
    existing_tables = catalog.get_current_tables(
        folder.read("catalog_entries", SCHEMAS["catalog_entries"])
    )
    new_versions = catalog.get_new_or_changed_entries(
        metastore.catalog_entries(table_listing), existing_tables
    )
    folder.commit(
        {
            "catalog_entries": TableChange(new_versions),
            "schema_columns": TableChange(
                metastore.schema_columns(table_listing), replaces_all=True
            ),
            "warehouse_rows": TableChange(
                metastore.warehouse_rows(spark, databases), replaces_all=True
            ),
        }
    )
    return catalog.group_tables_by_database(table_listing)


def export_documents(
    spark: SparkSession, data_dir: str, table: str, to_dir: str
) -> DataFrame:
    """Export each document in ``table`` (e.g. ``drafts``) as a separate file under ``to_dir``."""
    files_written = export_files(
        Tables(spark, data_dir)[table].filter("body IS NOT NULL"), to_dir
    )
    return spark.range(1).select(F.lit(files_written).alias("files_written"))
