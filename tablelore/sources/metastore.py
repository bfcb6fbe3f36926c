"""Read tables from the session catalog and convert them to the jobs' input schemas."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.catalog import Table

from tablelore.errors import NotFound
from tablelore.functions.names import derive_table_id
from tablelore.functions.text import quoted
from tablelore.operators.typed_values import to_warehouse_rows

_LISTING_SCHEMA = """
    database_name string, table_name string, table_comment string, details string,
    listed array<struct<col_name: string, col_type: string, col_comment: string,
                        is_nullable: boolean, is_partition: boolean, column_default: string>>"""


def _iter_tables(
    spark: SparkSession, databases: Sequence[str]
) -> Iterator[tuple[str, Table, str]]:
    for database in databases:
        database_exists = spark.catalog.databaseExists(database)
        tables = spark.catalog.listTables(database) if database_exists else []
        persistent_tables = [table for table in tables if not table.isTemporary]
        if not persistent_tables:
            raise NotFound(f"The catalog has no tables in database '{database}'")
        for table in persistent_tables:
            yield database, table, f"{quoted(database)}.{quoted(table.name)}"


def list_tables(spark: SparkSession, databases: Sequence[str]) -> DataFrame:
    """Return catalog metadata for each table in the given databases, without scanning any data."""

    def describe_table(database: str, table: Table, identifier: str) -> tuple:
        schema = spark.table(identifier).schema
        defaults = {
            field.name: field.metadata.get("CURRENT_DEFAULT") for field in schema
        }
        columns = [
            (
                c.name,
                c.dataType,
                c.description,
                c.nullable,
                c.isPartition,
                defaults[c.name],
            )
            for c in spark.catalog.listColumns(identifier)
        ]
        details = spark.sql(f"DESCRIBE EXTENDED {identifier} AS JSON").first()[0]
        return database, table.name, table.description, details, columns

    metadata_rows = [
        describe_table(*table_info) for table_info in _iter_tables(spark, databases)
    ]
    table_metadata = spark.createDataFrame(metadata_rows, _LISTING_SCHEMA)
    return table_metadata.withColumn(
        "table_id", derive_table_id("database_name", "table_name")
    )


def catalog_entries(table_metadata: DataFrame) -> DataFrame:
    """Convert ``list_tables`` output to ``catalog_entries`` rows at version 1."""

    def filter_columns(is_partition: bool) -> Column:
        return F.transform(
            F.filter("listed", lambda column: column["is_partition"] == is_partition),
            lambda column: column.dropFields(
                "is_nullable", "is_partition", "column_default"
            ),
        )

    created_time = F.get_json_object("details", "$.created_time")
    file_format = F.get_json_object("details", "$.provider")
    return table_metadata.select(
        "table_id",
        F.lit(1).alias("version_no"),
        "database_name",
        "table_name",
        created_time.cast("timestamp_ntz").alias("create_time"),
        F.lit(None).cast("timestamp_ntz").alias("update_time"),
        F.struct("table_comment", file_format.alias("classification")).alias(
            "table_params"
        ),
        filter_columns(False).alias("table_columns"),
        filter_columns(True).alias("partition_keys"),
    )


def schema_columns(table_metadata: DataFrame) -> DataFrame:
    """Convert ``list_tables`` output to ``schema_columns`` rows."""
    return table_metadata.select("*", F.posexplode("listed")).selectExpr(
        "table_id",
        "database_name AS table_schema",
        "table_name",
        "col.col_name AS column_name",
        "col.col_type AS data_type",
        "if(col.is_nullable, 'YES', 'NO') AS is_nullable",
        "pos + 1 AS ordinal_position",
        "col.column_default",
        "col.col_comment AS column_comment",
    )


def warehouse_rows(spark: SparkSession, databases: Sequence[str]) -> DataFrame:
    """Read all tables in the given databases as ``warehouse_rows``, with every cell as a string."""
    return to_warehouse_rows(
        (derive_table_id(F.lit(database), F.lit(table.name)), spark.table(identifier))
        for database, table, identifier in _iter_tables(spark, databases)
    )
