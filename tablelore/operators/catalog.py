"""Catalog operators: current tables, schemas, draft descriptions and schema change detection."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tablelore.errors import NotFound
from tablelore.functions.lists import (
    array_or_empty,
    collect_sorted_list,
    compact_array,
    bind_once,
)
from tablelore.functions.names import (
    document_file_name,
    full_name,
    split_table_name,
    derive_table_id,
)
from tablelore.functions.text import or_empty
from tablelore.functions.yaml_text import render_description_yaml
from tablelore.operators.ranking import (
    first_per_key,
    latest_per_key,
    with_previous_value,
)
from tablelore.operators.typed_values import to_warehouse_rows
from tablelore.vocabulary import DEFAULT_DATABASE


def filter_by_table_names(
    catalog_df: DataFrame,
    table_names: Iterable[str] | None,
    database_column: str,
    default_database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Return the catalog rows for the named tables, or all rows if ``table_names`` is None.

    Raises ``NotFound`` if any of the tables is missing from the catalog.
    """
    if table_names is None:
        return catalog_df
    requested = {split_table_name(name, default_database) for name in table_names}
    pairs = [F.lit(list(pair)) for pair in sorted(requested)]
    matched_df = catalog_df.filter(
        F.col("table_name").isin([table for _, table in requested])
    )
    matched_df = matched_df.filter(F.array(database_column, "table_name").isin(pairs))
    found = set(
        map(
            tuple, matched_df.select(database_column, "table_name").distinct().collect()
        )
    )
    if found != requested:
        missing = ", ".join(".".join(pair) for pair in sorted(requested - found))
        raise NotFound(f"The catalog has no table {missing}")
    return matched_df


def changed_at() -> Column:
    """Return a catalog entry's update time, falling back to its creation time."""
    return F.coalesce("update_time", "create_time")


def latest_first_order() -> list[Column]:
    """Return sort expressions that put a database's most recently changed tables first."""
    return [F.desc("changed_at"), F.asc("table_name"), F.asc("table_id")]


def get_current_tables(entries_df: DataFrame) -> DataFrame:
    """Return the latest version of each table, with a ``changed_at`` column."""
    current_df = latest_per_key(entries_df, ["table_id"], ["version_no"])
    return current_df.withColumn("changed_at", changed_at())


def get_new_or_changed_entries(
    incoming_df: DataFrame, tables_df: DataFrame
) -> DataFrame:
    """Return the incoming catalog entries that are new or differ from the current tables."""
    definition = F.struct("table_params", "table_columns", "partition_keys")
    existing_df = tables_df.select(
        "table_id", F.col("version_no").alias("last_no"), definition.alias("last")
    )
    return (
        incoming_df.join(existing_df, "table_id", "left")
        .filter(~definition.eqNullSafe(F.col("last")))
        .withColumn("version_no", F.coalesce(F.col("last_no") + 1, "version_no"))
        .withColumn("update_time", F.when(F.isnotnull("last_no"), F.localtimestamp()))
        .select(incoming_df.columns)
    )


def filter_by_database(tables_df: DataFrame, database: str | None) -> DataFrame:
    """Filter tables to ``database``, if given. Raises ``NotFound`` if it has no tables."""
    if database is not None:
        tables_df = tables_df.filter(F.col("database_name") == database)
        if tables_df.isEmpty():
            raise NotFound(f"The catalog has no tables in database '{database}'")
    return tables_df


def get_latest_tables(tables_df: DataFrame, database: str | None = None) -> DataFrame:
    """Return the most recently changed current table in each database, or only in ``database``."""
    return first_per_key(
        filter_by_database(tables_df, database), ["database_name"], latest_first_order()
    )


def group_tables_by_database(tables_df: DataFrame) -> DataFrame:
    """Return one row per database with the count and sorted names of its current tables."""
    return tables_df.groupBy("database_name").agg(
        F.count("*").alias("table_count"),
        F.sort_array(F.collect_list("table_name")).alias("table_names"),
    )


def _draft_columns(array_column: str, is_partition: bool) -> Column:
    return F.transform(
        compact_array(array_column),
        lambda column: F.struct(
            column["col_name"].alias("column_name"),
            column["col_type"].alias("data_type"),
            or_empty(column["col_comment"]).alias("description"),
            F.lit(is_partition).alias("is_partition"),
        ),
    )


def build_drafts(tables_df: DataFrame) -> DataFrame:
    """Build a draft description for each catalog entry from its names, types and comments."""
    comment = or_empty("table_params.table_comment")
    columns = F.concat(
        _draft_columns("table_columns", False), _draft_columns("partition_keys", True)
    )
    return tables_df.withColumns(
        {
            "changed_at": changed_at(),
            "full_table_name": full_name("database_name", "table_name"),
            "description": comment,
            "has_table_comment": comment != "",
            "columns_count": F.size(compact_array("table_columns")),
            "draft_columns": columns,
        }
    ).drop(
        "create_time", "update_time", "table_params", "table_columns", "partition_keys"
    )


def render_draft_document() -> dict[str, Column]:
    """Render ``file_path`` and ``body`` for a ``build_drafts`` row, in the store's input format.

    The file name includes the table's last change time, so drafting a version is idempotent.
    A directory per table prevents collisions between tables with the same name and timestamp.
    """
    full_table_name = F.col("full_table_name")
    file_name = document_file_name(
        "database_name", "table_name", F.col("changed_at"), ".yaml"
    )
    body = render_description_yaml(
        {
            "tableName": F.col("table_name"),
            "athenaTableName": full_table_name,
            "description": F.col("description"),
        },
        F.col("draft_columns"),
        lambda column: {
            "columnName": column["column_name"],
            "athenaDataType": column["data_type"],
            "parentAthenaTableName": full_table_name,
            "description": column["description"],
            "isPartition": column["is_partition"],
        },
    )
    return {
        "file_path": F.format_string("table-%d/%s", "table_id", file_name),
        "body": body,
    }


def schema_agg_exprs(basic: bool = False) -> list[Column]:
    """Return aggregate expressions for a table's full name, column count and ordered columns."""
    fields = [
        F.col("column_name"),
        F.coalesce("data_type", F.lit("unknown")).alias("data_type"),
        F.coalesce("is_nullable", F.lit("YES")).alias("is_nullable"),
    ]
    if not basic:
        text_fields = [
            or_empty(name).alias(name) for name in ("column_default", "column_comment")
        ]
        fields = [F.col("ordinal_position"), *fields, *text_fields]
    table_name = full_name("table_schema", "table_name")
    return [
        F.min_by(table_name, "ordinal_position").alias("full_table_name"),
        F.count("*").cast("int").alias("columns_found"),
        collect_sorted_list(F.struct(*fields), ["ordinal_position"]).alias(
            "table_columns"
        ),
    ]


def build_table_schemas(columns_df: DataFrame, basic: bool = False) -> DataFrame:
    """Return one row per information schema table, with ordered columns and defaults for nulls.

    The ``basic`` form lists only each column's name, type and nullability.
    """
    return columns_df.groupBy("table_id").agg(*schema_agg_exprs(basic))


def _type_name(data_type: DataType) -> str:
    name = data_type.simpleString().partition("<")[0].partition("(")[0]
    return name.removesuffix("_ntz")


def catalog_columns_from_dataframes(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Build catalog rows for unregistered tables from their schemas, without reading any data."""
    rows = [
        {
            "table_name": name,
            "ordinal_position": pa.scalar(position, pa.int32()),
            "column_name": field.name,
            "type_name": _type_name(field.dataType),
            "data_type": field.dataType.simpleString(),
            "is_nullable": "YES" if field.nullable else "NO",
        }
        for name, df in tables.items()
        for position, field in enumerate(df.schema, 1)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def to_warehouse_format(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    database: str = DEFAULT_DATABASE,
) -> tuple[DataFrame, DataFrame]:
    """Convert typed tables to the catalog columns and text rows that warehouse operators expect."""
    null_string = F.lit(None).cast("string")
    columns_df = catalog_columns_from_dataframes(spark, tables).withColumns(
        {
            "table_id": derive_table_id(F.lit(database), "table_name"),
            "table_schema": F.lit(database),
            "column_default": null_string,
            "column_comment": null_string,
        }
    )
    table_ids = [derive_table_id(F.lit(database), F.lit(name)) for name in tables]
    return columns_df, to_warehouse_rows(zip(table_ids, tables.values()))


def _typed_columns() -> Column:
    """Return a version's (name, type) pairs, partition keys last, keeping the first per name."""
    all_columns = F.concat(
        array_or_empty("table_columns"), array_or_empty("partition_keys")
    )
    named_columns = F.filter(all_columns, lambda column: column["col_name"].isNotNull())
    pairs = F.transform(
        named_columns,
        lambda c: F.struct(c["col_name"].alias("name"), c["col_type"].alias("type")),
    )

    def deduplicate_by_name(names: Column) -> Column:
        return F.filter(
            pairs, lambda pair, i: F.array_position(names, pair["name"]) == i + 1
        )

    return bind_once(named_columns["col_name"], deduplicate_by_name)


def schema_changes(entries_df: DataFrame) -> DataFrame:
    """Return the columns added, dropped or retyped between consecutive versions of each table."""
    versions_df = entries_df.select(
        "table_id", "version_no", _typed_columns().alias("columns")
    )
    pairs_df = with_previous_value(
        versions_df.distinct(), "table_id", "version_no", "columns"
    )
    symmetric_diff = F.concat(
        F.array_except("columns", "previous"), F.array_except("previous", "columns")
    )
    candidates_df = pairs_df.withColumn(
        "column_name", F.explode(F.array_distinct(symmetric_diff["name"]))
    )

    def find_column(array_column: str) -> Column:
        return F.get(
            F.filter(
                array_column, lambda column: column["name"] == F.col("column_name")
            ),
            0,
        )

    old, new = F.col("old"), F.col("new")
    change_kind = (
        F.when(old.isNull(), "added").when(new.isNull(), "dropped").otherwise("retyped")
    )
    return (
        candidates_df.withColumns(
            {"old": find_column("previous"), "new": find_column("columns")}
        )
        .filter(~old.eqNullSafe(new))
        .select(
            "table_id",
            "version_no",
            "column_name",
            change_kind.alias("change_kind"),
            old["type"].alias("old_type"),
            new["type"].alias("new_type"),
        )
    )
