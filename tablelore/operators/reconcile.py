"""Reconcile the store with the catalog to find described, stale and orphaned entries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelore.description_format import COLUMNS
from tablelore.functions.arithmetic import percentage, total
from tablelore.functions.names import full_name, qualify_table_name
from tablelore.functions.text import map_lookup
from tablelore.operators import store_objects
from tablelore.operators.catalog import latest_first_order
from tablelore.operators.cell_profile import compute_null_ratios
from tablelore.operators.cells import COLUMN_KEY, to_store_naming
from tablelore.operators.joins import lookup_join
from tablelore.operators.ranking import first_per_key, latest_per_key, with_row_number
from tablelore.vocabulary import DEFAULT_DATABASE, TYPE_ALIASES


def verify_tables_in_store(
    entries: DataFrame,
    datasets: DataFrame,
    stored_columns: DataFrame,
    max_columns_found: int = 10,
) -> DataFrame:
    """Check that each catalog table name has a dataset in the store, and count its stored columns.

    A column counts towards every name that is a suffix of its parent table. Exploding each distinct
    parent into its suffixes, up to the length of the longest name, makes that match an equi-join.
    """
    table_names = entries.select("table_name").distinct()
    max_name_length = table_names.agg(
        F.coalesce(F.max(F.length("table_name")), F.lit(0))
    ).scalar()
    parent = F.col("parent_table")
    length = F.col("length")
    column_count = F.col("count")
    is_exact_match = (length == F.length(parent)) | F.right(
        parent, length + 1
    ).startswith(".")
    suffix_counts = (
        stored_columns.filter(parent.isNotNull())
        .groupBy(parent)
        .count()
        .withColumn("reach", F.least(F.length(parent), max_name_length))
        .withColumn("length", F.explode(F.sequence(F.lit(0), "reach")))
        .groupBy(F.right(parent, length).alias("table_name"))
        .agg(
            total(column_count).alias("columns_total"),
            total(column_count, where=is_exact_match).alias("columns_exact"),
        )
    )
    described_tables = datasets.groupBy("table_name").agg(
        F.lit(True).alias("dataset_found")
    )
    return (
        table_names.join(described_tables, "table_name", "left")
        .join(suffix_counts, "table_name", "left")
        .fillna({"dataset_found": False, "columns_total": 0, "columns_exact": 0})
        .withColumn(
            "columns_found",
            F.least("columns_total", F.lit(max_columns_found)).cast("int"),
        )
    )


def refresh_queue(tables: DataFrame, datasets: DataFrame) -> DataFrame:
    """Queue current tables with missing or stale descriptions, numbered per database, latest first."""
    described_tables = datasets.groupBy("full_table_name").agg(
        F.max("created_at").alias("described_at")
    )
    reason = F.when(F.isnull("described_at"), "undescribed").when(
        F.col("described_at") < F.col("changed_at"), "stale"
    )
    qualified_tables = tables.withColumn(
        "full_table_name", full_name("database_name", "table_name")
    )
    pending = (
        lookup_join(qualified_tables, described_tables, ["full_table_name"])
        .select("table_id", "database_name", "table_name", "changed_at", "described_at")
        .withColumn("reason", reason)
        .filter("reason IS NOT NULL")
    )
    return with_row_number(
        pending, ["database_name"], latest_first_order(), "queue_position"
    )


def with_schema_error(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Add ``schema_fault``: why a table cannot be described under its ``full_table_name``, or null."""
    name = full_name("table_schema", "table_name")
    name_bounds = columns.groupBy("table_id").agg(
        F.min(name).alias("first"), F.max(name).alias("last")
    )
    error = F.when(
        F.isnull("first"), "The information schema has no columns for it"
    ).when(
        F.expr("first != full_table_name OR last != full_table_name"),
        "The information schema lists its columns under another name",
    )
    validated = tables.join(name_bounds, "table_id", "left").withColumn(
        "schema_fault", error
    )
    return validated.drop("first", "last")


def with_refresh_outcome(
    reviewed_tables: DataFrame, datasets: DataFrame, stored_columns: DataFrame
) -> DataFrame:
    """Add each reviewed table's refresh ``outcome`` and its counts of objects removed and created."""
    table_names = datasets.select("full_table_name").union(
        stored_columns.select("parent_table")
    )
    is_published = F.col("validation_status").eqNullSafe("APPROVED")
    outcome = F.when(F.isnotnull("schema_fault"), "failed").when(
        is_published, "published"
    )
    outcome_cols = {
        "outcome": outcome.otherwise("rejected"),
        "objects_removed": F.coalesce(F.when(is_published, F.col("count")), F.lit(0)),
        "objects_created": F.when(is_published, F.col("objects")).otherwise(0),
    }
    with_counts = lookup_join(
        reviewed_tables,
        table_names.groupBy("full_table_name").count(),
        ["full_table_name"],
    )
    return with_counts.withColumns(outcome_cols).drop("count", "objects")


def _normalize_type(type_col: str) -> Column:
    lowered = F.lower(type_col)
    return F.coalesce(map_lookup(lowered, TYPE_ALIASES), lowered)


def diff_catalog_and_store(
    columns: DataFrame,
    stored_columns: DataFrame,
    default_database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Return the diff ``status`` of every catalog or stored column, matched case-insensitively."""
    join_keys = ["full_table_name", "column_name"]
    catalog_df = columns.select(
        F.lower(full_name("table_schema", "table_name")).alias("full_table_name"),
        F.lower("column_name").alias("column_name"),
        *COLUMN_KEY,
        _normalize_type("data_type").alias("catalog_type"),
    )
    store_df = stored_columns.filter(store_objects.has_complete_key(COLUMNS)).select(
        F.lower(qualify_table_name(F.col("parent_table"), default_database)).alias(
            "full_table_name"
        ),
        F.lower("column_name").alias("column_name"),
        "created_at",
        "object_id",
        _normalize_type("data_type").alias("stored_type"),
    )
    status = (
        F.when(F.isnull("object_id"), "undescribed")
        .when(F.isnull("table_id"), "orphan")
        .when(F.col("catalog_type") != F.col("stored_type"), "type_differs")
        .otherwise("ok")
    )
    return (
        first_per_key(catalog_df, join_keys, COLUMN_KEY)
        .join(
            latest_per_key(store_df, join_keys, ["created_at", "object_id"]),
            join_keys,
            "full",
        )
        .select(*join_keys, "table_id", "object_id", status.alias("status"))
    )


def coverage_by_database(
    columns: DataFrame, rows: DataFrame, datasets: DataFrame, stored_columns: DataFrame
) -> DataFrame:
    """Summarize table and column description coverage and data quality counts per database."""
    profiles = to_store_naming(
        compute_null_ratios(columns, rows), ["table_schema", "table_id", "data_quality"]
    )
    described_columns = store_objects.get_latest_objects(stored_columns).selectExpr(
        *COLUMNS.keys, "description != '' AS column_described"
    )
    described_tables = datasets.groupBy(
        F.col("full_table_name").alias("parent_table")
    ).agg(F.lit(True).alias("table_described"))
    joined = lookup_join(
        lookup_join(profiles, described_columns, COLUMNS.keys),
        described_tables,
        ["parent_table"],
    )
    table_stats = joined.groupBy("table_schema", "table_id").agg(
        F.bool_or("table_described").alias("table_described"),
        F.count("*").alias("column_count"),
        F.count_if("column_described").alias("described_columns"),
        F.count_if(F.col("data_quality") == "poor").alias("poor_columns"),
        F.count_if(F.col("data_quality") == "analysis_failed").alias("failed_columns"),
    )
    return table_stats.groupBy("table_schema").agg(
        F.count("*").alias("table_count"),
        F.count_if("table_described").alias("described_tables"),
        F.sum("column_count").alias("column_count"),
        F.sum("described_columns").alias("described_columns"),
        percentage(F.sum("described_columns"), F.sum("column_count")).alias(
            "coverage_percentage"
        ),
        F.sum("poor_columns").alias("poor_columns"),
        F.sum("failed_columns").alias("failed_columns"),
    )
