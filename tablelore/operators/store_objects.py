"""Object IDs, version resolution and upserts for the description store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelore.description_format import COLUMNS, DATASETS, Collection
from tablelore.functions.text import null_if_empty
from tablelore.operators import descriptions
from tablelore.operators.joins import union_all
from tablelore.operators.ranking import latest_per_key

# Sort order for an object's versions. Objects without a source file have no file_id or entry_no.
RECENCY_ORDER = ["created_at", "file_id", "entry_no", "object_id"]
LINEAGE_COLUMNS = ["object_id", "file_id", "entry_no"]


def _object_id() -> Column:
    return F.xxhash64("file_id", "file_path", "entry_no")


def new_objects(parsed: DataFrame, collection: Collection) -> DataFrame:
    """Build the rows to add to a collection from parsed description files.

    Object IDs are derived from the source file and entry number, so they are stable across reloads.
    """
    if collection is DATASETS:
        objects = descriptions.extract_dataset_objects(parsed).withColumn(
            "entry_no", F.lit(0)
        )
    else:
        objects = descriptions.extract_column_objects(parsed)
    return objects.select(
        _object_id().alias("object_id"),
        F.col("modified_at").alias("created_at"),
        *[field.column for field in collection.fields],
        F.lit(None).cast("array<float>").alias("embedding"),
        "file_id",
        "entry_no",
    )


def join_source_files(objects: DataFrame, files: DataFrame, how: str) -> DataFrame:
    """Join objects to their source files; 'left_anti' returns objects not from these files."""
    paths = files.select(F.col("file_id").alias("its_id"), "file_path")
    join_condition = (F.col("file_id") == F.col("its_id")) & (
        F.col("object_id") == _object_id()
    )
    return objects.join(paths, join_condition, how).drop("its_id")


def has_complete_key(collection: Collection) -> Column:
    """Check that all of an object's key columns are non-null and non-empty."""
    return F.expr(
        " AND ".join(f"{key} IS NOT NULL AND {key} != ''" for key in collection.keys)
    )


def get_latest_objects(
    objects: DataFrame, collection: Collection = COLUMNS
) -> DataFrame:
    """Return the latest version of each object that has a complete key."""
    order_cols = [name for name in RECENCY_ORDER if name in objects.columns]
    return latest_per_key(
        objects.filter(has_complete_key(collection)), collection.keys, order_cols
    )


def merge(stored: DataFrame, incoming: DataFrame, collection: Collection) -> DataFrame:
    """Upsert incoming objects, keeping the latest per key with its ``action`` and ``versions``."""
    stored = stored.withColumn("is_stored", F.lit(True))
    candidates = union_all([incoming.withColumn("is_stored", F.lit(False)), stored])
    latest = F.max_by(
        F.struct(*candidates.columns), F.struct(*RECENCY_ORDER, "is_stored")
    )
    action = (
        F.when(F.col("winner.is_stored"), "kept")
        .when(F.col("was_stored"), "updated")
        .otherwise("inserted")
    )
    return (
        candidates.filter(has_complete_key(collection))
        .groupBy(*collection.keys)
        .agg(
            latest.alias("winner"),
            F.bool_or("is_stored").alias("was_stored"),
            F.count("*").alias("versions"),
        )
        .select("winner.*", action.alias("action"), "versions")
        .drop("is_stored")
    )


def to_common_schema(objects: DataFrame, collection: Collection) -> DataFrame:
    """Add ``collection``, ``full_table_name`` and ``column_name`` to either collection's rows."""
    table_key, *column_keys = collection.keys
    return objects.withColumns(
        {
            "collection": F.lit(collection.name),
            "full_table_name": F.col(table_key),
            "column_name": F.col(column_keys[0]) if column_keys else F.lit(""),
        }
    )


def summarize_collections(datasets: DataFrame, columns: DataFrame) -> DataFrame:
    """Summarize each collection: object and table counts, preview IDs and a cold-start flag."""
    preview_ids = F.array_distinct(
        F.array_compact(F.array(F.min("object_id"), F.max("object_id")))
    )
    summaries = union_all(
        objects.agg(
            F.lit(collection.name).alias("collection"),
            F.count("*").alias("object_count"),
            (F.count("*") > 0).alias("has_data"),
            F.count_distinct(null_if_empty(F.col(collection.keys[0]))).alias(
                "table_count"
            ),
            preview_ids.alias("preview_ids"),
        )
        for collection, objects in ((DATASETS, datasets), (COLUMNS, columns))
    )
    combined = summaries.agg(
        F.collect_list(F.struct("*")).alias("sizes"),
        (~F.bool_or("has_data")).alias("cold_start"),
    )
    return combined.select(F.inline("sizes"), "cold_start")
