"""Stateful operators for the streaming jobs.

None of them uses a watermark, because late data must never be dropped. Per-row state is
therefore kept small: an ID or a digest, never the full row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelore.cluster import checkpoint_to_shared_dir
from tablelore.functions import grading
from tablelore.functions.arithmetic import percentage
from tablelore.functions.lists import collection_literal
from tablelore.functions.text import quoted
from tablelore.operators.cells import COLUMN_KEY, cells
from tablelore.operators.joins import union_all
from tablelore.operators.typed_profile import with_statistics

# Sentinel ordinal position for a table's row count; real columns start at 1.
ROW_COUNT_POSITION = 0
DAY_KEY = ["event_day", "column_name"]


def get_latest_versions(entries: DataFrame) -> DataFrame:
    """Return the latest version of each catalog table, with a ``versions_seen`` count."""
    return (
        entries.dropDuplicates(["table_id", "version_no"])
        .groupBy("table_id")
        .agg(
            F.max_by(F.struct("*"), "version_no").alias("entry"),
            F.count("*").alias("versions_seen"),
        )
        .select("entry.*", "versions_seen")
    )


def aggregate_cell_counts(df: DataFrame) -> DataFrame:
    """Compute each micro-batch's cell count updates by table and ordinal position.

    Emits one row with the running ``non_null_count``, plus one row with a null count for each
    new distinct value.

    Values are aggregated rather than deduplicated because only aggregation combines them before
    the shuffle. A value is new if all its occurrences have the same micro-batch timestamp.
    """
    value = F.col("cell_value").cast("binary")
    digest = F.when(F.length(value) < 32, value).otherwise(F.unhex(F.sha2(value, 256)))
    exploded_digest = F.explode(F.array(F.lit(None), digest))
    values = cells(df).select(*COLUMN_KEY, exploded_digest.alias("digest"))
    row_markers = df.select(
        "table_id", F.lit(ROW_COUNT_POSITION).alias("ordinal_position")
    )
    is_count_row = F.isnull("digest")
    return (
        union_all([values, row_markers])
        .withColumn("seen_at", F.current_timestamp())
        .groupBy(*COLUMN_KEY, "digest")
        .agg(
            F.count("*").alias("cells"),
            (F.min("seen_at") == F.max("seen_at")).alias("is_new"),
        )
        .filter(is_count_row | F.col("is_new"))
        .select(
            *COLUMN_KEY, F.when(is_count_row, F.col("cells")).alias("non_null_count")
        )
    )


def update_profiles(
    columns: DataFrame, existing_profiles: DataFrame, cell_counts: DataFrame
) -> DataFrame:
    """Return updated profiles for the tables with new rows in an ``aggregate_cell_counts`` batch."""
    updates = cell_counts.groupBy(*COLUMN_KEY).agg(
        F.max("non_null_count").alias("non_null_count"),
        F.count_if(F.isnull("non_null_count")).alias("distinct_count"),
    )
    updates = checkpoint_to_shared_dir(updates)
    row_counts = updates.filter(F.col("ordinal_position") == ROW_COUNT_POSITION)
    counts = (
        union_all([updates, existing_profiles])
        .groupBy(*COLUMN_KEY)
        .agg(
            F.max("non_null_count").alias("non_null_count"),
            F.sum("distinct_count").alias("distinct_count"),
        )
    )
    profiles = (
        columns.join(
            row_counts.selectExpr("table_id", "non_null_count AS total_rows"),
            "table_id",
        )
        .join(counts, COLUMN_KEY, "left")
        .fillna(0, ["non_null_count", "distinct_count"])
    )
    return with_statistics(profiles).select(existing_profiles.columns)


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Drop duplicate rows, identified by a 128-bit hash of all columns."""
    column_names = [quoted(name) for name in df.columns]
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_args = ", ".join(f"{name} IS NULL, {name}" for name in column_names)
    hash_columns = {
        f"_digest_{seed}": F.expr(f"xxhash64({seed}, {hash_args})") for seed in (0, 1)
    }
    return (
        df.withColumns(hash_columns)
        .dropDuplicates(list(hash_columns))
        .drop(*hash_columns)
    )


def aggregate_daily_rows(
    df: DataFrame, event_day: Column, is_late: Column
) -> DataFrame:
    """Aggregate on-time rows by day and keep each late row as a ``late`` struct, in a single pass."""
    null_count_exprs = ", ".join(
        f"count_if({quoted(name)} IS NULL)" for name in df.columns
    )
    late_row = F.when(is_late, F.struct(*map(quoted, df.columns)))
    return df.groupBy(event_day.alias("event_day"), late_row.alias("late")).agg(
        F.count("*").alias("rows"),
        F.map_from_arrays(
            collection_literal(df.columns), F.expr(f"array({null_count_exprs})")
        ).alias("nulls"),
    )


def compute_daily_column_counts(daily_aggregates: DataFrame) -> DataFrame:
    """Explode ``aggregate_daily_rows`` output into on-time, on-time null and late counts per column."""
    return daily_aggregates.selectExpr(
        "*", "explode(nulls) AS (column_name, missing)"
    ).selectExpr(
        *DAY_KEY,
        "if(late IS NULL, rows, 0) AS total_rows",
        "if(late IS NULL, 0, rows) AS late_rows",
        "if(late IS NULL, missing, 0) AS null_count",
    )


def compute_daily_quality(counts: DataFrame) -> DataFrame:
    """Sum ``compute_daily_column_counts`` output and set ``alert`` where the null rate is too high."""
    sums = [
        F.sum(name).alias(name) for name in ("total_rows", "late_rows", "null_count")
    ]
    exceeds_null_threshold = F.col("null_percentage") > grading.FAIR_NULL_PERCENTAGE
    return (
        counts.groupBy(*DAY_KEY)
        .agg(*sums)
        .withColumn(
            "null_percentage", percentage(F.col("null_count"), F.col("total_rows"))
        )
        .withColumn("alert", exceeds_null_threshold.eqNullSafe(True))
    )
