"""Streaming jobs. Each ingests a table's files as they arrive and returns its output table.

Rerunning a job with the same ``out_dir`` processes only new files. With ``every``, the job blocks
and polls at that interval. Results are independent of arrival order, batch sizes and restarts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelore.cluster import repartition_to_cores, checkpoint_to_shared_dir
from tablelore.description_format import COLUMNS
from tablelore.operators import catalog, runs
from tablelore.operators.joins import union_all
from tablelore.plans.moving_company import FACT_TABLE, FACT_TABLE_SCHEMA
from tablelore.sources.output import TableChange, OutputFolder
from tablelore.sources.tables import Tables
from tablelore.store import DescriptionStore
from tablelore.streaming import aggregates
from tablelore.streaming.runner import commit_stream, run_stream

PROFILE_SCHEMA = """
    table_id bigint, ordinal_position int, column_name string, total_rows bigint,
    non_null_count bigint, distinct_count bigint, null_percentage double, data_quality string"""
DAILY_SCHEMA = """
    event_day date, column_name string, total_rows bigint, late_rows bigint, null_count bigint,
    null_percentage double, alert boolean"""


def _upsert_streaming_aggregate(
    table: str,
    aggregate: DataFrame,
    keys: list[str],
    out_dir: str | None,
    every: str | None,
) -> DataFrame:
    """Keep a table in sync with a streaming aggregate by upserting the changed rows."""
    folder = OutputFolder.open(aggregate.sparkSession, out_dir)
    commit_stream(
        table,
        aggregate,
        folder,
        lambda batch_df: {table: TableChange(batch_df, keys)},
        every,
    )
    return folder.read(table, aggregate.schema)


def stream_catalog_drafts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Rebuild a table's draft whenever a newer catalog version arrives. Writes ``drafts``."""
    versions = aggregates.get_latest_versions(
        Tables(spark, data_dir).stream("catalog_entries")
    )
    drafts = catalog.build_drafts(versions).withColumns(catalog.render_draft_document())
    return _upsert_streaming_aggregate(
        "drafts", drafts, ["table_id"], out_dir, every
    ).select(
        "table_id",
        "version_no",
        "full_table_name",
        "description",
        "columns_count",
        "versions_seen",
    )


def stream_run_progress(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track each run's progress and resume point as replies arrive. Writes ``run_status``."""
    progress = runs.compute_run_progress(
        Tables(spark, data_dir).stream("agent_replies")
    )
    return _upsert_streaming_aggregate(
        "run_status", progress, runs.RUN_KEY, out_dir, every
    )


def stream_column_profile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain exact counts and a quality grade per warehouse column. Writes ``live_profiles``."""
    source = Tables(spark, data_dir)
    folder = OutputFolder.open(spark, out_dir)

    def build_changes(batch_df: DataFrame) -> dict[str, TableChange]:
        existing_profiles = folder.read("live_profiles", PROFILE_SCHEMA)
        profiles = aggregates.update_profiles(
            source["schema_columns"], existing_profiles, batch_df
        )
        return {"live_profiles": TableChange(profiles, ["table_id"])}

    cell_counts = aggregates.aggregate_cell_counts(source.stream("warehouse_rows"))
    commit_stream("live_profiles", cell_counts, folder, build_changes, every)
    return folder.read("live_profiles", PROFILE_SCHEMA)


def stream_daily_quality(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    late_after_hours: int = 168,
) -> DataFrame:
    """Monitor the fact table's daily completeness. Writes ``daily_quality`` and ``late_rows``."""
    folder = OutputFolder.open(spark, out_dir)
    deadline = F.col("updated_at") + F.make_dt_interval(hours=F.lit(late_after_hours))
    is_late = F.col("loaded_at") > deadline
    event_day = F.col("updated_at").cast("date")

    def build_changes(batch_df: DataFrame) -> dict[str, TableChange]:
        daily_aggregates = checkpoint_to_shared_dir(
            aggregates.aggregate_daily_rows(batch_df, event_day, is_late)
        )
        batch_counts = aggregates.compute_daily_column_counts(daily_aggregates)
        all_counts = union_all(
            [batch_counts, folder.read("daily_quality", DAILY_SCHEMA)]
        )
        return {
            "daily_quality": TableChange(
                aggregates.compute_daily_quality(all_counts), replaces_all=True
            ),
            "late_rows": TableChange(
                daily_aggregates.filter("late IS NOT NULL").select("late.*")
            ),
        }

    facts = Tables(spark, data_dir).stream(FACT_TABLE, FACT_TABLE_SCHEMA)
    commit_stream(
        "daily_quality",
        aggregates.deduplicate_rows(facts),
        folder,
        build_changes,
        every,
    )
    return folder.read("daily_quality", DAILY_SCHEMA)


def stream_ingest_descriptions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert description files into the store in ``out_dir`` and return its column collection."""
    store = DescriptionStore.open(spark, out_dir)
    files = Tables(spark, data_dir).stream("description_files")
    # The store skips files it has already ingested, so replaying a batch is idempotent.
    run_stream(
        "ingest",
        files,
        store.folder,
        lambda batch_df, _: store.upsert(repartition_to_cores(batch_df)),
        every,
    )
    return store.objects(COLUMNS).select(
        *COLUMNS.keys,
        "file_id",
        "business_name",
        "semantic_type",
        "description",
        "sample_values"
    )
