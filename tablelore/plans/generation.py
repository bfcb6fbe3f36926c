"""Jobs that generate descriptions from model replies and audit the model's output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelore.cluster import checkpoint_to_shared_dir
from tablelore.operators import audits, catalog, descriptions, runs
from tablelore.operators.joins import broadcast_or_salted_join
from tablelore.operators.runs import RUN_KEY
from tablelore.plans.inputs import read_warehouse
from tablelore.sources.output import TableChange, OutputFolder
from tablelore.sources.tables import Tables
from tablelore.store import DescriptionStore


def _load_run_outcomes(
    source: Tables, tables: Sequence[str] | None = None, latest_in: str | None = None
) -> DataFrame:
    selected_tables = catalog.get_current_tables(source["catalog_entries"])
    selected_tables = catalog.filter_by_table_names(
        selected_tables, tables, "database_name"
    )
    if latest_in is not None:
        selected_tables = catalog.get_latest_tables(selected_tables, latest_in)
    replies = source["agent_replies"]
    if tables is not None or latest_in is not None:
        replies = broadcast_or_salted_join(
            replies,
            selected_tables.select("table_id"),
            ["table_id"],
            spread_by="reply_id",
        )
    return runs.resolve_run_outcomes(runs.get_run_results(replies), selected_tables)


def generate_metadata(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tables: Sequence[str] | None = None,
    latest_in: str | None = None,
) -> DataFrame:
    """Build each run's documents and summary from the model's replies.

    Processes runs for the given ``tables``, the latest table in database ``latest_in``, or all
    tables. Writes ``documents`` (draft, description and validation record) and ``runs`` (summaries,
    including failure reasons). Writes are incremental: a rerun writes only runs that are new or
    whose replies or table have changed.
    """
    folder = OutputFolder.open(spark, out_dir)
    outcomes = checkpoint_to_shared_dir(
        _load_run_outcomes(Tables(spark, data_dir), tables, latest_in)
    )
    pending = folder.unwritten("runs", outcomes, [*RUN_KEY, "inputs"])
    if not pending.isEmpty():
        folder.commit(
            {
                "runs": TableChange(runs.build_run_summaries(pending), RUN_KEY),
                "documents": TableChange(runs.build_run_documents(pending), RUN_KEY),
            }
        )
    return runs.build_run_summaries(outcomes).select(
        *RUN_KEY,
        "status",
        "full_table_name",
        "columns_count",
        "validation_status",
        "validation_score",
        "files_saved",
        "ready",
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the ``generate_metadata`` run summaries, including file names and failure reasons."""
    return runs.build_run_summaries(_load_run_outcomes(Tables(spark, data_dir))).drop(
        "inputs"
    )


def publish_approved_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each table's latest approved, loadable description to the store in ``out_dir``.

    Replaces the table's previously published description and records the published file in
    ``publications``. All other runs are written to ``rework`` with their outcome. Reruns are
    idempotent.
    """
    store = DescriptionStore.open(spark, out_dir)
    screened = checkpoint_to_shared_dir(
        runs.screen_for_publication(_load_run_outcomes(Tables(spark, data_dir)))
    )
    outcomes = checkpoint_to_shared_dir(runs.with_publication_outcome(screened))
    is_published = F.col("outcome") == "published"
    rework_change = TableChange(
        outcomes.filter(~is_published).select(*RUN_KEY, "outcome"), replaces_all=True
    )
    tables = outcomes.select("table_id").distinct()
    store.publish(
        outcomes.filter(is_published).drop("outcome", "run_id"),
        tables,
        rework=rework_change,
    )
    objects_created = F.when(is_published, F.col("total_objects_created")).otherwise(0)
    report = descriptions.build_load_report(outcomes)
    return report.select(*RUN_KEY, "outcome", objects_created.alias("objects_created"))


def extract_description_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the YAML description from each run's free-text reply."""
    results = runs.get_run_results(Tables(spark, data_dir)["agent_replies"])
    return results.filter("described IS NOT NULL").select(
        *RUN_KEY, "found_by", "yaml_text"
    )


def extract_validation_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the JSON payload, status and score from each free-text validation reply."""
    verdicts = runs.get_validation_verdicts(Tables(spark, data_dir)["agent_replies"])
    return verdicts.select(
        "reply_id", "payload", "validation_status", "validation_score"
    )


def audit_run_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag approved descriptions that are malformed, omit columns or list nonexistent ones."""
    source = Tables(spark, data_dir)
    results = runs.get_run_results(source["agent_replies"])
    return audits.audit_descriptions(results, source["schema_columns"]).select(
        *RUN_KEY,
        "technical_status",
        "model_status",
        "missing_columns",
        "invented_columns",
        "wrongly_approved",
    )


def audit_discovery_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate columns and null percentages in the model's discovery reports against the data."""
    replies = Tables(spark, data_dir)["agent_replies"]
    return audits.audit_discoveries(replies, *read_warehouse(spark, data_dir))
