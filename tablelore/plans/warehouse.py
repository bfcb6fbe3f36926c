"""Jobs that sample, profile and enrich the columns of all warehouse tables in bulk."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablelore.cluster import checkpoint_to_shared_dir
from tablelore.operators import catalog, cell_profile, discovery, sampling
from tablelore.operators.cells import filter_rows_by_tables, build_table_range_filters
from tablelore.plans.inputs import (
    COLUMN_ID_FIELDS,
    read_enriched_values,
    read_warehouse,
)
from tablelore.plans.moving_company import MOVING_TABLES
from tablelore.sources.output import OutputFolder
from tablelore.sources.tables import Tables
from tablelore.vocabulary import DEFAULT_DATABASE

_RANKED_VALUE_COLUMNS = [*COLUMN_ID_FIELDS, "value_rank", "cell_value"]
_PROFILE_COLUMNS = [
    *COLUMN_ID_FIELDS,
    "total_rows",
    "non_null_count",
    "distinct_count",
    "null_percentage",
    "cardinality_ratio",
    "top_values_coverage",
    "data_quality",
    "business_pattern",
]


def sample_bernoulli(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return a random 5% sample of each table, capped at 100 rows per table."""
    rows = Tables(spark, data_dir)["warehouse_rows"]
    return sampling.bernoulli_sample(rows, seed=seed).select(
        "row_id", "table_id", "cells"
    )


def sample_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable 5% of each table's rows, at most 100."""
    rows = Tables(spark, data_dir)["warehouse_rows"]
    return sampling.hash_sample(rows).select(
        "row_id", "table_id", "sample_rank", "cells"
    )


def sample_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics and example values for each column from a sample of its table."""
    columns, rows = read_warehouse(spark, data_dir)
    return cell_profile.analyze_sample(
        columns, checkpoint_to_shared_dir(sampling.hash_sample(rows))
    ).select(
        *COLUMN_ID_FIELDS,
        "total_samples",
        "non_null_samples",
        "distinct_values",
        "null_percentage",
        "cardinality_ratio",
        "sample_values",
    )


def warehouse_profile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tables: Sequence[str] | None = None,
    parts: int = 1,
    resume: bool = False,
) -> DataFrame:
    """Profile the given tables (default: all) and return all saved profiles. Writes ``profiles``.

    Profiles are upserted by table and committed in ``parts`` batches. With ``resume``, tables
    that already have a profile are skipped.
    """
    output = OutputFolder.open(spark, out_dir)
    columns, rows = read_warehouse(spark, data_dir, tables)
    if resume:
        columns = output.unwritten("profiles", columns, ["table_id"])
        rows = filter_rows_by_tables(rows, columns)
    for range_filter in build_table_range_filters(columns, parts):
        profiles = cell_profile.build_column_profiles(
            columns.filter(range_filter), rows.filter(range_filter)
        )
        output.upsert("profiles", profiles.select(_PROFILE_COLUMNS), ["table_id"])
    return output.read("profiles")


def column_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's quality, business pattern, analytical utility and recommendations."""
    return cell_profile.build_column_profiles(*read_warehouse(spark, data_dir)).select(
        *COLUMN_ID_FIELDS,
        "data_quality",
        "business_pattern",
        "analytical_utility",
        "recommendations",
    )


def value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each column as numeric, temporal, code, categorical or text by value pattern."""
    return cell_profile.detect_value_patterns(*read_warehouse(spark, data_dir)).select(
        *COLUMN_ID_FIELDS,
        "value_type",
        "has_numeric",
        "has_dates",
        "has_codes",
        "typical_length",
    )


def infer_value_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's data type from its cells and flag conflicts with the declared type."""
    type_count_columns = ["null_cells", "int_cells", "float_cells", "string_cells"]
    inferred_types = cell_profile.infer_data_types(*read_warehouse(spark, data_dir))
    return inferred_types.select(
        *COLUMN_ID_FIELDS, *type_count_columns, "inferred_type", "conflicts"
    )


def semantic_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's standard semantic type using rules on its name and values."""
    semantic_types = cell_profile.infer_semantic_types(*read_warehouse(spark, data_dir))
    return semantic_types.select(*COLUMN_ID_FIELDS, "semantic_type", "decided_by")


def workflow_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect columns that track a business workflow and return their states."""
    states = cell_profile.detect_workflow_states(*read_warehouse(spark, data_dir))
    return states.select(*COLUMN_ID_FIELDS, "cell_value", "frequency", "percentage")


def frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent values of each column."""
    ranked_values = discovery.get_frequent_values(*read_warehouse(spark, data_dir))
    return ranked_values.select(*_RANKED_VALUE_COLUMNS, "frequency")


def value_meaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a short business meaning for each frequent value."""
    enriched_values = read_enriched_values(spark, data_dir)
    return enriched_values.select(
        *_RANKED_VALUE_COLUMNS, "frequency", "business_meaning"
    )


def searchable_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search terms for each frequent value."""
    return read_enriched_values(spark, data_dir).select(*_RANKED_VALUE_COLUMNS, "terms")


def query_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 20 cleaned search terms for each column."""
    columns = Tables(spark, data_dir)["schema_columns"]
    enriched_values = read_enriched_values(spark, data_dir, discovery.TERM_VALUES)
    return discovery.with_enrichment(columns, enriched_values).select(
        *COLUMN_ID_FIELDS, "query_ready_terms"
    )


def _discover_columns(
    source: Tables,
    columns: DataFrame,
    rows: DataFrame,
    keyed_rows: DataFrame,
    sample_size: int,
    out_dir: str | None,
) -> DataFrame:
    sample = checkpoint_to_shared_dir(
        sampling.hash_sample(keyed_rows, size=sample_size)
    )
    glossary = source.or_empty("glossary")
    discovered_columns = checkpoint_to_shared_dir(
        discovery.discover_columns(columns, rows, sample, glossary)
    )
    reports = discovery.table_reports(discovered_columns, sample, sample_size)
    OutputFolder.open(source.spark, out_dir).upsert(
        "table_reports", reports, ["table_id"], "json"
    )
    return discovered_columns.select(
        *COLUMN_ID_FIELDS,
        "status",
        "data_type",
        "sample_size",
        "null_percentage",
        "distinct_values",
        "sample_values",
        "value_type",
        "enriched_count",
        "query_ready_terms",
    )


def table_discovery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tables: Sequence[str] | None = None,
    sample_size: int = sampling.SAMPLE_SIZE,
    default_database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Run discovery on the given tables (default: all) and return one row per column.

    Writes ``table_reports`` as JSON. Table names are split at the first dot; unqualified names
    resolve to ``default_database``.
    """
    columns, rows = read_warehouse(spark, data_dir, tables, default_database)
    return _discover_columns(
        Tables(spark, data_dir), columns, rows, rows, sample_size, out_dir
    )


def file_table_discovery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tables: Sequence[str] = MOVING_TABLES,
    sample_size: int = sampling.SAMPLE_SIZE,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Like ``table_discovery``, but for file-based typed tables treated as part of ``database``."""
    source = Tables(spark, data_dir)
    columns, rows = catalog.to_warehouse_format(
        spark, {name: source[name] for name in tables}, database
    )
    return _discover_columns(
        source, columns, rows, sampling.with_content_row_id(rows), sample_size, out_dir
    )
