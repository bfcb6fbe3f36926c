"""Jobs that generate rule-based table descriptions from warehouse rows and stored metadata."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelore.cluster import checkpoint_to_shared_dir, with_shuffle_cleanup, reread
from tablelore.description_format import COLUMNS, DATASETS, Collection
from tablelore.functions.names import full_name
from tablelore.operators import (
    authoring,
    business_review,
    catalog,
    descriptions,
    keys,
    reconcile,
    sampling,
    table_patterns,
)
from tablelore.operators.cells import COLUMN_KEY, filter_rows_by_tables
from tablelore.operators.joins import lookup_join
from tablelore.operators.store_search import COLUMN_MATCHES
from tablelore.plans.inputs import COLUMN_ID_FIELDS, read_warehouse
from tablelore.sources.output import TableChange, OutputFolder
from tablelore.sources.tables import Tables
from tablelore.store import DescriptionStore
from tablelore.text_index import TextIndex

_DESCRIPTION_FILE_COLUMNS = ["table_id", "file_id", "file_path", "modified_at", "body"]


def _search_similar_columns(
    described: DataFrame, index: TextIndex, limit: int = COLUMN_MATCHES
) -> DataFrame:
    query_columns = described.select(
        *COLUMN_KEY, "parent_table", "business_name", "column_comment", "semantic_type"
    )
    query_embeddings = index.updated().embed(
        query_columns, *table_patterns.search_text()
    )
    return table_patterns.find_similar_columns(query_embeddings, index.objects(), limit)


def _generate_descriptions(
    source: Tables, columns: DataFrame, index: TextIndex
) -> DataFrame:
    """Generate business descriptions for the tables in ``columns``.

    Foreign key discovery is limited to the databases that contain those tables.
    """
    databases = columns.select("table_schema").distinct()
    rows = source["warehouse_rows"]
    database_columns = lookup_join(
        source["schema_columns"], databases, ["table_schema"], "left_semi"
    )
    inclusions = keys.discover_foreign_keys(
        database_columns, filter_rows_by_tables(rows, database_columns)
    )
    foreign_keys = reread(
        keys.suggest_foreign_key_targets(database_columns, inclusions)
    )
    described = reread(
        authoring.describe_columns_by_rules(
            columns, filter_rows_by_tables(rows, columns)
        )
    )
    enriched_columns = authoring.enrich_column_descriptions(
        authoring.with_suggested_links(described, foreign_keys),
        source.or_empty("glossary"),
        index.store.or_empty(COLUMNS.table),
        reread(_search_similar_columns(described, index, limit=1)),
    )
    current_tables = catalog.get_current_tables(source["catalog_entries"])
    datasets = index.store.or_empty(DATASETS.table)
    return reread(
        authoring.enrich_table_descriptions(enriched_columns, current_tables, datasets)
    )


def describe_by_rules(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tables: Sequence[str] | None = None,
) -> DataFrame:
    """Generate rule-based descriptions for ``tables`` (default: all), returning one row per column.

    Upserts one ready-to-load file per table into ``description_files``, so a rerun replaces the
    table's file.
    """
    columns = checkpoint_to_shared_dir(
        authoring.describe_columns_by_rules(*read_warehouse(spark, data_dir, tables))
    )
    files = authoring.to_description_files(
        authoring.describe_tables_by_rules(columns)
    ).select(_DESCRIPTION_FILE_COLUMNS)
    OutputFolder.open(spark, out_dir).upsert("description_files", files, ["table_id"])
    return columns.select(
        *COLUMN_ID_FIELDS,
        "parent_table",
        "data_type",
        "business_name",
        "description",
        "semantic_type",
        "sample_values",
        "is_primary_key",
    )


def discover_table_patterns(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tables: Sequence[str] | None = None,
) -> DataFrame:
    """Report each table's business areas, supported analyses and similar stored columns.

    Processes ``tables`` (default: all) and writes ``pattern_reports`` as gzipped JSON with
    per-column details. A column is never matched against its own table's descriptions, and has no
    matches if there is no store.
    """
    folder = OutputFolder.open(spark, out_dir)
    columns, rows = read_warehouse(spark, data_dir, tables)
    described = reread(authoring.describe_columns_by_rules(columns, rows))
    similar_columns = _search_similar_columns(
        described, TextIndex(folder, Tables(spark, data_dir), COLUMNS)
    )
    reports = table_patterns.pattern_reports(
        described, similar_columns, sampling.hash_sample(rows)
    )
    reports = reread(reports)
    reports_change = TableChange(
        reports, ["table_id"], file_format="json", compression="gzip"
    )
    folder.commit({"pattern_reports": reports_change})
    matches_expr = """flatten(transform(column_details, own -> transform(own.similar_patterns, match ->
        struct(own.ordinal_position, match.object_id, match.similarity_score))))"""
    return reports.selectExpr(
        "table_id",
        "table_analysis.*",
        "analytics_supported",
        f"{matches_expr} AS similar_patterns",
    )


def write_business_descriptions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tables: Sequence[str] | None = None,
) -> DataFrame:
    """Generate business descriptions for ``tables`` (default: all), returning one row per table.

    A description covers each column's audience and use cases, and lists questions, query hints and
    foreign keys supported by the data. Wording is based on stored columns with the same name,
    falling back to the most similar stored column. Writes ``description_files``, ready to load.
    """
    source = Tables(spark, data_dir)
    folder = OutputFolder.open(spark, out_dir)
    columns = catalog.filter_by_table_names(
        source["schema_columns"], tables, "table_schema"
    )
    table_descriptions = _generate_descriptions(
        source, columns, TextIndex(folder, source, COLUMNS)
    )
    files = authoring.to_description_files(table_descriptions).select(
        _DESCRIPTION_FILE_COLUMNS
    )
    folder.upsert("description_files", files, ["table_id"])
    return table_descriptions.select(
        "table_id", *[field.column for field in DATASETS.fields], "columns"
    )


def refresh_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tables: Sequence[str] | None = None,
    database: str | None = None,
) -> DataFrame:
    """Generate, review and publish descriptions for undocumented or changed tables.

    Checks the given ``tables``, one ``database``, or all tables, and returns one row per table that
    needs a refresh. The store in ``out_dir`` is seeded from the collections in ``data_dir``. An
    approved description replaces all of its table's objects and is immediately searchable by text.
    Writes ``refresh_reports`` with each description, its review and recommendations, or the reason
    no description was generated. A rerun treats published tables as up to date.
    """
    source = Tables(spark, data_dir)
    store = DescriptionStore.open(spark, out_dir, start_from=data_dir)
    current_tables = catalog.get_current_tables(source["catalog_entries"])
    current_tables = catalog.filter_by_database(
        catalog.filter_by_table_names(current_tables, tables, "database_name"), database
    )
    queue = reconcile.refresh_queue(current_tables, store.objects(DATASETS)).select(
        "table_id",
        full_name("database_name", "table_name").alias("full_table_name"),
        "reason",
        "changed_at",
    )
    queue = checkpoint_to_shared_dir(
        reconcile.with_schema_error(queue, source["schema_columns"])
    )
    valid_tables = queue.filter("schema_fault IS NULL").select("table_id", "changed_at")
    columns = source["schema_columns"].join(valid_tables, "table_id", "left_semi")
    table_descriptions = _generate_descriptions(
        source, columns, TextIndex(store.folder, store.origin, COLUMNS)
    )

    # Guard against catalog clock skew: modified_at must not precede the table's last change.
    files = authoring.to_description_files(table_descriptions).join(
        valid_tables, "table_id"
    )
    files = files.withColumn("modified_at", F.greatest("modified_at", "changed_at"))
    files = reread(files.select(_DESCRIPTION_FILE_COLUMNS))
    parsed = reread(descriptions.parse(files))
    reviews = business_review.with_business_review(parsed).select(
        "table_id",
        *business_review.REVIEW_COLUMNS,
        (F.size("entries") + 1).alias("objects"),
    )
    reviews = reviews.join(files.select("table_id", "body"), "table_id")
    reviewed = queue.join(reviews, "table_id", "left")
    report = reconcile.with_refresh_outcome(
        reviewed, store.objects(DATASETS), store.objects(COLUMNS)
    )
    report = reread(report)
    published = report.filter("outcome = 'published'")

    def exclude_published_tables(
        collection: Collection, objects: DataFrame
    ) -> DataFrame:
        published_names = published.select(
            F.col("full_table_name").alias(collection.keys[0])
        )
        return lookup_join(objects, published_names, collection.keys[:1], "left_anti")

    with with_shuffle_cleanup(spark):
        store.load_parsed(
            reread(parsed.join(published, "table_id", "left_semi").drop("table_id")),
            exclude_published_tables,
            refresh_reports=TableChange(report, ["table_id"]),
        )
        store.update_indexes()
    return report.select(
        "table_id",
        "full_table_name",
        "reason",
        "outcome",
        "body",
        "overall_quality_score",
        "objects_removed",
        "objects_created",
    )
