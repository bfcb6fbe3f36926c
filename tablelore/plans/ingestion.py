"""Jobs that validate description files and load them into a store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelore.cluster import repartition_to_cores, checkpoint_to_shared_dir, reread
from tablelore.description_format import COLLECTIONS, COLUMNS, DATASETS
from tablelore.errors import LoadMismatchError
from tablelore.operators import audits, business_review, descriptions, store_objects
from tablelore.operators.joins import union_all
from tablelore.plans.inputs import read_warehouse
from tablelore.sources.documents import read_yaml_folder
from tablelore.sources.output import TableChange, OutputFolder
from tablelore.sources.tables import Tables
from tablelore.store import DescriptionStore

_FILES_TABLE = "description_files"
_FILE_COLUMNS = ["file_id", "file_path", "modified_at", "body"]


def _read_files(
    spark: SparkSession,
    data_dir: str,
    yaml_dir: str | None = None,
    table: str = _FILES_TABLE,
) -> DataFrame:
    if yaml_dir is not None:
        return read_yaml_folder(spark, yaml_dir)
    return repartition_to_cores(Tables(spark, data_dir)[table].select(_FILE_COLUMNS))


def _load_store(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> DescriptionStore:
    store = DescriptionStore.open(spark, out_dir)
    store.load(_read_files(spark, data_dir))
    return store


def _write_reports(reports: DataFrame, out_dir: str | None, table: str) -> DataFrame:
    folder = OutputFolder.open(reports.sparkSession, out_dir)
    folder.upsert(table, reports, ["file_id"], "json")
    return folder.read(table)


def read_descriptions(
    spark: SparkSession, data_dir: str, yaml_dir: str | None = None
) -> DataFrame:
    """Parse the YAML files under ``yaml_dir``, or the rows of ``description_files``.

    Returns one row per file with its path and either its dataset fields and ``columns``, or the
    error in ``fault``.
    """
    files = _read_files(spark, data_dir, yaml_dir).drop("modified_at")
    return reread(descriptions.extract_document_contents(descriptions.parse(files)))


def ingest_descriptions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    yaml_dir: str | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Load description files into the store in ``out_dir`` and report each file's outcome.

    Reads the YAML files under ``yaml_dir`` if given, otherwise ``description_files``. Previously
    loaded files are skipped. A ``dry_run`` stores nothing and reports what the remaining files
    would create. The report includes file paths only when reading from ``yaml_dir``.
    """
    store = DescriptionStore.open(spark, out_dir)
    files = _read_files(spark, data_dir, yaml_dir)
    if dry_run:
        report = checkpoint_to_shared_dir(
            descriptions.build_load_report(descriptions.parse(store.unloaded(files)))
        )
    else:
        store.load(files)
        report = store.folder.read("loads")
    return (
        report.drop("modified_at")
        if yaml_dir
        else report.drop("file_path", "modified_at")
    )


def ingest_searchable(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    yaml_dir: str | None = None,
    table: str = _FILES_TABLE,
) -> DataFrame:
    """Add description files to the store and ensure that every object has a text embedding.

    The store in ``out_dir`` is seeded from the collections in ``data_dir``. The embedding space is
    fitted and saved before the load, and only missing embeddings are computed. Returns one row per
    object, with ``origin`` indicating whether it came from an input file or the existing store.
    """
    store = DescriptionStore.open(spark, out_dir, start_from=data_dir)
    files = _read_files(spark, data_dir, yaml_dir, table)
    store.update_indexes()
    store.load(files)
    indexed_objects = union_all(
        store_objects.join_source_files(index.objects(), files, "left").selectExpr(
            f"'{index.collection.name}' AS collection",
            "nvl2(file_path, 'file', 'store') AS origin",
            "nvl2(file_path, file_id, object_id) AS source_id",
            "nvl2(file_path, entry_no, 0) AS entry_no",
            "object_id",
            "embedding AS text_vector",
        )
        for index in store.update_indexes()
    )
    indexed_objects = checkpoint_to_shared_dir(indexed_objects)
    if count_diff := indexed_objects.count() - sum(
        store.objects(c).count() for c in COLLECTIONS
    ):
        raise LoadMismatchError(f"The searchable objects are off by {count_diff}")
    return indexed_objects


def ingest_report(
    spark: SparkSession, data_dir: str, yaml_dir: str | None = None
) -> DataFrame:
    """Count files that would load fully, partially or not at all, and objects they would create."""
    report = ingest_descriptions(spark, data_dir, yaml_dir=yaml_dir, dry_run=True)
    return descriptions.summarize_load_report(report)


def ingest_datasets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the description files and return the dataset objects created from files."""
    datasets = _load_store(spark, data_dir, out_dir).loaded_objects(DATASETS)
    fields = [field.column for field in DATASETS.fields]
    return datasets.select(
        "file_id", *fields, descriptions.json_warning().alias("json_warning")
    )


def ingest_columns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the description files and return the column objects created from files."""
    columns = _load_store(spark, data_dir, out_dir).loaded_objects(COLUMNS)
    return columns.select(
        "file_id", "entry_no", *[field.column for field in COLUMNS.fields]
    )


def ingest_refusals(
    spark: SparkSession, data_dir: str, yaml_dir: str | None = None
) -> DataFrame:
    """Return the files, sections and entries that a load would reject, with rejection reasons."""
    parsed = descriptions.parse(
        _read_files(spark, data_dir, yaml_dir).drop("modified_at")
    )
    return checkpoint_to_shared_dir(descriptions.refusals(parsed))


def upsert_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    yaml_dir: str | None = None,
) -> DataFrame:
    """Upsert description files into the store, keeping the latest object for each name.

    If the store in ``out_dir`` is empty, it is seeded from the collections in ``data_dir``.
    """
    store = DescriptionStore.open(spark, out_dir, start_from=data_dir)
    return store.merge(_read_files(spark, data_dir, yaml_dir)).select(
        "collection",
        "full_table_name",
        "column_name",
        "action",
        F.expr("if(action = 'kept', object_id, file_id) AS source_id"),
        "description",
        "versions",
    )


def validate_descriptions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    yaml_dir: str | None = None,
) -> DataFrame:
    """Run technical checks on each description file and write ``validation_reports`` as JSON."""
    parsed = descriptions.parse(_read_files(spark, data_dir, yaml_dir))
    result_columns = [*descriptions.TECHNICAL_CHECKS, "validation_status"]
    checked = descriptions.with_technical_checks(parsed)
    reports = checked.select("file_id", "file_path", *result_columns, "fault")
    return _write_reports(reports, out_dir, "validation_reports").select(
        "file_id", *result_columns
    )


def screen_description_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    yaml_dir: str | None = None,
) -> DataFrame:
    """Reject description files that are malformed or list nonexistent columns or sample values.

    Writes ``screening_reports`` as JSON and splits the files into ``rejected_files`` and
    ``approved_files``. Pass the latter to ``ingest_searchable`` as its ``table``.
    """
    files = _read_files(spark, data_dir, yaml_dir)
    parsed = checkpoint_to_shared_dir(descriptions.parse(files))
    checked = audits.with_warehouse_checks(parsed, *read_warehouse(spark, data_dir))
    reports = checkpoint_to_shared_dir(audits.screening_reports(checked))
    approved = reports.filter("validation_status = 'APPROVED'")
    file_changes = {
        table: TableChange(
            files.join(approved, "file_id", join_type), replaces_all=True
        )
        for table, join_type in (
            ("approved_files", "left_semi"),
            ("rejected_files", "left_anti"),
        )
    }
    reports_change = TableChange(reports, ["file_id"], file_format="json")
    OutputFolder.open(spark, out_dir).commit(
        file_changes | {"screening_reports": reports_change}
    )
    return reports.select(
        "file_id",
        "technical_status",
        F.size("unknown_columns").alias("unknown_columns"),
        "sample_value_quality.*",
        "validation_status",
        "approval_summary",
    ).drop("missing_values")


def judge_business_quality(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    yaml_dir: str | None = None,
    check_samples: bool = False,
) -> DataFrame:
    """Score each description file's business quality, and approve it or recommend improvements.

    With ``check_samples``, its sample values must also exist in the warehouse. Writes
    ``business_reports`` as JSON.
    """
    parsed = descriptions.parse(_read_files(spark, data_dir, yaml_dir))
    if check_samples:
        warehouse = read_warehouse(spark, data_dir)
        parsed = audits.with_warehouse_checks(
            checkpoint_to_shared_dir(parsed), *warehouse
        )
    reviewed = business_review.with_business_review(parsed)
    reports = reviewed.select("file_id", *business_review.REVIEW_COLUMNS)
    return _write_reports(reports, out_dir, "business_reports")
