"""Parse YAML description documents, extract objects and rejections, and run technical checks."""

from collections.abc import Iterator
from functools import reduce
from operator import and_

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablelore.description_format import COLUMNS, DATASETS, Collection
from tablelore.functions.batches import split_batch_by_size
from tablelore.functions.json_text import is_strict_json
from tablelore.functions.lists import array_or_empty
from tablelore.functions.yaml_text import DECODED_SCHEMA, decode

_PARSED_COLUMNS = ["fault", "dataset", "entries"]
TECHNICAL_CHECKS = [
    "yaml_syntax",
    "required_fields",
    "json_fields",
    "sample_values_format",
]
PASSING_STATUSES = ["VALID", "COMPLETE", "VALID", "PROPER"]
# Documents decoded into Python objects use many times more memory than their raw text.
_MAX_BATCH_BYTES = 1 << 20


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most ``_MAX_BATCH_BYTES`` of text, excluding their last ``body``."""
    for batch in batches:
        sizes = pc.binary_length(batch["body"]).fill_null(0).to_numpy()
        yield from split_batch_by_size(batch, sizes, _MAX_BATCH_BYTES)


def parse(documents: DataFrame) -> DataFrame:
    """Replace each YAML ``body`` with its ``dataset`` and ``entries``, or a ``fault`` on error.

    Decoding is the only step that runs in Python. All other columns pass through, here and in
    downstream functions, to identify each row's source document.
    """
    decoded_schema = StructType.fromDDL(DECODED_SCHEMA)
    arrow_schema = to_arrow_schema(decoded_schema)

    def decode_bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            bodies = batch["body"].to_pylist()
            records = {body: decode(body) for body in set(bodies)}
            decoded = pa.RecordBatch.from_pylist(
                [records[body] for body in bodies], arrow_schema
            )
            source = batch.drop_columns("body")
            yield pa.record_batch(
                source.columns + decoded.columns,
                names=source.column_names + decoded.column_names,
            )

    schema = StructType([*documents.drop("body").schema, *decoded_schema])
    return documents.mapInArrow(decode_bodies, schema)


def _source_columns(parsed: DataFrame) -> list[str]:
    return [name for name in parsed.columns if name not in _PARSED_COLUMNS]


def _is_loadable(entry: Column) -> Column:
    return entry["is_mapping"] & (F.size(entry["mistyped"]) == 0)


def _with_defaults(entry: Column, collection: Collection) -> list[Column]:
    def to_literal(value: object) -> Column:
        return F.array() if value == () else F.lit(value)

    return [
        F.coalesce(entry[field.column], to_literal(field.default)).alias(field.column)
        for field in collection.fields
    ]


def extract_dataset_objects(parsed: DataFrame) -> DataFrame:
    """Return each document's dataset, if loadable, with defaults applied."""
    dataset = F.col("dataset")
    loadable = parsed.where(_is_loadable(dataset))
    return loadable.select(*_source_columns(parsed), *_with_defaults(dataset, DATASETS))


def json_warning() -> Column:
    """Flag dataset objects with invalid JSON in either JSON field. They are still stored."""
    return ~(
        is_strict_json(F.col("answerable_questions"))
        & is_strict_json(F.col("llm_hints"))
    )


def _column_fields(entry: Column) -> Column:
    fk_info = entry["foreign_key_info"]
    fields = F.struct(*_with_defaults(entry, COLUMNS))
    return fields.withField(
        "foreign_key_info", F.when(is_strict_json(fk_info), fk_info).otherwise("{}")
    )


def extract_column_objects(parsed: DataFrame) -> DataFrame:
    """Return loadable column entries, with defaults applied and invalid foreign key JSON reset."""
    entry = F.col("entry")
    source_cols = _source_columns(parsed)
    return (
        parsed.select(*source_cols, F.posexplode("entries").alias("place", "entry"))
        .where(_is_loadable(entry))
        .withColumn("entry", _column_fields(entry))
        .select(*source_cols, (F.col("place") + 1).alias("entry_no"), "entry.*")
    )


def extract_document_contents(parsed: DataFrame) -> DataFrame:
    """Return each document's ``fault``, dataset fields and ``columns`` as they would be loaded."""
    dataset = F.col("dataset")
    content_exprs = {
        "dataset": F.when(
            _is_loadable(dataset), F.struct(*_with_defaults(dataset, DATASETS))
        ),
        "columns": F.transform(
            F.filter(array_or_empty("entries"), _is_loadable), _column_fields
        ),
    }
    return parsed.withColumns(content_exprs).select(
        *_source_columns(parsed), "fault", "dataset.*", "columns"
    )


def _rejection_struct(
    section: str | None, entry_no: Column | None, reason: Column
) -> Column:
    return F.struct(
        F.lit(section).cast("string").alias("section"),
        F.lit(entry_no).cast("int").alias("entry_no"),
        reason.alias("reason"),
    )


def _entry_error(entry: Column) -> Column:
    type_errors = F.transform(
        F.map_entries(entry["mistyped"]),
        lambda error: F.format_string("%s (%s)", error["key"], error["value"]),
    )
    return F.when(~entry["is_mapping"], "the entry is no mapping").when(
        ~_is_loadable(entry),
        F.concat(F.lit("wrong type: "), F.array_join(type_errors, ", ")),
    )


def refusals(parsed: DataFrame) -> DataFrame:
    """Return the rejected documents, sections and entries, each with its ``reason``."""
    non_list_error = F.when(
        F.isnull("fault") & F.isnull("entries"), "the section is no list"
    )
    document_rejections = F.array(
        _rejection_struct(None, None, F.col("fault")),
        _rejection_struct(DATASETS.name, None, _entry_error(F.col("dataset"))),
        _rejection_struct(COLUMNS.name, None, non_list_error),
    )
    entry_rejections = F.transform(
        array_or_empty("entries"),
        lambda entry, index: _rejection_struct(
            COLUMNS.name, index + 1, _entry_error(entry)
        ),
    )
    rejections = F.inline(F.concat(document_rejections, entry_rejections))
    return parsed.select(*_source_columns(parsed), rejections).where(
        "reason IS NOT NULL"
    )


def build_load_report(parsed: DataFrame) -> DataFrame:
    """Return the load statuses and object counts for each document."""
    is_parsed = F.isnull("fault")
    has_dataset = _is_loadable(F.col("dataset")).eqNullSafe(True)
    entries = array_or_empty("entries")
    created_count = F.size(F.filter(entries, _is_loadable))
    failed_count = F.size(entries) - created_count
    column_status = (
        F.when(F.isnull("entries"), "failed")
        .when(failed_count > 0, "partial_success")
        .otherwise("success")
    )
    return parsed.select(
        *_source_columns(parsed),
        F.when(is_parsed, "success").otherwise("failed").alias("ingestion_status"),
        F.when(has_dataset, "success")
        .when(is_parsed, "failed")
        .alias("dataset_status"),
        F.when(is_parsed, column_status).alias("column_status"),
        created_count.alias("columns_created"),
        failed_count.alias("columns_failed"),
        (created_count + has_dataset.cast("int")).alias("total_objects_created"),
    )


def summarize_load_report(report: DataFrame) -> DataFrame:
    """Aggregate the output of ``build_load_report`` by status combination."""
    count_cols = ["columns_created", "columns_failed", "total_objects_created"]
    return report.groupBy("ingestion_status", "dataset_status", "column_status").agg(
        F.count("*").alias("files"), *[F.sum(name).alias(name) for name in count_cols]
    )


def _is_complete(entry: Column, collection: Collection) -> Column:
    presence_checks = [
        entry[field.column].isNotNull()
        | F.map_contains_key(entry["mistyped"], field.key)
        for field in collection.fields
        if field.required
    ]
    return reduce(and_, presence_checks)


def _has_non_list_samples(entry: Column) -> Column:
    actual_type = F.try_element_at(entry["mistyped"], F.lit("sampleValues"))
    return actual_type.isNotNull() & (actual_type != "list")


def with_technical_checks(parsed: DataFrame) -> DataFrame:
    """Add the four ``TECHNICAL_CHECKS`` columns and the resulting ``validation_status``."""
    dataset = F.col("dataset")
    has_valid_syntax = F.isnotnull("entries") & dataset["is_mapping"]
    is_complete = (
        _is_complete(dataset, DATASETS)
        & (F.size("entries") > 0)
        & F.forall("entries", lambda entry: _is_complete(entry, COLUMNS))
    )
    questions = dataset["answerable_questions"]
    hints = dataset["llm_hints"]
    has_valid_json = is_strict_json(questions) & is_strict_json(hints)
    has_valid_samples = ~F.exists("entries", _has_non_list_samples)

    def check_status(condition: Column, pass_status: str, fail_status: str) -> Column:
        return F.when(
            has_valid_syntax, F.when(condition, pass_status).otherwise(fail_status)
        )

    all_pass = F.array(*TECHNICAL_CHECKS) == F.lit(PASSING_STATUSES)
    return parsed.withColumns(
        {
            "yaml_syntax": F.when(has_valid_syntax, "VALID").otherwise("INVALID"),
            "required_fields": check_status(is_complete, "COMPLETE", "INCOMPLETE"),
            "json_fields": check_status(has_valid_json, "VALID", "INVALID"),
            "sample_values_format": check_status(
                has_valid_samples, "PROPER", "IMPROPER"
            ),
        }
    ).withColumn(
        "validation_status", F.when(all_pass, "APPROVED").otherwise("REJECTED")
    )
