"""Audits that validate model output and stored metadata against the catalog and source rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelore.cluster import checkpoint_to_shared_dir
from tablelore.functions import json_text
from tablelore.functions.lists import (
    array_or_empty,
    collect_sorted_list,
    compact_array,
    array_of_non_null,
)
from tablelore.functions.names import qualify_table_name
from tablelore.functions.text import map_lookup
from tablelore.operators import descriptions
from tablelore.operators.cell_profile import compute_null_ratios
from tablelore.operators.cells import filter_existing_values, to_store_naming
from tablelore.operators.joins import lookup_join, union_all
from tablelore.operators.ranking import latest_per_key
from tablelore.operators.runs import REPLY_ORDER, RUN_KEY, repartition_for_parsing
from tablelore.vocabulary import DEFAULT_DATABASE

_STORED_COLUMN_KEYS = ["parent_table", "column_name"]

# Expected JSON type of each JSON string field in the store.
JSON_SHAPES = {
    "answerable_questions": "array",
    "llm_hints": "object",
    "foreign_key_info": "object",
}


def audit_descriptions(results_df: DataFrame, columns_df: DataFrame) -> DataFrame:
    """Run technical checks on each run's description and list missing or hallucinated columns."""
    texts_df = results_df.filter("described IS NOT NULL").selectExpr(
        *RUN_KEY,
        "validation_status AS model_status",
        "yaml_text AS body",
        "yaml_text != '' AS found",
    )
    parsed_df = descriptions.parse(repartition_for_parsing(texts_df))
    checked_df = descriptions.with_technical_checks(parsed_df.filter("found"))
    column_names = F.when(F.col("yaml_syntax") == "VALID", F.col("entries.column_name"))
    reported_df = checked_df.select(
        *RUN_KEY,
        F.col("validation_status").alias("technical_status"),
        "model_status",
        compact_array(column_names).alias("described"),
    )
    actual_df = columns_df.groupBy("table_id").agg(
        F.collect_set("column_name").alias("real")
    )
    is_invalid = (F.col("technical_status") == "REJECTED") | (
        F.size("missing_columns") + F.size("invented_columns") > 0
    )
    return (
        lookup_join(checkpoint_to_shared_dir(reported_df), actual_df, ["table_id"])
        .withColumn("real", array_or_empty("real"))
        .withColumn(
            "missing_columns", F.sort_array(F.array_except("real", "described"))
        )
        .withColumn(
            "invented_columns", F.sort_array(F.array_except("described", "real"))
        )
        .withColumn(
            "wrongly_approved",
            F.col("model_status").eqNullSafe("APPROVED") & is_invalid,
        )
        .drop("real", "described")
    )


def audit_discoveries(
    replies_df: DataFrame,
    columns_df: DataFrame,
    rows_df: DataFrame,
    tolerance: float = 5,
) -> DataFrame:
    """Compare reported and actual null percentages for each column in a run's discovery report."""
    reports_df = latest_per_key(
        replies_df.filter("step = 'discovery'"), RUN_KEY, REPLY_ORDER
    )
    details = json_text.field(
        json_text.parse_strict_json(F.col("span")), "column_details"
    )
    null_pct = json_text.as_number(
        json_text.field(F.col("entry"), "statistics.null_percentage")
    )
    reported_df = (
        reports_df.withColumn("span", json_text.brace_span(F.col("reply_text")))
        .select(
            *RUN_KEY,
            F.explode(json_text.members(details)).alias("column_name", "entry"),
        )
        .select(*RUN_KEY, "column_name", null_pct.alias("claimed"))
    )
    actual_df = (
        compute_null_ratios(columns_df, rows_df)
        .groupBy("table_id", "column_name")
        .agg(F.min_by("null_percentage", "ordinal_position").alias("actual"))
        .withColumn("is_real", F.lit(True))
    )
    # Both values are decimals stored as doubles. Round so that floating-point error cannot push
    # a difference that exactly equals the tolerance over it.
    abs_diff = F.round(F.abs(F.col("claimed") - F.col("actual")), 10)
    status = (
        F.when(F.isnull("is_real"), "unknown_column")
        .when(abs_diff.isNull(), "unchecked")
        .when(abs_diff <= tolerance, "close")
        .otherwise("off")
    )
    return lookup_join(reported_df, actual_df, ["table_id", "column_name"]).select(
        *RUN_KEY, "column_name", "claimed", "actual", status.alias("verdict")
    )


def _with_existence_flags(
    samples_df: DataFrame, columns_df: DataFrame, rows_df: DataFrame
) -> DataFrame:
    """Flag whether each column exists (``is_real``) and contains ``cell_value`` (``is_found``)."""
    catalog_df = to_store_naming(columns_df)
    value_keys = [*_STORED_COLUMN_KEYS, "cell_value"]
    known_columns_df = catalog_df.groupBy(*_STORED_COLUMN_KEYS).agg(
        F.lit(True).alias("is_real")
    )
    lookup_df = lookup_join(
        samples_df.select(value_keys).distinct(),
        catalog_df,
        _STORED_COLUMN_KEYS,
        "inner",
    )
    found_df = (
        filter_existing_values(rows_df, lookup_df)
        .groupBy(*value_keys)
        .agg(F.lit(True).alias("is_found"))
    )
    return lookup_join(
        lookup_join(samples_df, found_df, value_keys),
        known_columns_df,
        _STORED_COLUMN_KEYS,
    )


def with_warehouse_checks(
    parsed_df: DataFrame, columns_df: DataFrame, rows_df: DataFrame
) -> DataFrame:
    """Check each parsed file's columns and sample values against the warehouse.

    ``unknown_columns`` and ``missing_values`` list the failing entries. ``actual_data_values`` is
    whether ``found_count`` equals ``sample_count``, or null if there are no samples.
    ``parsed_df`` is read three times.
    """
    samples = F.coalesce("entry.sample_values", "entry.mixed_list")
    samples_df = (
        parsed_df.filter("dataset.is_mapping")
        .select("file_id", F.posexplode("entries").alias("place", "entry"))
        .filter("entry.is_mapping")
        .select(
            "file_id",
            "place",
            qualify_table_name(F.col("entry.parent_table"), DEFAULT_DATABASE).alias(
                "parent_table"
            ),
            "entry.column_name",
            F.posexplode_outer(samples).alias("sample_no", "cell_value"),
        )
    )
    missing_values = F.collect_set(F.when(F.isnull("is_found"), F.col("cell_value")))
    entries_df = (
        _with_existence_flags(samples_df, columns_df, rows_df)
        .groupBy("file_id", "place", *_STORED_COLUMN_KEYS, "is_real")
        .agg(
            F.count("sample_no").alias("samples"),
            F.count("is_found").alias("found"),
            F.sort_array(missing_values).alias("values"),
        )
    )

    def collect_entries_where(condition: str, *fields: str) -> Column:
        entry = F.when(F.expr(condition), F.struct(*_STORED_COLUMN_KEYS, *fields))
        return compact_array(collect_sorted_list(entry, ["place"]))

    failure_aggs = {
        "unknown_columns": collect_entries_where("is_real IS NULL"),
        "missing_values": collect_entries_where("found < samples", "values"),
    }
    findings_df = entries_df.groupBy("file_id").agg(
        F.sum("samples").cast("int").alias("sample_count"),
        F.sum("found").cast("int").alias("found_count"),
        *[column.alias(name) for name, column in failure_aggs.items()],
    )
    return (
        parsed_df.join(findings_df, "file_id", "left")
        .fillna(0, ["sample_count", "found_count"])
        .withColumns({name: array_or_empty(name) for name in failure_aggs})
        .withColumn(
            "actual_data_values", F.expr("found_count = nullif(sample_count, 0)")
        )
    )


def screening_reports(checked_df: DataFrame) -> DataFrame:
    """Build a validation status and failure summary per file from ``with_warehouse_checks``."""
    num_unknown = F.size("unknown_columns")
    num_missing = F.col("sample_count") - F.col("found_count")
    failures = array_of_non_null(
        *[
            F.when(
                F.col(check) != pass_status, F.format_string(f"{check} is %s", check)
            )
            for check, pass_status in zip(
                descriptions.TECHNICAL_CHECKS, descriptions.PASSING_STATUSES
            )
        ],
        F.when(
            num_unknown > 0,
            F.format_string("unknown_columns: %d not in the warehouse", num_unknown),
        ),
        F.when(
            num_missing > 0,
            F.format_string("actual_data_values: %d samples not found", num_missing),
        ),
    )
    is_valid = F.size("failures") == 0
    summary = F.when(is_valid, "All checks passed").otherwise(
        F.array_join("failures", "; ")
    )
    return (
        descriptions.with_technical_checks(checked_df)
        .withColumn("failures", failures)
        .select(
            "file_id",
            "file_path",
            F.struct(*descriptions.TECHNICAL_CHECKS, "fault").alias(
                "technical_validation"
            ),
            F.col("validation_status").alias("technical_status"),
            "unknown_columns",
            F.struct(
                "sample_count", "found_count", "actual_data_values", "missing_values"
            ).alias("sample_value_quality"),
            F.when(is_valid, "APPROVED")
            .otherwise("REJECTED")
            .alias("validation_status"),
            summary.alias("approval_summary"),
            F.when(is_valid, "load").otherwise("rework").alias("next_action"),
        )
    )


def audit_sample_values(
    stored_df: DataFrame, columns_df: DataFrame, rows_df: DataFrame
) -> DataFrame:
    """Check which sample values of each stored column occur in the source columns it describes."""
    sample = F.explode_outer(F.array_distinct(compact_array("sample_values")))
    samples_df = stored_df.select(
        "object_id", *_STORED_COLUMN_KEYS, sample.alias("cell_value")
    )
    missing_value = F.when(F.isnull("is_found"), F.col("cell_value"))
    counts_df = (
        _with_existence_flags(samples_df, columns_df, rows_df)
        .groupBy("object_id", *_STORED_COLUMN_KEYS, "is_real")
        .agg(
            F.count("cell_value").cast("int").alias("sample_count"),
            F.count("is_found").cast("int").alias("found_count"),
            F.sort_array(F.collect_list(missing_value)).alias("missing_values"),
        )
    )
    status = (
        F.when(F.isnull("is_real"), "unknown_column")
        .when(F.col("sample_count") == 0, "no_samples")
        .when(F.col("found_count") == F.col("sample_count"), "all_found")
        .otherwise("some_missing")
    )
    return counts_df.select(
        "object_id",
        status.alias("status"),
        "sample_count",
        "found_count",
        F.try_divide("found_count", "sample_count").alias("found_share"),
        "missing_values",
    )


def _unpivot_json_fields(objects: DataFrame) -> DataFrame:
    fields = [name for name in JSON_SHAPES if name in objects.columns]
    return objects.unpivot("object_id", fields, "field", "text")


def _size_or_null(collection: Column) -> Column:
    return F.when(collection.isNotNull(), F.size(collection))


def audit_json_fields(datasets_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Check each JSON string field of the stored datasets and columns against its expected type."""
    value = F.col("value")
    shape = (
        F.when(F.isnull("text"), "missing")
        .when(value.isNull(), "invalid")
        .when(F.isnotnull("elements"), "array")
        .when(F.isnotnull("members"), "object")
        .otherwise("scalar")
    )
    return (
        union_all(map(_unpivot_json_fields, (datasets_df, stored_df)))
        .withColumn("value", json_text.parse_strict_json(F.col("text")))
        .withColumn("elements", _size_or_null(json_text.as_array(value)))
        .withColumn("members", _size_or_null(json_text.members(value)))
        .select(
            "field",
            "object_id",
            shape.alias("shape"),
            F.coalesce("elements", "members").alias("member_count"),
            (shape == map_lookup(F.col("field"), JSON_SHAPES)).alias("proper"),
        )
    )
