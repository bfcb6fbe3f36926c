"""Generate rule-based descriptions from the catalog, source rows and store, without an LLM."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelore.cluster import reread
from tablelore.description_format import COLUMNS, DATASETS
from tablelore.functions import grading
from tablelore.functions.lists import collect_sorted_list, compact_array
from tablelore.functions.names import document_file_name, full_name, readable_name
from tablelore.functions.text import null_if_empty, map_lookup, trimmed
from tablelore.functions.values import glossary_code, infer_location_kind
from tablelore.functions.yaml_text import render_description_yaml, build_section_fields
from tablelore.operators import cell_profile, naming
from tablelore.operators.cells import (
    COLUMN_KEY,
    get_top_values,
    value_counts,
    with_column_stats,
)
from tablelore.operators.joins import lookup_join
from tablelore.operators.keys import is_preferred_key
from tablelore.operators.store_objects import get_latest_objects
from tablelore.vocabulary import GENERAL_TYPE

_MAX_QUOTED_EXAMPLES = 3
# Minimum similarity to treat a stored column as the same concept under another technical name.
_SEMANTIC_MATCH_THRESHOLD = 0.85
_DEFAULTS = {
    field.column: field.default for field in (*DATASETS.fields, *COLUMNS.fields)
}


@dataclass(frozen=True)
class DescriptionTemplate:
    """Description text for one semantic type. ``%s`` is a placeholder for the column's name."""

    purpose: str
    question: str
    owner: str


DESCRIPTION_TEMPLATES = {
    "operational_metric": DescriptionTemplate(
        "operations managers can measure workload and efficiency",
        "How does %s vary over time and between teams?",
        "Operations Team",
    ),
    "financial_amount": DescriptionTemplate(
        "finance teams can track revenue, cost and margin",
        "What drives %s, and how is it trending?",
        "Finance Team",
    ),
    "geographic_identifier": DescriptionTemplate(
        "executives can compare markets and plan growth",
        "Which values of %s show the strongest performance?",
        "Regional Management",
    ),
    "workflow_status": DescriptionTemplate(
        "dispatchers can monitor progress and find delays",
        "How many records are in each state of %s?",
        "Operations Team",
    ),
    "service_classification": DescriptionTemplate(
        "planners can compare demand for each kind of service",
        "How is volume split by %s?",
        "Service Management",
    ),
    "customer_attribute": DescriptionTemplate(
        "sales staff can segment and reach customers",
        "How do customers differ by %s?",
        "Customer Team",
    ),
}


def get_template_part(semantic_type: Column, part: str) -> Column:
    """Return a field of the semantic type's ``DescriptionTemplate``, or null if it has none."""
    return map_lookup(
        semantic_type,
        {
            name: getattr(template, part)
            for name, template in DESCRIPTION_TEMPLATES.items()
        },
    )


def _usage_pattern() -> Column:
    quoted_name = F.format_string(
        '"%s"', F.replace("column_name", F.lit('"'), F.lit('""'))
    )
    pattern = (
        F.when(F.col("is_primary_key"), "COUNT(%s)")
        .when(F.col("value_type") == "temporal", "WHERE %s BETWEEN ? AND ?")
        .when(F.col("value_type").startswith("categorical"), "GROUP BY %s")
        .when(F.col("value_type") != "numeric", "WHERE %s = ?")
        .when(F.col("semantic_type") == "financial_amount", "SUM(%s)")
        .when(F.col("semantic_type") == "operational_metric", "AVG(%s)")
        .otherwise("WHERE %s = ?")
    )
    return F.printf(pattern, quoted_name)


def describe_columns_by_rules(columns_df: DataFrame, rows_df: DataFrame) -> DataFrame:
    """Generate all description fields and profile statistics for each catalog column."""
    counts_df = value_counts(rows_df)
    value = F.col("cell_value")
    stats_df = counts_df.groupBy(*COLUMN_KEY).agg(
        *cell_profile.count_agg_exprs(), *cell_profile.pattern_agg_exprs()
    )
    # Fetch one extra value because the empty string may be among the top values.
    top_values = get_top_values(
        counts_df, cell_profile.ALL_EXAMPLES_THRESHOLD + 1
    ).groupBy(*COLUMN_KEY)
    top_values = top_values.agg(
        F.array_remove(collect_sorted_list(value, ["value_rank"]), "").alias("leaders")
    )
    profile_df = cell_profile.with_semantic_type(
        with_column_stats(columns_df, rows_df, stats_df)
    )
    return (
        profile_df.join(top_values, COLUMN_KEY, "left")
        .withColumns(
            {
                "parent_table": full_name("table_schema", "table_name"),
                "data_type": F.coalesce("data_type", F.lit(_DEFAULTS["data_type"])),
                "business_name": readable_name(F.col("column_name")),
                "sample_values": cell_profile.example_values_expr("leaders"),
                "is_primary_key": is_preferred_key(),
                "foreign_key_info": F.lit(_DEFAULTS["foreign_key_info"]),
                "data_classification": F.lit(_DEFAULTS["data_classification"]),
            }
        )
        .withColumn(
            "description",
            F.coalesce(null_if_empty(F.col("column_comment")), "business_name"),
        )
        .withColumn("sql_usage_pattern", _usage_pattern())
        .select(
            *COLUMN_KEY,
            *[field.column for field in COLUMNS.fields],
            "table_schema",
            "table_name",
            "column_comment",
            "total_rows",
            "distinct_count",
            "cardinality_ratio",
            "null_percentage",
            "value_type",
        )
    )


def _column_names_where(condition: Callable[[Column], Column]) -> Column:
    return F.filter("columns", condition)["column_name"]


def describe_tables_by_rules(descriptions_df: DataFrame) -> DataFrame:
    """Aggregate column descriptions into one dataset description per table, with ``columns``."""
    entry = F.struct(*[field.column for field in COLUMNS.fields])
    tables_df = descriptions_df.groupBy("table_id").agg(
        F.min_by("table_schema", "ordinal_position").alias("database_name"),
        F.min_by("table_name", "ordinal_position").alias("table_name"),
        F.max("total_rows").alias("total_rows"),
        collect_sorted_list(entry, ["ordinal_position"]).alias("columns"),
    )
    types = F.array_intersect(
        F.lit(list(DESCRIPTION_TEMPLATES)), "columns.semantic_type"
    )
    first_column_per_type = F.transform(
        types,
        lambda name: F.get(
            F.filter("columns", lambda c: c["semantic_type"] == name), 0
        ),
    )
    questions = F.transform(
        "leads",
        lambda c: F.printf(
            get_template_part(c["semantic_type"], "question"), c["business_name"]
        ),
    )
    count_question = F.format_string("How many records does %s hold?", "table_name")
    hints = F.struct(
        F.get(_column_names_where(lambda c: c["is_primary_key"]), 0).alias(
            "primary_key"
        ),
        _column_names_where(lambda c: c["sql_usage_pattern"].startswith("GROUP")).alias(
            "group_by"
        ),
        _column_names_where(lambda c: c["sql_usage_pattern"].rlike("^(SUM|AVG)")).alias(
            "measures"
        ),
        _column_names_where(lambda c: c["sql_usage_pattern"].endswith("AND ?")).alias(
            "time_filters"
        ),
        "total_rows",
    )
    summary = F.format_string(
        "%s has %d rows of %d columns.",
        readable_name(F.col("table_name")),
        "total_rows",
        F.size("columns"),
    )
    return tables_df.withColumn("leads", first_column_per_type).withColumns(
        {
            "full_table_name": full_name("database_name", "table_name"),
            "description": summary,
            "answerable_questions": F.to_json(
                F.array_append(questions, count_question)
            ),
            "llm_hints": F.to_json(hints),
            "data_owner": F.lit(_DEFAULTS["data_owner"]),
            "source_system": F.lit(_DEFAULTS["source_system"]),
        }
    )


def to_description_files(tables_df: DataFrame) -> DataFrame:
    """Add the ``description_files`` columns to table descriptions so that a store can load them."""
    body = render_description_yaml(
        build_section_fields(DATASETS, F.col),
        F.col("columns"),
        lambda entry: build_section_fields(COLUMNS, entry.getField),
    )
    name = document_file_name(
        "database_name", "table_name", F.localtimestamp(), "_enhanced.yaml"
    )
    return tables_df.withColumns(
        {
            "file_path": F.format_string("table-%d/%s", "table_id", name),
            "modified_at": F.localtimestamp(),
            "body": body,
        }
    ).withColumn("file_id", F.xxhash64("table_id", "body"))


def _format_sentence(text: Column) -> Column:
    """Capitalize the text and end it with a period. Return null if it is blank."""
    body = null_if_empty(F.regexp_replace(trimmed(text), r"\.\z", ""))
    return F.concat(
        F.upper(F.substring(body, 1, 1)), F.substr(body, F.lit(2)), F.lit(".")
    )


def _label_example_values(
    descriptions_df: DataFrame, glossary_df: DataFrame
) -> DataFrame:
    """Format top values of categorical and location columns, with glossary labels for locations."""
    top_values = F.posexplode(F.slice("sample_values", 1, _MAX_QUOTED_EXAMPLES)).alias(
        "place", "value"
    )
    example = F.concat_ws(" ", "value", F.concat(F.lit("("), "meaning", F.lit(")")))
    return (
        descriptions_df.withColumn("kind", infer_location_kind(F.col("column_name")))
        .filter("value_type LIKE 'categorical%' OR kind IS NOT NULL")
        .select(*COLUMN_KEY, "kind", top_values)
        .withColumn("code", glossary_code(F.col("kind"), F.col("value")))
        .join(glossary_df, ["kind", "code"], "left")
        .groupBy(*COLUMN_KEY)
        .agg(F.array_join(collect_sorted_list(example, ["place"]), ", ").alias("seen"))
    )


def with_suggested_links(descriptions_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Apply ``suggest_foreign_key_targets`` results whose names match, skipping primary keys."""
    name_matches_df = links_df.filter("names_agree").selectExpr(
        *COLUMN_KEY, "foreign_key_info AS link"
    )
    foreign_key = F.coalesce(
        F.when(~F.col("is_primary_key"), F.col("link")), "foreign_key_info"
    )
    joined_df = descriptions_df.join(name_matches_df, COLUMN_KEY, "left")
    return joined_df.withColumn("foreign_key_info", foreign_key).drop("link")


def _inherit_stored_metadata(
    df: DataFrame, stored_df: DataFrame, nearest_df: DataFrame
) -> DataFrame:
    """Inherit the business name and semantic type from stored columns with the same name.

    Fall back to the most similar stored column. Only in that case is ``borrowed`` set to the first
    sentence of its description.
    """
    standard_type = F.when(
        F.col("semantic_type").isin(*DESCRIPTION_TEMPLATES, GENERAL_TYPE),
        F.col("semantic_type"),
    )
    is_match = F.col("similarity_score") >= _SEMANTIC_MATCH_THRESHOLD
    nearest_metadata = F.struct(
        F.when(is_match, null_if_empty(F.col("business_name"))).alias("business_name"),
        standard_type.alias("semantic_type"),
        F.substring_index("description", ". ", 1).alias("lead"),
    )
    columns_df = df
    stored_df = stored_df.withColumn("semantic_type", standard_type)
    df = df.join(
        nearest_df.select(*COLUMN_KEY, nearest_metadata.alias("lent")),
        COLUMN_KEY,
        "left",
    )
    for field in ("semantic_type", "business_name"):
        suggestions_df = naming.suggest_from_precedents(
            columns_df, stored_df, field
        ).select(*COLUMN_KEY, "suggestion")
        updates = {
            field: F.coalesce("suggestion", f"lent.{field}", field),
            "borrowed": F.when(F.isnull("suggestion"), F.col("lent.lead")),
        }
        df = (
            df.join(suggestions_df, COLUMN_KEY, "left")
            .withColumns(updates)
            .drop("suggestion")
        )
    return df.drop("lent")


def enrich_column_descriptions(
    base_df: DataFrame,
    glossary_df: DataFrame,
    stored_df: DataFrame,
    nearest_df: DataFrame,
) -> DataFrame:
    """Enrich ``describe_columns_by_rules`` output with full sentences and stored names and types.

    ``nearest_df`` must contain at most one ``find_similar_columns`` match per column.
    """
    base_df = reread(base_df)
    enriched_df = _inherit_stored_metadata(base_df, stored_df, nearest_df)
    enriched_df = enriched_df.join(
        _label_example_values(base_df, glossary_df), COLUMN_KEY, "left"
    )
    purpose = F.coalesce(
        F.when(
            F.col("is_primary_key"),
            "analysts can identify records and join related tables",
        ),
        get_template_part(F.col("semantic_type"), "purpose"),
        F.when(
            F.col("value_type") == "temporal", "analysts can track trends over time"
        ),
        F.lit("analysts can filter and trace records"),
    )
    is_sparse = F.col("null_percentage") > grading.FAIR_NULL_PERCENTAGE
    description = F.concat_ws(
        " ",
        F.coalesce(
            _format_sentence(F.col("column_comment")),
            _format_sentence(F.col("borrowed")),
        ),
        F.format_string(
            "Records the %s, so %s.", trimmed(F.col("business_name")), purpose
        ),
        F.concat(F.lit("Common values: "), "seen", F.lit(".")),
        F.when(
            is_sparse,
            F.format_string("Missing in %.0f%% of the rows.", "null_percentage"),
        ),
    )
    return enriched_df.withColumns(
        {"description": description, "sql_usage_pattern": _usage_pattern()}
    )


def enrich_table_descriptions(
    descriptions_df: DataFrame, tables_df: DataFrame, datasets_df: DataFrame
) -> DataFrame:
    """Enrich ``describe_tables_by_rules`` output with the catalog comment, use cases and owner.

    The owner and source system come from the table's latest stored description. If there is none,
    the owner is the team associated with the most columns in the table.
    """
    comments_df = tables_df.select(
        "table_id", F.col("table_params.table_comment").alias("comment")
    )
    latest_df = get_latest_objects(datasets_df, DATASETS).select(
        "full_table_name",
        null_if_empty(F.col("data_owner")).alias("known_owner"),
        null_if_empty(F.col("source_system")).alias("known_source"),
    )
    use_cases = F.transform(
        "leads",
        lambda c: F.format_string(
            "With %s, %s.",
            trimmed(c["business_name"]),
            get_template_part(c["semantic_type"], "purpose"),
        ),
    )
    owners = compact_array(
        F.transform("columns", lambda c: get_template_part(c["semantic_type"], "owner"))
    )
    owner_sort_keys = F.transform(
        F.array_distinct("owners"),
        lambda owner: F.struct(
            F.size(F.array_remove("owners", owner)), owner.alias("owner")
        ),
    )
    most_common_owner = F.array_min(owner_sort_keys)["owner"]
    base_df = describe_tables_by_rules(descriptions_df).join(
        comments_df, "table_id", "left"
    )
    return (
        lookup_join(base_df, latest_df, ["full_table_name"])
        .withColumn("owners", owners)
        .withColumns(
            {
                "description": F.concat_ws(
                    " ", _format_sentence(F.col("comment")), "description", use_cases
                ),
                "data_owner": F.coalesce(
                    "known_owner", most_common_owner, "data_owner"
                ),
                "source_system": F.coalesce("known_source", "source_system"),
            }
        )
    )
