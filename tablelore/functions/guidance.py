"""Derive style guidance for new descriptions from search matches."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablelore.functions.lists import array_of_non_null
from tablelore.functions.text import map_lookup, split_on_whitespace

STRONG_EVIDENCE_THRESHOLD = 3

# Guidance message templates.
NO_PATTERNS_GUIDANCE = (
    "No existing patterns found - establish new metadata standards for this data type"
)
NAMING_GUIDANCE = "Use similar business naming patterns: %s"
SEMANTIC_TYPE_GUIDANCE = "Consider these semantic types for similar data: %s"
STYLE_GUIDANCE = (
    "Maintain description style consistent with existing metadata (avg %d words)"
)
STRONG_EVIDENCE_GUIDANCE = (
    "Strong existing patterns found - prioritize consistency with established metadata"
)
LIMITED_EVIDENCE_GUIDANCE = "Limited existing patterns - balance consistency with optimal metadata for this specific data"


def _remove_empty_strings(strings: Column) -> Column:
    return F.array_remove(strings, "")


def evidence_strength(match_count: Column) -> Column:
    """Classify the evidence as 'strong', 'limited' or 'none' by match count."""
    return (
        F.when(match_count >= STRONG_EVIDENCE_THRESHOLD, "strong")
        .when(match_count > 0, "limited")
        .otherwise("none")
    )


def is_spaced_title_case(name: Column) -> Column:
    """Check whether a name contains a space and capitalizes only the first letter of every word."""
    return name.contains(" ") & ~name.rlike("(?<![A-Za-z])[a-z]|[A-Za-z][A-Z]")


def pattern_insights(column_matches: Column) -> Column:
    """Summarize the business names, semantic types and naming style of the matched columns."""
    names = F.array_distinct(_remove_empty_strings(column_matches["business_name"]))
    return F.struct(
        names.alias("common_business_names"),
        F.array_distinct(_remove_empty_strings(column_matches["semantic_type"])).alias(
            "semantic_type_patterns"
        ),
        F.exists(names, is_spaced_title_case).alias("title_case_with_spaces"),
    )


def consistency_guidance(column_matches: Column, dataset_matches: Column) -> Column:
    """Build guidance messages for keeping a new description consistent with the matches."""
    names = F.slice(_remove_empty_strings(column_matches["business_name"]), 1, 3)
    types = F.sort_array(
        F.array_distinct(_remove_empty_strings(column_matches["semantic_type"]))
    )
    descriptions = _remove_empty_strings(
        F.concat(column_matches["description"], dataset_matches["description"])
    )
    word_count = F.size(split_on_whitespace(F.array_join(descriptions, " ")))
    match_count = F.size(column_matches) + F.size(dataset_matches)
    return array_of_non_null(
        F.when(
            F.size(names) > 0,
            F.format_string(NAMING_GUIDANCE, F.array_join(names, ", ")),
        ),
        F.when(
            F.size(types) > 0,
            F.format_string(SEMANTIC_TYPE_GUIDANCE, F.array_join(types, ", ")),
        ),
        F.when(
            F.size(descriptions) > 0,
            F.format_string(STYLE_GUIDANCE, F.floor(word_count / F.size(descriptions))),
        ),
        map_lookup(
            evidence_strength(match_count),
            {
                "strong": STRONG_EVIDENCE_GUIDANCE,
                "limited": LIMITED_EVIDENCE_GUIDANCE,
                "none": NO_PATTERNS_GUIDANCE,
            },
        ),
    )
