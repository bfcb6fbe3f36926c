"""Format patterns, business labels and search terms for string values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablelore.functions.lists import array_or_empty
from tablelore.functions.text import (
    first_matching_keyword,
    map_lookup,
    split_on_whitespace,
    trimmed,
)

# Value formats. Numeric patterns match the entire string; date patterns match a prefix.
DIGITS = r"\A[0-9]++\z"
WHOLE_NUMBER = r"\A[+-]?[0-9]++\z"
NUMBER = r"\A[+-]?([0-9]++([.][0-9]*+)?|[.][0-9]++)([eE][+-]?[0-9]++)?\z"
ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"
SLASH_DATE = r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}"

# Labels for UTC offsets and booleans, and label suffixes for locations missing from the glossary.
TIME_ZONES = {
    "-8": "Pacific Time",
    "-7": "Mountain Time",
    "-6": "Central Time",
    "-5": "Eastern Time",
}
BOOLEAN_LABELS = {"true": "True Value", "false": "False Value"}
LOCATION_WORDS = {"state": "Territory", "city": "Location"}
LABEL_LENGTH = 15

# Search terms added when a column name contains the keyword, regardless of the column's values.
COLUMN_TERMS = {
    "state": ["state location", "geographic region", "territory"],
    "city": ["city location", "branch city", "urban area"],
    "active": ["operational status", "branch status", "active inactive"],
}


def infer_location_kind(column_name: Column) -> Column:
    """Return 'state' or 'city' if the column name contains that keyword, otherwise null."""
    return first_matching_keyword(column_name, LOCATION_WORDS)


def glossary_code(location_kind: Column, value: Column) -> Column:
    """Return a location's glossary lookup key: lowercased for cities, unchanged for states."""
    return F.when(location_kind == "city", F.lower(value)).otherwise(value)


def location_label(
    location_kind: Column, value: Column, listed_meaning: Column
) -> Column:
    """Return a location's glossary label, falling back to one derived from the value."""
    return F.coalesce(
        listed_meaning,
        F.concat_ws(" ", value, map_lookup(location_kind, LOCATION_WORDS)),
    )


def _time_zone_label(value: Column) -> Column:
    offset = F.when(value.rlike(DIGITS), F.concat(F.lit("+"), value)).when(
        value.rlike(WHOLE_NUMBER), value
    )
    return F.coalesce(map_lookup(value, TIME_ZONES), F.concat(F.lit("GMT"), offset))


def business_meaning(
    table_name: Column, column_name: Column, value: Column, listed_meaning: Column
) -> Column:
    """Build a short label for a value. For branch tables, the rule depends on the column name."""
    keyword = first_matching_keyword(
        column_name, [*LOCATION_WORDS, "active", "leads", "time_zone", "id"]
    )
    is_false = value.isin("false", "0")
    branch_label = (
        F.when(
            keyword.isin(*LOCATION_WORDS),
            location_label(keyword, value, listed_meaning),
        )
        .when(
            keyword == "active",
            F.when(is_false, "Inactive Branch").otherwise("Active Branch"),
        )
        .when(
            keyword == "leads", F.when(is_false, "No Leads").otherwise("Handles Leads")
        )
        .when(keyword == "time_zone", _time_zone_label(value))
        .when(keyword == "id", F.concat(F.lit("Branch #"), value))
    )
    return F.coalesce(
        F.when(F.lower(table_name).contains("branch"), branch_label),
        map_lookup(value, BOOLEAN_LABELS),
        F.when(value.rlike(NUMBER), F.concat(F.lit("Number "), value)),
        F.concat(F.substring(value, 1, LABEL_LENGTH), F.lit(" Value")),
    )


def searchable_terms(
    column_name: Column, value: Column, glossary_synonyms: Column
) -> Column:
    """Return the value and its variants, deduplicated and sorted.

    The variants depend on the column name. ``glossary_synonyms`` may be null but must not contain
    null elements.
    """
    keyword = first_matching_keyword(column_name, [*LOCATION_WORDS, "name"])
    city_variants = F.array(
        F.lower(value),
        F.concat(value, F.lit(" branch")),
        F.concat(value, F.lit(" office")),
    )
    variants = (
        F.when(keyword == "state", glossary_synonyms)
        .when(keyword == "city", city_variants)
        .when(keyword == "name", split_on_whitespace(F.lower(value)))
    )
    return F.sort_array(F.array_union(F.array(value), array_or_empty(variants)))


def query_ready_terms(
    column_name: Column, value_terms: Column, limit: int = 20
) -> Column:
    """Return up to ``limit`` value and name terms, trimmed, lowercased, deduplicated and sorted."""
    name_terms = map_lookup(
        first_matching_keyword(column_name, COLUMN_TERMS), COLUMN_TERMS, "array<string>"
    )
    all_terms = F.transform(
        F.concat(array_or_empty(value_terms), array_or_empty(name_terms)), trimmed
    )
    valid_terms = F.filter(all_terms, lambda term: F.length(term) > 1)
    lowercased = F.transform(valid_terms, lambda term: F.lower(term))
    return F.slice(F.sort_array(F.array_distinct(lowercased)), 1, limit)
