"""Helpers for parsing, formatting and classifying table and column names."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablelore.functions.text import first_matching_label, map_lookup
from tablelore.vocabulary import ABBREVIATIONS, CONTEXT_KEYWORDS, DEFAULT_DATABASE

# Matches one word or acronym in a camelCase name. (?d) makes \n the only line terminator.
CAMEL_CASE_PART = r"(?d)[A-Z]?[a-z]+|[A-Z]+(?=[A-Z]|$)"


def split_table_name(
    name: str, default_database: str = DEFAULT_DATABASE
) -> tuple[str, str]:
    """Split at the first dot into (database, table), using the default database if unqualified."""
    database, dot, table = name.partition(".")
    return (database, table) if dot else (default_database, name)


def full_name(database: Column | str, table: Column | str) -> Column:
    """Build the qualified name ``database.table``."""
    return F.concat(database, F.lit("."), table)


def derive_table_id(database: Column | str, table: Column | str) -> Column:
    """Derive a deterministic, hash-based ID for a table that has none."""
    return F.shiftrightunsigned(F.xxhash64(database, table), 1)


def qualify_table_name(
    name: Column, default_database: str = DEFAULT_DATABASE
) -> Column:
    """Prefix an unqualified table name with the default database."""
    return F.when(name.contains("."), name).otherwise(
        full_name(F.lit(default_database), name)
    )


def format_file_timestamp(timestamp: Column) -> Column:
    """Format a timestamp for use in document file names."""
    return F.date_format(timestamp, "yyyyMMdd_HHmmss")


def document_file_name(
    database: Column | str, table: Column | str, timestamp: Column, suffix: str
) -> Column:
    """Build the file name for a table's document, sanitized to prevent path traversal."""
    name = F.concat_ws("_", database, table, format_file_timestamp(timestamp))
    return F.concat(F.regexp_replace(name, r"[/\\:\p{Cntrl}]", "_"), F.lit(suffix))


def split_identifier(name: Column) -> Column:
    """Split a snake_case or camelCase name into parts, falling back to the whole name."""
    return (
        F.when(name.contains("_"), F.split(name, "_"))
        .when(
            name.rlike(CAMEL_CASE_PART),
            F.regexp_extract_all(name, F.lit(CAMEL_CASE_PART), 0),
        )
        .otherwise(F.array(name))
    )


def readable_name(
    name: Column, abbreviations: Mapping[str, str] = ABBREVIATIONS
) -> Column:
    """A technical name in words: 'cust_addr' becomes 'Customer Address'."""

    def expand_or_capitalize(part: Column) -> Column:
        capitalized = F.concat(
            F.upper(F.left(part, F.lit(1))), F.lower(F.substr(part, F.lit(2)))
        )
        return F.coalesce(map_lookup(F.lower(part), abbreviations), capitalized)

    return F.array_join(F.transform(split_identifier(name), expand_or_capitalize), " ")


def business_context(
    name: Column, keywords: Mapping[str, Iterable[str]] = CONTEXT_KEYWORDS
) -> Column:
    """Infer the business domain from a column name, or return null if no keyword matches."""
    return first_matching_label(name, keywords)
