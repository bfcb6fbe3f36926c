"""Strict JSON parsing for string columns, built on Spark's VARIANT type."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _parses_when_wrapped(prefix: str, text: Column, suffix: str) -> Column:
    return F.try_parse_json(F.concat(F.lit(prefix), text, F.lit(suffix))).isNotNull()


def is_strict_json(text: Column) -> Column:
    """Check for a single JSON value with no trailing text, trailing commas, NaN or duplicate keys.

    Spark's parser stops after the first value. Only whitespace can follow a value in both an
    array and an object, so parsing the text wrapped in each rules out trailing content.
    """
    return _parses_when_wrapped('{"value":', text, "}") & _parses_when_wrapped(
        "[", text, "]"
    )


def parse_strict_json(text: Column) -> Column:
    """Parse ``text`` as a VARIANT, or return null if it is not strict JSON."""
    return F.when(is_strict_json(text), F.try_parse_json(text))


def brace_span(text: Column) -> Column:
    """Extract the substring from the first '{' through the last '}', or null if there is none."""
    span = F.regexp_extract(text, r"(?s)\A[^{]*+(\{.*\})", 1)
    return F.nullif(span, F.lit(""))


def field(value: Column, path: str) -> Column:
    """Return the VARIANT at a dotted path in an object, or null if the path is missing."""
    return F.try_variant_get(value, f"$.{path}", "variant")


def as_array(value: Column) -> Column:
    """Cast a JSON array to an array of VARIANTs, or return null for any other type."""
    return value.try_cast("array<variant>")


def members(value: Column) -> Column:
    """Cast a JSON object to a map, or return null for any other type."""
    return value.try_cast("map<string,variant>")


def _is_string(value: Column) -> Column:
    return F.schema_of_variant(value).eqNullSafe("STRING")


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return F.when(_is_string(value), value.try_cast("string"))


def as_number(value: Column) -> Column:
    """Cast a JSON number to double, or return null for any other type, including quoted numbers."""
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, value.try_cast("double"))


def as_string_array(value: Column) -> Column:
    """Cast a JSON array of only strings to ``array<string>``, or return null for anything else."""
    return F.when(
        F.forall(as_array(value), _is_string), value.try_cast("array<string>")
    )
