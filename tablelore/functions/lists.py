"""Helpers for array columns."""

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def collection_literal(
    value: Sequence | Mapping, sql_type: str = "array<string>"
) -> Column:
    """Build a single literal from a list or dict. ``lit`` would build it element by element."""
    return F.from_json(F.lit(json.dumps(value)), sql_type)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even with repeated or nested references."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def array_or_empty(items: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(items, F.array())


def compact_array(items: Column | str) -> Column:
    """Remove null elements, treating a null array as empty."""
    return F.filter(array_or_empty(items), lambda item: item.isNotNull())


def array_of_non_null(*items: Column) -> Column:
    """Build an array of the non-null values, preserving their order."""
    return compact_array(F.array(*items))


def collect_sorted_list(item: Column | str, by: Sequence[Column | str]) -> Column:
    """Collect a group's items in ascending order of ``by``. Use only on groups of bounded size."""
    item = F.col(item) if isinstance(item, str) else item
    entry = F.struct(F.struct(*by).alias("place"), item.alias("item"))
    return F.sort_array(F.collect_list(entry))["item"]
