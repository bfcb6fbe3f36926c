"""Unpivot typed tables into (column, value) rows without casting the values to strings."""

from collections import defaultdict
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from tablelore.functions.lists import collection_literal
from tablelore.functions.text import quoted
from tablelore.operators.joins import union_all

_FLOAT_TYPES = (FloatType, DoubleType)
_TIME_TYPES = (TimestampType, TimestampNTZType)
_NESTED_TYPES = (StructType, ArrayType, MapType, VariantType)


def comparable_sql(field: StructField) -> tuple[str, str]:
    """Return a SQL expression that makes a column groupable and sortable, and its result type."""
    name = quoted(field.name)
    data_type = field.dataType
    if isinstance(data_type, _NESTED_TYPES):
        return f"to_json({name}, map('ignoreNullFields', 'false'))", "string"
    if isinstance(data_type, BinaryType):
        return f"hex({name})", "string"
    if isinstance(data_type, IntegralType):
        target_type = "bigint"
    elif isinstance(data_type, DecimalType):
        target_type = f"decimal({max(data_type.precision, 18)}, {data_type.scale})"
    else:
        target_type = (
            "string"
            if isinstance(data_type, (StringType, NullType))
            else data_type.simpleString()
        )
    return f"CAST({name} AS {target_type})", target_type


def distinct_values_by_type(
    table: DataFrame,
    columns: Sequence[str],
    agg_sql: str,
    agg_inputs: Sequence[str] = (),
    by: Sequence[str] = (),
) -> list[DataFrame]:
    """Compute a SQL aggregate for each distinct ``value`` of each ``column_name``, including null.

    The aggregate may reference the columns in ``agg_inputs``. Returns one DataFrame per value type.
    Each scans only the columns of its type, so a columnar table is read once in total, and the
    grouping keys stay narrow and are compared in their native type.
    """
    pairs_by_type = defaultdict(list)
    schema = table.schema
    for position, name in enumerate(columns):
        value_sql, target_type = comparable_sql(schema[name])
        pairs_by_type[target_type].append(f"{position}, {value_sql}")
    column_name = collection_literal(columns)[F.col("place")].alias("column_name")
    keys = [quoted(name) for name in by]
    return [
        table.selectExpr(
            *keys,
            *agg_inputs,
            f"stack({len(pairs)}, {', '.join(pairs)}) (place, value)",
        )
        .groupBy(*keys, "place", "value")
        .agg(F.expr(agg_sql), column_name)
        .drop("place")
        for pairs in pairs_by_type.values()
    ]


def value_counts(
    table: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the ``frequency`` of each value per ``column_name``; ``is_value`` is false for null.

    The result has one slot column per value type. Each source column populates only one slot, so
    sorting by the slots preserves that column's sort order.
    """
    counts_by_type = distinct_values_by_type(
        table, columns, "count(*) AS frequency", by=by
    )
    return union_all(
        counts.selectExpr(
            "* EXCEPT (value)", "value IS NOT NULL AS is_value", f"value AS _slot_{n}"
        )
        for n, counts in enumerate(counts_by_type)
    )


def cell_count(table: DataFrame, columns: Sequence[str] | None = None) -> int:
    """Return rows times columns (all by default), an upper bound on the distinct value count."""
    return table.count() * len(columns or table.columns)


def get_value_columns(counts: DataFrame) -> list[str]:
    """Return the names of the slot columns that hold the values in a ``value_counts`` result."""
    return [name for name in counts.columns if name.startswith("_slot_")]


def display_value_exprs(counts: DataFrame) -> dict[str, Column]:
    """Coalesce ``value_counts`` slots into ``text_value``, ``double_value`` and ``time_value``."""
    display_types = {
        "text_value": "string",
        "double_value": "double",
        "time_value": "timestamp_ntz",
    }
    sources = {name: [F.lit(None)] for name in display_types}
    for slot in counts.select(get_value_columns(counts)).schema:
        if isinstance(slot.dataType, _FLOAT_TYPES):
            name = "double_value"
        else:
            name = (
                "time_value" if isinstance(slot.dataType, _TIME_TYPES) else "text_value"
            )
        sources[name].append(F.col(slot.name))
    return {
        n: F.coalesce(*[s.cast(display_types[n]) for s in slots])
        for n, slots in sources.items()
    }


def value_hash_sql(field: StructField) -> str:
    """Return SQL for a column's 64-bit hash. Equal values hash equally, and nulls stay null."""
    return (
        f"if({quoted(field.name)} IS NULL, NULL, xxhash64({comparable_sql(field)[0]}))"
    )


def to_warehouse_rows(tables: Iterable[tuple[Column, DataFrame]]) -> DataFrame:
    """Convert (``table_id``, table) pairs to warehouse rows with every cell cast to a string."""

    def stringify_cells(table_id: Column, table: DataFrame) -> DataFrame:
        cells_sql = ", ".join(
            f"string({comparable_sql(field)[0]})" for field in table.schema
        )
        return table.select(
            table_id.alias("table_id"), F.expr(f"array({cells_sql}) AS cells")
        )

    return union_all(stringify_cells(*table) for table in tables).select(
        F.monotonically_increasing_id().alias("row_id"),
        "table_id",
        F.localtimestamp().alias("fetched_at"),
        "cells",
    )


def month_start(time_col: str) -> Column:
    """Truncate a date or timestamp column to the first day of the month."""
    return F.trunc(F.col(quoted(time_col)).cast("date"), "month")


def listed(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Create a small DataFrame from column values, for rows a report needs even on empty input."""
    return spark.createDataFrame(pa.table(columns))
