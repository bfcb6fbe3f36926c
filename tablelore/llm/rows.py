"""Helpers for preserving input rows through an operator, and for keying and indexing them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelore.cluster import reread
from tablelore.functions.text import or_empty

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def pack_rows(docs: DataFrame, **columns: Column) -> DataFrame:
    """Pack each row into a ``row`` struct so working columns cannot collide with input columns."""
    aliased_cols = [column.alias(name) for name, column in columns.items()]
    return docs.select(F.struct("*").alias("row"), *aliased_cols)


def unpack_rows(df: DataFrame, *added_cols: str) -> DataFrame:
    """Undo ``pack_rows`` and keep ``added_cols``, which replace input columns of the same name."""
    input_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(
        *[F.col("row")[name].alias(name) for name in input_cols], *added_cols
    )


def with_columns_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns in a step that the optimizer cannot inline into filters or lambdas.

    Use at most once per operator: Spark 4.1 loses track of struct fields across two such steps.
    """
    aliased_cols = [column.alias(name) for name, column in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*aliased_cols))))


def document_key() -> Column:
    """Build a key that identifies a document despite null or duplicate ids; sorts by ``doc_id``."""
    return F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``document_key`` as ``document``, and ``text`` with nulls as empty strings."""
    return docs.select(document_key().alias("document"), or_empty("text").alias("text"))


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(or_empty(text), F.lit(WORD_PATTERN)).cast("long")


def deterministic_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a uniform value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, sample_key: Column, limit: int) -> DataFrame:
    """Take up to ``limit`` rows with the lowest ``sample_key``, prefiltering to bound the sort."""
    row_count = df.count()
    if row_count <= limit:
        return df
    return (
        df.filter(sample_key < (1.2 * limit + 20) / row_count)
        .orderBy(sample_key)
        .limit(limit)
    )


def with_group_index(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], index_col: str
) -> DataFrame:
    """Add a consecutive zero-based row index within each group. ``group_col`` must not be null.

    Rows are evenly range-partitioned and sorted, and each partition's indices are offset by the
    group's row count in earlier partitions. Ties are split by source partition, so neither a large
    group nor a run of duplicates has to fit in one task.
    """
    sort_keys = [group_col, *order_by, "_origin"]
    partitioned = df.withColumn("_origin", F.spark_partition_id()).repartitionByRange(
        *sort_keys
    )
    id_cols = {
        "_range": F.spark_partition_id(),
        index_col: F.monotonically_increasing_id(),
    }
    partitioned = reread(
        partitioned.sortWithinPartitions(*sort_keys)
        .withColumns(id_cols)
        .drop("_origin")
    )
    running_count = F.sum(F.count("*")).over(
        Window.partitionBy(group_col).orderBy("_range")
    )
    offsets = partitioned.groupBy(group_col, "_range").agg(
        (running_count - 1 - F.max(index_col)).alias("_shift")
    )
    joined = partitioned.join(broadcast_if_small(offsets), [group_col, "_range"])
    return joined.withColumn(index_col, F.col(index_col) + F.col("_shift")).drop(
        "_range", "_shift"
    )


def broadcast_if_small(df: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """Materialize ``df`` and broadcast it if within ``max_rows``. Assumes a few numbers per row."""
    df = reread(df)
    return F.broadcast(df) if df.count() <= max_rows else df


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` by ``document_key`` against the ``document`` column of ``excluded``."""
    keys = broadcast_if_small(excluded.select("document").distinct())
    return unpack_rows(
        pack_rows(docs, document=document_key()).join(keys, "document", "anti")
    )
