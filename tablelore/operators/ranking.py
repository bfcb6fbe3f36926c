"""Per-key ranking and window operations that tolerate data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelore.cluster import checkpoint_to_shared_dir
from tablelore.operators.joins import lookup_join

# The default of spark.sql.optimizer.windowGroupLimitThreshold.
_MAX_PUSHDOWN_LIMIT = 1000
# Sample one in this many rows to compute the prefilter cutoff.
_SAMPLE_DIVISOR = 256


def top_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    Spark pushes a small limit below the shuffle, so no single task receives all rows of a hot key.
    A larger limit is first applied explicitly to each key's rows per input partition.
    """

    def rank_and_limit(
        input_df: DataFrame, partition_by: Sequence[Column | str]
    ) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
        return input_df.withColumn(rank_col, rank).filter(F.col(rank_col) <= limit)

    if limit > _MAX_PUSHDOWN_LIMIT:
        with_partition_id = df.withColumn("_origin", F.spark_partition_id())
        df = rank_and_limit(with_partition_id, [*keys, "_origin"]).drop("_origin")
    return rank_and_limit(df, keys)


def prefilter_top_candidates(
    df: DataFrame, key: str, sort_key: Column, limit: int
) -> DataFrame:
    """Return a small superset of the ``limit`` rows with the lowest ``sort_key`` per key.

    Ranking sorts every row in a task, so only a sample is ranked to find a cutoff. No top row is
    lost: a row that sorts after ``limit`` sampled rows cannot be in the overall top ``limit``.
    Intended for low-cardinality keys. The input is read twice.
    """
    sample = df.filter(F.pmod(F.xxhash64(sort_key), F.lit(_SAMPLE_DIVISOR)) == 0)
    cutoff_rows = top_per_key(sample, [key], [sort_key], limit, "_place").filter(
        F.col("_place") == limit
    )
    cutoffs = cutoff_rows.select(F.col(key).alias("_key"), sort_key.alias("_bar"))
    # With plain equality Spark would filter null keys from one read, preventing shuffle reuse.
    joined = df.join(F.broadcast(cutoffs), F.col(key).eqNullSafe(F.col("_key")), "left")
    return joined.filter(F.isnull("_bar") | (sort_key <= F.col("_bar"))).drop(
        "_key", "_bar"
    )


def first_per_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order_by``."""
    return top_per_key(df, keys, order_by, 1, "_place").drop("_place")


def latest_per_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key."""
    return first_per_key(df, keys, [F.desc(name) for name in order_by])


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add ``<column>_so_far``, the inclusive running total per key, for each of ``sum_cols``.

    Rows are range-partitioned and summed in parallel; only one subtotal per partition goes
    through a window over the whole key. Keys must not be null.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = checkpoint_to_shared_dir(partitioned)
    range_key = [*keys, "_range"]
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = partitioned.groupBy(*range_key).agg(
        *[
            F.coalesce(F.sum(F.sum(c)).over(offset_window), F.lit(0)).alias(
                f"{c}_so_far"
            )
            for c in sum_cols
        ]
    )
    local_window = Window.partitionBy(*range_key).orderBy(*order_by)
    local_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = {
        f"{c}_so_far": F.col(f"{c}_so_far") + F.sum(c).over(local_window)
        for c in sum_cols
    }
    return (
        lookup_join(partitioned, offsets, range_key, "inner")
        .withColumns(totals)
        .drop("_range")
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number per key without shuffling all of a key's rows to one task."""
    counted = with_running_totals(
        df.withColumn("_row", F.lit(1)), keys, order_by, ["_row"]
    )
    return counted.withColumn(output_col, F.col("_row_so_far").cast("int")).drop(
        "_row", "_row_so_far"
    )


def with_previous_value(
    df: DataFrame, key: str, order_col: str, value_col: str, span: int = 1024
) -> DataFrame:
    """Add the preceding row's ``value_col`` as ``previous``, dropping the first row of each key.

    ``order_col`` must be an integer that is unique within a key, and ``value_col`` must not be
    null. The lag is computed within ``order_col`` buckets of width ``span``; only the first and
    last rows of each bucket go through a window over the whole key.
    """
    bucket_window = Window.partitionBy(key, F.floor(F.col(order_col) / span)).orderBy(
        order_col
    )
    lagged = df.withColumns(
        {
            "previous": F.lag(value_col).over(bucket_window),
            "_is_last": F.lead(order_col).over(bucket_window).isNull(),
        }
    )
    is_first = F.col("previous").isNull()
    is_boundary = is_first | F.col("_is_last")
    boundary_window = Window.partitionBy(
        key, F.when(~is_boundary, F.col(order_col))
    ).orderBy(order_col)
    previous = F.coalesce("previous", F.lag(value_col).over(boundary_window))
    return lagged.withColumn("previous", previous).filter(~is_first).drop("_is_last")
