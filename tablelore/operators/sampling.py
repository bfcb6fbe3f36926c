"""Deterministic row sampling. Rows are selected by key hash, so retries give the same sample."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelore.operators.ranking import top_per_key

SAMPLE_PERCENT = 5
SAMPLE_SIZE = 100
_DUPLICATES_PER_CHUNK = 10_000


def hash_sample(
    df: DataFrame,
    percent: int = SAMPLE_PERCENT,
    size: int = SAMPLE_SIZE,
    key: str = "row_id",
    per: Sequence[str] = ("table_id",),
) -> DataFrame:
    """Sample at most ``size`` rows per group, reproducibly in any engine that supports MD5.

    Rows are numbered in ``sample_rank``. If ``per`` is empty, the whole table is one group.
    """
    digest = F.conv(F.substring(F.md5(F.col(key).cast("string")), 1, 8), 16, 10).cast(
        "bigint"
    )
    sampled = df.withColumn("_draw", digest).filter(F.col("_draw") % 100 < percent)
    return top_per_key(sampled, per, ["_draw", key], size, "sample_rank").drop("_draw")


def bernoulli_sample(
    df: DataFrame,
    fraction: float = SAMPLE_PERCENT / 100,
    size: int = SAMPLE_SIZE,
    seed: int = 0,
    key: str = "row_id",
    per: Sequence[str] = ("table_id",),
) -> DataFrame:
    """Sample rows with probability ``fraction``, then randomly keep up to ``size`` per group."""
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / float(2**53)
    sampled = df.withColumn("_draw", uniform).filter(F.col("_draw") < fraction)
    return top_per_key(sampled, per, ["_draw", key], size, "_place").drop(
        "_draw", "_place"
    )


def with_content_row_id(df: DataFrame) -> DataFrame:
    """Assign warehouse rows a ``row_id`` that is independent of file layout.

    The ID hashes the cells and the row's duplicate index, so duplicates are sampled independently.
    """
    chunk_starts = F.sequence(F.lit(1), "count", F.lit(_DUPLICATES_PER_CHUNK))
    duplicate_indexes = F.sequence(
        "start", F.least(F.col("start") + _DUPLICATES_PER_CHUNK - 1, "count")
    )
    return (
        df.groupBy("table_id", "cells")
        .count()
        .withColumn("start", F.explode(chunk_starts))
        .withColumn("copy", F.explode(duplicate_indexes))
        .withColumn("row_id", F.xxhash64("table_id", F.to_json("cells"), "copy"))
        .select("row_id", "table_id", "cells")
    )
