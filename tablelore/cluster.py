"""Cluster utilities for checkpointing, materialization, partition sizing and config overrides."""

import math
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tablelore.sources import folders

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# The JVM and the Python worker hold several copies of each batch outside the executor heap.
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_ADVISORY_PARTITION_BYTES_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
# A key takes about 100 bytes in a task's hash table, but often under 10 in a file or a shuffle.
_KEYS_PER_TASK = 4_000_000


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which all executors can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if checkpoint_dir := sc.getCheckpointDir():
        return checkpoint_dir
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    is_local = sc.master == "local" or sc.master.startswith("local[")
    if not configured_dir and not is_local:
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tablelore-"))
    return sc.getCheckpointDir()


def checkpoint_to_shared_dir(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the data survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    with with_small_arrow_batches(rows.sparkSession):
        return rows.checkpoint()


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def with_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Delete each query's shuffle files as soon as it finishes while the context is active."""
    return _override_conf(spark, _SHUFFLE_CLEANUP_KEY, "true")


def with_small_arrow_batches(spark: SparkSession) -> AbstractContextManager:
    """Temporarily cap Arrow batches sent to Python at a few MB, regardless of row size."""
    return _override_conf(spark, _ARROW_BATCH_BYTES_KEY, "8m")


@contextmanager
def in_small_tasks(spark: SparkSession, most_keys: int) -> Iterator[None]:
    """Temporarily tune partitioning to bound task size when grouping up to ``most_keys`` keys.

    Spark sizes tasks by compressed bytes and caps the task count at the number of shuffle
    partitions. AQE coalesces the extra partitions if key cardinality turns out to be low.
    """
    required_tasks = math.ceil(most_keys / _KEYS_PER_TASK)
    with ExitStack() as stack:
        if required_tasks > 1:
            num_partitions = max(
                required_tasks, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
            )
            stack.enter_context(_override_conf(spark, _MAX_PARTITION_BYTES_KEY, "16m"))
            stack.enter_context(
                _override_conf(spark, _SHUFFLE_PARTITIONS_KEY, str(num_partitions))
            )
            stack.enter_context(
                _override_conf(spark, _ADVISORY_PARTITION_BYTES_KEY, "8m")
            )
        yield


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    with with_shuffle_cleanup(rows.sparkSession), with_small_arrow_batches(
        rows.sparkSession
    ):
        rows.write.options(**_COMPRESSION_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def reread(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` by writing them to Parquet and reading them back.

    Prefer this to ``checkpoint_to_shared_dir`` for large data and iterative jobs. A checkpoint
    inherits Spark's size estimate, which joins raise to a power on each iteration until big-integer
    arithmetic stalls query planning. Parquet reports its actual size, is compressed and supports
    column pruning.
    """
    return _write_and_reload(
        rows, f"{get_checkpoint_dir(rows.sparkSession)}/pass-{uuid.uuid4().hex}"
    )


@contextmanager
def working_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` like ``reread``, but delete the files when the context exits."""
    with folders.scratch(
        rows.sparkSession, get_checkpoint_dir(rows.sparkSession)
    ) as path:
        yield _write_and_reload(rows, path)


def materialize_if_large(aggregated_df: DataFrame, most_keys: int) -> DataFrame:
    """Materialize an aggregation under ``in_small_tasks``, unless its keys fit in a single task."""
    if most_keys <= _KEYS_PER_TASK:
        return aggregated_df
    with in_small_tasks(aggregated_df.sparkSession, most_keys):
        return reread(aggregated_df)


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition a scan with fewer partitions than cores. Use before expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df
