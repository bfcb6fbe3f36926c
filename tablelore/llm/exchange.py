"""Shuffle and aggregate large numeric arrays in Spark without the overhead of one row per value."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tablelore.cluster import with_shuffle_cleanup
from tablelore.llm.arrays import run_start_mask

SECTION_SCHEMA = "section int, numbers binary"
_NUM_SECTIONS = 256


def pack_blocks(
    blocks: np.ndarray, labels: dict, **columns: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Pack columns as binary into one row per ``block`` shuffle key, with constant ``labels``."""
    if not len(blocks):
        return
    order = np.argsort(blocks.astype(np.min_scalar_type(blocks.max())), kind="stable")
    starts = np.flatnonzero(run_start_mask(blocks[order]))

    def pack_column(column: np.ndarray) -> pa.Array:
        offsets = (np.append(starts, len(order)) * column[0].nbytes).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(column[order])]
        return pa.Array.from_buffers(pa.binary(), len(starts), buffers)

    yield pa.record_batch(
        {"block": blocks[order[starts]].astype(np.int64)}
        | {name: pa.repeat(label, len(starts)) for name, label in labels.items()}
        | {name: pack_column(column) for name, column in columns.items()}
    )


def group_by_block(packed: DataFrame, label_col: str) -> GroupedData:
    """Group packed rows by block and label, partitioning the similarly sized blocks round-robin."""
    num_partitions = int(packed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = F.pmod(
        F.col("block") + F.hash(label_col), F.lit(num_partitions)
    ).cast("int")
    partitioned = packed.withColumn("task", partition_id).repartitionById(
        num_partitions, "task"
    )
    return partitioned.groupBy("block", label_col, "task")


def unpack_column(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode a packed binary column into one flat NumPy array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def aggregate_by_cell(
    df: DataFrame, num_cells: int, *aggregates: Column
) -> list[np.ndarray]:
    """Collect each aggregate into a dense array of length ``num_cells``, indexed by ``cell``."""
    with with_shuffle_cleanup(df.sparkSession):
        cell_indices, *columns = df.groupBy("cell").agg(*aggregates).toArrow().columns
    arrays = [np.zeros(num_cells, column.type.to_pandas_dtype()) for column in columns]
    for array, column in zip(arrays, columns):
        array[cell_indices.to_numpy()] = column.to_numpy()
    return arrays


def split_into_sections(array: np.ndarray) -> pa.RecordBatch:
    """Split a task's dense array into ``SECTION_SCHEMA`` rows for ``tree_sum``."""
    sections = [section.tobytes() for section in np.array_split(array, _NUM_SECTIONS)]
    return pa.record_batch(
        {"section": np.arange(_NUM_SECTIONS, dtype=np.int32), "numbers": sections}
    )


def tree_sum(
    df: DataFrame, num_cells: int, dtype: type, num_partitions: int | None = None
) -> np.ndarray:
    """Sum per-task arrays of length ``num_cells`` element-wise with a two-level tree aggregation.

    Pass ``num_partitions`` if ``df`` comes from a shuffle, as counting partitions would trigger it.
    """

    def sum_section(group: pa.Table) -> pa.Table:
        total = (
            unpack_column(group["numbers"], dtype)
            .reshape(len(group), -1)
            .sum(axis=0, dtype=dtype)
        )
        return pa.table({"section": group["section"][:1], "numbers": [total.tobytes()]})

    num_branches = math.isqrt(num_partitions or df.rdd.getNumPartitions()) // 4
    if num_branches > 1:
        salted = df.withColumn("branch", F.spark_partition_id() % num_branches)
        df = salted.groupBy("section", "branch").applyInArrow(
            sum_section, SECTION_SCHEMA
        )
    with with_shuffle_cleanup(df.sparkSession):
        totals = (
            df.groupBy("section")
            .applyInArrow(sum_section, SECTION_SCHEMA)
            .toArrow()
            .sort_by("section")
        )
    return (
        unpack_column(totals["numbers"], dtype)
        if len(totals)
        else np.zeros(num_cells, dtype)
    )
