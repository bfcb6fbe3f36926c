"""Find each table's minimal unique key, of up to three columns.

A 200-column table has over a million such combinations, too many to check on all rows. However,
two rows rule out every combination they match on, and a few hundred rows rule out nearly all.
Candidates are therefore the first combinations that are unique in a small sample. Spark validates
them on all rows, and each failed candidate adds a duplicate pair to the sample. The result is
exact: a candidate is accepted only after full validation, and rejected only if it has duplicates.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations, islice
from operator import and_, itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelore.cluster import checkpoint_to_shared_dir, reread
from tablelore.operators.cell_profile import count_agg_exprs
from tablelore.operators.cells import (
    COLUMN_KEY,
    filter_rows_by_tables,
    value_counts,
    with_column_stats,
)
from tablelore.operators.joins import broadcast_or_salted_join, union_all
from tablelore.operators.keys import is_unique
from tablelore.operators.ranking import top_per_key

MAX_KEY_SIZE = 3
SAMPLE_ROWS = 500
_FIRST_PROPOSALS, _MOST_PROPOSALS = 2, 64
_ROW_KEY = ["table_id", "row_id"]


def _find_duplicate_pair(
    rows: Sequence[list], indices: tuple
) -> tuple[list, list] | None:
    """Return two rows with equal values at all the given indices, or None."""
    seen, get_key = {}, itemgetter(*indices)
    for row in rows:
        first_row = seen.setdefault(get_key(row), row)
        if first_row is not row:
            return first_row, row
    return None


def _iter_candidate_keys(
    rows: Sequence[list], distinct_counts: list[int], total_rows: int
) -> Iterator[tuple]:
    """Yield the indices of composite keys these rows do not rule out, by size and then position."""
    indices = tuple(range(len(distinct_counts)))
    if _find_duplicate_pair(rows, indices):
        return
    # One bitmask per column, with a bit per duplicate pair found: set if the pair matches there.
    match_masks = [0] * len(indices)
    for key_size in range(2, MAX_KEY_SIZE + 1):
        for candidate in combinations(indices, key_size):
            project = itemgetter(*candidate)
            if (
                reduce(and_, project(match_masks))
                or math.prod(project(distinct_counts)) < total_rows
            ):
                continue
            if pair := _find_duplicate_pair(rows, candidate):
                match_masks = [
                    mask << 1 | (a == b) for mask, a, b in zip(match_masks, *pair)
                ]
            else:
                yield candidate


def _cells_at(positions: Column | str) -> Column:
    return F.transform(positions, lambda position: F.get("cells", position - 1))


def _propose_candidate_keys(
    sample_df: DataFrame, tables_df: DataFrame, wanted: int
) -> DataFrame:
    """Add ``candidates`` to each table: the first ``wanted`` keys its sample does not rule out."""

    def append_candidates(rows: pa.Table, table_stats: pa.Table) -> pa.Table:
        (stats,) = table_stats.to_pylist()
        key_iter = _iter_candidate_keys(
            rows["cells"].to_pylist(), stats["distinct"], stats["total_rows"]
        )
        candidates = [
            [stats["positions"][i] for i in indices]
            for indices in islice(key_iter, wanted)
        ]
        column = pa.array([candidates], pa.list_(pa.list_(pa.int32())))
        return table_stats.append_column("candidates", column)

    projected_df = sample_df.join(tables_df, "table_id").select(
        F.col("table_id").alias("sampled_id"), _cells_at("positions").alias("cells")
    )
    schema = tables_df.withColumn(
        "candidates", F.lit(None).cast("array<array<int>>")
    ).schema
    cogrouped = projected_df.groupBy("sampled_id").cogroup(
        tables_df.groupBy("table_id")
    )
    return cogrouped.applyInArrow(append_candidates, schema)


def _validate_candidate_keys(rows_df: DataFrame, proposals_df: DataFrame) -> DataFrame:
    """Check each ``candidate`` on all rows; ``clash`` holds a duplicate pair's row IDs, or null.

    The set of all eligible columns is also checked, since a duplicate there rules out every key.
    That set cannot be accepted unless ``is_proposed`` is true, as smaller sets remain untested.
    """
    candidates_df = proposals_df.select("table_id", "candidates", "positions")
    duplicate_pair = F.when(F.count("*") > 1, F.array(F.min("row_id"), F.max("row_id")))
    group_columns = ["table_id", "candidate", "is_proposed"]
    return (
        broadcast_or_salted_join(
            rows_df, candidates_df, ["table_id"], spread_by="row_id"
        )
        .withColumn(
            "candidate", F.explode(F.array_union("candidates", F.array("positions")))
        )
        .withColumn("is_proposed", F.array_contains("candidates", F.col("candidate")))
        .groupBy(*group_columns, _cells_at("candidate"))
        .agg(duplicate_pair.alias("clash"))
        .groupBy(*group_columns)
        .agg(F.min("clash").alias("clash"))
    )


def _summarize_key_columns(columns_df: DataFrame, rows_df: DataFrame) -> DataFrame:
    """Return each non-empty table's first unique column and the columns eligible for a key."""
    stats_df = value_counts(rows_df).groupBy(*COLUMN_KEY).agg(*count_agg_exprs())
    is_eligible = F.expr("non_null_count = total_rows AND distinct_count > 1")
    eligible_columns = F.sort_array(
        F.collect_list(
            F.when(is_eligible, F.struct("ordinal_position", "distinct_count"))
        )
    )
    return (
        with_column_stats(columns_df.select(COLUMN_KEY), rows_df, stats_df)
        .filter("total_rows > 0")
        .groupBy("table_id", "total_rows")
        .agg(
            F.min(F.when(is_unique(), F.array("ordinal_position"))).alias(
                "key_positions"
            ),
            eligible_columns["ordinal_position"].alias("positions"),
            eligible_columns["distinct_count"].alias("distinct"),
        )
    )


def _find_composite_keys(
    rows_df: DataFrame, tables_df: DataFrame, sample_rows: int
) -> Iterator[DataFrame]:
    """Yield batches of ``table_id`` and ``key_positions`` for tables without a unique column."""
    rows_df = rows_df.select(*_ROW_KEY, "cells")
    pending_rows_df = filter_rows_by_tables(rows_df, tables_df)
    sample_order = [F.xxhash64("row_id"), "row_id"]
    sample_df = top_per_key(
        pending_rows_df, ["table_id"], sample_order, sample_rows, "_place"
    ).drop("_place")
    max_candidates = _FIRST_PROPOSALS
    while True:
        sample_df = reread(sample_df)
        proposals_df = checkpoint_to_shared_dir(
            _propose_candidate_keys(sample_df, tables_df, max_candidates).filter(
                "size(candidates) > 0"
            )
        )
        is_fully_sampled = F.col("total_rows") <= sample_rows
        yield proposals_df.filter(is_fully_sampled).selectExpr(
            "table_id", "candidates[0] AS key_positions"
        )
        unvalidated_df = proposals_df.filter(~is_fully_sampled)
        if unvalidated_df.isEmpty():
            return
        validation_df = checkpoint_to_shared_dir(
            _validate_candidate_keys(rows_df, unvalidated_df)
        )
        valid_keys_df = validation_df.filter("is_proposed AND clash IS NULL")
        yield valid_keys_df.selectExpr("table_id", "candidate AS key_positions")
        tables_df = reread(
            unvalidated_df.drop("candidates").join(
                valid_keys_df, "table_id", "left_anti"
            )
        )
        if tables_df.isEmpty():
            return
        duplicate_ids_df = validation_df.select(
            "table_id", F.explode("clash").alias("row_id")
        )
        expanded_sample_df = union_all(
            [
                sample_df,
                broadcast_or_salted_join(
                    rows_df, duplicate_ids_df, _ROW_KEY, spread_by="row_id"
                ),
            ]
        )
        sample_df = expanded_sample_df.dropDuplicates(_ROW_KEY).join(
            tables_df, "table_id", "left_semi"
        )
        max_candidates = min(max_candidates * 4, _MOST_PROPOSALS)


def find_minimal_keys(
    columns_df: DataFrame, rows_df: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return each non-empty table with its smallest key, if any; ties go to earlier columns."""
    summary_df = checkpoint_to_shared_dir(_summarize_key_columns(columns_df, rows_df))
    pending_df = summary_df.filter(
        "key_positions IS NULL AND size(positions) > 1"
    ).drop("key_positions")
    key_size = F.when(F.isnotnull("key_positions"), F.size("key_positions"))
    sort_key = F.when(
        key_size.isNotNull(), F.struct(key_size.alias("key_size"), "key_positions")
    )
    return (
        union_all([summary_df, *_find_composite_keys(rows_df, pending_df, sample_rows)])
        .groupBy("table_id")
        .agg(F.max("total_rows").alias("total_rows"), F.min(sort_key).alias("best"))
        .select("table_id", "total_rows", "best.*")
    )
