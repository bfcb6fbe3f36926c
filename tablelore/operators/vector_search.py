"""Exact and approximate nearest-neighbour search by cosine similarity of embeddings.

When there are too many queries to broadcast, the members are partitioned into cells around k-means
centroids, fitted in Spark on all members. The cell count is on the order of the square root of the
member count, so the centroids stay small enough to broadcast: 8 MB for a billion members. Exact
search probes every cell that the triangle inequality cannot prune. Approximate search probes only
the nearest cells, calibrating the probe count against exact results for a sample of queries.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablelore.cluster import checkpoint_to_shared_dir, reread, working_table
from tablelore.functions.lists import collection_literal
from tablelore.functions.similarity import (
    DIMENSIONS,
    is_valid_vector,
    to_normalized_matrix,
    vector_cosines,
)
from tablelore.operators import nearest
from tablelore.operators.nearest import SIMILARITY_TOLERANCE, SearchParams

_QUERY_SAMPLE_SIZE = 500
_MIN_PROBES = 3
_ROWS_PER_BATCH = 512
# Below this many replicated query rows, a separate wave is not worth the overhead.
_MIN_WAVE_ROWS = 1 << 19
# K-means has converged when an iteration raises the mean member-centroid cosine by less than this.
_CONVERGENCE_TOLERANCE = 0.01


def prepare_vectors(
    df: DataFrame,
    id_col: str,
    role: str,
    vector_col: str = "embedding",
    family: str | None = None,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Project rows with a valid vector to the schema of a search's 'query' or 'member' side."""
    columns = [
        F.col(id_col).cast("bigint").alias(f"{role}_id"),
        F.col(vector_col).alias("features"),
    ]
    if family is not None:
        df = df.filter(F.isnotnull(family))
        columns.append(F.col(family).alias("family"))
    return df.filter(is_valid_vector(F.col(vector_col), dimensions)).select(columns)


def _sample_rows(df: DataFrame, id_col: str, size: int, total_rows: int) -> DataFrame:
    """Sample at most ``size`` rows deterministically, prefiltering to keep the sort small."""
    id_hash = F.xxhash64(id_col)
    return (
        df.filter(F.pmod(id_hash, F.lit(total_rows)) < 2 * size + 50)
        .orderBy(id_hash)
        .limit(size)
    )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], centroids: Broadcast
) -> Iterator[tuple]:
    """Yield batch slices, each with its unit vectors and their cosines to the centroids."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            block = batch.slice(start, _ROWS_PER_BATCH)
            vectors = to_normalized_matrix(block["features"])
            yield block, vectors, np.clip(vectors @ centroids.value.T, -1, 1)


def _cell_sums(members: DataFrame, centroids: Broadcast) -> np.ndarray:
    """Sum the members' unit vectors by nearest centroid, omitting empty cells."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(centroids.value)
        for _, vectors, cosines in _iter_blocks(batches, centroids):
            assignments = cosines.argmax(axis=1)
            # Add a fraction of the previous centroid so opposite vectors cannot sum to zero.
            np.add.at(
                sums,
                assignments,
                vectors + SIMILARITY_TOLERANCE * centroids.value[assignments],
            )
        cells = np.flatnonzero(sums.any(axis=1))
        sums_array = pa.array(list(sums[cells]), pa.list_(pa.float64()))
        yield pa.record_batch({"cell": cells, "sums": sums_array})

    sums_sql = ", ".join(
        f"sum(sums[{axis}])" for axis in range(centroids.value.shape[1])
    )
    partial_sums = members.select("features").mapInArrow(
        compute_partial_sums, "cell long, sums array<double>"
    )
    sums = (
        partial_sums.groupBy("cell")
        .agg(F.expr(f"array({sums_sql}) AS sums"))
        .toArrow()
        .sort_by("cell")
    )
    return pc.list_flatten(sums["sums"]).to_numpy().reshape(len(sums), -1)


def _order_by_proximity(centroids: np.ndarray) -> np.ndarray:
    """Order centroids to keep nearby ones together by recursively bisecting the principal axis."""
    if len(centroids) <= 2:
        return centroids
    principal_axis = np.linalg.svd(
        centroids - centroids.mean(axis=0), full_matrices=False
    ).Vh[0]
    halves = np.array_split(centroids[np.argsort(centroids @ principal_axis)], 2)
    return np.vstack([_order_by_proximity(half) for half in halves])


def _fit_centroids(members: DataFrame, num_members: int) -> Broadcast:
    """Fit spherical k-means. Random initialization places more centroids in dense regions."""
    seeds = _sample_rows(
        members, "member_id", math.isqrt(num_members) // 2 + 1, num_members
    )
    broadcast = members.sparkSession.sparkContext.broadcast
    centroids = broadcast(to_normalized_matrix(seeds.toArrow()["features"]))
    mean_cosine = -1.0
    while True:
        sums = _cell_sums(members, centroids)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        mean_cosine, prev_mean_cosine = norms.sum() / num_members, mean_cosine
        if mean_cosine - prev_mean_cosine < _CONVERGENCE_TOLERANCE:
            return broadcast(_order_by_proximity(sums / norms))
        centroids = broadcast(sums / norms)


def _assign_cells(
    df: DataFrame, centroids: Broadcast, select_cells: Callable, added_ddl: str
) -> DataFrame:
    """Return the rows ``select_cells`` picks by centroid similarity, with the columns it adds."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _, cosines in _iter_blocks(batches, centroids):
            row_indices, added_columns = select_cells(cosines, block)
            input_columns = dict(
                zip(block.column_names, block.take(row_indices).columns)
            )
            yield pa.record_batch(input_columns | added_columns)

    return df.mapInArrow(
        assign, StructType([*df.schema, *StructType.fromDDL(added_ddl)])
    )


def _assign_nearest_cells(
    df: DataFrame, centroids: Broadcast, num_cells: int = 1
) -> DataFrame:
    """Replicate each row to its nearest cells, adding ``cell`` and ``angle`` to the centroid."""

    def select_nearest_cells(cosines: np.ndarray, _: pa.RecordBatch) -> tuple:
        cell_ids = np.argpartition(-cosines, num_cells - 1, axis=1)[
            :, :num_cells
        ].ravel()
        row_indices = np.repeat(np.arange(len(cosines)), num_cells)
        return row_indices, {
            "cell": cell_ids,
            "angle": np.arccos(cosines[row_indices, cell_ids]),
        }

    return reread(
        _assign_cells(df, centroids, select_nearest_cells, "cell long, angle double")
    )


class _CellIndex:
    """Inverted file (IVF) index: k-means centroids and the members assigned to their cells."""

    def __init__(self, members: DataFrame, num_members: int):
        self.centres = _fit_centroids(members, num_members)
        self.members = _assign_nearest_cells(members, self.centres)

    def probes_for(
        self, queries: DataFrame, params: SearchParams, recall: float
    ) -> int:
        """Estimate how many of its nearest cells a query must probe to achieve ``recall``."""
        centroids = self.centres.value
        sample = checkpoint_to_shared_dir(
            _sample_rows(queries, "query_id", _QUERY_SAMPLE_SIZE, queries.count())
        )
        ground_truth = nearest.broadcast_search(sample, self.members, params).join(
            sample, "query_id"
        )
        assignments = self.members.select("member_id", "cell")
        pairs = (
            assignments.join(F.broadcast(ground_truth), "member_id")
            .select("cell", "features")
            .toArrow()
        )
        if not len(pairs):
            return math.ceil(math.sqrt(len(centroids)))
        cosines = to_normalized_matrix(pairs["features"]) @ centroids.T
        match_cell_cosines = cosines[
            np.arange(len(pairs)), pairs["cell"].to_numpy(), None
        ]
        num_probes = int(
            np.quantile(
                (cosines >= match_cell_cosines).sum(axis=1), recall, method="higher"
            )
        )
        return min(max(num_probes, _MIN_PROBES), len(centroids))

    def exact_matches(
        self,
        queries: DataFrame,
        params: SearchParams,
        group_rows: int,
        wave_rows: int | None,
    ) -> DataFrame:
        """Search each query's nearest cell, then every other cell that could improve its matches.

        Nearby cells are packed into groups of about ``group_rows`` members, and a query is
        replicated once per group it needs. Groups are processed in sequential waves of at most
        ``wave_rows`` replicated queries, by default twice the combined query and member count.
        Each wave releases its files, so disk usage stays linear in the input size even when no
        cell can be pruned.
        """
        radii, sizes = np.zeros((2, len(self.centres.value)))
        cell_stats = self.members.groupBy("cell").agg(F.max("angle"), F.count("*"))
        for cell, radius, size in cell_stats.collect():
            radii[cell], sizes[cell] = radius, size
        groups = (np.cumsum(sizes) - sizes).astype(np.int64) // group_rows
        query_cells = _assign_nearest_cells(queries, self.centres).drop("angle")
        num_queries = max(query_cells.count(), 1)
        wave_rows = wave_rows or max(
            2 * (num_queries + int(sizes.sum())), _MIN_WAVE_ROWS
        )
        waves = groups // max(wave_rows // num_queries, 1)
        members = self.members.select(
            "member_id", *query_cells.drop("query_id").columns
        )
        with ExitStack() as stack:
            initial_matches = nearest.search_cells(
                query_cells, members, params, few_cells=True
            )
            best_matches = stack.enter_context(working_table(initial_matches))
            for wave in np.unique(waves):
                active_groups = np.where(waves == wave, groups, -1)
                group = collection_literal(active_groups.tolist(), "array<long>")[
                    F.col("cell").cast("int")
                ]
                wave_members = members.withColumns(
                    {"part": F.col("cell"), "cell": group}
                ).filter("cell >= 0")
                wave_queries = self._sent_beyond_home(
                    _with_score_cutoffs(query_cells, best_matches, params),
                    radii,
                    active_groups,
                )
                updated_matches = nearest.search_parts(
                    wave_queries, wave_members, params, best_matches
                )
                with stack.pop_all():
                    best_matches = stack.enter_context(working_table(updated_matches))
            return reread(best_matches)

    def _sent_beyond_home(
        self, queries: DataFrame, radii: np.ndarray, groups: np.ndarray
    ) -> DataFrame:
        """Replicate each query to every group with a cell that could meet its cutoff (``bar``).

        In the output, ``cell`` is the group ID and ``parts`` lists the group's candidate cells.
        The query's own cell and group -1 are excluded.
        """
        active_cells = np.flatnonzero(groups >= 0)

        def select_candidate_cells(cosines: np.ndarray, block: pa.RecordBatch) -> tuple:
            upper_bounds = np.cos(
                np.maximum(np.arccos(cosines[:, active_cells]) - radii[active_cells], 0)
            )
            is_candidate = (
                upper_bounds >= block["bar"].to_numpy()[:, None] - SIMILARITY_TOLERANCE
            )
            row_indices, positions = np.nonzero(
                is_candidate & (block["home"].to_numpy()[:, None] != active_cells)
            )
            cell_ids = active_cells[positions]
            starts = np.flatnonzero(
                np.diff(row_indices, prepend=-1) | np.diff(groups[cell_ids], prepend=-1)
            )
            candidate_cells = pa.ListArray.from_arrays(
                np.append(starts, len(cell_ids)), cell_ids
            )
            return row_indices[starts], {
                "cell": groups[cell_ids[starts]],
                "parts": candidate_cells,
            }

        queries = queries.withColumnRenamed("cell", "home")
        return _assign_cells(
            queries,
            self.centres,
            select_candidate_cells,
            "cell long, parts array<long>",
        )


def _with_score_cutoffs(
    queries: DataFrame, matches: DataFrame, params: SearchParams
) -> DataFrame:
    """Add each query's cutoff (``bar``): its similarity at rank ``limit``, else the threshold."""
    kth_matches = matches.filter(F.col("match_rank") == params.limit)
    cutoffs = kth_matches.selectExpr("query_id", "similarity AS bar")
    return queries.join(cutoffs, "query_id", "left").fillna({"bar": params.threshold})


def _search_by_cells(
    queries: DataFrame,
    members: DataFrame,
    params: SearchParams,
    search_index: Callable[[_CellIndex], DataFrame],
) -> DataFrame:
    with working_table(
        nearest.drop_excess_duplicates(members, params.limit)
    ) as pruned_members:
        num_members = pruned_members.count()
        if num_members == 0:
            return nearest.broadcast_search(queries.limit(0), members, params)
        index = _CellIndex(pruned_members, num_members)
    return search_index(index)


def find_exact_neighbours(
    queries: DataFrame,
    members: DataFrame,
    limit: int,
    threshold: float,
    broadcast_bytes: int = nearest.BROADCAST_BYTES,
    group_rows: int = nearest.TILE_ROWS * 3 // 4,
    wave_rows: int | None = None,
) -> DataFrame:
    """Return each query's top ``limit`` members above ``threshold``, with cosines to 9 decimals."""
    params = SearchParams(vector_cosines, limit, threshold)

    def can_broadcast(df: DataFrame) -> bool:
        return nearest.fits_broadcast(df, F.size("features") * 4, broadcast_bytes)

    def search_index(index: _CellIndex) -> DataFrame:
        def find_matches(
            distinct_queries: DataFrame, match_params: SearchParams = params
        ) -> DataFrame:
            if can_broadcast(distinct_queries):
                return nearest.broadcast_search(
                    distinct_queries,
                    index.members.select(members.columns),
                    match_params,
                )
            return index.exact_matches(
                distinct_queries, match_params, group_rows, wave_rows
            )

        if "family" in queries.columns and "family" in members.columns:
            return nearest.search_distinct_across_families(
                queries, index.members, params, find_matches
            )
        return nearest.search_distinct_queries(queries.drop("family"), find_matches)

    if can_broadcast(queries):
        return nearest.broadcast_search(queries, members, params)
    return _search_by_cells(queries, members, params, search_index)


def find_approximate_neighbours(
    queries: DataFrame,
    members: DataFrame,
    limit: int,
    threshold: float,
    recall: float = 0.97,
) -> DataFrame:
    """Find neighbours at roughly the target ``recall``, in about O(sqrt(members)) per query."""
    params = SearchParams(vector_cosines, limit, threshold, places=None)

    def search_index(index: _CellIndex) -> DataFrame:
        def find_matches(distinct_queries: DataFrame) -> DataFrame:
            num_probes = index.probes_for(distinct_queries, params, recall)
            query_cells = _assign_nearest_cells(
                distinct_queries, index.centres, num_probes
            )
            return nearest.search_cells(
                query_cells, index.members, params, few_cells=True
            )

        return nearest.search_distinct_queries(queries, find_matches)

    return _search_by_cells(queries, members, params, search_index)
