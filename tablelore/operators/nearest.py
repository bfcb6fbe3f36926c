"""Top-k nearest neighbour search with a pluggable similarity metric.

Queries have ``query_id`` and ``features``; members have ``member_id`` and ``features``. If both
also have a ``family``, a query never matches a member of the same family. Results have
``query_id``, ``member_id``, ``similarity`` and ``match_rank``.

The cross join is never materialized: each task scores a block of queries against a block of
members as a matrix and emits only the top matches per query. Duplicate queries are scored once.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

from tablelore.cluster import repartition_to_cores, checkpoint_to_shared_dir, reread
from tablelore.functions.lists import collect_sorted_list
from tablelore.functions.similarity import Scorer
from tablelore.operators.joins import TILE_KEY, lookup_join, assign_tiles
from tablelore.operators.ranking import first_per_key, top_per_key

BROADCAST_BYTES = 4 << 20
TILE_ROWS = 16_384
# Larger than any rounding error in a cosine similarity.
SIMILARITY_TOLERANCE = 1e-6
_MAX_SCORES_PER_BATCH = 1 << 20
_EXPENSIVE_QUERY_COUNT = 1000
_STRETCH = 16
_EXCLUDED_SCORE = -2.0
# Over-fetch so that this many same-family matches can be dropped without another search.
_EXTRA_MATCHES = 4
_PAIR_SCHEMA = "query_id bigint, member_id bigint, similarity double"


@dataclass(frozen=True)
class SearchParams:
    """Search for at most ``limit`` matches above ``threshold``, breaking ties by lowest ``member_id``.

    Similarities are first rounded to ``places`` decimals, if set, so that floating-point noise
    does not break ties.
    """

    scorer: Scorer
    limit: int
    threshold: float
    places: int | None = 9

    def best_pairs(self, queries: pa.Table, members: pa.Table) -> pa.Table:
        """Return the top matches for each query within one block of members."""
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(queries) and len(members):
            members = members.sort_by("member_id")
            member_ids = members["member_id"].to_numpy()
            for query_ids, scores in self._score_blocks(queries, members):
                indices, similarities = self._leaders(scores)
                row, rank = np.nonzero(similarities > self.threshold)
                matched_ids = member_ids[indices[row, rank]]
                results.append((query_ids[row], matched_ids, similarities[row, rank]))
        columns = [np.concatenate(chunks) for chunks in zip(*results)]
        return pa.table(columns, names=["query_id", "member_id", "similarity"])

    def best_pairs_by_part(self, queries: pa.Table, members: pa.Table) -> pa.Table:
        """Like ``best_pairs``, but search only members whose ``part`` is in the query's ``parts``.

        Each query emits at most ``limit`` matches across all parts, and none below its ``bar``
        (its minimum similarity).
        """
        if not len(queries) or not len(members):
            return self.best_pairs(queries, members)
        query_ids = queries["query_id"].to_numpy()
        cutoffs = queries["bar"].to_numpy()
        top_scores = np.full((len(queries), min(self.limit, len(members))), -np.inf)
        top_ids = np.zeros(top_scores.shape, np.int64)
        parts = queries["parts"].combine_chunks()
        query_parts = parts.flatten().to_numpy()
        query_indices = parts.value_parent_indices().to_numpy()
        queries = queries.drop_columns(["query_id", "bar", "parts"])
        members = members.take(
            np.unique(members["member_id"].to_numpy(), return_index=True)[1]
        )
        member_parts = members["part"].to_numpy()
        for part in np.intersect1d(query_parts, member_parts):
            query_rows = query_indices[query_parts == part]
            part_members = members.filter(member_parts == part)
            part_cutoffs = np.maximum(cutoffs[query_rows], top_scores[query_rows, -1])
            part_queries = queries.take(query_rows).append_column(
                "query_id", [query_rows]
            )
            for rows, scores in self._score_blocks(
                part_queries.append_column("bar", [part_cutoffs]), part_members
            ):
                indices, similarities = self._leaders(scores)
                merged_ids = np.hstack(
                    [top_ids[rows], part_members["member_id"].to_numpy()[indices]]
                )
                merged_scores = np.hstack([top_scores[rows], similarities])
                order = np.lexsort((merged_ids, -merged_scores))[
                    :, : top_scores.shape[1]
                ]
                top_ids[rows] = np.take_along_axis(merged_ids, order, axis=1)
                top_scores[rows] = np.take_along_axis(merged_scores, order, axis=1)
        row, rank = np.nonzero(
            (top_scores > self.threshold)
            & (top_scores >= cutoffs[:, None] - SIMILARITY_TOLERANCE)
        )
        columns = [query_ids[row], top_ids[row, rank], top_scores[row, rank]]
        return pa.table(columns, names=["query_id", "member_id", "similarity"])

    def _top(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and values of each row's top scores, breaking ties by lowest index."""
        scores = scores.copy() if self.places is None else scores.round(self.places)
        rows = np.arange(len(scores))
        indices = []
        values = []
        for _ in range(min(self.limit, scores.shape[1])):
            indices.append(scores.argmax(axis=1))
            values.append(scores[rows, indices[-1]])
            scores[rows, indices[-1]] = -np.inf
        return np.column_stack(indices), np.column_stack(values)

    def _leaders(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute ``_top`` for wide rows. Only chunks with the highest maxima can hold top scores."""
        width = scores.shape[1]
        top_chunks, _ = self._top(
            np.maximum.reduceat(scores, np.arange(0, width, _STRETCH), axis=1)
        )
        indices = np.sort(top_chunks)[:, :, None] * _STRETCH + np.arange(_STRETCH)
        indices = indices.reshape(len(scores), -1)
        candidates = np.take_along_axis(scores, np.minimum(indices, width - 1), axis=1)
        selected, values = self._top(
            np.where(indices < width, candidates, _EXCLUDED_SCORE)
        )
        return np.take_along_axis(indices, selected, axis=1), values

    def _score_blocks(self, queries: pa.Table, members: pa.Table) -> Iterator[tuple]:
        score_fn = self.scorer(members["features"])
        has_families = (
            "family" in members.column_names and "family" in queries.column_names
        )
        if has_families:
            families = pc.unique(members["family"])
            member_families = pc.index_in(members["family"], families).to_numpy()
            query_families = (
                pc.index_in(queries["family"], families).fill_null(-1).to_numpy()
            )
        block_size = max(1, _MAX_SCORES_PER_BATCH // len(members))
        for start in range(0, len(queries), block_size):
            block = queries.slice(start, block_size)
            scores = score_fn(block["features"])
            if has_families:
                scores[
                    query_families[start : start + block_size, None] == member_families
                ] = _EXCLUDED_SCORE
            query_ids = block["query_id"].to_numpy()
            if "bar" in block.column_names:
                meets_cutoff = (
                    scores.max(axis=1) >= block["bar"].to_numpy() - SIMILARITY_TOLERANCE
                )
                query_ids = query_ids[meets_cutoff]
                scores = scores[meets_cutoff]
            if len(query_ids):
                yield query_ids, scores

    def ranked(self, pairs: DataFrame) -> DataFrame:
        """Rank the matches from all blocks and keep the top ``limit`` per query."""
        order = [F.desc("similarity"), F.asc("member_id")]
        return top_per_key(pairs, ["query_id"], order, self.limit, "match_rank")


def fits_broadcast(queries: DataFrame, row_bytes: Column, max_bytes: int) -> bool:
    """Check whether the total size of all queries is small enough for ``broadcast_search``."""
    return (queries.agg(F.sum(row_bytes + 16)).first()[0] or 0) <= max_bytes


def _query_fingerprint(queries: DataFrame) -> Column:
    """Hash every column except ``query_id``, so that duplicate queries share a fingerprint."""
    return F.unhex(F.sha2(F.to_json(F.struct(*queries.drop("query_id").columns)), 256))


def search_distinct_queries(
    queries: DataFrame, search_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run ``search_fn`` on deduplicated queries and join the matches back to every duplicate."""
    keyed = queries.withColumn("alike", _query_fingerprint(queries))
    deduped = checkpoint_to_shared_dir(first_per_key(keyed, ["alike"], ["query_id"]))
    matches = search_fn(deduped.drop("alike")).join(
        deduped.select("query_id", "alike"), "query_id"
    )
    fingerprints = keyed.select("query_id", "alike")
    return lookup_join(fingerprints, matches.drop("query_id"), ["alike"], "inner").drop(
        "alike"
    )


def search_distinct_across_families(
    queries: DataFrame,
    members: DataFrame,
    search: SearchParams,
    search_fn: Callable[[DataFrame, SearchParams], DataFrame],
) -> DataFrame:
    """Like ``search_distinct_queries``, but also deduplicate queries differing only in ``family``.

    Duplicates share an over-fetched match list, from which each filters out its own family. If the
    list was full and too few matches remain, the query is retried with its family excluded.
    """
    overfetch = replace(search, limit=search.limit + _EXTRA_MATCHES)
    keyed = queries.withColumn("alike", _query_fingerprint(queries.drop("family")))
    deduped = reread(first_per_key(keyed.drop("family"), ["alike"], ["query_id"]))
    families = members.select("member_id", "family").distinct()
    match_struct = F.struct("member_id", "similarity", "family")
    match_lists = (
        lookup_join(
            search_fn(deduped.drop("alike"), overfetch),
            families,
            ["member_id"],
            "inner",
        )
        .groupBy("query_id")
        .agg(collect_sorted_list(match_struct, ["match_rank"]).alias("shared"))
        .join(deduped, "query_id")
        .select("alike", "shared")
    )
    eligible = F.filter("shared", lambda match: match["family"] != F.col("family"))
    top_matches = F.transform(
        F.slice(eligible, 1, search.limit), lambda match: match.dropFields("family")
    )
    needs_retry = (F.size("shared") == overfetch.limit) & (
        F.size("kept") < search.limit
    )
    first_pass = reread(
        lookup_join(keyed.drop("features"), match_lists, ["alike"], "inner")
        .withColumn("kept", top_matches)
        .select(
            "query_id",
            "kept",
            F.when(needs_retry, F.struct("alike", "family")).alias("short"),
        )
    )
    matches = (
        first_pass.where("short IS NULL")
        .select("query_id", F.posexplode("kept").alias("place", "found"))
        .selectExpr("query_id", "found.*", "place + 1 AS match_rank")
    )
    incomplete = first_pass.where("short IS NOT NULL").select("query_id", "short.*")
    if incomplete.isEmpty():
        return matches
    retry_queries = reread(
        lookup_join(incomplete, deduped.drop("query_id"), ["alike"], "inner").drop(
            "alike"
        )
    )
    return matches.unionByName(
        search_distinct_queries(retry_queries, lambda df: search_fn(df, search))
    )


def broadcast_search(
    queries: DataFrame, members: DataFrame, search: SearchParams
) -> DataFrame:
    """Broadcast a small set of queries and scan the members once, avoiding a shuffle join."""
    query_table = queries.withColumn("alike", _query_fingerprint(queries)).toArrow()
    group_ids = (
        query_table["alike"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    _, first_indices = np.unique(group_ids, return_index=True)
    query_ids = query_table["query_id"]
    id_mapping = pa.table(
        {"asker": query_ids, "query_id": query_ids.take(first_indices[group_ids])}
    )
    broadcast_queries = queries.sparkSession.sparkContext.broadcast(
        (query_table.take(first_indices), id_mapping)
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        distinct_queries, id_mapping = broadcast_queries.value
        for batch in batches:
            pairs = search.best_pairs(distinct_queries, pa.table(batch))
            pairs = id_mapping.join(
                pairs, "query_id", join_type="inner", use_threads=False
            )
            pairs = pairs.drop_columns("query_id").rename_columns({"asker": "query_id"})
            yield from pairs.to_batches()

    if len(first_indices) >= _EXPENSIVE_QUERY_COUNT:
        members = repartition_to_cores(members)
    return search.ranked(members.mapInArrow(search_batches, _PAIR_SCHEMA))


def _cogroup_tiles(
    queries: DataFrame, members: DataFrame, tile_rows: int, few_cells: bool
) -> PandasCogroupedOps:
    left, right = assign_tiles(
        queries, members, "cell", "query_id", "member_id", tile_rows, few_cells
    )
    return left.groupBy("cell", *TILE_KEY).cogroup(right.groupBy("cell", *TILE_KEY))


def search_cells(
    queries: DataFrame,
    members: DataFrame,
    search: SearchParams,
    tile_rows: int = TILE_ROWS,
    few_cells: bool = False,
) -> DataFrame:
    """Match queries with members in the same ``cell``; either may belong to several cells.

    Large cells are split into tiles, so every task holds a bounded number of rows from each side.
    Both inputs are read twice.
    """
    tiles = _cogroup_tiles(queries, members, tile_rows, few_cells)
    pairs = tiles.applyInArrow(
        lambda left, right: search.best_pairs(left, right), _PAIR_SCHEMA
    )
    grouped_pairs = pairs.repartition("query_id").groupBy("query_id", "member_id")
    return search.ranked(grouped_pairs.agg(F.max("similarity").alias("similarity")))


def search_parts(
    queries: DataFrame, members: DataFrame, search: SearchParams, so_far: DataFrame
) -> DataFrame:
    """Search the ``parts`` each query lists per ``cell`` and merge with the matches in ``so_far``.

    Each member must belong to one ``part`` of one cell, and a query must not list a part that it
    has already searched.
    """
    tiles = _cogroup_tiles(queries, members, TILE_ROWS, few_cells=True)
    match_fn = search.best_pairs_by_part
    pairs = tiles.applyInArrow(lambda left, right: match_fn(left, right), _PAIR_SCHEMA)
    return search.ranked(so_far.drop("match_rank").unionByName(pairs))


def drop_excess_duplicates(members: DataFrame, limit: int) -> DataFrame:
    """Drop members that can never match because ``limit`` duplicates have smaller ids.

    With families, all duplicates from one family may be excluded, so twice as many are kept.
    """
    dedup_keys = [F.xxhash64("features"), F.col("features")]
    if "family" in members.columns:
        members = top_per_key(
            members, [*dedup_keys, "family"], ["member_id"], limit, "_copy"
        )
        limit *= 2
    return top_per_key(members, dedup_keys, ["member_id"], limit, "_copy").drop("_copy")
