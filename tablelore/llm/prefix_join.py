"""Candidates for a Jaccard self-join by prefix, length and positional filters (Xiao et al. 2008).

With tokens in a global order, rarest first, two similar sets must share a token in their short
prefixes, and the tokens after the first shared one bound their overlap. Each posting also stores
a parity bitmap of its set's token hashes. The Hamming distance between bitmaps is a lower bound on
the sets' symmetric difference, which prunes nearly all false positives before any text is fetched.

The input is a materialized table of ``line`` (lower is earlier), ``size``, ``prefix`` and
``parity``. Postings are shuffled by token block; blocks skewed by a hot token are sharded.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelore.cluster import reread
from tablelore.llm.arrays import (
    Lists,
    sizes_to_offsets,
    chunk_by_cost,
    consecutive_ranges,
)
from tablelore.llm.exchange import (
    group_by_block,
    aggregate_by_cell,
    unpack_column,
    pack_blocks,
)
from tablelore.llm.jaccard import Threshold
from tablelore.llm.rows import broadcast_if_small

# Sets up to each size get a bitmap of 2, 4, 8, ... words, enough to distinguish unrelated sets.
_PARITY_LIMITS = np.array([110, 280, 640, 1400, 3000, 6000])
_TOKEN_CELLS = 1 << 22
_SPLIT_BLOCKS = 100_000
_PAIRS_PER_CHUNK = 1 << 17
_BYTES_PER_CHUNK = 16 << 20
_PACKED_POSTINGS_SCHEMA = """block long, words long, seeks boolean,
    token binary, line binary, size binary, reach binary, parity binary"""


def _posting_bytes(num_words: int | Column) -> int | Column:
    return 20 + 8 * num_words


def summarize_sets(
    sets: Lists, threshold: Threshold
) -> dict[str, pa.Array | np.ndarray]:
    """Compute ``size``, ``prefix`` and ``parity`` for non-empty hash sets sorted rarest first."""
    sizes = sets.sizes()
    prefix_indices = consecutive_ranges(
        sets.bounds[:-1], sizes - threshold.least_overlap(sizes) + 1
    )
    prefix = Lists(
        (sets.values[prefix_indices.values] & 0x7FFFFFFF).astype(np.int32),
        prefix_indices.bounds,
    )
    num_bits = 128 << np.searchsorted(_PARITY_LIMITS, sizes)
    offsets = sizes_to_offsets(num_bits)
    bit_indices = (sets.values >> 32).view(np.int64) & np.repeat(num_bits - 1, sizes)
    counts = np.zeros(offsets[-1], np.uint8)
    np.add.at(counts, np.repeat(offsets[:-1], sizes) + bit_indices, np.uint8(1))
    parity = Lists(np.packbits(counts & 1).view(np.uint64), offsets // 64)
    return {"size": sizes, "prefix": prefix.to_arrow(), "parity": parity.to_arrow()}


def _emit_postings(
    batches: Iterator[pa.RecordBatch],
    threshold: Threshold,
    blocks: int,
    seeks: bool,
    wanted: Broadcast | None,
) -> Iterator[pa.RecordBatch]:
    """Emit one posting per prefix token; ``reach`` is the max matching set size at its position."""
    for batch in batches:
        parity_widths = batch["parity"].value_lengths().to_numpy()
        for num_words in np.unique(parity_widths).tolist():
            sets = batch.filter(parity_widths == num_words)
            token = sets["prefix"].flatten().to_numpy()
            positions = consecutive_ranges(0, sets["prefix"].value_lengths().to_numpy())
            if wanted is not None:
                token_mask = wanted.value[token % _TOKEN_CELLS]
                token, positions = token[token_mask], positions.keeping(token_mask)
            set_indices, chunk_size = (
                positions.owners(),
                _BYTES_PER_CHUNK // _posting_bytes(num_words),
            )
            for chunk in (
                slice(start, start + chunk_size)
                for start in range(0, len(token), chunk_size)
            ):
                size = sets["size"].to_numpy()[set_indices[chunk]]
                max_match_size = threshold.largest_partner(
                    size, size - positions.values[chunk]
                )
                yield from pack_blocks(
                    token[chunk] % blocks,
                    {"words": num_words, "seeks": seeks},
                    token=token[chunk],
                    line=sets["line"].to_numpy()[set_indices[chunk]],
                    size=size.astype(np.int32),
                    reach=max_match_size.astype(np.int32),
                    parity=sets["parity"]
                    .flatten()
                    .to_numpy()
                    .reshape(-1, num_words)[set_indices[chunk]],
                )


class _Postings:
    """One shard's postings, sorted by token and size."""

    def __init__(self, packed_postings: pa.Table, threshold: Threshold):
        self.threshold = threshold
        token, size = (
            unpack_column(packed_postings[name], np.int32) for name in ("token", "size")
        )
        key = token.astype(np.int64) << 32 | size
        order = np.argsort(key)
        self.key = key[order]
        self.size = size[order].astype(np.int64)
        self.reach = unpack_column(packed_postings["reach"], np.int32)[order]
        self.line = unpack_column(packed_postings["line"], np.int64)[order]
        counts = pc.binary_length(packed_postings["token"]).to_numpy() // token.itemsize
        self.seeks = packed_postings["seeks"].to_numpy().repeat(counts)[order]
        num_words = packed_postings["words"].to_numpy().repeat(counts)
        self.words = num_words[order]
        self.start = sizes_to_offsets(num_words)[order]
        self.parity = unpack_column(packed_postings["parity"], np.uint64)
        folded_parity = np.bitwise_xor.reduceat(
            self.parity.reshape(-1, 2), sizes_to_offsets(num_words)[:-1] // 2
        )
        self.halves = folded_parity[order, 0], folded_parity[order, 1]

    def first_of_size(self, rows: np.ndarray, min_size: np.ndarray) -> np.ndarray:
        """Return the index of the first posting with each row's token and size >= ``min_size``."""
        return np.searchsorted(self.key, self.key[rows] - self.size[rows] + min_size)

    def _distance(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute Hamming distances, XOR-folding the wider parity bitmap to the narrower width."""
        num_words = np.minimum(self.words[left], self.words[right])
        offsets = sizes_to_offsets(num_words)
        differences = np.zeros(offsets[-1], np.uint64)
        for rows in (left, right):
            word_indices = consecutive_ranges(0, self.words[rows])
            pair = word_indices.owners()
            parity = self.parity[self.start[rows][pair] + word_indices.values]
            np.bitwise_xor.at(
                differences,
                offsets[pair] + word_indices.values % num_words[pair],
                parity,
            )
        return np.add.reduceat(
            np.bitwise_count(differences), offsets[:-1], dtype=np.int64
        )

    def pairs(
        self, rows: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each row's filtered pairs within ``[start, end)``, with a distance lower bound."""
        rows, start, counts = (
            column[end > start] for column in (rows, start, end - start)
        )
        for chunk in chunk_by_cost(counts, _PAIRS_PER_CHUNK):
            left, right = (
                rows[chunk].repeat(counts[chunk]),
                consecutive_ranges(start[chunk], counts[chunk]).values,
            )
            size_matches = np.flatnonzero(self.size[left] <= self.reach[right])
            left, right = left[size_matches], right[size_matches]
            max_distance = self.threshold.most_differences(
                self.size[left], self.size[right]
            )
            coarse_distance = sum(
                np.bitwise_count(half[left] ^ half[right]) for half in self.halves
            )
            candidates = np.flatnonzero(coarse_distance <= max_distance)
            left, right, distance = (
                left[candidates],
                right[candidates],
                coarse_distance[candidates].astype(np.int64),
            )
            wide_pairs = np.flatnonzero(
                np.minimum(self.words[left], self.words[right]) > 2
            )
            for subchunk in chunk_by_cost(
                self.words[left[wide_pairs]], _PAIRS_PER_CHUNK
            ):
                distance[wide_pairs[subchunk]] = self._distance(
                    left[wide_pairs[subchunk]], right[wide_pairs[subchunk]]
                )
            passed = (distance <= max_distance[candidates]) & (
                self.line[left] != self.line[right]
            )
            yield left[passed], right[passed], distance[passed]


def _find_nearest_candidates(
    postings: _Postings, is_sharded: bool, max_neighbours: int
) -> pa.Table:
    rows = np.arange(len(postings.key))
    end = postings.first_of_size(rows, postings.reach + 1)
    token = postings.key >> 32
    is_incomplete = np.isin(token, token[end > rows + 1 + max_neighbours]) | is_sharded
    best = np.full(len(rows), 1 << 62)
    candidate_counts = np.zeros(len(rows), np.int64)
    for left, right, distance in postings.pairs(
        rows, rows + 1, end.clip(0, rows + 1 + max_neighbours)
    ):
        later = np.where(postings.line[left] > postings.line[right], left, right)
        np.minimum.at(best, later, distance << 32 | left + right - later)
        np.add.at(candidate_counts, later, 1)
    output_rows = np.flatnonzero((candidate_counts > 0) | is_incomplete)
    return pa.table(
        {
            "line": postings.line[output_rows],
            "earlier": pa.array(
                postings.line[best[output_rows] & 0xFFFFFFFF],
                mask=candidate_counts[output_rows] == 0,
            ),
            "distance": best[output_rows] >> 32,
            "has_more": (candidate_counts[output_rows] > 1)
            | is_incomplete[output_rows],
        }
    )


def _find_all_earlier_candidates(postings: _Postings) -> pa.Table:
    probe_rows = np.flatnonzero(postings.seeks)
    start = postings.first_of_size(
        probe_rows, postings.threshold.least_overlap(postings.size[probe_rows])
    )
    end = postings.first_of_size(probe_rows, postings.reach[probe_rows] + 1)
    candidates = [np.empty((2, 0), np.int64)]
    for left, right, _ in postings.pairs(probe_rows, start, end):
        pairs = np.stack((postings.line[left], postings.line[right]))
        candidates.append(pairs[:, (pairs[1] < pairs[0]) & ~postings.seeks[right]])
    return pa.table(dict(zip(("line", "earlier"), np.hstack(candidates))))


class PrefixIndex:
    """An inverted index over prefix tokens, used to find each set's earlier candidate matches."""

    def __init__(self, sets: DataFrame, threshold: Threshold, block_bytes: int):
        self.sets, self.threshold = sets, threshold
        bytes_per_posting = _posting_bytes(F.size("parity").cast("long"))
        total_bytes = (
            sets.agg(F.sum(F.size("prefix") * bytes_per_posting)).first()[0] or 0
        )
        self.blocks = total_bytes // block_bytes + 1
        tokens = sets.select(
            bytes_per_posting.alias("bytes"), F.explode("prefix").alias("token")
        )
        tokens_by_block = tokens.groupBy((F.col("token") % self.blocks).alias("block"))
        skewed_blocks = tokens_by_block.agg(
            F.expr(f"sum(bytes) div {block_bytes} AS shards")
        ).filter("shards > 1")
        self.hot = F.broadcast(
            reread(skewed_blocks.orderBy(F.desc("shards")).limit(_SPLIT_BLOCKS))
        )

    def _posted(
        self, sets: DataFrame, seeks: bool, wanted: Broadcast | None = None
    ) -> DataFrame:
        """Assign packed postings to one shard of their block, or to all for probes (``seeks``)."""
        emit_postings = partial(
            _emit_postings,
            threshold=self.threshold,
            blocks=self.blocks,
            seeks=seeks,
            wanted=wanted,
        )
        postings = sets.select("line", "size", "prefix", "parity").mapInArrow(
            emit_postings, _PACKED_POSTINGS_SCHEMA
        )
        postings = postings.join(self.hot, "block", "left").fillna({"shards": 1})
        all_shards = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
        return postings.withColumn(
            "shard", all_shards if seeks else F.pmod(F.xxhash64("line"), "shards")
        )

    def nearest_earlier(self, max_neighbours: int) -> DataFrame:
        """Return each ``line``'s best ``earlier`` candidate (or null) and a ``has_more`` flag.

        This first pass searches only within a shard and within ``max_neighbours`` postings, so a
        large group of near-duplicates takes linear time. Lines missing from the result have no
        candidates. Use ``all_earlier`` to find the remaining candidates where ``has_more`` is set.
        """
        threshold = self.threshold

        def search_shard(packed_postings: pa.Table) -> pa.Table:
            is_sharded = packed_postings["shards"][0].as_py() > 1
            return _find_nearest_candidates(
                _Postings(packed_postings, threshold), is_sharded, max_neighbours
            )

        shards = group_by_block(self._posted(self.sets, seeks=False), "shard")
        schema = "line long, earlier long, distance long, has_more boolean"
        has_multiple_candidates = ~F.min("earlier").eqNullSafe(F.max("earlier"))
        return (
            shards.applyInArrow(search_shard, schema)
            .groupBy("line")
            .agg(
                F.min_by("earlier", "distance").alias("earlier"),
                (F.bool_or("has_more") | has_multiple_candidates).alias("has_more"),
            )
        )

    def all_earlier(self, lines: DataFrame) -> DataFrame:
        """Return all ``earlier`` candidates for each given ``line``."""
        threshold = self.threshold
        probe_sets = self.sets.join(
            broadcast_if_small(lines.select("line")), "line", "semi"
        )
        probe_tokens = probe_sets.select(F.explode("prefix").alias("token"))
        probe_tokens = probe_tokens.withColumn("cell", F.col("token") % _TOKEN_CELLS)
        (probe_mask,) = aggregate_by_cell(probe_tokens, _TOKEN_CELLS, F.count("*") > 0)
        broadcast_mask = lines.sparkSession.sparkContext.broadcast(probe_mask)
        postings = self._posted(probe_sets, True).union(
            self._posted(self.sets, False, broadcast_mask)
        )

        def search_shard(packed_postings: pa.Table) -> pa.Table:
            return _find_all_earlier_candidates(_Postings(packed_postings, threshold))

        candidates = group_by_block(postings, "shard").applyInArrow(
            search_shard, "line long, earlier long"
        )
        return candidates.distinct()
