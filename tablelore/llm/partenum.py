"""PartEnum signatures (Arasu, Ganti and Kaushik 2006), and bucketing of sets by shared signature.

Set sizes are split into bands wide enough that similar sets fall in the same or adjacent bands. A
set gets signatures in its own band and the next, and within a band the threshold bounds the Hamming
distance by some k. The band partitions the shingle domain into more than k / 2 groups of three
parts. A signature is the set's projection on two parts of one group, and all such subsets are
enumerated. Some group has at most one of the k differences, so the signature that excludes the
differing part is shared.

Unrelated sets would collide on empty projections. A band therefore has extra groups, so that a
set's non-empty projections alone cover more than k differences. The surplus is its ``spare`` count:
it shares more signatures than that with every similar set. The rare set with insufficient coverage
also emits signatures for its empty projections.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelore.llm.arrays import (
    GOLDEN_GAMMA,
    Lists,
    sizes_to_offsets,
    mix64,
    consecutive_ranges,
    run_start_mask,
    split_text_batches,
)
from tablelore.llm.exchange import group_by_block, unpack_column, pack_blocks
from tablelore.llm.jaccard import Threshold
from tablelore.llm.tokens import shingle_sets

BANDS_PER_SET = 2
_NUM_PARTS = 3
_MIN_NUM_GROUPS = 32
_SHINGLES_PER_BLOCK = 400_000
# A signature that occurs at least this many times in one batch is treated as a hot key.
_LARGE_BUCKET_THRESHOLD = 4
_LARGE_BUCKET_MARKER = -1


class PartEnum:
    """Size bands and signature generation for a Jaccard threshold."""

    def __init__(self, threshold: Threshold):
        self.threshold = threshold
        limits = [8]
        while limits[-1] < 1 << 32:
            size = limits[-1] + 1
            limits.append(max(threshold.largest_partner(size, size), size * 5 // 4))
        self.limits = np.array(limits)
        self.groups = np.array([self._groups_for(limit) for limit in limits])

    def _groups_for(self, size: int) -> int:
        """Return a group count at which even a band's largest sets rarely need empty projections."""
        required_coverage = 1.07 * self.threshold.most_differences(size, size) + 10
        num_groups = max(_MIN_NUM_GROUPS, math.ceil(required_coverage / 2))
        while num_groups < 2 * size:
            p_empty = math.exp(-size / (_NUM_PARTS * num_groups))
            if num_groups * (2 - 3 * p_empty**2 + p_empty**3) >= required_coverage:
                break
            num_groups = math.ceil(1.03 * num_groups)
        return num_groups

    def sign(self, sets: Lists, band_offset: int) -> tuple[Lists, np.ndarray]:
        """Return each set's signatures and spare count in the band ``band_offset`` above its own."""
        sizes = sets.sizes()
        band = np.searchsorted(self.limits, sizes) + band_offset
        parts = consecutive_ranges(band << 40, _NUM_PARTS * self.groups[band])
        part_indices = (sets.values >> 33).view(np.int64) * np.repeat(
            parts.sizes(), sizes
        ) >> 31
        part_hashes = np.zeros(len(parts.values), np.uint64)
        np.add.at(
            part_hashes, np.repeat(parts.bounds[:-1], sizes) + part_indices, sets.values
        )
        first, second, third = part_hashes.reshape(-1, _NUM_PARTS).T
        projections = np.column_stack(
            (second + third, first + third, first + second)
        ).ravel()

        # Changing all of a group's signatures takes one difference if it has a single non-empty
        # part, and two if it has more.
        non_empty_parts = (first != 0).astype(np.int8) + (second != 0) + (third != 0)
        coverage = np.diff(
            sizes_to_offsets(np.minimum(non_empty_parts, 2))[parts.bounds // _NUM_PARTS]
        )
        max_match_sizes = np.minimum(
            self.limits[band], self.threshold.largest_partner(sizes, sizes)
        )
        spare_counts = (
            coverage - self.threshold.most_differences(sizes, max_match_sizes) - 1
        )
        keep_empty = np.repeat((spare_counts < 0) & (sizes > 0), parts.sizes())
        signatures = Lists(
            mix64(projections + parts.values.view(np.uint64) * GOLDEN_GAMMA),
            parts.bounds,
        )
        return signatures.keeping((projections != 0) | keep_empty), np.maximum(
            spare_counts, 0
        )


def _posted(
    signatures: np.ndarray, holders: np.ndarray, blocks: int
) -> Iterator[pa.RecordBatch]:
    """Partition postings into blocks by signature.

    To avoid skew, hot keys are partitioned by holder and leave only a marker in their own block.
    """
    keys = ((signatures >> 32) * blocks & 0xFFFFFFFF00000000) | (
        signatures & 0xFFFFFFFF
    )
    sorted_keys = np.sort(keys)
    hot_keys = np.unique(
        sorted_keys[_LARGE_BUCKET_THRESHOLD - 1 :][
            sorted_keys[_LARGE_BUCKET_THRESHOLD - 1 :]
            == sorted_keys[: 1 - _LARGE_BUCKET_THRESHOLD]
        ]
    )
    is_hot = pc.is_in(keys, pa.array(hot_keys)).to_numpy(zero_copy_only=False)
    hot_block_ids = mix64(holders[is_hot]) % blocks
    yield from pack_blocks(
        hot_block_ids, {"is_crowd": True}, keys=keys[is_hot], holders=holders[is_hot]
    )
    keys = np.concatenate((keys[~is_hot], hot_keys))
    holders = np.concatenate(
        (holders[~is_hot], np.full(len(hot_keys), _LARGE_BUCKET_MARKER))
    )
    local_keys = keys.astype(np.uint32)
    yield from pack_blocks(
        keys >> 32, {"is_crowd": False}, keys=local_keys, holders=holders
    )


def _bucket_repeated_signatures(posted: pa.Table) -> pa.Table:
    """Assign one block's repeated signatures to buckets and count them per holder and bucket."""
    block, is_hot = (posted[name][0].as_py() for name in ("block", "is_crowd"))
    holders = unpack_column(posted["holders"], np.int64)
    if is_hot:
        buckets = unpack_column(posted["keys"], np.uint64)
    else:
        keys = unpack_column(posted["keys"], np.uint32).astype(np.uint64)
        entries = np.sort(keys << 32 | np.arange(len(keys), dtype=np.uint64))
        is_run_start = run_start_mask(entries >> 32)
        entries = entries[~(is_run_start & np.roll(is_run_start, -1))]
        keys = entries >> 32
        holders = holders[entries & 0xFFFFFFFF]
        run_starts = np.flatnonzero(run_start_mask(keys))
        has_hot_marker = (
            np.minimum.reduceat(holders, run_starts) == _LARGE_BUCKET_MARKER
        )
        holder_set_hashes = np.add.reduceat(mix64(holders), run_starts)
        buckets = np.where(
            has_hot_marker, block << 32 | keys[run_starts], holder_set_hashes
        )
        buckets = np.repeat(buckets, np.diff(run_starts, append=len(keys)))[
            holders != _LARGE_BUCKET_MARKER
        ]
        holders = holders[holders != _LARGE_BUCKET_MARKER]
    memberships = pa.table({"holder": holders, "bucket": buckets.view(np.int64)})
    counts = memberships.group_by(["holder", "bucket"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    return counts.rename_columns({"count_all": "signatures"})


def count_shared_signatures(
    texts: DataFrame, total_shingles: int, scheme: PartEnum, width: int
) -> DataFrame:
    """Count the ``signatures`` per ``holder`` and ``bucket``, for buckets with multiple holders.

    ``texts`` is a materialised table of ``node`` and ``text`` with ``total_shingles`` shingles. A
    holder identifies a node in one of its bands: ``BANDS_PER_SET * node + band_offset``. Signatures
    with the same small set of holders share a bucket, so a near-duplicate pair appears once rather
    than once per signature.
    """
    num_blocks = total_shingles // _SHINGLES_PER_BLOCK + 1

    def generate_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, 4 << 20):
            sets = shingle_sets(batch["text"], width)
            for band_offset in range(BANDS_PER_SET):
                signatures, _ = scheme.sign(sets, band_offset)
                holders = BANDS_PER_SET * batch["node"].to_numpy() + band_offset
                yield from _posted(
                    signatures.values, holders.repeat(signatures.sizes()), num_blocks
                )

    schema = "block long, is_crowd boolean, keys binary, holders binary"
    postings = group_by_block(texts.mapInArrow(generate_postings, schema), "is_crowd")
    memberships = postings.applyInArrow(
        _bucket_repeated_signatures, "holder long, bucket long, signatures long"
    )
    return memberships.groupBy("holder", "bucket").agg(
        F.sum("signatures").alias("signatures")
    )
