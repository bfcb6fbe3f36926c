"""NumPy helpers used inside Spark tasks: hashing and vectorized operations on ragged arrays."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class Lists(NamedTuple):
    """A ragged array of flat values and offsets: list ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.ListArray) -> "Lists":
        """Build from an Arrow list array that contains no nulls."""
        return cls(
            column.flatten().to_numpy(),
            sizes_to_offsets(column.value_lengths().to_numpy()),
        )

    def sizes(self) -> np.ndarray:
        """Return the length of each list."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of each value's parent list."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes())

    def keeping(self, mask: np.ndarray) -> "Lists":
        """Filter each list with a boolean mask over the flat values."""
        indices = np.flatnonzero(mask)
        return self._replace(
            values=self.values[indices], bounds=np.searchsorted(indices, self.bounds)
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array, reinterpreting the integers as signed for Spark."""
        return pa.ListArray.from_arrays(
            self.bounds, self.values.view(f"i{self.values.itemsize}")
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Return a bijective 64-bit hash of each integer."""
    hashes = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``sizes``, with a leading 0."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def consecutive_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> Lists:
    """Return the integers in ``[start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return Lists(
        np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes), offsets
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def chunk_by_cost(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Split a sequence into slices that cost at most ``budget``, excluding their last element."""
    starts = np.flatnonzero(
        run_start_mask(sizes_to_offsets(costs)[:-1] // budget)
    ).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(costs)]))


def chunk_texts(texts: pa.Array, chunk_bytes: int = 1 << 20) -> Iterator[slice]:
    """Return slices of about ``chunk_bytes`` to keep working arrays small at any batch size."""
    return chunk_by_cost(
        pc.binary_length(texts).fill_null(0).to_numpy() + 64, chunk_bytes
    )


def split_text_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying ``chunk_texts`` to its ``text`` column."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in chunk_texts(batch["text"], chunk_bytes)
    )
