"""Set intersection sizes and Jaccard threshold bounds, in integer arithmetic so ties are exact."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tablelore.llm.arrays import Lists, consecutive_ranges

Sizes = np.ndarray | Column | int


@dataclass(frozen=True)
class Threshold:
    """An inclusive Jaccard similarity threshold, stored as the fraction ``part / whole``."""

    part: int
    whole: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        """Build a threshold from a similarity in (0, 1], given to three decimal places."""
        if not 0.001 <= similarity <= 1:
            raise ValueError("The similarity must be above 0 and at most 1.")
        return cls(*Fraction(similarity).limit_denominator(1000).as_integer_ratio())

    def is_met(self, overlap: Sizes, size: Sizes, other_size: Sizes) -> Sizes:
        """Check whether two sets with the given sizes and overlap meet the threshold."""
        return overlap * (self.part + self.whole) >= (size + other_size) * self.part

    def holds_for(self, left: str, right: str) -> Column:
        """Check whether two array columns of distinct elements meet the threshold."""
        sizes = [
            F.size(items) for items in (F.array_intersect(left, right), left, right)
        ]
        return self.is_met(*[size.cast("long") for size in sizes])

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap with a similar set, which is also that set's minimum size."""
        return -(-size * self.part // self.whole)

    def largest_partner(self, size: np.ndarray, overlap: np.ndarray) -> np.ndarray:
        """Return the maximum size of a similar set that shares at most ``overlap`` elements."""
        return overlap * (self.part + self.whole) // self.part - size

    def most_differences(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance (symmetric difference size) of two similar sets."""
        return (
            (size + other_size) * (self.whole - self.part) // (self.whole + self.part)
        )


def intersection_sizes(queries: Lists, candidates: Lists) -> Iterator[np.ndarray]:
    """Yield, for each query set, the size of its intersection with every candidate set.

    At least one candidate must be non-empty. Elements that occur in at least 1/16 of the candidates
    are counted with bitmaps, and the rest with posting lists.
    """
    num_candidates = len(candidates.sizes())
    order = np.argsort(candidates.values)
    candidate_ids = candidates.owners()[order]
    vocabulary, starts, counts = np.unique(
        candidates.values[order], return_index=True, return_counts=True
    )
    is_common = 16 * counts >= num_candidates
    bit_index = np.cumsum(is_common) * is_common
    membership = np.zeros((num_candidates, bit_index.max() // 64 * 64 + 64), bool)
    membership[candidate_ids, bit_index.repeat(counts)] = is_common.repeat(counts)
    bitmaps = np.packbits(membership, axis=1).view(np.uint64).T.copy()
    for query in np.split(queries.values, queries.bounds[1:-1]):
        token_ids = np.searchsorted(vocabulary, query) % len(vocabulary)
        token_ids = token_ids[vocabulary[token_ids] == query]
        bitmap = np.packbits(
            np.bincount(bit_index[token_ids], minlength=membership.shape[1]) > 0
        ).view(np.uint64)
        common_overlap = np.bitwise_count(bitmaps & bitmap[:, None]).sum(
            axis=0, dtype=np.int64
        )
        rare_ids = token_ids[~is_common[token_ids]]
        postings = consecutive_ranges(starts[rare_ids], counts[rare_ids]).values
        yield common_overlap + np.bincount(
            candidate_ids[postings], minlength=num_candidates
        )
