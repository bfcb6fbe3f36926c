"""Split Arrow batches to keep worker memory bounded regardless of row size."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def split_batch_by_size(
    batch: pa.RecordBatch, row_sizes: np.ndarray, max_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices whose total size, excluding each slice's last row, is below ``max_size``."""
    _, starts = np.unique(
        (np.cumsum(row_sizes) - row_sizes) // max_size, return_index=True
    )
    for start, end in pairwise([*starts, len(batch)]):
        yield batch.slice(start, end - start)
