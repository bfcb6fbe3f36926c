"""Blockwise cosine similarity for embeddings and sparse token vectors."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

DIMENSIONS = 64
_DENSE_TOKENS = 64

# Takes the features of a block of candidates (members) and returns a function that maps query
# features to a similarity matrix of shape (num_queries, num_members).
Scorer = Callable[[pa.ChunkedArray], Callable[[pa.ChunkedArray], np.ndarray]]


def length(vector: Column | str) -> Column:
    """Return the L2 norm of a vector, or null if any element is null."""
    sum_of_squares = F.aggregate(
        vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return F.sqrt(sum_of_squares)


def is_valid_vector(vector: Column, dimensions: int = DIMENSIONS) -> Column:
    """Check whether a vector is nonzero, finite and of the expected dimension."""
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    # array_contains returns null rather than false if the value is absent and an element is null.
    has_no_nulls = ~F.array_contains(vector, F.lit(float("inf")).cast("float"))
    return (
        (F.size(vector) == dimensions)
        & has_no_nulls
        & (max_abs > 0)
        & (max_abs < float("inf"))
    )


def to_normalized_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack vectors of equal dimension into a float64 matrix with L2-normalized rows."""
    matrix = np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(
        len(vectors), -1
    )
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def vector_cosines(members: pa.ChunkedArray) -> Callable[[pa.ChunkedArray], np.ndarray]:
    """Build a cosine similarity function for embeddings. Implements ``Scorer``."""
    member_matrix = np.ascontiguousarray(to_normalized_matrix(members).T)
    return lambda queries: to_normalized_matrix(queries) @ member_matrix


def _sparse_entries(
    token_vectors: pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten token vectors into COO arrays of row indices, tokens and L2-normalized weights."""
    entries = pc.list_flatten(token_vectors).combine_chunks()
    rows = np.repeat(np.arange(len(token_vectors)), pc.list_value_length(token_vectors))
    counts = entries.field("count").to_numpy().astype(np.float64)
    weights = counts / np.sqrt(np.bincount(rows, counts**2))[rows]
    return rows, entries.field("token").to_numpy(), weights


def token_cosines(members: pa.ChunkedArray) -> Callable[[pa.ChunkedArray], np.ndarray]:
    """Build a cosine similarity function for sparse token vectors. Implements ``Scorer``.

    Each vector is a non-empty list of structs with a hashed ``token`` and its ``count``. The
    block's most frequent tokens use dense matrix multiplication; the rest use an inverted index.
    """
    member_rows, tokens, weights = _sparse_entries(members)
    order = np.argsort(tokens, kind="stable")
    member_rows, weights = member_rows[order], weights[order]
    vocab, posting_starts, posting_sizes = np.unique(
        tokens[order], return_index=True, return_counts=True
    )
    frequent_ids = np.argsort(posting_sizes)[-_DENSE_TOKENS:]
    # All other tokens map to the last dimension, which is excluded from the matrix product.
    dense_dims = np.full(len(vocab), len(frequent_ids))
    dense_dims[frequent_ids] = np.arange(len(frequent_ids))
    member_matrix = np.zeros((len(frequent_ids) + 1, len(members)))
    member_matrix[np.repeat(dense_dims, posting_sizes), member_rows] = weights
    posting_sizes[frequent_ids] = 0

    def score(queries: pa.ChunkedArray) -> np.ndarray:
        query_rows, query_tokens, query_weights = _sparse_entries(queries)
        token_ids = np.searchsorted(vocab, query_tokens) % len(vocab)
        query_rows, query_weights, token_ids = (
            array[vocab[token_ids] == query_tokens]
            for array in (query_rows, query_weights, token_ids)
        )
        query_matrix = np.zeros((len(queries), len(member_matrix)))
        query_matrix[query_rows, dense_dims[token_ids]] = query_weights
        scores = query_matrix[:, :-1] @ member_matrix[:-1]
        entry_idx = np.repeat(np.arange(len(token_ids)), posting_sizes[token_ids])
        offsets = posting_starts[token_ids] - (
            np.cumsum(posting_sizes[token_ids]) - posting_sizes[token_ids]
        )
        posting_idx = offsets[entry_idx] + np.arange(len(entry_idx))
        flat_idx = query_rows[entry_idx] * len(members) + member_rows[posting_idx]
        np.add.at(
            scores.ravel(), flat_idx, query_weights[entry_idx] * weights[posting_idx]
        )
        return scores

    return score
