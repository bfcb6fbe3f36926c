"""Text embeddings without an external service: latent semantic analysis over hashed words.

Co-occurring words get similar vectors, so two texts can be similar without sharing a word.
The word vectors are computed by randomized subspace iteration on the TF-IDF matrix: each iteration
is one scan, and only one row per hashed word is ever shuffled, collected or broadcast.
Out-of-vocabulary words get a deterministic random vector, so they remain searchable in new texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelore.cluster import with_small_arrow_batches
from tablelore.functions.batches import split_batch_by_size
from tablelore.functions.similarity import DIMENSIONS
from tablelore.functions.text import ascii_tokens

# Caps the model size at 16 MB regardless of vocabulary size.
NUM_BUCKETS = 1 << 16
MODEL_SCHEMA = "bucket int, direction array<float>"

# Weight of the random component of each word vector, which keeps rare words from vanishing.
_RANDOM_VECTOR_WEIGHT = 0.3
# Out-of-vocabulary words get roughly the IDF of a word that occurs in 1 of 1,000 texts.
_UNSEEN_WEIGHT = 7 * _RANDOM_VECTOR_WEIGHT
_TITLE_WEIGHT = 3
# Bounds memory use: summing allocates one vector per text and one per word in each text.
_VECTORS_PER_BATCH = 1 << 13


def hash_words(text: Column, title: Column | None = None) -> Column:
    """Hash a text's words to sorted, distinct buckets, tripling those also in its ``title``."""
    buckets = F.transform(
        ascii_tokens(text), lambda word: F.pmod(F.hash(word), F.lit(NUM_BUCKETS))
    )
    title_repeats = [] if title is None else [hash_words(title)] * (_TITLE_WEIGHT - 1)
    return F.sort_array(F.concat(F.array_distinct(buckets), *title_repeats))


def _random_unit_vectors(buckets: np.ndarray) -> np.ndarray:
    """Return a deterministic pseudorandom unit vector for each bucket."""
    digests = [
        blake2b(b"%d" % bucket, digest_size=DIMENSIONS // 8).digest()
        for bucket in buckets
    ]
    bits = np.unpackbits(np.frombuffer(b"".join(digests), np.uint8))
    return (2.0 * bits.reshape(-1, DIMENSIONS) - 1) / DIMENSIONS**0.5


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield batch slices, each with the bucket and row index of every word."""
    for batch in batches:
        sizes = batch["words"].value_lengths().to_numpy() + 1
        for block in split_batch_by_size(batch, sizes, _VECTORS_PER_BATCH):
            row_indices = np.repeat(
                np.arange(len(block)), block["words"].value_lengths()
            )
            yield block, block["words"].flatten().to_numpy(), row_indices


def _scatter_add_rows(
    sums: np.ndarray, targets: np.ndarray, table: np.ndarray, sources: np.ndarray
) -> None:
    """Add ``table[sources[i]]`` to ``sums[targets[i]]`` in place, for every i."""
    order = np.argsort(targets, kind="stable")
    unique_targets, starts = np.unique(targets[order], return_index=True)
    sums[unique_targets] += np.add.reduceat(table[sources[order]], starts)


def _to_dense_table(buckets: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Expand sparse rows into a dense array indexed by bucket, zero-filling missing buckets."""
    table = np.zeros((NUM_BUCKETS, *rows.shape[1:]), np.float32)
    table[buckets] = rows
    return table


def _to_list_array(matrix: np.ndarray, mask: np.ndarray | None = None) -> pa.ListArray:
    offsets = np.arange(0, matrix.size + 1, DIMENSIONS, dtype=np.int32)
    null_mask = None if mask is None else pa.array(mask)
    return pa.ListArray.from_arrays(
        offsets, matrix.astype(np.float32).ravel(), mask=null_mask
    )


def _to_matrix(vectors_df: DataFrame) -> np.ndarray:
    table = vectors_df.toArrow()
    matrix = np.zeros((NUM_BUCKETS, DIMENSIONS), np.float32)
    flat_values = table["direction"].combine_chunks().flatten().to_numpy()
    matrix[table["bucket"].to_numpy()] = flat_values.reshape(-1, DIMENSIONS)
    return matrix


@dataclass(frozen=True)
class TextSpace:
    """LSA model with one vector per word bucket. A text embeds as its words' normalized sum."""

    buckets: np.ndarray
    directions: np.ndarray

    @classmethod
    def fit(cls, texts: DataFrame, num_iterations: int = 2) -> "TextSpace":
        """Fit the model on texts with a ``words`` column produced by ``hash_words``."""
        doc_freqs = texts.select(F.explode(F.array_distinct("words")).alias("bucket"))
        doc_freqs = doc_freqs.groupBy("bucket").count().toArrow().sort_by("bucket")
        buckets = doc_freqs["bucket"].to_numpy()
        idf = np.log((texts.count() + 1) / doc_freqs["count"].to_numpy())[:, None]
        basis = random_vectors = _random_unit_vectors(buckets)
        for _ in range(num_iterations):
            context_sums = cls(buckets, basis * idf)._context_sums(texts, idf[:, 0])
            orthonormal = np.linalg.qr(context_sums[buckets] * idf).Q
            basis = np.pad(
                orthonormal, ((0, 0), (0, DIMENSIONS - orthonormal.shape[1]))
            )
        return cls(
            buckets,
            ((basis + _RANDOM_VECTOR_WEIGHT * random_vectors) * idf).astype(np.float32),
        )

    @classmethod
    def from_frame(cls, model_df: DataFrame) -> "TextSpace":
        """Load a model serialized by ``to_frame``."""
        matrix = _to_matrix(model_df)
        buckets = np.flatnonzero(matrix.any(axis=1))
        return cls(buckets, matrix[buckets])

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a DataFrame for saving."""
        columns = {
            "bucket": self.buckets.astype(np.int32),
            "direction": _to_list_array(self.directions),
        }
        return spark.createDataFrame(pa.table(columns), MODEL_SCHEMA).coalesce(1)

    def embed(self, texts: DataFrame, output_col: str = "text_vector") -> DataFrame:
        """Replace ``words`` with the text's embedding, or null if the text has no words."""
        broadcast_model = texts.sparkSession.sparkContext.broadcast(
            (self.buckets, self.directions)
        )

        def embed_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            word_vectors = _to_dense_table(*broadcast_model.value)
            for block, words, row_indices in _iter_blocks(batches):
                unique_buckets = np.unique(words)
                unseen = unique_buckets[~word_vectors[unique_buckets].any(axis=1)]
                word_vectors[unseen] = _UNSEEN_WEIGHT * _random_unit_vectors(unseen)
                sums = np.zeros((len(block), DIMENSIONS))
                _scatter_add_rows(sums, row_indices, word_vectors, words)
                norms = np.linalg.norm(sums, axis=1)
                normalized = sums / np.where(norms > 0, norms, 1)[:, None]
                embedded = block.append_column(
                    output_col, _to_list_array(normalized, mask=norms == 0)
                )
                yield embedded.drop_columns("words")

        template_df = texts.drop("words").withColumn(
            output_col, F.lit(None).cast("array<float>")
        )
        return texts.mapInArrow(embed_batches, template_df.schema)

    def _context_sums(self, texts: DataFrame, idf: np.ndarray) -> np.ndarray:
        """Sum the vectors of the texts containing each bucket, weighting all texts equally."""
        model = (self.buckets, self.directions.astype(np.float32), idf)
        broadcast_model = texts.sparkSession.sparkContext.broadcast(model)

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buckets, *tables = broadcast_model.value
            word_vectors, dense_idf = (
                _to_dense_table(buckets, table) for table in tables
            )
            context_sums = np.zeros((NUM_BUCKETS, DIMENSIONS))
            for block, words, row_indices in _iter_blocks(batches):
                sums = np.zeros((len(block), DIMENSIONS))
                _scatter_add_rows(sums, row_indices, word_vectors, words)
                sq_norms = np.bincount(
                    row_indices, dense_idf[words] ** 2, minlength=len(block)
                )
                _scatter_add_rows(
                    context_sums,
                    words,
                    sums / np.where(sq_norms > 0, sq_norms, 1)[:, None],
                    row_indices,
                )
            for start in range(0, len(buckets), _VECTORS_PER_BATCH):
                batch_buckets = buckets[start : start + _VECTORS_PER_BATCH]
                nonzero = batch_buckets[context_sums[batch_buckets].any(axis=1)]
                yield pa.record_batch(
                    {
                        "bucket": nonzero,
                        "direction": _to_list_array(context_sums[nonzero]),
                    }
                )

        sums_sql = ", ".join(f"sum(direction[{axis}])" for axis in range(DIMENSIONS))
        partial_sums = texts.select("words").mapInArrow(
            compute_partial_sums, MODEL_SCHEMA
        )
        with with_small_arrow_batches(texts.sparkSession):
            return _to_matrix(
                partial_sums.groupBy("bucket").agg(
                    F.expr(f"array({sums_sql}) AS direction")
                )
            )
