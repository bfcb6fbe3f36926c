"""Logistic regression over hashed text features, trained by follow-the-regularised-leader.

The update is FTRL-Proximal (McMahan et al. 2013): each weight has its own learning rate, and L1
regularisation keeps the weights sparse. It is sequential, so the examples are sharded across
parallel learners that start from a common state, and Spark averages their updates after each epoch
(iterative parameter mixing). Sharding is by hash, so the model does not depend on the partitioning.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelore.cluster import reread
from tablelore.functions.text import or_empty
from tablelore.llm.arrays import Lists, run_start_mask, chunk_texts
from tablelore.llm.exchange import SECTION_SCHEMA, split_into_sections, tree_sum
from tablelore.llm.rows import (
    bounded_sample,
    pack_rows,
    broadcast_if_small,
    deterministic_uniform,
    unpack_rows,
)

# Index of the bias feature, which has value 1 for every text.
BIAS_INDEX = 0
# Small enough for a chunk's working set to fit in the CPU cache.
CHUNK_BYTES = 1 << 15
_LEARNER_ROWS, _LEARNER_BYTES = 8192, 32 << 20
# A learner repeats a small shard within an epoch until it reaches either limit.
_UPDATES_PER_EPOCH, _MAX_PASSES = 4096, 20


class SparseFeatures(NamedTuple):
    """Sparse vectors: each text's distinct indices (``cells``, bias first) and their ``values``."""

    cells: Lists
    values: np.ndarray


Featurizer = Callable[[pa.Array], SparseFeatures]


@dataclass(frozen=True)
class LinearModel:
    """A featurizer and one weight per feature index."""

    featurize: Featurizer
    weights: np.ndarray


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters: learning rate ``alpha``, smoothing ``beta`` and L1/L2 penalties.

    Positive examples are weighted by ``positive_weight``. Training stops after the first epoch that
    lowers the mean log loss by less than ``tolerance``.
    """

    alpha: float
    beta: float
    l1: float
    l2: float
    positive_weight: float = 1.0
    tolerance: float = 0.01

    def weights(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative linearised loss plus the penalties."""
        thresholded_z = z - z.clip(-self.l1, self.l1)
        return -thresholded_z / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, cells: np.ndarray, values: np.ndarray, label: int
    ) -> float:
        """Update the FTRL accumulators in ``state`` with one example and return its loss."""
        z, grad_sq_sum = state[0][cells], state[1][cells]
        weights = self.weights(z, grad_sq_sum)
        margin = np.sum(weights * values)
        sample_weight = self.positive_weight if label else 1
        gradient = sample_weight * ((1 + math.tanh(margin / 2)) / 2 - label) * values
        new_grad_sq_sum = grad_sq_sum + gradient**2
        sigma = (np.sqrt(new_grad_sq_sum) - np.sqrt(grad_sq_sum)) / self.alpha
        state[0][cells] = z + gradient - sigma * weights
        state[1][cells] = new_grad_sq_sum
        return sample_weight * (np.logaddexp(0, margin) - label * margin)


def count_hashed_features(
    ngram_indices: list[Lists], bits: int
) -> tuple[Lists, np.ndarray]:
    """Merge lists of hashed n-grams into each text's distinct feature indices and their counts."""
    row_keys = np.arange(len(ngram_indices[0].bounds)) << bits
    keys = [
        row_keys[:-1] | BIAS_INDEX,
        *(
            row_keys[:-1].repeat(ngrams.sizes()) | ngrams.values
            for ngrams in ngram_indices
        ),
    ]
    keys = np.sort(
        np.concatenate(keys, dtype=np.min_scalar_type(row_keys[-1]), casting="unsafe")
    )
    run_starts = np.flatnonzero(run_start_mask(keys))
    distinct_keys = keys[run_starts].astype(np.int64)
    indices = Lists(
        distinct_keys & (1 << bits) - 1, np.searchsorted(distinct_keys, row_keys)
    )
    return indices, np.diff(run_starts, append=len(keys))


def _featurize_in_chunks(
    texts: pa.Array, featurize: Featurizer
) -> Iterator[tuple[slice, SparseFeatures]]:
    return (
        (chunk, featurize(texts[chunk])) for chunk in chunk_texts(texts, CHUNK_BYTES)
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled ids; return distinct ``text``, ``label`` and hash ``lot``.

    Labels other than 0 and 1 are ignored. Conflicting labels for an id or a text are resolved by
    majority vote, with ties going to 1.
    """
    majority_label = (F.avg("label") >= 0.5).cast("long").alias("label")
    numeric_labels = labels.select("doc_id", F.col(label).cast("double").alias("label"))
    valid_labels = (
        numeric_labels.filter("label IN (0, 1)").groupBy("doc_id").agg(majority_label)
    )
    sampled_labels = broadcast_if_small(
        bounded_sample(valid_labels, deterministic_uniform("doc_id"), max_rows)
    )
    texts = docs.select("doc_id", or_empty("text").alias("text")).join(
        sampled_labels, "doc_id"
    )
    texts = texts.groupBy("text").agg(majority_label)
    return reread(texts.withColumn("lot", F.xxhash64("text")))


def get_num_learners(examples: DataFrame) -> int:
    """Return the number of learners needed for each shard to fit in one task's memory."""
    num_rows, num_bytes = examples.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    return math.ceil(
        max(num_rows / _LEARNER_ROWS, (num_bytes or 0) / _LEARNER_BYTES, 1)
    )


def _train_epoch(
    examples: pa.Table,
    start: np.ndarray,
    scale: np.ndarray,
    featurize: Featurizer,
    ftrl: FtrlConfig,
) -> pa.Table:
    """Train on one shard; return its state delta, then its mean loss, as ``SECTION_SCHEMA`` rows."""
    examples = examples.sort_by("lot")
    state = start.astype(np.float64)
    texts = examples["text"].combine_chunks()
    labels = examples["label"].to_numpy()
    for _ in range(min(math.ceil(_UPDATES_PER_EPOCH / len(labels)), _MAX_PASSES)):
        loss = 0.0
        for chunk, (indices, values) in _featurize_in_chunks(texts, featurize):
            values = (
                values * scale[labels[chunk].repeat(indices.sizes()), indices.values]
            )
            for begin, end, label in zip(
                indices.bounds, indices.bounds[1:], labels[chunk]
            ):
                loss += ftrl.learn(
                    state, indices.values[begin:end], values[begin:end], label
                )
    state_delta = (state - start).astype(np.float32)
    update = np.append(state_delta, np.float32(loss / len(labels)))
    return pa.table(split_into_sections(update.astype(np.float64)))


def fit(
    examples: DataFrame, featurize: Featurizer, scale: np.ndarray, ftrl: FtrlConfig
) -> np.ndarray:
    """Fit weights to the output of ``sample_labelled_texts``; all are 0 if there are no examples.

    Each example's features are multiplied by the row of ``scale`` indexed by its label.
    """
    num_learners = get_num_learners(examples)
    shards = examples.withColumn(
        "learner", F.pmod("lot", F.lit(num_learners)).cast("int")
    )
    shards = shards.repartitionById(num_learners, "learner").groupBy("learner")
    state = np.zeros(scale.shape, np.float32)
    loss = math.inf
    while True:
        broadcast_params = examples.sparkSession.sparkContext.broadcast((state, scale))

        def train_shard(shard: pa.Table) -> pa.Table:
            return _train_epoch(shard, *broadcast_params.value, featurize, ftrl)

        updates = shards.applyInArrow(train_shard, SECTION_SCHEMA)
        mean_update = (
            tree_sum(updates, state.size + 1, np.float64, num_learners) / num_learners
        )
        broadcast_params.unpersist()
        state = (state + mean_update[:-1].reshape(state.shape)).astype(np.float32)
        loss, previous_loss = mean_update[-1], loss
        if previous_loss - loss < ftrl.tolerance:
            return ftrl.weights(*state)


def with_scores(docs: DataFrame, model: LinearModel) -> DataFrame:
    """Add each text's ``score``, the probability of label 1, using a sparse dot product.

    A null or empty text has only the bias feature. Identical texts get identical scores.
    """
    featurize = model.featurize
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    @F.arrow_udf("double")
    def sparse_dot_product(texts: pa.Array) -> pa.Array:
        margins = np.zeros(len(texts))
        for chunk, (indices, values) in _featurize_in_chunks(texts, featurize):
            margins[chunk] = np.add.reduceat(
                weights.value[indices.values] * values, indices.bounds[:-1]
            )
        return pa.array((1 + np.tanh(margins / 2)) / 2)

    return unpack_rows(
        pack_rows(docs, score=sparse_dot_product(or_empty("text"))), "score"
    )
