"""A toxicity classifier over character n-grams scaled by naive Bayes log-count ratios.

Character n-grams detect spellings and inflections of a slur that are absent from the training
data. Scaling each n-gram by its relative frequency in toxic texts helps a linear model learn the
discriminative features early (Wang and Manning 2012). A text has thousands of n-grams but only a
few insults, so two safeguards limit overfitting: small or statistically insignificant ratios are
set to 0, and training texts are scaled using leave-one-out counts. Score with
``linear_model.with_scores``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablelore.llm.arrays import (
    GOLDEN_GAMMA,
    Lists,
    sizes_to_offsets,
    split_text_batches,
)
from tablelore.llm.exchange import SECTION_SCHEMA, split_into_sections, tree_sum
from tablelore.llm.linear_model import (
    BIAS_INDEX,
    CHUNK_BYTES,
    SparseFeatures,
    FtrlConfig,
    LinearModel,
    count_hashed_features,
    fit,
    sample_labelled_texts,
    get_num_learners,
)

_SHORTEST, _LONGEST = 3, 7
_SMOOTHING = 3.0
# G-test critical value, exceeded by chance for about 1 in 600 n-grams.
_SIGNIFICANCE_THRESHOLD = 10.0
# On large samples even weak associations are significant, and they would dominate the runtime.
_MIN_RATIO = 0.7
# Toxic texts are the minority class, and a false negative costs more than a false positive.
_TRAINING_CONFIG = FtrlConfig(alpha=0.3, beta=1.0, l1=2.0, l2=10.0, positive_weight=3.0)


def _hash_ngrams(
    texts: pa.Array, bits: int, wanted: np.ndarray | None = None
) -> list[Lists]:
    """Return the n-gram hash buckets of the lowercased, space-padded texts, for each length n."""
    padded = [f" {text.lower()} " if text else "" for text in texts.to_pylist()]
    characters = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    characters = np.maximum(characters, ord(" "), dtype=np.uint64)
    bounds = sizes_to_offsets(np.array([len(text) for text in padded]))
    remaining = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(characters))
    hashes, ngrams = characters * GOLDEN_GAMMA, []
    for length in range(2, _LONGEST + 1):
        hashes[: 1 - length] += characters[length - 1 :]
        hashes *= GOLDEN_GAMMA
        if length >= _SHORTEST:
            buckets = (hashes >> 64 - bits).view(np.int64)
            mask = (
                remaining >= length
                if wanted is None
                else (remaining >= length) & wanted[buckets]
            )
            ngrams.append(Lists(buckets, bounds).keeping(mask))
    return ngrams


def _count_features_by_class(examples_df: DataFrame, bits: int) -> np.ndarray:
    """Compute each hash bucket's document frequency in the clean and toxic classes."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 << bits, np.int32)
        for batch in split_text_batches(batches, CHUNK_BYTES):
            buckets, _ = count_hashed_features(_hash_ngrams(batch["text"], bits), bits)
            offsets = np.repeat(batch["label"].to_numpy() << bits, buckets.sizes())
            np.add.at(counts, offsets + buckets.values, np.int32(1))
        yield split_into_sections(counts)

    counts_df = examples_df.coalesce(get_num_learners(examples_df)).mapInArrow(
        count_partition, SECTION_SCHEMA
    )
    return tree_sum(counts_df, 2 << bits, np.int32).reshape(2, -1)


def log_count_ratios(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return each bucket's smoothed toxic-to-clean log ratio, or 0 if small or insignificant."""
    expected = (totals / totals.sum())[:, None] * counts.sum(axis=0)
    g_stat = 2 * np.sum(counts * np.log(counts.clip(1) / expected.clip(1e-9)), axis=0)
    clean, toxic = counts / totals[:, None] + _SMOOTHING / totals.sum()
    ratios = np.log(toxic / clean)
    return np.where(
        (g_stat > _SIGNIFICANCE_THRESHOLD) & (np.abs(ratios) > _MIN_RATIO), ratios, 0.0
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_rows: int = 100_000,
    bits: int = 22,
    training: FtrlConfig = _TRAINING_CONFIG,
) -> LinearModel:
    """Train on the full text of up to ``max_rows`` documents labelled 0 or 1 in ``labels``."""
    examples_df = sample_labelled_texts(docs, labels, label, max_rows)
    counts = _count_features_by_class(examples_df, bits)
    totals = counts.sum(axis=1) + 1
    count_chunks = np.array_split(counts, 16, axis=1)
    is_selected = np.concatenate(
        [log_count_ratios(chunk, totals) != 0 for chunk in count_chunks]
    )
    is_selected[BIAS_INDEX] = True
    counts = counts[:, is_selected]
    feature_lookup = (is_selected, np.cumsum(is_selected, dtype=np.int32) - 1)
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(feature_lookup)

    def extract_features(texts: pa.Array) -> SparseFeatures:
        feature_mask, feature_indices = broadcast_lookup.value
        ngrams = _hash_ngrams(texts, bits, feature_mask)
        reindexed = [
            Lists(feature_indices[group.values], group.bounds) for group in ngrams
        ]
        features, _ = count_hashed_features(reindexed, bits)
        return SparseFeatures(features, np.ones(len(features.values)))

    def compute_scale(held_out: tuple[int, int]) -> np.ndarray:
        scale = log_count_ratios((counts - np.array(held_out)[:, None]).clip(0), totals)
        scale[BIAS_INDEX] = 1
        return scale

    scale_by_label = np.stack(
        [compute_scale(held_out=(1, 0)), compute_scale(held_out=(0, 1))]
    )
    weights = fit(examples_df, extract_features, scale_by_label, training)
    return LinearModel(extract_features, weights * compute_scale(held_out=(0, 0)))
