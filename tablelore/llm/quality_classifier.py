"""A quality classifier: logistic regression over hashed word unigrams and bigrams.

Punctuation runs count as tokens because they are the strongest signal of low quality. Counts are
L2-normalized, so scores reflect a text's content rather than its length. Score with
``linear_model.with_scores``.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablelore.llm.arrays import Lists
from tablelore.llm.linear_model import (
    SparseFeatures,
    FtrlConfig,
    LinearModel,
    count_hashed_features,
    fit,
    sample_labelled_texts,
)
from tablelore.llm.tokens import (
    hash_byte_ranges,
    is_non_whitespace,
    is_word_byte,
    sliding_window_hashes,
    encode_utf8,
)

_TRAINING_CONFIG = FtrlConfig(alpha=0.5, beta=0.3, l1=0.05, l2=0.1)
# All repeated-word bigrams share this hash: the repetition matters more than which word repeats.
_DOUBLED_WORD = np.uint64(1 << 63)


def _hash_words_and_punctuation(texts: pa.Array) -> Lists:
    encoded = encode_utf8(texts)
    byte_classes = is_non_whitespace(encoded.values).view(np.int8) + is_word_byte(
        encoded.values
    )
    boundaries = np.flatnonzero(np.diff(byte_classes, prepend=np.int8(0)))
    is_token = byte_classes[boundaries[:-1]] > 0
    return hash_byte_ranges(
        encoded, boundaries[:-1][is_token], np.diff(boundaries)[is_token]
    )


def word_ngrams(texts: pa.Array, bits: int) -> SparseFeatures:
    """Return each text's L2-normalized unigram and bigram counts, plus a bias term."""
    unigrams = _hash_words_and_punctuation(texts)
    bigrams = sliding_window_hashes(unigrams.values, 2)
    bigrams[:-1][unigrams.values[:-1] == unigrams.values[1:]] = _DOUBLED_WORD
    has_next = np.ones(len(bigrams), bool)
    has_next[unigrams.bounds[1:][unigrams.sizes() > 0] - 1] = False
    ngrams = [unigrams, Lists(bigrams, unigrams.bounds).keeping(has_next)]
    ngrams = [
        Lists((hashes.values >> 64 - bits).view(np.int64), hashes.bounds)
        for hashes in ngrams
    ]
    feature_indices, counts = count_hashed_features(ngrams, bits)
    norms = np.sqrt(np.add.reduceat(counts**2, feature_indices.bounds[:-1]))
    values = counts / norms.repeat(feature_indices.sizes())
    values[feature_indices.bounds[:-1]] = 1
    return SparseFeatures(feature_indices, values)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = 100_000,
    bits: int = 18,
    training: FtrlConfig = _TRAINING_CONFIG,
) -> LinearModel:
    """Train on the full text of at most ``max_rows`` documents labelled 0 or 1 in ``labels``."""
    examples = sample_labelled_texts(docs, labels, label, max_rows)
    featurize = partial(word_ngrams, bits=bits)
    unit_scales = np.ones((2, 1 << bits), np.int8)
    return LinearModel(featurize, fit(examples, featurize, unit_scales, training))
