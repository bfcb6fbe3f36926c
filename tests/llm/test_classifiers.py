"""Tests for the linear classifiers: weight updates, feature extraction and held-out accuracy."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tablelore.llm import linear_model
from tablelore.llm.linear_model import FtrlConfig, sample_labelled_texts, with_scores
from tablelore.llm.quality_classifier import train_quality_model, word_ngrams
from tablelore.llm.toxicity import log_count_ratios, train_toxicity_model
from tests.llm.corpus import make_documents, generate_words
from tests.support import make_dataframe


def collect_scores(docs, model):
    return np.array(
        [row.score for row in with_scores(docs, model).orderBy("doc_id").collect()]
    )


def test_ftrl_update_matches_manual_calculation():
    ftrl = FtrlConfig(alpha=0.5, beta=1, l1=0.6, l2=1)
    state = np.zeros((2, 3))
    loss = ftrl.learn(state, np.array([0, 2]), np.array([1.0, 4.0]), label=1)
    # The gradients are -0.5 and -2. Only the second exceeds l1: 1.4 / ((1 + 2) / 0.5 + 1).
    assert loss == pytest.approx(math.log(2))
    assert ftrl.weights(*state) == pytest.approx([0, 0, 0.2])


def test_insignificant_log_count_ratios_are_zeroed():
    counts = np.array([[0, 0, 900, 500], [30, 1, 100, 0]])
    ratios = log_count_ratios(counts, totals=np.array([9000, 1000]))
    assert ratios[:3] == pytest.approx([math.log(101), 0, 0]) and ratios[3] < -5


def test_batched_features_match_per_text_features():
    texts = ["so so, so!!", None, "so", "", "été so"]
    batched = word_ngrams(pa.array(texts), bits=18)
    per_text = [word_ngrams(pa.array([text], pa.string()), bits=18) for text in texts]
    assert list(batched.cells.sizes()) == [8, 1, 2, 1, 4]
    assert list(batched.cells.values) == [
        bucket for features in per_text for bucket in features.cells.values
    ]
    assert list(batched.values) == [
        value for features in per_text for value in features.values
    ]


def test_toxicity_model_generalises_to_unseen_word_forms(spark, monkeypatch):
    monkeypatch.setattr(linear_model, "_LEARNER_ROWS", 300)
    rng, texts = random.Random(14), []
    labels = [n % 8 == 0 for n in range(1200)]
    for n, is_toxic in enumerate(labels):
        # The insults are synthetic. Held-out texts use the same stems with different suffixes.
        suffixes = ("", "ish") if n < 900 else ("ery", "S")
        stems = rng.choices(("grumph", "Snarf"), k=2 * is_toxic)
        insults = [stem + rng.choice(suffixes) for stem in stems]
        words = generate_words(rng, rng.randrange(10, 300)) + insults
        texts.append(" ".join(rng.sample(words, len(words))))
    docs = make_documents(spark, texts)
    train_labels = make_dataframe(
        spark, "doc_id bigint, toxic boolean", list(enumerate(labels[:900]))
    )
    scores = collect_scores(docs, train_toxicity_model(docs, train_labels))
    assert list(scores[900:] >= 0.5) == labels[900:]


def test_quality_model_is_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(linear_model, "_LEARNER_ROWS", 200)
    rng = random.Random(15)
    # The second and third formatters deliberately produce low-quality text.
    formatters = [
        " ".join,
        " | ".join,
        lambda words: " ".join(words[:1] * len(words)),
        " ".join,
    ]
    docs = make_documents(
        spark,
        [
            formatters[n % 4](generate_words(rng, rng.randrange(20, 200)))
            for n in range(800)
        ],
    )
    labels = [int(n % 4 in (0, 3)) for n in range(800)]
    train_labels = make_dataframe(
        spark, "doc_id bigint, quality int", list(enumerate(labels[:600]))
    )
    scores = collect_scores(docs, train_quality_model(docs, train_labels))
    assert list(scores[600:] >= 0.3) == labels[600:]
    retrained_model = train_quality_model(
        docs.repartition(3), train_labels.repartition(5)
    )
    assert collect_scores(docs, retrained_model) == pytest.approx(scores, abs=1e-6)
    assert (
        sample_labelled_texts(docs, train_labels, "quality", max_rows=50).count() == 50
    )


@pytest.mark.parametrize("train", [train_quality_model, train_toxicity_model])
@pytest.mark.parametrize("marks, side", [([], 0), ([(0, 1)], 1), ([(0, 0)], -1)])
def test_training_handles_empty_or_single_class_labels(spark, train, marks, side):
    docs = make_documents(spark, ["some words", "others", None])
    model = train(
        docs, make_dataframe(spark, "doc_id bigint, mark int", marks), "mark", bits=12
    )
    assert list(np.sign(collect_scores(docs, model) - 0.5)) == [side] * 3


def test_epoch_output_row_count_is_independent_of_updated_weight_count():
    rng = random.Random(16)
    num_features = 1 << 16
    ftrl = FtrlConfig(alpha=0.5, beta=1, l1=0, l2=1)

    def count_output_rows(num_examples):
        texts = [" ".join(generate_words(rng, 100)) for _ in range(num_examples)]
        examples = pa.table(
            {
                "text": texts,
                "label": np.arange(num_examples) % 2,
                "lot": np.arange(num_examples),
            }
        )
        initial_state = np.zeros((2, num_features), np.float32)
        scale = np.ones((2, num_features))
        return len(
            linear_model._train_epoch(
                examples, initial_state, scale, lambda t: word_ngrams(t, 16), ftrl
            )
        )

    assert count_output_rows(4) == count_output_rows(40)
