"""Test counts against a Python reference, and the voting model on rules of known accuracy."""

import random
from collections import Counter

import pytest

from tablelore.llm.quality_rules import (
    estimate_accuracies,
    classify_quality,
    with_quality_signals,
)
from tests.llm import plain
from tests.llm.corpus import make_documents, generate_words
from tests.support import index_by_key


def test_counts_match_reference(spark):
    rng = random.Random(2)
    fragments = [
        "a ",
        "a ",
        "a ",
        "a ",
        "b\n",
        "b\n",
        "\n",
        "😀#",
        "\x0b",
        "\xa0",
        "\r\n",
        " <|",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(300)]
    texts += [
        None,
        "",
        "a " * 8,
        "a " * 9,
        "1 2 3 4 5 6 7 8 x 1 2 3 4 5 6 7 8 y 1 2 3 4 5 6 7",
    ]
    actual = index_by_key(
        classify_quality(with_quality_signals(make_documents(spark, texts))), "doc_id"
    )
    for doc_id, text in enumerate(texts):
        expected = plain.quality_counts(text)
        assert {name: actual[doc_id][name] for name in expected} == expected
        assert not (expected["base_failed"] and actual[doc_id]["kept"])


def test_accuracies_are_recovered_from_votes_alone():
    rng = random.Random(3)
    accuracy_on_good = [0.95, 0.9, 0.7, 0.85, 0.6]
    accuracy_on_bad = [0.9, 0.6, 0.8, 0.85, 0.55]

    def sample_votes():
        label, accuracies = (
            (1, accuracy_on_good) if rng.random() < 0.7 else (-1, accuracy_on_bad)
        )
        votes = [
            label if rng.random() < accuracy else -label for accuracy in accuracies
        ]
        return tuple(vote if rng.random() < 0.8 else 0 for vote in votes)

    model = estimate_accuracies(
        Counter(sample_votes() for _ in range(100_000)), rules=5
    )
    assert model.good_share == pytest.approx(0.7, abs=0.015)
    assert [*model.right_on_good, *model.right_on_bad] == pytest.approx(
        accuracy_on_good + accuracy_on_bad, abs=0.015
    )


@pytest.mark.parametrize("junk", [0, 40])
def test_rejects_corrupted_text_but_tolerates_one_failed_rule(spark, junk):
    rng = random.Random(4)
    clean = [" ".join(generate_words(rng, rng.randrange(40, 200))) for _ in range(400)]
    unterminated = [text.rstrip(".") for text in clean[:40]]
    # Deliberately corrupt the clean texts.
    corrupted = [" | ".join(text.split()) for text in clean[:junk]]
    corrupted += [text.upper().replace(" ", "!! ") for text in clean[:junk]]
    corrupted += [text.replace(" ", "$$$ ") for text in clean[:junk]]
    corrupted += [
        " ".join(f"{word} " * 6 for word in text.split()[:14]) for text in clean[:junk]
    ]
    classified_df = classify_quality(
        with_quality_signals(make_documents(spark, clean + unterminated + corrupted))
    )
    actual = [row for _, row in sorted(index_by_key(classified_df, "doc_id").items())]
    assert [row["kept"] for row in actual] == [True] * 440 + [False] * len(corrupted)
    assert all("unfinished lines" in row["objections"] for row in actual[400:440])
