"""Test benchmark contamination detection and the Hamming index against brute-force references."""

import random

import pytest

from tablelore.llm.decontamination import (
    drop_contaminated,
    flag_contamination,
    join_within_hamming_radius,
)
from tests.llm import plain
from tests.llm.corpus import make_documents, apply_random_edits, generate_words
from tests.support import make_dataframe, index_by_key, records


def make_benchmark(spark, texts):
    return make_dataframe(spark, "item_id bigint, text string", list(enumerate(texts)))


@pytest.mark.parametrize("radius", [0, 4, 19])
def test_hamming_join_finds_all_fingerprints_within_radius(spark, radius):
    rng = random.Random(7)

    def to_int64(bits):
        return (bits + 2**63) % 2**64 - 2**63

    item_fingerprints = [rng.getrandbits(64) for _ in range(10)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), n % 24)) for n in range(1500)
    ]
    fingerprints = {rng.choice(item_fingerprints) ^ mask for mask in flip_masks}
    join_inputs = [
        make_dataframe(
            spark,
            f"length bigint, {name} bigint",
            [(9, to_int64(bits)) for bits in values],
        )
        for name, values in (("print", fingerprints), ("item_print", item_fingerprints))
    ]
    actual = {
        (row["print"], row["item_print"])
        for row in records(join_within_hamming_radius(*join_inputs, radius))
    }
    expected = [
        (a, b)
        for a in fingerprints
        for b in item_fingerprints
        if (a ^ b).bit_count() <= radius
    ]
    assert actual == {(to_int64(a), to_int64(b)) for a, b in expected}


@pytest.mark.parametrize("radius, least_recall", [(64, 1), (19, 0.99)])
def test_detected_leaks_match_brute_force_window_scoring(spark, radius, least_recall):
    rng = random.Random(8)
    items = [generate_words(rng, length) for length in (3, 5, 14, 40, 40, 70, 134)]
    items.append("la di da".split() * 7)

    def generate_text():
        item = apply_random_edits(rng, rng.choice(items), rng.randrange(5))[
            rng.randrange(3) :
        ]
        return " ".join(
            generate_words(rng, rng.choice((0, 0, 30)))
            + item
            + generate_words(rng, rng.choice((0, 9)))
        )

    texts = [generate_text() for _ in range(300)] + ["la di da " * 50, None]
    items = [" ".join(item) for item in items]
    flagged = flag_contamination(
        make_documents(spark, texts), make_benchmark(spark, items), radius=radius
    )
    actual = {
        (row["doc_id"], leak["item_id"]): leak["similarity"]
        for row in records(flagged)
        for leak in row["leaks"]
    }
    scores = {
        (doc_id, item_id): plain.max_window_similarity(text, item)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    }
    expected = {pair: score for pair, score in scores.items() if score >= 0.75}
    assert (
        actual.keys() <= expected.keys()
        and len(actual) >= least_recall * len(expected) > 100
    )
    assert least_recall < 1 or actual == pytest.approx(expected)


def test_detection_ignores_case_and_punctuation_and_rejects_half_matches(spark):
    rng = random.Random(9)
    item = ["école", *generate_words(rng, 29)]
    filler = generate_words(rng, 20_000)
    obfuscated_item = [f"“{word.upper()}”!!" for word in item]
    texts = [
        filler + obfuscated_item,
        filler[:50] + item[:15],
        item[15:] + filler[:50],
        filler,
    ]
    docs = make_documents(spark, [" ".join(words) for words in texts])
    items = make_benchmark(spark, [" ".join(item)])
    flagged_by_id = index_by_key(flag_contamination(docs, items), "doc_id")
    assert flagged_by_id[0]["leaks"] == [
        {"item_id": 0, "similarity": 1.0, "start_word": 20_000}
    ]
    assert index_by_key(drop_contaminated(docs, items), "doc_id").keys() == {1, 2, 3}
    assert drop_contaminated(docs, make_benchmark(spark, [])).count() == 4
    very_long_item = make_benchmark(spark, [" ".join(filler[1000:])])
    assert index_by_key(drop_contaminated(docs, very_long_item), "doc_id").keys() == {
        1,
        2,
    }
