"""Test the Jaccard join against brute force, and verify its signature overlap guarantee."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablelore.llm.arrays import Lists, sizes_to_offsets
from tablelore.llm.jaccard import Threshold
from tablelore.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tablelore.llm.partenum import PartEnum
from tablelore.llm.tokens import shingle_sets
from tablelore.operators import graphs
from tests.llm import plain
from tests.llm.corpus import (
    make_documents,
    apply_random_edits,
    generate_words,
    record_table_row_counts,
)

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "A", "É", "é", "abcdefgh", "\0", " ", " ", "\n", "\x0c", "\xa0"]
)
TEXTS = st.none() | st.lists(TEXT_FRAGMENTS, max_size=30).map("".join)


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1), st.integers(1, 5))
def test_hashed_shingle_overlap_matches_reference(texts, width):
    values, offsets = shingle_sets(
        pa.array(["skipped", *texts], pa.string())[1:], width
    )
    hashed = np.split(values, offsets[1:-1])
    exact = [plain.shingles(text, width) for text in texts]
    assert [len(shingles) for shingles in hashed] == [
        len(shingles) for shingles in exact
    ]
    assert [len({*shingles} & {*hashed[0]}) for shingles in hashed] == [
        len(shingles & exact[0]) for shingles in exact
    ]


@pytest.mark.parametrize("similarity", [0.5, 0.75, 0.9, 1.0])
@pytest.mark.parametrize("domain", [1 << 64, 1 << 58], ids=["spread", "bunched"])
def test_sets_at_threshold_share_more_signatures_than_can_be_pruned(similarity, domain):
    rng = np.random.default_rng(0)
    scheme = PartEnum(Threshold.of(similarity))
    for size in [*range(1, 300), 2000, 2001]:
        union = rng.integers(domain, size=size, dtype=np.uint64)
        n_differing = size - scheme.threshold.least_overlap(size)
        n_left_only = rng.choice([0, n_differing // 2, n_differing])
        pair = [union[: size - n_differing + n_left_only], union[n_left_only:]]
        bands = np.searchsorted(scheme.limits, [len(hashes) for hashes in pair])
        assert np.ptp(bands) <= 1
        signature_results = [
            scheme.sign(
                Lists(hashes, sizes_to_offsets([len(hashes)])), bands.max() - band
            )
            for hashes, band in zip(pair, bands)
        ]
        shared = np.intersect1d(
            *[signatures.values for signatures, _ in signature_results]
        )
        assert len(shared) > max(n_prunable[0] for _, n_prunable in signature_results)


def make_near_duplicate_corpus():
    """Build clusters straddling the similarity threshold, a chain, and texts sharing a passage."""
    rng, texts = random.Random(5), []
    for length, copies in ((150, 400), (12, 60), (40, 60), (900, 25), (3, 10)):
        base_words = generate_words(rng, length)
        texts += [
            apply_random_edits(rng, base_words, rng.randrange(length // 14 + 2))
            for _ in range(copies)
        ]
    chain_words = generate_words(rng, 900)
    shared_passage = generate_words(rng, 60)
    texts += [chain_words[start : start + 74] for start in range(0, 800, 10)]
    texts += [
        shared_passage + generate_words(rng, rng.randrange(5, 60)) for _ in range(200)
    ]
    texts += [texts[0]] * 300 + [[], ["One"], ["oNE"], ["É"], ["é"]]
    rng.shuffle(texts)
    return [rng.choice(" \n\t").join(words) for words in texts] + [None, None, ""]


@pytest.mark.parametrize(
    "similarity, width, tile", [(0.75, 5, 500_000), (0.55, 2, 2500), (0.9, 5, 6000)]
)
def test_groups_match_brute_force(spark, similarity, width, tile):
    texts = make_near_duplicate_corpus()
    actual = near_duplicate_groups(
        make_documents(spark, texts), similarity, width, tile
    ).collect()
    expected = plain.duplicate_groups(list(enumerate(texts)), similarity, width)
    assert {
        row.doc_id: (row.n_shingles, row.component_id) for row in actual
    } == expected
    assert len(actual) == len(texts)


def test_keeps_first_document_in_each_group(spark):
    texts = make_near_duplicate_corpus()
    first_ids = {
        first_id
        for _, first_id in plain.duplicate_groups(list(enumerate(texts))).values()
    }
    actual = drop_near_duplicates(make_documents(spark, texts)).collect()
    assert sorted(map(tuple, actual)) == [
        (doc_id, texts[doc_id]) for doc_id in sorted(first_ids)
    ]


def test_large_group_uses_at_most_two_edges_per_document(spark, monkeypatch):
    base_text = " ".join(generate_words(random.Random(6), 40))
    edge_counts = record_table_row_counts(monkeypatch, graphs)
    groups_df = near_duplicate_groups(
        make_documents(spark, [f"{base_text} copy{n}" for n in range(5000)])
    )
    assert {row.component_id for row in groups_df.collect()} == {0}
    assert 5000 <= max(edge_counts) <= 2 * 5000
