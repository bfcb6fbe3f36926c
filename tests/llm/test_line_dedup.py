"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random

import pytest

from tablelore.llm import line_dedup
from tablelore.llm.line_dedup import drop_similar_lines
from tests.llm import plain
from tests.llm.corpus import (
    make_documents,
    apply_random_edits,
    generate_words,
    record_table_row_counts,
)
from tests.support import index_by_key, settings


def test_removes_only_lines_similar_to_earlier_lines(spark):
    texts = [
        "a b c d\n\nunique\nD C B A a\n",
        "a b c\r\n \na b x\né",
        "É\na b c e\nunique",
        "a b",
    ]
    actual = index_by_key(drop_similar_lines(make_documents(spark, texts)), "doc_id")
    assert [(actual[n]["text"], actual[n]["removed_lines"]) for n in range(4)] == [
        ("a b c d\n\nunique\n", [3]),
        (" \na b x\né", [0]),
        ("É", [1, 2]),
        ("a b", []),
    ]


@pytest.mark.parametrize(
    "similarity, tuning",
    [
        (0.75, {}),
        (0.75, {"rarity_bits": 2, "block_bytes": 3000, "neighbours": 3}),
        (0.5, {"block_bytes": 20_000}),
    ],
)
def test_removed_lines_match_brute_force(spark, similarity, tuning):
    rng, lines = random.Random(6), []
    for length, copies in (
        (25, 500),
        (4, 80),
        (9, 150),
        (150, 40),
        (400, 30),
        (1500, 12),
    ):
        base_words = generate_words(rng, length)
        for _ in range(copies):
            words = apply_random_edits(rng, base_words, rng.randrange(length // 2 + 2))
            lines.append(
                " ".join(words + generate_words(rng, rng.randrange(length // 3 + 1)))
            )
    lines += [" ".join(generate_words(rng, rng.randrange(30))) for _ in range(500)] + [
        lines[0]
    ] * 400
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        actual = index_by_key(
            drop_similar_lines(make_documents(spark, texts), similarity, **tuning),
            "doc_id",
        )
    for doc_id, removed in plain.removed_lines(
        list(enumerate(texts)), similarity
    ).items():
        remaining = [
            line for n, line in enumerate(texts[doc_id].split("\n")) if n not in removed
        ]
        assert (actual[doc_id]["text"], actual[doc_id]["removed_lines"]) == (
            "\n".join(remaining),
            removed,
        )


def test_pair_count_is_linear_for_large_near_duplicate_group(spark, monkeypatch):
    base_text = " ".join(generate_words(random.Random(7), 30))
    row_counts = record_table_row_counts(monkeypatch, line_dedup)
    docs = make_documents(spark, [f"{base_text} copy{n}" for n in range(5000)])
    deduplicated_df = drop_similar_lines(docs, block_bytes=72_000).filter("text != ''")
    assert [row.doc_id for row in deduplicated_df.collect()] == [0]
    assert max(row_counts) <= 5 * 5000
