"""Test PII and secret detection. All addresses, numbers and credentials here are synthetic."""

import random
import string

import pytest
from pyspark.sql import functions as F

from tablelore.llm.personal_data import find_personal_data, train_span_model
from tablelore.llm.personal_examples import generate_training_examples
from tablelore.llm.secret_scan import (
    find_secrets,
    generate_training_tokens,
    train_randomness_model,
)
from tablelore.llm.spans import redact_spans
from tests.llm import plain
from tests.llm.corpus import make_documents, generate_words
from tests.support import index_by_key, records


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(10)
    return make_documents(
        spark, [" ".join(generate_words(rng, 300)) for _ in range(200)]
    )


@pytest.fixture(scope="module")
def span_model(corpus):
    return train_span_model(generate_training_examples(corpus))


@pytest.fixture(scope="module")
def randomness(corpus):
    return train_randomness_model(generate_training_tokens(corpus))


def collect_spans(spans_df):
    def get_rule_spans(row):
        return [
            (s["kind"], s["start"], s["end"])
            for s in row["spans"]
            if s["score"] is None
        ]

    return [
        get_rule_spans(row)
        for _, row in sorted(index_by_key(spans_df, "doc_id").items())
    ]


def collect_redacted_texts(spans_df):
    return [
        text
        for _, text in sorted(
            spans_df.select("doc_id", redact_spans("text", "spans")).collect()
        )
    ]


def generate_random_texts(fragments, count=1500):
    rng = random.Random(11)
    return ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(count)]


def test_rule_based_pii_spans_match_reference(spark, span_model):
    fragments = [
        *"@..-+( )a😀\n",
        "1",
        "25",
        "256",
        "007",
        "4111",
        " 1111",
        "x.y",
        "1.2.",
        "a@b.c",
    ]
    texts = generate_random_texts(
        [*fragments, "4111 1111 1111 1111", "+1 (555) 010", "٣"]
    )
    expected = list(map(plain.personal_spans, texts))
    assert {span[0] for spans in expected for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }
    assert (
        collect_spans(find_personal_data(make_documents(spark, texts), span_model))
        == expected
    )


def test_rule_based_secret_spans_match_reference(spark, randomness):
    keywords = ["token", "PassWD", "api_key", "apikey", "ſecret", "toKen="]
    texts = generate_random_texts(
        [*keywords, *"=:\"'  é😀", "AKIA", "A1B2C3D4", "0123456789ab", "abcde", "x"]
    )
    expected = list(map(plain.secret_spans, texts))
    assert {span[0] for spans in expected for span in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert (
        collect_spans(find_secrets(make_documents(spark, texts), randomness))
        == expected
    )


def test_span_model_generalizes_to_unseen_examples(spark, span_model):
    rng = random.Random(12)
    held_out_corpus = make_documents(
        spark, [" ".join(generate_words(rng, 99)) for _ in range(50)]
    )
    examples_df = generate_training_examples(held_out_corpus, examples=1500)
    spans_df = find_personal_data(
        examples_df.withColumn("marked", F.size("spans")), span_model
    )
    detection_rates = dict(
        spans_df.groupBy("marked").agg(F.expr("avg(int(size(spans) > 0))")).collect()
    )
    assert detection_rates[1] >= 0.97 and detection_rates[0] <= 0.08


def test_redaction_depends_on_format_and_context(spark, span_model):
    cases = {
        "reach jo [at] example [dot] org soon": "reach [EMAIL] soon",
        "é😀 (555) 010-4477 or jo@example.org": "é😀 [PHONE] or [EMAIL]",
        "please call 5550104477 today": "please call [PHONE] today",
        "her ssn is 000-12-3456.": "her ssn is [NATIONAL_ID].",
        "pay GB82 WEST 1234 5698 7654 32 from 2001:db8::8a2e:370:7334": "pay [IBAN] from [IP]",
        "+1 (555) 010-4477": "[PHONE]",
        None: None,
    }
    non_pii_texts = [
        "your order 5550104477 has left",
        "on 2024-03-17 at 12:30:05",
        "1.250.000 views",
    ]
    cases |= {text: text for text in non_pii_texts}
    spans_df = find_personal_data(make_documents(spark, list(cases)), span_model)
    assert collect_redacted_texts(spans_df) == list(cases.values())


def test_distinguishes_random_tokens_from_identifiers(spark, randomness):
    rng = random.Random(13)
    alphabets = [
        string.ascii_letters + string.digits,
        "0123456789ABCDEF",
        string.ascii_lowercase,
    ]
    secrets = [
        "".join(rng.choices(alphabet, k=rng.randrange(24, 50)))
        for alphabet in alphabets * 100
    ]
    word_lists = [
        [word.strip(".") for word in generate_words(rng, 6)] for _ in range(150)
    ]
    identifiers = ["_".join(words) for words in word_lists] + [
        "".join(map(str.title, w)) for w in word_lists
    ]
    texts = [
        f"see {token} here" for token in secrets + identifiers + ["1234567890" * 2]
    ]
    redacted = collect_redacted_texts(
        find_secrets(make_documents(spark, texts), randomness)
    )
    assert redacted[:300].count("see [RANDOM] here") >= 295
    assert redacted[300:] == texts[300:]


def test_redacts_text_with_many_spans(spark, randomness):
    spans_df = find_secrets(
        make_documents(spark, ["é token=abc123 " * 30_000]), randomness
    )
    (row,) = records(
        spans_df.select("spans", redact_spans("text", "spans").alias("text"))
    )
    assert [span["start"] for span in row["spans"]] == list(range(2, 450_000, 15))
    assert row["text"] == "é [ASSIGN] " * 30_000
