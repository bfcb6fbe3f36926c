"""Detect credentials using regex rules and a character-level randomness score.

One character-level Markov chain is trained on random strings and another on ordinary identifiers.
A long token is flagged as a secret if it is much more likely under the first. Unlike an entropy
threshold, this does not flag ``getUserAccountBalance``. Detection runs entirely in Spark SQL.
"""

import math
from collections import Counter
from dataclasses import dataclass
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelore.functions.lists import bind_once
from tablelore.functions.text import or_empty
from tablelore.llm.rows import (
    bounded_sample,
    with_columns_computed_once,
    pack_rows,
    deterministic_uniform,
    unpack_rows,
)
from tablelore.llm.spans import as_span, sort_and_deduplicate_spans, find_matches

RULE_KINDS = ("assign", "access", "hex")
KINDS = (*RULE_KINDS, "random")

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 6
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = "(?<![0-9a-f])[0-9a-f]{24,}"

_ALPHABET = ascii_letters + digits + "+/_-"
# State 0 is the start of a token, or any character outside the alphabet.
_NUM_STATES = len(_ALPHABET) + 1


def _encode_transitions(token: Column) -> Column:
    """Encode each character's (previous state, current state) transition as one integer."""

    def to_transitions(states: Column) -> Column:
        def encode_transition(state: Column, i: Column) -> Column:
            return F.coalesce(F.get(states, i - 1), F.lit(0)) * _NUM_STATES + state

        return F.transform(states, encode_transition)

    alphabet = F.lit(_ALPHABET)
    return bind_once(
        F.transform(F.split(token, ""), lambda char: F.instr(alphabet, char)),
        to_transitions,
    )


@dataclass(frozen=True)
class RandomnessModel:
    """Per-transition log-likelihood ratios of secrets versus identifiers."""

    log_ratios: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """Return the mean log-likelihood ratio per character of a non-empty token."""
        lookup = F.split(F.lit(" ".join(map(repr, self.log_ratios))), " ").cast(
            "array<double>"
        )
        total = F.aggregate(
            _encode_transitions(token),
            F.lit(0.0),
            lambda acc, transition: acc + lookup[transition],
        )
        return total / F.length(token)


def train_randomness_model(
    samples: DataFrame, smoothing: float = 0.5
) -> RandomnessModel:
    """Fit both Markov chains on ``token`` and ``is_secret``, ignoring nulls and empty tokens.

    With no samples, the chains are identical and the model detects nothing.
    """
    valid_samples = samples.filter("token != '' AND is_secret IS NOT NULL")
    transitions = valid_samples.select(
        "is_secret", F.explode(_encode_transitions(F.col("token"))).alias("step")
    )
    count_rows = transitions.groupBy("is_secret", "step").count().collect()
    transition_counts = Counter()
    outgoing_counts = Counter()
    for is_secret, transition, count in count_rows:
        transition_counts[is_secret, transition] = count
        outgoing_counts[is_secret, transition // _NUM_STATES] += count

    def estimate_probability(is_secret: bool, transition: int) -> float:
        total = (
            outgoing_counts[is_secret, transition // _NUM_STATES]
            + smoothing * _NUM_STATES
        )
        return (transition_counts[is_secret, transition] + smoothing) / total

    ratios = (
        estimate_probability(True, i) / estimate_probability(False, i)
        for i in range(_NUM_STATES**2)
    )
    return RandomnessModel(tuple(round(math.log(ratio), 3) for ratio in ratios))


def generate_training_tokens(docs: DataFrame, max_documents: int = 500) -> DataFrame:
    """Generate synthetic labelled tokens from at most ``max_documents`` unlabelled documents.

    Each three-word phrase yields an identifier in a common naming style, and its digest yields a
    random string in a common encoding.
    """
    sample = bounded_sample(
        docs.select("doc_id", "text"),
        deterministic_uniform("doc_id", "text"),
        max_documents,
    )
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"(?<!\w)[a-z]+(?!\w)"), 0)
    tokenized = with_columns_computed_once(
        sample.repartition("doc_id"), words=words
    ).filter("size(words) >= 3")
    starts = F.sequence(F.lit(1), F.size("words") - 2, F.lit(3))
    trigrams = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, 3), " ")
    )
    phrase = F.col("phrase")

    def join_words(words: Column, separator: str) -> Column:
        return F.replace(words, F.lit(" "), F.lit(separator))

    identifiers = [
        *[join_words(phrase, separator) for separator in ("", "_", "-", "/")],
        *[join_words(F.upper(phrase), separator) for separator in ("", "_")],
        join_words(F.initcap(phrase), ""),
        F.concat(join_words(F.initcap(phrase), ""), F.pmod(F.hash(phrase), F.lit(100))),
        F.concat_ws("_", join_words(phrase, "_"), F.pmod(F.hash(phrase), F.lit(3000))),
    ]
    digest = F.sha2(phrase, 256)
    encoded = F.left(F.base64(F.unhex(digest)), F.lit(32))
    secrets = [
        F.left(digest, F.lit(32)),
        F.upper(F.left(digest, F.lit(32))),
        encoded,
        F.translate(encoded, "+/", "-_"),
        F.upper(F.translate(encoded, "+/", "")),
        F.lower(F.translate(encoded, "+/", "")),
    ]

    def build_example(variants: list[Column], is_secret: bool) -> Column:
        token = F.array(*variants)[F.pmod(F.xxhash64(phrase), F.lit(len(variants)))]
        return F.struct(token.alias("token"), F.lit(is_secret).alias("is_secret"))

    examples = F.array(build_example(identifiers, False), build_example(secrets, True))
    return tokenized.select(F.explode(trigrams).alias("phrase")).select(
        F.inline(examples)
    )


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_length: int = 16,
    min_score: float = 0.7,
) -> DataFrame:
    """Add secret ``spans``, sorted by start and kind; redact them with ``spans.redact_spans``.

    Regex rules match values of 6 or more characters assigned to a password, token or key ('assign',
    covering both name and value), cloud access key ids ('access') and runs of 24 or more hex digits
    ('hex'). The model also flags tokens of at least ``min_length`` characters that contain a letter
    and score at least ``min_score`` ('random'). Null or empty text has no spans.
    """
    text = or_empty("row.text")

    def is_long_value(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match["text"], _ASSIGNMENT_PATTERN, 2))
            >= _MIN_ASSIGNED_LENGTH
        )

    def to_spans(matches: Column, kind: str) -> Column:
        return F.transform(matches, lambda match: as_span(match, kind))

    tokens = find_matches(text, f"(?<![{_ALPHABET}])[{_ALPHABET}]{{{min_length},}}")
    tokens = F.filter(tokens, lambda token: token["text"].rlike("[A-Za-z]"))
    scored_spans = F.transform(
        tokens, lambda token: as_span(token, "random", model.score(token["text"]))
    )
    spans = F.concat(
        to_spans(
            F.filter(find_matches(text, _ASSIGNMENT_PATTERN), is_long_value), "assign"
        ),
        to_spans(find_matches(text, _ACCESS_KEY_PATTERN), "access"),
        to_spans(find_matches(text, _HEX_PATTERN), "hex"),
        F.filter(scored_spans, lambda span: span["score"] >= min_score),
    )
    return unpack_rows(
        with_columns_computed_once(
            pack_rows(docs), spans=sort_and_deduplicate_spans(spans, KINDS)
        ),
        "spans",
    )
