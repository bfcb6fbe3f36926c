"""Classify document quality by weak supervision, learning rule accuracies from the corpus.

Each rule votes for a document, against it, or abstains. Expectation-maximisation estimates each
rule's accuracy on good and bad documents from the votes alone (Dawid and Skene 1979). Documents
are classified by posterior probability, so one can fail an unreliable rule and still be kept. All
text processing runs in Spark SQL; fitting the model needs only the count of each vote pattern.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelore.cluster import reread
from tablelore.functions.lists import bind_once
from tablelore.functions.text import or_empty
from tablelore.llm.rows import (
    WORD_PATTERN,
    with_columns_computed_once,
    select_keyed_texts,
    pack_rows,
    unpack_rows,
    exclude_documents,
)

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

_PROSE_WORD = r"\p{P}?\p{L}[\p{Ll}\p{Lo}\p{M}'’-]*+[.,;:?!]?[\p{Pe}\p{Pf}\"]?(?!\S)"
# Signals computed as regex match counts.
_COUNT_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_exclamations": "!",
    "n_capitals": r"\p{Lu}",
    "n_marks": r"[\p{P}\p{S}]",
    "n_odd_words": rf"(?<!\S)(?!{_PROSE_WORD})\S++",
    "n_short_words": r"(?<!\S)[\p{Ll}\p{Lo}\p{M}]{1,3}+(?!\S)",
}
SIGNALS = (
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_doubled_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "n_ended_lines",
    *_COUNT_PATTERNS,
)


@dataclass(frozen=True)
class Rule:
    """A rule that votes by comparing a SQL ``measure`` to ``good`` and ``bad`` thresholds."""

    name: str
    measure: str
    good: float
    bad: float

    def vote(self) -> Column:
        """Return 1 at or beyond ``good``, -1 at or beyond ``bad``, and 0 in between or for null."""
        scaled_measure = (F.expr(self.measure) - self.good) / (self.bad - self.good)
        return F.when(scaled_measure <= 0, 1).when(scaled_measure >= 1, -1).otherwise(0)


# Ratios that are noisy in short texts are smoothed with a pseudocount of ten ordinary words.
RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", good=0.03, bad=0.15),
    Rule("exclamations", "try_divide(n_exclamations, n_words)", good=0.05, bad=0.3),
    Rule("capitals", "try_divide(n_capitals, word_chars)", good=0.12, bad=0.35),
    Rule("punctuation", "n_marks / (n_words + 10)", good=0.4, bad=0.55),
    Rule("odd words", "n_odd_words / (n_words + 10)", good=0.2, bad=0.33),
    Rule(
        "few function words",
        "(n_short_words + 4) / (n_words + 10)",
        good=0.14,
        bad=0.05,
    ),
    Rule(
        "word length", "abs(try_divide(word_chars, n_words) - 6.5)", good=3.5, bad=4.5
    ),
    Rule(
        "small vocabulary",
        "try_divide(n_distinct_words, pow(n_words, 0.8))",
        good=1.2,
        bad=0.8,
    ),
    Rule("doubled words", "try_divide(n_doubled_words, n_words)", good=0.1, bad=0.3),
    Rule("repeated passages", "try_divide(n_repeat_words, n_words)", good=0.1, bad=0.3),
    Rule("repeated lines", "try_divide(n_dup_lines, n_lines)", good=0.1, bad=0.5),
    Rule("unfinished lines", "try_divide(n_ended_lines, n_lines)", good=0.6, bad=0.1),
)

# Priors and their weight, expressed as a document pseudocount. They keep the two classes
# separate in a corpus that has few or no bad documents.
_GOOD_SHARE = 0.8
_RIGHT_ON_GOOD = 0.99
_RIGHT_ON_BAD = 0.3
_BELIEF_DOCUMENTS = 10


@dataclass(frozen=True)
class VoteModel:
    """The fraction of good documents, and each rule's accuracy on good and bad documents."""

    good_share: float
    right_on_good: Sequence[float]
    right_on_bad: Sequence[float]

    def prior(self) -> float:
        """Return the prior log odds that a document is good, which apply if all rules abstain."""
        return math.log(self.good_share / (1 - self.good_share))

    def evidence(self) -> list[dict[int, float]]:
        """Return each rule's log-odds weight per vote, or 0 if it is no better than chance."""
        return [
            {
                1: max(math.log(good / (1 - bad)), 0),
                0: 0,
                -1: min(math.log((1 - good) / bad), 0),
            }
            for good, bad in zip(self.right_on_good, self.right_on_bad)
        ]


def _em_step(
    model: VoteModel, pattern_counts: Mapping[tuple[int, ...], int]
) -> VoteModel:
    """Run one EM iteration: weight pattern counts by their posterior, then refit the model."""
    prior = model.prior()
    rule_weights = model.evidence()
    good_counts, bad_counts = {}, {}
    for votes, doc_count in pattern_counts.items():
        log_odds = prior + sum(
            weights[vote] for weights, vote in zip(rule_weights, votes)
        )
        good_counts[votes] = doc_count * (1 + math.tanh(log_odds / 2)) / 2
        bad_counts[votes] = doc_count - good_counts[votes]

    def smooth_rate(successes: float, trials: float, prior_rate: float) -> float:
        return (successes + prior_rate * _BELIEF_DOCUMENTS) / (
            trials + _BELIEF_DOCUMENTS
        )

    def compute_accuracy(
        counts: Mapping, rule_index: int, correct_vote: int, prior_rate: float
    ) -> float:
        successes = sum(
            n for votes, n in counts.items() if votes[rule_index] == correct_vote
        )
        return smooth_rate(
            successes,
            sum(n for votes, n in counts.items() if votes[rule_index]),
            prior_rate,
        )

    rule_indices = range(len(rule_weights))
    return VoteModel(
        smooth_rate(
            sum(good_counts.values()), sum(pattern_counts.values()), _GOOD_SHARE
        ),
        [compute_accuracy(good_counts, i, 1, _RIGHT_ON_GOOD) for i in rule_indices],
        [compute_accuracy(bad_counts, i, -1, _RIGHT_ON_BAD) for i in rule_indices],
    )


def estimate_accuracies(
    pattern_counts: Mapping[tuple[int, ...], int], rules: int, tolerance: float = 1e-6
) -> VoteModel:
    """Fit the model to the document count of each vote pattern, running EM until convergence."""

    def flatten_params(model: VoteModel) -> list[float]:
        return [model.good_share, *model.right_on_good, *model.right_on_bad]

    model = VoteModel(_GOOD_SHARE, [_RIGHT_ON_GOOD] * rules, [_RIGHT_ON_BAD] * rules)
    while True:
        previous, model = model, _em_step(model, pattern_counts)
        if math.dist(flatten_params(previous), flatten_params(model)) < tolerance:
            return model


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at the given sorted start positions."""
    window_size = F.lit(REPEAT_WINDOW)
    increments = F.transform(
        starts, lambda start, i: F.least(start - F.get(starts, i - 1), window_size)
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)


def _repeated_window_starts(windows: Column) -> Column:
    """Return the sorted start positions of duplicate windows. ``windows`` must be sorted."""

    def is_duplicate(window: Column, i: Column) -> Column:
        prev_words = F.get(windows, i - 1)["words"]
        next_words = F.get(windows, i + 1)["words"]
        return (window["words"] == prev_words) | (window["words"] == next_words)

    return F.sort_array(F.filter(windows, is_duplicate)["start"])


def _window_hashes(words: Column) -> Column:
    """Hash the window at each word by repeatedly doubling the width; partial windows are null."""

    def double_window(hashes: Column, width: int) -> Column:
        next_hashes = F.slice(hashes, width + 1, F.size(hashes))
        return F.zip_with(
            hashes, next_hashes, lambda a, b: a.bitwiseXOR(F.shiftleft(b, width))
        )

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    for power in range(REPEAT_WINDOW.bit_length() - 1):
        hashes = bind_once(hashes, partial(double_window, width=2**power))
    return hashes


def _count_repeated_words(words: Column) -> Column:
    """Count words in duplicate windows. A hash check skips the exact comparison for most texts."""
    starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)

    def build_window(start: Column) -> Column:
        window = F.array_join(F.slice(words, start, REPEAT_WINDOW), " ")
        return F.struct(window.alias("words"), start.alias("start"))

    hashes = F.slice(_window_hashes(words), 1, F.size(starts))
    repeated_starts = bind_once(
        F.sort_array(F.transform(starts, build_window)), _repeated_window_starts
    )
    return (
        F.when(F.size(words) <= REPEAT_WINDOW, 0)
        .when(F.size(F.array_distinct(hashes)) == F.size(starts), 0)
        .otherwise(bind_once(repeated_starts, _count_covered_words))
    )


def with_quality_signals(docs: DataFrame) -> DataFrame:
    """Add the count columns listed in ``SIGNALS``; all are 0 for null or empty text.

    Words are split on ASCII whitespace, and lines without words are ignored. ``n_dup_lines`` counts
    duplicates of an earlier line. ``n_repeat_words`` counts words in 8-word windows that occur more
    than once. ``n_odd_words`` counts words not spelled and punctuated like ordinary prose.
    """
    text = or_empty("row.text")
    words = F.col("words")
    lines = F.col("lines")
    tokenized = with_columns_computed_once(
        pack_rows(docs),
        words=F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
        lines=F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
    )

    def has_terminal_punctuation(line: Column) -> Column:
        return F.lit(".!?\"'”。").contains(
            F.right(F.btrim(line, F.lit(" \t\r")), F.lit(1))
        )

    signals = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_doubled_words": F.size(
            F.filter(words, lambda word, i: word == F.get(words, i - 1))
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_ended_lines": F.size(F.filter(lines, has_terminal_punctuation)),
    } | {
        name: F.regexp_count(text, F.lit(pattern))
        for name, pattern in _COUNT_PATTERNS.items()
    }
    counts = {name: signal.cast("long") for name, signal in signals.items()}
    return unpack_rows(tokenized.withColumns(counts), *SIGNALS)


def classify_quality(
    signals: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Classify the output of ``with_quality_signals``, using rule accuracies estimated from it.

    ``base_failed`` flags texts under 20 words or with over 30% repeated words, which are never
    ``kept``. Others are kept if ``quality_probability`` is at least ``threshold``. ``objections``
    lists the rules that voted against. Texts too short to give reliable ratios are excluded from
    the estimate; duplicate rows are each counted.
    """
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    votes_df = pack_rows(
        signals,
        base_failed=(F.col("n_words") < MIN_WORDS) | too_repetitive,
        votes=F.array(*[rule.vote() for rule in rules]),
    )
    votes_df, votes = reread(votes_df), F.col("votes")
    # Collects at most 3 ** len(rules) rows, regardless of corpus size.
    pattern_counts = (
        votes_df.filter(F.col("row.n_words") >= MIN_WORDS)
        .groupBy("votes")
        .count()
        .collect()
    )
    model = estimate_accuracies(
        {tuple(key): n for key, n in sorted(pattern_counts)}, len(rules)
    )
    log_odds = F.lit(model.prior())
    for i, weights in enumerate(model.evidence()):
        log_odds += (
            F.when(votes[i] == 1, weights[1])
            .when(votes[i] == -1, weights[-1])
            .otherwise(0.0)
        )
    failed_rules = [F.when(votes[i] == -1, rule.name) for i, rule in enumerate(rules)]
    probability = 1 / (1 + F.exp(-log_odds))
    output_cols = {
        "kept": ~F.col("base_failed") & (probability >= threshold),
        "quality_probability": probability,
        "objections": F.concat_ws(", ", *failed_rules),
    }
    return unpack_rows(votes_df.withColumns(output_cols), "base_failed", *output_cols)


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return the input rows that ``classify_quality`` marks as ``kept``, unchanged."""
    keyed_texts = select_keyed_texts(docs)
    classified = classify_quality(
        with_quality_signals(keyed_texts).drop("text"), rules, threshold
    )
    return exclude_documents(docs, classified.filter("NOT kept"))
