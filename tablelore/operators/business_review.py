"""Business quality rubric for descriptions: three scores from 0 to 10, plus recommendations."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelore.functions import json_text
from tablelore.functions.lists import array_or_empty, array_of_non_null
from tablelore.functions.text import or_empty, split_on_whitespace
from tablelore.operators.descriptions import with_technical_checks
from tablelore.vocabulary import GENERAL_TYPE, SEMANTIC_TYPES

PASSING_SCORE = 7.5
MIN_EXPLANATION_WORDS = 8
TARGET_QUESTION_COUNT = 3
TARGET_DOMAIN_TERM_COUNT = 5
TARGET_AREA_COUNT = 3

# Word prefixes that identify domain terms, statements of purpose and stakeholders.
DOMAIN_TERMS = """
    booking branch claim cost crew customer depot estimate invoice job labor load market mile move
    pack quote revenue route service shipment storage truck""".split()
PURPOSE_WORDS = ("use", "so ", "can ", "enable", "support", "help", "drive", "allow")
STAKEHOLDER_WORDS = {
    "operations managers": (
        "operation",
        "dispatch",
        "planner",
        "depot lead",
        "efficien",
    ),
    "finance teams": ("financ", "controller", "revenue", "margin", "ledger", "profit"),
    "executives": ("executive", "director", "strateg", "market", "growth"),
}

# Each metric ranges from 0 to 1 and has a weight within its score and a recommendation if low.
RUBRIC = {
    "domain_expertise": {
        "explained": (0.5, "Explain every column in a full sentence"),
        "trade_words": (0.25, "Use the terms of the trade"),
        "named": (
            0.25,
            "Give every column a business name that differs from its technical one",
        ),
    },
    "stakeholder_value": {
        "purposeful": (0.5, "Say for every column which decision it serves"),
        "summarized": (
            0.25,
            "Say in the table's description what the table is used for",
        ),
        "addressed": (
            0.25,
            "Speak to operations managers, finance teams and executives alike",
        ),
    },
    "analytics_support": {
        "questions": (
            0.3,
            "List at least three different questions that the table answers",
        ),
        "typed": (0.2, "Use the standard semantic types"),
        "sampled": (0.2, "Give sample values that can be filtered on"),
        "guided": (0.15, "Give query guidance for every column"),
        "areas": (0.15, "Point out the columns that serve other areas of analysis"),
    },
}
_WEAK_SCORE_THRESHOLD = 0.7

# The output columns that a review adds for downstream consumers.
REVIEW_COLUMNS = (
    "technical_status",
    *RUBRIC,
    "overall_quality_score",
    "stakeholders",
    "analysis_areas",
    "validation_status",
    "recommendations",
    "next_action",
)


def _word_prefix_pattern(prefixes: Iterable[str]) -> str:
    return rf"(?i)\b({'|'.join(prefixes)})"


def _fraction_of_entries(condition: Callable[[Column], Column]) -> Column:
    return F.try_divide(F.size(F.filter("entries", condition)), F.size("entries"))


def _distinct_count_score(items: Column | str, target_count: int) -> Column:
    return F.least(
        F.size(F.array_distinct(array_or_empty(items))) / target_count, F.lit(1.0)
    )


def _is_explanatory(text: Column) -> Column:
    return F.size(split_on_whitespace(or_empty(text))) >= MIN_EXPLANATION_WORDS


def _states_purpose(text: Column) -> Column:
    return _is_explanatory(text) & text.rlike(_word_prefix_pattern(PURPOSE_WORDS))


def _rubric_metrics() -> dict[str, Column]:
    questions = json_text.as_string_array(
        json_text.parse_strict_json(F.col("dataset.answerable_questions"))
    )
    domain_terms = F.regexp_extract_all(
        F.lower("prose"), F.lit(_word_prefix_pattern(DOMAIN_TERMS))
    )
    known_types = [*SEMANTIC_TYPES, GENERAL_TYPE]
    metrics = {
        "explained": _fraction_of_entries(lambda e: _is_explanatory(e["description"])),
        "trade_words": _distinct_count_score(domain_terms, TARGET_DOMAIN_TERM_COUNT),
        "named": _fraction_of_entries(
            lambda e: ~e["business_name"].isin("", e["column_name"])
        ),
        "purposeful": _fraction_of_entries(lambda e: _states_purpose(e["description"])),
        "summarized": _states_purpose(F.col("dataset.description")).cast("double"),
        "addressed": _distinct_count_score("stakeholders", len(STAKEHOLDER_WORDS)),
        "questions": _distinct_count_score(questions, TARGET_QUESTION_COUNT),
        "typed": _fraction_of_entries(lambda e: e["semantic_type"].isin(known_types)),
        "sampled": _fraction_of_entries(lambda e: F.size(e["sample_values"]) > 0),
        "guided": _fraction_of_entries(lambda e: e["sql_usage_pattern"] != ""),
        "areas": _distinct_count_score("analysis_areas", TARGET_AREA_COUNT),
    }
    return {name: F.coalesce(metric, F.lit(0.0)) for name, metric in metrics.items()}


def with_business_review(
    parsed_df: DataFrame, passing_score: float = PASSING_SCORE
) -> DataFrame:
    """Add ``RUBRIC`` scores, a validation status and ``recommendations`` to parsed documents.

    A document is approved if it passes the technical checks and its mean score is at least
    ``passing_score``. If validated against the warehouse, ``actual_data_values`` must not be false.
    """
    combined_text = F.concat_ws(
        " ",
        "dataset.description",
        "dataset.answerable_questions",
        "entries.description",
    )
    stakeholders = [
        F.when(F.col("prose").rlike(_word_prefix_pattern(prefixes)), stakeholder)
        for stakeholder, prefixes in STAKEHOLDER_WORDS.items()
    ]
    areas = F.array_intersect(
        F.lit(list(SEMANTIC_TYPES)), array_or_empty("entries.semantic_type")
    )
    scores = {
        score: F.round(
            sum(F.col(name) * weight for name, (weight, _) in metrics.items()) * 10, 1
        )
        for score, metrics in RUBRIC.items()
    }
    passes_checks = F.col("technical_status") == "APPROVED"
    samples_checked = "actual_data_values" in parsed_df.columns
    has_invalid_samples = (
        F.col("actual_data_values").eqNullSafe(False)
        if samples_checked
        else F.lit(False)
    )
    recommendations = [
        F.when(~passes_checks, "Fix the faults that the technical checks report"),
        F.when(
            has_invalid_samples, "Give only sample values that the column really holds"
        ),
    ] + [
        F.when(
            (F.col("yaml_syntax") == "VALID") & (F.col(name) < _WEAK_SCORE_THRESHOLD),
            message,
        )
        for metrics in RUBRIC.values()
        for name, (_, message) in metrics.items()
    ]
    is_approved = (
        passes_checks
        & ~has_invalid_samples
        & (F.col("overall_quality_score") >= passing_score)
    )
    return (
        with_technical_checks(parsed_df)
        .withColumnRenamed("validation_status", "technical_status")
        .withColumn("prose", combined_text)
        .withColumns(
            {"stakeholders": array_of_non_null(*stakeholders), "analysis_areas": areas}
        )
        .withColumns(_rubric_metrics())
        .withColumns(scores)
        .withColumn(
            "overall_quality_score", F.round(sum(map(F.col, RUBRIC)) / len(RUBRIC), 1)
        )
        .withColumns(
            {
                "validation_status": F.when(is_approved, "APPROVED").otherwise(
                    "REJECTED"
                ),
                "recommendations": array_of_non_null(*recommendations),
                "next_action": F.when(is_approved, "load").otherwise("rework"),
            }
        )
    )
