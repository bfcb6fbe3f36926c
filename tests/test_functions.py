"""Boundary and edge case tests for scalar functions."""

import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
import yaml
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablelore.functions import (
    arithmetic,
    grading,
    guidance,
    json_text,
    names,
    text,
    values,
)
from tablelore.functions.yaml_text import (
    MAX_SAFE_DEPTH,
    decode,
    render_description_yaml,
)
from tests.support import make_dataframe, is_strict_json

few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)


def evaluate_function(spark, schema, rows, function):
    df = make_dataframe(spark, schema, rows)
    return [row[0] for row in df.select(function(*map(F.col, df.columns))).collect()]


def assert_cases(spark, schema, cases, function):
    input_rows = [case if isinstance(case, tuple) else (case,) for case in cases]
    assert (
        dict(zip(cases, evaluate_function(spark, schema, input_rows, function)))
        == cases
    )


def test_percentage_rounds_half_up(spark):
    pairs = [
        (part, total)
        for total in (8, 160, 800, 20_000)
        for part in range(min(total, 300))
    ]
    expected = [
        (Decimal(100 * p) / t).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for p, t in pairs
    ]
    cases = dict(zip(pairs, map(float, expected))) | {
        (0, 0): None,
        (10**13, 3 * 10**13): 33.33,
    }
    assert_cases(spark, "part bigint, whole bigint", cases, arithmetic.percentage)


def test_quality_grades(spark):
    cases = {
        (1, 20.0): "good",
        (1, 20.01): "fair",
        (1, 50.0): "fair",
        (1, 50.01): "poor",
    }
    cases |= {(0, 100.0): "analysis_failed", (0, None): "analysis_failed"}
    assert_cases(spark, "filled int, nulls double", cases, grading.data_quality)


def test_business_pattern_thresholds(spark):
    cases = {
        (100, 0.95): "unknown",
        (2, 0.9501): "identifier",
        (20, 0.0999): "categorical",
        (21, 0.05): "unknown",
        (11, 0.1): "unknown",
        (10, 0.1): "status_or_type",
        (0, None): "unknown",
    }
    assert_cases(spark, "different int, ratio double", cases, grading.business_pattern)


def test_recommendation_order(spark):
    recommendations = [
        grading.QUALITY_RECOMMENDATIONS["fair"],
        grading.PATTERN_RECOMMENDATIONS["categorical"],
    ]
    cases = {
        ("fair", "categorical", 80.01): [
            *recommendations,
            grading.COVERAGE_RECOMMENDATION,
        ],
        ("good", "unknown", 80.0): [],
    }
    assert_cases(
        spark,
        "quality string, role string, coverage double",
        cases,
        grading.recommendations,
    )


def test_readable_names(spark):
    cases = {
        "cust_addr": "Customer Address",
        "customerID": "Customer ID",
        "HTTPServer": "Http Server",
        "ZIP_CD": "ZIP Code Code",
        "col1": "Col",
        "123": "123",
        "_id": " ID",
        "ÉTAT_x y": "État X y",
    }
    assert_cases(spark, "name string", cases, names.readable_name)


def test_readable_names_accept_custom_abbreviations(spark):
    cases = {"wt_id": "Weight Id"}
    assert_cases(
        spark,
        "name string",
        cases,
        lambda name: names.readable_name(name, {"wt": "Weight"}),
    )


def test_business_context_returns_first_match(spark):
    cases = {
        "CREW_rate": "crew_operations",
        "estate": "geographic_operations",
        "foo": None,
    }
    assert_cases(spark, "name string", cases, names.business_context)


def test_table_names_split_at_the_first_dot():
    assert names.split_table_name("a.b.c") == ("a", "b.c")
    assert names.split_table_name("c", "home") == ("home", "c")


def test_value_meanings(spark):
    cases = {
        ("db.Branches", "state", "ZH", "Lowlands"): "Lowlands",
        ("branch.t", "state", "ZZ", None): "ZZ Territory",
        ("branch.t", "is_active", "false", None): "Inactive Branch",
        ("branch.t", "time_zone", "-6", None): "Central Time",
        ("branch.t", "time_zone", "-3", None): "GMT-3",
        ("branch.t", "time_zone", "3", None): "GMT+3",
        ("branch.t", "time_zone_id", "1.5", None): "Number 1.5",
        ("branch.t", "width", "7", None): "Branch #7",
        ("db.jobs", "state", "ZH", "Lowlands"): "ZH Value",
        ("db.jobs", "flag", "true", None): "True Value",
        ("db.jobs", "note", "abcdefghijklmnopq", None): "abcdefghijklmno Value",
    }
    assert_cases(
        spark,
        "t string, c string, v string, listed string",
        cases,
        values.business_meaning,
    )


def test_title_case(spark):
    cases = {
        "Crew Size": True,
        "Crew ID": False,
        "On-time Arrival": False,
        "Crew": False,
    }
    assert_cases(spark, "name string", cases, guidance.is_spaced_title_case)


@few_examples
@given(st.lists(st.text("aZ_9 \N{KELVIN SIGN}İé-"), min_size=50, max_size=50))
def test_ascii_tokens_ignore_non_ascii_letters_that_lowercase_to_ascii(spark, texts):
    cases = {
        t: [token.lower() for token in re.findall("[A-Za-z0-9]+", t)] for t in texts
    }
    assert_cases(spark, "text string", cases, text.ascii_tokens)


def test_strict_json_matches_standard_library_on_short_strings(spark):
    tokens = ["", "{", "}", "[", "]", ",", '"a":', '"a"', "1", " ", "NaN"]
    texts = {
        a + b + c + d for a in tokens for b in tokens for c in tokens for d in tokens
    }
    texts |= {
        None,
        "null",
        '{"a":1,"a":2}',
        '[{"a":{"b":1,"b":1}}]',
        '1,"b":2',
        '"\n"',
        "01",
        "\f1",
    }
    assert_cases(
        spark,
        "text string",
        {t: is_strict_json(t) for t in texts},
        json_text.is_strict_json,
    )


def test_regexes_run_in_linear_time_on_long_strings(spark):
    assert_cases(spark, "text string", {"{" * 300_000: None}, json_text.brace_span)
    assert_cases(
        spark,
        "text string",
        {"1" * 300_000 + "x": False},
        lambda t: t.rlike(values.NUMBER),
    )


@few_examples
@given(st.lists(st.text(), min_size=40, max_size=40))
def test_rendered_yaml_round_trips(spark, texts):
    texts += [
        None,
        "",
        "yes",
        "1",
        "a: b #c",
        "\\u0041",
        "\x00\x7f\x85\u2028\ufeff\uffff\r\n",
    ]

    def render_document(value):
        return render_description_yaml(
            {"one": value}, F.array(value), lambda v: {"many": F.array(v, v)}
        )

    bodies = evaluate_function(
        spark, "text string", [(t,) for t in texts], render_document
    )
    for value, body in zip(texts, bodies):
        expected = {
            "DatasetMetadata": {"one": value},
            "Column": [{"many": [value, value]}],
        }
        assert yaml.safe_load(body) == expected


# These documents are intentionally malformed.
@pytest.mark.parametrize(
    "body",
    [
        "a: 2024-13-45",
        "a: !!python/name:os.system",
        "a: 1\n---\nb: 2",
        "[" * 100 * MAX_SAFE_DEPTH,
        "\x00",
    ],
    ids=[
        "impossible date",
        "unsafe tag",
        "two documents",
        "never closed",
        "control character",
    ],
)
def test_invalid_yaml_returns_error_without_raising(body):
    assert decode(body)["fault"].startswith("invalid YAML")


@pytest.mark.parametrize(
    "nest", ["[" * 9000 + "]" * 9000, "\n" + "- " * 100_000], ids=["flow", "block"]
)
def test_decode_allows_deep_nesting_under_ignored_key(nest):
    decoded = decode(
        f"other: {nest}\nDatasetMetadata: &d {{tableName: t}}\nColumn: [*d]"
    )
    assert decoded["dataset"]["table_name"] == "t" and len(decoded["entries"]) == 1
