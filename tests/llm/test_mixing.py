"""Test mix targets against iterative redistribution, and pivotal rounding for error and bias."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelore.llm.mixing import mix_sources, plan_mix
from tests.llm import plain
from tests.support import make_dataframe, records

SIZED_DOCUMENT_SCHEMA = "doc_id bigint, source string, words bigint"


def group_by_source(plan_df):
    rows_by_source = defaultdict(list)
    for row in records(plan_df):
        rows_by_source[row["source"]].append(row)
    return rows_by_source


@pytest.mark.parametrize(
    "weights, share, fan_in",
    [((5, 2, 1), 1.0, 8), ({"a": 1, "é": 9, "Z": 2}, 0.4, 256), ([1], 9, 256)],
)
def test_each_source_is_within_one_document_of_target(spark, weights, share, fan_in):
    rng = random.Random(1)
    counts = {"": 4, "Z": 300, "a": 1500, "b": 1, "é": 40, "😀": 200, None: 90}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, source, int(rng.lognormvariate(3, 1.5))) for n, source in enumerate(sources)
    ]
    docs = make_dataframe(spark, SIZED_DOCUMENT_SCHEMA, rows + [(7, "Z", 11)] * 900)
    actual = group_by_source(
        plan_mix(docs, weights, share, size=F.col("words"), fan_in=fan_in)
    )
    sizes = {
        source: sum(row["words"] for row in group) for source, group in actual.items()
    }
    if isinstance(weights, dict):
        source_weights = {source: weights.get(source, 0) for source in counts}
    else:
        source_weights = {
            source: weights[n % len(weights)] for n, source in enumerate(counts)
        }
    for source, target in plain.compute_mix_targets(
        sizes, source_weights, share
    ).items():
        group, rate = actual[source], target / sizes[source]
        assert {row["source_size"] for row in group} == {sizes[source]}
        assert group[0]["target"] == pytest.approx(target)
        assert abs(sum(row["taken"] for row in group) - target) < max(
            row["size"] for row in group
        )
        assert {row["copies"] for row in group if row["size"]} <= {
            math.floor(rate),
            math.ceil(rate),
        }


def test_sampling_probability_is_independent_of_document_length(spark):
    rows = [(n, f"s{n // 4}", (1, 3, 20, 90)[n % 4]) for n in range(12_000)]
    docs = make_dataframe(spark, SIZED_DOCUMENT_SCHEMA, rows)
    plan_df = plan_mix(docs, [1], 0.3, size=F.col("words"), fan_in=2)
    sampling_rates = plan_df.groupBy("size").agg(F.avg("copies")).collect()
    assert np.allclose([rate for _, rate in sampling_rates], 0.3, atol=0.03)
    repartitioned_plan_df = plan_mix(
        docs.repartition(5), [1], 0.3, size=F.col("words"), fan_in=2
    )
    assert plan_df.exceptAll(repartitioned_plan_df).isEmpty()


def test_mix_repeats_rows_as_planned(spark):
    rows = [(n, "w " * (n % 7), "ab"[n % 5 == 0]) for n in range(200)]
    docs = make_dataframe(spark, "doc_id bigint, text string, source string", rows)
    plan_df = (
        plan_mix(docs, {"a": 1, "b": 1})
        .filter("copies > 0")
        .select(*docs.columns, "copies")
    )
    counts_df = mix_sources(docs, {"a": 1, "b": 1}).groupBy(docs.columns).count()
    assert sorted(map(tuple, counts_df.collect())) == sorted(
        map(tuple, plan_df.collect())
    )
