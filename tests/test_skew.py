"""Tests that skew-handling operators return correct results and balance work across tasks."""

import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tablelore.operators import cells, joins, ranking, relationships
from tests.support import (
    assert_same_rows,
    make_dataframe,
    records,
    get_operator_row_counts,
    settings,
)

NO_COALESCE = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame of 30,000 rows, half of which have key 0."""
    return spark.range(30_000, numPartitions=8).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 100) AS key"
    )


def get_executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_join_salts_hot_keys_when_lookup_is_too_large_to_broadcast(spark, rows):
    lookup_df = spark.range(90).selectExpr("id AS key", "id * 2 AS double_key")
    with settings(spark, NO_COALESCE | NO_BROADCAST):
        joined_df = joins.broadcast_or_salted_join(
            rows, lookup_df, ["key"], "id", broadcast_bytes=0, rows_per_salt=300
        )
        actual = joined_df.select(
            "id", "key", "double_key", F.spark_partition_id()
        ).collect()
    expected = rows.join(lookup_df, "key").select("id", "key", "double_key").collect()
    assert sorted(row[:3] for row in actual) == sorted(map(tuple, expected))
    assert max(Counter(row[3] for row in actual).values()) < len(actual) / 4


def test_join_broadcasts_small_lookup_table(spark, rows):
    with settings(spark, NO_BROADCAST):
        plan = get_executed_plan(
            joins.broadcast_or_salted_join(
                rows, spark.range(9).toDF("key"), ["key"], "id"
            )
        )
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_lookup_join_enables_aqe_skew_join_against_aggregate(spark, rows):
    small_partition_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, NO_BROADCAST | small_partition_conf):
        counts_df = rows.groupBy("key").count()
        assert "skew=true" in get_executed_plan(
            joins.lookup_join(rows, counts_df, ["key"])
        )
        assert "skew=true" not in get_executed_plan(rows.join(counts_df, "key", "left"))


def test_tiled_join_matches_plain_join_with_bounded_tile_size(rows):
    left_df = rows.filter("id < 400")
    right_df = rows.filter("id < 300").toDF("other", "key")
    tiled_dfs = joins.assign_tiles(
        left_df, right_df, "key", "id", "other", tile_rows=50
    )
    joined_df = (
        tiled_dfs[0].join(tiled_dfs[1], ["key", *joins.TILE_KEY]).select("id", "other")
    )
    assert sorted(joined_df.collect()) == sorted(
        left_df.join(right_df, "key").select("id", "other").collect()
    )
    for df in tiled_dfs:
        assert (
            df.groupBy("key", *joins.TILE_KEY).count().agg(F.max("count")).first()[0]
            < 75
        )


def test_top_per_key_applies_limit_before_shuffle(rows):
    top_df = ranking.top_per_key(rows, ["key"], ["id"], 2, "place")
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)
    assert sorted(row.id for row in top_df.filter("key = 0").collect()) == [0, 2]


def test_row_numbers_are_consecutive_across_range_partitions(spark, rows):
    with settings(spark, NO_COALESCE):
        actual = ranking.with_row_number(
            rows, ["key"], [F.desc("id")], "number"
        ).collect()
    key_counts = Counter()
    for row in sorted(actual, key=lambda row: -row.id):
        key_counts[row.key] += 1
        assert row.number == key_counts[row.key]
    assert len(actual) == 30_000


def test_with_previous_value_handles_bucket_boundaries_and_gaps(spark):
    versions = {
        key: sorted(random.Random(key).sample(range(-60, 60), key))
        for key in (1, 2, 9, 80)
    }
    rows = [
        (key, version, version * 10) for key in versions for version in versions[key]
    ]
    versions_df = make_dataframe(spark, "key int, number int, value int", rows)
    actual = ranking.with_previous_value(
        versions_df, "key", "number", "value", span=8
    ).collect()
    expected = [
        (key, b, b * 10, a * 10) for key in versions for a, b in pairwise(versions[key])
    ]
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_top_per_key_is_exact_for_large_limit(rows):
    top_df = ranking.top_per_key(rows, ["key"], ["id"], 1500, "place").filter("key = 0")
    assert sorted(map(tuple, top_df.collect())) == [
        (2 * n, 0, n + 1) for n in range(1500)
    ]


def test_rank_join_avoids_skew_on_mostly_null_measure(spark, rows):
    measures_df = rows.selectExpr(
        "double(key) AS x_0", "if(id % 100 < 94, NULL, sin(id)) AS x_1"
    )
    with settings(spark, NO_COALESCE | NO_BROADCAST):
        ranked_df = relationships._with_ranks(measures_df, broadcast_bytes=0)
        partition_counts = ranked_df.groupBy(F.spark_partition_id()).count().collect()
        actual = records(
            relationships.compute_correlations(
                measures_df, measures_df.columns, broadcast_bytes=0
            )
        )
    assert sum(row["count"] for row in partition_counts) == 30_000
    assert max(row["count"] for row in partition_counts) < 30_000 / 4
    assert_same_rows(
        actual,
        records(relationships.compute_correlations(measures_df, measures_df.columns)),
    )


def test_filter_existing_values_prunes_cells_before_shuffle(spark, rows):
    warehouse_df = rows.selectExpr(
        "id AS row_id", "1L AS table_id", "array(string(id), 'x') AS cells"
    )
    candidates = [(1, 1, "7"), (1, 1, "x"), (1, 3, "7"), (2, 1, "7"), (1, 1, None)]
    candidates_df = make_dataframe(
        spark, "table_id bigint, ordinal_position int, cell_value string", candidates
    )
    existing_df = cells.filter_existing_values(warehouse_df, candidates_df)
    assert list(map(tuple, existing_df.collect())) == [(1, 1, "7")]
    assert max(get_operator_row_counts(existing_df, "HashAggregate")) < 10
