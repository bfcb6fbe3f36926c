"""Test hash tree sharding: weighted distribution, rebalancing and contiguous slots."""

from collections import Counter, defaultdict
from dataclasses import replace
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tablelore.llm.sharding import (
    assign_shards,
    build_shard_tree,
    shard_for_key,
    write_shards,
)
from tests.support import settings

ROW_COUNT = 80_000


def count_shard_transitions(spark, old_tree, new_tree):
    assignments_df = spark.range(ROW_COUNT).select(
        shard_for_key("id", old_tree), shard_for_key("id", new_tree)
    )
    return Counter(map(tuple, assignments_df.collect()))


@pytest.mark.parametrize("shards", [1, 3, 16, 40, 63])
def test_adding_shard_moves_only_its_share_of_rows(spark, shards):
    transitions = count_shard_transitions(
        spark, build_shard_tree(shards), build_shard_tree(shards + 1)
    )
    moved = {pair: count for pair, count in transitions.items() if pair[0] != pair[1]}
    assert moved.keys() == {(old, shards) for old in range(shards)}
    assert sum(moved.values()) == pytest.approx(ROW_COUNT / (shards + 1), rel=0.1)


def test_shard_sizes_are_proportional_to_weights(spark):
    weights = {0: 3, 5: 0.5, 7: 0}
    tree = build_shard_tree(10, weights=weights)
    transitions = count_shard_transitions(spark, tree, tree)
    for shard in range(10):
        assert transitions[shard, shard] == pytest.approx(
            ROW_COUNT * weights.get(shard, 1) / 10.5, rel=0.06
        )


def test_weight_change_moves_rows_only_within_subtree(spark):
    tree = build_shard_tree(64)
    transitions = count_shard_transitions(
        spark, tree, build_shard_tree(64, weights={1: 1.5, 17: 0.5})
    )
    assert {
        shard % 16 for pair in transitions if pair[0] != pair[1] for shard in pair
    } == {1}
    first, *siblings = tree.children
    reweighted_tree = replace(
        tree, children=(replace(first, weight=2 * first.weight), *siblings)
    )
    moved = [
        pair
        for pair in count_shard_transitions(spark, tree, reweighted_tree)
        if pair[0] != pair[1]
    ]
    assert moved and all(old % 4 != 0 and new % 4 == 0 for old, new in moved)


def test_rejects_over_capacity_or_zero_weight_tree():
    with pytest.raises(ValueError):
        build_shard_tree(65)
    with pytest.raises(ValueError):
        shard_for_key("id", build_shard_tree(1, weights={0: 0}))


def test_slots_are_contiguous_and_deterministic_with_duplicate_rows(spark, tmp_path):
    docs = spark.range(9000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id", "'x' AS text"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sharded_df = assign_shards(docs, build_shard_tree(3))
    slots_by_shard = defaultdict(list)
    for row in sharded_df.collect():
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert sharded_df.exceptAll(
        assign_shards(docs.coalesce(1), build_shard_tree(3))
    ).isEmpty()

    write_shards(sharded_df, str(tmp_path / "out"), rows_per_file=1000)
    written_df = spark.read.parquet(str(tmp_path / "out"))
    assert Counter(written_df.select(sharded_df.columns).collect()) == Counter(
        sharded_df.collect()
    )
    assert [
        row.slot
        for row in written_df.filter(F.expr("shard = 1 AND part = 0")).collect()
    ] == [*range(1000)]


def test_duplicate_documents_get_widely_spaced_slots(spark):
    docs = spark.range(3000).selectExpr("id div 3 AS doc_id", "'x' AS text")
    slots_df = (
        assign_shards(docs, build_shard_tree(2))
        .groupBy("doc_id")
        .agg(F.collect_list("slot"))
    )
    gaps = [
        abs(a - b) for _, slots in slots_df.collect() for a, b in combinations(slots, 2)
    ]
    assert min(gaps) > 300
