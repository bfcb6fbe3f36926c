"""Tests for connected components and shortest paths against a breadth-first search reference."""

import random
from collections import defaultdict

import pytest

from tablelore.operators.graphs import connected_components, shortest_paths
from tests.support import make_dataframe, index_by_key


def make_edges():
    """Build a long chain, a cycle, a hub, a self-loop, duplicate edges and a random subgraph."""
    rng = random.Random(1)
    chain = [(f"chain{n}", f"chain{n + 1}") for n in range(37)]
    cycle = [(f"ring{n}", f"ring{(n + 1) % 5}") for n in range(5)]
    hub = [(f"in{n}", "hub") for n in range(30)] + [
        ("hub", f"out{n}") for n in range(30)
    ]
    random_edges = [
        (f"é{rng.randrange(60)}", f"é{rng.randrange(60)}") for _ in range(90)
    ]
    edges = (
        chain + cycle + cycle + hub + random_edges + [("loop", "loop"), ("", "named")]
    )
    rng.shuffle(edges)
    return edges


def breadth_first_search(edges):
    neighbours, paths = defaultdict(set), {}
    for source, target in edges:
        neighbours[source].add(target)
    for start in list(neighbours):
        frontier = [(node, node) for node in neighbours[start]]
        hops = 1
        while frontier:
            next_frontier = []
            for first_hop, node in sorted(frontier):
                if node != start and (start, node) not in paths:
                    paths[start, node] = (hops, first_hop)
                    next_frontier += [
                        (first_hop, neighbour) for neighbour in neighbours[node]
                    ]
            frontier, hops = next_frontier, hops + 1
    return paths


@pytest.mark.parametrize("final_edges", [0, 40, 10_000])
def test_connected_components(spark, final_edges):
    edges = make_edges()
    edges_df = make_dataframe(spark, "source string, target string", edges)
    components = index_by_key(connected_components(edges_df, final_edges), "node")
    connected_pairs = {
        (a, b)
        for a in components
        for b in components
        if a != b and components[a]["component"] == components[b]["component"]
    }
    assert (
        connected_pairs
        == breadth_first_search(edges + [edge[::-1] for edge in edges]).keys()
    )


def test_plan_size_estimates_do_not_compound_across_iterations(spark):
    chain_df = spark.range(20).selectExpr(
        "string(id) AS source", "string(id + 1) AS target"
    )
    plan = shortest_paths(chain_df)._jdf.queryExecution().optimizedPlan()
    assert plan.stats().sizeInBytes() < 1_000_000


@pytest.mark.parametrize("tile_rows", [8, 100_000])
def test_shortest_paths(spark, tile_rows):
    edges = make_edges()
    paths_df = shortest_paths(
        make_dataframe(spark, "source string, target string", edges), tile_rows
    )
    actual = {
        key: (row["hops"], row["next_node"])
        for key, row in index_by_key(paths_df, "source", "target").items()
    }
    assert actual == breadth_first_search(edges)
