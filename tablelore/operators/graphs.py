"""Connected components and shortest paths over a table of ``source`` and ``target`` nodes."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelore.cluster import checkpoint_to_shared_dir, reread
from tablelore.operators.joins import TILE_KEY, lookup_join, assign_tiles, union_all

# Rows per side of a tile when joining a high-degree node's incoming and outgoing paths.
_PATH_TILE_ROWS = 4096
_MAX_LOCAL_EDGES = 500_000


def _with_random_priority(node: str, seed: int) -> Column:
    """Build a struct that orders nodes by a pseudorandom priority, reseeded each iteration."""
    return F.struct(
        F.xxhash64(node, F.lit(seed)).alias("priority"), F.col(node).alias("name")
    )


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute the contracted graph's components in memory using hooking and pointer jumping."""
    if not (batches := list(batches)):
        return
    endpoints = [
        batch[endpoint] for endpoint in ("source", "target") for batch in batches
    ]
    nodes = pa.concat_arrays(endpoints).dictionary_encode()
    source, target = nodes.indices.to_numpy().reshape(2, -1)
    root = np.arange(len(nodes.dictionary))
    while (source != target).any():
        np.minimum.at(root, np.maximum(source, target), np.minimum(source, target))
        while (root[root] != root).any():
            root = root[root]
        source, target = root[source], root[target]
    yield pa.record_batch(
        {"node": nodes.dictionary, "component": nodes.dictionary.take(root)}
    )


def _relabel_nodes(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = lookup_join(rows, labels.toDF(column, "_leader"), [column])
    return joined.withColumn(column, F.coalesce("_leader", column)).select(rows.columns)


def connected_components(
    edges: DataFrame, max_local_edges: int = _MAX_LOCAL_EDGES
) -> DataFrame:
    """Label each ``node`` that has an edge to another node with its ``component``.

    A component is identified by one of its members. Uses randomized contraction: every node merges
    into the node with the minimum priority among itself and its neighbours, which removes a
    constant fraction of the nodes per iteration regardless of graph diameter. High-degree nodes
    only go through min aggregations and joins, so no adjacency lists are collected. Once at most
    ``max_local_edges`` edges remain, a single task computes their components.
    """
    label_history = []
    for seed in count():
        edges = reread(edges.filter("source != target").select("source", "target"))
        if edges.count() <= max_local_edges:
            break
        endpoints = [
            _with_random_priority(col, seed).alias(col) for col in ("source", "target")
        ]
        labels = (
            edges.select(
                F.explode(F.array("source", "target")).alias("node"), *endpoints
            )
            .groupBy("node")
            .agg(F.min(F.least("source", "target"))["name"].alias("component"))
        )
        label_history.append(reread(labels))
        edges = _relabel_nodes(
            _relabel_nodes(edges, "source", label_history[-1]),
            "target",
            label_history[-1],
        )
        edges = edges.distinct()
    schema = edges.toDF("node", "component").schema
    components = reread(edges.coalesce(1).mapInArrow(_compute_local_components, schema))
    while label_history:
        components = _relabel_nodes(label_history.pop(), "component", components)
    return components


def with_component(nodes: DataFrame, name: Column, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column to ``nodes``; an isolated node forms its own component."""
    components = connected_components(edges)
    labeled = nodes.withColumn("node", name).join(components, "node", "left")
    labeled = labeled.withColumn("component", F.coalesce("component", "node"))
    return checkpoint_to_shared_dir(labeled.drop("node"))


def shortest_paths(edges: DataFrame, tile_rows: int = _PATH_TILE_ROWS) -> DataFrame:
    """Return ``hops`` and ``next_node`` from each ``source`` to every other reachable ``target``.

    Ties are broken by the smallest ``next_node``. Uses path doubling: each iteration doubles the
    search depth by extending only the longest known paths with all known paths.
    """
    distinct_edges = (
        edges.filter("source != target").select("source", "target").distinct()
    )
    paths = reread(
        distinct_edges.withColumns({"hops": F.lit(1), "next_node": F.col("target")})
    )
    for depth in (2**iteration for iteration in count()):
        path_count, max_hops = paths.agg(F.count("*"), F.max("hops")).first()
        if max_hops != depth:
            return paths
        prefixes = paths.filter(f"hops = {depth}").selectExpr(
            "source", "next_node", "target AS via"
        )
        suffixes = paths.selectExpr(
            "source AS via", "target", f"hops + {depth} AS hops"
        )
        join_keys = ["via"]
        if path_count > tile_rows:
            prefixes, suffixes = assign_tiles(
                prefixes, suffixes, "via", "source", "target", tile_rows
            )
            join_keys += TILE_KEY
        extended = (
            prefixes.join(suffixes, join_keys)
            .filter("source != target")
            .select(paths.columns)
        )
        best_path = F.min(F.struct("hops", "next_node")).alias("best")
        shortest = (
            union_all([paths, extended]).groupBy("source", "target").agg(best_path)
        )
        paths = reread(shortest.select("source", "target", "best.*"))
