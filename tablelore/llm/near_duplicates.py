"""Cluster documents with similar word shingle sets, using an exact PartEnum Jaccard join.

Only the clusters are needed, so the join never enumerates all pairs within a cluster:

1. Identical texts are deduplicated into one node, and PartEnum buckets the candidate nodes.
2. Each bucket's most central node is its pivot. Nodes are compared with their pivots, which
   connects a cluster of near duplicates in a linear number of comparisons.
3. Nodes that share a pivot but are still in different components are compared exactly, in tiles,
   unless too few of their shingles occur outside their own component.

There are no false negatives or false positives, barring collisions of 64-bit shingle hashes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelore.cluster import reread
from tablelore.functions.text import or_empty
from tablelore.llm.arrays import Lists, chunk_texts
from tablelore.llm.jaccard import Threshold, intersection_sizes
from tablelore.llm.partenum import BANDS_PER_SET, PartEnum, count_shared_signatures
from tablelore.llm.rows import WORD_PATTERN, pack_rows, broadcast_if_small, unpack_rows
from tablelore.llm.tokens import shingle_column, shingle_sets
from tablelore.operators.graphs import connected_components
from tablelore.operators.joins import TILE_KEY, lookup_join, assign_tiles
from tablelore.operators.ranking import top_per_key

_PIVOTS_PER_NODE = 2
_LEAST_TILE_SHINGLES = 8000
_TILE_SHINGLES = 500_000


def _text_digest() -> Column:
    return F.unhex(F.sha2(or_empty("text"), 256))


def _distinct_texts(docs: DataFrame, scheme: PartEnum, width: int) -> DataFrame:
    """Return one ``node`` per distinct text, with its first ``row``, set ``size`` and ``spares``."""

    @F.arrow_udf("size long, spares array<long>")
    def compute_set_stats(texts: pa.Array) -> pa.Array:
        chunk_stats = []
        for chunk in chunk_texts(texts):
            sets = shingle_sets(texts[chunk], width)
            spare_counts = np.column_stack(
                [
                    scheme.sign(sets, band_offset)[1]
                    for band_offset in range(BANDS_PER_SET)
                ]
            )
            columns = [pa.array(sets.sizes()), pa.array(spare_counts.tolist())]
            chunk_stats.append(pa.StructArray.from_arrays(columns, ["size", "spares"]))
        return pa.concat_arrays(chunk_stats)

    doc_id = F.col("row.doc_id")
    first_row = F.min_by("row", F.struct(doc_id.isNull(), doc_id)).alias("row")
    texts = pack_rows(docs, digest=_text_digest()).groupBy("digest").agg(first_row)
    texts = texts.withColumn("set", compute_set_stats(or_empty("row.text")))
    node_id = F.monotonically_increasing_id().alias("node")
    return reread(texts.select(node_id, "digest", "row", "set.*"))


def _build_neighbourhoods(texts: DataFrame, memberships: DataFrame) -> DataFrame:
    """Pair each ``node`` with the ``pivot`` of each of its buckets. Similar nodes share a pivot.

    A node is pruned from its largest buckets, up to its number of spare signatures. Two similar
    nodes both stay in their smallest shared bucket, and few nodes are grouped by boilerplate alone.
    """
    bands = texts.select("node", "size", F.posexplode("spares").alias("step", "spare"))
    bands = bands.withColumn("holder", BANDS_PER_SET * F.col("node") + F.col("step"))
    peer_counts = memberships.groupBy("bucket").agg((F.count("*") - 1).alias("others"))
    holder_window = Window.partitionBy("holder")
    window_columns = {
        "so_far": F.sum("signatures").over(
            holder_window.orderBy(F.desc("others"), "bucket")
        ),
        "centrality": F.sum(F.col("signatures") * F.col("others")).over(holder_window)
        / F.col("size"),
    }
    members = (
        lookup_join(memberships, peer_counts, ["bucket"], "inner")
        .join(bands, "holder")
        .withColumns(window_columns)
    )
    members = members.filter("so_far > spare").select(
        "bucket", "node", "signatures", "centrality"
    )
    members = reread(members)
    pivots = members.groupBy("bucket").agg(
        F.max(F.struct("centrality", "node"))["node"].alias("pivot"),
        F.count("*").alias("members"),
    )
    members_with_pivot = lookup_join(
        members, pivots.filter("members > 1"), ["bucket"], "inner"
    )
    return reread(
        members_with_pivot.groupBy("pivot", "node").agg(
            F.sum("signatures").alias("signatures")
        )
    )


def _candidate_shingle_sets(
    texts: DataFrame, nodes: DataFrame, width: int
) -> DataFrame:
    """Compute ``shingles`` for the nodes that have a candidate match."""
    candidates = texts.join(
        broadcast_if_small(nodes.select("node").distinct()), "node", "semi"
    )
    shingles = shingle_column("row.text", width).alias("shingles")
    return reread(candidates.select("node", "size", shingles))


def _links_to_pivots(
    neighbours: DataFrame, sets: DataFrame, threshold: Threshold
) -> DataFrame:
    pivot_order = [F.desc("signatures"), "pivot"]
    non_pivots = neighbours.filter("node != pivot")
    pairs = top_per_key(
        non_pivots, ["node"], pivot_order, _PIVOTS_PER_NODE, "rank"
    ).join(sets, "node")
    pivot_sets = sets.selectExpr("node AS pivot", "shingles AS pivot_shingles")
    pairs = lookup_join(pairs, pivot_sets, ["pivot"], "inner")
    similar_pairs = pairs.filter(threshold.holds_for("shingles", "pivot_shingles"))
    return similar_pairs.selectExpr("node AS source", "pivot AS target")


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _filter_cross_component_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key occurs in more than one component."""
    key_flags = df.groupBy(key).agg(
        (F.min("component") < F.max("component")).alias("spans")
    )
    return lookup_join(df, key_flags.filter("spans"), [key], "semi")


def _tile_links(probes: pa.Table, members: pa.Table, threshold: Threshold) -> pa.Table:
    """Return the component pairs linked by a similar probe and member within one tile."""
    links = set()
    if len(probes) and len(members):
        sizes = members["size"].to_numpy()
        components = members["component"].to_numpy()
        sets = [
            Lists.of(side["shingles"].combine_chunks()) for side in (probes, members)
        ]
        for probe, overlaps in zip(
            probes.select(["component", "size"]).to_pylist(), intersection_sizes(*sets)
        ):
            if len(
                similar := components[threshold.is_met(overlaps, sizes, probe["size"])]
            ):
                first, *rest = np.union1d(similar, [probe["component"]]).tolist()
                links.update((first, other) for other in rest)
    source, target = np.array(sorted(links), np.int64).reshape(-1, 2).T
    return pa.table({"source": source, "target": target})


def _find_cross_component_candidates(
    neighbours: DataFrame, sets: DataFrame, threshold: Threshold, tile_shingles: int
) -> DataFrame:
    """Return the neighbours that share enough shingles with other components to link to one.

    Each row includes its neighbourhood's ``tiling`` and largest component (``host``).
    """
    cross_component_neighbours = reread(
        _filter_cross_component_keys(neighbours, "pivot")
    )
    nodes = sets.join(
        broadcast_if_small(
            cross_component_neighbours.select("node", "component").distinct()
        ),
        "node",
    )
    node_shingles = nodes.select(
        "node", "component", "size", F.explode("shingles").alias("shingle")
    )
    overlap_counts = (
        _filter_cross_component_keys(node_shingles, "shingle")
        .groupBy("node", "size")
        .count()
    )
    overlap_counts = overlap_counts.filter(
        threshold.is_met(F.col("count"), F.col("size"), F.col("count"))
    )
    members = reread(cross_component_neighbours.join(overlap_counts, "node"))
    component_stats = members.groupBy("pivot", "component").agg(
        F.count("*").alias("members"),
        F.min("size").alias("least"),
        F.max("size").alias("most"),
    )
    neighbourhood_stats = component_stats.groupBy("pivot").agg(
        F.max(F.struct("members", "component"))["component"].alias("host"),
        F.min("least").alias("least"),
        F.struct("pivot", F.ceil(tile_shingles / F.max("most")).alias("rows")).alias(
            "tiling"
        ),
    )
    members = lookup_join(members, neighbourhood_stats, ["pivot"], "inner")
    members = members.filter(
        threshold.is_met(F.col("count"), F.col("size"), F.col("least"))
    )
    return reread(members.select("tiling", "node", "component", "host"))


def _drop_nested_neighbourhoods(members: DataFrame) -> DataFrame:
    """Drop a neighbourhood if all its members have the same other neighbourhood as their largest."""
    members_with_count = lookup_join(
        members, members.groupBy("tiling").count(), ["tiling"], "inner"
    )
    largest = F.max(F.struct("count", "tiling")).over(Window.partitionBy("node"))[
        "tiling"
    ]
    is_needed = F.expr("min(home) != max(home) OR min(home) = tiling.pivot").alias(
        "is_needed"
    )
    tiling_flags = (
        members_with_count.withColumn("home", largest["pivot"])
        .groupBy("tiling")
        .agg(is_needed)
    )
    return reread(
        lookup_join(members, tiling_flags.filter("is_needed"), ["tiling"], "semi")
    )


def _find_cross_component_links(
    candidates: DataFrame, sets: DataFrame, threshold: Threshold
) -> DataFrame:
    """Find links between the candidates' components.

    Every such link has a node outside the ``host`` component, so only those nodes are probed.
    """
    members = _drop_nested_neighbourhoods(candidates)
    probes = members.filter("component != host")
    columns = ["tiling", *TILE_KEY, "component", "size", "shingles"]
    left, right = (
        side.join(sets, "node")
        .select(columns)
        .toDF(*columns)
        .groupBy("tiling", *TILE_KEY)
        for side in assign_tiles(
            probes, members, "tiling", "node", "node", F.col("tiling.rows")
        )
    )

    def compare_tile(probes: pa.Table, members: pa.Table) -> pa.Table:
        return _tile_links(probes, members, threshold)

    return left.cogroup(right).applyInArrow(compare_tile, "source long, target long")


def _cluster_texts(
    docs: DataFrame, similarity: float, width: int, tile_shingles: int
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct texts, and each linked ``node`` with its cluster's ``first`` document."""
    threshold = Threshold.of(similarity)
    scheme = PartEnum(threshold)
    texts = _distinct_texts(docs, scheme, width)
    total_shingles = texts.agg(F.sum("size")).first()[0] or 0
    # Keep each tile well below the average partition size.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile_shingles = min(
        tile_shingles, max(total_shingles // (4 * num_partitions), _LEAST_TILE_SHINGLES)
    )
    nodes = texts.select("node", or_empty("row.text").alias("text"))
    neighbours = _build_neighbourhoods(
        texts, reread(count_shared_signatures(nodes, total_shingles, scheme, width))
    )
    sets = _candidate_shingle_sets(texts, neighbours, width)
    components = connected_components(_links_to_pivots(neighbours, sets, threshold))
    neighbours = _with_component(neighbours, components)
    candidates = _find_cross_component_candidates(
        neighbours, sets, threshold, tile_shingles
    )
    if not candidates.isEmpty():
        cross_component_links = _find_cross_component_links(candidates, sets, threshold)
        components = connected_components(
            cross_component_links.union(components.select("node", "component"))
        )
    linked_nodes = components.join(texts.select("node", "row.doc_id", "digest"), "node")
    sort_key = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "digest", "node")
    representatives = linked_nodes.groupBy("component").agg(
        F.min(sort_key).alias("first")
    )
    return texts, lookup_join(components, representatives, ["component"], "inner")


def near_duplicate_groups(
    docs: DataFrame,
    similarity: float = 0.75,
    width: int = 5,
    tile_shingles: int = _TILE_SHINGLES,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the connected component.

    A document's shingles are its distinct n-grams of ``width`` words, with A-Z lowercased; a shorter
    text is one shingle. Documents are linked if their Jaccard similarity is at least ``similarity``.
    Null texts and texts without words are never linked. A group's id is null only if all its ids
    are, and rows that share an id are each grouped by their own text.
    """
    texts, linked_nodes = _cluster_texts(
        docs.select("doc_id", "text"), similarity, width, tile_shingles
    )
    groups = texts.join(linked_nodes, "node", "left").select(
        "digest",
        F.col("size").alias("n_shingles"),
        F.coalesce("first.doc_id", "row.doc_id").alias("first_id"),
    )
    joined = lookup_join(
        pack_rows(docs, digest=_text_digest()), groups, ["digest"], "inner"
    )
    component_id = F.when(F.col("n_shingles") > 0, F.col("first_id")).otherwise(
        F.col("row.doc_id")
    )
    return unpack_rows(
        joined.withColumn("component_id", component_id), "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: float = 0.75, width: int = 5
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each of the ``near_duplicate_groups``.

    Rows without words belong to no group and are always kept.
    """
    has_words = or_empty("text").rlike(WORD_PATTERN)
    texts, linked_nodes = _cluster_texts(
        docs.filter(has_words), similarity, width, _TILE_SHINGLES
    )
    duplicates = broadcast_if_small(
        linked_nodes.filter("node != first.node").select("node")
    )
    return unpack_rows(texts.join(duplicates, "node", "anti")).union(
        docs.filter(~has_words)
    )
