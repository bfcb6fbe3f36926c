"""Assign documents to shards by traversing a weighted hash tree of regions, racks and shards.

At each node, every child gets an exponential draw derived from the document hash and the child's
name, with its weight as the rate. The document goes to the child with the smallest draw. Draws are
independent of siblings, so changing a child's weight only moves documents into or out of that
child's subtree (CRUSH straw buckets, Weil et al. 2006).

The tree may contain unassigned leaves, and a document that reaches one is retried with new draws.
A shard added at an unassigned leaf therefore takes a proportional share from all existing shards,
and no documents move between the existing shards.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from hashlib import blake2b
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelore.functions.text import map_lookup
from tablelore.llm.arrays import mix64
from tablelore.llm.rows import pack_rows, unpack_rows, with_group_index


@dataclass(frozen=True)
class Node:
    """A region, rack or leaf. A leaf has no ``children`` and holds a ``shard`` or is unassigned."""

    name: str
    weight: float
    children: tuple["Node", ...] = ()
    shard: int | None = None

    def takes_rows(self) -> bool:
        """Return whether a shard is reachable from this node through positive weights."""
        has_active_child = any(child.takes_rows() for child in self.children)
        return self.weight > 0 and (self.shard is not None or has_active_child)


def make_branch(name: str, children: Sequence[Node]) -> Node:
    """Create a node with the total weight of its children. Names must be unique within a tree."""
    return Node(name, sum(child.weight for child in children), tuple(children))


def build_shard_tree(
    shards: int,
    regions: int = 4,
    racks: int = 4,
    leaves: int = 4,
    weights: Mapping[int, float] | None = None,
) -> Node:
    """Build a tree with ``racks`` racks per region and ``leaves`` leaves per rack.

    The first ``shards`` leaves are assigned a shard, round-robin across regions and then across
    their racks. Weights default to 1 unless overridden in ``weights``.
    """
    if not 0 < shards <= regions * racks * leaves:
        raise ValueError(
            f"The tree has places for 1 to {regions * racks * leaves} shards."
        )

    def build_leaf(index: int) -> Node:
        weight = (weights or {}).get(index, 1.0)
        return Node(f"place {index}", weight, shard=index if index < shards else None)

    def build_rack(index: int) -> Node:
        leaf_indices = range(index, regions * racks * leaves, regions * racks)
        return make_branch(f"rack {index}", [build_leaf(i) for i in leaf_indices])

    def build_region(index: int) -> Node:
        rack_indices = range(index, regions * racks, regions)
        return make_branch(f"region {index}", [build_rack(i) for i in rack_indices])

    return make_branch("root", [build_region(index) for index in range(regions)])


def _weighted_exponential_draws(node: Node, keys: np.ndarray) -> np.ndarray:
    salt = np.uint64(
        int.from_bytes(blake2b(node.name.encode(), digest_size=8).digest())
    )
    return -np.log(((mix64(keys ^ salt) >> 11) + 1) / 2.0**53) / node.weight


def _route_keys(node: Node, keys: np.ndarray) -> np.ndarray:
    """Return the shard each key is routed to from this node, or -1 for an unassigned leaf."""
    shards = np.full(len(keys), -1 if node.shard is None else node.shard, np.int32)
    if children := [child for child in node.children if child.weight > 0]:
        choices = np.argmin(
            [_weighted_exponential_draws(child, keys) for child in children], axis=0
        )
        for child_index in np.unique(choices):
            mask = choices == child_index
            shards[mask] = _route_keys(children[child_index], keys[mask])
    return shards


def shard_for_key(key: Column | str, tree: Node) -> Column:
    """Return a key's shard, determined only by the key and the tree. Null keys also get a shard."""
    if not tree.takes_rows():
        raise ValueError("The tree has no shard with a positive weight.")

    @F.arrow_udf("int")
    def descend_hash_tree(hashes: pa.Array) -> pa.Array:
        keys = hashes.to_numpy().view(np.uint64)
        shards = np.full(len(keys), -1, np.int32)
        for attempt in count():
            if not (unassigned := shards < 0).any():
                return pa.array(shards)
            shards[unassigned] = _route_keys(tree, mix64(keys[unassigned] + attempt))

    return descend_hash_tree(F.xxhash64(key))


def _golden_stride_permutation(indexed_df: DataFrame) -> Column:
    """Permute each shard's row indices with a golden-ratio stride to spread out adjacent rows."""

    def find_stride(size: int) -> int:
        return next(
            step for step in count(round(0.618 * size)) if math.gcd(step, size) == 1
        )

    shard_sizes = indexed_df.groupBy("shard").count().collect()
    params_by_shard = {
        str(shard): [find_stride(size), size] for shard, size in shard_sizes
    }
    params = map_lookup(F.col("shard").cast("string"), params_by_shard, "array<long>")
    return (F.col("place").cast("decimal(19, 0)") * params[0] % params[1]).cast("long")


def assign_shards(docs: DataFrame, tree: Node, seed: int = 0) -> DataFrame:
    """Add a ``shard`` based on ``doc_id`` and a contiguous, zero-based ``slot`` within the shard.

    Slots follow a pseudorandom order determined by ``seed``, so a shard can be read sequentially
    for training. Rows with the same ID, including null, share a shard. Duplicate rows are spread
    far apart within it.
    """
    packed_df = pack_rows(docs, draw=F.xxhash64(F.lit(seed), "doc_id", "text"))
    sharded_df = packed_df.withColumn("shard", shard_for_key("row.doc_id", tree))
    indexed_df = with_group_index(sharded_df, "shard", ["draw"], "place")
    return unpack_rows(
        indexed_df.withColumn("slot", _golden_stride_permutation(indexed_df)),
        "shard",
        "slot",
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write ``assign_shards`` output to a new directory as ``shard=N/part=M``, sorted by slot."""
    parts_df = sharded_df.withColumn("part", F.floor(F.col("slot") / rows_per_file))
    sorted_df = parts_df.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_df.write.partitionBy("shard", "part").parquet(path)
