"""Join and union helpers that keep partitions balanced under key skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelore.cluster import checkpoint_to_shared_dir

BROADCAST_BYTES = 64 << 20
ROWS_PER_SALT = 250_000
# Salt only the most frequent keys; any other key has too small a share of the rows to need it.
_MAX_SALTED_KEYS = 10_000

TILE_KEY = ["left_shard", "right_shard"]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with few rows per key.

    Adaptive query execution broadcasts the lookup table if its runtime size allows, and otherwise
    splits skewed partitions. Splitting requires both join sides to come directly from a shuffle.
    An aggregate on the join keys does not, so the rebalance hint adds that shuffle.
    """
    return rows.join(lookup.hint("rebalance"), list(keys), how)


def assign_tiles(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_id: str,
    right_id: str,
    tile_rows: int | Column,
    broadcast_counts: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Partition the rows of each join key present on both sides into tiles of bounded size.

    Returns both sides with the ``TILE_KEY`` columns added. Each pair of left and right rows with
    the same key shares exactly one tile, and a tile has at most about ``tile_rows`` rows per side
    regardless of skew. Both sides are read twice, so checkpoint expensive inputs. Setting
    ``broadcast_counts`` broadcasts the per-key shard counts, which saves a shuffle on each side;
    use it when there are few keys.
    """
    sides = union_all([left.select(key, F.lit(1).alias("is_left")), right.select(key)])
    grid = sides.groupBy(key).agg(
        F.ceil(F.count("is_left") / tile_rows).alias("left_shards"),
        F.ceil(F.count_if(F.isnull("is_left")) / tile_rows).alias("right_shards"),
    )
    grid = grid.filter("left_shards > 0 AND right_shards > 0")

    def assign_shards(
        df: DataFrame, row_id: str, side: str, other_side: str
    ) -> DataFrame:
        shards = {
            f"{side}_shard": F.pmod(F.xxhash64(row_id), F.col(f"{side}_shards")),
            f"{other_side}_shard": F.explode(
                F.sequence(F.lit(0), F.col(f"{other_side}_shards") - 1)
            ),
        }
        rows = (
            df.join(F.broadcast(grid), key)
            if broadcast_counts
            else lookup_join(df, grid, [key], "inner")
        )
        return rows.withColumns(shards).drop("left_shards", "right_shards")

    return assign_shards(left, left_id, "left", "right"), assign_shards(
        right, right_id, "right", "left"
    )


def _fits_broadcast(table: DataFrame, max_bytes: int) -> bool:
    row_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    return (table.agg(F.sum(F.octet_length(row_json))).first()[0] or 0) <= max_bytes


def broadcast_or_salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    broadcast_bytes: int = BROADCAST_BYTES,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Inner join a large DataFrame to a much smaller lookup table by broadcasting or salting.

    The lookup table is checkpointed and measured first. If small enough, it is broadcast to avoid
    shuffling ``rows``. Otherwise each hot key is salted on the ``spread_by`` column in proportion
    to its row count. Unlike a plain join, neither strategy leaves downstream steps partitioned by
    the join key.
    """
    lookup = checkpoint_to_shared_dir(lookup)
    keys = list(keys)
    if _fits_broadcast(lookup, broadcast_bytes):
        return rows.join(F.broadcast(lookup), keys)
    return salted_join(
        rows, lookup, keys, rows.groupBy(*keys).count(), spread_by, rows_per_salt
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    key_counts: DataFrame,
    spread_by: str,
    rows_per_salt: int,
) -> DataFrame:
    """Inner join, salting each hot key on ``spread_by`` in proportion to its ``count``."""
    salt_counts = key_counts.select(
        *keys, F.ceil(F.col("count") / rows_per_salt).alias("_salts")
    )
    hot_keys = checkpoint_to_shared_dir(
        salt_counts.filter("_salts > 1")
        .orderBy(F.desc("_salts"))
        .limit(_MAX_SALTED_KEYS)
    )
    num_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(F.broadcast(hot_keys), keys, "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    rows = add_salt(rows, F.pmod(F.xxhash64(spread_by), num_salts))
    lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return rows.join(lookup, [*keys, "_salt"]).drop("_salt")
