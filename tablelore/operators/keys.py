"""Discover primary and foreign keys from the data, and validate declared keys against it."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelore.cluster import checkpoint_to_shared_dir, reread
from tablelore.functions import json_text
from tablelore.functions.arithmetic import total
from tablelore.functions.lists import array_of_non_null
from tablelore.functions.text import quoted, stem
from tablelore.operators.cells import (
    COLUMN_KEY,
    to_store_naming,
    value_counts,
    value_counts_for_columns,
    with_column_stats,
)
from tablelore.operators.graphs import shortest_paths, with_component
from tablelore.operators.joins import lookup_join, union_all
from tablelore.operators.ranking import first_per_key, with_row_number
from tablelore.operators.store_objects import get_latest_objects

_CHILD_KEY = ["child_table_id", "child_position"]
_PARENT_KEY = ["parent_table_id", "parent_position"]
_TARGET_KEY = ["target_id", "target_position"]
# Number of value groups per bitmap chunk.
_GROUPS_PER_CHUNK = 4096


def is_unique() -> Column:
    """Check whether a profiled column is non-empty and all its values are distinct and non-null."""
    return (F.col("total_rows") > 0) & (F.col("distinct_count") == F.col("total_rows"))


def is_preferred_key() -> Column:
    """Check whether a profiled column is the first unique column in its table."""
    position = F.col("ordinal_position")
    return position.eqNullSafe(
        F.min(F.when(is_unique(), position)).over(Window.partitionBy("table_id"))
    )


def find_primary_key_candidates(columns: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the catalog columns that qualify as single-column primary keys."""
    stats = (
        value_counts(rows)
        .groupBy(*COLUMN_KEY)
        .agg(F.count("*").alias("distinct_count"))
    )
    candidates = with_column_stats(columns, rows, stats).filter(is_unique())
    return candidates.withColumn("is_preferred", is_preferred_key())


def _select_non_null_values(
    tables: Mapping[str, DataFrame], qualified_name: str
) -> DataFrame:
    table, _, column = qualified_name.partition(".")
    return (
        tables[table]
        .select(F.col(quoted(column)).alias("value"))
        .filter("value IS NOT NULL")
    )


def check_referential_integrity(
    tables: Mapping[str, DataFrame], foreign_keys: Iterable[tuple[str, str]]
) -> DataFrame:
    """Count the orphans of each (child, parent) foreign key, with both given as 'table.column'."""
    row_count = F.col("count")
    is_orphan = F.isnull("is_known")

    def count_orphans(child: str, parent: str) -> DataFrame:
        parent_values = (
            _select_non_null_values(tables, parent)
            .distinct()
            .withColumn("is_known", F.lit(True))
        )
        child_values = (
            _select_non_null_values(tables, child)
            .groupBy("value")
            .count()
            .join(parent_values, "value", "left")
        )
        return child_values.agg(
            F.lit(child).alias("child_column"),
            F.lit(parent).alias("parent_column"),
            total(row_count).alias("child_rows"),
            F.count("*").alias("child_values"),
            total(row_count, where=is_orphan).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_values"),
        )

    return union_all(
        count_orphans(*foreign_key) for foreign_key in foreign_keys
    ).withColumns(
        {
            "inclusion": 1 - F.try_divide("orphan_values", "child_values"),
            "holds": F.col("orphan_rows") == 0,
        }
    )


def _count_values_by_signature(
    columns: DataFrame, rows: DataFrame, min_values: int
) -> DataFrame:
    """Count each column's values by ``signature``, the set of parent columns containing them.

    Within a database, values with the same parents are equivalent for inclusion checks, so later
    steps work on groups instead of individual values. Each set is identified by a 128-bit hash of
    its members.
    """
    is_non_empty = F.col("cell_value") != ""
    value_key = ["table_schema", "cell_value"]
    counts = value_counts(rows)
    stats = counts.groupBy(*COLUMN_KEY).agg(
        F.count("*").alias("distinct_count"),
        F.count_if(is_non_empty).alias("child_values"),
    )
    candidate_columns = (
        with_column_stats(columns, rows, stats)
        .select(
            *COLUMN_KEY, "table_schema", "child_values", is_unique().alias("is_parent")
        )
        .filter(F.col("is_parent") | (F.col("child_values") >= min_values))
    )
    values = lookup_join(counts, candidate_columns, COLUMN_KEY, "inner")
    hash_parts = [F.bit_xor(F.xxhash64(F.lit(seed), *COLUMN_KEY)) for seed in (0, 1)]
    signatures = values.filter("is_parent").groupBy(*value_key)
    signatures = signatures.agg(
        F.struct(*hash_parts).alias("signature"), F.count("*").alias("holders")
    )
    return (
        lookup_join(values, signatures, value_key, "inner")
        .groupBy(
            *COLUMN_KEY,
            "is_parent",
            "child_values",
            "table_schema",
            "signature",
            "holders",
        )
        .agg(F.count_if(is_non_empty).alias("values"))
    )


def _assign_bitmap_positions(groups: DataFrame, chunk_groups: int) -> DataFrame:
    """Assign each signature a ``chunk`` and ``bit``, by descending parent count per database."""
    signatures = groups.select("table_schema", "holders", "signature").distinct()
    positions = with_row_number(
        signatures, ["table_schema"], [F.desc("holders"), "signature"], "number"
    )
    positions = positions.selectExpr(
        "signature",
        f"number div {chunk_groups} AS chunk",
        f"number % {chunk_groups} AS bit",
    )
    return lookup_join(groups, positions, ["signature"], "inner")


def _count_shared_values(
    candidates: DataFrame, children: DataFrame, parents: DataFrame
) -> DataFrame:
    """Count each candidate pair's shared values by probing the parent bitmap, one row per chunk."""
    bitmaps = (
        parents.groupBy(*_PARENT_KEY, "chunk", F.expr("bit div 64 AS word"))
        .agg(F.expr("bit_or(shiftleft(1L, bit % 64)) AS bits"))
        .groupBy(*_PARENT_KEY, "chunk")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("bitmap")
        )
    )
    child_chunks = children.groupBy(*_CHILD_KEY, "child_values", "chunk").agg(
        F.collect_list(F.struct("bit", "values")).alias("groups")
    )
    is_in_parent = "getbit(coalesce(bitmap[own.bit div 64], 0L), own.bit % 64)"
    shared_count = F.expr(
        f"aggregate(groups, 0L, (so_far, own) -> so_far + own.values * {is_in_parent})"
    )
    return (
        lookup_join(
            lookup_join(candidates, child_chunks, _CHILD_KEY, "inner"),
            bitmaps,
            [*_PARENT_KEY, "chunk"],
            "inner",
        )
        .groupBy(*_CHILD_KEY, *_PARENT_KEY, "child_values")
        .agg(F.sum(shared_count).alias("shared_values"))
    )


def discover_foreign_keys(
    columns: DataFrame,
    rows: DataFrame,
    min_percent: int = 90,
    min_values: int = 5,
    chunk_groups: int = _GROUPS_PER_CHUNK,
) -> DataFrame:
    """Pair each column with the unique columns in its database that contain most of its values.

    Uses prefix filtering: a child is only compared with parents that are large enough and contain
    one of its rarest values. Its remaining values cannot reach ``min_percent`` on their own, so no
    pair is missed, and values common to most keys, such as '1', do not cause a Cartesian product.
    Value groups are compared 64 per row during candidate generation, and one chunk per row when
    counting shared values.
    """
    groups = reread(_count_values_by_signature(columns, rows, min_values))
    groups = reread(_assign_bitmap_positions(groups, chunk_groups))
    parents = groups.filter("is_parent").select(
        *COLUMN_KEY,
        "table_schema",
        "chunk",
        "bit",
        F.col("child_values").alias("parent_values"),
    )
    parents = parents.withColumnsRenamed(dict(zip(COLUMN_KEY, _PARENT_KEY)))
    children = groups.filter(F.col("child_values") >= min_values).filter(
        "holders > int(is_parent)"
    )
    children = children.withColumnsRenamed(dict(zip(COLUMN_KEY, _CHILD_KEY)))
    word_key = ["table_schema", "chunk", "word"]

    def meets_threshold(value_count: Column) -> Column:
        return value_count * 100 >= F.col("child_values") * min_percent

    def pack_bits(df: DataFrame, keys: list[str], output_col: str) -> DataFrame:
        grouped = df.withColumn("word", F.expr("bit div 64")).groupBy(*keys, *word_key)
        return grouped.agg(F.expr("bit_or(shiftleft(1L, bit % 64))").alias(output_col))

    most_common_first = Window.partitionBy(*_CHILD_KEY).orderBy("chunk", "bit")
    rare_groups = children.withColumn("so_far", F.sum("values").over(most_common_first))
    rare_groups = pack_bits(
        rare_groups.filter(meets_threshold(F.col("so_far"))),
        [*_CHILD_KEY, "child_values"],
        "sought",
    )
    candidates = (
        lookup_join(
            rare_groups,
            pack_bits(parents, [*_PARENT_KEY, "parent_values"], "held"),
            word_key,
            "inner",
        )
        .filter(
            F.expr("(sought & held) != 0") & meets_threshold(F.col("parent_values"))
        )
        .filter(F.struct(*_CHILD_KEY) != F.struct(*_PARENT_KEY))
        .select(*_CHILD_KEY, *_PARENT_KEY)
        .distinct()
    )
    pairs = _count_shared_values(candidates, children, parents).filter(
        meets_threshold(F.col("shared_values"))
    )
    return pairs.withColumn("inclusion", F.col("shared_values") / F.col("child_values"))


def suggest_foreign_key_targets(columns: DataFrame, inclusions: DataFrame) -> DataFrame:
    """Return the best parent of each child from ``discover_foreign_keys`` as ``foreign_key_info``.

    Parents with a matching column name rank first, then those with the highest inclusion ratio.
    """
    column_names = to_store_naming(columns)
    parents = column_names.toDF(*_PARENT_KEY, "table", "column")
    child_stem = stem("column_name")
    pairs = (
        inclusions.withColumnsRenamed(dict(zip(_CHILD_KEY, COLUMN_KEY)))
        .join(column_names, COLUMN_KEY)
        .join(parents, _PARENT_KEY)
        .withColumn("names_agree", (child_stem != "") & (child_stem == stem("column")))
    )
    order = [F.desc("names_agree"), F.desc("inclusion"), *_PARENT_KEY]
    fk_info = F.to_json(F.struct("table", "column")).alias("foreign_key_info")
    return first_per_key(pairs, COLUMN_KEY, order).select(
        *COLUMN_KEY, "column_name", fk_info, "inclusion", "names_agree"
    )


def get_declared_keys(stored_columns: DataFrame) -> DataFrame:
    """Return the latest stored columns with the declared ``target_table`` and ``target_column``."""
    fk_info = F.col("link")
    return (
        get_latest_objects(stored_columns)
        .withColumn("link", json_text.parse_strict_json(F.col("foreign_key_info")))
        .select(
            "object_id",
            "parent_table",
            "column_name",
            "is_primary_key",
            json_text.as_string(json_text.field(fk_info, "table")).alias(
                "target_table"
            ),
            json_text.as_string(json_text.field(fk_info, "column")).alias(
                "target_column"
            ),
        )
    )


def _resolve_declared_keys(stored_columns: DataFrame, columns: DataFrame) -> DataFrame:
    source_cols = ["parent_table", "column_name"]
    target_cols = ["target_table", "target_column"]
    column_lookup = first_per_key(to_store_naming(columns), source_cols, COLUMN_KEY)
    key_types = array_of_non_null(
        F.when(F.col("is_primary_key"), "primary"),
        F.when(F.isnotnull("target_table") & F.isnotnull("target_column"), "foreign"),
    )
    declared_keys = lookup_join(
        get_declared_keys(stored_columns).withColumn("claim", F.explode(key_types)),
        column_lookup,
        source_cols,
    )
    return lookup_join(
        declared_keys, column_lookup.toDF(*_TARGET_KEY, *target_cols), target_cols
    ).selectExpr(
        "object_id",
        "claim",
        *COLUMN_KEY,
        *_TARGET_KEY,
        "table_id IS NOT NULL AND (claim = 'primary' OR target_id IS NOT NULL) AS is_resolved",
    )


def check_declared_keys(
    stored_columns: DataFrame, columns: DataFrame, rows: DataFrame
) -> DataFrame:
    """Validate each key declared in the store, returning its verdict and violating row count."""
    declared_keys = checkpoint_to_shared_dir(
        _resolve_declared_keys(stored_columns, columns)
    )
    resolved = declared_keys.filter("is_resolved")
    foreign_keys = resolved.filter("claim = 'foreign'").select(
        *COLUMN_KEY, *_TARGET_KEY
    )
    key_columns = resolved.select(COLUMN_KEY).union(foreign_keys.select(_TARGET_KEY))
    counts = checkpoint_to_shared_dir(value_counts_for_columns(rows, key_columns))
    targets = counts.withColumnsRenamed(dict(zip(COLUMN_KEY, _TARGET_KEY)))
    orphans = (
        lookup_join(counts, foreign_keys, COLUMN_KEY, "inner")
        .join(targets, [*_TARGET_KEY, "cell_value"], "left_anti")
        .selectExpr(*COLUMN_KEY, "frequency AS orphan_rows")
    )
    stats = (
        union_all([counts, orphans])
        .groupBy(*COLUMN_KEY)
        .agg(
            F.count("frequency").alias("distinct_count"),
            F.sum("orphan_rows").alias("orphan_rows"),
        )
    )
    violations = F.expr(
        "if(claim = 'primary', total_rows - distinct_count, orphan_rows)"
    )
    is_resolved = F.col("is_resolved")
    verdict = (
        F.when(~is_resolved, "unresolved")
        .when(violations == 0, "holds")
        .otherwise("broken")
    )
    keys_with_stats = union_all(
        [with_column_stats(resolved, rows, stats), declared_keys.filter(~is_resolved)]
    )
    return keys_with_stats.select(
        "object_id",
        "claim",
        F.when(is_resolved, F.col("total_rows")).alias("total_rows"),
        F.when(is_resolved, violations).alias("violations"),
        verdict.alias("verdict"),
    )


def _build_table_edges(stored_columns: DataFrame) -> DataFrame:
    """Build a table-level edge per declared foreign key, and a self-loop for every other column."""
    return get_declared_keys(stored_columns).selectExpr(
        "parent_table AS source",
        "if(target_table != '', target_table, parent_table) AS target",
    )


def find_join_groups(stored_columns: DataFrame) -> DataFrame:
    """Group all described or referenced tables by connected component in the foreign key graph."""
    edges = checkpoint_to_shared_dir(_build_table_edges(stored_columns).distinct())
    tables = edges.select(
        F.explode(F.array("source", "target")).alias("full_table_name")
    )
    members = with_component(tables.distinct(), F.col("full_table_name"), edges)
    groups = members.groupBy("component").agg(
        F.min("full_table_name").alias("group_name"), F.count("*").alias("group_size")
    )
    return lookup_join(members, groups, ["component"]).drop("component")


def find_join_paths(stored_columns: DataFrame) -> DataFrame:
    """Find the shortest join path from each table to every table reachable through foreign keys."""
    return shortest_paths(_build_table_edges(stored_columns)).toDF(
        "from_table", "to_table", "hops", "next_table"
    )
