"""Derive business names from rules, model replies and existing names in the store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelore.cluster import checkpoint_to_shared_dir
from tablelore.functions import json_text
from tablelore.functions.arithmetic import total
from tablelore.functions.lists import array_or_empty, collect_sorted_list
from tablelore.functions.names import business_context, readable_name
from tablelore.functions.text import LETTERS, ascii_tokens, null_if_empty, stem
from tablelore.operators.cells import COLUMN_KEY, to_store_naming
from tablelore.operators.graphs import with_component
from tablelore.operators.joins import lookup_join
from tablelore.operators.ranking import latest_per_key, top_per_key
from tablelore.operators.runs import REPLY_ORDER
from tablelore.operators.store_objects import get_latest_objects


def _vote_sort_key(votes: Column, choice: Column) -> Column:
    """Return a struct that sorts by ``votes`` descending, breaking ties by ``choice`` ascending."""
    return F.struct((-votes).alias("deficit"), choice.alias("choice"))


def group_columns_by_context(columns: DataFrame) -> DataFrame:
    """Group each table's columns by the business context inferred from their names."""
    return (
        columns.withColumn("context", business_context(F.col("column_name")))
        .filter("context IS NOT NULL")
        .groupBy("table_id", "context")
        .agg(
            F.count("*").cast("int").alias("column_count"),
            collect_sorted_list("column_name", ["ordinal_position"]).alias(
                "column_names"
            ),
        )
    )


def resolve_business_names(columns: DataFrame, replies: DataFrame) -> DataFrame:
    """Name each catalog column from the model's latest naming reply, falling back to the rules.

    The result includes the model's ``reasoning``, if any, and the name's business ``context``.
    """
    join_keys = ["table_id", "column_name"]
    payload = F.col("payload")
    proposals = (
        latest_per_key(replies.filter("step = 'name'"), join_keys, REPLY_ORDER)
        .withColumn("span", json_text.brace_span(F.col("reply_text")))
        .withColumn("payload", json_text.parse_strict_json(F.col("span")))
        .select(
            *join_keys,
            json_text.as_string(json_text.field(payload, "business_name")).alias(
                "proposed"
            ),
            json_text.as_string(json_text.field(payload, "confidence")).alias(
                "confidence"
            ),
            json_text.as_string(json_text.field(payload, "reasoning")).alias(
                "reasoning"
            ),
            json_text.as_string_array(json_text.field(payload, "alternatives")).alias(
                "alternatives"
            ),
            (F.isnotnull("reply_text") & F.isnull("span")).alias("is_prose"),
        )
    )
    default_confidence = F.when(F.col("is_prose"), "low").otherwise("medium")
    return lookup_join(columns, proposals, join_keys).select(
        *COLUMN_KEY,
        "column_name",
        F.coalesce("proposed", readable_name(F.col("column_name"))).alias(
            "business_name"
        ),
        F.coalesce("confidence", default_confidence).alias("confidence"),
        array_or_empty("alternatives").alias("alternatives"),
        F.when(F.isnull("proposed"), "rule").otherwise("model").alias("name_source"),
        "reasoning",
        business_context(F.col("column_name")).alias("context"),
    )


def suggest_from_precedents(
    columns: DataFrame, stored_columns: DataFrame, field: str = "business_name"
) -> DataFrame:
    """Suggest each catalog column's most common ``field`` value for its name stem in other tables.

    The result has ``precedent_count``, the top ``suggestion`` and its ``votes``. To avoid a
    pairwise join, votes are aggregated per name stem and the table's own votes are subtracted.
    A table that voted for m choices can demote at most m candidates, so the top m + 1 suffice.
    """
    choice, votes = F.col("choice"), F.col("votes")
    precedents = get_latest_objects(stored_columns).select(
        stem("column_name").alias("stem"), "parent_table", F.col(field).alias("choice")
    )
    precedents = precedents.filter("stem != '' AND choice != ''").groupBy(
        *precedents.columns
    )
    table_votes = checkpoint_to_shared_dir(
        precedents.agg(F.count("*").alias("votes"))
        .groupBy("stem", "parent_table")
        .agg(
            F.map_from_entries(F.collect_list(F.struct(choice, votes))).alias(
                "own_votes"
            ),
            F.sum(votes).alias("own_count"),
        )
    )
    top_k = (table_votes.agg(F.max(F.size("own_votes"))).first()[0] or 0) + 1
    vote_counts = table_votes.select(
        "stem", F.explode("own_votes").alias("choice", "votes")
    )
    vote_counts = vote_counts.groupBy("stem", "choice").agg(F.sum(votes).alias("votes"))
    candidates = (
        top_per_key(vote_counts, ["stem"], [votes.desc(), choice], top_k, "place")
        .groupBy("stem")
        .agg(F.collect_list(F.struct(choice, votes)).alias("leaders"))
        .join(
            table_votes.groupBy("stem").agg(F.sum("own_count").alias("all_count")),
            "stem",
        )
    )

    def subtract_own_votes(candidate: Column) -> Column:
        own_votes = F.coalesce(
            F.try_element_at("own_votes", candidate["choice"]), F.lit(0)
        )
        return _vote_sort_key(candidate["votes"] - own_votes, candidate["choice"])

    stemmed = to_store_naming(columns).withColumn("stem", stem("column_name"))
    return (
        lookup_join(
            lookup_join(stemmed, table_votes, ["stem", "parent_table"]),
            candidates,
            ["stem"],
        )
        .withColumn("best", F.array_min(F.transform("leaders", subtract_own_votes)))
        .selectExpr(
            *COLUMN_KEY,
            "column_name",
            "coalesce(all_count, 0) - coalesce(own_count, 0) AS precedent_count",
            "if(best.deficit < 0, best.choice, NULL) AS suggestion",
            "coalesce(-best.deficit, 0) AS votes",
        )
    )


def _get_most_common_variant(variants: DataFrame, field: str) -> DataFrame:
    grouped = variants.filter(F.isnotnull(field)).groupBy("name_stem", field)
    most_common = F.min(_vote_sort_key(F.col("votes"), F.col(field)))
    return (
        grouped.agg(F.sum("count").alias("votes"))
        .groupBy("name_stem")
        .agg(
            F.count("*").alias(f"{field}_count"),
            most_common["choice"].alias(f"usual_{field}"),
        )
    )


def find_naming_conflicts(stored_columns: DataFrame) -> DataFrame:
    """Find column name stems with conflicting business names or semantic types in the store."""
    variants = get_latest_objects(stored_columns).select(
        stem("column_name").alias("name_stem"),
        null_if_empty(F.col("business_name")).alias("name"),
        null_if_empty(F.col("semantic_type")).alias("type"),
    )
    variants = checkpoint_to_shared_dir(
        variants.filter("name_stem != ''").groupBy(*variants.columns).count()
    )
    conflicts = (
        _get_most_common_variant(variants, "name")
        .join(_get_most_common_variant(variants, "type"), "name_stem", "full")
        .fillna(0)
        .filter("name_count > 1 OR type_count > 1")
    )
    deviates = F.expr("name != usual_name OR type != usual_type")
    return (
        lookup_join(variants, conflicts, ["name_stem"], "inner")
        .groupBy(*conflicts.columns)
        .agg(
            F.sum("count").alias("column_count"),
            total(F.col("count"), where=deviates).alias("deviating_columns"),
        )
    )


def find_synonym_groups(stored_columns: DataFrame) -> DataFrame:
    """Group column name stems into connected components linked by shared business names.

    Business names are graph nodes too, so a common name adds one edge per stem, not one per pair.
    """
    name_pairs = get_latest_objects(stored_columns).select(
        stem("column_name").alias("name_stem"), stem("business_name").alias("meaning")
    )
    name_pairs = checkpoint_to_shared_dir(
        name_pairs.filter("name_stem != ''").groupBy(*name_pairs.columns).count()
    )
    # The '=' prefix stops a business name from colliding with an identical column name.
    edges = name_pairs.filter("meaning != ''").selectExpr(
        "name_stem AS source", "'=' || meaning AS target"
    )
    stems = name_pairs.groupBy("name_stem").agg(F.sum("count").alias("column_count"))
    members = with_component(stems, F.col("name_stem"), edges)
    canonical = F.min(_vote_sort_key(F.col("column_count"), F.col("name_stem")))[
        "choice"
    ]
    groups = members.groupBy("component").agg(
        canonical.alias("canonical_stem"), F.count("*").alias("group_size")
    )
    return lookup_join(members, groups, ["component"]).drop("component")


def _is_expansion_of(word: Column, abbreviation: Column) -> Column:
    """Check that ``abbreviation`` is a proper subsequence of ``word`` with the same first letter."""

    def consume_letter(remaining: Column, letter: Column) -> Column:
        return F.when(
            remaining.contains(letter),
            F.substr(remaining, F.position(letter, remaining) + 1),
        )

    return (
        (F.length(word) > F.length(abbreviation))
        & word.startswith(F.substring(abbreviation, 1, 1))
        & F.aggregate(F.split(abbreviation, ""), word, consume_letter).isNotNull()
    )


def extract_abbreviations(stored_columns: DataFrame, min_support: int = 3) -> DataFrame:
    """Map each abbreviated column name token to its most frequent expansion in business names."""
    tokens = get_latest_objects(stored_columns).select(
        ascii_tokens("column_name", LETTERS).alias("abbreviation"),
        ascii_tokens("business_name", LETTERS).alias("word"),
    )
    aligned = tokens.filter("size(abbreviation) = size(word)")
    pairs = (
        aligned.select(F.inline(F.arrays_zip(*tokens.columns)))
        .groupBy(*tokens.columns)
        .count()
    )
    word, frequency = F.col("word"), F.col("count")
    expansion = F.when(
        _is_expansion_of(word, F.col("abbreviation")), _vote_sort_key(frequency, word)
    )
    return (
        pairs.groupBy("abbreviation")
        .agg(F.min(expansion).alias("best"), F.sum(frequency).alias("uses"))
        .selectExpr(
            "abbreviation",
            "best.choice AS expansion",
            "-best.deficit AS support",
            "-best.deficit / uses AS share",
        )
        .filter(F.col("support") >= min_support)
    )
