"""Exact nearest-neighbour search by cosine similarity of token counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelore.cluster import checkpoint_to_shared_dir
from tablelore.functions.lists import bind_once
from tablelore.functions.similarity import token_cosines
from tablelore.functions.text import WORD_CHARACTERS, ascii_tokens
from tablelore.operators import nearest
from tablelore.operators.joins import lookup_join
from tablelore.operators.nearest import SIMILARITY_TOLERANCE


def _count_tokens(hashes: Column) -> Column:
    """Run-length encode sorted hashes into an array of (``token``, ``count``) structs."""

    def encode_runs(run_ends: Column) -> Column:
        def encode_run(end: Column, i: Column) -> Column:
            count = end - F.coalesce(F.get(run_ends, i - 1), F.lit(0))
            return F.struct(hashes[end - 1].alias("token"), count.alias("count"))

        return F.transform(run_ends, encode_run)

    positions = F.sequence(F.lit(1), F.size(hashes))
    return bind_once(
        F.filter(positions, lambda i: ~hashes[i - 1].eqNullSafe(F.get(hashes, i))),
        encode_runs,
    )


def prepare_token_vectors(
    df: DataFrame, id_col: str, role: str, text: Column
) -> DataFrame:
    """Build token counts for a search's 'query' or 'member' side, dropping rows with no tokens."""
    hashes = F.transform(
        ascii_tokens(text, WORD_CHARACTERS), lambda token: F.xxhash64(token)
    )
    token_counts = bind_once(F.sort_array(hashes), _count_tokens)
    return df.filter(text.rlike(f"[{WORD_CHARACTERS}]")).select(
        F.col(id_col).cast("bigint").alias(f"{role}_id"), token_counts.alias("features")
    )


def _select_prefix_tokens(
    df: DataFrame, id_col: str, doc_freqs: DataFrame, threshold: float
) -> DataFrame:
    """Select each text's tokens, rarest first, while ``reach`` exceeds the threshold.

    ``reach`` is the suffix norm of the text's unit vector, from that token to the most frequent.
    """
    token_counts = df.select(id_col, F.inline("features"))
    text_window = Window.partitionBy(id_col)
    suffix_window = text_window.orderBy(F.desc_nulls_last("holders"), "token")
    sum_squares = F.sum(F.pow("count", 2))
    return (
        lookup_join(token_counts, doc_freqs, ["token"])
        .withColumn(
            "reach",
            F.sqrt(sum_squares.over(suffix_window) / sum_squares.over(text_window)),
        )
        .filter(
            (F.col("reach") > threshold - SIMILARITY_TOLERANCE) & F.isnotnull("holders")
        )
        .select(id_col, F.col("token").alias("cell"), "reach")
    )


def _assign_token_cells(
    queries: DataFrame, members: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Assign queries and members to cells so that every pair above the threshold shares a cell.

    Uses prefix filtering: the cosine similarity of two texts is at most the product of their suffix
    norms at their rarest shared token. Each cell is a token, and a member is assigned to it only if
    its suffix norm times the cell's largest query suffix norm exceeds the threshold. Frequent
    tokens sort last and rarely form a cell.
    """
    doc_freqs = members.select(F.inline("features")).groupBy("token")
    doc_freqs = checkpoint_to_shared_dir(doc_freqs.agg(F.count("*").alias("holders")))
    query_cells = _select_prefix_tokens(queries, "query_id", doc_freqs, threshold)
    query_cells = checkpoint_to_shared_dir(query_cells.join(queries, "query_id"))
    max_query_norms = query_cells.groupBy("cell").agg(F.max("reach").alias("farthest"))
    member_cells = lookup_join(
        _select_prefix_tokens(members, "member_id", doc_freqs, threshold),
        max_query_norms,
        ["cell"],
    )
    member_cells = member_cells.filter(
        F.col("reach") * F.col("farthest") > threshold - SIMILARITY_TOLERANCE
    )
    return query_cells, checkpoint_to_shared_dir(
        member_cells.select("member_id", "cell").join(members, "member_id")
    )


def find_token_neighbours(
    queries: DataFrame,
    members: DataFrame,
    limit: int,
    threshold: float,
    broadcast_bytes: int = nearest.BROADCAST_BYTES,
) -> DataFrame:
    """Return each query's ``limit`` most similar members above a non-negative ``threshold``."""
    params = nearest.SearchParams(token_cosines, limit, threshold)
    if nearest.fits_broadcast(queries, F.size("features") * 12, broadcast_bytes):
        return nearest.broadcast_search(queries, members, params)
    members = checkpoint_to_shared_dir(nearest.drop_excess_duplicates(members, limit))

    def find_matches(distinct_queries: DataFrame) -> DataFrame:
        return nearest.search_cells(
            *_assign_token_cells(distinct_queries, members, threshold), params
        )

    return nearest.search_distinct_queries(queries, find_matches)
