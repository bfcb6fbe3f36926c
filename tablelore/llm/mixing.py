"""Mix sources to target weights, rounding each document's copy count by pivotal sampling.

A source's target gives all its documents the same fractional copy count. Rounding each one
independently would give an error that grows with the square root of the document count. Instead,
the fractional words of two documents at a time are reallocated until one has none or a whole copy,
with probabilities that preserve both expectations (Deville and Tillé 1998). The undecided document
is paired with the next, and each group's last one moves up a reduction tree. Inclusion
probabilities stay exact, and each source is within one document of its target. Everything here is
Spark SQL.
"""

from collections.abc import Mapping, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelore.cluster import reread
from tablelore.functions.lists import collection_literal, collect_sorted_list, bind_once
from tablelore.functions.text import map_lookup
from tablelore.llm.rows import (
    pack_rows,
    broadcast_if_small,
    deterministic_uniform,
    unpack_rows,
    with_group_index,
    word_count,
)
from tablelore.operators.joins import union_all
from tablelore.operators.ranking import with_row_number, with_running_totals

Weights = Mapping[str, float] | Sequence[float]


def _source_weight(weights: Weights) -> Column:
    if isinstance(weights, Mapping):
        return F.coalesce(map_lookup(F.col("source"), weights, "double"), F.lit(0.0))
    return collection_literal(list(weights), "array<double>")[
        (F.col("source_no") - 1) % len(weights)
    ]


def _compute_source_targets(
    sized_docs: DataFrame, weights: Weights, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's ``target`` by water-filling: ``min(level * weight, cap)``.

    Sources reach their caps in order of cap / weight. Each source gives a candidate level by
    assuming that exactly the preceding sources are capped. No candidate exceeds the true level and
    one equals it, so the maximum is used.
    """
    sources = sized_docs.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    sources = with_row_number(
        sources, [], [F.asc_nulls_last("source")], "source_no"
    ).withColumns(
        {"weight": _source_weight(weights), "cap": F.col("source_size") * max_copies}
    )
    sources = reread(sources)
    total_size, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    saturation_order = [F.col("cap") / F.col("weight"), "source_no"]
    running_totals = with_running_totals(
        sources.filter("weight > 0"), [], saturation_order, ["cap", "weight"]
    )
    remaining_size = share * (total_size or 0) - (F.col("cap_so_far") - F.col("cap"))
    remaining_weight = F.lit(total_weight) - F.col("weight_so_far") + F.col("weight")
    level = (
        running_totals.agg(F.max(remaining_size / remaining_weight)).first()[0] or 0.0
    )
    return sources.withColumn("target", F.least(F.col("weight") * level, "cap"))


def _pivotal_sampling_step(state: Column, rival: Column) -> Column:
    """Reallocate words between the undecided document and the next, rounding one up or down."""
    current = state["undecided"]
    total_words = current["words"] + rival["words"]
    lower = total_words - F.least(rival["size"], total_words)
    upper = F.least(current["size"], total_words)
    current_receives = rival["draw"] * (upper - lower) < current["words"] - lower
    pair = F.when(current_receives, F.array(current, rival)).otherwise(
        F.array(rival, current)
    )

    def build_next_state(recipient: Column, donor: Column) -> Column:
        round_up_state = _sampling_state(
            donor.withField("words", total_words - recipient["size"]),
            F.array_append(state["rounded_up"], recipient["row_no"]),
        )
        round_down_state = _sampling_state(
            recipient.withField("words", total_words), state["rounded_up"]
        )
        return F.when(total_words >= recipient["size"], round_up_state).otherwise(
            round_down_state
        )

    return bind_once(pair, lambda ordered: build_next_state(ordered[0], ordered[1]))


def _sampling_state(undecided: Column, rounded_up: Column) -> Column:
    return F.struct(undecided.alias("undecided"), rounded_up.alias("rounded_up"))


def _select_rounded_up_rows(
    fractions: DataFrame, max_docs_per_source: int, fan_in: int
) -> DataFrame:
    """Return the ``row_no`` of each document whose fractional ``words`` round up to a whole copy."""
    undecided = with_group_index(fractions, "source_key", ["lot"], "place")
    rounded_up_by_level = []
    for level in count(1):
        draw = deterministic_uniform("lot", "place", F.lit(level)).alias("draw")
        candidate = F.struct("row_no", "lot", "size", "words", draw)
        nodes = undecided.groupBy(
            "source_key", F.expr(f"place div {fan_in}").alias("node")
        ).agg(collect_sorted_list(candidate, ["place"]).alias("entrants"))
        initial_state = _sampling_state(
            F.get("entrants", 0), F.array().cast("array<bigint>")
        )
        final_state = F.aggregate(
            F.slice("entrants", 2, fan_in), initial_state, _pivotal_sampling_step
        ).alias("played")
        nodes = reread(
            nodes.select("source_key", F.col("node").alias("place"), final_state)
        )
        rounded_up_by_level.append(
            nodes.select(F.explode("played.rounded_up").alias("row_no"))
        )
        undecided = nodes.select("source_key", "place", "played.undecided.*")
        if fan_in**level >= max_docs_per_source:
            break
    rounded_up_at_root = undecided.filter(
        deterministic_uniform("lot", F.lit(0)) * F.col("size") < F.col("words")
    )
    return union_all([*rounded_up_by_level, rounded_up_at_root.select("row_no")])


def _with_copies(
    sized_docs: DataFrame,
    weights: Weights,
    share: float,
    max_copies: int,
    seed: int,
    fan_in: int,
) -> DataFrame:
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(weight_values) < 0
        or share < 0
        or max_copies < 1
        or fan_in < 2
    ):
        raise ValueError(
            "Weights and share must not be negative; max_copies >= 1, fan_in >= 2."
        )
    # Wrap the source in a struct to get a null-safe join key.
    key_columns = {
        "source": F.col("row.source"),
        "source_key": F.struct("row.source"),
        "row_no": F.monotonically_increasing_id(),
    }
    sized_docs = reread(sized_docs.withColumns(key_columns))
    sources = _compute_source_targets(sized_docs, weights, share, max_copies)
    max_docs_per_source = sources.agg(F.max("documents")).first()[0] or 0
    targets = broadcast_if_small(sources.select("source_key", "source_size", "target"))
    sampling_rate = F.when(
        F.col("size") > 0, F.col("target") / F.col("source_size")
    ).otherwise(0.0)
    docs_with_rate = sized_docs.join(targets, "source_key").withColumn(
        "rate", sampling_rate
    )
    fractions = docs_with_rate.filter("rate % 1 > 0").select(
        "source_key",
        "row_no",
        "size",
        F.expr("rate % 1 * size").alias("words"),
        F.xxhash64(F.lit(seed), "row.doc_id", "size").alias("lot"),
    )
    rounded_up = _select_rounded_up_rows(
        fractions, max_docs_per_source, fan_in
    ).withColumn("extra", F.lit(1))
    copies = (F.floor("rate") + F.coalesce("extra", F.lit(0))).cast("int")
    return docs_with_rate.join(
        broadcast_if_small(rounded_up), "row_no", "left"
    ).withColumn("copies", copies)


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    size: Column | None = None,
    seed: int = 0,
    fan_in: int = 256,
) -> DataFrame:
    """Add each document's number of ``copies`` in the mix, plus diagnostic columns.

    A budget of ``share`` times the corpus size is split across sources by weight. Each target is
    capped at ``max_copies`` times its source's size, and the excess is redistributed by weight.
    ``weights`` is either a mapping by source name (default 0) or a sequence that is cycled over
    the sources in code point order, nulls last.

    Also adds ``size`` (word count, unless a column is given), ``source_size``, ``target`` and
    ``taken`` (size times copies). A document of size 0 or null gets no copies. Null is treated as
    its own source, and duplicate rows are rounded separately. The same ``seed`` gives the same mix.
    """
    size = (
        word_count("text") if size is None else F.coalesce(size.cast("long"), F.lit(0))
    )
    plan = _with_copies(
        pack_rows(docs, size=size), weights, share, max_copies, seed, fan_in
    )
    plan = plan.withColumn("taken", F.col("copies") * F.col("size"))
    return unpack_rows(plan, "size", "source_size", "target", "taken", "copies")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row, unchanged, repeated by the number of copies that ``plan_mix`` assigns it."""
    sized_docs = pack_rows(docs, size=word_count("text"))
    plan = _with_copies(sized_docs, weights, share, max_copies, seed, fan_in=256)
    return unpack_rows(
        plan.select(F.explode(F.array_repeat("row", "copies")).alias("row"))
    )
