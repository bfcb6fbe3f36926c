"""Remove near-duplicates of earlier lines across the corpus with an exact set similarity join.

Word frequencies are computed first, to sort each line's words rarest first. Lines with identical
word sets are deduplicated, keeping the first. ``prefix_join`` generates earlier candidates for the
remaining lines, and each pair is verified on the full sets of 64-bit word hashes. One match is
enough to remove a line, so more candidates are generated only if its top candidate fails.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelore.cluster import reread
from tablelore.functions.lists import array_or_empty
from tablelore.functions.text import or_empty
from tablelore.llm.arrays import (
    Lists,
    consecutive_ranges,
    run_start_mask,
    split_text_batches,
    chunk_texts,
)
from tablelore.llm.exchange import SECTION_SCHEMA, split_into_sections, tree_sum
from tablelore.llm.jaccard import Threshold
from tablelore.llm.prefix_join import PrefixIndex, summarize_sets
from tablelore.llm.rows import (
    WORD_PATTERN,
    with_columns_computed_once,
    document_key,
    select_keyed_texts,
    pack_rows,
    broadcast_if_small,
    unpack_rows,
)
from tablelore.llm.tokens import shingle_column, hash_words
from tablelore.operators.joins import lookup_join
from tablelore.operators.ranking import first_per_key


def _log_word_frequencies(docs: DataFrame, bits: int) -> np.ndarray:
    """Return log-scaled word counts, bucketed by the leading ``bits`` bits of the word hash.

    Hash collisions overestimate frequencies. This adds candidates but never loses a match,
    since the join only needs a consistent word order across all lines.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bits, np.int64)
        for batch in split_text_batches(batches, 1 << 19):
            np.add.at(
                counts,
                (hash_words(batch["text"]).values >> 64 - bits).view(np.int64),
                1,
            )
        yield split_into_sections(counts)

    partial_counts = (
        select_keyed_texts(docs).select("text").mapInArrow(count_words, SECTION_SCHEMA)
    )
    return (5 * np.log2(1 + tree_sum(partial_counts, 1 << bits, np.int64))).astype(
        np.uint8
    )


def _build_word_sets(lines: pa.Array, log_frequencies: np.ndarray, bits: int) -> Lists:
    """Return each line's distinct word hashes, sorted by ascending frequency."""
    words = hash_words(lines)
    encoded = pa.array(words.values).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy()
    order = np.argsort(vocabulary)
    order = order[
        np.argsort(log_frequencies[vocabulary[order] >> 64 - bits], kind="stable")
    ]
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    sort_keys = np.sort(words.owners() << 32 | rank[encoded.indices.to_numpy()])
    sort_keys, offsets = Lists(sort_keys, words.bounds).keeping(
        run_start_mask(sort_keys)
    )
    return Lists(vocabulary[order][sort_keys & 0xFFFFFFFF], offsets)


def _get_first_occurrences(
    docs: DataFrame, threshold: Threshold, bits: int
) -> DataFrame:
    """Return the first line for each distinct word set, with ``line`` ids in corpus order."""
    log_frequencies = docs.sparkSession.sparkContext.broadcast(
        _log_word_frequencies(docs, bits)
    )

    def summarize_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, 1 << 23):
            doc_lines = pc.split_pattern(batch["text"], "\n")
            lines = doc_lines.flatten()
            line_numbers = consecutive_ranges(0, doc_lines.value_lengths().to_numpy())
            documents = batch["document"].take(line_numbers.owners())
            for chunk in chunk_texts(lines):
                word_sets = _build_word_sets(lines[chunk], log_frequencies.value, bits)
                non_empty = np.flatnonzero(word_sets.sizes())
                word_sets = Lists(
                    word_sets.values,
                    np.append(word_sets.bounds[non_empty], word_sets.bounds[-1]),
                )
                key_columns = {
                    "document": documents[chunk].take(non_empty),
                    "line_no": line_numbers.values[chunk][non_empty].astype(np.int32),
                    "digest": np.add.reduceat(
                        word_sets.values, word_sets.bounds[:-1]
                    ).view(np.int64),
                }
                yield pa.record_batch(
                    key_columns | summarize_sets(word_sets, threshold)
                )

    keyed = select_keyed_texts(docs)
    schema = f"""document {keyed.schema["document"].dataType.simpleString()}, line_no int,
        digest long, size long, prefix array<int>, parity array<long>"""
    dedup_keys = ["digest", F.xxhash64("size", "prefix", "parity")]
    unique_lines = first_per_key(
        keyed.mapInArrow(summarize_lines, schema), dedup_keys, ["document", "line_no"]
    )
    ordered = unique_lines.drop("digest").orderBy("document", "line_no")
    return reread(ordered.withColumn("line", F.monotonically_increasing_id()))


def _verify_candidate_pairs(
    pairs: DataFrame, lines: DataFrame, docs: DataFrame, threshold: Threshold
) -> DataFrame:
    """Return each ``line`` that meets the Jaccard threshold with an ``earlier`` candidate."""
    pairs = pairs.filter("earlier IS NOT NULL")
    line_ids = pairs.select(
        F.explode(F.array("line", "earlier")).alias("line")
    ).distinct()
    locations = lines.select("line", "document", "line_no")
    locations = broadcast_if_small(
        locations.join(broadcast_if_small(line_ids), "line", "semi")
    )
    texts = select_keyed_texts(docs).join(locations, "document", "semi")
    doc_lines = texts.select(
        "document", F.posexplode(F.split("text", "\n")).alias("line_no", "text")
    )
    words = shingle_column("text", width=1).alias("words")
    word_sets = reread(
        doc_lines.join(locations, ["document", "line_no"]).select("line", words)
    )
    joined = lookup_join(
        pairs.join(word_sets, "line"),
        word_sets.toDF("earlier", "others"),
        ["earlier"],
        "inner",
    )
    return reread(
        joined.filter(threshold.holds_for("words", "others")).select("line").distinct()
    )


def drop_similar_lines(
    docs: DataFrame,
    similarity: float = 0.75,
    rarity_bits: int = 21,
    block_bytes: int = 8 << 20,
    neighbours: int = 256,
) -> DataFrame:
    """Remove near-duplicates of earlier lines from each ``text`` and report their line numbers.

    Lines are split on line feeds. A line is removed if the Jaccard similarity of its word set
    (ASCII-lowercased) to an earlier line's is at least ``similarity``, even if that earlier line is
    also removed. Lines are ordered by ``doc_id``, nulls first, then by position in the text.
    Lines without words and null texts are preserved. Rows with the same id and text count as one
    document and get the same result; different texts with the same id are ordered by hash.

    Adds ``removed_lines`` (zero-based). The other parameters affect performance, not the result.
    """
    threshold = Threshold.of(similarity)
    lines = _get_first_occurrences(docs, threshold, rarity_bits)
    index = PrefixIndex(lines, threshold, block_bytes)
    top_candidates = reread(index.nearest_earlier(neighbours))
    matched = _verify_candidate_pairs(top_candidates, lines, docs, threshold)
    unresolved = reread(top_candidates.filter("has_more").join(matched, "line", "anti"))
    if not unresolved.isEmpty():
        fallback_candidates = reread(index.all_earlier(unresolved))
        matched = matched.union(
            _verify_candidate_pairs(fallback_candidates, lines, docs, threshold)
        )

    retained = lines.join(broadcast_if_small(matched), "line", "anti")
    retained = retained.groupBy("document").agg(
        F.collect_list("line_no").alias("staying")
    )
    rows = lookup_join(pack_rows(docs, document=document_key()), retained, ["document"])
    rows = with_columns_computed_once(rows, lines=F.split(or_empty("row.text"), "\n"))
    non_empty = F.array_compact(
        F.transform("lines", lambda line, i: F.when(line.rlike(WORD_PATTERN), i))
    )
    rows = rows.withColumn(
        "removed_lines", F.array_except(non_empty, array_or_empty("staying"))
    )
    output_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed_lines"
    )
    text = F.array_join(F.transform(output_indices, lambda i: F.col("lines")[i]), "\n")
    rows = rows.withColumn("text", F.when(F.isnotnull("row.text"), text))
    return unpack_rows(rows, "text", "removed_lines")
