"""Detect benchmark contamination with sliding-window SimHash and exact shingle verification.

Words are lowercased runs of letters and digits, so matching ignores case, whitespace and
punctuation. Shingles are weighted by their words' byte length, as long words are stronger evidence.

1. Slide a window of each item's length over each text. A window's similarity to an item cannot
   exceed the fraction of its weight that occurs in items of that length, so only regions where
   that fraction is high enough are fingerprinted. A fixed-size filter tracks which shingles may
   occur.
2. Split the fingerprints into blocks. Two fingerprints within the Hamming radius are close in at
   least one block, and the index holds every block value that close to an item's (multi-index
   hashing, Norouzi et al. 2012). An equi-join therefore finds all such pairs.
3. Verify each candidate window and item pair by its weighted Jaccard similarity.
"""

from collections.abc import Iterator, Sequence
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelore.cluster import reread
from tablelore.functions.lists import collection_literal, array_or_empty
from tablelore.functions.text import or_empty
from tablelore.llm.arrays import (
    Lists,
    sizes_to_offsets,
    consecutive_ranges,
    run_start_mask,
    split_text_batches,
)
from tablelore.llm.exchange import aggregate_by_cell
from tablelore.llm.rows import (
    document_key,
    select_keyed_texts,
    pack_rows,
    unpack_rows,
    exclude_documents,
)
from tablelore.llm.tokens import (
    hash_byte_ranges,
    is_word_byte,
    find_runs,
    sliding_window_hashes,
    encode_utf8,
)
from tablelore.operators.joins import lookup_join

_BLOCKS, _BLOCK_BITS = 5, 13
_REGION_ROWS = 256


class _Shingles(NamedTuple):
    """Hashes and weights of consecutive shingles."""

    hashes: np.ndarray
    weights: np.ndarray


def _words(texts: pa.Array) -> tuple[Lists, np.ndarray]:
    """Return each text's word hashes and the prefix sums of the words' byte lengths."""
    encoded = encode_utf8(pc.utf8_lower(texts))
    starts, lengths = find_runs(is_word_byte(encoded.values))
    return hash_byte_ranges(encoded, starts, lengths), sizes_to_offsets(lengths)


def _build_shingles(words: np.ndarray, cum_bytes: np.ndarray, width: int) -> _Shingles:
    weights = cum_bytes[width:] - cum_bytes[:-width]
    return _Shingles(
        sliding_window_hashes(words, width)[: len(weights)].view(np.int64), weights
    )


def _simhash_fingerprints(shingles: _Shingles, span: int) -> np.ndarray:
    """Compute the SimHash of each window of ``span`` shingles by weighted majority vote per bit."""
    bits = np.unpackbits(shingles.hashes.view(np.uint8)).reshape(-1, 64)
    votes = np.zeros((len(bits) + 1, 64), np.int32)
    np.cumsum(
        (2 * bits.view(np.int8) - 1) * shingles.weights[:, None], axis=0, out=votes[1:]
    )
    return np.packbits(votes[span:] > votes[:-span]).view(np.int64)


def _weighted_jaccard_similarities(
    region: _Shingles, item: _Shingles, span: int
) -> np.ndarray:
    """Compute an item's weighted Jaccard similarity to each ``span``-shingle window of a region.

    Shingles form a multiset: if one occurs c times in the item, an occurrence in the region counts
    toward the intersection only in windows that start after its c-th previous occurrence.
    """
    order = np.argsort(region.hashes, kind="stable")
    hashes = region.hashes[order]
    item_hashes = np.sort(item.hashes)
    counts = np.searchsorted(item_hashes, hashes, "right") - np.searchsorted(
        item_hashes, hashes
    )
    previous = np.arange(len(order)) - counts
    is_repeat = (previous >= 0) & (hashes[previous.clip(0)] == hashes)
    first_window = np.maximum(
        np.where(is_repeat, order[previous.clip(0)] + 1, 0), order - span + 1
    )
    deltas = np.zeros(len(order) + 1, np.int64)
    np.add.at(deltas, first_window, region.weights[order])
    deltas[1:] -= region.weights
    cum_weights = sizes_to_offsets(region.weights)
    window_weights = cum_weights[span:] - cum_weights[:-span]
    intersection = np.cumsum(deltas)[: len(window_weights)]
    return intersection / (window_weights + item.weights.sum() - intersection)


def _shingle_benchmark_items(benchmark: DataFrame, width: int) -> DataFrame:
    """Return an ``item`` id, word count, fingerprint and shingles for each item that has words."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, 1 << 20):
            words, cum_bytes = _words(batch["text"])
            non_empty = np.flatnonzero(words.sizes())
            items = []
            for start, end in zip(words.bounds[non_empty], words.bounds[non_empty + 1]):
                length = end - start
                shingle_width = min(width, length)
                shingles = _build_shingles(
                    words.values[start:end], cum_bytes[start : end + 1], shingle_width
                )
                fingerprint = _simhash_fingerprints(shingles, len(shingles.hashes))[0]
                items.append(
                    {
                        "length": length,
                        "item_print": fingerprint,
                        "sought": shingles._asdict(),
                    }
                )
            if items:
                item_ids = batch["item_id"].take(non_empty)
                yield pa.RecordBatch.from_pylist(items).append_column(
                    "item_id", item_ids
                )

    schema = f"""length long, item_print long,
        sought struct<hashes: array<long>, weights: array<long>>,
        item_id {benchmark.schema["item_id"].dataType.simpleString()}"""
    texts = benchmark.select("item_id", or_empty("text").alias("text"))
    items = texts.distinct().mapInArrow(shingle_batches, schema)
    return reread(items.withColumn("item", F.monotonically_increasing_id()))


def _find_candidate_windows(
    hits: np.ndarray,
    cum_weights: np.ndarray,
    offsets: np.ndarray,
    length: int,
    width: int,
    min_hit_ratio: float,
) -> Iterator[tuple[int, int, int, int]]:
    """Find runs of windows with at least ``min_hit_ratio`` of their weight in filter hits.

    Each run is (text index, first window start, last window start, shingles per window).
    ``cum_weights`` holds the prefix sums of the shingle weights, and ``offsets`` delimits each
    text's words. A text shorter than ``length`` is treated as a single window.
    """
    gaps = np.minimum(np.diff(hits, prepend=-1), length - width + 1)
    start = consecutive_ranges(hits - gaps + 1, gaps).values
    text_idx = np.searchsorted(offsets, start, "right") - 1
    end = np.minimum(start + length, offsets[text_idx + 1]) - width + 1
    is_valid = (end > start) & (
        (start + length <= offsets[text_idx + 1]) | (start == offsets[text_idx])
    )
    start = start[is_valid]
    end = end[is_valid]
    text_idx = text_idx[is_valid]
    cum_hit_weights = sizes_to_offsets(cum_weights[hits + 1] - cum_weights[hits])
    hit_weights = (
        cum_hit_weights[np.searchsorted(hits, end)]
        - cum_hit_weights[np.searchsorted(hits, start)]
    )
    is_candidate = (
        hit_weights / (cum_weights[end] - cum_weights[start]) >= min_hit_ratio
    )
    start = start[is_candidate]
    end = end[is_candidate]
    text_idx = text_idx[is_candidate]
    is_run_start = run_start_mask(
        text_idx, start - np.arange(len(start)), (start - offsets[text_idx]) >> 14
    )
    first = start[is_run_start]
    last = start[np.roll(is_run_start, -1)]
    return zip(text_idx[is_run_start], first, last, (end - start)[is_run_start])


def _scan_texts(
    texts: pa.Array,
    masks: np.ndarray,
    lengths: Sequence[int],
    width: int,
    min_hit_ratio: float,
) -> Iterator[tuple[int, dict]]:
    """Yield (text index, region) for each candidate region, including its window fingerprints."""
    words, cum_bytes = _words(texts)
    for shingle_width, item_lengths in groupby(
        lengths, lambda length: min(width, length)
    ):
        shingles = _build_shingles(words.values, cum_bytes, shingle_width)
        cum_weights = sizes_to_offsets(shingles.weights)
        mask = masks[shingles.hashes & len(masks) - 1]
        hits = np.flatnonzero(mask)
        mask = mask[hits]
        for length in item_lengths:
            length_hits = hits[mask >> length % 64 & 1 == 1]
            runs = _find_candidate_windows(
                length_hits,
                cum_weights,
                words.bounds,
                length,
                shingle_width,
                min_hit_ratio,
            )
            for text_idx, first, last, span in runs:
                region = _Shingles(
                    *(column[first : last + span] for column in shingles)
                )
                location = {
                    "length": length,
                    "start": first - words.bounds[text_idx],
                    "span": span,
                }
                fingerprints = _simhash_fingerprints(region, span)
                yield text_idx, location | {
                    "prints": fingerprints,
                    "held": region._asdict(),
                }


def _find_candidate_regions(
    docs: DataFrame, items: DataFrame, width: int, min_hit_ratio: float, bits: int
) -> DataFrame:
    """Return one row per candidate region of a ``document``, with a unique ``region`` id."""
    item_hashes = items.select("length", F.explode("sought.hashes").alias("hash"))
    cells = item_hashes.withColumn("cell", F.col("hash").bitwiseAND((1 << bits) - 1))
    (masks,) = aggregate_by_cell(
        cells, 1 << bits, F.expr("bit_or(shiftleft(1L, int(length % 64)))")
    )
    masks = docs.sparkSession.sparkContext.broadcast(masks)
    # Safe to collect: n distinct lengths require at least n * n / 2 words, so n is small.
    lengths = sorted(row.length for row in items.select("length").distinct().collect())

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, 2 << 20):
            candidates = _scan_texts(
                batch["text"], masks.value, lengths, width, min_hit_ratio
            )
            for chunk in batched(candidates, _REGION_ROWS):
                row_indices, regions = map(list, zip(*chunk))
                documents = batch["document"].take(row_indices)
                yield pa.RecordBatch.from_pylist(regions).append_column(
                    "document", documents
                )

    keyed = select_keyed_texts(docs)
    schema = f"""length long, start long, span long, prints array<long>,
        held struct<hashes: array<long>, weights: array<long>>,
        document {keyed.schema["document"].dataType.simpleString()}"""
    regions = keyed.mapInArrow(scan_batches, schema)
    return reread(regions.withColumn("region", F.monotonically_increasing_id()))


def _explode_fingerprint_blocks(fingerprint: str) -> Column:
    shifted = [
        F.shiftrightunsigned(fingerprint, _BLOCK_BITS * block)
        for block in range(_BLOCKS)
    ]
    values = F.array(*[bits.bitwiseAND((1 << _BLOCK_BITS) - 1) for bits in shifted])
    return F.posexplode(values).alias("block", "value")


def join_within_hamming_radius(
    windows: DataFrame, items: DataFrame, radius: int
) -> DataFrame:
    """Join windows to items of the same ``length`` within a Hamming distance of ``radius``.

    The distance is measured between ``print`` and ``item_print``, and the bound is inclusive.
    A pair is returned once for each block in which the fingerprints are close.
    """
    flip_masks = [
        mask
        for mask in range(1 << _BLOCK_BITS)
        if mask.bit_count() <= radius // _BLOCKS
    ]
    index = items.select("*", _explode_fingerprint_blocks("item_print"))
    index = index.withColumn(
        "flip", F.explode(collection_literal(flip_masks, "array<long>"))
    )
    index = index.withColumn("value", F.col("value").bitwiseXOR(F.col("flip")))
    probes = windows.select("*", _explode_fingerprint_blocks("print"))
    joined = lookup_join(
        probes, index.drop("flip"), ["length", "block", "value"], "inner"
    )
    return joined.filter(
        F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= radius
    )


def _select_best_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Select the most similar candidate window for each region and item pair."""

    def to_shingles(value: pa.StructScalar) -> _Shingles:
        return _Shingles(*(value[name].values.to_numpy() for name in _Shingles._fields))

    for batch in batches:
        best_offsets, best_scores = [], []
        columns = batch.select(["held", "sought", "span", "offsets"]).columns
        for region, item, span, offsets in zip(*columns):
            offsets = np.sort(offsets.values.to_numpy())
            scores = _weighted_jaccard_similarities(
                to_shingles(region), to_shingles(item), span.as_py()
            )[offsets]
            best_offsets.append(offsets[scores.argmax()])
            best_scores.append(scores.max())
        result = batch.select(["document", "item_id"])
        result = result.append_column(
            "start_word", pc.add(batch["start"], pa.array(best_offsets, "int64"))
        )
        yield result.append_column("similarity", pa.array(best_scores, "float64"))


def _find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    similarity: float,
    width: int,
    radius: int,
    bits: int,
) -> DataFrame:
    if not 0 < similarity <= 1:
        raise ValueError("The similarity must be above 0 and at most 1.")
    items = _shingle_benchmark_items(benchmark, width)
    regions = _find_candidate_regions(docs, items, width, similarity, bits)
    windows = regions.select(
        "region", "length", F.posexplode("prints").alias("offset", "print")
    )
    pairs = join_within_hamming_radius(
        windows, items.select("item", "length", "item_print"), radius
    )
    candidates = pairs.groupBy("region", "item").agg(
        F.collect_set("offset").alias("offsets")
    )
    candidates = candidates.join(regions.drop("prints", "length"), "region")
    candidates = lookup_join(
        candidates, items.select("item", "item_id", "sought"), ["item"], "inner"
    )
    template = candidates.selectExpr(
        "document", "item_id", "0L AS start_word", "0D AS similarity"
    )
    scored = candidates.mapInArrow(_select_best_windows, template.schema)
    return scored.filter(F.col("similarity") >= similarity)


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    similarity: float = 0.75,
    width: int = 5,
    radius: int = 19,
    filter_bits: int = 20,
) -> DataFrame:
    """Add a ``contaminated`` flag and ``leaks``: each matched item's id, similarity and word offset.

    ``benchmark`` has ``item_id`` and ``text``. Each item is compared with windows of the same word
    count, or with the whole text if that is shorter. A window matches if the fingerprints differ in
    at most ``radius`` of 64 bits and the weighted Jaccard similarity of the ``width``-word shingles
    is at least ``similarity``. The default radius recalls every exact copy and 99% of the windows
    exactly at the threshold. An item shorter than ``width`` is a single shingle; an item without
    words never matches. Ties in similarity go to the first window.

    The shingle filter has ``2 ** filter_bits`` cells; allow several per benchmark shingle.
    """
    matches = _find_benchmark_matches(
        docs, benchmark, similarity, width, radius, filter_bits
    )
    best_match = F.min(
        F.struct((-F.col("similarity")).alias("worse"), "similarity", "start_word")
    )
    leaks = matches.groupBy("document", "item_id").agg(best_match.alias("best"))
    leak = F.struct("item_id", "best.similarity", "best.start_word")
    leaks = leaks.groupBy("document").agg(
        F.sort_array(F.collect_list(leak)).alias("leaks")
    )
    rows = lookup_join(pack_rows(docs, document=document_key()), leaks, ["document"])
    output_columns = {
        "contaminated": F.isnotnull("leaks"),
        "leaks": array_or_empty("leaks"),
    }
    return unpack_rows(rows.withColumns(output_columns), *output_columns)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    similarity: float = 0.75,
    width: int = 5,
    radius: int = 19,
    filter_bits: int = 20,
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag and return the rest unchanged."""
    matches = _find_benchmark_matches(
        docs, benchmark, similarity, width, radius, filter_bits
    )
    return exclude_documents(docs, matches)
