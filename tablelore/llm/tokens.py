"""Vectorized tokenization and shingling into 64-bit hashes, directly on Arrow buffers."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tablelore.llm.arrays import (
    GOLDEN_GAMMA,
    Lists,
    mix64,
    consecutive_ranges,
    run_start_mask,
    chunk_texts,
)


def encode_utf8(texts: pa.Array) -> Lists:
    """Return each text's UTF-8 bytes, newline-terminated so that no word spans two texts.

    Nulls are treated as empty strings.
    """
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", "\n"
    )
    _, offsets, data = terminated.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(terminated) + 1)
    return Lists(np.frombuffer(data, np.uint8, bounds[-1]), bounds)


def is_non_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are not ASCII whitespace."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII alphanumeric and non-ASCII bytes, excluding common punctuation."""
    lowercase = data | 0x20
    is_letter = (lowercase >= ord("a")) & (lowercase <= ord("z"))
    is_word = is_letter | ((data >= ord("0")) & (data <= ord("9"))) | (data >= 0x80)
    # Exclude U+0080-U+00BF and U+2000-U+203F, which contain typographic spaces, dashes and quotes.
    is_word[np.flatnonzero(data[:-1] == 0xC2)[:, None] + np.arange(2)] = False
    punctuation_starts = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))
    is_word[punctuation_starts[:, None] + np.arange(3)] = False
    return is_word


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of True values. The last element must be False."""
    edges = np.flatnonzero(np.diff(mask, prepend=False))
    return edges[::2].copy(), edges[1::2] - edges[::2]


def hash_byte_ranges(texts: Lists, starts: np.ndarray, lengths: np.ndarray) -> Lists:
    """Hash the given byte ranges in 8-byte blocks and group the hashes by text."""
    padded = np.concatenate((texts.values, np.zeros(8, np.uint8)))
    blocks = np.ndarray(len(texts.values), "<u8", padded, strides=(1,))

    def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.view(np.uint64)
        return mix64(
            (blocks[offsets] << (64 - 8 * np.minimum(remaining, 8)))
            + remaining * GOLDEN_GAMMA
        )

    hashes = hash_blocks(starts, lengths)
    multiblock_ids = np.flatnonzero(lengths > 8)
    extra_blocks = consecutive_ranges(1, (lengths[multiblock_ids] - 1) // 8)
    range_ids = multiblock_ids[extra_blocks.owners()]
    block_offsets = 8 * extra_blocks.values
    block_hashes = hash_blocks(
        starts[range_ids] + block_offsets, lengths[range_ids] - block_offsets
    )
    hashes[multiblock_ids] += np.add.reduceat(block_hashes, extra_blocks.bounds[:-1])
    return Lists(hashes, np.searchsorted(starts, texts.bounds))


def hash_words(texts: pa.Array) -> Lists:
    """Lowercase ASCII letters, split on ASCII whitespace and hash each token."""
    data = encode_utf8(pc.ascii_lower(texts))
    return hash_byte_ranges(data, *find_runs(is_non_whitespace(data.values)))


def sliding_window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of ``width`` words starting at each position, zero-padding past the end."""
    hashes = words.copy()
    for offset in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes[:-offset] += words[offset:]
    return mix64(hashes)


def shingle_sets(texts: pa.Array, width: int) -> Lists:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    A text with at least one word but fewer than ``width`` produces a single shingle.
    """
    words = hash_words(texts)
    counts = words.sizes()
    padding = np.where(counts > 0, np.maximum(width - counts, 0), 0)
    padded = np.insert(words.values, np.repeat(words.bounds[1:], padding), 0)
    text_starts = words.bounds[:-1] + np.cumsum(padding) - padding
    starts, bounds = consecutive_ranges(
        text_starts, np.maximum(counts + padding - width + 1, 0)
    )
    shingles = sliding_window_hashes(padded, width)[starts]
    for text_shingles in np.split(shingles, bounds[1:-1]):
        text_shingles.sort()
    is_first_occurrence = run_start_mask(shingles)
    is_first_occurrence[bounds[:-1][counts > 0]] = True
    return Lists(shingles, bounds).keeping(is_first_occurrence)


def shingle_column(text: Column | str, width: int) -> Column:
    """Apply ``shingle_sets`` to a text column using an Arrow UDF."""

    @F.arrow_udf("array<long>")
    def shingles(texts: pa.Array) -> pa.Array:
        chunks = chunk_texts(texts)
        return pa.concat_arrays(
            [shingle_sets(texts[chunk], width).to_arrow() for chunk in chunks]
        )

    return shingles(text)
