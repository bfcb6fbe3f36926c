"""Column expressions for finding, sorting and redacting text spans.

Offsets are zero-based code point positions, and end offsets are exclusive. No operation is
quadratic in the number of matches, so a single text can contain a very large number of them.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablelore.functions.lists import collection_literal, bind_once

_CONTEXT_LENGTH = 32
_NESTING_WINDOW = 4


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda acc, x: acc + x)


def _running_totals(numbers: Column) -> Column:
    """Compute running totals in blocks, because appending to an array copies it."""

    def prefix_sums(items: Column, initial: Column) -> Column:
        def append_sum(acc: Column, x: Column) -> Column:
            return F.array_append(acc, F.element_at(acc, -1) + x)

        return F.aggregate(items, F.array(initial).cast("array<int>"), append_sum)

    block_size = F.ceil(F.sqrt(F.size(numbers))).cast("int")
    block_starts = F.sequence(F.lit(1), F.size(numbers), block_size)
    blocks = F.transform(
        block_starts, lambda start: F.slice(numbers, start, block_size)
    )

    def scan_blocks(blocks: Column) -> Column:
        offsets = F.slice(
            prefix_sums(F.transform(blocks, _array_sum), F.lit(0)), 1, F.size(blocks)
        )
        sums = F.zip_with(
            blocks,
            offsets,
            lambda block, offset: F.slice(prefix_sums(block, offset), 2, block_size),
        )
        return F.flatten(sums)

    return bind_once(blocks, scan_blocks)


def find_matches(text: Column, pattern: str) -> Column:
    """Find the leftmost non-overlapping matches. ``pattern`` must not produce empty matches.

    Each match has ``start``, ``end`` and ``text``, plus short ``before`` and ``after`` context
    strings that stop at the adjacent matches.
    """

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            return F.struct(
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("text"),
                F.right(gaps[i], F.lit(_CONTEXT_LENGTH)).alias("before"),
                F.left(gaps[i + 1], F.lit(_CONTEXT_LENGTH)).alias("after"),
            )

        lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.transform(bind_once(lengths, _running_totals), build_match)

    def locate_or_empty(matches: Column) -> Column:
        located = bind_once(
            F.split(text, pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return F.when(F.size(matches) > 0, located).otherwise(F.array())

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), locate_or_empty)


def as_span(match: Column, kind: Column | str, score: Column | None = None) -> Column:
    """Convert a match to a ``(kind, start, end, score)`` struct. Rule-based spans have no score."""
    return F.struct(
        F.lit(kind).alias("kind"),
        match["start"].alias("start"),
        match["end"].alias("end"),
        F.lit(score).cast("double").alias("score"),
    )


def sort_and_deduplicate_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort spans by start offset, then by their order in ``kinds``, and drop redundant ones.

    A scored span is redundant if a nearby unscored or higher-scoring span contains it.
    """

    def with_sort_key(span: Column) -> Column:
        rank = F.array_position(collection_literal(list(kinds)), span["kind"])
        return F.struct(
            span["start"].alias("start"), rank.alias("rank"), span.alias("span")
        )

    def drop_covered_spans(sorted_spans: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            def covers(other: Column) -> Column:
                contains = (other["start"] <= span["start"]) & (
                    other["end"] >= span["end"]
                )
                return contains & (
                    other["score"].isNull() | (other["score"] > span["score"])
                )

            window_start = F.greatest(i + 1 - _NESTING_WINDOW, F.lit(1))
            nearby_spans = F.slice(sorted_spans, window_start, 2 * _NESTING_WINDOW + 1)
            return span["score"].isNull() | ~F.exists(nearby_spans, covers)

        return F.filter(sorted_spans, should_keep)

    return bind_once(
        F.sort_array(F.transform(spans, with_sort_key))["span"], drop_covered_spans
    )


def redact_spans(text: Column | str, spans: Column | str) -> Column:
    """Replace each span in the text with ``[KIND]``, merging overlaps. ``spans`` must be sorted."""
    spans = F.col(spans) if isinstance(spans, str) else spans

    def redact(characters: Column, ends: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def render_segment(span: Column, i: Column) -> Column:
            previous_end = F.coalesce(F.get(ends, i - 1), F.lit(0))
            label = F.format_string("[%s]", F.upper(span["kind"]))
            gap = substring(previous_end, span["start"])
            return F.when(previous_end <= span["start"], F.concat(gap, label))

        suffix = substring(F.element_at(ends, -1), F.size(characters))
        return F.concat(F.array_join(F.transform(spans, render_segment), ""), suffix)

    def redact_chars(characters: Column) -> Column:
        return bind_once(
            F.sort_array(spans["end"]), lambda ends: redact(characters, ends)
        )

    text_col = F.col(text) if isinstance(text, str) else text
    return F.when(
        F.size(spans) > 0, bind_once(F.split(text_col, ""), redact_chars)
    ).otherwise(text_col)
