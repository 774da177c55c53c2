"""Column expressions for the arrays and spans of a single text. All of them run in the JVM, without Python UDFs.

A *span* is a struct with ``start`` (inclusive) and ``end`` (exclusive), both zero-based code point offsets.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once instead of once per element inside array functions."""
    return F.transform(F.array(value), body)[0]


def cumulative_reduce(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Return the inclusive prefix scan of an integer array, starting from 0. Defaults to a cumulative sum."""

    def scan(block: Column, initial: Column) -> Column:
        return F.aggregate(
            block,
            F.array(initial),
            lambda acc, value: F.array_append(
                acc, combine(F.element_at(acc, -1), value)
            ),
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks,
            lambda block: F.aggregate(block, F.lit(0), lambda a, b: combine(a, b)),
        )
        return let(
            scan(totals, F.lit(0)),
            lambda prefixes: F.transform(
                blocks,
                lambda block, i: F.slice(scan(block, prefixes[i]), 2, F.size(block)),
            ),
        )

    return F.flatten(let(_split_into_blocks(values), scan_blocks))


def match_spans(text: Column, pattern: str) -> Column:
    """Return the span and ``value`` of each leftmost non-overlapping regex match. Matches must be non-empty."""

    def build_spans(parts: Column) -> Column:
        end_deltas = F.transform(
            parts.matches, lambda match, i: F.length(parts.gaps[i]) + F.length(match)
        )
        return F.zip_with(
            parts.matches,
            cumulative_reduce(end_deltas),
            lambda match, end: F.struct(
                (end - F.length(match)).alias("start"),
                end.alias("end"),
                match.alias("value"),
            ),
        )

    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    return let(
        F.struct(matches.alias("matches"), F.split(text, pattern).alias("gaps")),
        build_spans,
    )


def outermost_spans(spans: Column) -> Column:
    """Return the spans not nested in another span, sorted by position. For identical ranges, keep the first."""

    def drop_nested(sorted_spans: Column) -> Column:
        return let(
            cumulative_reduce(sorted_spans["span"]["end"], F.greatest),
            lambda max_ends: F.filter(
                sorted_spans["span"],
                lambda span, i: (i == 0) | (span.end > F.get(max_ends, i - 1)),
            ),
        )

    keyed = F.transform(
        spans,
        lambda span, i: F.struct(F.array(span.start, -span.end, i), span.alias("span")),
    )
    return let(F.sort_array(keyed), drop_nested)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in the text. Spans must be sorted by position and may overlap, but must not be nested."""

    def previous_end(span_array: Column, i: Column, default: Column) -> Column:
        return F.coalesce(F.get(span_array, i - 1)["end"], default)

    def rewrite_block(block: Column, offset: Column) -> Column:
        def rewrite_segment(segment: Column) -> Column:
            def replace_span(span: Column, i: Column) -> Column:
                start = previous_end(block, i, offset)
                return F.concat(
                    segment.substr(start - offset + 1, span.start - start),
                    replacement(span),
                )

            return F.array_join(F.transform(block, replace_span), "")

        return let(
            text.substr(offset + 1, F.element_at(block, -1).end - offset),
            rewrite_segment,
        )

    def rewrite_blocks(blocks: Column) -> Column:
        return let(
            F.transform(blocks, lambda block: F.element_at(block, -1)),
            lambda last_spans: F.transform(
                blocks,
                lambda block, i: rewrite_block(
                    block, previous_end(last_spans, i, F.lit(0))
                ),
            ),
        )

    suffix = F.substr(text, F.element_at(spans, -1).end + 1)
    rewritten = F.concat(
        F.array_join(let(_split_into_blocks(spans), rewrite_blocks), ""), suffix
    )
    return F.when(F.size(spans) > 0, rewritten).otherwise(text)


def _split_into_blocks(values: Column) -> Column:
    """Split an array of n elements into blocks of about sqrt(n) elements.

    Appending to an array copies it, and seeking to a code point scans the text up to that offset. Working block by
    block keeps the cost well below quadratic for texts with many spans.
    """

    def split_array(array: Column) -> Column:
        block_size = F.sqrt(F.size(array)).cast("int") + 16
        starts = F.filter(
            F.sequence(F.lit(0), F.size(array), block_size),
            lambda start: start < F.size(array),
        )
        return F.transform(starts, lambda start: F.slice(array, start + 1, block_size))

    return let(values, split_array)
