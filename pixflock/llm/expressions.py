"""Spark SQL expression helpers for finding and replacing spans in a text column."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    concat,
    element_at,
    flatten,
    greatest,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
    zip_with,
)

CONTEXT_CHARS = 32
_SCAN_BLOCK_SIZE = 128
_PAGE_CHARS = 1024


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def exclusive_scan(values: Column, step: Callable[[Column, Column], Column]) -> Column:
    """Compute an exclusive prefix scan of the integer array ``values`` using ``step``, starting from 0.

    Each append copies the array, so the scan runs in blocks to stay fast on large arrays.
    """

    def scan_block(scanned_blocks: Column, block: Column) -> Column:
        initial = array(_last(_last(scanned_blocks)))
        scanned = aggregate(
            block,
            initial,
            lambda acc, value: array_append(acc, step(_last(acc), value)),
        )
        return array_append(scanned_blocks, F.slice(scanned, 2, _SCAN_BLOCK_SIZE))

    def scan_array(numbers: Column) -> Column:
        starts = sequence(lit(1), size(numbers) + 1, lit(_SCAN_BLOCK_SIZE))
        blocks = transform(
            starts, lambda start: F.slice(numbers, start, _SCAN_BLOCK_SIZE)
        )
        return F.slice(
            flatten(aggregate(blocks, array(array(lit(0))), scan_block)),
            1,
            size(numbers),
        )

    return let(values, scan_array)


def matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern``, or null if there are none.

    Each match has a ``value``, ``start`` and ``end`` offsets (code points, end exclusive) and the context
    ``before`` and ``after`` it. The pattern must never match the empty string.
    """

    def add_offsets(segments: Column) -> Column:
        offsets = exclusive_scan(
            transform(segments, lambda segment: segment["width"]),
            lambda acc, width: acc + width,
        )
        return zip_with(
            segments,
            offsets,
            lambda segment, offset: struct(
                segment["value"].alias("value"),
                segment["before"].alias("before"),
                segment["after"].alias("after"),
                (offset + segment["width"] - length(segment["value"])).alias("start"),
                (offset + segment["width"]).alias("end"),
            ),
        )

    def build_segment(value: Column, gap: Column, next_gap: Column) -> Column:
        before = right(gap, lit(CONTEXT_CHARS))
        after = left(next_gap, lit(CONTEXT_CHARS))
        width = length(gap) + length(value)
        return struct(
            value.alias("value"),
            before.alias("before"),
            after.alias("after"),
            width.alias("width"),
        )

    def locate_matches(values: Column) -> Column:
        def build_spans(gaps: Column) -> Column:
            return let(
                transform(
                    values, lambda value, i: build_segment(value, gaps[i], gaps[i + 1])
                ),
                add_offsets,
            )

        return when(size(values) > 0, let(split(text, pattern), build_spans))

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span (``kind, start, end``) in ``text`` with ``<KIND>``. Overlapping spans merge into the first."""

    def rebuild_text(pages: Column, sorted_spans: Column) -> Column:
        def render_segment(span: Column, prev_end: Column) -> Column:
            gap = _paged_substring(pages, prev_end, span["start"])
            return when(
                span["start"] >= prev_end,
                concat(gap, lit("<"), upper(span["kind"]), lit(">")),
            )

        segments = zip_with(
            sorted_spans, exclusive_scan(sorted_spans["end"], greatest), render_segment
        )
        return concat(
            array_join(segments, ""), substr(text, array_max(sorted_spans["end"]) + 1)
        )

    def to_sort_key(span: Column) -> Column:
        start, end = span["start"], span["end"]
        return struct(
            start.alias("start"),
            (-end).alias("rank"),
            end.alias("end"),
            span["kind"].alias("kind"),
        )

    def apply_replacements(pages: Column) -> Column:
        return let(
            sort_array(transform(spans, to_sort_key)),
            lambda sorted_spans: rebuild_text(pages, sorted_spans),
        )

    return when(
        size(spans) > 0, let(_split_into_pages(text), apply_replacements)
    ).otherwise(text)


def _split_into_pages(text: Column) -> Column:
    """Split text into fixed-size pages for fast slicing, since Spark finds a code point by scanning from the start."""
    return regexp_extract_all(text, lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)


def _paged_substring(pages: Column, start: Column, end: Column) -> Column:
    first_page, last_page = (
        (offset / _PAGE_CHARS).cast("int") for offset in (start, end)
    )
    page_text = array_join(
        F.slice(pages, first_page + 1, last_page - first_page + 1), ""
    )
    return substr(page_text, start % _PAGE_CHARS + 1, end - start)


def _last(values: Column) -> Column:
    return element_at(values, -1)
