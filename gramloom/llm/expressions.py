"""Column expressions shared by the text operators."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    floor,
    get,
    greatest,
    left,
    length,
    lit,
    log2,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    substr,
    transform,
    when,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BLOCK_CHARACTERS = 256


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Used directly in a lambda, it would be evaluated per element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_sums(values: Column) -> Column:
    """Return the prefix sums of an integer array."""
    return _prefix_scan(values, operator.add)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan with identity 0 in ``O(n log n)``. Repeated appends would take ``O(n^2)``."""

    def apply_scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc,
            lambda value, index: combine(
                value, coalesce(get(acc, index - stride), lit(0))
            ),
        )

    def scan(array: Column) -> Column:
        last_step = floor(log2(greatest(size(array), lit(1)))).cast("int")
        return aggregate(sequence(lit(0), last_step), array, apply_scan_step)

    return bind(values, scan)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in ``text`` with ``replacement(span)``. Overlapping spans merge and use the first replacement.

    ``spans`` must be sorted by ``start``. Both ``start`` and ``end`` are zero-based code point offsets.
    """

    def join_segments(
        sorted_spans: Column,
        max_ends: Column,
        substring: Callable[[Column, Column], Column],
    ) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            prev_end = coalesce(get(max_ends, index - 1), lit(0))
            return when(
                span["start"] >= prev_end,
                concat(substring(prev_end, span["start"]), replacement(span)),
            )

        return concat_ws(
            "",
            transform(sorted_spans, build_segment),
            substring(array_max(max_ends), length(text)),
        )

    def replace(sorted_spans: Column) -> Column:
        def rebuild_text(substring: Callable[[Column, Column], Column]) -> Column:
            return bind(
                _prefix_scan(sorted_spans["end"], greatest),
                lambda max_ends: join_segments(sorted_spans, max_ends, substring),
            )

        return when(
            size(sorted_spans) > 0, _with_substrings(text, rebuild_text)
        ).otherwise(text)

    return bind(spans, replace)


def _with_substrings(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Call ``body`` with a function that returns the substring between two code point offsets.

    ``substr`` on a string rescans from the start on every call, so this uses precomputed per-block byte offsets.
    """

    def apply_body(content: Column, blocks: Column, block_ends: Column) -> Column:
        def to_byte_offset(offset: Column) -> Column:
            block_index = floor(offset / _BLOCK_CHARACTERS).cast("int")
            block_prefix = left(
                null_to_empty(get(blocks, block_index)), offset % _BLOCK_CHARACTERS
            )
            return coalesce(get(block_ends, block_index - 1), lit(0)) + octet_length(
                block_prefix
            )

        def substring(start: Column, end: Column) -> Column:
            return substr(
                content,
                to_byte_offset(start) + 1,
                to_byte_offset(end) - to_byte_offset(start),
            ).cast("string")

        return body(substring)

    def bind_block_ends(content: Column, blocks: Column) -> Column:
        block_sizes = transform(blocks, lambda block: octet_length(block))
        return bind(
            prefix_sums(block_sizes),
            lambda block_ends: apply_body(content, blocks, block_ends),
        )

    all_blocks = regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_CHARACTERS}}}+"), 0)
    return bind(
        text.cast("binary"),
        lambda content: bind(
            all_blocks, lambda blocks: bind_block_ends(content, blocks)
        ),
    )


def in_fold(id_column: Column | str, num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the id as a string, modulo ``num_folds``, equals ``fold``. False for null ids."""
    id_column = col(id_column) if isinstance(id_column, str) else id_column
    return (crc32(id_column.cast("string").cast("binary")) % num_folds).eqNullSafe(fold)
