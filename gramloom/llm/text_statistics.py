"""Word, character and line statistics for a text, computed with per-row column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    char,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from gramloom.llm.expressions import WORD_PATTERN, bind, null_to_empty

# Size in words of the sliding window used to detect repetition.
WINDOW_WORDS = 8

# Number of bits needed to hold any array index.
_START_BITS = 31

SYMBOL_PATTERN = "[#*$%&|<>]"
_NON_LETTER_NON_SPACE_PATTERN = r"[^\p{L}\p{M}\x20\x09-\x0D]"

# These characters make up most of a typical text and match no character-class count, so strip them once up front.
_LOWERCASE_RUN_PATTERN = "[a-z ]+"


def text_statistics(text: Column) -> Column:
    """Return a struct of counts, all 0 for a null or empty text.

    - ``n_words``, ``n_distinct_words`` and ``word_chars`` (total code points in words)
    - ``n_symbols``, ``n_non_letters`` and ``n_capitals`` (character counts within words)
    - ``n_lines`` (lines containing a word) and ``n_dup_lines`` (those that duplicate an earlier line)
    - ``n_repeat_words`` (words covered by any repeated 8-word window, including its first occurrence)
    """

    def build_counts(stripped: Column, words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(stripped, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_windows(words),
            "n_lines": size(lines),
            "n_distinct_words": size(array_distinct(words)),
            "n_non_letters": regexp_count(stripped, lit(_NON_LETTER_NON_SPACE_PATTERN)),
            "n_capitals": regexp_count(stripped, lit(r"\p{Lu}")),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    def split_and_count(full_text: Column) -> Column:
        all_words = regexp_extract_all(full_text, lit(WORD_PATTERN), 0)
        all_lines = F.filter(
            split(full_text, "\n"), lambda line: line.rlike(WORD_PATTERN)
        )
        stripped = regexp_replace(full_text, _LOWERCASE_RUN_PATTERN, "")
        parts = struct(
            stripped.alias("rest"), all_words.alias("words"), all_lines.alias("lines")
        )
        return bind(
            parts,
            lambda fields: build_counts(
                fields["rest"], fields["words"], fields["lines"]
            ),
        )

    return bind(null_to_empty(text), split_and_count)


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count words in repeated windows. Only candidates with equal hashes are compared exactly; most texts have none."""

    def build_window(tag: Column) -> Column:
        """Build a window struct with the hash first, so candidates are already sorted unless hashes collide."""
        start = tag.bitwiseAND(2**_START_BITS - 1).cast("int")
        window = concat_ws(
            " ", *(get(words, start + offset) for offset in range(WINDOW_WORDS))
        )
        return struct(
            _unpack_hash(tag).alias("hash"),
            window.alias("window"),
            start.alias("start"),
        )

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, index: get(starts, index + 1) - start)
        return aggregate(
            gaps, lit(0), lambda acc, gap: acc + least(gap, lit(WINDOW_WORDS))
        )

    def count_repeated_words(hashes: Column) -> Column:
        candidates = _filter_duplicate_entries(
            transform(hashes, _pack_hash_and_start), _unpack_hash
        )
        repeats = _filter_duplicate_entries(
            transform(candidates, build_window), lambda entry: entry["window"]
        )
        words_in_repeats = bind(sort_array(repeats["start"]), count_covered_words)
        return when(size(array_distinct(hashes)) == size(hashes), 0).otherwise(
            words_in_repeats
        )

    return bind(_window_hashes(words), count_repeated_words)


def _window_hashes(words: Column) -> Column:
    """Hash every window. Each word is first hashed to one byte, so that a window is a fixed-width slice."""
    codes = concat_ws(
        "", transform(words, lambda word: char(xxhash64(word).bitwiseAND(0x7F)))
    ).cast("binary")
    n_windows = size(words) - (WINDOW_WORDS - 1)
    starts = when(n_windows > 0, sequence(lit(1), n_windows)).otherwise(array())
    return bind(
        codes,
        lambda buf: transform(
            starts, lambda start: xxhash64(substring(buf, start, WINDOW_WORDS))
        ),
    )


def _pack_hash_and_start(window_hash: Column, start: Column) -> Column:
    """Pack a window's hash (high bits) and start (low bits) into one long, which sorts much faster than a struct."""
    return shiftleft(window_hash, _START_BITS).bitwiseOR(start)


def _unpack_hash(tag: Column) -> Column:
    return shiftright(tag, _START_BITS)


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Sort the entries and keep those whose ``key`` is duplicated. Sorting must make equal keys adjacent."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        def has_duplicate(entry: Column, index: Column) -> Column:
            prev_entry = get(sorted_entries, index - 1)
            next_entry = get(sorted_entries, index + 1)
            return (key(entry) == key(prev_entry)) | (key(entry) == key(next_entry))

        return F.filter(sorted_entries, has_duplicate)

    return bind(sort_array(entries), keep_duplicates)
