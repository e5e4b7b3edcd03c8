"""Column expressions for splitting lines into fields and tokenizing text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat_ws,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    substring_index,
    when,
)

# The space character and all control characters below it (U+0000 to U+0020).
PADDING = "".join(map(chr, range(0x21)))

# Lowercase letters of Western European languages.
LATIN_WORD = "[a-zà-öø-ÿ]+"


def trim_padding(text: Column) -> Column:
    """Strip padding from both ends.

    Trimming a set of characters is slow and rarely needed, so the first and last bytes are checked beforehand.
    """
    is_trimmed = (text >= "!") & (substring(text.cast("binary"), -1, 1) >= lit(b"!"))
    return when(is_trimmed, text).otherwise(btrim(text, lit(PADDING)))


def _strip_trailing_tabs(line: Column) -> Column:
    return when(
        line.endswith("\t"), regexp_replace(line, r"(?<!\t)\t++\z", "")
    ).otherwise(line)


def split_tab_fields(line: Column) -> Column:
    """Split a line on tabs, dropping trailing empty fields."""
    return split(_strip_trailing_tabs(line), "\t")


def first_field(line: Column) -> Column:
    """Return the text before the first tab."""
    return substring_index(line, "\t", 1)


def last_field(line: Column) -> Column:
    """Return the last non-empty tab-separated field, or an empty string if there is none."""
    return substring_index(_strip_trailing_tabs(line), "\t", -1)


def word_count(ngram: Column) -> Column:
    """Count the tokens delimited by single spaces, including empty tokens."""
    return octet_length(ngram) - octet_length(replace(ngram, lit(" "))) + 1


def tokens(text: Column) -> Column:
    """Split text on ASCII whitespace into non-empty tokens, without normalizing them."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def extract_words(text: Column, pattern: str = LATIN_WORD) -> Column:
    """Extract all maximal matches of ``pattern`` from the lowercased text."""
    return regexp_extract_all(lower(text), lit(pattern), 0)


def join_words(*words: Column | str) -> Column:
    """Join words with single spaces, skipping nulls."""
    return concat_ws(" ", *words)
