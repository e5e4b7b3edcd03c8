"""Text formats exchanged between the count, probability and order stages.

Count lines list their words in reverse order::

    w3 w2<TAB>n1 n2
    w3 w2 w1<TAB>n3 c1 c2

Probability lines are ``w1 w2 w3<TAB>p``. The corpus total is stored in a single-line side file.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    get,
    lit,
    octet_length,
    replace,
    size,
    struct,
    when,
)

from gramloom.functions.numbers import parse_count, parse_finite_double
from gramloom.functions.text import (
    PADDING,
    join_words,
    split_tab_fields,
    tokens,
    trim_padding,
)
from gramloom.sources import files


def format_count_lines(bigrams: DataFrame, trigrams: DataFrame) -> DataFrame:
    """Format each row of ``bigrams`` (w2, w3, n1, n2) and ``trigrams`` (w1, w2, w3, n3, c1, c2) as a ``line``."""
    bigram_line = concat_ws("\t", join_words("w3", "w2"), join_words("n1", "n2"))
    trigram_line = concat_ws(
        "\t", join_words("w3", "w2", "w1"), join_words("n3", "c1", "c2")
    )
    return bigrams.select(bigram_line.alias("line")).union(
        trigrams.select(trigram_line)
    )


def parse_count_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into ``w1`` (null for bigrams), ``w2``, ``w3`` and ``values`` (null if malformed).

    ``values`` is a struct of the line's counts: ``first``, ``second`` and ``third``. Extra values are ignored.
    """
    fields = col("fields")
    tokenized_df = lines.withColumn("fields", split_tab_fields(col("line"))).select(
        "line",
        when(size(fields).between(2, 3), tokens(trim_padding(get(fields, 0)))).alias(
            "words"
        ),
        tokens(trim_padding(get(fields, 1))).alias("numbers"),
    )
    first, second, third = (
        parse_count(get("numbers", index), "bigint") for index in range(3)
    )
    parsed_df = tokenized_df.select(
        "line",
        size("words").alias("n"),
        *(
            get("words", index).alias(name)
            for index, name in enumerate(("w3", "w2", "w1"))
        ),
        first.alias("first"),
        second.alias("second"),
        when(size("words") == 3, third).alias("third"),
    )
    is_complete = expr(
        "first IS NOT NULL AND second IS NOT NULL AND (n = 2 OR third IS NOT NULL)"
    )
    values = when(is_complete, struct("first", "second", "third"))
    return parsed_df.select("line", "w1", "w2", "w3", values.alias("values"))


def format_probability_line(p_text: Column) -> Column:
    """Build a probability line from the columns ``w1``, ``w2``, ``w3`` and a preformatted probability string."""
    return concat_ws("\t", join_words("w1", "w2", "w3"), p_text)


def parse_probability_lines(lines: DataFrame, *keep_cols: str) -> DataFrame:
    """Return ``keep_cols`` with the parsed ``w1``, ``w2``, ``w3``, ``p_text`` and numeric ``p`` (null if malformed)."""
    trimmed_df = lines.select(*keep_cols, trim_padding(col("line")).alias("line"))
    line = col("line")
    has_two_fields = octet_length(line) - octet_length(replace(line, lit("\t"))) == 1
    tokenized_df = trimmed_df.select(
        *keep_cols, when(has_two_fields, tokens(line)).alias("parts")
    )
    names = ("w1", "w2", "w3", "p_text")
    parsed_df = tokenized_df.select(
        *keep_cols,
        *(get("parts", index).alias(name) for index, name in enumerate(names)),
    )
    return parsed_df.withColumn("p", parse_finite_double(col("p_text")))


def write_corpus_total(spark: SparkSession, path: str, total: int) -> None:
    """Overwrite the side file with the corpus total as its only content."""
    files.write_side_file(spark, path, str(total))


def read_corpus_total(spark: SparkSession, path: str) -> int:
    """Read the corpus total from the side file. Fails if the file is missing."""
    return parse_corpus_total(files.read_first_line(spark, path))


def parse_corpus_total(line: str | None) -> int:
    """Parse the total from a side file's first line. Defaults to 1 if blank; otherwise it must be a 64-bit integer."""
    text = (line or "").strip(PADDING)
    if not text:
        return 1
    if not re.fullmatch("[+-]?[0-9]+", text) or not -(2**63) <= int(text) < 2**63:
        raise ValueError(f"the corpus total must be a 64-bit integer, not {text!r}")
    return int(text)
