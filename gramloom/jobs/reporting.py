"""Report next-word predictions for a list of word pairs from published counts, without rereading the raw files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from gramloom.functions.text import join_words, tokens
from gramloom.operators.counts import NgramCounts
from gramloom.operators.model import CONTEXT_COLUMNS, continuations_for_pairs
from gramloom.sources.scratch import materialize
from gramloom.sources.text_files import read_numbered_lines, write_lines


def read_word_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read one word pair per line into ``pair_id`` (the line number), ``w1`` and ``w2``, skipping blank lines.

    Extra words are kept in ``w2``, so such a line matches nothing and appears in the report as written.
    """
    lines_df = (
        read_numbered_lines(spark, path)
        .withColumn("words", tokens(col("line")))
        .filter("size(words) > 0")
    )
    w2_expr = "nullif(array_join(slice(words, 2, size(words)), ' '), '') AS w2"
    return materialize(
        lines_df.selectExpr("position AS pair_id", "words[0] AS w1", w2_expr)
    )


def write_pair_report(
    counts: NgramCounts, pairs_df: DataFrame, k: int, path: str
) -> int:
    """Write the top ``k`` next words for each pair, in input order, and return the number of lines written.

    Each line is ``w1 w2<TAB>rank<TAB>w3<TAB>p``, or ``w1 w2<TAB>0`` for a pair without continuations.
    """
    report_df = materialize(continuations_for_pairs(counts, pairs_df, k))
    return write_lines(
        report_df,
        concat_ws("\t", join_words(*CONTEXT_COLUMNS), "rank", "w3", "p"),
        path,
        ["pair_id", "rank"],
    )
