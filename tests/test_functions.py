"""Compare column expressions with their pure-Python equivalents."""

import itertools
import re
import unicodedata
from datetime import UTC, date, datetime
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, lit, unix_seconds

from gramloom.functions.hebrew import INVISIBLE_MARKS, strip_diacritics
from gramloom.functions.numbers import exact_fraction_key, parse_count
from gramloom.functions.periods import decade_of, utc_day, utc_hour
from gramloom.functions.text import (
    PADDING,
    first_field,
    last_field,
    tokens,
    trim_padding,
    word_count,
)
from gramloom.sources.tables import create_literal_df


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.text(" \t\r\n\x00\x0b\x1f\x7f\xa0aאב\U0001f600", max_size=8), min_size=50
    )
)
def test_line_parsing_matches_python(spark, lines):
    line = col("line")
    df = create_literal_df(spark, [(text,) for text in lines], "line STRING")

    parsed = df.select(
        trim_padding(line),
        first_field(line),
        last_field(line),
        word_count(line),
        tokens(line),
    )

    for text, row in zip(lines, parsed.collect(), strict=True):
        fields = text.rstrip("\t").split("\t")
        expected_tokens = re.findall(r"\S+", text, re.ASCII)
        assert row == (
            text.strip(PADDING),
            fields[0],
            fields[-1],
            text.count(" ") + 1,
            expected_tokens,
        )


def test_parse_count_enforces_same_format_for_short_and_long_values(spark):
    chars = [*map(chr, range(128)), "٣", "²", "א"]
    texts = [
        "".join(text)
        for size in (0, 1, 2)
        for text in itertools.product(chars, repeat=size)
    ]
    texts += [
        *map("".join, itertools.product("09+-. x", repeat=3)),
        str(2**31 - 1),
        str(2**31),
    ]
    df = create_literal_df(spark, [(text,) for text in [*texts, None]], "text STRING")

    parsed = df.select("text", parse_count(col("text")).alias("count")).filter(
        "count IS NOT NULL"
    )

    well_formed = {
        text: int(text) for text in texts if re.fullmatch(r"\+?[0-9]+", text)
    }
    assert dict(parsed.collect()) == {
        text: count for text, count in well_formed.items() if count < 2**31
    }


def test_strip_diacritics_matches_nfd_decomposition_for_hebrew(spark):
    texts = [
        f"א{chr(code)}"
        for code in range(0x10000)
        if unicodedata.category(chr(code)) != "Cs"
    ]
    decomposed = {
        text: re.sub(INVISIBLE_MARKS, "", unicodedata.normalize("NFD", text))
        for text in texts
    }
    df = create_literal_df(spark, [(text,) for text in texts], "text STRING")

    stripped = df.withColumn("plain", strip_diacritics(col("text")))
    hebrew = dict(stripped.filter(col("plain").rlike(r"\A[א-ת ]+\z")).collect())

    assert hebrew == {
        text: plain
        for text, plain in decomposed.items()
        if re.fullmatch("[א-ת ]+", plain)
    }


def test_exact_fraction_key_sorts_beyond_double_precision(spark):
    max_long = 2**63 - 1
    fractions = [
        (max_long, max_long - 1),
        (max_long - 1, max_long - 2),
        (max_long - 1, max_long),
        (max_long - 2, max_long - 1),
    ]
    fractions += [(1, max_long), (max_long, 1), (1, 3), (2, 6)]
    df = create_literal_df(spark, fractions, "a BIGINT, b BIGINT")

    ordered = df.orderBy(exact_fraction_key(col("a"), col("b")), desc("a")).collect()

    assert ordered == sorted(fractions, key=lambda pair: (Fraction(*pair), -pair[0]))


def test_periods_ignore_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "Asia/Kathmandu")
    timestamp = lit(datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC))

    row = (
        spark.range(1)
        .select(
            utc_day(timestamp), unix_seconds(utc_hour(timestamp)), decade_of(lit(-3))
        )
        .first()
    )

    assert row == (date(1969, 12, 31), -3600, -10)
