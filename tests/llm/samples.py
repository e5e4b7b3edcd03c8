"""Synthetic test documents: prose in artificial languages, low-quality text, and edge-case tables."""

from __future__ import annotations

import random

from pyspark.sql.functions import lit

from gramloom.sources.tables import create_literal_df

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"

SYLLABLES = {
    "north": "ka ri su mo ten ha jo ki lu va nen ssa",
    "south": "el os cion ra de mi que ado ba ñe go ll",
    "east": "по ст ов на ли же ко ра ть ми де вы",
    "west": "th er ing wh ed an ble sh ou ly ea ck",
}

# Names that collide with the operators' internal columns, plus some that need careful quoting.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "kept",
    "size",
    "copies",
    "copy",
    "digest",
    "fingerprint",
    "row",
    "place",
    "rank",
    "content",
    "origin",
    "peers",
    "score",
    "spans",
    "length",
    "payload",
    "label",
    "removed",
    "_0",
    "_1",
    "a.b",
    "two words",
)


def prose(
    seed: object, words: int = 120, lang: str = "west", line_words: int = 40
) -> str:
    rng = random.Random(f"{seed} {lang}")
    syllables = SYLLABLES[lang].split()
    tokens = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    ]
    lines = (
        " ".join(tokens[start : start + line_words])
        for start in range(0, words, line_words)
    )
    return "\n".join(f"{line.capitalize()}." for line in lines)


def junk(seed: int) -> str:
    """Generate low-quality text by corrupting prose in one of four ways, selected by the seed."""
    corrupt_word = [
        lambda word: f"{word}###",
        lambda word: f"{word.upper()}!!",
        lambda word: f"{word} |",
        lambda word: " ".join([word] * 5),
    ][seed % 4]
    return "\n".join(
        " ".join(map(corrupt_word, line.split()))
        for line in prose(f"junk {seed}").split("\n")
    )


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text, lang, source) rows, where lang and source are optional."""
    return create_literal_df(
        spark,
        [(*row, *("west", "web")[len(row) - 2 :]) for row in rows],
        DOCUMENTS_SCHEMA,
    )


def make_numbered_documents(spark, texts):
    return documents(spark, list(enumerate(texts)))


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, a duplicate row and a duplicate ID."""
    return [
        (1, prose(1), "west", "web"),
        (1, prose(1), "west", "web"),
        (2, prose(2), "west", "web"),
        (2, prose(3), None, None),
        (None, prose(4), "west", "books"),
        (None, prose(2), "west", "books"),
        (None, None, None, None),
        (3, None, "west", "web"),
        (4, "", "west", None),
        (5, " \t\n", None, "web"),
        (-(2**63), prose(5, 30_000), "west", "books"),
        (2**63 - 1, prose(6, lang="east") + " 😀", "east", "web"),
    ]


def with_conflicting_columns(df):
    return df.select(*(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES), "*")


def collect_by_id(df, id_column: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[id_column] for row in rows}) == len(rows)
    return {row[id_column]: row for row in rows}
