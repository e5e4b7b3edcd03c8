"""Small input tables covering edge cases.

All words, texts and malformed records are synthetic. The vocabulary is tiny and the counts are low,
so that ties, cycles, gaps and similar spellings occur frequently.
"""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gramloom.sources.tables import SCHEMAS

BYTE_ORDER_MARK = chr(0xFEFF)
NO_BREAK_SPACE = chr(0xA0)
RIGHT_TO_LEFT_MARK = chr(0x200F)
QAMATS = chr(0x05B8)
BET_WITH_DAGESH = chr(0xFB31)
ALTERNATIVE_AYIN = chr(0xFB20)

LONG_WORD = "אבג" * 60
WORDS = [
    "אב",
    "אבג",
    "אבד",
    "בג",
    "גד",
    "דהו",
    "זח",
    "אבגדה",
    "אבגדו",
    "אבגדוז",
    "בבגדוז",
    "טיכלמ",
    "ם",
    LONG_WORD,
]
UNCOUNTED_WORD, ZERO_WORD = "קרש", "צפע"
STOP_WORDS = ["של", "לא", "לא", ",", "'", "\\", "${x}"]
YEARS = [1899, 1900, 1901, 1902, 1909, 1910, 1949, 1950, 1951, 1960, 2008]
START_TIME = datetime(2024, 3, 4, 22, tzinfo=UTC)

EDGE_CASE_LINES = [
    None,
    "",
    "\t\t",
    " ",
    "אב",
    "7",
    "אב\t5",
    "אב\t1950",
    "אב\t1950\t\t",
    "\tאב\t1950\t3",
    "אב\t1950\t7\t\t",
    "אב\t1950\t7\t ",
    " אב בג \t1950\t 2 ",
    "\x01אב\x00\t1950\t3\r",
    "אב\t1950\t3\x7f",
    "אב\n\t1950\t3\n",
    "אב\nבג\t1950\t3",
    "אב  בג\t1950\t2",
    "אב של בג\t1950\t2",
    "של לא\t1950\t4",
    "של של\t1950\t5",
    "של\t1950\tbad",
    "אב ,\t1950\t2",
    "'\t1950\t2",
    "\\\t1950\t2",
    "${x}\t1950\t2",
    "אב x\t1950\t2",
    '"אב\t1950\t2',
    "אב בג גד זח\t1950\tbad",
    "אב בג גד זח\t1950\t2",
    "אב\t19??\t3",
    "אב\t 1950\t3",
    "אב\t\t3",
    "אב\t19500\t3",
    "אב\t0007\t3",
    "אב\t1950\t\t3",
    "אב\t1950\t+4",
    "אב\t1950\t004",
    "אב\t1950\t" + "0" * 30 + "4",
    "אב\t1950\t4.0",
    "אב\t1950\t-4",
    "אב\t1950\t-0",
    "אב\t1950\t+",
    "אב\t1950\t٤",
    "אב\t1950\t2147483648",
    "אב\t1950\t" + "9" * 40,
    "זח\t1960\t2147483647",
    "זח\t1960\t1\t1\t2147483647",
    "אב\t1950\t3\t2\tbad",
    "אב\t1950\tbad\t2\t1",
    "אב\t1950\t9\t3\t2\t1",
    f"{BYTE_ORDER_MARK}אב\t1950\t2",
    f"אב{NO_BREAK_SPACE}\t1950\t2",
    f"א{QAMATS}ב בג\t1950\t2",
    f"א{BET_WITH_DAGESH}\t1950\t3",
    f"{ALTERNATIVE_AYIN}ב\t1950\t3",
    f"{RIGHT_TO_LEFT_MARK} אב\t1950\t3",
    f"ש{QAMATS}ל\t1950\t3",
    f"ת{QAMATS}ת\t1950\t0",
    f"{ZERO_WORD}\t1950\t0",
    "אב בג גד\t1700\t0",
]

EDGE_CASE_COUNT_LINES = [
    None,
    "",
    "a b",
    "a b\t",
    "a\t1 2",
    "a b c d\t1 2 3 4",
    "c b\t5",
    "c b\t5 x",
    "c b\t7 3 junk",
    "c b\t10 1\tnote",
    "c b\t9 9\t\t\t",
    "c b\t99 9\ta\tb",
    " c  b a \t 2 +4 004 ",
    "c b a\t2 4 3",
    "c b\x01 a\t1 1 1",
    "c b A\t1 2",
    "c b z\t1 0 1",
    "c b y\t-1 1 1",
    "q r s\t1 1 1",
    f"e d\t{2**63 - 1} {2**63 - 1}",
    f"e d\t{2**63} 1",
    "e d f\t9 3 2",
    "\tc b\t1 1",
    "e\x0bd\x0cg\t1\x0b1 1",
]

EDGE_CASE_PROBABILITY_LINES = [
    None,
    "",
    "a b c",
    "a b\t0.5",
    "a b c 0.5",
    "a b c\t\t0.5",
    "a b c\t0.5\tnote",
    "\t a b c\t0.5\t",
    "a b d\t5.0E-1",
    "a b c\t.25",
    "a b e\t1.",
    "a b f\t0,25",
    "a b g\tn/a",
    "a b h\tNaN",
    "a b i\tInfinity",
    "a b j\t1e999",
    "a b k\t1d",
    "a b l\t0.0",
    "a b m\t-0.0",
    "a b n\t-2",
    "a b\to 3 extra",
    "a b p 0.75\tnote",
    "a b c d\t0.5",
    "a\x01 b c\t0.5",
    "\U0001f600 b c\t0.5",
    f"{BET_WITH_DAGESH} b c\t0.5",
]

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write every input table to ``data_dir`` as Parquet; omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[sql_type])
            for column, sql_type in map(str.split, ddl.split(","))
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def to_ngram_line_rows(
    lines: list[str | None], source_file: str = "1gram/data"
) -> list[tuple]:
    """Convert raw lines to ``ngram_lines`` rows."""
    return [(i, source_file, line) for i, line in enumerate(lines)]


def counts_to_lines(counts: dict[str, int]) -> list[str]:
    """Format each n-gram and its count as a raw corpus line."""
    return [f"{ngram}\t1990\t{count}" for ngram, count in counts.items()]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every input table."""
    rng = random.Random(seed)
    texts = [
        "The cat, the CAT sat of course",
        None,
        "",
        "Über façade × naïve\ncat sat cat sat cat",
        "cat sat",
        "one",
    ]
    pairs = [
        (None, "אב"),
        ("אב", None),
        ("", ""),
        (" אב", "בג"),
        ("של", "אב"),
        ("אב", "בג"),
        ("אב", "בג"),
    ]
    pairs += [(rng.choice(WORDS), rng.choice(WORDS)) for _ in range(20)]
    return {
        "ngram_lines": _generate_ngram_lines(rng),
        "stop_words": [(word,) for word in STOP_WORDS],
        "count_lines": list(
            enumerate([f"{BYTE_ORDER_MARK}c b\t99 99", *EDGE_CASE_COUNT_LINES])
        ),
        "total_lines": [(5, "not the first line"), (2, " 40 ")],
        "probability_lines": list(
            enumerate([f"{BYTE_ORDER_MARK}a b c\t0.1", *EDGE_CASE_PROBABILITY_LINES])
        ),
        "word_pairs": [(pair_id, *pair) for pair_id, pair in enumerate(pairs)],
        "ngram_revisions": _generate_revisions(rng),
        "passages": _generate_passages(rng),
        "suggest_requests": _generate_requests(rng),
        "documents": list(enumerate(texts)),
        "conversations": [(1, "cat sat"), (1, "cat sat"), (2, None)],
        "benchmark": [(1, "Cat; la dog")],
    }


def _generate_ngram(rng: random.Random, n: int) -> str:
    vocabulary = [*WORDS, UNCOUNTED_WORD, ZERO_WORD]
    return " ".join(
        rng.choices(vocabulary, weights=[6] * 6 + [1] * (len(vocabulary) - 6), k=n)
    )


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.choices(rows, k=len(rows) // 8)


def _generate_ngram_lines(rng: random.Random) -> list[tuple]:
    records = [
        (word, year, rng.choice([0, 5, 20, 21, 43]))
        for word in WORDS
        for year in rng.sample(YEARS, 7)
    ]
    records += [
        (_generate_ngram(rng, 2), rng.choice(YEARS), rng.choice([0, 1, 1, 5, 9]))
        for _ in range(220)
    ]
    records += [
        (_generate_ngram(rng, 3), rng.choice(YEARS), rng.choice([0, 1, 1, 1, 12]))
        for _ in range(450)
    ]
    lines = [
        f"{ngram}\t{year}\t{2 * count + 1}\t{count}\t{count}"
        for ngram, year, count in records
    ] + EDGE_CASE_LINES
    sources = [
        "1gram/data-00",
        "2gram/data-00",
        "3gram/data-00",
        "",
        "../_odd name,%41",
    ]
    rng.shuffle(lines)
    return _add_duplicates(
        rng, [(i // 5, sources[i % 5], line) for i, line in enumerate(lines)]
    )


def _generate_revisions(rng: random.Random) -> list[tuple]:
    keys = [
        (_generate_ngram(rng, rng.randint(1, 3)), rng.choice(YEARS)) for _ in range(60)
    ]
    keys += [
        (None, 1950),
        ("אב", None),
        (" אב", 1950),
        ("של", 1950),
        ("אב בג גד זח", 1950),
        ("תת תת תת", -5),
    ]
    rows = []
    for revision_id in range(200):
        issued_at = START_TIME + timedelta(hours=rng.randrange(4))
        arrived_at = issued_at + timedelta(minutes=rng.choice([0, 5, 600]))
        rows.append(
            (
                revision_id,
                issued_at,
                arrived_at,
                *rng.choice(keys),
                rng.choice([None, 0, 3, 70, 2**31 - 1]),
            )
        )
    return _add_duplicates(rng, rows)


def _generate_passages(rng: random.Random) -> list[tuple]:
    edge_case_tokens = ["של", ",", "אב.", f"אב{NO_BREAK_SPACE}בג", "אבה", "בגד", "ד"]
    edge_case_tokens += ["אבגד", "גדאבזח", "דהוקרש", LONG_WORD + "אב"]
    texts = [None, "", " \n", "אב", "אב בג", "אב\tבג\x0bגד\r\nאב  בג"]
    for _ in range(60):
        tokens = (
            (
                rng.choice(edge_case_tokens)
                if rng.random() < 0.3
                else _generate_ngram(rng, 1)
            )
            for _ in range(rng.randint(3, 7))
        )
        texts.append(" ".join(tokens))
    rows = [
        (key, rng.choice([None, 1, 2]), rng.choice([None, -3, *YEARS]), text)
        for key, text in enumerate(texts)
    ]
    return [*rows, (-5, 3, 1950, None), (-6, 1, 1950, texts[-1])]


def _generate_requests(rng: random.Random) -> list[tuple]:
    rows = []
    for request_id in range(-10, 300):
        event_time = START_TIME + timedelta(minutes=rng.randrange(240))
        arrived_at = event_time + timedelta(
            seconds=rng.choice([0, 600, 600.000001, 172_800])
        )
        w1, w2, chosen = (
            (
                rng.choice([None, "", " אב", "של"])
                if rng.random() < 0.1
                else _generate_ngram(rng, 1)
            )
            for _ in range(3)
        )
        typed = rng.choice(
            [
                None,
                "",
                "",
                "א",
                "אב",
                "אבגד",
                "ב",
                "%",
                "_",
                "\\",
                LONG_WORD,
                LONG_WORD + "א",
            ]
        )
        device_id = rng.choice([None, 1, 2, 3])
        requested_at = rng.choice([event_time] * 9 + [None])
        rows.append(
            (request_id, device_id, requested_at, arrived_at, w1, w2, typed, chosen)
        )
    return _add_duplicates(rng, rows)
