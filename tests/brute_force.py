"""Pure-Python reference implementation of the corpus and its model, for verifying queries without Spark or SQL."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cached_property
from operator import itemgetter

import pyarrow.parquet as pq

from gramloom.sources.tables import SCHEMAS, table_path

TRIM_CHARS = "".join(map(chr, range(33)))

# A parsed raw line: (words, year, count).
Record = tuple[tuple[str, ...], int | None, int | None]


def tokens(text: str | None) -> list[str]:
    return re.findall(r"\S+", text or "", re.ASCII)


def safe_divide(numerator: float, denominator: float) -> float:
    return numerator / denominator if denominator else 0.0


def interpolation_weight(count: int) -> float:
    return (math.log(count + 1) + 1) / (math.log(count + 1) + 2)


def is_one_edit_apart(a: str, b: str) -> bool:
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(
        longer[:index] + longer[index + 1 :] == shorter for index in range(len(longer))
    )


def ngrams(words: Sequence[str], *orders: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + n])
        for n in orders
        for start in range(len(words) - n + 1)
    ]


def group_by_key(pairs: Iterable[tuple]) -> dict[object, list]:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def summed(pairs: Iterable[tuple]) -> Counter:
    return Counter({key: sum(values) for key, values in group_by_key(pairs).items()})


def rank_by_score(scores: Mapping) -> list[tuple]:
    """Return (rank, item, score) tuples, ordered by descending score and then by item."""
    return [
        (rank, *entry)
        for rank, entry in enumerate(
            sorted(scores.items(), key=lambda e: (-e[1], e[0])), start=1
        )
    ]


def parse_line(line: str) -> Record:
    fields = line.rstrip("\t").split("\t")
    words = tuple(fields[0].strip(TRIM_CHARS).split(" "))
    count = fields[-1].strip(TRIM_CHARS)
    has_count = re.fullmatch(r"\+?[0-9]+", count) and int(count) < 2**31
    has_year = len(fields) > 2 and re.fullmatch("[0-9]{4}", fields[1])
    return (
        words,
        int(fields[1]) if has_year else None,
        int(count) if has_count else None,
    )


def latest_revisions(corpus: Corpus) -> dict[tuple, tuple[dict, int]]:
    """Return the latest revision and the number of distinct revisions for each revised n-gram and year."""
    revisions = corpus.table("ngram_revisions")
    keyed_revisions = (
        ((tuple((row["ngram"] or "").split(" ")), row["pub_year"]), row)
        for row in revisions
    )
    return {
        key: (
            max(rows, key=itemgetter("issued_at", "revision_id")),
            len({row["revision_id"] for row in rows}),
        )
        for key, rows in group_by_key(keyed_revisions).items()
        if corpus.accepts(key[0]) and key[1] is not None
    }


class Corpus:
    """Reference corpus backed by a data directory. ``records`` defaults to the valid records in its raw lines."""

    def __init__(self, folder: str, records: list[Record] | None = None) -> None:
        self.folder = folder
        self.stop_words = {row["word"] for row in self.table("stop_words")}
        if records is None:
            records = self._accepted(
                parse_line(row["line"] or "") for row in self.table("ngram_lines")
            )
        self.records = records
        self.counts = summed((words, count) for words, _, count in records)
        self.total = sum(self.of_order(1).values())

    def _accepted(self, records: Iterable[Record]) -> list[Record]:
        return [
            record
            for record in records
            if record[2] is not None and self.accepts(record[0])
        ]

    def with_records(self, records: Iterable[Record]) -> Corpus:
        return Corpus(self.folder, self._accepted(records))

    def table(self, name: str) -> list[dict]:
        return pq.read_table(table_path(self.folder, name)).to_pylist()

    def rows(self, name: str) -> list[tuple]:
        columns = [column.split()[0] for column in SCHEMAS[name].split(",")]
        return [tuple(row[column] for column in columns) for row in self.table(name)]

    def prose_ngrams(self, name: str) -> Iterator[tuple[str, ...]]:
        for row in self.table(name):
            words = re.findall("[a-zà-öø-ÿ]+", (row["text"] or "").lower())
            yield from filter(
                {"the", "of", "and", "de", "la", "der"}.isdisjoint,
                ngrams(words, 1, 2, 3),
            )

    def good_ngrams(self, text: str | None, *orders: int) -> list[tuple[str, ...]]:
        return list(filter(self.accepts, ngrams(tokens(text), *orders)))

    def accepts(self, words: Sequence[str]) -> bool:
        return len(words) <= 3 and all(map(self.is_good, words))

    def is_good(self, word: str) -> bool:
        return bool(re.fullmatch("[א-ת]+", word)) and word not in self.stop_words

    def count(self, *words: str) -> int:
        return self.counts[words]

    def of_order(self, n: int) -> dict[tuple[str, ...], int]:
        return {words: count for words, count in self.counts.items() if len(words) == n}

    def seen(self, n: int) -> dict[tuple[str, ...], int]:
        return {words: count for words, count in self.of_order(n).items() if count}

    def ratios(self, w1: str, w2: str, w3: str) -> tuple[float, float, float]:
        c = self.count
        return (
            safe_divide(c(w3), self.total),
            safe_divide(c(w2, w3), c(w2)),
            safe_divide(c(w1, w2, w3), c(w1, w2)),
        )

    def bigram_score(self, w2: str, w3: str) -> float:
        (p_unigram, p_bigram, _), bigram_weight = self.ratios(
            "", w2, w3
        ), interpolation_weight(self.count(w2, w3))
        return bigram_weight * p_bigram + (1 - bigram_weight) * p_unigram

    def score(self, w1: str, w2: str, w3: str) -> float:
        trigram_weight = interpolation_weight(self.count(w1, w2, w3))
        return trigram_weight * self.ratios(w1, w2, w3)[2] + (
            1 - trigram_weight
        ) * self.bigram_score(w2, w3)

    @cached_property
    def model(self) -> dict[tuple[str, str], dict[str, float]]:
        scores_by_context = defaultdict(dict)
        for w1, w2, w3 in self.of_order(3):
            if (w2, w3) in self.counts:
                has_nonzero_denominators = (
                    self.total and self.count(w2) and self.count(w1, w2)
                )
                scores_by_context[w1, w2][w3] = (
                    self.score(w1, w2, w3) if has_nonzero_denominators else 0.0
                )
        return dict(scores_by_context)

    @cached_property
    def ranked(self) -> dict[tuple[str, str], list[tuple[int, str, float]]]:
        return {
            context: rank_by_score(scores) for context, scores in self.model.items()
        }

    def best(self, w1: str, w2: str) -> str | None:
        return self.ranked[w1, w2][0][1] if (w1, w2) in self.ranked else None

    @cached_property
    def yearly(self) -> Counter:
        return summed(
            ((words, year), count)
            for words, year, count in self.records
            if year is not None
        )

    @cached_property
    def decades(self) -> dict[int, Corpus]:
        by_decade = group_by_key(
            (record[1] // 10 * 10, record)
            for record in self.records
            if record[1] is not None
        )
        return {
            decade: Corpus(self.folder, records)
            for decade, records in by_decade.items()
        }

    def windows(self) -> Iterator[tuple[str, str, str]]:
        for passage in self.table("passages"):
            yield from self.good_ngrams(passage["text"], 3)
