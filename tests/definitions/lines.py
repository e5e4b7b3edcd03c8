"""Reference implementations of queries over raw lines and the text inputs of downstream stages."""

import hashlib
import math
import re
import unicodedata
from collections import Counter

from tests.brute_force import (
    TRIM_CHARS,
    group_by_key,
    parse_line,
    tokens,
    interpolation_weight,
)


def _classify_line(corpus, line):
    if line is None:
        return "null_line"
    words, _, count = parse_line(line)
    if len(words) > 3:
        return "too_long"
    if count is None:
        return "bad_count"
    if corpus.stop_words & set(words):
        return "stop_word"
    return "accepted" if corpus.accepts(words) else "bad_word"


def _accepted(corpus):
    for record_no, source, line in corpus.rows("ngram_lines"):
        if _classify_line(corpus, line) == "accepted":
            yield source, record_no, *parse_line(line)


def _get_counted_records(corpus):
    parsed = (
        parse_line(line)
        for _, _, line in corpus.rows("ngram_lines")
        if line is not None
    )
    return [(words, count) for words, _, count in parsed if count is not None]


def line_verdicts(corpus):
    for record_no, source, line in corpus.rows("ngram_lines"):
        words, year, count = parse_line(line or "")
        ngram = (None, None) if line is None else (" ".join(words), len(words))
        yield source, record_no, *ngram, year, count, _classify_line(corpus, line)


def line_rejection_report(corpus):
    status_counts = Counter(
        (source, _classify_line(corpus, line))
        for _, source, line in corpus.rows("ngram_lines")
    )
    return [(*key, line_count) for key, line_count in status_counts.items()]


def strict_count_check(corpus):
    for (record_no, source, line), occurrences in Counter(
        corpus.rows("ngram_lines")
    ).items():
        raw_count = (line or "").rstrip("\t").split("\t")[-1].strip(TRIM_CHARS)
        is_int32 = (
            re.fullmatch("[+-]?[0-9]+", raw_count)
            and -(2**31) <= int(raw_count) < 2**31
        )
        if line is not None and len(parse_line(line)[0]) <= 3 and not is_int32:
            yield source, record_no, raw_count, occurrences


def ngram_file_import(corpus):
    for source, record_no, words, year, count in _accepted(corpus):
        yield source, record_no, len(words), *(*words, None, None)[:3], year, count


def local_aggregation_report(corpus):
    for source, ngrams in group_by_key(
        (row[0], row[2]) for row in _accepted(corpus)
    ).items():
        yield source, len(ngrams), len(set(ngrams)), len(ngrams) / len(set(ngrams))


def repeated_record_report(corpus):
    for (words, year), rows in group_by_key(
        (row[2:4], row) for row in _accepted(corpus)
    ).items():
        total, deduplicated_total = (
            sum(row[-1] for row in records) for records in (rows, set(rows))
        )
        if year is not None and len(rows) > 1:
            yield " ".join(words), year, len(rows), len(
                set(rows)
            ), total, total - deduplicated_total


def stop_word_impact(corpus):
    hebrew_records = [
        row
        for row in _get_counted_records(corpus)
        if re.fullmatch("[א-ת]+( [א-ת]+){0,2}", " ".join(row[0]))
    ]
    for stop_word in corpus.stop_words:
        matches = [
            (words, count) for words, count in hebrew_records if stop_word in words
        ]
        exclusive_total = sum(
            count
            for words, count in matches
            if corpus.stop_words & set(words) == {stop_word}
        )
        yield stop_word, len(dict(matches)), sum(
            count for _, count in matches
        ), exclusive_total


def pointed_word_recovery(corpus):
    def strip_marks(word):
        return re.sub(
            "[\u0591-\u05c7\u200e\u200f\ufeff]", "", unicodedata.normalize("NFD", word)
        )

    for normalized, rows in group_by_key(
        (tuple(map(strip_marks, row[0])), row) for row in _get_counted_records(corpus)
    ).items():
        variants = [(words, count) for words, count in rows if words != normalized]
        if variants and corpus.accepts(normalized):
            yield " ".join(normalized), len(dict(variants)), *(
                sum(count for _, count in records) for records in (variants, rows)
            )


def _parse_count_lines(corpus):
    counts_by_ngram = {}
    for _, line in corpus.rows("count_lines"):
        fields = (line or "").rstrip("\t").split("\t")
        if len(fields) in (2, 3):
            words, raw_counts = (
                tokens(field.strip(TRIM_CHARS)) for field in fields[:2]
            )
            counts = [
                int(text)
                for text in raw_counts[: len(words)]
                if re.fullmatch(r"\+?[0-9]+", text)
            ]
            if (
                len(words) in (2, 3)
                and len(counts) == len(words)
                and max(counts) < 2**63
            ):
                ngram = tuple(reversed(words))
                counts_by_ngram[ngram] = max(counts, counts_by_ngram.get(ngram, []))
    return counts_by_ngram


def count_line_conflicts(corpus):
    reported_counts = []
    for ngram, values in _parse_count_lines(corpus).items():
        reported_counts += [(ngram[1:2], values[-2]), (ngram[:2], values[-1])]
    return [
        (" ".join(w), len(counts), min(counts), max(counts))
        for w, counts in group_by_key(reported_counts).items()
        if len(set(counts)) > 1
    ]


def _score_count_lines(corpus, max_unigram_prob):
    counts_by_ngram = _parse_count_lines(corpus)
    c0 = int(min(corpus.rows("total_lines"))[1].strip(TRIM_CHARS) or 1)
    for ngram in counts_by_ngram:
        if len(ngram) == 3 and ngram[1:] in counts_by_ngram:
            n1, n2, n3, c1, c2 = *counts_by_ngram[ngram[1:]], *counts_by_ngram[ngram]
            p = 0.0
            if c0 and c1 and c2:
                bigram_prob = interpolation_weight(n2) * n2 / c1 + (
                    1 - interpolation_weight(n2)
                ) * min(n1 / c0, max_unigram_prob)
                p = (
                    interpolation_weight(n3) * n3 / c2
                    + (1 - interpolation_weight(n3)) * bigram_prob
                )
            yield *ngram, p, n1 > c0


def probability_stage(corpus):
    by_suffix = group_by_key(
        (row[1:3], row[:4]) for row in _score_count_lines(corpus, math.inf)
    )
    return map(min, by_suffix.values())


def probability_stage_capped(corpus):
    return _score_count_lines(corpus, 1)


def order_stage(corpus):
    entries = []
    for _, line in corpus.rows("probability_lines"):
        parts = tokens(trimmed := (line or "").strip(TRIM_CHARS))
        is_number = len(parts) >= 4 and re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", parts[3]
        )
        if trimmed.count("\t") == 1 and is_number and math.isfinite(float(parts[3])):
            entries.append(((" ".join(parts[:2]), -float(parts[3])), parts[2]))
    for position, ((context, negated_prob), tied_words) in enumerate(
        sorted(group_by_key(entries).items()), start=1
    ):
        yield position, *context.split(" "), min(tied_words), -negated_prob


def repacked_corpus(corpus):
    non_null_lines = (
        (record_no, line)
        for record_no, _, line in corpus.rows("ngram_lines")
        if line is not None
    )
    for n, records in group_by_key(
        (min(len(parse_line(line)[0]), 3), (record_no, line))
        for record_no, line in non_null_lines
    ).items():
        digests = (
            hashlib.md5(f"{record_no}\t{line}".encode()).digest()[:3]
            for record_no, line in records
        )
        yield n, len(records), sum(len(line.encode()) for _, line in records), sum(
            map(int.from_bytes, digests)
        )
