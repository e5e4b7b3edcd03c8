"""PII detection tests. All addresses, numbers and credentials are synthetic or published test values."""

import hashlib
import random
import re

import pytest

from gramloom.llm.pii import find_pii
from gramloom.llm.queries import personal_data_report
from tests.llm.samples import (
    collect_by_id,
    make_numbered_documents,
    make_edge_case_rows,
)


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def luhn(text):
    digit_sums = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return 14 <= len(extract_digits(text)) <= 19 and sum(digit_sums) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def find_core_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_spans(spark, texts, **options):
    rows = collect_by_id(find_pii(make_numbered_documents(spark, texts), **options))
    return [rows[doc_id].spans for doc_id in range(len(texts))]


def test_core_spans_match_reference_patterns_on_fuzzed_texts(spark):
    rng = random.Random(0)
    parts = [
        *"@@..  -+_(1",
        "a",
        "b.c",
        "é",
        "😀",
        "\n",
        "255",
        "256",
        "007",
        "1.2.3.4",
        "x@y.z",
        "4111111111111111",
    ]
    parts += [
        "4111 1111-1111 1111",
        "+1 (555) 010-0199",
        "+30569309025904",
        "0000000000001",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(3000)]
    texts += ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "999.1.2.3.4", "4111111111111111@x.y"]

    for text, spans in zip(texts, detect_spans(spark, texts)):
        assert [
            span[:3] for span in spans if span.kind in REFERENCE_PATTERNS
        ] == find_core_spans(text), text


def test_report_counts_and_hashes_core_spans(spark, medium_dir, sample_documents):
    report = collect_by_id(personal_data_report(spark, medium_dir))

    assert len(report) == len(sample_documents)
    for document in sample_documents:
        row, spans = report[document["doc_id"]], find_core_spans(document["text"])
        formatted_spans = ["{}:{}:{}".format(*span) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(","))


def test_extended_pii_kinds_are_validated_by_checksum_or_context(spark):
    cases = {
        "pay to DE89 3704 0044 0532 0130 00 today": [
            ("iban", "DE89 3704 0044 0532 0130 00")
        ],
        "pay to GB82WEST12345698765432.": [("iban", "GB82WEST12345698765432")],
        "pay to GB83WEST12345698765432.": [],
        "My SSN is 078-05-1120": [("ssn", "078-05-1120")],
        "078-05-1120 (social security)": [("ssn", "078-05-1120")],
        "part 078-05-1120": [],
        "SSN 666-05-1120": [],
        "ssn" + " and so on" * 5 + " 078-05-1120": [],
        "Call (555) 010-0199": [("local_phone", "(555) 010-0199")],
        "recall (555) 010-0199": [],
        "call +1 (555) 010-0199": [("phone", "+1 (555) 010-0199")],
        'token = "madeup0123456789abcdef0123"': [
            ("secret", "madeup0123456789abcdef0123")
        ],
        "commit madeup0123456789abcdef0123": [],
        "the key is internationalizations": [],
    }

    for (text, expected), spans in zip(cases.items(), detect_spans(spark, list(cases))):
        assert [
            (span.kind, text[span.start : span.end]) for span in spans
        ] == expected, text


def test_context_words_raise_or_lower_score(spark):
    texts = ["client 10.0.0.1", "see 10.0.0.1", "version 10.0.0.1"]

    assert [spans[0].score for spans in detect_spans(spark, texts)] == pytest.approx(
        [1.0, 0.7, 0.55]
    )
    assert [len(spans) for spans in detect_spans(spark, texts, min_score=0.6)] == [
        1,
        1,
        0,
    ]


def test_long_inputs_and_many_matches_do_not_overflow_or_hang(spark):
    texts = [
        "7" * 500_000,
        "a" * 500_000 + " x@y.z",
        "x@y" + ".z" * 100_000,
        "1 " * 200_000,
        "é 1.2.3.4 " * 20_000,
    ]

    results = detect_spans(spark, texts)

    assert [len(spans) for spans in results] == [0, 1, 1, 0, 20_000]
    assert results[-1][-1][:3] == ("ip", 199_992, 199_999)


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert [row.spans for row in find_pii(odd_docs).collect()] == [[]] * len(
        make_edge_case_rows()
    )
    assert find_pii(no_docs).collect() == []


def test_iban_span_ends_at_country_specific_length(spark):
    # Example IBANs, not real accounts. Algeria is not in the IBAN registry.
    ibans = [
        "BE68 5390 0754 7034",
        "AT611904300234573201",
        "ES91 2100 0418 4502 0005 1332",
        "NO93 8601 1117 947",
    ]
    ibans.append("DZ58 0002 1000 0111 3000 0005 70")
    texts = [
        f"{iban} {suffix}"
        for iban in ibans
        for suffix in ("BIC ABCDBEBB", "2024", "is mine")
    ]

    rows = collect_by_id(find_pii(make_numbered_documents(spark, texts)))

    detected = [
        [text[s.start : s.end] for s in rows[n].spans if s.kind == "iban"]
        for n, text in enumerate(texts)
    ]
    assert detected == [[iban] for iban in ibans for _ in range(3)]
