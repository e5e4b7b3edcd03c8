import itertools
import random
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from gramloom.llm.passage_dedup import remove_repeated_passages
from gramloom.llm.queries import PASSAGE_DEDUP_CONFIG, deduplicated_texts
from gramloom.llm.text_units import DedupUnitConfig, remove_spans, hash_units
from gramloom.sources.scratch import materialize
from tests.comparing import assert_same_rows
from tests.llm.samples import (
    collect_by_id,
    make_numbered_documents,
    make_edge_case_rows,
    prose,
)

LINE_UNITS = DedupUnitConfig(min_words=1, passage_words=None)


def outside(text, spans):
    for start, end, *_ in reversed(spans):
        text = text[:start] + text[end:]
    return text


def deduplicate_texts(spark, texts, config=DedupUnitConfig()):
    rows = collect_by_id(
        remove_repeated_passages(make_numbered_documents(spark, texts), config)
    )
    assert all(
        outside(text, rows[doc_id].removed) == rows[doc_id].text
        for doc_id, text in enumerate(texts)
    )
    return [rows[doc_id].text for doc_id in range(len(texts))]


@pytest.mark.parametrize("threshold", ["10m", "-1"], ids=["broadcast", "shuffled"])
def test_line_dedup_matches_set_based_reference(spark, configure, threshold):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    rng = random.Random(0)
    lines = [f"line {i}" for i in range(600)] + ["the hot line"] * 300
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 6))) for _ in range(300)]
    seen = set()

    expected = [
        "\n".join(
            line for line in text.split("\n") if not (line in seen or seen.add(line))
        )
        for text in texts
    ]
    assert deduplicate_texts(spark, texts, LINE_UNITS) == expected


def test_report_removes_short_boilerplate_and_keeps_adjacent_lines_and_incidental_duplicates(
    spark, tmp_path
):
    # The notices are synthetic test data.
    notices = ["All rights reserved.", " ALL  rights\treserved.\r"]
    texts = [
        f"😀{n} ends alike\n{notices[n % 2]}\nThe story {n}\nHome" for n in range(6)
    ]
    texts += [
        "Summary\nReleased under an open licence.\none",
        "Summary\nReleased under an open licence.\ntwo",
    ]
    make_numbered_documents(spark, texts).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    rows = collect_by_id(deduplicated_texts(spark, str(tmp_path)))

    expected = [f"😀{n} ends alike The story {n}" for n in range(1, 6)]
    assert [" ".join(rows[n].text.split()) for n in range(1, 6)] == expected
    assert [rows[n].text for n in (0, 6, 7)] == [texts[0], texts[6], "Summary\ntwo"]


@pytest.mark.parametrize("threshold", ["10m", "-1"], ids=["broadcast", "shuffled"])
def test_short_line_dedup_matches_count_based_reference(spark, configure, threshold):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    rng = random.Random(0)
    lines = [" ".join([f"w{i}"] * (1 + i % 6)) for i in range(400)] + ["hot"] * 200
    texts = [rng.choices(lines, k=rng.randint(1, 6)) for _ in range(300)] + [
        ["echo"] * 6,
        ["aye"] * 5,
    ]
    line_counts = Counter(line for text in texts for line in text)
    seen = set()

    def should_keep(line):
        is_rare = (line_counts[line] - 1) * len(
            line.split()
        ) < PASSAGE_DEDUP_CONFIG.min_repeated_words
        return is_rare or not (line in seen or seen.add(line))

    expected = ["\n".join(filter(should_keep, text)) for text in texts]
    assert (
        deduplicate_texts(
            spark, ["\n".join(text) for text in texts], PASSAGE_DEDUP_CONFIG
        )
        == expected
    )


def test_units_are_normalised_and_offsets_count_code_points(spark):
    texts = ["Café  Straße", "😀😀\n\tCAFE\N{COMBINING ACUTE ACCENT} STRASSE\r\n\nend"]

    rows = collect_by_id(
        remove_repeated_passages(make_numbered_documents(spark, texts), LINE_UNITS)
    )

    assert (rows[1].text, rows[1].removed) == ("😀😀\r\n\nend", [(2, 17, "line")])


def test_paragraph_dedup_ignores_line_breaks(spark):
    texts = ["a b\nc\n\nd", "x\n \na\nb c\n\nc"]

    assert deduplicate_texts(spark, texts, DedupUnitConfig("paragraph", 1, None)) == [
        texts[0],
        "x\n \nc",
    ]


def test_fully_removes_duplicate_fifty_word_passages_and_preserves_other_text(spark):
    passages = [prose(f"passage {i}", 50, line_words=50).split() for i in range(60)]
    base_docs = [prose(f"host {i}", 200, line_words=200).split() for i in range(120)]
    texts = [
        " ".join(words[:n] + passages[n % 60] + words[n:])
        for n, words in enumerate(base_docs)
    ]
    quoting_texts = [
        f"A greeting that all share.\n{prose(n)} {' '.join(passages[0][:30])} {prose(-n)}"
        for n in range(1, 20)
    ]

    results = deduplicate_texts(spark, texts + quoting_texts)

    assert results[:60] == texts[:60] and results[120:] == quoting_texts
    assert [text.split() for text in results[60:120]] == base_docs[60:]


def test_removes_duplicate_prefix_regardless_of_text_length(spark):
    prefix = prose("opening", 40).split()
    suffixes = [
        [f"own{length}x{i}" for i in range(length - 40)]
        for length in (90, 40, 41, 49, 50, 51)
    ]

    results = deduplicate_texts(
        spark, [" ".join(prefix + suffix) for suffix in suffixes], PASSAGE_DEDUP_CONFIG
    )

    assert [text.split() for text in results[1:]] == suffixes[1:]


def test_passage_dedup_matches_sliding_window_reference(spark, tmp_path):
    rng = random.Random(0)
    unique_words = (f"own{i}" for i in itertools.count())
    passages = [[f"p{i}w{j}" for j in range(rng.randint(50, 120))] for i in range(25)]
    documents, seen, expected = [], set(), []
    for _ in range(80):
        fillers = [
            list(itertools.islice(unique_words, rng.randint(1, 60)))
            for _ in range(rng.randint(1, 4))
        ]
        documents.append(
            [
                *fillers[0],
                *(
                    word
                    for filler in fillers[1:]
                    for word in rng.choice(passages) + filler
                ),
            ]
        )
    for words in documents:
        windows = enumerate(zip(*(words[offset:] for offset in range(50))))
        repeated = {
            start + offset
            for start, ngram in windows
            if ngram in seen or seen.add(ngram)
            for offset in range(50)
        }
        expected.append(
            [word for position, word in enumerate(words) if position not in repeated]
        )
    make_numbered_documents(spark, list(map(" ".join, documents))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    rows = collect_by_id(deduplicated_texts(spark, str(tmp_path)))

    assert [rows[doc_id].text.split() for doc_id in range(80)] == expected != documents


def test_removed_spans_report_match_kind(spark):
    line, long_line, passage = (
        prose(seed, length, line_words=99)
        for seed, length in [("a", 45), ("b", 60), ("c", 55)]
    )
    short_line = "Five words in a line"
    texts = [
        f"{line}\n{short_line}\nfirst {passage}",
        f"{line}\n\n{short_line}\nx {passage} y\n{long_line}\nz\n{long_line}",
    ]
    texts.append(f"{short_line}\n{passage} end")

    rows = collect_by_id(
        remove_repeated_passages(
            make_numbered_documents(spark, texts), PASSAGE_DEDUP_CONFIG
        )
    )

    assert [[span.kind for span in rows[n].removed] for n in range(3)] == [
        [],
        ["line", "passage", "line"],
        ["passage"],
    ]


def test_removes_frequent_passage_exactly_and_shuffles_texts_once(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    passage = prose("licence", 70, "east", line_words=9)
    variants = [passage, passage.upper(), passage.replace("\n", " \t ")]
    texts = [f"😀{n} before{n} {variants[n % 3]} after{n}" for n in range(300)]

    result_df = remove_repeated_passages(
        materialize(make_numbered_documents(spark, texts))
    )
    rows = collect_by_id(result_df)

    assert [rows[n].text for n in range(300)] == [
        texts[0],
        *(f"😀{n} before{n} after{n}" for n in range(1, 300)),
    ]
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(
        r"ReusedExchange \[key#\w+, doc_id#\w+, text#\w+\], Exchange hashpartitioning\(key",
        plan,
    )


def test_removes_duplicate_passage_within_document_exactly(spark):
    passages = [prose(i, 50 + i, line_words=200) for i in range(30)]

    results = deduplicate_texts(
        spark, [f"one {passage} two three {passage} four" for passage in passages]
    )

    assert results == [f"one {passage} two three four" for passage in passages]


def test_self_repeating_text_keeps_first_occurrence(spark):
    lines = prose(0, 100, line_words=10)

    assert deduplicate_texts(spark, ["la " * 5000, f"{lines}\n{lines}"]) == [
        " ".join(["la"] * 33),
        lines,
    ]


@given(st.text(st.sampled_from("ab \n\u2000\u0301İ\x1c¨😀"), max_size=60))
def test_removes_only_previously_seen_whole_words(text):
    duplicate_spans = [
        span
        for digest, *span, _ in hash_units(
            text, DedupUnitConfig(min_words=1, passage_words=3)
        )
        if digest is None
    ]

    remaining, removed = remove_spans(text, duplicate_spans)

    assert remaining == outside(text, removed) and set(remaining.split()) == set(
        text.split()
    )


def test_sample_corpus_keeps_unseen_words_and_has_no_intact_long_duplicates(
    spark, medium_dir, sample_documents
):
    rows = collect_by_id(deduplicated_texts(spark, medium_dir))
    seen_words = set()
    seen_ngrams = set()

    for document in sorted(sample_documents, key=lambda document: document["doc_id"]):
        text, row = document["text"], rows[document["doc_id"]]
        assert row.text == outside(text, row.removed) and row.removed_chars == len(
            text
        ) - len(row.text)
        bounds = [
            0,
            *(offset for span in row.removed for offset in span[:2]),
            len(text),
        ]
        for start, end in zip(bounds[::2], bounds[1::2]):
            retained_words = text[start:end].casefold().split()
            assert not seen_ngrams & {
                hash(tuple(retained_words[i : i + 50]))
                for i in range(len(retained_words) - 49)
            }
            seen_words.update(retained_words)
        words = text.casefold().split()
        assert seen_words >= set(words)
        seen_ngrams.update(
            hash(tuple(words[i : i + 50])) for i in range(len(words) - 49)
        )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    expected = [row[:2] for row in make_edge_case_rows()]
    expected[1], expected[5] = (1, ""), (None, "")

    assert_same_rows(
        remove_repeated_passages(odd_docs).drop("removed").collect(), expected
    )
    assert remove_repeated_passages(no_docs).collect() == []
    assert_same_rows(
        remove_repeated_passages(odd_docs, PASSAGE_DEDUP_CONFIG)
        .drop("removed")
        .collect(),
        expected,
    )
    assert remove_repeated_passages(no_docs, PASSAGE_DEDUP_CONFIG).collect() == []
