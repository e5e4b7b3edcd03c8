import math
import random
import re
import zlib
from collections import Counter
from functools import cache
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import when

from gramloom.llm.expressions import in_fold
from gramloom.llm.language_id import fit_language_model, identify_languages
from gramloom.llm.output_codes import (
    build_code_matrix,
    minimum_distance,
    weighted_losses,
)
from gramloom.llm.queries import document_languages, read_corpus_table
from tests.comparing import assert_same_rows
from tests.llm.samples import (
    SYLLABLES,
    collect_by_id,
    documents,
    make_numbered_documents,
    make_edge_case_rows,
    prose,
)


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (0, prose(seed, lang=lang), lang) for lang in SYLLABLES for seed in range(10)
    ]
    return fit_language_model(documents(spark, examples))


def reference_buckets(text):
    content = b" " + re.sub(rb"[^a-z\x80-\xff]", b" ", text.lower().encode()) + b"   "
    starts = [
        start
        for start in range(len(content) - 3)
        if content[start : start + 2] != b"  "
    ]
    ngrams = (
        int.from_bytes(content[start : start + length], "little")
        for start in starts
        for length in (1, 2, 3, 4)
    )
    return [ngram * 0x9E3779B1 % 2**32 // 2**17 for ngram in ngrams]


def train_reference_classifier(signs, examples):
    """Return a function that maps a text's n-gram buckets to its margin for one code bit."""
    counts = {
        lang: Counter(bucket for buckets in examples[lang] for bucket in buckets)
        for lang in signs
    }

    @cache
    def log_ratio(bucket):
        groups = (
            [counts[lang] for lang in signs if signs[lang] == sign] for sign in (1, -1)
        )
        pos_freq, neg_freq = (
            fmean(hist[bucket] / hist.total() for hist in group) + 0.1 / 2**15
            for group in groups
        )
        return math.log(pos_freq / neg_freq)

    mean_ratios = {
        lang: fmean(map(log_ratio, counts[lang].elements())) for lang in signs
    }
    min_positive = min(mean_ratios[lang] for lang in signs if signs[lang] > 0)
    boundary = (
        min_positive + max(mean_ratios[lang] for lang in signs if signs[lang] < 0)
    ) / 2
    half_gap = max(
        min_positive - boundary,
        fmean(abs(value - boundary) for value in mean_ratios.values()) / 2,
    )
    return (
        lambda buckets: sum(log_ratio(bucket) - boundary for bucket in buckets)
        * 8
        / half_gap
        / (len(buckets) + 100)
    )


@pytest.mark.parametrize(
    ("classes", "distance"), [(2, 1), (3, 2), (4, 4), (5, 8), (6, 8), (40, 12)]
)
def test_decoding_corrects_bit_errors_below_half_the_minimum_distance(
    classes, distance
):
    code = build_code_matrix(classes)
    rng = np.random.default_rng(0)

    assert (
        minimum_distance(code) >= distance
        and (np.abs(code.sum(axis=0)) < classes).all()
    )
    for class_index, codeword in enumerate(code):
        margins = 3.0 * codeword
        margins[rng.permutation(len(codeword))[: (distance - 1) // 2]] *= -1
        assert (
            weighted_losses(margins, code, np.ones(code.shape)).argmin() == class_index
        )


def test_weighted_losses_downweight_unreliable_bits():
    code = np.array([[1, 1], [-1, -1]])
    margins = np.array([2.0, -3.0])

    assert weighted_losses(margins, code, np.ones((2, 2))).argmin() == 1
    assert weighted_losses(margins, code, np.array([[1, 0.5], [1, 0.5]])).argmin() == 0


def test_identifies_unseen_texts_and_flags_mixed_or_short_texts_as_ambiguous(
    spark, model
):
    mixed = prose("mixed", lang="north") + " " + prose("mixed", lang="south")
    texts = [*(prose("unseen", lang=lang) for lang in SYLLABLES), mixed, "a"]

    rows = collect_by_id(
        identify_languages(make_numbered_documents(spark, texts), model)
    )

    assert [
        (rows[doc_id].lang_pred, rows[doc_id].ambiguous) for doc_id in range(4)
    ] == [(x, False) for x in SYLLABLES]
    assert rows[4].ambiguous and {rows[4].lang_pred, rows[4].runner_up} == {
        "north",
        "south",
    }
    assert rows[5].ambiguous


def test_prediction_uses_full_length_of_long_text(model):
    text = prose(0, 8_000, "north") + " " + prose(0, 30_000, "south")

    assert model.decode(model.margins(text))[0] == "south"


def test_distinguishes_many_languages_with_shared_alphabet(spark):
    rng = random.Random(0)
    syllables = {
        f"l{n}": ["".join(rng.choices("abcdefghijklmnop", k=2)) for _ in range(30)]
        for n in range(24)
    }

    def make_docs(num_words):
        words = {
            lang: ["".join(rng.choices(pool, k=3)) for _ in range(num_words)]
            for lang, pool in syllables.items()
        }
        return documents(
            spark,
            [(int(lang[1:]), " ".join(tokens), lang) for lang, tokens in words.items()],
        )

    rows = identify_languages(
        make_docs(60), fit_language_model(make_docs(2000))
    ).collect()

    assert all(row.lang_pred == f"l{row.doc_id}" for row in rows)


def test_scales_to_hundreds_of_languages(spark, tmp_path):
    def make_text(lang_index, seed):
        letters = [chr(0x4E00 + 8 * lang_index + offset) for offset in range(8)]
        return " ".join(
            "".join(random.Random(f"{seed} {i}").choices(letters, k=3))
            for i in range(30)
        )

    rows = [
        (doc_id, make_text(doc_id % 700, doc_id), f"l{doc_id % 700}")
        for doc_id in range(2100)
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    results = document_languages(spark, str(tmp_path)).collect()

    train_langs = {f"l{row.doc_id % 700}" for row in results if not row.held_out}
    assert (
        len(results) == len(rows)
        and len(train_langs) > 600
        and {row.lang_pred for row in results} <= train_langs
    )
    assert np.mean([row.lang_pred == f"l{row.doc_id % 700}" for row in results]) > 0.9


def test_report_matches_python_reference(spark, tmp_path):
    rows = [
        (n, prose(n, 1 + n % 7 * 5, lang) + " 12!", lang)
        for n, lang in enumerate(["west", "east", "north"] * 9)
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    code = {"east": (-1, 1, -1), "north": (1, -1, -1), "west": (1, 1, 1)}
    train_set = [
        (reference_buckets(text), lang)
        for n, text, lang in rows
        if zlib.crc32(str(n).encode()) % 4 != 2
    ]
    examples = {
        lang: [buckets for buckets, label in train_set if label == lang]
        for lang in code
    }
    classifiers = [
        train_reference_classifier(
            {lang: codeword[bit] for lang, codeword in code.items()}, examples
        )
        for bit in range(3)
    ]

    def compute_loss(lang, buckets):
        pairs = list(zip(classifiers, code[lang]))
        weights = [
            1 + sum(classifier(example) * sign > 0 for example in examples[lang])
            for classifier, sign in pairs
        ]
        return fmean(
            [
                math.log1p(math.exp(-sign * classifier(buckets)))
                for classifier, sign in pairs
            ],
            weights,
        )

    results = collect_by_id(document_languages(spark, str(tmp_path)))

    for doc_id, text, _ in rows:
        likelihoods = {
            lang: math.exp(-compute_loss(lang, reference_buckets(text)))
            for lang in code
        }
        assert results[doc_id].lang_pred == max(likelihoods, key=likelihoods.get)
        assert results[doc_id].score == pytest.approx(
            max(likelihoods.values()) / sum(likelihoods.values()), rel=1e-4
        )


def test_ties_resolve_to_first_language_in_sort_order(spark):
    tied_model = fit_language_model(
        documents(spark, [(0, prose(0), lang) for lang in ("b", "B")])
    )

    assert identify_languages(
        make_numbered_documents(spark, [prose(1)]), tied_model
    ).collect() == [(0, "B", 0.5, "b", True)]


def test_identifies_held_out_documents_without_label_leakage(
    spark, medium_dir, sample_documents, tmp_path
):
    docs = read_corpus_table(spark, medium_dir)
    mislabelled_df = docs.withColumn(
        "lang", when(in_fold("doc_id", 4, 2), "xx").otherwise(docs.lang)
    )
    mislabelled_df.drop("source").write.parquet(f"{tmp_path}/documents.parquet")

    rows = collect_by_id(document_languages(spark, medium_dir))

    held_out = [
        document
        for document in sample_documents
        if zlib.crc32(str(document["doc_id"]).encode()) % 4 == 2
    ]
    assert {document["doc_id"] for document in held_out} == {
        doc_id for doc_id, row in rows.items() if row.held_out
    }
    assert (
        np.mean(
            [
                rows[document["doc_id"]].lang_pred == document["lang"]
                for document in held_out
            ]
        )
        > 0.98
    )
    assert all(0 <= row.score <= 1 for row in rows.values())
    assert_same_rows(document_languages(spark, str(tmp_path)).collect(), rows.values())


def test_texts_without_letters_are_undetermined(spark, model):
    rows = identify_languages(
        make_numbered_documents(spark, [None, "", " \n", "12 ½ !?", "😀 \u0301"]), model
    ).collect()

    assert [row[1:] for row in rows] == [("und", 0.0, None, True)] * 5


def test_handles_edge_case_rows_single_language_and_empty_input(odd_docs, no_docs):
    result_df = identify_languages(odd_docs, fit_language_model(odd_docs)).select(
        "doc_id", "lang_pred"
    )

    expected = [
        (doc_id, lang or "west" if (text or "").strip() else "und")
        for doc_id, text, lang, _ in make_edge_case_rows()
    ]
    assert_same_rows(result_df.collect(), expected)
    east_model = fit_language_model(odd_docs.filter("lang = 'east'"))
    empty_model = fit_language_model(no_docs)
    assert {
        row.lang_pred for row in identify_languages(odd_docs, east_model).collect()
    } == {"east", "und"}
    assert {
        row.lang_pred for row in identify_languages(odd_docs, empty_model).collect()
    } == {"und"}
    assert identify_languages(no_docs, east_model).collect() == []
