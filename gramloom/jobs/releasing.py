"""Add new books to a model and release the result only if it does not regress on logged requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from gramloom.jobs.counting import RawCorpus, count_corpus
from gramloom.operators.counts import NgramCounts
from gramloom.operators.model import CONTEXT_COLUMNS, best_continuations, probabilities
from gramloom.operators.running_text import token_ngrams, within_books
from gramloom.operators.words import WORD_COLUMNS, WordFilter, split_words
from gramloom.sources import files
from gramloom.sources.scratch import materialize
from gramloom.sources.versioned import VersionedTable


def get_release_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the versioned table that :func:`release_model` publishes to. Readers always see a complete model."""
    return VersionedTable(
        spark, f"{output}/model", "w1 STRING, w2 STRING, w3 STRING, p DOUBLE"
    )


def release_model(
    corpus: RawCorpus, passages: DataFrame, requests: DataFrame, output: str
) -> dict[str, object]:
    """Publish a baseline model from ``corpus``, then promote a candidate that adds ``passages`` unless hits decrease.

    A hit is a request whose chosen word is the top prediction for its context. Both models are built from the inputs
    alone, so reruns never double-count a book. The run stops at the first failure. The returned report, also written
    to ``report.json``, contains each stage's input and output record counts, both hit counts and the ``decision``.
    """
    spark = passages.sparkSession
    release_table = get_release_table(spark, output)
    files.write_report(spark, output, {"decision": "pending"})

    count_result = count_corpus(spark, corpus, f"{output}/quarantine")
    release_table.replace(
        release_table.next_version(), probabilities(NgramCounts(count_result.counts))
    )
    old_model = release_table.read()

    book_counts = materialize(_count_ngrams_by_book(passages, corpus.words))
    merged_counts = (
        count_result.counts.union(book_counts)
        .groupBy("n", *WORD_COLUMNS)
        .agg(F.sum("total").alias("total"))
    )
    new_model = materialize(probabilities(NgramCounts.store(merged_counts)))

    choices = requests.groupBy(*CONTEXT_COLUMNS, col("chosen").alias("w3")).agg(
        count_distinct("request_id").alias("times")
    )
    choices = materialize(choices.dropna())
    old_hits = _count_hits(old_model, choices)
    new_hits = _count_hits(new_model, choices)
    if new_hits >= old_hits:
        release_table.replace(release_table.next_version(), new_model)

    num_corpus_ngrams = count_result.ngrams
    num_book_ngrams = book_counts.count()
    report = {
        "count": count_result.line_figures | {"records_out": num_corpus_ngrams},
        "old_model": {
            "records_in": num_corpus_ngrams,
            "records_out": old_model.count(),
        },
        "new_books": {"records_in": passages.count(), "records_out": num_book_ngrams},
        "new_model": {
            "records_in": num_corpus_ngrams + num_book_ngrams,
            "records_out": new_model.count(),
        },
        "replay": {
            "records_in": requests.count(),
            "records_out": _count_requests(choices),
        },
        "old_hits": old_hits,
        "new_hits": new_hits,
        "decision": "released" if new_hits >= old_hits else "rejected",
    }
    files.write_report(spark, output, report)
    return report


def _count_ngrams_by_book(passages: DataFrame, words: WordFilter) -> DataFrame:
    """Count the distinct books containing each n-gram of valid tokens, matching how the raw lines are counted."""
    book_ngrams = within_books(
        passages, lambda books: token_ngrams(books, words, "book_id").distinct()
    )
    ngram_counts = book_ngrams.groupBy("ngram").agg(count("book_id").alias("total"))
    return split_words(ngram_counts).select("n", *WORD_COLUMNS, "total")


def _count_hits(model: DataFrame, choices: DataFrame) -> int:
    return _count_requests(choices.join(best_continuations(model), list(WORD_COLUMNS)))


def _count_requests(choices: DataFrame) -> int:
    return choices.agg(F.sum("times")).first()[0] or 0
