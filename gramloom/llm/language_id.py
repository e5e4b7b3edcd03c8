"""Language identification with error-correcting output codes.

Each language is assigned a codeword. Each bit has a binary naive Bayes classifier over hashed byte n-grams that
separates the languages coded +1 from those coded -1. A text is assigned the language whose codeword is nearest to the
predicted bits, so the prediction tolerates a few classifier errors.

Training makes two passes over all labelled texts: one counts n-grams, the other measures the accuracy of each bit for
each language. Both passes pre-aggregate before the shuffle, so a dominant language does not cause task skew. The
n-gram counts stay distributed as Spark rows. The model has one weight per n-gram bucket and bit, and the number of
bits grows only logarithmically with the number of languages.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    inline,
    posexplode,
    sort_array,
    struct,
)

from gramloom.functions.vectors import vector_sum
from gramloom.llm.batches import map_rows, share
from gramloom.llm.keyed import select_and_spread
from gramloom.llm.output_codes import build_code_matrix, weighted_losses
from gramloom.operators.tuning import broadcast_if_small
from gramloom.sources.scratch import materialize
from gramloom.sources.tables import create_literal_df

UNDETERMINED = "und"

BUCKET_BITS = 15
MAX_NGRAM_LENGTH = 4

_NUM_BUCKETS = 2**BUCKET_BITS
_CHUNK_BYTES = 2**14

# A task flushes its partial counts once it has buffered this many languages.
_LANGUAGE_BATCH_SIZE = 128

# Fixed-point scale for relative frequencies, so that their sums do not depend on summation order.
_FREQUENCY_SCALE = 2**36

# Additive smoothing for relative frequencies, so that an unseen n-gram does not rule out a language.
_SMOOTHING = 0.1 / _NUM_BUCKETS

# The minimum per-bit margin of a long, typical text, and the n-gram count at which a text gets half that margin.
_TYPICAL_MARGIN = 8.0
_HALF_CONFIDENCE_NGRAMS = 100

_NON_LETTERS_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``code`` and ``accuracy`` have shape (languages, bits); ``weights`` has shape (buckets, bits)."""

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    accuracy: np.ndarray

    def margins(self, text: str) -> np.ndarray:
        """Return each bit's margin in favour of +1: the mean n-gram weight, shrunk towards zero for short texts."""
        weight_sum = np.zeros(self.code.shape[1])
        ngram_count = 0
        for buckets in _ngram_buckets(text):
            weight_sum += np.ones(len(buckets), np.float32) @ self.weights.take(
                buckets, axis=0
            )
            ngram_count += len(buckets)
        return weight_sum / (ngram_count + _HALF_CONFIDENCE_NGRAMS)

    def decode(self, margins: np.ndarray) -> tuple[str, float, str | None, float]:
        """Return the nearest language and its softmax score, followed by the runner-up and its score."""
        if len(self.languages) == 1:
            return self.languages[0], 1.0, None, 0.0
        losses = weighted_losses(margins, self.code, self.accuracy)
        scores = np.exp(losses.min() - losses)
        scores /= scores.sum()
        best, second = np.argsort(losses, kind="stable")[:2]
        return (
            self.languages[best],
            float(scores[best]),
            self.languages[second],
            float(scores[second]),
        )


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Train a model on all rows with a non-null ``lang`` and a letter in ``text``, including duplicate rows.

    There is no limit on the number of languages: each distinct ``lang`` adds a codeword and its per-bit accuracies.
    """
    examples = select_and_spread(docs, "lang", "text").filter(col("lang").isNotNull())
    profiles = materialize(_build_language_profiles(examples))
    languages = tuple(
        sorted(language for (language,) in profiles.select("lang").collect())
    )
    code = build_code_matrix(len(languages))
    model = LanguageModel(
        languages, code, _bit_weights(profiles, languages, code), np.ones(code.shape)
    )
    return replace(model, accuracy=_bit_accuracy(examples, model))


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` (0 to 1), ``runner_up`` and ``ambiguous`` for each input row.

    A prediction is ambiguous if its score exceeds the runner-up's by less than ``min_score_gap``, as with very short
    or mixed-language texts. Ties are broken by language in code point order. Null texts and texts without letters are
    labelled ``und``, scored 0 and flagged as ambiguous, as is every text if the model has no languages. Predictions
    depend only on the text. Null ids and duplicate rows are preserved. Other columns are dropped.
    """
    shared_model = share(docs.sparkSession, model)

    def predict_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            if shared_model.value.languages and _has_letter(text):
                language, score, runner_up, second_score = shared_model.value.decode(
                    shared_model.value.margins(text)
                )
                yield doc_id, language, score, runner_up, score - second_score < min_score_gap
            else:
                yield doc_id, UNDETERMINED, 0.0, None, True

    schema = "doc_id BIGINT, lang_pred STRING, score DOUBLE, runner_up STRING, ambiguous BOOLEAN"
    return map_rows(
        select_and_spread(docs, "doc_id", "text"), predict_partition, schema
    )


def _has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def _ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all byte n-grams in the lower-cased text, in chunks of bounded size.

    ASCII digits and punctuation are treated as spaces. Positions that start with two spaces are skipped.
    """
    content = (
        b" "
        + text.lower().encode().translate(_NON_LETTERS_TO_SPACE)
        + b" " * (MAX_NGRAM_LENGTH - 1)
    )
    windows = np.ndarray(
        len(content) - MAX_NGRAM_LENGTH + 1, "<u4", content, strides=(1,)
    )
    masks = np.array(
        [[256**length - 1] for length in range(1, MAX_NGRAM_LENGTH + 1)], np.uint32
    )
    for start in range(0, len(windows), _CHUNK_BYTES):
        chunk = windows[start : start + _CHUNK_BYTES].copy()
        ngrams = chunk[chunk & 0xFFFF != 0x2020] & masks
        # Fibonacci hashing: multiply by 2**32 divided by the golden ratio and keep the top bits.
        yield (ngrams.ravel() * np.uint32(0x9E3779B1)) >> (32 - BUCKET_BITS)


def _build_language_profiles(examples: DataFrame) -> DataFrame:
    """Return one row per ``lang``, with ``cells`` listing each non-empty n-gram ``bucket`` and its ``frequency``."""

    def count_ngrams(rows: Iterator[tuple]) -> Iterator[tuple]:
        counts = defaultdict(lambda: np.zeros(_NUM_BUCKETS, np.int64))
        for language, text in rows:
            for buckets in _ngram_buckets(text) if _has_letter(text) else ():
                np.add.at(counts[language], buckets, 1)
            if len(counts) == _LANGUAGE_BATCH_SIZE:
                yield from _flush_counts(counts)
        yield from _flush_counts(counts)

    partial_counts = map_rows(
        examples,
        count_ngrams,
        "lang STRING, bucket ARRAY<BIGINT>, ngrams ARRAY<BIGINT>",
    )
    exploded = partial_counts.select("lang", inline(arrays_zip("bucket", "ngrams")))
    bucket_counts = exploded.groupBy("lang", "bucket").agg(
        F.sum("ngrams").alias("ngrams")
    )
    sorted_cells = sort_array(collect_list(struct("bucket", "ngrams")))
    profiles = bucket_counts.groupBy("lang").agg(
        sorted_cells.alias("cells"), F.sum("ngrams").alias("total")
    )
    frequency = f"ceil(cell.ngrams / total * {_FREQUENCY_SCALE}) AS frequency"
    return profiles.selectExpr(
        "lang",
        f"transform(cells, cell -> struct(cell.bucket AS bucket, {frequency})) AS cells",
    )


def _flush_counts(counts: dict[str, np.ndarray]) -> Iterator[tuple]:
    """Drain a task's buffered counts, yielding one sparse row of non-zero buckets per language."""
    while counts:
        language, totals = counts.popitem()
        yield language, np.flatnonzero(totals), totals[totals > 0]


def _log_ratios(
    profiles: DataFrame, languages: Sequence[str], code: np.ndarray
) -> np.ndarray:
    """Compute the log frequency ratio of the +1 and -1 classes per bucket and bit, weighting languages equally."""
    is_plus, num_bits = code > 0, code.shape[1]
    rows = list(zip(languages, is_plus.astype(int).tolist()))
    labels = broadcast_if_small(
        create_literal_df(
            profiles.sparkSession, rows, "lang STRING, is_plus ARRAY<INT>"
        )
    )
    cells = profiles.join(labels, "lang").select("is_plus", inline("cells"))
    sums = (
        cells.groupBy("bucket")
        .agg(vector_sum("is_plus", num_bits, "frequency"), F.sum("frequency"))
        .toArrow()
    )
    plus_freq = np.zeros((_NUM_BUCKETS, num_bits))
    total_freq = np.zeros((_NUM_BUCKETS, 1))
    plus_freq[sums[0].to_numpy()], total_freq[sums[0].to_numpy(), 0] = (
        np.stack(sums[1].to_numpy()),
        sums[2].to_numpy(),
    )
    means = plus_freq / is_plus.sum(axis=0), (total_freq - plus_freq) / (~is_plus).sum(
        axis=0
    )
    return np.subtract(
        *(np.log(mean / _FREQUENCY_SCALE + _SMOOTHING) for mean in means)
    )


def _mean_log_ratios(profiles: DataFrame, log_ratios: np.ndarray) -> np.ndarray:
    """Compute the mean log ratio of each language's n-grams per bit, sorted by language."""
    shared_ratios = share(profiles.sparkSession, log_ratios)

    def compute_means(rows: Iterator[tuple]) -> Iterator[tuple]:
        for language, buckets, frequencies in rows:
            yield language, np.array(
                frequencies
            ) / _FREQUENCY_SCALE @ shared_ratios.value[buckets]

    cells = profiles.select("lang", "cells.bucket", "cells.frequency")
    language_means = map_rows(cells, compute_means, "lang STRING, means ARRAY<DOUBLE>")
    return np.array([means for _, means in sorted(language_means.collect())])


def _bit_weights(
    profiles: DataFrame, languages: Sequence[str], code: np.ndarray
) -> np.ndarray:
    """Shift and scale each bit's log ratios so the decision boundary is midway between the closest languages."""
    if not code.size:
        return np.zeros((_NUM_BUCKETS, 0), np.float32)
    log_ratios = _log_ratios(profiles, languages, code)
    mean_ratios = _mean_log_ratios(profiles, log_ratios)
    lowest_plus = mean_ratios.min(axis=0, where=code > 0, initial=np.inf)
    highest_minus = mean_ratios.max(axis=0, where=code < 0, initial=-np.inf)
    boundary = (lowest_plus + highest_minus) / 2
    half_gap = np.maximum(
        lowest_plus - boundary, np.abs(mean_ratios - boundary).mean(axis=0) / 2
    )
    return (
        (log_ratios - boundary) * _TYPICAL_MARGIN / np.maximum(half_gap, 1e-3)
    ).astype(np.float32)


def _bit_accuracy(examples: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute the Laplace-smoothed accuracy on ``examples`` per language and bit."""
    shared_model = share(examples.sparkSession, model)

    def count_correct_bits(rows: Iterator[tuple]) -> Iterator[tuple]:
        codewords = dict(zip(shared_model.value.languages, shared_model.value.code))
        counts = defaultdict(int)
        for language, text in rows:
            if _has_letter(text):
                counts[language] += np.append(
                    1, shared_model.value.margins(text) * codewords[language] > 0
                )
        yield from counts.items()

    totals = _sum_counts_by_language(
        map_rows(examples, count_correct_bits, "lang STRING, counts ARRAY<BIGINT>")
    )
    return np.array(
        [(hits[1:] + 1) / (hits[0] + 2) for hits in totals.values()]
    ).reshape(model.code.shape)


def _sum_counts_by_language(partials: DataFrame) -> dict[str, np.ndarray]:
    """Sum the partial ``counts`` arrays element-wise per ``lang``, with languages in code point order."""
    sums = (
        partials.select("lang", posexplode("counts"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("total"))
    )
    vectors = sums.groupBy("lang").agg(
        sort_array(collect_list(struct("pos", "total")))["total"].alias("totals")
    )
    table = vectors.toArrow().sort_by("lang")
    return {
        language.as_py(): totals.values.to_numpy()
        for language, totals in zip(table["lang"], table["totals"])
    }
