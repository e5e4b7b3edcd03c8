"""Quality classifier: a conditional random field (CRF) scores each line, and documents get the length-weighted mean.

A line's label depends on its own features and on the features and labels of adjacent lines, with stronger coupling
between similar lines. A short heading therefore passes in good prose, but not in a list of low-quality lines.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, xxhash64

from gramloom.llm.batches import chunks, map_rows, row_bytes
from gramloom.llm.chain_crf import ChainCrf, Chains, fit_chain_crf, marginals
from gramloom.llm.keyed import select_and_spread
from gramloom.llm.line_features import FEATURE_COUNT, line_features, iter_lines
from gramloom.sources.scratch import materialize

# Labels are per document, so a single document has no label transitions. Training chains are therefore concatenated
# from short segments of different documents, which gives the CRF transitions to learn from.
SEGMENT_LINES = 6
_SEGMENTS_PER_CHAIN = 4

_TEXT_BATCH_BYTES = 2**19
_LINE_BYTES_AT_ONCE = 2**21
_MIN_STDDEV = 0.01
_MAX_Z_SCORE = 4.0


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The model is fitted on at most ``max_stretches`` segments of up to six lines, sampled from at
    most ``max_documents`` labelled documents. ``penalty`` is the L2 regularisation strength.
    """

    max_documents: int = 8000
    max_stretches: int = 10000
    penalty: float = 1e-3
    iterations: int = 60


@dataclass(frozen=True)
class QualityModel:
    """A fitted CRF, with the mean and standard deviation used to standardise its features."""

    mean: np.ndarray
    deviation: np.ndarray
    field: ChainCrf

    def line_scores(self, documents: Sequence[Iterable[str]]) -> list[np.ndarray]:
        """Return, for each document, the probability that each of its lines is high quality.

        Features are computed one batch of lines at a time. Only two potentials per line are kept for the whole chain.
        """
        lines = (
            (line, pos, doc_index)
            for doc_index, doc in enumerate(documents)
            for pos, line in enumerate(doc)
        )
        unary = [np.zeros(0)]
        pairwise = [np.zeros(0)]
        sizes = np.zeros(len(documents), int)
        for padded_batch, batch_slice in _with_neighbours(
            chunks(lines, row_bytes, _LINE_BYTES_AT_ONCE)
        ):
            texts, positions, doc_indices = zip(*padded_batch)
            chains = _build_chains(
                (line_features(texts) - self.mean) / self.deviation,
                np.array([0, *positions[1:]]),
            )
            for acc, potentials in zip(
                (unary, pairwise), self.field.potentials(chains)
            ):
                acc.append(potentials[batch_slice])
            sizes += np.bincount(doc_indices[batch_slice], minlength=len(sizes))
        return np.split(
            marginals(np.concatenate(unary), np.concatenate(pairwise)),
            np.cumsum(sizes)[:-1],
        )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Fit a quality model on the ``docs`` that are labelled 0 or 1 in ``labels`` (``doc_id``, ``quality``).

    Null ids, other label values and ids with conflicting labels are ignored, and duplicate labels count once. With no
    usable labels, the model scores every line 0.5.
    """
    texts = select_and_spread(docs, "doc_id", "text")
    labels_by_doc = (
        select_and_spread(labels, "doc_id", "quality")
        .filter("quality IN (0, 1)")
        .groupBy("doc_id")
    )
    consistent_labels = labels_by_doc.agg(avg("quality").alias("label")).filter(
        "label IN (0, 1)"
    )
    matched_labels = consistent_labels.join(texts.select("doc_id").distinct(), "doc_id")
    sampled_labels = materialize(
        matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(config.max_documents)
    )
    examples = texts.join(broadcast(sampled_labels), "doc_id").select(
        "doc_id", "text", "label"
    )
    segments = materialize(
        map_rows(
            examples, _extract_segments, "draw BINARY, label DOUBLE, features BINARY"
        )
    )
    return _fit_from_segments(
        segments.orderBy(*segments.columns).limit(config.max_stretches).collect(),
        config,
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return one row per input row: ``doc_id``, ``score`` and ``line_scores`` for non-blank lines, all in [0, 1].

    The score is the expected fraction of characters in high-quality lines, and depends only on the text. Null, empty
    and blank texts score 0. Null ids and duplicate rows are preserved. Other columns are dropped.
    """

    def score(rows: Iterator[tuple]) -> Iterator[tuple]:
        for batch in chunks(rows, row_bytes, _TEXT_BATCH_BYTES):
            for (doc_id, text), line_scores in zip(
                batch, model.line_scores([iter_lines(text) for _, text in batch])
            ):
                lengths = np.fromiter(
                    map(len, iter_lines(text)), float, len(line_scores)
                )
                yield doc_id, min(
                    float(line_scores @ lengths / max(lengths.sum(), 1)), 1.0
                ), line_scores

    return map_rows(
        select_and_spread(docs, "doc_id", "text"),
        score,
        "doc_id BIGINT, score DOUBLE, line_scores ARRAY<DOUBLE>",
    )


def _extract_segments(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield, for each segment of lines, a hash key for sampling and shuffling, the document label and the features."""
    for doc_id, text, label in rows:
        for index, lines in enumerate(
            chunks(iter_lines(text), lambda _: 1, SEGMENT_LINES)
        ):
            sample_key = xxhash.xxh64_digest(
                f"{doc_id} {index * SEGMENT_LINES}".encode()
            )
            yield sample_key, label, line_features(lines).tobytes()


def _with_neighbours(batches: Iterable[list]) -> Iterator[tuple[list, slice]]:
    """Yield each batch padded with the adjacent item on either side, and the slice that selects the original batch."""
    prev_tail = []
    for batch, next_batch in itertools.pairwise(itertools.chain(batches, [[]])):
        yield [*prev_tail, *batch, *next_batch[:1]], slice(
            len(prev_tail), len(prev_tail) + len(batch)
        )
        prev_tail = batch[-1:]


def _fit_from_segments(
    segments: Sequence[tuple], config: TrainingConfig
) -> QualityModel:
    matrices = [
        np.frombuffer(features).reshape(-1, FEATURE_COUNT)
        for _, _, features in segments
    ]
    sizes = np.array([len(matrix) for matrix in matrices], int)
    features = np.vstack([np.zeros((0, FEATURE_COUNT)), *matrices])
    labels = np.repeat([label for _, label, _ in segments], sizes)
    mean = features.mean(axis=0) if matrices else np.zeros(FEATURE_COUNT)
    stddev = (
        np.maximum(features.std(axis=0), _MIN_STDDEV)
        if matrices
        else np.ones(FEATURE_COUNT)
    )
    chain_sizes = np.bincount(
        np.arange(len(sizes)) // _SEGMENTS_PER_CHAIN, sizes
    ).astype(int)
    positions = np.arange(len(features)) - np.repeat(
        np.cumsum(chain_sizes) - chain_sizes, chain_sizes
    )
    chains = _build_chains((features - mean) / stddev, positions)
    return QualityModel(
        mean, stddev, fit_chain_crf(chains, labels, config.penalty, config.iterations)
    )


def _build_chains(z_scores: np.ndarray, positions: np.ndarray) -> Chains:
    """Build the CRF's node and edge features.

    Node features are a line's own features, their absolute values and the features of adjacent lines. Edge features
    are the absolute differences between consecutive lines.
    """
    features = z_scores.clip(-_MAX_Z_SCORE, _MAX_Z_SCORE)
    has_previous = (positions > 0)[:, None]
    prev_features = np.roll(features, 1, axis=0) * has_previous
    next_features = np.roll(features * has_previous, -1, axis=0)
    bias = np.ones(len(features))
    node_features = np.column_stack(
        [bias, features, np.abs(features), prev_features, next_features]
    )
    return Chains(
        node_features,
        np.column_stack([bias, np.abs(features - prev_features)]),
        positions,
    )
