"""Cluster words into classes that maximize the mutual information between adjacent classes.

Each of the most frequent words seeds a class. All words are then reassigned simultaneously to the class with the
most similar neighbours, as in information-theoretic co-clustering (Dhillon, Mallela and Modha, 2003).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, broadcast, col, desc, lit

from gramloom.functions.vectors import vector_sum
from gramloom.operators.counts import NgramCounts
from gramloom.operators.lookups import SkewAwareJoiner
from gramloom.sources.scratch import materialize
from gramloom.sources.tables import create_literal_df

# Additive smoothing for the class transition counts, so that a zero count never rules out a reassignment.
_PSEUDO_COUNT = 0.5


@dataclass(frozen=True, eq=False)
class WordClasses:
    """An ``assignment`` of each ``word`` to a ``word_class``, and the matrix of class-to-class bigram counts."""

    assignment: DataFrame
    transitions: np.ndarray

    @property
    def mutual_information(self) -> float:
        """Mutual information between the classes of adjacent words, in nats."""
        nonzero_mask = self.transitions > 0
        if not nonzero_mask.any():
            return 0.0
        joint = self.transitions / self.transitions.sum()
        return float(
            joint[nonzero_mask]
            @ np.log(joint[nonzero_mask] / _expected_joint(joint)[nonzero_mask])
        )

    def transition_table(self) -> DataFrame:
        """Return the non-zero class transition counts as a DataFrame."""
        rows = [
            (first, second, int(total))
            for (first, second), total in np.ndenumerate(self.transitions)
            if total
        ]
        return create_literal_df(
            self.assignment.sparkSession,
            rows,
            "first_class INT, second_class INT, total BIGINT",
        )


def learn_classes(
    counts: NgramCounts,
    num_classes: int,
    max_iterations: int = 10,
    min_gain: float = 0.05,
) -> WordClasses:
    """Iterate until the relative gain in mutual information is at most ``min_gain``; return the best classes found."""
    bigrams_df = counts.of("w1", "w2").filter("total > 0")
    edges_df = bigrams_df.selectExpr(
        "stack(2, w1, w2, true, w2, w1, false) AS (word, neighbour, leads)", "total"
    )
    bigram_joiner = SkewAwareJoiner(bigrams_df, ["w1"], ["w2"])
    edge_joiner = SkewAwareJoiner(edges_df, ["neighbour"])
    best = _build_word_classes(
        bigram_joiner, _initial_assignment(edges_df, num_classes), num_classes
    )
    for _ in range(max_iterations):
        previous = best
        updated = _build_word_classes(
            bigram_joiner, _reassign_classes(edge_joiner, best), num_classes
        )
        best = max(
            previous, updated, key=lambda candidate: candidate.mutual_information
        )
        if updated.mutual_information <= (1 + min_gain) * previous.mutual_information:
            break
    return best


def _expected_joint(joint: np.ndarray) -> np.ndarray:
    return np.outer(joint.sum(axis=1), joint.sum(axis=0))


def _initial_assignment(edges_df: DataFrame, num_classes: int) -> DataFrame:
    """Assign each of the most frequent words to its own class, and all other words to class 0."""
    word_counts_df = edges_df.groupBy("word").agg(F.sum("total").alias("total"))
    seed_words = [
        row.word
        for row in word_counts_df.orderBy(desc("total"), "word").take(num_classes - 1)
    ]
    initial_class = array_position(lit(seed_words).cast("array<string>"), col("word"))
    return word_counts_df.select("word", initial_class.cast("int").alias("word_class"))


def _build_word_classes(
    bigram_joiner: SkewAwareJoiner, assignment_df: DataFrame, num_classes: int
) -> WordClasses:
    assignment_df = materialize(assignment_df)
    labeled_df = bigram_joiner.look_up(
        bigram_joiner.stored, assignment_df.toDF("w1", "first"), ["w1"]
    )
    labeled_df = bigram_joiner.look_up(
        labeled_df, assignment_df.toDF("w2", "second"), ["w2"]
    )
    transitions = np.zeros((num_classes, num_classes), dtype=np.int64)
    for first, second, total in (
        labeled_df.groupBy("first", "second").sum("total").collect()
    ):
        transitions[first, second] = total
    return WordClasses(assignment_df, transitions)


def _reassign_classes(edge_joiner: SkewAwareJoiner, current: WordClasses) -> DataFrame:
    """Assign each word to the class that maximizes the pointwise mutual information (PMI) of its bigrams.

    The gains table is safe to broadcast: it has two rows per class regardless of corpus size.
    """
    smoothed = current.transitions + _PSEUDO_COUNT
    joint = smoothed / smoothed.sum()
    pmi = np.log(joint / _expected_joint(joint))
    rows = [
        (is_first, neighbour_class, gains.tolist())
        for is_first, matrix in ((True, pmi.T), (False, pmi))
        for neighbour_class, gains in enumerate(matrix)
    ]
    gains_df = create_literal_df(
        edge_joiner.stored.sparkSession,
        rows,
        "leads BOOLEAN, neighbour_class INT, gains ARRAY<DOUBLE>",
    )
    return (
        edge_joiner.look_up(
            edge_joiner.stored,
            current.assignment.toDF("neighbour", "neighbour_class"),
            ["neighbour"],
        )
        .join(broadcast(gains_df), ["leads", "neighbour_class"])
        .groupBy("word")
        .agg(vector_sum("gains", len(joint), "total").alias("gains"))
        .selectExpr(
            "word", "int(array_position(gains, array_max(gains))) - 1 AS word_class"
        )
    )
