"""Word-level queries: OCR spelling correction, word similarity and centrality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gramloom.operators import decoding, similarity, spelling
from gramloom.operators.graphs import page_rank
from gramloom.plans.dataset import Dataset


def spelling_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for out-of-vocabulary words, using the most likely continuation at edit distance 1."""
    dataset = Dataset(spark, data_dir)
    return spelling.propose_corrections(
        dataset.counts(), dataset.texts(), dataset.words
    )


def passage_decoding(
    spark: SparkSession, data_dir: str, change_cost: float = 5.0
) -> DataFrame:
    """Decode OCR passages into their most likely word sequences, allowing single-character edits."""
    dataset = Dataset(spark, data_dir)
    return decoding.decode_passages(
        dataset.counts(), dataset.texts(), dataset.words, change_cost
    )


def run_together_word_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore missing spaces by segmenting out-of-vocabulary tokens into the most likely known words."""
    dataset = Dataset(spark, data_dir)
    return decoding.split_unknown_tokens(
        dataset.counts(1), dataset.texts(), dataset.words
    )


def spelling_variant_groups(
    spark: SparkSession, data_dir: str, min_letters: int = 5
) -> DataFrame:
    """Group words into connected components of one-letter variants so their counts can be aggregated."""
    return spelling.group_spelling_variants(
        Dataset(spark, data_dir).counts(1), min_letters
    )


def similar_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` neighbours of each word in ``word_pairs`` by cosine similarity of next-word vectors."""
    dataset = Dataset(spark, data_dir)
    query_words = dataset.table("word_pairs").selectExpr(
        "explode(array(w1, w2)) AS word"
    )
    return similarity.nearest_by_cosine(dataset.counts(2), query_words, k)


def similar_word_pairs(
    spark: SparkSession, data_dir: str, threshold: float = 0.4, min_followers: int = 5
) -> DataFrame:
    """Return all word pairs whose next-word sets have a Jaccard similarity of at least ``threshold``."""
    return similarity.pairs_by_jaccard(
        Dataset(spark, data_dir).counts(2), threshold, min_followers
    )


def word_centrality(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score words by PageRank on the weighted bigram graph."""
    edges = (
        Dataset(spark, data_dir)
        .counts(2)
        .of("source", "target", total="weight")
        .filter("weight > 0")
    )
    return page_rank(edges, iterations, damping).toDF("word", "score")
