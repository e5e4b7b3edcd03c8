"""Queries that train a model, save it, and write its evaluation metrics to ``report.json``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from gramloom.learning import classes, confidence, curves, dating, embeddings, mixture
from gramloom.plans.dataset import Dataset
from gramloom.sources.files import write_report
from gramloom.sources.scratch import materialize, resolve_output_dir
from gramloom.sources.tables import write_table


def _is_held_out(id_column: str) -> Column:
    """Flag IDs divisible by 5 as held out for evaluation; predictions are still made for all rows."""
    return col(id_column) % 5 == 0


def fitted_interpolation_weights(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Fit three fixed interpolation weights to the passages, as an alternative to log-count weights."""
    dataset = Dataset(spark, data_dir)
    return mixture.fit_interpolation_weights(
        dataset.counts(), dataset.texts(), dataset.words, iterations
    )


def word_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None, size: int = 32
) -> DataFrame:
    """Train word embeddings on bigram counts, so that unseen bigrams can be scored."""
    dataset = Dataset(spark, data_dir)
    output_dir = resolve_output_dir(spark, output)
    vectors = write_table(
        embeddings.learn_vectors(dataset.counts(2), size), f"{output_dir}/word_vectors"
    )
    write_report(
        spark,
        output_dir,
        embeddings.word_order_accuracy(vectors, dataset.texts(), size).first().asDict(),
    )
    return vectors


def word_classes(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 16
) -> DataFrame:
    """Learn word classes from bigram counts, as the basis of a class-based model for sparse contexts."""
    output_dir = resolve_output_dir(spark, output)
    class_model = classes.learn_classes(Dataset(spark, data_dir).counts(2), k)
    assignment = write_table(class_model.assignment, f"{output_dir}/word_classes")
    write_table(class_model.transition_table(), f"{output_dir}/class_transitions")
    write_report(
        spark, output_dir, {"mutual_information": class_model.mutual_information}
    )
    return assignment


def passage_dating(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the publication year of every passage, including undated ones, from word usage over time."""
    dataset = Dataset(spark, data_dir)
    output_dir = resolve_output_dir(spark, output)
    held_out = _is_held_out("passage_id")
    passages = dataset.texts()
    model_dir = f"{output_dir}/dating_model"
    yearly_word_counts = dataset.summed(1, by=["pub_year"]).withColumnRenamed(
        "w1", "word"
    )
    dating.train_dating_model(
        yearly_word_counts, passages.filter(~held_out), dataset.words, model_dir
    )
    predictions = write_table(
        dating.predict_years(passages, model_dir), f"{output_dir}/predicted_years"
    )
    metrics = dating.dating_error(
        predictions, passages.filter(~held_out), passages.filter(held_out)
    )
    write_report(spark, output_dir, metrics.first().asDict())
    return predictions.select(
        "passage_id", held_out.alias("held_out"), "predicted_year"
    )


def suggestion_confidence(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the probability that a user accepts the top suggestion, to decide when to show it."""
    dataset = Dataset(spark, data_dir)
    output_dir = resolve_output_dir(spark, output)
    labelled = confidence.label_suggestions(
        dataset.model(), dataset.table("suggest_requests")
    )
    labelled = materialize(labelled.withColumn("held_out", _is_held_out("request_id")))
    training = labelled.filter("NOT held_out")
    confidence_model = write_table(
        confidence.fit_confidence(training), f"{output_dir}/confidence_model"
    )
    predictions = confidence.predict_confidence(labelled, confidence_model)
    write_report(
        spark,
        output_dir,
        confidence.confidence_error(training, predictions.filter("held_out"))
        .first()
        .asDict(),
    )
    return predictions.select(
        "request_id", "suggestion", "hit", "held_out", "confidence"
    )


def usage_curve_clusters(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    k: int = 8,
    min_count: int = 50,
) -> DataFrame:
    """Cluster words by the shape of their usage curves across decades, and write each cluster's mean curve."""
    decade_counts = Dataset(spark, data_dir).counts(1, by=["decade"])
    clustered = curves.cluster_curves(curves.decade_curves(decade_counts, min_count), k)
    write_table(
        curves.mean_curves(clustered),
        f"{resolve_output_dir(spark, output)}/mean_curves",
    )
    return clustered.select("word", "total", "cluster")
