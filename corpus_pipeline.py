"""Pipeline from raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage is a function of (spark, docs, sf_dir). All stages except the last preserve the schema of ``docs``.
Null texts are treated as empty, ids may be null or duplicated, and empty input produces empty output. Every stage
processes the full text regardless of length; only the last stage splits documents.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from gramloom.llm.exact_dedup import drop_exact_duplicates
from gramloom.llm.mixing import mix_sources
from gramloom.llm.near_dedup import drop_near_duplicates
from gramloom.llm.packing import assemble_sequences, pack_pieces
from gramloom.llm.quality_rules import drop_low_quality
from gramloom.llm.queries import (
    KEEP_POLICY,
    MIXTURE,
    NEAR_DEDUP_CONFIG,
    SEQUENCE_TOKENS,
    read_corpus_table,
    token_pieces,
)
from gramloom.session import build_session
from gramloom.sources.scratch import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id."""
    return drop_exact_duplicates(docs, KEEP_POLICY)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicate fingerprints."""
    return drop_near_duplicates(docs, NEAR_DEDUP_CONFIG)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample rows to each source's target share of words. Repeated rows keep their id."""
    return mix_sources(docs, MIXTURE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row's token ids to positions in sequences. Upsampled documents are packed once per copy.

    Long documents fill whole sequences and the remainder is packed. Equal-length pieces are packed in row order.
    """
    return pack_pieces(token_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Turn the documents of a data folder into a Parquet table of training sequences."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "--output", required=True, help="a new folder for the sequences"
    )
    options = parser.parse_args()
    assemble_sequences(run(build_session(), options.data_dir)).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
