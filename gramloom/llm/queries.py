"""Reports that run the corpus operators with production settings on the tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    floor,
    get,
    length,
    lit,
    lower,
    lpad,
    posexplode,
    sha2,
    size,
    substring_index,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    when,
)

from gramloom.llm.archive_reader import read_index, read_records
from gramloom.llm.archive_writer import (
    ORIGINAL_PAGE_ID_FIELD,
    PAGE_ID_FIELD,
    write_archives,
)
from gramloom.llm.exact_dedup import find_exact_duplicates
from gramloom.llm.expressions import in_fold
from gramloom.llm.keyed import select_and_spread
from gramloom.llm.language_id import fit_language_model, identify_languages
from gramloom.llm.manifest import build_manifest
from gramloom.llm.merkle import sha256_concat, proof_siblings
from gramloom.llm.mixing import Mixture, plan_mix
from gramloom.llm.near_dedup import SimHash, find_near_copies
from gramloom.llm.packing import pack_pieces
from gramloom.llm.passage_dedup import remove_repeated_passages
from gramloom.llm.pii import CORE_RECOGNIZERS, find_pii
from gramloom.llm.quality_classifier import fit_quality_model, score_quality
from gramloom.llm.quality_rules import evaluate_quality
from gramloom.llm.text_units import DedupUnitConfig
from gramloom.llm.token_files import read_documents, write_token_files
from gramloom.llm.token_format import TokenLayout
from gramloom.llm.tokenizing import tokenize_pieces
from gramloom.llm.whitening import Centroid, fit_whitening, apply_whitening
from gramloom.sources.scratch import new_scratch_path
from gramloom.sources.tables import table_path

KEEP_POLICY = "largest"
NEAR_DEDUP_CONFIG = SimHash(shingle_words=4, max_distance=4)
PASSAGE_DEDUP_CONFIG = DedupUnitConfig(min_repeated_words=5)
MIXTURE = Mixture(weights=(3, 1, 2), scale=1.5, max_repeats=2)
QUALITY_SCORE_THRESHOLD = 0.3
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0
END_OF_STORED_DOCUMENT_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
WHITENED_COMPONENTS = 16

# Embeddings are quantized to an integer grid before whitening. These are its steps per unit and its zero point.
GRID_STEPS, GRID_ORIGIN = 64, 1_000_000


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of a table in the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, a count per core PII kind, and a digest for comparing runs."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    core_kinds = [recognizer.kind for recognizer in CORE_RECOGNIZERS]
    return find_pii(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in core_kinds
        ),
        sha2(format_spans(filter_spans(*core_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics and whether it passes the base rules and peer-group outlier checks."""
    return evaluate_quality(read_corpus_table(spark, data_dir))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and the id to keep, which is the group's largest."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir), KEEP_POLICY)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier and score each document. A fifth of the labels are held out for evaluation."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold("doc_id", 5, 0)
    model = fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= QUALITY_SCORE_THRESHOLD).cast("int")
    scored = score_quality(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language. A quarter of the documents are held out from training for evaluation."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold("doc_id", 4, 2)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the pages to ``output`` or a scratch path, then read the archives back and report each record."""
    manifest = write_archives(
        read_corpus_table(spark, data_dir, "pages"), output or new_scratch_path(spark)
    )
    fields = col("fields")
    is_revisit = col("record_type") == "revisit"
    content_length = col("http_headers")["content-length"].cast("long")
    return read_records(read_index(manifest)).select(
        fields[PAGE_ID_FIELD.lower()].cast("long").alias("page_id"),
        when(is_revisit, content_length)
        .otherwise(length("payload"))
        .alias("payload_bytes"),
        substring_index(fields["warc-payload-digest"], ":", -1).alias("payload_digest"),
        "record_type",
        fields[ORIGINAL_PAGE_ID_FIELD.lower()].cast("long").alias("refers_to"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the production mixture, with its source's size and target."""
    plan = plan_mix(read_corpus_table(spark, data_dir), MIXTURE)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_copies(read_corpus_table(spark, data_dir), NEAR_DEDUP_CONFIG)
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in a training sequence and a checksum of its token ids."""
    return pack_pieces(
        token_pieces(read_corpus_table(spark, data_dir), tokenizer_dir).drop("ids"),
        SEQUENCE_TOKENS,
    )


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces and add ``ids_crc32``. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    pieces = tokenize_pieces(
        docs, _tokenizer_path(tokenizer_dir), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pieces.select(*pieces.columns[:-1], crc32("ids").alias("ids_crc32"), "ids")


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines and passages seen earlier in the corpus, returning each document's text and removed spans."""
    cleaned = remove_repeated_passages(
        read_corpus_table(spark, data_dir), PASSAGE_DEDUP_CONFIG
    )
    removed_chars = expr(
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
    )
    return cleaned.withColumns(
        {"removed_chars": removed_chars, "changed": size("removed") > 0}
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the whitened coordinate for each valid embedding and leading component, with fit diagnostics.

    Vectors are first quantized to an integer grid. Duplicates that differ only by noise then count once, and
    ``deviation``, the squared distance from the mean times ``n`` squared, is exact, or null if it overflows 64 bits.
    Values outside the grid, with a magnitude of 2**56 or more, are treated as infinite.
    """

    def quantize(value: Column) -> Column:
        return when(
            F.abs(value) < 2.0**62 / GRID_STEPS, floor(value * GRID_STEPS) + GRID_ORIGIN
        )

    embeddings = select_and_spread(
        read_corpus_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )
    quantized = embeddings.withColumn(
        "embedding", transform(col("embedding").cast("array<double>"), quantize)
    )
    model = fit_whitening(quantized, WHITENED_COMPONENTS)
    whitened = apply_whitening(quantized, model).withColumn(
        "deviation", _scaled_squared_deviation(col("embedding"), model.centre)
    )
    return whitened.select(
        "vec_id", "deviation", posexplode("whitened").alias("index", "whitened")
    ).select(
        "vec_id",
        (col("index") + 1).alias("component"),
        lit(model.centre.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        get(lit(model.explained.tolist()).cast("array<double>"), "index").alias(
            "explained"
        ),
        lit(model.identity_error).alias("identity_error"),
    )


def audit_copy(docs: DataFrame, copy: DataFrame) -> DataFrame:
    """Verify ``copy`` against ``docs``, returning each document's manifest position, proof digest and result."""
    verified = build_manifest(docs).verify(copy)
    with_proof_digest = verified.withColumn(
        "proof", sha256_concat(proof_siblings(col("proof")))
    )
    return with_proof_digest.withColumnRenamed("proof", "proof_sha256")


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files to ``output`` or a scratch path, then read them back and report each document."""
    docs = read_corpus_table(spark, data_dir)
    output_dir = output or new_scratch_path(spark)
    tokenizer_path = _tokenizer_path(tokenizer_dir)
    layout = TokenLayout(SEQUENCE_TOKENS)
    stored = read_documents(
        write_token_files(
            docs, output_dir, tokenizer_path, END_OF_STORED_DOCUMENT_ID, layout
        )
    )
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def _tokenizer_path(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _scaled_squared_deviation(vector: Column, centroid: Centroid) -> Column:
    """Sum ``(n * value - sum) ** 2`` over all dimensions. Sums are divided by ``n`` first to avoid early overflow."""
    quotients = lit([int(total) // centroid.count for total in centroid.sums]).cast(
        "array<bigint>"
    )
    remainders = lit([int(total) % centroid.count for total in centroid.sums]).cast(
        "array<bigint>"
    )

    def scaled_deviation(value: Column, i: Column) -> Column:
        return try_subtract(
            try_multiply(try_subtract(value, quotients[i]), lit(centroid.count)),
            remainders[i],
        )

    zero = lit(0).cast("long")
    return aggregate(
        transform(vector, scaled_deviation),
        zero,
        lambda acc, x: try_add(acc, try_multiply(x, x)),
    )
