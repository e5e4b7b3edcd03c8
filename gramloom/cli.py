"""Command-line interface with one subcommand per job, plus ``query`` for the predefined queries."""

from __future__ import annotations

import argparse
import ast
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, explode

from gramloom.functions.hebrew import HEBREW_WORD
from gramloom.functions.text import tokens
from gramloom.jobs import importing, publishing, repacking, reporting, stages
from gramloom.jobs.counting import RawCorpus
from gramloom.operators.model import known_contexts, probabilities
from gramloom.operators.records import LineFormat
from gramloom.operators.words import WORD_COLUMNS, WordFilter
from gramloom.plans.catalog import QUERIES
from gramloom.session import build_session
from gramloom.sources.codecs import CODECS
from gramloom.sources.raw_files import RAW_FORMATS, read_raw_lines
from gramloom.sources.scratch import materialize
from gramloom.sources.tables import write_table
from gramloom.sources.text_files import read_lines
from gramloom.streaming.base import StreamingJob
from gramloom.streaming.counts import (
    FileIngestionJob,
    ModelRefreshJob,
    RunningCountsJob,
)
from gramloom.streaming.requests import (
    HourlyCoverageJob,
    NewTrigramsJob,
    PersonalisedSuggestionJob,
    SuggestionJob,
)
from gramloom.streaming.revisions import RevisionUpsertJob

Handler = Callable[[SparkSession, argparse.Namespace], int | None]

_CORPUS_STREAMING_JOBS = {
    "files": FileIngestionJob,
    "counts": RunningCountsJob,
    "best-words": ModelRefreshJob,
    "revisions": RevisionUpsertJob,
}
_REQUEST_STREAMING_JOBS = (
    "suggestions",
    "personal-suggestions",
    "coverage",
    "new-trigrams",
)

_FLAGS = {
    "--strict": "fail if any line is set aside for a bad count",
    "--resume": "skip the stages that a stopped run with the same input files and settings finished",
    "--complete": "keep every trigram instead of one per ending and per tie",
    "--cap-unigram": "never let a word's share of the corpus exceed 1",
}


def _build_word_filter(spark: SparkSession, options: argparse.Namespace) -> WordFilter:
    if not options.stop_words:
        return WordFilter(pattern=options.pattern)
    stop_words = read_lines(spark, options.stop_words).select(
        explode(tokens(col("line")))
    )
    return WordFilter.from_table(stop_words, options.pattern)


def _build_corpus(spark: SparkSession, options: argparse.Namespace) -> RawCorpus:
    line_format = LineFormat(options.count_field, options.field_count)
    strict = getattr(options, "strict", False)
    return RawCorpus(
        options.inputs,
        options.format,
        _build_word_filter(spark, options),
        line_format,
        strict,
    )


def _run_model(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build and publish the complete trigram model."""
    publishing.publish_model(
        spark, _build_corpus(spark, options), options.output, options.resume
    )


def _run_stages(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the count, probability and order stages in turn."""
    stages.run_all_stages(
        spark,
        _build_corpus(spark, options),
        options.output,
        options.complete,
        options.resume,
    )


def _run_count(spark: SparkSession, options: argparse.Namespace) -> None:
    """First stage: write the count lines and the corpus total."""
    stages.run_count_stage(spark, _build_corpus(spark, options), options.output)


def _run_probability(spark: SparkSession, options: argparse.Namespace) -> None:
    """Second stage: turn count lines into probability lines."""
    stages.run_probability_stage(
        spark,
        options.lines,
        options.total,
        options.output,
        options.complete,
        options.cap_unigram,
    )


def _run_order(spark: SparkSession, options: argparse.Namespace) -> None:
    """Third stage: sort probability lines by context and descending probability."""
    stages.run_order_stage(spark, options.lines, options.output, options.complete)


def _run_check(spark: SparkSession, options: argparse.Namespace) -> int:
    """Look for lines that would stop a strict run; the exit status is 1 if there are any."""
    corpus = _build_corpus(spark, options)
    _, metrics = importing.check_counts(
        corpus.lines(spark), options.output, corpus.line_format
    )
    return int(any(metrics.values()))


def _run_import(spark: SparkSession, options: argparse.Namespace) -> None:
    """Convert raw files into a typed table and a quarantine."""
    corpus = _build_corpus(spark, options)
    importing.import_lines(
        corpus.lines(spark), corpus.words, options.output, corpus.line_format
    )


def _run_repack(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rewrite raw files as sorted, compressed SequenceFiles by order, and check them against the input."""
    repacking.repack_corpus(
        read_raw_lines(spark, options.inputs, options.format),
        options.output,
        options.codec,
    )


def _pairs(spark: SparkSession, options: argparse.Namespace) -> None:
    """Report the likeliest next words of listed word pairs from a published model."""
    counts = publishing.read_counts(spark, publishing.ModelFolders.below(options.model))
    pairs = reporting.read_word_pairs(spark, options.pairs)
    reporting.write_pair_report(
        counts, pairs, options.top, f"{options.output}/word_pairs"
    )


def _run_follow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep a table current from the Parquet files that arrive in a landing folder."""
    job = _build_streaming_job(spark, options)
    stream = job.watch(options.landing)
    if options.every:
        job.writer(stream).trigger(
            processingTime=options.every
        ).start().awaitTermination()
    else:
        job.catch_up(stream)


def _build_streaming_job(
    spark: SparkSession, options: argparse.Namespace
) -> StreamingJob:
    word_filter = _build_word_filter(spark, options)
    if options.job in _CORPUS_STREAMING_JOBS:
        return _CORPUS_STREAMING_JOBS[options.job](spark, options.output, word_filter)
    if not options.model:
        raise SystemExit(f"the job {options.job} needs --model")
    counts = publishing.read_counts(spark, publishing.ModelFolders.below(options.model))
    if options.job == "suggestions":
        return SuggestionJob(spark, options.output, probabilities(counts))
    if options.job == "personal-suggestions":
        return PersonalisedSuggestionJob(
            spark, options.output, probabilities(counts), word_filter
        )
    if options.job == "coverage":
        return HourlyCoverageJob(
            spark, options.output, materialize(known_contexts(counts))
        )
    return NewTrigramsJob(spark, options.output, counts.of(*WORD_COLUMNS), word_filter)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query over a data folder and store its result as Parquet."""
    query = QUERIES[options.name]
    parameters = dict(options.parameters)
    if "output" in inspect.signature(query).parameters:
        parameters["output"] = options.output
    write_table(
        query(spark, options.data_dir, **parameters), f"{options.output}/result"
    )


def _parse_parameter(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError) as error:
        raise argparse.ArgumentTypeError(
            f"expected NAME=LITERAL, not {text!r}"
        ) from error


def _add_word_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--stop-words",
        metavar="FILE",
        help="words apart by white space (default: the Hebrew list)",
    )
    parser.add_argument(
        "--pattern",
        default=HEBREW_WORD,
        help="what a word must match in full (default: %(default)s)",
    )


def _add_input_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("inputs", nargs="+", help="raw n-gram files or folders")
    parser.add_argument(
        "--format",
        choices=RAW_FORMATS,
        default="sequence",
        help="(default: %(default)s)",
    )


def _add_corpus_options(parser: argparse.ArgumentParser) -> None:
    _add_input_options(parser)
    parser.add_argument(
        "--count-field",
        type=int,
        default=-1,
        help="the count's tab field from 1 (default: the last)",
    )
    parser.add_argument(
        "--field-count", type=int, help="accept only lines with this many fields"
    )
    _add_word_options(parser)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``handler`` to the function that runs it."""
    parser = argparse.ArgumentParser(
        prog="gramloom", description="N-gram language models on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Handler, *flags: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--output", required=True, help="the folder below which the job writes"
        )
        for flag in flags:
            subparser.add_argument(flag, action="store_true", help=_FLAGS[flag])
        subparser.set_defaults(handler=handler)
        return subparser

    _add_corpus_options(add_command("model", _run_model, "--strict", "--resume"))
    _add_corpus_options(
        add_command("stages", _run_stages, "--strict", "--resume", "--complete")
    )
    _add_corpus_options(add_command("count", _run_count, "--strict"))
    probability = add_command(
        "probability", _run_probability, "--complete", "--cap-unigram"
    )
    probability.add_argument("lines", help="the count lines")
    probability.add_argument("total", help="the side file with the corpus total")
    add_command("order", _run_order, "--complete").add_argument(
        "lines", help="the probability lines"
    )
    _add_corpus_options(add_command("check", _run_check))
    _add_corpus_options(add_command("import", _run_import))
    repack = add_command("repack", _run_repack)
    _add_input_options(repack)
    repack.add_argument(
        "--codec", choices=CODECS, default="deflate", help="(default: %(default)s)"
    )
    pairs = add_command("pairs", _pairs)
    pairs.add_argument("model", help="the output of the model command")
    pairs.add_argument("pairs", help="a text file with two words on each line")
    pairs.add_argument(
        "--top",
        type=int,
        default=5,
        help="how many words to list for a pair (default: %(default)s)",
    )
    follow = add_command("follow", _run_follow)
    follow.add_argument(
        "job", choices=[*_CORPUS_STREAMING_JOBS, *_REQUEST_STREAMING_JOBS]
    )
    follow.add_argument(
        "landing", help="the folder in which raw lines, revisions or requests arrive"
    )
    follow.add_argument(
        "--model",
        help="the output of the model command, for the jobs that follow requests",
    )
    follow.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, e.g. '10 minutes' (default: catch up once)",
    )
    _add_word_options(follow)
    query = add_command("query", _run_query)
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of: %(choices)s"
    )
    query.add_argument("data_dir", help="the folder with the input tables")
    query.add_argument(
        "--set",
        dest="parameters",
        type=_parse_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("gramloom").setLevel(logging.INFO)
    return (
        options.handler(SparkSession.getActiveSession() or build_session(), options)
        or 0
    )
