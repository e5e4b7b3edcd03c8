"""Raw file ingestion: validation before a run and conversion to a typed table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, when

from gramloom.operators.line_audits import find_bad_count_records
from gramloom.operators.records import (
    ACCEPTED,
    DEFAULT_LINE_FORMAT,
    LineFormat,
    validate_records,
    parse_lines,
)
from gramloom.operators.words import WORD_COLUMNS, WordFilter
from gramloom.sources import files
from gramloom.sources.scratch import materialize
from gramloom.sources.tables import write_table


@dataclass(frozen=True, eq=False)
class ImportedLines:
    """The accepted and quarantined records of an import, read back from storage."""

    accepted: DataFrame
    quarantined: DataFrame


def import_lines(
    lines: DataFrame,
    word_filter: WordFilter,
    output: str,
    line_format: LineFormat = DEFAULT_LINE_FORMAT,
) -> ImportedLines:
    """Write each line as a typed record, or quarantine it with a rejection reason.

    A single scan and commit write both ``records/status=accepted/n=<order>`` and ``records/status=quarantined``.
    The import fails if the output row count does not match the input line count.
    """
    input_metrics = Observation()
    validated = validate_records(
        parse_lines(
            lines.observe(input_metrics, count("*").alias("lines")), line_format
        ),
        word_filter,
    )
    is_accepted = col("verdict") == ACCEPTED
    lineage_columns = ["source_file", "record_no"]
    typed_columns = ["n", *WORD_COLUMNS, "pub_year", "ngram_count"]
    records = validated.select(
        *lineage_columns,
        *(when(is_accepted, col(column)).alias(column) for column in typed_columns),
        when(~is_accepted, col("line")).alias("line"),
        when(~is_accepted, col("verdict")).alias("reason"),
        when(is_accepted, "accepted").otherwise("quarantined").alias("status"),
    )
    written = write_table(records, f"{output}/records", partition_by=["status", "n"])
    output_count = written.count()
    # Stage retries can inflate the observed count, so confirm a mismatch with a recount before failing.
    if (
        input_metrics.get["lines"] != output_count
        and (input_count := lines.count()) != output_count
    ):
        raise RuntimeError(
            f"{input_count} lines were read, but {output_count} are accepted or quarantined"
        )
    return ImportedLines(
        accepted=written.filter("status = 'accepted'").select(
            *lineage_columns, *typed_columns
        ),
        quarantined=written.filter("status = 'quarantined'").select(
            *lineage_columns, "line", "reason"
        ),
    )


def check_counts(
    lines: DataFrame, output: str, line_format: LineFormat = DEFAULT_LINE_FORMAT
) -> tuple[DataFrame, dict[str, int]]:
    """Write and return the records with a non-integer count, along with the metrics for ``report.json``.

    The ``verdict`` file contains ``fail`` if there are any such records and ``pass`` otherwise. Negative counts do
    not affect the verdict, but are counted in the report because they also fail a strict run.
    """
    bad_records = materialize(find_bad_count_records(parse_lines(lines, line_format)))
    fatal_records = write_table(
        bad_records.filter("fatal").drop("fatal"), f"{output}/fatal_records"
    )
    line_counts = dict(bad_records.groupBy("fatal").sum("copies").collect())
    metrics = {
        "fatal_lines": line_counts.get(True, 0),
        "negative_counts": line_counts.get(False, 0),
    }
    files.write_side_file(
        lines.sparkSession,
        f"{output}/verdict",
        "fail" if metrics["fatal_lines"] else "pass",
    )
    files.write_report(lines.sparkSession, output, metrics)
    return fatal_records, metrics
