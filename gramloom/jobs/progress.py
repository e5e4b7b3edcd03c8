"""Sequential execution of job stages with progress tracking, so interrupted runs can resume."""

from __future__ import annotations

import hashlib
import json
import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, fields
from typing import Self

from pyspark.sql import SparkSession

from gramloom.sources import files

logger = logging.getLogger(__name__)

PROGRESS_FILE = "_PROGRESS"

# Metrics reported by a stage. Must include ``records_out``.
Figures = dict[str, int]


@dataclass(frozen=True)
class JobFolders:
    """Base class for the paths used to pass results between a job's stages."""

    @classmethod
    def below(cls, output: str) -> Self:
        """Build one path per field under ``output``, named after the field."""
        return cls(*(f"{output}/{field.name}" for field in fields(cls)))


def run_stages_sequentially(
    spark: SparkSession,
    output: str,
    stages: Mapping[str, Callable[[], Figures]],
    inputs: tuple,
    resume: bool = False,
) -> None:
    """Run ``stages`` in order and write their metrics to ``report.json``, stopping at the first failure.

    A stage's ``records_in`` defaults to the previous stage's ``records_out``. The progress file and report are reset
    before anything else is written, so they never describe stale output. With ``resume``, stages completed by a run
    with the same ``inputs`` are skipped, so ``inputs`` must cover everything the output depends on.
    ``timings.json`` records the duration in seconds of each stage executed in this run, to help with cluster sizing.
    """
    fingerprint = hashlib.sha256(repr(inputs).encode()).hexdigest()
    saved_progress = read_progress(spark, output) if resume else {}
    completed_stages = (
        saved_progress["finished"]
        if saved_progress.get("inputs") == fingerprint
        else {}
    )
    timings = {}

    def save_progress() -> None:
        progress = json.dumps({"inputs": fingerprint, "finished": completed_stages})
        files.write_side_file(spark, f"{output}/{PROGRESS_FILE}", progress)
        files.write_report(spark, output, completed_stages)
        files.write_side_file(spark, f"{output}/timings.json", json.dumps(timings))

    save_progress()
    previous_records_out = None
    for name, stage in stages.items():
        if name not in completed_stages:
            logger.info("running stage %s", name)
            start = time.monotonic()
            completed_stages[name] = {"records_in": previous_records_out} | stage()
            timings[name] = round(time.monotonic() - start, 1)
            save_progress()
        previous_records_out = completed_stages[name]["records_out"]


def read_progress(spark: SparkSession, output: str) -> dict:
    """Read the last run's progress file, returning an empty dict if it is missing or truncated."""
    try:
        return json.loads(
            files.read_first_line(spark, f"{output}/{PROGRESS_FILE}") or "{}"
        )
    except (FileNotFoundError, json.JSONDecodeError):
        return {}
