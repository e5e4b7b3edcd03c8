"""Measure shuffle skew across tasks using the Spark event log."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from operator import getitem
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def shuffle_loads(spark: SparkSession, folder: Path) -> Iterator[dict[int, list[int]]]:
    """Log Spark events to an empty ``folder``. On exit, the result maps stage IDs to shuffle records read per task."""
    sc = spark._jsc.sc()
    jvm = spark._jvm
    loads = defaultdict(list)
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield loads
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    with (folder / "events").open(encoding="utf-8") as events:
        for task in (
            json.loads(line)
            for line in events
            if line.startswith('{"Event":"SparkListenerTaskEnd"')
        ):
            if "Task Metrics" in task:
                loads[task["Stage ID"]].append(
                    task["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"]
                )


def max_task_share(loads: dict[int, list[int]], least_rows: int) -> float:
    """Return the largest single-task share of a stage's shuffle reads, among stages reading at least ``least_rows``."""
    return max(
        max(row_counts) / sum(row_counts)
        for row_counts in loads.values()
        if sum(row_counts) >= least_rows
    )


def read_task_metrics(folder: Path, *metric_path: str) -> list[int]:
    """Return the metric at ``metric_path`` for each task that :func:`shuffle_loads` logged in ``folder``."""
    with (folder / "events").open(encoding="utf-8") as events:
        tasks = [
            json.loads(line)
            for line in events
            if line.startswith('{"Event":"SparkListenerTaskEnd"')
        ]
    return [
        reduce(getitem, metric_path, task["Task Metrics"])
        for task in tasks
        if "Task Metrics" in task
    ]
