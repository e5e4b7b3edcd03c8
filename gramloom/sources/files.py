"""Utilities for small side files and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

# Spark and Hadoop ignore files whose names start with these prefixes.
_HIDDEN_PREFIXES = ("_", ".")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, for programs that do not know the session's default file system."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def get_total_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total bytes under a path or glob pattern. Raise ``FileNotFoundError`` if nothing matches."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    if not (matches := fs.globStatus(hadoop_path)):
        raise FileNotFoundError(pattern)
    return sum(fs.getContentSummary(match.getPath()).getLength() for match in matches)


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))


def read_file_headers(spark: SparkSession, pattern: str, size: int) -> Iterator[bytes]:
    """Yield the leading ``size`` bytes of the first visible, non-empty file per directory for a path or glob."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    first_file_by_dir = {}
    for match in fs.globStatus(hadoop_path) or ():
        statuses = fs.listStatus(match.getPath()) if match.isDirectory() else [match]
        non_empty_files = (
            status.getPath()
            for status in statuses
            if status.isFile() and status.getLen()
        )
        if first_file := next(
            (
                file
                for file in non_empty_files
                if not file.getName().startswith(_HIDDEN_PREFIXES)
            ),
            None,
        ):
            first_file_by_dir.setdefault(first_file.getParent().toString(), first_file)
    for file in first_file_by_dir.values():
        with closing(fs.open(file)) as stream:
            yield bytes(stream.readNBytes(size))


def write_side_file(spark: SparkSession, path: str, content: str | bytes) -> None:
    """Create or overwrite a single small file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content.encode() if isinstance(content, str) else content)


def write_report(
    spark: SparkSession, folder: str, figures: Mapping[str, object]
) -> None:
    """Write a job's metrics to ``report.json`` in its output directory."""
    write_side_file(spark, f"{folder}/report.json", json.dumps(dict(figures)))


def read_first_line(spark: SparkSession, path: str) -> str | None:
    """Return the first line of a file, or of a directory's files in name order. Return None if there are no lines."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    if fs.getFileStatus(hadoop_path).isDirectory():
        lines = (
            read_first_line(spark, f"{path}/{name}")
            for name in list_visible_names(spark, path)
        )
        return next((line for line in lines if line is not None), None)
    java_io = spark._jvm.java.io
    with closing(
        java_io.BufferedReader(java_io.InputStreamReader(fs.open(hadoop_path), "UTF-8"))
    ) as reader:
        return reader.readLine()


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def _create_unique_dir(spark: SparkSession, parent: str) -> str:
    unique_dir = f"{parent}/gramloom-scratch-{uuid.uuid4().hex}"
    make_dirs(spark, unique_dir)
    return unique_dir


def create_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory under ``parent`` that is deleted when the application exits."""
    temp_dir = _create_unique_dir(spark, parent)
    fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named directory under ``parent`` that is deleted when the ``with`` block exits."""
    temp_dir = _create_unique_dir(spark, parent)
    try:
        yield temp_dir
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
        fs.delete(hadoop_path, True)


class ManagedPaths:
    """Track path ownership so that cleanup only deletes paths that did not exist before this instance claimed them."""

    def __init__(self) -> None:
        self._claimed: set[str] = set()

    def claim(self, spark: SparkSession, path: str) -> str:
        """Register and return a path. Raise ``FileExistsError`` if it already exists."""
        if exists(spark, path):
            raise FileExistsError(path)
        self._claimed.add(path)
        return path

    def release(self, spark: SparkSession, path: str) -> None:
        """Delete a file or directory only if this instance claimed it."""
        if path in self._claimed:
            fs, hadoop_path = _get_fs_and_path(spark, path)
            fs.delete(hadoop_path, True)
            self._claimed.remove(path)


def rename_path(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within a single file system."""
    fs, source_path = _get_fs_and_path(spark, source)
    if not fs.rename(source_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"cannot move {source} to {target}")
