"""Read WARC records from WACZ archives (ZIP files containing WARCs and their index) without extracting them.

The first step reads each archive's central directory and index to get every record's byte range. The second step reads
those ranges. Ranges are partitioned by offset, so a large archive is read by many tasks, and filtering the index
between the two steps avoids unnecessary reads.
"""

from __future__ import annotations

import gzip
import itertools
import posixpath
import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, xxhash64

from gramloom.llm.batches import map_rows
from gramloom.llm.warc_records import decode_record, parse_index_line
from gramloom.llm.zip_directory import (
    STORED,
    ArchiveError,
    ZipMember,
    read_data_offset,
    inflate,
    list_members,
    read_member,
    read_range,
)
from gramloom.operators.lookups import look_up
from gramloom.operators.tuning import get_shuffle_partitions
from gramloom.sources.scratch import materialize

# Archives are partitioned into splits of this size. Adjacent records within a split are fetched in a single read.
_MAX_READ_BYTES = 2 * 2**20


def find_archives(
    spark: SparkSession, input_dir: str, pattern: str = "*.wacz"
) -> DataFrame:
    """Recursively list archive URIs under ``input_dir`` in an ``archive`` column, without reading their content."""
    files_df = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=pattern, recursiveFileLookup=True)
        .load(input_dir)
    )
    return files_df.select(col("_metadata.file_path").alias("archive"))


def read_index(archives_df: DataFrame) -> DataFrame:
    """Return the ``archive`` URI, ``offset``, ``length`` and ``url`` of each record in the given archives.

    Duplicate URIs are read once and nulls are skipped. An archive that is corrupt, has no index, or contains
    compressed WARC members fails the job with an :class:`ArchiveError` that includes its URI.
    """

    def read_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (uri,) in rows:
            with _open_archive(uri) as file:
                yield from ((uri, *entry) for entry in _iter_index_entries(file))

    uris_df = archives_df.select("archive").dropna().distinct()
    repartitioned_df = uris_df.repartition(
        get_shuffle_partitions(archives_df.sparkSession), xxhash64("archive")
    )
    return map_rows(
        repartitioned_df,
        read_partition,
        "archive STRING, offset BIGINT, length BIGINT, url STRING",
    )


def read_records(index_df: DataFrame) -> DataFrame:
    """Read the WARC record for each row returned by :func:`read_index`.

    The output columns are ``archive``, ``offset``, ``record_type``, ``url``, the ``fields`` and ``http_headers`` maps
    with lowercase keys, and the ``payload`` as stored, which is empty for revisit records.
    """

    def read_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for uri, archive_rows in itertools.groupby(rows, key=itemgetter(0)):
            with _open_archive(uri) as file:
                for offset, record_bytes in _read_ranges(
                    file, (row[1:] for row in archive_rows)
                ):
                    record = decode_record(record_bytes)
                    record_type, url = record.fields.get(
                        "warc-type"
                    ), record.fields.get("warc-target-uri")
                    yield uri, offset, record_type, url, record.fields, record.http_headers, record.payload

    ranges_df = index_df.select("archive", "offset", "length")
    repartitioned_df = ranges_df.repartition(
        get_shuffle_partitions(index_df.sparkSession),
        "archive",
        expr(f"offset DIV {_MAX_READ_BYTES}"),
    )
    schema = (
        "archive STRING, offset BIGINT, record_type STRING, url STRING, "
        "fields MAP<STRING, STRING>, http_headers MAP<STRING, STRING>, payload BINARY"
    )
    return map_rows(
        repartitioned_df.sortWithinPartitions("archive", "offset"),
        read_partition,
        schema,
    )


def restore_payloads(records_df: DataFrame) -> DataFrame:
    """Fill each revisit's ``payload`` in the output of :func:`read_records` from a response with the same digest.

    The payload is null if the input has no matching response. Other records are unchanged. The join handles skew by
    spreading heavily revisited digests across multiple tasks.
    """
    staged_df = materialize(
        records_df.withColumn("digest", col("fields")["warc-payload-digest"])
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits_df = staged_df.filter(is_revisit).drop("payload")
    digests_df = materialize(revisits_df.select("digest").distinct())
    record_key = ["archive", "offset"]
    responses_df = look_up(
        staged_df.filter("record_type = 'response'"),
        digests_df,
        ["digest"],
        "left_semi",
        spread_by=record_key,
    )
    payloads_df = materialize(
        responses_df.groupBy("digest").agg(F.max("payload").alias("payload"))
    )
    restored_df = look_up(revisits_df, payloads_df, ["digest"], spread_by=record_key)
    return staged_df.filter(~is_revisit).unionByName(restored_df).drop("digest")


@contextmanager
def _open_archive(uri: str) -> Iterator[pa.NativeFile]:
    file_system, path = FileSystem.from_uri(uri)
    with file_system.open_input_file(path) as file:
        try:
            yield file
        except (ArchiveError, gzip.BadGzipFile, zlib.error, EOFError) as error:
            raise ArchiveError(f"{uri}: {error}") from error


def _iter_index_entries(file: pa.NativeFile) -> Iterator[tuple[int, int, str]]:
    """Yield the archive offset, length and URL of each index entry.

    Index offsets are relative to a WARC member. Members are stored uncompressed, so these map directly to archive
    offsets.
    """
    members = [member for member in list_members(file) if not member.name.endswith("/")]
    warcs = {
        posixpath.basename(member.name): member
        for member in members
        if member.name.startswith("archive/")
    }
    indexes = [
        member
        for member in members
        if re.fullmatch(r"indexes/.*\.cdxj?(\.gz)?", member.name)
    ]
    if warcs and not indexes:
        raise ArchiveError("the package has no CDXJ index")
    if any(member.method != STORED for member in warcs.values()):
        raise ArchiveError(
            "a WARC member is compressed by the package, so its records have no byte ranges"
        )
    data_offsets = {
        name: read_data_offset(file, member) for name, member in warcs.items()
    }
    for line in itertools.chain.from_iterable(
        _iter_lines(file, index) for index in indexes
    ):
        if line.strip() and not line.startswith(b"!"):
            url, filename, offset, length = parse_index_line(line)
            name = posixpath.basename(filename)
            if (
                name not in warcs
                or not 0 <= offset <= offset + length <= warcs[name].stored_bytes
            ):
                raise ArchiveError(
                    f"the index entry of {url} points outside the WARC members"
                )
            yield data_offsets[name] + offset, length, url


def _iter_lines(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    chunks = read_member(file, member)
    partial_line = b""
    for chunk in (
        inflate(chunks, 16 + zlib.MAX_WBITS) if member.name.endswith(".gz") else chunks
    ):
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _read_ranges(
    file: pa.NativeFile, ranges: Iterable[tuple[int, int]]
) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and bytes of each (offset, length) range. Ranges are expected in ascending order."""
    for group in _group_adjacent_ranges(ranges):
        start, end = group[0][0], sum(group[-1])
        content = read_range(file, start, end - start)
        yield from (
            (offset, content[offset - start : offset - start + length])
            for offset, length in group
        )


def _group_adjacent_ranges(
    ranges: Iterable[tuple[int, int]],
) -> Iterator[list[tuple[int, int]]]:
    group = []
    for offset, length in ranges:
        if group and (
            offset != sum(group[-1]) or offset - group[0][0] >= _MAX_READ_BYTES
        ):
            yield group
            group = []
        group.append((offset, length))
    if group:
        yield group
