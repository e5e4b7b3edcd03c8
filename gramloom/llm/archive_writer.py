"""Write web pages as WARC records in ZIP packages (the WACZ layout), deduplicating payloads."""

from __future__ import annotations

import hashlib
import itertools
import json
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import NamedTuple

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, sha2, struct, unhex

from gramloom.llm.batches import map_rows
from gramloom.llm.expressions import null_to_empty
from gramloom.llm.keyed import KeyedTable
from gramloom.llm.warc_records import (
    IDENTICAL_PAYLOAD_PROFILE,
    encode_record,
    format_index_line,
    format_sha1_digest,
    sanitize_target_uri,
)
from gramloom.operators.lookups import look_up
from gramloom.operators.tuning import broadcast_if_small
from gramloom.sources import files
from gramloom.sources.scratch import materialize

# WARC extension fields for a record's page id and, in a revisit record, the id of the original page.
PAGE_ID_FIELD = "WARC-Page-ID"
ORIGINAL_PAGE_ID_FIELD = "WARC-Refers-To-Page-ID"

_WARC_NAME = "data.warc.gz"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

# Bounds the size of each package's index, which is sorted in memory.
_RECORDS_PER_ARCHIVE = 100_000


class _Page(NamedTuple):
    key: int
    page_id: int | None
    url: str | None
    payload: bytes
    original_key: int | None
    original_id: int | None
    original_url: str | None


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 2**30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row and return the package manifest.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Among rows with identical payloads of at least
    ``min_revisit_bytes``, the row with the largest id is written as a response record and the rest as revisit records.
    Null ids rank last, and ties still produce exactly one response. A null or empty URL is written as ``about:blank``.
    Other columns are ignored, and empty input produces no packages.

    The manifest has the columns ``archive`` and ``records`` and is written to ``<output_dir>/manifest``, which must not
    already exist. ``output_dir`` must be writable from Python on the executors. Only packages listed in the manifest
    are valid, since failed tasks may leave orphaned files. The writer rolls over to a new package on reaching
    ``archive_bytes``. Records are timestamped with ``captured_at``, which defaults to the current time.
    """
    keyed_pages = KeyedTable(pages, "page_id", descending=True).select(
        "page_id", "url", "html"
    )
    payloads = keyed_pages.select(
        "key", "page_id", "url", null_to_empty("html").cast("binary").alias("payload")
    )
    revisits = broadcast_if_small(
        materialize(_find_revisits(payloads, min_revisit_bytes))
    )
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    writer = _PackageWriter(
        files.qualify_path(pages.sparkSession, output_dir),
        archive_bytes,
        capture_time,
        uuid.uuid4(),
    )
    manifest = map_rows(
        payloads.join(revisits, "key", "left"),
        writer.write_all,
        "archive STRING, records BIGINT",
    )
    manifest.write.parquet(f"{output_dir}/manifest")
    return pages.sparkSession.read.schema(manifest.schema).parquet(
        f"{output_dir}/manifest"
    )


def _find_revisits(payloads: DataFrame, min_bytes: int) -> DataFrame:
    """Return each revisit's ``key`` with the key, id and URL of its response. Shuffles digests instead of payloads."""
    eligible = payloads.filter(length("payload") >= min_bytes)
    digests = materialize(
        eligible.select(
            "key", "page_id", "url", unhex(sha2("payload", 256)).alias("digest")
        )
    )
    original = F.min(struct("key", "page_id", "url")).alias("original")
    groups = digests.groupBy("digest").agg(original, count("*").alias("n"))
    duplicates = look_up(
        digests,
        materialize(groups.filter("n > 1")),
        ["digest"],
        "inner",
        spread_by=["key"],
    )
    return duplicates.filter("key != original.key").selectExpr(
        "key",
        "original.key AS original_key",
        "original.page_id AS original_id",
        "original.url AS original_url",
    )


@dataclass(frozen=True)
class _PackageWriter:
    """Writes WACZ packages.

    Record ids are derived from ``run`` and the page key, so a revisit can reference a response written by another task.
    """

    folder_uri: str
    archive_bytes: int
    moment: datetime
    run: uuid.UUID

    def write_all(self, rows: Iterator[tuple]) -> Iterator[tuple[str, int]]:
        """Stream a partition into packages. File names are unique, so task attempts cannot collide."""
        pages = map(_Page._make, rows)
        for first_page in pages:
            file_name = f"part-{uuid.uuid4().hex}.wacz"
            file_system, output_dir = FileSystem.from_uri(self.folder_uri)
            file_system.create_dir(output_dir)
            with file_system.open_output_stream(
                f"{output_dir}/{file_name}", buffer_size=2**20
            ) as file:
                with zipfile.ZipFile(file, "w") as package:
                    num_records = self._fill(
                        package, itertools.chain([first_page], pages)
                    )
            yield f"{self.folder_uri}/{file_name}", num_records

    def _fill(self, package: zipfile.ZipFile, pages: Iterator[_Page]) -> int:
        date = f"{self.moment:%Y-%m-%dT%H:%M:%SZ}"
        timestamp = f"{self.moment:%Y%m%d%H%M%S}"
        index_lines = []
        page_entries = [
            {"format": "json-pages-1.0", "id": "pages", "title": "All Pages"}
        ]

        def iter_records() -> Iterator[bytes]:
            offset = 0
            while (
                offset < self.archive_bytes
                and len(index_lines) < _RECORDS_PER_ARCHIVE
                and (page := next(pages, None))
            ):
                uri = sanitize_target_uri(page.url)
                digest = format_sha1_digest(page.payload)
                record = self._record(page, uri, digest, date)
                mime = "text/html" if page.original_key is None else "warc/revisit"
                location = {
                    "filename": _WARC_NAME,
                    "offset": offset,
                    "length": len(record),
                }
                index_lines.append(
                    format_index_line(
                        uri,
                        timestamp,
                        {"mime": mime, "status": 200, "digest": digest, **location},
                    )
                )
                page_entries.append({"url": uri, "ts": date})
                offset += len(record)
                yield record

        resources = [
            _add_member(package, f"archive/{_WARC_NAME}", iter_records()),
            _add_member(
                package, "indexes/index.cdxj", ["".join(sorted(index_lines)).encode()]
            ),
            _add_member(
                package,
                "pages/pages.jsonl",
                (f"{json.dumps(entry)}\n".encode() for entry in page_entries),
            ),
        ]
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "created": date,
            "resources": resources,
        }
        _add_member(package, "datapackage.json", [json.dumps(descriptor).encode()])
        return len(index_lines)

    def _record(self, page: _Page, uri: str, digest: str, date: str) -> bytes:
        """Encode a page as a WARC record. Revisits keep the HTTP header and payload digest but omit the payload."""
        http_header = _HTTP_HEADER % len(page.payload)
        fields = {
            "WARC-Type": "response",
            "WARC-Record-ID": self._record_id(page.key),
            "WARC-Date": date,
            "WARC-Target-URI": uri,
            PAGE_ID_FIELD: page.page_id,
            "WARC-Payload-Digest": digest,
            "Content-Type": "application/http; msgtype=response",
        }
        if page.original_key is None:
            return encode_record(fields, http_header + page.payload)
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Truncated": "length",
            "WARC-Refers-To": self._record_id(page.original_key),
            "WARC-Refers-To-Target-URI": sanitize_target_uri(page.original_url),
            "WARC-Refers-To-Date": date,
            ORIGINAL_PAGE_ID_FIELD: page.original_id,
        }
        return encode_record(fields | revisit_fields, http_header)

    def _record_id(self, key: int) -> str:
        return f"<urn:uuid:{uuid.uuid5(self.run, str(key))}>"


def _add_member(
    package: zipfile.ZipFile, path: str, chunks: Iterable[bytes]
) -> dict[str, object]:
    """Write an uncompressed ZIP member and return its entry for the package's resource list."""
    digest, size = hashlib.sha256(), 0
    with package.open(path, "w", force_zip64=True) as member:
        for chunk in chunks:
            digest.update(chunk)
            size += member.write(chunk)
    return {
        "name": path.rpartition("/")[2],
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }
