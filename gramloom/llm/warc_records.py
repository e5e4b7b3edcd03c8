"""Encode and decode WARC 1.1 records (ISO 28500) and their CDXJ index lines."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import quote

from gramloom.llm.zip_directory import ArchiveError

# Standard profile URI for a revisit record whose payload is identical to that of an earlier record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_COMPRESSION_LEVEL = 3


@dataclass(frozen=True)
class WarcRecord:
    """A parsed record: WARC fields, HTTP headers (if any) and payload. Field and header names are lowercased."""

    fields: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes


def format_sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest of ``content`` in WARC format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def sanitize_target_uri(url: str | None) -> str:
    """Percent-encode a URL for use in a header. Every record needs one, so a missing URL becomes ``about:blank``."""
    return quote(url, safe="%:/?#[]@!$&'()*+,;=") if url else "about:blank"


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as its own gzip member so it can be read independently. Fields set to None are omitted."""
    headers = {
        **fields,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in headers.items()
                if value is not None
            ),
        ]
    )
    return gzip.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE, _COMPRESSION_LEVEL, mtime=0
    )


def decode_record(data: bytes) -> WarcRecord:
    """Parse one plain or gzipped record, validating its length and, if present, its base32 SHA-1 block digest."""
    header, _, rest = (
        gzip.decompress(data) if data.startswith(_GZIP_MAGIC) else data
    ).partition(_BLANK_LINE)
    fields = _parse_header_fields(header)
    if (
        not header.startswith(b"WARC/")
        or not fields.get("content-length", "").isdecimal()
    ):
        raise ArchiveError("the index points to something that is no WARC record")
    block = rest[: int(fields["content-length"])]
    actual_digest = format_sha1_digest(block)
    expected_digest = fields.get("warc-block-digest", "")
    is_comparable = expected_digest.startswith("sha1:") and len(expected_digest) == len(
        actual_digest
    )
    if (
        len(block) < int(fields["content-length"])
        or is_comparable
        and expected_digest != actual_digest
    ):
        raise ArchiveError(
            f"record {fields.get('warc-record-id')} is cut short or altered"
        )
    if not fields.get("content-type", "").startswith("application/http"):
        return WarcRecord(fields, {}, block)
    http_header, _, payload = block.partition(_BLANK_LINE)
    return WarcRecord(fields, _parse_header_fields(http_header), payload)


def format_index_line(uri: str, timestamp: str, metadata: Mapping[str, object]) -> str:
    """Format a CDXJ line. Its SURT-style key, such as ``org,example)/path``, sorts a site's pages together."""
    _, has_host, rest = uri.lower().partition("://")
    host, _, path = rest.partition("/")
    key = f"{','.join(reversed(host.split('.')))})/{path}" if has_host else uri.lower()
    return f"{key} {timestamp} {json.dumps({'url': uri, **metadata})}\n"


def parse_index_line(line: bytes) -> tuple[str, str, int, int]:
    """Parse a CDXJ line into the record's URL, file name, offset and length."""
    try:
        metadata = json.loads(line.split(b" ", 2)[2])
        return (
            metadata.get("url"),
            metadata["filename"],
            int(metadata["offset"]),
            int(metadata["length"]),
        )
    except (ValueError, LookupError) as error:
        raise ArchiveError(f"the index line {line[:80]!r} is not CDXJ") from error


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse the header fields after the first line, joining folded lines. Duplicate names keep the last value."""
    lines = (
        header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")[1:]
    )
    return {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
