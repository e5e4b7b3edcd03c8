"""Locate the members of a ZIP file using a few range reads. Follows PKWARE's APPNOTE and supports ZIP64."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

STORED, DEFLATED = 0, 8


class _RecordLayout:
    """A ZIP record's signature and the ``struct`` format of the fields that follow it."""

    def __init__(self, signature: bytes, fields: str) -> None:
        self.signature, self._fields = signature, fields
        self.size = len(signature) + struct.calcsize(fields)

    def unpack(self, data: bytes, position: int = 0) -> tuple[int, ...]:
        if not data.startswith(self.signature, position) or position + self.size > len(
            data
        ):
            raise ArchiveError(
                f"a record with the signature {self.signature!r} is missing"
            )
        return struct.unpack_from(self._fields, data, position + len(self.signature))


# ZIP record layouts. Fields the reader does not need are skipped as pad bytes.
_EOCD = _RecordLayout(b"PK\x05\x06", "<6xHIIH")
_ZIP64_EOCD_LOCATOR = _RecordLayout(b"PK\x06\x07", "<4xQ4x")
_ZIP64_EOCD = _RecordLayout(b"PK\x06\x06", "<28xQQQ")
_CENTRAL_HEADER = _RecordLayout(b"PK\x01\x02", "<4xHH8xIIHHH8xI")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<22xHH")

_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_EXTRA_ID = 0x0001
_ENCRYPTED_FLAG, _UTF8_FLAG = 0x0001, 0x0800

_CHUNK_BYTES = 2**20


class ArchiveError(ValueError):
    """Raised when an archive is corrupt or uses a feature that is incompatible with range reads."""


@dataclass(frozen=True)
class ZipMember:
    """A central directory entry. ``stored_bytes`` is the member's compressed size."""

    name: str
    method: int
    stored_bytes: int
    header_offset: int


def list_members(file: pa.NativeFile) -> list[ZipMember]:
    """Parse the central directory and return its entries."""
    num_entries, directory_bytes, directory_offset = _locate_directory(file)
    directory = read_range(file, directory_offset, directory_bytes)
    position = 0
    members = []
    for _ in range(num_entries):
        flags, method, stored_bytes, size, *lengths, offset = _CENTRAL_HEADER.unpack(
            directory, position
        )
        name_start = position + _CENTRAL_HEADER.size
        extra_start = name_start + lengths[0]
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        if flags & _ENCRYPTED_FLAG:
            raise ArchiveError(f"{name} is encrypted")
        _, stored_bytes, offset = _apply_zip64_extra(
            [size, stored_bytes, offset], directory[extra_start:][: lengths[1]]
        )
        members.append(ZipMember(name, method, stored_bytes, offset))
        position = name_start + sum(lengths)
    return members


def read_data_offset(file: pa.NativeFile, member: ZipMember) -> int:
    """Return a member's data offset using its local header, which may differ in length from the central header."""
    name_bytes, extra_bytes = _LOCAL_HEADER.unpack(
        read_range(file, member.header_offset, _LOCAL_HEADER.size)
    )
    return member.header_offset + _LOCAL_HEADER.size + name_bytes + extra_bytes


def read_member(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Stream the uncompressed content of a stored or deflated member in chunks."""
    if member.method not in (STORED, DEFLATED):
        raise ArchiveError(
            f"{member.name} uses the unknown compression method {member.method}"
        )
    start = read_data_offset(file, member)
    end = start + member.stored_bytes
    offsets = range(start, end, _CHUNK_BYTES)
    chunks = (
        read_range(file, offset, min(_CHUNK_BYTES, end - offset)) for offset in offsets
    )
    return chunks if member.method == STORED else inflate(chunks, -zlib.MAX_WBITS)


def inflate(chunks: Iterator[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams. ``window_bits`` selects the format, as in ``zlib``."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            decompressor = (
                zlib.decompressobj(window_bits) if decompressor.eof else decompressor
            )
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
    if not decompressor.eof:
        raise ArchiveError("a compressed stream is cut short")


def read_range(file: pa.NativeFile, offset: int, length: int) -> bytes:
    """Read exactly ``length`` bytes starting at ``offset``."""
    if offset < 0 or offset + length > file.size():
        raise ArchiveError(
            f"bytes {offset} to {offset + length} lie outside the package"
        )
    return file.read_at(length, offset)


def _locate_directory(file: pa.NativeFile) -> tuple[int, ...]:
    """Read the central directory's entry count, size and offset from the end of central directory (EOCD) records."""
    tail_bytes = min(
        file.size(), _ZIP64_EOCD_LOCATOR.size + _EOCD.size + _MAX_COMMENT_BYTES
    )
    tail = read_range(file, file.size() - tail_bytes, tail_bytes)
    eocd_position = _find_end_record(tail)
    locator_position = eocd_position - _ZIP64_EOCD_LOCATOR.size
    if locator_position >= 0 and tail.startswith(
        _ZIP64_EOCD_LOCATOR.signature, locator_position
    ):
        (offset,) = _ZIP64_EOCD_LOCATOR.unpack(tail, locator_position)
        return _ZIP64_EOCD.unpack(read_range(file, offset, _ZIP64_EOCD.size))
    return _EOCD.unpack(tail, eocd_position)[:3]


def _find_end_record(tail: bytes) -> int:
    """Return the position of the EOCD record in ``tail``.

    The signature can also appear in the archive comment, so the declared comment length must match the remaining bytes.
    """
    for position in range(len(tail) - _EOCD.size, -1, -1):
        comment_bytes = len(tail) - _EOCD.size - position
        if (
            tail.startswith(_EOCD.signature, position)
            and _EOCD.unpack(tail, position)[-1] == comment_bytes
        ):
            return position
    raise ArchiveError("there is no end of central directory record")


def _apply_zip64_extra(fields: list[int], extra_data: bytes) -> list[int]:
    """Replace fields that overflowed 32 bits with their values from the ZIP64 extra field, listed in the same order."""
    num_overflowed = fields.count(_ZIP64_SENTINEL)
    while num_overflowed and len(extra_data) >= 4:
        header_id, length = struct.unpack_from("<HH", extra_data)
        if (
            header_id == _ZIP64_EXTRA_ID
            and min(length, len(extra_data) - 4) >= 8 * num_overflowed
        ):
            zip64_values = iter(
                struct.unpack_from(f"<{num_overflowed}Q", extra_data, 4)
            )
            return [
                next(zip64_values) if field == _ZIP64_SENTINEL else field
                for field in fields
            ]
        extra_data = extra_data[4 + length :]
    if num_overflowed:
        raise ArchiveError("a member lacks its ZIP64 extra field")
    return fields
