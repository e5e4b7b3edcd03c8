"""Build LZO-compressed SequenceFiles in pure Python from the format specifications, without a JVM."""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from pathlib import Path

# Key, value and codec classes declared in the file header of a published corpus.
RECORD_CLASSES = (b"org.apache.hadoop.io.LongWritable", b"org.apache.hadoop.io.Text")
CODEC_CLASS = b"com.hadoop.compression.lzo.LzoCodec"

SYNC_MARKER = bytes(range(100, 116))
CHUNK_BYTES = 10_000
END_OF_CHUNK = b"\x11\x00\x00"


def write_lzo_file(
    path: Path, records: Iterable[tuple[int, str]], block_records: int = 500
) -> str:
    """Write (key, line) records to a block-compressed SequenceFile and return its path."""
    records = list(records)
    parts = [
        b"SEQ\x06",
        *map(_length_prefix, RECORD_CLASSES),
        b"\x01\x01",
        _length_prefix(CODEC_CLASS),
        bytes(4),
        SYNC_MARKER,
    ]
    for start in range(0, len(records), block_records):
        block = records[start : start + block_records]
        parts += [b"\xff" * 4, SYNC_MARKER, _encode_vint(len(block))]
        for column in zip(
            *(
                (struct.pack(">q", key), _length_prefix(line.encode()))
                for key, line in block
            )
        ):
            lengths = b"".join(_encode_vint(len(field)) for field in column)
            parts += [
                _length_prefix(_compress_stream(lengths)),
                _length_prefix(_compress_stream(b"".join(column))),
            ]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(b"".join(parts))
    return str(path)


def _encode_vint(value: int) -> bytes:
    value_bytes = value.to_bytes((value.bit_length() + 7) // 8)
    return (
        bytes([value]) if value < 128 else bytes([144 - len(value_bytes)]) + value_bytes
    )


def _length_prefix(content: bytes) -> bytes:
    return _encode_vint(len(content)) + content


def _compress_stream(content: bytes) -> bytes:
    """Encode ``content`` as its total uncompressed size followed by length-prefixed compressed chunks."""
    starts = range(0, len(content), CHUNK_BYTES)
    chunks = (_compress_lzo1x(content[start : start + CHUNK_BYTES]) for start in starts)
    return len(content).to_bytes(4) + b"".join(
        len(chunk).to_bytes(4) + chunk for chunk in chunks
    )


def _compress_lzo1x(chunk: bytes) -> bytes:
    """Encode alternating literal runs and matches. Run lengths up to 3 use the preceding match's low two bits."""
    compressed = bytearray()
    for literals, distance, length in _find_matches(chunk):
        if len(literals) > 3:
            compressed += _encode_instruction(0, len(literals) - 3, 15)
        elif compressed:
            compressed[-2] |= len(literals)
        else:
            compressed.append(17 + len(literals))
        compressed += literals
        if length:
            compressed += _encode_instruction(32, length - 2, 31) + struct.pack(
                "<H", (distance - 1) << 2
            )
    return bytes(compressed) + END_OF_CHUNK


def _encode_instruction(opcode: int, count: int, max_inline: int) -> bytes:
    if count <= max_inline:
        return bytes([opcode | count])
    num_zeros, remainder = divmod(count - max_inline - 1, 255)
    return bytes([opcode, *bytes(num_zeros), remainder + 1])


def _find_matches(chunk: bytes) -> Iterator[tuple[bytes, int, int]]:
    """Yield each literal run with the distance and length of the following match (both 0 for the final run)."""
    last_seen, match_end = {}, 0
    for pos in range(len(chunk) - 3):
        prev_pos, last_seen[chunk[pos : pos + 4]] = (
            last_seen.get(chunk[pos : pos + 4]),
            pos,
        )
        if prev_pos is not None and pos >= match_end:
            length = 4
            while (
                pos + length < len(chunk)
                and chunk[prev_pos + length] == chunk[pos + length]
            ):
                length += 1
            yield chunk[match_end:pos], pos - prev_pos, length
            match_end = pos + length
    yield chunk[match_end:], 0, 0
