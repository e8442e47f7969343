"""Reading and writing of WARC 1.1 records, each compressed as a separate gzip member."""

import zlib
from collections.abc import Iterator
from typing import BinaryIO

_GZIP_WBITS = 31
_READ_BYTES = 32 * 1024
_HEADER_TERMINATOR = b"\r\n\r\n"


def serialize_message(
    start_line: str, headers: dict[str, object], body: bytes
) -> bytes:
    """Serialise a WARC or HTTP message, omitting headers whose value is None."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _HEADER_TERMINATOR + body


def parse_message(data: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a message into its headers, keyed by lowercase name, and the remaining bytes."""
    header_bytes, _, body = data.partition(_HEADER_TERMINATOR)
    lines = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def build_compressed_record(
    headers: dict[str, object], block: bytes, level: int
) -> bytes:
    """Build a gzip-compressed record that can be appended to a ``.warc.gz`` file."""
    record = serialize_message(
        "WARC/1.1", headers | {"Content-Length": len(block)}, block + _HEADER_TERMINATOR
    )
    return zlib.compress(record, level, _GZIP_WBITS)


def read_records(stream: BinaryIO) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Yield the offset, compressed length, headers and content block of each ``.warc.gz`` record."""
    offset = 0
    for length, member in _gzip_members(stream):
        headers, body = parse_message(member)
        content_length = int(headers.get("content-length", 0))
        if (
            not member.startswith(b"WARC/")
            or body[content_length:] != _HEADER_TERMINATOR
        ):
            raise ValueError(f"there is no single whole WARC record at offset {offset}")
        yield offset, length, headers, body[:content_length]
        offset += length


def _gzip_members(stream: BinaryIO) -> Iterator[tuple[int, bytes]]:
    buffer = b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or stream.read(_READ_BYTES)):
                raise ValueError("the archive ends inside a record")
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield length, b"".join(chunks)
