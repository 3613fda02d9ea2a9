"""Encode and parse WARC 1.1 records and the HTTP responses they contain."""

from __future__ import annotations

import gzip
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import IO

_CRLF = b"\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_READ_BYTES = 1 << 24
_STATUS_LINE = re.compile(rb"HTTP/[0-9.]+ +([0-9]{3})")
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_CHUNKED = re.compile(
    rb"^transfer-encoding:[^\n]*\bchunked[ \t\r]*$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")


class MalformedRecordError(ValueError):
    """Raised for malformed WARC or HTTP data. The message is a short error code."""


def encode_gzip_record(
    fields: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Encode a record as its own gzip member so readers can seek to any record. Null fields are omitted."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    header = "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode()
    return gzip.compress(header + block + 2 * _CRLF, compression_level, mtime=0)


def parse_records(stream: IO[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(fields, block)`` for each record in a plain or gzipped archive. Field names are lower-cased."""
    is_gzipped = stream.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    stream.seek(0)
    if is_gzipped:
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while line := stream.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError("no version line")
            fields = _read_fields(stream)
            block = _read_exactly(stream, int(fields["content-length"]))
            if stream.readline().strip():
                raise ValueError("the block is longer than stated")
            yield fields, block
    except (EOFError, KeyError, OSError, ValueError, zlib.error) as error:
        raise MalformedRecordError("damaged_archive") from error


def build_http_header(content_length: int, chunked: bool) -> bytes:
    framing = (
        "Transfer-Encoding: chunked" if chunked else f"Content-Length: {content_length}"
    )
    return f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n{framing}\r\n\r\n".encode()


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Apply HTTP chunked transfer encoding to a payload."""
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in (*chunks, b""))


def parse_response(block: bytes) -> tuple[int, bytes]:
    """Return the status code and payload of an HTTP response, decoding any chunked transfer encoding."""
    status_match = _STATUS_LINE.match(block)
    header_end = _HEADER_END.search(block)
    if not (status_match and header_end):
        raise MalformedRecordError("bad_http_head")
    is_chunked = _CHUNKED.search(block, 0, header_end.start())
    return int(status_match[1]), (
        _decode_chunked(block, header_end.end())
        if is_chunked
        else block[header_end.end() :]
    )


def _decode_chunked(block: bytes, offset: int) -> bytes:
    """Decode a chunked body starting at ``offset``, ignoring chunk extensions and trailers."""
    chunks = []
    while size_line := _CHUNK_SIZE.match(block, offset):
        end = size_line.end() + int(size_line[1], 16)
        if end == size_line.end():
            return b"".join(chunks)
        if end > len(block) or not (line_end := _LINE_END.match(block, end)):
            break
        chunks.append(block[size_line.end() : end])
        offset = line_end.end()
    raise MalformedRecordError("bad_chunking")


def _read_fields(stream: IO[bytes]) -> dict[str, str]:
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t":
            fields[name] = f"{fields[name]} {line.strip()}".lstrip()
        else:
            name, value = line.split(":", 1)
            name = name.lower()
            fields[name] = value.strip(" \t")
    return fields


def _read_exactly(stream: IO[bytes], n_bytes: int) -> bytes:
    """Read exactly ``n_bytes`` in chunks, so a corrupt length cannot force an allocation far beyond the archive size."""
    chunks = []
    while n_bytes > 0 and (chunk := stream.read(min(n_bytes, _READ_BYTES))):
        chunks.append(chunk)
        n_bytes -= len(chunk)
    if n_bytes:
        raise EOFError
    return b"".join(chunks)
