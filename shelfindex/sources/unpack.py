"""Executor-side helpers that split archives into parts and decompress them into line-aligned blocks for Spark.

A large CSV file is streamed twice and never fully loaded into memory. The first pass validates its
integrity and detects its encoding, so a corrupt file never emits partial rows. When a line filter is
given, one pass is usually enough: the selected lines are buffered until the whole file has been read.
Small ZIP members are decompressed once and cached in memory for both passes.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import lzma
import struct
import sys
import zlib
from array import array
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import IO
from zipfile import BadZipFile, ZipExtFile, ZipFile, ZipInfo

PART_SCHEMA = "part_name string, damage string, content binary, location string, entry array<bigint>"
BLOCK_SCHEMA = (
    "inner_name string, member_name string, status string, detail string, n_bytes bigint, sha256 string, "
    "encoding string, header_line string, first_line_no bigint, line_offsets array<int>, text string"
)
BLOCK_BYTES = 1 << 20
HELD_BYTES = 32 << 20
FIRST_DATA_LINE = 2

OK, BAD_OUTER, BAD_INNER, BAD_GZIP = "ok", "bad_outer", "bad_inner", "bad_gzip"

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
# Standard library errors for corrupt, encrypted or unsupported archives. Storage failures are raised separately.
_CORRUPTION_ERRORS = (
    BadZipFile,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
    lzma.LZMAError,
    struct.error,
    zlib.error,
)

# A ZIP member's central directory fields and its local file header layout: signature, flags and two lengths.
_ENTRY_FIELDS = (
    "header_offset",
    "compress_type",
    "compress_size",
    "file_size",
    "CRC",
    "flag_bits",
)
_LOCAL_HEADER, _LOCAL_SIGNATURE = "<4s2xH18xHH", b"PK\x03\x04"
_UTF8_NAME_FLAG, _ENCRYPTED_OR_PATCHED_FLAGS = 0x800, 0x61

Opener = Callable[[], IO[bytes]]
TextDecoder = Callable[[bytes], str]
# Takes the header line and a block's text, and returns the offsets and text of the selected lines.
LineSelector = Callable[[str, str], tuple[list[int], str | None]]


def parts(
    file: dict, open_file: Opener, suffix: str, marker: str = ""
) -> Iterator[dict]:
    """Yield each ZIP member whose name ends in ``suffix`` and contains ``marker``, without unpacking it further.

    For duplicate names, the last entry is used. If the archive is read from storage, content is not copied: each
    part holds the archive's location and its central directory ``entry``, so a downstream task can seek to it.
    """
    try:
        archive = ZipFile(open_file())
    except _CORRUPTION_ERRORS as error:
        yield {"part_name": "", "damage": repr(error)}
        return
    for name in _list_member_names(archive, suffix, marker):
        try:
            if file["content"] is None:
                entry = array(
                    "q",
                    (getattr(archive.getinfo(name), field) for field in _ENTRY_FIELDS),
                )
                payload = {"location": file["location"], "entry": entry.tolist()}
            else:
                payload = {"content": archive.read(name)}
        except _CORRUPTION_ERRORS as error:
            payload = {"damage": repr(error)}
        yield {"part_name": name, **payload}


def gzipped_parts(file: dict, open_file: Opener) -> Iterator[dict]:
    """Yield the ``.csv.gz`` members of a ZIP, or a standalone file as a single part with an empty name."""
    if file["file_path"].endswith(".zip"):
        yield from parts(file, open_file, ".csv.gz")
    else:
        yield {**file, "part_name": ""}


def inner_listing(part: dict, open_file: Opener) -> Iterator[dict]:
    """Yield the size and digest of each CSV file in a nested ZIP, or one error record if any member is corrupt."""
    return (
        record for record, _ in _iter_inner_members(part, open_file, with_digest=True)
    )


def inner_archive(
    part: dict, open_file: Opener, block_bytes: int, skipped: Sequence[str] = ()
) -> Iterator[dict]:
    """Yield the blocks of each CSV file in a nested ZIP, or one error record if any member is corrupt.

    If a file's lower-cased header contains any of the ``skipped`` substrings, only its header is emitted.
    """
    for record, opener in _iter_inner_members(part, open_file, with_digest=False):
        yield from (
            _iter_member_blocks(opener, record, block_bytes, skipped)
            if opener
            else [record]
        )


def gzipped_csv(
    part: dict,
    open_file: Opener,
    block_bytes: int,
    with_text: bool,
    select: LineSelector | None = None,
) -> Iterator[dict]:
    """Yield the blocks of a gzipped CSV part, or one error record if it is corrupt.

    If ``with_text`` is false, only the header is emitted.
    """

    def open_decompressed() -> IO[bytes]:
        return gzip.open(_open_part(part, open_file))

    record = {"inner_name": "", "member_name": part["part_name"]}
    if part["damage"]:
        yield {
            **record,
            "status": BAD_GZIP if part["part_name"] else BAD_OUTER,
            "detail": part["damage"],
        }
        return
    try:
        blocks = (
            _try_single_pass_selection(open_decompressed, record, block_bytes, select)
            if select and with_text
            else None
        )
        if blocks is None:
            metadata = _inspect_member(open_decompressed, with_digest=False)
            blocks = _iter_member_blocks(
                open_decompressed,
                {**record, **metadata},
                block_bytes,
                () if with_text else ("",),
                select,
            )
    except _CORRUPTION_ERRORS as error:
        blocks = [{**record, "status": BAD_GZIP, "detail": repr(error)}]
    yield from blocks


def _iter_inner_members(
    part: dict, open_file: Opener, with_digest: bool
) -> Iterator[tuple[dict, Opener | None]]:
    part_name = part["part_name"]
    error_detail = part["damage"]
    if not error_detail:
        try:
            stream = _open_part(part, open_file)
            # Read the part to EOF to trigger the outer archive's CRC check.
            while stream.read(BLOCK_BYTES):
                pass
            inner_zip = ZipFile(stream)
            openers = dict(_iter_member_openers(inner_zip))
            metadata = {
                member: _inspect_member(opener, with_digest)
                for member, opener in openers.items()
            }
        except _CORRUPTION_ERRORS as error:
            error_detail = repr(error)
    if error_detail:
        status = BAD_INNER if part_name else BAD_OUTER
        yield {
            "inner_name": part_name,
            "member_name": "",
            "status": status,
            "detail": error_detail,
        }, None
        return
    for member in _list_member_names(inner_zip, ".csv"):
        yield {
            "inner_name": part_name,
            "member_name": member,
            **metadata[member],
        }, openers[member]


def _iter_member_openers(archive: ZipFile) -> Iterator[tuple[str, Opener]]:
    """Yield each member's name and opener, caching up to ``HELD_BYTES`` in total and streaming the other members."""
    remaining_bytes = HELD_BYTES
    for name in dict.fromkeys(archive.namelist()):
        opener = partial(archive.open, name)
        n_bytes = archive.getinfo(name).file_size
        if n_bytes <= remaining_bytes:
            with opener() as stream:
                # Request one extra byte so the CRC check runs even for an empty member.
                opener = partial(io.BytesIO, stream.read(n_bytes + 1))
            remaining_bytes -= n_bytes
        yield name, opener


def _list_member_names(archive: ZipFile, suffix: str, marker: str = "") -> list[str]:
    return [
        name
        for name in dict.fromkeys(archive.namelist())
        if name.endswith(suffix) and marker in name.lower()
    ]


def _open_part(part: dict, open_file: Opener) -> IO[bytes]:
    stream = open_file()
    entry = ZipInfo(part["part_name"])
    if part["entry"] is None:
        return stream
    for field, value in zip(_ENTRY_FIELDS, part["entry"]):
        setattr(entry, field, value)
    stream.seek(entry.header_offset)
    header = stream.read(struct.calcsize(_LOCAL_HEADER))
    signature, flags, name_length, extra_length = struct.unpack(_LOCAL_HEADER, header)
    name = ZipInfo(
        stream.read(name_length).decode("utf-8" if flags & _UTF8_NAME_FLAG else "cp437")
    ).filename
    if (signature, name) != (
        _LOCAL_SIGNATURE,
        entry.filename,
    ) or entry.flag_bits & _ENCRYPTED_OR_PATCHED_FLAGS:
        raise BadZipFile(
            f"{entry.filename} is encrypted, or not where the directory says"
        )
    stream.seek(extra_length, io.SEEK_CUR)
    return ZipExtFile(stream, "r", entry)


def _read_line_aligned_blocks(stream: IO[bytes], block_bytes: int) -> Iterator[bytes]:
    while block := stream.read(block_bytes):
        yield block + stream.readline()


def _inspect_member(opener: Opener, with_digest: bool) -> dict:
    """Return a member's size, encoding and optional SHA-256 digest.

    The encoding is UTF-8 unless any byte is invalid, in which case the whole file is treated as Latin-1.
    """
    digest = hashlib.sha256() if with_digest else None
    n_bytes = 0
    encoding = "utf-8"
    with opener() as stream:
        for block in _read_line_aligned_blocks(stream, BLOCK_BYTES):
            if digest:
                digest.update(block)
            n_bytes += len(block)
            try:
                block.decode(encoding)
            except UnicodeDecodeError:
                encoding = "latin-1"
    return {
        "status": OK,
        "n_bytes": n_bytes,
        "sha256": digest and digest.hexdigest(),
        "encoding": encoding,
    }


def _try_single_pass_selection(
    opener: Opener, member: dict, block_bytes: int, select: LineSelector
) -> list[dict] | None:
    """Read the blocks of selected lines in one pass, inferring the encoding from the first non-ASCII bytes.

    Return None if two passes are needed because the buffer exceeds ``HELD_BYTES`` or later bytes fail to decode.
    """
    encoding, n_bytes, buffered_blocks, buffered_bytes = None, 0, [], 0

    def decode(raw_lines: bytes) -> str:
        nonlocal encoding, n_bytes
        n_bytes += len(raw_lines)
        if encoding is None and not raw_lines.isascii():
            encoding = _inspect_member(
                partial(io.BytesIO, raw_lines), with_digest=False
            )["encoding"]
        return raw_lines.decode(encoding or "ascii")

    try:
        for block in _iter_decoded_blocks(opener, decode, block_bytes, (), select):
            buffered_blocks.append(block)
            buffered_bytes += sum(map(sys.getsizeof, block.values()))
            if buffered_bytes > HELD_BYTES:
                return None
    except UnicodeDecodeError:
        return None
    return [
        {
            **member,
            "status": OK,
            "n_bytes": n_bytes,
            "encoding": encoding or "utf-8",
            **block,
        }
        for block in buffered_blocks
    ]


def _iter_member_blocks(
    opener: Opener,
    member: dict,
    block_bytes: int,
    skipped: Sequence[str],
    select: LineSelector | None = None,
) -> Iterator[dict]:
    """Yield the blocks of an already inspected member, decoded with its detected encoding."""
    decode = partial(bytes.decode, encoding=member["encoding"])
    return (
        {**member, **block}
        for block in _iter_decoded_blocks(opener, decode, block_bytes, skipped, select)
    )


def _iter_decoded_blocks(
    opener: Opener,
    decode: TextDecoder,
    block_bytes: int,
    skipped: Sequence[str],
    select: LineSelector | None,
) -> Iterator[dict]:
    """Yield blocks of data lines, optionally filtered, each with the header. Only the first block may have no text."""

    def decode_and_normalize(raw_lines: bytes) -> str:
        return decode(raw_lines).replace("\r\n", "\n").removesuffix("\n")

    with opener() as stream:
        header_line = decode_and_normalize(stream.readline()).removeprefix(
            _BYTE_ORDER_MARK
        )
        line_no, is_skipped = FIRST_DATA_LINE, any(
            fragment in header_line.lower() for fragment in skipped
        )
        for block in (
            () if is_skipped else _read_line_aligned_blocks(stream, block_bytes)
        ):
            text = decode_and_normalize(block)
            offsets, selected_text = (
                select(header_line, text) if select else (None, text)
            )
            if selected_text is not None or line_no == FIRST_DATA_LINE:
                yield {
                    "header_line": header_line,
                    "first_line_no": line_no,
                    "line_offsets": offsets,
                    "text": selected_text,
                }
            line_no += text.count("\n") + 1
    if line_no == FIRST_DATA_LINE:
        yield {"header_line": header_line}
