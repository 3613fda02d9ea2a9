"""Executor-side parser that extracts cell text from XLSX workbooks, which Spark cannot read natively."""

from __future__ import annotations

import marshal
import posixpath
import re
import struct
import zlib
from collections.abc import Callable, Iterator
from itertools import islice
from typing import IO
from xml.etree.ElementTree import Element, ParseError, iterparse
from zipfile import BadZipFile, ZipFile

BLOCK_SCHEMA = (
    "problem string, detail string, sheet_no bigint, sheet_name string, first_row map<bigint, string>, block_no int, "
    "rows array<struct<row_no: bigint, fields: map<bigint, string>, numeric: array<bigint>>>"
)
ROWS_PER_BLOCK = 1_000

# Standard library errors for corrupt or incomplete workbooks. Storage failures are raised separately.
_CORRUPTION_ERRORS = (
    BadZipFile,
    EOFError,
    LookupError,
    OSError,
    ParseError,
    RuntimeError,
    ValueError,
    struct.error,
    zlib.error,
)
# Column letters and row number, each optional and limited in length to fit in a bigint.
_CELL_ADDRESS_PATTERN = re.compile("([A-Z]{0,13})([0-9]{0,18})")

SheetRow = tuple[int, list[tuple[int, str]], list[int]]


def workbook(
    file: dict, open_file: Callable[[], IO[bytes]], rows_per_block: int
) -> Iterator[dict]:
    """Yield blocks of non-empty rows, at least one block per sheet, or one ``problem`` record if unreadable.

    Rows are parsed one block at a time. Blocks are compressed and buffered until the whole workbook has parsed.
    """
    try:
        sheets = [
            (name, *_build_compressed_blocks(rows, rows_per_block))
            for name, rows in _iter_sheets(ZipFile(open_file()))
        ]
    except _CORRUPTION_ERRORS as error:
        yield {"problem": "unreadable_workbook", "detail": str(error), "block_no": 0}
        return
    for sheet_no, (name, first_row, blocks) in enumerate(sheets, start=1):
        sheet_metadata = {
            "sheet_no": sheet_no,
            "sheet_name": name,
            "first_row": first_row,
        }
        for block_no, block in enumerate(blocks):
            yield {
                **sheet_metadata,
                "block_no": block_no,
                "rows": marshal.loads(zlib.decompress(block)),
            }


def _build_compressed_blocks(
    rows: Iterator[SheetRow], rows_per_block: int
) -> tuple[list, list[bytes]]:
    """Return the cells of row 1 and a list of compressed blocks containing all rows."""
    first_row, blocks = [], []
    while (block := list(islice(rows, rows_per_block))) or not blocks:
        first_row = {row_no: cell_texts for row_no, cell_texts, _ in block}.get(
            1, first_row
        )
        blocks.append(zlib.compress(marshal.dumps(block), 1))
    return first_row, blocks


def _iter_sheets(package: ZipFile) -> Iterator[tuple[str, Iterator[SheetRow]]]:
    paths_by_id, shared_strings = {}, []
    for rel in _iter_elements(package, "xl/_rels/workbook.xml.rels", "Relationship"):
        part_path = paths_by_id[rel.attrib["Id"]] = posixpath.normpath(
            posixpath.join("/xl", rel.attrib["Target"])
        )[1:]
        if rel.attrib["Type"].endswith("/sharedStrings"):
            shared_strings = [
                _read_rich_text(item)
                for item in _iter_elements(package, part_path, "si")
            ]
    for sheet in _iter_elements(package, "xl/workbook.xml", "sheet"):
        attributes = {_strip_namespace(name): value for name, value in sheet.items()}
        yield attributes["name"], _iter_rows(
            package, paths_by_id[attributes["id"]], shared_strings
        )


def _iter_rows(
    package: ZipFile, part_path: str, shared_strings: list[str]
) -> Iterator[SheetRow]:
    """Yield the row number, cell text by column number, and numeric column numbers of each non-empty row.

    A row or cell without an address takes the position after the previous one.
    """
    row_no = 0
    for row in _iter_elements(package, part_path, "row"):
        row_no = int(_parse_address(row)[2] or row_no + 1)
        column_no = 0
        cell_texts = {}
        numeric_columns = []
        for cell in row:
            column_no = _parse_column_number(_parse_address(cell)[1]) or column_no + 1
            if text := _read_cell_text(cell, shared_strings):
                cell_texts[column_no] = text
                if cell.get("t", "n") == "n":
                    numeric_columns.append(column_no)
        if cell_texts:
            yield row_no, sorted(cell_texts.items()), numeric_columns


def _read_cell_text(cell: Element, shared_strings: list[str]) -> str | None:
    for child in cell:
        if _strip_namespace(child.tag) == "is":
            return _read_rich_text(child)
        if _strip_namespace(child.tag) == "v" and child.text:
            return (
                shared_strings[int(child.text)] if cell.get("t") == "s" else child.text
            )
    return None


def _read_rich_text(item: Element) -> str:
    """Concatenate plain text and rich text runs, ignoring phonetic guides."""
    return "".join(
        node.text or ""
        for node in (*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t"))
    )


def _parse_address(element: Element) -> re.Match:
    if address := _CELL_ADDRESS_PATTERN.fullmatch(element.get("r", "")):
        return address
    raise ValueError(f"impossible address {element.get('r')}")


def _parse_column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _iter_elements(package: ZipFile, part_path: str, tag: str) -> Iterator[Element]:
    with package.open(part_path) as stream:
        for _, element in iterparse(stream):
            if _strip_namespace(element.tag) == tag:
                yield element
                element.clear()


def _strip_namespace(name: str) -> str:
    return name.rpartition("}")[2]
