"""Naive in-memory reference parsers for the raw input files, using only the standard library."""

from __future__ import annotations

import csv
import gzip
import io
import re
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import date, datetime
from pathlib import Path
from statistics import fmean, median
from xml.dom import minidom
from zipfile import BadZipFile, ZipFile

import pyarrow.parquet as pq

from shelfindex.columns import RAW_STORE_KEY

WHITESPACE = " \t\r\n"


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def group_by(rows: Iterable, key: Callable) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def count_distinct(values: Iterable) -> int:
    return len(
        {
            value
            for value in values
            if value is not None and not (isinstance(value, tuple) and None in value)
        }
    )


def number(text: str | None) -> float | None:
    return (
        float(text)
        if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", (text or "").strip(WHITESPACE))
        else None
    )


def parse_id(text: str | None) -> int | None:
    match = re.fullmatch(r"([0-9]{1,18})(\.0)?", (text or "").strip(WHITESPACE))
    return int(match[1]) if match else None


def barcode(text: str | None) -> str | None:
    return (text or "").strip(WHITESPACE).lstrip("0") or None


def label(path: str) -> str:
    return path.split("/")[-1].removesuffix(".zip")


def excluded(data_dir: str) -> set[int]:
    return {
        int(row["id_comercio"])
        for row in table(data_dir, "chain_names")
        if row["is_excluded"]
    }


@dataclass
class Line:
    origin: tuple[str, ...]
    line_no: int
    encoding: str
    delimiter: str
    header: list[str]
    fields: list[str | None]

    def first(self, pattern: str) -> str | None:
        """Return the value of the first column whose name fully matches the pattern."""
        return next(
            (
                field
                for name, field in zip(self.header, self.fields)
                if re.fullmatch(pattern, name)
            ),
            None,
        )

    @property
    def store(self) -> tuple[int | None, ...]:
        return tuple(parse_id(self.first(name)) for name in RAW_STORE_KEY)

    @property
    def product(self) -> str | None:
        return barcode(
            self.first(
                "id_producto" if "id_producto" in self.header else "productos_ean"
            )
        )

    @property
    def kind(self) -> str:
        header_patterns = {
            "products": "productos_ean|id_producto",
            "stores": "lat|sucursalnombre",
            "merchants": "^(razon_social|bandera_nombre)$",
        }
        return next(
            (
                kind
                for kind, pattern in header_patterns.items()
                if any(re.search(pattern, name) for name in self.header)
            ),
            "ignored",
        )


def parse_csv_lines(origin: tuple[str, ...], content: bytes) -> Iterator[Line]:
    try:
        encoding, text = "utf-8", content.decode("utf-8-sig")
    except UnicodeDecodeError:
        encoding, text = "latin-1", content.decode("latin-1")
    header_line, *data_lines = re.split("\r?\n", text)
    delimiter = "|" if header_line.count("|") > header_line.count(",") else ","
    header = [
        name.strip(WHITESPACE).lower()
        for name in next(csv.reader([header_line], delimiter=delimiter))
    ]
    for line_no, line in enumerate(data_lines, start=2):
        fields = next(csv.reader([line], delimiter=delimiter))
        if (
            line
            and 3 <= len(header) >= len(fields)
            and not fields[0].lower().startswith("última")
        ):
            padded_fields = [field or None for field in fields] + [None] * (
                len(header) - len(fields)
            )
            yield Line(origin, line_no, encoding, delimiter, header, padded_fields)


def members(content: bytes, suffix: str) -> dict[str, bytes] | None:
    try:
        archive = ZipFile(io.BytesIO(content))
        contents = {name: archive.read(name) for name in archive.namelist()}
    except (BadZipFile, zlib.error):
        return None
    return {
        name: content for name, content in contents.items() if name.endswith(suffix)
    }


def read_daily_members(
    data_dir: str,
) -> Iterator[tuple[tuple[str, str, str], str, bytes | None]]:
    for file in table(data_dir, "inbox_files"):
        if not (path := file["file_path"]).startswith("diarios/"):
            continue
        inner_archives = members(file["content"], ".zip")
        if inner_archives is None:
            yield (path, "", ""), "bad_outer", None
        for inner_name, inner_bytes in (inner_archives or {}).items():
            if "lote_" in inner_name.lower():
                csv_members = members(inner_bytes, ".csv")
                if csv_members is None:
                    yield (path, inner_name, ""), "bad_inner", None
                yield from (
                    ((path, inner_name, name), "ok", content)
                    for name, content in (csv_members or {}).items()
                )


def read_daily_lines(data_dir: str, kind: str | None = None) -> list[Line]:
    lines = (
        line
        for origin, _, content in read_daily_members(data_dir)
        for line in parse_csv_lines(origin, content or b"")
    )
    return [line for line in lines if kind in (None, line.kind)]


def parse_column_date(name: str) -> date | None:
    try:
        return (
            datetime.strptime(name, "precio_%Y%m%d").date()
            if len(name) == len("precio_yyyymmdd")
            else None
        )
    except ValueError:
        return None


def read_wide_prices(data_dir: str) -> Iterator[tuple]:
    for file in table(data_dir, "inbox_files"):
        path, gzip_files = file["file_path"], {}
        if path.startswith("semestrales/") and path.endswith((".zip", ".csv.gz")):
            gzip_files = (
                members(file["content"], ".csv.gz")
                if path.endswith(".zip")
                else {"": file["content"]}
            )
        for name, content in (gzip_files or {}).items():
            try:
                lines = list(parse_csv_lines((path, name), gzip.decompress(content)))
            except (OSError, EOFError):
                continue
            ean_column_pattern = ".*(id_producto|productos_ean).*"
            if not lines or not any(
                re.fullmatch(ean_column_pattern, column) for column in lines[0].header
            ):
                continue
            date_by_column = {
                column: parse_column_date(column)
                for column in lines[0].header
                if parse_column_date(column)
            }
            for line in lines:
                for column, day in date_by_column.items():
                    if (price := number(line.first(column)) or 0) > 0:
                        yield path, name, line.line_no, day, *line.store, barcode(
                            line.first(ean_column_pattern)
                        ), price


def compute_wide_baskets(data_dir: str) -> Iterator[tuple]:
    basket = {item["ean"]: item for item in table(data_dir, "basket_items")}
    excluded_merchants = excluded(data_dir)
    prices = defaultdict(list)
    for rows in group_by(
        (row for row in read_wide_prices(data_dir) if row[4] not in excluded_merchants),
        lambda row: row[:2],
    ).values():
        rows = [row for row in rows if row[7] in basket]
        anchor_median = median(
            [row[8] for row in rows if basket[row[7]]["is_anchor"]] or [1]
        )
        scale_factor = (
            100
            if 1e4 < anchor_median <= 1e6
            else 10_000 if 1e6 < anchor_median <= 1e10 else 1
        )
        deduped_prices = {
            row[3:8]: row[8] / scale_factor
            for row in rows
            if None not in row and row[8] / scale_factor >= 5
        }
        for (day, *store, ean), price in deduped_prices.items():
            prices[tuple(store), f"{day:%Y-%m}", ean].append(price)
    store_means = {key: fmean(values) for key, values in prices.items()}
    national_means = {
        key: fmean(map(store_means.get, keys))
        for key, keys in group_by(store_means, lambda key: key[1:]).items()
    }
    for (store, month), keys in group_by(store_means, lambda key: key[:2]).items():
        if len(keys) >= 20:
            costs = (
                store_means.get(
                    (store, month, ean), national_means.get((month, ean), 0)
                )
                * basket[ean]["cantidad"]
                for ean in basket
            )
            yield *store, month, sum(costs), len(keys), len(basket) - len(keys)


def read_workbook_cells(data_dir: str) -> Iterator[tuple]:
    for file in table(data_dir, "inbox_files"):
        parts = (
            members(file["content"], "")
            if file["file_path"].endswith(".xlsx")
            else None
        )
        if parts and "xl/workbook.xml" in parts:
            yield from ((file["file_path"], *cell) for cell in _parse_cells(parts))


def _parse_cells(parts: dict[str, bytes]) -> Iterator[tuple]:
    def find_elements(part: str, tag: str) -> list:
        return (
            minidom.parseString(parts[part]).getElementsByTagName(tag)
            if part in parts
            else []
        )

    def get_text(element, tag: str) -> str:
        return "".join(
            node.data
            for descendant in element.getElementsByTagName(tag)
            for node in descendant.childNodes
        )

    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    for sheet_no, sheet in enumerate(
        find_elements("xl/workbook.xml", "sheet"), start=1
    ):
        for cell in find_elements(f"xl/{targets[sheet.getAttribute('r:id')]}", "c"):
            raw_value = get_text(cell, "v") or get_text(cell, "t")
            value = (
                shared_strings[int(raw_value)]
                if cell.getAttribute("t") == "s"
                else raw_value
            )
            column_letter, row_no = re.fullmatch(
                r"([A-Z])([0-9]+)", cell.getAttribute("r")
            ).groups()
            if value:
                yield sheet_no, int(row_no), ord(column_letter) - ord(
                    "A"
                ) + 1, sheet.getAttribute("name"), value


def read_sheet_lines(data_dir: str, file_name: str) -> Iterator[Line]:
    cells = (
        cell
        for cell in read_workbook_cells(data_dir)
        if cell[0].endswith(f"/{file_name}") and cell[1] == 1
    )
    for path, sheet in group_by(cells, lambda cell: cell[0]).items():
        rows = {
            row_no: {cell[3]: cell[5] for cell in row}
            for row_no, row in group_by(sheet, lambda cell: cell[2]).items()
        }
        header = rows.pop(1, {})
        column_names = [
            name.strip(WHITESPACE).lower().replace(" ", "_") for name in header.values()
        ]
        for row_no, row in rows.items():
            yield Line(
                (path,),
                row_no,
                "",
                "",
                column_names,
                [row.get(column) for column in header],
            )
