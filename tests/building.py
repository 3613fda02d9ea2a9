"""Builders for small synthetic input tables and files used in tests."""

from __future__ import annotations

import io
import warnings
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timezone
from pathlib import Path
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfindex import Catalog, Method, Panel
from shelfindex.sources.catalog import SCHEMAS

STORE_KEY_SCHEMA = "merchant_id bigint, banner_id bigint, store_id bigint"

BASKET = [
    ("1", "salt", "pantry", 2, True),
    ("2", "oil", "pantry", 1, False),
    ("3", "soap", "home", 4, False),
]
CHAINS = [
    ("9", "1", "Alba", False),
    ("9", "2", "Alba Mini", False),
    ("12", None, "Brisa", False),
    ("19", None, "Fuel", True),
]
PROVINCES = [
    ("Capital", "ZZ-C", "Centre", 600, ["The City"], True, True),
    ("Plains", "ZZ-P", "Centre", 300, [], False, True),
    ("Hills", "ZZ-H", "Centre", 100, ["hills"], False, False),
]
BOUNDING_BOXES = [
    (2, "Docks", -34.62, -34.58, -58.44, -58.40),
    (1, "Old Town", -34.60, -34.55, -58.54, -58.42),
]


def utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table. `schema` is an input table name or DDL string; omitted trailing values become null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def inbox(
    spark: SparkSession, files: Mapping[str, bytes], arrived: str = "2024-07-01"
) -> DataFrame:
    return make_dataframe(
        spark,
        "inbox_files",
        [(path, utc_timestamp(arrived), content) for path, content in files.items()],
    )


def write_files(output_dir: Path, files: Mapping[str, bytes]) -> str:
    for path, content in files.items():
        (output_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / path).write_bytes(content)
    return str(output_dir)


def make_small_panel(
    spark: SparkSession,
    method: Method = Method(min_own_products=2),
    **tables: Iterable[Sequence],
) -> Panel:
    """Build a panel from the given tables. By default, a store must price two of the three basket products."""
    defaults = {
        "basket_items": BASKET,
        "chain_names": CHAINS,
        "provinces": PROVINCES,
        "neighbourhood_boxes": BOUNDING_BOXES,
    }
    dataframes = {
        name: make_dataframe(spark, name, rows)
        for name, rows in {**defaults, **tables}.items()
    }
    return Panel(Catalog(spark, **dataframes), method)


def add_row_numbers(rows: Iterable[Sequence]) -> list[tuple]:
    """Prepend a 1-based row number to each row."""
    return [(row_no, *row) for row_no, row in enumerate(rows, start=1)]


def make_zip(
    members: Mapping[str, bytes | str] | Iterable[tuple[str, bytes | str]],
    compression: int = ZIP_DEFLATED,
) -> bytes:
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", compression) as archive, warnings.catch_warnings():
        warnings.filterwarnings("ignore", "Duplicate name")
        for name, content in (
            members.items() if isinstance(members, Mapping) else members
        ):
            archive.writestr(name, content)
    return buffer.getvalue()


def make_workbook(
    sheets: Mapping[str, Sequence[Sequence]], inline: bool = False
) -> bytes:
    """Build an XLSX file. Sheet parts are numbered in reverse, so readers must get sheet order from workbook.xml."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_namespace = (
        "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    )
    shared_strings: list[str] = []

    def render_cell(address: str, value: object) -> str:
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        runs = "".join(
            f'<r><t xml:space="preserve">{escape(run_text)}</t></r>'
            for run_text in (value[:2], value[2:])
        )
        if inline:
            return f'<c r="{address}" t="inlineStr"><is>{runs}</is></c>'
        shared_strings.append(f"<si>{runs}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_no: int, values: Sequence) -> str:
        cells = (
            render_cell(f"{chr(ord('A') + i)}{row_no}", value)
            for i, value in enumerate(values)
            if value is not None
        )
        return f'<row r="{row_no}">{"".join(cells)}</row>'

    sheet_ids = dict(zip(sheets, range(len(sheets), 0, -1)))
    parts = {}
    for name, rows in sheets.items():
        rows_xml = "".join(
            render_row(row_no, values) for row_no, values in enumerate(rows, start=1)
        )
        sheet_xml = (
            f"<worksheet {main_xmlns}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
        parts[f"xl/worksheets/sheet{sheet_ids[name]}.xml"] = sheet_xml
    sheet_list_xml = "".join(
        f'<sheet name="{name}" sheetId="{sheet_id}" r:id="r{sheet_id}"/>'
        for name, sheet_id in sheet_ids.items()
    )
    rels_xml = "".join(
        f'<Relationship Id="r{sheet_id}" Type="{rels_namespace}/worksheet" Target="worksheets/sheet{sheet_id}.xml"/>'
        for sheet_id in sheet_ids.values()
    )
    rels_xml += f'<Relationship Id="s" Type="{rels_namespace}/sharedStrings" Target="/xl/sharedStrings.xml"/>'
    parts["xl/workbook.xml"] = (
        f'<workbook {main_xmlns} xmlns:r="{rels_namespace}"><sheets>{sheet_list_xml}</sheets></workbook>'
    )
    parts["xl/_rels/workbook.xml.rels"] = f"<Relationships>{rels_xml}</Relationships>"
    parts["xl/sharedStrings.xml"] = f"<sst {main_xmlns}>{''.join(shared_strings)}</sst>"
    return make_zip(parts)
