"""Executor-side filter that selects a text block's lines by barcode immediately after decompression."""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence

import pyarrow as pa
import pyarrow.compute as pc

_PADDING = " \t\r\n"
# The maximum repetition count that Arrow's regex engine supports.
_MAX_PRECEDING_FIELDS = 1000


class BarcodeFilter:
    """Filters lines by ``barcodes``, matching on the first column whose name contains any of ``column_names``.

    Only the fields up to that column are parsed. Comparison ignores surrounding whitespace, leading zeros and
    quotes, so stray quotes may cause false positives, but a matching line is never dropped.
    """

    def __init__(self, barcodes: Collection[str], column_names: Sequence[str]):
        self._barcodes = _normalize_barcodes(pa.array(list(barcodes), pa.string()))
        self._column_names = column_names

    def __call__(self, header_line: str, text: str) -> tuple[list[int], str | None]:
        """Return the selected lines' offsets within the block and their text (``None`` if no lines are selected)."""
        delimiter = re.escape(
            "|" if header_line.count("|") > header_line.count(",") else ","
        )
        position = self._position(header_line, delimiter)
        lines = pc.split_pattern(pa.array([text]), "\n").flatten()
        if position is None:
            return [], None
        if position > _MAX_PRECEDING_FIELDS:
            return list(range(len(lines))), text
        field_pattern = (
            '(?:"(?:[^"]|"")*"?)?' if '"' in text else ""
        ) + f"[^{delimiter}]*"
        [barcodes] = pc.extract_regex(
            lines,
            f"^(?:{field_pattern}{delimiter}){{{position}}}(?P<barcode>{field_pattern})",
        ).flatten()
        offsets = pc.indices_nonzero(
            pc.is_in(_normalize_barcodes(barcodes), self._barcodes)
        )
        return offsets.to_pylist(), (
            "\n".join(lines.take(offsets).to_pylist()) if len(offsets) else None
        )

    def _position(self, header_line: str, delimiter: str) -> int | None:
        header_fields = re.findall(
            f'(?:"((?:[^"]|"")*)"?)?([^{delimiter}]*)(?:{delimiter}|$)',
            header_line.lower(),
        )
        matches = (
            any(name in quoted + unquoted for name in self._column_names)
            for quoted, unquoted in header_fields
        )
        return next(
            (position for position, is_match in enumerate(matches) if is_match), None
        )


def _normalize_barcodes(barcodes: pa.Array) -> pa.Array:
    return pc.ascii_rtrim(
        pc.ascii_ltrim(pc.replace_substring(barcodes, '"', ""), f"{_PADDING}0"),
        _PADDING,
    )
