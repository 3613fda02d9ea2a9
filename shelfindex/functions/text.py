"""Strict parsers for the feed's string values. Malformed values become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    call_function,
    coalesce,
    expr,
    lit,
    ltrim,
    nullif,
    regexp_replace,
    rlike,
    substring_index,
    when,
)

from shelfindex.columns import RAW_STORE_KEY, STORE_KEY

PADDING_PATTERN = r"[ \t\r\n]*+"
_NUMBER_PATTERN = rf"^{PADDING_PATTERN}[+-]?+[0-9]++(?:\.[0-9]++)?+{PADDING_PATTERN}\z"
_ID_PATTERN = rf"^{PADDING_PATTERN}[0-9]{{1,18}}+(?:\.0)?+{PADDING_PATTERN}\z"

# Files end with a trailer line starting with "Última actualización", which can also appear mid-file.
_TRAILER_PATTERN = "(?i)^[úÚ]ltima"


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return btrim(text, lit(" \t\r\n"))


def blank_to_null(text: Column | str) -> Column:
    return nullif(text, lit(""))


def is_true(condition: Column | str) -> Column:
    """Evaluate a condition, treating null as false."""
    return coalesce(condition, lit(False))


def to_number(text: Column | str) -> Column:
    """Parse a plain decimal string as a double. A direct cast would also accept ``NaN``, ``12d`` and ``1e3``."""
    return when(rlike(text, lit(_NUMBER_PATTERN)), call_function("double", text))


def to_id(text: Column | str) -> Column:
    """Parse an id as a bigint, so that ``09``, ``9.0`` and ``9`` compare equal."""
    return when(
        rlike(text, lit(_ID_PATTERN)),
        call_function("bigint", substring_index(text, ".", 1)),
    )


def to_barcode(text: Column | str) -> Column:
    """Trim a barcode and strip its leading zeros. The result is a string; the check digit is not validated."""
    return blank_to_null(ltrim(trim_whitespace(text), lit("0")))


def is_trailer(first_field: Column | str) -> Column:
    """Check whether a line is the file's "last updated" trailer rather than a data row."""
    return is_true(rlike(first_field, lit(_TRAILER_PATTERN)))


def parse_store_key() -> dict[str, Column]:
    """Map each store key column name to an expression that parses it from the raw id column."""
    return {name: to_id(raw_name) for name, raw_name in zip(STORE_KEY, RAW_STORE_KEY)}


def has_store_key() -> Column:
    """Check whether all three store key columns are non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in STORE_KEY))


def base_name(path: Column | str) -> Column:
    return substring_index(path, "/", -1)


def strip_zip_suffix(name: Column | str) -> Column:
    return regexp_replace(name, r"\.zip\z", "")
