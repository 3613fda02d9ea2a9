"""Parse delimited text whose delimiter and header vary from row to row.

Spark's CSV reader uses one dialect per scan and binds columns by position, which would assign
prices to the wrong date. These expressions read the dialect and header from columns instead.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_replace,
    split,
    substr,
    transform,
    try_element_at,
    when,
)

from shelfindex.functions.text import blank_to_null, trim_whitespace

NamePredicate = Callable[[Column], Column]

# Unquotes a line in which every field is prefixed with a line feed. Matches are contiguous,
# so a match that starts at a quote is always inside a quoted field.
_QUOTING_PATTERN = "|".join(
    [
        r'(\n)"([^"]*)',  # an opening quote
        r"(\n[^\n]*)",  # an unquoted field, where quotes are literal characters
        r'"("[^"]*)',  # an escaped (doubled) quote
        r'"([^\n]*)',  # a closing quote
    ]
)


def detect_delimiter(header_line: Column) -> Column:
    """Return a pipe if the header has more pipes than commas, otherwise a comma."""
    n_pipes, n_commas = (
        regexp_count(header_line, lit(pattern)) for pattern in (r"\|", ",")
    )
    return when(n_pipes > n_commas, "|").otherwise(",")


def split_fields(line: Column, delimiter: Column) -> Column:
    """Split a line into fields. Fields may be double-quoted, with inner quotes escaped by doubling."""
    return when(delimiter == "|", _split_on(line, "|")).otherwise(_split_on(line, ","))


def _split_on(line: Column, delimiter: str) -> Column:
    delimiter_pattern = re.escape(delimiter)
    field_pattern = (
        rf'{delimiter_pattern}((?:"(?:[^"]++|"")*+"?)?[^{delimiter_pattern}]*)'
    )
    # Lines never contain a line feed, so it is a safe placeholder for delimiters outside quotes.
    separated = regexp_replace(concat(lit(delimiter), line), field_pattern, "\n$1")
    unquoted = substr(regexp_replace(separated, _QUOTING_PATTERN, "$1$2$3$4$5"), lit(2))
    return when(line.contains('"'), split(unquoted, "\n")).otherwise(
        split(line, delimiter_pattern)
    )


def normalize_header_names(names: Column | str) -> Column:
    """Trim and lowercase header names for comparison."""
    return transform(names, lambda name: lower(trim_whitespace(name)))


def named(*names: str) -> NamePredicate:
    """Return a predicate matching header names equal to any of ``names``."""
    return lambda name: name.isin(*names)


def name_contains_any(*substrings: str) -> NamePredicate:
    """Return a predicate matching header names that contain any of ``substrings``."""
    return lambda name: name.rlike("|".join(map(re.escape, substrings)))


def find_header_position(predicate: NamePredicate) -> Column:
    """Return the 1-based position of the first matching name in the row's ``header``, or null if none matches."""
    return nullif(array_position(transform("header", predicate), True), lit(0)).cast(
        "int"
    )


def field_at(position: Column | str) -> Column:
    """Return the element of ``fields`` at a 1-based position, or null if it is missing or empty."""
    return blank_to_null(try_element_at("fields", position))
