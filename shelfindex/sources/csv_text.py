"""Read CSV files with varying delimiters, encodings and headers into text blocks, then parse them into rows.

The data is repartitioned twice. Archive members are repartitioned while still compressed,
so one large archive is decompressed by many tasks. Their blocks are then repartitioned, so the
lines of one large member are split and cast by many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    isnull,
    posexplode_outer,
    size,
    split,
    transform,
    when,
)

from shelfindex.columns import with_columns_evaluated_once
from shelfindex.functions.delimited import (
    detect_delimiter,
    field_at,
    normalize_header_names,
    split_fields,
)
from shelfindex.functions.text import is_trailer
from shelfindex.sources import inbox, unpack

MEMBER_KEY = ["file_path", "inner_name", "member_name"]
MIN_COLUMNS = 3
_IS_FIRST_BLOCK = f"first_line_no IS NULL OR first_line_no = {unpack.FIRST_DATA_LINE}"


def decompress_parts(
    parts: DataFrame, n_tasks: int, decoder: inbox.Decoder, **options: object
) -> DataFrame:
    """Repartition the archive parts and decompress them with an :mod:`~shelfindex.sources.unpack` decoder."""
    return inbox.decode(
        parts.repartition(n_tasks, "file_path", "part_name"),
        decoder,
        unpack.BLOCK_SCHEMA,
        **options,
    )


def read_text_blocks(
    parts: DataFrame, n_tasks: int, decoder: inbox.Decoder, **options: object
) -> DataFrame:
    """Read text blocks with their ``delimiter`` and ``header``, setting ``problem`` if the member is unreadable."""
    blocks = decompress_parts(parts, n_tasks, decoder, **options)
    blocks = with_columns_evaluated_once(
        blocks, delimiter=detect_delimiter(col("header_line"))
    )
    blocks = with_columns_evaluated_once(
        blocks,
        header=normalize_header_names(
            split_fields(col("header_line"), col("delimiter"))
        ),
    )
    error_code = (
        when(col("status") != unpack.OK, col("status"))
        .when(col("n_bytes") == 0, "empty_file")
        .when(size("header") < MIN_COLUMNS, "too_few_columns")
    )
    validated_blocks = blocks.withColumn("problem", error_code).drop(
        "header_line", "n_bytes", "sha256"
    )
    return validated_blocks.repartition(n_tasks, *MEMBER_KEY, "first_line_no")


def members(blocks: DataFrame) -> DataFrame:
    """Return one row per member or corrupt archive: its first block, without the text."""
    return blocks.filter(_IS_FIRST_BLOCK).drop("text")


def parse_data_lines(blocks: DataFrame) -> DataFrame:
    """Return the valid lines with their ``line_no`` (the header is line 1), ``fields`` and all block columns."""
    return _explode_lines(blocks.filter("problem IS NULL AND text IS NOT NULL")).filter(
        "problem IS NULL"
    )


def extract_named_fields(
    blocks: DataFrame, positions: Mapping[str, Column]
) -> DataFrame:
    """Return the valid lines with a string column per entry in ``positions``, resolving positions once per block."""
    blocks_with_positions = with_columns_evaluated_once(
        blocks, **{f"{name}_at": position for name, position in positions.items()}
    )
    return parse_data_lines(blocks_with_positions).withColumns(
        {name: field_at(f"{name}_at") for name in positions}
    )


def parse_text_rows(blocks: DataFrame) -> DataFrame:
    """Parse the valid lines into one string field per header name; empty and missing fields are null."""
    padded_fields = transform("header", lambda _, index: field_at(index + 1))
    return parse_data_lines(blocks).select(
        *MEMBER_KEY,
        "line_no",
        "encoding",
        "delimiter",
        "header",
        padded_fields.alias("fields"),
    )


def find_skipped_members(blocks: DataFrame) -> DataFrame:
    """Return the members and archives that were skipped entirely, with the reason."""
    return (
        members(blocks)
        .dropna(subset="problem")
        .select(*MEMBER_KEY, "problem", "detail")
    )


def find_read_errors(blocks: DataFrame) -> DataFrame:
    """Find all skipped members and skipped lines in a single pass."""
    errors = _explode_lines(
        blocks.filter(f"{_IS_FIRST_BLOCK} OR problem IS NULL")
    ).dropna(subset="problem")
    return errors.selectExpr(
        *MEMBER_KEY, "line_no", "problem", "coalesce(line, detail) AS detail"
    )


def _explode_lines(blocks: DataFrame) -> DataFrame:
    """Explode blocks into lines, flagging errors in ``problem``. A block with no lines yields one null line."""
    text = when(isnull("problem"), col("text"))
    lines = blocks.select(
        "*", posexplode_outer(split(text, "\n")).alias("offset", "line")
    )
    line_error_code = (
        when(col("line") == "", "empty_line")
        .when(size("fields") > size("header"), "too_many_fields")
        .when(is_trailer(get("fields", 0)), "trailer")
    )
    line_no = expr("first_line_no + coalesce(get(line_offsets, offset), offset)")
    lines = lines.withColumn("line_no", line_no).drop("line_offsets")
    lines = with_columns_evaluated_once(
        lines, fields=split_fields(col("line"), col("delimiter"))
    )
    return lines.withColumn("problem", coalesce("problem", line_error_code))
