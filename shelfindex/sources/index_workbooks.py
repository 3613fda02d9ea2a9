"""Read the official price index workbooks, inferring each one's columns from its header."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    date_add,
    exists,
    expr,
    get,
    inline,
    lit,
    map_from_entries,
    map_keys,
    map_values,
    min_by,
    size,
    struct,
    substring,
    transform,
    try_element_at,
    unix_micros,
    when,
)

from shelfindex.columns import with_columns_evaluated_once
from shelfindex.functions.dates import month_ordinal
from shelfindex.functions.delimited import (
    name_contains_any,
    field_at,
    normalize_header_names,
    find_header_position,
)
from shelfindex.operators.lookups import (
    broadcast_if_small,
    collect_reference_rows,
    keep_last,
    materialize_lookup,
)
from shelfindex.sources import cpi, workbooks
from shelfindex.storage.scratch import materialize

FILE_NAME = "IPC.xlsx"
HEADLINE, FOOD = "headline", "food"

# Excel stores dates as serial numbers: days since this epoch.
_EXCEL_EPOCH = "1899-12-30"
# Columns always present in ``cpi_sheet``: the row ID, the period and one per division role.
_ROLE_COLUMNS = {HEADLINE: "nivel_general", FOOD: "alimentos"}
_FIXED_COLUMNS = ["row_id", "periodo", *_ROLE_COLUMNS.values()]


def among(files: DataFrame) -> DataFrame:
    """Filter the input ``files`` to the index workbooks."""
    return files.filter(col("file_path").endswith(f"/{FILE_NAME}"))


def read_blocks(files: DataFrame, needs_headline: bool = False) -> DataFrame:
    """Read the first sheet of each workbook, adding its date column position (``date_at``) and its ``divisions``.

    The date column is the leftmost whose name contains ``fecha``, ``period`` or ``mes``, defaulting to the first.
    Every other named column is a division; for duplicate names, the leftmost is used. A sheet with no divisions
    is flagged in ``problem``.
    """
    sheets = workbooks.read_blocks(files).filter("sheet_no = 1 OR problem IS NOT NULL")
    sheets = with_columns_evaluated_once(
        sheets, header=normalize_header_names(map_values("first_row"))
    )
    column_numbers = map_keys("first_row")
    date_position = coalesce(
        try_element_at(
            column_numbers,
            find_header_position(name_contains_any("fecha", "period", "mes")),
        ),
        lit(1),
    )

    def build_division(name: Column, index: Column) -> Column:
        column_no = get(column_numbers, index)
        is_leftmost = array_position("header", name) == index + 1
        division = struct(
            column_no.alias("column_no"),
            name.alias("division"),
            _classify_division(name).alias("role"),
        )
        return when(
            (column_no != col("date_at")) & (name != "") & is_leftmost, division
        )

    divisions = array_compact(transform("header", build_division))
    is_missing_headline = lit(needs_headline) & ~exists(
        "divisions", lambda division: division["role"].eqNullSafe(HEADLINE)
    )
    error_code = when(size("divisions") == 0, "no_division_column").when(
        is_missing_headline, "no_nivel_general_column"
    )
    sheets = with_columns_evaluated_once(
        with_columns_evaluated_once(sheets, date_at=date_position), divisions=divisions
    )
    return sheets.withColumn("problem", coalesce("problem", error_code))


def levels(blocks: DataFrame) -> DataFrame:
    """Return a nullable ``level`` per workbook, valid month and division, taken entirely from the month's last row."""
    rows = (
        blocks.filter("problem IS NULL")
        .select("*", inline("rows"))
        .filter("row_no > 1")
    )
    cells = transform(
        "divisions",
        lambda division: division.withField(
            "cell_text", field_at(division["column_no"])
        ),
    )
    rows = rows.select(
        "file_path",
        cpi.to_month(_period_text()).alias("month"),
        "row_no",
        cells.alias("cells"),
    )
    latest_rows = keep_last(
        rows.dropna(subset="month"), ["file_path", "month"], "row_no"
    )
    return latest_rows.select("file_path", "month", inline("cells")).withColumn(
        "level", cpi.parse_index_level("cell_text")
    )


def to_cpi_sheet(workbook_levels: DataFrame, files: DataFrame) -> DataFrame:
    """Pivot the :func:`levels` of all workbooks into one ``cpi_sheet``, with a column per distinct division.

    A workbook's leftmost headline and food divisions map to ``nivel_general`` and ``alimentos``; the others keep
    their names. Each (month, division) pair takes its value from the most recently received workbook containing it.
    """
    is_leftmost = col("column_no") == F.min("column_no").over(
        Window.partitionBy("file_path", "month", "role")
    )
    canonical_names = (
        when(is_leftmost & (col("role") == role), name)
        for role, name in _ROLE_COLUMNS.items()
    )
    suffixed_name = when(
        col("division").isin(_FIXED_COLUMNS), concat("division", lit(" (2)"))
    )
    arrival_times = broadcast_if_small(
        materialize_lookup(files.select("file_path", "arrived_at"))
    )
    cells = workbook_levels.withColumn(
        "name", coalesce(*canonical_names, suffixed_name, "division")
    ).join(arrival_times, "file_path")
    latest_value = min_by(
        "cell_text", struct(-unix_micros("arrived_at"), "file_path")
    ).alias("cell_text")
    cells = materialize(cells.groupBy("month", "name").agg(latest_value))

    extra_columns = sorted(
        {name for (name,) in collect_reference_rows(cells.select("name").distinct())}
        - {*_FIXED_COLUMNS}
    )
    monthly_rows = cells.groupBy("month").agg(
        map_from_entries(collect_list(struct("name", "cell_text"))).alias("row")
    )
    divisions = (
        try_element_at("row", lit(name)).alias(name)
        for name in [*_ROLE_COLUMNS.values(), *extra_columns]
    )
    return monthly_rows.select(
        month_ordinal("month").cast("bigint").alias("row_id"),
        expr("month AS periodo"),
        *divisions,
    )


def _classify_division(name: Column) -> Column:
    return when(name.contains("nivel") & name.contains("general"), HEADLINE).when(
        name.contains("alimento"), FOOD
    )


def _period_text() -> Column:
    """Return the row's date as a string, converting five-digit Excel serial dates in numeric cells only."""
    period = field_at("date_at")
    is_serial_date = array_contains("numeric", col("date_at")) & period.rlike(
        r"^[0-9]{5}(\.[0-9]+)?\z"
    )
    iso_date = date_add(
        lit(_EXCEL_EPOCH), substring(period, 1, 5).try_cast("int")
    ).cast("string")
    return when(is_serial_date, iso_date).otherwise(period)
