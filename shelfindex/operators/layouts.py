"""Column layouts of wide files, parsed from the header once per file instead of once per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_position,
    array_size,
    coalesce,
    col,
    explode,
    expr,
    get,
    lit,
    posexplode_outer,
    sequence,
    transform,
    when,
)

from shelfindex.functions.dates import parse_header_dates, day_bit, month_of

# Half a month. Wider rows would make the generated code too large for the JVM to compile.
_DAYS_PER_LAYOUT = 16


def file_headers(price_files: DataFrame) -> DataFrame:
    """Return the file listing with each file's ``n_columns`` and the date of each price column (``dates``)."""
    return price_files.withColumns(
        {
            "n_columns": expr("coalesce(array_size(price_columns), 0)"),
            "dates": parse_header_dates("price_columns"),
        }
    ).drop("price_columns")


def month_layouts(headers: DataFrame) -> DataFrame:
    """Split headers into layouts, numbered by ``layout_no``, of up to sixteen ``days`` within one ``month``.

    A typical file has one layout; a file without day columns has one with a null month.
    For each day, ``day_bits`` holds its bit and ``day_cells`` the index of its price column. If the header
    repeats a day, its layout has ``n_repeats`` rows, and row ``repeat_no`` holds that occurrence of each day.
    """

    def find_indices(day: Column) -> Column:
        return array_compact(
            transform("dates", lambda date, index: when(date == day, index))
        )

    def is_layout_start(_: Column, index: Column) -> Column:
        month_start_index = array_position("all_months", get("all_months", index)) - 1
        return (index - month_start_index) % _DAYS_PER_LAYOUT == 0

    rest_of_month = expr(
        "filter(all_days, day -> day >= start AND day <= last_day(start))"
    )
    return (
        headers.selectExpr(
            "*", "sort_array(array_distinct(array_compact(dates))) AS all_days"
        )
        .withColumn("all_months", transform("all_days", month_of))
        .select(
            "*",
            posexplode_outer(F.filter("all_days", is_layout_start)).alias(
                "layout_no", "start"
            ),
        )
        .withColumns(
            {
                "month": month_of("start"),
                "days": F.slice(rest_of_month, 1, _DAYS_PER_LAYOUT),
            }
        )
        .withColumns(
            {
                "day_bits": transform("days", day_bit),
                "all_cells": transform("days", find_indices),
            }
        )
        .withColumn(
            "n_repeats", coalesce(array_max(transform("all_cells", array_size)), lit(1))
        )
        .withColumn("repeat_no", explode(sequence(lit(0), col("n_repeats") - 1)))
        .withColumn(
            "day_cells",
            transform("all_cells", lambda indices: get(indices, "repeat_no")),
        )
        .drop("dates", "all_days", "all_months", "all_cells", "start")
    )
