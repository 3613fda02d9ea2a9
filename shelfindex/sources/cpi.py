"""Parse the official consumer price index (CPI) from its manually edited sheet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    last,
    lit,
    map_from_arrays,
    regexp_replace,
    translate,
    when,
)

from shelfindex.columns import column_named
from shelfindex.functions.dates import month_of
from shelfindex.functions.ratios import percent_change, percent_of
from shelfindex.functions.text import to_number, trim_whitespace
from shelfindex.operators.lookups import keep_last

# Supported period patterns, mapped to the replacements that normalize them to yyyy-MM-dd.
_PERIOD_FORMATS = {
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z": "$1",
    r"^([0-9]{4}-[0-9]{2})\z": "$1-01",
    r"^([0-9]{2})/([0-9]{4})\z": "$2-$1-01",
}


def cpi_series(cpi_sheet: DataFrame) -> DataFrame:
    """Return the monthly headline and food index levels with their percent changes."""
    levels = _parse_monthly_levels(cpi_sheet, ["nivel_general", "alimentos"])
    series = levels.selectExpr(
        "month", "levels[0] AS cpi_level", "levels[1] AS food_level"
    )
    return series.withColumns(
        {
            "cpi_change_pct": _monthly_change("cpi_level"),
            "food_change_pct": _monthly_change("food_level"),
        }
    )


def cpi_divisions(cpi_sheet: DataFrame, base_month: str) -> DataFrame:
    """Unpivot levels by month and ``division``, adding the percent change and an index rebased to ``base_month``."""
    divisions = [
        name for name in cpi_sheet.columns if name not in ("row_id", "periodo")
    ]
    level_by_division = map_from_arrays(lit(divisions).cast("array<string>"), "levels")
    levels = _parse_monthly_levels(cpi_sheet, divisions).select(
        "month", explode(level_by_division).alias("division", "level")
    )
    base_level = F.max(when(col("month") == base_month, col("level"))).over(
        Window.partitionBy("division")
    )
    metrics = {
        "change_pct": _monthly_change("level", "division"),
        "division_index": percent_of("level", base_level),
    }
    return levels.withColumns(metrics)


def to_month(period: Column | str) -> Column:
    """Parse a period string into its month, or null if it is invalid."""
    period = trim_whitespace(period)
    iso_date = coalesce(
        *(
            when(period.rlike(pattern), regexp_replace(period, pattern, repl))
            for pattern, repl in _PERIOD_FORMATS.items()
        )
    )
    return month_of(iso_date.try_cast("date"))


def parse_index_level(cell: Column | str) -> Column:
    """Parse an index level that uses a point or comma as its decimal separator."""
    return to_number(translate(cell, ",", "."))


def _parse_monthly_levels(cpi_sheet: DataFrame, divisions: Sequence[str]) -> DataFrame:
    """Parse the divisions' ``levels`` for each valid ``month``, keeping its last row as the latest revision."""
    levels = array(
        *(parse_index_level(column_named(name).cast("string")) for name in divisions)
    ).cast("array<double>")
    parsed_rows = cpi_sheet.select(
        to_month("periodo").alias("month"), "row_id", levels.alias("levels")
    )
    return keep_last(parsed_rows.dropna(subset="month"), ["month"], "row_id")


def _monthly_change(level_column: str, *partition_by: str) -> Column:
    """Compute the percent change from the previous non-null level. A null level is treated as unchanged."""
    preceding_window = (
        Window.partitionBy(*partition_by)
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_level = last(level_column, ignorenulls=True).over(preceding_window)
    return percent_change(previous_level, coalesce(level_column, previous_level))
