"""Parse the raw ``precios`` cells of price lines into numbers, in long or wide format."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, expr

from shelfindex.columns import with_columns_evaluated_once
from shelfindex.functions.text import to_number

# Parse cells in groups so that codegen emits one method per group. A single method for half a month
# would exceed the JVM's 8,000-byte JIT compilation limit and take more than twice as long to run.
_CELLS_PER_METHOD = 4

# Builds a SQL predicate from the name of a numeric column.
CellPredicate = Callable[[str], str]


@dataclass(frozen=True)
class DayColumns:
    """The numeric columns of wide-format lines, one per day in the layout."""

    days: list[str]

    def count(self, predicate: CellPredicate) -> Column:
        """Count the cells in each line that match the predicate."""
        return expr(" + ".join(f"if({predicate(cell)}, 1, 0)" for cell in self.days))

    def days_with(self, predicate: CellPredicate) -> Column:
        """Return a bitmask of the days whose cell matches the predicate."""
        return expr(
            " | ".join(
                f"if({predicate(cell)}, day_bits[{slot}], 0)"
                for slot, cell in enumerate(self.days)
            )
        )


def explode_cells(lines: DataFrame) -> DataFrame:
    """Explode each line to one row per non-null entry in ``dates``, keeping positive values as ``raw_price``."""
    cells = (
        _parse_end_cells(lines)
        .selectExpr("*", "posexplode(dates) AS (cell, price_date)")
        .filter("price_date IS NOT NULL")
        .selectExpr(
            "*", "bigint(cell + 1) AS cell_no", "get(precios, cell) AS cell_text"
        )
    )
    return with_columns_evaluated_once(
        cells, raw_price=_parse_cell("cell_text")
    ).filter("raw_price > 0")


def with_day_columns(
    lines: DataFrame, layouts: DataFrame
) -> tuple[DataFrame, DayColumns]:
    """Add one numeric column per day of the longest layout (at most 16). ``lines`` must already be joined to ``layouts``."""
    n_days = layouts.agg(F.max(array_size("days"))).first()[0] or 1
    day_cols = [f"number_{slot}" for slot in range(n_days)]
    lines = _parse_end_cells(lines)
    for start in range(0, n_days, _CELLS_PER_METHOD):
        group = day_cols[start : start + _CELLS_PER_METHOD]
        text_exprs = (
            f"get(precios, get(day_cells, {slot})) AS {name}_text"
            for slot, name in enumerate(group, start)
        )
        lines = with_columns_evaluated_once(
            lines.selectExpr("*", *text_exprs),
            **{name: _parse_cell(f"{name}_text") for name in group},
        )
    return lines, DayColumns(day_cols)


def _parse_end_cells(lines: DataFrame) -> DataFrame:
    with_end_cells = lines.selectExpr(
        "*", "get(precios, 0) AS first_text", "try_element_at(precios, -1) AS last_text"
    )
    return with_columns_evaluated_once(
        with_end_cells,
        first_number=to_number("first_text"),
        last_number=to_number("last_text"),
    )


def _parse_cell(text_col: str) -> Column:
    """Parse a cell as a number. Most cells match the line's first or last, and reusing that value is far cheaper than parsing."""
    already_parsed = expr(
        f"CASE {text_col} WHEN last_text THEN last_number WHEN first_text THEN first_number END"
    )
    return coalesce(already_parsed, to_number(text_col))
