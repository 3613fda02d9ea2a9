"""Shared column names, schema validation and column helpers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct

from shelfindex.errors import MissingInput

# Store ids are not unique across banners, so a store is identified by this composite key.
STORE_KEY = ["merchant_id", "banner_id", "store_id"]
RAW_STORE_KEY = ["id_comercio", "id_bandera", "id_sucursal"]

# Sentinel for "no valid merchant id" or "all merchants" in reports keyed by merchant.
NO_MERCHANT = -1


def require_columns(df: DataFrame, required: Iterable[str], table_name: str) -> None:
    """Fail fast if a required column is missing, since a missing key would silently change every result's grain."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise MissingInput(f"{table_name} lacks the column(s) {', '.join(missing)}")


def column_named(name: str) -> Column:
    """Reference a column by its exact name, escaped because spreadsheet headers may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row, at this point in the query plan.

    Spark inlines a projected expression into every filter and join that uses it and pushes those
    down towards the scan. The output of a single-row generator is not inlined, so text is parsed
    only once, and only for rows that passed the cheaper upstream filters.
    """
    struct_col = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(struct_col)))
