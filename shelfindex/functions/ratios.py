"""Ratio expressions that return null instead of raising on division by zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, when

# Amounts within this tolerance are treated as equal; floating-point error from summation order is smaller.
MONEY_DECIMALS = 4
MONEY_TOLERANCE = 0.0001


def percent_change(start: Column | str, end: Column | str) -> Column:
    """Return the percentage change from ``start`` to ``end``."""
    return (try_divide(end, start) - 1) * 100


def percent_of(part: Column | str, total: Column | str) -> Column:
    return try_divide(part, total) * 100


def round_money(amount: Column | str) -> Column:
    """Round an amount to remove floating-point summation error before sorting or comparing it."""
    return F.round(amount, MONEY_DECIMALS)


def clamp(value: Column, low: float, high: float) -> Column:
    return when(value < low, low).when(value > high, high).otherwise(value)
