"""Date expressions. Months are ``yyyy-MM`` strings, and results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    date_add,
    date_format,
    date_from_unix_date,
    dayofmonth,
    floor,
    getbit,
    lit,
    regexp_extract,
    sequence,
    substring,
    transform,
    try_to_date,
    unix_seconds,
    when,
)

from shelfindex.functions.text import PADDING_PATTERN, blank_to_null

# Daily price columns in a wide file are named "precio_" followed by the date as yyyyMMdd.
_DAY_COLUMN_PATTERN = rf"(?i)^{PADDING_PATTERN}precio_([0-9]{{8}}){PADDING_PATTERN}\z"
_SECONDS_PER_DAY = 86_400
_MAX_MONTH_DAYS = 31


def month_of(day: Column | str) -> Column:
    return date_format(day, "yyyy-MM")


def month_start(month: Column | str) -> Column:
    return concat(month, lit("-01")).cast("date")


def month_number(month: Column | str) -> Column:
    """Return the month of the year, from 1 (January) to 12 (December)."""
    return substring(month, 6, 2).cast("int")


def month_ordinal(month: Column | str) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return substring(month, 1, 4).cast("int") * 12 + month_number(month)


def semester_of(month: Column | str) -> Column:
    """Return the year followed by ``A`` for January to June, otherwise ``B``."""
    return concat(
        substring(month, 1, 4), when(month_number(month) <= 6, "A").otherwise("B")
    )


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def parse_header_dates(header: Column | str) -> Column:
    """Parse the price date from each column name in a wide file's header; null for names without a valid date."""
    return transform(
        header,
        lambda name: try_to_date(
            blank_to_null(regexp_extract(name, _DAY_COLUMN_PATTERN, 1)), "yyyyMMdd"
        ),
    )


def day_bit(day: Column | str) -> Column:
    """Encode the day of month as a single bit, so ``bit_or`` can collect distinct days without an extra shuffle."""
    return call_function("shiftleft", lit(1), dayofmonth(day) - 1)


def day_bitmask_to_dates(month: Column | str, bitmask: Column | str) -> Column:
    """Decode a month's bitmask of :func:`day_bit` values into an ascending array of dates."""
    offsets = F.filter(
        sequence(lit(0), lit(_MAX_MONTH_DAYS - 1)),
        lambda bit: getbit(bitmask, bit) == 1,
    )
    return transform(offsets, lambda offset: date_add(month_start(month), offset))
