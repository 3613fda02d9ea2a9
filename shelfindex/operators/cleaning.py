"""Clean and deduplicate raw wide-format lines into one price per file, store, product and day.

``lines`` are ``price_lines`` rows processed by :func:`with_barcode`. ``headers`` and ``layouts``, from
:mod:`~shelfindex.operators.layouts`, describe their source files. Lines from other files are ignored, so
filtering the file listing selects a period. ``is_excluded`` is a predicate on ``merchant_id``.

Lines stay in wide format (one column per day) for as long as possible, so shuffles move one row
per line rather than per cell. Longer lines are split into one row per layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    count_if,
    isnotnull,
    lit,
    pmod,
    when,
)

from shelfindex.columns import (
    RAW_STORE_KEY,
    STORE_KEY,
    with_columns_evaluated_once,
    require_columns,
)
from shelfindex.functions.text import (
    has_store_key,
    is_trailer,
    parse_store_key,
    to_barcode,
)
from shelfindex.method import DEFAULT_METHOD, Method
from shelfindex.operators import cells
from shelfindex.operators.lookups import broadcast_if_small
from shelfindex.operators.task_sizes import in_bounded_tasks

STORE_PRODUCT_KEY = (*STORE_KEY, "product_id")
LISTING_KEY = ["file_id", *STORE_PRODUCT_KEY]

# A line with more cells than the header has columns cannot be aligned; a shorter one can.
_FITS_HEADER = "coalesce(array_size(precios), 0) <= n_columns"
_UNUSABLE_PIECES = 1024


def with_barcode(price_lines: DataFrame) -> DataFrame:
    """Add ``product_id`` if it is not already present. Most jobs filter on it first, which drops most lines."""
    require_columns(price_lines, [*RAW_STORE_KEY, "id_producto"], "price_lines")
    return (
        price_lines
        if has_barcode(price_lines)
        else with_columns_evaluated_once(
            price_lines, product_id=to_barcode("id_producto")
        )
    )


def has_barcode(price_lines: DataFrame) -> bool:
    """Check whether the lines already include the normalised barcode, as those written by an import job do."""
    return "product_id" in price_lines.columns


def unpivot_prices(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Unpivot the day columns to one row per positive price, without scaling."""
    prices = cells.explode_cells(_data_lines(lines, headers))
    return prices.select("line_id", "cell_no", *LISTING_KEY, "price_date", "raw_price")


def priced_lines(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return one row per line and layout with prices. ``n_prices`` is the number of rows unpivoting would produce."""
    parsed_lines, raw_price_cols = cells.with_day_columns(
        _data_lines(lines, layouts), layouts
    )
    with_counts = with_columns_evaluated_once(
        parsed_lines, n_prices=raw_price_cols.count(_is_positive)
    )
    return with_counts.filter("n_prices > 0").select(*LISTING_KEY, "month", "n_prices")


def clean_lines(
    lines: DataFrame,
    layouts: DataFrame,
    is_excluded: Column,
    method: Method = DEFAULT_METHOD,
    by: Sequence[str] = (),
    partition_cols: Sequence[str] = STORE_PRODUCT_KEY,
) -> DataFrame:
    """Keep the last valid price per day, in pesos, as one row per file, store, product and layout with prices.

    ``layouts`` provides each file's scale ``factor`` and the ``by`` columns to retain. The ``prices`` and
    ``places`` arrays align with the layout's ``days``; ``places`` holds source positions, ordered by line and
    then ``repeat_no``. ``priced_days`` (a bitmask), ``n_prices`` and ``price_sum`` summarise the prices.
    Placeholders are removed before deduplication, so they never overwrite a valid price.

    Small inputs are deduplicated map-side before the shuffle. Large inputs are first repartitioned by
    ``partition_cols`` into tasks of bounded size. Later groupings that include these columns need no further shuffle.
    """
    typed_lines = with_columns_evaluated_once(
        _with_header(lines, layouts).filter(_FITS_HEADER), **parse_store_key()
    )
    parsed_lines, raw_price_cols = cells.with_day_columns(
        typed_lines.filter(_has_key() & ~is_excluded), layouts
    )
    is_valid_price = _min_price_predicate(method.price_floor)
    slots = range(len(raw_price_cols.days))
    group_key = [*by, *LISTING_KEY, "layout_no", "month"]
    scaled_price_exprs = (
        f"if({is_valid_price(raw)}, {raw} / factor, NULL) AS price_{slot}"
        for slot, raw in enumerate(raw_price_cols.days)
    )
    price_cols = cells.DayColumns([f"price_{slot}" for slot in slots])
    scaled_lines = parsed_lines.selectExpr(
        *group_key,
        "day_bits",
        "line_id * n_repeats + repeat_no AS place",
        *scaled_price_exprs,
    )
    # Shuffle a single bitmask per line instead of the layout's array of days.
    scaled_lines = with_columns_evaluated_once(
        scaled_lines,
        line_days=price_cols.days_with(lambda price: f"{price} IS NOT NULL"),
    )

    # max_by ignores null ordering values, so a line is considered only for days on which it has a valid price.
    deduplicated = (
        in_bounded_tasks(scaled_lines.drop("day_bits"), partition_cols)
        .selectExpr(
            "*",
            *(
                f"if(price_{slot} IS NULL, NULL, place) AS place_{slot}"
                for slot in slots
            ),
        )
        .groupBy(*group_key)
        .agg(
            bit_or("line_days").alias("priced_days"),
            *(
                F.expr(f"max_by(price_{slot}, place_{slot}) AS last_price_{slot}")
                for slot in slots
            ),
            *(F.expr(f"max(place_{slot}) AS last_place_{slot}") for slot in slots),
        )
    )
    return deduplicated.filter("priced_days != 0").select(
        *group_key,
        array(*(f"last_price_{slot}" for slot in slots)).alias("prices"),
        array(*(f"last_place_{slot}" for slot in slots)).alias("places"),
        "priced_days",
        bit_count("priced_days").alias("n_prices"),
        F.expr(" + ".join(f"coalesce(last_price_{slot}, 0)" for slot in slots)).alias(
            "price_sum"
        ),
    )


def unpivot_by_day(cleaned_lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Unpivot :func:`clean_lines` output to one row per priced day, adding ``slot``, ``price_date`` and ``price``."""
    layout_days = layouts.filter("repeat_no = 0").select(
        "file_id", "layout_no", "days", "n_repeats"
    )
    return (
        cleaned_lines.join(broadcast_if_small(layout_days), ["file_id", "layout_no"])
        .selectExpr("*", "posexplode(days) AS (slot, price_date)")
        .selectExpr("*", "prices[slot] AS price")
        .filter("price IS NOT NULL")
    )


def clean_prices(cleaned_lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return one ``price`` per file, store, product and day, with its source ``line_id``."""
    line_id_expr = (
        "(places[slot] - pmod(places[slot], n_repeats)) div n_repeats AS line_id"
    )
    return unpivot_by_day(cleaned_lines, layouts).selectExpr(
        *LISTING_KEY, "month", "price_date", "price", line_id_expr
    )


def cleaning_audit(
    lines: DataFrame,
    layouts: DataFrame,
    is_excluded: Column,
    method: Method = DEFAULT_METHOD,
) -> DataFrame:
    """Count the lines and prices removed by each cleaning rule and the prices retained, per file, in a single pass."""
    line_status = (
        when(is_trailer("id_comercio"), "trailer")
        .when(~F.expr(_FITS_HEADER), "overlong")
        .when(col("is_excluded"), "excluded")
        .when(~_has_key(), "bad_key")
        .otherwise("usable")
    )
    typed_lines = with_columns_evaluated_once(
        _with_header(lines, layouts), **parse_store_key()
    ).withColumn("is_excluded", is_excluded)
    parsed_lines, raw_price_cols = cells.with_day_columns(
        with_columns_evaluated_once(typed_lines, fate=line_status), layouts
    )
    is_valid_price = _min_price_predicate(method.price_floor)
    per_line = parsed_lines.select(
        *LISTING_KEY,
        "layout_no",
        "fate",
        # Only usable lines need deduplication. Salt the rest to avoid skew, since their keys may all be null.
        when(col("fate") != "usable", pmod("line_id", lit(_UNUSABLE_PIECES))).alias(
            "piece"
        ),
        # Count a line with multiple layouts only once, under its first layout.
        F.expr("coalesce(layout_no, 0) = 0 AND repeat_no = 0").alias("is_first"),
        raw_price_cols.count(_is_positive).alias("n_positive"),
        raw_price_cols.count(is_valid_price).alias("n_real"),
        raw_price_cols.days_with(is_valid_price).alias("real_days"),
    )
    group_key = [*LISTING_KEY, "layout_no", "fate", "piece"]
    per_listing = (
        in_bounded_tasks(per_line, group_key)
        .groupBy(*group_key)
        .agg(
            count_if("is_first").alias("n_lines"),
            F.sum("n_positive").alias("n_positive"),
            F.sum("n_real").alias("n_real"),
            bit_count(bit_or("real_days")).alias("n_days"),
        )
    )
    # Maps each counter to the expression to sum, followed by the line statuses to include.
    counters = {
        "n_trailers": ("n_lines", "trailer"),
        "n_overlong": ("n_lines", "overlong"),
        "n_prices": ("n_positive", "excluded", "bad_key", "usable"),
        "n_excluded": ("n_positive", "excluded"),
        "n_bad_key": ("n_positive", "bad_key"),
        "n_below_floor": ("n_positive - n_real", "usable"),
        "n_duplicates": ("n_real - n_days", "usable"),
        "n_kept": ("n_days", "usable"),
    }
    per_file = per_listing.groupBy("file_id").agg(
        F.sum("n_lines").alias("n_lines"),
        *(
            F.sum(when(col("fate").isin(statuses), F.expr(expr))).alias(name)
            for name, (expr, *statuses) in counters.items()
        ),
    )
    return (
        layouts.select("file_id").distinct().join(per_file, "file_id", "left").fillna(0)
    )


def _with_header(lines: DataFrame, headers: DataFrame) -> DataFrame:
    return lines.join(broadcast_if_small(headers), "file_id")


def _data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    aligned_lines = _with_header(lines, headers).filter(
        F.expr(_FITS_HEADER) & ~is_trailer("id_comercio")
    )
    return with_columns_evaluated_once(aligned_lines, **parse_store_key())


def _has_key() -> Column:
    return has_store_key() & isnotnull("product_id")


def _is_positive(cell: str) -> str:
    return f"{cell} > 0"


def _min_price_predicate(min_price: float) -> cells.CellPredicate:
    return lambda cell: f"({cell} > 0 AND {cell} / factor >= {min_price})"
