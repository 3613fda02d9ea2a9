"""Tests for the full-assortment chained price index against hand-computed values."""

from __future__ import annotations

from shelfindex.operators.assortment import chained_index, product_price_relatives
from tests.building import STORE_KEY_SCHEMA, make_dataframe
from tests.comparing import assert_rows_equal

# No store has prices in March, so February and April are treated as consecutive periods.
MONTHS = ["2024-01", "2024-02", "2024-04", "2024-05"]
PRICES = {
    (1, "rice"): [10, 20, 20, 40],
    (2, "rice"): [10, 80, None, 5],
    (1, "soap"): [5, 5, None, None],
    (2, "soap"): [None, None, 9, 18],
    (1, "unlisted"): [None, 3, 12, 24],
}


def test_products_are_weighted_equally_and_month_without_matched_prices_breaks_chain(
    spark,
):
    price_rows = [
        (9, 1, *listing, *month_price)
        for listing, prices in PRICES.items()
        for month_price in zip(MONTHS, prices)
        if month_price[1]
    ]
    monthly_df = make_dataframe(
        spark,
        f"{STORE_KEY_SCHEMA}, product_id string, month string, mean_price double",
        price_rows,
    )
    products_df = make_dataframe(
        spark,
        "product_id string, department string",
        [("rice", "total"), ("soap", "Home")],
    )
    expected = {
        ("total", "total"): [
            (0, 0, None, 100.0),
            (2, 3, 2.0, 200.0),
            (2, 2, 2.0, 400.0),
            (3, 3, 2.0, 800.0),
        ],
        ("department", "total"): [
            (0, 0, None, 100.0),
            (1, 2, 4.0, 400.0),
            (1, 1, 1.0, 400.0),
            (1, 1, 2.0, 800.0),
        ],
        ("department", "Home"): [
            (0, 0, None, 100.0),
            (1, 1, 1.0, 100.0),
            (0, 0, None, None),
            (1, 1, 2.0, None),
        ],
    }
    assert_rows_equal(
        chained_index(product_price_relatives(monthly_df), products_df),
        [
            (*group, month, *metrics)
            for group, series in expected.items()
            for month, metrics in zip(MONTHS, series)
        ],
    )
    assert chained_index(
        product_price_relatives(monthly_df.limit(0)), products_df
    ).isEmpty()
