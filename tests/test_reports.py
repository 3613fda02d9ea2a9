"""Tests for audits, coverage metrics, rankings and validation, using small inputs with hand-computed results."""

from __future__ import annotations

import json
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from shelfindex.jobs import daily_offers, full_report
from shelfindex.operators import (
    baskets,
    boundaries,
    cleaning,
    coverage,
    feed,
    headlines,
    prices,
    rankings,
    rollups,
    series,
    stores,
    zoning,
)
from shelfindex.sources import cpi, geojson, listing
from shelfindex.storage.scratch import materialize
from tests.building import (
    make_dataframe,
    utc_timestamp,
    add_row_numbers,
    make_small_panel,
)
from tests.comparing import assert_rows_equal

MONDAY = date(2024, 7, 1)
TUESDAY = date(2024, 7, 2)
JANUARY, MARCH = "2024-01", "2024-03"


@pytest.fixture(scope="module")
def panel(spark):
    """Build a panel with Alba in Capital, Brisa in Plains, no February data and a wholesale file repeating a March date.

    The basket is 2 salt, 1 oil and 4 soap. Alba and Brisa total 600 and 700 in January, and 700 and 900 in March.
    """
    files = [
        (
            1,
            None,
            "january",
            ["precio_20240101", "precio_20240105"],
            utc_timestamp("2024-02-01"),
        ),
        (2, None, "march", ["precio_20240301"], utc_timestamp("2024-04-01")),
        (3, None, "march_MAYORISTA", ["precio_20240301"], utc_timestamp("2024-04-02")),
    ]
    alba, brisa = ("9", "1", "1"), ("12", "1", "2")
    lines = [
        (1, *alba, "1", ["90", "100"]),
        (1, *alba, "1", ["100", "1"]),
        (1, *alba, "2", ["200"]),
        (1, *alba, "3", ["50"]),
        (1, *brisa, "1", ["150"]),
        (1, *brisa, "2", ["200"]),
        (1, "19", "1", "1", "2", ["9", "9"]),
        (1, "x", "1", "1", "2", ["9"]),
        (1, *alba, "2", ["9", "9", "9"]),
        (1, "Última actualización", None, None, None, None),
        (2, *alba, "1", ["160"]),
        (3, *alba, "1", ["140"]),
        (2, *alba, "2", ["400"]),
        (2, *brisa, "1", ["150"]),
        (2, *brisa, "2", ["600"]),
        (3, *brisa, "77", ["10"]),
    ]
    store_rows = [
        (
            *alba,
            "Alba Docks",
            "Super",
            "-34.58",
            "-58.45",
            "Capital",
            "Alta",
            " old town ",
        ),
        (*alba, "again", "Super", None, None, "Hills", "Alta", "Docks"),
        (*brisa, "Brisa", "Super", "-31", "-64", "Plains", "Baja", "Centro"),
        ("9", "7", "3", "Old Town", "Super", "-34.70", "-58.35", "Capital", None, " "),
        ("9", "1", "4", None, "Web"),
        ("9", "1", "5", None, "Super", "-31", "-64", "Capital"),
        ("12", "1", "6", None, "Super", "0", "0", "Atlantis"),
        ("x", "1", "1"),
    ]
    daily_price_rows = [
        (*alba, "1", "salt", "100", "80", None),
        (*alba, "1", "salt", "100", None, " 2x1 "),
        (*brisa, "1", "salt", "100", "125", ""),
        (*brisa, "9", "tea", "100", "0", None),
        (*alba, "8", "rice", "100", "NA", " \t"),
        ("12", "1", "99", "8", "rice", "100"),
        ("12", "1", "99", "9", "tea", "100"),
        ("19", "1", "1", "1", "salt", "100", "50", None),
    ]
    return make_small_panel(
        spark,
        price_files=files,
        price_lines=add_row_numbers(lines),
        store_master=add_row_numbers(store_rows),
        product_master=[(1, "1", "Fine salt", "Sol", "Pantry"), (2, "9", "Tea")],
        daily_prices=add_row_numbers(
            (MONDAY, utc_timestamp("2024-07-01"), *row) for row in daily_price_rows
        ),
    )


@pytest.fixture(scope="module")
def located(panel):
    return materialize(panel.locate(panel.store_baskets(), *headlines.ATTRIBUTES))


def test_price_change_uses_previous_available_month(panel):
    changes = prices.price_changes(panel.own_prices).filter("product_id = '1'")
    assert_rows_equal(
        changes.select("store_id", "month", "previous_month", "change_pct"),
        [
            (1, JANUARY, None, None),
            (1, MARCH, JANUARY, 50.0),
            (2, JANUARY, None, None),
            (2, MARCH, JANUARY, 0.0),
        ],
    )


def test_cross_file_conflict_reports_price_from_latest_file(panel):
    conflicts = prices.cross_file_conflicts(
        panel.clean_prices(), prices.find_overlapping_days(panel.headers)
    )
    assert_rows_equal(
        conflicts, [(9, 1, 1, "1", date(2024, 3, 1), 2, 140.0, 160.0, True, 3, 140.0)]
    )


def test_cleaning_audit_reconciles_line_and_price_counts(panel):
    audit = (
        cleaning.cleaning_audit(panel.lines, panel.layouts, panel.is_excluded)
        .filter("file_id = 1")
        .first()
    )
    line_counts = {"n_lines": 10, "n_trailers": 1, "n_overlong": 1}
    price_counts = {
        "n_prices": 11,
        "n_excluded": 2,
        "n_bad_key": 1,
        "n_below_floor": 1,
        "n_duplicates": 1,
        "n_kept": 6,
    }
    assert audit.asDict() == {"file_id": 1, **line_counts, **price_counts}


def test_wholesale_vs_retail_price_gaps(panel):
    panel_with_channel = panel.replacing(
        price_files=listing.with_channel(panel.tables["price_files"])
    )
    gaps = prices.wholesale_gaps(
        panel_with_channel.monthly_prices(by=["is_wholesale"]), panel.in_basket
    )
    assert_rows_equal(
        gaps.filter(col("month") == MARCH).drop("month"),
        [
            ("1", True, 1, 140.0, 2, 155.0, -1500 / 155),
            ("2", True, 0, None, 2, 500.0, None),
            ("77", False, 1, 10.0, 0, None, None),
        ],
    )


def test_inflation_breakdown_by_product_and_category(panel):
    inflation = baskets.product_inflation(
        baskets.national_prices(panel.own_prices, panel.basket)
    )
    assert_rows_equal(
        inflation.dropna().drop("month"),
        [("1", 150.0, 20.0, 100 * 50 / 650), ("2", 500.0, 150.0, 100 * 300 / 650)],
    )
    assert_rows_equal(
        baskets.category_costs(
            baskets.line_items(panel.own_prices, panel.basket, panel.method)
        ),
        [
            (JANUARY, "home", 200.0, 100 * 200 / 650, 50.0, None),
            (JANUARY, "pantry", 450.0, 100 * 450 / 650, 0.0, None),
            (MARCH, "home", 0.0, 0.0, 100.0, -100.0),
            (MARCH, "pantry", 800.0, 100.0, 0.0, 100 * 350 / 450),
        ],
    )


def test_temporal_coverage_and_dataset_profile(panel):
    cleaned_lines = materialize(panel.clean_lines())
    first_date = date(2024, 1, 1)
    last_date = date(2024, 3, 1)
    assert_rows_equal(
        coverage.temporal_coverage(
            cleaned_lines.filter(panel.in_basket), panel.basket
        ).filter("product_id != '2'"),
        [
            ("1", JANUARY, 2, 2, 3, first_date, date(2024, 1, 5)),
            ("1", MARCH, 1, 2, 3, last_date, last_date),
            ("3", JANUARY, 1, 1, 1, first_date, first_date),
            ("3", MARCH, 0, 0, 0, None, None),
        ],
    )
    profile = coverage.dataset_profile(
        cleaned_lines, panel.store_lookup("province", "chain")
    )
    assert_rows_equal(
        profile, [(12, 4, 2, 2, 2, first_date, last_date, [JANUARY, MARCH])]
    )


def test_store_master_audit(panel):
    audit = stores.master_audit(
        stores.with_chain(panel.labelled_stores(), panel.tables["chain_names"])
    )
    assert_rows_equal(
        audit,
        [
            (9, 5, 0, 1, 1, 1, 2, 0, 0, 1, 0),
            (12, 2, 0, 0, 0, 0, 2, 0, 1, 0, 1),
            (-1, 1, 1, 0, 0, 0, 0, 0, 0, 0, 0),
        ],
    )


def test_store_names_and_stated_neighbourhoods_are_validated_against_coordinates(panel):
    store_dimension = panel.store_dimension(
        "is_capital", "neighbourhood", "store_name", "stated_neighbourhood"
    )
    assert_rows_equal(
        stores.neighbourhood_audit(
            store_dimension, panel.tables["neighbourhood_boxes"]
        ),
        [
            (9, 1, 1, "Old Town", ["Docks"], True, 50.0),
            (9, 7, 3, None, ["Old Town"], False, 50.0),
        ],
    )
    agreement_columns = ["store_id", stores.neighbourhood_agreement()]
    assert_rows_equal(
        store_dimension.select(agreement_columns),
        [(1, "same"), (2, "stated_only"), (3, "neither"), (6, "neither")],
    )
    docks_stores = store_dimension.withColumn("neighbourhood", lit("Docks")).filter(
        "is_capital"
    )
    assert_rows_equal(
        docks_stores.select(agreement_columns), [(1, "different"), (3, "computed_only")]
    )


def test_weighted_and_headline_figures(panel, located):
    assert_rows_equal(
        rollups.weighted_vs_simple(located, panel.provinces, tolerance_pct=13),
        [
            (JANUARY, 2, 650.0, 570.0, 0.9, -100 * 80 / 650, False),
            (MARCH, 2, 800.0, 690.0, 0.9, -13.75, True),
        ],
    )
    assert_rows_equal(
        headlines.headline_figures(located, panel.provinces).filter(
            col("month") == MARCH
        ),
        [
            (
                MARCH,
                2,
                2,
                2,
                2,
                690.0,
                100 * 120 / 570,
                None,
                "Alba",
                "Brisa",
                200 / 7,
                200 / 7,
                None,
                None,
            )
        ],
    )


def test_zones_can_overlap_and_empty_zone_covers_whole_country(panel, located):
    def rank_chains_by_zone(zones):
        ranked = zoning.rank_chains(located.filter(col("month") == MARCH), zones)
        return ranked.select("zone", "chain", "n_stores", "vs_mean_pct", "ranking")

    def make_two_chain_rows(zone: str) -> list[tuple]:
        return [(zone, "Alba", 1, -12.5, 1), (zone, "Brisa", 1, 12.5, 2)]

    single_chain_rows = [("Capital", "Alba", 1, 0.0, 1), ("Plains", "Brisa", 1, 0.0, 1)]
    assert_rows_equal(
        rank_chains_by_zone(zoning.standard_zones(panel.provinces)),
        [*make_two_chain_rows("Centre"), *single_chain_rows],
    )
    custom_zones = {
        "all": [],
        "Capital": ["The City", "Capital", "Hills"],
        "nowhere": ["Atlantis"],
    }
    assert_rows_equal(
        rank_chains_by_zone(zoning.named_zones(custom_zones, panel.provinces)),
        [*make_two_chain_rows("all"), single_chain_rows[0]],
    )


def test_ranking_handles_ties_at_top_and_bottom(spark):
    totals = make_dataframe(
        spark,
        "chain string, basket_total double",
        zip("ABCDE", [1e3, 1e3, 2e3, 3e3, 3e3]),
    )
    ranked = rankings.rank_baskets(
        totals.withColumn("month", lit(JANUARY)), [rankings.CHAINS]
    )
    assert_rows_equal(
        rankings.highlights(ranked, n_top=1).select(
            "name", "thousands", "is_top", "at_or_below_mean"
        ),
        zip(
            "ABCDE",
            [1.0, 1.0, 2.0, 3.0, 3.0],
            [True] + [False] * 4,
            [True] * 3 + [False] * 2,
        ),
    )
    assert_rows_equal(
        rankings.top_and_bottom_groups(ranked, n_places=3).select(
            "side", "place", "name"
        ),
        [
            *zip(["cheapest"] * 3, (1, 2, 3), "ABC"),
            *zip(["dearest"] * 3, (1, 2, 3), "DEC"),
        ],
    )


def test_year_over_year_and_cumulative_changes_handle_gaps_and_zeros(spark):
    values = {
        "2023-01": 100.0,
        "2023-02": 0.0,
        "2024-01": 150.0,
        "2024-02": 160.0,
        "2024-03": 170.0,
    }
    national_series = make_dataframe(
        spark, "month string, national_value double", values.items()
    )
    assert_rows_equal(
        series.year_over_year(national_series, "national_value")
        .filter("month > '2024'")
        .drop("national_value"),
        [("2024-01", 100.0, 50.0), ("2024-02", 0.0, None), ("2024-03", None, None)],
    )
    cpi_rows = [("2023-01", "10", "0"), ("2024-02", "14", "5"), ("2024-03", "15", None)]
    official_cpi = cpi.cpi_series(
        make_dataframe(spark, "cpi_sheet", add_row_numbers(cpi_rows))
    )
    assert_rows_equal(
        series.cumulative_change(national_series, official_cpi, ["2023-01"]).select(
            "series", "to_month", "cumulative_pct"
        ),
        [
            ("basket", "2024-02", 60.0),
            ("cpi", "2024-02", 40.0),
            ("food", "2024-02", None),
        ],
    )


def test_extra_cpi_sheet_columns_are_unpivoted_as_divisions(spark):
    rows = [
        ("2023-04", "50", "1"),
        ("2023-05", "9", "9"),
        ("05/2023", "100,0", "0"),
        ("2023-08", None, "3"),
        ("x",),
    ]
    cpi_sheet = make_dataframe(
        spark,
        "row_id bigint, periodo string, salud string, `bienes.varios` string",
        add_row_numbers(rows),
    )
    assert_rows_equal(
        cpi.cpi_divisions(cpi_sheet, "2023-05"),
        [
            ("2023-04", "salud", 50.0, None, 50.0),
            ("2023-05", "salud", 100.0, 100.0, 100.0),
            ("2023-08", "salud", None, 0.0, None),
            ("2023-04", "bienes.varios", 1.0, None, None),
            ("2023-05", "bienes.varios", 0.0, -100.0, None),
            ("2023-08", "bienes.varios", 3.0, None, None),
        ],
    )


def test_daily_feed_coverage(panel):
    daily_feed = panel.daily_feed()
    products = panel.product_dimension()
    store_lookup = panel.store_lookup("province", "chain")
    assert_rows_equal(
        feed.match_audit(daily_feed, products, store_lookup),
        [(MONDAY, 9, 3, 200 / 3, 0, 1, 0), (MONDAY, 12, 4, 25.0, 2, 1, 1)],
    )
    assert_rows_equal(
        coverage.chain_coverage(daily_feed, store_lookup, panel.in_basket),
        [("Alba", 2, 1, 1, 1), ("Brisa", 2, 1, 1, 1)],
    )
    expected_top_products = [
        (1, "1", 3, 2, "Fine salt", "Sol"),
        (2, "8", 2, 2, None, None),
    ]
    assert_rows_equal(
        coverage.top_products(daily_feed, products, n_products=2), expected_top_products
    )
    summary = coverage.universe_summary(
        coverage.product_reach(daily_feed, store_lookup),
        panel.in_basket,
        widespread_provinces=2,
    )
    assert_rows_equal(summary, [(3, 1, 1, 4 / 3)])


def test_chain_province_matrices_round_trip(panel, warehouse):
    second_brisa_store = make_dataframe(
        panel.spark,
        "store_master",
        [(99, "12", "1", "99", None, None, None, None, "Plains")],
    )
    extended_panel = panel.replacing(
        store_master=panel.tables["store_master"].union(second_brisa_store)
    )
    full_report.publish_chain_matrices(extended_panel, warehouse)
    matrices = warehouse.bundle("chain_province")
    assert matrices.read("n_stores").columns == ["chain", "Capital", "Hills", "Plains"]
    assert_rows_equal(
        matrices.read("n_stores"), [("Alba", 1, 0, 0), ("Brisa", 0, 0, 2)]
    )
    assert_rows_equal(
        matrices.read("presence"), [("Alba", 1, 0, 0), ("Brisa", 0, 0, 1)]
    )


def test_offers_are_published_and_overwritten_by_date(panel, warehouse):
    offers = daily_offers.publish_offers(panel, warehouse).read()
    assert_rows_equal(
        offers.select(
            "row_id", "brand", "chain", "promo_price", "promo_terms", "discount_pct"
        ),
        [
            (1, "Sol", "Alba", 80.0, None, 20.0),
            (2, "Sol", "Alba", None, " 2x1 ", None),
            (3, "Sol", "Brisa", 125.0, "", -25.0),
            (4, None, "Brisa", 0.0, None, None),
        ],
    )
    corrected_rows = [
        (1, MONDAY),
        (2, TUESDAY, None, None, None, None, None, None, None, "7"),
    ]
    corrected_panel = panel.replacing(
        daily_prices=make_dataframe(panel.spark, "daily_prices", corrected_rows)
    )
    assert (
        daily_offers.publish_offers(corrected_panel, warehouse, TUESDAY).read().count()
        == 5
    )
    assert_rows_equal(
        daily_offers.publish_offers(corrected_panel, warehouse)
        .read()
        .select("price_date"),
        [(TUESDAY,)],
    )


def test_point_in_polygon_handles_edges_holes_and_multipolygons(spark):
    def make_feature(name: str, *polygons: list) -> tuple[str]:
        geometry = {"type": "MultiPolygon", "coordinates": polygons}
        return (json.dumps({"properties": {"name": name}, "geometry": geometry}),)

    hole = [[2, 2], [2, 6], [6, 6], [6, 2], [2, 2]]
    unclosed_diamond = [[12, 0], [14, 2], [12, 4], [10, 2]]
    shapes = [
        make_feature(
            "ZZ-P", [[[0, 0], [8, 0], [8, 8], [0, 8], [0, 0]], hole], [unclosed_diamond]
        ),
        make_feature("hills", [[[2, 2], [4, 2], [4, 6], [2, 6]]], json.dumps([hole])),
    ]
    cases = [
        (("1", "1", "Plains"), (1, "Plains", "match")),
        (("3", "3", "Plains"), (2, "Hills", "mismatch")),
        (("2", "3", "Hills"), (1, "Plains", "mismatch")),
        (("5", "3", "Plains"), (None, None, "outside")),
        (("13", "1", None), (1, "Plains", "unlabelled")),
        (("12", "2", "Atlantis"), (1, "Plains", "unlabelled")),
        (("9", "2", "Plains"), (None, None, "outside")),
        (("9", "4", "Plains"), (None, None, "outside")),
        ((None, "1", "Plains"), (None, None, "no_coordinates")),
    ]
    store_rows = [
        ("9", "1", str(n), None, None, lat, lon, stated_province)
        for n, ((lon, lat, stated_province), _) in enumerate(cases)
    ]
    panel = make_small_panel(
        spark,
        store_master=add_row_numbers(store_rows),
        province_shapes=add_row_numbers(shapes),
    )
    rings = geojson.rings(panel.tables["province_shapes"])
    validated_stores = boundaries.validate_store_provinces(
        panel.store_dimension(*boundaries.ATTRIBUTES), rings, panel.provinces
    )
    assert_rows_equal(
        validated_stores.select("store_id", "feature_id", "located_province", "status"),
        [(n, *expected) for n, (_, expected) in enumerate(cases)],
    )
