"""Unit tests for the operators, using small inputs with hand-computed expected results."""

from __future__ import annotations

from datetime import date
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from shelfindex import Method
from shelfindex.errors import MissingBaseMonthError, MissingInput
from shelfindex.operators import (
    baskets,
    cleaning,
    dispersion,
    maps,
    ordering,
    rankings,
    rollups,
    scale,
    series,
)
from shelfindex.sources.cpi import cpi_series
from tests.building import (
    STORE_KEY_SCHEMA,
    make_dataframe,
    utc_timestamp,
    add_row_numbers,
    make_small_panel,
)
from tests.comparing import assert_rows_equal

ARRIVED_AT = utc_timestamp("2026-05-01")
BASKET_TOTALS_SCHEMA = f"{STORE_KEY_SCHEMA}, month string, basket_total double"


def make_single_file_rows(*days: str) -> list[tuple]:
    return [
        (
            1,
            "2026A.zip",
            "042026_pais_parte1.csv.gz",
            [f"precio_{day}" for day in days],
            ARRIVED_AT,
        )
    ]


@pytest.fixture(scope="module")
def three_stores(spark):
    """Build a panel where store 1 has every product, store 2 lacks soap, and store 3 has too few for a basket."""
    prices = [
        ("1", "1", "100"),
        ("1", "2", "200"),
        ("1", "3", "50"),
        ("2", "1", "120"),
        ("2", "2", "220"),
        ("3", "3", "80"),
    ]
    locations = [
        ("1", "Capital", "Alta"),
        ("2", "Plains", " Baja "),
        ("3", "Hills", "Alta"),
    ]
    return make_small_panel(
        spark,
        price_files=make_single_file_rows("20260401"),
        price_lines=add_row_numbers(
            (1, "9", "1", store, barcode, [price]) for store, barcode, price in prices
        ),
        store_master=add_row_numbers(
            ("9", "1", store, None, None, None, None, *location)
            for store, *location in locations
        ),
    )


def test_cleaning_keeps_last_valid_price(spark):
    lines = [
        ("9", "1", "1", "0001", ["100000", "110000", "120000"]),
        ("09", "1.0", "1", "1", ["105000", "100", None]),
        ("9", "1", "2", "1", ["abc", "0"]),
        ("9", "1", "3", "1", ["1", "2", "3", "too many cells"]),
        ("19", "1", "1", "1", ["900", "900"]),
        ("Última actualización: 2026-05-01", None, None, "1", ["7", "7"]),
    ]
    panel = make_small_panel(
        spark,
        price_files=make_single_file_rows("20260401", "20260402", "20260431"),
        price_lines=add_row_numbers((1, *line) for line in lines),
    )
    report = scale.scale_report(panel.anchor_prices(), panel.headers.select("file_id"))
    assert_rows_equal(report, [(1, 4, 102500.0, 100, None)])
    assert_rows_equal(
        panel.clean_prices().select("store_id", "price_date", "price", "line_id"),
        [(1, date(2026, 4, 1), 1050.0, 2), (1, date(2026, 4, 2), 1100.0, 1)],
    )
    assert_rows_equal(panel.monthly_prices(), [(9, 1, 1, "1", "2026-04", 1075.0, 2)])


def test_cleaning_deduplicates_full_year_of_repeated_date_columns(spark):
    days = [
        f"{date.fromordinal(date(2024, 1, 1).toordinal() + n):%Y%m%d}"
        for n in range(366)
    ]
    cells = [str(100 + n // 3) for n in range(366)] + ["1"] * 365 + ["999"]
    panel = make_small_panel(
        spark,
        price_files=make_single_file_rows(*days, *days),
        price_lines=[(1, 1, "9", "1", "1", "2", cells)],
    )
    cleaned_prices = [
        row.price for row in panel.clean_prices().orderBy("price_date").collect()
    ]
    assert cleaned_prices == [*map(float, cells[:365]), 999.0]


def test_scale_detection_can_be_disabled(spark):
    lines = [(1, 1, "9", "1", "1", "1", ["50000"])]
    panel = make_small_panel(
        spark,
        Method(scale_bands=()),
        price_files=make_single_file_rows("20260401"),
        price_lines=lines,
    )
    assert_rows_equal(panel.clean_prices().select("price"), [(50000.0,)])


def test_missing_key_column_raises(spark):
    with pytest.raises(MissingInput, match="id_bandera"):
        cleaning.with_barcode(
            make_dataframe(spark, "price_lines", []).drop("id_bandera")
        )


def test_count_based_scale_factor_matches_median_based_factor(spark):
    rng = Random(3)
    values = [
        29.0,
        30.0,
        7e3,
        9_999.0,
        1e4,
        10_001.0,
        999_999.0,
        1e6,
        1_000_001.0,
        1e10,
        2e10,
    ]
    samples = [[value] for value in values] + [
        rng.choices(values, k=rng.randint(0, 6)) for _ in range(400)
    ]
    files = make_dataframe(spark, "file_id bigint", zip(range(len(samples))))
    anchor_prices = make_dataframe(
        spark,
        "file_id bigint, raw_price double",
        [(n, x) for n, sample in enumerate(samples) for x in sample],
    )
    medians = [np.median(sample or [0]) for sample in samples]
    expected = [
        100 if 1e4 < median <= 1e6 else 10_000 if 1e6 < median <= 1e10 else 1
        for median in medians
    ]
    assert expected[: len(values)] == [1, 1, 1, 1, 1, 100, 100, 100, 10_000, 10_000, 1]

    assert_rows_equal(
        scale.with_scale_factor(files, anchor_prices), enumerate(expected)
    )
    report = scale.scale_report(anchor_prices, files)
    assert_rows_equal(report.select("file_id", "factor"), enumerate(expected))
    out_of_range_file_ids = [
        n for n, median in enumerate(medians) if not 30 <= median <= 1e10
    ]
    assert_rows_equal(
        report.dropna(subset="problem").select("file_id"), zip(out_of_range_file_ids)
    )


def test_store_without_basket_contributes_to_imputed_price(three_stores):
    assert_rows_equal(
        three_stores.store_baskets().select(
            "store_id", "basket_total", "own_total", "n_own", "n_imputed"
        ),
        [(1, 600.0, 600.0, 3, 0), (2, 720.0, 460.0, 2, 1)],
    )


def test_line_items_sum_to_basket_total(three_stores):
    items = baskets.line_items(
        three_stores.own_prices, three_stores.basket, three_stores.method
    )
    assert_rows_equal(
        items.filter("is_imputed").select("store_id", "product_id", "price"),
        [(2, "3", 65.0)],
    )
    assert_rows_equal(
        items.groupBy("store_id").sum("subtotal"), [(1, 600.0), (2, 720.0)]
    )


def test_missing_province_lowers_national_value_unless_weights_are_rescaled(
    three_stores,
):
    provinces = three_stores.province_baskets()
    assert_rows_equal(
        rollups.national_baskets(provinces), [("2026-04", 576.0, 0.9, 2, 2)]
    )
    assert_rows_equal(
        rollups.national_baskets(rollups.rescale_weights(provinces)).select(
            "national_value"
        ),
        [(640.0,)],
    )
    assert_rows_equal(
        rollups.region_baskets(provinces), [("Centre", "2026-04", 660.0, 2, 2)]
    )


def test_locality_baskets_aggregate_by_zone(spark, three_stores):
    zone_rows = [
        ("all", "Capital", "Alta"),
        ("all", "Capital", "Alta "),
        ("all", "Plains", "Baja"),
        ("low", "Plains", "Baja"),
    ]
    zones = make_dataframe(
        spark, "zone string, province string, locality string", zone_rows
    )
    enriched_baskets = three_stores.locate(
        three_stores.store_baskets(), "province", "locality"
    )
    assert_rows_equal(
        rollups.locality_baskets(enriched_baskets, zones),
        [("2026-04", "all", 2, 660.0, 0.0), ("2026-04", "low", 1, 720.0, 100 / 11)],
    )


def test_store_dimension(spark):
    rows = [
        ("9", "2", "1", "Super", "-34.58", "-58.42", "The City"),
        ("12", "99", "2", None, "-34.62", "-58.44", " ZZ-C "),
        ("9", "99", "3", "Super", "-34.70", "-58.35", "Capital"),
        ("9", "1", "4", "Super", None, "0", "Capital"),
        ("9", "1", "5", "Super", "-34.58", "-58.532", "Capital"),
        ("9", "1", "6", "WEB", "-31.4", "-64.2", "Plains"),
        ("9", "1", "6", "Super", "-34.58", "-58.42", "HILLS"),
        ("9", "1", "06", "Super", "-34.58", "-58.42", "Capital"),
    ]
    panel = make_small_panel(
        spark, store_master=add_row_numbers((*row[:3], None, *row[3:]) for row in rows)
    )
    assert_rows_equal(
        panel.store_dimension("province", "region", "chain", "neighbourhood").drop(
            "merchant_id", "banner_id"
        ),
        [
            (1, "Capital", "Centre", "Alba Mini", "Old Town"),
            (2, "Capital", "Centre", "Brisa", "Docks"),
            (3, "Capital", "Centre", None, None),
            (4, "Capital", "Centre", "Alba", None),
            (6, "HILLS", None, "Alba", None),
        ],
    )


@pytest.fixture
def national(spark):
    values = {
        "2023-04": 190.0,
        "2023-05": 200.0,
        "2023-06": 220.0,
        "2023-07": 231.0,
        "2023-09": 277.2,
    }
    return make_dataframe(spark, "month string, national_value double", values.items())


@pytest.fixture
def official(spark):
    levels = {
        "2023-04": "400",
        "05/2023": "500",
        "2023-06-01": "525",
        "2023-07-01 00:00:00": "577,5",
    }
    return cpi_series(
        make_dataframe(spark, "cpi_sheet", add_row_numbers(levels.items()))
    )


def test_cpi_comparison_handles_missing_and_masked_months(national, official):
    comparison = series.compare_with_cpi(
        national, official, "2023-05", masked_months=["2023-06"]
    )
    assert_rows_equal(
        comparison.select(
            "month",
            "basket_index",
            "change_pct",
            "cpi_index",
            "cpi_change_pct",
            "index_gap",
            "change_gap",
        ),
        [
            ("2023-05", 100.0, None, 100.0, 25.0, 0.0, None),
            ("2023-06", 110.0, None, 105.0, 5.0, 5.0, None),
            ("2023-07", 115.5, 5.0, 115.5, 10.0, 0.0, -5.0),
            ("2023-09", 138.6, 20.0, None, None, None, None),
        ],
    )


@pytest.mark.parametrize(
    ("month", "culprit"), [("2023-08", "national"), ("2023-09", "official")]
)
def test_missing_base_month_error_identifies_series_and_month(
    national, official, month, culprit
):
    with pytest.raises(MissingBaseMonthError, match=f"{culprit}.*{month}"):
        series.compare_with_cpi(national, official, month)


def test_matched_index_ignores_new_stores_and_stays_null_after_unmatched_month(spark):
    totals = [
        (1, "01", 100),
        (1, "03", 110),
        (2, "03", 900),
        (3, "04", 50),
        (1, "05", 1),
        (3, "05", 60),
    ]
    store_baskets = make_dataframe(
        spark,
        BASKET_TOTALS_SCHEMA,
        [(9, 1, store, f"2024-{month}", total) for store, month, total in totals],
    )
    assert_rows_equal(
        series.matched_store_index(store_baskets, "2024-01"),
        [
            ("2024-01", 1, 0, 0, None, 100.0),
            ("2024-03", 2, 1, 0, 1.1, 110.0),
            ("2024-04", 1, 0, 2, None, None),
            ("2024-05", 2, 1, 0, 1.2, None),
        ],
    )


def test_ranking_breaks_near_ties_by_name_and_excludes_small_groups(spark):
    rows = [
        ("B", 100.0),
        ("B", 100.0),
        ("A", 100.00001),
        ("A", 100.00002),
        ("C", 1.0),
        (None, 5.0),
    ]
    enriched_baskets = make_dataframe(
        spark, "chain string, basket_total double", rows
    ).withColumn("month", lit("2024-01"))
    ranked = rankings.rank_baskets(
        enriched_baskets, [rankings.Ranking("large_chains", "chain", min_stores=2)]
    )
    assert_rows_equal(ranked.select("name", "ranking"), [("A", 1), ("B", 2)])
    assert_rows_equal(
        rankings.spread(ranked).select("cheapest", "dearest"), [("A", "A")]
    )


def test_dispersion(spark):
    totals = make_dataframe(
        spark,
        BASKET_TOTALS_SCHEMA,
        [
            *((9, 1, n, "2024-01", 100.0 * n) for n in range(1, 5)),
            (9, 1, 1, "2024-02", 2.5),
        ],
    )
    assert_rows_equal(
        dispersion.basket_statistics(totals).selectExpr(
            "p5", "p25", "p50", "p95", "round(std_basket, 4)", "p90_p10_gap"
        ),
        [
            (115.0, 175.0, 250.0, 385.0, 129.0994, 24 / 13),
            (2.5, 2.5, 2.5, 2.5, None, 0.0),
        ],
    )
    february_totals = totals.filter("month = '2024-02'")
    assert_rows_equal(
        dispersion.month_summaries(february_totals),
        [("2024-02", 1, 2.0, 2.0, 2.0, 2.0, None)],
    )


def test_equal_basket_totals_map_to_colour_scale_midpoint(spark):
    panel = make_small_panel(
        spark,
        store_master=add_row_numbers(
            ("55", "1", str(n), None, None, "-30", "-60") for n in (1, 2)
        ),
    )
    enriched_baskets = panel.locate(
        make_dataframe(
            spark, BASKET_TOTALS_SCHEMA, [(55, 1, n, "2024-01", 7.0) for n in (1, 2, 3)]
        ),
        *maps.MAP_ATTRIBUTES,
    )
    layer = maps.store_layer(
        enriched_baskets.withColumns({"n_own": lit(3), "n_imputed": lit(0)})
    )
    assert_rows_equal(
        layer.select("chain", "province", "colour", "n_stores"),
        [("Desconocida", "", "#f1c40f", 2)] * 2,
    )


@pytest.fixture
def many_slices(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "23")
    return session


def make_skewed_rows() -> list[tuple]:
    """Generate skewed data where most rows are in one group and a third of all rows share one value."""
    rng = Random(5)
    values = [
        (
            rng.choice("aaaaab"),
            rng.choice([50.0, rng.uniform(0, 99), rng.randrange(99)]),
        )
        for _ in range(6000)
    ]
    return add_row_numbers([*values, ("lone", 3.0)])


def test_exact_percentiles_across_partitions(many_slices):
    rows = make_skewed_rows()
    quantiles = {
        "low": 0.0,
        "p5": 0.05,
        "p31": 0.31,
        "p50": 0.5,
        "p90": 0.9,
        "high": 1.0,
    }
    df = make_dataframe(
        many_slices, "id bigint, part string, x double", [*rows, (0, "a", None)]
    )
    groups = {
        name: [x for _, key, x in rows if key == name] for name in ("a", "b", "lone")
    }
    assert_rows_equal(
        ordering.exact_percentiles(df, "x", ["part"], quantiles),
        [
            (name, len(group), *np.quantile(group, list(quantiles.values())).tolist())
            for name, group in groups.items()
        ],
    )


def test_ranking_splits_skewed_value_across_partitions(many_slices):
    rows = make_skewed_rows()
    partitioned = ordering.ordered_slices(
        make_dataframe(many_slices, "id bigint, part string, x double", rows),
        ["part", "x", "id"],
    )
    assert (
        partitioned.groupBy(ordering.SLICE_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < len(rows) / 8
    )
    expected = [
        (row_id, rank)
        for name in ("a", "b", "lone")
        for rank, (_, row_id) in enumerate(
            sorted((x, row_id) for row_id, key, x in rows if key == name), start=1
        )
    ]
    assert_rows_equal(
        ordering.with_rank(partitioned, "rank", ["part"], ["x", "id"]).select(
            "id", "rank"
        ),
        expected,
    )
