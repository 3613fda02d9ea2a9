"""Check column expressions against plain Python reference implementations on generated text."""

from __future__ import annotations

import csv
from datetime import date
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from shelfindex.functions import dates, delimited, geometry, ratios, text
from tests import brute_force
from tests.awkward import JUNK_CELLS, JUNK_IDS
from tests.building import make_dataframe, utc_timestamp
from tests.comparing import assert_rows_equal


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def assert_parsing_matches_reference(spark, raw_values):
    df = make_dataframe(spark, "raw string", zip(raw_values))
    assert_rows_equal(
        df.select(
            "raw", text.to_number("raw"), text.to_id("raw"), text.to_barcode("raw")
        ),
        [
            (
                raw,
                brute_force.number(raw),
                brute_force.parse_id(raw),
                brute_force.barcode(raw),
            )
            for raw in raw_values
        ],
    )


def test_parsing_matches_reference_for_short_strings_and_edge_cases(spark):
    assert_parsing_matches_reference(
        spark,
        [
            *generate_all_strings("07.-+ \nd", 4),
            *JUNK_CELLS,
            *JUNK_IDS,
            "9" * 18,
            "0" * 19,
        ],
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("0123456789.+- \t\r\n\x0b\xa0e٣"), min_size=50))
def test_parsing_matches_reference_for_longer_strings(spark, raw_values):
    assert_parsing_matches_reference(spark, raw_values)


@pytest.mark.parametrize("delimiter", [",", "|"])
def test_split_fields_matches_csv_module_for_short_lines(spark, delimiter):
    lines = generate_all_strings('$,|" ', 6)[1:]
    fields = delimited.split_fields(col("line"), lit(delimiter))
    assert_rows_equal(
        make_dataframe(spark, "line string", zip(lines)).select("line", fields),
        [(line, next(csv.reader([line], delimiter=delimiter))) for line in lines],
    )


def test_split_fields_handles_very_long_quoted_field(spark):
    value = 'a,"b" ' * 200_000
    line = '1,"' + value.replace('"', '""') + '",2'
    fields = delimited.split_fields(col("line"), lit(","))
    assert make_dataframe(spark, "line string", [(line,)]).select(fields).first()[
        0
    ] == ["1", value, "2"]


def test_parses_header_dates(spark):
    header = [
        "precio_20240229",
        " PRECIO_20240301\t",
        "precio_20230229",
        "precio_2024031",
        "xprecio_20240301",
        None,
    ]
    parsed_dates = (
        make_dataframe(spark, "header array<string>", [(header,)])
        .select(dates.parse_header_dates("header"))
        .first()[0]
    )
    assert parsed_dates == [date(2024, 2, 29), date(2024, 3, 1), None, None, None, None]


@pytest.mark.parametrize("zone", ["Pacific/Kiritimati", "America/Sao_Paulo"])
def test_date_functions_ignore_session_time_zone(spark, zone):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    timestamps_df = make_dataframe(
        session,
        "at timestamp",
        [
            (utc_timestamp("2018-06-30T23:59:59"),),
            (utc_timestamp("2018-11-04T00:00:00"),),
        ],
    )
    month = dates.month_of(dates.utc_date("at"))
    assert_rows_equal(
        timestamps_df.select(dates.utc_date("at"), month, dates.semester_of(month)),
        [
            (date(2018, 6, 30), "2018-06", "2018A"),
            (date(2018, 11, 4), "2018-11", "2018B"),
        ],
    )


def test_percent_change_from_zero_is_null(spark):
    df = make_dataframe(
        spark, "a double, b double", [(200.0, 220.0), (0.0, 5.0), (None, 5.0)]
    )
    assert_rows_equal(
        df.select(ratios.percent_change("a", "b")), [(10.0,), (None,), (None,)]
    )


def test_interpolates_colour_ramp(spark):
    colours = {0.0: "#2ecc71", 0.25: "#90c840", 0.5: "#f1c40f", 1.0: "#e74c3c"}
    assert_rows_equal(
        make_dataframe(spark, "at double", zip(colours)).select(
            "at", geometry.interpolate_colour(col("at"))
        ),
        colours.items(),
    )
