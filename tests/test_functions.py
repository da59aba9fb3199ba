"""Tests for column expressions against hand-computed results. Malformed strings are synthetic."""

from functools import partial

import pytest
from pyspark.sql import functions as F
from staylake.functions import geometry, numeric, parsing, periods, pricing, text
from tests.made_up import table

VALUE_COLUMN = "value"


@pytest.fixture
def evaluate(spark):
    def run(function, data_type, values):
        df = table(spark, f"{VALUE_COLUMN} {data_type}", [(value,) for value in values])
        return [row[0] for row in df.select(function(F.col(VALUE_COLUMN))).collect()]

    return run


@pytest.fixture
def check(evaluate):
    def run(function, data_type, cases):
        assert dict(zip(cases, evaluate(function, data_type, cases))) == cases

    return run


def test_sanitize_text_trims_before_removing_characters(check):
    cases = {" Ático, 2 hab. ★": "Ático 2 hab. ", "é m² _'-\t": "e m_'-\t", None: None}
    check(text.sanitize_text, "string", cases)


def test_normalize_place_name_does_not_trim_spaces(check):
    cases = {
        "Sant Pere, Santa Caterina ": "sant pere santa caterina ",
        "L'ÀREA (N)": "l'àrea n",
    }
    check(text.normalize_place_name, "string", cases)


def test_parse_price(check):
    valid = {"$1,250.00": 1250.0, " 19.99 ": 19.99, "-$5": -5.0}
    invalid = ["n/a", "", "95,00 €", "1e3", "7.", ".5", "80\n", "9" * 400, None]
    check(parsing.parse_price, "string", valid | dict.fromkeys(invalid))


def test_parse_bathrooms(check):
    cases = {"1.5 baths": 1.0, "0 baths": 0.0, "Half-bath": None, "٣": None, None: None}
    check(parsing.parse_bathrooms, "string", cases)


def test_parse_iso_date_is_strict(check):
    invalid = [
        "soon",
        "2023-02-29",
        "2016-3-9",
        " 2016-03-09",
        "2016-03-09T10",
        "0000-01-01",
    ]
    cases = {"2024-02-29": "2024-02-29"} | dict.fromkeys(invalid)
    check(lambda value: parsing.parse_iso_date(value).cast("string"), "string", cases)


def test_encode_flag(check):
    check(
        parsing.encode_flag,
        "string",
        {"t": 1, "f": 0, "T": None, "unknown": None, None: None},
    )
    check(
        lambda flag: parsing.encode_flag(flag, parsing.SUPERHOST_CODES),
        "string",
        {"unknown": 2},
    )


def test_maps_quarters_to_seasons(check):
    check(
        periods.season_of,
        "string",
        {"Q1": "Early Spring", "Q4": "Early Winter", "q1": None},
    )


def test_price_band_lower_bound_is_inclusive(check):
    bands = pricing.PRICE_BANDS
    cases = {
        -1.0: bands[0],
        19.99: bands[0],
        20.0: bands[1],
        300.0: bands[5],
        None: None,
    }
    check(pricing.price_band, "double", cases)
    check(
        lambda mean: pricing.price_band(mean, 1e-9), "double", {100 - 1e-12: bands[3]}
    )


def test_rounds_half_to_even_after_scaling(check):
    check(numeric.round_half_even, "double", {2.5: 2.0, 3.5: 4.0, 0.5: 0.0})
    check(
        lambda value: numeric.round_half_even(value, 2),
        "double",
        {1.015: 1.01, 0.125: 0.12},
    )


def test_occupancy_earnings_and_quotes(check):
    check(
        lambda days: pricing.occupancy_rate(days, days * 7), "int", {1: 0.12, 0: None}
    )
    check(
        partial(pricing.monthly_earnings, F.lit(100)), "double", {0.4: 1080, 0.8: 2160}
    )
    check(
        lambda price: pricing.stay_quote(price, F.lit(3))["total_price"],
        "int",
        {80: 276},
    )
    check(
        partial(pricing.price_label, F.lit("May")), "double", {1234.5: "May: $1234.50"}
    )


def test_margin_of_error_uses_t_distribution_up_to_30_rows(evaluate):
    def critical_value(sample_size):
        return numeric.margin_of_error(F.sqrt(sample_size), sample_size)

    values = evaluate(critical_value, "bigint", [1, 2, 3, 30, 31, 2**40])
    assert values == pytest.approx(
        [0, 12.706205, 4.302653, 2.045230, 1.959964, 1.959964]
    )


def test_draws_are_uniform_and_uncorrelated_across_salts(spark):
    draw_a, draw_b = (numeric.uniform_draw(salt, 17, "id") for salt in "ab")
    df = spark.range(50_000)
    stats_df = df.agg(
        F.min(draw_a), F.max(draw_a), F.avg(draw_a), F.corr(draw_a, draw_b)
    )
    assert tuple(stats_df.first()) == pytest.approx((0, 1, 0.5, 0), abs=0.02)


def test_parse_wkt(check):
    ring = [[0.0, 0.0], [1.0, 0.5], [-10.0, 1.0], [0.0, 0.0]]
    ring_wkt = "(0 0, +1. .5,-1e1  1, 0 0)"
    valid = {
        f"POLYGON ({ring_wkt})": [[ring]],
        f" multipolygon(({ring_wkt},{ring_wkt}) ,\n({ring_wkt})) ": [
            [ring, ring],
            [ring],
        ],
    }
    invalid = [
        "MULTIPOLYGON EMPTY",
        f"MULTIPOLYGON ({ring_wkt})",
        f"POLYGON ({ring_wkt}",
        "POLYGON ((0 0 0, 1 1 1, 0 0 0))",
        "LINESTRING (0 0, 1 1)",
        "",
    ]
    check(geometry.parse_wkt, "string", valid | dict.fromkeys(invalid))


def test_large_wkt_ring_round_trips_through_geojson(evaluate):
    ring = [[index / 7, -index / 3e9] for index in range(50_000)]
    wkt = "POLYGON ((" + ", ".join(f"{x} {y}" for x, y in ring) + "))"

    def round_trip(value):
        return geometry.from_geojson(geometry.to_geojson(geometry.parse_wkt(value)))

    assert evaluate(round_trip, "string", [wkt]) == [[[ring]]]


def test_mercator_projection(check):
    check(geometry.mercator_x, "double", {2.0: pytest.approx(222638.9816)})
    check(geometry.mercator_y, "double", {41.0: pytest.approx(5012341.6638)})
    check(geometry.mercator_y, "double", {90.0: None, -91.0: None})
