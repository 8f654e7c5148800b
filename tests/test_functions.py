"""Tests for column expressions against manually calculated values."""

from datetime import datetime, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from routecast.functions import times, wind
from routecast.functions.geometry import (
    CoordinateColumns,
    great_circle_km,
    initial_bearing_deg,
)
from routecast.functions.numbers import format_decimal
from tests.builders import at


@pytest.fixture
def evaluate(spark):
    def evaluate_columns(*columns):
        aliased_columns = (column.alias(f"c{i}") for i, column in enumerate(columns))
        return list(
            spark.range(1).select(*aliased_columns).toArrow().to_pylist()[0].values()
        )

    return evaluate_columns


def test_parses_all_supported_iso_timestamp_formats(evaluate):
    texts = [
        "2026-11-01T01:05:00Z",
        "2026-11-01T01:05:00",
        "2026-11-01T01:05:00.0000000Z",
        "2026-11-01T01:05:00,0",
        "2026-11-01T01:05",
        "2026-11-01T01:05Z",
        "2026-11-01T10:35:00+09:30",
        "2026-11-01T10:35+0930",
        "2026-10-31T20:05:00-05",
        "20261101T010500Z",
    ]
    assert set(evaluate(*(times.parse_iso_instant(F.lit(text)) for text in texts))) == {
        at(65)
    }


def test_invalid_timestamps_parse_to_null(evaluate):
    texts = [
        "",
        "now",
        "2026",
        "2026-11-01",
        "2026-02-30T01:00:00Z",
        "2026-11-01T01:05:00Z\n",
    ]
    assert set(evaluate(*(times.parse_iso_instant(F.lit(text)) for text in texts))) == {
        None
    }


def test_period_midpoint_is_half_a_period_before_its_end(evaluate):
    periods = ["PT5M", "PT60M", "PT1H", None]
    midpoints = (
        times.period_midpoint(F.lit(at(60)), F.lit(period)) for period in periods
    )
    assert evaluate(*midpoints) == [at(57.5), at(30), at(57.5), at(57.5)]


def test_local_times_in_session_timezone_dst_gap_are_preserved(evaluate):
    dst_gap_time = F.expr("TIMESTAMP_NTZ '2026-03-08 02:30:00.25'")
    instant = times.local_to_instant(dst_gap_time, F.lit("Australia/Darwin"))
    assert evaluate(
        instant,
        times.to_local_time(instant, F.lit("Australia/Darwin")),
        times.format_utc_timestamp(times.local_to_instant(dst_gap_time, F.lit("UTC"))),
    ) == [
        datetime(2026, 3, 7, 17, 0, 0, 250000, timezone.utc),
        datetime(2026, 3, 8, 2, 30, 0, 250000),
        "2026-03-08T02:30:00.250000Z",
    ]


def test_format_decimal_avoids_scientific_notation(evaluate):
    numbers = [0.0, 12.0, 0.1, 0.0005, -1.25e-7, 1e7, -1.2e9, 12345678.9, 3029.999]
    expected = [np.format_float_positional(number, trim="0") for number in numbers]
    assert evaluate(*(format_decimal(F.lit(number)) for number in numbers)) == expected


def test_wind_speed_decreases_at_lower_height(evaluate):
    assert evaluate(wind.wind_at_height(F.lit(10.0), 1.0, 0.03)) == pytest.approx(
        [6.036274]
    )


def test_angles_wrap_to_signed_range(evaluate):
    signed_angles = (
        wind.wrap_signed_angle(F.lit(angle)) for angle in (179.0, 180.0, 359.0, -181.0)
    )
    assert evaluate(*signed_angles) == [179, -180, -1, 179]


def test_bearing_is_zero_for_near_north_or_near_zero_vectors(evaluate):
    vectors = [(-1.0, 0.0), (-1e-12, 1.0), (1e-16, -1e-16), (None, 1.0)]
    bearings = (
        wind.vector_bearing(F.lit(east), F.lit(north)) for east, north in vectors
    )
    assert evaluate(*bearings) == [270, 0, 0, None]


def test_great_circle_distance_and_initial_bearing(evaluate):
    origin = CoordinateColumns("0D", "0D")
    west = CoordinateColumns("0D", "-90D")
    antipode = CoordinateColumns("0D", "180D")
    assert evaluate(
        great_circle_km(origin, origin),
        great_circle_km(origin, antipode),
        initial_bearing_deg(origin, west),
        initial_bearing_deg(origin, origin),
    ) == [0, pytest.approx(np.pi * 6371), pytest.approx(270), None]
