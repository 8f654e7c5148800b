"""Tests for resampling: hand-computed cases and properties that hold for any grid tiling."""

from datetime import timedelta
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from routecast import Gaps
from routecast.operators import resampling
from routecast.operators.interpolation import fill_gaps
from routecast.operators.resampling import resample
from routecast.queries import current, grids
from tests.builders import MIDNIGHT, at, place, make_solar_row, write_tables
from tests.compare import tuples

STEP = timedelta(minutes=15)


def resample_points(spark, points, positions, start=0, **options) -> dict:
    """Resample (km, minute, a, b) points and return a mapping from (km, minute) to (a, b)."""
    source_df = spark.createDataFrame(
        [(1, float(km), at(minute), *values) for km, minute, *values in points],
        "key int, distance_km double, valid_time timestamp, a double, b double",
    )
    sites_df = spark.createDataFrame(
        [(1, float(km), at(start), at(600)) for km in positions],
        "key int, position_km double, start_time timestamp, end_time timestamp",
    )
    grid_df = resample(source_df, sites_df, ["key"], ["a", "b"], STEP, **options)
    rows = tuples(grid_df, "position_km", "valid_time", "a", "b")
    result = {
        (km, (time - MIDNIGHT).total_seconds() / 60): (a, b) for km, time, a, b in rows
    }
    assert len(result) == len(rows)
    return result


IRREGULAR_POINTS = [
    (10, 0, 100.0, 1.0),
    (10, 30, 999.0, 1.0),
    (10, 60, 200.0, 1.0),
    (30, 0, 300.0, None),
    (30, 60, 600.0, None),
]


def test_incomplete_timestamps_are_discarded_and_edges_clamped(spark):
    cells = resample_points(spark, IRREGULAR_POINTS, [0, 10, 15, 20, 40], start=-15)
    expected = {
        (10, 0): 100,
        (20, 30): 300,
        (15, 15): 187.5,
        (0, 30): 150,
        (40, -15): 300,
    }
    assert {cell: cells[cell][0] for cell in expected} == pytest.approx(expected)
    assert max(minute for _, minute in cells) == 60
    assert {b for _, b in cells.values()} == {None}


def test_gaps_can_be_interpolated_per_site(spark):
    cells = resample_points(spark, IRREGULAR_POINTS, [20, 40], gaps=Gaps.PER_SITE)
    assert cells[20, 30] == pytest.approx((724.5, 1))
    assert cells[40, 0] == (300, 1)


def test_sites_without_common_timestamp_produce_full_grid_of_nulls(spark):
    cells = resample_points(spark, [(10, 0, 1.0, 1.0), (30, 30, 2.0, 2.0)], [20])
    assert cells == {(20, minute): (None, None) for minute in (0, 15, 30)}


def test_falls_back_to_next_site_when_longer_period_overrides_value_with_null(
    spark, tmp_path
):
    overriding_row = {**place(10), "period_end": at(30), "period": "PT60M"}
    solar = [
        make_solar_row(10, 0, dni=99),
        overriding_row,
        make_solar_row(30, 0, dni=7),
    ]
    folder = write_tables(tmp_path, routes=[{"grid_sites": 1}], solar_history=solar)
    assert tuples(
        grids.resample_per_site_gaps(spark, folder), "distance_km", "dni"
    ) == [(0, 7)]


def test_forecasts_ending_before_start_produce_empty_grid(spark):
    assert resample_points(spark, IRREGULAR_POINTS, [20], start=61) == {}


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    distances=st.sets(st.integers(0, 100), min_size=2, max_size=6),
    minutes=st.sets(st.integers(0, 200), min_size=2, max_size=6),
    terms=st.tuples(*[st.integers(-9, 9)] * 4),
)
def test_bilinear_surfaces_are_reproduced(spark, distances, minutes, terms):
    def evaluate_surface(km, minute):
        return float(np.dot(terms, [1, km, minute, km * minute]))

    points = [
        (km, minute, evaluate_surface(km, minute), None)
        for km in distances
        for minute in minutes
    ]
    for (km, minute), (value, _) in resample_points(
        spark, points, range(0, 101, 10)
    ).items():
        clamped = np.clip(km, min(distances), max(distances)), max(minute, min(minutes))
        assert value == pytest.approx(evaluate_surface(*clamped), abs=1e-8)


@pytest.mark.parametrize("rows_per_tile", [1, 150, 10**6])
@pytest.mark.parametrize("gaps", Gaps)
def test_result_is_independent_of_tile_size(spark, gaps, rows_per_tile):
    rng = np.random.default_rng(6)
    distances = np.arange(5, 100, 5)
    minutes = np.arange(-40, 300, 11)
    values = rng.uniform(0, 9, (2, len(distances), len(minutes)))
    values[rng.random(values.shape) < 0.02] = np.nan
    values[:, rng.random(values.shape[1:]) < 0.02] = np.nan
    values[1, 3:14] = np.nan
    points = [
        (
            km,
            int(minute),
            *(None if np.isnan(value) else float(value) for value in values[:, i, j]),
        )
        for i, km in enumerate(distances)
        for j, minute in enumerate(minutes)
        if not np.isnan(values[:, i, j]).all()
    ]
    positions = [0, 1, 5, 6, 7, 8, 20, 33, 34, 35, 71, 95, 120]
    cells = resample_points(
        spark, points, positions, gaps=gaps, rows_per_tile=rows_per_tile
    )

    assert len(cells) == len(positions) * 20
    for measure, matrix in enumerate(values):
        is_valid = ~np.isnan(matrix)
        if gaps is Gaps.DISCARD:
            is_valid &= is_valid.all(axis=0)
        valid_sites = np.flatnonzero(is_valid.any(axis=1))
        for (km, minute), actual in cells.items():
            site_values = [
                np.interp(minute, minutes[is_valid[i]], matrix[i, is_valid[i]])
                for i in valid_sites
            ]
            expected = (
                pytest.approx(np.interp(km, distances[valid_sites], site_values))
                if site_values
                else None
            )
            assert actual[measure] == expected


def test_gaps_are_filled_per_series_and_measure(spark):
    rows = [
        (1, 0, None),
        (1, 10, 1.0),
        (1, 20, None),
        (1, 50, 5.0),
        (1, 60, None),
        (2, 0, None),
    ]
    series_df = spark.createDataFrame(
        [(key, at(minute), value) for key, minute, value in rows],
        "key int, time timestamp, a double",
    )
    filled = tuples(fill_gaps(series_df, ["key"], "time", ["a"]))
    assert [value for *_, value in filled] == [1, 1, 2, 5, 5, None]


def test_wind_direction_is_interpolated_along_shortest_arc(spark, tmp_path):
    directions_by_minute = {0: (350, 10), 15: (0, 90), 30: (360, 450), 45: (90, 270)}
    solar = [
        make_solar_row(km, minute, wind_direction=direction)
        for minute, directions in directions_by_minute.items()
        for km, direction in zip((0, 40), directions)
    ]
    rows = tuples(
        grids.resample_wind_direction(
            spark, write_tables(tmp_path, solar_history=solar)
        )
    )
    cells = {(km, time): wind for _, km, time, *wind in rows}
    assert cells[20, at(0)][0] == 0
    assert cells[10, at(15)][0] == pytest.approx(18.434949)
    assert cells[10, at(30)] == cells[10, at(15)]
    assert cells[20, at(45)] == [0, 0]


def test_blend_prefers_solar_values_and_falls_back_to_met(spark, tmp_path):
    solar = [
        make_solar_row(10, 0, air_temp=10, dni=100),
        make_solar_row(10, 60, air_temp=20, dni=200),
    ]
    met = [
        {**place(10), "period_end": at(t), "temperature": c}
        for t, c in ((0, 99), (30, 16))
    ]
    folder = write_tables(tmp_path, solar_history=solar, met_history=met)
    blended_df = current.blend_feeds(spark, folder)
    assert tuples(blended_df, "valid_time", "origin", "air_temp_c", "dni") == [
        (at(0), "both", 10, 100),
        (at(30), "met", 16, 150),
        (at(60), "solar", 20, 200),
    ]


@pytest.mark.parametrize("gaps", Gaps)
def test_long_history_does_not_increase_tile_size(spark, gaps):
    interpolate = resampling._interpolate_tile

    def interpolate_with_size_check(points, *args):
        if len(points) > 6:
            raise OverflowError(f"{len(points)} points in a tile")
        return interpolate(points, *args)

    # The last non-null value of b before the grid starts is 300 days old.
    old_points = [
        (km, -day * 1440, float(day), None if day < 300 else 0.0)
        for km in (0, 10)
        for day in range(1, 366)
    ]
    recent_points = [(km, 30, 1471.0, 432_030.0) for km in (0, 10)]
    with patch.object(resampling, "_interpolate_tile", interpolate_with_size_check):
        cells = resample_points(spark, old_points + recent_points, [5], gaps=gaps)
    assert cells[5, 0] == pytest.approx((1441, 432_000)) and len(cells) == 3
