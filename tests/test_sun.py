"""Tests for calculations that depend on sun position, validated against an independent almanac."""

from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from routecast.queries import grids, histories
from routecast.queries.grids_sql import WEATHER_GRID_WITHOUT_SUN
from routecast.queries.shared_sql import CELL_KEYS, GRID_SITES, VALID_TIME
from routecast.schemas import GRID_CELL_KEYS, IRRADIANCE_COLUMNS, SITE_CELL_KEYS
from tests import almanac
from tests.builders import make_solar_row, road, write_tables
from tests.compare import assert_same_rows, run_duckdb_query, frame


def test_computes_sun_position_for_every_history_cell(spark, folder):
    positions_pdf = frame(histories.sun_position(spark, folder))
    expected_cells = run_duckdb_query(
        folder, f"SELECT DISTINCT {CELL_KEYS} FROM solar_history"
    )
    assert_same_rows(positions_pdf[list(SITE_CELL_KEYS)], expected_cells)
    assert almanac.max_angular_error(positions_pdf, "period_end") < 0.02


def test_grid_sun_position_matches_almanac(spark, awkward):
    assert (
        almanac.max_angular_error(
            frame(grids.weather_grid(spark, awkward)), "valid_time"
        )
        < 0.02
    )


def test_feed_angle_check_covers_both_azimuth_sign_conventions(spark, folder):
    sql = f"""SELECT DISTINCT *, {VALID_TIME} AS valid_time FROM solar_history
        WHERE zenith BETWEEN 10 AND 85 AND NOT isnan(azimuth)"""
    solar_pdf = frame(run_duckdb_query(folder, sql))
    azimuth, elevation = almanac.compute_true_sun_position(
        solar_pdf.valid_time, solar_pdf.latitude, solar_pdf.longitude
    )
    expected_errors = {
        "elevation_gap_deg": (
            90 - solar_pdf.zenith - almanac.apply_refraction(elevation),
            0.02,
        ),
        "azimuth_gap_deg": ((solar_pdf.azimuth - azimuth + 180) % 360 - 180, 0.15),
        "mirrored_azimuth_gap_deg": (
            (-solar_pdf.azimuth - azimuth + 180) % 360 - 180,
            0.15,
        ),
    }
    actual_pdf = frame(histories.feed_sun_angle_check(spark, folder)).sort_values(
        "route_id"
    )
    assert (
        dict(zip(actual_pdf.route_id, actual_pdf.n_rows))
        == solar_pdf.route_id.value_counts().to_dict()
    )
    for name, (error, tolerance) in expected_errors.items():
        np.testing.assert_allclose(
            actual_pdf[name],
            error.abs().groupby(solar_pdf.route_id).mean(),
            0,
            tolerance,
        )


def test_flat_panel_irradiance_is_projected_dni_plus_dhi(spark, folder):
    grid_pdf = frame(run_duckdb_query(folder, WEATHER_GRID_WITHOUT_SUN))
    actual_pdf = frame(grids.flat_panel_irradiance(spark, folder))
    joined_pdf = grid_pdf.merge(actual_pdf, on=list(GRID_CELL_KEYS), validate="1:1")
    assert len(joined_pdf) == len(grid_pdf) == len(actual_pdf)
    _, elevation = almanac.compute_true_sun_position(
        joined_pdf.valid_time, joined_pdf.latitude, joined_pdf.longitude
    )
    projection_factor = np.maximum(
        0, np.sin(np.radians(almanac.apply_refraction(elevation)))
    )
    for name, band in (("ghi", ""), ("ghi_low", "10"), ("ghi_high", "90")):
        expected = (
            joined_pdf[f"dni{band}"] * projection_factor + joined_pdf[f"dhi{band}"]
        )
        assert (joined_pdf[name].isna() == expected.isna()).all()
        assert not (
            (joined_pdf[name] - expected).abs()
            > 4e-4 * joined_pdf[f"dni{band}"].abs() + 1e-3
        ).any()


def test_sunrise_and_sunset_match_minute_by_minute_scan(spark, tmp_path):
    locations = [
        (-12.4, 130.8, "Australia/Darwin", 11),
        (41.9, -87.6, "America/Chicago", 11),
        (1.9, -157.4, "Pacific/Kiritimati", 11),
        (20.0, 86.7, "UTC", 11),
        (75.5, 20.0, "Europe/Oslo", 11),
        (73.3, 20.0, "Europe/Oslo", 5),
        (-88.0, 0.0, "UTC", 11),
    ]
    routes, vertices = [], []
    for route_id, (latitude, longitude, time_zone, month) in enumerate(locations):
        race_start = datetime(2026, month, 1, 9)
        site = {"latitude": latitude, "longitude": longitude}
        routes.append(
            {"route_id": route_id, "time_zone": time_zone, "race_start": race_start}
        )
        vertices.append({**road(0, route_id=route_id)[0], **site})
    folder = write_tables(tmp_path, routes=routes, route_vertices=vertices)
    actual_pdf = frame(grids.sunrise_sunset(spark, folder))
    assert sorted(actual_pdf.day) == sorted(list(range(1, 8)) * len(locations))
    for row in actual_pdf.itertuples():
        latitude, longitude, time_zone, _ = locations[row.route_id]
        day_bounds = pd.date_range(row.local_date, periods=2, tz=time_zone)
        timestamps = pd.Series(pd.date_range(*day_bounds, freq="min"))
        is_above_horizon = (
            almanac.compute_true_sun_position(timestamps, latitude, longitude)[1]
            > almanac.HORIZON_ELEVATION_DEG
        )
        crossings = np.diff(is_above_horizon.astype(int), prepend=is_above_horizon[0])
        expected_times = (
            timestamps[crossings > 0].min(),
            timestamps[crossings < 0].max(),
        )
        for actual, expected in zip((row.sunrise, row.sunset), expected_times):
            assert pd.isna(actual) == pd.isna(expected), row
            assert pd.isna(actual) or abs(actual - expected) < pd.Timedelta(
                minutes=2
            ), row


def test_sun_is_on_horizon_at_every_sunrise_and_sunset(spark, folder):
    sites_pdf = frame(run_duckdb_query(folder, f"SELECT * FROM {GRID_SITES}"))
    joined_pdf = frame(grids.sunrise_sunset(spark, folder)).merge(
        sites_pdf, how="outer"
    )
    assert len(joined_pdf) == 7 * len(sites_pdf)
    for name in ("sunrise", "sunset"):
        _, elevation = almanac.compute_true_sun_position(
            joined_pdf[name], joined_pdf.latitude, joined_pdf.longitude
        )
        assert np.abs(elevation - almanac.HORIZON_ELEVATION_DEG).max() < 0.02


def test_zeroing_night_irradiance_preserves_other_columns(spark, folder):
    baseline_pdf = frame(run_duckdb_query(folder, WEATHER_GRID_WITHOUT_SUN))
    actual_pdf = frame(grids.grid_with_sunrise_rows(spark, folder))
    other_columns = [
        name for name in baseline_pdf.columns if name not in IRRADIANCE_COLUMNS
    ]
    assert_same_rows(actual_pdf[other_columns], baseline_pdf[other_columns])
    assert dict(actual_pdf[list(IRRADIANCE_COLUMNS)].count()) == dict(
        baseline_pdf[list(IRRADIANCE_COLUMNS)].count()
    )
    night_pdf = actual_pdf[actual_pdf.sun_elevation_deg < almanac.HORIZON_ELEVATION_DEG]
    assert len(night_pdf) and (night_pdf[list(IRRADIANCE_COLUMNS)].fillna(0) == 0).all(
        axis=None
    )


def test_irradiance_is_interpolated_from_zero_at_sunrise(spark, tmp_path):
    dni_by_hour = {16: 0.0, 18: 0.0, 23: 600.0, 24: 800.0}
    solar_rows = [
        make_solar_row(0, hour * 60, dni=dni) for hour, dni in dni_by_hour.items()
    ]
    folder = write_tables(tmp_path, solar_history=solar_rows)
    sunrise = frame(
        grids.sunrise_sunset(spark, folder).where("distance_km = 0")
    ).sunrise.min()
    grid_pdf = frame(
        grids.grid_with_sunrise_rows(spark, folder).where("distance_km = 0")
    )
    sample_times = pd.to_datetime(
        [sunrise, "2026-11-01 23:00Z", "2026-11-02 00:00Z"], utc=True
    )
    epoch_seconds = [ts.timestamp() for ts in grid_pdf.valid_time]
    expected = np.interp(
        epoch_seconds, [ts.timestamp() for ts in sample_times], [0, 600, 800]
    )
    np.testing.assert_allclose(grid_pdf.dni, expected, atol=1e-6)
    assert grid_pdf.dhi.isna().all()
