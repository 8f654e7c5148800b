"""Tests for weather file publishing, pre-publish validation and the end-to-end forecast cycle."""

import pytest
from routecast.jobs.cycle import run_cycle
from routecast.plans.sites import snap_to_route
from routecast.queries import grids, grids_sql
from routecast.queries.fetching_sql import INGEST_MET_FEED, INGEST_SOLAR_FEED
from routecast.sources.table import Table
from tests.builders import at
from tests.compare import assert_same_rows, run_duckdb_query, tuples

SUN_ANGLE_COLUMNS = ("sun_azimuth_deg", "sun_elevation_deg")


def test_published_files_match_ordered_grid(spark, folder):
    expected = run_duckdb_query(
        folder, grids_sql.file_lines_sql(grids_sql.WEATHER_GRID_WITHOUT_SUN)
    )
    assert_same_rows(
        grids.publish_weather_files(spark, folder).drop(*SUN_ANGLE_COLUMNS), expected
    )


def test_published_blended_files_match_blended_grid(spark, folder):
    expected = run_duckdb_query(
        folder, grids_sql.file_lines_sql(grids_sql.FULL_BLENDED_GRID_WITHOUT_SUN)
    )
    assert_same_rows(
        grids.publish_blended_weather_files(spark, folder).drop(*SUN_ANGLE_COLUMNS),
        expected,
    )
