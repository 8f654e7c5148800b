"""Queries that build, profile and publish the distance-by-time grids."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routecast.cluster import checkpoint, run_concurrently, new_scratch_path
from routecast.functions.numbers import zero_noise
from routecast.functions.wind import WIND_VECTOR
from routecast.jobs import build
from routecast.jobs.cycle import run_cycle
from routecast.plans import blending, conditions, coverage, daylight, grid, timeline
from routecast.plans.current import get_current_forecast, get_latest_by_distance
from routecast.plans.quality import get_latest_issues
from routecast.plans.sites import SitePlacement
from routecast.queries import SAMPLE_CLOCK, SAMPLE_CLOCK_AFTER_FETCHING
from routecast.queries.current import newest, get_current_forecasts
from routecast.schemas import GRID_CELL_KEYS
from routecast.settings import DEFAULT_SETTINGS, Gaps
from routecast.sources.feeds import MET, SOLAR
from routecast.sources.inputs import Inputs
from routecast.sources.weather_files import read_weather_files


def weather_grid(
    spark: SparkSession,
    folder: str,
    clock: datetime = SAMPLE_CLOCK,
    store: str | None = None,
) -> DataFrame:
    """Build and validate every route's weather grid from the last two hours of solar issues."""
    return build.build_grids(
        Inputs(spark, folder), store or new_scratch_path(spark), clock
    ).rows


def publish_weather_files(
    spark: SparkSession,
    folder: str,
    clock: datetime = SAMPLE_CLOCK,
    store: str | None = None,
) -> DataFrame:
    """Build the grids, publish them as text files and read the latest files back."""
    inputs = Inputs(spark, folder)
    store = store or new_scratch_path(spark)
    build.publish_grids(inputs, store, clock)
    return read_weather_files(inputs.routes, build.published_folder(store), clock)


def publish_blended_weather_files(
    spark: SparkSession,
    folder: str,
    clock: datetime = SAMPLE_CLOCK,
    store: str | None = None,
) -> DataFrame:
    """Publish weather files blended from both feeds and read the latest files back."""
    inputs = Inputs(spark, folder)
    store = store or new_scratch_path(spark)
    build.publish_blended_grids(inputs, store, clock)
    return read_weather_files(inputs.routes, build.published_folder(store), clock)


def forecast_cycle(
    spark: SparkSession,
    folder: str,
    clock: datetime = SAMPLE_CLOCK_AFTER_FETCHING,
    store: str | None = None,
) -> DataFrame:
    """Ingest both feeds into the existing history tables, then rebuild and publish the grids."""
    return run_cycle(
        Inputs(spark, folder), store or new_scratch_path(spark), clock
    ).rows


def grid_header(
    spark: SparkSession, folder: str, clock: datetime = SAMPLE_CLOCK
) -> DataFrame:
    """Return the title and dimensions for each route's weather file header."""
    inputs = Inputs(spark, folder)
    routes = inputs.routes
    vertices = inputs.route_vertices
    solar, met = (
        inputs.recent(feed, DEFAULT_SETTINGS.cutoff(clock)) for feed in (SOLAR, MET)
    )
    shapes, issues = run_concurrently(
        spark,
        lambda: grid.compute_expected_shapes(
            get_current_forecast(solar, vertices), routes, vertices
        ),
        lambda: get_latest_issues(solar, met, vertices),
    )
    return grid.build_file_headers(shapes, issues, routes, clock)


def grid_shape_report(
    spark: SparkSession, folder: str, clock: datetime = SAMPLE_CLOCK
) -> DataFrame:
    """Report each route's grid dimensions, missing data counts and whether it is rectangular."""
    return grid.compute_grid_shapes(
        grid.weather_grid(*_load_grid_inputs(spark, folder, clock))
    )


def grid_held_values(
    spark: SparkSession, folder: str, clock: datetime = SAMPLE_CLOCK
) -> DataFrame:
    """Count the grid cells outside forecast coverage, which repeat the nearest edge value."""
    inputs = Inputs(spark, folder)
    placement = SitePlacement(
        inputs.recent(SOLAR, DEFAULT_SETTINGS.cutoff(clock)), inputs.route_vertices
    )
    current = get_latest_by_distance(placement.for_ranking(), SOLAR)
    complete_times = checkpoint(
        coverage.find_complete_times(current, placement.distances())
    )
    return grid.count_extrapolated_cells(
        complete_times, inputs.routes, inputs.route_vertices
    )


def grid_missing_rows(
    spark: SparkSession, folder: str, clock: datetime = SAMPLE_CLOCK
) -> DataFrame:
    """List the grid rows that would be published with missing values, and the affected columns."""
    grid_df = grid.weather_grid(*_load_grid_inputs(spark, folder, clock))
    return grid.with_route_missing_counts(grid.find_incomplete_rows(grid_df))


def grid_with_sunrise_rows(
    spark: SparkSession, folder: str, clock: datetime = SAMPLE_CLOCK
) -> DataFrame:
    """Insert sunrise and sunset rows before building the grid, so irradiance is zero at night."""
    inputs = Inputs(spark, folder)
    recent_solar = inputs.recent(SOLAR, DEFAULT_SETTINGS.cutoff(clock))
    return daylight.build_daylight_aware_grid(
        recent_solar, inputs.routes, inputs.route_vertices
    )


def route_headwind(
    spark: SparkSession, folder: str, clock: datetime = SAMPLE_CLOCK
) -> DataFrame:
    """Resolve the grid's wind into headwind and crosswind relative to the direction of travel."""
    return conditions.compute_wind_components(*_load_grid_inputs(spark, folder, clock))


def flat_panel_irradiance(
    spark: SparkSession, folder: str, clock: datetime = SAMPLE_CLOCK
) -> DataFrame:
    """Compute irradiance on a horizontal panel in each grid cell, with low and high estimates."""
    return conditions.compute_flat_panel_irradiance(
        *_load_grid_inputs(spark, folder, clock)
    )


def local_time_axis(spark: SparkSession, folder: str) -> DataFrame:
    """Generate 15-minute steps over each route's race week, with the local day and time."""
    return timeline.build_time_axis(Inputs(spark, folder).routes)


def forecast_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how much of each race week the stored solar forecasts cover."""
    inputs = Inputs(spark, folder)
    return timeline.compute_forecast_horizons(newest(inputs), inputs.routes)


def sunrise_sunset(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sunrise and sunset at every grid site on each race day."""
    inputs = Inputs(spark, folder)
    return daylight.compute_sunrise_sunset(inputs.routes, inputs.route_vertices)


def resample_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Resample the latest solar values bilinearly, using only timestamps present at every site."""
    return _resample_solar(spark, folder, grid.GRID_SCALAR_MEASURES).select(
        *GRID_CELL_KEYS, *grid.GRID_SCALAR_MEASURES
    )


def resample_per_site_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Resample with gaps interpolated per site, so a failed site does not affect the others."""
    return _resample_solar(
        spark, folder, grid.GRID_SCALAR_MEASURES, Gaps.PER_SITE
    ).select(*GRID_CELL_KEYS, *grid.GRID_SCALAR_MEASURES)


def resample_wind_direction(spark: SparkSession, folder: str) -> DataFrame:
    """Resample wind direction as a vector, so the midpoint of 350 and 10 degrees is north."""
    vector_length = F.hypot(*WIND_VECTOR).alias("vector_length")
    cells = _resample_solar(spark, folder, WIND_VECTOR).select(
        *GRID_CELL_KEYS, "wind_dir_deg", vector_length
    )
    return zero_noise(cells, ["vector_length"])


def blended_weather_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Build the grid from both feeds to include the met temperature, pressure and wind."""
    inputs = Inputs(spark, folder)
    blended = blending.blend_forecasts(*get_current_forecasts(inputs))
    return blending.resample_blended_series(
        blended, inputs.routes, inputs.route_vertices
    )


def _load_grid_inputs(
    spark: SparkSession, folder: str, clock: datetime
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the current forecast within the lookback window, the routes and their vertices."""
    inputs = Inputs(spark, folder)
    current = get_current_forecast(
        inputs.recent(SOLAR, DEFAULT_SETTINGS.cutoff(clock)), inputs.route_vertices
    )
    return current, inputs.routes, inputs.route_vertices


def _resample_solar(
    spark: SparkSession,
    folder: str,
    measures: tuple[str, ...],
    gaps: Gaps = Gaps.DISCARD,
) -> DataFrame:
    inputs = Inputs(spark, folder)
    sites = grid.build_grid_sites(inputs.routes, inputs.route_vertices)
    settings = replace(DEFAULT_SETTINGS, gaps=gaps)
    return grid.resample_current(newest(inputs), sites, measures, settings)
