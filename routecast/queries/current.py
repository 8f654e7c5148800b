"""Queries over the current forecast: the latest row per route distance and period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routecast.cluster import checkpoint, run_concurrently, new_scratch_path
from routecast.jobs.build import current_forecast
from routecast.operators.reshaping import densify, pivot_to_arrays
from routecast.plans import (
    blending,
    conditions,
    coverage,
    current,
    learning,
    sites,
    sketches,
)
from routecast.schemas import ROUTE_CELL_KEYS
from routecast.sources.feeds import MET, SOLAR, Feed
from routecast.sources.inputs import Inputs

_ORIGIN = ("prediction_date", "ingest_seq", "latitude", "longitude")


def placed(inputs: Inputs, feed: Feed = SOLAR) -> tuple[DataFrame, DataFrame]:
    """Return a feed's current forecast across all issues, and the route distances it covers."""
    placement = sites.SitePlacement(inputs.history(feed), inputs.route_vertices)
    return (
        current.get_latest_by_distance(placement.for_ranking(), feed),
        placement.distances(),
    )


def newest(inputs: Inputs, feed: Feed = SOLAR) -> DataFrame:
    """Return a feed's current forecast across all issues."""
    return current.get_current_forecast(
        inputs.history(feed), inputs.route_vertices, feed
    )


def get_current_forecasts(inputs: Inputs) -> list[DataFrame]:
    """Return the current solar and met forecasts, in that order."""
    return run_concurrently(
        inputs.spark, lambda: newest(inputs), lambda: newest(inputs, MET)
    )


def current_on_route(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Return the latest solar row for each route distance and period."""
    forecast = current_forecast(
        Inputs(spark, folder), store or new_scratch_path(spark), SOLAR
    )
    return forecast.select(*ROUTE_CELL_KEYS, "valid_time", *_ORIGIN, *SOLAR.measures)


def current_met_on_route(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Return the latest met row for each route distance and time, deduplicated across accounts."""
    forecast = current_forecast(
        Inputs(spark, folder), store or new_scratch_path(spark), MET
    )
    return forecast.select(*ROUTE_CELL_KEYS, *_ORIGIN, *MET.measures)


def restore_hidden_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill irradiance quantile bands from forecasts superseded by newer live estimates."""
    inputs = Inputs(spark, folder)
    placement = sites.SitePlacement(inputs.solar_history, inputs.route_vertices)
    return current.restore_bands(placement.for_ranking())


def pad_route_ends(spark: SparkSession, folder: str) -> DataFrame:
    """Extend each route's current forecast to its start and finish with the outermost series."""
    inputs = Inputs(spark, folder)
    padded = sites.pad_series(*placed(inputs), inputs.routes)
    return padded.select(
        *ROUTE_CELL_KEYS, "copied_from_km", "latitude", "longitude", *SOLAR.measures
    )


def pivot_dni_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot current direct irradiance into a time-by-distance matrix per route."""
    cells, distances = placed(Inputs(spark, folder))
    matrix = pivot_to_arrays(
        cells, distances, ["route_id"], "period_end", "distance_km", "dni"
    )
    return matrix.select(
        "route_id",
        "period_end",
        F.col("values").alias("dni_by_distance"),
        F.size("values").alias("n_distances"),
        "n_values",
    )


def unpivot_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the current met forecast to one row per cell and measure, with nulls for gaps."""
    cells = checkpoint(
        newest(Inputs(spark, folder), MET).select(*ROUTE_CELL_KEYS, *MET.measures)
    )
    return (
        densify(cells, ["route_id"], "distance_km", "period_end", MET.measures)
        .unpivot(
            [*ROUTE_CELL_KEYS, "has_row"],
            list(MET.measures),
            "measure",
            "measure_value",
        )
        .select(*ROUTE_CELL_KEYS, "measure", "measure_value", "has_row")
    )


def distance_extent(spark: SparkSession, folder: str) -> DataFrame:
    """Report the span of each route's solar sites and whether its grid includes both endpoints."""
    inputs = Inputs(spark, folder)
    distances = sites.SitePlacement(
        inputs.solar_history, inputs.route_vertices
    ).distances()
    return coverage.compute_distance_extent(
        distances, inputs.routes, inputs.route_vertices
    )


def complete_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Count the timestamps at which every site has a value, by route and measure."""
    count_cols = ("n_distances", "n_times", "n_complete")
    completeness = coverage.find_complete_times(*placed(Inputs(spark, folder)))
    return completeness.select(
        "route_id", "measure", *count_cols, "first_complete", "last_complete"
    )


def blocking_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Find sites whose missing values make a route's grid drop otherwise complete periods."""
    return coverage.find_blocking_sites(*placed(Inputs(spark, folder)))


def site_interpolation_error(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the error of interpolating each site's direct irradiance from its route neighbours."""
    return coverage.compute_interpolation_errors(newest(Inputs(spark, folder)))


def thin_fetch_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Select the solar sites to fetch: those that cannot be interpolated accurately."""
    return coverage.select_fetch_sites(*placed(Inputs(spark, folder)))


def blend_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the solar and met feeds into one gap-free series per route distance."""
    return blending.blend_forecasts(*get_current_forecasts(Inputs(spark, folder)))


def feed_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how the met feed differs from the solar feed."""
    return blending.compute_feed_differences(
        *get_current_forecasts(Inputs(spark, folder))
    )


def daily_insolation(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the forecast solar energy by route distance and local day."""
    inputs = Inputs(spark, folder)
    return conditions.compute_daily_insolation(newest(inputs), inputs.routes)


def hourly_site_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Downsample the current solar forecast to hourly resolution."""
    return conditions.aggregate_hourly_weather(newest(Inputs(spark, folder)))


def overcast_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected regions in distance and time where diffuse irradiance exceeds direct."""
    return conditions.find_overcast_regions(newest(Inputs(spark, folder)))


def approx_measure_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate percentiles of each weather measure by route."""
    return sketches.compute_measure_percentiles(newest(Inputs(spark, folder)))


def learned_weather_regimes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the daytime conditions of all routes into four weather regimes."""
    return learning.cluster_weather_regimes(newest(Inputs(spark, folder)))
