"""The weather grid: the current forecast resampled onto each route's sites and time steps."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routecast.cluster import checkpoint, prepare_lookup_table
from routecast.functions.numbers import concat_matching_names, zero_noise
from routecast.functions.sun import with_sun_position
from routecast.functions.times import (
    as_utc,
    to_micros,
    micros_between,
    utc_offset_minutes,
    format_utc_timestamp,
)
from routecast.functions.wind import WIND_VECTOR, vector_bearing
from routecast.operators.resampling import deduplicate_points, resample
from routecast.operators.reshaping import lattice_shape
from routecast.plans.sites import grid_sites, pad_ends
from routecast.plans.timeline import (
    compute_forecast_horizons,
    with_race_clock,
    with_race_window,
)
from routecast.plans.units import AIR_MEASURES, with_grid_units
from routecast.schemas import (
    QUANTILE_COLUMNS,
    GRID_CELL_KEYS,
    ROUTES,
    WEATHER_GRID,
    require_columns,
)
from routecast.settings import DEFAULT_SETTINGS, Settings

GRID_SCALAR_MEASURES = ("dni", "dhi", *AIR_MEASURES, *QUANTILE_COLUMNS)
RESAMPLED_MEASURES = (*GRID_SCALAR_MEASURES, *WIND_VECTOR)
PUBLISHED_MEASURES = ("dni", "dhi", *AIR_MEASURES, "wind_dir_deg", *QUANTILE_COLUMNS)
CONTINUOUS_COLUMNS = (*PUBLISHED_MEASURES, "sun_azimuth_deg", "sun_elevation_deg")

# Placeholders: start date, UTC offset in hours, latest issue time of each feed and build time.
TITLE = (
    "Forecast starting at %s localised to UTC%s, "
    "solar forecast from %s, met forecast from %s, generate at %s"
)


def build_grid_sites(
    routes: DataFrame, vertices: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the grid sites with their route's race window, each sampled at its own distance."""
    route_columns = ("length_km", "time_zone", "race_start")
    require_columns(routes, "routes", ROUTES, route_columns)
    sites = with_race_window(grid_sites(routes, vertices, *route_columns), settings)
    return sites.withColumn("position_km", F.col("distance_km"))


def build_padded_sites(
    routes: DataFrame, vertices: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the output of ``build_grid_sites``, padded to each route's start and finish.

    An endpoint without a site gets a copy of the outermost site. Padding the sites rather than the
    finished grid avoids an extra pass over the grid.
    """
    return pad_ends(build_grid_sites(routes, vertices, settings)).drop(
        "copied_from_km", "length_km"
    )


def resample_current(
    current: DataFrame,
    sites: DataFrame,
    measures: Sequence[str] = RESAMPLED_MEASURES,
    settings: Settings = DEFAULT_SETTINGS,
    keys: Sequence[str] = ("route_id",),
    knots: DataFrame | None = None,
) -> DataFrame:
    """Resample the current solar forecast onto ``sites``, in the grid's units.

    Periods of different lengths can share a midpoint; deduplication keeps the one that ends last.
    """
    points = deduplicate_points(with_grid_units(current, settings), keys, "period_end")
    points = points.select(*keys, "distance_km", "valid_time", *measures)
    cells = resample(
        points, sites, keys, measures, settings.step, settings.gaps, knots=knots
    )
    return finalize_measures(cells, measures)


def finalize_measures(cells: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Zero out interpolation noise and convert the wind vector, if present, to ``wind_dir_deg``."""
    cells = zero_noise(cells, [name for name in measures if name not in WIND_VECTOR])
    if set(WIND_VECTOR) <= set(measures):
        return cells.withColumn("wind_dir_deg", vector_bearing(*WIND_VECTOR))
    return cells


def weather_grid(
    current: DataFrame,
    routes: DataFrame,
    vertices: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    knots: DataFrame | None = None,
) -> DataFrame:
    """Build each route's full grid with all measures, the sun position and the local race time."""
    sites = build_padded_sites(routes, vertices, settings)
    return to_weather_grid(
        resample_current(current, sites, settings=settings, knots=knots)
    )


def to_weather_grid(cells: DataFrame) -> DataFrame:
    """Add the sun position and race time to cells resampled onto ``build_padded_sites`` output."""
    return with_race_clock(with_sun_position(cells, "valid_time")).select(*WEATHER_GRID)


def compute_grid_shapes(
    grid: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each route's grid dimensions, whether it is rectangular and its ``n_missing``."""
    return lattice_shape(
        grid,
        ["route_id"],
        ["distance_km"],
        "valid_time",
        settings.step,
        n_missing=_count_missing_measures(),
    )


def compute_expected_shapes(
    current: DataFrame,
    routes: DataFrame,
    vertices: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute each route's expected grid dimensions without running the interpolation."""
    site_counts = (
        build_padded_sites(routes, vertices)
        .groupBy("route_id")
        .agg(F.count("*").alias("n_sites"))
    )
    horizons = compute_forecast_horizons(current, routes, settings).filter(
        "n_steps > 0"
    )
    return site_counts.join(
        horizons.selectExpr("route_id", "n_steps AS n_times"), "route_id"
    )


def count_extrapolated_cells(
    complete_times: DataFrame,
    routes: DataFrame,
    vertices: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count the extrapolated and empty grid cells per route and measure.

    A cell is interpolated if it lies between the outermost source distances and between the first
    and last complete time from ``coverage.find_complete_times``. Every other cell is extrapolated
    by repeating an edge value (``n_held``), unless the measure has no complete time at all, in
    which case there is no value to repeat and the cell is empty (``n_empty``).
    """
    distance_bounds = complete_times.select("route_id", "min_km", "max_km").distinct()
    site_counts = (
        build_padded_sites(routes, vertices, settings)
        .join(distance_bounds, "route_id")
        .groupBy("route_id", "start_time", "end_time")
        .agg(
            F.count("*").alias("n_sites"),
            F.expr("count_if(position_km BETWEEN min_km AND max_km) AS n_sites_inside"),
        )
    )

    def to_step_offset(timestamp: Column | str) -> Column:
        return micros_between("start_time", timestamp) / to_micros(settings.step)

    last_step = F.floor(to_step_offset(F.least("last_time", "end_time")))
    first_interpolated_step = F.greatest(
        F.ceil(to_step_offset("first_complete")), F.lit(0)
    )
    last_interpolated_step = F.least(
        F.floor(to_step_offset("last_complete")), last_step
    )
    n_interpolated_steps = F.when(
        F.col("n_complete") > 0, last_interpolated_step - first_interpolated_step + 1
    )
    return (
        complete_times.join(site_counts, "route_id")
        .withColumn("n_cells", F.col("n_sites") * (last_step + 1))
        .withColumn(
            "n_inside",
            F.col("n_sites_inside") * F.greatest(n_interpolated_steps, F.lit(0)),
        )
        .withColumn("n_empty", F.expr("if(n_complete = 0, n_cells, 0)"))
        .filter("n_cells > 0")
        .selectExpr(
            "route_id",
            "measure",
            "n_cells",
            "n_empty",
            "n_cells - n_empty - n_inside AS n_held",
            "(n_cells - n_empty - n_inside) / n_cells AS held_share",
        )
    )


def find_incomplete_rows(grid: DataFrame) -> DataFrame:
    """Return the grid rows that have null measures, with the names and count of those measures."""
    null_conditions = {name: f"{name} IS NULL" for name in PUBLISHED_MEASURES}
    return grid.filter(" OR ".join(null_conditions.values())).select(
        *GRID_CELL_KEYS,
        concat_matching_names(null_conditions).alias("missing_columns"),
        _count_missing_measures().alias("n_missing"),
    )


def with_route_missing_counts(incomplete_rows: DataFrame) -> DataFrame:
    """Add each route's total missing value count to the output of ``find_incomplete_rows``."""
    incomplete_rows = checkpoint(incomplete_rows)
    totals = incomplete_rows.groupBy("route_id").agg(
        F.sum("n_missing").alias("route_missing_cells")
    )
    return incomplete_rows.join(prepare_lookup_table(totals), "route_id")


def build_file_headers(
    shapes: DataFrame, issues: DataFrame, routes: DataFrame, build_time: datetime
) -> DataFrame:
    """Build the header (title and dimensions) of each route's weather file.

    Args:
        shapes: ``route_id``, ``n_sites`` and ``n_times`` of each grid.
        issues: the ``newest_issue`` on the route per ``route_id`` and ``feed``.
        routes: the route configuration.
        build_time: when the grids are built.
    """
    pivoted_issues = issues.groupBy("route_id").agg(
        F.expr("max(if(feed = 'solar', newest_issue, NULL)) AS solar_issue"),
        F.expr("max(if(feed = 'met', newest_issue, NULL)) AS met_issue"),
    )
    title = F.format_string(
        TITLE,
        F.expr("string(date(race_start))"),
        F.expr("concat(if(offset_minutes < 0, '', '+'), string(offset_minutes / 60))"),
        F.coalesce(format_utc_timestamp("solar_issue"), F.lit("none")),
        F.coalesce(format_utc_timestamp("met_issue"), F.lit("none")),
        format_utc_timestamp(F.lit(as_utc(build_time))),
    )
    return (
        shapes.join(with_race_window(routes), "route_id")
        .join(pivoted_issues, "route_id", "left")
        .withColumn(
            "offset_minutes", utc_offset_minutes("start_time", F.col("time_zone"))
        )
        .withColumn("title", title)
        .withColumnsRenamed({"n_times": "ni", "n_sites": "nj"})
        .select("route_id", "title", "ni", "nj", "solar_issue", "met_issue")
    )


def _count_missing_measures() -> Column:
    return F.expr(" + ".join(f"int({name} IS NULL)" for name in PUBLISHED_MEASURES))
