"""Compute sunrise and sunset along the routes, and build a daylight-aware weather grid."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routecast.cluster import checkpoint
from routecast.functions.sun import HORIZON_DEG, with_horizon_crossings
from routecast.functions.times import DAY, to_local_date
from routecast.plans.current import get_latest_by_distance
from routecast.plans.grid import weather_grid
from routecast.plans.sites import SitePlacement, grid_sites
from routecast.schemas import IRRADIANCE_COLUMNS, ROUTES, require_columns
from routecast.settings import DEFAULT_SETTINGS, Settings
from routecast.sources.feeds import SOLAR

# Local time in a time zone can differ from a site's solar time by more than a day.
_MARGIN_DAYS = 2


def compute_sunrise_sunset(
    routes: DataFrame, vertices: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the first sunrise and last sunset per grid site and local date of the race."""
    n_days = math.ceil(settings.span / DAY)
    crossings = _find_horizon_crossings(grid_sites(routes, vertices), routes, n_days)
    keys = ["route_id", "distance_km", "race_start"]
    local_date = to_local_date("crossing", F.col("time_zone")).alias("local_date")
    date_spine = crossings.selectExpr(*keys, "solar_date AS local_date")
    return (
        crossings.select(*keys, local_date, "is_sunrise", "crossing")
        .unionByName(date_spine, allowMissingColumns=True)
        .withColumn("day", F.expr("datediff(local_date, date(race_start)) + 1"))
        .filter(f"day BETWEEN 1 AND {n_days}")
        .groupBy("route_id", "distance_km", "day", "local_date")
        .agg(
            F.expr("min(if(is_sunrise, crossing, NULL)) AS sunrise"),
            F.expr("max(if(is_sunrise, NULL, crossing)) AS sunset"),
        )
    )


def build_daylight_aware_grid(
    solar: DataFrame,
    routes: DataFrame,
    vertices: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the weather grid from solar issues, with zero irradiance between sunset and sunrise.

    Plain interpolation between the last zero and the first positive value yields irradiance up to
    an hour before sunrise. To avoid this, each source site first gets a zero-irradiance knot at
    every sunrise and sunset. Any irradiance left in a night-time cell, from a neighbouring site or
    constant extrapolation, is then zeroed. Rows, other measures and nulls match the plain grid.
    """
    placement = SitePlacement(solar, vertices, settings)
    current = get_latest_by_distance(placement.for_ranking(), SOLAR)
    source_sites = (
        placement.placed_sites.groupBy("route_id", "distance_km")
        .agg(F.min(F.struct("latitude", "longitude")).alias("place"))
        .select("route_id", "distance_km", "place.*")
    )
    zero_irradiance = (f"0D AS {name}" for name in IRRADIANCE_COLUMNS)
    knots = (
        _find_horizon_crossings(
            source_sites, routes, math.ceil(settings.span / DAY) + 1
        )
        .filter("crossing IS NOT NULL")
        .selectExpr(
            "route_id", "distance_km", "crossing AS valid_time", *zero_irradiance
        )
    )
    is_night = f"sun_elevation_deg < {HORIZON_DEG}D"
    return weather_grid(current, routes, vertices, settings, knots).withColumns(
        {
            name: F.expr(f"if({is_night} AND {name} IS NOT NULL, 0D, {name})")
            for name in IRRADIANCE_COLUMNS
        }
    )


def _find_horizon_crossings(
    sites: DataFrame, routes: DataFrame, n_days: int
) -> DataFrame:
    """Find each site's sunrises and sunsets for the race's first ``n_days``, plus a margin on each side."""
    calendar_cols = ["route_id", "time_zone", "race_start"]
    require_columns(routes, "routes", ROUTES, calendar_cols)
    day_offsets = f"sequence({-_MARGIN_DAYS}, {n_days - 1 + _MARGIN_DAYS})"
    site_dates = (
        sites.join(routes.select(*calendar_cols), "route_id")
        .selectExpr("*", f"explode({day_offsets}) AS days_in")
        .selectExpr(
            "* EXCEPT (days_in)", "date_add(date(race_start), days_in) AS solar_date"
        )
    )
    return checkpoint(with_horizon_crossings(site_dates, "solar_date"))
