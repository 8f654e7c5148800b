"""Race conditions derived from the forecast: solar energy, wind components and overcast regions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routecast.cluster import broadcast_if_small, checkpoint, checkpoint_all
from routecast.functions import times
from routecast.functions.geometry import CoordinateColumns, initial_bearing_deg
from routecast.functions.numbers import zero_noise
from routecast.functions.sun import with_sun_position
from routecast.functions.wind import WIND_VECTOR, vector_bearing, wind_vector
from routecast.operators.components import with_component
from routecast.operators.joins import splittable_join
from routecast.operators.ordering import rank_axis_values
from routecast.plans.grid import build_padded_sites, resample_current
from routecast.schemas import (
    GRID_CELL_KEYS,
    IRRADIANCE_COLUMNS,
    ROUTE_CELL_KEYS,
    ROUTES,
    SCALAR_MEASURES,
    require_columns,
)
from routecast.settings import DEFAULT_SETTINGS, Settings


def compute_daily_insolation(current: DataFrame, routes: DataFrame) -> DataFrame:
    """Compute insolation and peak direct irradiance per distance and local date."""
    require_columns(routes, "routes", ROUTES, ["route_id", "time_zone"])
    period_hours = (
        times.micros_between("valid_time", "period_end")
        * 2
        / times.to_micros(times.HOUR)
    )
    return (
        splittable_join(current, routes.select("route_id", "time_zone"), ["route_id"])
        .withColumn("local_date", times.to_local_date("valid_time", F.col("time_zone")))
        .withColumn("hours", period_hours)
        .groupBy("route_id", "distance_km", "local_date")
        .agg(
            F.expr("sum(dni * hours) AS direct_wh_m2"),
            F.expr("sum(dhi * hours) AS diffuse_wh_m2"),
            F.expr("sum(if(dni IS NULL, 0D, hours)) AS covered_hours"),
            F.max("dni").alias("peak_dni"),
            F.expr(
                "min(if(dni IS NULL, NULL, struct(-dni, valid_time))).valid_time AS peak_time"
            ),
        )
    )


def aggregate_hourly_weather(current: DataFrame) -> DataFrame:
    """Compute hourly means per distance, using the circular mean for wind direction."""
    keys = ["route_id", "distance_km", "hour_start"]
    return (
        current.withColumn("hour_start", times.floor_time("valid_time", times.HOUR))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_rows"),
            *(F.avg(name).alias(name) for name in SCALAR_MEASURES),
            *(
                F.sum(component).alias(name)
                for name, component in wind_vector("wind_direction").items()
            ),
        )
        .transform(zero_noise, SCALAR_MEASURES)
        .withColumn("wind_direction", vector_bearing(*WIND_VECTOR))
        .drop(*WIND_VECTOR)
    )


def compute_wind_components(
    current: DataFrame,
    routes: DataFrame,
    vertices: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Resolve the grid's wind into headwind and crosswind, relative to the heading to the next site.

    Crosswind is positive when it blows from the right.
    """
    distance_window = Window.partitionBy("route_id").orderBy("distance_km")
    heading = initial_bearing_deg(
        CoordinateColumns(), CoordinateColumns("ahead.latitude", "ahead.longitude")
    )
    sites = (
        build_padded_sites(routes, vertices, settings)
        .withColumn(
            "ahead", F.lead(F.struct("latitude", "longitude")).over(distance_window)
        )
        .filter("ahead IS NOT NULL")
        .withColumn("heading_deg", heading)
        .drop("ahead")
    )
    return (
        resample_current(current, sites, ["wind_speed_ms", *WIND_VECTOR], settings)
        .selectExpr(
            *GRID_CELL_KEYS,
            "heading_deg",
            "wind_speed_ms * cos(radians(wind_dir_deg - heading_deg)) AS headwind_ms",
            "wind_speed_ms * sin(radians(wind_dir_deg - heading_deg)) AS crosswind_ms",
        )
        .transform(zero_noise, ["headwind_ms", "crosswind_ms"])
    )


def compute_flat_panel_irradiance(
    current: DataFrame,
    routes: DataFrame,
    vertices: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute global horizontal irradiance per grid cell, with low and high cases from the quantiles."""
    return (
        resample_current(
            current,
            build_padded_sites(routes, vertices, settings),
            IRRADIANCE_COLUMNS,
            settings,
        )
        .transform(with_sun_position, "valid_time")
        .withColumn(
            "incidence", F.expr("greatest(0D, sin(radians(sun_elevation_deg)))")
        )
        .selectExpr(
            *GRID_CELL_KEYS,
            "dni * incidence + dhi AS ghi",
            "dni10 * incidence + dhi10 AS ghi_low",
            "dni90 * incidence + dhi90 AS ghi_high",
        )
    )


def find_overcast_regions(current: DataFrame) -> DataFrame:
    """Find connected regions in distance and time where diffuse irradiance exceeds direct irradiance.

    Regions are the connected components of a graph. Each run of consecutive overcast periods at one
    distance is a node, and runs that overlap in time at adjacent distances share an edge.
    """
    cells = checkpoint(current.select(*ROUTE_CELL_KEYS, "dni", "dhi"))
    overcast = cells.filter("dhi > 0 AND dhi > dni")
    axes = ("distance_km", "period_end")
    axis_ranks = checkpoint_all(
        *(rank_axis_values(cells, ["route_id"], axis) for axis in axes)
    )
    for axis, ranks in zip(axes, axis_ranks):
        overcast = overcast.join(broadcast_if_small(ranks), ["route_id", axis])
    overcast = overcast.selectExpr(
        *cells.columns, "distance_km_rank AS place", "period_end_rank AS moment"
    )

    # Node IDs are packed so that runs sort by start time, then by distance.
    time_window = Window.partitionBy("route_id", "place").orderBy("moment")
    runs = checkpoint(
        overcast.withColumn("before", F.lag("moment").over(time_window))
        .withColumn(
            "began",
            F.expr("max(if(before = moment - 1, NULL, moment))").over(time_window),
        )
        .withColumn("node", F.expr("shiftleft(bigint(began), 32) + place"))
    )
    distance_window = Window.partitionBy("route_id", "moment").orderBy("place")
    edges = (
        runs.withColumn(
            "beside", F.lag(F.struct("place", "node")).over(distance_window)
        )
        .filter("beside.place = place - 1")
        .selectExpr("route_id", "node", "beside.node AS other")
    )
    return (
        with_component(runs, edges, "route_id")
        .groupBy("route_id", "component")
        .agg(
            F.min("period_end").alias("first_period_end"),
            F.min_by("distance_km", "node").alias("origin_km"),
            F.max("period_end").alias("last_period_end"),
            F.min("distance_km").alias("min_km"),
            F.max("distance_km").alias("max_km"),
            F.count("*").alias("n_cells"),
            F.avg("dni").alias("mean_dni"),
        )
        .drop("component")
    )
