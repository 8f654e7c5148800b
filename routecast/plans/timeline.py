"""Time steps, local race time and forecast horizon for each route's race week."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routecast.functions import times
from routecast.schemas import ROUTES, require_columns
from routecast.settings import DEFAULT_SETTINGS, Settings


def with_race_window(
    routes: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``start_time``, the route's local race start converted to an instant, and ``end_time``."""
    require_columns(routes, "routes", ROUTES, ["route_id", "time_zone", "race_start"])
    start = times.local_to_instant(F.col("race_start"), F.col("time_zone"))
    end = times.add_micros(start, times.to_micros(settings.span))
    return routes.withColumns({"start_time": start, "end_time": end})


def with_race_clock(rows: DataFrame) -> DataFrame:
    """Add the 1-based local race ``day`` and ``time_hhmm`` (e.g. 0915) for each ``valid_time``.

    This runs for every grid cell, so it uses minute arithmetic instead of calendar functions.
    """
    local_minute = "floor(unix_seconds(from_utc_timestamp(valid_time, time_zone)) / 60)"
    return (
        rows.selectExpr(
            "*", f"{local_minute} - 1440L * unix_date(date(race_start)) AS _minute"
        )
        .selectExpr("*", "pmod(_minute, 1440) AS _of_day")
        .selectExpr(
            *rows.columns,
            "int(floor(_minute / 1440)) + 1 AS day",
            "lpad(string(_of_day DIV 60 * 100 + mod(_of_day, 60)), 4, '0') AS time_hhmm",
        )
    )


def build_time_axis(
    routes: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per route and race week time step, evenly spaced across DST transitions."""
    elapsed_micros = F.expr(f"step_no * {times.to_micros(settings.step)}L")
    return (
        with_race_window(routes, settings)
        .selectExpr(
            "*", f"explode(sequence(0, {settings.span // settings.step})) AS step_no"
        )
        .withColumn("valid_time", times.add_micros("start_time", elapsed_micros))
        .transform(with_race_clock)
        .select(
            "route_id",
            "step_no",
            "valid_time",
            times.to_local_time("valid_time", F.col("time_zone")).alias("local_time"),
            times.utc_offset_minutes("valid_time", F.col("time_zone")).alias(
                "utc_offset_minutes"
            ),
            "day",
            "time_hhmm",
        )
    )


def compute_forecast_horizons(
    current: DataFrame, routes: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the race week steps covered by forecasts, so that no grid extends past its data."""
    return (
        current.groupBy("route_id")
        .agg(F.max("valid_time").alias("last_valid_time"))
        .join(with_race_window(routes, settings), "route_id")
        .withColumn("end_time", F.least("last_valid_time", "end_time"))
        .withColumn("reach", times.micros_between("start_time", "end_time"))
        .selectExpr(
            "route_id",
            "start_time",
            "last_valid_time",
            "end_time",
            f"if(reach < 0, 0, reach DIV {times.to_micros(settings.step)} + 1) AS n_steps",
        )
    )
