"""Normalize the feeds' column names, units and timestamps to the grid's conventions."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routecast.functions.numbers import nan_as_null
from routecast.functions.times import period_midpoint
from routecast.functions.wind import wrap_compass_angle, wind_at_height, wind_vector
from routecast.schemas import HISTORY_KEYS, IRRADIANCE_COLUMNS, require_columns
from routecast.settings import DEFAULT_SETTINGS, Settings
from routecast.sources.feeds import MET, SOLAR, Feed

PASCALS_PER_HECTOPASCAL = 100

AIR_MEASURES = ("air_temp_c", "air_pressure_pa", "wind_speed_ms")


def with_valid_time(df: DataFrame, feed: Feed) -> DataFrame:
    """Add ``valid_time``: the midpoint for solar period means, ``period_end`` for met values."""
    if "period" not in feed.schema:
        return df.withColumn("valid_time", F.col("period_end"))
    require_columns(df, feed.history, feed.schema, ["period"])
    return df.withColumn("valid_time", period_midpoint("period_end", "period"))


def with_grid_units(df: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Add temperature, pressure in pascals, wind at the grid's height and its unit vector."""
    wind_speed = wind_at_height(
        F.col("wind_speed"), settings.wind_height_m, settings.roughness_m
    )
    return df.withColumns(
        {
            "air_temp_c": F.col(
                "air_temp" if "air_temp" in df.columns else "temperature"
            ),
            "air_pressure_pa": F.col("pressure_surface_level")
            * PASCALS_PER_HECTOPASCAL,
            "wind_speed_ms": wind_speed,
            "wind_dir_deg": wrap_compass_angle("wind_direction"),
            **wind_vector("wind_direction"),
        }
    )


def union_feeds(solar: DataFrame, met: DataFrame) -> DataFrame:
    """Union the solar and met rows by name, with a leading ``feed`` column."""
    tagged_solar = solar.selectExpr(f"'{SOLAR.name}' AS feed", "*")
    return tagged_solar.unionByName(
        met.withColumn("feed", F.lit(MET.name)), allowMissingColumns=True
    )


def apply_per_feed(
    solar: DataFrame, met: DataFrame, transform: Callable[[DataFrame, Feed], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to both histories and union the results with a ``feed`` column."""
    return union_feeds(transform(solar, SOLAR), transform(met, MET))


def select_from_feeds(solar: DataFrame, met: DataFrame, *columns: str) -> DataFrame:
    """Select the given key columns from both histories and union them with a ``feed`` column."""

    def select_columns(history: DataFrame, feed: Feed) -> DataFrame:
        require_columns(history, feed.history, feed.schema, columns)
        return history.select(*columns)

    return apply_per_feed(solar, met, select_columns)


def normalize_feeds(
    solar: DataFrame, met: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Union both histories, using the grid's column names and units and adding ``valid_time``."""

    def normalize(history: DataFrame, feed: Feed) -> DataFrame:
        require_columns(
            history, feed.history, feed.schema, [*HISTORY_KEYS, *feed.measures]
        )
        return with_grid_units(
            with_valid_time(nan_as_null(history, feed.measures), feed), settings
        )

    return apply_per_feed(solar, met, normalize).select(
        "feed",
        "ingest_seq",
        "route_id",
        "prediction_date",
        "valid_time",
        "latitude",
        "longitude",
        *IRRADIANCE_COLUMNS,
        *AIR_MEASURES,
        "wind_dir_deg",
    )
