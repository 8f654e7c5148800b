"""Compare the solar and met feeds, and blend them into a single series and grid."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routecast.functions.numbers import zero_noise
from routecast.functions.wind import WIND_VECTOR, wrap_signed_angle, wind_vector
from routecast.operators.interpolation import fill_gaps
from routecast.operators.resampling import resample
from routecast.plans.grid import (
    RESAMPLED_MEASURES,
    to_weather_grid,
    finalize_measures,
    build_padded_sites,
    build_grid_sites,
)
from routecast.plans.units import AIR_MEASURES, with_grid_units
from routecast.schemas import (
    QUANTILE_COLUMNS,
    GRID_CELL_KEYS,
    MET_MEASURES,
    ROUTE_CELL_KEYS,
)
from routecast.settings import DEFAULT_SETTINGS, Gaps, Settings

# Measures present in both feeds, mapped from the solar column name to the met column name.
SOLAR_TO_MET_COLUMNS = {
    "air_temp": "temperature",
    "pressure_surface_level": "pressure_surface_level",
    "wind_speed": "wind_speed",
    "wind_direction": "wind_direction",
}

_SCALAR_MEASURES = ("dni", "dhi", *AIR_MEASURES)
_INTERPOLATED_MEASURES = (*_SCALAR_MEASURES, *WIND_VECTOR)
_MET_COLUMNS = [
    f"{met_name} AS met_{name}" for name, met_name in SOLAR_TO_MET_COLUMNS.items()
]


def blend_forecasts(
    solar: DataFrame,
    met: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    quantile_cols: Sequence[str] = (),
) -> DataFrame:
    """Merge the current forecasts of both feeds into one gap-free series per route distance.

    The solar value takes precedence where both feeds have one. Values missing from both are
    interpolated in time. ``quantile_cols`` are handled like the irradiance columns.
    """
    series_keys = ["route_id", "distance_km"]
    solar_rows = solar.select(
        *GRID_CELL_KEYS,
        "period_end",
        "dni",
        "dhi",
        *quantile_cols,
        *SOLAR_TO_MET_COLUMNS,
    )
    met_rows = met.select(
        *GRID_CELL_KEYS, F.struct("valid_time", *MET_MEASURES).alias("met")
    )

    # Within a series and valid_time, the met row sorts first, then the solar rows by period_end.
    # After forward-filling the met struct, the last row per valid_time has all the required values.
    time_window = Window.partitionBy(*series_keys).orderBy(
        "valid_time", F.asc_nulls_first("period_end")
    )
    running_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    origin = (
        F.when(F.col("period_end").isNull(), "met")
        .when(F.col("met").isNull(), "solar")
        .otherwise("both")
    )
    coalesced = {
        name: F.coalesce(name, f"met.{met_name}")
        for name, met_name in SOLAR_TO_MET_COLUMNS.items()
    }
    merged = (
        solar_rows.unionByName(met_rows, allowMissingColumns=True)
        .withColumn("met", F.last("met", ignorenulls=True).over(running_window))
        .withColumn("next_time", F.lead("valid_time").over(time_window))
        .filter("next_time IS DISTINCT FROM valid_time")
        .withColumn("met", F.expr("if(met.valid_time = valid_time, met, NULL)"))
        .withColumns({"origin": origin, **coalesced})
    )
    measures = (*_INTERPOLATED_MEASURES, *quantile_cols)
    filled = fill_gaps(
        with_grid_units(merged, settings), series_keys, "valid_time", measures
    )
    finalized = finalize_measures(filled, measures)
    return finalized.select(
        *GRID_CELL_KEYS, "origin", *_SCALAR_MEASURES, "wind_dir_deg", *quantile_cols
    )


def resample_blended_series(
    blended: DataFrame,
    routes: DataFrame,
    vertices: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Resample blended series onto the grid, up to the solar feed's forecast horizon."""
    cells = _resample_per_site(
        blended,
        build_grid_sites(routes, vertices, settings),
        _INTERPOLATED_MEASURES,
        settings,
    )
    return cells.select(*GRID_CELL_KEYS, *_SCALAR_MEASURES, "wind_dir_deg")


def build_blended_weather_grid(
    solar: DataFrame,
    met: DataFrame,
    routes: DataFrame,
    vertices: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build a grid with the rows and columns of ``weather_grid`` from both feeds' current forecasts."""
    blended = blend_forecasts(solar, met, settings, QUANTILE_COLUMNS)
    sites = build_padded_sites(routes, vertices, settings)
    return to_weather_grid(
        _resample_per_site(blended, sites, RESAMPLED_MEASURES, settings)
    )


def compute_feed_differences(solar: DataFrame, met: DataFrame) -> DataFrame:
    """Summarize current met minus solar values per route and measure, over cells present in both."""
    differences = {
        name: F.expr(f"met_{name} - {name}") for name in SOLAR_TO_MET_COLUMNS
    }
    differences["wind_direction"] = wrap_signed_angle(differences["wind_direction"])
    return (
        solar.join(
            met.selectExpr(*ROUTE_CELL_KEYS, *_MET_COLUMNS), list(ROUTE_CELL_KEYS)
        )
        .withColumns(differences)
        .unpivot("route_id", list(SOLAR_TO_MET_COLUMNS), "measure", "difference")
        .dropna(subset="difference")
        .groupBy("route_id", "measure")
        .agg(
            F.count("*").alias("n_pairs"),
            F.avg("difference").alias("mean_diff"),
            F.avg(F.abs("difference")).alias("mean_abs_diff"),
            F.max(F.abs("difference")).alias("max_abs_diff"),
        )
        .transform(zero_noise, ["mean_diff"])
    )


def _resample_per_site(
    blended: DataFrame, sites: DataFrame, measures: Sequence[str], settings: Settings
) -> DataFrame:
    """Resample with gaps interpolated per distance, since the feeds use different sites and times."""
    with_vectors = blended.withColumns(wind_vector("wind_dir_deg"))
    points = with_vectors.select(*GRID_CELL_KEYS, "origin", *measures)
    is_solar = F.col("origin") != "met"
    cells = resample(
        points,
        sites,
        ["route_id"],
        measures,
        settings.step,
        Gaps.PER_SITE,
        sets_horizon=is_solar,
    )
    return finalize_measures(cells, measures)
