"""Derive the current forecast: the latest row per route, distance and period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routecast.functions.numbers import nan_as_null
from routecast.operators.ordering import latest_per
from routecast.plans.sites import SERIES_HASH_COLUMN, SitePlacement
from routecast.plans.units import with_valid_time
from routecast.schemas import (
    QUANTILE_COLUMNS,
    ROUTE_CELL_KEYS,
    SITE_CELL_KEYS,
    require_columns,
)
from routecast.settings import DEFAULT_SETTINGS, Settings
from routecast.sources.feeds import SOLAR, Feed
from routecast.sources.history import get_recency_columns


def get_required_columns(history: DataFrame, feed: Feed) -> list[str]:
    """Return the history columns required to compute the current forecast."""
    period_cols = ["period"] if "period" in feed.schema else []
    return [
        *SITE_CELL_KEYS,
        *period_cols,
        *get_recency_columns(history),
        *feed.measures,
    ]


def get_latest_by_distance(
    snapped: DataFrame, feed: Feed, *extra_keys: str
) -> DataFrame:
    """Return the latest row per cell, adding ``valid_time``. The input must have ``distance_km``.

    The latest row is taken whole: its nulls are not filled from older issues. Sites that share a
    distance are deduplicated together. ``extra_keys`` define groups that are deduplicated separately.
    """
    required_cols = ["period_end", "prediction_date", *feed.measures]
    require_columns(snapped, feed.history, feed.schema, required_cols)
    recency_cols = get_recency_columns(snapped)
    partition_cols = (
        [SERIES_HASH_COLUMN] if SERIES_HASH_COLUMN in snapped.columns else []
    )
    latest = latest_per(
        snapped, [*partition_cols, *extra_keys, *ROUTE_CELL_KEYS], recency_cols
    )
    return with_valid_time(nan_as_null(latest, feed.measures), feed).select(
        *extra_keys,
        *ROUTE_CELL_KEYS,
        "valid_time",
        *recency_cols,
        "latitude",
        "longitude",
        *feed.measures,
    )


def get_current_forecast(
    history: DataFrame,
    vertices: DataFrame,
    feed: Feed = SOLAR,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Snap a history to its routes and keep the latest row per distance and period."""
    return get_latest_by_distance(
        SitePlacement(history, vertices, settings).for_ranking(), feed
    )


def restore_bands(snapped: DataFrame) -> DataFrame:
    """Return each cell's current irradiance with its latest complete set of quantile bands.

    Live estimates have no bands, so they would otherwise mask those of the forecast they override.
    """
    require_columns(
        snapped,
        SOLAR.history,
        SOLAR.schema,
        [*SITE_CELL_KEYS, "dni", "dhi", *QUANTILE_COLUMNS],
    )
    rank_sql = f"struct({', '.join(get_recency_columns(snapped))}) AS rank"
    has_bands = " AND ".join(f"{band} IS NOT NULL" for band in QUANTILE_COLUMNS)
    return (
        nan_as_null(snapped, ["dni", "dhi", *QUANTILE_COLUMNS])
        .groupBy(*ROUTE_CELL_KEYS)
        .agg(
            F.expr(f"max(struct({rank_sql}, dni, dhi)) AS newest"),
            F.expr(
                f"max(if({has_bands}, struct({rank_sql}, {', '.join(QUANTILE_COLUMNS)}), NULL)) AS banded"
            ),
        )
        .selectExpr(
            *ROUTE_CELL_KEYS,
            "newest.rank.prediction_date",
            "newest.dni",
            "newest.dhi",
            *(f"banded.{band}" for band in QUANTILE_COLUMNS),
            "banded.rank.prediction_date AS bands_issue",
            "coalesce(banded.rank <> newest.rank, false) AS is_restored",
        )
    )
