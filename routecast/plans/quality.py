"""Checks of the stored histories: coverage, freshness, shape, gaps and impossible values."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routecast.functions import times
from routecast.functions.numbers import concat_matching_names
from routecast.functions.sun import with_sun_position
from routecast.functions.wind import wrap_signed_angle
from routecast.operators.ordering import latest_per, deduplicate_by_key
from routecast.operators.reshaping import lattice_shape
from routecast.plans.sites import snap_to_route
from routecast.plans.units import select_from_feeds
from routecast.schemas import (
    IRRADIANCE_COLUMNS,
    ROUTES,
    SITE_KEYS,
    SITE_CELL_KEYS,
    require_columns,
)
from routecast.settings import DEFAULT_SETTINGS, Settings
from routecast.sources.feeds import FEEDS, SOLAR, Feed
from routecast.sources.history import get_ingest_order_columns

ISSUE_KEYS = ("route_id", "prediction_date")

# NaN sorts above every number, so it has to be kept out of the tests for "too high".
FAULT_CONDITIONS = {
    "negative_irradiance": f"least({', '.join(IRRADIANCE_COLUMNS)}) < 0",
    "crossed_band": "nanvl(dni10, NULL) > dni90 OR nanvl(dhi10, NULL) > dhi90",
    "bad_pressure": "pressure_surface_level <= 0",
    "negative_wind": "wind_speed < 0",
    "bad_direction": "nanvl(wind_direction, NULL) NOT BETWEEN 0 AND 360",
}

# Azimuth means little with the sun overhead, and refraction blurs its elevation near the horizon.
COMPARABLE_ZENITH_DEG = (10, 85)


def count_sites_per_issue(
    history: DataFrame, keys: Sequence[str] = ISSUE_KEYS
) -> DataFrame:
    """How many distinct places (``n_sites``) each route's issue has rows for."""
    return history.groupBy(*keys).agg(
        F.count_distinct("latitude", "longitude").alias("n_sites")
    )


def site_coverage(solar: DataFrame, met: DataFrame, routes: DataFrame) -> DataFrame:
    """The sites of every issue against the number that its route is set up for."""
    require_columns(routes, "routes", ROUTES, ["route_id", "solar_sites", "met_sites"])
    keys = ["feed", *ISSUE_KEYS]
    return (
        count_sites_per_issue(
            select_from_feeds(solar, met, *SITE_KEYS, "prediction_date"), keys
        )
        .join(routes, "route_id", "left")
        .withColumn(
            "expected_sites", F.expr("if(feed = 'solar', solar_sites, met_sites)")
        )
        .selectExpr(
            *keys, "n_sites", "expected_sites", "n_sites / expected_sites AS coverage"
        )
    )


def get_latest_issues(
    solar: DataFrame,
    met: DataFrame,
    vertices: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Per route and feed, the ``newest_issue`` that has a row on the route."""
    per_site = (
        select_from_feeds(solar, met, *SITE_KEYS, "prediction_date")
        .groupBy("feed", *SITE_KEYS)
        .agg(F.max("prediction_date").alias("newest_issue"))
    )
    return (
        snap_to_route(per_site, vertices, settings)
        .filter("vertex_id IS NOT NULL")
        .groupBy("route_id", "feed")
        .agg(F.max("newest_issue").alias("newest_issue"))
    )


def check_freshness(
    issues: DataFrame,
    routes: DataFrame,
    clock: datetime,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """The age of each route's ``newest_issues``, and whether they are too old for a build."""
    require_columns(routes, "routes", ROUTES, ["route_id"])
    feeds = F.explode(F.lit([feed.name for feed in FEEDS])).alias("feed")
    return (
        routes.select("route_id", feeds)
        .join(issues, ["route_id", "feed"], "left")
        .withColumn(
            "age", times.micros_between("newest_issue", F.lit(times.as_utc(clock)))
        )
        .selectExpr(
            "* EXCEPT (age)",
            f"floor(age / {times.to_micros(times.MINUTE)}) AS age_minutes",
            f"coalesce(age >= {times.to_micros(settings.lookback)}, true) AS is_stale",
        )
    )


def check_issue_shapes(solar: DataFrame, met: DataFrame) -> DataFrame:
    """Whether each stored issue has every one of its sites at every one of its times just once."""
    cells = select_from_feeds(solar, met, *SITE_CELL_KEYS, "prediction_date")
    finest_period = times.DEFAULT_PERIOD_MINUTES * times.MINUTE
    place = ["latitude", "longitude"]
    return lattice_shape(
        cells, ["feed", *ISSUE_KEYS], place, "period_end", finest_period
    )


def missing_counts(history: DataFrame, feed: Feed) -> DataFrame:
    """Per route and stored measure, how many values are null and how many NaN."""
    require_columns(history, feed.history, feed.schema, ["route_id", *feed.fields])
    counts = ", ".join(
        f"struct('{name}' AS measure, count(*) AS n_rows, count_if({name} IS NULL) AS n_null,"
        f" count_if(isnan({name})) AS n_nan)"
        for name in feed.fields
    )
    return (
        history.groupBy("route_id")
        .agg(F.expr(f"array({counts}) AS counts"))
        .selectExpr("route_id", "inline(counts)")
        .selectExpr("*", "(n_null + n_nan) / n_rows AS missing_share")
    )


def find_series_gaps(solar: DataFrame) -> DataFrame:
    """The runs of absent periods inside each site's series in each issue."""
    series = [*SITE_KEYS, "prediction_date"]
    require_columns(
        solar, SOLAR.history, SOLAR.schema, [*series, "period_end", "period"]
    )
    in_series = Window.partitionBy(*series).orderBy("period_end")
    return (
        latest_per(solar, [*series, "period_end"], get_ingest_order_columns(solar))
        .withColumn("gap_after", F.lag("period_end").over(in_series))
        .withColumn("gap", times.micros_between("gap_after", "period_end"))
        .withColumn("length", times.period_micros("period"))
        .filter("gap > length")
        .selectExpr(
            *series,
            "gap_after",
            "period_end AS gap_before",
            "(gap - 1) DIV nullif(length, 0) AS n_absent_periods",
        )
    )


def split_valid_invalid_rows(
    solar: DataFrame, has_copies: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Split the distinct rows into plausible ones, and impossible ones with their ``faults``.

    Rows that are known to have no copies need no shuffle.
    """
    require_columns(solar, SOLAR.history, SOLAR.schema, SOLAR.measures)
    has_fault = F.expr(" OR ".join(FAULT_CONDITIONS.values())).eqNullSafe(True)
    sides = solar.filter(~has_fault), solar.filter(has_fault)
    if has_copies:
        sides = (
            deduplicate_by_key(rows, get_ingest_order_columns(solar)) for rows in sides
        )
    plausible, impossible = sides
    return plausible, impossible.withColumn(
        "faults", concat_matching_names(FAULT_CONDITIONS)
    )


def compute_sun_angle_errors(solar: DataFrame) -> DataFrame:
    """Per route, how far the feed's own sun angles are from computed ones.

    The azimuth is compared with both signs. A large gap either way points to shifted time stamps.
    """
    needed = [*SITE_CELL_KEYS, "period", "azimuth", "zenith"]
    require_columns(solar, SOLAR.history, SOLAR.schema, needed)
    gaps = {
        "elevation_gap_deg": F.expr("90 - zenith - sun_elevation_deg"),
        "azimuth_gap_deg": wrap_signed_angle(F.expr("azimuth - sun_azimuth_deg")),
        "mirrored_azimuth_gap_deg": wrap_signed_angle(
            F.expr("-azimuth - sun_azimuth_deg")
        ),
    }
    return (
        solar.filter(F.col("zenith").between(*COMPARABLE_ZENITH_DEG))
        .dropna(subset="azimuth")
        .select(*get_ingest_order_columns(solar), *needed)
        .distinct()
        .withColumn("valid_time", times.period_midpoint("period_end", "period"))
        .transform(with_sun_position, "valid_time")
        .groupBy("route_id")
        .agg(
            F.count("*").alias("n_rows"),
            *(F.avg(F.abs(gap)).alias(name) for name, gap in gaps.items()),
        )
    )
