"""Point-in-time reconstruction of past build runs: their inputs, grids and output paths."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routecast.cluster import broadcast_if_small, checkpoint, run_concurrently
from routecast.functions.numbers import zero_noise
from routecast.functions.times import DAY, add_micros, floor_time, to_micros
from routecast.operators.intervals import interval_join
from routecast.operators.joins import repeat_for
from routecast.operators.ordering import repartition_if_small, latest_per, with_previous
from routecast.plans.current import get_latest_by_distance
from routecast.plans.grid import (
    RESAMPLED_MEASURES,
    GRID_SCALAR_MEASURES,
    build_padded_sites,
    resample_current,
)
from routecast.plans.sites import SitePlacement
from routecast.schemas import (
    BUILD_RUNS,
    GRID_CELL_KEYS,
    SITE_KEYS,
    SITE_CELL_KEYS,
    WEATHER_GRID,
    require_columns,
)
from routecast.settings import DEFAULT_SETTINGS, Settings
from routecast.sources.feeds import SOLAR, Feed
from routecast.sources.history import get_ingest_order_columns
from routecast.sources.weather_files import latest_path, snapshot_path

# A view is the set of a route's issues visible to a run. Results are computed once per view and
# shared by all runs with that view.
VIEW_KEYS = ["route_id", "oldest_issue", "newest_issue"]

RUN_GRID_KEY_SCHEMA = {"run_id": "bigint"}
RUN_GRID_KEY_SCHEMA |= {
    name: WEATHER_GRID[name]
    for name in (*GRID_CELL_KEYS, *GRID_SCALAR_MEASURES, "wind_dir_deg")
}

_VIEW_STRUCT = "struct(oldest_issue, newest_issue) AS view"
_ISSUE_KEYS = ["route_id", "prediction_date"]

# Broadcast threshold. Each run or issue joins to thousands of rows, so a broadcast of up to this
# size is worthwhile to avoid shuffling them.
_WORTH_BYTES = 32 * 2**20


class RunViews(NamedTuple):
    """The issues that were visible to past runs.

    Attributes:
        runs: ``run_id`` and view keys of each run with at least one visible issue.
        issues: one row per view and ``prediction_date`` in that view.
    """

    runs: DataFrame
    issues: DataFrame


def deduplicate_runs(runs: DataFrame) -> DataFrame:
    """Drop duplicate run records caused by repeated triggers."""
    require_columns(runs, "build_runs", BUILD_RUNS)
    return runs.select(*BUILD_RUNS).distinct()


def resolve_run_views(
    runs: DataFrame, history: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> RunViews:
    """Match deduplicated runs to the issues in their lookback window, which ends at ``as_of``."""
    issues = checkpoint(history.select(*_ISSUE_KEYS).distinct())

    def join_issues_in_range(intervals: DataFrame, *bounds: str) -> DataFrame:
        keys = ["route_id"]
        bucket_width = settings.lookback
        return interval_join(
            intervals, issues, keys, bounds, "prediction_date", bucket_width
        )

    lookback_windows = runs.withColumn(
        "opens", add_micros("as_of", 1 - to_micros(settings.lookback))
    )
    view_per_run = checkpoint(
        join_issues_in_range(lookback_windows, "opens", "as_of")
        .groupBy("run_id", "route_id")
        .agg(
            F.min("prediction_date").alias("oldest_issue"),
            F.max("prediction_date").alias("newest_issue"),
        )
    )
    view_issues = join_issues_in_range(
        view_per_run.select(*VIEW_KEYS).distinct(), "oldest_issue", "newest_issue"
    )
    return RunViews(view_per_run, checkpoint(view_issues))


def summarize_run_inputs(
    runs: DataFrame,
    history: DataFrame,
    feed: Feed,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count the issues, sites and rows of one feed that were visible to each deduplicated run."""
    require_columns(
        history, feed.history, feed.schema, [*SITE_CELL_KEYS, "prediction_date"]
    )
    series_stats = checkpoint(
        history.select(
            *SITE_CELL_KEYS, "prediction_date", *get_ingest_order_columns(history)
        )
        .distinct()
        .groupBy(*SITE_KEYS, "prediction_date")
        .agg(F.count("*").alias("n_rows"), F.max("period_end").alias("period_end"))
    )
    views = resolve_run_views(runs, series_stats, settings)
    view_totals = (
        series_stats.join(views.issues, _ISSUE_KEYS)
        .groupBy(*VIEW_KEYS)
        .agg(
            F.count_distinct("prediction_date").alias("n_issues"),
            F.count_distinct("latitude", "longitude").alias("n_sites"),
            F.sum("n_rows").alias("n_rows"),
            F.max("period_end").alias("last_period_end"),
        )
    )
    count_columns = ["n_issues", "n_sites", "n_rows"]
    return (
        runs.join(
            views.runs.join(view_totals, VIEW_KEYS), ["run_id", "route_id"], "left"
        )
        .fillna(0, count_columns)
        .select("run_id", "route_id", *count_columns, "newest_issue", "last_period_end")
    )


def build_view_grids(
    runs: DataFrame,
    solar: DataFrame,
    routes: DataFrame,
    vertices: DataFrame,
    measures: tuple[str, ...] = RESAMPLED_MEASURES,
    settings: Settings = DEFAULT_SETTINGS,
) -> tuple[RunViews, DataFrame]:
    """Return the runs' views and their grids, built in one pass by adding the view to the key."""
    require_columns(solar, SOLAR.history, SOLAR.schema, _ISSUE_KEYS)
    issues = checkpoint(solar.groupBy(*_ISSUE_KEYS).agg(F.count("*").alias("n_rows")))
    views, on_route_rows = run_concurrently(
        solar.sparkSession,
        lambda: resolve_run_views(runs, issues, settings),
        lambda: SitePlacement(solar, vertices, settings).on_route(),
    )
    visible_rows = on_route_rows.join(
        broadcast_if_small(views.issues, _WORTH_BYTES), _ISSUE_KEYS
    )
    visible_rows = repartition_if_small(
        visible_rows, "route_id", issues.join(views.issues, _ISSUE_KEYS)
    )
    current = get_latest_by_distance(
        visible_rows, SOLAR, "oldest_issue", "newest_issue"
    )
    sites = (
        build_padded_sites(routes, vertices, settings)
        .select("route_id", "distance_km", "position_km", "start_time", "end_time")
        .transform(repeat_for, views.runs.select(*VIEW_KEYS), ["route_id"])
    )
    return views, resample_current(current, sites, measures, settings, VIEW_KEYS)


def run_grids(
    runs: DataFrame,
    solar: DataFrame,
    routes: DataFrame,
    vertices: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Reconstruct the grid measures that each deduplicated run would have built at ``as_of``."""
    views, cells = build_view_grids(runs, solar, routes, vertices, settings=settings)
    run_cells = cells.join(broadcast_if_small(views.runs, _WORTH_BYTES), VIEW_KEYS)
    return run_cells.select(*RUN_GRID_KEY_SCHEMA)


def compute_grid_changes(
    runs: DataFrame,
    solar: DataFrame,
    routes: DataFrame,
    vertices: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare each deduplicated run's grid with that of the previous run on the same route."""
    views, cells = build_view_grids(
        runs, solar, routes, vertices, ("dni", "air_temp_c"), settings
    )
    view_diffs = checkpoint(_compare_with_previous_views(cells))
    view_totals = view_diffs.groupBy("route_id", "view").agg(
        F.sum("n_common").alias("n_cells"),
        F.bool_or("has_dni").alias("has_dni"),
        F.bool_or("has_temp").alias("has_temp"),
    )
    runs_with_totals = checkpoint(
        runs.join(views.runs.selectExpr("run_id", _VIEW_STRUCT), "run_id", "left")
        .join(view_totals, ["route_id", "view"], "left")
        .fillna(0, ["n_cells"])
    )
    order_columns = ["as_of", "run_id"]
    lag_columns = ["run_id", "view", "n_cells"]
    run_pairs = (
        with_previous(
            runs_with_totals,
            ["route_id"],
            order_columns,
            floor_time("as_of", DAY),
            lag_columns,
        )
        .filter("previous IS NOT NULL")
        .withColumn("old_view", F.col("previous.view"))
    )

    # A run with the same view as the previous run produces an identical grid.
    unchanged_metrics = {
        "n_common": F.col("n_cells"),
        "mean_abs_dni_change": F.when(F.col("has_dni"), 0.0),
        "max_abs_dni_change": F.when(F.col("has_dni"), 0.0),
        "mean_abs_temp_change": F.when(F.col("has_temp"), 0.0),
    }
    is_unchanged = F.col("view") == F.col("old_view")
    metrics = {
        name: F.when(is_unchanged, value).otherwise(F.col(name))
        for name, value in unchanged_metrics.items()
    }
    return (
        run_pairs.join(
            view_diffs.drop("has_dni", "has_temp"),
            ["route_id", "view", "old_view"],
            "left",
        )
        .withColumns(metrics)
        .fillna(0, ["n_common"])
        .selectExpr(
            "run_id",
            "route_id",
            "previous.run_id AS previous_run_id",
            "n_cells - n_common AS n_added",
            "previous.n_cells - n_common AS n_removed",
            *metrics,
        )
    )


def build_snapshot_catalog(runs: DataFrame) -> DataFrame:
    """Add each deduplicated run's file paths and flag the latest run per route and month."""
    runs_with_paths = runs.withColumns(
        {"snapshot_path": snapshot_path("as_of"), "latest_path": latest_path("as_of")}
    )
    latest_runs = latest_per(
        runs_with_paths, ["route_id", "latest_path"], ["as_of", "run_id"]
    )
    flagged = runs_with_paths.join(
        latest_runs.selectExpr("run_id", "true AS is_latest"), "run_id", "left"
    )
    return flagged.fillna(False, ["is_latest"])


def _compare_with_previous_views(cells: DataFrame) -> DataFrame:
    """Diff each cell against the last earlier view containing it, aggregated per pair of views.

    Views sort in the same order as their runs, so one window over each cell's few versions avoids
    a self-join of the full grids. Cells not in any earlier view are grouped under a null
    ``old_view``.
    """
    view_order_window = Window.partitionBy(*GRID_CELL_KEYS).orderBy(
        "oldest_issue", "newest_issue"
    )
    change_metrics = {
        "mean_abs_dni_change": F.expr("avg(abs(dni - old.dni))"),
        "max_abs_dni_change": F.expr("max(abs(dni - old.dni))"),
        "mean_abs_temp_change": F.expr("avg(abs(air_temp_c - old.air_temp_c))"),
    }
    return (
        cells.selectExpr("*", _VIEW_STRUCT)
        .withColumn(
            "old", F.lag(F.struct("view", "dni", "air_temp_c")).over(view_order_window)
        )
        .groupBy("route_id", "view", F.col("old.view").alias("old_view"))
        .agg(
            F.count("*").alias("n_common"),
            (F.count("dni") > 0).alias("has_dni"),
            (F.count("air_temp_c") > 0).alias("has_temp"),
            *(metric.alias(name) for name, metric in change_metrics.items()),
        )
        .transform(zero_noise, change_metrics)
    )
