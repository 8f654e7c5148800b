"""Queries over historical grid build runs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from routecast.cluster import run_concurrently, new_scratch_path
from routecast.jobs.backfill import backfill_runs
from routecast.plans import runs
from routecast.plans.units import union_feeds
from routecast.schemas import BUILD_RUNS
from routecast.sources.feeds import FEEDS, Feed
from routecast.sources.inputs import Inputs


def replay_run_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the data from both feeds that was available to each historical run."""
    inputs = Inputs(spark, folder)
    runs_df = runs.deduplicate_runs(inputs.build_runs)

    def summarize_feed(feed: Feed) -> DataFrame:
        return runs.summarize_run_inputs(runs_df, inputs.history(feed), feed)

    solar_df, met_df = run_concurrently(
        spark, *(partial(summarize_feed, feed) for feed in FEEDS)
    )
    return union_feeds(solar_df, met_df).selectExpr("run_id", "* EXCEPT (run_id)")


def backfill_run_grids(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Rebuild and store each historical run's grid from the issues available at its as-of time."""
    return backfill_runs(Inputs(spark, folder), store or new_scratch_path(spark)).read()


def grid_changes_between_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much each route's grid changed between consecutive runs."""
    inputs = Inputs(spark, folder)
    runs_df = runs.deduplicate_runs(inputs.build_runs)
    return runs.compute_grid_changes(
        runs_df, inputs.solar_history, inputs.routes, inputs.route_vertices
    )


def snapshot_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's weather file paths and flag the latest run per route and month."""
    catalog_df = runs.build_snapshot_catalog(
        runs.deduplicate_runs(Inputs(spark, folder).build_runs)
    )
    return catalog_df.select(*BUILD_RUNS, "snapshot_path", "latest_path", "is_latest")
