"""Queries that validate, profile and maintain the history tables."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routecast.cluster import run_concurrently, new_scratch_path
from routecast.functions.sun import with_sun_position
from routecast.functions.times import to_local_date
from routecast.jobs import maintenance
from routecast.jobs.ingest import import_archive, import_history, open_store
from routecast.plans import quality, sketches, units
from routecast.queries import SAMPLE_CLOCK, SAMPLE_CLOCK_AFTER_FETCHING
from routecast.schemas import HISTORY_KEYS, SITE_KEYS, SITE_CELL_KEYS
from routecast.settings import DEFAULT_SETTINGS
from routecast.sources.feeds import FEEDS, SOLAR, Feed
from routecast.sources.history import HistoryTable
from routecast.sources.inputs import Inputs


def scan_recent_history(
    spark: SparkSession,
    folder: str,
    clock: datetime = SAMPLE_CLOCK,
    store: str | None = None,
) -> DataFrame:
    """Write the solar history by issue time in its two schemas, then read the lookback window."""
    history = open_store(spark, store or new_scratch_path(spark), SOLAR).history
    if not history.exists:
        history.append_by_kind(Inputs(spark, folder).solar_history)
    return history.read_after(DEFAULT_SETTINGS.cutoff(clock)).select(
        *HISTORY_KEYS, *SOLAR.measures
    )


def unify_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Union both feeds with common column names, grid units and period-midpoint timestamps."""
    inputs = Inputs(spark, folder)
    return units.normalize_feeds(inputs.solar_history, inputs.met_history)


def sun_position(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the sun's azimuth and apparent elevation at every stored solar site and time."""
    cells = Inputs(spark, folder).solar_history.select(*SITE_CELL_KEYS).distinct()
    return with_sun_position(cells, "period_end")


def site_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the number of sites that returned data in each issue with the number configured."""
    inputs = Inputs(spark, folder)
    return quality.site_coverage(
        inputs.solar_history, inputs.met_history, inputs.routes
    )


def source_freshness(
    spark: SparkSession, folder: str, clock: datetime = SAMPLE_CLOCK
) -> DataFrame:
    """Return each route's latest usable issue per feed and flag feeds too stale for a build."""
    inputs = Inputs(spark, folder)
    issues = quality.get_latest_issues(
        inputs.solar_history, inputs.met_history, inputs.route_vertices
    )
    return quality.check_freshness(issues, inputs.routes, clock)


def check_rectangular(spark: SparkSession, folder: str) -> DataFrame:
    """Check that every stored issue has exactly one row for each combination of site and time."""
    inputs = Inputs(spark, folder)
    return quality.check_issue_shapes(inputs.solar_history, inputs.met_history)


def missing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count null and NaN values in both feeds, per route and measure."""
    inputs = Inputs(spark, folder)
    return units.apply_per_feed(
        inputs.solar_history, inputs.met_history, quality.missing_counts
    )


def series_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of missing periods in each site's time series, per solar issue."""
    return quality.find_series_gaps(Inputs(spark, folder).solar_history)


def feed_sun_angle_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compare feed and computed sun angles to detect the feed's sign convention and time shifts."""
    return quality.compute_sun_angle_errors(Inputs(spark, folder).solar_history)


def quarantine_impossible_values(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Quarantine and return the solar rows with physically impossible values."""
    store = store or new_scratch_path(spark)
    _, quarantine = maintenance.quarantine_impossible(Inputs(spark, folder), store)
    return quarantine.read().select(*HISTORY_KEYS, "faults")


def upsert_current_forecast(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Upsert landed solar responses into a table of the latest value per site and period."""
    table = maintenance.upsert_current(
        Inputs(spark, folder), store or new_scratch_path(spark)
    )
    return table.read().select(
        *SITE_CELL_KEYS, "prediction_date", *SOLAR.measures, "outcome"
    )


def compact_history(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Deduplicate the solar history and rewrite it into daily partitions."""
    history = open_store(spark, store or new_scratch_path(spark), SOLAR).history
    if not history.exists:
        history.adopt(Inputs(spark, folder).location(SOLAR.history))
    maintenance.compact_history(history)
    return history.read().select(
        *SITE_KEYS,
        "prediction_date",
        "period_end",
        to_local_date("prediction_date").alias("issue_day"),
        "ingest_seq",
        "period",
        "location_name",
        *SOLAR.fields,
        "n_merged",
    )


def expire_superseded_rows(
    spark: SparkSession,
    folder: str,
    clock: datetime = SAMPLE_CLOCK,
    store: str | None = None,
) -> DataFrame:
    """Expire old, superseded rows from copies of both histories and count deletions per issue."""
    inputs, store = Inputs(spark, folder), store or new_scratch_path(spark)

    def expire_and_union_snapshots(feed: Feed) -> DataFrame:
        history = import_history(inputs, store, feed)
        maintenance.expire_superseded(history, clock)
        before_df = inputs.history(feed).selectExpr(
            *quality.ISSUE_KEYS, "false AS is_after"
        )
        return before_df.union(
            history.read().selectExpr(*quality.ISSUE_KEYS, "true AS is_after")
        )

    solar, met = run_concurrently(
        spark, *(partial(expire_and_union_snapshots, feed) for feed in FEEDS)
    )
    return (
        units.union_feeds(solar, met)
        .groupBy("feed", *quality.ISSUE_KEYS)
        .agg(
            F.expr("count_if(is_after) AS n_kept"),
            F.expr("count_if(NOT is_after) - count_if(is_after) AS n_deleted"),
        )
    )


def maintain_histories(
    spark: SparkSession,
    folder: str,
    clock: datetime = SAMPLE_CLOCK_AFTER_FETCHING,
    store: str | None = None,
    passes: int = 2,
) -> DataFrame:
    """Ingest, compact and expire both histories repeatedly; passes after the first are no-ops."""
    inputs, store = Inputs(spark, folder), store or new_scratch_path(spark)
    for _ in range(passes):
        maintenance.maintain_histories(inputs, store, clock)
    history_df = _union_histories(
        *(open_store(spark, store, feed).history for feed in FEEDS)
    )
    n_merged_expr = "n_merged" if "n_merged" in history_df.columns else "1L AS n_merged"
    return history_df.selectExpr(
        "feed",
        *SITE_CELL_KEYS,
        "prediction_date",
        "period",
        *SOLAR.fields,
        n_merged_expr,
    )


def import_route_history(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Append the archived single-route histories of both feeds and return the imported rows."""
    inputs, store = Inputs(spark, folder), store or new_scratch_path(spark)
    histories = run_concurrently(
        spark, *(partial(import_archive, inputs, store, feed) for feed in FEEDS)
    )
    metadata_columns = (
        "feed",
        "row_id",
        "ingest_seq",
        "route_id",
        "prediction_date",
        "period_end",
        "period",
    )
    imported = _union_histories(*histories).filter("row_id IS NOT NULL")
    return imported.select(
        *metadata_columns, "latitude", "longitude", "location_name", *SOLAR.fields
    )


def approx_history_profile(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Estimate distinct sites and cells per issue day, and their growth, from stored sketches."""
    summaries = maintenance.summarise_histories(
        Inputs(spark, folder), store or new_scratch_path(spark)
    )
    return sketches.build_history_profile(summaries.read())


def _union_histories(solar: HistoryTable, met: HistoryTable) -> DataFrame:
    return units.union_feeds(
        solar.read(), met.read().withColumnRenamed("temperature", "air_temp")
    )
