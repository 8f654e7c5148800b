"""Queries over the fetch log and the jobs that ingest it."""

from pyspark.sql import DataFrame, SparkSession

from routecast.cluster import prepare_lookup_table, new_scratch_path
from routecast.jobs.ingest import ingest_feed
from routecast.plans import fetching
from routecast.plans.quality import ISSUE_KEYS, count_sites_per_issue
from routecast.sources.feeds import MET, SOLAR, SOLAR_LIVE, Feed
from routecast.sources.inputs import Inputs

_RECORD = ("request_id", "record_no", "route_id")
_TIMES = ("prediction_date", "period_end")
_PLACE = ("latitude", "longitude", "location_name")


def request_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """List every request required for one fetch run."""
    inputs = Inputs(spark, folder)
    return fetching.build_request_manifest(inputs.routes, inputs.route_vertices)


def resolve_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each logged request to its first success within three attempts, or its last error."""
    response_columns = (
        "response_id",
        "route_id",
        "product",
        "attempt",
        "status",
        "error_text",
    )
    responses = Inputs(spark, folder).responses
    resolved = fetching.with_rate_limit_counts(
        fetching.settle_requests(responses), responses
    )
    return resolved.select(
        "request_id", "succeeded", *response_columns, "n_rate_limited"
    )


def retry_wait_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether the fetch job respected the retry delay in each rate-limited response."""
    return fetching.audit_retry_waits(Inputs(spark, folder).responses)


def unanswered_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each fetch run with the manifest and list the failed or unsent requests."""
    inputs = Inputs(spark, folder)
    manifest = fetching.build_request_manifest(inputs.routes, inputs.route_vertices)
    return fetching.find_unanswered_requests(inputs.responses, manifest)


def response_body_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Classify the body of every successful response and count its invalid records."""
    return fetching.audit_response_bodies(Inputs(spark, folder).responses)


def ingest_solar_feed(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Append the landed forecasts and live estimates to the solar history table."""
    history_df = _ingest_and_read(
        spark, folder, store or new_scratch_path(spark), SOLAR
    )
    return history_df.select(
        *_RECORD, "product", *_TIMES, "period", *_PLACE, *SOLAR.fields
    )


def ingest_solar_live(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Append only the live estimates and count the sites that returned data in each issue."""
    history_df = _ingest_and_read(
        spark, folder, store or new_scratch_path(spark), SOLAR_LIVE
    )
    return history_df.join(
        prepare_lookup_table(count_sites_per_issue(history_df)), list(ISSUE_KEYS)
    ).selectExpr(
        *_RECORD,
        *_TIMES,
        "period",
        *_PLACE,
        *SOLAR_LIVE.fields,
        "n_sites AS sites_answered"
    )


def ingest_met_feed(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Append every account's landed temperature, pressure and wind to the met history table."""
    history_df = _ingest_and_read(spark, folder, store or new_scratch_path(spark), MET)
    return history_df.select(*_RECORD, "account_no", *_TIMES, *_PLACE, *MET.fields)


def _ingest_and_read(
    spark: SparkSession, folder: str, store: str, feed: Feed
) -> DataFrame:
    return ingest_feed(Inputs(spark, folder), store, feed).history.read()
