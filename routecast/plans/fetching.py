"""Analyze the fetch log: expected requests, request outcomes and response bodies."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routecast.functions.times import (
    MINUTE,
    add_micros,
    floor_time,
    to_micros,
    parse_iso_instant,
)
from routecast.operators.intervals import merge_intervals
from routecast.operators.joins import repeat_for
from routecast.operators.ordering import latest_per, deduplicate_by_key
from routecast.plans.sites import sample_sites, with_site_names
from routecast.schemas import RESPONSES, ROUTES, require_columns
from routecast.sources.feeds import Feed, explode_records, parse_response_body

MAX_ATTEMPTS = 3
STATUS_OK = 200
STATUS_RATE_LIMITED = 429

# Hours requested per solar product: the horizon for forecasts, the lookback for live estimates.
SOLAR_SPAN_HOURS = {"forecast": 336, "live": 168}

HEALTH_WINDOW = timedelta(minutes=5)
EPISODE_GAP = timedelta(minutes=2)

# A rate-limited response gives the wait in its error text. The retry is due after that plus the margin.
RETRY_WAIT_PATTERN = r"(?<![\d.])(\d{1,6}(?:\.\d+)?) seconds?"
RETRY_MARGIN = timedelta(seconds=1)

IS_SUCCESSFUL_ATTEMPT = f"status <=> {STATUS_OK} AND attempt <= {MAX_ATTEMPTS}"

_HEALTH_KEYS = ("window_start", "product", "account_no")
_HEALTH_COUNTS = {
    "n_attempts": "true",
    "n_ok": f"status = {STATUS_OK}",
    "n_rate_limited": f"status = {STATUS_RATE_LIMITED}",
    "n_timeouts": "status IS NULL",
    "n_other": f"status NOT IN ({STATUS_OK}, {STATUS_RATE_LIMITED})",
}
_FETCH_JOB_KEYS = ("route_id", "product", "account_no")
FETCH_RUN_KEYS = ("route_id", "product", "batch_at")


def build_request_manifest(routes: DataFrame, vertices: DataFrame) -> DataFrame:
    """List the requests of one fetch: one per solar site and product, and per met site and account."""
    require_columns(routes, "routes", ROUTES, ["met_accounts"])
    span_entries = ", ".join(
        f"'{product}', {hours}" for product, hours in SOLAR_SPAN_HOURS.items()
    )
    solar = sample_sites(routes, vertices, "solar_sites").selectExpr(
        "*", f"explode(map({span_entries})) AS (product, span_hours)", "1 AS account_no"
    )
    met = sample_sites(
        routes.filter("met_accounts > 0"), vertices, "met_sites"
    ).selectExpr(
        "*", "'met' AS product", "explode(sequence(1, met_accounts)) AS account_no"
    )
    return with_site_names(solar.unionByName(met, allowMissingColumns=True)).select(
        *_FETCH_JOB_KEYS,
        "site_index",
        "location_name",
        "latitude",
        "longitude",
        "span_hours",
    )


def settle_requests(responses: DataFrame) -> DataFrame:
    """Return each request's first success within the allowed attempts, or else its last error.

    The selected response keeps all its columns, with ``succeeded`` added.
    """
    required_cols = ["request_id", "response_id", "attempt", "status"]
    require_columns(responses, "responses", RESPONSES, required_cols)
    allowed_attempts = responses.filter(F.col("attempt") <= MAX_ATTEMPTS)
    flagged = allowed_attempts.withColumn(
        "succeeded", F.col("status").eqNullSafe(STATUS_OK)
    )
    # Bitwise NOT reverses the sort order, so the first success and the last error rank highest.
    sort_keys = [
        F.expr(f"if(succeeded, ~{name}, {name})") for name in ("attempt", "response_id")
    ]
    return latest_per(flagged, ["request_id"], ["succeeded", *sort_keys])


def with_rate_limit_counts(outcomes: DataFrame, responses: DataFrame) -> DataFrame:
    """Add ``n_rate_limited``, the number of each request's allowed attempts that were rate limited."""
    rate_limit_counts = (
        responses.filter(
            f"status = {STATUS_RATE_LIMITED} AND attempt <= {MAX_ATTEMPTS}"
        )
        .groupBy("request_id")
        .agg(F.count_distinct("response_id").alias("n_rate_limited"))
    )
    return outcomes.join(rate_limit_counts, "request_id", "left").fillna(
        0, ["n_rate_limited"]
    )


def audit_retry_waits(responses: DataFrame) -> DataFrame:
    """Report the requested wait and the retry outcome for each rate-limited response.

    ``outcome`` is ``out_of_attempts``, ``not_retried``, ``unknown_wait`` if the error text gives no
    wait, ``too_early`` if the next attempt ended before ``retry_due_at``, and otherwise ``waited``.
    """
    columns = ["response_id", "request_id", *_FETCH_JOB_KEYS, "attempt", "received_at"]
    require_columns(
        responses, "responses", RESPONSES, [*columns, "status", "error_text"]
    )
    wait_seconds = (
        F.regexp_extract("error_text", RETRY_WAIT_PATTERN, 1)
        .try_cast("double")
        .alias("wait_seconds")
    )
    rate_limited = responses.filter(F.col("status") == STATUS_RATE_LIMITED).select(
        *columns, wait_seconds
    )
    retries = responses.groupBy(
        "request_id", (F.col("attempt") - 1).alias("attempt")
    ).agg(F.min("received_at").alias("retry_ended_at"))
    wait_micros = F.round(F.col("wait_seconds") * to_micros(timedelta(seconds=1))).cast(
        "bigint"
    )
    delay_micros = wait_micros + to_micros(RETRY_MARGIN)
    outcome = (
        F.when(F.col("attempt") >= MAX_ATTEMPTS, "out_of_attempts")
        .when(F.col("retry_ended_at").isNull(), "not_retried")
        .when(F.col("wait_seconds").isNull(), "unknown_wait")
        .when(F.col("retry_ended_at") < F.col("retry_due_at"), "too_early")
        .otherwise("waited")
    )
    return (
        rate_limited.distinct()
        .join(retries, ["request_id", "attempt"], "left")
        .withColumn("retry_due_at", add_micros("received_at", delay_micros))
        .withColumn("outcome", outcome)
        .select(*columns, "wait_seconds", "retry_due_at", "retry_ended_at", "outcome")
    )


def with_issue_time(responses: DataFrame) -> DataFrame:
    """Add ``prediction_date``, the timestamp of the response's fetch run truncated to the minute."""
    require_columns(responses, "responses", RESPONSES, ["batch_at"])
    return responses.withColumn("prediction_date", floor_time("batch_at", MINUTE))


def parse_response_records(responses: DataFrame, feed: Feed) -> DataFrame:
    """Parse the response bodies into one row per record, each with its issue time."""
    require_columns(responses, "responses", RESPONSES, ["body"])
    return explode_records(with_issue_time(responses), feed)


def find_unanswered_requests(responses: DataFrame, manifest: DataFrame) -> DataFrame:
    """Find each fetch run's expected requests that either failed or were never sent."""
    run_keys = list(FETCH_RUN_KEYS)
    request_keys = ["account_no", "latitude", "longitude"]
    outcome_cols = ["response_id", "status", "attempt"]
    require_columns(
        responses, "responses", RESPONSES, [*run_keys, *request_keys, *outcome_cols]
    )
    logged = responses.groupBy(*run_keys, *request_keys).agg(
        F.count_distinct("response_id").alias("n_attempts"),
        F.expr(f"bool_or({IS_SUCCESSFUL_ATTEMPT}) AS is_answered"),
    )
    expected = manifest.select("route_id", "product", *request_keys).distinct()
    return (
        repeat_for(expected, responses.select(*run_keys), ["route_id", "product"])
        .join(logged, [*run_keys, *request_keys], "left")
        .filter("is_answered IS NOT TRUE")
        .selectExpr(
            *run_keys,
            *request_keys,
            "coalesce(n_attempts, 0) AS n_attempts",
            "if(is_answered IS NULL, 'never_sent', 'failed') AS reason",
        )
    )


def audit_response_bodies(responses: DataFrame) -> DataFrame:
    """Validate the body of each successful response and summarize its record timestamps."""
    id_cols = ["response_id", "route_id", "product"]
    require_columns(responses, "responses", RESPONSES, [*id_cols, "status", "body"])
    successes = responses.filter(f"status = {STATUS_OK}").select(*id_cols, "body")
    return (
        parse_response_body(
            deduplicate_by_key(successes, ["response_id"]), "period_end: string"
        )
        .withColumn("records", F.expr("coalesce(records, array())"))
        .withColumn(
            "times",
            F.array_compact(F.transform("records.period_end", parse_iso_instant)),
        )
        .selectExpr(
            *id_cols,
            "verdict",
            "bigint(size(records)) AS n_records",
            "bigint(size(records) - size(times)) AS n_bad_time",
            "bigint(size(array_distinct(times))) AS n_times",
            "array_min(times) AS first_period_end",
            "array_max(times) AS last_period_end",
        )
    )


def request_states(responses: DataFrame) -> DataFrame:
    """Map each response to a partial request state, to be merged by ``furthest_states``."""
    return responses.selectExpr(
        *FETCH_RUN_KEYS,
        "request_id",
        f"{IS_SUCCESSFUL_ATTEMPT} AS is_answered",
        "attempt AS last_attempt",
        "received_at AS last_received_at",
    )


def furthest_states(states: DataFrame) -> DataFrame:
    """Merge states into one row per request. Taking maxima makes this idempotent under duplicates."""
    return states.groupBy(*FETCH_RUN_KEYS, "request_id").agg(
        *(
            F.max(name).alias(name)
            for name in ("is_answered", "last_attempt", "last_received_at")
        )
    )


def summarize_fetch_progress(states: DataFrame) -> DataFrame:
    """Count answered, exhausted and open requests per fetch run, given the output of ``furthest_states``."""
    has_attempts_left = F.col("last_attempt") < MAX_ATTEMPTS
    return states.groupBy(*FETCH_RUN_KEYS).agg(
        F.count_if("is_answered").alias("n_answered"),
        F.count_if(~F.col("is_answered") & ~has_attempts_left).alias("n_given_up"),
        F.count_if(~F.col("is_answered") & has_attempts_left).alias("n_open"),
        F.max("last_received_at").alias("last_received_at"),
    )


def health_counts(responses: DataFrame) -> DataFrame:
    """Count already deduplicated responses by outcome, per arrival window, product and account."""
    return (
        responses.withColumn("window_start", floor_time("received_at", HEALTH_WINDOW))
        .groupBy(*_HEALTH_KEYS)
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in _HEALTH_COUNTS.items()
            )
        )
    )


def add_health_counts(counts: DataFrame) -> DataFrame:
    """Sum the ``health_counts`` of disjoint sets of responses."""
    return counts.groupBy(*_HEALTH_KEYS).agg(
        *(F.sum(name).alias(name) for name in _HEALTH_COUNTS)
    )


def single_refusals(responses: DataFrame) -> DataFrame:
    """Convert each rate-limited response into a single-response episode."""
    return responses.filter(f"status = {STATUS_RATE_LIMITED}").selectExpr(
        *_FETCH_JOB_KEYS,
        "received_at AS first_at",
        "received_at AS last_at",
        "1L AS n_refusals",
    )


def join_episodes(episodes: DataFrame) -> DataFrame:
    """Merge each fetch job's rate-limit episodes that are at most ``EPISODE_GAP`` apart."""
    return merge_intervals(episodes, _FETCH_JOB_KEYS, EPISODE_GAP, "n_refusals")
