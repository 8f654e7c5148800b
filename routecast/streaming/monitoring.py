"""Monitor fetch jobs: request progress, outcomes per time window and rate-limit episodes."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from routecast.cluster import checkpoint
from routecast.plans import fetching
from routecast.sources.incremental import IdempotencyLedger, AggregateTable
from routecast.sources.inputs import Inputs
from routecast.sources.partitions import partition_by_day, partition_by_hour
from routecast.streaming.batches import CATCH_UP, Pace, start

_ATTEMPT_COLUMNS = (
    "response_id",
    "route_id",
    "product",
    "account_no",
    "received_at",
    "status",
)
_PROCESSED_RESPONSES_SCHEMA = {"response_id": "bigint", "received_at": "timestamp"}


def open_progress_table(spark: SparkSession, store: str) -> AggregateTable:
    """Open the output table of ``track_fetch_progress``, which has one row per request."""
    partitioning = partition_by_hour("batch_hour", "batch_at")
    return AggregateTable(
        spark, f"{store}/fetch_progress", partitioning, fetching.furthest_states
    )


def track_fetch_progress(
    inputs: Inputs, store: str, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Track each request's most advanced state, tolerating late and duplicate responses."""

    def process_batch(states_df: DataFrame, batch_id: int) -> None:
        open_progress_table(inputs.spark, store).update(states_df, batch_id)

    source_transforms = {"responses": fetching.request_states}
    return start(
        inputs,
        source_transforms,
        process_batch,
        f"{store}/progress/fetch_progress",
        pace,
    )


def open_health_table(spark: SparkSession, store: str) -> AggregateTable:
    """Open the output table of ``track_fetch_health``."""
    partitioning = partition_by_day("window_day", "window_start")
    return AggregateTable(
        spark, f"{store}/fetch_health", partitioning, fetching.add_health_counts
    )


def track_fetch_health(
    inputs: Inputs, store: str, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Count successes, rate-limited responses, timeouts and other failures per time window.

    Late rows are counted in their event-time window.
    """

    def process_batch(attempts_df: DataFrame, batch_id: int) -> None:
        _aggregate_new_responses(
            open_health_table(inputs.spark, store),
            attempts_df,
            batch_id,
            fetching.health_counts,
        )

    source_transforms = {"responses": lambda df: df.select(*_ATTEMPT_COLUMNS)}
    return start(
        inputs, source_transforms, process_batch, f"{store}/progress/fetch_health", pace
    )


def open_episode_table(spark: SparkSession, store: str) -> AggregateTable:
    """Open the output table of ``track_rate_limits``."""
    partitioning = partition_by_day("first_day", "first_at")
    return AggregateTable(
        spark, f"{store}/rate_limit_episodes", partitioning, fetching.join_episodes
    )


def track_rate_limits(
    inputs: Inputs, store: str, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Sessionize each fetch job's rate-limited responses into episodes.

    A late response may merge two existing episodes.
    """

    def filter_rate_limited(responses_df: DataFrame) -> DataFrame:
        return responses_df.select(*_ATTEMPT_COLUMNS).filter(
            f"status = {fetching.STATUS_RATE_LIMITED}"
        )

    def process_batch(rate_limited_df: DataFrame, batch_id: int) -> None:
        _aggregate_new_responses(
            open_episode_table(inputs.spark, store),
            rate_limited_df,
            batch_id,
            fetching.single_refusals,
        )

    return start(
        inputs,
        {"responses": filter_rate_limited},
        process_batch,
        f"{store}/progress/rate_limits",
        pace,
    )


def _aggregate_new_responses(
    table: AggregateTable,
    responses_df: DataFrame,
    batch_id: int,
    aggregate_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Aggregate responses into ``table``, skipping replayed batches and already counted rows."""
    if table.batch_id < batch_id:
        ledger = IdempotencyLedger(
            table,
            "counted",
            _PROCESSED_RESPONSES_SCHEMA,
            partition_by_hour("received_hour", "received_at"),
        )
        new_responses_df = checkpoint(
            ledger.unseen(responses_df.distinct(), ["response_id"])
        )
        ledger.enter(new_responses_df)
        table.update(aggregate_fn(new_responses_df), batch_id)
