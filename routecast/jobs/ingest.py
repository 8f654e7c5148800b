"""Ingest landed responses into a feed's history table."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routecast.cluster import broadcast_if_small, checkpoint, run_concurrently
from routecast.operators.intervals import within_time_range
from routecast.operators.ordering import deduplicate_by_key
from routecast.plans.fetching import (
    IS_SUCCESSFUL_ATTEMPT,
    parse_response_records,
    settle_requests,
    with_issue_time,
)
from routecast.schemas import ARCHIVE_ROW, RESPONSES, SITE_KEYS, require_columns
from routecast.sources.feeds import Feed
from routecast.sources.history import HistoryTable
from routecast.sources.incremental import IdempotencyLedger
from routecast.sources.inputs import Inputs
from routecast.sources.partitions import BY_ISSUE_DAY, partition_by_day
from routecast.sources.single_route import (
    join_archive_metadata,
    read_single_route_history,
)
from routecast.sources.table import Table

log = logging.getLogger(__name__)

# Deduplication keys for detecting requests and responses that a table already contains.
REQUEST_KEY = ("prediction_date", "request_id")
RESPONSE_KEY = ("prediction_date", "response_id")

_RESPONSE_LEDGER_SCHEMA = {
    "prediction_date": "timestamp",
    "request_id": "bigint",
    "response_id": "bigint",
}

_PROVENANCE_COLUMNS = (
    "response_id",
    "request_id",
    "route_id",
    "product",
    "account_no",
    "prediction_date",
    "latitude",
    "longitude",
    "location_name",
)


class FeedStore(NamedTuple):
    """The output tables of one feed's ingestion.

    Attributes:
        history: one row per valid record, partitioned by issue time.
        failed_requests: requests with no successful response at ingestion, with their last error.
        quarantine: malformed bodies and records without a parseable timestamp, with their raw text.
    """

    history: HistoryTable
    failed_requests: Table
    quarantine: Table


def open_store(spark: SparkSession, store: str, feed: Feed) -> FeedStore:
    """Open a feed's tables in the ``store`` directory."""
    return FeedStore(
        HistoryTable(spark, f"{store}/{feed.history}", feed),
        Table(spark, f"{store}/{feed.name}_failed_requests", BY_ISSUE_DAY),
        Table(spark, f"{store}/{feed.name}_quarantine", BY_ISSUE_DAY),
    )


def open_response_ledger(table: Table) -> IdempotencyLedger:
    """Open a table's ledger of ingested responses, seeding a new ledger from the existing rows."""
    ledger = IdempotencyLedger(
        table,
        "answers",
        _RESPONSE_LEDGER_SCHEMA,
        partition_by_day("issue_day", "prediction_date"),
    )
    if (
        "answers" not in table.ledgers
        and table.schema.keys() >= _RESPONSE_LEDGER_SCHEMA.keys()
    ):
        ledger.enter(table.read().select(*_RESPONSE_LEDGER_SCHEMA).dropna().distinct())
    return ledger


def get_new_responses(responses: DataFrame, ledger: IdempotencyLedger) -> DataFrame:
    """Return the selected response for each successful request that is not in the ledger.

    Responses are selected without their bodies. Bodies are then read only for the new responses,
    from the fetch runs they belong to, so already processed bodies are neither shuffled nor parsed.
    """
    successful_responses = responses.filter(IS_SUCCESSFUL_ATTEMPT)
    if not ledger.folders:
        return settle_requests(successful_responses)
    resolved_requests = with_issue_time(
        settle_requests(successful_responses.drop("body"))
    )
    new_keys = checkpoint(
        ledger.unseen(resolved_requests, REQUEST_KEY).select("response_id", "batch_at")
    )
    candidates = successful_responses.filter(within_time_range(new_keys, "batch_at"))
    new_responses = candidates.join(
        broadcast_if_small(new_keys.select("response_id")), "response_id", "left_semi"
    )
    return deduplicate_by_key(new_responses, ["response_id"])


def mark_responses_processed(records: DataFrame, ledger: IdempotencyLedger) -> None:
    """Add the source responses of ``parse_response_records`` output to the ledger, valid or not."""
    ledger.enter(records.filter("coalesce(record_no, 0) = 0"))


def parse_response_bodies(responses: DataFrame, feed: Feed) -> DataFrame:
    """Parse successful response bodies once, for ``select_history_rows`` and the quarantine."""
    unused_columns = (
        "batch_at",
        "received_at",
        "attempt",
        "status",
        "error_text",
        "succeeded",
    )
    return checkpoint(parse_response_records(responses, feed).drop(*unused_columns))


def select_history_rows(records: DataFrame, feed: Feed) -> DataFrame:
    """Return the valid records, projected to the history table's columns."""
    period_columns = ["period"] if "period" in feed.schema else []
    columns = [
        *_PROVENANCE_COLUMNS,
        "record_no",
        "period_end",
        *period_columns,
        *feed.fields,
    ]
    return records.filter("fault IS NULL").select(*columns)


def select_quarantine_rows(records: DataFrame) -> DataFrame:
    """Return the malformed bodies and records."""
    return records.filter("fault IS NOT NULL").select(
        *_PROVENANCE_COLUMNS, "record_no", "fault", "content"
    )


def ingest_feed(inputs: Inputs, store: str, feed: Feed) -> FeedStore:
    """Append a feed's successful responses to its history and record any failures.

    Requests in the history's ledger are never ingested again, even after their rows are compacted
    or expired, so the job can be rerun on a growing landing area. The history and its ledger are
    committed last and atomically: if the job stops earlier, a rerun picks up the same requests.
    """
    require_columns(inputs.responses, "responses", RESPONSES)
    tables = open_store(inputs.spark, store, feed)
    ledger = open_response_ledger(tables.history)
    responses = inputs.responses.filter(F.col("product").isin(*feed.products))
    resolved_requests = with_issue_time(settle_requests(responses))
    failed_df = resolved_requests.filter("NOT succeeded").select(
        *_PROVENANCE_COLUMNS, "attempt", "status", "error_text"
    )

    records, _ = run_concurrently(
        inputs.spark,
        lambda: parse_response_bodies(get_new_responses(responses, ledger), feed),
        lambda: _report_failures(failed_df, tables.failed_requests, feed),
    )
    staged, *_ = run_concurrently(
        inputs.spark,
        lambda: tables.history.stage_stored(select_history_rows(records, feed)),
        lambda: tables.quarantine.append_unseen(
            select_quarantine_rows(records), RESPONSE_KEY
        ),
        lambda: mark_responses_processed(records, ledger),
        lambda: _log_outcome(records, feed),
    )
    tables.history.commit(staged)
    return tables


def import_history(inputs: Inputs, store: str, feed: Feed) -> HistoryTable:
    """Initialize a feed's history in ``store`` from the input history, unless it already exists."""
    history = open_store(inputs.spark, store, feed).history
    if not history.exists and inputs.has(feed.history):
        history.commit(history.stage_stored(inputs.history(feed)))
    return history


def import_route_history(
    spark: SparkSession, dataset: str, store: str, feed: Feed, route_id: int
) -> HistoryTable:
    """Append a single-route tool's dataset to a feed's history, importing each file only once."""
    history = open_store(spark, store, feed).history
    ledger = IdempotencyLedger(
        history,
        "imported_files",
        {key: _RESPONSE_LEDGER_SCHEMA[key] for key in REQUEST_KEY},
    )
    new_df = ledger.unseen(
        read_single_route_history(spark, dataset, feed, route_id), REQUEST_KEY
    )
    if staged := history.stage(new_df):
        ledger.enter(history.read(staged).select(*REQUEST_KEY).distinct())
    history.commit(staged)
    return history


def import_archive(inputs: Inputs, store: str, feed: Feed) -> HistoryTable:
    """Append archived single-route histories to a feed's history, importing each row only once.

    Rows keep their ``file_id`` and ``row_id``, and in that order are assigned an ``ingest_seq``
    above the stored maximum. Rejected rows are written to ``<feed>_archive_quarantine`` with the
    rejection reason and are retried on the next import.
    """
    history = import_history(inputs, store, feed)
    ledger = IdempotencyLedger(history, "imported_rows", ARCHIVE_ROW)
    quarantine = Table(inputs.spark, f"{store}/{feed.archive}_quarantine")
    archive_df = join_archive_metadata(
        inputs.read(feed.archive), inputs.read("archive_files"), feed
    )

    def stage_valid_rows() -> list[str]:
        (max_ingest_seq,) = history.read().agg(F.max("ingest_seq")).first()
        new_df = ledger.unseen(
            archive_df.filter("reason IS NULL"), list(ARCHIVE_ROW)
        ).sort(*ARCHIVE_ROW)
        ingest_seq = (max_ingest_seq or 0) + 1 + F.monotonically_increasing_id()
        sequenced_df = new_df.withColumn("ingest_seq", ingest_seq)
        return history.stage(
            checkpoint(sequenced_df.select(*feed.schema, *ARCHIVE_ROW))
        )

    staged, _ = run_concurrently(
        inputs.spark,
        stage_valid_rows,
        lambda: quarantine.append_unseen(
            archive_df.filter("reason IS NOT NULL"), list(ARCHIVE_ROW)
        ),
    )
    if staged:
        ledger.enter(history.read(staged))
    history.commit(staged)
    return history


def _report_failures(failed_df: DataFrame, failures_table: Table, feed: Feed) -> None:
    staged = failures_table.stage(failures_table.unseen(failed_df, RESPONSE_KEY))
    failures_table.commit(staged)
    if n_failed := failures_table.read(staged).count():
        log.warning(
            "%s feed: %d requests failed; see %s",
            feed.name,
            n_failed,
            failures_table.path,
        )


def _log_outcome(records: DataFrame, feed: Feed) -> None:
    n_sites, n_rows, n_faults = (
        records.groupBy(*SITE_KEYS)
        .agg(F.count("period_end").alias("n_rows"), F.count("fault").alias("n_faults"))
        .selectExpr("count_if(n_rows > 0)", "sum(n_rows)", "sum(n_faults)")
        .first()
    )
    log.info("%s feed: %d new rows from %d sites", feed.name, n_rows or 0, n_sites)
    if n_faults:
        log.warning("%s feed: %d bodies or records are unreadable", feed.name, n_faults)
