"""Streaming jobs that ingest responses into the history tables and deduplicate met rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from routecast.cluster import checkpoint, run_concurrently
from routecast.functions.numbers import nan_as_null
from routecast.jobs.ingest import (
    RESPONSE_KEY,
    open_response_ledger,
    mark_responses_processed,
    select_history_rows,
    open_store,
    select_quarantine_rows,
    parse_response_bodies,
)
from routecast.operators.intervals import within_time_range
from routecast.operators.ordering import deduplicate_by_key
from routecast.plans.fetching import IS_SUCCESSFUL_ATTEMPT, with_issue_time
from routecast.sources.feeds import FEEDS, MET, Feed
from routecast.sources.inputs import Inputs
from routecast.sources.partitions import BY_ISSUE_HOUR
from routecast.sources.table import Table
from routecast.streaming.batches import CATCH_UP, Pace, start

_DEDUPED_MET_SCHEMA = {
    name: dtype for name, dtype in MET.schema.items() if name != "ingest_seq"
}


def ingest_responses(
    inputs: Inputs, store: str, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Append the records of every successful response to its feed's history in ``store``.

    A stream cannot wait for a request's final attempt, so if a request succeeds twice, both
    responses are ingested and builds use the later one. Invalid bodies and records are written to
    the feed's quarantine table.
    """

    def ingest_feed(responses_df: DataFrame, feed: Feed) -> None:
        tables = open_store(inputs.spark, store, feed)
        ledger = open_response_ledger(tables.history)
        feed_df = responses_df.filter(F.col("product").isin(*feed.products))
        records_df = parse_response_bodies(
            deduplicate_by_key(ledger.unseen(feed_df, RESPONSE_KEY), ["response_id"]),
            feed,
        )
        staged_folders, *_ = run_concurrently(
            inputs.spark,
            lambda: tables.history.stage(select_history_rows(records_df, feed)),
            lambda: tables.quarantine.append_unseen(
                select_quarantine_rows(records_df), RESPONSE_KEY
            ),
            lambda: mark_responses_processed(records_df, ledger),
        )
        tables.history.commit(staged_folders)

    def process_batch(responses_df: DataFrame, _batch_id: int) -> None:
        run_concurrently(
            inputs.spark, *(partial(ingest_feed, responses_df, feed) for feed in FEEDS)
        )

    source_transforms = {
        "responses": lambda df: with_issue_time(df.filter(IS_SUCCESSFUL_ATTEMPT))
    }
    return start(
        inputs,
        source_transforms,
        process_batch,
        f"{store}/progress/ingest_responses",
        pace,
    )


def open_deduped_met_table(spark: SparkSession, store: str) -> Table:
    """Open the output table of ``dedupe_met``."""
    return Table(spark, f"{store}/met_distinct", BY_ISSUE_HOUR, _DEDUPED_MET_SCHEMA)


def dedupe_met(inputs: Inputs, store: str, pace: Pace = CATCH_UP) -> StreamingQuery:
    """Deduplicate identical met rows across accounts, however late the duplicates arrive."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table = open_deduped_met_table(inputs.spark, store)
        batch_df = checkpoint(batch_df.distinct())
        table.append(
            table.unseen(
                batch_df,
                batch_df.columns,
                within_time_range(batch_df, "prediction_date"),
            )
        )

    source_transforms = {
        MET.history: lambda df: nan_as_null(
            df.select(*_DEDUPED_MET_SCHEMA), MET.measures
        )
    }
    return start(
        inputs, source_transforms, process_batch, f"{store}/progress/dedupe_met", pace
    )
