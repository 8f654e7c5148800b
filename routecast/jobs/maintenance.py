"""Maintenance jobs: compact and expire the history tables, and refresh their derived tables."""

import logging
from collections.abc import Iterable
from datetime import datetime, timedelta
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routecast.cluster import checkpoint, run_concurrently
from routecast.functions.numbers import nan_as_null
from routecast.functions.times import DEFAULT_PERIOD_MINUTES, to_micros
from routecast.jobs import ingest
from routecast.operators.marking import (
    Axis,
    build_superseded_masks,
    split_duplicate_candidates,
    iter_unmarked_rows,
)
from routecast.operators.ordering import latest_per
from routecast.plans.fetching import parse_response_records
from routecast.plans.quality import split_valid_invalid_rows
from routecast.plans.sketches import (
    combine_summaries,
    daily_summaries,
    count_series_rows,
)
from routecast.schemas import HISTORY_KEYS, SITE_KEYS, SITE_CELL_KEYS, require_columns
from routecast.settings import DEFAULT_SETTINGS, Settings
from routecast.sources.feeds import FEEDS, SOLAR, Feed
from routecast.sources.history import (
    HistoryTable,
    get_recency_columns,
    get_ingest_order_columns,
)
from routecast.sources.incremental import IdempotencyLedger
from routecast.sources.inputs import Inputs
from routecast.sources.partitions import BY_ISSUE_DAY, BY_PERIOD_DAY
from routecast.sources.storage import Storage
from routecast.sources.table import Table

log = logging.getLogger(__name__)

_ISSUE_CELL_KEY = [*SITE_CELL_KEYS, "prediction_date"]
_SERIES_KEY_SCHEMA = {"feed": "string"} | {
    name: HISTORY_KEYS[name] for name in (*SITE_KEYS, "prediction_date")
}


class ReconciliationError(RuntimeError):
    """Raised when the row counts of a rewritten history do not reconcile with its source."""


def maintain_histories(
    inputs: Inputs, store: str, clock: datetime, settings: Settings = DEFAULT_SETTINGS
) -> list[HistoryTable]:
    """Ingest new responses for both feeds, then compact each history and expire superseded rows.

    Deleted rows are never re-ingested, so the job is safe to rerun, even after an interruption.
    """

    def maintain_feed(feed: Feed) -> HistoryTable:
        ingest.import_history(inputs, store, feed)
        history = ingest.ingest_feed(inputs, store, feed).history
        compact_history(history)
        expire_superseded(history, clock, settings)
        return history

    return run_concurrently(
        inputs.spark, *(partial(maintain_feed, feed) for feed in FEEDS)
    )


def compact_store(spark: SparkSession, store: str) -> None:
    """Compact the history tables of both feeds into deduplicated daily partitions."""
    for feed in FEEDS:
        compact_history(ingest.open_store(spark, store, feed).history)


def expire_store(
    spark: SparkSession,
    store: str,
    clock: datetime,
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Delete old, superseded rows from the history tables of both feeds."""
    for feed in FEEDS:
        expire_superseded(
            ingest.open_store(spark, store, feed).history, clock, settings
        )


def list_unused(spark: SparkSession, store: str) -> list[str]:
    """List a store's replaced or orphaned folders, which are safe to delete while no job is running."""
    tables = (
        Table(spark, f"{store}/{name}") for name in Storage(spark, store).names(store)
    )
    unused_folders = [folder for table in tables for folder in table.unused_folders()]
    for folder in unused_folders:
        log.info("Unused: %s", folder)
    return unused_folders


def compact_history(history: HistoryTable) -> None:
    """Compact a history into daily partitions with one row per forecast issue, site and period.

    Deduplication keeps the last ingested row, which is the one that builds use. ``n_merged`` counts
    the source rows it represents; the old partitions are replaced only if those counts reconcile.
    Days that are already compacted and have no new data are skipped. Only rows that may have a
    duplicate key are shuffled.
    """
    uncompacted = [folder for folder in history.folders if not history.is_daily(folder)]
    if not uncompacted:
        return
    folders = uncompacted
    if len(uncompacted) < len(history.folders):
        folders = sorted(
            {*uncompacted, *history.folders_for(history.read(uncompacted))}
        )
    source_df = history.read(folders)
    row_weight = F.expr(
        "coalesce(n_merged, 1L)" if "n_merged" in source_df.columns else "1L"
    )
    payload_cols = [
        name for name in source_df.columns if name not in (*_ISSUE_CELL_KEY, "n_merged")
    ]
    stored_df = history.read(folders, file_names=True)
    series_keys = [*SITE_KEYS, "prediction_date"]
    with Storage.working_folder(history.spark) as temp_dir:
        unique_dfs, candidates_df = split_duplicate_candidates(
            stored_df, series_keys, _period_axis(), temp_dir
        )
        deduplicated_df = (
            candidates_df.groupBy(*_ISSUE_CELL_KEY)
            .agg(
                F.max_by(
                    F.struct(*payload_cols),
                    F.struct(*get_ingest_order_columns(source_df)),
                ).alias("stored_last"),
                F.sum(row_weight).alias("n_merged"),
            )
            .select(*_ISSUE_CELL_KEY, "stored_last.*", "n_merged")
        )
        staged, partitioning = [], BY_ISSUE_DAY.fitted_to(source_df)
        for unique_df in unique_dfs:
            weighted_df = unique_df.select(
                *_ISSUE_CELL_KEY, *payload_cols, row_weight.alias("n_merged")
            )
            staged += history.stage(
                nan_as_null(weighted_df, history.feed.fields), partitioning
            )
        staged += history.stage(
            nan_as_null(deduplicated_df, history.feed.fields), BY_ISSUE_DAY
        )
    (n_before,) = source_df.agg(F.sum(row_weight)).first()
    n_after, n_rows = history.read(staged).agg(F.sum("n_merged"), F.count("*")).first()
    if n_after != n_before:
        raise ReconciliationError(
            f"{history.path}: {n_before} rows went in, {n_after} came out"
        )
    history.commit(staged, drop=folders)
    log.info(
        "Compacted %d partitions of %s into %d rows", len(folders), history.path, n_rows
    )


def expire_superseded(
    history: HistoryTable, clock: datetime, settings: Settings = DEFAULT_SETTINGS
) -> None:
    """Delete rows that are both too old for a build and superseded by a later forecast issue.

    Only the affected partitions are rewritten, and they are committed atomically.
    """
    is_old = F.col("prediction_date") <= F.lit(settings.cutoff(clock))
    stored_df = history.read(file_names=True)
    with Storage.working_folder(history.spark) as temp_dir:
        expired_masks = build_superseded_masks(
            stored_df, SITE_KEYS, _period_axis(), "prediction_date", is_old, temp_dir
        )
        affected_folders = history.folders_for(expired_masks)
        staged = []
        for is_daily in (False, True):
            if folders := [
                folder
                for folder in affected_folders
                if history.is_daily(folder) == is_daily
            ]:
                affected_df = history.read(folders, file_names=True)
                partitioning = (
                    BY_ISSUE_DAY if is_daily else history.partitioning
                ).fitted_to(affected_df)
                for retained_df in iter_unmarked_rows(
                    affected_df, _period_axis(), expired_masks
                ):
                    staged += history.stage(retained_df, partitioning)
    history.commit(staged, drop=affected_folders)
    log.info(
        "Expired rows from %d partitions of %s", len(affected_folders), history.path
    )


def quarantine_impossible(inputs: Inputs, store: str) -> tuple[Table, Table]:
    """Split the solar history into a valid table and a quarantine table with each row's failed checks."""
    valid_table = Table(inputs.spark, f"{store}/solar_plausible", BY_ISSUE_DAY)
    quarantine_table = Table(inputs.spark, f"{store}/solar_impossible", BY_ISSUE_DAY)
    solar_df = inputs.read(SOLAR.history, file_names=True)
    identity_cols = get_ingest_order_columns(solar_df)
    sequence_cols = [
        name for name in identity_cols if name in ("record_no", "ingest_seq")
    ]
    series_keys = [name for name in identity_cols if name not in sequence_cols]
    axis = Axis(F.coalesce(*sequence_cols))

    def overwrite_table(table: Table, staged: Iterable[list[str]]) -> None:
        table.commit(list(chain.from_iterable(staged)), drop=table.folders)

    with Storage.working_folder(inputs.spark) as temp_dir:
        unique_dfs, candidates_df = split_duplicate_candidates(
            solar_df, series_keys, axis, temp_dir
        )
        unique_splits = [
            split_valid_invalid_rows(unique_df, has_copies=False)
            for unique_df in unique_dfs
        ]
        partitionings = [BY_ISSUE_DAY.fitted_to(solar_df)] * len(unique_dfs) + [
            BY_ISSUE_DAY
        ]
        valid_dfs, invalid_dfs = zip(
            *unique_splits, split_valid_invalid_rows(candidates_df)
        )
        run_concurrently(
            inputs.spark,
            lambda: overwrite_table(
                valid_table, map(valid_table.stage, valid_dfs, partitionings)
            ),
            lambda: overwrite_table(
                quarantine_table, map(quarantine_table.stage, invalid_dfs)
            ),
        )
    return valid_table, quarantine_table


def upsert_current(inputs: Inputs, store: str) -> Table:
    """Upsert the landed solar responses into a table of the latest row per site and period.

    The table is initialised from the solar history. Each row retains its recency columns, so a
    late-arriving older issue overwrites nothing and the merge is idempotent. ``outcome`` compares a
    row with the initial load: ``kept``, ``updated`` or ``inserted``. Each request is parsed only once.
    """
    table = Table(inputs.spark, f"{store}/solar_by_site", BY_PERIOD_DAY)
    ledger = ingest.open_response_ledger(table)

    def initialise_table() -> None:
        if not table.exists:
            solar_df = inputs.solar_history
            require_columns(
                solar_df,
                SOLAR.history,
                SOLAR.schema,
                [*_ISSUE_CELL_KEY, *SOLAR.measures],
            )
            latest_df = nan_as_null(
                latest_per(solar_df, SITE_CELL_KEYS, get_recency_columns(solar_df)),
                SOLAR.measures,
            )
            table.append(
                latest_df.selectExpr(
                    *_ISSUE_CELL_KEY, *SOLAR.measures, "'kept' AS outcome"
                )
            )

    def read_changes() -> DataFrame:
        responses_df = inputs.responses.filter(F.col("product").isin(*SOLAR.products))
        records_df = parse_response_records(
            ingest.get_new_responses(responses_df, ledger), SOLAR
        )
        columns = [
            *SITE_CELL_KEYS,
            *get_recency_columns(records_df),
            *SOLAR.measures,
            "'inserted' AS outcome",
        ]
        return checkpoint(records_df.selectExpr(*columns))

    changes_df, _ = run_concurrently(inputs.spark, read_changes, initialise_table)
    ingest.mark_responses_processed(changes_df, ledger)
    table.merge(changes_df.filter("period_end IS NOT NULL"), _get_latest_with_outcome)
    return table


def summarise_histories(inputs: Inputs, store: str) -> Table:
    """Incrementally merge the histories into a summary table keyed by feed and issue day.

    The input may overlap earlier runs, or contain only the remainder of a day. Duplicates do not
    affect the sketches, and a ledger tracks how many rows have been counted per site and issue.
    """
    table = Table(inputs.spark, f"{store}/daily_summaries")
    ledger = IdempotencyLedger(
        table, "counted", _SERIES_KEY_SCHEMA | {"n_rows": "bigint"}, BY_ISSUE_DAY
    )
    solar_df = inputs.solar_history
    met_df = inputs.met_history
    row_counts_df = count_series_rows(solar_df, met_df)
    ledger_by_series = ledger.read(ledger.folders_for(row_counts_df)).groupBy(
        *_SERIES_KEY_SCHEMA
    )
    new_counts_df = checkpoint(
        row_counts_df.join(
            ledger_by_series.agg(F.sum("n_rows").alias("n_counted")),
            list(_SERIES_KEY_SCHEMA),
            "left",
        )
        .withColumn("n_rows", F.expr("n_rows - coalesce(n_counted, 0)"))
        .filter("n_rows > 0")
    )
    ledger.enter(new_counts_df)
    table.merge(daily_summaries(solar_df, met_df, new_counts_df), combine_summaries)
    return table


def _period_axis() -> Axis:
    return Axis(
        F.unix_micros("period_end"),
        to_micros(timedelta(minutes=DEFAULT_PERIOD_MINUTES)),
    )


def _get_latest_with_outcome(rows: DataFrame) -> DataFrame:
    payload_cols = [
        name for name in rows.columns if name not in (*SITE_CELL_KEYS, "outcome")
    ]
    outcome_expr = """CASE WHEN is_new THEN 'inserted' WHEN newest.request_id IS NULL THEN 'kept'
        ELSE 'updated' END AS outcome"""
    return (
        rows.groupBy(*SITE_CELL_KEYS)
        .agg(
            F.max_by(
                F.struct(*payload_cols), F.struct(*get_recency_columns(rows))
            ).alias("newest"),
            F.expr("bool_and(outcome = 'inserted') AS is_new"),
        )
        .selectExpr(*SITE_CELL_KEYS, "newest.*", outcome_expr)
    )
