"""Tests that table maintenance jobs are idempotent and lose no data on failure."""

from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from routecast import Inputs
from routecast.jobs import maintenance
from routecast.jobs.backfill import backfill_runs, read_snapshot
from routecast.jobs.cycle import run_cycle
from routecast.jobs.ingest import import_history, ingest_feed, open_store
from routecast.plans.current import get_current_forecast
from routecast.plans.runs import run_grids
from routecast.plans.sketches import build_history_profile
from routecast.queries import histories
from routecast.queries.histories_sql import MAINTAIN_HISTORIES, UPSERT_CURRENT_FORECAST
from routecast.sources.feeds import FEEDS, SOLAR
from routecast.sources.history import HistoryTable
from routecast.sources.partitions import partition_value
from routecast.streaming.ingest import ingest_responses
from tests.builders import (
    DEFAULT_AS_OF,
    make_arrow_table,
    at,
    body,
    make_solar_row,
    table,
    write_tables,
)
from tests.compare import assert_same_rows, run_duckdb_query, tuples
from tests.stops import InjectedFailure, run_with_commit_failures


def make_history_table(spark, store, *rows):
    history = HistoryTable(spark, store, SOLAR)
    history.append(table(spark, "solar_history", rows))
    return history


def test_compaction_and_expiry_preserve_current_forecast(spark, awkward, store):
    inputs = Inputs(spark, awkward)
    path = import_history(inputs, store, SOLAR).path
    before_df = ingest_feed(inputs, store, SOLAR).history.read()

    run_with_commit_failures(
        lambda: maintenance.compact_history(HistoryTable(spark, path, SOLAR))
    )
    compacted = HistoryTable(spark, path, SOLAR)
    assert all(map(compacted.is_daily, compacted.folders))
    assert compacted.read().groupBy().sum("n_merged").first()[0] == before_df.count()

    run_with_commit_failures(
        lambda: maintenance.expire_superseded(
            HistoryTable(spark, path, SOLAR), DEFAULT_AS_OF
        )
    )
    after_df = HistoryTable(spark, path, SOLAR).read()
    assert after_df.count() < compacted.read().count() < before_df.count()
    assert_same_rows(
        *(
            get_current_forecast(df, inputs.route_vertices)
            for df in (after_df, before_df)
        )
    )


def test_compaction_rewrites_only_days_with_new_rows(spark, store):
    history = make_history_table(
        spark, store, {"prediction_date": at(-600)}, {"dni": 1}, {"dni": 2}
    )
    maintenance.compact_history(history)
    unchanged_partition, _ = history.folders
    history.append(table(spark, "solar_history", [{"ingest_seq": 9, "dni": 3}]))
    maintenance.compact_history(history)
    version = history.version
    maintenance.compact_history(history)
    assert (
        history.version == version
        and len(history.folders) == 2
        and unchanged_partition in history.folders
    )
    assert tuples(history.read(), "dni", "n_merged") == [(None, 1), (3, 3)]


def test_compaction_aborts_when_row_counts_do_not_reconcile(spark, store):
    history = make_history_table(
        spark, store, make_solar_row(0, 0), make_solar_row(0, 30)
    )
    stage = history.stage
    with patch.object(history, "stage", lambda df, layout: stage(df.limit(1), layout)):
        with pytest.raises(maintenance.ReconciliationError):
            maintenance.compact_history(history)
    assert HistoryTable(spark, store, SOLAR).read().count() == 2


def test_expiry_rewrites_only_partitions_with_superseded_rows(spark, store):
    forecasts = [{"prediction_date": at(minute)} for minute in (-300, -60, -59, 0, 200)]
    history = make_history_table(
        spark, store, *forecasts, make_solar_row(10, 0, prediction_date=at(-900))
    )
    partitions_before = set(history.folders)
    maintenance.expire_superseded(history, DEFAULT_AS_OF)
    assert tuples(history.read(), "prediction_date") == [
        (at(t),) for t in (-900, -59, 0, 200)
    ]
    replaced = sorted(map(partition_value, partitions_before - set(history.folders)))
    assert replaced == ["2026103119", "2026103123"]
    version = history.version
    maintenance.expire_superseded(history, DEFAULT_AS_OF)
    assert history.version == version


def test_upsert_is_idempotent_across_failures_and_reruns(spark, awkward, store):
    inputs = Inputs(spark, awkward)
    expected = run_duckdb_query(awkward, UPSERT_CURRENT_FORECAST)
    run_with_commit_failures(lambda: maintenance.upsert_current(inputs, store))
    rerun_df = maintenance.upsert_current(inputs, store).read()
    assert_same_rows(rerun_df.select(*expected.column_names), expected)


def test_every_row_is_either_valid_or_quarantined(spark, awkward, store):
    inputs = Inputs(spark, awkward)
    clean, quarantine = maintenance.quarantine_impossible(inputs, store)
    combined_df = clean.read().unionByName(quarantine.read().drop("faults"))
    assert_same_rows(combined_df, inputs.solar_history.distinct())


def test_new_daily_summaries_merge_with_existing_summaries(spark, tmp_path, store):
    for day, minutes in enumerate(([0, 30, 60], [60, 90])):
        solar = [
            make_solar_row(0, minute, prediction_date=at(day * 1440))
            for minute in minutes
        ]
        inputs = Inputs(spark, write_tables(tmp_path / str(day), solar_history=solar))
        summaries = maintenance.summarise_histories(inputs, store)
    profile_df = build_history_profile(summaries.read())
    assert tuples(profile_df, "approx_cells_to_date", "approx_cells") == [
        (3, 3),
        (4, 2),
    ]


def test_day_split_across_batches_is_summarised_exactly_once(spark, tmp_path, store):
    morning = [make_solar_row(0, 0), make_solar_row(0, 0), make_solar_row(10, 0)]
    evening = [make_solar_row(km, 0, prediction_date=at(1000)) for km in (10, 20)]
    for batch_no, solar in enumerate((morning, evening, morning + evening)):
        inputs = Inputs(
            spark, write_tables(tmp_path / str(batch_no), solar_history=solar)
        )
        profile_df = build_history_profile(
            maintenance.summarise_histories(inputs, store).read()
        )
        assert tuples(profile_df, "n_rows", "approx_sites") == [
            (5, 3) if batch_no else (3, 2)
        ]


def test_maintenance_recovers_from_failures_without_restoring_deleted_rows(
    spark, awkward, store
):
    inputs = Inputs(spark, awkward)
    history_tables = run_with_commit_failures(
        lambda: maintenance.maintain_histories(inputs, store, at(165))
    )
    rerun_df = histories.maintain_histories(spark, awkward, store=store, passes=1)
    assert_same_rows(rerun_df, run_duckdb_query(awkward, MAINTAIN_HISTORIES))
    assert all(
        HistoryTable(spark, old.path, old.feed).version == old.version
        for old in history_tables
    )


@pytest.mark.parametrize("way", ["cycle", "stream"])
def test_request_is_not_reingested_after_its_rows_are_removed(
    spark, tmp_path, store, way
):
    text = body({"period_end": "2026-11-01T00:00:00Z"})
    responses = [
        {"product": product, "batch_at": at(minute), "body": text}
        for product in ("live", "met")
        for minute in (-300, 0, 0)
    ]
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    folder = write_tables(tmp_path / "input")
    for delivery in ("first", "second"):
        pq.write_table(
            make_arrow_table("responses", responses),
            landing_dir / f"{delivery}.parquet",
        )
        inputs = Inputs(spark, folder, responses=str(landing_dir))
        if way == "cycle":
            run_cycle(inputs, store, DEFAULT_AS_OF)
        else:
            ingest_responses(inputs, store).awaitTermination()
        if delivery == "first":
            maintenance.compact_store(spark, store)
            maintenance.expire_store(spark, store, DEFAULT_AS_OF)
    for feed in FEEDS:
        assert tuples(open_store(spark, store, feed).history.read(), "n_merged") == [
            (2,)
        ]


def test_backfill_skips_completed_batches_and_reads_only_required_forecasts(
    spark, tmp_path, store
):
    days = (0, 10, 20)
    solar = [
        make_solar_row(0, 0, prediction_date=at(day * 1440), dni=day) for day in days
    ]
    runs = [{"as_of": at(day * 1440)} for day in (0, 5, 10)]
    inputs = Inputs(
        spark, write_tables(tmp_path / "input", solar_history=solar, build_runs=runs)
    )
    calls = []

    def fail_on_third_batch(runs_df, forecasts_df, *args):
        calls.append((tuples(runs_df, "run_id"), tuples(forecasts_df, "dni")))
        if len(calls) == 3:
            raise InjectedFailure
        return run_grids(runs_df, forecasts_df, *args)

    with patch("routecast.jobs.backfill.run_grids", fail_on_third_batch):
        with pytest.raises(InjectedFailure):
            backfill_runs(inputs, store)
        snapshots = [backfill_runs(inputs, store) for _ in range(2)][-1]
    assert calls == [
        ([(1,)], [(0,)]),
        ([(2,)], []),
        ([(3,)], [(10,)]),
        ([(3,)], [(10,)]),
    ]
    assert tuples(snapshots.read().select("run_id", "dni").distinct()) == [
        (1, 0),
        (3, 10),
    ]


def test_backfill_adds_only_the_missing_runs(spark, tmp_path, store):
    solar = [
        make_solar_row(0, 0, prediction_date=at(minute), dni=minute)
        for minute in (0, 100)
    ]
    runs = [{"as_of": at(minute)} for minute in (99, 100, 220, 219.9)]

    def run_backfill(n_runs):
        folder = write_tables(
            tmp_path / str(n_runs), solar_history=solar, build_runs=runs[:n_runs]
        )
        return backfill_runs(Inputs(spark, folder), store)

    (first_partition,) = run_backfill(1).folders
    snapshots = run_with_commit_failures(lambda: run_backfill(4))
    assert first_partition in snapshots.folders and len(snapshots.folders) == 3
    counts_df = snapshots.read().groupBy("run_id", "dni").count()
    assert tuples(counts_df) == [(1, 0, 5), (2, 100, 5), (4, 100, 5)]
    snapshot_df = read_snapshot(spark, store, 2)
    assert (
        tuples(snapshot_df, "run_id", "dni") == [(2, 100)] * 5
        and len(snapshot_df.inputFiles()) == 1
    )
