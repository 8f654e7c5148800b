"""Tests that jobs shuffle only rows that need to be co-located and keep task sizes small."""

from unittest.mock import patch

import numpy as np
import pytest

from routecast import Inputs
from routecast.jobs import maintenance
from routecast.jobs.backfill import backfill_runs
from routecast.jobs.cycle import run_cycle
from routecast.operators.ordering import (
    GATHERED_ROWS_PER_TASK,
    repartition_if_small,
    latest_per,
)
from routecast.operators.resampling import resample
from routecast.queries import current, histories
from routecast.sources.feeds import SOLAR
from routecast.sources.partitions import BY_ISSUE_HOUR
from routecast.sources.scans import SPLIT_BYTES
from tests.builders import (
    DEFAULT_AS_OF,
    make_arrow_table,
    at,
    body,
    make_solar_row,
    write_tables,
)
from tests.compare import tuples
from tests.traffic import count_shuffles_with_column, staged_writes


@pytest.fixture
def overlapping(tmp_path):
    """Write one response and seven history rows, including a duplicate key and a superseded row."""
    old_rows = [
        make_solar_row(0, minute, prediction_date=at(-300), dni=1)
        for minute in (-30, 0)
    ]
    recent_rows = [
        make_solar_row(0, minute, prediction_date=at(50), dni=2)
        for minute in (0, 30, 60, 90, 90)
    ]
    response = {
        "batch_at": at(55),
        "body": body({"period_end": "2026-11-01T02:15:00Z", "dni": 3}),
    }
    return write_tables(
        tmp_path / "input",
        solar_history=old_rows + recent_rows,
        responses=[response],
        build_runs=[{}],
    )


@patch("routecast.sources.partitions.FEW_ROWS_PER_FILE", 1)
def test_maintenance_shuffles_only_merged_rows(spark, overlapping, store):
    with staged_writes("solar_history") as writes:
        maintenance.maintain_histories(Inputs(spark, overlapping), store, DEFAULT_AS_OF)
    assert writes == [(7, 0), (1, 0), (6, 0), (1, 1), (1, 0)]


def test_rows_are_repartitioned_to_avoid_small_files(spark):
    df = spark.range(40, numPartitions=4).selectExpr(
        "timestamp_seconds(id) AS prediction_date"
    )
    assert not BY_ISSUE_HOUR.fitted_to(df).arrives_grouped


def test_backfill_shuffles_source_rows_but_not_output_grids(spark, overlapping, store):
    with staged_writes("run_grids", "run_id") as writes:
        snapshots = backfill_runs(Inputs(spark, overlapping), store)
    assert writes == [(35, 0)] and tuples(
        snapshots.read().select("dni").distinct()
    ) == [(2,)]


@pytest.mark.parametrize("n_rows, n_shuffles", [(10, 1), (GATHERED_ROWS_PER_TASK, 0)])
def test_repartitions_only_when_each_key_fits_in_one_task(spark, n_rows, n_shuffles):
    df = spark.range(4).selectExpr("id % 2 AS key", f"{n_rows} AS n_rows")
    assert (
        count_shuffles_with_column(repartition_if_small(df, "key", df), "key")
        == n_shuffles
    )


def test_quarantine_shuffles_only_duplicate_rows(spark, tmp_path, store):
    solar_rows = [{"ingest_seq": seq, "dni": seq - 2} for seq in (1, 1, 2, 3, 4, 5, 5)]
    inputs = Inputs(spark, write_tables(tmp_path / "input", solar_history=solar_rows))
    with staged_writes("solar_plausible") as writes:
        _, quarantine = maintenance.quarantine_impossible(inputs, store)
    assert writes == [(3, 0), (1, 2)]
    assert tuples(quarantine.read(), "ingest_seq", "faults") == [
        (1, "negative_irradiance")
    ]


def test_compaction_copies_unique_rows_without_shuffle(spark, overlapping, store):
    with staged_writes("solar_history") as writes:
        compacted_df = histories.compact_history(spark, overlapping, store)
    assert writes == [(5, 0), (1, 1)]
    assert tuples(compacted_df.where("n_merged > 1"), "ingest_seq", "n_merged") == [
        (7, 2)
    ]


def test_expiry_does_not_shuffle_stored_rows(spark, overlapping, store):
    with staged_writes("solar_history") as writes:
        counts_df = histories.expire_superseded_rows(spark, overlapping, store=store)
    assert writes == [(7, 0), (1, 0)]
    assert tuples(counts_df, "n_kept", "n_deleted") == [(1, 1), (5, 0)]


@pytest.fixture
def long_history(spark, tmp_path):
    """Write a history of just over two input splits that single-core Spark would read as one."""
    folder = write_tables(tmp_path / "input")
    n_rows = 2 * SPLIT_BYTES // 8 // len(SOLAR.fields)
    history_pdf = (
        make_arrow_table("solar_history", [make_solar_row(0, 0)])
        .take(np.zeros(n_rows, int))
        .to_pandas()
    )
    history_pdf[list(SOLAR.fields)] = np.random.default_rng(1).random(
        (n_rows, len(SOLAR.fields))
    )
    history_pdf["ingest_seq"] = history_pdf.index
    history_pdf.to_parquet(
        f"{folder}/solar_history.parquet", row_group_size=10_000, use_dictionary=False
    )
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    yield folder
    spark.conf.unset("spark.sql.files.minPartitionNum")


def count_ranking_tasks(query, spark, folder) -> int:
    """Return the partition count of the history that the query ranks to select the latest rows."""
    with patch(
        "routecast.plans.current.latest_per", side_effect=latest_per
    ) as latest_per_spy:
        assert not query(spark, folder).isEmpty()
    return latest_per_spy.call_args.args[0].rdd.getNumPartitions()


def test_current_forecast_sorts_small_input_splits(spark, long_history):
    assert count_ranking_tasks(current.current_on_route, spark, long_history) == 3


def test_cycle_writes_history_without_shuffle_and_ranks_in_one_shuffle(
    spark, overlapping, store
):
    with (
        staged_writes("solar_history") as writes,
        patch("routecast.plans.grid.resample", side_effect=resample) as resample_spy,
    ):
        run_cycle(Inputs(spark, overlapping), store, DEFAULT_AS_OF)
    assert (
        writes == [(7, 0), (1, 0)]
        and count_shuffles_with_column(resample_spy.call_args.args[0], "dni") == 1
    )


def test_complete_timestamps_sorts_small_input_splits(spark, long_history):
    assert count_ranking_tasks(current.complete_timestamps, spark, long_history) == 3


def test_pad_route_ends_sorts_small_input_splits(spark, long_history):
    assert count_ranking_tasks(current.pad_route_ends, spark, long_history) == 3
