"""Tests that large history files and row groups cause no oversized tasks or extra shuffles."""

import time
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from routecast.operators.ordering import latest_per
from routecast.queries import current, current_sql, histories
from routecast.sources.feeds import SOLAR
from routecast.sources.history import HistoryTable
from routecast.sources.partitions import BY_ISSUE_DAY
from tests.builders import at, make_solar_row, road, setting, write_tables
from tests.compare import assert_same_rows, run_duckdb_query, tuples
from tests.traffic import count_shuffles_with_column, staged_writes


def test_task_writes_daily_partitions_without_buffering_all_rows(spark, store):
    def yield_then_wait_for_files(batches):
        yield from batches
        deadline = time.monotonic() + 20
        while len(list(Path(store).rglob("part-*"))) < 2:
            if time.monotonic() > deadline:
                raise TimeoutError("The task holds all its rows back")
            time.sleep(0.05)

    date_expr = "timestamp_seconds(id % 2 * 86400) AS prediction_date"
    df = spark.range(100_000, numPartitions=1).selectExpr("id AS ingest_seq", date_expr)
    history = HistoryTable(spark, store, SOLAR)
    layout = BY_ISSUE_DAY.fitted_to(df)
    partitions = history.stage(
        df.mapInArrow(yield_then_wait_for_files, df.schema), layout
    )
    stats_dfs = [
        history.read([partition]).selectExpr("count(*)", "max(ingest_seq)")
        for partition in partitions
    ]
    assert list(map(tuples, stats_dfs)) == [[(50_000, 99_998)], [(50_000, 99_999)]]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


@patch("routecast.operators.marking.MASKS_PER_PART", 2)
@patch("routecast.sources.table.ROWS_PER_FILE", 2)
@patch("routecast.sources.partitions.FEW_ROWS_PER_FILE", 1)
@pytest.mark.parametrize(
    "issues", [(-300, -300, -300), (-300, -360, -420)], ids=["hour", "hours"]
)
def test_expiry_avoids_shuffle_regardless_of_rows_written_per_task(
    spark, tmp_path, store, issues
):
    old_rows = [
        make_solar_row(km, minute, prediction_date=at(issue))
        for km, issue in enumerate(issues)
        for minute in (0, 30)
    ]
    recent_rows = [
        make_solar_row(km, 30, prediction_date=at(50)) for km in range(len(issues))
    ]
    folder = write_tables(tmp_path / "input", solar_history=old_rows + recent_rows)
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "1b"),
        staged_writes("solar_history") as writes,
    ):
        counts_df = histories.expire_superseded_rows(
            spark, folder, store=f"{store}/a b%20ü"
        )
    assert sum(n_rows for n_rows, _ in writes) == 9 + 3
    assert {n_shuffles for _, n_shuffles in writes} == {0}
    assert tuples(counts_df.selectExpr("sum(n_kept)", "sum(n_deleted)")) == [(6, 3)]


@patch("routecast.operators.ordering.SORTED_ROWS_PER_TASK", 200)
@patch("routecast.operators.ordering.GATHERED_ROWS_PER_TASK", 50)
@pytest.mark.parametrize(
    "n_sites, n_shuffles", [(40, 1), (1, 2)], ids=["even", "one_site"]
)
def test_ranking_splits_large_row_group_across_tasks(
    spark, tmp_path, n_sites, n_shuffles
):
    solar = [
        make_solar_row(
            cell % n_sites, cell // n_sites * 30, prediction_date=at(issue), dni=issue
        )
        for cell in range(200)
        for issue in (10, 30, 20)
    ]
    folder = write_tables(
        tmp_path, solar_history=solar, route_vertices=road(*range(40))
    )
    with patch(
        "routecast.plans.current.latest_per", side_effect=latest_per
    ) as latest_per_spy:
        latest_df = current.current_on_route(spark, folder)
    partition_counts = (
        latest_per_spy.call_args.args[0]
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_counts) <= 200
    assert count_shuffles_with_column(latest_df, "dni") == n_shuffles
    assert_same_rows(latest_df, run_duckdb_query(folder, current_sql.CURRENT_ON_ROUTE))


def test_padding_adds_no_shuffle_when_sites_exceed_broadcast_threshold(spark, tmp_path):
    spans = {1: range(1, 40), 2: range(41), 3: range(7, 8), 4: range(3)}
    folder = write_tables(
        tmp_path,
        solar_history=[
            make_solar_row(km, 0, route_id=n, dni=km) for n in spans for km in spans[n]
        ],
        route_vertices=[
            vertex for n in spans for vertex in road(*range(41), route_id=n)
        ],
        routes=[{"route_id": n, "length_km": 40} for n in (1, 2, 3)],
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "1k"):
        latest_df = current.current_on_route(spark, folder)
        padded_df = current.pad_route_ends(spark, folder)
        assert count_shuffles_with_column(
            padded_df, "dni"
        ) == count_shuffles_with_column(latest_df, "dni")
        assert_same_rows(
            padded_df, run_duckdb_query(folder, current_sql.PAD_ROUTE_ENDS)
        )
