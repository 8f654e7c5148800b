"""Tests that streaming matches batch results regardless of batching, order, duplicates and restarts."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from routecast import Inputs
from routecast.queries.grids_sql import WEATHER_GRID_WITHOUT_SUN
from routecast.sources.feeds import SOLAR
from routecast.sources.history import HistoryTable
from routecast.streaming import forecast, monitoring
from tests.builders import (
    make_arrow_table,
    at,
    make_solar_row,
    road,
    table,
    write_tables,
)
from tests.compare import tuples


def append_parquet_file(folder: Path, arrow_table) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table, folder / f"{len(list(folder.iterdir()))}.parquet")


def test_late_rate_limit_response_merges_two_episodes(spark, tmp_path, store):
    inputs = Inputs(spark, responses=str(tmp_path / "landing"))

    def ingest_and_get_episodes(*minutes):
        rows = [
            {"response_id": int(t * 100), "status": 429, "received_at": at(t)}
            for t in minutes
        ]
        append_parquet_file(tmp_path / "landing", make_arrow_table("responses", rows))
        monitoring.track_rate_limits(inputs, store).awaitTermination()
        episodes_df = monitoring.open_episode_table(spark, store).read_combined()
        return tuples(episodes_df, "first_at", "last_at", "n_refusals")

    assert len(ingest_and_get_episodes(0, 4, 6.01)) == 3
    assert ingest_and_get_episodes(2, 4) == [(at(0), at(4), 3), (at(6.01), at(6.01), 1)]


def test_micro_batch_writes_only_incoming_rows(spark, tmp_path, store):
    static_dir = write_tables(
        tmp_path / "static", route_vertices=road() + road(route_id=2)
    )
    inputs = Inputs(spark, static_dir, solar_history=str(tmp_path / "landing"))
    initial_rows = [
        make_solar_row(km, 0, route_id=route_id, dni=1)
        for km in (0, 10, 20)
        for route_id in (1, 2)
    ]
    for rows in (initial_rows, [make_solar_row(0, 0, prediction_date=at(5), dni=2)]):
        append_parquet_file(
            tmp_path / "landing", make_arrow_table("solar_history", rows)
        )
        forecast.track_current(inputs, store).awaitTermination()
    current_table = forecast.open_current_table(spark, store)
    assert tuples(
        current_table.read(current_table.folders[-1:]), "route_id", "dni"
    ) == [(1, 2)]
    combined_rows = tuples(current_table.read_combined())
    current_table.compact()
    assert (
        len(combined_rows) == 6
        and tuples(current_table.read()) == combined_rows
        and len(current_table.folders) == 1
    )


def test_stream_reads_only_committed_rows(spark, tmp_path, store):
    static_dir = write_tables(
        tmp_path / "static", solar_history=[make_solar_row(10, 0, dni=2)]
    )
    history = HistoryTable(spark, f"{store}/solar_history", SOLAR)
    history.append(table(spark, "solar_history", [make_solar_row(0, 0, dni=1)]))
    history.stage(
        table(spark, "solar_history", [make_solar_row(0, 0, ingest_seq=9, dni=999)])
    )
    history.adopt(f"{static_dir}/solar_history.parquet")
    inputs = Inputs(spark, static_dir, solar_history=history.path)
    forecast.track_current(inputs, store).awaitTermination()
    current_df = forecast.open_current_table(spark, store).read_combined()
    assert tuples(current_df, "distance_km", "dni") == [(0, 1), (10, 2)]

    # A single stream can read from both a HistoryTable and a plain Parquet directory.
    forecast.verify_temperatures(inputs, store).awaitTermination()
    assert forecast.open_score_table(spark, store).read_combined().isEmpty()
