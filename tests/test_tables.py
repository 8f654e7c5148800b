"""Tests for stored tables and inputs: atomic commits, partition pruning and schema validation."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from routecast import Inputs, SchemaError
from routecast.operators.ordering import latest_per
from routecast.plans.units import normalize_feeds
from routecast.sources.feeds import SOLAR
from routecast.sources.history import HistoryTable
from routecast.sources.partitions import partition_by_day
from routecast.sources.table import Table
from tests.builders import NAN, at, table
from tests.compare import tuples

BY_DAY = partition_by_day("day", "time")


def make_entries_df(spark, *rows):
    timestamped_rows = [(key, at(day * 1440), value) for key, day, value in rows]
    return spark.createDataFrame(
        timestamped_rows, "key string, time timestamp, value int"
    )


def test_staged_rows_are_invisible_until_committed(spark, store):
    target_table = Table(spark, store, BY_DAY)
    target_table.append(make_entries_df(spark, ("a", 0, 1)))
    staged_folders = target_table.stage(make_entries_df(spark, ("b", 0, 2)))
    assert tuples(Table(spark, store).read(), "key") == [("a",)]
    assert target_table.unused_folders() == [
        f"{store}/{folder}" for folder in staged_folders
    ]
    target_table.commit(staged_folders)
    assert tuples(Table(spark, store).read(), "key") == [("a",), ("b",)]


def test_concurrent_writer_cannot_overwrite_earlier_commit(spark, store):
    first_writer = Table(spark, store)
    second_writer = Table(spark, store)
    first_writer.append(make_entries_df(spark, ("a", 0, 1)))
    with pytest.raises(FileExistsError):
        second_writer.append(make_entries_df(spark, ("b", 0, 2)))
    assert tuples(Table(spark, store).read(), "key") == [("a",)]


def test_merge_rewrites_only_affected_partitions(spark, store):
    target_table = Table(spark, store, BY_DAY)
    target_table.append(make_entries_df(spark, ("a", 0, 1), ("b", 1, 1), ("c", 1, 1)))
    unaffected_folder, affected_folder = target_table.folders
    target_table.merge(
        make_entries_df(spark, ("b", 1, 5)),
        lambda df: latest_per(df, ["key"], ["value"]),
    )
    assert (
        unaffected_folder in target_table.folders
        and affected_folder not in target_table.folders
    )
    assert tuples(target_table.read(), "key", "value") == [("a", 1), ("b", 5), ("c", 1)]


def test_append_unseen_deduplicates_null_keys(spark, store):
    target_table = Table(spark, store, BY_DAY)
    for value in (1, 2):
        target_table.append_unseen(
            make_entries_df(spark, (None, 0, value), (f"k{value}", 0, value)), ["key"]
        )
    assert tuples(target_table.read(), "key", "value") == [
        (None, 1),
        ("k1", 1),
        ("k2", 2),
    ]


def test_history_supports_mixed_schemas_and_prunes_old_partitions(spark, store):
    rows = [
        {"prediction_date": at(-200), "dni": 1, "dni10": 1},
        {"prediction_date": at(-60), "dni": 2, "dni10": 1},
        {"prediction_date": at(-59), "dni": 3, "dni10": NAN},
        {"prediction_date": at(900), "dni": 4},
    ]
    history = HistoryTable(spark, store, SOLAR)
    history.append_by_kind(table(spark, "solar_history", rows))
    recent_df = Inputs(spark, solar_history=store).recent(SOLAR, at(-60))
    assert tuples(recent_df, "dni", "dni10") == [(3, None), (4, None)]
    files = sorted(
        recent_df.inputFiles(), key=lambda path: path.partition("issue_hour=")[2]
    )
    assert ["dni10" in spark.read.parquet(path).columns for path in files] == [
        True,
        False,
    ]


def test_external_history_is_normalized_to_feed_schema(spark, store):
    issue_time_col = F.lit(datetime(2026, 11, 1).isoformat()).cast("timestamp_ntz")
    external_df = table(spark, "solar_history", [{"wind_speed": 3}]).withColumns(
        {"prediction_date": issue_time_col, "zenith": F.lit(40), "route_id": F.lit(1)}
    )
    external_df.withColumnRenamed("wind_speed", "windSpeed").write.parquet(store)
    history_df = Inputs(spark, solar_history=store).solar_history
    assert dict(history_df.dtypes) == SOLAR.schema
    assert tuples(history_df, "prediction_date", "wind_speed") == [(at(0), 3)]


def test_schema_error_reports_column_with_wrong_type(spark):
    met_df = table(spark, "met_history", [{}]).withColumn("temperature", F.lit("warm"))
    with pytest.raises(
        SchemaError, match="met_history: column temperature must be double"
    ):
        normalize_feeds(table(spark, "solar_history", [{}]), met_df)
