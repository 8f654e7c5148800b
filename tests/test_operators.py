"""Tests for the ordering, join and interval operators on small tables with known results."""

import random
from datetime import timedelta

from pyspark.sql import functions as F

from routecast.operators.intervals import interval_join, merge_intervals
from routecast.operators.joins import repeat_for, splittable_join
from routecast.operators.ordering import latest_per, with_row_number, with_previous
from tests.builders import at
from tests.compare import tuples

MINUTE = timedelta(minutes=1)


def test_latest_per_returns_entire_latest_row_including_nulls(spark):
    rows = [
        (1, 9, 9, 100, 80),
        (1, 10, 1, 110, 90),
        (1, 10, 2, 120, None),
        (1, None, 99, 0, 0),
    ]
    df = spark.createDataFrame(rows, "key int, issue int, stored int, a int, b int")
    assert tuples(latest_per(df, ["key"], ["issue", "stored"]), "a", "b") == [
        (120, None)
    ]


def test_row_number_and_lag_span_block_boundaries(spark):
    values_by_key = {1: [-7, 0, 1, 2, 3, 4, 50, 51], 2: [3]}
    rows = [(key, n) for key, values in values_by_key.items() for n in values]
    df = spark.createDataFrame(rows, "key int, n int")
    block = F.floor(F.col("n") / 3)
    numbered_df = with_row_number(df, ["key"], ["n"], block, "place")
    lagged_df = with_previous(numbered_df, ["key"], ["n"], block, ["n"])
    assert tuples(
        lagged_df.selectExpr("key", "n", "place", "previous.n AS before")
    ) == [
        (key, n, index, values[index - 1] if index else None)
        for key, values in values_by_key.items()
        for index, n in enumerate(values)
    ]


def test_skew_joins_match_plain_join(spark):
    left_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "key int, a string"
    )
    right_df = spark.range(40).selectExpr("int(id % 2) AS key", "id DIV 4 AS occasion")
    expected_df = left_df.join(right_df.distinct(), "key")
    assert (
        tuples(repeat_for(left_df, right_df, ["key"], salts=3))
        == tuples(expected_df)
        != []
    )
    assert tuples(splittable_join(left_df, right_df.distinct(), ["key"])) == tuples(
        expected_df
    )


def test_interval_join_matches_events_within_inclusive_bounds(spark):
    minutes = range(-20, 40, 3)
    spans = [(-20, -20), (-11, 10), (2, 3), (0, 100)]
    events_df = spark.createDataFrame(
        [(1, at(minute)) for minute in minutes], "key int, time timestamp"
    )
    intervals_df = spark.createDataFrame(
        [(1, at(low), at(high)) for low, high in spans],
        "key int, low timestamp, high timestamp",
    )
    joined_df = interval_join(
        intervals_df, events_df, ["key"], ("low", "high"), "time", 10 * MINUTE
    )
    assert tuples(joined_df, "low", "time") == sorted(
        (at(low), at(minute))
        for low, high in spans
        for minute in minutes
        if low <= minute <= high
    )


def test_merge_intervals_combines_nested_and_nearby_intervals(spark):
    spans = [(0, 30), (5, 6), (20, 21), (32, 32), (34.5, 35)]
    intervals_df = spark.createDataFrame(
        [(1, at(low), at(high), 1) for low, high in spans],
        "key int, first_at timestamp, last_at timestamp, n int",
    )
    merged_df = merge_intervals(intervals_df, ["key"], 2 * MINUTE, "n")
    assert tuples(merged_df) == [(1, at(0), at(32), 4), (1, at(34.5), at(35), 1)]
