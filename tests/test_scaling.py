"""Tests for cluster scalability: physical plans, data skew, broadcast joins and shared storage."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from routecast import Inputs
from routecast.cluster import (
    broadcast_if_small,
    checkpoint,
    new_scratch_path,
    get_shared_dir,
)
from routecast.jobs.ingest import open_response_ledger, ingest_feed, get_new_responses
from routecast.jobs.maintenance import upsert_current
from routecast.operators.joins import skew_aware_join
from routecast.operators.resampling import resample
from routecast.plans import revisions
from routecast.plans.conditions import compute_daily_insolation
from routecast.plans.fetching import settle_requests
from routecast.queries import current, grids, grids_sql, histories
from routecast.settings import DEFAULT_SETTINGS
from routecast.sources.feeds import SOLAR
from tests.builders import DEFAULT_AS_OF, at, setting, table, write_tables
from tests.compare import assert_same_rows, run_duckdb_query, tuples


@pytest.fixture
def plan(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def n_shuffles(plan_text: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE))


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_checkpoints_and_scratch_paths_use_shared_dir(spark):
    checkpoint(spark.range(3))
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert (
        new_scratch_path(spark).startswith(shared_dir)
        and shared_dir in spark.sparkContext.getCheckpointDir()
    )


@pytest.mark.parametrize(
    "threshold, n_rows, join",
    [
        ("1KB", 64, "BroadcastHashJoin"),
        ("1024b", 65, "SortMergeJoin"),
        ("-1", 1, "SortMergeJoin"),
    ],
)
def test_broadcasts_only_tables_within_threshold(spark, plan, threshold, n_rows, join):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", threshold):
        assert join in plan(
            spark.range(10**6).join(broadcast_if_small(spark.range(n_rows)), "id")
        )


def test_broadcast_if_small_rejects_unbounded_string_columns(spark):
    with pytest.raises(TypeError, match="name"):
        broadcast_if_small(spark.range(1).withColumn("name", F.lit("a")))


def test_grid_matches_reference_sql_with_broadcast_disabled(spark, awkward):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        grid_df = grids.weather_grid(spark, awkward).drop(
            "sun_azimuth_deg", "sun_elevation_deg"
        )
    assert_same_rows(
        grid_df, run_duckdb_query(awkward, grids_sql.WEATHER_GRID_WITHOUT_SUN)
    )


def test_current_forecast_shuffles_only_latest_rows_once(spark, small_sample, plan):
    plan_text = plan(
        current.newest(Inputs(spark, small_sample)).select("valid_time", "dni")
    )
    assert n_shuffles(plan_text) == 1 and re.search(
        r"row_number\(\), 1, Partial", plan_text
    )
    assert "air_temp" not in plan_text and "Python" not in plan_text


@pytest.mark.parametrize("n_copies", [0, 8000])
def test_skew_aware_join_keeps_duplicates_spread_across_partitions(spark, n_copies):
    keys_df = spark.range(-n_copies, 4000, numPartitions=12).selectExpr(
        "greatest(id, 0L) AS key"
    )
    lookup_df = checkpoint(
        keys_df.groupBy("key").count().filter("key <> 5").selectExpr("*", "-key AS a")
    )
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "1k"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        joined_df = skew_aware_join(keys_df, lookup_df, ["key"], "count").filter(
            "a = -key"
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == n_copies + 3999 and max(partition_sizes) <= 1000


def test_skewed_route_partition_is_split_with_broadcast_disabled(spark, plan):
    cells_df = spark.range(20_000).selectExpr(
        "if(id % 3 = 0, id % 50, 1L) AS route_id",
        *(f"double(id) AS {name}" for name in ("distance_km", "dni", "dhi")),
        *(f"timestamp_seconds(id) AS {name}" for name in ("valid_time", "period_end")),
    )
    routes_df = table(
        spark, "routes", [{"route_id": route_id} for route_id in range(50)]
    )
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.forceOptimizeSkewedJoin", "false"),
        setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
        ),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k"),
    ):
        insolation_df = compute_daily_insolation(cells_df.repartition(4), routes_df)
        assert len(insolation_df.collect()) == 20_000
        assert "skew=true" in plan(insolation_df)


def test_lookback_filter_is_pushed_down(spark, small_sample, plan):
    recent_df = Inputs(spark, small_sample).recent(
        SOLAR, DEFAULT_SETTINGS.cutoff(DEFAULT_AS_OF)
    )
    assert re.search(r"PushedFilters: .*GreaterThan\(prediction_date", plan(recent_df))


def test_blending_feeds_adds_one_shuffle(spark, small_sample, plan):
    assert n_shuffles(plan(current.blend_feeds(spark, small_sample))) == 3


def test_sun_position_uses_no_python_udfs(spark, small_sample, plan):
    assert not re.search(
        "Python|Arrow", plan(histories.sun_position(spark, small_sample))
    )


@pytest.mark.parametrize(
    "name, query, shuffles",
    [
        ("responses", settle_requests, 1),
        ("solar_history", revisions.versions, 2),
        ("solar_history", revisions.lagged_ensemble, 2),
    ],
)
def test_duplicates_are_dropped_before_first_shuffle(
    spark, plan, name, query, shuffles
):
    plan_text = plan(query(table(spark, name, [{"period_end": at(60)}] * 2)))
    assert n_shuffles(plan_text) == shuffles
    assert plan_text.index("row_number(), 1, Partial") < plan_text.index(") Exchange")


def test_ingested_responses_are_dropped_before_first_shuffle(
    spark, tmp_path, store, plan
):
    responses = [{"batch_at": at(minute), "body": "{}"} for minute in (0, 10, 20)]
    initial_inputs, updated_inputs = (
        Inputs(spark, write_tables(tmp_path / str(count), responses=responses[:count]))
        for count in (2, 3)
    )
    for target_table in (
        ingest_feed(initial_inputs, store, SOLAR).history,
        upsert_current(initial_inputs, store),
    ):
        new_responses_df = get_new_responses(
            updated_inputs.responses, open_response_ledger(target_table)
        )
        plan_text = plan(new_responses_df)
        assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(batch_at", plan_text)
        assert plan_text.index(") BroadcastHashJoin") < plan_text.index(") Exchange")
        assert tuples(new_responses_df, "request_id") == [(3,)]


def test_resample_distributes_large_grid_across_partitions(spark):
    distance_col = (F.col("id") * 1.0).alias("distance_km")
    points_df = spark.range(200).select(
        F.lit(1).alias("key"), distance_col, F.lit(at(600)).alias("valid_time")
    )
    time_bounds = {"start_time": F.lit(at(0)), "end_time": F.lit(at(600))}
    sites_df = points_df.selectExpr("key", "distance_km AS position_km").withColumns(
        time_bounds
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        points_df = points_df.withColumn("a", F.lit(1.0))
        cells_df = resample(
            points_df,
            sites_df,
            ["key"],
            ["a"],
            DEFAULT_SETTINGS.step,
            rows_per_tile=100,
        )
        partition_sizes = [
            row["count"]
            for row in cells_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert (
        sum(partition_sizes) == 200 * 41
        and max(partition_sizes) < sum(partition_sizes) / 4
    )
