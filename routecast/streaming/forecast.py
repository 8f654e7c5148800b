"""Streaming jobs that maintain the current forecast and the temperature scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from routecast.functions.numbers import nan_as_null
from routecast.operators.ordering import latest_per
from routecast.plans.current import get_required_columns
from routecast.plans.sites import SERIES_HASH_COLUMN, SitePlacement
from routecast.plans.units import with_valid_time
from routecast.plans.verification import get_latest_entries, build_temperature_entries
from routecast.schemas import ROUTE_CELL_KEYS
from routecast.settings import DEFAULT_SETTINGS, Settings
from routecast.sources.feeds import MET, SOLAR
from routecast.sources.history import get_recency_columns
from routecast.sources.incremental import AggregateTable
from routecast.sources.inputs import Inputs
from routecast.sources.partitions import BY_PERIOD_DAY
from routecast.streaming.batches import CATCH_UP, Pace, start


def open_current_table(spark: SparkSession, store: str) -> AggregateTable:
    """Open the output table of ``track_current``."""

    def get_latest_records(df: DataFrame) -> DataFrame:
        return latest_per(df, ROUTE_CELL_KEYS, get_recency_columns(df))

    return AggregateTable(
        spark, f"{store}/solar_on_route", BY_PERIOD_DAY, get_latest_records
    )


def track_current(
    inputs: Inputs,
    store: str,
    pace: Pace = CATCH_UP,
    settings: Settings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Maintain the latest solar row per route distance and period, regardless of arrival order."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        on_route_df = SitePlacement(
            batch_df, inputs.read("route_vertices"), settings
        ).for_ranking()
        updates_df = with_valid_time(
            nan_as_null(on_route_df.drop(SERIES_HASH_COLUMN), SOLAR.measures), SOLAR
        )
        open_current_table(inputs.spark, store).update(updates_df, batch_id)

    source_transforms = {
        SOLAR.history: lambda df: df.select(get_required_columns(df, SOLAR))
    }
    return start(
        inputs,
        source_transforms,
        process_batch,
        f"{store}/progress/track_current",
        pace,
    )


def open_score_table(spark: SparkSession, store: str) -> AggregateTable:
    """Open the output table of ``verify_temperatures``.

    A cell may still be missing its forecast or its estimate.
    """

    def compute_scores(entries_df: DataFrame) -> DataFrame:
        latest_df = get_latest_entries(entries_df, ["forecast", "estimate"])
        return latest_df.selectExpr(
            "*", "forecast.degrees - estimate.degrees AS temp_error"
        )

    return AggregateTable(
        spark, f"{store}/temperature_scores", BY_PERIOD_DAY, compute_scores
    )


def verify_temperatures(
    inputs: Inputs, store: str, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Score each cell's latest met forecast against its latest solar estimate as both stream in."""

    def process_batch(entries_df: DataFrame, batch_id: int) -> None:
        open_score_table(inputs.spark, store).update(entries_df, batch_id)

    source_transforms = {
        MET.history: lambda df: build_temperature_entries(
            df, "temperature", "forecast", ahead=True
        ),
        SOLAR.history: lambda df: build_temperature_entries(
            df, "air_temp", "estimate", ahead=False
        ),
    }
    return start(
        inputs,
        source_transforms,
        process_batch,
        f"{store}/progress/verify_temperatures",
        pace,
    )
