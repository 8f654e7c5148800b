"""Feed history tables, which store every forecast issue partitioned by issue time."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routecast.cluster import run_concurrently
from routecast.functions.numbers import nan_as_null
from routecast.functions.times import as_utc
from routecast.schemas import QUANTILE_COLUMNS, SchemaError
from routecast.sources.feeds import Feed
from routecast.sources.partitions import (
    BY_ISSUE_DAY,
    BY_ISSUE_HOUR,
    HOUR_PARTITION_FORMAT,
    partition_value,
)
from routecast.sources.table import Table

# Imported rows have only ingest_seq and ingested rows only the other columns. Nulls sort first, so
# ingested rows override imported ones; "live" sorts after "forecast", so estimates override forecasts.
_INGEST_ORDER_COLUMNS = (
    "product",
    "request_id",
    "response_id",
    "record_no",
    "ingest_seq",
)


def get_ingest_order_columns(history_df: DataFrame) -> list[str]:
    """Return the columns that identify history rows and define their ingest order within an issue."""
    if not {"ingest_seq", "record_no"} & set(history_df.columns):
        raise SchemaError("history: required column ingest_seq is missing")
    return [name for name in _INGEST_ORDER_COLUMNS if name in history_df.columns]


def get_recency_columns(history_df: DataFrame) -> list[str]:
    """Return the sort columns that determine the latest row: issue time, then ingest order."""
    return ["prediction_date", *get_ingest_order_columns(history_df)]


def filter_issued_after(history_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return rows issued strictly after ``cutoff``, including those with future issue times."""
    return history_df.filter(F.col("prediction_date") > F.lit(as_utc(cutoff)))


class HistoryTable(Table):
    """A feed's history table, partitioned by hour on append and by day after compaction."""

    holds_series = True

    def __init__(self, spark: SparkSession, path: str, feed: Feed) -> None:
        super().__init__(spark, path, BY_ISSUE_HOUR, feed.schema)
        self.feed = feed

    def folders_until(self, cutoff: datetime) -> set[str]:
        """Return the partition folders that cannot contain issues newer than ``cutoff``."""
        cutoff_hour = as_utc(cutoff).strftime(HOUR_PARTITION_FORMAT)
        partition_values = {folder: partition_value(folder) for folder in self.folders}
        return {
            folder
            for folder, value in partition_values.items()
            if value < cutoff_hour[: len(value)]
        }

    def read_after(self, cutoff: datetime) -> DataFrame:
        """Read issues newer than ``cutoff``, pruning older partitions and converting NaN to null."""
        recent_folders = sorted(set(self.folders) - self.folders_until(cutoff))
        return nan_as_null(
            filter_issued_after(self.read(recent_folders), cutoff), self.feed.fields
        )

    @staticmethod
    def is_daily(folder: str) -> bool:
        """Return whether ``folder`` is a daily partition created by compaction."""
        return f"/{BY_ISSUE_DAY.name}=" in folder

    def stage_stored(self, df: DataFrame) -> list[str]:
        """Stage rows read from files or a checkpoint, avoiding a shuffle if their order allows."""
        return self.stage(df, self.partitioning.fitted_to(df))

    def append_by_kind(self, df: DataFrame) -> None:
        """Append solar rows with the feed's source schemas, omitting quantile columns for estimates."""
        has_quantiles = F.coalesce(*QUANTILE_COLUMNS).isNotNull()
        forecast_folders, estimate_folders = run_concurrently(
            self.spark,
            lambda: self.stage(df.filter(has_quantiles)),
            lambda: self.stage(df.filter(~has_quantiles).drop(*QUANTILE_COLUMNS)),
        )
        self.commit(forecast_folders + estimate_folders)
