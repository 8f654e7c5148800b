"""Partitioning schemes for stored tables."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routecast.functions.times import to_local_date

# Format of hourly partition values. A daily value is a prefix of that day's hourly values.
HOUR_PARTITION_FORMAT = "%Y%m%d%H"

# Below this average number of rows per file, a shuffle to avoid small files is worth the cost.
FEW_ROWS_PER_FILE = 5_000


class Partitioning(NamedTuple):
    """The layout of a table's partition folders.

    Attributes:
        name: the partition column name, as in ``<name>=<value>``.
        value: builds the expression for a row's integer partition value. A folder also covers
            every value that has its own value as a prefix, so a day covers its hours.
        shares: the number of salt buckets, by hash of ``route_id``, that each partition is split
            into for writing, so that a few large partitions still spread over many tasks.
        order: the sort columns within each file, which enable data skipping when filtered on.
        arrives_grouped: whether the input is already well distributed and needs no shuffle.
    """

    name: str
    value: Callable[[], Column]
    shares: int = 1
    order: tuple[str, ...] = ()
    arrives_grouped: bool = False

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add the partition column and distribute the rows for writing."""
        keyed_df = df.withColumn(self.name, self.value())
        if self.arrives_grouped:
            return (
                keyed_df.sortWithinPartitions(self.name, *self.order)
                if self.order
                else keyed_df
            )
        salt = (
            F.pmod(F.xxhash64("route_id"), F.lit(self.shares))
            if self.shares > 1
            else F.lit(0)
        )
        # Rebalancing coalesces small partitions into few files and splits skewed ones across tasks.
        rebalanced_df = keyed_df.withColumn("_share", salt).hint(
            "rebalance", self.name, "_share"
        )
        return rebalanced_df.drop("_share").sortWithinPartitions(self.name, *self.order)

    def in_place(self) -> "Partitioning":
        """Return a copy of this partitioning that writes without a shuffle."""
        return self._replace(arrives_grouped=True)

    def fitted_to(self, df: DataFrame) -> "Partitioning":
        """Return ``in_place()``, unless skipping the shuffle would write too many small files.

        ``df`` should be stored or checkpointed, since this runs an action on it.
        """
        n_rows, n_files, n_partitions = (
            df.select(F.spark_partition_id().alias("task"), self.value().alias("value"))
            .groupBy("task", "value")
            .count()
            .agg(F.sum("count"), F.count("*"), F.size(F.collect_set("value")))
            .first()
        )
        max_files = max(n_partitions, (n_rows or 0) / FEW_ROWS_PER_FILE)
        return self.in_place() if n_files <= max_files else self


def partition_by_hour(name: str, timestamp_col: str, shares: int = 1) -> Partitioning:
    """Partition by the UTC hour of a timestamp column, e.g. 2026110109."""

    def to_hour_key() -> Column:
        hour = F.pmod(F.floor(F.unix_seconds(timestamp_col) / 3600), F.lit(24))
        return _to_date_key(timestamp_col) * 100 + hour

    return Partitioning(name, to_hour_key, shares)


def partition_by_day(name: str, timestamp_col: str, shares: int = 1) -> Partitioning:
    """Partition by the UTC date of a timestamp column, e.g. 20261101."""
    return Partitioning(name, lambda: _to_date_key(timestamp_col), shares)


def partition_by_hash(name: str, key: str, buckets: int) -> Partitioning:
    """Hash-partition by ``key`` into a fixed number of buckets, each sorted by that key."""
    # Offset by a power of ten so all bucket IDs have equal length and none is a prefix of another.
    offset = 10 ** len(str(buckets))
    return Partitioning(
        name, lambda: F.pmod(F.xxhash64(key), F.lit(buckets)) + offset, order=(key,)
    )


def partition_value(folder: str) -> str:
    """Return a folder's partition value, or "" for an unpartitioned one, which may hold any row."""
    return folder.rpartition("/")[2].partition("=")[2]


def _to_date_key(timestamp_col: str) -> Column:
    """Return the date as a yyyyMMdd integer, far cheaper to compute and sort than a string."""
    date = to_local_date(timestamp_col)
    return (F.year(date).cast("bigint") * 100 + F.month(date)) * 100 + F.day(date)


BY_ISSUE_HOUR = partition_by_hour("issue_hour", "prediction_date", shares=4)
BY_ISSUE_DAY = partition_by_day("issue_day", "prediction_date", shares=32)
BY_PERIOD_DAY = partition_by_day("period_day", "period_end", shares=4)
BY_ROUTE_BUCKET = partition_by_hash("route_bucket", "route_id", buckets=16)
