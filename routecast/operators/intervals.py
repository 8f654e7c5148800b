"""Range joins between events and time intervals, and merging of overlapping or nearby intervals."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routecast.functions.times import floor_time, to_micros, micros_between


def within_time_range(df: DataFrame, time_col: str) -> Column:
    """Return a pushdown-friendly predicate limiting ``time_col`` to its min/max range in ``df``."""
    bounds = df.agg(
        F.unix_micros(F.min(time_col)), F.unix_micros(F.max(time_col))
    ).first()
    return F.col(time_col).between(
        *(F.timestamp_micros(F.lit(bound).cast("bigint")) for bound in bounds)
    )


def interval_join(
    intervals: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    bound_cols: tuple[str, str],
    time_col: str,
    bucket_size: timedelta,
) -> DataFrame:
    """Join intervals to same-key events whose ``time_col`` is within ``bound_cols``, inclusive.

    A time bucket is added to the join key, so each interval is compared with nearby events rather
    than the key's full history. A ``bucket_size`` close to the typical interval length works best.
    """
    first_bucket, last_bucket = (
        F.unix_micros(floor_time(bound, bucket_size)) for bound in bound_cols
    )
    buckets = F.explode(
        F.sequence(
            first_bucket, last_bucket, F.lit(to_micros(bucket_size)).cast("bigint")
        )
    )
    return (
        events.withColumn("_bucket", F.unix_micros(floor_time(time_col, bucket_size)))
        .join(intervals.withColumn("_bucket", buckets), [*keys, "_bucket"])
        .filter(f"{time_col} >= {bound_cols[0]} AND {time_col} <= {bound_cols[1]}")
        .drop("_bucket")
    )


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], max_gap: timedelta, weight_col: str
) -> DataFrame:
    """Merge each key's intervals (``first_at``, ``last_at``) that are at most ``max_gap`` apart.

    ``weight_col`` is summed. Intervals that start in the same ``max_gap``-sized bucket always
    merge, so they are pre-aggregated before the shuffle, limiting a hot key to one row per bucket.
    """
    aggregations = (
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum(weight_col).alias(weight_col),
    )
    time_window = Window.partitionBy(*keys).orderBy("first_at")
    prev_max_end = F.max("last_at").over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy(*keys, floor_time("first_at", max_gap).alias("_slot"))
        .agg(*aggregations)
        .withColumn(
            "_breaks", micros_between(prev_max_end, "first_at") > to_micros(max_gap)
        )
        .withColumn("_group", F.count_if("_breaks").over(time_window))
        .groupBy(*keys, "_group")
        .agg(*aggregations)
        .drop("_group")
    )
