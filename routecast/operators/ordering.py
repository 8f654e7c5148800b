"""Order-dependent operators that stay parallel under key skew."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GATHERED_ROWS_PER_TASK = 1_000_000

# Sorting this many history rows takes about 400 MB. Beyond that, a shuffle is worth its cost.
SORTED_ROWS_PER_TASK = 2_000_000


def latest_per(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the full row that ranks highest by ``order`` for each key; nulls rank lowest.

    Spark applies this top-1 filter before the shuffle as well, so a hot key sends one row per task.
    """
    rank_window = Window.partitionBy(*keys).orderBy(*map(F.desc, order))
    return (
        rows.withColumn("_rank", F.row_number().over(rank_window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def deduplicate_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, assuming that rows with the same key are identical.

    This shuffles whole rows, whereas ``dropDuplicates`` would aggregate every column separately.
    """
    return latest_per(rows, keys, keys[:1])


def can_sort_without_shuffle(rows: DataFrame) -> bool:
    """Whether no task that reads these stored rows gets more than ``SORTED_ROWS_PER_TASK``."""
    # Collects only one count per partition to the driver.
    partition_counts = rows.groupBy(F.spark_partition_id()).count().collect()
    return all(
        partition["count"] <= SORTED_ROWS_PER_TASK for partition in partition_counts
    )


def repartition_if_small(
    rows: DataFrame,
    key: str,
    row_counts: DataFrame,
    secondary_keys: Sequence[Column | str] = (),
) -> DataFrame:
    """Repartition by ``key`` so that all windows within a key share one shuffle.

    ``row_counts`` has the key and ``n_rows``, which is summed if a key appears more than once. If
    any key is too large for one task, each downstream window shuffles by its own finer-grained
    keys. In that case the input is returned unchanged, or is repartitioned by ``key`` and
    ``secondary_keys`` if those are given.
    """
    key_counts = row_counts.groupBy(key).agg(F.sum("n_rows").alias("n_rows"))
    max_key_rows, total_rows = key_counts.agg(F.max("n_rows"), F.sum("n_rows")).first()
    if not total_rows or (max_key_rows > GATHERED_ROWS_PER_TASK and not secondary_keys):
        return rows
    partition_keys = (
        [key, *secondary_keys] if max_key_rows > GATHERED_ROWS_PER_TASK else [key]
    )
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        n_cores * math.ceil(total_rows / (n_cores * GATHERED_ROWS_PER_TASK)),
        *partition_keys,
    )


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the key's preceding row (null for the first).

    ``block`` must be non-decreasing in ``order``. It splits each key into blocks that are sorted
    independently; only the last row of each block is sorted across the whole key.
    """
    block_keys = [*keys, "_block"]
    payload = F.struct(*columns)
    blocked_df = rows.withColumn("_block", block)
    prev_block_rows = (
        blocked_df.groupBy(*block_keys)
        .agg(F.max_by(payload, F.struct(*order)).alias("_carried"))
        .withColumn(
            "_carried",
            F.lag("_carried").over(Window.partitionBy(*keys).orderBy("_block")),
        )
    )
    prev_in_block = F.lag(payload).over(Window.partitionBy(*block_keys).orderBy(*order))
    return blocked_df.join(prev_block_rows, block_keys).select(
        *rows.columns, F.coalesce(prev_in_block, "_carried").alias("previous")
    )


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    output_col: str,
) -> DataFrame:
    """Add a zero-based row number per key by ``order``. See ``with_previous`` for ``block``."""
    block_keys = [*keys, "_block"]
    blocked_df = rows.withColumn("_block", block)
    cumulative_count = F.sum("count").over(Window.partitionBy(*keys).orderBy("_block"))
    offsets = (
        blocked_df.groupBy(*block_keys)
        .count()
        .select(*block_keys, (cumulative_count - F.col("count")).alias("_offset"))
    )
    block_row_number = F.row_number().over(
        Window.partitionBy(*block_keys).orderBy(*order)
    )
    return blocked_df.join(offsets, block_keys).select(
        *rows.columns, (F.col("_offset") + block_row_number - 1).alias(output_col)
    )


def rank_axis_values(rows: DataFrame, keys: Sequence[str], axis_col: str) -> DataFrame:
    """Return distinct values per key, with ``<axis_col>_rank`` from 0 and ``<axis_col>_count``."""
    key_window = Window.partitionBy(*keys)
    return (
        rows.select(*keys, axis_col)
        .distinct()
        .withColumn(
            f"{axis_col}_rank", F.row_number().over(key_window.orderBy(axis_col)) - 1
        )
        .withColumn(f"{axis_col}_count", F.count("*").over(key_window).cast("int"))
    )
