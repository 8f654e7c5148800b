"""Cluster utilities: shared storage, checkpoints, size-checked broadcasts, concurrent actions."""

import re
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_FIXED_WIDTH_TYPES = {
    "boolean",
    "int",
    "bigint",
    "double",
    "date",
    "timestamp",
    "timestamp_ntz",
}
_BYTES_PER_FIELD = 8


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A single-machine session without that setting gets a temporary folder. On a cluster the setting
    is required, since a machine's own disk disappears with it.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="routecast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/routecast-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_all(*dfs: DataFrame) -> list[DataFrame]:
    """Checkpoint several independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(checkpoint, df) for df in dfs)
    )


def fits_broadcast(rows: DataFrame, min_threshold_bytes: int = 0) -> bool:
    """Check whether the exact size of stored or checkpointed rows fits the broadcast threshold.

    ``min_threshold_bytes`` raises the session's threshold for joins whose other side is very
    expensive to shuffle. It has no effect if the session has broadcast joins disabled.

    Raises:
        TypeError: if a column is not fixed-width, since the row count would not bound the size.
    """
    if variable_width_columns := [
        name for name, dtype in rows.dtypes if dtype not in _FIXED_WIDTH_TYPES
    ]:
        raise TypeError(f"Cannot bound the size of {', '.join(variable_width_columns)}")
    row_bytes = _BYTES_PER_FIELD * (len(rows.columns) + 1)
    threshold = get_conf_bytes(
        rows.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )
    return threshold >= 0 and rows.count() * row_bytes <= max(
        threshold, min_threshold_bytes
    )


def broadcast_if_small(rows: DataFrame, min_threshold_bytes: int = 0) -> DataFrame:
    """Add a broadcast hint to stored or checkpointed rows if ``fits_broadcast`` allows it.

    Checking the size up front avoids shuffling the other side, which adaptive query execution (AQE)
    would already have started. Larger tables use a sort-merge join, where AQE splits skewed keys.
    """
    return (
        F.broadcast(rows)
        if fits_broadcast(rows, min_threshold_bytes)
        else rows.hint("merge")
    )


def prepare_lookup_table(rows: DataFrame) -> DataFrame:
    """Checkpoint the smaller side of a join and broadcast it if it fits the threshold."""
    return broadcast_if_small(checkpoint(rows))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a Spark config value such as ``10485760b``, ``64MB`` or ``-1`` in bytes."""
    value = spark.conf.get(key).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", value).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
