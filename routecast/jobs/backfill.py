"""Backfill grid snapshots for past runs."""

import logging
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routecast.cluster import checkpoint
from routecast.plans.grid import CONTINUOUS_COLUMNS
from routecast.plans.runs import RUN_GRID_KEY_SCHEMA, deduplicate_runs, run_grids
from routecast.settings import DEFAULT_SETTINGS, Settings
from routecast.sources.feeds import SOLAR
from routecast.sources.incremental import IdempotencyLedger
from routecast.sources.inputs import Inputs
from routecast.sources.partitions import partition_by_hash
from routecast.sources.table import Table

log = logging.getLogger(__name__)

SLICE_DURATION = timedelta(days=2)

_EPOCH = datetime.fromtimestamp(0, timezone.utc)

# Each snapshot is a contiguous row range within sorted files. One partition per run would create
# millions of small files, which take several times longer to write than the grids take to compute.
# Grids are far larger than their inputs, so they are written without an extra shuffle.
_RUN_PARTITIONING = partition_by_hash("run_bucket", "run_id", buckets=32).in_place()


def open_snapshot_table(spark: SparkSession, store: str) -> Table:
    """Open the table of grid snapshots for all runs, keyed by ``run_id``."""
    return Table(
        spark,
        f"{store}/run_grids",
        _RUN_PARTITIONING,
        RUN_GRID_KEY_SCHEMA,
        CONTINUOUS_COLUMNS,
    )


def backfill_runs(
    inputs: Inputs,
    store: str,
    settings: Settings = DEFAULT_SETTINGS,
    slice_length: timedelta = SLICE_DURATION,
) -> Table:
    """Backfill missing grid snapshots from the forecasts issued as of each run's time.

    Runs are processed in time slices of ``as_of``. Each slice reads only the forecast issues
    visible to it and commits separately, so an interruption loses at most one slice. Snapshots are
    written atomically and never rewritten. A run with no usable forecast gets no snapshot and is
    not retried.
    """
    snapshots = open_snapshot_table(inputs.spark, store)
    ledger = IdempotencyLedger(snapshots, "finished", {"run_id": "bigint"})
    pending_runs = checkpoint(
        ledger.unseen(deduplicate_runs(inputs.build_runs), ["run_id"])
    )
    while (
        earliest_micros := pending_runs.agg(F.unix_micros(F.min("as_of"))).first()[0]
    ) is not None:
        start = _EPOCH + timedelta(microseconds=earliest_micros)
        end = F.lit(start + slice_length)
        slice_runs = pending_runs.filter(F.col("as_of") < end)
        pending_runs = pending_runs.filter(F.col("as_of") >= end)
        solar_df = inputs.recent(SOLAR, settings.cutoff(start)).filter(
            F.col("prediction_date") < end
        )
        ledger.enter(slice_runs)
        snapshots.append(
            run_grids(
                slice_runs, solar_df, inputs.routes, inputs.route_vertices, settings
            )
        )
        log.info("The snapshots in %s reach %s", snapshots.path, start + slice_length)
    return snapshots


def read_snapshot(spark: SparkSession, store: str, run_id: int) -> DataFrame:
    """Read one run's grid snapshot, scanning only the files in its bucket."""
    snapshots = open_snapshot_table(spark, store)
    run_id_df = spark.range(run_id, run_id + 1).toDF("run_id")
    return snapshots.read(snapshots.folders_for(run_id_df)).filter(
        F.col("run_id") == run_id
    )
