"""Bilinear resampling of multiple measures onto sites and evenly spaced timestamps.

Spark selects the usable timestamps, each grid's end time and the source series each site needs. It
then partitions the grids into bounded-size tiles, so that a large grid is spread over many tasks.
Only the interpolation within a tile runs in NumPy: window functions would need four columns per
measure and a sort along each axis, and are several times slower.
"""

import math
from collections.abc import Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routecast.cluster import broadcast_if_small, checkpoint, checkpoint_all
from routecast.functions.times import to_micros, micros_between
from routecast.schemas import to_ddl
from routecast.settings import Gaps

ROWS_PER_TILE = 100_000
TILES_PER_TASK = 15

_INSTANT = pa.timestamp("us", "UTC")


def deduplicate_points(
    points: DataFrame, keys: Sequence[str], precedence_col: str
) -> DataFrame:
    """Keep the point with the highest precedence per key, ``distance_km`` and ``valid_time``.

    The window is partitioned by key and time, as in ``resample``, so the two share one shuffle.
    """
    timestamp_window = Window.partitionBy(*keys, "valid_time").orderBy(
        "distance_km", precedence_col
    )
    is_overridden = (
        F.lead("distance_km").over(timestamp_window).eqNullSafe(F.col("distance_km"))
    )
    flagged = points.withColumn("_is_overridden", is_overridden)
    return flagged.filter("NOT _is_overridden").drop("_is_overridden")


def resample(
    points: DataFrame,
    sites: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    step: timedelta,
    gaps: Gaps = Gaps.DISCARD,
    *,
    sets_horizon: Column | None = None,
    knots: DataFrame | None = None,
    rows_per_tile: int = ROWS_PER_TILE,
) -> DataFrame:
    """Interpolate ``measures`` in time and distance onto every site and time step.

    A grid does not extend past its latest point in time. Elsewhere, cells outside the source range
    take the nearest edge value. A measure with no values stays null.

    Args:
        points: the keys, ``distance_km``, ``valid_time`` and the measures, with at most one row
            per key, distance and time.
        sites: the keys, ``position_km`` (the sampling position along the route), and the grid's
            ``start_time`` and latest possible ``end_time``.
        keys: the columns that identify a grid.
        measures: the double columns to interpolate.
        step: spacing of the time axis.
        gaps: how to handle timestamps at which a measure is missing for some source distances.
        sets_horizon: predicate selecting the points that can set a grid's end time; by default all.
        knots: additional points, with a subset of the measures, that are used for interpolation
            between a series' own values but never extend its range.
        rows_per_tile: approximate number of input points and output cells a task holds at a time.

    Returns:
        ``valid_time``, the measures, and all ``sites`` columns but ``start_time`` and ``end_time``.
    """
    if gaps is Gaps.DISCARD:
        points = _nullify_incomplete_measures(points, keys, measures)
    points, sites = checkpoint_all(points, sites)

    # Once incomplete timestamps are discarded, every source has the same measures as its neighbours.
    sparse_measures = measures if gaps is Gaps.PER_SITE else []
    sources = _summarise_sources(points, keys, sparse_measures, sets_horizon)
    targets = checkpoint(
        _plan_tiles(sites, sources, keys, sparse_measures, step, rows_per_tile)
    )

    tile_keys = [*keys, "_tile"]
    n_tasks = _count_tasks(targets, rows_per_tile)
    last_step_time = F.col("_start") + (F.col("_n_steps") - 1) * to_micros(step)
    tile_sources = targets.withColumn("_end", last_step_time).select(
        *tile_keys,
        "_n_sources",
        "_start",
        "_end",
        F.explode("_new_sources").alias("distance_km"),
    )
    points = points.withColumn("_is_knot", F.lit(False))
    if knots is not None:
        points = points.unionByName(knots.withColumn("_is_knot", F.lit(True)), True)
    values = points.join(broadcast_if_small(tile_sources), [*keys, "distance_km"])
    if gaps is Gaps.DISCARD:
        values = values.filter("_is_knot OR _n_at_time = _n_sources")
    values = values.withColumn("_time", F.unix_micros("valid_time"))
    values = _trim_to_time_range(
        values, [*tile_keys, "distance_km", "_is_knot"], measures
    )

    passthrough_types = {
        name: dtype
        for name, dtype in sites.dtypes
        if name not in ("start_time", "end_time")
    }
    output_schema = {
        **passthrough_types,
        "valid_time": "timestamp",
        **dict.fromkeys(measures, "double"),
    }
    # Both cogroup inputs derive from targets; toDF re-aliases one side to avoid ambiguous columns.
    targets = targets.drop("_new_sources", "_n_rows")
    return (
        values.repartition(n_tasks, *tile_keys)
        .groupBy(*tile_keys)
        .cogroup(
            targets.toDF(*targets.columns)
            .repartition(n_tasks, *tile_keys)
            .groupBy(*tile_keys)
        )
        .applyInArrow(
            lambda tile_points, tile_sites: _interpolate_tile(
                tile_points, tile_sites, list(passthrough_types), measures, step
            ),
            to_ddl(output_schema),
        )
    )


def _nullify_incomplete_measures(
    points: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Null out a measure at timestamps where any point lacks it, and count points per timestamp."""
    timestamp_window = Window.partitionBy(*keys, "valid_time")
    # A bitmask with one bit per measure lets a single window function check all of them.
    non_null_mask_sql = " + ".join(
        f"if({name} IS NULL, 0L, {2**bit}L)" for bit, name in enumerate(measures)
    )
    counted = points.withColumns(
        {
            "_shared": F.bit_and(F.expr(non_null_mask_sql)).over(timestamp_window),
            "_n_at_time": F.count("*").over(timestamp_window),
        }
    )
    masked_measures = {
        name: F.expr(f"if(getbit(_shared, {bit}) = 1, {name}, NULL)")
        for bit, name in enumerate(measures)
    }
    return counted.withColumns(masked_measures).drop("_shared")


def _trim_to_time_range(
    values: DataFrame, series_keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Keep points from ``_start`` to ``_end``, plus each measure's nearest value on either side.

    No other point affects the grid, so tile size does not grow with the length of the history.
    """
    in_range = F.expr("_time BETWEEN _start AND _end")
    nearest_exprs = []
    for name in measures:
        time_diff = f"if({name} IS NULL, NULL, abs(_time - _start))"
        nearest_exprs.append(
            f"struct(min_by(_time, {time_diff}) AS _time, min_by({name}, {time_diff}) AS value)"
        )
    measure_exprs = (
        f"if(pos = {index}, col.value, NULL)" for index in range(len(measures))
    )
    boundary_points = (
        values.filter(~in_range)
        .groupBy(*series_keys, F.expr("_time < _start"))
        .agg(F.expr(f"array({', '.join(nearest_exprs)}) AS nearest"))
        .select(*series_keys, F.posexplode("nearest"))
        .selectExpr(*series_keys, "col._time", *measure_exprs)
        .filter("_time IS NOT NULL")
    )
    return (
        values.filter(in_range)
        .select(*series_keys, "_time", *measures)
        .union(boundary_points)
    )


def _summarise_sources(
    points: DataFrame,
    keys: Sequence[str],
    sparse_measures: Sequence[str],
    sets_horizon: Column | None,
) -> DataFrame:
    """Return each source distance's point count, last time and non-null sparse measure counts."""
    valid_time = F.col("valid_time")
    return points.groupBy(*keys, F.col("distance_km").alias("position_km")).agg(
        F.count("*").alias("_n_points"),
        F.max(
            valid_time if sets_horizon is None else F.when(sets_horizon, valid_time)
        ).alias("_last_time"),
        *(F.count(name).alias(f"_n_{name}") for name in sparse_measures),
    )


def _plan_tiles(
    sites: DataFrame,
    sources: DataFrame,
    keys: Sequence[str],
    sparse_measures: Sequence[str],
    step: timedelta,
    rows_per_tile: int,
) -> DataFrame:
    """Assign each site its time axis, tile and sources, scanning each grid in distance order.

    A site needs the nearest source on either side; for a sparse measure, the nearest that has the
    measure. ``_new_sources`` lists those not needed by the previous site in the tile, so each
    source is sent to a tile only once. The windows process one row per site or source, not one per
    timestamp.
    """
    position_window = Window.partitionBy(*keys).orderBy("position_km", "_n_points")
    running_window = position_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    grid_window = position_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    neighbours = []
    for count_col in [f"_n_{name}" for name in sparse_measures] or ["_n_points"]:
        source_position = f"if({count_col} > 0, position_km, NULL)"
        neighbours.append(F.max(F.expr(source_position)).over(running_window))
        neighbours.append(
            F.expr(f"lead({source_position}) IGNORE NULLS").over(position_window)
        )

    def count_steps_until(end: Column | str) -> Column:
        return F.floor(micros_between("start_time", end) / to_micros(step)) + 1

    cumulative_rows = F.sum(
        F.coalesce("_n_points", count_steps_until("end_time"))
    ).over(running_window)
    tiled_sites = (
        sites.unionByName(sources, allowMissingColumns=True)
        .withColumns(
            {
                "_horizon": F.max("_last_time").over(grid_window),
                "_n_sources": F.count("_n_points").over(grid_window),
                "_tile": F.floor(cumulative_rows / rows_per_tile),
                "_longest": F.max("_n_points").over(grid_window),
                "_sources": F.array(*neighbours),
            }
        )
        .filter("_n_points IS NULL AND _horizon >= start_time")
    )

    site_window = Window.partitionBy(*keys).orderBy("_tile", "position_km")
    is_same_tile = F.lag("_tile").over(site_window) == F.col("_tile")
    prev_sources = F.when(is_same_tile, F.lag("_sources").over(site_window)).otherwise(
        F.array()
    )
    return tiled_sites.select(
        *sites.columns,
        "_tile",
        "_n_sources",
        F.unix_micros("start_time").alias("_start"),
        count_steps_until(F.least("_horizon", "end_time")).alias("_n_steps"),
        F.array_compact(F.array_except("_sources", prev_sources)).alias("_new_sources"),
        (F.col("_n_steps") + F.size("_new_sources") * F.col("_longest")).alias(
            "_n_rows"
        ),
    )


def _count_tasks(targets: DataFrame, rows_per_tile: int) -> int:
    """Return the task count for the tiles. Spark would size by input points, ignoring output cells."""
    (n_rows,) = targets.agg(F.sum("_n_rows")).first()
    n_tiles = math.ceil((n_rows or 1) / rows_per_tile)
    n_cores = targets.sparkSession.sparkContext.defaultParallelism
    return min(n_tiles, n_cores * math.ceil(n_tiles / (n_cores * TILES_PER_TASK)))


def _interpolate_tile(
    points: pa.Table,
    sites: pa.Table,
    carried: list[str],
    measures: Sequence[str],
    step: timedelta,
) -> pa.Table:
    """Interpolate one tile's source series onto the time steps, then by distance onto the sites."""
    start = sites["_start"][0].as_py()
    n_steps = sites["_n_steps"][0].as_py()
    step_offsets = np.arange(n_steps) * to_micros(step)
    positions = sites["position_km"].to_numpy()

    points = points.sort_by([("distance_km", "ascending"), ("_time", "ascending")])
    times = points["_time"].to_numpy() - start
    is_knot = points["_is_knot"].to_numpy()
    distances, start_indices = np.unique(
        points["distance_km"].to_numpy(), return_index=True
    )
    series_slices = dict(
        zip(distances, map(slice, start_indices, [*start_indices[1:], None]))
    )

    cells = sites.select(carried).take(np.arange(len(sites)).repeat(n_steps))
    # Spark passes timestamps in the session time zone but expects them back in UTC.
    columns = [
        column.cast(_INSTANT) if getattr(column.type, "tz", None) else column
        for column in cells
    ]
    columns.append(pa.array(np.tile(start + step_offsets, len(sites)), _INSTANT))
    for name in measures:
        values = points[name].to_numpy()
        resampled = {
            distance: _interpolate_in_time(
                times[row_slice], values[row_slice], is_knot[row_slice], step_offsets
            )
            for distance, row_slice in series_slices.items()
        }
        if valid_series := {
            distance: series
            for distance, series in resampled.items()
            if series is not None
        }:
            columns.append(_interpolate_in_distance(valid_series, positions).ravel())
        else:
            columns.append(pa.nulls(len(cells), pa.float64()))
    return pa.table(columns, names=[*carried, "valid_time", *measures])


def _interpolate_in_time(
    times: np.ndarray, values: np.ndarray, is_knot: np.ndarray, step_offsets: np.ndarray
) -> np.ndarray | None:
    """Interpolate one series onto the time steps, or return None if it has no non-knot values."""
    is_valid = ~np.isnan(values)
    non_knot_indices = np.flatnonzero(is_valid & ~is_knot)
    if not len(non_knot_indices):
        return None
    is_valid[: non_knot_indices[0]] = is_valid[non_knot_indices[-1] + 1 :] = False
    return np.interp(step_offsets, times[is_valid], values[is_valid])


def _interpolate_in_distance(
    series_by_distance: dict[float, np.ndarray], positions: np.ndarray
) -> np.ndarray:
    """Interpolate resampled series, keyed by ascending distance, into a sites-by-steps matrix."""
    distances = np.array(list(series_by_distance))
    matrix = np.array(list(series_by_distance.values()))
    positions = positions.clip(distances[0], distances[-1])
    low = np.searchsorted(distances, positions, "right") - 1
    high = np.searchsorted(distances, positions, "left")
    width = np.where(high > low, distances[high] - distances[low], 1)
    weight = (positions - distances[low]) / width
    return matrix[low] + (matrix[high] - matrix[low]) * weight[:, None]
