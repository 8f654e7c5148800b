"""Exact 1-D and geospatial nearest-neighbour joins, built from equi-joins and window functions."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routecast.cluster import broadcast_if_small, checkpoint
from routecast.functions.geometry import PLANAR, DistanceMetric, CoordinateColumns

# A cell with this many points is subdivided rather than searched. Up to this limit, Spark applies
# a top-k window filter before the shuffle, so a dense cell is never sent to one task in full.
POINTS_PER_CELL = 1000

_MAX_CELL_DEG = 2.0
_MIN_CELL_DEG = 1e-6
_SUBCELLS_PER_SIDE = 32

# Safety factor so that floating-point error in a cell index or bound cannot exclude a candidate.
_MARGIN = 1.001

_CELL_KEY = ("_row", "_column")
_PROBE_COORDS = CoordinateColumns()
_POINT_COORDS = CoordinateColumns("_latitude", "_longitude")


def join_nearest_on_axis(
    targets: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    target_col: str,
    axis_col: str,
    tiebreak_col: str,
) -> DataFrame:
    """Join each target to the same-key point whose ``axis_col`` is closest to its ``target_col``.

    Ties are broken by the lowest ``tiebreak_col``. Targets whose key has no points are dropped.
    All rows for a key are sorted in one partition, so filter long lines to candidate points first.
    """
    payload_cols = [name for name in points.columns if name not in keys]
    merged = targets.withColumn("_at", F.col(target_col)).unionByName(
        points.select(
            *keys, F.col(axis_col).alias("_at"), F.struct(*payload_cols).alias("_point")
        ),
        allowMissingColumns=True,
    )

    def get_preceding_point(sort_order: Column) -> Column:
        running_window = (
            Window.partitionBy(*keys)
            .orderBy(sort_order, F.desc_nulls_last(f"_point.{tiebreak_col}"))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.last("_point", ignorenulls=True).over(running_window)

    def build_sort_key(point_col: str) -> Column:
        distance = F.abs(F.col(f"{point_col}.{axis_col}") - F.col("_at")).alias("gap")
        sort_key = F.struct(
            distance,
            F.col(f"{point_col}.{tiebreak_col}"),
            F.col(point_col).alias("point"),
        )
        return F.when(F.col(point_col).isNotNull(), sort_key)

    return (
        merged.withColumn("_below", get_preceding_point(F.asc("_at")))
        .withColumn("_above", get_preceding_point(F.desc("_at")))
        .withColumn(
            "_closer", F.least(build_sort_key("_below"), build_sort_key("_above"))
        )
        .filter("_point IS NULL AND coalesce(_below, _above) IS NOT NULL")
        .select(*targets.columns, "_closer.point.*")
    )


def join_nearest_within(
    probes: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    radius: float,
    points_per_cell: int = POINTS_PER_CELL,
) -> DataFrame:
    """Join each distinct probe to the nearest same-key point under ``radius`` planar degrees away.

    Both inputs must have ``latitude`` and ``longitude``. The search uses grid cells as wide as the
    radius and starts with the probe's cell and its eight neighbours.

    Returns:
        The probe columns, the distance as ``gap`` and the point's remaining columns, which also
        break ties. The added columns are null if no point is in range. The result is checkpointed.
    """
    cell_size = radius * _MARGIN
    candidates = (
        probes.withColumns(_cell_index(_PROBE_COORDS, cell_size))
        .withColumn("_row", F.expr("explode(sequence(_row - 1, _row + 1))"))
        .withColumn("_column", F.expr("explode(sequence(_column - 1, _column + 1))"))
    )
    search = _GridSearch(
        probes.columns,
        _rename_point_coords(points),
        keys,
        PLANAR,
        radius,
        points_per_cell,
    )
    return search.run(candidates, cell_size)


def join_nearest(
    probes: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    metric: DistanceMetric,
    points_per_cell: int = POINTS_PER_CELL,
) -> DataFrame:
    """Join like ``join_nearest_within``, but with no radius limit and any distance metric."""
    search = _GridSearch(
        probes.columns,
        _rename_point_coords(points),
        keys,
        metric,
        math.inf,
        points_per_cell,
    )
    root_candidates = probes.withColumns(_cell_index(_PROBE_COORDS, math.inf))
    return search.run(
        search.narrow(root_candidates, math.inf, _MAX_CELL_DEG), _MAX_CELL_DEG
    )


@dataclass(frozen=True)
class _GridSearch:
    """Nearest-neighbour search over a square grid that repeatedly subdivides dense cells.

    The search state is a DataFrame of candidates, with one row per probe and cell that may contain
    its nearest point. Each candidate joins to a bounded number of points, regardless of density.
    """

    probe_columns: Sequence[str]
    points: DataFrame
    keys: Sequence[str]
    metric: DistanceMetric
    radius: float
    points_per_cell: int

    @property
    def payload(self) -> list[str]:
        """The point columns that are added to each matched probe."""
        return [
            name
            for name in self.points.columns
            if name not in (*self.keys, *_POINT_COORDS)
        ]

    def run(self, candidates: DataFrame, cell_size: float) -> DataFrame:
        """Find each probe's nearest point, starting from cells ``cell_size`` degrees wide."""
        search, resolved_dfs = self, []
        while True:
            matches = checkpoint(search.compare(candidates, cell_size))
            resolved_dfs.append(matches.filter("size(_crowded) = 0"))
            unresolved = matches.filter("size(_crowded) > 0")
            if unresolved.isEmpty():
                return reduce(DataFrame.union, resolved_dfs).select(
                    *self.probe_columns, "_match.*"
                )
            unresolved_keys = broadcast_if_small(unresolved.select(*self.keys))
            search = replace(
                self, points=self.points.join(unresolved_keys, list(self.keys), "semi")
            )
            dense_cells = unresolved.select(
                *self.probe_columns, "_match", F.inline("_crowded")
            )
            candidates = search.narrow(
                dense_cells, cell_size, cell_size / _SUBCELLS_PER_SIDE
            )
            cell_size /= _SUBCELLS_PER_SIDE

    def compare(self, candidates: DataFrame, cell_size: float) -> DataFrame:
        """Return each probe's best ``_match`` so far and the ``_crowded`` cells to subdivide."""
        points = self.points.withColumns(_cell_index(_POINT_COORDS, cell_size))
        if cell_size > _MIN_CELL_DEG:
            points = self.first_points(points, _CELL_KEY, self.points_per_cell)
            is_dense = F.col("_rank") == self.points_per_cell
        else:
            # Subdividing cannot separate coincident points, and only the first of them can match.
            points = self.first_points(points, _POINT_COORDS, 1)
            is_dense = F.lit(False)

        distance = self.metric.gap(_PROBE_COORDS, _POINT_COORDS)
        match = F.when(
            distance < self.radius, F.struct(distance.alias("gap"), *self.payload)
        )
        if "_match" in candidates.columns:
            match = F.least(match, "_match")
        return (
            candidates.join(points, [*self.keys, *_CELL_KEY], "left")
            .groupBy(*self.probe_columns)
            .agg(
                F.min(match).alias("_match"),
                F.collect_set(F.when(is_dense, F.struct(*_CELL_KEY))).alias("_crowded"),
            )
        )

    def narrow(
        self, candidates: DataFrame, cell_size: float, subcell_size: float
    ) -> DataFrame:
        """Replace candidate cells with the non-empty subcells that may contain the nearest point.

        Every point is within half a diagonal of its cell's centre, so a subcell is pruned if its
        centre is more than one diagonal farther from the probe than the nearest centre.
        """
        cell_cols = [
            index.alias(name)
            for name, index in _cell_index(_POINT_COORDS, cell_size).items()
        ]
        row, column = _cell_index(_POINT_COORDS, subcell_size).values()
        subcells = self.points.select(
            *self.keys, *cell_cols, row.alias("_y"), column.alias("_x")
        )
        centre = CoordinateColumns(
            f"(_y + 0.5D) * {subcell_size}D", f"(_x + 0.5D) * {subcell_size}D"
        )
        diagonal = subcell_size * math.sqrt(2) * self.metric.per_degree * _MARGIN
        probe_window = Window.partitionBy(*self.keys, *_PROBE_COORDS)
        return (
            candidates.join(subcells.distinct(), [*self.keys, *_CELL_KEY], "left")
            .withColumn("_reach", self.metric.gap(_PROBE_COORDS, centre))
            .withColumn("_least", F.min("_reach").over(probe_window))
            .filter(
                F.col("_least").isNull()
                | (F.col("_reach") <= F.col("_least") + diagonal)
            )
            .withColumns({"_row": F.col("_y"), "_column": F.col("_x")})
            .select(*candidates.columns)
        )

    def first_points(
        self, points: DataFrame, group_cols: Sequence[str], limit: int
    ) -> DataFrame:
        """Return the first ``limit`` points per group in tie-break order, with their ``_rank``."""
        rank_window = Window.partitionBy(*self.keys, *group_cols).orderBy(*self.payload)
        ranked = points.withColumn("_rank", F.row_number().over(rank_window))
        return ranked.filter(F.col("_rank") <= limit)


def _rename_point_coords(points: DataFrame) -> DataFrame:
    return points.withColumnsRenamed(dict(zip(_PROBE_COORDS, _POINT_COORDS)))


def _cell_index(coords: CoordinateColumns, cell_size: float) -> dict[str, Column]:
    return {
        index_col: F.floor(F.col(coord_col) / cell_size)
        for index_col, coord_col in zip(_CELL_KEY, coords)
    }
