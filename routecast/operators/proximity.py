"""Single-linkage clustering of points that avoids all-pairs comparisons in dense areas."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routecast.cluster import checkpoint
from routecast.functions.geometry import CoordinateColumns, planar_gap_deg
from routecast.operators.components import with_component

# Two cells are compared by brute force once either contains at most this many points.
MAX_BRUTE_FORCE_PLACES = 32

# Cell width as a fraction of the radius. The diagonal is shorter than the radius, so all points in
# a cell are linked, and no link extends more than two cells in any direction.
_CELL_RADIUS_RATIO = 0.625
_NEIGHBOUR_OFFSETS = [(y, x) for y in range(3) for x in range(-2, 3) if (y, x) > (0, 0)]

# Each level splits a cell into 4 x 4 subcells; the last level exhausts double precision.
_MAX_LEVEL = 20


def with_cluster(
    points: DataFrame, radius: float, max_brute_force: int = MAX_BRUTE_FORCE_PLACES
) -> DataFrame:
    """Add a ``component`` cluster ID to distinct points, linking those closer than ``radius``.

    Grid cells are the graph nodes, so only edges between neighbouring cells need to be found. One
    sample point per cell is usually enough to confirm an edge, and bounding boxes to rule one out.
    Unresolved pairs are subdivided while both cells are dense, then compared by brute force.
    """
    cell_size = radius * _CELL_RADIUS_RATIO
    points = checkpoint(points)
    boxes = _compute_bounding_boxes(points, cell_size, 0)
    neighbours_sql = ", ".join(
        f"struct(a.cell.y + {y} AS y, a.cell.x + {x} AS x)"
        for y, x in _NEIGHBOUR_OFFSETS
    )
    pairs = (
        boxes.selectExpr("box AS a")
        .selectExpr("a", f"explode(array({neighbours_sql})) AS neighbour")
        .join(boxes.selectExpr("box AS b", "box.cell AS neighbour"), "neighbour")
        .select(
            _cell_node_id("a.cell").alias("node"),
            _cell_node_id("b.cell").alias("other"),
            "a",
            "b",
        )
    )

    edge_dfs = []
    for level in range(_MAX_LEVEL + 1):
        pairs = checkpoint(pairs.filter(_min_box_distance() < radius))
        confirmed_edges = pairs.filter(
            _planar_distance("a.sample", "b.sample") < radius
        ).select("node", "other")
        unresolved = pairs.join(
            confirmed_edges.distinct(), ["node", "other"], "left_anti"
        )
        needs_split = F.expr(
            f"least(a.n, b.n) > {max_brute_force} AND {level} < {_MAX_LEVEL}"
        )
        edge_dfs += [
            confirmed_edges,
            _filter_linked_pairs(
                unresolved.filter(~needs_split), points, radius, cell_size, level
            ),
        ]
        if unresolved.filter(needs_split).isEmpty():
            break
        pairs = _subdivide_box_pairs(
            unresolved.filter(needs_split),
            _compute_bounding_boxes(points, cell_size, level + 1),
        )

    nodes = points.withColumn("cell", _cell_index(cell_size, 0)).withColumn(
        "node", _cell_node_id("cell")
    )
    return with_component(nodes, reduce(DataFrame.union, edge_dfs)).drop("cell", "node")


def _cell_index(cell_size: float, level: int) -> Column:
    y, x = (
        f"floor({coord_col} / {cell_size}D * {4**level}D)"
        for coord_col in CoordinateColumns()
    )
    return F.expr(f"struct({y} AS y, {x} AS x)")


def _cell_node_id(cell_col: str) -> Column:
    return F.expr(f"shiftleft({cell_col}.y, 32) + {cell_col}.x")


def _planar_distance(left_col: str, right_col: str) -> Column:
    return planar_gap_deg(
        *(
            CoordinateColumns(f"{name}.latitude", f"{name}.longitude")
            for name in (left_col, right_col)
        )
    )


def _min_box_distance() -> Column:
    """Return the minimum possible distance between points in bounding boxes ``a`` and ``b``."""
    separation = CoordinateColumns(
        "greatest(0D, a.south - b.north, b.south - a.north)",
        "greatest(0D, a.west - b.east, b.west - a.east)",
    )
    return planar_gap_deg(CoordinateColumns("0D", "0D"), separation)


def _compute_bounding_boxes(
    points: DataFrame, cell_size: float, level: int
) -> DataFrame:
    return (
        points.groupBy(_cell_index(cell_size, level).alias("cell"))
        .agg(
            F.count("*").alias("n"),
            F.min(F.struct("latitude", "longitude")).alias("sample"),
            F.min("latitude").alias("south"),
            F.max("latitude").alias("north"),
            F.min("longitude").alias("west"),
            F.max("longitude").alias("east"),
        )
        .selectExpr("struct(*) AS box")
    )


def _subdivide_box_pairs(pairs: DataFrame, child_boxes: DataFrame) -> DataFrame:
    """Replace both boxes in each pair with their non-empty child boxes, at most sixteen each."""
    parent_sql = "struct(shiftright(box.cell.y, 2) AS y, shiftright(box.cell.x, 2) AS x) AS parent"
    children = child_boxes.selectExpr("box", parent_sql)
    for box_col in ("a", "b"):
        pairs = (
            pairs.withColumn("parent", F.col(f"{box_col}.cell"))
            .join(children, "parent")
            .withColumn(box_col, F.col("box"))
            .select("node", "other", "a", "b")
        )
    return pairs


def _filter_linked_pairs(
    pairs: DataFrame, points: DataFrame, radius: float, cell_size: float, level: int
) -> DataFrame:
    """Return pairs where a point in the denser box is closer than ``radius`` to one in the other."""
    indexed_points = points.select(
        _cell_index(cell_size, level), F.struct("latitude", "longitude")
    )
    return (
        pairs.selectExpr(
            "node",
            "other",
            "if(a.n >= b.n, a.cell, b.cell) AS fuller",
            "if(a.n >= b.n, b.cell, a.cell) AS emptier",
        )
        .join(indexed_points.toDF("fuller", "here"), "fuller")
        .join(indexed_points.toDF("emptier", "there"), "emptier")
        .filter(_planar_distance("here", "there") < radius)
        .select("node", "other")
    )
