"""Validation, simplification and version selection for stored route geometry."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routecast.functions.geometry import CoordinateColumns, great_circle_km
from routecast.functions.numbers import nan_as_null
from routecast.operators.ordering import with_row_number, with_previous
from routecast.operators.thinning import (
    ROWS_PER_TASK,
    segment_deviation,
    simplify_series,
)
from routecast.schemas import ROUTE_VERTICES, ROUTES, require_columns

GEOMETRY_COLUMNS = ("distance_km", "latitude", "longitude")

# About 100 metres.
SHAPE_TOLERANCE_DEG = 0.001


def filter_valid_vertices(vertices: DataFrame) -> DataFrame:
    """Return the vertices that have a distance and both coordinates."""
    require_columns(vertices, "route_vertices", ROUTE_VERTICES)
    return vertices.select(*ROUTE_VERTICES).dropna(subset=list(GEOMETRY_COLUMNS))


def audit_geometry(routes: DataFrame, vertices: DataFrame) -> DataFrame:
    """Count each route's invalid vertices and zero or negative steps, and measure its length."""
    require_columns(routes, "routes", ROUTES, ["route_id", "length_km"])
    previous = CoordinateColumns("previous.latitude", "previous.longitude")
    step_stats = (
        with_previous(
            filter_valid_vertices(vertices),
            ["route_id"],
            ["vertex_id"],
            _vertex_bucket(),
            GEOMETRY_COLUMNS,
        )
        .withColumn("change_km", F.expr("distance_km - previous.distance_km"))
        .withColumn("km", great_circle_km(previous, CoordinateColumns()))
        .groupBy("route_id")
        .agg(
            F.count("*").alias("n_usable"),
            F.expr("count_if(change_km = 0) AS n_flat_steps"),
            F.expr("count_if(change_km < 0) AS n_backward_steps"),
            F.max("change_km").alias("longest_step_km"),
            F.sum("km").alias("ground_km"),
        )
    )
    vertex_counts = vertices.groupBy("route_id").agg(F.count("*").alias("n_vertices"))
    return (
        routes.join(vertex_counts, "route_id", "left")
        .join(step_stats, "route_id", "left")
        .fillna(0, ["n_vertices", "n_usable", "n_flat_steps", "n_backward_steps"])
        .selectExpr(
            "route_id",
            "n_vertices",
            "n_vertices - n_usable AS n_unusable",
            "n_flat_steps",
            "n_backward_steps",
            "longest_step_km",
            "ground_km",
            "ground_km / length_km AS length_ratio",
        )
    )


def simplify_geometry(
    vertices: DataFrame,
    tolerance_deg: float = SHAPE_TOLERANCE_DEG,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Simplify each route with the Douglas-Peucker algorithm and return the retained vertices."""
    valid_vertices = filter_valid_vertices(vertices)
    deviation = segment_deviation("longitude", "latitude")
    flagged = simplify_series(
        valid_vertices,
        "route_id",
        "vertex_id",
        deviation,
        tolerance_deg,
        None,
        rows_per_task,
    )
    simplified = valid_vertices.join(
        flagged.filter("is_kept"), ["route_id", "vertex_id"], "left_semi"
    )
    return simplified.select(*ROUTE_VERTICES)


def renumber_vertices(vertices: DataFrame) -> DataFrame:
    """Renumber ``vertex_id`` sequentially from 0 along each route, including invalid vertices."""
    require_columns(vertices, "route_vertices", ROUTE_VERTICES)
    numbered = with_row_number(
        vertices, ["route_id"], ["vertex_id"], _vertex_bucket(), "number"
    )
    return nan_as_null(numbered, GEOMETRY_COLUMNS).selectExpr(
        "route_id", "number AS vertex_id", *GEOMETRY_COLUMNS
    )


def newest_roads(vertices: DataFrame) -> DataFrame:
    """Return all vertices from each route's latest upload.

    Vertices with null ``uploaded_at`` and ``file_id`` are treated as older than every upload.
    """
    versioned = vertices.withColumn("upload", F.struct("uploaded_at", "file_id"))
    latest_uploads = versioned.groupBy("route_id").agg(F.max("upload").alias("upload"))
    return versioned.join(latest_uploads, ["route_id", "upload"], "left_semi").select(
        *vertices.columns
    )


def _vertex_bucket() -> Column:
    """Return a bucket ID that splits a route into ranges of at most 65,536 consecutive vertices."""
    return F.shiftright("vertex_id", 16)
