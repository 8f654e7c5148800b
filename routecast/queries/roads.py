"""Queries over road geometry and the sites along each route."""

from pyspark.sql import DataFrame, SparkSession

from routecast.cluster import new_scratch_path
from routecast.jobs import roads as road_jobs
from routecast.plans import roads, sites
from routecast.plans.units import select_from_feeds, apply_per_feed
from routecast.schemas import SITE_KEYS
from routecast.sources.inputs import Inputs


def load_road_files(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Load uploaded road files into a table of ordered vertices."""
    vertex_table = road_jobs.load_road_files(
        Inputs(spark, folder), store or new_scratch_path(spark)
    ).vertices
    return vertex_table.read().select(
        "file_id", "route_id", "line_no", "vertex_no", *roads.GEOMETRY_COLUMNS
    )


def replace_route_roads(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Replace each route's road with its latest readable file and return the stored vertices."""
    vertex_table = road_jobs.replace_roads(
        Inputs(spark, folder), store or new_scratch_path(spark)
    ).vertices
    return vertex_table.read().selectExpr(
        "route_id", "int(vertex_id) AS vertex_no", "file_id", *roads.GEOMETRY_COLUMNS
    )


def road_geometry_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check each road for invalid vertices, decreasing distances, gaps and a length mismatch."""
    inputs = Inputs(spark, folder)
    return roads.audit_geometry(inputs.routes, inputs.route_vertices)


def simplify_roads(spark: SparkSession, folder: str) -> DataFrame:
    """Simplify each road's geometry to a tolerance of about 100 metres."""
    return roads.simplify_geometry(Inputs(spark, folder).route_vertices)


def sample_route_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Sample evenly spaced grid sites from each route's vertices and assign location names."""
    inputs = Inputs(spark, folder)
    named_sites = sites.with_site_names(
        sites.sample_sites(inputs.routes, inputs.route_vertices)
    )
    return named_sites.select(
        "route_id",
        "site_index",
        "target_km",
        "vertex_id",
        *roads.GEOMETRY_COLUMNS,
        "location_name"
    )


def snap_sites_to_route(spark: SparkSession, folder: str) -> DataFrame:
    """Map the sites of both feeds to their distance along the route."""
    inputs = Inputs(spark, folder)
    return sites.snap_to_route(_get_all_sites(inputs), inputs.route_vertices).filter(
        "vertex_id IS NOT NULL"
    )


def off_route_sites(spark: SparkSession, folder: str) -> DataFrame:
    """List sites dropped from builds, with their actual distance to the road and row counts."""
    inputs = Inputs(spark, folder)
    site_row_counts = apply_per_feed(
        inputs.solar_history,
        inputs.met_history,
        lambda history, _: sites.get_distinct_sites(history),
    )
    snapped_sites = sites.snap_to_route(site_row_counts, inputs.route_vertices)
    dropped_sites = sites.diagnose_off_route_sites(snapped_sites, inputs.route_vertices)
    return dropped_sites.select(
        "feed", *SITE_KEYS, "reason", "nearest_vertex_id", "gap_deg", "n_rows"
    )


def snap_sites_within_100m(spark: SparkSession, folder: str) -> DataFrame:
    """Snap sites by ground distance to identify those that pass only the degree-based tolerance."""
    inputs = Inputs(spark, folder)
    return sites.snap_by_ground_distance(_get_all_sites(inputs), inputs.route_vertices)


def shared_site_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster nearby sites across all routes and feeds to find requests that could be shared."""
    return sites.cluster_nearby_sites(_get_all_sites(Inputs(spark, folder)))


def _get_all_sites(inputs: Inputs) -> DataFrame:
    return (
        select_from_feeds(inputs.solar_history, inputs.met_history, *SITE_KEYS)
        .drop("feed")
        .distinct()
    )
