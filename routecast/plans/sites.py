"""Sample sites along a route and snap existing sites to its vertices."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routecast.cluster import checkpoint, fits_broadcast, prepare_lookup_table
from routecast.functions.geometry import GREAT_CIRCLE, PLANAR
from routecast.functions.numbers import format_decimal
from routecast.operators.joins import skew_aware_join, splittable_join
from routecast.operators.nearest import (
    join_nearest_on_axis,
    join_nearest,
    join_nearest_within,
)
from routecast.operators.ordering import repartition_if_small, can_sort_without_shuffle
from routecast.operators.proximity import with_cluster
from routecast.plans.roads import filter_valid_vertices
from routecast.schemas import HISTORY_KEYS, ROUTES, SITE_KEYS, require_columns
from routecast.settings import DEFAULT_SETTINGS, Settings

GROUND_TOLERANCE_KM = 0.1

# Hash of route and distance. Spark can reuse hash partitioning on this column for a window,
# but not partitioning on a double column.
SERIES_HASH_COLUMN = "_series"


def build_distance_axis(routes: DataFrame, count_col: str = "grid_sites") -> DataFrame:
    """Explode each route by ``site_index``, with ``target_km`` evenly spaced from start to end."""
    require_columns(routes, "routes", ROUTES, ["route_id", "length_km", count_col])
    indexed = routes.selectExpr(
        "*", f"explode(sequence(0, {count_col} - 1, 1)) AS site_index"
    )
    return indexed.selectExpr(
        "*", f"{_target_km_sql('site_index', count_col)} AS target_km"
    )


def sample_sites(
    routes: DataFrame, vertices: DataFrame, count_col: str = "grid_sites"
) -> DataFrame:
    """Return one row per route and site, at the vertices nearest to evenly spaced target distances.

    ``count_col`` is the column of ``routes`` that holds the number of sites. Targets that match
    the same vertex are not deduplicated.
    """
    targets = build_distance_axis(routes, count_col)
    candidates = _find_candidate_vertices(routes, vertices, count_col)
    return join_nearest_on_axis(
        targets, candidates, ["route_id"], "target_km", "distance_km", "vertex_id"
    )


def with_site_names(sites: DataFrame) -> DataFrame:
    """Add ``location_name``: the route's prefix and the site's distance, as in ``AB12.0km``."""
    require_columns(sites, "routes", ROUTES, ["site_prefix"])
    name = F.concat("site_prefix", format_decimal(F.col("distance_km")), F.lit("km"))
    return sites.withColumn("location_name", name)


def grid_sites(routes: DataFrame, vertices: DataFrame, *route_cols: str) -> DataFrame:
    """Return the distinct grid sites of each route, including the given ``route_cols``."""
    return (
        sample_sites(routes, vertices)
        .select(*SITE_KEYS, "distance_km", *route_cols)
        .distinct()
    )


def pad_ends(sites: DataFrame) -> DataFrame:
    """Copy each route's first site to 0 and its last to ``length_km``, if no site is there.

    ``sites`` must have one row per route and distance. ``copied_from_km`` holds the source
    distance of a copy and is null for the original rows.
    """
    route_window = Window.partitionBy("route_id")
    distance = F.col("distance_km")

    def endpoint_if_missing(endpoint: Column, outermost: Column) -> Column:
        is_missing = ~F.bool_or(distance == endpoint).over(route_window)
        return F.when(is_missing & (distance == outermost.over(route_window)), endpoint)

    output_distances = F.array(
        distance,
        endpoint_if_missing(F.lit(0.0), F.min(distance)),
        endpoint_if_missing(F.col("length_km"), F.max(distance)),
    )
    return (
        sites.withColumn("_label", output_distances)
        .withColumn("_label", F.explode(F.array_compact("_label")))
        .withColumn("copied_from_km", F.nullif(distance, F.col("_label")))
        .withColumn("distance_km", F.col("_label"))
        .drop("_label")
    )


def pad_series(df: DataFrame, distances: DataFrame, routes: DataFrame) -> DataFrame:
    """Apply ``pad_ends`` to data with many rows per distance. Unknown routes are dropped.

    The lookup table holds only the distances that are copied or dropped, so it stays small even
    when the full set of sites is too large to broadcast.
    """
    require_columns(routes, "routes", ROUTES, ["route_id", "length_km"])
    sites = distances.join(routes.select("route_id", "length_km"), "route_id")
    padded_sites = pad_ends(sites.withColumn("source_km", F.col("distance_km"))).drop(
        "length_km"
    )
    join_keys = ["route_id", "source_km"]
    changed_distances = (
        distances.selectExpr("route_id", "distance_km AS source_km")
        .join(padded_sites, join_keys, "left")
        .withColumn(
            "_n_labels", F.count("distance_km").over(Window.partitionBy(*join_keys))
        )
        .filter("_n_labels <> 1")
    )
    return (
        df.withColumnRenamed("distance_km", "source_km")
        .join(prepare_lookup_table(changed_distances), join_keys, "left")
        .filter("_n_labels IS DISTINCT FROM 0")
        .withColumn("distance_km", F.coalesce("distance_km", "source_km"))
        .drop("source_km", "_n_labels")
    )


def get_distinct_sites(history: DataFrame, *aggregates: Column) -> DataFrame:
    """Return a history's distinct sites with their row count (``n_rows``) and ``aggregates``."""
    require_columns(history, "history", HISTORY_KEYS, SITE_KEYS)
    return history.groupBy(*SITE_KEYS).agg(F.count("*").alias("n_rows"), *aggregates)


def snap_to_route(
    sites: DataFrame, vertices: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the nearest vertex's ``vertex_id``, ``distance_km`` and ``gap_deg``; null if off route."""
    nearest = join_nearest_within(
        sites, filter_valid_vertices(vertices), ["route_id"], settings.tolerance_deg
    )
    return nearest.selectExpr(
        *sites.columns, "vertex_id", "distance_km", "gap AS gap_deg"
    )


def diagnose_off_route_sites(snapped: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return sites unmatched by ``snap_to_route``, with a ``reason`` and the nearest vertex's gap."""
    unmatched = snapped.filter("vertex_id IS NULL").drop(
        "vertex_id", "distance_km", "gap_deg"
    )
    return join_nearest(
        unmatched, filter_valid_vertices(vertices), ["route_id"], PLANAR
    ).selectExpr(
        *unmatched.columns,
        "if(gap IS NULL, 'no_road', 'too_far') AS reason",
        "vertex_id AS nearest_vertex_id",
        "gap AS gap_deg",
    )


def snap_by_ground_distance(
    sites: DataFrame, vertices: DataFrame, tolerance_km: float = GROUND_TOLERANCE_KM
) -> DataFrame:
    """Add each site's nearest vertex by great-circle distance and whether it is within tolerance."""
    nearest = join_nearest(
        sites, filter_valid_vertices(vertices), ["route_id"], GREAT_CIRCLE
    )
    return nearest.selectExpr(
        *sites.columns,
        "vertex_id",
        "distance_km",
        "gap AS gap_km",
        f"coalesce(gap < {tolerance_km}D, false) AS on_route",
    )


class SitePlacement:
    """Mapping from a history's sites to their distances along each route.

    A history has thousands of rows per site, so the nearest-vertex search runs once on the
    distinct sites and the result is joined back to the history.

    Attributes:
        placed_sites: the on-route sites, with their ``n_rows`` and ``distance_km``.
    """

    def __init__(
        self,
        history: DataFrame,
        vertices: DataFrame,
        settings: Settings = DEFAULT_SETTINGS,
        snapped: DataFrame | None = None,
    ) -> None:
        """Snap the sites to their routes, or reuse ``snapped`` from ``build_site_placements``."""
        self._history, self._vertices = history, vertices
        if snapped is None:
            snapped = snap_to_route(
                _get_sites_with_latest_issue(history), vertices, settings
            )
        self._issued = snapped
        self._sites = self._issued.drop("newest_issue")
        self.placed_sites = self._sites.filter("vertex_id IS NOT NULL").drop(
            "vertex_id", "gap_deg"
        )

    def on_route(self) -> DataFrame:
        """Return the history rows of on-route sites, with ``distance_km`` added."""
        return skew_aware_join(self._history, self.placed_sites, SITE_KEYS, "n_rows")

    def by_route(self) -> DataFrame:
        """Return ``on_route`` partitioned by route for grid builds, unless a route is very large."""
        return repartition_if_small(self.on_route(), "route_id", self.placed_sites)

    def for_ranking(self) -> DataFrame:
        """Return ``on_route`` in partitions small enough to sort, even with large row groups.

        Spark never splits a row group. Rows from large ones are therefore repartitioned, without
        sorting, by an added ``SERIES_HASH_COLUMN``, unless the site join already shuffles them.
        """
        df, sites = self.on_route(), self.placed_sites
        if can_sort_without_shuffle(self._history) or not fits_broadcast(
            sites.drop("n_rows")
        ):
            return df
        series_hash = F.xxhash64("route_id", "distance_km")
        df, sites = (
            table.withColumn(SERIES_HASH_COLUMN, series_hash) for table in (df, sites)
        )
        subpartition_keys = ["period_end", "prediction_date", F.spark_partition_id()]
        return repartition_if_small(df, SERIES_HASH_COLUMN, sites, subpartition_keys)

    def distances(self) -> DataFrame:
        """Return each route's distinct ``distance_km`` values without rescanning the history."""
        return self.placed_sites.select("route_id", "distance_km").distinct()

    def newest_issues(self) -> DataFrame:
        """Return each route's ``newest_issue`` over on-route sites without rescanning the history."""
        on_route = self._issued.filter("vertex_id IS NOT NULL")
        return on_route.groupBy("route_id").agg(
            F.max("newest_issue").alias("newest_issue")
        )

    def dropped_sites(self) -> DataFrame:
        """Return the off-route sites with their dropped row count, reason and gap to the route."""
        return diagnose_off_route_sites(self._sites, self._vertices)


def build_site_placements(
    histories: Sequence[DataFrame],
    vertices: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> list[SitePlacement]:
    """Build one ``SitePlacement`` per history from a single nearest-vertex search."""
    tagged_sites = (
        _get_sites_with_latest_issue(history).withColumn("_of", F.lit(i))
        for i, history in enumerate(histories)
    )
    snapped = snap_to_route(reduce(DataFrame.union, tagged_sites), vertices, settings)
    return [
        SitePlacement(
            history, vertices, settings, snapped.filter(F.col("_of") == i).drop("_of")
        )
        for i, history in enumerate(histories)
    ]


def cluster_nearby_sites(
    sites: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster the site locations of all routes into connected components of near neighbours.

    Each cluster is identified by its southernmost location, with ties going to the westernmost.
    """
    coord_cols = ["latitude", "longitude"]
    sites = checkpoint(sites.select(*SITE_KEYS))
    locations = checkpoint(
        with_cluster(sites.select(*coord_cols).distinct(), settings.tolerance_deg)
    )
    clusters = (
        locations.join(sites, coord_cols)
        .groupBy("component")
        .agg(
            F.min("latitude").alias("cluster_latitude"),
            F.min_by("longitude", F.struct(*coord_cols)).alias("cluster_longitude"),
            F.count_distinct(*coord_cols).alias("n_places"),
            F.count_distinct("route_id").alias("n_routes"),
        )
    )
    return locations.join(prepare_lookup_table(clusters), "component").drop("component")


def _get_sites_with_latest_issue(history: DataFrame) -> DataFrame:
    require_columns(history, "history", HISTORY_KEYS, ["prediction_date"])
    return get_distinct_sites(history, F.max("prediction_date").alias("newest_issue"))


def _target_km_sql(index_col: str, count_col: str) -> str:
    return f"if({count_col} = 1, 0D, {index_col} * length_km / ({count_col} - 1))"


def _find_candidate_vertices(
    routes: DataFrame, vertices: DataFrame, count_col: str
) -> DataFrame:
    """Return at most four vertices per target, a superset of every target's nearest vertex.

    Vertices are grouped by their closest target and the side of it they lie on. No target falls
    inside a group, so only its first and last vertex can be nearest. This pre-aggregation reduces
    a route of any size before the shuffle.
    """
    closest_index_sql = f"least({count_col} - 1, greatest(0D, rint(distance_km * ({count_col} - 1) / length_km)))"
    vertex_struct = "struct(vertex_id, distance_km, latitude, longitude)"
    return (
        filter_valid_vertices(vertices)
        .transform(
            splittable_join,
            routes.select("route_id", "length_km", count_col),
            ["route_id"],
        )
        .withColumn("closest", F.expr(closest_index_sql))
        .groupBy(
            "route_id",
            "closest",
            F.expr(f"distance_km < {_target_km_sql('closest', count_col)}"),
        )
        .agg(
            F.expr(
                f"min_by({vertex_struct}, struct(distance_km, vertex_id)) AS lowest"
            ),
            F.expr(
                f"min_by({vertex_struct}, struct(-distance_km, vertex_id)) AS highest"
            ),
        )
        .selectExpr("route_id", "inline(array(lowest, highest))")
    )
