"""Tests for simplification, site selection, connected components and clustering.

Results are compared with brute-force references, including when work is split across tasks.
"""

import itertools
import math
import random

import numpy as np
import pandas as pd
import pytest

from routecast import Inputs
from routecast.operators import components
from routecast.operators.components import with_component
from routecast.operators.proximity import with_cluster
from routecast.plans import coverage
from routecast.plans.roads import simplify_geometry
from routecast.queries import current, roads
from routecast.queries.current_sql import CURRENT_ON_ROUTE
from routecast.queries.shared_sql import VALID_VERTICES
from tests import brute_force
from tests.builders import NAN, table
from tests.compare import assert_same_rows, run_duckdb_query, frame, tuples


def simplify_reference(vertices: pd.DataFrame, tolerance: float) -> pd.DataFrame:
    simplified = []
    for _, road in vertices.dropna().sort_values("vertex_id").groupby("route_id"):
        points = list(road.longitude + 1j * road.latitude)
        simplified.append(
            road.iloc[sorted(brute_force.douglas_peucker(points, tolerance))]
        )
    return pd.concat(simplified)


def select_sites_reference(folder: str, tolerance: float) -> pd.DataFrame:
    rows = []
    for route_id, cells in frame(run_duckdb_query(folder, CURRENT_ON_ROUTE)).groupby(
        "route_id"
    ):
        matrix = cells.pivot(index="period_end", columns="distance_km", values="dni")
        errors = brute_force.select_sites_greedily(matrix, tolerance)
        rows += [
            (route_id, km, math.isnan(error), error) for km, error in errors.items()
        ]
    return pd.DataFrame(rows, columns=["route_id", "distance_km", "is_kept", "rmse"])


def test_road_simplification_matches_reference(spark, sample):
    expected = simplify_reference(
        frame(run_duckdb_query(sample, f"SELECT * FROM {VALID_VERTICES}")), 0.001
    )
    assert_same_rows(roads.simplify_roads(spark, sample), expected)


@pytest.mark.parametrize("rows_per_task", [25, 1000])
def test_simplification_handles_loops_duplicate_vertices_and_short_roads(
    spark, rows_per_task
):
    rng = np.random.default_rng(3)
    random_walk = list(
        np.cumsum(rng.normal(0, 0.002, 80) + 1j * rng.normal(0.001, 0.002, 80))
    )
    shapes = {
        1: [*random_walk, random_walk[0]],
        2: [point for point in random_walk[:30] for _ in range(2)],
        3: [0j],
        4: [0j, 1j, complex(NAN, 0)],
        5: [step * 0.25j for step in range(60)],
        6: [0j, 2j, 1j],
    }
    vertices_df = table(
        spark,
        "route_vertices",
        (
            {
                "route_id": route_id,
                "distance_km": 0.0,
                "latitude": point.imag,
                "longitude": point.real,
            }
            for route_id, points in shapes.items()
            for point in points
        ),
    )
    assert_same_rows(
        simplify_geometry(vertices_df, 0.001, rows_per_task),
        simplify_reference(frame(vertices_df), 0.001),
    )


def test_fetch_site_selection_matches_reference(spark, folder):
    assert_same_rows(
        current.thin_fetch_sites(spark, folder), select_sites_reference(folder, 50)
    )


def test_site_selection_matches_reference_when_spans_exceed_task_size(
    spark, small_sample
):
    latest_df, distances_df = current.placed(Inputs(spark, small_sample))
    selected_df = coverage.select_fetch_sites(
        latest_df, distances_df, 90, rows_per_task=1
    )
    assert_same_rows(selected_df, select_sites_reference(small_sample, 90))


@pytest.mark.parametrize("edges_per_task", [40, 100_000])
def test_connected_components_of_path_star_and_random_graphs(spark, edges_per_task):
    rng = random.Random(5)
    nodes = list(range(-200, 200))
    graphs = {
        1: list(itertools.pairwise(nodes)),
        2: list(itertools.pairwise(rng.sample(nodes, len(nodes)))),
        3: [(199, node) for node in nodes[::2]] * 2,
        4: [(rng.choice(nodes), rng.choice(nodes)) for _ in range(250)],
        5: [],
    }
    edges_df = spark.createDataFrame(
        [(key, *edge) for key, edges in graphs.items() for edge in edges],
        "key long, node long, other long",
    )
    nodes_df = spark.createDataFrame(
        list(itertools.product(graphs, nodes)), "key long, node long"
    )
    assert tuples(with_component(nodes_df, edges_df, "key", edges_per_task)) == sorted(
        (key, *label)
        for key, edges in graphs.items()
        for label in brute_force.find_connected_components(nodes, edges).items()
    )


def test_no_task_merges_all_edges_of_a_small_graph(spark, monkeypatch):
    merge_range = components._merge_range
    n_edges = 1_000

    def merge_with_size_check(batches):
        received = list(batches)
        if sum(batch.num_rows for batch in received) == n_edges:
            raise RuntimeError("One task received every edge")
        yield from merge_range(received)

    monkeypatch.setattr(components, "_merge_range", merge_with_size_check)
    nodes_df = spark.range(n_edges + 1).toDF("node")
    edges_df = spark.range(n_edges).selectExpr("id AS node", "id + 1 AS other")
    assert tuples(with_component(nodes_df, edges_df)) == [
        (node, 0) for node in range(n_edges + 1)
    ]


@pytest.mark.parametrize("few_places", [1, 32])
def test_clustering_dense_points_matches_brute_force(spark, few_places):
    rng = np.random.default_rng(8)
    centres = rng.uniform(-0.5, 0.5, (45, 2))
    blobs = np.concatenate(
        [centre + rng.uniform(-0.012, 0.012, (40, 2)) for centre in centres]
    )
    # Diagonal segments: their bounding boxes are close, but only the last two segments are
    # within the clustering radius of each other.
    offsets = np.linspace(0, 0.05, 60)[:, None] * [1, 1]
    segments = [
        3 + offsets + np.array([1, -1]) * gap / math.sqrt(2)
        for gap in (0, 0.10001, 0.2)
    ]
    points = np.concatenate([blobs, *segments])
    edges = np.argwhere(np.linalg.norm(points[:, None] - points, axis=2) < 0.1).tolist()
    expected = brute_force.find_connected_components(range(len(points)), edges)

    rows = [(point_id, *point) for point_id, point in enumerate(points.tolist())]
    points_df = spark.createDataFrame(
        rows, "number long, latitude double, longitude double"
    )
    actual = frame(with_cluster(points_df, 0.1, few_places))
    assert (
        dict(zip(actual.number, actual.groupby("component").number.transform("min")))
        == expected
    )


def test_overcast_regions_match_brute_force(spark, folder):
    cells = frame(run_duckdb_query(folder, CURRENT_ON_ROUTE))
    ranks = cells.groupby("route_id")[["period_end", "distance_km"]].rank("dense")
    cells["cell"] = list(zip(cells.route_id, ranks.period_end, ranks.distance_km))
    overcast_cells = cells[(cells.dhi > 0) & (cells.dhi > cells.dni)].sort_values(
        "cell"
    )
    nodes = set(overcast_cells.cell)
    edges = [
        ((route_id, time_rank, site_rank), neighbour)
        for route_id, time_rank, site_rank in nodes
        for neighbour in {
            (route_id, time_rank + 1, site_rank),
            (route_id, time_rank, site_rank + 1),
        }
        & nodes
    ]
    labels = brute_force.find_connected_components(nodes, edges)
    expected = overcast_cells.groupby(overcast_cells.cell.map(labels.get)).agg(
        route_id=("route_id", "first"),
        first_period_end=("period_end", "min"),
        origin_km=("distance_km", "first"),
        last_period_end=("period_end", "max"),
        min_km=("distance_km", "min"),
        max_km=("distance_km", "max"),
        n_cells=("dni", "size"),
        mean_dni=("dni", "mean"),
    )
    assert_same_rows(current.overcast_regions(spark, folder), expected)
