"""Tests for nearest-neighbour joins and site sampling: ties, boundaries and brute-force checks."""

import numpy as np
import pytest

from routecast import Settings
from routecast.functions.geometry import GREAT_CIRCLE, PLANAR
from routecast.operators.nearest import join_nearest, join_nearest_within
from routecast.plans import sites
from tests.builders import NAN, place, road, table
from tests.compare import tuples


@pytest.mark.parametrize(
    "count, distances",
    [(1, [0]), (3, [0, 20, 40]), (9, [0, 0, 10, 10, 20, 20, 30, 30, 40])],
)
def test_sampling_includes_endpoints_and_breaks_ties_by_first_vertex(
    spark, count, distances
):
    routes_df = table(spark, "routes", [{"grid_sites": count}])
    sampled_df = sites.sample_sites(routes_df, table(spark, "route_vertices", road()))
    assert tuples(sampled_df, "site_index", "distance_km") == list(enumerate(distances))


def test_sampling_unsorted_vertices_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    distances = rng.choice([*range(-8, 30), *range(120, 200)], 600) / 4
    counts = [1, 2, 7, 33, 161, 900]
    routes_df = table(
        spark, "routes", [{"route_id": n, "grid_sites": n} for n in counts]
    )
    rows = [
        {**vertex, "vertex_id": vertex_id}
        for count in counts
        for vertex_id, vertex in enumerate(road(*distances, NAN, route_id=count))
    ]
    sampled_df = sites.sample_sites(routes_df, table(spark, "route_vertices", rows))
    assert tuples(sampled_df, "route_id", "site_index", "vertex_id") == [
        (count, index, np.abs(distances - index * 40 / max(1, count - 1)).argmin())
        for count in counts
        for index in range(count)
    ]


def test_tolerance_is_exclusive_and_sites_at_same_latitude_are_independent(spark):
    rows = [
        {**place(10), "longitude": longitude}
        for longitude in (131.0625, 131.125, 140.0)
    ]
    history_df = table(spark, "solar_history", [*rows, rows[2], {"route_id": 2}])
    vertices_df = table(spark, "route_vertices", road())
    placement = sites.SitePlacement(
        history_df, vertices_df, Settings(tolerance_deg=0.125)
    )
    assert tuples(placement.on_route(), "longitude", "distance_km") == [(131.0625, 10)]
    assert tuples(placement.dropped_sites(), "reason", "gap_deg", "n_rows") == [
        ("no_road", None, 1),
        ("too_far", 0.125, 1),
        ("too_far", 9, 2),
    ]


@pytest.fixture(scope="module")
def scattered():
    """Return probes and points across the globe, with dense clusters at a pole and the date line."""
    rng = np.random.default_rng(4)

    def sample_points(count):
        uniform_points = rng.uniform([-90, -180], [90, 180], (count // 10, 2))
        centres = ([89.5, 0], [-10, 179.9], [-10, -179.9], [0, 0])
        std_devs = ([0.1, 60], 0.03, 0.03, 0.01)
        clusters = (
            rng.normal(*params, (count, 2)) for params in zip(centres, std_devs)
        )
        return np.concatenate([uniform_points, *clusters])

    points = sample_points(700)
    return np.concatenate([sample_points(200), points[:20]]), np.concatenate(
        [points, points]
    )


def make_coordinates_df(spark, coordinates, id_col):
    rows = [(1, index, *pair) for index, pair in enumerate(coordinates.tolist())]
    schema = f"key long, {id_col} long, latitude double, longitude double"
    return spark.createDataFrame(rows, schema)


def on_unit_sphere(coordinates):
    latitude, longitude = np.radians(coordinates).T
    cos_lat = np.cos(latitude)
    return np.c_[
        cos_lat * np.cos(longitude), cos_lat * np.sin(longitude), np.sin(latitude)
    ]


@pytest.mark.parametrize("points_per_cell", [8, 1000])
@pytest.mark.parametrize(
    "metric, embed", [(PLANAR, np.asarray), (GREAT_CIRCLE, on_unit_sphere)]
)
def test_unbounded_nearest_join_matches_brute_force(
    spark, scattered, metric, embed, points_per_cell
):
    probes, points = scattered
    distances = np.linalg.norm(embed(probes)[:, None] - embed(points), axis=2)
    input_dfs = make_coordinates_df(spark, probes, "probe"), make_coordinates_df(
        spark, points, "point"
    )
    joined_df = join_nearest(*input_dfs, ["key"], metric, points_per_cell)
    assert tuples(joined_df, "probe", "point") == list(
        enumerate(distances.argmin(axis=1))
    )


@pytest.mark.parametrize("points_per_cell", [8, 1000])
def test_nearest_join_within_radius_matches_brute_force(
    spark, scattered, points_per_cell
):
    probes, points = scattered
    distances = np.linalg.norm(probes[:, None] - points, axis=2)
    input_dfs = make_coordinates_df(spark, probes, "probe"), make_coordinates_df(
        spark, points, "point"
    )
    assert tuples(
        join_nearest_within(*input_dfs, ["key"], 0.1, points_per_cell), "probe", "point"
    ) == [
        (probe, row.argmin() if row.min() < 0.1 else None)
        for probe, row in enumerate(distances)
    ]


def test_nearest_join_selects_first_of_duplicate_points(spark):
    points = np.array([[0.0, 0.03], *[[0.01, 0.01]] * 50])
    probes = np.array([[0.01, 0.011], [0.0, 0.029], [0.01, 0.15]])
    input_dfs = make_coordinates_df(spark, probes, "probe"), make_coordinates_df(
        spark, points, "point"
    )
    joined_df = join_nearest_within(*input_dfs, ["key"], 0.1, points_per_cell=5)
    assert tuples(joined_df, "probe", "point") == [(0, 1), (1, 0), (2, None)]
