"""Brute-force reference implementations of the iterative operators."""

import math
from collections import defaultdict

import numpy as np


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the minimum node in its connected component, using depth-first search."""
    neighbours = defaultdict(list)
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    labels = {}
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = root
                stack += neighbours[node]
    return labels


def douglas_peucker(points: list[complex], tolerance: float) -> set[int]:
    """Simplify a polyline and return the indices of the retained points."""

    def distance_to_segment(point, start, end):
        fraction = (
            0
            if start == end
            else min(1, max(0, ((point - start) / (end - start)).real))
        )
        return abs(point - start - fraction * (end - start))

    retained = {0, len(points) - 1}
    segments = [(0, len(points) - 1)]
    while segments:
        low, high = segments.pop()
        distances = [
            distance_to_segment(point, points[low], points[high])
            for point in points[low + 1 : high]
        ]
        if distances and max(distances) > tolerance:
            farthest = low + 1 + distances.index(max(distances))
            retained.add(farthest)
            segments += [(low, farthest), (farthest, high)]
    return retained


def select_sites_greedily(matrix, tolerance: float) -> dict[float, float]:
    """Return the final interpolation RMSE per time-by-distance matrix column, NaN if selected."""
    distances = matrix.columns.to_numpy()
    values = matrix.dropna().to_numpy()
    if not len(values):
        return dict.fromkeys(distances, math.nan)
    selected = sorted({0, len(distances) - 1})
    while True:
        interpolated = np.array(
            [np.interp(distances, distances[selected], row[selected]) for row in values]
        )
        errors = np.sqrt(((values - interpolated) ** 2).mean(axis=0))
        if errors.max() <= tolerance:
            errors[selected] = math.nan
            return dict(zip(distances, errors))
        selected = sorted([*selected, errors.argmax()])
