"""Distances and bearings between coordinates given in degrees."""

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


class CoordinateColumns(NamedTuple):
    """Column names or SQL expressions for a point's latitude and longitude."""

    latitude: str = "latitude"
    longitude: str = "longitude"


def _north_east_offsets(
    start: CoordinateColumns, end: CoordinateColumns
) -> tuple[str, str]:
    delta_lat, delta_lon = (
        f"(({end_coord}) - ({start_coord}))"
        for start_coord, end_coord in zip(start, end)
    )
    return delta_lat, delta_lon


def planar_gap_deg(start: CoordinateColumns, end: CoordinateColumns) -> Column:
    """Return the Euclidean distance in degrees, treating latitude and longitude as planar."""
    delta_lat, delta_lon = _north_east_offsets(start, end)
    return F.expr(f"sqrt({delta_lat} * {delta_lat} + {delta_lon} * {delta_lon})")


def great_circle_km(start: CoordinateColumns, end: CoordinateColumns) -> Column:
    """Return the great-circle distance in kilometres, using the haversine formula."""
    delta_lat, delta_lon = _north_east_offsets(start, end)
    half_chord = (
        f"sqrt(abs(pow(sin(radians({delta_lat}) / 2), 2) + cos(radians({start.latitude}))"
        f" * cos(radians({end.latitude})) * pow(sin(radians({delta_lon}) / 2), 2)))"
    )
    # For antipodal points, floating-point error can push the half chord just above 1.
    return F.expr(f"{2 * EARTH_RADIUS_KM}D * nanvl(asin({half_chord}), pi() / 2)")


def initial_bearing_deg(start: CoordinateColumns, end: CoordinateColumns) -> Column:
    """Return the initial great-circle bearing from ``start``, or null if the points are equal."""
    delta_lat, delta_lon = _north_east_offsets(start, end)
    start_lat = f"radians({start.latitude})"
    end_lat = f"radians({end.latitude})"
    eastward = f"sin(radians({delta_lon})) * cos({end_lat})"
    northward = f"cos({start_lat}) * sin({end_lat}) - sin({start_lat}) * cos({end_lat}) * cos(radians({delta_lon}))"
    bearing = f"pmod(degrees(atan2({eastward}, {northward})), 360D)"
    return F.expr(f"if({delta_lat} = 0 AND {delta_lon} = 0, NULL, {bearing})")


class DistanceMetric(NamedTuple):
    """A distance function and an upper bound on its distance per planar degree."""

    gap: Callable[[CoordinateColumns, CoordinateColumns], Column]
    per_degree: float


PLANAR = DistanceMetric(planar_gap_deg, 1.0)
GREAT_CIRCLE = DistanceMetric(great_circle_km, math.radians(EARTH_RADIUS_KM))
