"""Wind speed height adjustment and conversion between compass directions and vectors."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from routecast.functions.numbers import FLOAT_TOLERANCE

FEED_HEIGHT_M = 10.0
NORTH_TOLERANCE_DEG = 1e-6

WIND_VECTOR = ("wind_east", "wind_north")


def wind_at_height(speed: Column, height_m: float, roughness_m: float) -> Column:
    """Scale wind speed from the feeds' 10 m height to ``height_m`` using the log wind profile."""
    return speed * (
        math.log(height_m / roughness_m) / math.log(FEED_HEIGHT_M / roughness_m)
    )


def wrap_compass_angle(degrees: Column | str) -> Column:
    """Wrap an angle into [0, 360)."""
    return F.pmod(degrees, F.lit(360.0))


def wrap_signed_angle(degrees: Column) -> Column:
    """Wrap an angle into [-180, 180)."""
    return wrap_compass_angle(degrees + 180.0) - 180.0


def wind_vector(direction: Column | str) -> dict[str, Column]:
    """Return a bearing's east and north unit vector components, safe to average across 0/360."""
    angle = F.radians(wrap_compass_angle(direction))
    return dict(zip(WIND_VECTOR, (F.sin(angle), F.cos(angle))))


def vector_bearing(east: Column | str, north: Column | str) -> Column:
    """Return a vector's compass bearing, or 0 if it is nearly due north or has near-zero length."""
    angle = F.degrees(F.atan2(east, north))
    snap_to_north = (F.abs(angle) <= NORTH_TOLERANCE_DEG) | (
        F.hypot(east, north) < FLOAT_TOLERANCE
    )
    return F.when(snap_to_north, 0.0).otherwise(wrap_compass_angle(angle))
