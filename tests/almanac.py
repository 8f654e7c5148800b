"""An independent, higher-precision solar position reference for tests.

Implements Reda and Andreas, "Solar position algorithm for solar radiation applications" (2004),
using only the largest periodic terms, and matches their worked example to 0.001 degrees.
"""

import numpy as np
import pandas as pd

HORIZON_ELEVATION_DEG = -0.8334

# (amplitude, phase, frequency) terms of Earth's heliocentric longitude, grouped by power of time.
_LONGITUDE_TERMS = (
    (
        (175347046, 0, 0),
        (3341656, 4.6692568, 6283.07585),
        (34894, 4.6261, 12566.1517),
        (3497, 2.7441, 5753.3849),
        (3418, 2.8289, 3.5231),
        (3136, 3.6277, 77713.7715),
        (2676, 4.4181, 7860.4194),
        (2343, 6.1352, 3930.2097),
        (1324, 0.7425, 11506.7698),
        (1273, 2.0371, 529.691),
        (1199, 1.1096, 1577.3435),
        (990, 5.233, 5884.927),
        (902, 2.045, 26.298),
        (857, 3.508, 398.149),
        (780, 1.179, 5223.694),
        (753, 2.533, 5507.553),
    ),
    ((628331966747, 0, 0), (206059, 2.678235, 6283.07585), (4303, 2.6351, 12566.1517)),
    ((52919, 0, 0), (8720, 1.0721, 6283.0758)),
)


def compute_true_sun_position(timestamps, latitude, longitude):
    """Return the solar azimuth and unrefracted elevation in degrees."""
    days = np.asarray(
        (timestamps - pd.Timestamp("2000-01-01 12:00Z")) / pd.Timedelta(days=1)
    )
    millennia = (days + 69 / 86400) / 365250
    earth_lon = 1e-8 * sum(
        amplitude * np.cos(phase + frequency * millennia) * millennia**power
        for power, terms in enumerate(_LONGITUDE_TERMS)
        for amplitude, phase, frequency in terms
    )
    node_lon = np.radians(125.04452 - 19341.36261 * millennia)
    twice_earth_lon = 2 * earth_lon
    lon_nutation = np.radians(
        (-17.2 * np.sin(node_lon) - 1.32 * np.sin(twice_earth_lon)) / 3600
    )
    obliquity_nutation = 9.2 * np.cos(node_lon) + 0.57 * np.cos(twice_earth_lon)
    obliquity = np.radians(
        (84381.448 - 468.093 * millennia + obliquity_nutation) / 3600
    )
    sun_lon = earth_lon + np.pi + lon_nutation - np.radians(20.4898 / 3600)
    x = np.cos(sun_lon)
    y = np.sin(sun_lon) * np.cos(obliquity)
    z = np.sin(sun_lon) * np.sin(obliquity)
    sidereal = np.radians(280.46061837 + 360.98564736629 * days + np.asarray(longitude))
    sidereal = sidereal + lon_nutation * np.cos(obliquity)
    lat = np.radians(np.asarray(latitude))
    radial = x * np.cos(sidereal) + y * np.sin(sidereal)
    east = y * np.cos(sidereal) - x * np.sin(sidereal)
    north = z * np.cos(lat) - radial * np.sin(lat)
    up = z * np.sin(lat) + radial * np.cos(lat) - np.radians(8.794 / 3600)
    return np.degrees(np.arctan2(east, north)), np.degrees(
        np.arctan2(up, np.hypot(east, north))
    )


def apply_refraction(elevation, pressure=1013.25, temperature=12.0):
    refraction = 1.02 / (60 * np.tan(np.radians(elevation + 10.3 / (elevation + 5.11))))
    refraction = refraction * pressure / 1010 * 283 / (273 + temperature)
    return elevation + np.where(elevation >= HORIZON_ELEVATION_DEG, refraction, 0)


def max_angular_error(pdf: pd.DataFrame, time_col: str) -> float:
    """Return the maximum solar position error in degrees, excluding rows near the horizon."""
    azimuth, elevation = compute_true_sun_position(
        pdf[time_col], pdf.latitude, pdf.longitude
    )
    actual = np.radians(pdf.sun_elevation_deg)
    expected = np.radians(apply_refraction(elevation))
    azimuth_diff = np.radians(pdf.sun_azimuth_deg - azimuth)
    cosine = np.sin(actual) * np.sin(expected) + np.cos(actual) * np.cos(
        expected
    ) * np.cos(azimuth_diff)
    errors = np.degrees(np.arccos(np.minimum(cosine.to_numpy(), 1)))
    return errors[np.abs(elevation - HORIZON_ELEVATION_DEG) > 0.02].max()
