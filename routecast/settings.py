"""Configuration for weather grid builds."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from enum import Enum

from routecast.functions.times import as_utc


class Gaps(Enum):
    """Resampling strategy for timestamps at which only some of a route's sites have a value."""

    DISCARD = "discard"
    PER_SITE = "per_site"


@dataclass(frozen=True)
class Settings:
    """Settings for selecting forecasts, snapping them to a route, resampling and publishing.

    Attributes:
        lookback: a build uses issues newer than its as-of time minus this duration.
        tolerance_deg: a site is on the route if its distance to a vertex is below this, in degrees.
        step: interval between grid timestamps.
        span: duration of the grid's time axis, measured from the race start.
        gaps: whether to drop incomplete timestamps for all sites or interpolate gaps per site.
        wind_height_m: height at which the grid reports wind speed.
        roughness_m: surface roughness length for the logarithmic wind profile.
        colons: whether timestamps in weather file names contain colons, which HDFS does not allow.
        storage_options: Arrow filesystem options for a remote weather file directory, as a URI
            query string such as ``endpoint_override=store.example.com&region=eu-west-1``.
    """

    lookback: timedelta = timedelta(hours=2)
    tolerance_deg: float = 0.1
    step: timedelta = timedelta(minutes=15)
    span: timedelta = timedelta(days=7)
    gaps: Gaps = Gaps.DISCARD
    wind_height_m: float = 1.0
    roughness_m: float = 0.03
    colons: bool = True
    storage_options: str = ""

    def __post_init__(self) -> None:
        if min(self.lookback, self.step, self.span) <= timedelta(0):
            raise ValueError("lookback, step and span must be positive")
        if not self.tolerance_deg > 0:
            raise ValueError("tolerance_deg must be positive")
        if not 0 < self.roughness_m < self.wind_height_m:
            raise ValueError("roughness_m must lie between 0 and wind_height_m")

    def cutoff(self, as_of: datetime) -> datetime:
        """Return the exclusive lower bound on issue time for a build at ``as_of``."""
        return as_utc(as_of) - self.lookback


DEFAULT_SETTINGS = Settings()
