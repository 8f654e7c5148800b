"""DuckDB SQL fragments shared by the other ``*_sql`` modules.

The SQL is deliberately naive, comparing all pairs where the library prunes candidates, so that it
serves as an independent reference for the library's algorithms.
"""

from collections.abc import Iterable

from routecast.schemas import MET_MEASURES, SOLAR_MEASURES, SOLAR_VALUE_COLUMNS

CLOCK = "TIMESTAMPTZ '2026-11-01 01:00:00+00'"
CUTOFF = "TIMESTAMPTZ '2026-10-31 23:00:00+00'"

SITE_KEYS = "route_id, latitude, longitude"
CELL_KEYS = f"{SITE_KEYS}, period_end"
PERIOD_SECONDS = (
    r"60 * coalesce(try_cast(regexp_extract(period, '^PT(\d+)M$', 1) AS BIGINT), 5)"
)
VALID_TIME = f"period_end - to_seconds({PERIOD_SECONDS} // 2)"
WIND_FACTOR = "(ln(1 / 0.03e0) / ln(10 / 0.03e0))"


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``@`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


def zero_if_negligible_sql(expr: str) -> str:
    """Return SQL that replaces near-zero floating-point noise in ``expr`` with zero."""
    return f"CASE WHEN abs({expr}) < 1e-9 THEN 0e0 ELSE {expr} END"


def bearing_sql(east: str, north: str) -> str:
    """Return SQL for the compass bearing of a vector, in degrees."""
    angle = f"degrees(atan2({east}, {north}))"
    return f"""CASE WHEN sqrt({east} * {east} + {north} * {north}) < 1e-9 OR abs({angle}) <= 1e-6
        THEN 0e0 ELSE fmod({angle} + 360, 360) END"""


def great_circle_sql(start: str, end: str) -> str:
    """Return SQL for the haversine distance in km between the coordinates of two table aliases."""
    return f"""2 * 6371 * asin(sqrt(pow(sin(radians({end}.latitude - {start}.latitude) / 2), 2)
        + cos(radians({start}.latitude)) * cos(radians({end}.latitude))
        * pow(sin(radians({end}.longitude - {start}.longitude) / 2), 2)))"""


def utc_timestamp_sql(timestamp: str) -> str:
    """Return SQL that formats a timestamp as an ISO 8601 UTC string with microsecond precision."""
    return f"strftime(timezone('UTC', {timestamp}), '%Y-%m-%dT%H:%M:%S.%fZ')"


def first_row_per_key_sql(keys: str, order: str) -> str:
    """Return a QUALIFY clause that keeps the first row per key, sorted by ``order``."""
    return f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order}) = 1"


NEWEST_FIRST = "prediction_date DESC, ingest_seq DESC"
NAN_TO_NULL = "CASE WHEN NOT isnan(@) THEN @ END AS @"
MEASURE_COLUMNS = expand_template("@", SOLAR_MEASURES)
VALUE_COLUMNS = expand_template("@", SOLAR_VALUE_COLUMNS)
SOLAR = f"(SELECT * REPLACE ({expand_template(NAN_TO_NULL, SOLAR_VALUE_COLUMNS)}) FROM solar_history)"
MET = f"(SELECT * REPLACE ({expand_template(NAN_TO_NULL, MET_MEASURES)}) FROM met_history)"
BOTH_FEEDS = f"""(SELECT 'solar' AS feed, ingest_seq, {CELL_KEYS}, prediction_date FROM solar_history
    UNION ALL SELECT 'met', ingest_seq, {CELL_KEYS}, prediction_date FROM met_history)"""
VALID_VERTICES = (
    "(SELECT * FROM route_vertices WHERE NOT isnan(distance_km + latitude + longitude))"
)
PLANAR_DISTANCE = """sqrt((s.latitude - v.latitude) * (s.latitude - v.latitude)
    + (s.longitude - v.longitude) * (s.longitude - v.longitude))"""
ROUTES_WITH_START_TIME = (
    "(SELECT *, timezone(time_zone, race_start) AS start_time FROM routes)"
)


def nearest(relation: str, distance_expr: str = PLANAR_DISTANCE) -> str:
    """Return a subquery that left joins each distinct site to the nearest vertex of its route."""
    return f"""(SELECT s.*, v.vertex_id, v.distance_km, {distance_expr} AS gap
        FROM (SELECT DISTINCT {SITE_KEYS} FROM {relation}) s LEFT JOIN {VALID_VERTICES} v ON s.route_id = v.route_id
        {first_row_per_key_sql("s.route_id, s.latitude, s.longitude", "gap, v.vertex_id")})"""


def on_route(relation: str) -> str:
    """Return a subquery that filters to on-route sites and adds their distance along the route."""
    return f"""(SELECT h.*, n.distance_km FROM {relation} h JOIN {nearest(relation)} n USING ({SITE_KEYS})
        WHERE n.gap < 0.1e0)"""


def current(relation: str, keys: str = "route_id", order: str = NEWEST_FIRST) -> str:
    """Return a subquery for the latest on-route solar row per key, distance and period."""
    return f"""(SELECT *, {VALID_TIME} AS valid_time FROM {on_route(relation)}
        {first_row_per_key_sql(f"{keys}, distance_km, period_end", order)})"""


def sample_sites_sql(count_column: str) -> str:
    """Return a subquery that samples evenly spaced sites, ``count_column`` of them per route."""
    return f"""(SELECT t.route_id, t.site_index::INT AS site_index, target_km, vertex_id,
            distance_km, latitude, longitude, site_prefix || distance_km || 'km' AS location_name
        FROM (SELECT *, if({count_column} = 1, 0, site_index * length_km / ({count_column} - 1)) AS target_km
            FROM (SELECT *, unnest(range({count_column})) AS site_index FROM routes)) t
        JOIN {VALID_VERTICES} v ON t.route_id = v.route_id
        {first_row_per_key_sql("t.route_id, t.site_index", "abs(distance_km - target_km), vertex_id")})"""


def current_met_sql(relation: str) -> str:
    """Return a subquery for the latest on-route met row per route, distance and time."""
    return f"""(SELECT * FROM {on_route(relation)}
        {first_row_per_key_sql("route_id, distance_km, period_end", NEWEST_FIRST)})"""


CURRENT_SOLAR = current(SOLAR)
CURRENT_MET = current_met_sql(MET)
GRID_SITES = (
    f"(SELECT DISTINCT {SITE_KEYS}, distance_km FROM {sample_sites_sql('grid_sites')})"
)
