"""DuckDB SQL for the road geometry and site queries."""

from routecast.queries.shared_sql import (
    BOTH_FEEDS,
    PLANAR_DISTANCE,
    SITE_KEYS,
    VALID_VERTICES,
    NAN_TO_NULL,
    expand_template,
    first_row_per_key_sql,
    great_circle_sql,
    nearest,
    sample_sites_sql,
)

_GEOMETRY_COLUMNS = ("distance_km", "latitude", "longitude")
_IS_NUMBER = r"""regexp_full_match(@, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
    AND isfinite(try_cast(@ AS DOUBLE))"""

LOAD_ROAD_FILES = rf"""
WITH lines AS (
    SELECT file_id, route_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT *, regexp_split_to_array(file_text, '\r?\n') AS parts FROM road_files)),
headers AS (
    SELECT file_id, line_no AS header_no, regexp_extract_all(line, '"([^"]*)"', 1) AS titles
    FROM lines WHERE starts_with(line, 'VARIABLES') {first_row_per_key_sql("file_id", "line_no")}),
fields AS (
    SELECT *, regexp_extract_all(line, '[^ \t]+') AS tokens,
        tokens[list_position(titles, 'Distance (km)')] AS distance_km,
        tokens[list_position(titles, 'Latitude')] AS latitude,
        tokens[list_position(titles, 'Longitude')] AS longitude
    FROM lines JOIN headers USING (file_id) WHERE line_no > header_no)
SELECT file_id, route_id, line_no::INT AS line_no,
    (row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1)::INT AS vertex_no,
    {expand_template("try_cast(@ AS DOUBLE) AS @", _GEOMETRY_COLUMNS)}
FROM fields WHERE len(tokens) = len(titles) AND {expand_template(_IS_NUMBER, _GEOMETRY_COLUMNS, " AND ")}
"""

REPLACE_ROUTE_ROADS = f"""
WITH loaded AS ({LOAD_ROAD_FILES}),
chosen AS (
    SELECT route_id, file_id FROM road_files WHERE file_id IN (SELECT file_id FROM loaded)
    {first_row_per_key_sql("route_id", "uploaded_at DESC, file_id DESC")})
SELECT route_id, vertex_no, file_id, {expand_template("@", _GEOMETRY_COLUMNS)}
FROM loaded JOIN chosen USING (route_id, file_id)
UNION ALL
SELECT route_id, (row_number() OVER (PARTITION BY route_id ORDER BY vertex_id) - 1)::INT, NULL,
    {expand_template(NAN_TO_NULL, _GEOMETRY_COLUMNS)}
FROM route_vertices WHERE route_id NOT IN (SELECT route_id FROM chosen)
"""

ROAD_GEOMETRY_AUDIT = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY route_id ORDER BY vertex_id) AS n FROM {VALID_VERTICES}),
steps AS (
    SELECT a.route_id, b.distance_km - a.distance_km AS change, {great_circle_sql("a", "b")} AS km
    FROM numbered a JOIN numbered b ON a.route_id = b.route_id AND a.n + 1 = b.n),
sizes AS (
    SELECT route_id, count(*) AS n,
        count(*) FILTER (coalesce(isnan(distance_km + latitude + longitude), true)) AS n_bad
    FROM route_vertices GROUP BY route_id)
SELECT route_id, coalesce(n, 0) AS n_vertices, coalesce(n_bad, 0) AS n_unusable,
    count(*) FILTER (change = 0) AS n_flat_steps, count(*) FILTER (change < 0) AS n_backward_steps,
    max(change) AS longest_step_km, sum(km) AS ground_km, sum(km) / length_km AS length_ratio
FROM routes LEFT JOIN sizes USING (route_id) LEFT JOIN steps USING (route_id)
GROUP BY route_id, length_km, n, n_bad
"""

SAMPLE_ROUTE_SITES = f"SELECT * FROM {sample_sites_sql('grid_sites')}"

SNAP_SITES_TO_ROUTE = f"""
SELECT {SITE_KEYS}, vertex_id, distance_km, gap AS gap_deg FROM {nearest(BOTH_FEEDS)} WHERE gap < 0.1e0
"""

OFF_ROUTE_SITES = f"""
SELECT feed, {SITE_KEYS}, if(gap IS NULL, 'no_road', 'too_far') AS reason,
    vertex_id AS nearest_vertex_id, gap AS gap_deg, count(*) AS n_rows
FROM {BOTH_FEEDS} JOIN {nearest(BOTH_FEEDS)} USING ({SITE_KEYS})
WHERE gap IS NULL OR gap >= 0.1e0 GROUP BY ALL
"""

SNAP_SITES_WITHIN_100M = f"""
SELECT {SITE_KEYS}, vertex_id, distance_km, gap AS gap_km, coalesce(gap < 0.1e0, false) AS on_route
FROM {nearest(BOTH_FEEDS, great_circle_sql("s", "v"))}
"""

SHARED_SITE_CLUSTERS = f"""
WITH RECURSIVE sites AS (SELECT DISTINCT {SITE_KEYS} FROM {BOTH_FEEDS}),
places AS (
    SELECT *, row_number() OVER (ORDER BY latitude, longitude) AS id
    FROM (SELECT DISTINCT latitude, longitude FROM sites)),
links AS (SELECT s.id, v.id AS other FROM places s JOIN places v ON {PLANAR_DISTANCE} < 0.1e0),
reach AS (
    SELECT * FROM links UNION SELECT r.id, l.other FROM reach r JOIN links l ON r.other = l.id),
members AS (
    SELECT latitude, longitude, min(other) AS root FROM reach JOIN places USING (id) GROUP BY ALL),
sizes AS (
    SELECT root, count(DISTINCT (latitude, longitude)) AS n_places,
        count(DISTINCT route_id) AS n_routes
    FROM members JOIN sites USING (latitude, longitude) GROUP BY root)
SELECT m.latitude, m.longitude, p.latitude AS cluster_latitude, p.longitude AS cluster_longitude,
    n_places, n_routes
FROM members m JOIN sizes USING (root) JOIN places p ON p.id = root
"""
