"""DuckDB SQL for the queries over historical build runs."""

from routecast.queries.grids_sql import GRID_SCALAR_MEASURES, padded_grid_sql
from routecast.queries.shared_sql import (
    BOTH_FEEDS,
    SOLAR,
    current,
    expand_template,
    zero_if_negligible_sql,
    utc_timestamp_sql,
)

_DISTINCT_RUNS = "(SELECT DISTINCT * FROM build_runs)"
_LOOKBACK_JOIN_CONDITION = """r.route_id = h.route_id
    AND h.prediction_date > r.as_of - INTERVAL 2 HOUR AND h.prediction_date <= r.as_of"""
_VISIBLE_SOLAR_ROWS = f"(SELECT r.run_id, h.* FROM {_DISTINCT_RUNS} r JOIN {SOLAR} h ON {_LOOKBACK_JOIN_CONDITION})"
_RUN_KEYS = "run_id, route_id"

REPLAY_RUN_INPUTS = f"""
SELECT run_id, r.feed, r.route_id, count(DISTINCT prediction_date) AS n_issues,
    count(DISTINCT (latitude, longitude)) FILTER (latitude IS NOT NULL) AS n_sites,
    count(DISTINCT ingest_seq) AS n_rows, max(prediction_date) AS newest_issue,
    max(period_end) AS last_period_end
FROM (SELECT *, unnest(['solar', 'met']) AS feed FROM {_DISTINCT_RUNS}) r
LEFT JOIN {BOTH_FEEDS} h ON r.feed = h.feed AND {_LOOKBACK_JOIN_CONDITION} GROUP BY ALL
"""

BACKFILL_RUN_GRIDS = f"""
SELECT {_RUN_KEYS}, distance_km, valid_time, {expand_template("@", GRID_SCALAR_MEASURES)}, wind_dir_deg
FROM {padded_grid_sql(current(_VISIBLE_SOLAR_ROWS, _RUN_KEYS), _RUN_KEYS)}
"""

GRID_CHANGES_BETWEEN_RUNS = f"""
WITH grids AS MATERIALIZED ({BACKFILL_RUN_GRIDS}),
pairs AS (
    SELECT {_RUN_KEYS},
        lag(run_id) OVER (PARTITION BY route_id ORDER BY as_of, run_id) AS previous_run_id
    FROM {_DISTINCT_RUNS} QUALIFY previous_run_id IS NOT NULL),
compared AS (
    SELECT run_id, a.route_id IS NOT NULL AS in_new, b.route_id IS NOT NULL AS in_old,
        abs(a.dni - b.dni) AS sun, abs(a.air_temp_c - b.air_temp_c) AS warmth
    FROM grids a FULL JOIN (
        SELECT g.* REPLACE (p.run_id AS run_id) FROM grids g
        JOIN pairs p ON g.run_id = p.previous_run_id) b USING (run_id, distance_km, valid_time))
SELECT {_RUN_KEYS}, previous_run_id, count(*) FILTER (in_new AND NOT in_old) AS n_added,
    count(*) FILTER (in_old AND NOT in_new) AS n_removed,
    count(*) FILTER (in_old AND in_new) AS n_common, {zero_if_negligible_sql("avg(sun)")} AS mean_abs_dni_change,
    {zero_if_negligible_sql("max(sun)")} AS max_abs_dni_change, {zero_if_negligible_sql("avg(warmth)")} AS mean_abs_temp_change
FROM pairs LEFT JOIN compared USING (run_id) GROUP BY {_RUN_KEYS}, previous_run_id
"""

SNAPSHOT_CATALOG = f"""
SELECT {_RUN_KEYS}, as_of, stem || {utc_timestamp_sql("as_of")} || '.dat' AS snapshot_path,
    stem || 'latest.dat' AS latest_path,
    row_number() OVER (PARTITION BY route_id, stem ORDER BY as_of DESC, run_id DESC) = 1
        AS is_latest
FROM (SELECT *, strftime(timezone('UTC', as_of), 'weather_files%Y-%m/Weather-') AS stem
    FROM {_DISTINCT_RUNS})
"""
