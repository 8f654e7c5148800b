"""DuckDB SQL for the expected streaming output tables after all input has been processed."""

from routecast.queries.fetching_sql import answers, parse_measures_sql
from routecast.queries.grids_sql import (
    GRID_HEADER,
    GRID_MISSING_ROWS,
    WEATHER_GRID_WITHOUT_SUN,
    file_lines_sql,
)
from routecast.queries.shared_sql import (
    BOTH_FEEDS,
    CELL_KEYS,
    CURRENT_SOLAR,
    CUTOFF,
    MEASURE_COLUMNS,
    MET,
    NEWEST_FIRST,
    SOLAR,
    VALUE_COLUMNS,
    first_row_per_key_sql,
    nearest,
)
from routecast.sources import feeds

_DISTINCT_ATTEMPTS = "(SELECT DISTINCT * EXCLUDE (body) FROM responses)"

STREAM_INGEST_RESPONSES = f"""
SELECT response_id, record_no, route_id, product, prediction_date, period_end, period, latitude,
    longitude, {VALUE_COLUMNS}
FROM (SELECT * FROM {parse_measures_sql(answers(feeds.SOLAR, "response_id"), feeds.SOLAR)}
    UNION ALL BY NAME
    SELECT *, temperature AS air_temp FROM {parse_measures_sql(answers(feeds.MET, "response_id"), feeds.MET)})
"""

STREAM_DEDUPE_MET = f"SELECT DISTINCT * EXCLUDE (ingest_seq) FROM {MET}"

STREAM_CURRENT_ON_ROUTE = f"""
SELECT route_id, distance_km, period_end, prediction_date, ingest_seq, {MEASURE_COLUMNS} FROM {CURRENT_SOLAR}
"""

STREAM_FORECAST_VERIFICATION = f"""
SELECT {CELL_KEYS}, f.prediction_date AS forecast_issue, e.prediction_date AS estimate_issue,
    temperature AS forecast_temp, air_temp AS estimate_temp, temperature - air_temp AS temp_error
FROM (SELECT * FROM {MET} WHERE prediction_date < period_end {first_row_per_key_sql(CELL_KEYS, NEWEST_FIRST)}) f
JOIN (SELECT * FROM {SOLAR} WHERE prediction_date >= period_end {first_row_per_key_sql(CELL_KEYS, NEWEST_FIRST)}) e
    USING ({CELL_KEYS})
"""

STREAM_FETCH_PROGRESS = """
SELECT route_id, product, batch_at, count(*) FILTER (n_answers > 0) AS n_answered,
    count(*) FILTER (n_answers = 0 AND tries >= 3) AS n_given_up,
    count(*) - n_answered - n_given_up AS n_open, max(heard_at) AS last_received_at
FROM (SELECT route_id, product, batch_at, request_id, max(attempt) AS tries,
        count(*) FILTER (status = 200 AND attempt <= 3) AS n_answers, max(received_at) AS heard_at
    FROM responses GROUP BY ALL)
GROUP BY route_id, product, batch_at
"""

STREAM_FETCH_HEALTH = f"""
SELECT *, n_attempts - n_ok - n_rate_limited - n_timeouts AS n_other FROM (
    SELECT to_timestamp(epoch_us(received_at) // 300000000 * 300) AS window_start, product,
        account_no, count(*) AS n_attempts, count(*) FILTER (status = 200) AS n_ok,
        count(*) FILTER (status = 429) AS n_rate_limited, count(*) - count(status) AS n_timeouts
    FROM {_DISTINCT_ATTEMPTS} GROUP BY ALL)
"""

STREAM_RATE_LIMIT_EPISODES = f"""
WITH paused AS (
    SELECT *, received_at > lag(received_at) OVER job + INTERVAL 120 SECOND AS begins
    FROM {_DISTINCT_ATTEMPTS} WHERE status = 429
    WINDOW job AS (PARTITION BY route_id, product, account_no ORDER BY received_at)),
numbered AS (
    SELECT *, count(*) FILTER (begins) OVER job AS episode FROM paused
    WINDOW job AS (PARTITION BY route_id, product, account_no ORDER BY received_at))
SELECT route_id, product, account_no, min(received_at) AS first_at, max(received_at) AS last_at,
    count(*) AS n_refusals
FROM numbered GROUP BY route_id, product, account_no, episode
"""

_RECENT_FEED_ROWS = f"(SELECT * FROM {BOTH_FEEDS} WHERE prediction_date > {CUTOFF})"

REPORTED_LINES_WITHOUT_SUN = file_lines_sql(f"""
WITH dropped AS (
    SELECT route_id, count(DISTINCT (feed, latitude, longitude)) AS n_sites
    FROM {_RECENT_FEED_ROWS} JOIN {nearest(_RECENT_FEED_ROWS)} USING (route_id, latitude, longitude)
    WHERE gap IS NULL OR gap >= 0.1e0 GROUP BY route_id)
SELECT g.*, solar_issue, met_issue, coalesce(n_sites, 0) AS n_dropped_sites, missing_columns
FROM ({WEATHER_GRID_WITHOUT_SUN}) g JOIN ({GRID_HEADER}) USING (route_id)
LEFT JOIN dropped USING (route_id)
LEFT JOIN ({GRID_MISSING_ROWS}) USING (route_id, distance_km, valid_time)
""")
