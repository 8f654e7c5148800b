"""DuckDB SQL for the history table queries."""

from routecast.queries.fetching_sql import INGEST_MET_FEED, INGEST_SOLAR_FEED
from routecast.queries.shared_sql import (
    BOTH_FEEDS,
    CELL_KEYS,
    CLOCK,
    CUTOFF,
    MEASURE_COLUMNS,
    MET,
    NEWEST_FIRST,
    PERIOD_SECONDS,
    SITE_KEYS,
    SOLAR,
    VALID_TIME,
    VALUE_COLUMNS,
    WIND_FACTOR,
    NAN_TO_NULL,
    expand_template,
    first_row_per_key_sql,
    on_route,
)
from routecast.schemas import IRRADIANCE_COLUMNS, MET_MEASURES, SOLAR_VALUE_COLUMNS

_KEY_COLUMNS = "ingest_seq, route_id, prediction_date, period_end, latitude, longitude"

SCAN_RECENT_HISTORY = f"SELECT {_KEY_COLUMNS}, {MEASURE_COLUMNS} FROM {SOLAR} WHERE prediction_date > {CUTOFF}"

UNIFY_FEEDS = f"""
SELECT feed, ingest_seq, route_id, prediction_date, valid_time, latitude, longitude,
    {expand_template("@", IRRADIANCE_COLUMNS)}, coalesce(air_temp, temperature) AS air_temp_c,
    pressure_surface_level * 100 AS air_pressure_pa, wind_speed * {WIND_FACTOR} AS wind_speed_ms,
    wind_direction - 360 * floor(wind_direction / 360) AS wind_dir_deg
FROM (SELECT 'solar' AS feed, {VALID_TIME} AS valid_time, * FROM {SOLAR}
    UNION ALL BY NAME SELECT 'met' AS feed, period_end AS valid_time, * FROM {MET})
"""

SITE_COVERAGE = f"""
SELECT *, n_sites / expected_sites AS coverage FROM (
    SELECT feed, route_id, prediction_date, count(DISTINCT (latitude, longitude)) AS n_sites,
        if(feed = 'solar', solar_sites, met_sites) AS expected_sites
    FROM {BOTH_FEEDS} LEFT JOIN routes USING (route_id) GROUP BY ALL)
"""

SOURCE_FRESHNESS = f"""
SELECT *, floor((epoch_us({CLOCK}) - epoch_us(newest_issue)) / 60e6)::BIGINT AS age_minutes,
    coalesce(age_minutes >= 120, true) AS is_stale
FROM (SELECT route_id, feed, max(prediction_date) AS newest_issue
    FROM (SELECT route_id, unnest(['solar', 'met']) AS feed FROM routes)
    LEFT JOIN {on_route(BOTH_FEEDS)} USING (route_id, feed) GROUP BY ALL)
"""

CHECK_RECTANGULAR = f"""
SELECT * EXCLUDE (n_cells), n_sites * n_times - n_cells AS n_absent_cells,
    n_rows - n_cells AS n_surplus_rows, n_absent_cells = 0 AND n_surplus_rows = 0 AS is_rectangular
FROM (SELECT feed, route_id, prediction_date, count(*) AS n_rows,
        count(DISTINCT (latitude, longitude)) AS n_sites, count(DISTINCT period_end) AS n_times,
        count(DISTINCT (latitude, longitude, period_end)) AS n_cells
    FROM {BOTH_FEEDS} GROUP BY ALL)
"""

_UNPIVOTED_VALUES = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, route_id, '{measure}' AS measure, {measure} AS amount FROM {feed}_history"
    for feed, measures in (("solar", SOLAR_VALUE_COLUMNS), ("met", MET_MEASURES))
    for measure in measures
)

MISSING_COUNTS = f"""
SELECT feed, route_id, measure, count(*) AS n_rows, count(*) - count(amount) AS n_null,
    count(*) FILTER (isnan(amount)) AS n_nan, (n_null + n_nan) / n_rows AS missing_share
FROM ({_UNPIVOTED_VALUES}) GROUP BY feed, route_id, measure
"""

SERIES_GAPS = f"""
SELECT {SITE_KEYS}, prediction_date, gap_after, period_end AS gap_before,
    (ceil(periods) - 1)::BIGINT AS n_absent_periods
FROM (SELECT *,
        lag(period_end) OVER (PARTITION BY {SITE_KEYS}, prediction_date ORDER BY period_end)
            AS gap_after,
        (epoch(period_end) - epoch(gap_after)) / ({PERIOD_SECONDS}) AS periods
    FROM (SELECT * FROM solar_history {first_row_per_key_sql(f"{CELL_KEYS}, prediction_date", "ingest_seq DESC")}))
WHERE periods > 1
"""

QUARANTINE_IMPOSSIBLE_VALUES = f"""
SELECT DISTINCT {_KEY_COLUMNS}, concat_ws(',',
    CASE WHEN {expand_template("@ < 0", IRRADIANCE_COLUMNS, " OR ")} THEN 'negative_irradiance' END,
    CASE WHEN dni10 > dni90 OR dhi10 > dhi90 THEN 'crossed_band' END,
    CASE WHEN pressure_surface_level <= 0 THEN 'bad_pressure' END,
    CASE WHEN wind_speed < 0 THEN 'negative_wind' END,
    CASE WHEN wind_direction < 0 OR wind_direction > 360 THEN 'bad_direction' END) AS faults
FROM {SOLAR} WHERE faults <> ''
"""

_CHANGE_ORDER = (
    "prediction_date DESC, product = 'live' DESC, request_id DESC, record_no DESC"
)

UPSERT_CURRENT_FORECAST = f"""
WITH stored AS (
    SELECT {CELL_KEYS}, prediction_date, {MEASURE_COLUMNS} FROM {SOLAR} {first_row_per_key_sql(CELL_KEYS, NEWEST_FIRST)}),
changes AS (
    SELECT {CELL_KEYS}, prediction_date, {MEASURE_COLUMNS} FROM ({INGEST_SOLAR_FEED})
    {first_row_per_key_sql(CELL_KEYS, _CHANGE_ORDER)}),
applied AS (
    SELECT c.*, if(s.prediction_date IS NULL, 'inserted', 'updated') AS outcome
    FROM changes c LEFT JOIN stored s USING ({CELL_KEYS})
    WHERE s.prediction_date IS NULL OR c.prediction_date >= s.prediction_date)
SELECT * FROM applied UNION ALL SELECT *, 'kept' FROM stored ANTI JOIN applied USING ({CELL_KEYS})
"""

COMPACT_HISTORY = f"""
SELECT {SITE_KEYS}, prediction_date, period_end, timezone('UTC', prediction_date)::DATE AS issue_day,
    ingest_seq, period, location_name, {VALUE_COLUMNS},
    count(*) OVER (PARTITION BY {CELL_KEYS}, prediction_date) AS n_merged
FROM {SOLAR} {first_row_per_key_sql(f"{CELL_KEYS}, prediction_date", "ingest_seq DESC")}
"""

EXPIRE_SUPERSEDED_ROWS = f"""
SELECT feed, route_id, prediction_date, count(*) FILTER (NOT expired) AS n_kept,
    count(*) FILTER (expired) AS n_deleted
FROM (SELECT *, prediction_date <= {CUTOFF}
        AND prediction_date < max(prediction_date) OVER (PARTITION BY feed, {CELL_KEYS}) AS expired
    FROM {BOTH_FEEDS})
GROUP BY ALL
"""

MAINTAIN_HISTORIES = f"""
WITH everything AS (
    SELECT 'solar' AS feed, * FROM {SOLAR}
    UNION ALL BY NAME SELECT 'solar' AS feed, * FROM ({INGEST_SOLAR_FEED})
    UNION ALL BY NAME SELECT 'met' AS feed, *, temperature AS air_temp FROM {MET}
    UNION ALL BY NAME SELECT 'met' AS feed, *, temperature AS air_temp FROM ({INGEST_MET_FEED})),
compact AS (
    SELECT *, count(*) OVER (PARTITION BY feed, {CELL_KEYS}, prediction_date) AS n_merged FROM everything
    QUALIFY 1 = row_number() OVER (PARTITION BY feed, {CELL_KEYS}, prediction_date ORDER BY
        request_id IS NULL, product = 'forecast', request_id DESC, record_no DESC, ingest_seq DESC))
SELECT feed, {CELL_KEYS}, prediction_date, period, {VALUE_COLUMNS}, n_merged FROM compact
QUALIFY prediction_date > TIMESTAMPTZ '2026-11-01 00:45:00+00'
    OR prediction_date = max(prediction_date) OVER (PARTITION BY feed, {CELL_KEYS})
"""

# Omit ingest_seq because the numbering of imported rows is an implementation detail.
IMPORTED_ROWS_WITHOUT_SEQUENCE = rf"""
WITH archived AS (
    SELECT 'solar' AS feed, * REPLACE (coalesce(period, 'PT5M') AS period) FROM solar_archive
    UNION ALL BY NAME SELECT 'met' AS feed, *, temperature AS air_temp FROM met_archive),
renamed AS (
    SELECT *, pressureSurfaceLevel AS pressure_surface_level, windSpeed AS wind_speed,
        windDirection AS wind_direction, replace(folder, '%3A', ':') AS name,
        timezone('UTC', try_strptime(name[17:], '%Y-%m-%d %H:%M:%S')) AS prediction_date
    FROM archived JOIN archive_files USING (file_id))
SELECT feed, row_id, route_id, prediction_date, period_end, period, latitude, longitude,
    location_name, {expand_template(NAN_TO_NULL, SOLAR_VALUE_COLUMNS)}
FROM renamed
WHERE regexp_full_match(name, 'prediction_date=\d{{4}}(-\d\d){{2}} \d\d(:\d\d){{2}}')
    AND prediction_date IS NOT NULL AND period_end IS NOT NULL AND NOT isnan(latitude + longitude)
"""
