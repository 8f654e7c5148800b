"""DuckDB SQL for the grid queries. ``*_WITHOUT_SUN`` queries omit the sun angles."""

from routecast.queries.current_sql import (
    BLEND_FEEDS,
    BLENDED_SCALARS,
    GRID_UNIT_COLUMNS,
    blend_sql,
    interpolate_sql,
    unpivot_sql,
    pivot_sql,
)
from routecast.queries.fetching_sql import INGEST_SOLAR_FEED
from routecast.queries.shared_sql import (
    BOTH_FEEDS,
    CLOCK,
    CURRENT_SOLAR,
    CUTOFF,
    GRID_SITES,
    MET,
    SOLAR,
    ROUTES_WITH_START_TIME,
    bearing_sql,
    current,
    current_met_sql,
    expand_template,
    first_row_per_key_sql,
    on_route,
    zero_if_negligible_sql,
    utc_timestamp_sql,
)
from routecast.schemas import QUANTILE_COLUMNS, SOLAR_MEASURES

GRID_SCALAR_MEASURES = (*BLENDED_SCALARS, *QUANTILE_COLUMNS)

_STEP_MICROS = "900000000::BIGINT"
_WIND_VECTOR = ("east", "north")
_PUBLISHED_MEASURES = (*BLENDED_SCALARS, "wind_dir_deg", *QUANTILE_COLUMNS)
_LOCAL_TIME = "timezone(time_zone, valid_time)"
_RACE_CLOCK_COLUMNS = f"""({_LOCAL_TIME}::DATE - race_start::DATE + 1)::INT AS day,
    strftime({_LOCAL_TIME}, '%H%M') AS time_hhmm"""


def resample_sql(
    points: str,
    measures: tuple[str, ...],
    require_all_sites: bool = True,
    keys: str = "route_id",
    sets_horizon: str = "true",
) -> str:
    """Build SQL that interpolates the points' measures to every grid site and time step."""
    completeness_filter = "n_values = n_distances" if require_all_sites else "true"
    scalars = [name for name in measures if name not in _WIND_VECTOR]
    select_exprs = [f"{zero_if_negligible_sql(name)} AS {name}" for name in scalars]
    if "east" in measures:
        select_exprs += [
            "east",
            "north",
            f"{bearing_sql(*_WIND_VECTOR)} AS wind_dir_deg",
        ]
    return f"""(WITH points AS MATERIALIZED {points},
    steps AS (
        SELECT {keys}, t FROM (
            SELECT *, epoch_us(start_time) + unnest(range(673)) * {_STEP_MICROS} AS t
            FROM (SELECT {keys}, max(valid_time) AS last_time FROM points WHERE {sets_horizon}
                GROUP BY ALL) JOIN {ROUTES_WITH_START_TIME} USING (route_id))
        WHERE t <= epoch_us(last_time)),
    known AS MATERIALIZED (
        SELECT * FROM (
            SELECT *, count(amount) OVER (PARTITION BY {keys}, measure, t) AS n_values
            FROM {unpivot_sql("points", keys, measures)})
        JOIN (SELECT {keys}, count(DISTINCT distance_km) AS n_distances FROM points GROUP BY ALL)
            USING ({keys})
        WHERE amount IS NOT NULL AND {completeness_filter}),
    moments AS (
        SELECT * FROM (SELECT DISTINCT {keys}, measure, distance_km FROM known)
        JOIN steps USING ({keys})),
    timed AS MATERIALIZED {interpolate_sql("moments", "known", f"{keys}, measure, distance_km", "t")},
    targets AS (
        SELECT {keys}, distance_km, t, unnest([{expand_template("'@'", measures)}]) AS measure
        FROM steps JOIN {GRID_SITES} USING (route_id)),
    placed AS {interpolate_sql("targets", "timed", f"{keys}, measure, t", "distance_km")}
    SELECT {keys}, distance_km, valid_time, {", ".join(select_exprs)}
    FROM {pivot_sql("placed", keys, measures)})"""


def solar_points_sql(source: str, keys: str = "route_id") -> str:
    """Build SQL for current solar rows in grid units, deduplicated by distance and valid time."""
    return f"""(SELECT *, {GRID_UNIT_COLUMNS} FROM {source}
        {first_row_per_key_sql(f"{keys}, distance_km, valid_time", "period_end DESC")})"""


def padded_grid_sql(source: str, keys: str = "route_id") -> str:
    """Build SQL for the grid of current solar rows, with coordinates and padded route ends."""
    return _pad_route_ends_sql(
        resample_sql(
            solar_points_sql(source, keys),
            (*GRID_SCALAR_MEASURES, *_WIND_VECTOR),
            keys=keys,
        )
    )


def _pad_route_ends_sql(cells: str) -> str:
    return f"""(WITH cells AS MATERIALIZED (
        SELECT *, min(distance_km) OVER route AS lowest, max(distance_km) OVER route AS highest,
            distance_km AS taken_at, bool_or(distance_km = 0) OVER route AS has_start,
            bool_or(distance_km = length_km) OVER route AS has_end
        FROM {cells}
        JOIN {GRID_SITES} USING (route_id, distance_km) JOIN routes USING (route_id)
        WINDOW route AS (PARTITION BY route_id))
    SELECT * FROM cells
    UNION ALL SELECT * REPLACE (0 AS distance_km) FROM cells
    WHERE cells.distance_km = lowest AND NOT has_start
    UNION ALL SELECT * REPLACE (length_km AS distance_km) FROM cells
    WHERE cells.distance_km = highest AND NOT has_end)"""


def _select_published_sql(cells: str) -> str:
    return f"""SELECT route_id, valid_time, {_RACE_CLOCK_COLUMNS}, distance_km, {expand_template("@", _PUBLISHED_MEASURES)},
        latitude, longitude FROM {cells}"""


def file_lines_sql(grid_query: str) -> str:
    """Build SQL that adds each grid row's path and line number in the latest weather file."""
    return f"""SELECT route_id, 'weather_files2026-11/Weather-latest.dat' AS path,
        3 + row_number() OVER (PARTITION BY route_id ORDER BY distance_km, valid_time) AS line_no,
        * EXCLUDE (route_id, valid_time) FROM ({grid_query})"""


_RECENT_SOLAR = current(f"(SELECT * FROM {SOLAR} WHERE prediction_date > {CUTOFF})")

WEATHER_GRID_WITHOUT_SUN = _select_published_sql(padded_grid_sql(_RECENT_SOLAR))

_CURRENT_AFTER_FETCHING = current(
    f"""(SELECT * FROM (SELECT * FROM {SOLAR} UNION ALL BY NAME ({INGEST_SOLAR_FEED}))
    WHERE prediction_date > TIMESTAMPTZ '2026-11-01 00:45:00+00')""",
    order="""prediction_date DESC, request_id IS NULL, product = 'live' DESC, request_id DESC,
    record_no DESC, ingest_seq DESC""",
)

FORECAST_CYCLE_WITHOUT_SUN = _select_published_sql(
    padded_grid_sql(_CURRENT_AFTER_FETCHING)
)

GRID_HEADER = f"""
WITH shapes AS (
    SELECT route_id, count(DISTINCT valid_time) AS ni, count(DISTINCT distance_km) AS nj
    FROM ({WEATHER_GRID_WITHOUT_SUN}) GROUP BY route_id),
issues AS (
    SELECT route_id, max(prediction_date) FILTER (feed = 'solar') AS solar_issue,
        max(prediction_date) FILTER (feed = 'met') AS met_issue
    FROM {on_route(BOTH_FEEDS)} WHERE prediction_date > {CUTOFF} GROUP BY route_id),
zones AS (SELECT *, (epoch(race_start) - epoch(start_time)) / 3600 AS ahead FROM {ROUTES_WITH_START_TIME})
SELECT route_id,
    concat('Forecast starting at ', race_start::DATE, ' localised to UTC', if(ahead < 0, '', '+'),
        ahead, ', solar forecast from ', {utc_timestamp_sql("solar_issue")}, ', met forecast from ',
        coalesce({utc_timestamp_sql("met_issue")}, 'none'), ', generate at ', {utc_timestamp_sql(CLOCK)}) AS title,
    ni, nj, solar_issue, met_issue
FROM shapes JOIN issues USING (route_id) JOIN zones USING (route_id)
"""

GRID_SHAPE_REPORT = f"""
SELECT route_id, count(*) AS n_rows, count(DISTINCT distance_km) AS n_sites,
    count(DISTINCT valid_time) AS n_times,
    sum({expand_template("(@ IS NULL)::INT", _PUBLISHED_MEASURES, " + ")})::BIGINT AS n_missing,
    n_sites * n_times - count(DISTINCT (distance_km, valid_time)) AS n_absent_cells,
    n_rows - count(DISTINCT (distance_km, valid_time)) AS n_surplus_rows,
    n_absent_cells = 0 AND n_surplus_rows = 0 AS is_rectangular
FROM ({WEATHER_GRID_WITHOUT_SUN}) GROUP BY route_id
"""

GRID_HELD_VALUES = f"""
WITH source AS MATERIALIZED {_RECENT_SOLAR},
extents AS (
    SELECT route_id, count(DISTINCT distance_km) AS n, min(distance_km) AS near,
        max(distance_km) AS far FROM source GROUP BY route_id),
moments AS (
    SELECT route_id, measure, valid_time,
        count(DISTINCT distance_km) FILTER (amount IS NOT NULL) AS n_values
    FROM (SELECT *, unnest([{expand_template("'@'", SOLAR_MEASURES)}]) AS measure,
        unnest([{expand_template("@", SOLAR_MEASURES)}]) AS amount FROM source) GROUP BY ALL),
bounds AS (
    SELECT route_id, measure, near, far, min(valid_time) FILTER (n_values = n) AS early,
        max(valid_time) FILTER (n_values = n) AS late
    FROM moments JOIN extents USING (route_id) GROUP BY route_id, measure, near, far),
cells AS (
    SELECT route_id, valid_time, taken_at FROM {padded_grid_sql(_RECENT_SOLAR)})
SELECT route_id, measure, count(*) AS n_cells, count(*) FILTER (early IS NULL) AS n_empty,
    count(early) FILTER (taken_at NOT BETWEEN near AND far OR valid_time NOT BETWEEN early AND late)
        AS n_held,
    n_held / n_cells AS held_share
FROM cells JOIN bounds USING (route_id) GROUP BY route_id, measure
"""

GRID_MISSING_ROWS = f"""
SELECT *, (sum(n_missing) OVER (PARTITION BY route_id))::BIGINT AS route_missing_cells FROM (
    SELECT route_id, distance_km, valid_time,
        concat_ws(',', {expand_template("CASE WHEN @ IS NULL THEN '@' END", _PUBLISHED_MEASURES)}) AS missing_columns,
        {expand_template("(@ IS NULL)::INT", _PUBLISHED_MEASURES, " + ")} AS n_missing
    FROM ({WEATHER_GRID_WITHOUT_SUN}))
WHERE n_missing > 0
"""

ROUTE_HEADWIND = f"""
WITH legs AS (
    SELECT *, radians(latitude) AS here, radians(lead(latitude) OVER road) AS there,
        radians(lead(longitude) OVER road - longitude) AS turn
    FROM ({WEATHER_GRID_WITHOUT_SUN})
    WINDOW road AS (PARTITION BY route_id, valid_time ORDER BY distance_km)),
headed AS (
    SELECT *, CASE WHEN here <> there OR turn <> 0 THEN fmod(360 + degrees(atan2(
            sin(turn) * cos(there),
            cos(here) * sin(there) - sin(here) * cos(there) * cos(turn))), 360)
        END AS heading_deg, radians(wind_dir_deg - heading_deg) AS angle
    FROM legs WHERE there IS NOT NULL)
SELECT route_id, distance_km, valid_time, heading_deg,
    {zero_if_negligible_sql("wind_speed_ms * cos(angle)")} AS headwind_ms,
    {zero_if_negligible_sql("wind_speed_ms * sin(angle)")} AS crosswind_ms
FROM headed
"""

LOCAL_TIME_AXIS = f"""
SELECT route_id, step_no::INT AS step_no, valid_time, {_LOCAL_TIME} AS local_time,
    ((epoch(local_time) - epoch(valid_time)) / 60)::INT AS utc_offset_minutes, {_RACE_CLOCK_COLUMNS}
FROM (SELECT *, make_timestamptz(epoch_us(start_time) + step_no * {_STEP_MICROS}) AS valid_time
    FROM (SELECT *, unnest(range(673)) AS step_no FROM {ROUTES_WITH_START_TIME}))
"""

FORECAST_HORIZON = f"""
SELECT *, least(last_valid_time, start_time + INTERVAL 168 HOUR) AS end_time,
    greatest(0, floor((epoch(end_time) - epoch(start_time)) / 900) + 1)::BIGINT AS n_steps
FROM (SELECT route_id, start_time, max(valid_time) AS last_valid_time
    FROM {CURRENT_SOLAR} JOIN {ROUTES_WITH_START_TIME} USING (route_id) GROUP BY ALL)
"""

RESAMPLE_MEASURES = f"SELECT * FROM {resample_sql(solar_points_sql(CURRENT_SOLAR), GRID_SCALAR_MEASURES)}"

RESAMPLE_PER_SITE_GAPS = f"SELECT * FROM {resample_sql(solar_points_sql(CURRENT_SOLAR), GRID_SCALAR_MEASURES, False)}"

RESAMPLE_WIND_DIRECTION = f"""
SELECT route_id, distance_km, valid_time, wind_dir_deg,
    {zero_if_negligible_sql("sqrt(east * east + north * north)")} AS vector_length
FROM {resample_sql(solar_points_sql(CURRENT_SOLAR), _WIND_VECTOR)}
"""


def _resample_blended_sql(series: str, scalars: tuple[str, ...]) -> str:
    points = f"""(SELECT *, sin(radians(wind_dir_deg)) AS east, cos(radians(wind_dir_deg)) AS north
        FROM ({series}))"""
    return resample_sql(
        points, (*scalars, *_WIND_VECTOR), False, sets_horizon="origin <> 'met'"
    )


BLENDED_WEATHER_GRID = f"""
SELECT * EXCLUDE (east, north) FROM {_resample_blended_sql(BLEND_FEEDS, BLENDED_SCALARS)}
"""

_RECENT_MET = current_met_sql(f"(SELECT * FROM {MET} WHERE prediction_date > {CUTOFF})")

FULL_BLENDED_GRID_WITHOUT_SUN = _select_published_sql(
    _pad_route_ends_sql(
        _resample_blended_sql(
            blend_sql(_RECENT_SOLAR, _RECENT_MET, GRID_SCALAR_MEASURES),
            GRID_SCALAR_MEASURES,
        )
    )
)
