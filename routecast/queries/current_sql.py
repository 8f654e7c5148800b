"""DuckDB SQL for the queries over the current forecast."""

from routecast.queries.shared_sql import (
    CURRENT_SOLAR,
    CURRENT_MET,
    GRID_SITES,
    MEASURE_COLUMNS,
    NEWEST_FIRST,
    SOLAR,
    WIND_FACTOR,
    bearing_sql,
    expand_template,
    first_row_per_key_sql,
    on_route,
    zero_if_negligible_sql,
)
from routecast.schemas import (
    QUANTILE_COLUMNS,
    IRRADIANCE_COLUMNS,
    MET_MEASURES,
    SCALAR_MEASURES,
    SOLAR_MEASURES,
)

_CELL_KEYS = "route_id, distance_km, period_end"
_PROVENANCE_COLUMNS = "prediction_date, ingest_seq, latitude, longitude"

CURRENT_ON_ROUTE = f"SELECT {_CELL_KEYS}, valid_time, {_PROVENANCE_COLUMNS}, {MEASURE_COLUMNS} FROM {CURRENT_SOLAR}"

CURRENT_MET_ON_ROUTE = f"SELECT {_CELL_KEYS}, {_PROVENANCE_COLUMNS}, {expand_template('@', MET_MEASURES)} FROM {CURRENT_MET}"

RESTORE_HIDDEN_BANDS = f"""
SELECT {_CELL_KEYS}, c.prediction_date, c.dni, c.dhi, {expand_template("b.@", QUANTILE_COLUMNS)},
    b.prediction_date AS bands_issue, coalesce(b.ingest_seq <> c.ingest_seq, false) AS is_restored
FROM {CURRENT_SOLAR} c LEFT JOIN (
    SELECT * FROM {on_route(SOLAR)} WHERE {expand_template("@ IS NOT NULL", QUANTILE_COLUMNS, " AND ")}
    {first_row_per_key_sql(_CELL_KEYS, NEWEST_FIRST)}) b USING ({_CELL_KEYS})
"""

PAD_ROUTE_ENDS = f"""
WITH c AS (
    SELECT *, list(DISTINCT distance_km) OVER (PARTITION BY route_id) AS distances
    FROM {CURRENT_SOLAR} JOIN routes USING (route_id))
SELECT {_CELL_KEYS}, NULL::DOUBLE AS copied_from_km, latitude, longitude, {MEASURE_COLUMNS} FROM c
UNION ALL SELECT route_id, 0, period_end, distance_km, latitude, longitude, {MEASURE_COLUMNS}
FROM c WHERE distance_km = list_min(distances) AND NOT list_contains(distances, 0)
UNION ALL SELECT route_id, length_km, period_end, distance_km, latitude, longitude, {MEASURE_COLUMNS}
FROM c WHERE distance_km = list_max(distances) AND NOT list_contains(distances, length_km)
"""

_DISTANCE_TIME_GRID = f"""(SELECT DISTINCT route_id, distance_km FROM c)
    JOIN (SELECT DISTINCT route_id, period_end FROM c) USING (route_id)
    LEFT JOIN c USING ({_CELL_KEYS})"""

PIVOT_DNI_MATRIX = f"""
WITH c AS {CURRENT_SOLAR}
SELECT route_id, period_end, list(dni ORDER BY distance_km) AS dni_by_distance,
    count(*)::INT AS n_distances, count(dni)::INT AS n_values
FROM {_DISTANCE_TIME_GRID} GROUP BY route_id, period_end
"""

UNPIVOT_MEASURES = f"""
WITH c AS {CURRENT_MET}
SELECT {_CELL_KEYS}, unnest([{expand_template("'@'", MET_MEASURES)}]) AS measure,
    unnest([{expand_template("@", MET_MEASURES)}]) AS measure_value, ingest_seq IS NOT NULL AS has_row
FROM {_DISTANCE_TIME_GRID}
"""

DISTANCE_EXTENT = f"""
WITH sources AS (
    SELECT *,
        distance_km - lag(distance_km) OVER (PARTITION BY route_id ORDER BY distance_km) AS gap
    FROM (SELECT DISTINCT route_id, distance_km FROM {CURRENT_SOLAR})),
sites AS (SELECT route_id, list(distance_km) AS distances FROM {GRID_SITES} GROUP BY route_id)
SELECT route_id, count(distance_km) AS n_distances, min(distance_km) AS min_km,
    max(distance_km) AS max_km, max(gap) AS widest_gap_km,
    coalesce(list_contains(distances, 0), false) AS grid_has_start,
    coalesce(list_contains(distances, length_km), false) AS grid_has_end
FROM routes LEFT JOIN sources USING (route_id) LEFT JOIN sites USING (route_id) GROUP BY ALL
"""

COMPLETE_TIMESTAMPS = f"""
WITH cells AS (
    SELECT route_id, distance_km, valid_time, n_distances,
        unnest([{expand_template("'@'", SOLAR_MEASURES)}]) AS measure, unnest([{MEASURE_COLUMNS}]) AS amount
    FROM (SELECT *, count(DISTINCT distance_km) OVER (PARTITION BY route_id) AS n_distances
        FROM {CURRENT_SOLAR})),
moments AS (
    SELECT route_id, measure, n_distances, valid_time,
        count(DISTINCT distance_km) FILTER (amount IS NOT NULL) = n_distances AS complete
    FROM cells GROUP BY route_id, measure, n_distances, valid_time)
SELECT route_id, measure, n_distances, count(*) AS n_times,
    count(*) FILTER (complete) AS n_complete,
    min(valid_time) FILTER (complete) AS first_complete,
    max(valid_time) FILTER (complete) AS last_complete
FROM moments GROUP BY ALL
"""

BLOCKING_SITES = f"""
WITH cells AS MATERIALIZED (
    SELECT route_id, distance_km, valid_time, measure, max(amount) AS amount
    FROM (SELECT *, unnest([{expand_template("'@'", SOLAR_MEASURES)}]) AS measure,
        unnest([{MEASURE_COLUMNS}]) AS amount FROM {CURRENT_SOLAR}) GROUP BY ALL),
dense AS (
    SELECT *,
        count(*) FILTER (amount IS NULL) OVER (PARTITION BY route_id, measure, valid_time) AS n_gaps
    FROM (SELECT DISTINCT route_id, distance_km FROM cells)
    JOIN (SELECT DISTINCT route_id, measure, valid_time FROM cells) USING (route_id)
    LEFT JOIN cells USING (route_id, distance_km, measure, valid_time))
SELECT route_id, distance_km, measure, count(*) AS n_times,
    count(*) FILTER (amount IS NULL) AS n_lacking,
    count(*) FILTER (amount IS NULL AND n_gaps = 1) AS n_blocked_alone
FROM dense GROUP BY ALL
"""

SITE_INTERPOLATION_ERROR = f"""
WITH c AS (SELECT {_CELL_KEYS}, dni FROM {CURRENT_SOLAR} WHERE dni IS NOT NULL),
errors AS (
    SELECT c.route_id, c.distance_km, a.dni - c.dni
        + (b.dni - a.dni) * (c.distance_km - a.distance_km) / (b.distance_km - a.distance_km)
        AS miss
    FROM c
    ASOF JOIN c a
        ON a.route_id = c.route_id AND a.period_end = c.period_end AND a.distance_km < c.distance_km
    ASOF JOIN c b
        ON b.route_id = c.route_id AND b.period_end = c.period_end
            AND b.distance_km > c.distance_km)
SELECT route_id, distance_km, count(*) AS n_times, avg(abs(miss)) AS mae,
    sqrt(avg(miss * miss)) AS rmse, max(abs(miss)) AS max_abs_error
FROM errors GROUP BY ALL
"""

BLENDED_SCALARS = ("dni", "dhi", "air_temp_c", "air_pressure_pa", "wind_speed_ms")
GRID_UNIT_COLUMNS = f"""air_temp AS air_temp_c, pressure_surface_level * 100 AS air_pressure_pa,
    wind_speed * {WIND_FACTOR} AS wind_speed_ms,
    sin(radians(wind_direction)) AS east, cos(radians(wind_direction)) AS north"""


def unpivot_sql(relation: str, keys: str, measures: tuple[str, ...]) -> str:
    """Return SQL that unpivots to one row per measure, with the time as epoch microseconds ``t``."""
    return f"""(SELECT {keys}, distance_km, epoch_us(valid_time) AS t,
        unnest([{expand_template("'@'", measures)}]) AS measure, unnest([{expand_template("@", measures)}]) AS amount
        FROM {relation})"""


def pivot_sql(relation: str, keys: str, measures: tuple[str, ...]) -> str:
    """Return SQL that pivots to one column per measure, the inverse of ``unpivot_sql``."""
    return f"""(SELECT {keys}, distance_km, make_timestamptz(t) AS valid_time,
        {expand_template("max(amount) FILTER (measure = '@') AS @", measures)} FROM {relation} GROUP BY ALL)"""


def interpolate_sql(targets: str, known_points: str, keys: str, axis: str) -> str:
    """Return SQL that interpolates ``amount`` at ``targets`` from ``known_points`` along ``axis``."""
    neighbour_cols = ", ".join(
        f"last_value({value} IGNORE NULLS) OVER (PARTITION BY {keys}"
        f" ORDER BY {axis} {direction}, is_wanted"
        f" ROWS UNBOUNDED PRECEDING) AS {name}{i}"
        for i, direction in enumerate(("ASC", "DESC"))
        for name, value in (("x", f"if(is_wanted, NULL, {axis})"), ("y", "amount"))
    )
    return f"""(SELECT * EXCLUDE (is_wanted, amount, x0, y0, x1, y1),
            if(x0 < x1, y0 + (y1 - y0) * ({axis} - x0) / (x1 - x0), coalesce(y0, y1)) AS amount
        FROM (SELECT *, {neighbour_cols} FROM (SELECT *, true AS is_wanted FROM {targets}
            UNION ALL BY NAME SELECT {keys}, {axis}, amount, false AS is_wanted FROM {known_points}))
        WHERE is_wanted)"""


def blend_sql(solar: str, met: str, scalars: tuple[str, ...]) -> str:
    """Return SQL that merges both feeds' current rows into one gap-free series per distance."""
    measures = (*scalars, "east", "north")
    return f"""
WITH merged AS (
    SELECT route_id, distance_km, valid_time, {expand_template("@", IRRADIANCE_COLUMNS)},
        CASE WHEN m.ingest_seq IS NULL THEN 'solar' WHEN s.ingest_seq IS NULL THEN 'met'
            ELSE 'both' END AS origin,
        coalesce(air_temp, temperature) AS air_temp,
        {expand_template("coalesce(s.@, m.@) AS @", MET_MEASURES[1:])}
    FROM (SELECT * FROM {solar}
        {first_row_per_key_sql("route_id, distance_km, valid_time", "period_end DESC")}) s
    FULL JOIN (SELECT *, period_end AS valid_time FROM {met}) m
        USING (route_id, distance_km, valid_time)),
cells AS {unpivot_sql(f"(SELECT *, {GRID_UNIT_COLUMNS} FROM merged)", "route_id, origin", measures)},
wanted AS (SELECT * EXCLUDE (amount) FROM cells),
known AS (SELECT * FROM cells WHERE amount IS NOT NULL),
filled AS {interpolate_sql("wanted", "known", "route_id, distance_km, measure", "t")}
SELECT route_id, distance_km, valid_time, origin, {expand_template(zero_if_negligible_sql("@") + " AS @", scalars)},
    {bearing_sql("east", "north")} AS wind_dir_deg
FROM {pivot_sql("filled", "route_id, origin", measures)}
"""


BLEND_FEEDS = blend_sql(CURRENT_SOLAR, CURRENT_MET, BLENDED_SCALARS)

FEED_DISAGREEMENT = f"""
SELECT route_id, measure, count(*) AS n_pairs, {zero_if_negligible_sql("avg(diff)")} AS mean_diff,
    avg(abs(diff)) AS mean_abs_diff, max(abs(diff)) AS max_abs_diff
FROM (SELECT route_id,
        unnest(['air_temp', 'pressure_surface_level', 'wind_speed', 'wind_direction']) AS measure,
        unnest([temperature - air_temp, m.pressure_surface_level - s.pressure_surface_level,
            m.wind_speed - s.wind_speed, m.wind_direction - s.wind_direction
                - 360 * floor((m.wind_direction - s.wind_direction + 180) / 360)]) AS diff
    FROM {CURRENT_SOLAR} s JOIN {CURRENT_MET} m USING ({_CELL_KEYS}))
WHERE diff IS NOT NULL GROUP BY route_id, measure
"""

DAILY_INSOLATION = f"""
SELECT route_id, distance_km, timezone(time_zone, valid_time)::DATE AS local_date,
    sum(dni * length) AS direct_wh_m2, sum(dhi * length) AS diffuse_wh_m2,
    coalesce(sum(length) FILTER (dni IS NOT NULL), 0) AS covered_hours, max(dni) AS peak_dni,
    first(valid_time ORDER BY dni DESC, valid_time) FILTER (dni IS NOT NULL) AS peak_time
FROM (SELECT *, (epoch(period_end) - epoch(valid_time)) / 1800 AS length FROM {CURRENT_SOLAR})
JOIN routes USING (route_id) GROUP BY ALL
"""

HOURLY_SITE_WEATHER = f"""
SELECT * EXCLUDE (east, north), {bearing_sql("east", "north")} AS wind_direction FROM (
    SELECT route_id, distance_km,
        to_timestamp(floor(epoch(valid_time) / 3600) * 3600) AS hour_start,
        count(*) AS n_rows, {expand_template(zero_if_negligible_sql("avg(@)") + " AS @", SCALAR_MEASURES)},
        sum(sin(radians(wind_direction))) AS east, sum(cos(radians(wind_direction))) AS north
    FROM {CURRENT_SOLAR} GROUP BY route_id, distance_km, hour_start)
"""
