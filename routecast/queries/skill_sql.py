"""DuckDB SQL for the forecast revision and skill queries."""

from routecast.queries.shared_sql import (
    CELL_KEYS,
    SOLAR,
    expand_template,
    first_row_per_key_sql,
    zero_if_negligible_sql,
)
from routecast.schemas import SCALAR_MEASURES

_DEDUPLICATED_ISSUES = f"(SELECT * FROM {SOLAR} {first_row_per_key_sql(f'{CELL_KEYS}, prediction_date', 'ingest_seq DESC')})"
_ISSUE_ORDER_WINDOW = f"(PARTITION BY {CELL_KEYS} ORDER BY prediction_date)"

FORECASTS = f"""(SELECT *,
    floor((epoch(period_end) - epoch(prediction_date)) / 3600)::INT AS lead_hours
    FROM {_DEDUPLICATED_ISSUES} WHERE period_end > prediction_date)"""
ESTIMATES = f"""(SELECT * FROM {_DEDUPLICATED_ISSUES} WHERE period_end <= prediction_date
    {first_row_per_key_sql(CELL_KEYS, "prediction_date DESC")})"""

PER_FORECAST_ERRORS = f"""(SELECT * FROM (
    SELECT route_id, lead_hours, unnest([{expand_template("'@'", SCALAR_MEASURES)}]) AS measure,
        unnest([{expand_template("f.@ - e.@", SCALAR_MEASURES)}]) AS miss
    FROM {FORECASTS} f JOIN {ESTIMATES} e USING ({CELL_KEYS})) WHERE miss IS NOT NULL)"""

FORECAST_VERSIONS = f"""
WITH marked AS (
    SELECT *, row_number() OVER issues AS issue_no, count(*) OVER (PARTITION BY {CELL_KEYS}) AS n,
        issue_no = 1 OR dni IS DISTINCT FROM lag(dni) OVER issues
            OR dhi IS DISTINCT FROM lag(dhi) OVER issues AS begins
    FROM {_DEDUPLICATED_ISSUES} WINDOW issues AS {_ISSUE_ORDER_WINDOW})
SELECT {CELL_KEYS}, (row_number() OVER changes)::INT AS version_no, prediction_date AS known_from,
    lead(prediction_date) OVER changes AS known_to, dni, dhi,
    coalesce(lead(issue_no) OVER changes, n + 1) - issue_no AS n_issues
FROM marked WHERE begins WINDOW changes AS {_ISSUE_ORDER_WINDOW}
"""

FORECAST_REVISIONS = f"""
SELECT route_id, prediction_date, count(*) AS n_cells, count(change) AS n_compared,
    count(*) FILTER (change <> 0) AS n_changed, avg(change) AS mean_change,
    avg(abs(change)) AS mean_abs_change, max(abs(change)) AS max_abs_change
FROM (SELECT *, dni - lag(dni) OVER {_ISSUE_ORDER_WINDOW} AS change FROM {FORECASTS} WHERE dni IS NOT NULL)
GROUP BY ALL
"""

LAGGED_ENSEMBLE = f"""
SELECT {CELL_KEYS}, count(*) AS n_members, avg(dni) AS dni_mean, median(dni) AS dni_median,
    min(dni) AS dni_min, max(dni) AS dni_max, stddev_samp(dni) AS dni_stddev
FROM {FORECASTS} WHERE dni IS NOT NULL GROUP BY ALL
"""

FORECAST_ERROR_BY_LEAD = f"""
SELECT route_id, measure, lead_hours, count(*) AS n_pairs, {zero_if_negligible_sql("avg(miss)")} AS bias,
    avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM {PER_FORECAST_ERRORS} GROUP BY route_id, measure, lead_hours
"""

QUANTILE_BAND_COVERAGE = f"""
SELECT route_id, measure, lead_days, count(*) AS n_pairs, count(*) FILTER (seen < low) AS n_below,
    count(*) FILTER (seen > high) AS n_above, avg((seen BETWEEN low AND high)::INT) AS coverage,
    avg(high - low) AS mean_width
FROM (SELECT route_id, lead_hours // 24 AS lead_days, unnest(['dni', 'dhi']) AS measure,
        unnest([f.dni10, f.dhi10]) AS low, unnest([f.dni90, f.dhi90]) AS high,
        unnest([e.dni, e.dhi]) AS seen
    FROM {FORECASTS} f JOIN {ESTIMATES} e USING ({CELL_KEYS}))
WHERE low + seen IS NOT NULL AND high > 0 GROUP BY ALL
"""

SKILL_AGAINST_PERSISTENCE = f"""
SELECT p.route_id, days_ahead, count(*) AS n_pairs,
    sqrt(avg((guess - seen) ** 2)) AS forecast_rmse,
    sqrt(avg((r.dni - seen) ** 2)) AS persistence_rmse,
    1 - (forecast_rmse / nullif(persistence_rmse, 0)) ** 2 AS skill
FROM (SELECT {CELL_KEYS}, f.prediction_date AS issued, f.dni AS guess, e.dni AS seen,
        ceil((epoch(period_end) - epoch(f.prediction_date)) / 86400)::BIGINT AS days_ahead
    FROM {FORECASTS} f JOIN {ESTIMATES} e USING ({CELL_KEYS})) p
JOIN (SELECT *, lead(prediction_date) OVER {_ISSUE_ORDER_WINDOW} AS replaced_at
    FROM {_DEDUPLICATED_ISSUES} WHERE period_end <= prediction_date) r
ON (p.route_id, p.latitude, p.longitude) = (r.route_id, r.latitude, r.longitude)
    AND epoch(r.period_end) = epoch(p.period_end) - 86400 * days_ahead
    AND r.prediction_date <= issued AND coalesce(issued < replaced_at, true)
WHERE guess + seen + r.dni IS NOT NULL GROUP BY p.route_id, days_ahead
"""
