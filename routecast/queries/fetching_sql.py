"""DuckDB SQL for the fetch log queries."""

from routecast.queries.shared_sql import (
    VALUE_COLUMNS,
    expand_template,
    first_row_per_key_sql,
    sample_sites_sql,
)
from routecast.sources.feeds import MET, SOLAR, SOLAR_LIVE, Feed

_MANIFEST_COLUMNS = "site_index, location_name, latitude, longitude"

REQUEST_MANIFEST = f"""
WITH solar AS {sample_sites_sql("solar_sites")}
SELECT route_id, 'forecast' AS product, 1 AS account_no, {_MANIFEST_COLUMNS}, 336 AS span_hours
FROM solar
UNION ALL SELECT route_id, 'live', 1, {_MANIFEST_COLUMNS}, 168 FROM solar
UNION ALL SELECT route_id, 'met', unnest(range(1, met_accounts + 1))::INT, {_MANIFEST_COLUMNS}, NULL
FROM {sample_sites_sql("met_sites")} JOIN routes USING (route_id)
"""

RESOLVE_ATTEMPTS = f"""
WITH counted AS (SELECT DISTINCT * EXCLUDE (body) FROM responses WHERE attempt <= 3),
successes AS (
    SELECT *, true AS succeeded FROM counted WHERE status = 200
    {first_row_per_key_sql("request_id", "attempt, response_id")}),
failures AS (
    SELECT *, false FROM counted WHERE request_id NOT IN (SELECT request_id FROM successes)
    {first_row_per_key_sql("request_id", "attempt DESC, response_id DESC")})
SELECT request_id, succeeded, response_id, route_id, product, attempt, status, error_text,
    (SELECT count(*) FROM counted c WHERE c.request_id = d.request_id AND c.status = 429)
        AS n_rate_limited
FROM (SELECT * FROM successes UNION ALL SELECT * FROM failures) d
"""

RETRY_WAIT_AUDIT = r"""
SELECT *, CASE WHEN attempt >= 3 THEN 'out_of_attempts'
    WHEN retry_ended_at IS NULL THEN 'not_retried' WHEN wait_seconds IS NULL THEN 'unknown_wait'
    WHEN retry_ended_at < retry_due_at THEN 'too_early' ELSE 'waited' END AS outcome
FROM (
    SELECT DISTINCT response_id, request_id, route_id, product, account_no, attempt, received_at,
        try_cast(regexp_extract(error_text, '([\d.]+) second', 1) AS DOUBLE) AS wait_seconds,
        received_at + to_seconds(wait_seconds + 1) AS retry_due_at,
        (SELECT min(n.received_at) FROM responses n
            WHERE n.request_id = r.request_id AND n.attempt = r.attempt + 1) AS retry_ended_at
    FROM responses r WHERE status = 429)
"""

UNANSWERED_REQUESTS = f"""
SELECT route_id, product, batch_at, account_no, latitude, longitude,
    count(DISTINCT response_id) AS n_attempts, if(n_attempts = 0, 'never_sent', 'failed') AS reason
FROM (SELECT DISTINCT route_id, product, batch_at FROM responses)
JOIN (SELECT DISTINCT route_id, product, account_no, latitude, longitude FROM ({REQUEST_MANIFEST}))
    USING (route_id, product)
LEFT JOIN responses USING (route_id, product, batch_at, account_no, latitude, longitude)
GROUP BY route_id, product, batch_at, account_no, latitude, longitude
HAVING count(*) FILTER (status = 200 AND attempt <= 3) = 0
"""

_RECORD_LIST = (
    """CASE WHEN json_valid(body) THEN json_extract(body, '$.records[*]') END"""
)


def records(responses: str) -> str:
    """Build SQL that explodes response bodies into records, with NULL for unparseable times."""
    return rf"""(SELECT * EXCLUDE (stamp), date_trunc('minute', batch_at) AS prediction_date,
            CASE WHEN regexp_full_match(stamp, '\d{{4}}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)?') THEN
                try_cast(stamp || if(regexp_matches(stamp, 'T[\d:.]+$'), 'Z', '') AS TIMESTAMPTZ)
            END AS period_end
        FROM (SELECT *, json_extract_string(record, '$.period_end') AS stamp
            FROM (SELECT * EXCLUDE (items), unnest(items) AS record,
                    (generate_subscripts(items, 1) - 1)::INT AS record_no
                FROM (SELECT * EXCLUDE (body), {_RECORD_LIST} AS items FROM {responses}))))"""


def parse_measures_sql(responses: str, feed: Feed) -> str:
    """Build SQL that parses a feed's measures from the records with a valid timestamp."""
    json_prefix = f"$.{feed.wrapper}" if feed.wrapper else "$"
    measure_exprs = ", ".join(
        f"try_cast(json_extract(record, '{json_prefix}.{field}')::VARCHAR AS DOUBLE) AS {name}"
        for name, field in feed.fields.items()
    )
    return f"(SELECT *, {measure_exprs} FROM {records(responses)} WHERE period_end IS NOT NULL)"


def answers(feed: Feed, key: str) -> str:
    """Build SQL that selects a feed's first successful response for each value of ``key``."""
    return f"""(SELECT * FROM responses
        WHERE status = 200 AND attempt <= 3 AND product IN ({expand_template("'@'", feed.products)})
        {first_row_per_key_sql(key, "attempt, response_id")})"""


RESPONSE_BODY_AUDIT = rf"""
WITH successes AS (SELECT DISTINCT * FROM responses WHERE status = 200),
summary AS (
    SELECT response_id, count(*) AS n, count(period_end) AS n_read,
        count(DISTINCT period_end) AS n_distinct, min(period_end) AS first_period_end,
        max(period_end) AS last_period_end
    FROM {records("successes")} GROUP BY response_id)
SELECT response_id, route_id, product,
    CASE WHEN regexp_full_match(coalesce(body, ''), '\s*') THEN 'no_body'
        WHEN NOT json_valid(body) THEN 'bad_json' WHEN n IS NULL THEN 'no_records' ELSE 'ok'
    END AS verdict,
    coalesce(n, 0) AS n_records, coalesce(n - n_read, 0) AS n_bad_time,
    coalesce(n_distinct, 0) AS n_times, first_period_end, last_period_end
FROM successes LEFT JOIN summary USING (response_id)
"""

INGEST_SOLAR_FEED = f"""
SELECT request_id, record_no, route_id, product, prediction_date, period_end, period, latitude,
    longitude, location_name, {VALUE_COLUMNS}
FROM {parse_measures_sql(answers(SOLAR, "request_id"), SOLAR)}
"""

INGEST_SOLAR_LIVE = f"""
SELECT request_id, record_no, route_id, prediction_date, period_end, period, latitude, longitude,
    location_name, {expand_template("@", SOLAR_LIVE.fields)},
    count(DISTINCT (latitude, longitude)) OVER (PARTITION BY route_id, prediction_date)
        AS sites_answered
FROM {parse_measures_sql(answers(SOLAR_LIVE, "request_id"), SOLAR_LIVE)}
"""

INGEST_MET_FEED = f"""
SELECT request_id, record_no, route_id, account_no, prediction_date, period_end, latitude,
    longitude, location_name, {expand_template("@", MET.fields)}
FROM {parse_measures_sql(answers(MET, "request_id"), MET)}
"""
