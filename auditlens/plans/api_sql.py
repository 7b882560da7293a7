"""DuckDB statements stating what the API jobs return, used to test them."""

from __future__ import annotations

_DEDUP_CALLS = "(SELECT DISTINCT ON (identifier) * FROM api_calls)"
# Endpoint folding; the digit-segment rule runs twice because each match
# consumes the slash that the next segment would need.
_PATH = "regexp_replace(regexp_replace(regexp_extract(url, '^[^?#]*', 0), '/{2,}', '/', 'g'), '(.)/$', '\\1')"
_IDS_ONCE = "regexp_replace({p}, '(^|/)[0-9]+(/|$)', '\\1{{id}}\\2', 'g')"
ENDPOINT_SQL = "CASE WHEN url IS NOT NULL THEN lower(" + _IDS_ONCE.format(p=_IDS_ONCE.format(p=_PATH)) + ") END"
_US = "(epoch_us(call_end_time) - epoch_us(call_start_time))"

API_ENDPOINT_LATENCY_SQL = f"""
SELECT upper(method) AS method, {ENDPOINT_SQL} AS endpoint, CAST(count(*) AS BIGINT) AS calls,
       CAST(count(call_end_time) AS BIGINT) AS finished, avg({_US}) / 1000.0 AS mean_ms,
       CAST(trunc(max({_US}) / 1000) AS BIGINT) AS max_ms
FROM {_DEDUP_CALLS}
GROUP BY 1, 2
"""

API_STATUS_BY_DAY_SQL = f"""
SELECT report_date, response_code, calls, calls / sum(calls) OVER (PARTITION BY report_date) AS share
FROM (SELECT CAST(call_start_time AS DATE) AS report_date, response_code, CAST(count(*) AS BIGINT) AS calls
      FROM {_DEDUP_CALLS} GROUP BY 1, 2)
"""

LONG_RUNNING_API_CALLS_SQL = f"""
SELECT identifier, user_id, method, url, call_start_time, call_end_time, seconds
FROM (SELECT *, CAST(trunc({_US} / 1000000) AS BIGINT) AS seconds FROM {_DEDUP_CALLS} WHERE call_end_time IS NOT NULL)
WHERE seconds >= 60
"""

API_CALL_ANOMALIES_SQL = f"""
WITH c AS (
    SELECT c.identifier, c.user_id, c.call_start_time, c.call_end_time, u.identifier IS NULL AS unknown
    FROM {_DEDUP_CALLS} c LEFT JOIN users u ON c.user_id = u.identifier
)
SELECT identifier, 'unfinished' AS reason, user_id, call_start_time FROM c WHERE call_end_time IS NULL
UNION ALL
SELECT identifier, 'negative', user_id, call_start_time FROM c WHERE call_end_time < call_start_time
UNION ALL
SELECT identifier, 'unknown_user', user_id, call_start_time FROM c WHERE unknown
"""

API_CONCURRENCY_BY_MINUTE_SQL = f"""
WITH c AS (SELECT * FROM {_DEDUP_CALLS}),
bounds AS (
    SELECT date_trunc('minute', min(call_start_time)) AS lo,
           date_trunc('minute', greatest(max(call_start_time), max(call_end_time))) AS hi
    FROM c
),
minutes AS (SELECT unnest(generate_series((SELECT lo FROM bounds), (SELECT hi FROM bounds), INTERVAL 1 MINUTE)) AS minute),
flight AS (
    SELECT m.minute, count(c.identifier) AS n
    FROM minutes m JOIN c ON c.call_end_time IS NOT NULL AND c.call_start_time <= m.minute AND c.call_end_time > m.minute
    GROUP BY m.minute
),
started AS (SELECT date_trunc('minute', call_start_time) AS minute, count(*) AS n FROM c GROUP BY 1)
SELECT coalesce(f.minute, s.minute) AS minute, CAST(coalesce(f.n, 0) AS BIGINT) AS in_flight,
       CAST(coalesce(s.n, 0) AS BIGINT) AS started
FROM flight f FULL OUTER JOIN started s ON f.minute = s.minute
"""

SLOWEST_API_ENDPOINTS_BY_DAY_SQL = f"""
WITH g AS (
    SELECT CAST(call_start_time AS DATE) AS report_date, upper(method) AS method, {ENDPOINT_SQL} AS endpoint,
           CAST(count(*) AS BIGINT) AS calls, CAST(max(trunc({_US} / 1000000)) AS BIGINT) AS max_seconds
    FROM {_DEDUP_CALLS} WHERE call_end_time IS NOT NULL GROUP BY 1, 2, 3
)
SELECT report_date,
       CAST(row_number() OVER (PARTITION BY report_date ORDER BY max_seconds DESC NULLS LAST, method NULLS LAST,
            endpoint NULLS LAST) AS INTEGER) AS rank,
       method, endpoint, calls, max_seconds
FROM g QUALIFY rank <= 5
"""
