"""DuckDB statements stating what the activity jobs return, used to test them."""

from __future__ import annotations

_AUDIT = "(SELECT DISTINCT ON (identifier) * FROM query_audit)"
_CALLS = "(SELECT DISTINCT ON (identifier) * FROM api_calls)"

USER_DAILY_ACTIVITY_SQL = f"""
WITH e AS (
    SELECT CAST(time_of_exec AS DATE) AS report_date, run_by AS user_id, 1 AS q, 0 AS a FROM {_AUDIT}
    UNION ALL
    SELECT CAST(call_start_time AS DATE), user_id, 0, 1 FROM {_CALLS}
),
g AS (SELECT report_date, user_id, CAST(sum(q) AS BIGINT) AS query_runs, CAST(sum(a) AS BIGINT) AS api_calls FROM e GROUP BY 1, 2)
SELECT g.report_date, g.user_id, u.first_name || ' ' || u.last_name AS name, g.query_runs, g.api_calls
FROM g LEFT JOIN users u ON g.user_id = u.identifier
"""

SHARED_DISPLAY_NAMES_SQL = """
SELECT first_name || ' ' || last_name AS name, CAST(count(*) AS BIGINT) AS users, list_sort(list(identifier)) AS user_ids
FROM users WHERE first_name IS NOT NULL AND last_name IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
"""

INACTIVE_ACCOUNT_ACTIVITY_SQL = f"""
WITH e AS (
    SELECT run_by AS user_id, time_of_exec AS ts, 1 AS q, 0 AS a FROM {_AUDIT}
    UNION ALL
    SELECT user_id, call_start_time, 0, 1 FROM {_CALLS}
)
SELECT u.identifier AS user_id, u.login_name, u.activity_status, CAST(sum(e.q) AS BIGINT) AS query_runs,
       CAST(sum(e.a) AS BIGINT) AS api_calls, max(e.ts) AS last_seen
FROM users u JOIN e ON e.user_id = u.identifier
WHERE u.activity_status IS NULL OR u.activity_status <> 'Active'
GROUP BY 1, 2, 3
"""

HOURLY_LOAD_PROFILE_SQL = f"""
WITH e AS (
    SELECT time_of_exec AS ts, 1 AS q, 0 AS a, 0 AS s, 0 AS us FROM {_AUDIT}
    UNION ALL SELECT call_start_time, 0, 1, 0, 0 FROM {_CALLS}
    UNION ALL SELECT start_time, 0, 0, 1, query_time FROM (SELECT DISTINCT * FROM slow_log)
)
SELECT CAST(ts AS DATE) AS report_date, CAST(hour(ts) AS INTEGER) AS hour, CAST(sum(q) AS BIGINT) AS query_runs,
       CAST(sum(a) AS BIGINT) AS api_calls, CAST(sum(s) AS BIGINT) AS slow_statements,
       CAST(sum(us) // 1000000 AS BIGINT) AS slow_seconds
FROM e GROUP BY 1, 2
"""

USER_SESSIONS_SQL = f"""
WITH e AS (
    SELECT run_by AS user_id, time_of_exec AS ts, 1 AS q, 0 AS a FROM {_AUDIT}
    UNION ALL
    SELECT user_id, call_start_time, 0, 1 FROM {_CALLS}
),
o AS (SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS prev FROM e),
f AS (SELECT *, CASE WHEN prev IS NULL OR ts - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts FROM o),
s AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, CAST(sum(q) AS BIGINT) AS query_runs,
       CAST(sum(a) AS BIGINT) AS api_calls
FROM s GROUP BY user_id, sid
"""

TOP_USER_DAYS_SQL = """
WITH runs AS (
    SELECT CAST(a.time_of_exec AS DATE) AS report_date, a.run_by, u.first_name || ' ' || u.last_name AS name
    FROM (SELECT DISTINCT ON (identifier) * FROM query_audit) a
    JOIN users u ON a.run_by = u.identifier
    WHERE a.query_id IS NOT NULL
      AND a.time_of_exec <= CAST(CAST(a.time_of_exec AS DATE) AS TIMESTAMP) + INTERVAL 86399 SECOND
      AND translate(a.query_sql, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') NOT LIKE '%limit 0, 101%'
),
g AS (SELECT report_date, run_by, any_value(name) AS name, count(*) AS count FROM runs GROUP BY report_date, run_by),
r AS (
    SELECT report_date, CAST(row_number() OVER (PARTITION BY report_date ORDER BY count DESC, run_by) AS INTEGER) AS rank, run_by, name
    FROM g QUALIFY rank <= 10
)
SELECT run_by, any_value(name) AS name, CAST(count(*) AS BIGINT) AS days_in_top, min(rank) AS best_rank,
       min(report_date) AS first_day_in_top
FROM r GROUP BY run_by
"""
