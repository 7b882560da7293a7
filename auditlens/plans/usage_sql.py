"""DuckDB statements stating what the usage jobs return, used to test them."""

from __future__ import annotations

_DEDUP_AUDIT = "(SELECT DISTINCT ON (identifier) * FROM query_audit)"

SAVED_QUERY_RUN_STATS_SQL = f"""
SELECT a.query_id, s.title, CAST(count(*) AS BIGINT) AS runs, CAST(count(DISTINCT a.run_by) AS BIGINT) AS users,
       min(a.time_of_exec) AS first_run, max(a.time_of_exec) AS last_run,
       max(a.time_to_finish) AS max_ms, CAST(sum(a.time_to_finish) AS BIGINT) AS total_ms
FROM {_DEDUP_AUDIT} a LEFT JOIN saved_queries s ON a.query_id = s.identifier
WHERE a.query_id IS NOT NULL
GROUP BY a.query_id, s.title
"""

SAVED_QUERY_DAILY_USAGE_SQL = f"""
SELECT CAST(time_of_exec AS DATE) AS report_date, query_id, CAST(count(*) AS BIGINT) AS runs,
       CAST(count(DISTINCT run_by) AS BIGINT) AS users, max(time_to_finish) AS max_ms
FROM {_DEDUP_AUDIT}
WHERE query_id IS NOT NULL
GROUP BY ALL
"""

UNUSED_SAVED_QUERIES_SQL = """
SELECT s.identifier AS query_id, s.title, s.created_by, s.last_updated_time
FROM saved_queries s
WHERE NOT EXISTS (
    SELECT 1 FROM query_audit a
    WHERE a.query_id = s.identifier
      AND CAST(a.time_of_exec AS DATE) BETWEEN (SELECT CAST(min(time_of_exec) AS DATE) FROM query_audit)
                                           AND (SELECT CAST(max(time_of_exec) AS DATE) FROM query_audit)
)
"""

AD_HOC_QUERY_ACTIVITY_SQL = f"""
SELECT CAST(a.time_of_exec AS DATE) AS report_date, a.run_by, any_value(u.first_name || ' ' || u.last_name) AS name,
       CAST(count(*) AS BIGINT) AS runs, max(a.time_to_finish) AS max_ms, CAST(sum(a.time_to_finish) AS BIGINT) AS total_ms
FROM {_DEDUP_AUDIT} a LEFT JOIN users u ON a.run_by = u.identifier
WHERE a.query_id IS NULL
GROUP BY 1, 2
"""

AUDIT_FILTER_FUNNEL_SQL = f"""
WITH r AS (
    SELECT CAST(a.time_of_exec AS DATE) AS report_date,
           a.query_id IS NOT NULL AS with_id,
           a.query_id IS NOT NULL AND coalesce(translate(a.query_sql, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                                               NOT LIKE '%limit 0, 101%', false) AS kept,
           u.identifier IS NOT NULL AS user_known, s.identifier IS NOT NULL AS query_known
    FROM {_DEDUP_AUDIT} a
    LEFT JOIN users u ON a.run_by = u.identifier
    LEFT JOIN saved_queries s ON a.query_id = s.identifier
    WHERE a.time_of_exec <= CAST(CAST(a.time_of_exec AS DATE) AS TIMESTAMP) + INTERVAL 86399 SECOND
)
SELECT report_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE with_id) AS BIGINT) AS with_query_id,
       CAST(count(*) FILTER (WHERE kept) AS BIGINT) AS kept_text,
       CAST(count(*) FILTER (WHERE kept AND user_known) AS BIGINT) AS known_user,
       CAST(count(*) FILTER (WHERE kept AND user_known AND query_known) AS BIGINT) AS known_query
FROM r GROUP BY report_date
"""

SAVED_QUERY_AUTHOR_ACTIVITY_SQL = f"""
WITH runs AS (
    SELECT s.created_by AS author_id, a.query_id, a.run_by, a.time_to_finish
    FROM {_DEDUP_AUDIT} a JOIN saved_queries s ON a.query_id = s.identifier
),
per_author AS (
    SELECT author_id, count(DISTINCT query_id) AS queries_run, count(DISTINCT run_by) AS users, count(*) AS runs,
           max(time_to_finish) AS max_ms
    FROM runs GROUP BY author_id
),
written AS (SELECT created_by AS author_id, count(*) AS queries_written FROM saved_queries GROUP BY created_by)
SELECT w.author_id, u.first_name || ' ' || u.last_name AS name, CAST(w.queries_written AS BIGINT) AS queries_written,
       CAST(coalesce(p.queries_run, 0) AS BIGINT) AS queries_run, CAST(coalesce(p.users, 0) AS BIGINT) AS users,
       CAST(coalesce(p.runs, 0) AS BIGINT) AS runs, p.max_ms
FROM written w LEFT JOIN per_author p ON w.author_id = p.author_id LEFT JOIN users u ON w.author_id = u.identifier
"""
