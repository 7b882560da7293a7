"""DuckDB statements stating what the ingestion jobs return, used to test them."""

from __future__ import annotations

LOAD_QUERY_AUDIT_SQL = """
SELECT DISTINCT ON (identifier) identifier, query_id, run_by, run_type, time_of_exec, time_to_finish, query_sql,
       CAST(time_of_exec AS DATE) AS report_date
FROM query_audit
"""

LOAD_API_CALLS_SQL = """
SELECT DISTINCT ON (identifier) identifier, user_id, method, url, response_code, call_start_time, call_end_time,
       CAST(call_start_time AS DATE) AS report_date
FROM api_calls
"""

LOAD_SLOW_LOG_SQL = """
SELECT DISTINCT start_time, user_host, query_time, lock_time, rows_sent, rows_examined, db, server_id, thread_id, sql_text,
       CAST(start_time AS DATE) AS report_date
FROM slow_log
"""

LOAD_USERS_SQL = "SELECT identifier, login_name, first_name, last_name, email_address, activity_status, created_on FROM users"

LOAD_SAVED_QUERIES_SQL = "SELECT identifier, title, created_by, last_updated_time, query_def FROM saved_queries"
