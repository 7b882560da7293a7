"""DuckDB statements stating what each report returns, used to test the Spark plans.

Each runs over views named after the five tables. ``as_of`` is the day after the
latest event date of the log a report reads, matching the jobs' default.
"""

from __future__ import annotations

from auditlens.plans.sql_fragments import UTF8_DECODE_SQL_TEXT

SLOWEST_SAVED_QUERIES_SQL = """
-- Top 5 (saved query, user name) pairs of the latest log day by longest run,
-- in seconds rounded half away from zero.
WITH day AS (SELECT CAST(max(time_of_exec) AS DATE) AS d FROM query_audit),
runs AS (
    SELECT a.query_id, s.title, u.first_name || ' ' || u.last_name AS name, a.time_to_finish
    FROM query_audit a
    JOIN users u ON a.run_by = u.identifier
    JOIN saved_queries s ON a.query_id = s.identifier
    WHERE a.query_id IS NOT NULL
      AND a.time_of_exec >= CAST((SELECT d FROM day) AS TIMESTAMP)
      AND a.time_of_exec <= CAST((SELECT d FROM day) AS TIMESTAMP) + INTERVAL 86399 SECOND
      AND translate(a.query_sql, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') NOT LIKE '%limit 0, 101%'
),
grouped AS (
    SELECT query_id, title, name,
           CAST(round(CAST(max(time_to_finish) AS DECIMAL(20, 0)) / 1000) AS BIGINT) AS time_taken
    FROM runs GROUP BY query_id, title, name
)
SELECT CAST(row_number() OVER (ORDER BY time_taken DESC NULLS LAST, query_id, name NULLS LAST) AS INTEGER) AS rank,
       query_id, title, name, time_taken
FROM grouped
QUALIFY rank <= 5
"""

MOST_RUN_SAVED_QUERIES_SQL = """
-- Top 5 (saved query, user name) pairs of the latest log day by run count,
-- counted as half the distinct log rows, rounded half up.
WITH day AS (SELECT CAST(max(time_of_exec) AS DATE) AS d FROM query_audit),
runs AS (
    SELECT a.query_id, s.title, u.first_name || ' ' || u.last_name AS name
    FROM (SELECT DISTINCT ON (identifier) * FROM query_audit) a
    JOIN users u ON a.run_by = u.identifier
    JOIN saved_queries s ON a.query_id = s.identifier
    WHERE a.query_id IS NOT NULL
      AND a.time_of_exec >= CAST((SELECT d FROM day) AS TIMESTAMP)
      AND a.time_of_exec <= CAST((SELECT d FROM day) AS TIMESTAMP) + INTERVAL 86399 SECOND
      AND translate(a.query_sql, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') NOT LIKE '%limit 0, 101%'
),
grouped AS (
    SELECT query_id, title, name, CAST((count(*) + 1) // 2 AS BIGINT) AS count
    FROM runs GROUP BY query_id, title, name
)
SELECT CAST(row_number() OVER (ORDER BY count DESC, query_id, name NULLS LAST) AS INTEGER) AS rank,
       query_id, title, name, count
FROM grouped
QUALIFY rank <= 5
"""

MOST_ACTIVE_USERS_SQL = """
-- Top 10 users of the latest log day by distinct saved-query log rows.
WITH day AS (SELECT CAST(max(time_of_exec) AS DATE) AS d FROM query_audit),
runs AS (
    SELECT a.run_by, u.first_name || ' ' || u.last_name AS name
    FROM (SELECT DISTINCT ON (identifier) * FROM query_audit) a
    JOIN users u ON a.run_by = u.identifier
    WHERE a.query_id IS NOT NULL
      AND a.time_of_exec >= CAST((SELECT d FROM day) AS TIMESTAMP)
      AND a.time_of_exec <= CAST((SELECT d FROM day) AS TIMESTAMP) + INTERVAL 86399 SECOND
      AND translate(a.query_sql, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') NOT LIKE '%limit 0, 101%'
),
grouped AS (SELECT run_by, any_value(name) AS name, count(*) AS count FROM runs GROUP BY run_by)
SELECT CAST(row_number() OVER (ORDER BY count DESC, run_by) AS INTEGER) AS rank, run_by, name, CAST(count AS BIGINT) AS count
FROM grouped
QUALIFY rank <= 10
"""

SLOWEST_API_CALLS_SQL = """
-- The latest log day's 5 slowest distinct API calls by whole seconds elapsed.
WITH day AS (SELECT CAST(max(call_start_time) AS DATE) AS d FROM api_calls),
calls AS (
    SELECT c.user_id, u.first_name || ' ' || u.last_name AS name, c.method, c.call_start_time, c.call_end_time, c.url,
           epoch_us(c.call_end_time) - epoch_us(c.call_start_time) AS us
    FROM (SELECT DISTINCT ON (identifier) * FROM api_calls) c
    JOIN users u ON c.user_id = u.identifier
    WHERE c.call_start_time >= CAST((SELECT d FROM day) AS TIMESTAMP)
      AND c.call_start_time <= CAST((SELECT d FROM day) AS TIMESTAMP) + INTERVAL 86399 SECOND
)
SELECT CAST(row_number() OVER (ORDER BY time_taken DESC NULLS LAST, call_start_time NULLS LAST, user_id NULLS LAST,
                                    url NULLS LAST, method NULLS LAST, call_end_time NULLS LAST) AS INTEGER) AS rank,
       user_id, name, method, call_start_time, call_end_time, url, time_taken
FROM (SELECT *, CAST(trunc(us / 1000000) AS BIGINT) AS time_taken FROM calls)
QUALIFY rank <= 5
"""

SLOWEST_STATEMENTS_SQL = f"""
-- The latest log day's 5 slowest distinct slow-log statements without SQL_NO_CACHE.
WITH day AS (SELECT CAST(max(start_time) AS DATE) AS d FROM slow_log),
rows AS (
    SELECT DISTINCT * FROM slow_log
    WHERE start_time >= CAST((SELECT d FROM day) AS TIMESTAMP)
      AND start_time <= CAST((SELECT d FROM day) AS TIMESTAMP) + INTERVAL 86399 SECOND
),
decoded AS (SELECT *, {UTF8_DECODE_SQL_TEXT} AS query FROM rows)
SELECT CAST(row_number() OVER (ORDER BY query_time DESC NULLS LAST, start_time NULLS LAST, query NULLS LAST, db NULLS LAST) AS INTEGER) AS rank,
       start_time, query, CAST(query_time // 1000000 AS BIGINT) AS time_taken, db AS database
FROM decoded
WHERE query NOT LIKE '%SQL_NO_CACHE%'
QUALIFY rank <= 5
"""

# Per-day rankings over every date the log covers. A time inside a day's final
# second fraction (after 23:59:59) belongs to no day.
_ON_DAY = "{ts} <= CAST(CAST({ts} AS DATE) AS TIMESTAMP) + INTERVAL 86399 SECOND"

SLOWEST_SAVED_QUERIES_BY_DAY_SQL = f"""
WITH runs AS (
    SELECT CAST(a.time_of_exec AS DATE) AS report_date, a.query_id, s.title,
           u.first_name || ' ' || u.last_name AS name, a.time_to_finish
    FROM query_audit a
    JOIN users u ON a.run_by = u.identifier
    JOIN saved_queries s ON a.query_id = s.identifier
    WHERE a.query_id IS NOT NULL AND {_ON_DAY.format(ts="a.time_of_exec")}
      AND translate(a.query_sql, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') NOT LIKE '%limit 0, 101%'
),
grouped AS (
    SELECT report_date, query_id, title, name,
           CAST(round(CAST(max(time_to_finish) AS DECIMAL(20, 0)) / 1000) AS BIGINT) AS time_taken
    FROM runs GROUP BY report_date, query_id, title, name
)
SELECT report_date,
       CAST(row_number() OVER (PARTITION BY report_date ORDER BY time_taken DESC NULLS LAST, query_id, name NULLS LAST) AS INTEGER) AS rank,
       query_id, title, name, time_taken
FROM grouped
QUALIFY rank <= 5
"""

MOST_RUN_SAVED_QUERIES_BY_DAY_SQL = f"""
WITH runs AS (
    SELECT CAST(a.time_of_exec AS DATE) AS report_date, a.query_id, s.title, u.first_name || ' ' || u.last_name AS name
    FROM (SELECT DISTINCT ON (identifier) * FROM query_audit) a
    JOIN users u ON a.run_by = u.identifier
    JOIN saved_queries s ON a.query_id = s.identifier
    WHERE a.query_id IS NOT NULL AND {_ON_DAY.format(ts="a.time_of_exec")}
      AND translate(a.query_sql, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') NOT LIKE '%limit 0, 101%'
),
grouped AS (
    SELECT report_date, query_id, title, name, CAST((count(*) + 1) // 2 AS BIGINT) AS count
    FROM runs GROUP BY report_date, query_id, title, name
)
SELECT report_date,
       CAST(row_number() OVER (PARTITION BY report_date ORDER BY count DESC, query_id, name NULLS LAST) AS INTEGER) AS rank,
       query_id, title, name, count
FROM grouped
QUALIFY rank <= 5
"""

MOST_ACTIVE_USERS_BY_DAY_SQL = f"""
WITH runs AS (
    SELECT CAST(a.time_of_exec AS DATE) AS report_date, a.run_by, u.first_name || ' ' || u.last_name AS name
    FROM (SELECT DISTINCT ON (identifier) * FROM query_audit) a
    JOIN users u ON a.run_by = u.identifier
    WHERE a.query_id IS NOT NULL AND {_ON_DAY.format(ts="a.time_of_exec")}
      AND translate(a.query_sql, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') NOT LIKE '%limit 0, 101%'
),
grouped AS (SELECT report_date, run_by, any_value(name) AS name, count(*) AS count FROM runs GROUP BY report_date, run_by)
SELECT report_date,
       CAST(row_number() OVER (PARTITION BY report_date ORDER BY count DESC, run_by) AS INTEGER) AS rank,
       run_by, name, CAST(count AS BIGINT) AS count
FROM grouped
QUALIFY rank <= 10
"""

SLOWEST_API_CALLS_BY_DAY_SQL = f"""
WITH calls AS (
    SELECT CAST(c.call_start_time AS DATE) AS report_date, c.user_id, u.first_name || ' ' || u.last_name AS name,
           c.method, c.call_start_time, c.call_end_time, c.url,
           CAST(trunc((epoch_us(c.call_end_time) - epoch_us(c.call_start_time)) / 1000000) AS BIGINT) AS time_taken
    FROM (SELECT DISTINCT ON (identifier) * FROM api_calls) c
    JOIN users u ON c.user_id = u.identifier
    WHERE {_ON_DAY.format(ts="c.call_start_time")}
)
SELECT report_date,
       CAST(row_number() OVER (PARTITION BY report_date ORDER BY time_taken DESC NULLS LAST, call_start_time NULLS LAST,
            user_id NULLS LAST, url NULLS LAST, method NULLS LAST, call_end_time NULLS LAST) AS INTEGER) AS rank,
       user_id, name, method, call_start_time, call_end_time, url, time_taken
FROM calls
QUALIFY rank <= 5
"""

SLOWEST_STATEMENTS_BY_DAY_SQL = f"""
WITH rows AS (SELECT DISTINCT * FROM slow_log WHERE {_ON_DAY.format(ts="start_time")}),
decoded AS (SELECT *, CAST(start_time AS DATE) AS report_date, {UTF8_DECODE_SQL_TEXT} AS query FROM rows)
SELECT report_date,
       CAST(row_number() OVER (PARTITION BY report_date ORDER BY query_time DESC NULLS LAST, start_time NULLS LAST,
            query NULLS LAST, db NULLS LAST) AS INTEGER) AS rank,
       start_time, query, CAST(query_time // 1000000 AS BIGINT) AS time_taken, db AS database
FROM decoded
WHERE query NOT LIKE '%SQL_NO_CACHE%'
QUALIFY rank <= 5
"""
