"""DuckDB statements stating what the slow-log jobs return, used to test them."""

from __future__ import annotations

from auditlens.plans.sql_fragments import UTF8_DECODE_SQL_TEXT, digest_sql, utf8_valid_sql

_ROWS = "(SELECT DISTINCT * FROM slow_log)"
_DIGEST = digest_sql(UTF8_DECODE_SQL_TEXT)

SLOW_STATEMENT_DIGEST_SQL = f"""
SELECT {_DIGEST} AS digest, CAST(count(*) AS BIGINT) AS executions, CAST(sum(query_time) AS BIGINT) AS total_query_us,
       max(query_time) AS max_query_us, CAST(sum(rows_examined) AS BIGINT) AS total_rows_examined
FROM {_ROWS} GROUP BY 1
"""

SLOW_STATEMENTS_BY_DB_SQL = f"""
SELECT CAST(start_time AS DATE) AS report_date, db, CAST(count(*) AS BIGINT) AS statements,
       CAST(sum(query_time) AS BIGINT) AS total_query_us, max(query_time) AS max_query_us,
       CAST(sum(lock_time) AS BIGINT) AS total_lock_us
FROM {_ROWS} GROUP BY 1, 2
"""

SLOW_STATEMENTS_BY_ACCOUNT_SQL = f"""
SELECT regexp_extract(user_host, '^([^\\[]*)', 1) AS account, regexp_extract(user_host, '@ (.*?)(?: \\[|$)', 1) AS host,
       CAST(count(*) AS BIGINT) AS statements, CAST(sum(query_time) AS BIGINT) AS total_query_us,
       max(query_time) AS max_query_us, CAST(sum(lock_time) AS BIGINT) AS total_lock_us
FROM {_ROWS} GROUP BY 1, 2
"""

INVALID_UTF8_STATEMENTS_SQL = f"""
SELECT start_time, thread_id, query_time, CAST(octet_length(sql_text) AS INTEGER) AS byte_length,
       {UTF8_DECODE_SQL_TEXT} AS query
FROM {_ROWS} WHERE NOT {utf8_valid_sql("sql_text")}
"""

TOP_STATEMENT_DIGESTS_BY_DAY_SQL = f"""
WITH g AS (
    SELECT CAST(start_time AS DATE) AS report_date, {_DIGEST} AS digest, CAST(count(*) AS BIGINT) AS executions,
           CAST(sum(query_time) AS BIGINT) AS total_query_us
    FROM {_ROWS} GROUP BY 1, 2
)
SELECT report_date, CAST(row_number() OVER (PARTITION BY report_date ORDER BY total_query_us DESC NULLS LAST, digest NULLS LAST) AS INTEGER) AS rank,
       digest, executions, total_query_us
FROM g QUALIFY rank <= 5
"""
