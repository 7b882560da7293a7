"""DuckDB statements stating what the catalog jobs return, used to test them."""

from __future__ import annotations

from auditlens.plans.catalog import DEFAULT_STATEMENT

DUPLICATE_LOG_ROWS_SQL = """
SELECT 'query_audit' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT identifier) AS BIGINT) AS distinct_rows,
       CAST(count(*) - count(DISTINCT identifier) AS BIGINT) AS extra_copies FROM query_audit
UNION ALL
SELECT 'api_calls', count(*), count(DISTINCT identifier), count(*) - count(DISTINCT identifier) FROM api_calls
UNION ALL
SELECT 'slow_log', (SELECT count(*) FROM slow_log), count(*), (SELECT count(*) FROM slow_log) - count(*)
FROM (SELECT DISTINCT * FROM slow_log)
"""

BASE_URL_SQL = """
WITH p AS (
    SELECT page_id, url,
           lower(regexp_extract(url, '^(?:([A-Za-z][A-Za-z0-9+.\\-]*):)?(?://([^/?#]*))?([^?#]*)', 1)) AS scheme,
           regexp_extract(url, '^(?:([A-Za-z][A-Za-z0-9+.\\-]*):)?(?://([^/?#]*))?([^?#]*)', 2) AS authority,
           regexp_replace(regexp_extract(url, '^(?:([A-Za-z][A-Za-z0-9+.\\-]*):)?(?://([^/?#]*))?([^?#]*)', 3), ';[^/]*$', '') AS path
    FROM pages
)
SELECT page_id,
       CASE WHEN url IS NULL THEN NULL
            WHEN contains(authority, '[') <> contains(authority, ']') THEN 'Unknown Server URL'
            ELSE regexp_replace(scheme || '://' || authority || path, '/$', '') END AS base_url
FROM p
"""

LINK_COLUMN_SQL = """
SELECT identifier AS query_id,
       '<a href="/addedit?queryId=' || CAST(identifier AS VARCHAR) || '" target="_blank">Click here</a>' AS URL
FROM saved_queries
"""

SQL_QUERY_SQL = DEFAULT_STATEMENT
