"""DuckDB statements stating what the streaming jobs return once every row
has arrived, used to test them."""

from __future__ import annotations

from auditlens.plans.daily_sql import DAILY_REPORT_RANGE_SQL
from auditlens.plans.reports_sql import SLOWEST_API_CALLS_BY_DAY_SQL, SLOWEST_STATEMENTS_BY_DAY_SQL

STREAM_QUERY_RUN_COUNTS_SQL = """
SELECT CAST(time_of_exec AS DATE) AS report_date, query_id, run_by, CAST(count(DISTINCT identifier) AS BIGINT) AS runs,
       max(time_to_finish) AS max_ms
FROM query_audit GROUP BY 1, 2, 3
"""

STREAM_SLOWEST_API_CALLS_SQL = SLOWEST_API_CALLS_BY_DAY_SQL
STREAM_SLOWEST_STATEMENTS_SQL = SLOWEST_STATEMENTS_BY_DAY_SQL
STREAM_DAILY_REPORT_SQL = DAILY_REPORT_RANGE_SQL
