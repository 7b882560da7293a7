"""DuckDB statements stating what the report jobs return, used to test them.

The default ``as_of`` is the day after the latest event date over the three
logs, and the default range every date from the earliest to the latest one.
Links use an empty application URL (relative links), the jobs' default.
"""

from __future__ import annotations

from collections.abc import Callable

from auditlens.plans.sql_fragments import ASCII_LOWER_QUERY_SQL, UTF8_DECODE_SQL_TEXT

_LAST_DAY = (
    "(SELECT max(d) FROM (SELECT CAST(max(time_of_exec) AS DATE) AS d FROM query_audit UNION ALL "
    "SELECT CAST(max(call_start_time) AS DATE) FROM api_calls UNION ALL SELECT CAST(max(start_time) AS DATE) FROM slow_log))"
)
_FIRST_DAY = (
    "(SELECT min(d) FROM (SELECT CAST(min(time_of_exec) AS DATE) AS d FROM query_audit UNION ALL "
    "SELECT CAST(min(call_start_time) AS DATE) FROM api_calls UNION ALL SELECT CAST(min(start_time) AS DATE) FROM slow_log))"
)


def _esc(x: str) -> str:
    return f"coalesce(replace(replace(replace(replace({x}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '\"', '&quot;'), '')"


def _fmt(x: str) -> str:
    return f"coalesce(strftime({x}, '%d %b %Y %H:%M:%S'), '')"


def _num(x: str) -> str:
    return f"coalesce(CAST({x} AS VARCHAR), '')"


def _link(qid: str, title: str) -> str:
    return f"'<a href=\"/addedit?queryId=' || CAST({qid} AS VARCHAR) || '\" target=\"_blank\">' || {_esc(title)} || '</a>'"


_HEADERS = [
    (1, "Top 5 slowest running queries.", ["Title", "Name", "Time Taken (in seconds)"]),
    (2, "Top 5 most run saved queries.", ["Title", "Name", "Count"]),
    (3, "Top 10 users running most queries.", ["Name", "Count"]),
    (4, "Top 5 Slow API Calls.", ["Name", "Method", "Call Start Time", "Call End Time", "Url", "Time Taken (in seconds)"]),
    (5, "Top 5 Slow Queries from slow query log.", ["Start Time", "Query", "Time Taken (in seconds)", "Database"]),
]


def report_cells_sql(keep: Callable[[str], str], report_date: Callable[[str], str], dates: str) -> str:
    """All five sections' cells. ``keep(ts)`` selects rows, ``report_date(ts)``
    buckets them and ``dates`` lists the report dates that get header rows."""
    qa = f"""(SELECT DISTINCT ON (identifier) *, {report_date('time_of_exec')} AS report_date FROM query_audit
              WHERE {keep('time_of_exec')} AND query_id IS NOT NULL AND {ASCII_LOWER_QUERY_SQL} NOT LIKE '%limit 0, 101%')"""
    s1 = f"""
    SELECT report_date, 1 AS section, CAST(row_number() OVER (PARTITION BY report_date ORDER BY time_taken DESC NULLS LAST, query_id, name NULLS LAST) AS INTEGER) AS rank,
           [{_link('query_id', 'title')}, {_esc('name')}, {_num('time_taken')}] AS cells
    FROM (SELECT a.report_date, a.query_id, s.title, u.first_name || ' ' || u.last_name AS name,
                 CAST(round(CAST(max(a.time_to_finish) AS DECIMAL(20, 0)) / 1000) AS BIGINT) AS time_taken
          FROM {qa} a JOIN users u ON a.run_by = u.identifier JOIN saved_queries s ON a.query_id = s.identifier
          GROUP BY 1, 2, 3, 4)
    QUALIFY rank <= 5"""
    s2 = f"""
    SELECT report_date, 2 AS section, CAST(row_number() OVER (PARTITION BY report_date ORDER BY count DESC, query_id, name NULLS LAST) AS INTEGER) AS rank,
           [{_link('query_id', 'title')}, {_esc('name')}, {_num('count')}] AS cells
    FROM (SELECT a.report_date, a.query_id, s.title, u.first_name || ' ' || u.last_name AS name, (count(*) + 1) // 2 AS count
          FROM {qa} a JOIN users u ON a.run_by = u.identifier JOIN saved_queries s ON a.query_id = s.identifier
          GROUP BY 1, 2, 3, 4)
    QUALIFY rank <= 5"""
    s3 = f"""
    SELECT report_date, 3 AS section, CAST(row_number() OVER (PARTITION BY report_date ORDER BY count DESC, run_by) AS INTEGER) AS rank,
           [{_esc('name')}, {_num('count')}] AS cells
    FROM (SELECT a.report_date, a.run_by, any_value(u.first_name || ' ' || u.last_name) AS name, count(*) AS count
          FROM {qa} a JOIN users u ON a.run_by = u.identifier GROUP BY 1, 2)
    QUALIFY rank <= 10"""
    s4 = f"""
    SELECT report_date, 4 AS section,
           CAST(row_number() OVER (PARTITION BY report_date ORDER BY time_taken DESC NULLS LAST, call_start_time NULLS LAST, user_id NULLS LAST,
                url NULLS LAST, method NULLS LAST, call_end_time NULLS LAST) AS INTEGER) AS rank,
           [{_esc('name')}, {_esc('method')}, {_fmt('call_start_time')}, {_fmt('call_end_time')}, {_esc('url')}, {_num('time_taken')}] AS cells
    FROM (SELECT c.*, u.first_name || ' ' || u.last_name AS name,
                 CAST(trunc((epoch_us(c.call_end_time) - epoch_us(c.call_start_time)) / 1000000) AS BIGINT) AS time_taken
          FROM (SELECT DISTINCT ON (identifier) *, {report_date('call_start_time')} AS report_date FROM api_calls
                WHERE {keep('call_start_time')}) c
          JOIN users u ON c.user_id = u.identifier)
    QUALIFY rank <= 5"""
    s5 = f"""
    SELECT report_date, 5 AS section,
           CAST(row_number() OVER (PARTITION BY report_date ORDER BY query_time DESC NULLS LAST, start_time NULLS LAST, query NULLS LAST,
                db NULLS LAST) AS INTEGER) AS rank,
           [{_fmt('start_time')}, {_esc('query')}, {_num('query_time // 1000000')}, {_esc('db')}] AS cells
    FROM (SELECT *, {UTF8_DECODE_SQL_TEXT} AS query
          FROM (SELECT DISTINCT *, {report_date('start_time')} AS report_date FROM slow_log WHERE {keep('start_time')}))
    WHERE query NOT LIKE '%SQL_NO_CACHE%'
    QUALIFY rank <= 5"""
    heads = " UNION ALL ".join(
        f"SELECT {n} AS section, '{t}' AS section_title, [{', '.join(repr(h) for h in hs)}] AS cells" for n, t, hs in _HEADERS
    )
    head_structs = ", ".join(
        f"{{'section': {n}, 'section_title': '{t}', 'cells': [{', '.join(repr(h) for h in hs)}]}}" for n, t, hs in _HEADERS
    )
    return f"""
WITH dates AS (SELECT unnest(generate_series(CAST({dates.split('|')[0]} AS TIMESTAMP), CAST({dates.split('|')[1]} AS TIMESTAMP), INTERVAL 1 DAY))::DATE AS report_date),
titles AS ({heads}),
body AS ({s1} UNION ALL {s2} UNION ALL {s3} UNION ALL {s4} UNION ALL {s5})
SELECT report_date, h.section, h.section_title, 0 AS rank, h.cells
FROM (SELECT report_date, unnest([{head_structs}]) AS h FROM dates)
UNION ALL
SELECT b.report_date, b.section, t.section_title, b.rank, b.cells FROM body b JOIN titles t ON b.section = t.section
"""


def _window(lo: str, hi: str) -> Callable[[str], str]:
    return lambda ts: f"{ts} >= CAST({lo} AS TIMESTAMP) AND {ts} <= CAST({hi} AS TIMESTAMP) + INTERVAL 86399 SECOND"


_RANGE = report_cells_sql(
    lambda ts: f"{ts} <= CAST(CAST({ts} AS DATE) AS TIMESTAMP) + INTERVAL 86399 SECOND",
    lambda ts: f"CAST({ts} AS DATE)",
    f"{_FIRST_DAY}|{_LAST_DAY}",
)
_DAY = report_cells_sql(_window(_LAST_DAY, _LAST_DAY), lambda ts: _LAST_DAY, f"{_LAST_DAY}|{_LAST_DAY}")
_WEEK = report_cells_sql(
    _window(f"({_LAST_DAY} - INTERVAL 6 DAY)", _LAST_DAY), lambda ts: _LAST_DAY, f"{_LAST_DAY}|{_LAST_DAY}"
)

DAILY_REPORT_RANGE_SQL = f"SELECT report_date, section, section_title, rank, cells FROM ({_RANGE})"
DAILY_REPORT_SQL = f"SELECT section, section_title, rank, cells FROM ({_DAY})"
WEEKLY_REPORT_SQL = f"SELECT section, section_title, rank, cells FROM ({_WEEK})"
