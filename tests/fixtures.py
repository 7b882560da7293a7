"""Hand-made tables with the awkward rows the reports must handle.

All names, titles, statements and times are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from auditlens.schemas import SCHEMAS
from auditlens.sources.tables import LogTables

T = dt.datetime
AS_OF = T(2024, 1, 16, 6, 0, 0)


def users_rows():
    return [
        (1, "ada1", "Ada", "Lee", "a1@example.org", "Active", T(2020, 1, 1)),
        (2, "ada2", "Ada", "Lee", "a2@example.org", "Locked", T(2020, 1, 1)),
        (3, "bo", "Bo", None, "b@example.org", None, T(2020, 1, 1)),
        (4, "cy", "Cy", "Ng", "c@example.org", "Active", T(2020, 1, 1)),
    ]


def saved_query_rows():
    return [(10, "Daily", 1, None, "{}"), (11, "<b>A&B</b>", 1, None, "{}"), (12, "Never run", 2, None, "{}")]


def audit_rows():
    return [
        (1, 10, 1, "Data", T(2024, 1, 15, 0, 0, 0), 2500, "select 1"),
        (1, 10, 1, "Data", T(2024, 1, 15, 0, 0, 0), 2500, "select 1"),  # replay of row 1
        (2, 10, 2, "Data", T(2024, 1, 15, 23, 59, 59), 1499, "select 1"),
        (3, 10, 1, "Data", T(2024, 1, 15, 12, 0, 0), 400, "select 1"),
        (4, 10, 1, "Data", T(2024, 1, 15, 23, 59, 59, 500000), 90000, "select 1"),
        (5, 10, 1, "Data", T(2024, 1, 16, 0, 0, 0), 90000, "select 1"),
        (6, 10, 1, "Data", T(2024, 1, 14, 23, 59, 59), 90000, "select 1"),
        (7, 10, 4, "Data", T(2024, 1, 15, 12, 0, 0), 90000, "x LIMIT 0, 101"),
        (8, 10, 4, "Data", T(2024, 1, 15, 12, 0, 0), 90000, "x limit 0, 1010"),
        (9, 10, 4, "Data", T(2024, 1, 15, 12, 0, 0), 90000, None),
        (10, None, 4, "Data", T(2024, 1, 15, 12, 0, 0), 90000, "select 1"),
        (11, 99, 4, "Data", T(2024, 1, 15, 12, 0, 0), 7000, "select 1"),
        (12, 11, 3, "Data", T(2024, 1, 15, 12, 0, 0), None, "select 1"),
        (13, 11, 99, "Data", T(2024, 1, 15, 12, 0, 0), 90000, "select 1"),
        (14, 11, 4, "Count", T(2024, 1, 15, 12, 0, 0), 499, "x limit 0,101"),
    ]


def api_rows():
    return [
        (1, 1, "GET", "/a", 200, T(2024, 1, 15, 10, 0, 0, 900000), T(2024, 1, 15, 10, 0, 2, 100000)),
        (1, 1, "GET", "/a", 200, T(2024, 1, 15, 10, 0, 0, 900000), T(2024, 1, 15, 10, 0, 2, 100000)),  # replay
        (2, 4, "POST", "/b", 200, T(2024, 1, 15, 23, 59, 59), T(2024, 1, 16, 0, 1, 0)),
        (3, 3, "GET", "/c", None, T(2024, 1, 15, 11, 0, 0), None),
        (4, 2, "PUT", "/d", 500, T(2024, 1, 15, 12, 0, 2, 100000), T(2024, 1, 15, 12, 0, 0, 900000)),
        (5, 1, "GET", "/e", 200, T(2024, 1, 14, 23, 59, 59), T(2024, 1, 15, 1, 0, 0)),
        (6, 99, "GET", "/f", 200, T(2024, 1, 15, 10, 0, 0), T(2024, 1, 15, 11, 0, 0)),
    ]


def _slow(start, seconds, text, db, thread=1):
    return (start, "app[app] @ host [10.0.0.1]", int(round(seconds * 1_000_000)), 0, 1, 1, db, 1, thread, text)


def slow_rows():
    return [
        _slow(T(2024, 1, 15, 10), 1.2, b"a", "d1"),
        _slow(T(2024, 1, 15, 11), 1.9, b"b", "d1"),
        _slow(T(2024, 1, 15, 12), 108001.9, b"c", None),
        _slow(T(2024, 1, 15, 12), 108001.9, b"c", None),  # exact repeat
        _slow(T(2024, 1, 15, 13), 900, b"SELECT SQL_NO_CACHE 1", "d1"),
        _slow(T(2024, 1, 15, 14), 900, b"SQL-NO-CACHE", "d1"),
        _slow(T(2024, 1, 15, 15), 5, b"sql_no_cache", "d2"),
        _slow(T(2024, 1, 15, 16), 3, b"a\xffb", "d2"),
    ]


def tables(spark) -> LogTables:
    return LogTables(
        query_audit=spark.createDataFrame(audit_rows(), SCHEMAS["query_audit"]),
        users=spark.createDataFrame(users_rows(), SCHEMAS["users"]),
        saved_queries=spark.createDataFrame(saved_query_rows(), SCHEMAS["saved_queries"]),
        api_calls=spark.createDataFrame(api_rows(), SCHEMAS["api_calls"]),
        slow_log=spark.createDataFrame(slow_rows(), SCHEMAS["slow_log"]),
    )
