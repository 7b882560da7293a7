"""The five reports and the report page on hand-made rows."""

import datetime as dt

from fixtures import AS_OF, tables

from auditlens.plans import reports


def _rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("rank").collect()]


def test_slowest_saved_queries(spark):
    t = tables(spark)
    got = _rows(reports.slowest_saved_queries(t.query_audit, t.users, t.saved_queries, AS_OF), "rank", "query_id", "title", "name", "time_taken")
    assert got == [(1, 10, "Daily", "Ada Lee", 3), (2, 11, "<b>A&B</b>", "Cy Ng", 0), (3, 11, "<b>A&B</b>", None, None)]


def test_most_run_saved_queries(spark):
    t = tables(spark)
    got = _rows(reports.most_run_saved_queries(t.query_audit, t.users, t.saved_queries, AS_OF), "query_id", "title", "name", "count")
    assert got == [(10, "Daily", "Ada Lee", 2), (11, "<b>A&B</b>", "Cy Ng", 1), (11, "<b>A&B</b>", None, 1)]


def test_most_active_users(spark):
    t = tables(spark)
    got = _rows(reports.most_active_users(t.query_audit, t.users, AS_OF), "run_by", "name", "count")
    assert got == [(1, "Ada Lee", 2), (4, "Cy Ng", 2), (2, "Ada Lee", 1), (3, None, 1)]


def test_slowest_api_calls(spark):
    t = tables(spark)
    got = _rows(reports.slowest_api_calls(t.api_calls, t.users, AS_OF), "url", "time_taken")
    assert got == [("/b", 61), ("/a", 1), ("/d", -1), ("/c", None)]


def test_slowest_statements(spark):
    t = tables(spark)
    got = _rows(reports.slowest_statements(t.slow_log, AS_OF), "query", "time_taken", "database")
    assert got == [("c", 108001, None), ("sql_no_cache", 5, "d2"), ("a�b", 3, "d2"), ("b", 1, "d1"), ("a", 1, "d1")]


def test_range_equals_single_days(spark):
    t = tables(spark)
    ranged = reports.slowest_api_calls_by_day(t.api_calls, t.users, reports.ReportDays.daily("2024-01-14", "2024-01-15"))
    for day in (dt.date(2024, 1, 14), dt.date(2024, 1, 15)):
        single = reports.slowest_api_calls(t.api_calls, t.users, day + dt.timedelta(days=1)).orderBy("rank").collect()
        assert [r.asDict() for r in single] == [
            {k: v for k, v in r.asDict().items() if k != "report_date"} for r in ranged.where(ranged.report_date == day).orderBy("rank").collect()
        ]


def test_many_copies_of_one_call_count_once(spark):
    from auditlens.schemas import SCHEMAS

    t = tables(spark)
    hot = t.api_calls.where("identifier = 2")
    from pyspark.sql import functions as F

    # A made-up replay storm: one call repeated 3000 times over several partitions.
    copies = hot.select("*", F.explode(F.sequence(F.lit(1), F.lit(3000))).alias("n")).drop("n").repartition(8)
    calls = t.api_calls.unionByName(copies).repartition(8)
    got = _rows(reports.slowest_api_calls(calls, t.users, AS_OF), "rank", "url", "time_taken")
    assert got == [(1, "/b", 61), (2, "/a", 1), (3, "/d", -1), (4, "/c", None)]
    assert SCHEMAS["api_calls"].fieldNames() == calls.columns
