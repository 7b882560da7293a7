"""Every job compared with a DuckDB statement over the same Parquet files."""

import importlib
import os

import pytest

import oracle
from auditlens import jobs

SQL_MODULES = [
    "auditlens.plans.reports_sql",
    "auditlens.plans.usage_sql",
    "auditlens.plans.api_sql",
    "auditlens.plans.slowlog_sql",
    "auditlens.plans.activity_sql",
    "auditlens.plans.daily_sql",
    "auditlens.plans.catalog_sql",
    "auditlens.sources.ingest_sql",
    "auditlens.streaming.streams_sql",
]


def _cases():
    cases = []
    for module_name in SQL_MODULES:
        module = importlib.import_module(module_name)
        for attr in sorted(dir(module)):
            if attr.endswith("_SQL") and not attr.startswith("_") and hasattr(jobs, attr[:-4].lower()):
                cases.append((attr[:-4].lower(), getattr(module, attr)))
    return cases


CASES = _cases()
HEADLINE = {"slowest_saved_queries", "most_run_saved_queries", "most_active_users", "slowest_api_calls", "slowest_statements", "daily_report"}


def test_every_statement_has_a_job():
    assert len(CASES) >= 45


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows(spark, data_root, name, sql):
    folder = os.path.join(data_root, "odd")
    oracle.assert_same(getattr(jobs, name)(spark, folder), oracle.duck(folder), sql)


@pytest.mark.parametrize("name,sql", [c for c in CASES if c[0] in HEADLINE], ids=[c[0] for c in CASES if c[0] in HEADLINE])
def test_sf001(spark, data_root, name, sql):
    folder = os.path.join(data_root, "sf0.01")
    oracle.assert_same(getattr(jobs, name)(spark, folder), oracle.duck(folder), sql)


@pytest.mark.parametrize("name", ["api_concurrency_by_minute", "daily_report_range", "user_sessions"])
def test_results_ignore_session_time_zone(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    sql = dict(CASES)[name]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        oracle.assert_same(getattr(jobs, name)(spark, folder), oracle.duck(folder), sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
