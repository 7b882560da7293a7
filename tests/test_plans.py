"""Plan shape: filters reach the scan, top-k limits before the shuffle, no
Python in the plan, and dedup stays on hash aggregation."""

import contextlib
import io
import os

import pytest

from auditlens import jobs


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_time_filter_is_pushed_down(spark, folder):
    plan = _plan(jobs.slowest_saved_queries(spark, folder, as_of="2024-03-16"))
    assert "PushedFilters: [IsNotNull(time_of_exec)" in plan
    assert "GreaterThanOrEqual(time_of_exec,2024-03-15T00:00)" in plan
    assert "LessThanOrEqual(time_of_exec,2024-03-15T23:59:59)" in plan
    assert "query_def" not in plan  # unused columns are not read


@pytest.mark.parametrize("name", ["slowest_saved_queries", "most_run_saved_queries", "most_active_users", "slowest_api_calls", "slowest_statements"])
def test_top_k_limits_before_shuffle(spark, folder, name):
    plan = _plan(getattr(jobs, name)(spark, folder, as_of="2024-03-16"))
    assert plan.count("WindowGroupLimit") >= 2
    assert "TakeOrderedAndProject" not in plan


@pytest.mark.parametrize("name", ["daily_report", "api_concurrency_by_minute", "user_sessions", "slow_statement_digest", "api_endpoint_latency"])
def test_no_python_and_no_sort_aggregate(spark, folder, name):
    plan = _plan(getattr(jobs, name)(spark, folder))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan
    assert "SortAggregate" not in plan


def test_dimensions_broadcast_when_small(spark, folder):
    plan = _plan(jobs.slowest_api_calls(spark, folder, as_of="2024-03-16"))
    assert "BroadcastHashJoin" in plan


def _batch_job_names():
    import inspect

    skip = {"write_sections"}
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith(("_", "stream_"))
        and name not in skip and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
        and "logs" not in inspect.signature(fn).parameters
    )


@pytest.mark.parametrize("name", _batch_job_names())
def test_no_pairwise_joins(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    for marker in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert marker not in plan


@pytest.mark.parametrize("name", ["daily_report", "daily_report_range", "weekly_report"])
def test_report_page_reads_each_log_once(spark, folder, name):
    plan = _plan(getattr(jobs, name)(spark, folder))
    for log in ("query_audit", "api_calls", "slow_log"):
        assert plan.count(f"{log}.parquet]") == 1, log


def test_totals_of_all_queries_need_no_window(spark, folder):
    assert "Window" not in _plan(jobs.runtime_anomalies(spark, folder))
