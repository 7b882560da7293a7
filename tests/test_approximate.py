"""Sketch-based jobs checked against exact answers, and run-time anomalies
checked on planted slow runs."""

import datetime as dt
import math
import os

import pytest

import oracle
from auditlens import jobs
from auditlens.plans.usage import runtime_anomalies
from auditlens.schemas import SCHEMAS


def _within_rank(values, q, got):
    """Whether ``got`` sits within ceil(0.01 n) positions of the exact q-quantile."""
    n = len(values)
    target = math.ceil(q * n)
    tolerance = math.ceil(0.01 * n)
    positions = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(p - target) <= tolerance for p in positions)


@pytest.mark.parametrize("sample", ["odd", "sf0.01"])
def test_runtime_quantiles(spark, data_root, sample):
    folder = os.path.join(data_root, sample)
    exact = oracle.duck(folder).sql(
        "SELECT query_id, list_sort(list(time_to_finish)) AS v FROM (SELECT DISTINCT ON (identifier) * FROM query_audit) "
        "WHERE query_id IS NOT NULL AND time_to_finish IS NOT NULL GROUP BY query_id"
    ).fetchall()
    values = {q: v for q, v in exact}
    rows = jobs.approx_runtime_quantiles_by_query(spark, folder).collect()
    assert len(rows) == len(values)
    for r in rows:
        assert r.runs == len(values[r.query_id])
        assert _within_rank(values[r.query_id], 0.5, r.median_ms)
        assert _within_rank(values[r.query_id], 0.95, r.p95_ms)


def test_api_latency_percentiles(spark, data_root):
    folder = os.path.join(data_root, "odd")
    from auditlens.plans.api_sql import ENDPOINT_SQL

    exact = oracle.duck(folder).sql(
        f"SELECT upper(method), {ENDPOINT_SQL}, list_sort(list(CAST(trunc((epoch_us(call_end_time) - epoch_us(call_start_time)) / 1000) AS BIGINT))) "
        "FROM (SELECT DISTINCT ON (identifier) * FROM api_calls) WHERE call_end_time >= call_start_time GROUP BY 1, 2"
    ).fetchall()
    values = {(m, e): v for m, e, v in exact}
    rows = jobs.approx_api_latency_percentiles(spark, folder).collect()
    assert len(rows) == len(values)
    for r in rows:
        v = values[(r.method, r.endpoint)]
        assert r.calls == len(v)
        assert _within_rank(v, 0.5, r.p50_ms) and _within_rank(v, 0.95, r.p95_ms) and _within_rank(v, 0.99, r.p99_ms)


def test_distinct_users(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = dict(oracle.duck(folder).sql(
        "SELECT d, count(DISTINCT u) FROM (SELECT CAST(time_of_exec AS DATE) d, run_by u FROM query_audit "
        "UNION ALL SELECT CAST(call_start_time AS DATE), user_id FROM api_calls) GROUP BY d"
    ).fetchall())
    rows = jobs.approx_distinct_users_by_day(spark, folder).collect()
    assert len(rows) == len(exact)
    for r in rows:
        assert abs(r.users_approx - exact[r.report_date]) <= 0.05 * exact[r.report_date]


def test_runtime_anomalies_find_planted_runs(spark):
    base = dt.datetime(2024, 3, 1, 8, 0, 0)
    rows = []
    # Made-up runs: query 10 usually takes 900-1100 ms; three runs take 100x longer.
    for i in range(200):
        rows.append((i, 10, 1, "Data", base + dt.timedelta(minutes=i), 900 + (i * 37) % 200, "select 1"))
    for i in (500, 501, 502):
        rows.append((i, 10, 2, "Data", base + dt.timedelta(hours=5, minutes=i - 500), 100_000, "select 1"))
    rows.append((500, 10, 2, "Data", base + dt.timedelta(hours=5), 100_000, "select 1"))  # a replay
    # Query 11 is rarely run: four runs of 50 ms and one that took 1000x longer.
    rows += [(600 + i, 11, 1, "Data", base, 50 if i else 50_000, "select 2") for i in range(5)]
    audit = spark.createDataFrame(rows, SCHEMAS["query_audit"])
    saved = spark.createDataFrame([(10, "Daily", 1, None, "{}"), (11, "Rare", 1, None, "{}")], SCHEMAS["saved_queries"])
    flagged = runtime_anomalies(audit, saved).collect()
    assert sorted(r.identifier for r in flagged) == [500, 501, 502, 600]
    assert all(r.typical_ms < 1100 and r.threshold_ms < r.time_to_finish for r in flagged)
