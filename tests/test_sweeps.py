"""Concurrency per minute and sessions checked against brute-force Python on
hand-made rows, including calls on minute boundaries, across midnight, of zero
or negative length, unfinished, and sessions split exactly at the gap."""

import datetime as dt

from auditlens.plans.activity import user_sessions
from auditlens.plans.api import api_concurrency_by_minute
from auditlens.schemas import SCHEMAS

T = dt.datetime


def _calls():
    rows = [
        (1, 1, "GET", "/a", 200, T(2024, 3, 9, 23, 58, 30), T(2024, 3, 10, 0, 2, 0)),
        (2, 1, "GET", "/a", 200, T(2024, 3, 10, 0, 1, 0), T(2024, 3, 10, 0, 1, 0)),
        (3, 2, "GET", "/b", 200, T(2024, 3, 10, 0, 0, 0), T(2024, 3, 10, 0, 0, 0, 1)),
        (4, 2, "PUT", "/c", None, T(2024, 3, 10, 0, 3, 59, 999999), None),
        (5, 3, "GET", "/d", 500, T(2024, 3, 10, 0, 5, 0), T(2024, 3, 10, 0, 4, 0)),
        (6, 3, "GET", "/e", 200, T(2024, 3, 11, 23, 59, 0), T(2024, 3, 12, 0, 0, 0)),
        (7, 4, "GET", "/f", 200, T(2024, 3, 7, 6, 0, 30), T(2024, 3, 9, 1, 0, 0)),  # spans a day without other calls
    ]
    return rows + [rows[0]]  # a replay


def _brute_concurrency(rows):
    calls = {r[0]: r for r in rows}.values()
    minutes = {}
    lo = min(r[5] for r in calls).replace(second=0, microsecond=0)
    hi = max(max(r[5], r[6] or r[5]) for r in calls)
    m = lo
    while m <= hi:
        in_flight = sum(1 for r in calls if r[6] is not None and r[5] <= m < r[6])
        started = sum(1 for r in calls if m <= r[5] < m + dt.timedelta(minutes=1))
        if in_flight or started:
            minutes[m] = (in_flight, started)
        m += dt.timedelta(minutes=1)
    return minutes


def test_concurrency_matches_brute_force(spark):
    rows = _calls()
    df = api_concurrency_by_minute(spark.createDataFrame(rows, SCHEMAS["api_calls"]))
    got = {r.minute: (r.in_flight, r.started) for r in df.collect()}
    assert got == _brute_concurrency(rows)


def _brute_sessions(events, gap):
    out = []
    by_user = {}
    for user, ts, kind in events:
        by_user.setdefault(user, []).append((ts, kind))
    for user, items in by_user.items():
        items.sort()
        current = None
        for ts, kind in items:
            if current is None or ts - current["end"] > gap:
                if current:
                    out.append(current)
                current = {"user": user, "start": ts, "end": ts, "q": 0, "a": 0}
            current["end"] = ts
            current[kind] += 1
        out.append(current)
    return sorted((s["user"], s["start"], s["end"], s["q"], s["a"]) for s in out)


def test_sessions_match_brute_force(spark):
    base = T(2024, 3, 10, 9, 0, 0)
    audit = [
        (1, 5, 7, "Data", base, 10, "select 1"),
        (1, 5, 7, "Data", base, 10, "select 1"),  # replay
        (2, 5, 7, "Data", base + dt.timedelta(minutes=30), 10, "select 1"),  # exactly the gap: same session
        (3, None, 7, "Data", base + dt.timedelta(minutes=60, microseconds=1), 10, "select 1"),  # just over: new session
        (4, 5, 8, "Data", base + dt.timedelta(minutes=29, seconds=59), 10, "select 1"),
        (5, 5, 8, "Data", T(2024, 3, 10, 23, 50), 10, "select 1"),
    ]
    calls = [
        (10, 7, "GET", "/a", 200, base + dt.timedelta(minutes=60, microseconds=1), None),  # equal time, same session
        (11, 8, "GET", "/a", 200, T(2024, 3, 11, 0, 10), T(2024, 3, 11, 0, 11)),  # across midnight, 20 min later
        (12, 9, "GET", "/a", 200, base, base),
    ]
    got = user_sessions(spark.createDataFrame(audit, SCHEMAS["query_audit"]), spark.createDataFrame(calls, SCHEMAS["api_calls"]))
    events = [(r[2], r[4], "q") for r in {r[0]: r for r in audit}.values()] + [(r[1], r[5], "a") for r in calls]
    want = _brute_sessions(events, dt.timedelta(minutes=30))
    assert sorted(tuple(r) for r in got.select("user_id", "session_start", "session_end", "query_runs", "api_calls").collect()) == want
