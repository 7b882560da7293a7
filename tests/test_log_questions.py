"""Load context, release comparison, filter fields and anonymised logs against
plain Python over generated rows, and hand-worked cases. All rows are made up."""

import datetime as dt
import hashlib
import hmac
import random
from collections import Counter, defaultdict

import pytest

from auditlens.plans.anonymise import anonymised_logs
from auditlens.plans.api import api_concurrency_by_minute
from auditlens.plans.filter_fields import filter_field_usage
from auditlens.plans.load_context import run_load_context
from auditlens.plans.releases import release_comparison
from auditlens.schemas import SCHEMAS

T = dt.datetime
START = T(2024, 1, 30, 23, 0)


def frame(spark, rows, name):
    return spark.createDataFrame(rows, SCHEMAS[name])


def moment(chooser, hours=50):
    """Few distinct times, some of them far away, so that starts and ends coincide."""
    if chooser.random() < 0.05:
        return T(1970, 1, 1) + dt.timedelta(days=chooser.randint(0, 3))
    return START + dt.timedelta(seconds=chooser.choice([30, 60, 3600]) * chooser.randint(0, hours))


def logs(count, seed=1):
    chooser = random.Random(seed)
    length = lambda: chooser.choice([None, -5, 0, 1, 500, 30_000, 60_000, 3_600_000, 90_000_000])
    audit = [(n, chooser.choice([None, 1, 2]), n % 5, "Data", moment(chooser), length(), "select 1") for n in range(count)]
    calls = []
    for n in range(count):
        start, took = moment(chooser), length()
        end = None if took is None else start + dt.timedelta(milliseconds=took)
        calls.append((n, n % 7, chooser.choice(["get", "GET", "POST"]), chooser.choice(["/a/12", "/a//7/?x", "/b", None]), 200, start, end))
    slow = [(moment(chooser), "a[a] @ h [1]", max(0, (length() or 0) * 1000), 0, 1, 1, None, 1, n, b"x") for n in range(count)]
    return audit + audit[:9], calls + calls[:9], slow + slow[:9]


def test_load_context_counts_what_was_in_flight(spark):
    audit, calls, slow = logs(250)
    ms = lambda n: dt.timedelta(milliseconds=n)
    runs = {r[0]: (r[4], r[4] + ms(r[5] or 0)) for r in audit}
    spans = [(r[5], r[6] or r[5]) for r in dict.fromkeys(calls)]
    statements = [(r[0], r[0] + dt.timedelta(microseconds=r[2])) for r in dict.fromkeys(slow)]
    in_flight = lambda some, at: sum(start <= at < end for start, end in some)
    got = run_load_context(frame(spark, audit, "query_audit"), frame(spark, calls, "api_calls"), frame(spark, slow, "slow_log")).collect()
    assert len(got) == len(runs)
    for row in got:
        at = row.time_of_exec
        others = in_flight((span for n, span in runs.items() if n != row.identifier), at)
        assert tuple(row)[4:] == (others, in_flight(spans, at), in_flight(statements, at)), row


def test_concurrency_by_minute_fills_only_busy_gaps(spark):
    _, calls, _ = logs(120, 4)
    spans = [(r[5], r[6]) for r in dict.fromkeys(calls)]
    minute = dt.timedelta(minutes=1)
    want = Counter(start.replace(second=0) for start, _ in spans)
    want = {at: [0, n] for at, n in want.items()}
    for start, end in spans:
        at = start if start == start.replace(second=0) else start.replace(second=0) + minute
        while end and at < end:
            want.setdefault(at, [0, 0])[0] += 1
            at += minute
    got = {r.minute: [r.in_flight, r.started] for r in api_concurrency_by_minute(frame(spark, calls, "api_calls")).collect()}
    assert got == want


def test_release_comparison_has_exact_medians(spark):
    audit, calls, _ = logs(400, 2)
    # One busy saved query with many close durations.
    audit += [(1000 + n, 2, 1, "Data", START, 1000 + n * 7 % 997, "x") for n in range(700)]
    release = START + dt.timedelta(hours=5)
    sides = defaultdict(lambda: ([], []))
    for n, query, _, _, at, took, _ in dict.fromkeys(audit):
        if query is not None and took is not None and took >= 0:
            sides["saved_query", str(query)][at >= release].append(took)
    folded = {"/a/12": "/a/{id}", "/a//7/?x": "/a/{id}", "/b": "/b"}
    for _, _, method, url, _, start, end in dict.fromkeys(calls):
        if url and end and end >= start:
            sides["api_endpoint", f"{method.upper()} {folded[url]}"][start >= release].append((end - start) / dt.timedelta(milliseconds=1))
    middle = lambda values: float(sorted(values)[(len(values) + 1) // 2 - 1]) if values else None
    want = {}
    for key, (before, after) in sides.items():
        a, b = middle(before), middle(after)
        want[key] = (len(before), len(after), a, b, b / a if a and b is not None else None)
    got = release_comparison(frame(spark, audit, "query_audit"), frame(spark, calls, "api_calls"), release).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == want


def test_filter_fields_of_odd_definitions(spark):
    one = '{"field":"a.b","op":"eq"}'
    definitions = [
        '{"filters":[%s,%s,{"field":" \\u0041","op":"in","values":["x"]}]}' % (one, one),
        '{"filters":[{"field":1,"op":"eq"},{"field":"a.b","op":null},{"op":"eq"},7,null,["a"],%s]}' % one,
        "", "not json", "[%s]" % one, '{"filters":%s}' % one, '{"filters":"a.b"}', "null", '{"filters":[%s]} rest' % one, '{"Filters":[%s]}' % one,
        '{"filters":[{"field":"never.run","op":"eq"}]}',
    ]
    saved = frame(spark, [(n, None, 1, None, text) for n, text in enumerate(definitions)], "saved_queries")
    run = lambda n, query, took: (n, query, 1, "Data", START, took, None)
    audit = frame(spark, [run(1, 0, 10), run(1, 0, 10), run(2, 0, None), run(3, 1, -4), run(4, 5, 99), run(5, None, 99), run(6, 77, 99)], "query_audit")
    got = sorted(map(tuple, filter_field_usage(saved, audit).collect()))
    assert got == [(" A", "in", 1, 2, 10), ("a.b", "eq", 2, 3, 6), ("never.run", "eq", 1, 0, None)]


@pytest.mark.parametrize("secret", ["s", "long secret " * 9, "gehéim"])
def test_anonymised_logs_code_users_alike(spark, secret):
    audit = [(1, 5, 7, "Data", START, 5, "SELECT  'Ann' , 12"), (1, 5, 7, "Data", START, 5, "SELECT  'Ann' , 12"), (2, 5, 8, None, START, None, None)]
    calls = [(1, 7, "get", "/users/7/?name=Ann", 200, START, START + dt.timedelta(microseconds=1999)), (2, 9, "GET", None, None, START, None)]
    code = lambda user: hmac.new(secret.encode(), str(user).encode(), hashlib.sha256).hexdigest()
    result = anonymised_logs(frame(spark, audit, "query_audit"), frame(spark, calls, "api_calls"), secret)
    assert sorted(map(tuple, result.collect())) == [
        ("api_calls", 1, START, code(7), 1, "GET /users/{id}"),
        ("api_calls", 2, START, code(9), None, None),
        ("query_audit", 1, START, code(7), 5, "select ? , ?"),
        ("query_audit", 2, START, code(8), None, None),
    ]
    assert len(secret) == 1 or secret not in result._jdf.queryExecution().toString()
    with pytest.raises(ValueError):
        anonymised_logs(frame(spark, audit, "query_audit"), frame(spark, calls, "api_calls"), "")


def test_record_access_history(spark):
    call = lambda n, user, method, url, code, minute: (n, user, method, url, code, START + dt.timedelta(minutes=minute), None)
    calls = [
        call(1, 7, "get", "/rest//Participants/012/visits/5/?id=9", 200, 0),
        call(1, 7, "get", "/rest//Participants/012/visits/5/?id=9", 200, 0),
        call(2, 7, "POST", "/rest/participants/12/participants/12", None, 5),
        call(3, 7, "GET", "/rest/participants/12", 404, 9),
        call(4, 8, "HEAD", "/participants/00/7", 399, 2),
        call(5, 8, "GET", "/12/x/1a", 200, 2), call(6, 8, "GET", None, 200, 2), call(7, 8, "GET", "", 200, 2),
    ]
    users = frame(spark, [(7, "ann", "Ann", "Lee", None, None, None)], "users")
    from auditlens.plans.api import record_access_history

    at = lambda minute: START + dt.timedelta(minutes=minute)
    assert sorted(map(tuple, record_access_history(frame(spark, calls, "api_calls"), users).collect())) == [
        ("participants", "0", 8, None, 1, 0, 0, at(2), at(2)),
        ("participants", "12", 7, "Ann Lee", 1, 1, 1, at(0), at(9)),
        ("visits", "5", 7, "Ann Lee", 1, 0, 0, at(0), at(0)),
    ]


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecast_beats_the_hourly_mean(spark, data_root, size):
    from auditlens import jobs

    folder, first = f"{data_root}/{size}", dt.date(2024, 3, 25)
    rows = {(r.report_date, r.hour): r for r in jobs.load_forecast(spark, folder, first).collect()}
    assert len(rows) == 168
    for name, time, column in (("query_audit", "time_of_exec", "query_runs"), ("api_calls", "call_start_time", "api_calls")):
        hours = spark.read.parquet(f"{folder}/{name}.parquet").select("identifier", time).distinct().groupBy(time)
        counts = Counter()
        for row in hours.count().collect():
            counts[row[0].date(), row[0].hour] += row[1]
        before = sum(n for (day, _), n in counts.items() if day < first) / (24 * 28)
        error = sum(abs(row[column] - counts[key]) for key, row in rows.items())
        assert error <= 0.6 * sum(abs(before - counts[key]) for key in rows), (name, error)


def test_forecast_of_short_and_empty_history(spark):
    from auditlens.plans.forecast import load_forecast

    audit = frame(spark, [(n, 1, 1, "Data", T(2024, 3, 4, 10), 1, "x") for n in range(6)] + [(9, 1, 1, "Data", T(2024, 3, 6), 1, "x")], "query_audit")
    rows = {(str(r.report_date), r.hour): tuple(r)[2:] for r in load_forecast(audit, frame(spark, [], "api_calls"), dt.date(2024, 3, 6)).collect()}
    assert len(rows) == 168 and all(calls == 0 for _, calls in rows.values())
    assert rows["2024-03-11", 10] == (4.5, 0) and rows["2024-03-06", 10] == (3, 0) and rows["2024-03-09", 10] == (3, 0) and rows["2024-03-06", 0] == (0, 0)


def test_outages_are_unbroken_series_of_server_errors(spark):
    from auditlens.plans.outages import api_outages

    chooser = random.Random(11)
    calls = []
    for n in range(900):
        code = chooser.choice([500, 503, 599, 200, 499, 600, None]) if chooser.random() < 0.5 else 500
        start = START + dt.timedelta(minutes=chooser.randint(0, 3000))
        calls.append((n, chooser.randint(1, 4), chooser.choice(["get", "GET"]), chooser.choice(["/a/1", "/a/2/", "", None]), code, start, None))
    folded = {"/a/1": "/a/{id}", "/a/2/": "/a/{id}", "": "", None: None}
    by_route = defaultdict(list)
    for n, user, _, url, code, start, _ in calls:
        if code is not None:
            by_route[folded[url]].append((start, n, user, 500 <= code <= 599))
    want = []
    for route, made in by_route.items():
        series = []
        for start, n, user, failed in [*sorted(made), (None, None, None, False)]:
            if failed:
                series.append((start, n, user))
                continue
            if len(series) > 1:
                want.append((series[0][1], "GET", route, series[0][0], series[-1][0], start, len(series), len({user for _, _, user in series})))
            series = []
    got = api_outages(frame(spark, calls + calls[:20], "api_calls")).collect()
    assert len(want) > 20 and sorted(map(tuple, got)) == sorted(want)
