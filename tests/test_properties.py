"""Properties of the ranked reports on generated rows: agreement with a
brute-force ranking, independence from partitioning, and top-k prefixes."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from auditlens.functions.time import ReportDays
from auditlens.plans import reports
from auditlens.schemas import SCHEMAS

DAY = dt.datetime(2024, 3, 15)
USERS = [(u, f"u{u}", f"F{u % 3}", None if u == 4 else "L", None, "Active", None) for u in range(1, 6)]

call = st.tuples(
    st.integers(1, 6),  # user id; 6 is unknown
    st.sampled_from(["GET", "POST"]),
    st.sampled_from(["/a", "/b", None]),
    st.integers(-3_600, 2 * 86_400),  # start offset in seconds from the day before
    st.one_of(st.none(), st.integers(-5_000_000, 90_000_000)),  # duration in microseconds
    st.integers(1, 3),  # copies of the row
)


def _rows(draws):
    rows = []
    for ident, (user, method, url, start_s, dur_us, copies) in enumerate(draws):
        start = DAY - dt.timedelta(days=1) + dt.timedelta(seconds=start_s)
        end = None if dur_us is None else start + dt.timedelta(microseconds=dur_us)
        rows += [(ident, user, method, url, 200, start, end)] * copies
    return rows


def _brute(rows, k):
    lo, hi = DAY, DAY + dt.timedelta(hours=23, minutes=59, seconds=59)
    names = {u[0]: (None if u[3] is None else f"{u[2]} {u[3]}") for u in USERS}
    calls = {r[0]: r for r in rows if lo <= r[5] <= hi and r[1] in names}.values()

    def secs(r):
        if r[6] is None:
            return None
        us = (r[6] - r[5]) // dt.timedelta(microseconds=1)
        return int(us / 1_000_000) if us >= 0 else -int(-us / 1_000_000)

    def key(r):
        t = secs(r)
        return ((t is None, -(t or 0)), r[5], r[1], (r[3] is None, r[3] or ""), r[2], r[6] or dt.datetime.max)

    ranked = sorted(calls, key=key)[:k]
    return [(i + 1, r[1], names[r[1]], r[2], r[5], r[6], r[3], secs(r)) for i, r in enumerate(ranked)]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(call, min_size=0, max_size=25))
def test_slowest_calls_match_brute_force(spark, draws):
    rows = _rows(draws)
    users = spark.createDataFrame(USERS, SCHEMAS["users"])
    calls = spark.createDataFrame(rows, SCHEMAS["api_calls"])
    days = ReportDays.single(DAY.date())
    got = reports.slowest_api_calls_by_day(calls.repartition(3), users, days, 4).drop("report_date").orderBy("rank")
    expected = _brute(rows, 4)
    # Ties between distinct calls on every ordering key render identically, so compare without the ids.
    assert [tuple(r) for r in got.collect()] == expected
    one_partition = reports.slowest_api_calls_by_day(calls.coalesce(1), users, days, 4).drop("report_date").orderBy("rank")
    assert [tuple(r) for r in one_partition.collect()] == expected
    shorter = reports.slowest_api_calls_by_day(calls, users, days, 3).drop("report_date").orderBy("rank")
    assert [tuple(r) for r in shorter.collect()] == expected[:3]


run = st.tuples(
    st.one_of(st.none(), st.integers(10, 13)),  # saved query; 13 is unknown
    st.integers(1, 6),  # user; 6 is unknown
    st.integers(-600, 86_400 + 600),  # seconds from the report day's start
    st.one_of(st.none(), st.integers(-3_000, 9_000)),  # milliseconds
    st.sampled_from(["select 1", "x LIMIT 0, 101", None]),
    st.integers(1, 2),  # copies
)


def _fold(url):
    """Plain-Python endpoint folding: cut, collapse slashes, trim, digit segments, lower-case."""
    if url is None:
        return None
    path = url
    for mark in "?#":
        path = path.split(mark, 1)[0]
    while "//" in path:
        path = path.replace("//", "/")
    if len(path) > 1 and path.endswith("/"):
        path = path[:-1]
    parts = ["{id}" if p and p.isascii() and p.isdigit() else p for p in path.split("/")]
    return "/".join(parts).lower()


def _digest(query):
    """Plain-Python statement digest with the same masking rules."""
    import regex

    masked = regex.sub(r"'[^']*(?:''[^']*)*'", "?", query)
    masked = regex.sub(r"(?<![\p{L}0-9_])[0-9]+(?:\.[0-9]+)?", "?", masked)
    masked = regex.sub(r"[ \t\n\x0b\f\r]+", " ", masked)
    return masked.strip(" ").lower()


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet="SELECT where=x_1'. \n\t0123456789é", max_size=30), min_size=1, max_size=20))
def test_digest_matches_plain_python(spark, queries):
    from pyspark.sql import functions as F

    from auditlens.functions.text import statement_digest

    df = spark.createDataFrame([(q,) for q in queries], "q string")
    assert [r[0] for r in df.select(statement_digest(F.col("q"))).collect()] == [_digest(q) for q in queries]


def _base_url(url):
    """Plain-Python banner URL by the same rules: split, lower the scheme, drop
    last-segment parameters and one trailing slash; an unpaired bracket fails."""
    import re

    if url is None:
        return None
    m = re.match(r"^(?:([A-Za-z][A-Za-z0-9+.\-]*):)?(?://([^/?#]*))?([^?#]*)", url)
    scheme, authority, path = (m.group(1) or "").lower(), m.group(2) or "", m.group(3)
    if ("[" in authority) != ("]" in authority):
        return "Unknown Server URL"
    last = path.rfind("/")
    head, tail = path[: last + 1], path[last + 1 :]
    path = head + tail.split(";", 1)[0]
    joined = f"{scheme}://{authority}{path}"
    return joined[:-1] if joined.endswith("/") else joined
