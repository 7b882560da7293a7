"""Column helpers on hand-made values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from auditlens.functions.text import contains_ignoring_ascii_case, decode_utf8, is_well_formed_utf8, statement_digest
from auditlens.functions.time import (
    ReportDays,
    elapsed_millis,
    elapsed_seconds,
    format_timestamp,
    halved_count,
    millis_to_rounded_seconds,
    report_day,
)


def _one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


URL_CASES = [
    ("https://h.example/app/#/queries", "https://h.example/app"),
    ("HTTPS://u@H.example:8443/a?x=1", "https://u@H.example:8443/a"),
    ("https://h.example/a;v=1/b;p=2", "https://h.example/a;v=1/b"),
    ("https://h.example/a//", "https://h.example/a/"),
    ("https://h.example/a b", "https://h.example/a b"),
    ("h.example/a", "://h.example/a"),
    ("", ":/"),
    ("http://[::1", "Unknown Server URL"),
    ("http://[::1]:8080/x/", "http://[::1]:8080/x"),
    (None, None),
]


def test_elapsed_seconds_truncates_toward_zero(spark):
    rows = [
        (dt.datetime(2024, 1, 15, 10, 0, 0, 900000), dt.datetime(2024, 1, 15, 10, 0, 2, 100000)),
        (dt.datetime(2024, 1, 15, 23, 59, 59), dt.datetime(2024, 1, 16, 0, 1, 0)),
        (dt.datetime(2024, 1, 15, 12, 0, 2, 100000), dt.datetime(2024, 1, 15, 12, 0, 0, 900000)),
        (dt.datetime(2024, 1, 15, 11, 0, 0), None),
        (dt.datetime(2024, 3, 10, 2, 30, 0), dt.datetime(2024, 3, 10, 3, 1, 0)),
    ]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(elapsed_seconds(F.col("a"), F.col("b"))).collect()]
    assert got == [1, 61, -1, None, 1860]
    ms = [r[0] for r in df.select(elapsed_millis(F.col("a"), F.col("b"))).collect()]
    assert ms == [1200, 61000, -1200, None, 1860000]


def test_elapsed_seconds_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 3, 10, 3, 1))], "a timestamp_ntz, b timestamp_ntz")
        row = df.select(elapsed_seconds(F.col("a"), F.col("b")), format_timestamp(F.col("a"))).first()
        assert row[0] == 1860
        assert row[1] == "10 Mar 2024 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_rounding(spark):
    got = _one(spark, millis_to_rounded_seconds(F.col("x")), [(2500,), (1499,), (499,), (-2500,), (None,)], "x long")
    assert got == [3, 1, 0, -3, None]
    assert _one(spark, halved_count(F.col("x")), [(1,), (2,), (3,), (4,)], "x long") == [1, 1, 2, 2]


def test_format_timestamp(spark):
    got = _one(spark, format_timestamp(F.col("t")), [(dt.datetime(2024, 1, 5, 3, 4, 5, 999000),), (None,)], "t timestamp_ntz")
    assert got == ["05 Jan 2024 03:04:05", None]


def test_decode_utf8(spark):
    cases = [b"a\xffb", b"\xed\xa0\x80", b"\xe2\x82x", b"\xf0\x9f\x98\x80", b"ok"]
    got = _one(spark, decode_utf8(F.col("b")), [(c,) for c in cases], "b binary")
    assert got == [c.decode("utf-8", "replace") for c in cases]
    valid = _one(spark, is_well_formed_utf8(F.col("b")), [(c,) for c in cases], "b binary")
    assert valid == [False, False, False, True, True]


def test_ascii_case_match(spark):
    cases = [("x LIMIT 0, 101",), ("x limit 0, 1010",), ("x limit 0,101",), (None,)]
    got = _one(spark, contains_ignoring_ascii_case(F.col("s"), "limit 0, 101"), cases, "s string")
    assert got == [True, True, False, None]


def test_statement_digest(spark):
    cases = [
        ("SELECT  a FROM t WHERE id = 42 AND x = 'b'", "select a from t where id = ? and x = ?"),
        ("select * from t2 where v = 'it''s' and w=3.5\n  limit 10", "select * from t2 where v = ? and w=? limit ?"),
        ("  UPDATE x SET c1 = -7 ", "update x set c1 = -?"),
    ]
    # A made-up literal of doubled quotes, far longer than a recursive match could take.
    cases.append(("select 1 where x = '" + "''" * 200_000 + "'", "select ? where x = ?"))
    got = _one(spark, statement_digest(F.col("q")), [(q,) for q, _ in cases], "q string")
    assert got == [e for _, e in cases]


def test_report_days():
    assert report_day("2024-01-16 06:00:00") == dt.date(2024, 1, 15)
    week = ReportDays.trailing(dt.datetime(2024, 1, 16, 6), 7)
    assert (week.first_day, week.last_day, week.per_day) == (dt.date(2024, 1, 9), dt.date(2024, 1, 15), False)
    assert ReportDays.for_as_of("2024-01-16").upper == dt.datetime(2024, 1, 15, 23, 59, 59)
