"""Origins of slow statements against plain Python. All rows are made up."""

import datetime as dt
import random
import re

from auditlens.plans.origins import blocks_around, slow_statement_origins
from auditlens.schemas import SCHEMAS

START = dt.datetime(2024, 1, 30, 23, 0)
USERS = [(1, "ada", "Ada", "Lee", None, "Active", None), (2, "bo", "Bo", None, None, "Active", None)]
SAVED = [(7, "Daily", 1, None, "{}")]
TEXTS = ["select 1", " select\t\n1 ", "SELECT 1", "select 1", "", "a�b", None]
STORED = [b"select 1", b"select  1\r\n", b"SELECT 1", b"select\xc2\xa01", b" ", b"a\xffb", b"never run"]


def squeezed(text):
    return re.sub(r"[ \t\n\v\f\r]+", " ", text).strip(" ")


def test_each_statement_finds_the_latest_run_that_sent_it(spark):
    chooser = random.Random(3)
    moment = lambda: START + dt.timedelta(microseconds=chooser.choice([1, 1000, 500_000, 60_000_000]) * chooser.randint(-40, 40))
    lengths = [None, -5, 0, 1, 7, 1000, 60_000, 90_000_000, 2**62]
    audit = [
        (n, chooser.choice([None, 7, 8]), chooser.choice([1, 2, 3]), "Data", moment(), chooser.choice(lengths), chooser.choice(TEXTS))
        for n in range(150)
    ]
    audit.append((500, 7, 1, "Data", dt.datetime(1969, 12, 31, 23, 59), 120_000, "select 1"))
    slow = [(moment(), "a[a] @ h [1]", 5, 0, 1, 1, None, 1, n, chooser.choice(STORED)) for n in range(200)]
    slow.append((dt.datetime(1970, 1, 1), "a[a] @ h [1]", 5, 0, 1, 1, None, 1, 900, b"select 1"))
    frame = lambda rows, name: spark.createDataFrame(rows, SCHEMAS[name])
    got = slow_statement_origins(
        frame(slow + slow[:20], "slow_log"), frame(audit + audit[:20], "query_audit"), frame(USERS, "users"), frame(SAVED, "saved_queries")
    ).collect()

    want = {}
    for start, *_, thread, stored in slow:
        query = stored.decode("utf-8", "replace")
        sent = [
            (began, n, user, saved)
            for n, saved, user, _, began, took, text in audit
            if text is not None and took is not None and squeezed(text) == squeezed(query)
            and began <= start and (start - began) // dt.timedelta(microseconds=1) < took * 1000
        ]
        _, n, user, saved = max(sent, key=lambda run: run[:2], default=(None,) * 4)
        want[thread] = (start, thread, 5, query, n, user, "Ada Lee" if user == 1 else None, saved, "Daily" if saved == 7 else None)
    assert len(got) == len(slow) and {row.thread_id: tuple(row) for row in got} == want
    assert want[900][4] == 500 and 20 < sum(row[4] is None for row in want.values()) < 180


def test_statements_look_up_only_blocks_that_runs_of_their_text_have(spark):
    starts = spark.createDataFrame([("a", START), ("b", START), ("never run", START)], "text string, start_time timestamp_ntz")
    blocks = spark.createDataFrame([("a", 3, 0), ("a", 3, 1), ("a", 5, 1), ("b", 4, 2)], "text string, length int, number long")
    found = blocks_around(starts, blocks).collect()
    micros = (START - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    assert sorted((r.text, r.length, r.number) for r in found) == [("a", 3, micros >> 3), ("a", 5, micros >> 5), ("b", 4, micros >> 4)]
