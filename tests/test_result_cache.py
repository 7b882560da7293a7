"""Savings of a result cache, hand-worked and against plain Python. All rows are made up."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from auditlens.plans.cache import result_cache_savings
from auditlens.schemas import SCHEMAS

DAY = dt.datetime(2024, 1, 30)


def savings(spark, rows, minutes):
    found = result_cache_savings(spark.createDataFrame(rows, SCHEMAS["query_audit"]), minutes).collect()
    assert len({row.query_id for row in found}) == len(found)
    return {row.query_id: tuple(row)[1:] for row in found}


def test_a_cached_run_does_not_prolong_the_result(spark):
    run = lambda n, query, hour, minute, took, text: (n, query, 1, "Data", DAY.replace(hour=hour, minute=minute), took, text)
    rows = [
        run(1, 7, 9, 0, 100, "a"), run(2, 8, 9, 40, 10, "a"), run(3, 7, 10, 20, 1000, "a"),
        run(4, 7, 11, 20, 5, "a"), run(4, 7, 11, 20, 5, "a"), run(5, None, 11, 20, None, "A"), run(6, 9, 11, 20, 5, None),
    ]
    assert savings(spark, rows, 60) == {7: (3, 1, 1105, 5), 8: (1, 1, 10, 10), None: (1, 0, 0, 0)}


@pytest.mark.parametrize("minutes", [0, 3, 60])
def test_savings_match_a_replay(spark, minutes):
    chooser = random.Random(minutes)
    # Statement "busy" runs without a pause, the others now and then, one of them before 1970.
    at = lambda text: DAY + dt.timedelta(seconds=30 * chooser.randint(0, 1500 if text == "busy" else 20_000))
    rows = []
    for n in range(900):
        text = chooser.choice(["busy", "busy", "b", "B", "", None])
        rows.append((n, chooser.choice([None, 1, 2]), 1, "Data", at(text), chooser.choice([None, -4, 0, 50, 7000]), text))
    rows += [(2000 + n, 1, 1, "Data", dt.datetime(1969, 12, 31, 23, 58) + n * dt.timedelta(minutes=1), 1, "b") for n in range(5)]
    want, last = defaultdict(lambda: [0, 0, 0, 0]), {}
    for n, query, _, _, start, took, text in sorted(rows, key=lambda row: (row[4], row[0])):
        if text is None:
            continue
        cached = text in last and start - last[text] <= dt.timedelta(minutes=minutes)
        if not cached:
            last[text] = start
        took = max(took or 0, 0)
        want[query] = [a + b for a, b in zip(want[query], (1, cached, took, took * cached), strict=True)]
    assert savings(spark, rows + rows[:50], minutes) == {query: tuple(sums) for query, sums in want.items()}
