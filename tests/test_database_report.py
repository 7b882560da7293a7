"""The report straight from a database, here one inside the test process."""

import datetime as dt
import os

import pytest
from fixtures import tables
from auditlens.schemas import SCHEMAS
from auditlens.sources.ingest import clean_log
from auditlens.sources.tables import UnitError, conform

DRIVER = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
DURATIONS = {1_200_000: "00:00:01.200000", 1_900_000: "00:00:01.9", 108_001_900_000: "30:00:01.900000", 900_000_000: "00:15:00", 5_000_000: "00:00:05", 3_000_000: "0:00:03.0"}


def cells(df):
    return sorted((row.section, row.section_title, row.rank, tuple(row.cells)) for row in df.collect())


@pytest.mark.parametrize("value", ["timestamp '1970-01-01 00:00:05'", "interval '5' second", "date '1970-01-06'"])
def test_times_are_not_read_as_numbers(spark, value):
    slow = tables(spark).slow_log.selectExpr("* except (query_time)", f"{value} as query_time")
    for read in (lambda: conform(slow, SCHEMAS["slow_log"], "slow_log"), lambda: clean_log(slow, "slow_log")):
        with pytest.raises(UnitError, match="slow_log.query_time"):
            read()
