"""Expected load per hour of the coming week."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.functions.time import ntz_literal
from auditlens.operators.dedup import distinct_by_key

DAYS = 7


def _weekend(date: Column) -> Column:
    return F.weekday(date) >= 5


def expected_rows(log: DataFrame, time: str, first_day: dt.date, name: str) -> DataFrame:
    """``report_date, hour, name``: the mean of two averages of that hour in the log before ``first_day``.

    One average is over the same day of the week, which knows its habits; the
    other over all working days or all weekends, which has more days to go by.
    Hours without rows count as zero from the log's first date on. Where no such
    day has been yet, the average over all days stands in.
    """
    rows = distinct_by_key(log.where(F.col(time) < ntz_literal(dt.datetime.combine(first_day, dt.time()))).select("identifier", time))
    counted = rows.groupBy(F.to_date(time).alias("date"), F.hour(time).alias("hour")).agg(F.count(F.lit(1)).alias("rows"))
    dates = counted.agg(F.min("date").alias("start")).select(F.explode(F.sequence("start", F.lit(first_day - dt.timedelta(days=1)))).alias("date"))
    hours = F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")
    history = dates.select("date", hours).join(counted, ["date", "hour"], "left").na.fill(0, ["rows"])
    week = F.explode(F.sequence(F.lit(first_day), F.lit(first_day + dt.timedelta(days=DAYS - 1)))).alias("report_date")
    targets = log.sparkSession.range(1).select(week).select("report_date", hours)
    mean = lambda days: F.avg(F.when(days, F.col("rows")))
    same_day, same_kind = F.weekday("date") == F.weekday("report_date"), _weekend(F.col("date")) == _weekend(F.col("report_date"))
    found = targets.join(history, "hour", "left").groupBy("report_date", "hour").agg(
        mean(same_day).alias("day"), mean(same_kind).alias("kind"), F.avg("rows").alias("all")
    )
    kind = F.coalesce("kind", "all", F.lit(0.0))
    return found.select("report_date", "hour", ((F.coalesce("day", kind) + kind) / 2).alias(name))


def load_forecast(query_audit: DataFrame, api_calls: DataFrame, first_day: dt.date) -> DataFrame:
    """Expected query runs and API calls for each hour of the seven days from ``first_day``, from earlier rows only."""
    runs = expected_rows(query_audit, "time_of_exec", first_day, "query_runs")
    return runs.join(expected_rows(api_calls, "call_start_time", first_day, "api_calls"), ["report_date", "hour"])
