"""When each API endpoint was down."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlens.functions.urls import endpoint
from auditlens.operators.dedup import distinct_by_key

SERVER_ERRORS = (500, 599)


def api_outages(api_calls: DataFrame) -> DataFrame:
    """Unbroken series of two or more server errors per method and endpoint, and when the endpoint answered again.

    Failed calls are of one series if as many calls were answered before each of
    them. That number is counted within hours and added up over the hours, so
    the calls of a busy endpoint are never sorted in one task. The next answered
    call has the same number before it, so it ends up in the group of the series.
    Calls without a response code are left out.
    """
    calls = distinct_by_key(api_calls.where("response_code is not null").select(
        "identifier", "user_id", F.upper("method").alias("method"), endpoint(F.col("url")).alias("endpoint"), "call_start_time",
        F.col("response_code").between(*SERVER_ERRORS).alias("failed"),
    ))
    # An unknown endpoint is a group of its own, which a join on NULL would lose.
    calls = calls.withColumns({
        "route": F.concat_ws(" ", "method", F.coalesce(F.concat(F.lit("/"), "endpoint"), F.lit("-"))),
        "hour": F.date_trunc("hour", "call_start_time"),
        "answered": (~F.col("failed")).cast("long"),
    })
    hours = calls.groupBy("route", "hour").agg(F.sum("answered").alias("answered"))
    earlier = lambda keys, *order: F.coalesce(
        F.sum("answered").over(Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    offsets = hours.select("route", "hour", earlier(["route"], "hour").alias("offset"))
    numbered = calls.withColumn("before", earlier(["route", "hour"], "call_start_time", "identifier")).join(offsets, ["route", "hour"])
    of_failed = lambda value: F.when(F.col("failed"), value)
    series = numbered.groupBy("route", "method", "endpoint", (F.col("before") + F.col("offset")).alias("series")).agg(
        F.min(of_failed(F.struct("call_start_time", "identifier"))).alias("first"),
        F.max(of_failed(F.col("call_start_time"))).alias("last_failure"),
        F.min(F.when(~F.col("failed"), F.col("call_start_time"))).alias("up_again"),
        F.count(of_failed(F.lit(1))).alias("failed_calls"),
        F.countDistinct(of_failed(F.col("user_id"))).alias("users"),
    )
    return series.where("failed_calls > 1").select(
        F.col("first.identifier").alias("first_call"), "method", "endpoint", F.col("first.call_start_time").alias("down_from"),
        "last_failure", "up_again", "failed_calls", "users",
    )
