"""Run times before and after a release, per saved query and API endpoint."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlens.functions.time import MICROS_PER_SECOND, micros_between, ntz_literal
from auditlens.operators.dedup import distinct_by_key
from auditlens.plans.api import routed_calls


def exact_medians(durations: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per group the number of rows (``runs``) and their median (``median``): the value at place ceil(runs / 2).

    Equal values are counted before they are shuffled. The median is then looked
    up in two steps, first among the seconds and then within the second it falls
    in, so that no task sorts the rows of a busy group. ``value`` is in
    microseconds and not negative.
    """
    counts = durations.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("rows"))
    counts = counts.withColumn("second", F.col(value) - F.pmod(F.col(value), F.lit(MICROS_PER_SECOND)))
    group = Window.partitionBy(*keys)
    before = lambda keys, order: F.coalesce(
        F.sum("rows").over(Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    seconds = counts.groupBy(*keys, "second").agg(F.sum("rows").alias("rows"))
    seconds = seconds.withColumns({"runs": F.sum("rows").over(group), "before": before(keys, "second")})
    middle = F.floor((F.col("runs") + 1) / 2)
    holds = (F.col("before") < middle) & (middle <= F.col("before") + F.col("rows"))
    found = seconds.where(holds).select(*keys, "second", "runs", (middle - F.col("before")).alias("place"))
    inside = counts.join(found, [*keys, "second"]).withColumn("before", before([*keys, "second"], value))
    return inside.where((F.col("before") < F.col("place")) & (F.col("place") <= F.col("before") + F.col("rows"))).select(
        *keys, "runs", F.col(value).alias("median")
    )


def release_comparison(query_audit: DataFrame, api_calls: DataFrame, release: dt.datetime) -> DataFrame:
    """Runs and median duration on both sides of ``release``, per saved query and per API endpoint.

    Replayed rows count once; missing and negative durations are left out.
    ``ratio`` is above 1 for what became slower.
    """
    runs = distinct_by_key(
        query_audit.where("query_id is not null and time_to_finish >= 0").select("identifier", "query_id", "time_of_exec", "time_to_finish")
    ).select(
        F.lit("saved_query").alias("kind"), F.col("query_id").cast("string").alias("item"),
        F.col("time_of_exec").alias("started"), (F.col("time_to_finish") * 1000).alias("micros"),
    )
    calls = routed_calls(api_calls.where("url is not null and call_end_time >= call_start_time")).select(
        F.lit("api_endpoint").alias("kind"), F.concat_ws(" ", "method", "endpoint").alias("item"),
        F.col("call_start_time").alias("started"), micros_between(F.col("call_start_time"), F.col("call_end_time")).alias("micros"),
    )
    sided = runs.unionByName(calls).withColumn("earlier", F.col("started") < ntz_literal(release)).drop("started")
    medians = exact_medians(sided, ["kind", "item", "earlier"], "micros")
    side = lambda column, earlier: F.max(F.when(F.col("earlier") == earlier, F.col(column)))
    both = medians.groupBy("kind", "item").agg(
        F.coalesce(side("runs", True), F.lit(0)).alias("runs_before"),
        F.coalesce(side("runs", False), F.lit(0)).alias("runs_after"),
        (side("median", True) / F.lit(1000.0)).alias("median_before_ms"),
        (side("median", False) / F.lit(1000.0)).alias("median_after_ms"),
    )
    ratio = F.when(F.col("median_before_ms") != 0, F.col("median_after_ms") / F.col("median_before_ms"))
    return both.withColumn("ratio", ratio)
