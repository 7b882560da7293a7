"""What a cache of query results would have saved.

A result answers equal statements for a while after the run that computed it, so
the computed runs of a statement form a chain: after each comes the first run
that starts when its result has run out. A run with none shortly before it is
always computed and begins a chain. The chains are followed by doubling: once the
links to the next computed run are known, joining them with themselves gives
links over 2, 4, 8 and more runs. So a statement that is run all the time, without
a pause for years, needs a few more joins, not one long task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlens.functions.time import MICROS_PER_SECOND, epoch_micros
from auditlens.operators.dedup import distinct_by_key
from auditlens.streaming.common import work_folder


def _chain_links(times: DataFrame, kept: int) -> tuple[DataFrame, DataFrame]:
    """Starts of chains (text, at), and for each time the first one (text, at, to) after ``at + kept``.

    The times next to a place are sought within a slot of time first, then in the
    first and last times of the other slots, so a busy statement is not sorted whole.
    """
    width = max(kept, 60 * MICROS_PER_SECOND)
    own = times.select("text", F.col("at").alias("place"), F.col("at").alias("time"), "at")
    expiry = times.select("text", (F.col("at") + kept).alias("place"), F.lit(None).cast("long").alias("time"), "at")
    places = own.union(expiry).withColumn("slot", F.expr(f"place div {width}"))
    slot = Window.partitionBy("text", "slot")
    slots = Window.partitionBy("text")
    earlier = lambda window, order: window.orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    others = places.groupBy("text", "slot").agg(F.min("time").alias("least"), F.max("time").alias("most")).select(
        "text", "slot",
        F.max("most").over(earlier(slots, F.asc("slot"))).alias("slot_before"),
        F.min("least").over(earlier(slots, F.desc("slot"))).alias("slot_after"),
    )
    placed = places.select(
        "*", F.max("time").over(earlier(slot, F.asc("place"))).alias("before"), F.min("time").over(earlier(slot, F.desc("place"))).alias("after")
    ).join(others, ["text", "slot"])
    before, after = F.coalesce("before", "slot_before"), F.coalesce("after", "slot_after")
    starts = placed.where(F.col("time").isNotNull() & (before.isNull() | (before < F.col("at") - kept))).select("text", "at")
    links = placed.where(F.col("time").isNull() & after.isNotNull()).select("text", "at", after.alias("to"))
    return starts, links


def result_cache_savings(query_audit: DataFrame, minutes: int = 60) -> DataFrame:
    """Runs, cached runs, run time and saved run time (ms) per saved query; ad hoc runs are one group.

    A run is cached if one of exactly the same statement was computed at most
    ``minutes`` before it; a cached run does not prolong a result's life. Of runs
    that start together, the one with the smallest identifier comes first. Runs
    without a statement are left out; missing and negative run times count as 0.
    """
    spark = query_audit.sparkSession
    folder = work_folder(spark, "result_cache_savings")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    runs = stored(distinct_by_key(query_audit.where("query_sql IS NOT NULL").select(
        "identifier", "query_id", F.greatest(F.coalesce("time_to_finish", F.lit(0)), F.lit(0)).cast("long").alias("ms"),
        epoch_micros(F.col("time_of_exec")).alias("at"), F.unhex(F.sha2("query_sql", 256)).alias("text"),
    )), "runs")
    times = stored(runs.groupBy("text", "at").agg(F.min(F.struct("identifier", "query_id", "ms")).alias("first")), "times")
    starts, links = _chain_links(times.select("text", "at"), minutes * 60 * MICROS_PER_SECOND)
    computed = stored(starts, "computed-0")
    # A link to the start of another chain ends this one.
    links = stored(links.join(computed.withColumnRenamed("at", "to"), ["text", "to"], "left_anti").select("text", "at", "to"), "links-0")
    turn = 0
    while not links.isEmpty():
        turn += 1
        reached = stored(computed.join(links, ["text", "at"]).select("text", F.col("to").alias("at")), f"computed-{turn}")
        if reached.isEmpty():
            break
        computed = computed.union(reached)
        onward = links.select("text", F.col("at").alias("to"), F.col("to").alias("end"))
        links = stored(links.join(onward, ["text", "to"]).select("text", "at", F.col("end").alias("to")), f"links-{turn}")

    none, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    first = times.join(computed, ["text", "at"]).select("first.*")
    counted = runs.select("query_id", one.alias("runs"), one.alias("cached_runs"), F.col("ms").alias("total_ms"), F.col("ms").alias("saved_ms")).union(
        first.select("query_id", none, -one, none, -F.col("ms"))
    )
    return counted.groupBy("query_id").agg(*[F.sum(name).alias(name) for name in ("runs", "cached_runs", "total_ms", "saved_ms")])
