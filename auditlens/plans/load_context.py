"""What else was running when each query run started.

How many things are in flight at an instant is how many have started by then
less how many have ended by then, so no run is ever paired with the others it
overlaps: starts and ends become changes on a time line, and running totals of
these are read off at the start of each run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.functions.time import MICROS_PER_DAY, MICROS_PER_SECOND, epoch_micros
from auditlens.operators.dedup import distinct_by_key, distinct_statements
from auditlens.operators.running import running_totals

IN_FLIGHT = ["queries_in_flight", "api_calls_in_flight", "statements_in_flight"]


def _changes(intervals: DataFrame, counted: str) -> DataFrame:
    """+1 at each start and -1 at each end; an interval without a length changes nothing at its start."""
    lasts = F.coalesce(F.col("ends") > F.col("at"), F.lit(False))
    start = F.struct(F.col("at"), lasts.cast("long").alias("change"))
    end = F.struct(F.col("ends").alias("at"), F.lit(-1).cast("long").alias("change"))
    rows = intervals.select(F.explode(F.when(lasts, F.array(start, end)).otherwise(F.array(start))).alias("c")).select("c.*")
    return rows.select("at", *[(F.col("change") if name == counted else F.lit(0).cast("long")).alias(name) for name in IN_FLIGHT])


def _interval(start: Column, end: Column) -> list[Column]:
    return [start.alias("at"), end.alias("ends")]


def run_load_context(query_audit: DataFrame, api_calls: DataFrame, slow_log: DataFrame) -> DataFrame:
    """Every audit row with the other runs, API calls and slow statements in flight when it started.

    Something that starts at s and ends at e is in flight at T when s <= T < e.
    A row without a duration or end, or that ends at or before its start, is
    never in flight. Replayed rows count once.
    """
    runs = distinct_by_key(query_audit.select("identifier", "query_id", "time_of_exec", "time_to_finish"))
    started = epoch_micros(F.col("time_of_exec"))
    calls = distinct_by_key(api_calls.select("identifier", "call_start_time", "call_end_time").where("call_end_time > call_start_time"))
    statements = distinct_statements(slow_log).where("query_time > 0")
    statement_start = epoch_micros(F.col("start_time"))
    changes = (
        _changes(runs.select(*_interval(started, started + F.col("time_to_finish") * 1000)), IN_FLIGHT[0])
        .unionByName(_changes(calls.select(*_interval(epoch_micros(F.col("call_start_time")), epoch_micros(F.col("call_end_time")))), IN_FLIGHT[1]))
        .unionByName(_changes(statements.select(*_interval(statement_start, statement_start + F.col("query_time"))), IN_FLIGHT[2]))
    )
    totals = running_totals(changes, "at", IN_FLIGHT, 60 * MICROS_PER_SECOND, MICROS_PER_DAY)
    itself = F.coalesce((F.col("time_to_finish") > 0).cast("long"), F.lit(0))
    return runs.withColumn("at", started).join(totals, "at").select(
        "identifier", "query_id", "time_of_exec", "time_to_finish",
        (F.col(IN_FLIGHT[0]) - itself).alias(IN_FLIGHT[0]), *IN_FLIGHT[1:],
    )
