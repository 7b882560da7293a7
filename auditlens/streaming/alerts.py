"""Alerts for slow runs, calls and statements as the logs arrive."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from auditlens.functions.text import decode_utf8
from auditlens.functions.time import MICROS_PER_SECOND, micros_between, truncating_div
from auditlens.operators.filters import exclude_like, exclude_text, saved_runs
from auditlens.operators.joins import join_user, join_user_and_query
from auditlens.streaming.common import log_stream

ALERTS = "source string, identifier long, event_time timestamp_ntz, user_id long, name string, seconds long, text string"


def _alerts(rows: DataFrame, source: str, key: Column, start: str, micros: Column, text: str, user: str | None = None) -> DataFrame:
    """Alerts with ``key``, which copies of a row share."""
    keyed = (F.col("identifier"), F.col(user), F.col("name")) if user else (F.lit(None), F.lit(None), F.lit(None))
    return rows.select(
        F.lit(source).alias("source"), keyed[0].cast("long").alias("identifier"), F.col(start).alias("event_time"),
        keyed[1].cast("long").alias("user_id"), keyed[2].cast("string").alias("name"),
        truncating_div(micros, MICROS_PER_SECOND).alias("seconds"), F.col(text).alias("text"), key.alias("key"),
    )


def slow_events(
    query_audit: DataFrame, api_calls: DataFrame, slow_log: DataFrame, users: DataFrame, saved_queries: DataFrame, min_seconds: float = 60
) -> DataFrame:
    """One row per run, call or statement of at least ``min_seconds``, copies included, for batches and streams.

    Rows qualify as in the daily reports, but at any time of the day. Copies of
    a row have the same ``source`` and ``key``.
    """
    least = int(min_seconds * MICROS_PER_SECOND)
    ran, called = F.col("time_to_finish") * 1000, micros_between(F.col("call_start_time"), F.col("call_end_time"))
    runs = join_user_and_query(exclude_text(saved_runs(query_audit.where(ran >= least)), "query_sql"), users, saved_queries)
    calls = join_user(api_calls.where(called >= least), users, "user_id")
    statements = exclude_like(slow_log.where(F.col("query_time") >= least).withColumn("query", decode_utf8(F.col("sql_text"))), "query")
    # The log has no key: a row is known by all its columns, written so that none can run into the next.
    parts = [F.coalesce(F.hex(F.col(name).cast("string" if name != "sql_text" else "binary")), F.lit("-")) for name in slow_log.columns]
    identity = F.col("identifier").cast("string")
    return (
        _alerts(runs, "query_audit", identity, "time_of_exec", ran, "title", "run_by")
        .unionByName(_alerts(calls, "api_calls", identity, "call_start_time", called, "url", "user_id"))
        .unionByName(_alerts(statements, "slow_log", F.sha2(F.concat_ws(" ", *parts), 256), "start_time", F.col("query_time"), "query"))
    )


def start_slow_alerts(
    spark: SparkSession, sources: dict[str, str], users: DataFrame, saved_queries: DataFrame, out_dir: str, min_seconds: float = 60,
    available_now: bool = False, interval: str | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append an alert to ``out_dir/alerts`` for each slow row of the logs, once.

    The stream remembers the key of every alert, without a time limit, so a copy
    is recognised however late it arrives. The sink keeps a list of the batches
    it has, so a batch that runs again after a stop adds nothing; read its
    folder with Spark, which follows that list.
    """
    logs = [log_stream(spark, sources[name], name, max_files_per_trigger) for name in ("query_audit", "api_calls", "slow_log")]
    alerts = slow_events(*logs, users, saved_queries, min_seconds).dropDuplicates(["source", "key"]).drop("key")
    writer = alerts.writeStream.format("parquet").option("path", os.path.join(out_dir, "alerts"))
    writer = writer.option("checkpointLocation", os.path.join(out_dir, "checkpoint")).outputMode("append")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval or "1 minute")).start()


def read_slow_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(ALERTS).parquet(os.path.join(out_dir, "alerts"))
