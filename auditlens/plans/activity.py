"""User activity across the logs: daily activity, shared display names,
inactive accounts, frequent top-ten users, sessions, distinct users per day and
the hourly load profile.

Logs are combined by a union of narrow projections followed by one
aggregation, rather than joins of per-log aggregates, so each combination is a
single shuffle with map-side partial aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlens.functions.time import ReportDays, epoch_micros, micros_to_seconds
from auditlens.operators.dedup import distinct_by_key, distinct_statements
from auditlens.operators.joins import user_names
from auditlens.plans.reports import MOST_ACTIVE_USERS_K, most_active_users_by_day


def _user_events(query_audit: DataFrame, api_calls: DataFrame) -> DataFrame:
    """``user_id, ts, query_runs, api_calls`` per distinct audit row and call."""
    runs = distinct_by_key(query_audit.select("identifier", "run_by", "time_of_exec")).select(
        F.col("run_by").alias("user_id"), F.col("time_of_exec").alias("ts"), F.lit(1).alias("query_runs"), F.lit(0).alias("api_calls")
    )
    calls = distinct_by_key(api_calls.select("identifier", "user_id", "call_start_time")).select(
        "user_id", F.col("call_start_time").alias("ts"), F.lit(0).alias("query_runs"), F.lit(1).alias("api_calls")
    )
    return runs.unionByName(calls)


def user_daily_activity(query_audit: DataFrame, api_calls: DataFrame, users: DataFrame) -> DataFrame:
    """Per calendar day and user id: queries run and API calls made."""
    per_day = _user_events(query_audit, api_calls).groupBy(F.to_date("ts").alias("report_date"), "user_id").agg(
        F.sum("query_runs").cast("long").alias("query_runs"), F.sum("api_calls").cast("long").alias("api_calls")
    )
    return per_day.join(user_names(users, "user_id"), "user_id", "left").select(
        "report_date", "user_id", "name", "query_runs", "api_calls"
    )


def shared_display_names(users: DataFrame) -> DataFrame:
    """Display names held by two or more users, with their ids ascending."""
    named = user_names(users).where(F.col("name").isNotNull())
    grouped = named.groupBy("name").agg(
        F.count(F.lit(1)).alias("users"), F.sort_array(F.collect_list("identifier")).alias("user_ids")
    )
    return grouped.where(F.col("users") >= 2)


def inactive_account_activity(users: DataFrame, query_audit: DataFrame, api_calls: DataFrame, active_status: str = "Active") -> DataFrame:
    """Activity of accounts whose status is not exactly ``active_status`` (NULL counts).

    Log rows are first narrowed to those accounts with a semi-join, so the
    replay removal and aggregation only touch their rows.
    """
    inactive = users.where(F.col("activity_status").isNull() | (F.col("activity_status") != active_status)).select(
        F.col("identifier").alias("user_id"), "login_name", "activity_status"
    )
    ids = inactive.select("user_id")
    runs = query_audit.join(ids.withColumnRenamed("user_id", "run_by"), "run_by", "left_semi")
    calls = api_calls.join(ids, "user_id", "left_semi")
    per_user = _user_events(runs, calls).groupBy("user_id").agg(
        F.sum("query_runs").cast("long").alias("query_runs"),
        F.sum("api_calls").cast("long").alias("api_calls"),
        F.max("ts").alias("last_seen"),
    )
    return per_user.join(inactive, "user_id").select(
        "user_id", "login_name", "activity_status", "query_runs", "api_calls", "last_seen"
    )


def top_user_days(query_audit: DataFrame, users: DataFrame, first_day: dt.date, last_day: dt.date, k: int = MOST_ACTIVE_USERS_K) -> DataFrame:
    """How often, and how high, each user ranked among a day's k most active users."""
    ranked = most_active_users_by_day(query_audit, users, ReportDays.daily(first_day, last_day), k)
    return ranked.groupBy("run_by").agg(
        F.first("name").alias("name"),
        F.count(F.lit(1)).alias("days_in_top"),
        F.min("rank").alias("best_rank"),
        F.min("report_date").alias("first_day_in_top"),
    )


def user_sessions(query_audit: DataFrame, api_calls: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Activity sessions per user: a gap of more than ``gap_minutes`` starts a new one.

    Events are first folded into per-user buckets ``gap_minutes`` wide. Two
    events in one bucket are less than the gap apart, so a session never splits
    inside a bucket and each bucket reduces to its first and last time and its
    counts (a partial aggregate, whatever the user's volume). Session breaks are
    then found between consecutive buckets of a user, a window over at most one
    row per bucket, so a service account with a large share of all events
    costs no more than its number of active half-hours.
    """
    gap_us = gap_minutes * 60 * 1_000_000
    events = _user_events(query_audit, api_calls)
    buckets = events.groupBy("user_id", F.floor(epoch_micros(F.col("ts")) / F.lit(float(gap_us))).alias("bucket")).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum("query_runs").alias("query_runs"),
        F.sum("api_calls").alias("api_calls"),
    )
    by_time = Window.partitionBy("user_id").orderBy("bucket")
    prev_last = F.lag("last_ts").over(by_time)
    starts = prev_last.isNull() | ((epoch_micros(F.col("first_ts")) - epoch_micros(prev_last)) > F.lit(gap_us))
    flagged = buckets.withColumn("session_start", F.when(starts, F.col("first_ts")))
    filled = flagged.withColumn(
        "session_start", F.max("session_start").over(by_time.rowsBetween(Window.unboundedPreceding, 0))
    )
    return filled.groupBy("user_id", "session_start").agg(
        F.max("last_ts").alias("session_end"),
        F.sum("query_runs").cast("long").alias("query_runs"),
        F.sum("api_calls").cast("long").alias("api_calls"),
    )


def approx_distinct_users_by_day(query_audit: DataFrame, api_calls: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct active user ids per calendar day across both logs.

    HyperLogLog++ sketches per day merge across tasks in bounded memory; with
    ``rsd`` 0.01 the relative standard error is about 1%.
    """
    ids = query_audit.select(F.to_date("time_of_exec").alias("report_date"), F.col("run_by").alias("user_id")).unionByName(
        api_calls.select(F.to_date("call_start_time").alias("report_date"), "user_id")
    )
    return ids.groupBy("report_date").agg(F.approx_count_distinct("user_id", rsd).alias("users_approx"))


def hourly_load_profile(query_audit: DataFrame, api_calls: DataFrame, slow_log: DataFrame) -> DataFrame:
    """Query runs, API calls, slow statements and slow seconds per date and hour."""
    runs = distinct_by_key(query_audit.select("identifier", "time_of_exec")).select(
        F.col("time_of_exec").alias("ts"), F.lit(1).alias("q"), F.lit(0).alias("a"), F.lit(0).alias("s"), F.lit(0).cast("long").alias("us")
    )
    calls = distinct_by_key(api_calls.select("identifier", "call_start_time")).select(
        F.col("call_start_time").alias("ts"), F.lit(0).alias("q"), F.lit(1).alias("a"), F.lit(0).alias("s"), F.lit(0).cast("long").alias("us")
    )
    statements = distinct_statements(slow_log).select(
        F.col("start_time").alias("ts"), F.lit(0).alias("q"), F.lit(0).alias("a"), F.lit(1).alias("s"), F.col("query_time").alias("us")
    )
    events = runs.unionByName(calls).unionByName(statements)
    return events.groupBy(F.to_date("ts").alias("report_date"), F.hour("ts").alias("hour")).agg(
        F.sum("q").cast("long").alias("query_runs"),
        F.sum("a").cast("long").alias("api_calls"),
        F.sum("s").cast("long").alias("slow_statements"),
        micros_to_seconds(F.sum("us")).alias("slow_seconds"),
    )
