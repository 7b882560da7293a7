"""The five ranked report sections.

Each report takes the tables and a :class:`ReportDays` window and returns
``report_date, rank, ...`` with ranks 1..k per report date, so one plan serves
the daily run (one day), a backfill over a date range (every day ranked on its
own) and the weekly view (one seven-day bucket). The single-day entry points
drop ``report_date``.

Plan shape, for any window size: the time filter reaches the Parquet scan, the
dimensions are joined (broadcast when small), aggregation is partial before its
shuffle, and ranking keeps k rows per task and day before the final shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.functions.text import FIRST_PAGE_FETCH, NO_CACHE_PATTERN, decode_utf8
from auditlens.functions.time import (
    ReportDays,
    elapsed_seconds,
    halved_count,
    micros_to_seconds,
    millis_to_rounded_seconds,
    select_report_days,
)
from auditlens.operators.dedup import distinct_by_key
from auditlens.operators.filters import exclude_like, exclude_text, saved_runs
from auditlens.operators.joins import join_user, join_user_and_query
from auditlens.operators.ranking import top_k, top_k_distinct

SLOWEST_SAVED_QUERIES_K = 5
MOST_RUN_SAVED_QUERIES_K = 5
MOST_ACTIVE_USERS_K = 10
SLOWEST_API_CALLS_K = 5
SLOWEST_STATEMENTS_K = 5


def reportable_saved_runs(query_audit: DataFrame, days: ReportDays, exclude: str = FIRST_PAGE_FETCH) -> DataFrame:
    """Audit rows of the report days that the saved-query reports count.

    Saved-query runs only, without first-page fetches (``limit 0, 101`` in any
    ASCII case; NULL text drops), projected to the columns the reports need.
    """
    rows = select_report_days(query_audit, "time_of_exec", days)
    rows = exclude_text(saved_runs(rows), "query_sql", exclude)
    return rows.select("report_date", "identifier", "query_id", "run_by", "time_to_finish")


def distinct_saved_runs(
    query_audit: DataFrame, days: ReportDays, exclude: str = FIRST_PAGE_FETCH, replays_removed: bool = False
) -> DataFrame:
    """Reportable saved-query runs with replays removed (one row per identifier).

    The run-count reports share this exact projection, so in one plan (the
    report page) Spark reuses its shuffle instead of repeating it.
    """
    runs = reportable_saved_runs(query_audit, days, exclude).select("report_date", "identifier", "query_id", "run_by")
    return runs if replays_removed else distinct_by_key(runs)


def saved_runs_per_user(query_audit: DataFrame, days: ReportDays, replays_removed: bool = False) -> DataFrame:
    """Distinct reportable runs per (report_date, query_id, run_by).

    The most-run and most-active reports both start from this aggregate, so
    in one plan (the report page) Spark computes its shuffles once and reuses
    them.
    """
    return distinct_saved_runs(query_audit, days, replays_removed=replays_removed).groupBy("report_date", "query_id", "run_by").agg(
        F.count(F.lit(1)).alias("runs")
    )


def _per_name(per_user: DataFrame, users: DataFrame, saved_queries: DataFrame) -> DataFrame:
    """Attach titles and names to per-(day, query, user) aggregates.

    Aggregating on the numeric keys first means the joins see one row per
    (day, saved query, user) rather than one per log row, which keeps the
    dimension joins cheap even when a dimension is too large to broadcast.
    """
    return join_user_and_query(per_user, users, saved_queries)


def slowest_saved_queries_by_day(
    query_audit: DataFrame, users: DataFrame, saved_queries: DataFrame, days: ReportDays, k: int = SLOWEST_SAVED_QUERIES_K
) -> DataFrame:
    """(saved query, user name) pairs ranked by their longest run, in rounded seconds.

    Replays need no dedup here: a maximum is unchanged by copies.
    """
    per_user = reportable_saved_runs(query_audit, days).groupBy("report_date", "query_id", "run_by").agg(
        F.max("time_to_finish").alias("longest_ms")
    )
    grouped = _per_name(per_user, users, saved_queries).groupBy("report_date", "query_id", "title", "name").agg(
        millis_to_rounded_seconds(F.max("longest_ms")).alias("time_taken")
    )
    ranked = top_k(
        grouped,
        ["report_date"],
        [F.col("time_taken").desc_nulls_last(), F.col("query_id").asc_nulls_last(), F.col("name").asc_nulls_last()],
        k,
    )
    return ranked.select("report_date", F.col("rank").cast("int"), "query_id", "title", "name", "time_taken")


def most_run_saved_queries_by_day(
    query_audit: DataFrame,
    users: DataFrame,
    saved_queries: DataFrame,
    days: ReportDays,
    k: int = MOST_RUN_SAVED_QUERIES_K,
    replays_removed: bool = False,
) -> DataFrame:
    """(saved query, user name) pairs ranked by run count, counted as half the log rows.

    ``replays_removed`` skips the replay removal (a shuffle) for audit rows
    that are already unique per identifier, such as an ingested table.
    """
    per_user = saved_runs_per_user(query_audit, days, replays_removed)
    grouped = _per_name(per_user, users, saved_queries).groupBy("report_date", "query_id", "title", "name").agg(
        halved_count(F.sum("runs")).alias("count")
    )
    ranked = top_k(
        grouped,
        ["report_date"],
        [F.col("count").desc(), F.col("query_id").asc_nulls_last(), F.col("name").asc_nulls_last()],
        k,
    )
    return ranked.select("report_date", F.col("rank").cast("int"), "query_id", "title", "name", "count")


def most_active_users_by_day(
    query_audit: DataFrame, users: DataFrame, days: ReportDays, k: int = MOST_ACTIVE_USERS_K, replays_removed: bool = False
) -> DataFrame:
    """Users ranked by saved-query log rows (not halved), one row per user id.

    The saved query need not exist; users sharing a display name stay apart.
    """
    per_user = saved_runs_per_user(query_audit, days, replays_removed).groupBy("report_date", "run_by").agg(
        F.sum("runs").cast("long").alias("count")
    )
    ranked = top_k(join_user(per_user, users, "run_by"), ["report_date"], [F.col("count").desc(), F.col("run_by").asc()], k)
    return ranked.select("report_date", F.col("rank").cast("int"), "run_by", "name", "count")


def api_call_order() -> list:
    """Slowest first; ties by start time, user, URL, method and end time."""
    return [
        F.col("time_taken").desc_nulls_last(),
        F.col("call_start_time").asc_nulls_last(),
        F.col("user_id").asc_nulls_last(),
        F.col("url").asc_nulls_last(),
        F.col("method").asc_nulls_last(),
        F.col("call_end_time").asc_nulls_last(),
    ]


API_CALL_OUTPUT = ["user_id", "name", "method", "call_start_time", "call_end_time", "url", "time_taken"]


def api_call_candidates(api_calls: DataFrame, users: DataFrame, days: ReportDays) -> DataFrame:
    """API calls of the report days by known users, with ``name`` and ``time_taken``."""
    calls = select_report_days(api_calls, "call_start_time", days).select(
        "report_date", "identifier", "user_id", "method", "url", "call_start_time", "call_end_time"
    )
    return join_user(calls, users, "user_id").withColumn(
        "time_taken", elapsed_seconds(F.col("call_start_time"), F.col("call_end_time"))
    )


def rank_api_calls(candidates: DataFrame, k: int = SLOWEST_API_CALLS_K) -> DataFrame:
    """Top k distinct calls per report date (replays share an identifier and count once)."""
    return top_k_distinct(candidates, ["report_date"], api_call_order(), ["identifier"], k)


def slowest_api_calls_by_day(api_calls: DataFrame, users: DataFrame, days: ReportDays, k: int = SLOWEST_API_CALLS_K) -> DataFrame:
    """Single API calls ranked by whole seconds elapsed, with the caller's name.

    Only the start time places a call in a day, so calls that end later or never
    stay; unfinished calls rank last.
    """
    ranked = rank_api_calls(api_call_candidates(api_calls, users, days), k)
    return ranked.select("report_date", F.col("rank").cast("int"), *API_CALL_OUTPUT)


SLOW_LOG_COLUMNS = [
    "start_time",
    "user_host",
    "query_time",
    "lock_time",
    "rows_sent",
    "rows_examined",
    "db",
    "server_id",
    "thread_id",
    "sql_text",
]


def statement_order() -> list:
    """Longest first; ties by start time, statement text and database."""
    return [
        F.col("query_time").desc_nulls_last(),
        F.col("start_time").asc_nulls_last(),
        F.col("query").asc_nulls_last(),
        F.col("db").asc_nulls_last(),
    ]



def statement_candidates(slow_log: DataFrame, days: ReportDays, exclude_pattern: str = NO_CACHE_PATTERN) -> DataFrame:
    """Slow-log rows of the report days with decoded ``query``, ``SQL_NO_CACHE`` ones left out."""
    rows = select_report_days(slow_log, "start_time", days).withColumn("query", decode_utf8(F.col("sql_text")))
    return exclude_like(rows, "query", exclude_pattern)


def rank_statements(candidates: DataFrame, k: int = SLOWEST_STATEMENTS_K) -> DataFrame:
    """Top k distinct statements per report date; whole-row copies count once."""
    return top_k_distinct(candidates, ["report_date"], statement_order(), SLOW_LOG_COLUMNS, k)


def statement_output(ranked: DataFrame) -> DataFrame:
    return ranked.select(
        "report_date",
        F.col("rank").cast("int"),
        "start_time",
        "query",
        micros_to_seconds(F.col("query_time")).alias("time_taken"),
        F.col("db").alias("database"),
    )


def slowest_statements_by_day(
    slow_log: DataFrame, days: ReportDays, k: int = SLOWEST_STATEMENTS_K, exclude_pattern: str = NO_CACHE_PATTERN
) -> DataFrame:
    """Slow-log statements ranked by full duration, ``SQL_NO_CACHE`` ones left out.

    The log has no key, so whole-row copies are collapsed among the top
    candidates only (see :func:`top_k_distinct`).
    """
    return statement_output(rank_statements(statement_candidates(slow_log, days, exclude_pattern), k))


def _single_day(df: DataFrame) -> DataFrame:
    return df.drop("report_date")


def slowest_saved_queries(query_audit, users, saved_queries, as_of, k: int = SLOWEST_SAVED_QUERIES_K) -> DataFrame:
    """Top saved query and user-name pairs of the day before ``as_of`` by longest run."""
    return _single_day(slowest_saved_queries_by_day(query_audit, users, saved_queries, ReportDays.for_as_of(as_of), k))


def most_run_saved_queries(query_audit, users, saved_queries, as_of, k: int = MOST_RUN_SAVED_QUERIES_K) -> DataFrame:
    """Top saved query and user-name pairs of the day before ``as_of`` by halved run count."""
    return _single_day(most_run_saved_queries_by_day(query_audit, users, saved_queries, ReportDays.for_as_of(as_of), k))


def most_active_users(query_audit, users, as_of, k: int = MOST_ACTIVE_USERS_K) -> DataFrame:
    """Top users of the day before ``as_of`` by saved-query log rows."""
    return _single_day(most_active_users_by_day(query_audit, users, ReportDays.for_as_of(as_of), k))


def slowest_api_calls(api_calls, users, as_of, k: int = SLOWEST_API_CALLS_K) -> DataFrame:
    """The slowest single API calls of the day before ``as_of``."""
    return _single_day(slowest_api_calls_by_day(api_calls, users, ReportDays.for_as_of(as_of), k))


def slowest_statements(slow_log, as_of, k: int = SLOWEST_STATEMENTS_K) -> DataFrame:
    """The slowest slow-log statements of the day before ``as_of``."""
    return _single_day(slowest_statements_by_day(slow_log, ReportDays.for_as_of(as_of), k))
