"""Runnable jobs: each takes a session and an export folder holding
``<table>.parquet`` files and returns the job's result as a DataFrame.

Parameters that a scheduler would pass (the run time ``as_of``, a date range)
default to the data: ``as_of`` to the day after the latest event in the logs a
job reads, so the report covers the newest complete day of the export, and a
date range to every day the logs cover. Resolving such a default runs one
small aggregate over the event-time column; pass the parameter to skip it.
"""

from __future__ import annotations

import datetime as dt
import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.functions.time import ReportDays, as_date
from auditlens.functions.urls import base_url as base_url_of
from auditlens.plans import activity, anonymise, api, cache, catalog, daily, filter_fields, forecast, load_context, origins, outages, presentation, releases, reports, slowlog, usage
from auditlens.schemas import EVENT_TIME
from auditlens.sources import ingest
from auditlens.streaming import alerts, jobs as streams
from auditlens.streaming.common import export_glob, run_available, work_folder
from auditlens.sources.tables import read_table, read_tables, table_path


ALL_LOGS = ("query_audit", "api_calls", "slow_log")


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, table_path(folder, name), name)


def event_date_span(spark: SparkSession, folder: str, logs: tuple[str, ...]) -> tuple[dt.date, dt.date]:
    """First and last calendar date on which any of ``logs`` has an event."""
    spans = []
    for name in logs:
        df = _read(spark, folder, name)
        # An ingested table carries the event date as its partition column, which
        # Spark answers from the folder layout without reading the time column.
        day = F.col("report_date") if "report_date" in df.columns else F.to_date(F.col(EVENT_TIME[name]))
        spans.append(df.select(day.alias("d")))
    union = spans[0]
    for other in spans[1:]:
        union = union.unionByName(other)
    row = union.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).first()
    if row is None or row["hi"] is None:
        today = dt.date.today()
        return today, today
    return row["lo"], row["hi"]


def default_as_of(spark: SparkSession, folder: str, logs: tuple[str, ...], as_of=None) -> dt.date:
    """``as_of`` if given, else the day after the latest event date in ``logs``."""
    if as_of is not None:
        return as_date(as_of)
    return event_date_span(spark, folder, logs)[1] + dt.timedelta(days=1)


def default_range(spark: SparkSession, folder: str, logs: tuple[str, ...], first_day=None, last_day=None) -> tuple[dt.date, dt.date]:
    """The given range, with missing ends taken from the logs' event dates."""
    if first_day is not None and last_day is not None:
        return as_date(first_day), as_date(last_day)
    lo, hi = event_date_span(spark, folder, logs)
    return (as_date(first_day) if first_day is not None else lo), (as_date(last_day) if last_day is not None else hi)


# ---------------------------------------------------------------- the five reports


def slowest_saved_queries(spark: SparkSession, folder: str, as_of=None, k: int = reports.SLOWEST_SAVED_QUERIES_K) -> DataFrame:
    """Top 5 (saved query, user name) pairs of the report day by longest run, in rounded seconds."""
    as_of = default_as_of(spark, folder, ("query_audit",), as_of)
    return reports.slowest_saved_queries(
        _read(spark, folder, "query_audit"), _read(spark, folder, "users"), _read(spark, folder, "saved_queries"), as_of, k
    )


def most_run_saved_queries(spark: SparkSession, folder: str, as_of=None, k: int = reports.MOST_RUN_SAVED_QUERIES_K) -> DataFrame:
    """Top 5 (saved query, user name) pairs of the report day by runs, counted as half the log rows."""
    as_of = default_as_of(spark, folder, ("query_audit",), as_of)
    return reports.most_run_saved_queries(
        _read(spark, folder, "query_audit"), _read(spark, folder, "users"), _read(spark, folder, "saved_queries"), as_of, k
    )


def most_active_users(spark: SparkSession, folder: str, as_of=None, k: int = reports.MOST_ACTIVE_USERS_K) -> DataFrame:
    """Top 10 users of the report day by saved-query log rows, one row per user id."""
    as_of = default_as_of(spark, folder, ("query_audit",), as_of)
    return reports.most_active_users(_read(spark, folder, "query_audit"), _read(spark, folder, "users"), as_of, k)


def slowest_api_calls(spark: SparkSession, folder: str, as_of=None, k: int = reports.SLOWEST_API_CALLS_K) -> DataFrame:
    """The report day's 5 slowest single API calls by whole seconds, with the caller's name."""
    as_of = default_as_of(spark, folder, ("api_calls",), as_of)
    return reports.slowest_api_calls(_read(spark, folder, "api_calls"), _read(spark, folder, "users"), as_of, k)


def slowest_statements(spark: SparkSession, folder: str, as_of=None, k: int = reports.SLOWEST_STATEMENTS_K) -> DataFrame:
    """The report day's 5 slowest slow-log statements, SQL_NO_CACHE ones left out."""
    as_of = default_as_of(spark, folder, ("slow_log",), as_of)
    return reports.slowest_statements(_read(spark, folder, "slow_log"), as_of, k)


# ---------------------------------------------------------------- per-day rankings over a range


def slowest_saved_queries_by_day(spark: SparkSession, folder: str, first_day=None, last_day=None) -> DataFrame:
    """slowest_saved_queries for every day of a range, each day ranked on its own."""
    lo, hi = default_range(spark, folder, ("query_audit",), first_day, last_day)
    return reports.slowest_saved_queries_by_day(
        _read(spark, folder, "query_audit"), _read(spark, folder, "users"), _read(spark, folder, "saved_queries"), ReportDays.daily(lo, hi)
    )


def most_run_saved_queries_by_day(spark: SparkSession, folder: str, first_day=None, last_day=None) -> DataFrame:
    """most_run_saved_queries for every day of a range, each day ranked on its own."""
    lo, hi = default_range(spark, folder, ("query_audit",), first_day, last_day)
    return reports.most_run_saved_queries_by_day(
        _read(spark, folder, "query_audit"), _read(spark, folder, "users"), _read(spark, folder, "saved_queries"), ReportDays.daily(lo, hi)
    )


def most_active_users_by_day(spark: SparkSession, folder: str, first_day=None, last_day=None) -> DataFrame:
    """most_active_users for every day of a range, each day ranked on its own."""
    lo, hi = default_range(spark, folder, ("query_audit",), first_day, last_day)
    return reports.most_active_users_by_day(_read(spark, folder, "query_audit"), _read(spark, folder, "users"), ReportDays.daily(lo, hi))


def slowest_api_calls_by_day(spark: SparkSession, folder: str, first_day=None, last_day=None) -> DataFrame:
    """slowest_api_calls for every day of a range, each day ranked on its own."""
    lo, hi = default_range(spark, folder, ("api_calls",), first_day, last_day)
    return reports.slowest_api_calls_by_day(_read(spark, folder, "api_calls"), _read(spark, folder, "users"), ReportDays.daily(lo, hi))


def slowest_statements_by_day(spark: SparkSession, folder: str, first_day=None, last_day=None) -> DataFrame:
    """slowest_statements for every day of a range, each day ranked on its own."""
    lo, hi = default_range(spark, folder, ("slow_log",), first_day, last_day)
    return reports.slowest_statements_by_day(_read(spark, folder, "slow_log"), ReportDays.daily(lo, hi))


# ---------------------------------------------------------------- saved-query usage


def saved_query_run_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-history runs, users, first and last run and run times per saved query id."""
    return usage.saved_query_run_stats(_read(spark, folder, "query_audit"), _read(spark, folder, "saved_queries"))


def saved_query_daily_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Runs, distinct users and longest run per day and saved query id, for trend charts."""
    return usage.saved_query_daily_usage(_read(spark, folder, "query_audit"))


def unused_saved_queries(spark: SparkSession, folder: str, first_day=None, last_day=None) -> DataFrame:
    """Saved queries nobody ran during the range: candidates for clean-up."""
    lo, hi = default_range(spark, folder, ("query_audit",), first_day, last_day)
    return usage.unused_saved_queries(_read(spark, folder, "saved_queries"), _read(spark, folder, "query_audit"), lo, hi)


def saved_query_author_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per saved-query author: queries written and run, users, runs and longest run."""
    return usage.saved_query_author_activity(
        _read(spark, folder, "query_audit"), _read(spark, folder, "saved_queries"), _read(spark, folder, "users")
    )


def ad_hoc_query_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and day, the ad hoc (unsaved) runs the saved-query reports ignore."""
    return usage.ad_hoc_query_activity(_read(spark, folder, "query_audit"), _read(spark, folder, "users"))


def audit_filter_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per report day, how many audit rows survive each filter and join of the reports."""
    return usage.audit_filter_funnel(
        _read(spark, folder, "query_audit"), _read(spark, folder, "users"), _read(spark, folder, "saved_queries")
    )


def approx_runtime_quantiles_by_query(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile run time per saved query id."""
    return usage.approx_runtime_quantiles_by_query(_read(spark, folder, "query_audit"))


def runtime_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Runs unusually slow for their saved query, against a learnt per-query baseline."""
    return usage.runtime_anomalies(_read(spark, folder, "query_audit"), _read(spark, folder, "saved_queries"))


def filter_field_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Which fields saved queries filter on, and the run time of those queries, to choose indexes."""
    return filter_fields.filter_field_usage(_read(spark, folder, "saved_queries"), _read(spark, folder, "query_audit"))


# ---------------------------------------------------------------- both logs


def release_comparison(spark: SparkSession, folder: str, release=None) -> DataFrame:
    """Which saved queries and endpoints became slower or faster since ``release`` (default: the middle of the logs)."""
    if release is None:
        lo, hi = event_date_span(spark, folder, ("query_audit", "api_calls"))
        release = lo + (hi - lo) // 2
    release = dt.datetime.fromisoformat(str(release))
    return releases.release_comparison(_read(spark, folder, "query_audit"), _read(spark, folder, "api_calls"), release)


def run_load_context(spark: SparkSession, folder: str) -> DataFrame:
    """What else was running when each query run started, to tell a slow query from a busy system."""
    return load_context.run_load_context(
        _read(spark, folder, "query_audit"), _read(spark, folder, "api_calls"), _read(spark, folder, "slow_log")
    )


def result_cache_savings(spark: SparkSession, folder: str, minutes: int = 60) -> DataFrame:
    """How many runs, and how much run time, keeping each result for ``minutes`` would have saved per saved query."""
    return cache.result_cache_savings(_read(spark, folder, "query_audit"), minutes)


def load_forecast(spark: SparkSession, folder: str, first_day=None) -> DataFrame:
    """Expected query runs and API calls per hour of the week from ``first_day`` (default: the logs' last week)."""
    logs = ("query_audit", "api_calls")
    first_day = as_date(first_day) if first_day else event_date_span(spark, folder, logs)[1] - dt.timedelta(days=6)
    return forecast.load_forecast(*[_read(spark, folder, name) for name in logs], first_day)


def anonymised_logs(spark: SparkSession, folder: str, secret: str | None = None) -> DataFrame:
    """Both logs with coded users and masked literals, for outside support.

    The secret defaults to the environment variable AUDITLENS_SECRET. Without
    either a new one is made and forgotten, so the codes match no other run's.
    """
    secret = secret or os.environ.get("AUDITLENS_SECRET") or secrets.token_hex(32)
    return anonymise.anonymised_logs(_read(spark, folder, "query_audit"), _read(spark, folder, "api_calls"), secret)


# ---------------------------------------------------------------- API call log


def api_endpoint_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Calls, finished calls, mean and longest duration per method and folded endpoint."""
    return api.api_endpoint_latency(_read(spark, folder, "api_calls"))


def api_status_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Calls per day and response code with each code's share of the day."""
    return api.api_status_by_day(_read(spark, folder, "api_calls"))


def long_running_api_calls(spark: SparkSession, folder: str, min_seconds: int = 60) -> DataFrame:
    """Every finished API call that took at least ``min_seconds`` whole seconds."""
    return api.long_running_api_calls(_read(spark, folder, "api_calls"), min_seconds)


def api_call_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Calls the slow-call report mishandles: unfinished, ending before start, unknown user."""
    return api.api_call_anomalies(_read(spark, folder, "api_calls"), _read(spark, folder, "users"))


def api_concurrency_by_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Calls in flight at each minute start and calls started within the minute."""
    return api.api_concurrency_by_minute(_read(spark, folder, "api_calls"))


def approx_api_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50, p95 and p99 call duration per method and endpoint."""
    return api.approx_api_latency_percentiles(_read(spark, folder, "api_calls"))


def api_outages(spark: SparkSession, folder: str) -> DataFrame:
    """When each API endpoint was down: from the first failed call to the next answered one."""
    return outages.api_outages(_read(spark, folder, "api_calls"))


def record_access_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which users accessed which record through the API, how often and when, for privacy requests."""
    return api.record_access_history(_read(spark, folder, "api_calls"), _read(spark, folder, "users"))


def slowest_api_endpoints_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's 5 endpoints with the longest single finished call."""
    return api.slowest_api_endpoints_by_day(_read(spark, folder, "api_calls"))


# ---------------------------------------------------------------- slow-query log


def slow_statement_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Slow statements grouped by shape (literals masked): executions and time."""
    return slowlog.slow_statement_digest(_read(spark, folder, "slow_log"))


def slow_statement_origins(spark: SparkSession, folder: str) -> DataFrame:
    """The application run, user and saved query behind each slow database statement."""
    return origins.slow_statement_origins(*[_read(spark, folder, name) for name in ("slow_log", "query_audit", "users", "saved_queries")])


def slow_statements_by_db(spark: SparkSession, folder: str) -> DataFrame:
    """Daily slow-statement count and time per database schema."""
    return slowlog.slow_statements_by_db(_read(spark, folder, "slow_log"))


def slow_statements_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """Slow-statement count and time per database account and client host."""
    return slowlog.slow_statements_by_account(_read(spark, folder, "slow_log"))


def invalid_utf8_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Slow-log statements whose text is not well-formed UTF-8."""
    return slowlog.invalid_utf8_statements(_read(spark, folder, "slow_log"))


def top_statement_digests_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's 5 statement shapes with the most total time."""
    return slowlog.top_statement_digests_by_day(_read(spark, folder, "slow_log"))


# ---------------------------------------------------------------- user activity


def user_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and day, queries run and API calls made."""
    return activity.user_daily_activity(
        _read(spark, folder, "query_audit"), _read(spark, folder, "api_calls"), _read(spark, folder, "users")
    )


def shared_display_names(spark: SparkSession, folder: str) -> DataFrame:
    """Display names held by more than one user, which the per-name rankings merge."""
    return activity.shared_display_names(_read(spark, folder, "users"))


def inactive_account_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Activity of accounts whose status is not Active, for access review."""
    return activity.inactive_account_activity(
        _read(spark, folder, "users"), _read(spark, folder, "query_audit"), _read(spark, folder, "api_calls")
    )


def top_user_days(spark: SparkSession, folder: str, first_day=None, last_day=None) -> DataFrame:
    """How often and how high each user ranked among a day's 10 most active users."""
    lo, hi = default_range(spark, folder, ("query_audit",), first_day, last_day)
    return activity.top_user_days(_read(spark, folder, "query_audit"), _read(spark, folder, "users"), lo, hi)


def user_sessions(spark: SparkSession, folder: str, gap_minutes: int = 30) -> DataFrame:
    """Each user's runs and calls grouped into sessions split by idle gaps."""
    return activity.user_sessions(_read(spark, folder, "query_audit"), _read(spark, folder, "api_calls"), gap_minutes)


def approx_distinct_users_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct active users per day across the audit and API logs."""
    return activity.approx_distinct_users_by_day(_read(spark, folder, "query_audit"), _read(spark, folder, "api_calls"))


def hourly_load_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Runs, calls, slow statements and slow seconds per day and hour."""
    return activity.hourly_load_profile(
        _read(spark, folder, "query_audit"), _read(spark, folder, "api_calls"), _read(spark, folder, "slow_log")
    )


# ---------------------------------------------------------------- the report


def daily_report(spark: SparkSession, folder: str, as_of=None, base: str = "") -> DataFrame:
    """The report page's five sections for the report day, headers at rank 0, cells as display text."""
    as_of = default_as_of(spark, folder, ALL_LOGS, as_of)
    return daily.daily_report(spark, read_tables(spark, folder), as_of, base)


def weekly_report(spark: SparkSession, folder: str, as_of=None, base: str = "") -> DataFrame:
    """The five sections over the seven days ending on the report day."""
    as_of = default_as_of(spark, folder, ALL_LOGS, as_of)
    return daily.weekly_report(spark, read_tables(spark, folder), as_of, base)


def daily_report_range(spark: SparkSession, folder: str, first_day=None, last_day=None, base: str = "") -> DataFrame:
    """The daily report of every date in a range, one set of sections per date."""
    lo, hi = default_range(spark, folder, ALL_LOGS, first_day, last_day)
    return daily.daily_report_range(spark, read_tables(spark, folder), lo, hi, base)


def render_sections(spark: SparkSession, folder: str, first_day=None, last_day=None, base: str = "") -> DataFrame:
    """``report_date, section, section_title, html``: each section as an HTML table."""
    return presentation.render_sections(daily_report_range(spark, folder, first_day, last_day, base))


def daily_digest(
    spark: SparkSession, folder: str, first_day=None, last_day=None, base: str = "", server_url: str = "", generated_at=None
) -> DataFrame:
    """``report_date, page``: the whole report page of every date, sections in order."""
    sections = render_sections(spark, folder, first_day, last_day, base)
    stamp = generated_at or dt.datetime.now()
    return presentation.render_pages(sections, base_url_of(F.lit(server_url or base)), stamp)


def write_sections(spark: SparkSession, folder: str, as_of=None, base: str = "", server_url: str = "") -> DataFrame:
    """Write one day's section files and page under the session's checkpoint
    folder and return the written files as ``path, html`` rows."""
    out = work_folder(spark, "write_sections")
    as_of = default_as_of(spark, folder, ALL_LOGS, as_of)
    daily.run_daily_report(spark, read_tables(spark, folder), out, as_of, base, server_url)
    return spark.read.text(os.path.join(out, "sections"), wholetext=True).select(
        F.input_file_name().alias("path"), F.col("value").alias("html"), F.col("report_date").cast("date"), "section"
    )


# ---------------------------------------------------------------- tables and helpers


def duplicate_log_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct rows and extra copies per log, to make replays visible."""
    return catalog.duplicate_log_rows(
        _read(spark, folder, "query_audit"), _read(spark, folder, "api_calls"), _read(spark, folder, "slow_log")
    )


def display_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The report header label of every column of the five tables."""
    return catalog.display_labels(spark, read_tables(spark, folder))


def base_url(spark: SparkSession, folder: str) -> DataFrame:
    """The banner base URL (scheme, authority, path) of every page URL."""
    pages = spark.read.parquet(table_path(folder, "pages")).select(F.col("page_id").cast("long"), F.col("url").cast("string"))
    return catalog.page_base_urls(pages)


def link_column(spark: SparkSession, folder: str, base: str = "") -> DataFrame:
    """A 'Click here' link to every saved query."""
    return catalog.saved_query_links(_read(spark, folder, "saved_queries"), base)


def sql_query(spark: SparkSession, folder: str, statement: str = catalog.DEFAULT_STATEMENT) -> DataFrame:
    """Any Spark SQL statement over the five tables registered as views."""
    return catalog.sql_query(spark, read_tables(spark, folder), statement)


# ---------------------------------------------------------------- ingestion
# Each loads one table of an export into ``warehouse`` and returns the table as it
# is stored there. Loading an export again adds nothing. Without a warehouse the
# table is a new one under spark.checkpoint.dir.


def _load(spark: SparkSession, folder: str, name: str, warehouse: str | None) -> DataFrame:
    raw = spark.read.parquet(table_path(folder, name))
    target = os.path.join(warehouse or work_folder(spark, "warehouse"), name)
    return (ingest.load_log if name in ALL_LOGS else ingest.load_dimension)(spark, raw, name, target)


def load_query_audit(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Load audit rows: typed, replays removed, partitioned by report_date."""
    return _load(spark, folder, "query_audit", warehouse)


def load_api_calls(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Load API calls: typed, replays removed, partitioned by report_date."""
    return _load(spark, folder, "api_calls", warehouse)


def load_slow_log(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Load slow-log rows: typed, exact repeats removed, partitioned by report_date."""
    return _load(spark, folder, "slow_log", warehouse)


def load_users(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Load a whole snapshot of the users, failing on a NULL or repeated identifier."""
    return _load(spark, folder, "users", warehouse)


def load_saved_queries(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Load a whole snapshot of the saved queries, failing on a NULL or repeated identifier."""
    return _load(spark, folder, "saved_queries", warehouse)


# ---------------------------------------------------------------- streaming
# Each takes in the export files present now (availableNow) and returns the
# result so far. ``progress`` names the folder that keeps a stream's progress and
# result: a later call with the same folder reads only files that are new. Without
# it the stream starts anew in a folder under spark.checkpoint.dir.


def stream_query_run_counts(spark: SparkSession, folder: str, progress: str | None = None) -> DataFrame:
    """Run counts per day, saved query and user, maintained from the audit log as a stream."""
    out = progress or work_folder(spark, "stream_query_run_counts")
    run_available(streams.start_query_run_counts(spark, export_glob(folder, "query_audit"), out, available_now=True))
    return streams.read_query_run_counts(spark, out)


def stream_slowest_api_calls(spark: SparkSession, folder: str, progress: str | None = None) -> DataFrame:
    """Each day's 5 slowest calls, maintained from the call log as a stream."""
    out = progress or work_folder(spark, "stream_slowest_api_calls")
    users = _read(spark, folder, "users")
    run_available(streams.start_slowest_api_calls(spark, export_glob(folder, "api_calls"), users, out, available_now=True))
    return streams.read_slowest_api_calls(spark, out)


def stream_slowest_statements(spark: SparkSession, folder: str, progress: str | None = None) -> DataFrame:
    """Each day's 5 slowest statements, maintained from the slow log as a stream."""
    out = progress or work_folder(spark, "stream_slowest_statements")
    run_available(streams.start_slowest_statements(spark, export_glob(folder, "slow_log"), out, available_now=True))
    return streams.read_slowest_statements(spark, out)


def stream_slow_alerts(spark: SparkSession, folder: str, min_seconds: int = 60, progress: str | None = None) -> DataFrame:
    """An alert for each run, call and statement of at least ``min_seconds``, once, as the logs arrive."""
    out = progress or work_folder(spark, "stream_slow_alerts")
    sources = {name: export_glob(folder, name) for name in ALL_LOGS}
    users, saved = _read(spark, folder, "users"), _read(spark, folder, "saved_queries")
    run_available(alerts.start_slow_alerts(spark, sources, users, saved, out, min_seconds, available_now=True))
    return alerts.read_slow_alerts(spark, out)


def stream_daily_report(spark: SparkSession, folder: str, base: str = "", server_url: str = "", progress: str | None = None) -> DataFrame:
    """Each day's report cells and page, maintained as the three logs stream in."""
    out = progress or work_folder(spark, "stream_daily_report")
    sources = {name: export_glob(folder, name) for name in ALL_LOGS}
    query = streams.start_daily_report(
        spark, sources, _read(spark, folder, "users"), _read(spark, folder, "saved_queries"), out, base, server_url, available_now=True
    )
    run_available(query)
    return streams.read_report_cells(spark, out)
