"""Saved-query usage: whole-history statistics, daily trends, unused queries,
ad hoc activity, the filter funnel of the reports, run-time quantiles and
run-time anomalies.

Every plan aggregates first and looks dimension rows up afterwards, so joins
see one row per group instead of one per log row. Replayed audit rows are
removed on the projected columns only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.functions.text import FIRST_PAGE_FETCH, contains_ignoring_ascii_case
from auditlens.functions.time import as_date, inside_day_seconds, ntz_literal
from auditlens.operators.dedup import distinct_by_key
from auditlens.operators.joins import user_names


def _saved_runs(query_audit: DataFrame, *columns: str) -> DataFrame:
    rows = query_audit.where(F.col("query_id").isNotNull()).select("identifier", "query_id", *columns)
    return distinct_by_key(rows)


def saved_query_run_stats(query_audit: DataFrame, saved_queries: DataFrame) -> DataFrame:
    """Usage and run time per saved query id over the whole log, titles attached
    where the saved query still exists."""
    runs = _saved_runs(query_audit, "run_by", "time_of_exec", "time_to_finish")
    stats = runs.groupBy("query_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.countDistinct("run_by").alias("users"),
        F.min("time_of_exec").alias("first_run"),
        F.max("time_of_exec").alias("last_run"),
        F.max("time_to_finish").alias("max_ms"),
        F.sum("time_to_finish").alias("total_ms"),
    )
    titles = saved_queries.select(F.col("identifier").alias("query_id"), "title")
    return stats.join(titles, "query_id", "left").select(
        "query_id", "title", "runs", "users", "first_run", "last_run", "max_ms", "total_ms"
    )


def saved_query_daily_usage(query_audit: DataFrame) -> DataFrame:
    """Runs, distinct users and longest run per calendar day and saved query id."""
    runs = _saved_runs(query_audit, "run_by", "time_of_exec", "time_to_finish")
    return runs.groupBy(F.to_date("time_of_exec").alias("report_date"), "query_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.countDistinct("run_by").alias("users"),
        F.max("time_to_finish").alias("max_ms"),
    )


def unused_saved_queries(saved_queries: DataFrame, query_audit: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Saved queries with no audit row on any calendar date in [first_day, last_day]."""
    lo = ntz_literal(dt.datetime.combine(as_date(first_day), dt.time()))
    hi = ntz_literal(dt.datetime.combine(as_date(last_day) + dt.timedelta(days=1), dt.time()))
    used = (
        query_audit.where((F.col("time_of_exec") >= lo) & (F.col("time_of_exec") < hi) & F.col("query_id").isNotNull())
        .select(F.col("query_id").alias("identifier"))
        .distinct()
    )
    return saved_queries.join(used, "identifier", "left_anti").select(
        F.col("identifier").alias("query_id"), "title", "created_by", "last_updated_time"
    )


def ad_hoc_query_activity(query_audit: DataFrame, users: DataFrame) -> DataFrame:
    """Per user and day, the ad hoc runs (no saved query): count, longest, total."""
    rows = distinct_by_key(
        query_audit.where(F.col("query_id").isNull()).select("identifier", "run_by", "time_of_exec", "time_to_finish")
    )
    per_day = rows.groupBy(F.to_date("time_of_exec").alias("report_date"), "run_by").agg(
        F.count(F.lit(1)).alias("runs"),
        F.max("time_to_finish").alias("max_ms"),
        F.sum("time_to_finish").alias("total_ms"),
    )
    return per_day.join(user_names(users, "run_by"), "run_by", "left").select(
        "report_date", "run_by", "name", "runs", "max_ms", "total_ms"
    )


def audit_filter_funnel(query_audit: DataFrame, users: DataFrame, saved_queries: DataFrame, exclude: str = FIRST_PAGE_FETCH) -> DataFrame:
    """Per report day, how many audit rows survive each step of the saved-query reports."""
    # The text is reduced to the one answer that counts before rows are shuffled to remove replays.
    wanted_text = F.coalesce(~contains_ignoring_ascii_case(F.col("query_sql"), exclude), F.lit(False)).alias("wanted_text")
    rows = distinct_by_key(
        query_audit.where(inside_day_seconds(F.col("time_of_exec"))).select("identifier", "query_id", "run_by", "time_of_exec", wanted_text)
    )
    known_users = users.select(F.col("identifier").alias("run_by"), F.lit(True).alias("user_known"))
    known_queries = saved_queries.select(F.col("identifier").alias("query_id"), F.lit(True).alias("query_known"))
    flagged = rows.join(known_users, "run_by", "left").join(known_queries, "query_id", "left")
    with_id = F.col("query_id").isNotNull()
    kept = with_id & F.col("wanted_text")
    user_ok = kept & F.col("user_known").isNotNull()
    query_ok = user_ok & F.col("query_known").isNotNull()

    def _count(cond):
        return F.count(F.when(cond, F.lit(1)))

    return flagged.groupBy(F.to_date("time_of_exec").alias("report_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        _count(with_id).alias("with_query_id"),
        _count(kept).alias("kept_text"),
        _count(user_ok).alias("known_user"),
        _count(query_ok).alias("known_query"),
    )


def approx_runtime_quantiles_by_query(query_audit: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of run time per saved query id.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across tasks, so a hot query costs no more memory than a quiet one; its rank
    error is at most 1/accuracy of the group size.
    """
    runs = _saved_runs(query_audit, "time_to_finish").where(F.col("time_to_finish").isNotNull())
    grouped = runs.groupBy("query_id").agg(
        F.count(F.lit(1)).alias("runs"), F.percentile_approx("time_to_finish", [0.5, 0.95], accuracy).alias("q")
    )
    return grouped.select("query_id", "runs", F.col("q")[0].alias("median_ms"), F.col("q")[1].alias("p95_ms"))


def runtime_anomalies(
    query_audit: DataFrame, saved_queries: DataFrame, prior_runs: int = 5, z_threshold: float = 3.0
) -> DataFrame:
    """Runs that are unusually slow for their saved query.

    Each saved query's usual run time is learnt as the mean and standard
    deviation of log(time_to_finish) over its other positive runs (run times are
    roughly log-normal). Every baseline also counts ``prior_runs`` runs that are
    spread like those of all queries, so a query with few runs of its own leans
    on the rest and each timed run is scored. A run is flagged when its z-score
    on that scale exceeds ``z_threshold``. The baseline is a per-query aggregate
    (partial sums per task), matched to the runs by an equi-join on ``query_id``.
    """
    runs = _saved_runs(query_audit, "run_by", "time_of_exec", "time_to_finish").where(F.col("time_to_finish") > 0)
    runs = runs.withColumn("log_ms", F.log(F.col("time_to_finish").cast("double")))
    sums = runs.groupBy("query_id").agg(
        F.count(F.lit(1)).alias("baseline_runs"), F.sum("log_ms").alias("total"), F.sum(F.col("log_ms") ** 2).alias("squares")
    )
    share_of_all = lambda name: F.lit(prior_runs) * F.sum(name) / F.sum("baseline_runs")
    prior = sums.agg(F.struct(share_of_all("total").alias("total"), share_of_all("squares").alias("squares"))).scalar()
    baseline = sums.withColumn("prior", prior).select(
        "*", F.col("prior.total").alias("prior_total"), F.col("prior.squares").alias("prior_squares")
    )
    others = F.col("baseline_runs") - 1 + prior_runs
    scored = (
        runs.join(baseline, "query_id")
        .withColumn("mu", (F.col("total") - F.col("log_ms") + F.col("prior_total")) / others)
        .withColumn("spread", (F.col("squares") - F.col("log_ms") ** 2 + F.col("prior_squares")) / others - F.col("mu") ** 2)
        .withColumn("sigma", F.sqrt(F.greatest("spread", F.lit(1e-6))))
        .withColumn("z_score", (F.col("log_ms") - F.col("mu")) / F.col("sigma"))
    )
    flagged = scored.where(F.col("z_score") > z_threshold)
    titles = saved_queries.select(F.col("identifier").alias("query_id"), "title")
    return flagged.join(titles, "query_id", "left").select(
        "identifier",
        "query_id",
        "title",
        "run_by",
        "time_of_exec",
        "time_to_finish",
        F.round(F.exp("mu")).cast("long").alias("typical_ms"),
        F.round(F.exp(F.col("mu") + z_threshold * F.col("sigma"))).cast("long").alias("threshold_ms"),
        F.round("z_score", 3).alias("z_score"),
        "baseline_runs",
    )


def saved_query_author_activity(query_audit: DataFrame, saved_queries: DataFrame, users: DataFrame) -> DataFrame:
    """Per author of saved queries: how many queries they wrote, how many of those
    were run, by how many users, how often and how long the longest run took.

    Runs are aggregated per saved query first (partial aggregation, so a hot
    query costs one row per task), then joined to the queries' authors, so the
    join sees one row per saved query rather than one per run.
    """
    runs = _saved_runs(query_audit, "run_by", "time_to_finish")
    per_query_user = runs.groupBy("query_id", "run_by").agg(
        F.count(F.lit(1)).alias("runs"), F.max("time_to_finish").alias("max_ms")
    )
    authored = saved_queries.select(F.col("identifier").alias("query_id"), F.col("created_by").alias("author_id"))
    per_author_runs = per_query_user.join(authored, "query_id").groupBy("author_id").agg(
        F.countDistinct("query_id").alias("queries_run"),
        F.countDistinct("run_by").alias("users"),
        F.sum("runs").cast("long").alias("runs"),
        F.max("max_ms").alias("max_ms"),
    )
    written = authored.groupBy("author_id").agg(F.count(F.lit(1)).alias("queries_written"))
    result = written.join(per_author_runs, "author_id", "left").join(user_names(users, "author_id"), "author_id", "left")
    return result.select(
        "author_id",
        "name",
        "queries_written",
        F.coalesce("queries_run", F.lit(0)).cast("long").alias("queries_run"),
        F.coalesce("users", F.lit(0)).cast("long").alias("users"),
        F.coalesce("runs", F.lit(0)).cast("long").alias("runs"),
        "max_ms",
    )
