"""API call log analytics: endpoint latency, status mix, long and anomalous
calls, per-minute concurrency and the slowest endpoints per day.

Endpoints fold ids out of paths (``/cohorts/144`` and ``/cohorts/145`` are one
endpoint), so groups stay few however many calls arrive. Replays are removed on
the projected columns, after any filter that can shrink the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlens.functions.time import (
    MICROS_PER_SECOND,
    elapsed_seconds,
    epoch_micros,
    from_epoch_micros,
    micros_between,
    truncating_div,
)
from auditlens.functions.urls import endpoint, records_in
from auditlens.operators.dedup import distinct_by_key, distinct_rows
from auditlens.operators.joins import user_names
from auditlens.operators.ranking import top_k
from auditlens.operators.running import running_totals

MINUTE_MICROS = 60 * MICROS_PER_SECOND
MINUTES_PER_DAY = 1440


def _calls(api_calls: DataFrame, *columns: str) -> DataFrame:
    return distinct_by_key(api_calls.select("identifier", *columns))


def routed_calls(api_calls: DataFrame) -> DataFrame:
    """Distinct calls as (method, endpoint, start, end).

    The endpoint is folded before replays are removed: copies fold to the same
    endpoint, and the shuffle then carries the short endpoint instead of the
    full URL with its query string.
    """
    routed = _route(api_calls.select("identifier", "method", "url", "call_start_time", "call_end_time")).drop("url")
    return distinct_by_key(routed)


def _route(df: DataFrame) -> DataFrame:
    return df.withColumn("method", F.upper("method")).withColumn("endpoint", endpoint(F.col("url")))


def api_endpoint_latency(api_calls: DataFrame) -> DataFrame:
    """Calls, finished calls, mean and longest duration (ms) per method and endpoint."""
    calls = routed_calls(api_calls)
    micros = micros_between(F.col("call_start_time"), F.col("call_end_time"))
    return calls.groupBy("method", "endpoint").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count("call_end_time").alias("finished"),
        (F.avg(micros) / F.lit(1000.0)).alias("mean_ms"),
        truncating_div(F.max(micros), 1000).alias("max_ms"),
    )


def api_status_by_day(api_calls: DataFrame) -> DataFrame:
    """Calls per start date and response code, with each code's share of the date."""
    calls = _calls(api_calls, "response_code", "call_start_time")
    per_code = calls.groupBy(F.to_date("call_start_time").alias("report_date"), "response_code").agg(
        F.count(F.lit(1)).alias("calls")
    )
    day_total = F.sum("calls").over(Window.partitionBy("report_date"))
    return per_code.withColumn("share", F.col("calls") / day_total)


def long_running_api_calls(api_calls: DataFrame, min_seconds: int = 60) -> DataFrame:
    """Every finished call that took at least ``min_seconds`` whole seconds."""
    seconds = elapsed_seconds(F.col("call_start_time"), F.col("call_end_time"))
    long_calls = api_calls.where(F.col("call_end_time").isNotNull()).withColumn("seconds", seconds)
    long_calls = long_calls.where(F.col("seconds") >= min_seconds)
    return distinct_by_key(long_calls).select(
        "identifier", "user_id", "method", "url", "call_start_time", "call_end_time", "seconds"
    )


def api_call_anomalies(api_calls: DataFrame, users: DataFrame) -> DataFrame:
    """One row per call and reason the slow-call report mishandles it:
    ``unfinished``, ``negative`` (ends before it starts) or ``unknown_user``."""
    known = users.select(F.col("identifier").alias("user_id"), F.lit(True).alias("known_user"))
    calls = api_calls.select("identifier", "user_id", "call_start_time", "call_end_time").join(known, "user_id", "left")
    reasons = F.array_compact(
        F.array(
            F.when(F.col("call_end_time").isNull(), F.lit("unfinished")),
            F.when(F.col("call_end_time") < F.col("call_start_time"), F.lit("negative")),
            F.when(F.col("known_user").isNull(), F.lit("unknown_user")),
        )
    )
    flagged = calls.withColumn("reasons", reasons).where(F.size("reasons") > 0)
    return distinct_by_key(flagged).select(
        "identifier", F.explode("reasons").alias("reason"), "user_id", "call_start_time"
    )


def api_concurrency_by_minute(api_calls: DataFrame) -> DataFrame:
    """Calls in flight at each minute start, and calls started within the minute.

    Every finished call adds one at the first minute at or after its start and
    takes it back at the first minute at or after its end. The running total of
    these changes is the number in flight; it holds until the next change, and
    only minutes with a call in flight are filled in between. A long call costs
    two rows, however many minutes it spans.
    """
    calls = _calls(api_calls, "call_start_time", "call_end_time")
    minute_at_or_after = lambda column: F.ceil(epoch_micros(F.col(column)) / F.lit(float(MINUTE_MICROS)))
    start, end = minute_at_or_after("call_start_time"), minute_at_or_after("call_end_time")
    within = F.floor(epoch_micros(F.col("call_start_time")) / F.lit(float(MINUTE_MICROS)))
    change = lambda minute, started, by: F.struct(
        minute.cast("long").alias("minute"), F.lit(started).cast("long").alias("started"), F.lit(by).cast("long").alias("in_flight")
    )
    spans = F.col("call_end_time").isNotNull() & (start < end)
    changes = calls.select(
        F.explode(F.array_compact(F.array(change(within, 1, 0), F.when(spans, change(start, 0, 1)), F.when(spans, change(end, 0, -1))))).alias("c")
    ).select("c.*")
    totals = running_totals(changes, "minute", ["in_flight"], MINUTES_PER_DAY, 365 * MINUTES_PER_DAY)
    started = changes.where("started > 0").groupBy("minute").agg(F.sum("started").alias("started"))
    lasting = totals.where("in_flight > 0").select("in_flight", F.explode(F.sequence("minute", F.col("until") - 1)).alias("minute"))
    return lasting.join(started, "minute", "full").select(
        from_epoch_micros(F.col("minute") * MINUTE_MICROS).alias("minute"),
        F.coalesce("in_flight", F.lit(0)).cast("long").alias("in_flight"),
        F.coalesce("started", F.lit(0)).cast("long").alias("started"),
    )


def approx_api_latency_percentiles(api_calls: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 duration (ms) per method and endpoint.

    Each group keeps a bounded quantile sketch, merged across tasks; the rank
    error is at most 1/accuracy of the group size.
    """
    calls = routed_calls(api_calls)
    calls = calls.where(F.col("call_end_time") >= F.col("call_start_time")).withColumn(
        "ms", truncating_div(micros_between(F.col("call_start_time"), F.col("call_end_time")), 1000)
    )
    # One sketch per group answers all three quantiles.
    grouped = calls.groupBy("method", "endpoint").agg(
        F.count(F.lit(1)).alias("calls"), F.percentile_approx("ms", [0.5, 0.95, 0.99], accuracy).alias("q")
    )
    return grouped.select(
        "method", "endpoint", "calls", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p95_ms"), F.col("q")[2].alias("p99_ms")
    )


def slowest_api_endpoints_by_day(api_calls: DataFrame, k: int = 5) -> DataFrame:
    """Each start date's k endpoints with the longest single finished call."""
    calls = api_calls.where(F.col("call_end_time").isNotNull())
    calls = routed_calls(calls)
    per_endpoint = calls.groupBy(F.to_date("call_start_time").alias("report_date"), "method", "endpoint").agg(
        F.count(F.lit(1)).alias("calls"),
        F.max(elapsed_seconds(F.col("call_start_time"), F.col("call_end_time"))).alias("max_seconds"),
    )
    ranked = top_k(
        per_endpoint,
        ["report_date"],
        [F.col("max_seconds").desc_nulls_last(), F.col("method").asc_nulls_last(), F.col("endpoint").asc_nulls_last()],
        k,
    )
    return ranked.select("report_date", F.col("rank").cast("int"), "method", "endpoint", "calls", "max_seconds")


def record_access_history(api_calls: DataFrame, users: DataFrame) -> DataFrame:
    """Who accessed which record through the API, how often and when, for privacy requests.

    One row per record and user, unknown users included. Calls answered with an
    error count apart from reads and other calls, but their times count.
    """
    failed = F.coalesce(F.col("response_code") >= 400, F.lit(False))
    kind = F.when(failed, F.lit("failed")).when(F.upper("method").isin("GET", "HEAD"), F.lit("read")).otherwise(F.lit("other"))
    accesses = api_calls.select("identifier", "user_id", "call_start_time", kind.alias("kind"), F.inline(records_in(F.col("url"))))
    calls_of = lambda name: F.count(F.when(F.col("kind") == name, F.lit(1)))
    per_user = distinct_rows(accesses).groupBy("record_type", "record_id", "user_id").agg(
        calls_of("read").alias("reads"), calls_of("other").alias("other_calls"), calls_of("failed").alias("failed_calls"),
        F.min("call_start_time").alias("first_call"), F.max("call_start_time").alias("last_call"),
    )
    return per_user.join(user_names(users, "user_id"), "user_id", "left").select(
        "record_type", "record_id", "user_id", "name", "reads", "other_calls", "failed_calls", "first_call", "last_call"
    )
