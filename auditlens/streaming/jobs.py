"""Streaming versions of the run counts, the slowest API calls and statements
per day, and the daily report pages.

All are incremental: a micro-batch stores what it adds to the result and reads
no log rows of earlier batches. For run counts these are totals of the rows
that no earlier batch had; the stream remembers their identifiers, however late
a copy arrives. For rankings they are each date's own top k of the batch: what
isn't among these can't be in the overall top k either, and copies of a row
collapse when rows are ranked.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from auditlens.functions.text import FIRST_PAGE_FETCH, contains_ignoring_ascii_case
from auditlens.functions.time import ReportDays, inside_day_seconds
from auditlens.functions.urls import base_url
from auditlens.plans import reports
from auditlens.plans.daily import CELL_COLUMNS, HIDDEN_COLUMNS, SECTION_HEADERS, SECTION_TITLES
from auditlens.plans.presentation import header_rows, present, render_pages, render_sections
from auditlens.plans.saved_sections import saved_run_totals, sections_of_totals
from auditlens.schemas import EVENT_TIME, LOG_TABLES, SCHEMAS
from auditlens.streaming.common import dates_in, log_stream, overwrite_dates, read_changes, read_files, rows_on, table_exists, write_changes


def _start(stream: DataFrame, process, checkpoint: str, available_now: bool, interval: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval or "1 minute")
    return writer.start()


def _cached(process):
    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            process(batch, batch_id)
        finally:
            batch.unpersist()

    return run


# ---------------------------------------------------------------- run counts

RUN_COUNTS = "report_date date, query_id long, run_by long, runs long, max_ms long"


def run_counts(runs: DataFrame) -> DataFrame:
    """Runs and longest run per date, saved query (NULL its own group) and user, of rows without replays."""
    return runs.groupBy("report_date", "query_id", "run_by").agg(
        F.count(F.lit(1)).alias("runs"), F.max("time_to_finish").alias("max_ms")
    )


def _add_run_counts(changes: DataFrame) -> DataFrame:
    return changes.groupBy("report_date", "query_id", "run_by").agg(F.sum("runs").alias("runs"), F.max("max_ms").alias("max_ms"))


def start_query_run_counts(
    spark: SparkSession, source: str, out_dir: str, available_now: bool = False, interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the run counts in ``out_dir`` current from audit export files under ``source``."""

    def process(batch: DataFrame, batch_id: int) -> None:
        write_changes(run_counts(batch), os.path.join(out_dir, "run_counts"), batch_id, _add_run_counts)

    runs = log_stream(spark, source, "query_audit", max_files_per_trigger).select(
        "identifier", F.to_date("time_of_exec").alias("report_date"), "query_id", "run_by", "time_to_finish"
    )
    return _start(runs.dropDuplicates(["identifier"]), process, os.path.join(out_dir, "checkpoint"), available_now, interval)


def read_query_run_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return _add_run_counts(read_changes(spark, os.path.join(out_dir, "run_counts"), RUN_COUNTS))


# ---------------------------------------------------------------- top-k per day

EVERY_DAY = ReportDays.daily("0001-01-01", "9999-12-31")
API_CANDIDATES = (
    "user_id long, report_date date, identifier long, method string, url string, "
    "call_start_time timestamp_ntz, call_end_time timestamp_ntz, name string, time_taken long"
)
STATEMENT_CANDIDATES = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["slow_log"].fields) + ", report_date date, query string"


def _best_calls(candidates: DataFrame) -> DataFrame:
    return reports.rank_api_calls(candidates).drop("rank")


def _best_statements(candidates: DataFrame) -> DataFrame:
    return reports.rank_statements(candidates).drop("rank")


def _store_calls(calls: DataFrame, users: DataFrame, path: str, batch_id: int) -> None:
    write_changes(_best_calls(reports.api_call_candidates(calls, users, EVERY_DAY)), path, batch_id, _best_calls)


def _store_statements(rows: DataFrame, path: str, batch_id: int) -> None:
    write_changes(_best_statements(reports.statement_candidates(rows, EVERY_DAY)), path, batch_id, _best_statements)


def _on(df: DataFrame, dates: list[dt.date] | None) -> DataFrame:
    return df if dates is None else df.where(F.col("report_date").isin(dates))


def _ranked_api_calls(spark: SparkSession, path: str, dates: list[dt.date] | None = None) -> DataFrame:
    ranked = reports.rank_api_calls(_on(read_changes(spark, path, API_CANDIDATES), dates))
    return ranked.select("report_date", F.col("rank").cast("int"), *reports.API_CALL_OUTPUT)


def _ranked_statements(spark: SparkSession, path: str, dates: list[dt.date] | None = None) -> DataFrame:
    return reports.statement_output(reports.rank_statements(_on(read_changes(spark, path, STATEMENT_CANDIDATES), dates)))


def start_slowest_api_calls(
    spark: SparkSession, source: str, users: DataFrame, out_dir: str, available_now: bool = False,
    interval: str | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep each day's five slowest calls current in ``out_dir``."""

    def process(batch: DataFrame, batch_id: int) -> None:
        _store_calls(batch, users, os.path.join(out_dir, "api_calls"), batch_id)

    stream = log_stream(spark, source, "api_calls", max_files_per_trigger)
    return _start(stream, process, os.path.join(out_dir, "checkpoint"), available_now, interval)


def read_slowest_api_calls(spark: SparkSession, out_dir: str) -> DataFrame:
    return _ranked_api_calls(spark, os.path.join(out_dir, "api_calls"))


def start_slowest_statements(
    spark: SparkSession, source: str, out_dir: str, available_now: bool = False, interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep each day's five slowest statements current in ``out_dir``."""

    def process(batch: DataFrame, batch_id: int) -> None:
        _store_statements(batch, os.path.join(out_dir, "statements"), batch_id)

    stream = log_stream(spark, source, "slow_log", max_files_per_trigger)
    return _start(stream, process, os.path.join(out_dir, "checkpoint"), available_now, interval)


def read_slowest_statements(spark: SparkSession, out_dir: str) -> DataFrame:
    return _ranked_statements(spark, os.path.join(out_dir, "statements"))


# ---------------------------------------------------------------- report pages

RUN_TOTALS = "report_date date, query_id long, run_by long, runs long, longest_ms long"


def _report_runs(audit: DataFrame) -> DataFrame:
    """What the report needs of audit rows, without replays: their text only decides whether they count."""
    reported = F.col("query_id").isNotNull() & ~contains_ignoring_ascii_case(F.col("query_sql"), FIRST_PAGE_FETCH) & inside_day_seconds(F.col("time_of_exec"))
    return audit.select(
        "identifier", F.to_date("time_of_exec").alias("report_date"), "query_id", "run_by", "time_to_finish",
        F.coalesce(reported, F.lit(False)).alias("reported"),
    ).dropDuplicates(["identifier"]).drop("identifier")


def _dates_and_files(log: DataFrame, name: str) -> DataFrame:
    """The date and the source file of each row; the row itself is read from that file when it is ranked."""
    return log.select(F.to_date(EVENT_TIME[name]).alias("report_date"), F.col("_metadata.file_path").alias("file"))


def _add_totals(changes: DataFrame) -> DataFrame:
    return changes.groupBy("report_date", "query_id", "run_by").agg(F.sum("runs").alias("runs"), F.max("longest_ms").alias("longest_ms"))


def _dates_and_files_in(batch: DataFrame) -> tuple[set[dt.date], dict[str, list[str]]]:
    """The dates that any log has a row for, and the files that hold each log's rows."""
    found = batch.groupBy("log").agg(F.collect_set("report_date").alias("dates"), F.collect_set("file").alias("files")).collect()
    return {date for row in found for date in row["dates"]}, {row["log"]: row["files"] for row in found}


def start_daily_report(
    spark: SparkSession,
    sources: dict[str, str],
    users: DataFrame,
    saved_queries: DataFrame,
    out_dir: str,
    base: str = "",
    server_url: str = "",
    available_now: bool = False,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Write each day's report cells and page as the three logs stream in.

    A date's page is rewritten whenever a batch brings rows for it, so late
    rows revise it; dates between the first and last seen date that have no
    rows at all get a page with header-only sections.

    A batch keeps only small columns in memory. Calls and statements, with
    their long texts, are read from the batch's own files.
    """
    paths = {
        "runs": os.path.join(out_dir, "run_totals"),
        "api": os.path.join(out_dir, "api_calls"),
        "slow": os.path.join(out_dir, "statements"),
        "cells": os.path.join(out_dir, "cells"),
        "sections": os.path.join(out_dir, "sections"),
        "pages": os.path.join(out_dir, "pages"),
    }

    def process(batch: DataFrame, batch_id: int) -> None:
        touched, files = _dates_and_files_in(batch)
        write_changes(saved_run_totals(batch.where("reported")), paths["runs"], batch_id, _add_totals)
        _store_calls(read_files(spark, "api_calls", files.get("api_calls", [])), users, paths["api"], batch_id)
        _store_statements(read_files(spark, "slow_log", files.get("slow_log", [])), paths["slow"], batch_id)
        if not touched:
            return
        written = set(dates_in(spark.read.parquet(paths["cells"]))) if table_exists(spark, paths["cells"]) else set()
        known = written | touched
        lo, hi = min(known), max(known)
        gaps = {lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)} - written
        dates = sorted(touched | gaps)
        cells = _cells_for(spark, paths, users, saved_queries, dates, base)
        overwrite_dates(cells, paths["cells"])
        stored = rows_on(spark, paths["cells"], dates).withColumn("report_date", F.col("report_date").cast("date"))
        sections = render_sections(stored)
        sections.select("report_date", "section", "html").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("report_date", "section").text(paths["sections"])
        pages = render_pages(sections, base_url(F.lit(server_url or base)), dt.datetime.now())
        pages.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("report_date").text(paths["pages"])

    union = None
    for name in LOG_TABLES:
        stream = log_stream(spark, sources[name], name, max_files_per_trigger)
        part = (_report_runs(stream) if name == "query_audit" else _dates_and_files(stream, name)).withColumn("log", F.lit(name))
        union = part if union is None else union.unionByName(part, allowMissingColumns=True)
    return _start(union, _cached(process), os.path.join(out_dir, "checkpoint"), available_now, interval)


def _cells_for(spark, paths, users, saved_queries, dates, base) -> DataFrame:
    """Cells of ``dates`` from the changes stored so far."""
    totals = _add_totals(_on(read_changes(spark, paths["runs"], RUN_TOTALS), dates))
    parts = [sections_of_totals(totals, users, saved_queries, base)]
    ranked = [(4, _ranked_api_calls(spark, paths["api"], dates)), (5, _ranked_statements(spark, paths["slow"], dates))]
    for number, part in ranked:
        cells, _ = present(part, base, drop=HIDDEN_COLUMNS[number - 1])
        parts.append(cells.select("report_date", F.lit(number).alias("section"), F.col("rank").cast("int"), "cells"))
    titles = F.element_at(F.array(*[F.lit(t) for t in SECTION_TITLES]), F.col("section"))
    date_list = spark.createDataFrame([(d,) for d in dates], "report_date date")
    result = header_rows(date_list, list(zip(range(1, 6), SECTION_TITLES, SECTION_HEADERS)))
    for part in parts:
        result = result.unionByName(part.select("report_date", "section", titles.alias("section_title"), "rank", "cells"))
    return result.select(*CELL_COLUMNS)


def read_report_cells(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "cells")).select(
        F.col("report_date").cast("date"), "section", "section_title", "rank", "cells"
    )
