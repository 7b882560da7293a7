"""Slow-query log analytics: statement digests, per-database and per-account
load, statements with invalid UTF-8 text, and each day's costliest digests.

The log has no key, so rows equal in every column are one statement; those
exact copies are removed before counting. Digests mask literals so statements
of one shape share a group, which keeps the grouped result small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.functions.text import decode_utf8, is_well_formed_utf8, statement_digest
from auditlens.operators.dedup import distinct_rows, distinct_statements
from auditlens.operators.ranking import top_k


def slow_statement_digest(slow_log: DataFrame) -> DataFrame:
    """Executions, total and longest duration, and rows examined per digest."""
    rows = distinct_statements(slow_log, digest=statement_digest(decode_utf8(F.col("sql_text"))))
    return rows.groupBy("digest").agg(
        F.count(F.lit(1)).alias("executions"),
        F.sum("query_time").alias("total_query_us"),
        F.max("query_time").alias("max_query_us"),
        F.sum("rows_examined").alias("total_rows_examined"),
    )


def slow_statements_by_db(slow_log: DataFrame) -> DataFrame:
    """Statement count, total and longest duration and lock time per date and database."""
    rows = distinct_statements(slow_log)
    return rows.groupBy(F.to_date("start_time").alias("report_date"), "db").agg(
        F.count(F.lit(1)).alias("statements"),
        F.sum("query_time").alias("total_query_us"),
        F.max("query_time").alias("max_query_us"),
        F.sum("lock_time").alias("total_lock_us"),
    )


def account_of(user_host):
    """The account of ``account[account] @ host [ip]``: text before the first ``[``."""
    return F.regexp_extract(user_host, r"^([^\[]*)", 1)


def host_of(user_host):
    """The host of ``account[account] @ host [ip]``: after ``@ `` up to `` [``; may be empty."""
    return F.regexp_extract(user_host, r"@ (.*?)(?: \[|$)", 1)


def slow_statements_by_account(slow_log: DataFrame) -> DataFrame:
    """Statement count, total and longest duration and lock time per account and host."""
    rows = distinct_statements(slow_log)
    return rows.groupBy(account_of(F.col("user_host")).alias("account"), host_of(F.col("user_host")).alias("host")).agg(
        F.count(F.lit(1)).alias("statements"),
        F.sum("query_time").alias("total_query_us"),
        F.max("query_time").alias("max_query_us"),
        F.sum("lock_time").alias("total_lock_us"),
    )


def invalid_utf8_statements(slow_log: DataFrame) -> DataFrame:
    """Statements whose text is not well-formed UTF-8, with the text as displayed."""
    bad = slow_log.where(~is_well_formed_utf8(F.col("sql_text")))
    return distinct_rows(bad).select(
        "start_time",
        "thread_id",
        "query_time",
        F.length("sql_text").cast("int").alias("byte_length"),
        decode_utf8(F.col("sql_text")).alias("query"),
    )


def top_statement_digests_by_day(slow_log: DataFrame, k: int = 5) -> DataFrame:
    """Each start date's k digests with the most total statement time."""
    rows = distinct_statements(slow_log, digest=statement_digest(decode_utf8(F.col("sql_text"))))
    per_digest = rows.groupBy(F.to_date("start_time").alias("report_date"), "digest").agg(
        F.count(F.lit(1)).alias("executions"), F.sum("query_time").alias("total_query_us")
    )
    ranked = top_k(per_digest, ["report_date"], [F.col("total_query_us").desc_nulls_last(), F.col("digest").asc_nulls_last()], k)
    return ranked.select("report_date", F.col("rank").cast("int"), "digest", "executions", "total_query_us")
