"""Declared schemas of the five log and dimension tables.

Every table is read through these schemas so that a type change in an export
fails the job at analysis time instead of silently changing a result.
"""

from __future__ import annotations

from pyspark.sql import types as T

USERS = T.StructType(
    [
        T.StructField("identifier", T.LongType(), False),
        T.StructField("login_name", T.StringType(), False),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email_address", T.StringType()),
        T.StructField("activity_status", T.StringType()),
        T.StructField("created_on", T.TimestampNTZType()),
    ]
)

SAVED_QUERIES = T.StructType(
    [
        T.StructField("identifier", T.LongType(), False),
        T.StructField("title", T.StringType()),
        T.StructField("created_by", T.LongType(), False),
        T.StructField("last_updated_time", T.TimestampNTZType()),
        T.StructField("query_def", T.StringType(), False),
    ]
)

QUERY_AUDIT = T.StructType(
    [
        T.StructField("identifier", T.LongType(), False),
        T.StructField("query_id", T.LongType()),
        T.StructField("run_by", T.LongType(), False),
        T.StructField("run_type", T.StringType()),
        T.StructField("time_of_exec", T.TimestampNTZType(), False),
        T.StructField("time_to_finish", T.LongType()),
        T.StructField("query_sql", T.StringType()),
    ]
)

API_CALLS = T.StructType(
    [
        T.StructField("identifier", T.LongType(), False),
        T.StructField("user_id", T.LongType(), False),
        T.StructField("method", T.StringType(), False),
        T.StructField("url", T.StringType()),
        T.StructField("response_code", T.IntegerType()),
        T.StructField("call_start_time", T.TimestampNTZType(), False),
        T.StructField("call_end_time", T.TimestampNTZType()),
    ]
)

SLOW_LOG = T.StructType(
    [
        T.StructField("start_time", T.TimestampNTZType(), False),
        T.StructField("user_host", T.StringType(), False),
        T.StructField("query_time", T.LongType(), False),
        T.StructField("lock_time", T.LongType(), False),
        T.StructField("rows_sent", T.LongType(), False),
        T.StructField("rows_examined", T.LongType(), False),
        T.StructField("db", T.StringType()),
        T.StructField("server_id", T.LongType(), False),
        T.StructField("thread_id", T.LongType(), False),
        T.StructField("sql_text", T.BinaryType(), False),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "users": USERS,
    "saved_queries": SAVED_QUERIES,
    "query_audit": QUERY_AUDIT,
    "api_calls": API_CALLS,
    "slow_log": SLOW_LOG,
}

# The column that places each log row in time.
EVENT_TIME = {
    "query_audit": "time_of_exec",
    "api_calls": "call_start_time",
    "slow_log": "start_time",
}

LOG_TABLES = ("query_audit", "api_calls", "slow_log")
DIMENSION_TABLES = ("users", "saved_queries")
