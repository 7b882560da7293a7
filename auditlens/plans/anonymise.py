"""The audit and API logs without users and literals, to hand to outside support."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.functions.text import statement_digest
from auditlens.functions.time import elapsed_millis
from auditlens.functions.urls import endpoint
from auditlens.operators.dedup import distinct_by_key

#: Block size of SHA-256 and the bytes that its keyed form mixes into the key.
BLOCK, INNER, OUTER = 64, 0x36, 0x5C


def keyed_code(value: Column, keys: Column) -> Column:
    """HMAC-SHA256 of a text as lower-case hexadecimal; ``keys`` comes from :func:`code_keys`."""
    inner = F.unhex(F.sha2(F.concat(keys.getField("inner"), F.encode(value, "UTF-8")), 256))
    return F.sha2(F.concat(keys.getField("outer"), inner), 256)


def code_keys(spark: SparkSession, secret: str) -> Column:
    """The two keys made of ``secret``, as a subquery, so that query plans and logs don't show them."""
    if not secret:
        raise ValueError("codes need a secret that is not empty")
    key = secret.encode()
    key = (sha256(key).digest() if len(key) > BLOCK else key).ljust(BLOCK, b"\0")
    keys = [bytearray(byte ^ constant for byte in key) for constant in (INNER, OUTER)]
    return spark.createDataFrame([tuple(keys)], "inner binary, outer binary").select(F.struct("inner", "outer")).scalar()


def anonymised_logs(query_audit: DataFrame, api_calls: DataFrame, secret: str) -> DataFrame:
    """One row per audit row and API call, with a code for the user and the text's shape.

    The same user has the same code in both logs and in every run with the same
    secret. Without the secret a code can't be traced back, not even by trying
    all ids. Literals in statements and ids in paths are masked. Replays are
    removed.
    """
    keys = code_keys(query_audit.sparkSession, secret)
    runs = query_audit.select(
        F.lit("query_audit").alias("source"), "identifier", F.col("time_of_exec").alias("event_time"), F.col("run_by").alias("user"),
        F.col("time_to_finish").alias("duration_ms"), statement_digest(F.col("query_sql")).alias("text"),
    )
    route = F.concat(F.upper("method"), F.lit(" "), endpoint(F.col("url")))
    calls = api_calls.select(
        F.lit("api_calls").alias("source"), "identifier", F.col("call_start_time").alias("event_time"), F.col("user_id").alias("user"),
        elapsed_millis(F.col("call_start_time"), F.col("call_end_time")).alias("duration_ms"), route.alias("text"),
    )
    rows = distinct_by_key(runs).unionByName(distinct_by_key(calls))
    return rows.select("source", "identifier", "event_time", keyed_code(F.col("user").cast("string"), keys).alias("user_code"), "duration_ms", "text")
