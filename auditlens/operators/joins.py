"""Dimension lookups for the log rows.

Joins are plain inner equi-joins; Spark's planner decides between a broadcast
hash join (when the projected dimension is below
``spark.sql.autoBroadcastJoinThreshold``, checked from its statistics, and again
at run time by adaptive execution) and a sort-merge join otherwise. Only the key
and the display name travel, which keeps the dimension side small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlens.functions.text import full_name


def user_names(users: DataFrame, key: str = "identifier") -> DataFrame:
    """``(key, name)`` for every user, name being first and last name joined."""
    return users.select(F.col("identifier").alias(key), full_name(F.col("first_name"), F.col("last_name")).alias("name"))


def join_user(log: DataFrame, users: DataFrame, key: str) -> DataFrame:
    """Attach ``name`` to each log row whose ``key`` is a known user; drop the rest."""
    return log.join(user_names(users, key), key, "inner")


def join_saved_query(log: DataFrame, saved_queries: DataFrame, key: str = "query_id") -> DataFrame:
    """Attach ``title`` to each log row whose ``key`` is a known saved query."""
    return log.join(saved_queries.select(F.col("identifier").alias(key), "title"), key, "inner")


def join_user_and_query(log: DataFrame, users: DataFrame, saved_queries: DataFrame) -> DataFrame:
    """Both lookups of the saved-query reports (``run_by`` and ``query_id``)."""
    return join_saved_query(join_user(log, users, "run_by"), saved_queries)
