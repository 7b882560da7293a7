"""Row filters of the saved-query and slow-statement reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlens.functions.text import FIRST_PAGE_FETCH, NO_CACHE_PATTERN, contains_ignoring_ascii_case


def saved_runs(audit: DataFrame) -> DataFrame:
    """Runs that belong to a saved query (``query_id`` is set)."""
    return audit.where(F.col("query_id").isNotNull())


def exclude_text(df: DataFrame, column: str, needle: str = FIRST_PAGE_FETCH, case_sensitive: bool = False) -> DataFrame:
    """Drop rows whose ``column`` contains ``needle``; NULL text is dropped too."""
    col = F.col(column)
    hit: Column = col.contains(needle) if case_sensitive else contains_ignoring_ascii_case(col, needle)
    return df.where(~hit)


def exclude_like(df: DataFrame, column: str, pattern: str = NO_CACHE_PATTERN) -> DataFrame:
    """Drop rows whose ``column`` matches the SQL LIKE ``pattern`` (case-sensitive).

    ``_`` matches any single character, so ``SQL-NO-CACHE`` matches
    ``%SQL_NO_CACHE%``. NULL text is dropped.
    """
    return df.where(~F.col(column).like(pattern))
