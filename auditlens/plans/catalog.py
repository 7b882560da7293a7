"""Small jobs over the tables themselves: replay counts per log, report header
labels per column, banner URLs, saved-query link columns and free SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.functions.html import link_column
from auditlens.functions.labels import display_label
from auditlens.functions.urls import base_url
from auditlens.sources.tables import LogTables, register_views


def _copies(df: DataFrame, keys: list[str], table_name: str) -> DataFrame:
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
    return per_key.agg(
        F.sum("copies").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    ).select(F.lit(table_name).alias("table_name"), "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("extra_copies"))


def duplicate_log_rows(query_audit: DataFrame, api_calls: DataFrame, slow_log: DataFrame) -> DataFrame:
    """Rows, distinct rows and extra copies per log.

    Keyed logs count distinct identifiers; the keyless slow log counts distinct
    whole rows. Each is one aggregation by its key (partial counts per task), so
    a log is read once.
    """
    empty = F.lit(0).cast("long")
    parts = [
        _copies(query_audit.select("identifier"), ["identifier"], "query_audit"),
        _copies(api_calls.select("identifier"), ["identifier"], "api_calls"),
        _copies(slow_log.withColumn("sql_text", F.sha2("sql_text", 256)), slow_log.columns, "slow_log"),
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result.select(
        "table_name",
        F.coalesce("rows", empty).alias("rows"),
        F.coalesce("distinct_rows", empty).alias("distinct_rows"),
        F.coalesce("extra_copies", empty).alias("extra_copies"),
    )


def display_labels(spark: SparkSession, tables: LogTables) -> DataFrame:
    """Report header of every column of the five tables, as the report labels them."""
    rows = [
        (table_name, column, display_label(column))
        for table_name, df in tables.as_dict().items()
        for column in df.columns
    ]
    return spark.createDataFrame(rows, "table_name string, column_name string, label string")


def page_base_urls(pages: DataFrame) -> DataFrame:
    """``page_id`` and the banner base URL of each page's URL."""
    return pages.select("page_id", base_url(F.col("url")).alias("base_url"))


def saved_query_links(saved_queries: DataFrame, base: str = "") -> DataFrame:
    """``query_id`` and a ``Click here`` link for every saved query."""
    return saved_queries.select(F.col("identifier").alias("query_id"), link_column(base, F.col("identifier")).alias("URL"))


# A statement over the registered tables; any Spark SQL text works the same way.
DEFAULT_STATEMENT = (
    "SELECT run_type, count(*) AS runs, count(DISTINCT identifier) AS distinct_runs, "
    "count(DISTINCT run_by) AS users FROM query_audit GROUP BY run_type"
)


def sql_query(spark: SparkSession, tables: LogTables, statement: str = DEFAULT_STATEMENT, args: dict | None = None) -> DataFrame:
    """Register the five tables as temporary views and run ``statement``.

    Named parameter markers (``:name``) are bound from ``args``. Catalyst plans
    the statement like any DataFrame query, with filter pushdown into the scans.
    """
    register_views(tables)
    return spark.sql(statement, args=args)
