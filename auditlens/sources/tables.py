"""Reading the log and dimension tables with their declared types."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditlens.schemas import SCHEMAS


class MissingColumnsError(ValueError):
    """An input lacks a column its declared schema requires."""


class UnitError(TypeError):
    """A duration arrives as a type that has no agreed unit when read as a number."""


PARTITION_COLUMN = "report_date"


def check_units(source: T.DataType, target: T.DataType, column: str) -> None:
    """Refuse to read a time or an interval as a number: the cast would give seconds, days or months, not microseconds."""
    if isinstance(target, T.NumericType) and not isinstance(source, (T.NumericType, T.StringType, T.NullType, T.BooleanType)):
        raise UnitError(f"{column} is {source.simpleString()}, not a number; have its source convert it to microseconds")


def conform(df: DataFrame, schema: T.StructType, table: str = "input") -> DataFrame:
    """Select the declared columns of ``schema`` from ``df``, cast to their types.

    A missing column raises at once (analysis time, no data is read). Casts run
    under the session's ANSI setting, so with ANSI on (the Spark 4 default) a value
    that does not convert fails the job rather than turning into NULL. Casts that
    are already of the right type are removed by the optimizer and keep filter
    pushdown into the Parquet scan. The ``report_date`` partition column of an
    ingested table is kept, so date filters can prune its partitions.
    """
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise MissingColumnsError(f"{table} lacks columns {missing}")
    for f in schema.fields:
        check_units(df.schema[present[f.name.lower()]].dataType, f.dataType, f"{table}.{f.name}")
    columns = [F.col(present[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields]
    if PARTITION_COLUMN in present and PARTITION_COLUMN not in schema.fieldNames():
        columns.append(F.col(present[PARTITION_COLUMN]).cast("date").alias(PARTITION_COLUMN))
    return df.select(*columns)


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one of the five tables from ``path`` and conform it to its schema."""
    raw = spark.read.format(fmt).load(path)
    return conform(raw, SCHEMAS[name], name)


def table_path(folder: str, name: str) -> str:
    """The conventional location of table ``name`` inside an export folder."""
    return os.path.join(folder, f"{name}.parquet")


@dataclass(frozen=True)
class LogTables:
    """The five inputs of the reports, each a lazily read DataFrame."""

    query_audit: DataFrame
    users: DataFrame
    saved_queries: DataFrame
    api_calls: DataFrame
    slow_log: DataFrame
    # True when the logs are already unique per row key (ingested tables), so
    # reports can skip replay removal.
    replays_removed: bool = False

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "query_audit": self.query_audit,
            "users": self.users,
            "saved_queries": self.saved_queries,
            "api_calls": self.api_calls,
            "slow_log": self.slow_log,
        }


def read_tables(spark: SparkSession, folder: str) -> LogTables:
    """Read all five tables from ``folder/<name>.parquet``.

    Nothing is scanned here; each DataFrame is a lazy plan, and a report that
    uses only some of them touches only those files.
    """
    return LogTables(**{name: read_table(spark, table_path(folder, name), name) for name in SCHEMAS})


def read_clean_tables(spark: SparkSession, folder: str) -> LogTables:
    """Read tables written by the ingestion jobs: logs as date-partitioned
    folders ``folder/<log>`` and dimensions as their newest snapshot
    ``folder/<dimension>``."""
    from auditlens.sources.ingest import read_snapshot

    logs = {name: conform(spark.read.parquet(os.path.join(folder, name)), SCHEMAS[name], name) for name in ("query_audit", "api_calls", "slow_log")}
    dims = {name: conform(read_snapshot(spark, os.path.join(folder, name)), SCHEMAS[name], name) for name in ("users", "saved_queries")}
    return LogTables(**logs, **dims, replays_removed=True)


def register_views(tables: LogTables, prefix: str = "") -> None:
    """Register every table as a temporary view named after it."""
    for name, df in tables.as_dict().items():
        df.createOrReplaceTempView(prefix + name)
