"""Ingestion of raw exports into clean tables.

Logs go to date-partitioned Parquet tables: typed through the declared schema,
replays removed, and appended incrementally, so loading the same or an
overlapping export again adds only rows not already stored. Dimensions are
written as whole snapshots into a new folder each; readers take the one that the
newest manifest names, so they see either the old or the new snapshot, never a mix.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from auditlens.schemas import EVENT_TIME, SCHEMAS
from auditlens.operators.dedup import distinct_by_key, distinct_rows
from auditlens.sources.tables import MissingColumnsError, check_units

#: What a manifest says before the version it publishes.
MANIFEST = "current snapshot:"
LOG_KEYS = {"query_audit": ["identifier"], "api_calls": ["identifier"], "slow_log": None}


def strict_conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of table ``name``, failing on a missing
    column (at once) or on a value that does not convert (when the job runs),
    whatever the session's ANSI setting."""
    schema: T.StructType = SCHEMAS[name]
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise MissingColumnsError(f"{name} export lacks columns {missing}")
    columns: list[Column] = []
    for field in schema.fields:
        source = df.schema[present[field.name.lower()]]
        col = F.col(present[field.name.lower()])
        check_units(source.dataType, field.dataType, f"{name}.{field.name}")
        if source.dataType == field.dataType:
            columns.append(col.alias(field.name))
            continue
        converted = F.try_cast(col, field.dataType) if hasattr(F, "try_cast") else col.try_cast(field.dataType)
        message = F.concat(F.lit(f"{name}.{field.name}: cannot cast "), col.cast("string"), F.lit(f" to {field.dataType.simpleString()}"))
        columns.append(F.when(col.isNotNull() & converted.isNull(), F.raise_error(message)).otherwise(converted).cast(field.dataType).alias(field.name))
    return df.select(*columns)


def clean_log(raw: DataFrame, name: str) -> DataFrame:
    """Typed, replay-free rows of log ``name`` with their ``report_date``.

    The audit and API logs keep one row per identifier (replays are identical);
    the keyless slow log keeps one row per distinct whole row. Nothing else is
    dropped: NULLs, unknown keys, negative durations and late rows stay.
    """
    typed = strict_conform(raw, name)
    key = LOG_KEYS[name]
    deduped = distinct_by_key(typed, key) if key else distinct_rows(typed)
    return deduped.withColumn("report_date", F.to_date(F.col(EVENT_TIME[name])))


def _table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return False
        raise


def ingest_log(spark: SparkSession, raw: DataFrame, name: str, table_path: str) -> list[dt.date]:
    """Append the rows of ``raw`` not yet stored in the table at ``table_path``.

    Stored rows are matched only inside the report dates the export touches
    (partition pruning on ``report_date``), by identifier for keyed logs and by
    the whole row for the slow log. Returns the dates the export touched.
    The write commits as one job, so a stopped load leaves the table as it was
    and can simply be run again. Rows are gathered by date before they are
    written, a large date in several files, so dates don't end up in many small
    ones.
    """
    typed = strict_conform(raw, name)
    dates = [r["report_date"] for r in typed.select(F.to_date(F.col(EVENT_TIME[name])).alias("report_date")).distinct().collect()]
    if not dates:
        return []
    fresh = clean_log(raw, name)
    if _table_exists(spark, table_path):
        stored = spark.read.parquet(table_path).where(F.col("report_date").isin(dates))
        key = LOG_KEYS[name]
        if key:
            fresh = fresh.join(stored.select("report_date", *key), ["report_date", *key], "left_anti")
        else:
            cond = [fresh[c].eqNullSafe(stored[c]) for c in fresh.columns]
            fresh = fresh.join(stored, cond, "left_anti")
    fresh.hint("rebalance", "report_date").write.mode("append").partitionBy("report_date").parquet(table_path)
    return dates


def load_log(spark: SparkSession, raw: DataFrame, name: str, table_path: str) -> DataFrame:
    """Ingest an export and return the whole stored table."""
    ingest_log(spark, raw, name, table_path)
    schema = T.StructType([*SCHEMAS[name].fields, T.StructField("report_date", T.DateType())])
    return spark.read.schema(schema).parquet(table_path) if _table_exists(spark, table_path) else spark.createDataFrame([], schema)


class DuplicateKeyError(ValueError):
    """A dimension export has a NULL or repeated identifier."""


def checked_dimension(raw: DataFrame, name: str) -> DataFrame:
    """Typed rows of dimension ``name``, after checking that ``identifier`` is
    never NULL and never repeats (raises :class:`DuplicateKeyError` otherwise).

    The check is one aggregation per identifier with partial counts per task,
    so even an identifier repeated across a large share of the rows is counted
    without gathering its rows in one place. Values are kept exactly as stored.
    """
    typed = strict_conform(raw, name)
    offenders = (
        typed.groupBy("identifier")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("identifier").isNull() | (F.col("copies") > 1))
        .limit(3)
        .collect()
    )
    if offenders:
        shown = ", ".join(f"{r['identifier']} ({r['copies']} rows)" for r in offenders)
        raise DuplicateKeyError(f"{name}.identifier is NULL or repeats: {shown}")
    return typed


def write_snapshot(dimension: DataFrame, path: str, version: str | None = None) -> str:
    """Write a checked dimension as a new snapshot under ``path`` and make it the current one.

    A snapshot counts once a manifest names it. The manifest is one small file
    that appears as a whole, on object stores too, and is written last, so
    readers see either the old snapshot or the new one. Returns the version,
    which must sort after earlier ones. Earlier snapshots stay until the caller
    removes them.
    """
    spark = dimension.sparkSession
    version = version or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    dimension.write.mode("errorifexists").parquet(os.path.join(path, "snapshots", version))
    spark.range(1).select(F.lit(f"{MANIFEST} {version}")).coalesce(1).write.mode("errorifexists").text(os.path.join(path, "manifests", version))
    return version


def current_version(spark: SparkSession, path: str) -> str:
    """The newest version that a manifest under ``path`` names."""
    lines = spark.read.option("recursiveFileLookup", "true").text(os.path.join(path, "manifests"))
    newest = lines.where(F.col("value").startswith(f"{MANIFEST} ")).agg(F.max("value")).first()[0]
    if newest is None:
        raise FileNotFoundError(f"no snapshot has been published under {path}")
    return newest.removeprefix(f"{MANIFEST} ")


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The current snapshot under ``path``."""
    return spark.read.parquet(os.path.join(path, "snapshots", current_version(spark, path)))


def load_dimension(spark: SparkSession, raw: DataFrame, name: str, path: str) -> DataFrame:
    """Check an export of a dimension, publish it as the current snapshot and return that."""
    write_snapshot(checked_dimension(raw, name), path)
    return read_snapshot(spark, path)
