"""Removing replayed log rows.

The audit and API logs replay rows as exact copies that share the row's
identifier; the slow-query log has no key, so only whole-row copies are repeats.
Dedup shuffles on the key with a map-side partial aggregate, so hot users or
queries do not concentrate in one task. Project to the needed columns first:
the optimizer then shuffles only those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


_FIXED_WIDTH = (T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                T.DateType, T.TimestampType, T.TimestampNTZType)


def distinct_by_key(df: DataFrame, key: str | list[str] = "identifier") -> DataFrame:
    """One row per key value of ``df`` (which must contain the key).

    Replayed rows are exact copies of the row sharing their key, so when some
    projected column is variable-width (text), the distinct projected rows are
    taken instead: the same rows, but grouped on every column, which keeps
    Spark on hash aggregation rather than sorting the whole input to keep the
    first value of each text column.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [f for f in df.schema.fields if f.name not in keys]
    if all(isinstance(f.dataType, _FIXED_WIDTH) for f in others):
        return df.dropDuplicates(keys)
    return df.dropDuplicates()


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct whole row; NULL compares equal to NULL."""
    return df.dropDuplicates()


def distinct_statements(slow_log: DataFrame, **derived: Column) -> DataFrame:
    """One row per distinct slow-log row, with a digest in place of ``sql_text``.

    Rows are compared by the SHA-256 of their statement, so statements of any
    length are not shuffled. What a report needs of the text is passed as
    ``derived`` columns, which are computed first.
    """
    return slow_log.withColumns(derived).withColumn("sql_text", F.sha2("sql_text", 256)).dropDuplicates()
