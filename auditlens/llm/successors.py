"""The next row of a table in key order, without sorting the table in one task."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_RANGE = 200_000


def link_successors(keys: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add ``next_key``, the next larger key; the largest key's is the smallest.

    Keys are unique and not null. They are split into ranges of about equal row
    counts; within a range a window finds the successor, and the last key of a
    range takes the first of the next range, from a table of one row per range.
    """
    ranges = max(1, math.ceil(keys.count() / ROWS_PER_RANGE))
    splits = keys.agg(F.percentile_approx(key, [i / ranges for i in range(1, ranges)] or [0.5], 10 * ranges + 100)).first()[0] or []
    bounds = F.array(*[F.lit(x) for x in sorted(set(splits))]).cast("array<bigint>")
    ranged = keys.withColumn("_range", F.size(F.filter(bounds, lambda bound: bound < F.col(key))))
    firsts = ranged.groupBy("_range").agg(F.min(key).alias("_first"))
    everything = Window.orderBy("_range")
    firsts = firsts.select(
        "_range", F.coalesce(F.lead("_first").over(everything), F.min("_first").over(Window.partitionBy())).alias("_after")
    )
    inside = F.lead(key).over(Window.partitionBy("_range").orderBy(key))
    return (
        ranged.withColumn("next_key", inside)
        .join(F.broadcast(firsts), "_range")
        .withColumn("next_key", F.coalesce("next_key", "_after"))
        .drop("_range", "_after")
    )
