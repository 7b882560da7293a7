"""Running totals over a whole log without gathering it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _with_earlier(df: DataFrame, keys: list[str], order: str, columns: list[str]) -> DataFrame:
    """Per row, what the rows before it sum up to (``_before_*``) and where the next one begins (``_next``)."""
    window = Window.partitionBy(*keys).orderBy(order)
    earlier = window.rowsBetween(Window.unboundedPreceding, -1)
    sums = {f"_before_{c}": F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c in columns}
    return df.withColumns({**sums, "_next": F.lead("_first").over(window)})


def running_totals(changes: DataFrame, at: str, columns: list[str], bucket: int, group: int) -> DataFrame:
    """``at``, the sums of ``columns`` over all rows up to and including it, and ``until``, the next value of ``at``.

    ``at`` is a whole number, never null. Rows that share it are summed first, so a crowded
    instant is one row. The rest is added up in three steps: within buckets of
    ``bucket``, over the buckets of each ``group`` (a multiple of it) and over
    the groups, of which only those with rows exist. ``until`` is null for the
    last value.
    """
    sums = [F.sum(c).alias(c) for c in columns]
    # Never null, or Spark would filter each use of the instants in its own way and compute them again.
    start_of = lambda size: F.coalesce(F.col(at) - F.pmod(F.col(at), F.lit(size)), F.lit(0))
    instants = changes.groupBy(at).agg(*sums).withColumns({"_bucket": start_of(bucket), "_group": start_of(group)})
    buckets = instants.groupBy("_group", "_bucket").agg(F.min(at).alias("_first"), *sums)
    groups = _with_earlier(buckets.groupBy("_group").agg(F.min("_first").alias("_first"), *sums), [], "_group", columns)
    groups = groups.select("_group", F.col("_next").alias("_next_group"), *[F.col(f"_before_{c}").alias(f"_group_{c}") for c in columns])
    offsets = _with_earlier(buckets, ["_group"], "_bucket", columns).join(groups, "_group").select(
        "_bucket",
        F.coalesce("_next", "_next_group").alias("_next"),
        *[(F.col(f"_before_{c}") + F.col(f"_group_{c}")).alias(f"_before_{c}") for c in columns],
    )
    inside = Window.partitionBy("_bucket").orderBy(at)
    so_far = inside.rowsBetween(Window.unboundedPreceding, 0)
    return instants.drop("_group").join(offsets, "_bucket").select(
        at,
        *[(F.sum(c).over(so_far) + F.col(f"_before_{c}")).alias(c) for c in columns],
        F.coalesce(F.lead(at).over(inside), F.col("_next")).alias("until"),
    )
